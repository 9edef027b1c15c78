"""Parameterised analyses: KPIs, trends, comparisons, forecasts, cohorts and alerts.

Facts are reduced to a period series first (one row per period, or per
period and segment); comparisons against earlier periods are self-joins of
that series on the shifted period, so gaps are never skipped over. Windows
and regression aggregates then run over those few series rows only.
"""

from __future__ import annotations

from decimal import Decimal
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import (
    attach_row,
    conform,
    month_start,
    one_row,
    period_start,
    ratio,
    ts_literal,
    week_start,
)
from comptoir.sources.tables import Tables, load_tables

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _shift(period: str, comparison: str):
    """A function moving a period start forward by the comparison distance."""
    if comparison == "previous":
        months = {"month": 1, "quarter": 3, "year": 12}
        if period == "week":
            return lambda c: F.date_add(c, 7)
        if period == "day":
            return lambda c: F.date_add(c, 1)
        return lambda c: F.add_months(c, months[period])
    if comparison == "year":
        if period == "week":
            return lambda c: F.date_add(c, 364)
        if period == "day":
            return lambda c: F.date_add(c, 365)
        return lambda c: F.add_months(c, 12)
    raise ValueError("comparison must be 'previous' or 'year'")


def kpi_dashboard(
    spark: SparkSession, source, period: str = "month", comparison: str = "previous", by_segment: bool = False
) -> DataFrame:
    """Live KPIs per period against the previous period or the same period a year earlier.

    With ``by_segment`` orders are inner-joined to customers (after reducing
    them to one row per customer and period) and rows are per segment too.
    """
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError("period must be week, month, quarter or year")
    t = load_tables(spark, source)
    o = t.live_orders("customer_id", "order_date", "total_amount").withColumn(
        "period_start", period_start("order_date", period)
    )
    per = o.groupBy("period_start", "customer_id").agg(
        F.sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("n")
    )
    if by_segment:
        per = per.join(t.customers.select("customer_id", "customer_segment"), "customer_id")
    else:
        per = per.withColumn("customer_segment", F.lit(None).cast("string"))
    agg = per.groupBy("period_start", "customer_segment").agg(
        F.sum("rev").alias("revenue"), F.sum("n").alias("orders"), F.count(F.lit(1)).alias("customers")
    )
    shift = _shift(period, comparison)
    prev = agg.select(
        shift(F.col("period_start")).alias("_p"), F.col("customer_segment").alias("_s"),
        F.col("revenue").alias("previous_revenue"), F.col("orders").alias("previous_orders"),
    )
    j = agg.join(
        prev, (agg["period_start"] == prev["_p"]) & agg["customer_segment"].eqNullSafe(prev["_s"]), "left"
    )
    out = (
        j.withColumn("avg_order_value", ratio("revenue", "orders"))
        .withColumn("revenue_change_pct", ratio(F.col("revenue") - F.col("previous_revenue"), "previous_revenue") * 100)
        .withColumn("orders_change_pct", ratio(F.col("orders") - F.col("previous_orders"), "previous_orders") * 100)
    )
    return conform(
        out,
        "period_start date, customer_segment string, revenue decimal(22,2), orders bigint, customers bigint, "
        "avg_order_value double, previous_revenue decimal(22,2), previous_orders bigint, "
        "revenue_change_pct double, orders_change_pct double",
    )


def _complete_periods(spark: SparkSession, granularity: str, timeframe: int, as_of: str) -> DataFrame:
    """Start dates of the complete periods of the trailing timeframe ending before as_of."""
    asof_date = F.to_date(ts_literal(as_of))
    asof_ts = ts_literal(as_of)
    base = spark.range(1)
    if granularity == "month":
        hi = F.add_months(F.trunc(asof_date, "month"), -1)
        lo = F.add_months(F.trunc(asof_date, "month"), -timeframe)
        return base.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
    lo = F.add_months(asof_date, -timeframe)
    if granularity == "day":
        hi = F.date_sub(F.to_date(asof_ts - F.expr("INTERVAL 1 MICROSECOND")), 0)
        days = base.select(F.explode(F.sequence(lo, F.date_sub(asof_date, 1))).alias("period_start"))
        return days.where(F.col("period_start") <= hi)
    if granularity == "week":
        first = F.date_add(F.trunc(F.date_sub(lo, 1), "week"), 7)
        last = F.date_sub(F.trunc(asof_date, "week"), 7)
        seq = F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
        return base.select(F.explode(F.when(first <= last, seq).otherwise(F.array())).alias("period_start"))
    raise ValueError("granularity must be day, week or month")


def trend_analysis(
    spark: SparkSession, source, granularity: str = "month", timeframe: int = 12, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Zero-filled live revenue series with a 3-period moving mean and a least-squares trend line."""
    t = load_tables(spark, source)
    periods = _complete_periods(spark, granularity, timeframe, as_of)
    o = t.live_orders("order_date", "total_amount")
    vals = o.groupBy(period_start("order_date", granularity).alias("period_start")).agg(
        F.sum("total_amount").alias("v")
    )
    s = periods.join(vals, "period_start", "left").withColumn("value", F.coalesce("v", F.lit(0)))
    whole = Window.orderBy("period_start")
    s = s.withColumn("i", (F.row_number().over(whole) - 1).cast("double"))
    every = Window.partitionBy(F.lit(1))
    y = F.col("value").cast("double")
    out = (
        s.withColumn("moving_avg_3", F.avg(y).over(whole.rowsBetween(-2, 0)))
        .withColumn("_b", F.regr_slope(y, F.col("i")).over(every))
        .withColumn("_a", F.regr_intercept(y, F.col("i")).over(every))
        .withColumn("trend_value", F.col("_a") + F.coalesce(F.col("_b"), F.lit(0.0)) * F.col("i"))
    )
    return conform(out, "period_start date, value decimal(22,2), moving_avg_3 double, trend_value double")


def comparative_analysis(spark: SparkSession, source, dimension: str = "region", top_n: int = 10) -> DataFrame:
    """Groups of one dimension ranked on live revenue, with share of the total.

    Dimensions: ``region`` (store region), ``store`` (store name), ``segment``
    (customer segment) and ``category`` (category name; revenue is line
    revenue there, order revenue elsewhere).
    """
    t = load_tables(spark, source)
    if dimension == "category":
        j = t.order_cols(live=True).join(t.lines.select("order_id", "product_id", "line_total"), "order_id")
        g = j.join(t.dim("products", "product_id", "category_id"), "product_id", "left").join(
            t.dim("categories", "category_id", F.col("name").alias("group_value")), "category_id", "left"
        )
        agg = g.groupBy("group_value").agg(
            F.sum("line_total").alias("revenue"), F.count_distinct("order_id").alias("orders")
        )
    else:
        o = t.live_orders("customer_id", "store_id", "total_amount")
        if dimension in ("region", "store"):
            key = "region" if dimension == "region" else "name"
            per = o.groupBy("store_id").agg(F.sum("total_amount").alias("r"), F.count(F.lit(1)).alias("n"))
            g = per.join(t.dim("stores", "store_id", F.col(key).alias("group_value")), "store_id", "left")
        elif dimension == "segment":
            per = o.groupBy("customer_id").agg(F.sum("total_amount").alias("r"), F.count(F.lit(1)).alias("n"))
            g = per.join(t.customers.select("customer_id", F.col("customer_segment").alias("group_value")), "customer_id", "left")
        else:
            raise ValueError("dimension must be region, store, segment or category")
        agg = g.groupBy("group_value").agg(F.sum("r").alias("revenue"), F.sum("n").alias("orders"))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    order = [F.col("revenue").desc_nulls_last(), F.col("group_value").asc_nulls_last()]
    out = (
        agg.withColumn("share", ratio("revenue", total))
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .where(F.col("rank") <= top_n)
    )
    return conform(out, "rank int, group_value string, revenue decimal(22,2), orders bigint, share double")


def _monthly_live_revenue(t: Tables) -> DataFrame:
    return t.live_orders("order_date", "total_amount").groupBy(month_start("order_date").alias("month")).agg(
        F.sum("total_amount").alias("revenue")
    )


def forecast_model(
    spark: SparkSession, source, horizon: int = 3, confidence: float = 0.95, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Monthly live revenue forecast from a least-squares trend with a normal prediction interval.

    History runs from the first month with a live order to the last complete
    month before ``as_of``, zero-filled; at least three months are needed.
    """
    t = load_tables(spark, source)
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    monthly = _monthly_live_revenue(t)
    last = F.add_months(F.trunc(F.to_date(ts_literal(as_of)), "month"), -1)
    bounds = monthly.agg(F.min("month").alias("lo")).withColumn("hi", last)
    months = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.posexplode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("x", "month")
    )
    s = months.join(monthly, "month", "left").select(
        "month", F.col("x").cast("double").alias("x"), F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("y")
    )
    st = s.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("xm"), F.avg("y").alias("ym"),
        F.max("month").alias("last_month"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
    ).where(F.col("n") >= 3)
    b = F.col("sxy") / F.col("sxx")
    fit = st.withColumn("b", b).withColumn("a", F.col("ym") - F.col("b") * F.col("xm")).withColumn(
        "s", F.sqrt(F.greatest(F.lit(0.0), (F.col("syy") - F.col("b") * F.col("sxy")) / (F.col("n") - 2)))
    )
    fut = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("h"))
    x = F.col("n") - 1 + F.col("h")
    half = F.lit(z) * F.col("s") * F.sqrt(1 + 1 / F.col("n") + (x - F.col("xm")) ** 2 / F.col("sxx"))
    out = (
        fut.withColumn("month", F.add_months("last_month", F.col("h")))
        .withColumn("forecast", F.col("a") + F.col("b") * x)
        .withColumn("lower", F.col("forecast") - half)
        .withColumn("upper", F.col("forecast") + half)
    )
    return conform(out, "month date, forecast double, lower double, upper double")


def cohort_analysis(spark: SparkSession, source, periods_back: int = 12, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cohorts by month of first live order: size, active customers, retention and revenue per month offset."""
    t = load_tables(spark, source)
    asof_month = F.trunc(F.to_date(ts_literal(as_of)), "month")
    per = t.live_orders("customer_id", "order_date", "total_amount").groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.sum("total_amount").alias("rev"))
    first = per.groupBy("customer_id").agg(F.min("month").alias("cohort_month")).where(
        (F.col("cohort_month") >= F.add_months(asof_month, -periods_back)) & (F.col("cohort_month") < asof_month)
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.months_between(F.add_months(asof_month, -1), "cohort_month").cast("int"))
        ).alias("offset"),
    )
    act = (
        per.join(first, "customer_id")
        .withColumn("offset", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "offset")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("rev").alias("revenue"))
    )
    out = (
        grid.join(act, ["cohort_month", "offset"], "left")
        .fillna(0, ["active_customers"])
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)))
        .withColumn("retention", ratio("active_customers", "cohort_size"))
    )
    return conform(
        out,
        "cohort_month date, offset int, cohort_size bigint, active_customers bigint, retention double, "
        "revenue decimal(22,2)",
    )


def revenue_growth(spark: SparkSession, source) -> DataFrame:
    """Live monthly revenue with month-on-month and true year-on-year growth in percent."""
    t = load_tables(spark, source)
    m = _monthly_live_revenue(t)
    pm = m.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("previous_month_revenue"))
    py = m.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("previous_year_revenue"))
    out = (
        m.join(pm, "month", "left").join(py, "month", "left")
        .withColumn("mom_growth_pct", ratio(F.col("revenue") - F.col("previous_month_revenue"), "previous_month_revenue") * 100)
        .withColumn("yoy_growth_pct", ratio(F.col("revenue") - F.col("previous_year_revenue"), "previous_year_revenue") * 100)
    )
    return conform(
        out,
        "month date, revenue decimal(22,2), previous_month_revenue decimal(22,2), mom_growth_pct double, "
        "previous_year_revenue decimal(22,2), yoy_growth_pct double",
    )


def regional_revenue_growth(spark: SparkSession, source, period: str = "quarter") -> DataFrame:
    """Live revenue per store region and period, with growth over the period before and the same period a year earlier.

    Orders are summed per store before they meet the stores; those of unknown
    stores form a group without a region.
    """
    if period not in ("month", "quarter", "year"):
        raise ValueError("period must be month, quarter or year")
    t = load_tables(spark, source)
    per_store = t.live_orders("store_id", "order_date", "total_amount").groupBy(
        "store_id", period_start("order_date", period).alias("period_start")
    ).agg(F.sum("total_amount").alias("revenue"))
    sums = per_store.join(t.dim("stores", "store_id", "region"), "store_id", "left").groupBy("region", "period_start").agg(
        F.sum("revenue").alias("revenue")
    )
    out = sums
    for comparison in ("previous", "year"):
        earlier = sums.select(
            F.col("region").alias("_region"), _shift(period, comparison)(F.col("period_start")).alias("_start"),
            F.col("revenue").alias(f"{comparison}_revenue"),
        )
        same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("period_start") == F.col("_start"))
        out = out.join(earlier, same, "left").drop("_region", "_start").withColumn(
            f"{comparison}_growth_pct",
            ratio(F.col("revenue") - F.col(f"{comparison}_revenue"), f"{comparison}_revenue") * 100,
        )
    out = out.withColumnsRenamed({"year_revenue": "previous_year_revenue", "year_growth_pct": "yoy_growth_pct",
                                  "previous_growth_pct": "growth_pct"})
    return conform(
        out,
        "region string, period_start date, revenue decimal(22,2), previous_revenue decimal(22,2), growth_pct double, "
        "previous_year_revenue decimal(22,2), yoy_growth_pct double",
    )


def customer_acquisition_cost(spark: SparkSession, source) -> DataFrame:
    """Marketing spend per customer registered in the same month."""
    t = load_tables(spark, source)
    new = t.customers.groupBy(F.trunc("registration_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    out = (
        t.raw("marketing_spend").select("month", F.col("amount").alias("spend"))
        .join(new, "month", "left")
        .fillna(0, ["new_customers"])
        .withColumn("cac", ratio("spend", "new_customers"))
    )
    return conform(out, "month date, spend decimal(12,2), new_customers bigint, cac double")


def _trailing_cogs(t: Tables, as_of: str) -> DataFrame:
    """Per product: Σ quantity over live lines of the 12 calendar months before as_of."""
    asof = ts_literal(as_of)
    since = F.add_months(F.to_date(asof), -12).cast("timestamp_ntz")
    o = t.live_orders("order_date").where((F.col("order_date") >= since) & (F.col("order_date") < asof))
    return o.join(t.lines.select("order_id", "product_id", "quantity"), "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("q")
    )


def inventory_turnover(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per category: trailing 12-month cost of goods sold over the current stock value."""
    t = load_tables(spark, source)
    p = t.dim("products", "product_id", "category_id", "cost", "stock_quantity")
    cogs = _trailing_cogs(t, as_of).join(p, "product_id").groupBy("category_id").agg(
        F.sum(F.col("q").cast("decimal(20,0)") * F.col("cost")).alias("cogs")
    )
    stock = t.products.groupBy("category_id").agg(
        F.sum(F.col("stock_quantity").cast("decimal(10,0)") * F.col("cost")).alias("stock_value")
    )
    out = (
        t.categories.select("category_id", F.col("name").alias("category_name"))
        .join(cogs, "category_id", "left")
        .join(stock, "category_id", "left")
        .withColumn("cogs", F.coalesce("cogs", F.lit(0)))
        .withColumn("stock_value", F.coalesce("stock_value", F.lit(0)))
        .withColumn("turnover", ratio("cogs", "stock_value"))
    )
    return conform(
        out, "category_id bigint, category_name string, cogs decimal(24,2), stock_value decimal(24,2), turnover double"
    )


#: KPI targets; acquisition cost is better when lower.
KPI_TARGETS = {
    "revenue_growth": 15.0,
    "acquisition_cost": 25.0,
    "average_order_value": 85.0,
    "customer_lifetime_value": 500.0,
    "inventory_turnover": 12.0,
}


def kpi_scorecard(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Five business KPIs against their targets, for the last complete month before ``as_of``."""
    t = load_tables(spark, source)
    m_start = F.add_months(F.trunc(F.to_date(ts_literal(as_of)), "month"), -1)
    since, split, until = (F.add_months(m_start, n).cast("timestamp_ntz") for n in (-1, 0, 1))
    when = F.col("order_date")
    growth = t.live_orders("order_date", "total_amount").where((when >= since) & (when < until)).agg(
        F.sum(F.when(when >= split, F.col("total_amount"))).alias("cur"),
        F.sum(F.when(when < split, F.col("total_amount"))).alias("prev"),
    ).select(
        F.lit("revenue_growth").alias("kpi"),
        (ratio(F.col("cur") - F.col("prev"), "prev") * 100).alias("value"),
    )
    spend = t.raw("marketing_spend").where(F.col("month") == m_start).agg(F.max("amount").alias("spend"))
    new = t.customers.where(F.trunc("registration_date", "month") == m_start).agg(F.count(F.lit(1)).alias("new"))
    cac = one_row(spark, spend, new).select(F.lit("acquisition_cost").alias("kpi"), ratio("spend", "new").alias("value"))
    rev = t.lines.agg(F.sum("line_total").alias("rev"))
    ords = t.order_cols("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers")
    )
    base = one_row(spark, rev, ords).withColumn("aov", ratio("rev", "orders"))
    aov = base.select(F.lit("average_order_value").alias("kpi"), F.col("aov").alias("value"))
    clv = base.select(
        F.lit("customer_lifetime_value").alias("kpi"),
        (ratio("orders", "buyers") * F.col("aov") * 24 / 12).alias("value"),
    )
    p = t.dim("products", "product_id", "cost")
    cogs = _trailing_cogs(t, as_of).join(p, "product_id").agg(
        F.sum(F.col("q").cast("decimal(20,0)") * F.col("cost")).alias("cogs")
    )
    stock = t.products.agg(F.sum(F.col("stock_quantity").cast("decimal(10,0)") * F.col("cost")).alias("sv"))
    turn = one_row(spark, cogs, stock).select(
        F.lit("inventory_turnover").alias("kpi"), ratio(F.coalesce("cogs", F.lit(0)), "sv").alias("value")
    )
    rows = growth.unionByName(cac).unionByName(aov).unionByName(clv).unionByName(turn)
    targets = F.create_map(*[F.lit(x) for kv in KPI_TARGETS.items() for x in kv])
    out = rows.withColumn("target", targets[F.col("kpi")]).withColumn(
        "met",
        F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("kpi") == "acquisition_cost", F.col("value") <= F.col("target"))
        .otherwise(F.col("value") >= F.col("target")),
    )
    return conform(out, "kpi string, value double, target double, met boolean")


def seasonal_profile(spark: SparkSession, source) -> DataFrame:
    """Per category: trend direction, volatility and month-of-year seasonal index of live line revenue."""
    t = load_tables(spark, source)
    o = t.live_orders("order_date")
    rng = o.agg(F.min(month_start("order_date")).alias("lo"), F.max(month_start("order_date")).alias("hi"))
    months = rng.select(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")).alias("months"))
    j = o.join(t.lines.select("order_id", "product_id", "line_total"), "order_id").join(
        t.dim("products", "product_id", "category_id"), "product_id"
    ).join(t.dim("categories", "category_id"), "category_id", "left_semi")
    by_month = j.groupBy("category_id", month_start("order_date").alias("month")).agg(
        F.sum("line_total").alias("rev")
    )
    cats = by_month.select("category_id").distinct()
    # Each category gets the month list as a value and explodes it: a grid without a join.
    grid = attach_row(cats, months).select("category_id", F.posexplode("months").alias("idx", "month"))
    grid = grid.join(by_month, ["category_id", "month"], "left").withColumn(
        "y", F.coalesce(F.col("rev").cast("double"), F.lit(0.0))
    )
    stats = grid.groupBy("category_id").agg(
        F.regr_slope("y", F.col("idx").cast("double")).alias("slope"),
        F.stddev_samp("y").alias("_sd"),
        F.avg("y").alias("_mean"),
    )
    stats = stats.withColumn(
        "direction", F.when(F.col("slope") > 0, "up").when(F.col("slope") < 0, "down").otherwise("flat")
    ).withColumn("volatility", F.when(F.col("_mean") != 0, F.col("_sd") / F.col("_mean")))
    moy = grid.groupBy("category_id", F.month("month").alias("month_of_year")).agg(F.avg("y").alias("_m"))
    out = moy.join(stats, "category_id").withColumn(
        "seasonal_index", F.when(F.col("_mean") != 0, F.col("_m") / F.col("_mean"))
    )
    return conform(
        out,
        "category_id bigint, month_of_year int, seasonal_index double, slope double, direction string, volatility double",
    )


def segment_contribution(spark: SparkSession, source) -> DataFrame:
    """Margin per customer segment with shares of customers and of live line revenue.

    Live lines are priced and costed, reduced to one row per customer, and only
    then joined to customers.
    """
    t = load_tables(spark, source)
    o = t.live_orders("customer_id")
    j = o.join(t.lines.select("order_id", "product_id", "quantity", "line_total"), "order_id").join(
        t.dim("products", "product_id", "cost"), "product_id"
    )
    per = j.groupBy("customer_id").agg(
        F.sum("line_total").alias("rev"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("cost")).alias("cst"),
    )
    c = t.customers.select("customer_id", "customer_segment")
    seg = c.join(per, "customer_id", "left").groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("rev"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("cst"), F.lit(0)).alias("cost"),
    )
    every = Window.partitionBy(F.lit(1))
    out = (
        seg.withColumn("margin", F.col("revenue") - F.col("cost"))
        .withColumn("customer_share", ratio("customers", F.sum("customers").over(every)))
        .withColumn("revenue_share", ratio("revenue", F.sum("revenue").over(every)))
    )
    return conform(
        out,
        "customer_segment string, customers bigint, revenue decimal(22,2), cost decimal(24,2), "
        "margin decimal(24,2), customer_share double, revenue_share double",
    )


def weekly_live_revenue(orders: DataFrame) -> DataFrame:
    """Live revenue per Monday week of order_date (orders already one row per order_id)."""
    return orders.where(F.col("status") != "Cancelled").groupBy(week_start("order_date").alias("week_start")).agg(
        F.sum("total_amount").alias("weekly_revenue")
    )


def revenue_drop_alerts(weekly: DataFrame, bounds: DataFrame, ratio_: float = 0.9) -> DataFrame:
    """Zero-filled weeks between ``bounds``' ``first`` and ``last`` compared with the week before.

    ``bounds`` is a one-row DataFrame, so the week list is made on the
    executors. One row per week except the first; ``alert`` when revenue is
    below ``ratio_`` × the previous week's.
    """
    weeks = bounds.select(
        F.explode(
            F.when(
                F.col("first") <= F.col("last"), F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))
            ).otherwise(F.array().cast("array<date>"))
        ).alias("week_start")
    )
    filled = weeks.join(weekly, "week_start", "left").withColumn(
        "weekly_revenue", F.coalesce("weekly_revenue", F.lit(0)).cast("decimal(22,2)")
    )
    prev = filled.select(
        F.date_add("week_start", 7).alias("week_start"), F.col("weekly_revenue").alias("previous_week_revenue")
    )
    out = (
        filled.join(prev, "week_start")
        .withColumn("alert", F.col("weekly_revenue") < F.lit(Decimal(str(ratio_))) * F.col("previous_week_revenue"))
        .withColumn("severity", F.when(F.col("alert"), F.lit("high")))
    )
    return conform(
        out,
        "week_start date, weekly_revenue decimal(22,2), previous_week_revenue decimal(22,2), alert boolean, severity string",
    )


def alert_revenue_drop(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, ratio_: float = 0.9) -> DataFrame:
    """High-severity flag on each complete week whose live revenue drops below 90% of the week before.

    Weeks run from the week of the first live order to the last week ending
    on or before ``as_of``; weeks without orders count 0.
    """
    t = load_tables(spark, source)
    o = t.order_cols("order_date", "status", "total_amount")
    weekly = weekly_live_revenue(o)
    last = F.date_sub(F.trunc(F.to_date(ts_literal(as_of)), "week"), 7)
    bounds = weekly.agg(F.min("week_start").alias("first")).withColumn("last", last)
    return revenue_drop_alerts(weekly, bounds, ratio_)


def alert_customer_churn(
    spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, ratio_: float = 0.95, baseline: str = "nested"
) -> DataFrame:
    """Medium-severity churn alert when 30-day actives fall below 95% of 60-day actives.

    ``baseline="nested"`` (default) compares with all actives of the last 60
    days, which contain the last 30; ``baseline="previous_30d"`` compares
    with the actives of the 30 days before them instead (reported in the
    ``active_customers_60d`` column).
    """
    if baseline not in ("nested", "previous_30d"):
        raise ValueError("baseline must be 'nested' or 'previous_30d'")
    t = load_tables(spark, source)
    asof = ts_literal(as_of)
    o = t.live_orders("customer_id", "order_date").where(
        (F.col("order_date") >= asof - F.expr("INTERVAL 60 DAYS")) & (F.col("order_date") < asof)
    )
    in30 = F.col("order_date") >= asof - F.expr("INTERVAL 30 DAYS")
    base = F.col("customer_id") if baseline == "nested" else F.when(~in30, F.col("customer_id"))
    out = o.agg(
        F.count_distinct(F.when(in30, F.col("customer_id"))).alias("active_customers_30d"),
        F.count_distinct(base).alias("active_customers_60d"),
    ).withColumn("as_of", asof)
    out = out.withColumn(
        "alert", F.col("active_customers_30d") < F.lit(Decimal(str(ratio_))) * F.col("active_customers_60d")
    ).withColumn("severity", F.when(F.col("alert"), F.lit("medium")))
    return conform(
        out,
        "as_of timestamp_ntz, active_customers_30d bigint, active_customers_60d bigint, alert boolean, severity string",
    )


def churn_alert_previous_window(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, ratio_: float = 0.95) -> DataFrame:
    """Churn alert that compares the last 30 days with the 30 days before, so one window never holds the other."""
    found = alert_customer_churn(spark, source, as_of, ratio_, baseline="previous_30d")
    return found.withColumnRenamed("active_customers_60d", "active_customers_previous_30d")


#: The largest number of rows an ad-hoc query may return.
SQL_ROW_CAP = 10_000


def sql_query(spark: SparkSession, source, query: str | None = None, limit: int = 100) -> DataFrame:
    """Run ad-hoc SQL over the registered tables and views, capped at ``limit`` rows (at most 10,000).

    The default query lists order counts and revenue per status.
    """
    from comptoir.plans.views import register_views

    register_views(spark, source)
    q = query or (
        "SELECT status, count(*) AS orders, sum(total_amount) AS revenue "
        "FROM retail_orders GROUP BY status ORDER BY status"
    )
    return spark.sql(q).limit(min(int(limit), SQL_ROW_CAP))


# Reference SQL (DuckDB) for the tests: each states what its analysis returns with default parameters.
KPI_DASHBOARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
g AS (SELECT date_trunc('month', order_date)::DATE AS period_start, NULL::VARCHAR AS customer_segment,
             sum(total_amount) AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers FROM o GROUP BY 1)
SELECT g.*, g.revenue::DOUBLE / g.orders AS avg_order_value, p.revenue AS previous_revenue, p.orders AS previous_orders,
       (g.revenue - p.revenue)::DOUBLE / p.revenue * 100 AS revenue_change_pct,
       (g.orders - p.orders)::DOUBLE / p.orders * 100 AS orders_change_pct
FROM g LEFT JOIN g p ON p.period_start = g.period_start - INTERVAL 1 MONTH
"""

TREND_ANALYSIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
m AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS period_start),
v AS (SELECT date_trunc('month', order_date)::DATE AS period_start, sum(total_amount) AS v FROM o GROUP BY 1),
s AS (SELECT m.period_start, coalesce(v.v, 0) AS value, (row_number() OVER (ORDER BY m.period_start) - 1)::DOUBLE AS i
      FROM m LEFT JOIN v USING (period_start))
SELECT period_start, value, avg(value::DOUBLE) OVER (ORDER BY period_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       regr_intercept(value::DOUBLE, i) OVER () + regr_slope(value::DOUBLE, i) OVER () * i AS trend_value
FROM s
"""

COMPARATIVE_ANALYSIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
g AS (SELECT s.region AS group_value, sum(o.total_amount) AS revenue, count(*) AS orders
      FROM o LEFT JOIN stores s ON s.store_id = o.store_id GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, group_value NULLS LAST)::INT AS rank, group_value, revenue,
             orders, revenue::DOUBLE / sum(revenue) OVER () AS share FROM g)
SELECT * FROM r WHERE rank <= 10
"""

COHORT_ANALYSIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
pm AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS rev FROM o GROUP BY ALL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM pm GROUP BY 1
      HAVING min(month) >= DATE '2025-01-01' AND min(month) < DATE '2026-01-01'),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-12-01')))::INT AS "offset"
         FROM sz),
act AS (SELECT f.cohort_month, date_diff('month', f.cohort_month, pm.month)::INT AS "offset", count(*) AS active_customers,
               sum(pm.rev) AS revenue FROM pm JOIN f USING (customer_id) GROUP BY ALL)
SELECT g.cohort_month, g."offset", g.cohort_size, coalesce(a.active_customers, 0) AS active_customers,
       coalesce(a.active_customers, 0)::DOUBLE / g.cohort_size AS retention, coalesce(a.revenue, 0) AS revenue
FROM grid g LEFT JOIN act a USING (cohort_month, "offset")
"""

REVENUE_GROWTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS revenue FROM o GROUP BY 1)
SELECT m.month, m.revenue, pm.revenue AS previous_month_revenue,
       (m.revenue - pm.revenue)::DOUBLE / nullif(pm.revenue, 0) * 100 AS mom_growth_pct,
       py.revenue AS previous_year_revenue, (m.revenue - py.revenue)::DOUBLE / nullif(py.revenue, 0) * 100 AS yoy_growth_pct
FROM m LEFT JOIN m pm ON pm.month = m.month - INTERVAL 1 MONTH LEFT JOIN m py ON py.month = m.month - INTERVAL 12 MONTH
"""

REGIONAL_REVENUE_GROWTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
g AS (SELECT s.region, date_trunc('quarter', o.order_date)::DATE AS period_start, sum(o.total_amount) AS revenue
      FROM o LEFT JOIN stores s ON s.store_id = o.store_id GROUP BY ALL)
SELECT g.region, g.period_start, g.revenue, p.revenue AS previous_revenue,
       (g.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) * 100 AS growth_pct, y.revenue AS previous_year_revenue,
       (g.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0) * 100 AS yoy_growth_pct
FROM g LEFT JOIN g p ON p.region IS NOT DISTINCT FROM g.region AND p.period_start = g.period_start - INTERVAL 3 MONTH
       LEFT JOIN g y ON y.region IS NOT DISTINCT FROM g.region AND y.period_start = g.period_start - INTERVAL 12 MONTH
"""

CUSTOMER_ACQUISITION_COST_SQL = """
SELECT s.month, s.amount AS spend, count(c.customer_id) AS new_customers,
       s.amount::DOUBLE / nullif(count(c.customer_id), 0) AS cac
FROM marketing_spend s LEFT JOIN customers c ON date_trunc('month', c.registration_date)::DATE = s.month
GROUP BY s.month, s.amount
"""

INVENTORY_TURNOVER_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'), l AS (SELECT DISTINCT * FROM order_lines),
cg AS (SELECT p.category_id, sum(l.quantity * p.cost) AS cogs FROM l JOIN o ON o.order_id = l.order_id
       JOIN products p ON p.product_id = l.product_id
       WHERE o.order_date >= TIMESTAMP '2025-01-01' AND o.order_date < TIMESTAMP '2026-01-01' GROUP BY 1),
sv AS (SELECT category_id, sum(stock_quantity * cost) AS stock_value FROM products GROUP BY 1)
SELECT c.category_id, c.name AS category_name, coalesce(cg.cogs, 0) AS cogs, coalesce(sv.stock_value, 0) AS stock_value,
       coalesce(cg.cogs, 0)::DOUBLE / nullif(coalesce(sv.stock_value, 0), 0) AS turnover
FROM categories c LEFT JOIN cg USING (category_id) LEFT JOIN sv USING (category_id)
"""

SEGMENT_CONTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total FROM order_lines),
s AS (SELECT c.customer_segment, sum(l.line_total) AS revenue, sum(l.quantity * p.cost) AS cost
      FROM l JOIN o ON o.order_id = l.order_id JOIN customers c ON c.customer_id = o.customer_id
      JOIN products p ON p.product_id = l.product_id GROUP BY 1),
n AS (SELECT customer_segment, count(*) AS customers FROM customers GROUP BY 1)
SELECT n.customer_segment, n.customers, coalesce(s.revenue, 0) AS revenue, coalesce(s.cost, 0) AS cost,
       coalesce(s.revenue, 0) - coalesce(s.cost, 0) AS margin, n.customers::DOUBLE / sum(n.customers) OVER () AS customer_share,
       coalesce(s.revenue, 0)::DOUBLE / sum(coalesce(s.revenue, 0)) OVER () AS revenue_share
FROM n LEFT JOIN s ON s.customer_segment IS NOT DISTINCT FROM n.customer_segment
"""

ALERT_REVENUE_DROP_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
w AS (SELECT date_trunc('week', order_date)::DATE AS week_start, sum(total_amount) AS rev FROM o GROUP BY 1),
weeks AS (SELECT unnest(generate_series((SELECT min(week_start) FROM w), date_trunc('week', DATE '2026-01-01')::DATE - 7,
                 INTERVAL 7 DAY))::DATE AS week_start),
f AS (SELECT weeks.week_start, coalesce(w.rev, 0) AS weekly_revenue FROM weeks LEFT JOIN w USING (week_start))
SELECT f.week_start, f.weekly_revenue, p.weekly_revenue AS previous_week_revenue,
       f.weekly_revenue < 0.9 * p.weekly_revenue AS alert,
       CASE WHEN f.weekly_revenue < 0.9 * p.weekly_revenue THEN 'high' END AS severity
FROM f JOIN f p ON p.week_start = f.week_start - 7
"""

ALERT_CUSTOMER_CHURN_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'
           AND order_date >= TIMESTAMP '2026-01-01' - INTERVAL 60 DAY AND order_date < TIMESTAMP '2026-01-01')
SELECT TIMESTAMP '2026-01-01' AS as_of,
       count(DISTINCT CASE WHEN order_date >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY THEN customer_id END) AS active_customers_30d,
       count(DISTINCT customer_id) AS active_customers_60d,
       count(DISTINCT CASE WHEN order_date >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY THEN customer_id END)
         < 0.95 * count(DISTINCT customer_id) AS alert,
       CASE WHEN count(DISTINCT CASE WHEN order_date >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY THEN customer_id END)
         < 0.95 * count(DISTINCT customer_id) THEN 'medium' END AS severity
FROM o
"""

FORECAST_MODEL_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount) AS revenue FROM o GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM m), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
s AS (SELECT months.month, (row_number() OVER (ORDER BY months.month) - 1)::DOUBLE AS x,
             coalesce(m.revenue, 0)::DOUBLE AS y FROM months LEFT JOIN m USING (month)),
f AS (SELECT count(*) AS n, avg(x) AS xm, avg(y) AS ym, max(month) AS last_month, regr_sxx(y, x) AS sxx,
             regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM s),
g AS (SELECT *, sxy / sxx AS b, ym - (sxy / sxx) * xm AS a,
             sqrt(greatest(0, (syy - (sxy / sxx) * sxy) / (n - 2))) AS sd FROM f WHERE n >= 3),
h AS (SELECT g.*, unnest(range(1, 4)) AS h FROM g)
SELECT (last_month + INTERVAL (h) MONTH)::DATE AS month, a + b * (n - 1 + h) AS forecast,
       a + b * (n - 1 + h) - 1.959963984540054 * sd * sqrt(1 + 1 / n + power(n - 1 + h - xm, 2) / sxx) AS lower,
       a + b * (n - 1 + h) + 1.959963984540054 * sd * sqrt(1 + 1 / n + power(n - 1 + h - xm, 2) / sxx) AS upper
FROM h
"""

SEASONAL_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total FROM order_lines),
m AS (SELECT p.category_id, date_trunc('month', o.order_date)::DATE AS month, sum(l.line_total) AS rev
      FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
      JOIN categories c ON c.category_id = p.category_id GROUP BY ALL),
months AS (SELECT unnest(generate_series((SELECT min(date_trunc('month', order_date))::DATE FROM o),
                                         (SELECT max(date_trunc('month', order_date))::DATE FROM o), INTERVAL 1 MONTH))::DATE AS month),
idx AS (SELECT month, (row_number() OVER (ORDER BY month) - 1)::DOUBLE AS i FROM months),
grid AS (SELECT c.category_id, idx.month, idx.i, coalesce(m.rev, 0)::DOUBLE AS y
         FROM (SELECT DISTINCT category_id FROM m) c CROSS JOIN idx LEFT JOIN m USING (category_id, month)),
st AS (SELECT category_id, regr_slope(y, i) AS slope, stddev_samp(y) AS sd, avg(y) AS mu FROM grid GROUP BY 1),
moy AS (SELECT category_id, month(month)::INT AS month_of_year, avg(y) AS mm FROM grid GROUP BY 1, 2)
SELECT moy.category_id, moy.month_of_year, CASE WHEN st.mu <> 0 THEN moy.mm / st.mu END AS seasonal_index, st.slope,
       CASE WHEN st.slope > 0 THEN 'up' WHEN st.slope < 0 THEN 'down' ELSE 'flat' END AS direction,
       CASE WHEN st.mu <> 0 THEN st.sd / st.mu END AS volatility
FROM moy JOIN st USING (category_id)
"""

KPI_SCORECARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
lo AS (SELECT * FROM o WHERE status <> 'Cancelled'),
l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total FROM order_lines),
cur AS (SELECT sum(total_amount) AS v FROM lo WHERE date_trunc('month', order_date) = DATE '2025-12-01'),
prev AS (SELECT sum(total_amount) AS v FROM lo WHERE date_trunc('month', order_date) = DATE '2025-11-01'),
base AS (SELECT (SELECT sum(line_total) FROM l) AS rev, (SELECT count(DISTINCT order_id) FROM o) AS orders,
                (SELECT count(DISTINCT customer_id) FROM o) AS buyers),
cogs AS (SELECT sum(l.quantity * p.cost) AS v FROM l JOIN lo ON lo.order_id = l.order_id JOIN products p USING (product_id)
         WHERE lo.order_date >= TIMESTAMP '2025-01-01' AND lo.order_date < TIMESTAMP '2026-01-01'),
rows AS (
  SELECT 'revenue_growth' AS kpi, (cur.v - prev.v)::DOUBLE / nullif(prev.v, 0) * 100 AS value, 15.0 AS target FROM cur, prev
  UNION ALL SELECT 'acquisition_cost',
    (SELECT max(amount) FROM marketing_spend WHERE month = DATE '2025-12-01')::DOUBLE
      / nullif((SELECT count(*) FROM customers WHERE date_trunc('month', registration_date) = DATE '2025-12-01'), 0), 25.0
  UNION ALL SELECT 'average_order_value', rev::DOUBLE / nullif(orders, 0), 85.0 FROM base
  UNION ALL SELECT 'customer_lifetime_value', orders::DOUBLE / nullif(buyers, 0) * (rev::DOUBLE / nullif(orders, 0)) * 24 / 12,
    500.0 FROM base
  UNION ALL SELECT 'inventory_turnover', coalesce((SELECT v FROM cogs), 0)::DOUBLE
      / nullif((SELECT sum(stock_quantity * cost) FROM products), 0), 12.0)
SELECT kpi, value, target, CASE WHEN value IS NULL THEN NULL WHEN kpi = 'acquisition_cost' THEN value <= target
                                ELSE value >= target END AS met
FROM rows
"""

SQL_QUERY_SQL = """
SELECT status, count(*) AS orders, sum(total_amount) AS revenue FROM (SELECT DISTINCT * FROM retail_orders)
GROUP BY status ORDER BY status
"""

CHURN_ALERT_PREVIOUS_WINDOW_SQL = """
WITH a AS (
    SELECT count(DISTINCT customer_id) FILTER (order_date >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY) AS now,
           count(DISTINCT customer_id) FILTER (order_date < TIMESTAMP '2026-01-01' - INTERVAL 30 DAY) AS before
    FROM retail_orders WHERE status <> 'Cancelled'
      AND order_date >= TIMESTAMP '2026-01-01' - INTERVAL 60 DAY AND order_date < TIMESTAMP '2026-01-01')
SELECT TIMESTAMP '2026-01-01' AS as_of, now AS active_customers_30d, before AS active_customers_previous_30d,
       100 * now < 95 * before AS alert, CASE WHEN 100 * now < 95 * before THEN 'medium' END AS severity
FROM a
"""
