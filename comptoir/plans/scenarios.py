"""Worked business questions: parameterised detail queries over the tables.

Each takes explicit parameters (month, pattern, ``as_of`` instead of the wall
clock) and returns a lazy DataFrame. Filters on dates are ranges on the raw
``order_date`` column so they push down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import (
    attach_row,
    conform,
    days_between,
    full_name,
    mean,
    pct_rounded,
    ratio,
    strip,
    ts_literal,
)
from comptoir.plans.marts import live_order_lines
from comptoir.plans.views import (
    CUSTOMER_ANALYSIS_SQL,
    PRODUCT_SALES_SQL,
    customer_analysis,
    product_sales,
    store_performance,
)
from comptoir.session import ensure_checkpoint_dir
from comptoir.sources.tables import load_tables

DEFAULT_AS_OF = "2026-01-01"


def _numbered(df: DataFrame, order: list, n: int | None, name: str = "rank") -> DataFrame:
    ordered = df.orderBy(*order)
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def month_top_products(spark: SparkSession, source, month: str = "2024-03", n: int = 20) -> DataFrame:
    """The n products with the highest live line revenue in one calendar month."""
    t = load_tables(spark, source)
    start = F.lit(f"{month}-01").cast("date")
    lo = start.cast("timestamp_ntz")
    hi = F.add_months(start, 1).cast("timestamp_ntz")
    o = t.live_orders("order_date").where((F.col("order_date") >= lo) & (F.col("order_date") < hi))
    j = o.join(t.lines.select("order_id", "product_id", "quantity", "unit_price", "line_total"), "order_id")
    agg = j.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum("unit_price").alias("_ps"),
        F.count("unit_price").alias("_pn"),
    )
    agg = agg.join(
        t.dim("products", "product_id", F.col("name").alias("product_name"), "category_id", "brand", "cost"),
        "product_id",
    ).join(t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id")
    top = _numbered(agg, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], n)
    out = top.withColumn("avg_price", ratio("_ps", "_pn")).withColumn(
        "margin_pct", pct_rounded(F.col("_ps") - F.col("cost") * F.col("_pn").cast("decimal(20,0)"), "_ps")
    )
    return conform(
        out,
        "rank int, product_id bigint, product_name string, category_name string, brand string, "
        "orders bigint, units bigint, revenue decimal(22,2), avg_price double, margin_pct double",
    )


def lapsed_premium_customers(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Premium customers with live spend over 1,000 whose last live order is over two months old."""
    t = load_tables(spark, source)
    asof = ts_literal(as_of)
    per = t.live_orders("customer_id", "order_date", "total_amount").groupBy("customer_id").agg(
        F.sum("total_amount").alias("spend"),
        F.count(F.lit(1)).alias("orders"),
        F.max("order_date").alias("last_order"),
    )
    cutoff = F.add_months(F.to_date(asof), -2).cast("timestamp_ntz")
    per = per.where((F.col("spend") > 1000) & (F.col("last_order") < cutoff))
    c = t.customers.where(F.col("customer_segment") == "Premium").select(
        "customer_id", full_name().alias("customer_name"), "email", "city"
    )
    out = (
        per.join(c, "customer_id")
        .withColumn("idle_days", days_between("last_order", asof))
        .orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, email string, city string, spend decimal(22,2), "
        "orders bigint, last_order timestamp_ntz, idle_days int",
    )


def store_snapshot(spark: SparkSession, source, pattern: str = "%Paris%", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stores whose name matches a LIKE pattern, over the last three calendar months."""
    t = load_tables(spark, source)
    since = F.add_months(F.to_date(ts_literal(as_of)), -3).cast("timestamp_ntz")
    stores = t.dim("stores", "store_id", F.col("name").alias("store_name"), "surface_m2").where(
        F.col("store_name").like(pattern)
    )
    o = t.order_cols("customer_id", "store_id", "order_date", "total_amount").where(F.col("order_date") >= since)
    agg = o.join(stores.select("store_id"), "store_id", "left_semi").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue"),
        mean("total_amount").alias("avg_basket"),
    )
    out = agg.join(stores, "store_id").withColumn(
        "revenue_per_m2", F.when(F.col("surface_m2") != 0, ratio("revenue", "surface_m2"))
    )
    return conform(
        out,
        "store_id bigint, store_name string, orders bigint, customers bigint, revenue decimal(22,2), "
        "avg_basket double, revenue_per_m2 double",
    )


def store_peak_hours(spark: SparkSession, source, pattern: str = "%Paris%", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders, revenue and basket by hour of day over the last month for matching stores."""
    t = load_tables(spark, source)
    since = F.add_months(F.to_date(ts_literal(as_of)), -1).cast("timestamp_ntz")
    stores = t.dim("stores", "store_id", "name").where(F.col("name").like(pattern)).select("store_id")
    o = t.order_cols("store_id", "order_date", "total_amount").where(F.col("order_date") >= since)
    out = o.join(stores, "store_id", "left_semi").groupBy(F.hour("order_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("revenue"),
        mean("total_amount").alias("avg_basket"),
    )
    return conform(out, "hour int, orders bigint, revenue decimal(22,2), avg_basket double")


def stockout_risk(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, velocity: str = "per_line") -> DataFrame:
    """Products whose stock covers 14 days or less at the recent live velocity.

    ``velocity="per_line"`` (default) is the mean quantity per line over the
    last 30 days, the definition the question uses for daily sales;
    ``velocity="per_day"`` is units sold per calendar day over those 30 days.
    """
    if velocity not in ("per_line", "per_day"):
        raise ValueError("velocity must be 'per_line' or 'per_day'")
    t = load_tables(spark, source)
    asof = ts_literal(as_of)
    o = t.live_orders("order_date").where(F.col("order_date") >= asof - F.expr("INTERVAL 30 DAYS"))
    if velocity == "per_day":  # the 30 days that the units are divided by end at as_of
        o = o.where(F.col("order_date") < asof)
    agg = o.join(t.lines.select("order_id", "product_id", "quantity"), "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("_q"),
        (F.count("quantity") if velocity == "per_line" else F.lit(30).cast("bigint")).alias("_n"),
    )
    p = t.dim("products", "product_id", F.col("name").alias("product_name"), "stock_quantity")
    j = agg.join(p, "product_id").where(F.col("_q") > 0)
    # cover = stock / (q / n) = stock × n / q: whole numbers for the comparison, 13 decimals for order and rounding.
    stock, units = F.col("stock_quantity").cast("decimal(10,0)") * F.col("_n").cast("decimal(10,0)"), F.col("_q").cast("decimal(12,0)")
    out = (
        j.where(stock <= 14 * units)
        .withColumn("_cover", stock / units)
        .withColumn("velocity", F.round(F.col("_q").cast("decimal(20,0)") / F.col("_n").cast("decimal(20,0)"), 2).cast("double"))
        .withColumn("cover", F.round("_cover", 1).cast("double"))
        .orderBy(F.col("_cover").asc(), F.col("product_id").asc())
    )
    return conform(out, "product_id bigint, product_name string, stock_quantity int, velocity double, cover double")


def stockout_risk_per_day(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Products whose stock lasts 14 days or less at the units sold per calendar day, quiet days included."""
    return stockout_risk(spark, source, as_of, velocity="per_day")


def brand_profitability(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Delivered sales of the last six months by category and brand, for brands above 10,000."""
    t = load_tables(spark, source)
    since = F.add_months(F.to_date(ts_literal(as_of)), -6).cast("timestamp_ntz")
    o = t.order_cols("order_date", "status").where(
        (F.col("status") == "Delivered") & (F.col("order_date") >= since)
    )
    j = o.join(t.lines.select("order_id", "product_id", "quantity", "line_total"), "order_id").join(
        t.dim("products", "product_id", "category_id", "brand", "cost"), "product_id"
    ).join(t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id")
    agg = j.groupBy("category_id", "category_name", "brand").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("cost")).alias("cost"),
    )
    out = (
        agg.where(F.col("revenue") > 10_000)
        .withColumn("profit", F.col("revenue") - F.col("cost"))
        .withColumn("margin_pct", pct_rounded("profit", "revenue"))
        .orderBy(F.col("profit").desc(), F.col("category_id").asc(), F.col("brand").asc())
    )
    return conform(
        out,
        "category_id bigint, category_name string, brand string, orders bigint, units bigint, "
        "revenue decimal(22,2), cost decimal(24,2), profit decimal(24,2), margin_pct double",
    )


def current_best_sellers(spark: SparkSession, source, as_of: str = "2025-12-31") -> DataFrame:
    """Of the products sold live since the month of ``as_of`` began, the ten with the most lifetime units."""
    ps = product_sales(spark, source)
    since = F.trunc(F.to_date(ts_literal(as_of)), "month").cast("timestamp_ntz")
    top = _numbered(
        ps.where(F.col("last_sale_date") >= since),
        [F.col("total_quantity_sold").desc(), F.col("product_id").asc()],
        10,
    )
    out = top.withColumnRenamed("total_quantity_sold", "units").withColumnRenamed("total_revenue", "revenue")
    return conform(
        out, "rank int, product_id bigint, product_name string, brand string, units bigint, revenue decimal(22,2)"
    )


def stores_of_type(spark: SparkSession, source, store_type: str = "Flagship") -> DataFrame:
    """Store performance rows for one store type, by revenue."""
    sp = store_performance(spark, source).where(F.col("store_type") == F.lit(store_type))
    out = sp.withColumnRenamed("total_revenue", "revenue").withColumnRenamed(
        "unique_customers", "customers"
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("store_id").asc())
    return conform(
        out,
        "store_id bigint, store_name string, city string, revenue decimal(22,2), customers bigint, "
        "avg_order_value double, delivery_success_rate double",
    )


def vip_customers(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Premium customers whose spend, as the customer analysis view counts it, exceeds 5,000."""
    ca = customer_analysis(spark, source, as_of)
    out = ca.where((F.col("customer_segment") == "Premium") & (F.col("total_spent") > 5000)).orderBy(
        F.col("total_spent").desc(), F.col("customer_id").asc()
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, total_spent decimal(22,2), total_orders bigint, "
        "avg_order_value double, lifecycle_status string",
    )


def top_regions(spark: SparkSession, source, n: int = 3, months: int = 12, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The n store regions with the highest live line revenue over the trailing months."""
    t = load_tables(spark, source)
    asof = ts_literal(as_of)
    since = F.add_months(F.to_date(asof), -months).cast("timestamp_ntz")
    o = t.live_orders("store_id", "order_date").where((F.col("order_date") >= since) & (F.col("order_date") < asof))
    j = o.join(t.lines.select("order_id", "line_total"), "order_id").join(
        t.dim("stores", "store_id", "region"), "store_id"
    ).where(F.col("region").isNotNull())
    agg = j.groupBy("region").agg(F.sum("line_total").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    top = _numbered(agg, [F.col("revenue").desc_nulls_last(), F.col("region").asc()], n)
    return conform(top, "rank int, region string, revenue decimal(22,2), orders bigint")


def top_customer_profile(spark: SparkSession, source, recent: int = 5) -> DataFrame:
    """The single highest-spending customer with their most recent orders."""
    t = load_tables(spark, source)
    o = t.order_cols("customer_id", "order_date", "total_amount", "status")
    spend = o.groupBy("customer_id").agg(F.sum("total_amount").alias("spend"), F.count(F.lit(1)).alias("order_count"))
    spend = spend.join(
        t.customers.select("customer_id", full_name().alias("customer_name"), "city", "customer_segment"),
        "customer_id",
    )
    best = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(1)
    recent_orders = o.join(best.select("customer_id"), "customer_id", "left_semi")
    order = [F.col("order_date").desc(), F.col("order_id").desc()]
    rows = _numbered(recent_orders, order, recent, "recent_rank")
    out = rows.join(best, "customer_id")
    return conform(
        out,
        "recent_rank int, customer_id bigint, customer_name string, city string, customer_segment string, "
        "spend decimal(22,2), order_count bigint, order_id bigint, order_date timestamp_ntz, "
        "total_amount decimal(12,2), status string",
    )


def city_best_vs_national(spark: SparkSession, source, city: str = "Lyon") -> DataFrame:
    """A city's best customer with their region's revenue and its share of the national total."""
    t = load_tables(spark, source)
    per = t.order_cols("customer_id", "total_amount").groupBy("customer_id").agg(
        F.sum("total_amount").alias("spend")
    )
    cust = t.customers.select("customer_id", full_name().alias("customer_name"), "city", "region")
    per_c = per.join(cust, "customer_id")
    best = per_c.where(F.col("city") == F.lit(city)).orderBy(
        F.col("spend").desc(), F.col("customer_id").asc()
    ).limit(1)
    by_region = per_c.groupBy("region").agg(F.sum("spend").alias("region_revenue")).where(F.col("region").isNotNull())
    national = per_c.agg(F.sum("spend").alias("national_revenue"))
    out = attach_row(best.join(by_region, "region", "left"), national).withColumn(
        "share", ratio("region_revenue", "national_revenue")
    )
    return conform(
        out,
        "city string, customer_id bigint, customer_name string, spend decimal(22,2), region string, "
        "region_revenue decimal(22,2), national_revenue decimal(22,2), share double",
    )


def cancelled_orders(spark: SparkSession, source) -> DataFrame:
    """The cancelled orders with their amounts."""
    t = load_tables(spark, source)
    o = t.order_cols(
        "customer_id", "store_id", "order_date", "status", "total_amount", "discount_amount", "tax_amount",
        "payment_method",
    ).where(F.col("status") == "Cancelled")
    return conform(
        o,
        "order_id bigint, customer_id bigint, store_id bigint, order_date timestamp_ntz, "
        "total_amount decimal(12,2), discount_amount decimal(10,2), tax_amount decimal(10,2), "
        "payment_method string",
    )


def _baskets(t) -> DataFrame:
    """Distinct (order, category) pairs of live orders' lines whose product is on file."""
    o = t.order_cols(live=True)
    j = o.join(t.lines.select("order_id", "product_id"), "order_id").join(
        t.dim("products", "product_id", "category_id"), "product_id"
    )
    return j.select("order_id", "category_id").distinct()


def basket_affinity(spark: SparkSession, source, min_orders: int = 1) -> DataFrame:
    """Joint-purchase rate (confidence) and lift for each ordered pair of categories.

    Each basket is reduced to its sorted set of categories; baskets are then
    counted per distinct set, and category pairs are expanded from the
    distinct sets only (weighted by their count), so the pair expansion does
    not grow with the number of orders.
    """
    t = load_tables(spark, source)
    b = _baskets(t)
    sets = b.groupBy("order_id").agg(F.array_sort(F.collect_list("category_id")).alias("cats"))
    patterns = sets.groupBy("cats").agg(F.count(F.lit(1)).alias("w"))
    n_baskets = patterns.agg(F.sum("w").alias("n"))
    singles = patterns.select(F.explode("cats").alias("category_id"), "w").groupBy("category_id").agg(
        F.sum("w").alias("cnt")
    )
    pairs = (
        patterns.select(F.explode("cats").alias("category_a"), "cats", "w")
        .select("category_a", F.explode("cats").alias("category_b"), "w")
        .where(F.col("category_a") != F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("w").alias("orders_both"))
        .where(F.col("orders_both") >= min_orders)
    )
    ca = singles.select(F.col("category_id").alias("category_a"), F.col("cnt").alias("orders_a"))
    cb = singles.select(F.col("category_id").alias("category_b"), F.col("cnt").alias("orders_b"))
    out = (
        attach_row(pairs.join(ca, "category_a").join(cb, "category_b"), n_baskets)
        .withColumn("confidence", ratio("orders_both", "orders_a"))
        .withColumn("lift", ratio("confidence", ratio("orders_b", "n")))
    )
    return conform(
        out,
        "category_a bigint, category_b bigint, orders_a bigint, orders_b bigint, orders_both bigint, "
        "confidence double, lift double",
    )


EPOCH_NTZ = "1970-01-01 00:00:00"


def follow_on_purchase(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Share of buyers of category A who buy category B within ``days`` afterwards.

    Exact, without forming pairs of purchases. Time is cut into buckets of
    width D = days × 24 hours, and each (customer, category, bucket) keeps only
    its earliest and latest purchase time. A B purchase at tb follows an A
    purchase at ta (ta < tb ≤ ta + D) exactly when, for some bucket k,
    max B(k) > min A(k) (both in bucket k), or min B(k) − max A(k − 1) ≤ D.
    Per (customer, bucket) at most one row per category meets another, so a
    customer with a very large share of orders adds no pair explosion.
    """
    t = load_tables(spark, source)
    width = int(days) * 24 * 3600 * 1_000_000
    o = t.live_orders("customer_id", "order_date")
    p = (
        o.join(t.lines.select("order_id", "product_id"), "order_id")
        .join(t.dim("products", "product_id", "category_id"), "product_id")
        .select(
            "customer_id",
            "category_id",
            F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), F.col("order_date")).alias("us"),
        )
    )
    span = p.withColumn("bucket", F.floor(F.col("us") / F.lit(width)).cast("bigint")).groupBy(
        "customer_id", "category_id", "bucket"
    ).agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    # The summary feeds three branches; write it once to the shared checkpoint folder.
    ensure_checkpoint_dir(spark)
    span = span.checkpoint()
    # Each A summary meets the B summaries of its own bucket (shift 0) and of the next one (shift 1).
    a = span.select(
        "customer_id", F.col("category_id").alias("category_a"), F.col("lo").alias("a_lo"), F.col("hi").alias("a_hi"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("shift"), "bucket",
    ).withColumn("bucket", F.col("bucket") + F.col("shift"))
    b = span.select("customer_id", F.col("category_id").alias("category_b"), "bucket",
                    F.col("lo").alias("b_lo"), F.col("hi").alias("b_hi"))
    follows = F.when(F.col("shift") == 0, F.col("b_hi") > F.col("a_lo")).otherwise(
        F.col("b_lo") - F.col("a_hi") <= F.lit(width)
    )
    followers = (
        t.spread(a, "customer_id", "bucket").join(t.spread(b, "customer_id", "bucket"), ["customer_id", "bucket"])
        .where((F.col("category_a") != F.col("category_b")) & follows)
        .select("category_a", "category_b", "customer_id")
        .distinct()
        .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("followers"))
    )
    buyers = span.groupBy(F.col("category_id").alias("category_a")).agg(
        F.count_distinct("customer_id").alias("buyers_a")
    )
    out = followers.join(buyers, "category_a").withColumn("share", ratio("followers", "buyers_a"))
    return conform(out, "category_a bigint, category_b bigint, buyers_a bigint, followers bigint, share double")


def dormant_stock(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Stock value held in products with no live sale in the last ``days`` days."""
    t = load_tables(spark, source)
    asof = ts_literal(as_of)
    since = asof - F.expr(f"INTERVAL {int(days)} DAYS")
    sales = live_order_lines(t, ("order_date",), ("product_id",))
    in_window = (F.col("order_date") >= since) & (F.col("order_date") < asof)
    sold = sales.groupBy("product_id").agg(
        F.max("order_date").alias("last_sale_date"), F.coalesce(F.max(in_window), F.lit(False)).alias("recent")
    )
    p = t.products.where(F.col("stock_quantity") > 0).select(
        "product_id", F.col("name").alias("product_name"), "stock_quantity", "cost"
    )
    out = (
        p.join(sold, "product_id", "left")
        .where(~F.coalesce("recent", F.lit(False)))
        .withColumn("stock_value", F.col("stock_quantity").cast("decimal(10,0)") * F.col("cost"))
    )
    return conform(
        out,
        "product_id bigint, product_name string, stock_quantity int, cost decimal(10,2), "
        "stock_value decimal(21,2), last_sale_date timestamp_ntz",
    )


def sales_analysis(spark: SparkSession, source, period: str = "month") -> DataFrame:
    """Live orders, customers, revenue and average order per day, week (Monday), month or year."""
    from comptoir.functions.expressions import period_start

    if period not in ("day", "week", "month", "year"):
        raise ValueError("period must be day, week, month or year")
    t = load_tables(spark, source)
    o = t.live_orders("customer_id", "order_date", "total_amount")
    agg = o.groupBy(period_start("order_date", period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue"),
    )
    return conform(
        agg.withColumn("avg_order_value", ratio("revenue", "orders")),
        "period_start date, orders bigint, customers bigint, revenue decimal(22,2), avg_order_value double",
    )


#: Customer shown by the lookup when no id or email is given (the shared counter account).
DEFAULT_LOOKUP_CUSTOMER = 1_000_000


def customer_lookup(
    spark: SparkSession, source, customer_id: int | None = None, email: str | None = None
) -> DataFrame:
    """One customer's details and full purchase history, by id or by email.

    The email matches after trimming and lower-casing both sides, so several
    customers can match. The customer filter runs first; only the matching
    customers' orders are read into the join.
    """
    t = load_tables(spark, source)
    c = t.customers
    if email is not None:
        c = c.where(F.lower(strip("email")) == F.lit(email.strip().lower()))
    else:
        cid = DEFAULT_LOOKUP_CUSTOMER if customer_id is None else int(customer_id)
        c = c.where(F.col("customer_id") == F.lit(cid))
    c = c.select("customer_id", full_name().alias("customer_name"), "email", "customer_segment", "city")
    o = t.order_cols("customer_id", "order_date", "status", "total_amount").join(
        c.select("customer_id"), "customer_id", "left_semi"
    )
    totals = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_spent")
    )
    out = (
        c.join(totals, "customer_id", "left")
        .withColumn("total_orders", F.coalesce("total_orders", F.lit(0)))
        .join(o, "customer_id", "left")
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, email string, customer_segment string, city string, "
        "total_orders bigint, total_spent decimal(22,2), order_id bigint, order_date timestamp_ntz, "
        "status string, total_amount decimal(12,2)",
    )


def product_performance(
    spark: SparkSession, source, product_ids: list[int] | None = None, category: str | None = None,
    brand: str | None = None,
) -> DataFrame:
    """Product sales rows under optional product-id, category and brand filters, and-ed together."""
    ps = product_sales(spark, source)
    if product_ids is not None:
        ps = ps.where(F.col("product_id").isin([int(i) for i in product_ids]))
    if category is not None:
        ps = ps.where(F.col("category_name") == F.lit(category))
    if brand is not None:
        ps = ps.where(F.col("brand") == F.lit(brand))
    return conform(
        ps,
        "product_id bigint, product_name string, category_name string, brand string, total_orders bigint, "
        "total_quantity_sold bigint, total_revenue decimal(22,2), avg_selling_price double, "
        "total_profit decimal(24,2), profit_margin_pct double, unique_customers bigint",
    )


def store_comparison(
    spark: SparkSession, source, store_ids: list[int] | None = None, region: str | None = None,
    store_type: str | None = None,
) -> DataFrame:
    """Selected stores with performance, rank by revenue within the selection and gap to its mean.

    The selection has at most one row per store (a fixed-size table), so the
    ranking and mean windows run over that small set.
    """
    t = load_tables(spark, source)
    s = t.stores.select("store_id", F.col("name").alias("store_name"), "region", "store_type")
    if store_ids is not None:
        s = s.where(F.col("store_id").isin([int(i) for i in store_ids]))
    if region is not None:
        s = s.where(F.col("region") == F.lit(region))
    if store_type is not None:
        s = s.where(F.col("store_type") == F.lit(store_type))
    per = t.order_cols("store_id", "total_amount").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("revenue"),
        mean("total_amount").alias("avg_order_value"),
    )
    j = s.join(per, "store_id", "left").withColumn("total_orders", F.coalesce("total_orders", F.lit(0)))
    every = Window.partitionBy(F.lit(1))
    out = j.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("store_id").asc()))
    ).withColumn("gap_to_mean", F.col("revenue").cast("double") - F.avg(F.col("revenue").cast("double")).over(every))
    return conform(
        out,
        "store_id bigint, store_name string, region string, store_type string, total_orders bigint, "
        "revenue decimal(22,2), avg_order_value double, rank int, gap_to_mean double",
    )


# Reference SQL (DuckDB) for the tests: each states what its query returns with default parameters.
_LINES = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total
      FROM order_lines)
"""

MONTH_TOP_PRODUCTS_SQL = _LINES + """
, g AS (SELECT p.product_id, p.name AS product_name, c.name AS category_name, p.brand,
               count(DISTINCT o.order_id) AS orders, sum(l.quantity)::BIGINT AS units, sum(l.line_total) AS revenue,
               sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_price,
               round((sum(l.unit_price) - p.cost * count(l.unit_price)) * 100.0 / sum(l.unit_price), 2)::DOUBLE AS margin_pct
        FROM l JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
        JOIN o ON o.order_id = l.order_id
        WHERE o.status <> 'Cancelled' AND o.order_date >= TIMESTAMP '2024-03-01' AND o.order_date < TIMESTAMP '2024-04-01'
        GROUP BY p.product_id, p.name, c.name, p.brand, p.cost)
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id)::INT AS rank, *
FROM g ORDER BY revenue DESC NULLS LAST, product_id LIMIT 20
"""

LAPSED_PREMIUM_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled')
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.city, sum(o.total_amount) AS spend,
       count(DISTINCT o.order_id) AS orders, max(o.order_date) AS last_order,
       (DATE '2026-01-01' - max(o.order_date)::DATE)::INT AS idle_days
FROM customers c JOIN o ON o.customer_id = c.customer_id WHERE c.customer_segment = 'Premium'
GROUP BY c.customer_id, c.first_name, c.last_name, c.email, c.city
HAVING max(o.order_date) < TIMESTAMP '2025-11-01' AND sum(o.total_amount) > 1000
ORDER BY spend DESC, customer_id
"""

STORE_SNAPSHOT_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT s.store_id, s.name AS store_name, count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS customers,
       sum(o.total_amount) AS revenue, sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_basket,
       CASE WHEN s.surface_m2 <> 0 THEN sum(o.total_amount)::DOUBLE / s.surface_m2 END AS revenue_per_m2
FROM stores s JOIN o ON o.store_id = s.store_id
WHERE s.name LIKE '%Paris%' AND o.order_date >= TIMESTAMP '2025-10-01'
GROUP BY s.store_id, s.name, s.surface_m2
"""

STORE_PEAK_HOURS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT hour(o.order_date)::INT AS hour, count(DISTINCT o.order_id) AS orders, sum(o.total_amount) AS revenue,
       sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_basket
FROM o JOIN stores s ON s.store_id = o.store_id
WHERE s.name LIKE '%Paris%' AND o.order_date >= TIMESTAMP '2025-12-01' GROUP BY ALL
"""

STOCKOUT_RISK_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'), l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT p.product_id, p.name AS product_name, p.stock_quantity, sum(l.quantity) AS q, count(l.quantity) AS n
      FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
      WHERE o.order_date >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY GROUP BY ALL)
SELECT product_id, product_name, stock_quantity,
       ((2 * q * 100 + n) // (2 * n)) / 100.0 AS velocity,
       ((2 * stock_quantity * n * 10 + q) // (2 * q)) / 10.0 AS cover
FROM g WHERE q > 0 AND stock_quantity * n <= 14 * q
ORDER BY stock_quantity * n / q, product_id
"""

BRAND_PROFITABILITY_SQL = _LINES + """
, g AS (SELECT c.category_id, c.name AS category_name, p.brand, count(DISTINCT o.order_id) AS orders,
               sum(l.quantity)::BIGINT AS units, sum(l.line_total) AS revenue, sum(l.quantity * p.cost) AS cost
        FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
        JOIN categories c ON c.category_id = p.category_id
        WHERE o.status = 'Delivered' AND o.order_date >= TIMESTAMP '2025-07-01' GROUP BY ALL)
SELECT *, revenue - cost AS profit, round((revenue - cost) * 100.0 / revenue, 2)::DOUBLE AS margin_pct
FROM g WHERE revenue > 10000 ORDER BY profit DESC, category_id, brand
"""

STORES_OF_TYPE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT s.store_id, s.name AS store_name, s.city, sum(o.total_amount) AS revenue, count(DISTINCT o.customer_id) AS customers,
       sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value,
       CASE WHEN count(o.order_id) > 0 THEN round(count(CASE WHEN o.status = 'Delivered' THEN 1 END) * 100.0
            / count(o.order_id), 2)::DOUBLE END AS delivery_success_rate
FROM stores s LEFT JOIN o ON o.store_id = s.store_id WHERE s.store_type = 'Flagship'
GROUP BY s.store_id, s.name, s.city ORDER BY revenue DESC NULLS LAST, store_id
"""

TOP_REGIONS_SQL = _LINES + """
, g AS (SELECT s.region, sum(l.line_total) AS revenue, count(DISTINCT o.order_id) AS orders
        FROM l JOIN o ON o.order_id = l.order_id JOIN stores s ON s.store_id = o.store_id
        WHERE o.status <> 'Cancelled' AND o.order_date >= TIMESTAMP '2025-01-01' AND o.order_date < TIMESTAMP '2026-01-01'
          AND s.region IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY revenue DESC, region)::INT AS rank, region, revenue, orders
FROM g ORDER BY revenue DESC, region LIMIT 3
"""

TOP_CUSTOMER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
s AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city, c.customer_segment,
             sum(o.total_amount) AS spend, count(DISTINCT o.order_id) AS order_count
      FROM customers c JOIN o ON o.customer_id = c.customer_id GROUP BY ALL ORDER BY spend DESC, customer_id LIMIT 1)
SELECT row_number() OVER (ORDER BY o.order_date DESC, o.order_id DESC)::INT AS recent_rank, s.*, o.order_id, o.order_date,
       o.total_amount, o.status
FROM s JOIN o ON o.customer_id = s.customer_id ORDER BY o.order_date DESC, o.order_id DESC LIMIT 5
"""

CITY_BEST_VS_NATIONAL_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
pc AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city, c.region, sum(o.total_amount) AS spend
       FROM customers c JOIN o ON o.customer_id = c.customer_id GROUP BY ALL),
best AS (SELECT * FROM pc WHERE city = 'Lyon' ORDER BY spend DESC, customer_id LIMIT 1)
SELECT b.city, b.customer_id, b.customer_name, b.spend, b.region,
       (SELECT sum(spend) FROM pc WHERE pc.region = b.region) AS region_revenue,
       (SELECT sum(spend) FROM pc) AS national_revenue,
       (SELECT sum(spend) FROM pc WHERE pc.region = b.region)::DOUBLE / (SELECT sum(spend) FROM pc) AS share
FROM best b
"""

CANCELLED_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, store_id, order_date, total_amount, discount_amount, tax_amount, payment_method
FROM retail_orders WHERE status = 'Cancelled'
"""

BASKET_AFFINITY_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM retail_orders WHERE status <> 'Cancelled'),
b AS (SELECT DISTINCT l.order_id, p.category_id FROM order_lines l JOIN o ON o.order_id = l.order_id
      JOIN products p ON p.product_id = l.product_id),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT category_id, count(*) AS cnt FROM b GROUP BY category_id),
pairs AS (SELECT x.category_id AS category_a, y.category_id AS category_b, count(*) AS orders_both
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.category_id <> y.category_id GROUP BY ALL)
SELECT category_a, category_b, ca.cnt AS orders_a, cb.cnt AS orders_b, orders_both,
       orders_both::DOUBLE / ca.cnt AS confidence, (orders_both::DOUBLE / ca.cnt) / (cb.cnt::DOUBLE / n.n) AS lift
FROM pairs JOIN c ca ON ca.category_id = category_a JOIN c cb ON cb.category_id = category_b, n
"""

FOLLOW_ON_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
p AS (SELECT DISTINCT o.customer_id, pr.category_id, o.order_date FROM order_lines l JOIN o ON o.order_id = l.order_id
      JOIN products pr ON pr.product_id = l.product_id),
buyers AS (SELECT category_id, count(DISTINCT customer_id) AS buyers_a FROM p GROUP BY category_id),
f AS (SELECT a.category_id AS category_a, b.category_id AS category_b, count(DISTINCT a.customer_id) AS followers
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.category_id <> b.category_id
       AND b.order_date > a.order_date AND b.order_date <= a.order_date + INTERVAL 720 HOUR GROUP BY ALL)
SELECT category_a, category_b, buyers_a, followers, followers::DOUBLE / buyers_a AS share
FROM f JOIN buyers ON buyers.category_id = f.category_a
"""

DORMANT_STOCK_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'), l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT l.product_id, o.order_date FROM l JOIN o ON o.order_id = l.order_id)
SELECT p.product_id, p.name AS product_name, p.stock_quantity, p.cost, p.stock_quantity * p.cost AS stock_value,
       (SELECT max(order_date) FROM s WHERE s.product_id = p.product_id) AS last_sale_date
FROM products p WHERE p.stock_quantity > 0 AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.product_id = p.product_id
   AND s.order_date >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY AND s.order_date < TIMESTAMP '2026-01-01')
"""

SALES_ANALYSIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled')
SELECT date_trunc('month', order_date)::DATE AS period_start, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_amount) AS revenue, sum(total_amount)::DOUBLE / count(*) AS avg_order_value
FROM o GROUP BY ALL
"""

STORE_COMPARISON_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
g AS (SELECT s.store_id, s.name AS store_name, s.region, s.store_type, count(o.order_id) AS total_orders,
             sum(o.total_amount) AS revenue, sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value
      FROM stores s LEFT JOIN o ON o.store_id = s.store_id GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id)::INT AS rank,
       revenue::DOUBLE - avg(revenue::DOUBLE) OVER () AS gap_to_mean
FROM g
"""

CURRENT_BEST_SELLERS_SQL = """
WITH ps AS (""" + PRODUCT_SALES_SQL + """)
SELECT row_number() OVER (ORDER BY total_quantity_sold DESC, product_id)::INT AS rank, product_id, product_name, brand,
       total_quantity_sold AS units, total_revenue AS revenue
FROM ps WHERE last_sale_date >= TIMESTAMP '2025-12-01' ORDER BY total_quantity_sold DESC, product_id LIMIT 10
"""

PRODUCT_PERFORMANCE_SQL = "WITH ps AS (" + PRODUCT_SALES_SQL + """)
SELECT product_id, product_name, category_name, brand, total_orders, total_quantity_sold, total_revenue,
       avg_selling_price, total_profit, profit_margin_pct, unique_customers FROM ps
"""

VIP_CUSTOMERS_SQL = "WITH ca AS (" + CUSTOMER_ANALYSIS_SQL + """)
SELECT customer_id, customer_name, total_spent, total_orders, avg_order_value, lifecycle_status FROM ca
WHERE customer_segment = 'Premium' AND total_spent > 5000 ORDER BY total_spent DESC, customer_id
"""

CUSTOMER_LOOKUP_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
c AS (SELECT * FROM customers WHERE customer_id = 1000000),
t AS (SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS total_spent FROM o GROUP BY 1)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.customer_segment, c.city,
       coalesce(t.total_orders, 0) AS total_orders, t.total_spent, o.order_id, o.order_date, o.status, o.total_amount
FROM c LEFT JOIN t USING (customer_id) LEFT JOIN o ON o.customer_id = c.customer_id
"""

STOCKOUT_RISK_PER_DAY_SQL = """
SELECT product_id, name AS product_name, stock_quantity, round(q / 30.0 + 1e-9, 2)::DOUBLE AS velocity,
       round(stock_quantity * 30.0 / q + 1e-9, 1)::DOUBLE AS cover
FROM products JOIN (
    SELECT product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM order_lines)
    WHERE order_id IN (SELECT order_id FROM retail_orders WHERE status <> 'Cancelled'
                       AND order_date >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY AND order_date < TIMESTAMP '2026-01-01')
    GROUP BY 1) USING (product_id)
WHERE q > 0 AND stock_quantity * 30 <= 14 * q
"""
