"""Report-model measures and report datasets.

Revenue here is the line revenue, Σ line_total, over all statuses. Measures on
different tables (lines, orders, catalogue, stores) are each aggregated on
their own table and combined afterwards, so the catalogue and store counts do
not depend on sales and order counts are never inflated by lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, mean, month_start, one_row, ratio_or_zero, ts_literal
from comptoir.sources.tables import Tables, load_tables

MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def calendar_table(spark: SparkSession, start: str = "2020-01-01", end: str = "2026-12-31") -> DataFrame:
    """One row per day: year, month name and number, quarter label, weekday number (Sunday 1) and name."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.month(d).alias("month"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.dayofweek(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("weekday_name"),
    )


def calendar_sales(spark: SparkSession, source, start: str = "2020-01-01", end: str = "2026-12-31") -> DataFrame:
    """One row per day with its calendar attributes, orders and line revenue; days without orders have zeros.

    Lines are reduced to their order before orders are added up by day, so neither total is inflated.
    """
    t = load_tables(spark, source)
    revenue = t.lines.groupBy("order_id").agg(F.sum("line_total").alias("revenue"))
    sales = t.order_cols("order_date").join(revenue, "order_id", "left").groupBy(F.to_date("order_date").alias("date")).agg(
        F.count("*").alias("total_orders"), F.sum("revenue").alias("total_revenue"))
    days = calendar_table(spark, start, end).select(
        "date", "year", F.col("month_name").alias("month"), F.col("month").alias("month_number"), "quarter",
        F.col("weekday").alias("day_of_week"), F.col("weekday_name").alias("day_name"))
    out = days.join(sales, "date", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("total_orders", "total_revenue")})
    return conform(
        out, "date date, year int, month string, month_number int, quarter string, day_of_week int, day_name string, "
        "total_orders bigint, total_revenue decimal(22,2)")


def _line_dates(t: Tables) -> DataFrame:
    """Lines of known orders with the order's date (co-partitioned join on order_id)."""
    o = t.order_cols("customer_id", "store_id", "order_date")
    return o.join(t.lines, "order_id")


def bi_headline_measures(spark: SparkSession, source) -> DataFrame:
    """The report model's headline measures in one row, each on its own table."""
    t = load_tables(spark, source)
    costs = t.dim("products", "product_id", F.col("cost").alias("_cost"))
    line_agg = t.lines.join(costs, "product_id", "left").agg(
        F.sum("line_total").alias("total_revenue"),
        F.sum("quantity").alias("units_sold"),
        mean("unit_price").alias("avg_unit_price"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("_cost")).alias("_cost_total"),
    )
    order_agg = t.order_cols("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_distinct("customer_id").alias("total_customers")
    )
    prod_agg = t.products.agg(F.count_distinct("product_id").alias("product_count"))
    store_agg = t.stores.agg(
        F.count(F.lit(1)).alias("store_count"), F.sum("surface_m2").alias("_surface")
    )
    j = one_row(spark, line_agg, order_agg, prod_agg, store_agg)
    aov = ratio_or_zero("total_revenue", "total_orders")
    out = (
        j.withColumn("average_order_value", aov)
        .withColumn(
            "profit_margin",
            ratio_or_zero(F.col("total_revenue") - F.coalesce(F.col("_cost_total"), F.lit(0)), "total_revenue"),
        )
        .withColumn(
            "customer_lifetime_value",
            ratio_or_zero("total_orders", "total_customers") * F.col("average_order_value") * F.lit(24.0) / F.lit(12.0),
        )
        .withColumn("revenue_per_store", ratio_or_zero("total_revenue", "store_count"))
        .withColumn("revenue_per_sqm", ratio_or_zero("total_revenue", "_surface"))
    )
    return conform(
        out,
        "total_revenue decimal(22,2), total_orders bigint, average_order_value double, "
        "total_customers bigint, units_sold bigint, product_count bigint, avg_unit_price double, "
        "profit_margin double, customer_lifetime_value double, store_count bigint, "
        "revenue_per_store double, revenue_per_sqm double",
    )


def monthly_line_revenue(t: Tables) -> DataFrame:
    return _line_dates(t).groupBy(month_start("order_date").alias("month")).agg(
        F.sum("line_total").alias("revenue")
    )


def revenue_growth_mom(spark: SparkSession, source) -> DataFrame:
    """Monthly line revenue with growth over the previous calendar month (0 without one).

    The previous month is found with a self-join one calendar month back, so a
    gap in the months is not skipped over as a ``lag`` would.
    """
    t = load_tables(spark, source)
    m = monthly_line_revenue(t)
    prev = m.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("previous_revenue"))
    out = m.join(prev, "month", "left").withColumn(
        "growth", ratio_or_zero(F.col("revenue") - F.col("previous_revenue"), "previous_revenue")
    )
    return conform(out, "month date, revenue decimal(22,2), previous_revenue decimal(22,2), growth double")


def customer_retention_monthly(spark: SparkSession, source) -> DataFrame:
    """Share of last month's buyers who bought again this month, on real year-months."""
    t = load_tables(spark, source)
    buys = t.order_cols("customer_id", "order_date").select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    bounds = buys.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    buyers = buys.groupBy("month").agg(F.count(F.lit(1)).alias("buyers"))
    prev_b = buyers.select(F.add_months("month", 1).alias("month"), F.col("buyers").alias("previous_buyers"))
    nxt = buys.select("customer_id", F.add_months("month", 1).alias("month"))
    retained = buys.join(nxt, ["customer_id", "month"]).groupBy("month").agg(F.count(F.lit(1)).alias("retained"))
    out = (
        months.join(buyers, "month", "left")
        .join(prev_b, "month", "left")
        .join(retained, "month", "left")
        .fillna(0, ["buyers", "previous_buyers", "retained"])
        .withColumn("retention_rate", ratio_or_zero("retained", "previous_buyers"))
    )
    return conform(out, "month date, buyers bigint, previous_buyers bigint, retained bigint, retention_rate double")


def report_revenue_trend(spark: SparkSession, source) -> DataFrame:
    """Daily line revenue and number of orders with lines."""
    t = load_tables(spark, source)
    out = _line_dates(t).groupBy(F.to_date("order_date").alias("date")).agg(
        F.sum("line_total").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    return conform(out, "date date, revenue decimal(22,2), orders bigint")


def report_top_products(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """The n product names with the highest line revenue; equal names merge."""
    t = load_tables(spark, source)
    by_product = t.lines.groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    by_name = by_product.join(
        t.dim("products", "product_id", F.col("name").alias("product_name")), "product_id"
    ).groupBy("product_name").agg(F.sum("revenue").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("product_name").asc()]
    top = by_name.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return conform(top, "rank int, product_name string, revenue decimal(22,2)")


def _filtered_lines(t: Tables, year, region, category, need_category: bool) -> DataFrame:
    j = _line_dates(t).join(t.dim("stores", "store_id", "city", "region"), "store_id")
    if year is not None:  # a range of order_date reaches the scan
        j = j.where(
            (F.col("order_date") >= ts_literal(f"{int(year):04}-01-01"))
            & (F.col("order_date") < ts_literal(f"{int(year) + 1:04}-01-01"))
        )
    if region is not None:
        j = j.where(F.col("region") == F.lit(region))
    if need_category or category is not None:
        j = j.join(t.dim("products", "product_id", "category_id"), "product_id").join(
            t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id"
        )
        if category is not None:
            j = j.where(F.col("category_name") == F.lit(category))
    return j


def report_category_month(spark: SparkSession, source, year=None, region=None, category=None) -> DataFrame:
    """Line revenue by category name and month name; years merge unless ``year`` is given."""
    t = load_tables(spark, source)
    j = _filtered_lines(t, year, region, category, True)
    agg = j.groupBy("category_name", F.month("order_date").alias("m")).agg(F.sum("line_total").alias("rev"))
    out = agg.groupBy("category_name").pivot("m", list(range(1, 13))).agg(F.first("rev"))
    for i, name in enumerate(MONTH_NAMES, start=1):
        out = out.withColumnRenamed(str(i), name)
    return conform(out, "category_name string, " + ", ".join(f"{m} decimal(22,2)" for m in MONTH_NAMES))


def report_city_revenue(spark: SparkSession, source, year=None, region=None, category=None) -> DataFrame:
    """Line revenue by store city under optional year, region and category filters."""
    t = load_tables(spark, source)
    j = _filtered_lines(t, year, region, category, False)
    out = j.groupBy("city").agg(F.sum("line_total").alias("revenue"))
    return conform(out, "city string, revenue decimal(22,2)")


def report_segment_customers(spark: SparkSession, source) -> DataFrame:
    """Number of buying customers per customer segment."""
    t = load_tables(spark, source)
    buyers = t.order_cols("customer_id").select("customer_id").distinct()
    out = buyers.join(t.customers.select("customer_id", "customer_segment"), "customer_id").groupBy(
        "customer_segment"
    ).agg(F.count(F.lit(1)).alias("customers"))
    return conform(out, "customer_segment string, customers bigint")


def report_aov_frequency(spark: SparkSession, source) -> DataFrame:
    """Per buying customer: line revenue, order count and average order value."""
    t = load_tables(spark, source)
    o = t.order_cols("customer_id")
    per_order = t.lines.groupBy("order_id").agg(F.sum("line_total").alias("rev"))
    out = (
        o.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("rev").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"))
        .withColumn("average_order_value", ratio_or_zero("total_revenue", "total_orders"))
    )
    return conform(out, "customer_id bigint, total_revenue decimal(22,2), total_orders bigint, average_order_value double")


def report_store_matrix(spark: SparkSession, source) -> DataFrame:
    """Line revenue, orders and revenue per store by store name and city, revenue descending."""
    t = load_tables(spark, source)
    o = t.order_cols("store_id")
    per_order = t.lines.groupBy("order_id").agg(F.sum("line_total").alias("rev"))
    per_store = o.join(per_order, "order_id", "left").groupBy("store_id").agg(
        F.sum("rev").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    s = t.stores.select("store_id", F.col("name").alias("store_name"), "city")
    out = (
        s.join(per_store, "store_id", "left")
        .groupBy("store_name", "city")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.count(F.lit(1)).alias("stores"),
        )
        .withColumn("revenue_per_store", ratio_or_zero("revenue", "stores"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("store_name").asc(), F.col("city").asc())
    )
    return conform(
        out,
        "store_name string, city string, revenue decimal(22,2), orders bigint, stores bigint, revenue_per_store double",
    )


# Reference SQL (DuckDB) for the tests.
_LINES = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total
      FROM order_lines)
"""

BI_HEADLINE_MEASURES_SQL = _LINES + """
, a AS (SELECT sum(line_total) AS total_revenue, sum(quantity)::BIGINT AS units_sold,
               sum(unit_price)::DOUBLE / count(unit_price) AS avg_unit_price,
               coalesce(sum(quantity * p.cost), 0) AS cost FROM l LEFT JOIN products p USING (product_id)),
b AS (SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers FROM o),
c AS (SELECT count(DISTINCT product_id) AS product_count FROM products),
d AS (SELECT count(*) AS store_count, sum(surface_m2) AS surface FROM stores)
SELECT total_revenue, total_orders, coalesce(total_revenue::DOUBLE / nullif(total_orders, 0), 0) AS average_order_value,
       total_customers, units_sold, product_count, avg_unit_price,
       coalesce((total_revenue - cost)::DOUBLE / nullif(total_revenue, 0), 0) AS profit_margin,
       coalesce(total_orders::DOUBLE / nullif(total_customers, 0), 0)
         * coalesce(total_revenue::DOUBLE / nullif(total_orders, 0), 0) * 24 / 12 AS customer_lifetime_value,
       store_count, coalesce(total_revenue::DOUBLE / nullif(store_count, 0), 0) AS revenue_per_store,
       coalesce(total_revenue::DOUBLE / nullif(surface, 0), 0) AS revenue_per_sqm
FROM a, b, c, d
"""

REVENUE_GROWTH_MOM_SQL = _LINES + """
, m AS (SELECT date_trunc('month', o.order_date)::DATE AS month, sum(l.line_total) AS revenue
        FROM l JOIN o ON o.order_id = l.order_id GROUP BY ALL)
SELECT m.month, m.revenue, p.revenue AS previous_revenue,
       coalesce((m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0), 0) AS growth
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
"""

CUSTOMER_RETENTION_MONTHLY_SQL = """
WITH b AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM retail_orders),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM b),
n AS (SELECT month, count(*) AS buyers FROM b GROUP BY month),
r AS (SELECT x.month, count(*) AS retained FROM b x JOIN b y
      ON x.customer_id = y.customer_id AND y.month = x.month - INTERVAL 1 MONTH GROUP BY x.month)
SELECT m.month, coalesce(n.buyers, 0) AS buyers, coalesce(p.buyers, 0) AS previous_buyers,
       coalesce(r.retained, 0) AS retained,
       coalesce(coalesce(r.retained, 0)::DOUBLE / nullif(coalesce(p.buyers, 0), 0), 0) AS retention_rate
FROM months m LEFT JOIN n ON n.month = m.month LEFT JOIN n p ON p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN r ON r.month = m.month
"""

REPORT_REVENUE_TREND_SQL = _LINES + """
SELECT o.order_date::DATE AS date, sum(l.line_total) AS revenue, count(DISTINCT o.order_id) AS orders
FROM l JOIN o ON o.order_id = l.order_id GROUP BY ALL
"""

REPORT_TOP_PRODUCTS_SQL = _LINES + """
, g AS (SELECT p.name AS product_name, sum(l.line_total) AS revenue FROM l JOIN products p USING (product_id) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name)::INT AS rank, product_name, revenue
FROM g ORDER BY revenue DESC NULLS LAST, product_name LIMIT 10
"""

REPORT_CITY_REVENUE_SQL = _LINES + """
SELECT s.city, sum(l.line_total) AS revenue FROM l JOIN o ON o.order_id = l.order_id JOIN stores s ON s.store_id = o.store_id
GROUP BY ALL
"""

REPORT_SEGMENT_CUSTOMERS_SQL = """
SELECT c.customer_segment, count(DISTINCT o.customer_id) AS customers
FROM retail_orders o JOIN customers c ON c.customer_id = o.customer_id GROUP BY ALL
"""

REPORT_AOV_FREQUENCY_SQL = _LINES + """
, r AS (SELECT order_id, sum(line_total) AS rev FROM l GROUP BY order_id)
SELECT o.customer_id, sum(r.rev) AS total_revenue, count(DISTINCT o.order_id) AS total_orders,
       coalesce(sum(r.rev)::DOUBLE / count(DISTINCT o.order_id), 0) AS average_order_value
FROM o LEFT JOIN r ON r.order_id = o.order_id GROUP BY o.customer_id
"""

REPORT_STORE_MATRIX_SQL = _LINES + """
, r AS (SELECT o.store_id, sum(l.line_total) AS revenue, count(DISTINCT o.order_id) AS orders
        FROM o LEFT JOIN l ON l.order_id = o.order_id GROUP BY o.store_id)
SELECT s.name AS store_name, s.city, sum(r.revenue) AS revenue, coalesce(sum(r.orders), 0)::BIGINT AS orders,
       count(*) AS stores, coalesce(sum(r.revenue)::DOUBLE / count(*), 0) AS revenue_per_store
FROM stores s LEFT JOIN r ON r.store_id = s.store_id GROUP BY s.name, s.city
ORDER BY revenue DESC NULLS LAST, store_name, city
"""

REPORT_CATEGORY_MONTH_SQL = _LINES + """
SELECT c.name AS category_name,
""" + ",\n".join(
    f"       sum(CASE WHEN month(o.order_date) = {i} THEN l.line_total END) AS {m}"
    for i, m in enumerate(MONTH_NAMES, start=1)
) + """
FROM l JOIN o ON o.order_id = l.order_id JOIN stores s ON s.store_id = o.store_id
JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
GROUP BY c.name
"""

CALENDAR_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date::DATE AS date FROM retail_orders),
l AS (SELECT order_id, sum(round(quantity * unit_price * (100 - discount_percent) * 0.01, 2)) AS revenue
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
d AS (SELECT date, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue FROM o LEFT JOIN l USING (order_id) GROUP BY 1)
SELECT g.date::DATE AS date, year(g.date) AS year, monthname(g.date) AS month, month(g.date) AS month_number,
       'Q' || quarter(g.date) AS quarter, dayofweek(g.date) + 1 AS day_of_week, dayname(g.date) AS day_name,
       coalesce(d.orders, 0) AS total_orders, coalesce(d.revenue, 0) AS total_revenue
FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(date) LEFT JOIN d ON d.date = g.date::DATE
"""
