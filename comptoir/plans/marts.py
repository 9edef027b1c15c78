"""The five aggregate marts and the daily job that writes them.

Each mart is a pure function of the table bundle returning a lazy DataFrame;
:func:`refresh_marts` builds them in order, overwrites each as a Parquet
table and reports its row count.

Plans aggregate the facts before joining descriptive dimensions, so the
dimensions (fixed-size, broadcast after a size check) meet a few thousand
aggregate rows instead of every order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import (
    conform,
    month_start,
    quarter_start,
    ratio,
    ts_literal,
)
from comptoir.sources.tables import Tables, load_tables

DEFAULT_AS_OF = "2026-01-01 00:00:00"

MONTHLY_SALES_SUMMARY_COLUMNS = (
    "sales_month date, store_id bigint, store_name string, city string, region string, "
    "store_type string, total_orders bigint, unique_customers bigint, total_revenue decimal(22,2), "
    "avg_order_value double, total_units_sold bigint, unique_products_sold bigint, "
    "total_discounts decimal(22,2), total_tax decimal(22,2), revenue_per_customer double, "
    "units_per_order double, created_date timestamp_ntz"
)


def live_order_lines(t: Tables, order_cols=(), line_cols=()) -> DataFrame:
    """Lines of live orders: orders (deduplicated, not Cancelled) inner-joined to their lines.

    Both sides are hash-partitioned on order_id, so the join adds no shuffle.
    """
    o = t.live_orders(*order_cols)
    ln = t.lines.select("order_id", *line_cols)
    return o.join(ln, "order_id")


def monthly_sales_summary(spark: SparkSession, source, grain: str = "joined") -> DataFrame:
    """Live sales per month and store.

    ``grain="joined"`` (default) averages and sums the order-level amounts
    (total, discount, tax) over joined order-line rows, so an order weighs once
    per line. ``grain="entity"`` counts each order once instead.

    Each order belongs to one month and store, so the lines are first reduced
    to one row per order (on the shared order_id partitioning, no shuffle) and
    the order-level measures are aggregated from orders; only the distinct
    products need the line rows. This avoids expanding every line once per
    distinct count.
    """
    if grain not in ("joined", "entity"):
        raise ValueError("grain must be 'joined' or 'entity'")
    t = load_tables(spark, source)
    orders = t.live_orders(
        "customer_id", "store_id", "order_date", "total_amount", "discount_amount", "tax_amount"
    ).withColumn("sales_month", month_start("order_date"))
    lines = t.lines.select("order_id", "product_id", "quantity", "line_total")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
    )
    o = orders.join(per_order, "order_id")
    weight = F.col("n_lines") if grain == "joined" else F.lit(1)
    buyer = ["sales_month", "store_id", "customer_id"]
    by_order = t.spread(o, *buyer).groupBy(*buyer).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("total_amount") * weight).alias("amount"),
        F.sum(weight).alias("weight"),
        F.sum("units").alias("units"),
        F.sum(F.col("discount_amount") * weight).alias("discounts"),
        F.sum(F.col("tax_amount") * weight).alias("tax"),
    ).groupBy("sales_month", "store_id").agg(
        F.sum("orders").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("amount").cast("double"), F.sum("weight").cast("double")).alias("avg_order_value"),
        F.sum("units").alias("total_units_sold"),
        F.sum("discounts").alias("total_discounts"),
        F.sum("tax").alias("total_tax"),
    )
    by_product = (
        orders.select("order_id", "sales_month", "store_id")
        .join(lines.select("order_id", "product_id"), "order_id")
        .groupBy("sales_month", "store_id")
        .agg(F.count_distinct("product_id").alias("unique_products_sold"))
    )
    stores = t.dim("stores", "store_id", F.col("name").alias("store_name"), "city", "region", "store_type")
    out = (
        by_order.join(by_product, ["sales_month", "store_id"])
        .join(stores, "store_id")
        .withColumn("revenue_per_customer", ratio("total_revenue", "unique_customers"))
        .withColumn("units_per_order", ratio("total_units_sold", "total_orders"))
        .withColumn("created_date", F.localtimestamp())
    )
    return conform(out, MONTHLY_SALES_SUMMARY_COLUMNS)


def customer_segment_analysis(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers active over 12, 6 and 3 months per segment, country and region.

    Windows are 365, 180 and 90 days back from ``as_of`` with no upper bound.
    Customers are left-joined to orders and cancelled rows are dropped after
    the join, so customers without orders count while customers whose orders
    are all cancelled vanish. Orders are aggregated per customer before the
    join to customers, so the customer table meets one row per buyer.
    """
    t = load_tables(spark, source)
    ts = ts_literal(as_of)
    o = t.order_cols("customer_id", "order_date", "status", "total_amount")
    live = F.col("status") != "Cancelled"
    cols = []
    for label, days in (("12m", 365), ("6m", 180), ("3m", 90)):
        inside = live & (F.col("order_date") >= ts - F.expr(f"INTERVAL {days} DAYS"))
        cols += [
            F.max(F.when(inside, 1)).alias(f"act_{label}"),
            F.sum(F.when(inside, F.col("total_amount"))).alias(f"rev_{label}"),
        ]
        if label == "12m":
            cols.append(F.count(F.when(inside, 1)).alias("cnt_12m"))
    per_customer = t.spread(o, "customer_id").groupBy("customer_id").agg(
        F.count(F.when(live, 1)).alias("live_orders"), *cols
    )
    c = t.customers.select("customer_id", "customer_segment", "country", "region")
    j = c.join(per_customer, "customer_id", "left").where(
        F.col("live_orders").isNull() | (F.col("live_orders") > 0)
    )
    agg = j.groupBy("customer_segment", "country", "region").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count("act_12m").alias("active_customers_12m"),
        F.count("act_6m").alias("active_customers_6m"),
        F.count("act_3m").alias("active_customers_3m"),
        F.coalesce(F.sum("rev_12m"), F.lit(0)).alias("revenue_12m"),
        F.coalesce(F.sum("rev_6m"), F.lit(0)).alias("revenue_6m"),
        F.coalesce(F.sum("rev_3m"), F.lit(0)).alias("revenue_3m"),
        F.coalesce(F.sum("cnt_12m"), F.lit(0)).alias("orders_12m"),
        F.try_divide(F.sum("rev_12m").cast("double"), F.sum("cnt_12m").cast("double")).alias(
            "avg_order_value_12m"
        ),
    )
    out = (
        agg.withColumn("retention_rate_6m", ratio("active_customers_6m", "active_customers_12m"))
        .withColumn("retention_rate_3m", ratio("active_customers_3m", "active_customers_6m"))
        .withColumn("revenue_per_customer_12m", ratio("revenue_12m", "active_customers_12m"))
        .withColumn("order_frequency_12m", ratio("orders_12m", "active_customers_12m"))
        .withColumn(
            "customer_lifetime_value",
            F.col("avg_order_value_12m") * F.col("order_frequency_12m") * F.lit(24.0),
        )
        .withColumn("created_date", F.localtimestamp())
    )
    return conform(
        out,
        "customer_segment string, country string, region string, total_customers bigint, "
        "active_customers_12m bigint, active_customers_6m bigint, active_customers_3m bigint, "
        "revenue_12m decimal(22,2), revenue_6m decimal(22,2), revenue_3m decimal(22,2), "
        "orders_12m bigint, avg_order_value_12m double, retention_rate_6m double, "
        "retention_rate_3m double, revenue_per_customer_12m double, order_frequency_12m double, "
        "customer_lifetime_value double, created_date timestamp_ntz",
    )


def product_category_performance(spark: SparkSession, source) -> DataFrame:
    """Live line sales per category, brand and month.

    Stock and list price are taken over lines, once per line, as the mart
    defines them; turnover divides cost by stock units.
    """
    t = load_tables(spark, source)
    products = t.dim(
        "products", "product_id", "category_id", "brand",
        F.col("price").alias("list_price"), F.col("cost").alias("unit_cost"), "stock_quantity",
    )
    cats = t.dim("categories", "category_id", F.col("name").alias("category_name"))
    j = (
        live_order_lines(t, ("customer_id", "order_date"), ("product_id", "quantity", "unit_price", "line_total"))
        .join(products, "product_id")
        .join(cats, "category_id")
        .withColumn("sales_month", month_start("order_date"))
    )
    keys = ["category_id", "category_name", "brand", "sales_month"]
    # One row per order and group first, on the join's order_id partitioning (no shuffle): the orders of a
    # group become a plain count. Then one row per customer and group, to count customers; products are counted apart.
    per_order = j.groupBy("order_id", "customer_id", *keys).agg(
        F.sum("quantity").alias("q"),
        F.sum("line_total").alias("r"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")).alias("c"),
        F.sum("unit_price").alias("ps"),
        F.count("unit_price").alias("pn"),
        F.sum("list_price").alias("ls"),
        F.count("list_price").alias("ln"),
        F.sum("unit_cost").alias("cs"),
        F.count("unit_cost").alias("cn"),
        F.sum("stock_quantity").alias("st"),
    )
    sums = ("q", "r", "c", "ps", "pn", "ls", "ln", "cs", "cn", "st")
    per_customer = t.spread(per_order, *keys, "customer_id").groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(s).alias(s) for s in sums]
    )
    by_order = per_customer.groupBy(*keys).agg(
        F.sum("n").alias("total_orders"),
        F.sum("q").alias("total_units_sold"),
        F.sum("r").alias("total_revenue"),
        F.sum("c").alias("total_cost"),
        F.try_divide(F.sum("ps").cast("double"), F.sum("pn").cast("double")).alias("avg_selling_price"),
        F.try_divide(F.sum("ls").cast("double"), F.sum("ln").cast("double")).alias("avg_list_price"),
        F.try_divide(F.sum("cs").cast("double"), F.sum("cn").cast("double")).alias("avg_cost"),
        F.sum("st").alias("total_stock"),
        F.count("customer_id").alias("unique_customers"),
    )
    by_product = j.select(*keys, "product_id").groupBy(*keys).agg(
        F.count_distinct("product_id").alias("unique_products")
    )
    null_safe = None
    for k in keys:
        c = by_order[k].eqNullSafe(by_product[k])
        null_safe = c if null_safe is None else null_safe & c
    agg = by_order.join(by_product, null_safe).select(by_order["*"], by_product["unique_products"])
    out = (
        agg.withColumn("profit_margin", ratio(F.col("total_revenue") - F.col("total_cost"), "total_revenue"))
        .withColumn("inventory_turnover", ratio("total_cost", "total_stock"))
        .withColumn("revenue_per_product", ratio("total_revenue", "unique_products"))
        .withColumn("units_per_customer", ratio("total_units_sold", "unique_customers"))
        .withColumn("created_date", F.localtimestamp())
    )
    return conform(
        out,
        "category_id bigint, category_name string, brand string, sales_month date, "
        "unique_products bigint, total_orders bigint, total_units_sold bigint, "
        "total_revenue decimal(22,2), total_cost decimal(24,2), avg_selling_price double, "
        "avg_list_price double, avg_cost double, total_stock bigint, unique_customers bigint, "
        "profit_margin double, inventory_turnover double, revenue_per_product double, "
        "units_per_customer double, created_date timestamp_ntz",
    )


#: City populations used for market penetration; any other city counts 100,000.
CITY_POPULATION = {"Paris": 2_200_000, "Lyon": 515_695, "Marseille": 870_018}
DEFAULT_POPULATION = 100_000


def regional_store_performance(spark: SparkSession, source, populations: dict | None = None) -> DataFrame:
    """Live orders per store country, region, city and quarter, with market penetration.

    Orders must match a customer on file. They are first reduced to one row per
    (store, quarter, customer), which is what the semi-join to customers and
    the distinct counts need, so the growing customer table never meets raw
    orders. All rows of a customer lie in one partition from then on; each
    customer is marked once per place and quarter, so that stores and customers
    are counted from one row per store and quarter.
    """
    t = load_tables(spark, source)
    pops = CITY_POPULATION if populations is None else populations
    o = t.live_orders("customer_id", "store_id", "order_date", "total_amount").select(
        "customer_id", "store_id", quarter_start("order_date").alias("sales_quarter"), "total_amount"
    )
    stores = t.dim("stores", "store_id", "country", "region", "city", "surface_m2")
    per = t.spread(o, "customer_id").groupBy("store_id", "sales_quarter", "customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("amount")
    )
    per = per.join(t.customers.select("customer_id"), "customer_id", "left_semi").join(stores, "store_id")
    place = ["country", "region", "city", "sales_quarter"]
    visits = F.row_number().over(Window.partitionBy("customer_id", *place).orderBy("store_id"))
    per_store = per.withColumn("first_visit", (visits == 1).cast("bigint")).groupBy(*place, "store_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("first_visit").alias("customers"),
        F.sum("amount").alias("amount"),
        F.sum(F.col("surface_m2").cast("bigint") * F.col("n_orders")).alias("surface"),
        F.sum(F.when(F.col("surface_m2").isNotNull(), F.col("n_orders"))).alias("surface_orders"),
    )
    agg = per_store.groupBy(*place).agg(
        F.count("store_id").alias("store_count"),
        F.sum("n_orders").alias("total_orders"),
        F.sum("customers").alias("unique_customers"),
        F.sum("amount").alias("total_revenue"),
        F.sum("surface").alias("total_surface_m2"),
        F.sum("surface_orders").alias("_surface_orders"),
    )
    pop = F.lit(DEFAULT_POPULATION)
    for city, n in pops.items():
        pop = F.when(F.col("city") == F.lit(city), F.lit(n)).otherwise(pop)
    out = (
        agg.withColumn("avg_order_value", ratio("total_revenue", "total_orders"))
        .withColumn("avg_surface_m2", ratio("total_surface_m2", "_surface_orders"))
        .withColumn("revenue_per_store", ratio("total_revenue", "store_count"))
        .withColumn("revenue_per_m2", ratio("total_revenue", "total_surface_m2"))
        .withColumn("customers_per_store", ratio("unique_customers", "store_count"))
        .withColumn("market_penetration", ratio("unique_customers", pop))
        .withColumn("created_date", F.localtimestamp())
    )
    return conform(
        out,
        "country string, region string, city string, sales_quarter date, store_count bigint, "
        "total_orders bigint, unique_customers bigint, total_revenue decimal(22,2), "
        "avg_order_value double, total_surface_m2 bigint, avg_surface_m2 double, "
        "revenue_per_store double, revenue_per_m2 double, customers_per_store double, "
        "market_penetration double, created_date timestamp_ntz",
    )


def seasonal_analysis(spark: SparkSession, source) -> DataFrame:
    """Live line sales per category and calendar day, with seasonal index and growth.

    ``monthly_avg_revenue`` is the mean daily revenue of the category-year;
    ``yoy_growth`` compares with the previous row of the same category and
    month ordered by (year, ISO week, weekday), as the mart defines it; a true
    year-on-year growth is :func:`comptoir.plans.analyses.revenue_growth`.
    Both windows run over the aggregated rows (categories × days), not lines.
    """
    t = load_tables(spark, source)
    products = t.dim("products", "product_id", "category_id")
    cats = t.dim("categories", "category_id", F.col("name").alias("category_name"))
    j = (
        live_order_lines(t, ("customer_id", "order_date"), ("product_id", "quantity", "line_total"))
        .join(products, "product_id")
        .join(cats, "category_id")
    )
    # One row per (order, category) first, on the join's order_id partitioning (no shuffle): an order's
    # lines of one category fall on one day, so the day's orders become a plain count.
    per_pair = j.groupBy("order_id", "category_id", "category_name", "customer_id", "order_date").agg(
        F.sum("line_total").alias("r"), F.sum("quantity").alias("q")
    )
    d = F.col("order_date")
    per_pair = per_pair.select(
        "category_id",
        "category_name",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        "customer_id", "r", "q",
    )
    keys = per_pair.columns[:7]
    # Then one row per customer, category and day, so the day's customers become a plain count too.
    per_customer = t.spread(per_pair, *keys, "customer_id").groupBy(*keys, "customer_id").agg(
        F.sum("r").alias("r"), F.sum("q").alias("q"), F.count(F.lit(1)).alias("n")
    )
    agg = per_customer.groupBy(*keys).agg(
        F.sum("r").alias("revenue"),
        F.sum("q").alias("units_sold"),
        F.sum("n").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
    )
    cy = Window.partitionBy("category_id", "year")
    prev = Window.partitionBy("category_id", "month").orderBy("year", "week_of_year", "day_of_week")
    p = F.lag("revenue").over(prev)
    out = (
        agg.withColumn(
            "monthly_avg_revenue",
            F.sum("revenue").over(cy).cast("double") / F.count("revenue").over(cy).cast("double"),
        )
        .withColumn("seasonal_index", ratio("revenue", "monthly_avg_revenue"))
        .withColumn("yoy_growth", ratio(F.col("revenue") - p, p))
        .withColumn("created_date", F.localtimestamp())
    )
    return conform(
        out,
        "category_id bigint, category_name string, year int, month int, quarter int, "
        "week_of_year int, day_of_week int, revenue decimal(22,2), units_sold bigint, "
        "order_count bigint, customer_count bigint, monthly_avg_revenue double, "
        "seasonal_index double, yoy_growth double, created_date timestamp_ntz",
    )


MARTS = (
    ("monthly_sales_summary", monthly_sales_summary),
    ("customer_segment_analysis", customer_segment_analysis),
    ("product_category_performance", product_category_performance),
    ("regional_store_performance", regional_store_performance),
    ("seasonal_analysis", seasonal_analysis),
)


def refresh_marts(
    spark: SparkSession, source, root: str | None = None, as_of: str = DEFAULT_AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Build the five marts in order, overwrite each as a table under ``root``, report row counts.

    Each mart's row count is observed during its write (no second pass). The
    first failure stops the run: later marts are not written and the error is
    raised. The inputs the marts share are read afresh by each, which keeps
    executors free of cached data between marts.
    """
    from comptoir.session import work_dir
    from comptoir.sources.files import write_mart

    t = load_tables(spark, source)
    root = root or work_dir(spark, "marts")
    counts = []
    for name, build in MARTS:
        df = build(spark, t, as_of=as_of) if name == "customer_segment_analysis" else build(spark, t)
        counts.append((name, write_mart(df, name, root, fmt)))
    return spark.createDataFrame(counts, "mart string, row_count bigint")


# Reference SQL (DuckDB) for the tests: each states what its mart returns.
_LIVE_LINES = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total
      FROM order_lines)
"""

MONTHLY_SALES_SUMMARY_SQL = _LIVE_LINES + """
SELECT date_trunc('month', o.order_date)::DATE AS sales_month, s.store_id, s.name AS store_name, s.city, s.region,
       s.store_type, count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers,
       sum(l.line_total) AS total_revenue, sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value,
       sum(l.quantity)::BIGINT AS total_units_sold, count(DISTINCT l.product_id) AS unique_products_sold,
       sum(o.discount_amount) AS total_discounts, sum(o.tax_amount) AS total_tax,
       sum(l.line_total)::DOUBLE / count(DISTINCT o.customer_id) AS revenue_per_customer,
       sum(l.quantity)::DOUBLE / count(DISTINCT o.order_id) AS units_per_order
FROM o JOIN l ON l.order_id = o.order_id JOIN stores s ON s.store_id = o.store_id
GROUP BY ALL
"""

CUSTOMER_SEGMENT_ANALYSIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
j AS (SELECT c.customer_id, c.customer_segment, c.country, c.region, o.order_id, o.order_date, o.total_amount
      FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
      WHERE o.status IS NULL OR o.status <> 'Cancelled'),
w AS (SELECT *, order_date >= TIMESTAMP '2026-01-01' - INTERVAL 365 DAY AS in12,
             order_date >= TIMESTAMP '2026-01-01' - INTERVAL 180 DAY AS in6,
             order_date >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY AS in3 FROM j),
g AS (
SELECT customer_segment, country, region, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT CASE WHEN in12 THEN customer_id END) AS a12,
       count(DISTINCT CASE WHEN in6 THEN customer_id END) AS a6,
       count(DISTINCT CASE WHEN in3 THEN customer_id END) AS a3,
       coalesce(sum(CASE WHEN in12 THEN total_amount END), 0) AS r12,
       coalesce(sum(CASE WHEN in6 THEN total_amount END), 0) AS r6,
       coalesce(sum(CASE WHEN in3 THEN total_amount END), 0) AS r3,
       count(DISTINCT CASE WHEN in12 THEN order_id END) AS o12,
       sum(CASE WHEN in12 THEN total_amount END)::DOUBLE / count(CASE WHEN in12 THEN total_amount END) AS aov12
FROM w GROUP BY customer_segment, country, region)
SELECT customer_segment, country, region, total_customers, a12 AS active_customers_12m, a6 AS active_customers_6m,
       a3 AS active_customers_3m, r12 AS revenue_12m, r6 AS revenue_6m, r3 AS revenue_3m, o12 AS orders_12m,
       aov12 AS avg_order_value_12m, a6::DOUBLE / nullif(a12, 0) AS retention_rate_6m,
       a3::DOUBLE / nullif(a6, 0) AS retention_rate_3m, r12::DOUBLE / nullif(a12, 0) AS revenue_per_customer_12m,
       o12::DOUBLE / nullif(a12, 0) AS order_frequency_12m, aov12 * (o12::DOUBLE / nullif(a12, 0)) * 24 AS customer_lifetime_value
FROM g
"""

PRODUCT_CATEGORY_PERFORMANCE_SQL = _LIVE_LINES + """
, g AS (
SELECT c.category_id, c.name AS category_name, p.brand, date_trunc('month', o.order_date)::DATE AS sales_month,
       count(DISTINCT p.product_id) AS unique_products, count(DISTINCT o.order_id) AS total_orders,
       sum(l.quantity)::BIGINT AS total_units_sold, sum(l.line_total) AS total_revenue,
       sum(l.quantity * p.cost) AS total_cost, sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_selling_price,
       sum(p.price)::DOUBLE / count(p.price) AS avg_list_price, sum(p.cost)::DOUBLE / count(p.cost) AS avg_cost,
       sum(p.stock_quantity)::BIGINT AS total_stock, count(DISTINCT o.customer_id) AS unique_customers
FROM l JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id
JOIN o ON o.order_id = l.order_id GROUP BY ALL)
SELECT *, (total_revenue - total_cost)::DOUBLE / nullif(total_revenue, 0) AS profit_margin,
       total_cost::DOUBLE / nullif(total_stock, 0) AS inventory_turnover,
       total_revenue::DOUBLE / nullif(unique_products, 0) AS revenue_per_product,
       total_units_sold::DOUBLE / nullif(unique_customers, 0) AS units_per_customer
FROM g
"""

REGIONAL_STORE_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders WHERE status <> 'Cancelled'),
j AS (SELECT s.country, s.region, s.city, date_trunc('quarter', o.order_date)::DATE AS sales_quarter, s.store_id,
             o.order_id, o.customer_id, o.total_amount, s.surface_m2
      FROM o JOIN stores s ON s.store_id = o.store_id JOIN customers c ON c.customer_id = o.customer_id),
g AS (SELECT country, region, city, sales_quarter, count(DISTINCT store_id) AS store_count,
             count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
             sum(total_amount) AS total_revenue, sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value,
             sum(surface_m2)::BIGINT AS total_surface_m2, sum(surface_m2)::DOUBLE / count(surface_m2) AS avg_surface_m2
      FROM j GROUP BY ALL)
SELECT *, total_revenue::DOUBLE / nullif(store_count, 0) AS revenue_per_store,
       total_revenue::DOUBLE / nullif(total_surface_m2, 0) AS revenue_per_m2,
       unique_customers::DOUBLE / nullif(store_count, 0) AS customers_per_store,
       unique_customers::DOUBLE / CASE city WHEN 'Paris' THEN 2200000 WHEN 'Lyon' THEN 515695
                                            WHEN 'Marseille' THEN 870018 ELSE 100000 END AS market_penetration
FROM g
"""

SEASONAL_ANALYSIS_SQL = _LIVE_LINES + """
, g AS (
SELECT c.category_id, c.name AS category_name, year(o.order_date)::INT AS year, month(o.order_date)::INT AS month,
       quarter(o.order_date)::INT AS quarter, weekofyear(o.order_date)::INT AS week_of_year,
       (dayofweek(o.order_date) + 1)::INT AS day_of_week, sum(l.line_total) AS revenue,
       sum(l.quantity)::BIGINT AS units_sold, count(DISTINCT o.order_id) AS order_count,
       count(DISTINCT o.customer_id) AS customer_count
FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id GROUP BY ALL),
w AS (SELECT *, avg(revenue::DOUBLE) OVER (PARTITION BY category_id, year) AS monthly_avg_revenue,
             lag(revenue) OVER (PARTITION BY category_id, month ORDER BY year, week_of_year, day_of_week) AS p FROM g)
SELECT category_id, category_name, year, month, quarter, week_of_year, day_of_week, revenue, units_sold, order_count,
       customer_count, monthly_avg_revenue, revenue::DOUBLE / nullif(monthly_avg_revenue, 0) AS seasonal_index,
       (revenue - p)::DOUBLE / nullif(p, 0) AS yoy_growth
FROM w
"""

REFRESH_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("monthly_sales_summary", MONTHLY_SALES_SUMMARY_SQL),
        ("customer_segment_analysis", CUSTOMER_SEGMENT_ANALYSIS_SQL),
        ("product_category_performance", PRODUCT_CATEGORY_PERFORMANCE_SQL),
        ("regional_store_performance", REGIONAL_STORE_PERFORMANCE_SQL),
        ("seasonal_analysis", SEASONAL_ANALYSIS_SQL),
    )
)
