"""Semantic-model measures, value tiers and the rankings built on them.

Order measures are aggregated on orders and line measures on lines; when both
are wanted together they are aggregated separately at their own grain and
joined on the (null-safe) dimension keys, so neither is inflated by the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import attach_row, conform, mean, month_start, ratio, tier_label
from comptoir.plans.views import PRODUCT_SALES_SQL, product_sales
from comptoir.sources.tables import Tables, load_tables

#: Customer value tiers on total order revenue (bounds inclusive).
VALUE_TIERS = [
    (15_000, "VIP Diamond"),
    (10_000, "VIP Premium"),
    (5_000, "VIP Gold"),
    (2_000, "Client Fidèle"),
]
VALUE_TIER_DEFAULT = "Client Standard"

#: Product classes on units sold (bounds inclusive).
PRODUCT_CLASSES = [(1_000, "Best-seller"), (500, "Populaire"), (100, "Standard")]
PRODUCT_CLASS_DEFAULT = "Faible rotation"

#: Store classes on order revenue (bounds inclusive).
STORE_CLASSES = [(800_000, "Top Performer"), (500_000, "Bon Performer"), (200_000, "Performer Moyen")]
STORE_CLASS_DEFAULT = "Sous-Performer"


def _orders_by_region_month(t: Tables) -> DataFrame:
    o = t.order_cols("store_id", "order_date", "total_amount")
    return o.join(t.dim("stores", "store_id", "region"), "store_id", "left").withColumn(
        "order_month", month_start("order_date")
    )


def order_measures(spark: SparkSession, source) -> DataFrame:
    """Revenue, order count and average basket per store region and month, all statuses."""
    t = load_tables(spark, source)
    agg = _orders_by_region_month(t).groupBy("region", "order_month").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    return conform(
        agg.withColumn("avg_basket", ratio("revenue", "order_count")),
        "region string, order_month date, revenue decimal(22,2), order_count bigint, avg_basket double",
    )


def line_measures(spark: SparkSession, source) -> DataFrame:
    """Units, undiscounted revenue, mean unit price and mean discount per product category."""
    t = load_tables(spark, source)
    cats = t.dim("categories", F.col("category_id").alias("_cid"), F.col("name").alias("category_name"))
    ln = (
        t.lines.join(t.dim("products", "product_id", "category_id"), "product_id", "left")
        .join(cats, F.col("category_id") == F.col("_cid"), "left")
        .select(F.col("_cid").alias("category_id"), "category_name", "quantity", "unit_price", "discount_percent")
    )
    agg = ln.groupBy("category_id", "category_name").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("gross_revenue"),
        mean("unit_price").alias("avg_unit_price"),
        mean("discount_percent").alias("avg_discount_percent"),
    )
    return conform(
        agg,
        "category_id bigint, category_name string, units bigint, gross_revenue decimal(22,2), "
        "avg_unit_price double, avg_discount_percent double",
    )


def mixed_grain_measures(spark: SparkSession, source) -> DataFrame:
    """Order and line measures per store region and month, each at its own grain.

    Lines reach region and month through their order; the two aggregates are
    full-joined on null-safe keys, so the sum of revenue equals the order total.
    """
    t = load_tables(spark, source)
    orders = _orders_by_region_month(t)
    om = orders.groupBy("region", "order_month").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    lm = (
        orders.select("order_id", "region", "order_month")
        .join(t.lines, "order_id")
        .groupBy("region", "order_month")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("gross_revenue"),
            mean("unit_price").alias("avg_unit_price"),
            mean("discount_percent").alias("avg_discount_percent"),
        )
        .withColumnRenamed("region", "_r")
        .withColumnRenamed("order_month", "_m")
    )
    j = om.join(lm, om["region"].eqNullSafe(lm["_r"]) & om["order_month"].eqNullSafe(lm["_m"]), "full")
    has_orders = F.col("order_count").isNotNull()
    out = (
        j.withColumn("region", F.when(has_orders, F.col("region")).otherwise(F.col("_r")))
        .withColumn("order_month", F.when(has_orders, F.col("order_month")).otherwise(F.col("_m")))
        .withColumn("avg_basket", ratio("revenue", "order_count"))
    )
    return conform(
        out,
        "region string, order_month date, revenue decimal(22,2), order_count bigint, avg_basket double, "
        "units bigint, gross_revenue decimal(22,2), avg_unit_price double, avg_discount_percent double",
    )


def customer_revenue(t: Tables) -> DataFrame:
    """Every customer on file with order revenue (null without orders) and order count."""
    per = t.order_cols("customer_id", "total_amount").groupBy("customer_id").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
    return (
        t.customers.select("customer_id", "customer_segment")
        .join(per, "customer_id", "left")
        .withColumn("order_count", F.coalesce("order_count", F.lit(0)))
        .withColumn("tier", tier_label("revenue", VALUE_TIERS, VALUE_TIER_DEFAULT))
    )


def customer_value_tier(spark: SparkSession, source) -> DataFrame:
    """Every customer's value tier on total order revenue (bounds inclusive)."""
    t = load_tables(spark, source)
    return conform(customer_revenue(t), "customer_id bigint, revenue decimal(22,2), order_count bigint, tier string")


def product_class(spark: SparkSession, source) -> DataFrame:
    """Every catalogue product's class on units sold, all statuses (bounds inclusive)."""
    t = load_tables(spark, source)
    units = t.lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    out = t.products.select("product_id").join(units, "product_id", "left").withColumn(
        "product_class", tier_label("units", PRODUCT_CLASSES, PRODUCT_CLASS_DEFAULT)
    )
    return conform(out, "product_id bigint, units bigint, product_class string")


def store_class(spark: SparkSession, source) -> DataFrame:
    """Every store's class on order revenue, all statuses (bounds inclusive)."""
    t = load_tables(spark, source)
    rev = t.order_cols("store_id", "total_amount").groupBy("store_id").agg(F.sum("total_amount").alias("revenue"))
    out = t.stores.select("store_id").join(rev, "store_id", "left").withColumn(
        "store_class", tier_label("revenue", STORE_CLASSES, STORE_CLASS_DEFAULT)
    )
    return conform(out, "store_id bigint, revenue decimal(22,2), store_class string")


def tier_summary(spark: SparkSession, source) -> DataFrame:
    """Members, revenue, revenue share and average basket per customer value tier.

    The share window runs over the five tier rows only.
    """
    t = load_tables(spark, source)
    agg = customer_revenue(t).groupBy("tier").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.sum("order_count").alias("orders"),
    )
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    out = agg.withColumn("revenue_share", ratio("revenue", total)).withColumn(
        "avg_basket", ratio("revenue", "orders")
    )
    return conform(
        out,
        "tier string, members bigint, revenue decimal(22,2), orders bigint, revenue_share double, avg_basket double",
    )


def best_sellers_by_category(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """The n products with the most units within each category, all statuses."""
    t = load_tables(spark, source)
    units = t.lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    j = units.join(
        t.dim("products", "product_id", F.col("name").alias("product_name"), "category_id"), "product_id"
    ).join(t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id")
    w = Window.partitionBy("category_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    out = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return conform(
        out,
        "category_id bigint, category_name string, rank int, product_id bigint, product_name string, units bigint",
    )


def top_stores_by_region(spark: SparkSession, source, n: int = 3) -> DataFrame:
    """The n stores with the highest revenue within each region, with their share of it."""
    t = load_tables(spark, source)
    rev = t.order_cols("store_id", "total_amount").groupBy("store_id").agg(F.sum("total_amount").alias("revenue"))
    j = rev.join(t.dim("stores", "store_id", F.col("name").alias("store_name"), "region"), "store_id")
    region = Window.partitionBy("region")
    ranked = (
        j.withColumn("region_revenue", F.sum("revenue").over(region))
        .withColumn(
            "rank", F.row_number().over(region.orderBy(F.col("revenue").desc(), F.col("store_id").asc()))
        )
        .where(F.col("rank") <= n)
        .withColumn("share", ratio("revenue", "region_revenue"))
    )
    return conform(
        ranked,
        "region string, rank int, store_id bigint, store_name string, revenue decimal(22,2), "
        "region_revenue decimal(22,2), share double",
    )


def basket_by_segment(spark: SparkSession, source) -> DataFrame:
    """Orders, revenue and average basket per customer segment, all statuses."""
    t = load_tables(spark, source)
    per = t.order_cols("customer_id", "total_amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s")
    )
    agg = per.join(t.customers.select("customer_id", "customer_segment"), "customer_id").groupBy(
        "customer_segment"
    ).agg(F.sum("n").alias("orders"), F.sum("s").alias("revenue"))
    return conform(
        agg.withColumn("avg_basket", ratio("revenue", "orders")),
        "customer_segment string, orders bigint, revenue decimal(22,2), avg_basket double",
    )


def best_margin_by_category(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """The n products with the best margin percentage within each category name.

    Candidates are the product sales rows (products with a live sale).
    """
    ps = product_sales(spark, source)
    w = Window.partitionBy("category_name").orderBy(
        F.col("profit_margin_pct").desc_nulls_last(), F.col("product_id").asc()
    )
    out = ps.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return conform(
        out, "category_name string, rank int, product_id bigint, product_name string, profit_margin_pct double"
    )


def tier_sales_trend(spark: SparkSession, source, tier: str | None = "VIP Diamond") -> DataFrame:
    """Monthly revenue, orders and buyers of one value tier's customers (all customers if None).

    Tier members are selected with a semi-join on the per-customer tier, so the
    customer table is never joined to raw orders.
    """
    t = load_tables(spark, source)
    o = t.order_cols("customer_id", "order_date", "total_amount")
    if tier is not None:
        per = o.groupBy("customer_id").agg(F.sum("total_amount").alias("revenue")).join(
            t.customers.select("customer_id"), "customer_id", "left_semi"
        )
        members = per.where(tier_label("revenue", VALUE_TIERS, VALUE_TIER_DEFAULT) == F.lit(tier)).select(
            "customer_id"
        )
        o = o.join(members, "customer_id", "left_semi")
    agg = o.groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    return conform(agg, "order_month date, revenue decimal(22,2), orders bigint, buyers bigint")


def price_realization(spark: SparkSession, source) -> DataFrame:
    """Average selling price against list price for each product sold."""
    t = load_tables(spark, source)
    agg = t.lines.groupBy("product_id").agg(mean("unit_price").alias("avg_selling_price"))
    out = (
        agg.join(t.dim("products", "product_id", F.col("name").alias("product_name"), F.col("price").alias("list_price")), "product_id")
        .withColumn("price_gap", F.col("avg_selling_price") - F.col("list_price").cast("double"))
        .withColumn("realization", ratio("avg_selling_price", "list_price"))
    )
    return conform(
        out,
        "product_id bigint, product_name string, list_price decimal(10,2), avg_selling_price double, "
        "price_gap double, realization double",
    )


# Reference SQL (DuckDB) for the tests.
ORDER_MEASURES_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT s.region, date_trunc('month', o.order_date)::DATE AS order_month, sum(o.total_amount) AS revenue,
       count(DISTINCT o.order_id) AS order_count, sum(o.total_amount)::DOUBLE / count(DISTINCT o.order_id) AS avg_basket
FROM o LEFT JOIN stores s ON s.store_id = o.store_id GROUP BY ALL
"""

LINE_MEASURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT c.category_id, c.name AS category_name, sum(l.quantity)::BIGINT AS units,
       sum(l.quantity * l.unit_price) AS gross_revenue, sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_unit_price,
       sum(l.discount_percent)::DOUBLE / count(l.discount_percent) AS avg_discount_percent
FROM l LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN categories c ON c.category_id = p.category_id
GROUP BY ALL
"""

MIXED_GRAIN_MEASURES_SQL = """
WITH o AS (SELECT DISTINCT o.*, s.region, date_trunc('month', o.order_date)::DATE AS order_month
           FROM (SELECT DISTINCT * FROM retail_orders) o LEFT JOIN stores s ON s.store_id = o.store_id),
l AS (SELECT DISTINCT * FROM order_lines),
om AS (SELECT region, order_month, sum(total_amount) AS revenue, count(*) AS order_count FROM o GROUP BY ALL),
lm AS (SELECT o.region, o.order_month, sum(l.quantity)::BIGINT AS units, sum(l.quantity * l.unit_price) AS gross_revenue,
              sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_unit_price,
              sum(l.discount_percent)::DOUBLE / count(l.discount_percent) AS avg_discount_percent
       FROM l JOIN o ON o.order_id = l.order_id GROUP BY ALL)
SELECT coalesce(om.order_month, lm.order_month) AS order_month,
       CASE WHEN om.order_month IS NOT NULL THEN om.region ELSE lm.region END AS region,
       om.revenue, om.order_count, om.revenue::DOUBLE / om.order_count AS avg_basket, lm.units, lm.gross_revenue,
       lm.avg_unit_price, lm.avg_discount_percent
FROM om FULL JOIN lm ON om.region IS NOT DISTINCT FROM lm.region AND om.order_month = lm.order_month
"""

_CUSTOMER_REVENUE = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
cr AS (SELECT c.customer_id, c.customer_segment, sum(o.total_amount) AS revenue, count(o.order_id) AS order_count
       FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.customer_segment),
t AS (SELECT *, CASE WHEN revenue >= 15000 THEN 'VIP Diamond' WHEN revenue >= 10000 THEN 'VIP Premium'
                     WHEN revenue >= 5000 THEN 'VIP Gold' WHEN revenue >= 2000 THEN 'Client Fidèle'
                     ELSE 'Client Standard' END AS tier FROM cr)
"""

CUSTOMER_VALUE_TIER_SQL = _CUSTOMER_REVENUE + "SELECT customer_id, revenue, order_count, tier FROM t"

PRODUCT_CLASS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT p.product_id, sum(l.quantity)::BIGINT AS units FROM products p LEFT JOIN l ON l.product_id = p.product_id
      GROUP BY p.product_id)
SELECT product_id, units, CASE WHEN units >= 1000 THEN 'Best-seller' WHEN units >= 500 THEN 'Populaire'
                               WHEN units >= 100 THEN 'Standard' ELSE 'Faible rotation' END AS product_class FROM u
"""

STORE_CLASS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
r AS (SELECT s.store_id, sum(o.total_amount) AS revenue FROM stores s LEFT JOIN o ON o.store_id = s.store_id
      GROUP BY s.store_id)
SELECT store_id, revenue, CASE WHEN revenue >= 800000 THEN 'Top Performer' WHEN revenue >= 500000 THEN 'Bon Performer'
                               WHEN revenue >= 200000 THEN 'Performer Moyen' ELSE 'Sous-Performer' END AS store_class FROM r
"""

TIER_SUMMARY_SQL = _CUSTOMER_REVENUE + """
, g AS (SELECT tier, count(*) AS members, coalesce(sum(revenue), 0) AS revenue, sum(order_count)::BIGINT AS orders
        FROM t GROUP BY tier)
SELECT tier, members, revenue, orders, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       revenue::DOUBLE / nullif(orders, 0) AS avg_basket FROM g
"""

BEST_SELLERS_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT c.category_id, c.name AS category_name, p.product_id, p.name AS product_name, sum(l.quantity)::BIGINT AS units
      FROM l JOIN products p ON p.product_id = l.product_id JOIN categories c ON c.category_id = p.category_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id)::INT AS rank FROM u)
SELECT category_id, category_name, rank, product_id, product_name, units FROM r WHERE rank <= 5
"""

TOP_STORES_BY_REGION_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
r AS (SELECT s.region, s.store_id, s.name AS store_name, sum(o.total_amount) AS revenue
      FROM o JOIN stores s ON s.store_id = o.store_id GROUP BY ALL),
k AS (SELECT *, sum(revenue) OVER (PARTITION BY region) AS region_revenue,
             row_number() OVER (PARTITION BY region ORDER BY revenue DESC, store_id)::INT AS rank FROM r)
SELECT region, rank, store_id, store_name, revenue, region_revenue, revenue::DOUBLE / nullif(region_revenue, 0) AS share
FROM k WHERE rank <= 3
"""

BASKET_BY_SEGMENT_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT c.customer_segment, count(DISTINCT o.order_id) AS orders, sum(o.total_amount) AS revenue,
       sum(o.total_amount)::DOUBLE / count(DISTINCT o.order_id) AS avg_basket
FROM o JOIN customers c ON c.customer_id = o.customer_id GROUP BY ALL
"""

TIER_SALES_TREND_SQL = _CUSTOMER_REVENUE + """
SELECT date_trunc('month', o.order_date)::DATE AS order_month, sum(o.total_amount) AS revenue,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS buyers
FROM o WHERE o.customer_id IN (SELECT customer_id FROM t WHERE tier = 'VIP Diamond') GROUP BY ALL
"""

PRICE_REALIZATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.product_id, p.name AS product_name, p.price AS list_price,
       sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_selling_price,
       sum(l.unit_price)::DOUBLE / count(l.unit_price) - p.price::DOUBLE AS price_gap,
       (sum(l.unit_price)::DOUBLE / count(l.unit_price)) / nullif(p.price::DOUBLE, 0) AS realization
FROM l JOIN products p ON p.product_id = l.product_id GROUP BY p.product_id, p.name, p.price
"""


#: Dimensions reachable from orders, with the column that computes each.
ORDER_DIMENSIONS = {
    "order_month": lambda: month_start("order_date"),
    "order_year": lambda: F.year("order_date"),
    "status": lambda: F.col("status"),
    "store_id": lambda: F.col("store_id"),
    "store_name": lambda: F.col("store_name"),
    "store_city": lambda: F.col("store_city"),
    "region": lambda: F.col("region"),
    "store_type": lambda: F.col("store_type"),
    "customer_segment": lambda: F.col("customer_segment"),
    "customer_city": lambda: F.col("customer_city"),
    "customer_country": lambda: F.col("customer_country"),
}
#: Dimensions reachable from lines only (through the product).
LINE_DIMENSIONS = {
    "product_id": lambda: F.col("product_id"),
    "brand": lambda: F.col("brand"),
    "category_id": lambda: F.col("category_id"),
    "category_name": lambda: F.col("category_name"),
}
ORDER_MEASURES = ("revenue", "order_count", "avg_basket")
LINE_MEASURES = ("units", "gross_revenue", "avg_unit_price", "avg_discount_percent")


def measures_by(
    spark: SparkSession,
    source,
    by: tuple[str, ...] = ("customer_segment", "order_month"),
    measures: tuple[str, ...] = ORDER_MEASURES + LINE_MEASURES,
) -> DataFrame:
    """Order and line measures by any dimensions reachable from them, each aggregated at its own grain.

    Order measures (revenue Σ total_amount, order count, average basket) are
    aggregated on orders; line measures (units, gross revenue, mean unit price
    and mean discount) on lines, which reach order dimensions through their
    order. The two are full-joined on null-safe keys. Order measures cannot be
    split by a product dimension (an order spans several products), which
    raises ``ValueError``. All statuses count.
    """
    unknown = [d for d in by if d not in ORDER_DIMENSIONS and d not in LINE_DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions: {unknown}")
    want_orders = [m for m in measures if m in ORDER_MEASURES]
    want_lines = [m for m in measures if m in LINE_MEASURES]
    if want_orders and any(d in LINE_DIMENSIONS for d in by):
        raise ValueError("order measures cannot be split by a product dimension")
    t = load_tables(spark, source)
    o = t.order_cols("customer_id", "store_id", "order_date", "status", "total_amount")
    o = o.join(
        t.dim("stores", "store_id", F.col("name").alias("store_name"), F.col("city").alias("store_city"),
              "region", "store_type"),
        "store_id", "left",
    )
    if any(d.startswith("customer_") for d in by):
        o = o.join(
            t.customers.select("customer_id", "customer_segment", F.col("city").alias("customer_city"),
                               F.col("country").alias("customer_country")),
            "customer_id", "left",
        )
    keys = [ORDER_DIMENSIONS[d]().alias(d) for d in by if d in ORDER_DIMENSIONS]
    parts = []
    if want_orders:
        om = o.groupBy(*keys).agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
        parts.append(om.withColumn("avg_basket", ratio("revenue", "order_count")))
    if want_lines:
        ln = t.lines.join(o.select("order_id", *keys), "order_id")
        if any(d in LINE_DIMENSIONS for d in by):
            ln = ln.join(t.dim("products", "product_id", "brand", "category_id"), "product_id", "left").join(
                t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id", "left"
            )
        lkeys = [F.col(d) for d in by]
        parts.append(
            ln.groupBy(*lkeys).agg(
                F.sum("quantity").alias("units"),
                F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("gross_revenue"),
                mean("unit_price").alias("avg_unit_price"),
                mean("discount_percent").alias("avg_discount_percent"),
            )
        )
    out = parts[0]
    if len(parts) == 2:
        right = parts[1].select(*[F.col(d).alias(f"_r_{d}") for d in by], *LINE_MEASURES)
        cond = None
        for d in by:
            c = out[d].eqNullSafe(right[f"_r_{d}"])
            cond = c if cond is None else cond & c
        j = out.join(right, cond, "full") if cond is not None else attach_row(out, right)
        present = F.col("order_count").isNotNull()
        out = j.select(
            *[F.when(present, F.col(d)).otherwise(F.col(f"_r_{d}")).alias(d) for d in by],
            *ORDER_MEASURES, *LINE_MEASURES,
        )
    return out.select(*by, *[m for m in ORDER_MEASURES + LINE_MEASURES if m in measures])

MEASURES_BY_SQL = """
WITH o AS (SELECT o.*, c.customer_segment, date_trunc('month', o.order_date)::DATE AS order_month
           FROM (SELECT DISTINCT * FROM retail_orders) o LEFT JOIN customers c ON c.customer_id = o.customer_id),
l AS (SELECT DISTINCT * FROM order_lines),
om AS (SELECT customer_segment, order_month, sum(total_amount) AS revenue, count(*) AS order_count FROM o GROUP BY ALL),
lm AS (SELECT o.customer_segment, o.order_month, sum(l.quantity)::BIGINT AS units, sum(l.quantity * l.unit_price) AS gross_revenue,
              sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_unit_price,
              sum(l.discount_percent)::DOUBLE / count(l.discount_percent) AS avg_discount_percent
       FROM l JOIN o ON o.order_id = l.order_id GROUP BY ALL)
SELECT CASE WHEN om.order_count IS NOT NULL THEN om.customer_segment ELSE lm.customer_segment END AS customer_segment,
       coalesce(om.order_month, lm.order_month) AS order_month,
       om.revenue, om.order_count, om.revenue::DOUBLE / om.order_count AS avg_basket, lm.units, lm.gross_revenue,
       lm.avg_unit_price, lm.avg_discount_percent
FROM om FULL JOIN lm ON om.customer_segment IS NOT DISTINCT FROM lm.customer_segment AND om.order_month = lm.order_month
"""

BEST_MARGIN_BY_CATEGORY_SQL = "WITH ps AS (" + PRODUCT_SALES_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY profit_margin_pct DESC NULLS LAST, product_id)::INT AS rank
      FROM ps)
SELECT category_name, rank, product_id, product_name, profit_margin_pct FROM r WHERE rank <= 5
"""
