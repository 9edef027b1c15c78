"""Analytical views over the retail tables.

Each view is a function returning a lazy DataFrame; :func:`register_views`
also exposes them to SQL. Facts are aggregated to the view's grain on their
ids first, and descriptive columns are attached last, so wide text columns are
never shuffled with fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import (
    conform,
    days_between,
    full_name,
    mean,
    pct_rounded,
    ratio,
    ts_literal,
)
from comptoir.sources.tables import Tables, load_tables

DEFAULT_AS_OF = "2026-01-01"

PRODUCT_SALES_COLUMNS = (
    "product_id bigint, product_name string, category_name string, brand string, "
    "current_price decimal(10,2), product_cost decimal(10,2), total_orders bigint, "
    "total_quantity_sold bigint, total_revenue decimal(22,2), avg_selling_price double, "
    "total_profit decimal(24,2), profit_margin_pct double, unique_customers bigint, "
    "first_sale_date timestamp_ntz, last_sale_date timestamp_ntz"
)


def order_line_totals(spark: SparkSession, source) -> DataFrame:
    """Each distinct order line with its discounted, per-line rounded total."""
    t = load_tables(spark, source)
    return conform(
        t.lines,
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(10,2), discount_percent decimal(5,2), line_total decimal(12,2)",
    )


def product_sales(spark: SparkSession, source) -> DataFrame:
    """Per product with at least one live sale.

    Lines of live orders are aggregated per product, then joined to the
    product and its category (inner, so products of unknown categories drop).
    ``profit_margin_pct`` uses the unweighted mean selling price and ignores
    discounts, as the view defines it.
    """
    t = load_tables(spark, source)
    o = t.live_orders("customer_id", "order_date")
    ln = t.lines.select("order_id", "product_id", "quantity", "unit_price", "line_total")
    # One row per (order, product) first: the join output is partitioned by order_id, so this adds no
    # shuffle, and the orders of a product become a plain count instead of a second distinct count.
    per_pair = o.join(ln, "order_id").groupBy("order_id", "product_id", "customer_id", "order_date").agg(
        F.sum("quantity").alias("q"),
        F.sum("line_total").alias("r"),
        F.sum("unit_price").alias("ps"),
        F.count("unit_price").alias("pn"),
    )
    agg = per_pair.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("q").alias("total_quantity_sold"),
        F.sum("r").alias("total_revenue"),
        F.sum("ps").alias("_price_sum"),
        F.sum("pn").alias("_price_n"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    products = t.dim(
        "products", "product_id", F.col("name").alias("product_name"), "category_id", "brand",
        F.col("price").alias("current_price"), F.col("cost").alias("product_cost"),
    )
    cats = t.dim("categories", "category_id", F.col("name").alias("category_name"))
    out = (
        agg.join(products, "product_id")
        .join(cats, "category_id")
        .withColumn("avg_selling_price", ratio("_price_sum", "_price_n"))
        .withColumn(
            "total_profit",
            F.col("total_revenue") - F.col("total_quantity_sold").cast("decimal(20,0)") * F.col("product_cost"),
        )
        .withColumn(
            "profit_margin_pct",
            pct_rounded(
                F.col("_price_sum") - F.col("product_cost") * F.col("_price_n").cast("decimal(20,0)"),
                F.col("_price_sum"),
            ),
        )
    )
    return conform(out, PRODUCT_SALES_COLUMNS)


def _store_order_stats(t: Tables) -> DataFrame:
    o = t.order_cols("customer_id", "store_id", "order_date", "status", "total_amount")
    return o.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_amount").alias("total_revenue"),
        mean("total_amount").alias("avg_order_value"),
        F.count_distinct(F.to_date("order_date")).alias("active_days"),
        F.count(F.when(F.col("status") == "Delivered", 1)).alias("delivered_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def store_performance(spark: SparkSession, source) -> DataFrame:
    """Every store with its order statistics over all statuses.

    Counts are 0 and money is null for a store without orders; revenue per m²
    is null when the surface is 0 or unknown.
    """
    t = load_tables(spark, source)
    s = t.stores.select(
        "store_id", F.col("name").alias("store_name"), "city", "region", "country", "store_type", "surface_m2"
    )
    out = s.join(_store_order_stats(t), "store_id", "left")
    for c in ("total_orders", "unique_customers", "active_days", "delivered_orders"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    out = out.withColumn(
        "revenue_per_m2", F.when(F.col("surface_m2") != 0, ratio("total_revenue", "surface_m2"))
    ).withColumn(
        "delivery_success_rate",
        F.when(F.col("total_orders") > 0, pct_rounded("delivered_orders", "total_orders")),
    )
    return conform(
        out,
        "store_id bigint, store_name string, city string, region string, country string, "
        "store_type string, surface_m2 int, total_orders bigint, unique_customers bigint, "
        "total_revenue decimal(22,2), avg_order_value double, revenue_per_m2 double, "
        "active_days bigint, delivered_orders bigint, delivery_success_rate double, "
        "first_order_date timestamp_ntz, last_order_date timestamp_ntz",
    )


def lifecycle_status(days: F.Column) -> F.Column:
    """≤30 days Active, ≤90 At Risk, ≤365 Dormant, else (or never) Lost."""
    return (
        F.when(days <= 30, "Active")
        .when(days <= 90, "At Risk")
        .when(days <= 365, "Dormant")
        .otherwise("Lost")
    )


CUSTOMER_ANALYSIS_COLUMNS = (
    "customer_id bigint, customer_name string, email string, customer_segment string, city string, "
    "region string, country string, registration_date date, age int, gender string, is_active boolean, "
    "total_orders bigint, total_spent decimal(22,2), avg_order_value double, "
    "spend_last_12m decimal(22,2), spend_last_3m decimal(22,2), unique_products_purchased bigint, "
    "stores_visited bigint, first_order_date timestamp_ntz, last_order_date timestamp_ntz, "
    "days_since_last_order int, lifecycle_status string"
)


def customer_analysis(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF, grain: str = "joined") -> DataFrame:
    """Every customer with profile, spend, recency and lifecycle, over all statuses.

    ``grain="joined"`` (default) sums and averages ``total_amount`` over joined
    order-line rows, so an order counts once per line (once if it has none), as
    the view defines spend. ``grain="entity"`` counts each order once.
    Recent spend uses calendar months back from ``as_of``.
    """
    if grain not in ("joined", "entity"):
        raise ValueError("grain must be 'joined' or 'entity'")
    t = load_tables(spark, source)
    asof = ts_literal(as_of)
    stores = t.dim("stores", F.col("store_id").alias("_sid"))
    o = t.order_cols("customer_id", "store_id", "order_date", "total_amount")
    o = o.join(stores, o["store_id"] == F.col("_sid"), "left")
    lines = t.lines.select("order_id", "product_id")
    # Each order belongs to one customer: reduce lines per order (no shuffle, shared partitioning),
    # then aggregate orders; an order weighs once per line, or once if it has no line.
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    o = o.join(per_order, "order_id", "left")
    w = F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(1)) if grain == "joined" else F.lit(1)
    amt = F.col("total_amount") * w
    d12 = F.add_months(F.to_date(asof), -12).cast("timestamp_ntz")
    d3 = F.add_months(F.to_date(asof), -3).cast("timestamp_ntz")
    by_order = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(amt).alias("total_spent"),
        F.try_divide(F.sum(amt).cast("double"), F.sum(w).cast("double")).alias("avg_order_value"),
        F.sum(F.when(F.col("order_date") >= d12, amt)).alias("spend_last_12m"),
        F.sum(F.when(F.col("order_date") >= d3, amt)).alias("spend_last_3m"),
        F.count_distinct("_sid").alias("stores_visited"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    by_product = (
        o.select("order_id", "customer_id").join(lines, "order_id")
        .groupBy("customer_id").agg(F.count_distinct("product_id").alias("unique_products_purchased"))
    )
    per = by_order.join(by_product, "customer_id", "left")
    c = t.customers.select(
        "customer_id", full_name().alias("customer_name"), "email", "customer_segment", "city", "region",
        "country", "registration_date", "date_of_birth", "gender", "is_active",
    )
    out = c.join(per, "customer_id", "left")
    days = days_between("last_order_date", asof)
    out = (
        out.withColumn("age", F.year(asof) - F.year("date_of_birth"))
        .withColumn("total_orders", F.coalesce("total_orders", F.lit(0)))
        .withColumn("unique_products_purchased", F.coalesce("unique_products_purchased", F.lit(0)))
        .withColumn("stores_visited", F.coalesce("stores_visited", F.lit(0)))
        .withColumn("spend_last_12m", F.coalesce("spend_last_12m", F.lit(0)))
        .withColumn("spend_last_3m", F.coalesce("spend_last_3m", F.lit(0)))
        .withColumn("days_since_last_order", days)
        .withColumn("lifecycle_status", lifecycle_status(days))
    )
    return conform(out, CUSTOMER_ANALYSIS_COLUMNS)


def sales_trends(spark: SparkSession, source, grain: str = "joined") -> DataFrame:
    """Live sales per date and hour with calendar parts.

    ``grain="joined"`` (default) sums and averages order totals over joined
    order-line rows, as the view defines them; ``grain="entity"`` counts each
    order's total once. Sunday is day 0.

    Each order falls in one date and hour, so lines are reduced to one row per
    order first (on the shared order_id partitioning) and the order measures
    are aggregated from orders; only the distinct products need line rows.
    """
    if grain not in ("joined", "entity"):
        raise ValueError("grain must be 'joined' or 'entity'")
    t = load_tables(spark, source)
    o = (
        t.live_orders("customer_id", "store_id", "order_date", "total_amount")
        .join(t.dim("stores", "store_id"), "store_id", "left_semi")
        .withColumn("sales_date", F.to_date("order_date"))
        .withColumn("hour_of_day", F.hour("order_date"))
    )
    lines = t.lines.select("order_id", "product_id", "quantity")
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("items"))
    weight = F.col("n_lines") if grain == "joined" else F.lit(1)
    by_order = o.join(per_order, "order_id").groupBy("sales_date", "hour_of_day").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum(F.col("total_amount") * weight).alias("total_revenue"),
        F.try_divide(
            F.sum(F.col("total_amount") * weight).cast("double"), F.sum(weight).cast("double")
        ).alias("avg_order_value"),
        F.sum("items").alias("total_items_sold"),
        F.count_distinct("store_id").alias("active_stores"),
    )
    by_product = (
        o.select("order_id", "sales_date", "hour_of_day")
        .join(lines.select("order_id", "product_id"), "order_id")
        .groupBy("sales_date", "hour_of_day")
        .agg(F.count_distinct("product_id").alias("unique_products_sold"))
    )
    d = F.col("sales_date")
    out = (
        by_order.join(by_product, ["sales_date", "hour_of_day"])
        .withColumn("sales_month", F.trunc(d, "month"))
        .withColumn("sales_week", F.trunc(d, "week"))
        .withColumn("sales_year", F.year(d))
        .withColumn("month_num", F.month(d))
        .withColumn("day_of_week", F.dayofweek(d) - 1)
    )
    return conform(
        out,
        "sales_month date, sales_week date, sales_date date, sales_year int, month_num int, "
        "day_of_week int, hour_of_day int, orders_count bigint, unique_customers bigint, "
        "total_revenue decimal(22,2), avg_order_value double, total_items_sold bigint, "
        "unique_products_sold bigint, active_stores bigint",
    )


TOP_PERFORMERS_COLUMNS = (
    "metric_type string, entity_id bigint, entity_name string, category string, "
    "total_value decimal(22,2), transaction_count bigint"
)


def top_performers(spark: SparkSession, source) -> DataFrame:
    """Live products, customers and stores stacked with their value and order count.

    Rows are per id, so names can repeat; there is no rank or limit.
    """
    t = load_tables(spark, source)
    o = t.live_orders("customer_id", "store_id", "total_amount")
    prod = (
        o.join(t.lines.select("order_id", "product_id", "line_total"), "order_id")
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("total_value"), F.count_distinct("order_id").alias("transaction_count"))
        .join(t.dim("products", "product_id", F.col("name").alias("entity_name"), "category_id"), "product_id")
        .join(t.dim("categories", "category_id", F.col("name").alias("category")), "category_id")
        .select(F.lit("Top Products").alias("metric_type"), F.col("product_id").alias("entity_id"),
                "entity_name", "category", "total_value", "transaction_count")
    )
    by_cust = o.groupBy("customer_id").agg(
        F.sum("total_amount").alias("total_value"), F.count(F.lit(1)).alias("transaction_count")
    )
    cust = by_cust.join(
        t.customers.select("customer_id", full_name().alias("entity_name"), F.col("customer_segment").alias("category")),
        "customer_id",
    ).select(F.lit("Top Customers").alias("metric_type"), F.col("customer_id").alias("entity_id"),
             "entity_name", "category", "total_value", "transaction_count")
    store = (
        o.groupBy("store_id")
        .agg(F.sum("total_amount").alias("total_value"), F.count(F.lit(1)).alias("transaction_count"))
        .join(t.dim("stores", "store_id", F.col("name").alias("entity_name"), F.col("store_type").alias("category")), "store_id")
        .select(F.lit("Top Stores").alias("metric_type"), F.col("store_id").alias("entity_id"),
                "entity_name", "category", "total_value", "transaction_count")
    )
    return conform(prod.unionByName(cust).unionByName(store), TOP_PERFORMERS_COLUMNS)


def product_sales_basic(spark: SparkSession, source) -> DataFrame:
    """Every catalogue product with its line statistics over all statuses.

    ``profit_margin`` is an amount: average selling price minus cost.
    """
    t = load_tables(spark, source)
    agg = t.lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("total_revenue"),
        mean("unit_price").alias("avg_price"),
    )
    p = t.products.select(
        "product_id", F.col("name").alias("product_name"), "category_id", "brand", "price", "cost"
    )
    out = (
        p.join(t.dim("categories", "category_id", F.col("name").alias("category_name")), "category_id", "left")
        .join(agg, "product_id", "left")
        .withColumn("total_orders", F.coalesce("total_orders", F.lit(0)))
        .withColumn("total_quantity", F.coalesce("total_quantity", F.lit(0)))
        .withColumn("profit_margin", F.col("avg_price") - F.col("cost").cast("double"))
    )
    return conform(
        out,
        "product_id bigint, product_name string, category_name string, brand string, "
        "price decimal(10,2), cost decimal(10,2), total_orders bigint, total_quantity bigint, "
        "total_revenue decimal(22,2), avg_price double, profit_margin double",
    )


def store_performance_basic(spark: SparkSession, source) -> DataFrame:
    """Every store with orders, customers, revenue, average order and last order date."""
    t = load_tables(spark, source)
    s = t.stores.select("store_id", F.col("name").alias("store_name"), "city", "region", "country")
    out = s.join(_store_order_stats(t), "store_id", "left")
    for c in ("total_orders", "unique_customers"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return conform(
        out,
        "store_id bigint, store_name string, city string, region string, country string, "
        "total_orders bigint, unique_customers bigint, total_revenue decimal(22,2), "
        "avg_order_value double, last_order_date timestamp_ntz",
    )


def customer_order_stats(t: Tables) -> DataFrame:
    """Per customer: orders, spend, mean order, first and last order, each order once."""
    return t.order_cols("customer_id", "order_date", "total_amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        mean("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_analysis_basic(spark: SparkSession, source, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every customer with orders, spend and recency, counting each order once."""
    t = load_tables(spark, source)
    c = t.customers.select(
        "customer_id", full_name().alias("customer_name"), "email", "customer_segment", "city", "country"
    )
    out = (
        c.join(customer_order_stats(t), "customer_id", "left")
        .withColumn("total_orders", F.coalesce("total_orders", F.lit(0)))
        .withColumn("days_since_last_order", days_between("last_order_date", ts_literal(as_of)))
    )
    return conform(
        out,
        "customer_id bigint, customer_name string, email string, customer_segment string, "
        "city string, country string, total_orders bigint, total_spent decimal(22,2), "
        "avg_order_value double, first_order_date timestamp_ntz, last_order_date timestamp_ntz, "
        "days_since_last_order int",
    )


def sales_detail_wide(spark: SparkSession, source) -> DataFrame:
    """One wide row per order line with business-named attributes, for detail questions.

    Customers are attached to orders first (orders are several times smaller
    than lines), and the result meets the lines on order_id, where the lines
    are already partitioned, so the line table is shuffled once. Customer,
    store, product and category are left-joined so unknown references give
    nulls; the fixed-size dimensions are broadcast, and the adaptive skew-join
    split handles customers with very many orders.
    """
    t = load_tables(spark, source)
    cust = t.customers.select(
        "customer_id", full_name().alias("customer_name"), F.col("email").alias("customer_email"),
        F.col("city").alias("customer_city"), F.col("region").alias("customer_region"), "customer_segment",
    )
    stores = t.dim("stores", "store_id", F.col("name").alias("store_name"), F.col("city").alias("store_city"),
                   F.col("region").alias("store_region"))
    o = (
        t.order_cols("customer_id", "store_id", "order_date", "status")
        .join(cust, "customer_id", "left")
        .join(stores, "store_id", "left")
    )
    prod = t.dim("products", "product_id", F.col("name").alias("product_name"), "brand",
                  F.col("price").alias("list_price"), F.col("category_id").alias("_cat"))
    cats = t.dim("categories", F.col("category_id").alias("_cat"), F.col("name").alias("category_name"))
    out = (
        t.lines.join(o, "order_id")
        .join(prod, "product_id", "left")
        .join(cats, "_cat", "left")
    )
    return conform(
        out,
        "order_item_id bigint, order_id bigint, order_date timestamp_ntz, status string, "
        "customer_name string, customer_email string, customer_city string, customer_region string, "
        "customer_segment string, product_name string, brand string, list_price decimal(10,2), "
        "category_name string, store_name string, store_city string, store_region string, "
        "quantity int, unit_price decimal(10,2), discount_percent decimal(5,2), line_total decimal(12,2)",
    )


def category_hierarchy(spark: SparkSession, source, max_depth: int | None = None) -> DataFrame:
    """Each category with its parent, root and depth.

    Parents are followed level by level with self-joins until every category
    reaches a category whose parent is null or not on file. The category table
    has a fixed, small size; a cycle raises ``ValueError``.
    """
    t = load_tables(spark, source)
    cats = t.categories.select("category_id", "name", "parent_category_id")
    ids = cats.select(F.col("category_id").alias("_pid"), F.col("name").alias("parent_name"))
    # A parent link counts only when the parent is on file.
    links = cats.join(ids, cats["parent_category_id"] == ids["_pid"], "left").select(
        "category_id", "name", "parent_category_id", "parent_name",
        F.col("_pid").alias("_link"),
    )
    step = links.select(F.col("category_id").alias("_node"), F.col("_link").alias("_next"))
    state = links.select("category_id", F.col("category_id").alias("_node"), F.col("_link").alias("_next"),
                         F.lit(0).alias("depth"))
    limit = max_depth if max_depth is not None else cats.count() + 1
    for i in range(limit + 1):
        if state.where(F.col("_next").isNotNull()).limit(1).count() == 0:
            break
        state = (
            state.alias("s")
            .join(step.alias("p"), F.col("s._next") == F.col("p._node"), "left")
            .select(
                "s.category_id",
                F.coalesce(F.col("s._next"), F.col("s._node")).alias("_node"),
                F.when(F.col("s._next").isNotNull(), F.col("p._next")).alias("_next"),
                (F.col("s.depth") + F.when(F.col("s._next").isNotNull(), 1).otherwise(0)).alias("depth"),
            )
        )
        if i % 8 == 7:
            state = state.checkpoint()
    else:
        raise ValueError("the category parent links contain a cycle")
    roots = cats.select(F.col("category_id").alias("_node"), F.col("name").alias("root_name"))
    out = (
        links.join(state, "category_id")
        .join(roots, "_node")
        .withColumnRenamed("_node", "root_category_id")
    )
    return conform(
        out,
        "category_id bigint, name string, parent_category_id bigint, parent_name string, "
        "root_category_id bigint, root_name string, depth int",
    )


VIEWS = {
    "product_sales": product_sales,
    "store_performance": store_performance,
    "customer_analysis": customer_analysis,
    "sales_trends": sales_trends,
    "top_performers": top_performers,
    "product_sales_basic": product_sales_basic,
    "store_performance_basic": store_performance_basic,
    "customer_analysis_basic": customer_analysis_basic,
}


def register_views(spark: SparkSession, source) -> list[str]:
    """Register the base tables and the analytical views as temporary views."""
    t = load_tables(spark, source)
    names = []
    for name in ("categories", "products", "stores", "customers"):
        t.raw(name).createOrReplaceTempView(name)
        names.append(name)
    t.orders.createOrReplaceTempView("retail_orders")
    t.lines.createOrReplaceTempView("order_lines")
    names += ["retail_orders", "order_lines"]
    for name, fn in VIEWS.items():
        fn(spark, t).createOrReplaceTempView(name)
        names.append(name)
    return names


# Reference SQL (DuckDB) for the tests: each states what its view returns.
_DEDUP = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
l AS (SELECT DISTINCT *, round(quantity * unit_price * (100 - discount_percent) * 0.01, 2) AS line_total
      FROM order_lines)
"""

ORDER_LINE_TOTALS_SQL = _DEDUP + """
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_percent, line_total FROM l
"""

PRODUCT_SALES_SQL = _DEDUP + """
SELECT p.product_id, p.name AS product_name, c.name AS category_name, p.brand,
       p.price AS current_price, p.cost AS product_cost,
       count(DISTINCT l.order_id) AS total_orders, sum(l.quantity)::BIGINT AS total_quantity_sold,
       sum(l.line_total) AS total_revenue, sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_selling_price,
       sum(l.line_total) - sum(l.quantity) * p.cost AS total_profit,
       round((sum(l.unit_price) - p.cost * count(l.unit_price)) * 100.0 / sum(l.unit_price), 2)::DOUBLE AS profit_margin_pct,
       count(DISTINCT o.customer_id) AS unique_customers,
       min(o.order_date) AS first_sale_date, max(o.order_date) AS last_sale_date
FROM products p JOIN categories c ON p.category_id = c.category_id
JOIN l ON l.product_id = p.product_id JOIN o ON o.order_id = l.order_id
WHERE o.status <> 'Cancelled'
GROUP BY p.product_id, p.name, c.name, p.brand, p.price, p.cost
"""

STORE_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT s.store_id, s.name AS store_name, s.city, s.region, s.country, s.store_type, s.surface_m2,
       count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers,
       sum(o.total_amount) AS total_revenue, sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value,
       CASE WHEN s.surface_m2 <> 0 THEN sum(o.total_amount)::DOUBLE / s.surface_m2 END AS revenue_per_m2,
       count(DISTINCT o.order_date::DATE) AS active_days,
       count(DISTINCT CASE WHEN o.status = 'Delivered' THEN o.order_id END) AS delivered_orders,
       CASE WHEN count(o.order_id) > 0 THEN round(count(DISTINCT CASE WHEN o.status = 'Delivered' THEN o.order_id END) * 100.0
            / count(DISTINCT o.order_id), 2)::DOUBLE END AS delivery_success_rate,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM stores s LEFT JOIN o ON o.store_id = s.store_id
GROUP BY s.store_id, s.name, s.city, s.region, s.country, s.store_type, s.surface_m2
"""

CUSTOMER_ANALYSIS_SQL = _DEDUP + """
, j AS (
  SELECT c.*, o.order_id, o.order_date, o.total_amount, l.product_id, s.store_id AS sid
  FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
  LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN stores s ON s.store_id = o.store_id)
SELECT customer_id, first_name || ' ' || last_name AS customer_name, email, customer_segment, city, region, country,
       registration_date, (year(DATE '2026-01-01') - year(date_of_birth))::INT AS age, gender, is_active,
       count(DISTINCT order_id) AS total_orders, sum(total_amount) AS total_spent,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value,
       coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2025-01-01' THEN total_amount END), 0) AS spend_last_12m,
       coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2025-10-01' THEN total_amount END), 0) AS spend_last_3m,
       count(DISTINCT product_id) AS unique_products_purchased, count(DISTINCT sid) AS stores_visited,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2026-01-01' - max(order_date)::DATE)::INT AS days_since_last_order,
       CASE WHEN (DATE '2026-01-01' - max(order_date)::DATE) <= 30 THEN 'Active'
            WHEN (DATE '2026-01-01' - max(order_date)::DATE) <= 90 THEN 'At Risk'
            WHEN (DATE '2026-01-01' - max(order_date)::DATE) <= 365 THEN 'Dormant' ELSE 'Lost' END AS lifecycle_status
FROM j GROUP BY customer_id, first_name, last_name, email, customer_segment, city, region, country,
       registration_date, date_of_birth, gender, is_active
"""

SALES_TRENDS_SQL = _DEDUP + """
SELECT date_trunc('month', o.order_date)::DATE AS sales_month, date_trunc('week', o.order_date)::DATE AS sales_week,
       o.order_date::DATE AS sales_date, year(o.order_date)::INT AS sales_year, month(o.order_date)::INT AS month_num,
       dayofweek(o.order_date)::INT AS day_of_week, hour(o.order_date)::INT AS hour_of_day,
       count(DISTINCT o.order_id) AS orders_count, count(DISTINCT o.customer_id) AS unique_customers,
       sum(o.total_amount) AS total_revenue, sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value,
       sum(l.quantity)::BIGINT AS total_items_sold, count(DISTINCT l.product_id) AS unique_products_sold,
       count(DISTINCT o.store_id) AS active_stores
FROM o JOIN l ON l.order_id = o.order_id JOIN stores s ON s.store_id = o.store_id
WHERE o.status <> 'Cancelled'
GROUP BY ALL
"""

TOP_PERFORMERS_SQL = _DEDUP + """
, lo AS (SELECT * FROM o WHERE status <> 'Cancelled')
SELECT 'Top Products' AS metric_type, p.product_id AS entity_id, p.name AS entity_name, c.name AS category,
       sum(l.line_total) AS total_value, count(DISTINCT l.order_id) AS transaction_count
FROM products p JOIN categories c ON c.category_id = p.category_id JOIN l ON l.product_id = p.product_id
JOIN lo ON lo.order_id = l.order_id GROUP BY ALL
UNION ALL
SELECT 'Top Customers', cu.customer_id, cu.first_name || ' ' || cu.last_name, cu.customer_segment,
       sum(lo.total_amount), count(DISTINCT lo.order_id)
FROM customers cu JOIN lo ON lo.customer_id = cu.customer_id GROUP BY cu.customer_id, cu.first_name, cu.last_name, cu.customer_segment
UNION ALL
SELECT 'Top Stores', s.store_id, s.name, s.store_type, sum(lo.total_amount), count(DISTINCT lo.order_id)
FROM stores s JOIN lo ON lo.store_id = s.store_id GROUP BY s.store_id, s.name, s.store_type
"""

PRODUCT_SALES_BASIC_SQL = _DEDUP + """
SELECT p.product_id, p.name AS product_name, c.name AS category_name, p.brand, p.price, p.cost,
       count(DISTINCT l.order_id) AS total_orders, coalesce(sum(l.quantity), 0)::BIGINT AS total_quantity,
       sum(l.line_total) AS total_revenue, sum(l.unit_price)::DOUBLE / count(l.unit_price) AS avg_price,
       sum(l.unit_price)::DOUBLE / count(l.unit_price) - p.cost::DOUBLE AS profit_margin
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id LEFT JOIN l ON l.product_id = p.product_id
GROUP BY p.product_id, p.name, c.name, p.brand, p.price, p.cost
"""

STORE_PERFORMANCE_BASIC_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT s.store_id, s.name AS store_name, s.city, s.region, s.country,
       count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers,
       sum(o.total_amount) AS total_revenue, sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value,
       max(o.order_date) AS last_order_date
FROM stores s LEFT JOIN o ON o.store_id = s.store_id GROUP BY ALL
"""

CUSTOMER_ANALYSIS_BASIC_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.customer_segment, c.city, c.country,
       count(DISTINCT o.order_id) AS total_orders, sum(o.total_amount) AS total_spent,
       sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       (DATE '2026-01-01' - max(o.order_date)::DATE)::INT AS days_since_last_order
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email, c.customer_segment, c.city, c.country
"""

SALES_DETAIL_WIDE_SQL = _DEDUP + """
SELECT l.order_item_id, l.order_id, o.order_date, o.status, cu.first_name || ' ' || cu.last_name AS customer_name,
       cu.email AS customer_email, cu.city AS customer_city, cu.region AS customer_region, cu.customer_segment,
       p.name AS product_name, p.brand, p.price AS list_price, c.name AS category_name, s.name AS store_name,
       s.city AS store_city, s.region AS store_region, l.quantity, l.unit_price, l.discount_percent, l.line_total
FROM l JOIN o ON o.order_id = l.order_id LEFT JOIN customers cu ON cu.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN stores s ON s.store_id = o.store_id
"""

CATEGORY_HIERARCHY_SQL = """
WITH RECURSIVE k AS (
  SELECT c.category_id, c.name, c.parent_category_id, p.name AS parent_name,
         CASE WHEN p.category_id IS NULL THEN NULL ELSE p.category_id END AS link FROM categories c
  LEFT JOIN categories p ON p.category_id = c.parent_category_id),
walk(category_id, node, nxt, depth) AS (
  SELECT category_id, category_id, link, 0 FROM k
  UNION ALL
  SELECT w.category_id, w.nxt, k.link, w.depth + 1 FROM walk w JOIN k ON k.category_id = w.nxt)
SELECT k.category_id, k.name, k.parent_category_id, k.parent_name, w.node AS root_category_id, r.name AS root_name,
       w.depth::INT AS depth
FROM k JOIN walk w ON w.category_id = k.category_id AND w.nxt IS NULL JOIN categories r ON r.category_id = w.node
"""
