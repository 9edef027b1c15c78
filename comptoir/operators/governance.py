"""Masking, row-level filtering and aggregate-only exports.

Row filters are semi-joins from an entitlement table, so they produce
restricted outputs for sharing; they are not an access-control boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, month_start, ratio, strip
from comptoir.sources.schema import CUSTOMERS
from comptoir.sources.tables import load_tables

#: Users whose view the row-filter reports show when no user is given (entries of the entitlement tables).
DEFAULT_STORE_MANAGER = "manager43@enseigne.example"
DEFAULT_REGIONAL_MANAGER = "analyst00@enseigne.example"

ORDER_ROW_COLUMNS = (
    "order_id bigint, customer_id bigint, store_id bigint, order_date timestamp_ntz, status string, "
    "total_amount decimal(12,2)"
)


def mask_email(c: Column) -> Column:
    """Keep the first character before the last @ and the domain; star the rest; no @ gives all stars."""
    e = F.trim(c)
    at = F.length(e) - F.locate("@", F.reverse(e)) + 1
    local_len = at - 1
    masked_local = F.concat(F.substring(e, 1, 1), F.repeat(F.lit("*"), F.greatest(local_len - 1, F.lit(0))))
    with_at = F.concat(
        F.when(local_len > 0, masked_local).otherwise(F.lit("")), F.substring(e, at, F.length(e))
    )
    return F.when(c.isNull(), F.lit(None)).when(F.locate("@", e) == 0, F.repeat(F.lit("*"), F.length(e))).otherwise(
        with_at
    )


def mask_all(c: Column) -> Column:
    """Every character replaced by a star, same length; null stays null."""
    return F.when(c.isNotNull(), F.repeat(F.lit("*"), F.length(c)))


def mask_pii(spark: SparkSession, source) -> DataFrame:
    """Customers with the email partly and the phone fully masked."""
    t = load_tables(spark, source)
    out = t.customers.withColumn("email", mask_email(F.col("email"))).withColumn("phone", mask_all(F.col("phone")))
    return conform(out, CUSTOMERS.ddl)


def _same_user(col: Column, user: str) -> Column:
    return F.lower(strip(col)) == F.lit(user.strip().lower())


def store_manager_scope(spark: SparkSession, source, user: str) -> tuple[DataFrame, DataFrame]:
    """(orders, lines) of the stores listed for ``user`` in the entitlement table."""
    t = load_tables(spark, source)
    stores = t.raw("store_managers").where(_same_user(F.col("manager_email"), user)).select("store_id").distinct()
    orders = t.order_cols("customer_id", "store_id", "order_date", "status", "total_amount").join(
        F.broadcast(stores), "store_id", "left_semi"
    )
    lines = t.lines.join(orders.select("order_id"), "order_id", "left_semi")
    return conform(orders, ORDER_ROW_COLUMNS), lines


def rows_for_store_manager(spark: SparkSession, source, user: str = DEFAULT_STORE_MANAGER) -> DataFrame:
    """The orders a store manager may see; :func:`store_manager_scope` also gives their lines."""
    return store_manager_scope(spark, source, user)[0]


def regional_manager_scope(spark: SparkSession, source, user: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stores, orders, lines) in the regions listed for ``user``; an unknown user sees nothing."""
    t = load_tables(spark, source)
    regions = t.raw("user_regions").where(_same_user(F.col("email"), user)).select("region").distinct()
    stores = t.stores.join(F.broadcast(regions), "region", "left_semi")
    orders = t.order_cols("customer_id", "store_id", "order_date", "status", "total_amount").join(
        stores.select("store_id"), "store_id", "left_semi"
    )
    lines = t.lines.join(orders.select("order_id"), "order_id", "left_semi")
    return stores, conform(orders, ORDER_ROW_COLUMNS), lines


def rows_for_regional_manager(spark: SparkSession, source, user: str = DEFAULT_REGIONAL_MANAGER) -> DataFrame:
    """The orders a regional manager may see; :func:`regional_manager_scope` also gives stores and lines."""
    return regional_manager_scope(spark, source, user)[1]


#: Dimensions an aggregate-only export may group by; none identifies a person.
EXPORT_DIMENSIONS = ("order_month", "region", "store_type", "customer_segment")


def aggregate_only_export(spark: SparkSession, source) -> DataFrame:
    """Order measures by month, store region, store type and customer segment only.

    Orders are reduced to (customer, month, store) before meeting customers,
    and only the allow-listed dimensions leave the function.
    """
    t = load_tables(spark, source)
    o = t.order_cols("customer_id", "store_id", "order_date", "total_amount")
    per = o.groupBy("customer_id", "store_id", month_start("order_date").alias("order_month")).agg(
        F.sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("n")
    )
    j = per.join(t.dim("stores", "store_id", "region", "store_type"), "store_id", "left").join(
        t.customers.select("customer_id", "customer_segment"), "customer_id", "left"
    )
    agg = j.groupBy(*EXPORT_DIMENSIONS).agg(F.sum("rev").alias("revenue"), F.sum("n").alias("orders"))
    out = agg.withColumn("avg_basket", ratio("revenue", "orders"))
    return conform(
        out,
        "order_month date, region string, store_type string, customer_segment string, revenue decimal(22,2), "
        "orders bigint, avg_basket double",
    )


# Reference SQL (DuckDB) for the tests.
ROWS_FOR_STORE_MANAGER_SQL = """
SELECT DISTINCT o.order_id, o.customer_id, o.store_id, o.order_date, o.status, o.total_amount FROM retail_orders o
WHERE o.store_id IN (SELECT store_id FROM store_managers WHERE lower(trim(manager_email)) = 'manager43@enseigne.example')
"""

ROWS_FOR_REGIONAL_MANAGER_SQL = """
SELECT DISTINCT o.order_id, o.customer_id, o.store_id, o.order_date, o.status, o.total_amount FROM retail_orders o
JOIN stores s ON s.store_id = o.store_id
WHERE s.region IN (SELECT region FROM user_regions WHERE lower(trim(email)) = 'analyst00@enseigne.example')
"""

AGGREGATE_ONLY_EXPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders)
SELECT date_trunc('month', o.order_date)::DATE AS order_month, s.region, s.store_type, c.customer_segment,
       sum(o.total_amount) AS revenue, count(*) AS orders, sum(o.total_amount)::DOUBLE / count(*) AS avg_basket
FROM o LEFT JOIN stores s ON s.store_id = o.store_id LEFT JOIN customers c ON c.customer_id = o.customer_id
GROUP BY ALL
"""

MASK_PII_SQL = """
SELECT customer_id, first_name, last_name,
       CASE WHEN email IS NULL THEN NULL
            WHEN position('@' IN trim(email)) = 0 THEN repeat('*', length(trim(email)))
            ELSE (CASE WHEN length(trim(email)) - position('@' IN reverse(trim(email))) > 0
                       THEN left(trim(email), 1) || repeat('*', length(trim(email)) - position('@' IN reverse(trim(email))) - 1)
                       ELSE '' END)
                 || right(trim(email), position('@' IN reverse(trim(email)))) END AS email,
       CASE WHEN phone IS NULL THEN NULL ELSE repeat('*', length(phone)) END AS phone,
       address, city, region, country, postal_code, date_of_birth, gender, customer_segment, registration_date,
       last_login_date, is_active, created_date
FROM customers
"""
