"""One customer per person: rows registered under the same email are merged, and their orders follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, strip
from comptoir.session import work_dir
from comptoir.sources.schema import ORDERS
from comptoir.sources.tables import load_tables


def merged_ids(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id): each customer who shares an email with one of a lower id, and the lowest such id.

    Emails are compared without surrounding white space and in lower case. Customers without an email match no other,
    so they take no part in the grouping, however many they are.
    """
    emails = customers.select("customer_id", F.lower(strip("email")).alias("_email")).where("_email <> ''")
    kept = emails.groupBy("_email").agg(F.min("customer_id").alias("kept_id"), F.count("*").alias("_rows")).where("_rows > 1")
    return emails.join(kept, "_email").where("customer_id <> kept_id").select("customer_id", "kept_id")


def merge_customers(spark: SparkSession, source, target: str | None = None) -> str:
    """Write ``customers`` (one row per person, as stored), ``retail_orders`` (with the kept ids) and ``merged_customers``
    (which id went into which) under ``target``, a new folder, and return that folder.

    The result can be the source of the next run, which then finds nothing to merge.
    """
    t = load_tables(spark, source)
    target = (target or work_dir(spark, "merged_customers")).rstrip("/")
    merged_ids(t.customers).write.parquet(f"{target}/merged_customers.parquet")
    merged = spark.read.parquet(f"{target}/merged_customers.parquet")
    t.customers.join(merged, "customer_id", "left_anti").write.parquet(f"{target}/customers.parquet")
    orders = t.orders.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    orders.select(*ORDERS.column_names).write.parquet(f"{target}/retail_orders.parquet")
    return target


def unify_customers(spark: SparkSession, source) -> DataFrame:
    """One row per person: the kept id and email, how many others were merged into it, and the person's orders and spend."""
    folder = merge_customers(spark, source)
    people, merged, orders = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("customers", "merged_customers", "retail_orders"))
    others = merged.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count("*").alias("merged_customers"))
    spent = orders.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("total_amount").alias("total_spent"))
    out = people.select("customer_id", "email").join(others, "customer_id", "left").join(spent, "customer_id", "left")
    return conform(
        out.fillna(0, ["merged_customers", "orders"]).withColumn("total_spent", F.coalesce("total_spent", F.lit(0))),
        "customer_id bigint, email string, merged_customers bigint, orders bigint, total_spent decimal(22,2)")


# Reference SQL (DuckDB) for the tests.
UNIFY_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, email, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS clean FROM customers),
ids AS (SELECT customer_id, CASE WHEN clean IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY clean) END AS kept FROM c),
spent AS (SELECT kept, count(*) AS orders, sum(total_amount) AS total FROM (SELECT DISTINCT * FROM retail_orders) JOIN ids USING (customer_id) GROUP BY 1)
SELECT c.customer_id, c.email, (SELECT count(*) FROM ids WHERE ids.kept = c.customer_id) - 1 AS merged_customers,
       coalesce(spent.orders, 0) AS orders, coalesce(spent.total, 0) AS total_spent
FROM c JOIN ids ON ids.customer_id = c.customer_id AND ids.kept = c.customer_id LEFT JOIN spent ON spent.kept = c.customer_id
"""
