"""Clean sales tables for other jobs: repeats removed, broken rows set aside with reasons, stored by order.

Orders and lines are stored in buckets of ``order_id``. Jobs that join or group them by order read matching buckets
side by side, so neither table is shuffled again. Each row carries all the rules it breaks, found in the pass that
writes it; sound and broken rows go to folders of their own, which are registered as separate tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import line_total
from comptoir.session import work_dir
from comptoir.sources.schema import ORDERS, PAYMENT_METHODS, STATUSES, split_ddl
from comptoir.sources.tables import Tables, load_tables

SALES_LINES = (
    "order_item_id bigint, order_id bigint, product_id bigint, customer_id bigint, store_id bigint, "
    "order_date timestamp_ntz, status string, quantity int, unit_price decimal(10,2), "
    "discount_percent decimal(5,2), line_total decimal(12,2)"
)
FACTS = {"orders": ORDERS.ddl, "lines": SALES_LINES}


def order_rules() -> dict[str, Column]:
    """What holds for a sound order; a rule that comes out null is broken."""
    c = F.col
    return {
        "customer_on_file": ~c("_no_customer"),
        "store_on_file": ~c("_no_store"),
        "status_valid": c("status").isin(STATUSES),
        "payment_valid": c("payment_method").isNull() | c("payment_method").isin(PAYMENT_METHODS),
        "total_non_negative": c("total_amount") >= 0,
    }


def line_rules() -> dict[str, Column]:
    """What holds for a sound order line; a rule that comes out null is broken."""
    c = F.col
    return {
        "order_on_file": c("_order_sound").isNotNull(),
        "order_valid": F.coalesce(c("_order_sound"), F.lit(True)),
        "product_on_file": ~c("_no_product"),
        "quantity_positive": c("quantity") > 0,
        "unit_price_positive": c("unit_price") > 0,
        "discount_range": c("discount_percent").isNull() | c("discount_percent").between(0, 100),
    }


def broken_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks, as an array."""
    return F.array_compact(F.array(*(F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items())))


def _flag_unknown(rows: DataFrame, key: str, known: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: whether a row's ``key`` is null or not among the ``known`` ones.

    Only the keys without a match are joined to the rows. They are few as a rule, and adaptive execution then sends
    them to the rows instead of shuffling the rows.
    """
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    missing = keys.join(known.select(key), key, "left_anti").select(F.col(key).alias("_missing"))
    found = rows.join(missing, rows[key] == missing["_missing"], "left")
    return found.withColumn(flag, F.col(key).isNull() | F.col("_missing").isNotNull()).drop("_missing")


def _write_facts(spark: SparkSession, rows: DataFrame, folder: str, buckets: int) -> None:
    """Write checked rows in one pass, by whether they are sound and in buckets of their order."""
    name = f"written_{uuid.uuid4().hex}"
    rows.withColumn("sound", F.size("broken") == 0).repartition(buckets, "order_id").write.partitionBy("sound").bucketBy(
        buckets, "order_id").sortBy("order_id").option("path", folder).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; the folders are registered one by one


def _bucketed(spark: SparkSession, folder: str, ddl: str, buckets: int) -> DataFrame:
    """The files of a folder as a table that knows its buckets."""
    name = f"sales_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{n}` {t}" for n, t in split_ddl(ddl))
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS "
        f"LOCATION '{folder}'")
    return spark.table(name)


def curate_sales(spark: SparkSession, source, target: str | None = None, buckets: int | None = None) -> str:
    """Write the clean sales tables under ``target`` (a new folder) and return that folder.

    Orders count once per order_id and lines once per order_item_id. Sound and broken rows together are the input
    without repeats. ``buckets`` defaults to the session's number of shuffle partitions; size both for the lines.
    """
    t = load_tables(spark, source)
    target = (target or work_dir(spark, "curated_sales")).rstrip("/")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    orders = t.raw("retail_orders").select(*ORDERS.column_names).repartition(buckets, "order_id").dropDuplicates()
    orders = _flag_unknown(orders, "customer_id", t.customers, "_no_customer")
    orders = _flag_unknown(orders, "store_id", t.stores, "_no_store")
    orders = orders.withColumn("broken", broken_rules(order_rules())).drop("_no_customer", "_no_store")
    _write_facts(spark, orders, f"{target}/orders", buckets)
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{target}/layout")

    headers = _bucketed_parts(spark, target, "orders").select(
        "order_id", "customer_id", "store_id", "order_date", "status", F.col("sound").alias("_order_sound"))
    lines = t.raw("order_lines").repartition(buckets, "order_id").dropDuplicates()
    lines = _flag_unknown(lines, "product_id", t.products, "_no_product").join(headers, "order_id", "left")
    lines = lines.withColumn("line_total", line_total()).withColumn("broken", broken_rules(line_rules()))
    _write_facts(spark, lines.select(*(n for n, _ in split_ddl(SALES_LINES)), "broken"), f"{target}/lines", buckets)
    return target


def _has(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def _part(spark: SparkSession, folder: str, fact: str, sound: bool) -> DataFrame:
    ddl = FACTS[fact] if sound else f"{FACTS[fact]}, broken array<string>"
    path = f"{folder.rstrip('/')}/{fact}/sound={str(sound).lower()}"
    if not _has(spark, path):
        return spark.createDataFrame([], ddl)
    buckets = spark.read.parquet(f"{folder.rstrip('/')}/layout").first()["buckets"]
    return _bucketed(spark, path, ddl, buckets)


def _bucketed_parts(spark: SparkSession, folder: str, fact: str) -> DataFrame:
    parts = [_part(spark, folder, fact, sound).select(*(n for n, _ in split_ddl(FACTS[fact]))).withColumn("sound", F.lit(sound))
             for sound in (True, False)]
    return parts[0].unionByName(parts[1])


def sound_rows(spark: SparkSession, folder: str, fact: str) -> DataFrame:
    """The sound ``orders`` or ``lines`` that :func:`curate_sales` wrote, also in a later session."""
    return _part(spark, folder, fact, True)


def quarantined_rows(spark: SparkSession, folder: str, fact: str) -> DataFrame:
    """The ``orders`` or ``lines`` set aside, with the rules they break in ``broken``."""
    return _part(spark, folder, fact, False)


def curated_tables(spark: SparkSession, source, folder: str) -> Tables:
    """The tables of ``source`` with its orders and lines replaced by the clean ones.

    Every analysis runs on them as on any other tables, without removing repeats or shuffling the lines to their orders.
    """
    t = load_tables(spark, source)
    frames = {"retail_orders": sound_rows(spark, folder, "orders"), "order_lines": sound_rows(spark, folder, "lines")}
    return Tables(spark, t.root, {**t.frames, **frames}, t.broadcast_max_rows, frozenset(frames))


def curate_sales_facts(spark: SparkSession, source) -> DataFrame:
    """Write the clean sales tables to a new folder and return the sound lines with their order's columns."""
    return sound_rows(spark, curate_sales(spark, source), "lines")


# Reference SQL (DuckDB) for the tests.
CURATE_SALES_FACTS_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM retail_orders
  WHERE customer_id IN (SELECT customer_id FROM customers) AND store_id IN (SELECT store_id FROM stores)
    AND status IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled')
    AND (payment_method IS NULL OR payment_method IN ('Credit Card', 'Debit Card', 'Cash', 'PayPal', 'Apple Pay'))
    AND total_amount >= 0)
SELECT l.order_item_id, l.order_id, l.product_id, o.customer_id, o.store_id, o.order_date, o.status, l.quantity, l.unit_price,
       l.discount_percent, round(l.quantity * l.unit_price * (100 - l.discount_percent) * 0.01, 2) AS line_total
FROM (SELECT DISTINCT * FROM order_lines) l JOIN o USING (order_id)
WHERE l.product_id IN (SELECT product_id FROM products) AND l.quantity > 0 AND l.unit_price > 0
  AND (l.discount_percent IS NULL OR l.discount_percent BETWEEN 0 AND 100)
"""
