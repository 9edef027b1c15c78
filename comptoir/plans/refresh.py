"""Incremental refreshes, retention and upserts of month-partitioned tables.

Without a transactional table format, each job either replaces whole month
partitions (dynamic partition overwrite: untouched months are not rewritten)
or writes a new version of a small target, so every run is idempotent and a
path being read is never overwritten in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, month_start, ratio, ts_literal
from comptoir.session import work_dir
from comptoir.sources.schema import ORDER_LINES, ORDERS
from comptoir.sources import month_tables as mt
from comptoir.sources.tables import Tables, load_tables

RECENT_MONTHS_COLUMNS = (
    "sales_month date, store_id bigint, revenue decimal(22,2), orders bigint, avg_order_value double"
)


def month_store_sales(orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average order per month and store (orders one row per order_id)."""
    agg = orders.groupBy(month_start("order_date").alias("sales_month"), "store_id").agg(
        F.sum("total_amount").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    return conform(agg.withColumn("avg_order_value", ratio("revenue", "orders")), RECENT_MONTHS_COLUMNS)


def refresh_recent_months_once(spark: SparkSession, t: Tables, target: str, as_of: str, days: int = 30) -> list[str]:
    """Recompute, whole, every month holding an order in [as_of − days, as_of) and replace it in ``target``.

    Months of the window that no longer hold any order are removed from the
    target. Returns the months written.
    """
    asof = ts_literal(as_of)
    lo = asof - F.expr(f"INTERVAL {int(days)} DAYS")
    o = t.order_cols("store_id", "order_date", "total_amount")
    touched = o.where((F.col("order_date") >= lo) & (F.col("order_date") < asof)).select(
        month_start("order_date").alias("sales_month")
    ).distinct()
    window_months = spark.range(1).select(
        F.explode(F.sequence(F.trunc(F.to_date(lo), "month"), F.trunc(F.to_date(asof - F.expr("INTERVAL 1 MICROSECOND")), "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    written = sorted(str(r["sales_month"]) for r in touched.collect())
    if written:
        # The range reaches the scan, so a daily run reads the months around its window and not all history.
        until = F.add_months(F.lit(written[-1]).cast("date"), 1).cast("timestamp_ntz")
        span = o.where((F.col("order_date") >= ts_literal(written[0])) & (F.col("order_date") < until))
        fresh = month_store_sales(span.where(month_start("order_date").cast("string").isin(written)))
        mt.overwrite_months(fresh, target, small=True)
    candidates = [str(r["m"]) for r in window_months.collect()]
    gone = [m for m in candidates if m not in written and m in mt.months_in(spark, target)]
    if gone:
        mt.drop_months(spark, target, gone)
    return written


def refresh_recent_months(
    spark: SparkSession,
    source,
    target: str | None = None,
    runs: tuple[str, ...] = ("2025-12-01", "2026-01-01", "2026-01-01"),
    days: int = 30,
) -> DataFrame:
    """Daily incremental refresh of month-and-store sales, run once per ``runs`` date.

    The default runs a day, the next month's day, and that day again, which
    shows the refresh replacing touched months only and a rerun changing
    nothing. Without ``target`` a new month table is made in the work folder.
    """
    t = load_tables(spark, source)
    if target is None:
        target = mt.create_month_table(spark, work_dir(spark, "recent_months"))
    for as_of in runs:
        refresh_recent_months_once(spark, t, target, as_of, days)
    return read_monthly_sales_or_empty(spark, target)


def read_monthly_sales_or_empty(spark: SparkSession, target: str) -> DataFrame:
    """The month-and-store sales table at ``target`` (empty when it has no month yet)."""
    if not mt.months_in(spark, target):
        return spark.createDataFrame([], RECENT_MONTHS_COLUMNS)
    return conform(mt.read_months(spark, target), RECENT_MONTHS_COLUMNS)


def _next_version(spark: SparkSession, root: str) -> tuple[str, str | None]:
    fs, p, jvm = mt._fs(spark, root)
    versions = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                versions.append(int(name[1:]))
    latest = f"{root.rstrip('/')}/v{max(versions):06d}" if versions else None
    nxt = f"{root.rstrip('/')}/v{(max(versions) + 1 if versions else 1):06d}"
    return nxt, latest


def latest_version(spark: SparkSession, root: str) -> str | None:
    return _next_version(spark, root)[1]


def refresh_segment_revenue(
    spark: SparkSession, source, target: str | None = None, as_of: str = "2026-01-01 00:00:00", days: int = 7
) -> DataFrame:
    """Set each customer segment's revenue to its order total of the last ``days`` days.

    The target has one row per distinct non-null segment of the customers
    (null revenue when the segment had no orders in the window). Each run
    writes a new version folder; rerunning gives an equal version.
    """
    t = load_tables(spark, source)
    asof = ts_literal(as_of)
    o = t.order_cols("customer_id", "order_date", "total_amount").where(
        (F.col("order_date") >= asof - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("order_date") < asof)
    )
    per = o.groupBy("customer_id").agg(F.sum("total_amount").alias("r"))
    c = t.customers.select("customer_id", F.col("customer_segment").alias("segment_name")).where(
        F.col("segment_name").isNotNull()
    )
    rev = per.join(c, "customer_id").groupBy("segment_name").agg(F.sum("r").alias("segment_revenue"))
    segments = c.select("segment_name").distinct()
    out = conform(segments.join(rev, "segment_name", "left"), "segment_name string, segment_revenue decimal(22,2)")
    root = target or work_dir(spark, "segment_revenue")
    nxt, _ = _next_version(spark, root)
    out.coalesce(1).write.mode("errorifexists").parquet(nxt)
    return conform(spark.read.parquet(nxt), "segment_name string, segment_revenue decimal(22,2)")


def _month_digest(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count and an order-independent content digest per month."""
    h1 = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second digest"), *[F.col(c) for c in cols]).cast("decimal(20,0)")
    return df.groupBy(F.col(mt.MONTH_COL).cast("date").alias(mt.MONTH_COL)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("digest"), F.sum(h2).alias("digest2")
    )


def refresh_changed_months(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Make a month-partitioned copy equal to ``source``, touching only months that differ.

    Each month of source and target is summarised by its row count and two
    order-independent sums of row hashes; months that differ are overwritten
    from the source, months the source lacks are removed, equal months are
    left alone. Returns (sales_month, action, row_count).
    """
    cols = [c for c in source.columns if c != mt.MONTH_COL]
    src = source.withColumn(mt.MONTH_COL, month_start("order_date"))
    s = _month_digest(src, cols).alias("s")
    tgt = mt.read_months(spark, target)
    d = _month_digest(tgt.select(*cols, mt.MONTH_COL), cols).alias("d")
    cmp_ = s.join(d, mt.MONTH_COL, "full").select(
        mt.MONTH_COL,
        F.when(F.col("d.n").isNull(), "added")
        .when(F.col("s.n").isNull(), "removed")
        .when(
            (F.col("s.n") == F.col("d.n")) & (F.col("s.digest") == F.col("d.digest")) & (F.col("s.digest2") == F.col("d.digest2")),
            "unchanged",
        )
        .otherwise("rewritten")
        .alias("action"),
        F.coalesce(F.col("s.n"), F.lit(0)).alias("row_count"),
    )
    plan = cmp_.collect()
    to_write = [r[mt.MONTH_COL] for r in plan if r["action"] in ("added", "rewritten")]
    to_drop = [str(r[mt.MONTH_COL]) for r in plan if r["action"] == "removed"]
    if to_write:
        months = spark.createDataFrame([(m,) for m in to_write], f"{mt.MONTH_COL} date")
        mt.overwrite_months(src.join(F.broadcast(months), mt.MONTH_COL, "left_semi"), target)
    if to_drop:
        mt.drop_months(spark, target, to_drop)
    return spark.createDataFrame(
        [(r[mt.MONTH_COL], r["action"], r["row_count"]) for r in plan], "sales_month date, action string, row_count bigint"
    )


def write_order_months(spark: SparkSession, orders: DataFrame, path: str) -> str:
    """Write orders (one row per order_id) as a new month-partitioned table at ``path``."""
    mt.create_month_table(spark, path)
    mt.overwrite_months(orders.withColumn(mt.MONTH_COL, month_start("order_date")), path)
    return path


def drop_months_before(spark: SparkSession, path: str, start: str) -> list[str]:
    """Delete the month partitions older than ``start`` (a yyyy-MM-dd month start)."""
    old = [m for m in mt.months_in(spark, path) if m < start]
    return mt.drop_months(spark, path, old) if old else []


def rolling_two_year_window(
    spark: SparkSession, source, as_of: str = "2026-03-15", months: int = 24, target: str | None = None
) -> DataFrame:
    """Keep an order table to a rolling window: months before as_of's month minus ``months`` are deleted.

    The orders are written as a month-partitioned table, then old partitions
    are dropped by listing (no data is rewritten). Returns the months kept with
    their order counts, read from the table.
    """
    from datetime import date

    t = load_tables(spark, source)
    y, m = int(as_of[:4]), int(as_of[5:7])
    k = y * 12 + (m - 1) - months
    start = date(k // 12, k % 12 + 1, 1).isoformat()
    path = target or work_dir(spark, "orders_by_month")
    write_order_months(spark, t.orders, path)
    drop_months_before(spark, path, start)
    out = mt.read_months(spark, path).groupBy(mt.MONTH_COL).agg(F.count(F.lit(1)).alias("row_count"))
    return conform(out, "sales_month date, row_count bigint")


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``incoming`` into ``current`` on ``key``: a row replaces the current one only if its
    ``version`` is later; exact repeats count once.

    The rule is associative (the latest version wins, the earlier-applied row
    on ties), so a sequence of loads can be applied one by one or together.
    """
    inc = incoming.dropDuplicates().withColumn("_cur", F.lit(0))
    both = inc if current is None else current.withColumn("_cur", F.lit(1)).unionByName(inc)
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last(), F.col("_cur").desc())
    return both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_cur")


def merge_order_loads(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Upsert the daily order loads (by day of created_date) into keyed order and line tables.

    Lines travel with their order's load and are upserted by order_item_id.
    Applying the loads together equals applying them in day order, since the
    latest created_date wins either way; reapplying changes nothing. Rows of
    the target's latest version take part, so what earlier runs loaded stays.
    The result is written as a new version of each table and returned.
    """
    t = load_tables(spark, source)
    root = target or work_dir(spark, "merged_orders")
    nxt, latest = _next_version(spark, root)
    orders = t.raw("retail_orders")
    loaded = lambda rows: rows.groupBy("order_id").agg(F.max("created_date").alias("created_date"))
    lines = t.raw("order_lines").join(loaded(orders), "order_id", "left")
    current = current_lines = None
    if latest is not None:
        current = conform(spark.read.parquet(f"{latest}/retail_orders"), ORDERS.ddl)
        current_lines = conform(spark.read.parquet(f"{latest}/order_lines"), ORDER_LINES.ddl).join(loaded(current), "order_id", "left")
        current_lines = current_lines.select(*lines.columns)
    merged = merge_latest(current, t.spread(orders), "order_id", "created_date")
    merged_lines = merge_latest(current_lines, t.spread(lines, "order_item_id"), "order_item_id", "created_date").drop("created_date")
    merged.write.mode("errorifexists").parquet(f"{nxt}/retail_orders")
    merged_lines.write.mode("errorifexists").parquet(f"{nxt}/order_lines")
    return conform(spark.read.parquet(f"{nxt}/retail_orders"), ORDERS.ddl)


# Reference SQL (DuckDB) for the tests, for the default runs.
REFRESH_RECENT_MONTHS_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders),
touched AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS m FROM o
            WHERE (order_date >= TIMESTAMP '2025-12-01' - INTERVAL 30 DAY AND order_date < TIMESTAMP '2025-12-01')
               OR (order_date >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY AND order_date < TIMESTAMP '2026-01-01'))
SELECT date_trunc('month', order_date)::DATE AS sales_month, store_id, sum(total_amount) AS revenue,
       count(DISTINCT order_id) AS orders, sum(total_amount)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM o WHERE date_trunc('month', order_date)::DATE IN (SELECT m FROM touched) GROUP BY 1, 2
"""

REFRESH_SEGMENT_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM retail_orders
           WHERE order_date >= TIMESTAMP '2026-01-01' - INTERVAL 7 DAY AND order_date < TIMESTAMP '2026-01-01'),
seg AS (SELECT DISTINCT customer_segment FROM customers WHERE customer_segment IS NOT NULL)
SELECT seg.customer_segment AS segment_name,
       (SELECT sum(o.total_amount) FROM o JOIN customers c ON c.customer_id = o.customer_id
        WHERE c.customer_segment = seg.customer_segment) AS segment_revenue
FROM seg
"""

ROLLING_TWO_YEAR_WINDOW_SQL = """
SELECT date_trunc('month', order_date)::DATE AS sales_month, count(DISTINCT order_id) AS row_count
FROM retail_orders WHERE order_date >= TIMESTAMP '2024-03-01' GROUP BY 1
"""

MERGE_ORDER_LOADS_SQL = "SELECT DISTINCT * FROM retail_orders"
