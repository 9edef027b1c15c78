"""Structured Streaming jobs over arriving order files.

Both jobs read order files with ``readStream`` and process each micro-batch in
``foreachBatch``. Their state lives in Parquet folders keyed by micro-batch id,
next to Spark's own checkpoint of the source offsets, so a stopped query
resumes where it left off and a replayed batch overwrites its own output
instead of adding to it.

* :func:`stream_monthly_sales` keeps month-and-store sales current: each batch
  records its (deduplicated) orders under its batch id, then recomputes every
  month it touched, whole, from all recorded orders of that month.
* :func:`stream_revenue_alert` applies a watermark per load day: rows loaded on
  day d are dropped when their order_date is below (latest order_date loaded
  before day d) − lateness. The rule is evaluated per day inside each batch,
  so the result is the same however days are grouped into micro-batches, as
  long as files arrive in day order. Between batches it keeps the orders of
  weeks that are still open, and nothing of the closed ones but the last total.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, month_start, week_start
from comptoir.plans.refresh import month_store_sales, read_monthly_sales_or_empty
from comptoir.sources import month_tables as mt
from comptoir.sources.schema import ORDERS

ALERT_COLUMNS = (
    "week_start date, weekly_revenue decimal(22,2), previous_week_revenue decimal(22,2), alert boolean, severity string"
)
#: What the alert stream remembers: the latest order_date seen, the last closed week and its revenue.
MARK_COLUMNS = "latest timestamp_ntz, week_start date, weekly_revenue decimal(22,2)"


def order_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Order files under ``source_dir`` as a stream with the declared schema, oldest files first."""
    return (
        spark.readStream.schema(ORDERS.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )


def stream_monthly_sales(
    spark: SparkSession,
    source_dir: str,
    target: str,
    state_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the month-and-store sales stream; returns the running (or finished) query.

    ``target`` must be a month table created with
    :func:`comptoir.sources.month_tables.create_month_table`.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["order_id"]).select(
            "order_id", "store_id", "order_date", "total_amount"
        ).withColumn(mt.MONTH_COL, month_start("order_date")).withColumn("batch_id", F.lit(batch_id))
        rows = rows.persist()
        try:
            if rows.limit(1).count() == 0:
                return
            rows.repartition(mt.MONTH_COL).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(mt.MONTH_COL, "batch_id").parquet(state_dir)
            # Literal months prune the folders, so the batch reads the months it touched and no others.
            touched = [r[0] for r in rows.select(mt.MONTH_COL).distinct().collect()]
            seen = spark.read.parquet(state_dir).withColumn(mt.MONTH_COL, F.col(mt.MONTH_COL).cast("date"))
            month_rows = seen.where(F.col(mt.MONTH_COL).isin(touched)).dropDuplicates(["order_id"])
            mt.overwrite_months(month_store_sales(month_rows), target, small=True)
        finally:
            rows.unpersist()

    writer = order_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_sales(spark: SparkSession, target: str) -> DataFrame:
    """The stream's month-and-store sales table."""
    return read_monthly_sales_or_empty(spark, target)


def stream_revenue_alert(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint: str,
    lateness_days: int = 7,
    files_per_batch: int = 1,
    available_now: bool = True,
    ratio_: float = 0.9,
):
    """Start the weekly revenue-drop stream, which appends each week once, when the watermark has passed its end.

    Weeks run Monday to Sunday from the week of the first kept order. ``alert``
    marks a week below ``ratio_`` × the week before; the first week has none
    before it. Read the weeks with :func:`closed_week_alerts`.
    """
    lateness = timedelta(days=lateness_days)
    written: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = [int(b) for b in mt.months_in(spark, f"{state_dir}/marks", "batch_id") if int(b) < batch_id]
        mark = spark.read.parquet(f"{state_dir}/marks/batch_id={max(earlier)}").first() if earlier else None
        kept = _on_time(batch, mark["latest"] if mark else None, lateness_days)
        if mark:
            kept = spark.read.parquet(f"{state_dir}/open/batch_id={max(earlier)}").unionByName(kept)
        orders = kept.dropDuplicates(["order_id"]).withColumn("week_start", week_start("order_date")).persist()
        try:
            seen = orders.agg(F.max("order_date").alias("latest"), F.min("week_start").alias("first")).first()
            if seen["latest"] is None:
                return
            # A week is closed when the Monday after it is at or before the watermark.
            end = (seen["latest"] - lateness - timedelta(days=7)).date()
            last = end - timedelta(days=end.weekday())
            closed, revenue = (mark["week_start"], mark["weekly_revenue"]) if mark else (None, None)
            first = closed + timedelta(days=7) if closed else seen["first"]
            if first <= last:
                weeks = f"{state_dir}/weeks/batch_id={batch_id}"
                _compared_weeks(orders, first, last, revenue, ratio_).coalesce(1).write.mode("overwrite").parquet(weeks)
                newest = spark.read.parquet(weeks).orderBy(F.desc("week_start")).first()
                closed, revenue = newest["week_start"], newest["weekly_revenue"]
            waiting = f"{state_dir}/open/batch_id={batch_id}"
            orders.where(F.col("week_start") > F.lit(last)).drop("week_start").write.mode("overwrite").parquet(waiting)
            spark.createDataFrame([(seen["latest"], closed, revenue)], MARK_COLUMNS).coalesce(1).write.mode(
                "overwrite").parquet(f"{state_dir}/marks/batch_id={batch_id}")
        finally:
            orders.unpersist()
        written.append(waiting)
        if len(written) > 2:  # a replay needs the batch before; what this run wrote earlier is done with
            mt.delete_folder(spark, written.pop(0))

    writer = order_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _on_time(batch: DataFrame, latest: datetime | None, lateness_days: int) -> DataFrame:
    """Live orders of a batch that are not behind the watermark of the load days before theirs.

    ``latest`` is the latest order_date of the batches before.
    """
    live = batch.where((F.col("status") != "Cancelled") & F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "total_amount", F.to_date("created_date").alias("load_day")
    )
    before = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    known = F.lit(None if latest is None else str(latest)).cast("timestamp_ntz")
    days = live.groupBy("load_day").agg(F.max("order_date").alias("day_max")).select(
        "load_day", F.greatest(F.max("day_max").over(before), known).alias("seen_before")
    )
    late = F.col("order_date") < F.col("seen_before") - F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    return live.join(F.broadcast(days), "load_day").where(~F.coalesce(late, F.lit(False))).select(
        "order_id", "order_date", "total_amount"
    )


def _compared_weeks(orders: DataFrame, first: date, last: date, revenue: Decimal | None, ratio_: float) -> DataFrame:
    """The weeks from ``first`` to ``last``, each with the one before; ``revenue`` is that of the week before ``first``."""
    weekly = orders.where(F.col("week_start") <= F.lit(last)).groupBy("week_start").agg(F.sum("total_amount").alias("total"))
    weeks = orders.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    filled = weeks.join(weekly, "week_start", "left").select(
        "week_start", F.coalesce("total", F.lit(0)).cast("decimal(22,2)").alias("weekly_revenue")
    )
    # The weeks have no gaps, and there is one row for each.
    before = F.coalesce(F.lag("weekly_revenue").over(Window.orderBy("week_start")), F.lit(revenue).cast("decimal(22,2)"))
    out = (
        filled.withColumn("previous_week_revenue", before)
        .withColumn("alert", F.col("weekly_revenue") < F.lit(Decimal(str(ratio_))) * F.col("previous_week_revenue"))
        .withColumn("severity", F.when(F.col("alert"), F.lit("high")))
    )
    return conform(out, ALERT_COLUMNS)


def closed_week_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The weeks that the alert stream has closed so far."""
    if not mt.months_in(spark, f"{state_dir}/weeks", "batch_id"):
        return spark.createDataFrame([], ALERT_COLUMNS)
    return conform(spark.read.parquet(f"{state_dir}/weeks"), ALERT_COLUMNS)
