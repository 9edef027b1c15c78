"""Streams: stop and restart on the same checkpoint gives the batch answer; replays add nothing."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from comptoir.plans.refresh import month_store_sales
from comptoir.sources import month_tables as mt
from comptoir.sources.schema import ORDERS
from comptoir.sources.tables import Tables
from comptoir.streaming import jobs


def write_loads(orders, folder, months):
    for m in months:
        part = orders.where(F.trunc(F.to_date("created_date"), "month") == F.lit(m).cast("date"))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/load={m}")


def test_monthly_stream_resumes_after_a_stop(spark, sf0001):
    base = tempfile.mkdtemp(prefix="comptoir-stream-")
    orders = Tables(spark, sf0001).raw("retail_orders").select(*ORDERS.column_names)
    months = sorted(str(r["m"]) for r in orders.select(F.trunc(F.to_date("created_date"), "month").alias("m"))
                    .distinct().collect())
    half = len(months) // 2
    target = mt.create_month_table(spark, f"{base}/target")
    write_loads(orders, f"{base}/in", months[:half])
    jobs.stream_monthly_sales(spark, f"{base}/in", target, f"{base}/state", f"{base}/ckpt", 2).awaitTermination()
    write_loads(orders, f"{base}/in", months[half:])
    jobs.stream_monthly_sales(spark, f"{base}/in", target, f"{base}/state", f"{base}/ckpt", 2).awaitTermination()
    # A third start finds nothing new and changes nothing.
    jobs.stream_monthly_sales(spark, f"{base}/in", target, f"{base}/state", f"{base}/ckpt", 2).awaitTermination()
    got = sorted(map(tuple, jobs.read_monthly_sales(spark, target).collect()))
    want = sorted(map(tuple, month_store_sales(Tables(spark, sf0001).orders).collect()))
    assert got == want


def test_alert_stream_does_not_depend_on_batch_size(spark, sf0001):
    base = tempfile.mkdtemp(prefix="comptoir-alert-")
    orders = Tables(spark, sf0001).raw("retail_orders").select(*ORDERS.column_names)
    months = sorted(str(r["m"]) for r in orders.select(F.trunc(F.to_date("created_date"), "month").alias("m"))
                    .distinct().collect())
    write_loads(orders, f"{base}/in", months)
    results = []
    for files_per_batch in (1, 5):
        run = f"{base}/run{files_per_batch}"
        jobs.stream_revenue_alert(spark, f"{base}/in", f"{run}/state", f"{run}/ckpt", 7, files_per_batch).awaitTermination()
        results.append(sorted(map(tuple, jobs.closed_week_alerts(spark, f"{run}/state").collect())))
    assert results[0] == results[1] and results[0]


def test_alert_stream_appends_each_closed_week_once_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="comptoir-weeks-")

    def load(day, *orders):
        """One file of invented orders: (order_id, order_date, amount), created on ``day``."""
        rows = [(i, datetime.fromisoformat(at), Decimal(amount), "Delivered", datetime.fromisoformat(day)) for i, at, amount in orders]
        df = spark.createDataFrame(
            rows, "order_id long, order_date timestamp_ntz, total_amount decimal(12,2), status string, created_date timestamp_ntz")
        missing = [F.lit(None).cast(t).alias(n) for n, t in ORDERS.columns if n not in df.columns]
        df.select("*", *missing).select(*ORDERS.column_names).coalesce(1).write.parquet(f"{base}/in/{day}")

    def run():
        jobs.stream_revenue_alert(spark, f"{base}/in", f"{base}/state", f"{base}/ckpt").awaitTermination()
        weeks = jobs.closed_week_alerts(spark, f"{base}/state").orderBy("week_start").collect()
        return [(str(r["week_start"]), str(r["weekly_revenue"]), r["alert"]) for r in weeks]

    # 2024-01-01 is a Monday.
    load("2024-01-03", (1, "2024-01-02T10:00", "100.00"), (1, "2024-01-02T10:00", "100.00"))
    load("2024-01-10", (2, "2024-01-09T10:00", "90.00"), (1, "2024-01-02T10:00", "100.00"))
    assert run() == []
    load("2024-01-23", (3, "2024-01-22T10:00", "50.00"))
    first = [("2024-01-01", "100.00", None), ("2024-01-08", "90.00", False)]
    assert run() == first
    # Order 4 comes after its week was closed; the week of 15 January has no orders.
    load("2024-01-30", (4, "2024-01-09T12:00", "999.00"), (5, "2024-01-29T10:00", "70.00"))
    assert run() == [*first, ("2024-01-15", "0.00", True)]
    assert run() == [*first, ("2024-01-15", "0.00", True)]
