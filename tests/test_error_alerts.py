"""The alert stream: any batch size, order of rows, stop, restart and replay give the same alerts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comptoir.sources.schema import AUDIT_LOG
from comptoir.streaming import error_alerts as ea
from sql_comparison import assert_same_rows, duck


def write_parts(log, folder: str, parts: range, of: int) -> None:
    """Rows dealt by chance, so the two rows of a request often lie in different files and come in either order."""
    for part in parts:
        log.where(F.pmod(F.xxhash64("request_id", "log_type"), F.lit(of)) == part).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_alerts_equal_the_reference(spark, request, table):
    root = request.getfixturevalue(table)
    assert_same_rows(ea.stream_error_alerts(spark, root), duck(root), ea.STREAM_ERROR_ALERTS_SQL)


def test_alerts_stay_the_same_after_a_restart_and_a_replay(spark, sf001):
    base = tempfile.mkdtemp(prefix="comptoir-errors-")
    log = spark.read.parquet(f"{sf001}/audit_log.parquet").select(*AUDIT_LOG.column_names)
    run = lambda: ea.stream_alerts(spark, f"{base}/log", f"{base}/alerts", f"{base}/checkpoint", 2).awaitTermination()
    write_parts(log, f"{base}/log", range(2), 5)
    run()
    early = {r["request_id"] for r in ea.error_alerts(spark, f"{base}/alerts").collect()}
    write_parts(log, f"{base}/log", range(2, 5), 5)
    run()
    assert_same_rows(ea.error_alerts(spark, f"{base}/alerts"), duck(sf001), ea.STREAM_ERROR_ALERTS_SQL)
    assert early and early < {r["request_id"] for r in ea.error_alerts(spark, f"{base}/alerts").collect()}

    # As if the stream had failed after writing its last batch: that batch runs again.
    last = max((n for n in os.listdir(f"{base}/checkpoint/commits") if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{base}/checkpoint/commits/{name}"):
            os.remove(f"{base}/checkpoint/commits/{name}")
    run()
    assert_same_rows(ea.error_alerts(spark, f"{base}/alerts"), duck(sf001), ea.STREAM_ERROR_ALERTS_SQL)


def test_each_alert_is_written_once(spark, odd):
    base = tempfile.mkdtemp(prefix="comptoir-errors-")
    log = spark.read.parquet(f"{odd}/audit_log.parquet").select(*AUDIT_LOG.column_names)
    write_parts(log.unionByName(log), f"{base}/log", range(4), 4)
    ea.stream_alerts(spark, f"{base}/log", f"{base}/alerts", f"{base}/checkpoint", 1).awaitTermination()
    complete = spark.read.parquet(f"{base}/alerts").where("cast(complete as boolean)")
    assert complete.count() == complete.select("request_id").distinct().count() > 0


def test_many_small_files_take_one_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="comptoir-errors-")
    log = spark.read.parquet(f"{sf001}/audit_log.parquet").select(*AUDIT_LOG.column_names)
    write_parts(log, f"{base}/log", range(6), 6)
    ea.stream_alerts(spark, f"{base}/log", f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    assert [n for n in os.listdir(f"{base}/checkpoint/commits") if n.isdigit()] == ["0"]
    assert_same_rows(ea.error_alerts(spark, f"{base}/alerts"), duck(sf001), ea.STREAM_ERROR_ALERTS_SQL)
