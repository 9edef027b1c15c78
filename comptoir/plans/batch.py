"""The nightly entry point: load the day's files, check them, refresh marts and recent months, raise alerts.

Each step writes its output under the run's target root and reports its row
count; a failing step stops the run (later steps do not write) and is
reported as failed. Check violations are data, not failures.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import quality
from comptoir.plans import analyses, marts, refresh
from comptoir.session import input_bytes, work_dir
from comptoir.sources import month_tables as mt
from comptoir.sources.files import load_csv_exports
from comptoir.sources.schema import RETAIL_TABLES
from comptoir.sources.tables import Tables

LOG = logging.getLogger(__name__)


def _loaded_tables(spark: SparkSession, root: str) -> Tables:
    """The six tables as written by the CSV load under ``root``."""
    frames = {s.name: spark.read.parquet(f"{root}/{s.name}") for s in RETAIL_TABLES}
    return Tables(spark, None, frames, fact_bytes=input_bytes(spark, root, suffix=""))


def nightly_batch(
    spark: SparkSession, exports: str, target: str | None = None, as_of: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Run the nightly steps in order over CSV exports; one row per step run: (step, status, rows)."""
    root = (target or work_dir(spark, "nightly")).rstrip("/")
    report: list[tuple[str, str, int]] = []

    def run(step: str, fn) -> bool:
        try:
            rows = fn()
        except Exception:
            LOG.exception("step %s failed", step)
            report.append((step, "failed", 0))
            return False
        report.append((step, "ok", int(rows)))
        return True

    def write_rows(df: DataFrame, name: str) -> int:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}").count()

    holder: dict[str, Tables] = {}

    def load() -> int:
        counts = load_csv_exports(spark, exports, f"{root}/tables")
        holder["t"] = _loaded_tables(spark, f"{root}/tables")
        return write_rows(counts, "load_csv_exports")

    steps = [("load_csv_exports", load)]
    for name, check in quality.CHECKS.items():
        steps.append((name, lambda check=check, name=name: write_rows(check(spark, holder["t"]), name)))
    steps.append(("refresh_marts", lambda: write_rows(
        marts.refresh_marts(spark, holder["t"], f"{root}/marts", as_of=as_of), "refresh_marts")))

    def recent() -> int:
        tgt = f"{root}/recent_months"
        if not mt.table_exists(spark, tgt):
            mt.create_month_table(spark, tgt)
        refresh.refresh_recent_months_once(spark, holder["t"], tgt, as_of)
        return refresh.read_monthly_sales_or_empty(spark, tgt).count()

    steps.append(("refresh_recent_months", recent))
    steps.append(("alert_revenue_drop", lambda: write_rows(
        analyses.alert_revenue_drop(spark, holder["t"], as_of=as_of), "alert_revenue_drop")))
    steps.append(("alert_customer_churn", lambda: write_rows(
        analyses.alert_customer_churn(spark, holder["t"], as_of=as_of), "alert_customer_churn")))
    for step, fn in steps:
        if not run(step, fn):
            break
    return spark.createDataFrame(report, "step string, status string, rows bigint")
