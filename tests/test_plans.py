"""Plan shapes: no Python in the hot path, no cartesian products, push-down and one shuffle per fact table."""

from __future__ import annotations

import re

import pytest

from comptoir.operators import quality
from comptoir.plans import analyses, marts, rankings, reports, scenarios, views
from comptoir.session import input_bytes, scale_settings
from comptoir.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [marts.monthly_sales_summary, marts.seasonal_analysis, views.customer_analysis, views.sales_detail_wide,
     scenarios.basket_affinity, scenarios.month_top_products, scenarios.city_best_vs_national,
     reports.bi_headline_measures, quality.dataset_profile, rankings.customer_brief, analyses.kpi_scorecard,
     analyses.seasonal_profile],
)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, fn):
    plan = physical(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_month_filter_reaches_the_scan(spark, sf001):
    df = scenarios.month_top_products(spark, sf001, month="2024-03")
    scans = [ln for ln in physical(df).split("\n") if "retail_orders.parquet" in ln]
    pushed = [ln[ln.index("PushedFilters"):] for ln in scans]
    assert pushed and all("GreaterThanOrEqual(ord" in p and "Not(EqualTo(status,Cancelled))" in p for p in pushed)
    assert all("ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz,status:string>" in ln for ln in scans)


def test_lines_are_shuffled_once_when_joined_to_orders(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(marts.monthly_sales_summary(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [ln for ln in plan.split("\n") if "Exchange hashpartitioning(order_id" in ln]
    real = [ln for ln in exchanges if "ReusedExchange" not in ln]
    # One shuffle for orders and one for lines; joins and second uses add none.
    assert len(real) == 2, plan
    assert "Expand" not in plan


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024**3, cores=64)
    large = scale_settings(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) >= 64
    assert int(large["spark.sql.shuffle.partitions"]) >= 8000
    assert int(large["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"])


def test_fact_partitions_follow_the_stored_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "FACT_BYTES_PER_PARTITION", input_bytes(spark, sf001) // 40)
    t = tables.Tables(spark, sf001)
    for facts in (t.lines, t.orders, t.live_orders("store_id")):
        assert facts.rdd.getNumPartitions() in (40, 41)


def test_purchases_of_customers_meet_in_partitions_that_follow_the_stored_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(tables, "FACT_BYTES_PER_PARTITION", input_bytes(spark, sf001) // 40)
    plan = physical(scenarios.follow_on_purchase(spark, sf001))
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+L?, bucket#\d+L?, 4[01]\)", plan)) == 2


@pytest.mark.parametrize("mart", [build for _, build in marts.MARTS])
def test_marts_count_customers_in_partitions_that_follow_the_stored_size(spark, sf001, monkeypatch, mart):
    monkeypatch.setattr(tables, "FACT_BYTES_PER_PARTITION", input_bytes(spark, sf001) // 40)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(mart(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_customer = re.findall(r"hashpartitioning\(([^()]*customer_id#\d+L?[^()]*), (\d+)\)", plan)
    assert by_customer and all(n in ("40", "41") for _, n in by_customer)
