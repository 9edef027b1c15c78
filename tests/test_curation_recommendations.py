"""Clean sales tables and product recommendations beyond their reference SQL."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from comptoir.plans import curation, recommendations, scenarios
from comptoir.sources.tables import Tables


@pytest.fixture(scope="module")
def curated(spark, odd):
    return curation.curate_sales(spark, odd, buckets=6)


@pytest.mark.parametrize(("fact", "table", "key"), [("orders", "retail_orders", "order_id"), ("lines", "order_lines", "order_item_id")])
def test_sound_and_quarantined_rows_are_the_input_without_repeats(spark, odd, curated, fact, table, key):
    sound, broken = curation.sound_rows(spark, curated, fact), curation.quarantined_rows(spark, curated, fact)
    raw = Tables(spark, odd).raw(table)
    own = [c for c in raw.columns if c in sound.columns]
    both = sound.select(*own).unionByName(broken.select(*own))
    assert both.count() == both.select(key).distinct().count() == raw.distinct().count()
    assert both.exceptAll(raw.distinct()).count() == 0
    assert broken.count() > 0 and broken.where(F.size("broken") == 0).count() == 0


def test_rows_name_every_rule_they_break(spark):
    """Made-up orders and lines, each breaking none, one or several rules."""
    order = "order_id long, customer_id long, store_id long, status string, payment_method string, total_amount double"
    line = "order_item_id long, order_id long, product_id long, quantity int, unit_price double, discount_percent double"
    t = Tables(spark, None, {
        "products": spark.createDataFrame([(1,)], "product_id long"), "stores": spark.createDataFrame([(1,)], "store_id long"),
        "customers": spark.createDataFrame([(1,)], "customer_id long"),
        "retail_orders": spark.createDataFrame([(1, 1, 1, "Shipped", None, 0.0), (2, 9, None, "shipped", "Cheque", None)], order),
        "order_lines": spark.createDataFrame(
            [(1, 1, 1, 1, 2.0, None), (2, 2, 1, 1, 1.0, 0.0), (3, 7, None, 0, 0.0, 101.0), (4, 1, 1, None, 1.0, 100.0), (4, 1, 1, None, 1.0, 100.0)], line)})
    folder = curation.curate_sales(spark, t, buckets=2)
    assert [r["order_item_id"] for r in curation.sound_rows(spark, folder, "lines").collect()] == [1]
    assert [r["broken"] for r in curation.quarantined_rows(spark, folder, "orders").collect()] == [list(curation.order_rules())]
    broken = {r["order_item_id"]: r["broken"] for r in curation.quarantined_rows(spark, folder, "lines").collect()}
    assert broken == {
        2: ["order_valid"], 4: ["quantity_positive"],
        3: ["order_on_file", "product_on_file", "quantity_positive", "unit_price_positive", "discount_range"]}


def test_analyses_of_the_clean_tables_do_not_shuffle_lines(spark, odd, curated):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = curation.curated_tables(spark, odd, curated)
        joined = t.order_cols("store_id").join(t.lines, "order_id").groupBy("order_id").agg(F.sum("line_total"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert scenarios.basket_affinity(spark, t).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_common_buyers_equal_brute_force_with_one_customer_of_a_tenth_of_the_purchases(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAIRS", 500)
    rng = random.Random(2)
    baskets = [rng.sample(range(90), 60), *(rng.sample(range(90), rng.randint(0, 9)) for _ in range(120))]
    expected = Counter(p for b in baskets for p in [*permutations(b, 2), *((x, x) for x in b)])
    rows = spark.createDataFrame([(b,) for b in baskets], "items array<long>").repartition(3)
    found = recommendations.common_rows(rows, size=16).collect()
    assert {(r["a"], r["b"]): r["common"] for r in found} == expected and len(found) == len(expected)
