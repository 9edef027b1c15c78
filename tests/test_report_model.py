"""Report measures: how filters flow, and that values add up to the total."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comptoir.plans import report_model


@pytest.fixture(scope="module")
def rows(spark, odd):
    return {(r["dimension"], r["value"]): r for r in report_model.report_measures(spark, odd).collect()}


def test_filters_flow_from_lookup_tables_to_facts_only():
    assert report_model.reaches("categories", "order_lines") and report_model.reaches("stores", "order_lines")
    assert not report_model.reaches("categories", "retail_orders") and not report_model.reaches("order_lines", "products")


def test_additive_measures_add_up_to_the_same_total(rows):
    totals = {}
    for (dimension, _), r in rows.items():
        totals[dimension] = tuple(x + r[c] for x, c in zip(totals.get(dimension, (0, 0)), ("total_revenue", "units_sold")))
    assert len(totals) == 4 and len(set(totals.values())) == 1


def test_a_category_filter_leaves_orders_and_stores_alone(spark, odd, rows):
    category = max((v for d, v in rows if d == "category" and v), key=lambda v: rows["category", v]["total_revenue"])
    found = report_model.report_measures(spark, odd, category=category, year=None)
    by_year = found.where(F.col("dimension") == "year").collect()
    assert sum(r["total_revenue"] for r in by_year) == rows["category", category]["total_revenue"] > 0
    assert all(r["total_orders"] == rows["year", r["value"]]["total_orders"] for r in by_year)
    assert {r["product_count"] for r in by_year} == {rows["category", category]["product_count"]}
    assert [r["value"] for r in found.where(F.col("dimension") == "category").collect()] == [category]


def test_unknown_filters_are_refused(spark, odd):
    with pytest.raises(ValueError, match="unknown dimensions"):
        report_model.report_measures(spark, odd, colour="red")
