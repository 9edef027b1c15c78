"""Invariants across queries: the same revenue seen from different marts, and analyses over generated data."""

from __future__ import annotations

from pyspark.sql import functions as F

from comptoir.plans import marts, measures, reports, views
from comptoir.sources import generate
from comptoir.sources.tables import Tables


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_line_revenue_agrees_across_marts_and_views(spark, sf001):
    t = Tables(spark, sf001)
    by_category = total(marts.product_category_performance(spark, t), "total_revenue")
    assert by_category == total(marts.seasonal_analysis(spark, t), "revenue")
    assert by_category == total(views.product_sales(spark, t), "total_revenue")
    live = t.order_cols("store_id", live=True).join(t.dim("stores", "store_id"), "store_id", "left_semi")
    assert total(marts.monthly_sales_summary(spark, t), "total_revenue") == total(
        live.join(t.lines, "order_id"), "line_total"
    )


def test_order_revenue_is_not_inflated_by_lines(spark, sf001):
    t = Tables(spark, sf001)
    all_orders = total(t.order_cols("total_amount"), "total_amount")
    assert total(measures.mixed_grain_measures(spark, t), "revenue") == all_orders
    assert total(measures.order_measures(spark, t), "revenue") == all_orders
    assert total(reports.report_revenue_trend(spark, t), "revenue") == total(
        t.order_cols().join(t.lines, "order_id"), "line_total"
    )


def test_analyses_run_on_generated_tables(spark):
    data = generate.generate_retail_data(
        spark, {"categories": 30, "products": 80, "stores": 6, "customers": 50, "orders": 300}, seed=3
    )
    t = Tables(spark, None, dict(data))
    summary = marts.monthly_sales_summary(spark, t)
    assert summary.count() > 0
    # Generated order totals are priced from their lines: subtotal − 5% discount + 20% tax.
    priced = generate.price_lines(data["order_lines"])
    joined = data["retail_orders"].join(priced.select("order_id", F.col("total_amount").alias("p")), "order_id")
    assert joined.where(F.col("total_amount") != F.col("p")).count() == 0
    assert views.customer_analysis(spark, t).count() == 50
