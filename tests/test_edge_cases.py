"""Hand-computed cases for the rules that are easy to get wrong: rounding, tiers, grain, gaps, masking."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.functions.expressions import line_total, tier_label
from comptoir.operators.governance import mask_pii
from comptoir.plans import analyses, logs, marts, measures, rankings, reports, views
from comptoir.sources.schema import (
    AGENT_RESPONSES,
    AUDIT_LOG,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    STORES,
    split_ddl,
)
from comptoir.sources.tables import Tables


def frame(spark, ddl, rows):
    """A DataFrame with the declared columns; values given as text are cast."""
    cols = split_ddl(ddl)
    text = spark.createDataFrame(
        [tuple(None if v is None else str(v) for v in r) for r in rows], ", ".join(f"`{n}` string" for n, _ in cols)
    )
    return text.select(*[F.col(n).cast(t).alias(n) for n, t in cols])


def order_row(order_id, customer_id, store_id, date, status, total, discount="0.00", tax="0.00"):
    return (order_id, customer_id, store_id, date, status, total, discount, tax, "Cash", None, None, None, date)


def line_row(item, order_id, product_id, qty, price, disc="0"):
    return (item, order_id, product_id, qty, price, disc)


def test_line_total_rounds_half_up_per_line(spark):
    df = frame(spark, ORDER_LINES.ddl, [
        line_row(1, 1, 1, 1, "0.10", "15"),      # 0.085 -> 0.09
        line_row(2, 1, 1, 3, "3.35", "5"),       # 9.5475 -> 9.55
        line_row(3, 1, 1, 0, "9.99", "0"),       # zero quantity -> 0
        line_row(4, 1, 1, 2, "5.00", None),      # null discount -> null
    ])
    got = {r["order_item_id"]: r["t"] for r in df.select("order_item_id", line_total().alias("t")).collect()}
    assert got == {1: Decimal("0.09"), 2: Decimal("9.55"), 3: Decimal("0.00"), 4: None}


@pytest.mark.parametrize(
    "value,inclusive,expected",
    [(5000.0, True, "VIP Gold"), (4999.99, True, "Client Fidèle"), (None, True, "Client Standard"),
     (10000.0, True, "VIP Premium"), (5000.0, False, "Client Fidèle"), (5000.01, False, "VIP Gold")],
)
def test_tier_ladder_bounds(spark, value, inclusive, expected):
    ladder = measures.VALUE_TIERS
    df = spark.createDataFrame([(value,)], "v double")
    got = df.select(tier_label("v", ladder, measures.VALUE_TIER_DEFAULT, inclusive).alias("t")).first()["t"]
    assert got == expected


@pytest.fixture()
def small(spark):
    """Two stores, three customers, orders with a repeated load, a cancelled order and a lineless order."""
    # Made-up stores, customers, orders and lines for the test.
    stores = frame(spark, STORES.ddl, [
        (1, "Boutique Paris 001", None, "Paris", "Île-de-France", "France", "75001", None, None, "Flagship", 100, None),
        (2, "Boutique Lyon 002", None, "Lyon", "Auvergne-Rhône-Alpes", "France", "69001", None, None, "Outlet", 0, None),
        (3, "Boutique Nice 003", None, "Nice", None, "France", "06000", None, None, "Standard", None, None),
    ])
    customers = frame(spark, CUSTOMERS.ddl, [
        (10, "Ana", "Roy", "ana.roy@example.com", "0601020304", None, "Paris", "Île-de-France", "France", None,
         "1990-05-01", "F", "Premium", "2020-01-01", None, True, None),
        (11, "Léo", "Blanc", " Leo.Blanc@Example.com ", "+33 6 00 00 00 00", None, "Lyon", None, "France", None,
         None, "M", "Standard", "2021-01-01", None, True, None),
        (12, "Zoé", "Noir", "zoe", None, None, "Nice", None, "France", None, None, "F", None, "2021-01-01", None,
         False, None),
    ])
    orders = frame(spark, ORDERS.ddl, [
        order_row(100, 10, 1, "2025-01-10 10:00:00", "Delivered", "120.00", "0.00", "20.00"),
        order_row(100, 10, 1, "2025-01-10 10:00:00", "Delivered", "120.00", "0.00", "20.00"),  # repeated load
        order_row(101, 10, 1, "2025-03-05 11:00:00", "Shipped", "60.00"),
        order_row(102, 11, 1, "2025-01-20 12:00:00", "Cancelled", "30.00"),
        order_row(103, 10, 1, "2025-03-06 09:00:00", "Pending", "15.00"),  # no lines
    ])
    lines = frame(spark, ORDER_LINES.ddl, [
        line_row(10001, 100, 1, 2, "25.00", "0"),
        line_row(10002, 100, 2, 1, "50.00", "0"),
        line_row(10002, 100, 2, 1, "50.00", "0"),  # repeated load
        line_row(10101, 101, 1, 1, "50.00", "0"),
        line_row(10201, 102, 1, 1, "25.00", "0"),
    ])
    products = frame(spark, PRODUCTS.ddl, [
        (1, "Savon", 1, "Atelier Nord", "25.00", "10.00", 5, None, None),
        (2, "Bougie", 1, None, "50.00", "20.00", 0, None, None),
    ])
    categories = frame(spark, "category_id bigint, name string, description string, parent_category_id bigint, "
                       "created_date timestamp_ntz", [(1, "Maison", None, None, None)])
    return Tables(spark, None, {
        "stores": stores, "customers": customers, "retail_orders": orders, "order_lines": lines,
        "products": products, "categories": categories,
    })


def test_repeated_loads_count_once_and_order_amounts_weigh_once_per_line(spark, small):
    row = marts.monthly_sales_summary(spark, small).where("sales_month = '2025-01-01'").first()
    assert row["total_orders"] == 1
    assert row["total_revenue"] == Decimal("100.00")  # 2 x 25 + 1 x 50; the cancelled order is out
    assert row["total_tax"] == Decimal("40.00")  # 20 on each of the order's two lines
    assert row["avg_order_value"] == pytest.approx(120.0)
    entity = marts.monthly_sales_summary(spark, small, grain="entity").where("sales_month = '2025-01-01'").first()
    assert entity["total_tax"] == Decimal("20.00")


def test_store_without_orders_has_zero_counts_and_null_money(spark, small):
    rows = {r["store_id"]: r for r in views.store_performance(spark, small).collect()}
    assert rows[2]["total_orders"] == 0 and rows[2]["total_revenue"] is None
    assert rows[2]["revenue_per_m2"] is None and rows[2]["delivery_success_rate"] is None
    assert rows[1]["total_orders"] == 4
    assert rows[1]["delivery_success_rate"] == 25.0


def test_customer_with_only_cancelled_orders_leaves_the_segment_mart(spark, small):
    rows = marts.customer_segment_analysis(spark, small).collect()
    by_seg = {r["customer_segment"]: r for r in rows}
    assert "Standard" not in by_seg  # customer 11 has only a cancelled order
    assert by_seg[None]["total_customers"] == 1  # customer 12 has no orders and stays


def test_customer_spend_counts_an_order_once_per_line_or_once_without_lines(spark, small):
    row = views.customer_analysis(spark, small).where("customer_id = 10").first()
    # Order 100 has two lines (240), 101 one line (60), 103 none (15).
    assert row["total_spent"] == Decimal("315.00")
    basic = views.customer_analysis_basic(spark, small).where("customer_id = 10").first()
    assert basic["total_spent"] == Decimal("195.00")


def test_growth_over_a_gap_month_is_zero(spark, small):
    rows = {str(r["month"]): r for r in reports.revenue_growth_mom(spark, small).collect()}
    assert rows["2025-03-01"]["previous_revenue"] is None and rows["2025-03-01"]["growth"] == 0.0


def test_retention_compares_real_year_months(spark):
    orders = frame(spark, ORDERS.ddl, [
        order_row(1, 1, 1, "2024-12-10 10:00:00", "Delivered", "1.00"),
        order_row(2, 2, 1, "2024-12-11 10:00:00", "Delivered", "1.00"),
        order_row(3, 1, 1, "2025-01-05 10:00:00", "Delivered", "1.00"),
    ])
    t = Tables(spark, None, {"retail_orders": orders})
    rows = {str(r["month"]): r for r in reports.customer_retention_monthly(spark, t).collect()}
    assert rows["2025-01-01"]["retention_rate"] == 0.5
    assert rows["2024-12-01"]["retention_rate"] == 0.0


def test_top_customer_tier_is_strict_at_five_thousand(spark):
    # A made-up customer and order for the test.
    customers = frame(spark, CUSTOMERS.ddl, [
        (1, "A", "B", "a@example.com", None, None, None, None, "France", None, None, None, None, "2020-01-01",
         None, True, None)])
    orders = frame(spark, ORDERS.ddl, [order_row(1, 1, 1, "2025-01-01 10:00:00", "Delivered", "5000.00")])
    t = Tables(spark, None, {"customers": customers, "retail_orders": orders})
    assert rankings.top_customers(spark, t).first()["tier"] == "CLIENT_FIDELE"
    assert measures.customer_value_tier(spark, t).first()["tier"] == "VIP Gold"


def test_mask_keeps_first_character_and_domain(spark, small):
    rows = {r["customer_id"]: r for r in mask_pii(spark, small).collect()}
    assert rows[10]["email"] == "a******@example.com"
    assert rows[11]["email"] == "L********@Example.com"
    assert rows[12]["email"] == "***"
    assert rows[10]["phone"] == "**********"
    assert rows[12]["phone"] is None


def test_answer_attribution(spark):
    # Made-up assistant answers for the test.
    responses = spark.createDataFrame(
        [
            (1, "Voici. [Warehouse Data: ventes] et [LAKEHOUSE data]", [("message", None)]),
            (2, None, [("data_agent_call", "{}"), ("mcp_call", "x = select a\\nfrom t where b \\u003e 2 /* generated */ rest"),
                       ("mcp_call", "SELECT other")]),
            (3, "Pas de source", [("reasoning", "thinking")]),
        ],
        "response_id bigint, output_text string, output array<struct<type:string,output:string>>",
    ).withColumn("created_at", F.lit("2025-07-01 10:00:00").cast("timestamp_ntz"))
    t = Tables(spark, None, {"agent_responses": responses.select(*[c for c, _ in split_ddl(AGENT_RESPONSES.ddl)])})
    rows = {r["response_id"]: r for r in logs.attribute_answers(spark, t).collect()}
    assert rows[1]["sources"] == ["warehouse", "lakehouse"] and rows[1]["sql"] is None
    assert rows[2]["sources"] == ["lakehouse", "warehouse"]
    assert rows[2]["sql"] == "select a\nfrom t where b > 2 "
    assert rows[3]["sources"] == []


def test_usage_metrics_counts_answers_errors_and_users(spark):
    # A made-up question log for the test.
    log = frame(spark, AUDIT_LOG.ddl, [
        (1, "a", "REQUEST", " Top clients ? ", '{"user": "u1@example.com"}', None, "2025-07-01 10:00:00"),
        (1, "a", "RESPONSE", None, None, '{"status": "error"}', "2025-07-01 10:00:05"),
        (1, "a", "RESPONSE", None, None, '{"status": "error"}', "2025-07-01 10:00:05"),
        (2, "a", "REQUEST", "top clients ?", '{"session": "s"}', None, "2025-07-01 11:00:00"),
        (3, "a", "REQUEST", "Ventes ?", "{broken", None, "2025-07-01 12:00:00"),
        (3, "a", "RESPONSE", None, None, '{"status": "ok"', "2025-07-01 12:00:01"),
    ])
    row = logs.usage_metrics(spark, Tables(spark, None, {"audit_log": log})).first()
    assert (row["requests"], row["active_users"], row["errors"], row["unanswered"]) == (3, 1, 1, 1)
    assert row["mean_response_seconds"] == pytest.approx(3.0)
    assert row["top_question"] == "top clients ?"


def test_alert_weeks_are_zero_filled(spark):
    orders = frame(spark, ORDERS.ddl, [
        order_row(1, 1, 1, "2025-12-01 10:00:00", "Delivered", "100.00"),
        order_row(2, 1, 1, "2025-12-15 10:00:00", "Delivered", "95.00"),
    ])
    t = Tables(spark, None, {"retail_orders": orders})
    rows = [(str(r["week_start"]), float(r["weekly_revenue"]), r["alert"])
            for r in analyses.alert_revenue_drop(spark, t).orderBy("week_start").collect()]
    assert rows == [("2025-12-08", 0.0, True), ("2025-12-15", 95.0, False), ("2025-12-22", 0.0, True)]


def test_order_measures_cannot_be_split_by_product(spark, small):
    with pytest.raises(ValueError):
        measures.measures_by(spark, small, by=("category_name",))
    lines_only = measures.measures_by(spark, small, by=("category_name",), measures=("units",)).collect()
    assert {r["category_name"]: r["units"] for r in lines_only} == {"Maison": 5}


def test_sales_trends_entity_grain_counts_each_order_once(spark, small):
    joined = views.sales_trends(spark, small).where("sales_date = '2025-01-10'").first()
    entity = views.sales_trends(spark, small, grain="entity").where("sales_date = '2025-01-10'").first()
    assert joined["total_revenue"] == Decimal("240.00") and entity["total_revenue"] == Decimal("120.00")


def test_calendar_table_default_range(spark):
    cal = reports.calendar_table(spark)
    assert cal.count() == 2557
    row = cal.where("date = '2024-03-03'").first()
    assert (row["year"], row["month_name"], row["quarter"], row["weekday"], row["weekday_name"]) == (
        2024, "March", "Q1", 1, "Sunday")
