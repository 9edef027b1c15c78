"""Non-default parameters, checked against brute-force pandas computations over the sf0.001 tables."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pandas as pd
import pytest

from comptoir.plans import analyses, reports, scenarios


@pytest.fixture(scope="module")
def pdf(sf0001):
    def read(name):
        return pd.read_parquet(os.path.join(sf0001, f"{name}.parquet"))

    orders = read("retail_orders").drop_duplicates()
    lines = read("order_lines").drop_duplicates()
    return {
        "orders": orders,
        "lines": lines,
        "customers": read("customers"),
        "stores": read("stores"),
        "products": read("products"),
        "categories": read("categories"),
    }


def monday(ts) -> date:
    d = pd.Timestamp(ts).date()
    return d - timedelta(days=d.weekday())


def test_weekly_dashboard_by_segment_against_last_year(spark, sf0001, pdf):
    o = pdf["orders"][pdf["orders"].status != "Cancelled"].merge(
        pdf["customers"][["customer_id", "customer_segment"]], on="customer_id"
    )
    o = o.assign(week=o.order_date.map(monday), amt=o.total_amount.astype(float))
    g = o.groupby(["week", "customer_segment"], dropna=False).agg(revenue=("amt", "sum"), orders=("order_id", "nunique"))
    got = analyses.kpi_dashboard(spark, sf0001, period="week", comparison="year", by_segment=True).toPandas()
    assert len(got) == len(g)
    for _, r in got.sample(min(40, len(got)), random_state=1).iterrows():
        seg = r.customer_segment if r.customer_segment is not None else float("nan")
        key = (r.period_start, seg)
        assert float(r.revenue) == pytest.approx(g.loc[key, "revenue"])
        prev = (r.period_start - timedelta(days=364), seg)
        if prev in g.index:
            assert float(r.previous_revenue) == pytest.approx(g.loc[prev, "revenue"])
        else:
            assert r.previous_revenue is None or pd.isna(r.previous_revenue)


def test_weekly_trend_over_three_months(spark, sf0001, pdf):
    got = analyses.trend_analysis(spark, sf0001, granularity="week", timeframe=3, as_of="2026-01-01 00:00:00").toPandas()
    start = date(2025, 10, 1)
    first = start + timedelta(days=(7 - start.weekday()) % 7)
    weeks = []
    w = first
    while w + timedelta(days=7) <= date(2026, 1, 1):
        weeks.append(w)
        w += timedelta(days=7)
    assert list(got.period_start) == weeks
    o = pdf["orders"][pdf["orders"].status != "Cancelled"]
    o = o.assign(week=o.order_date.map(monday), amt=o.total_amount.astype(float))
    by_week = o.groupby("week").amt.sum()
    values = [by_week.get(w, 0.0) for w in weeks]
    assert [float(v) for v in got.value] == pytest.approx(values)
    moving = pd.Series(values).rolling(3, min_periods=1).mean()
    assert list(got.moving_avg_3) == pytest.approx(list(moving))


def test_category_comparison_uses_line_revenue(spark, sf0001, pdf):
    o = pdf["orders"][pdf["orders"].status != "Cancelled"][["order_id"]]
    ln = pdf["lines"].merge(o, on="order_id")
    ln = ln.assign(lt=(ln.quantity * ln.unit_price * (100 - ln.discount_percent) / 100).map(
        lambda x: float(x.quantize(type(x)("0.01"), rounding="ROUND_HALF_UP")) if pd.notna(x) else float("nan")))
    ln = ln.merge(pdf["products"][["product_id", "category_id"]], on="product_id", how="left").merge(
        pdf["categories"][["category_id", "name"]], on="category_id", how="left")
    rev = ln.groupby("name", dropna=False).lt.sum().sort_values(ascending=False)
    got = analyses.comparative_analysis(spark, sf0001, dimension="category", top_n=5).toPandas()
    assert list(got["rank"]) == [1, 2, 3, 4, 5]
    assert [float(v) for v in got.revenue] == pytest.approx(list(rev.iloc[:5]))
    assert got.share.iloc[0] == pytest.approx(rev.iloc[0] / rev.sum())


def test_filtered_category_month_matrix(spark, sf0001, pdf):
    region = pdf["stores"].region.dropna().iloc[0]
    got = reports.report_category_month(spark, sf0001, year=2025, region=region).toPandas().set_index("category_name")
    o = pdf["orders"].merge(pdf["stores"][["store_id", "region"]], on="store_id")
    o = o[(o.region == region) & (o.order_date.dt.year == 2025)]
    ln = pdf["lines"].merge(o[["order_id", "order_date"]], on="order_id").merge(
        pdf["products"][["product_id", "category_id"]], on="product_id").merge(
        pdf["categories"][["category_id", "name"]], on="category_id")
    ln = ln.assign(lt=(ln.quantity * ln.unit_price * (100 - ln.discount_percent) / 100).map(
        lambda x: float(x.quantize(type(x)("0.01"), rounding="ROUND_HALF_UP")) if pd.notna(x) else float("nan")),
        m=ln.order_date.dt.month)
    want = ln.groupby(["name", "m"]).lt.sum()
    assert set(got.index) == set(ln.name)
    for (name, m), v in want.items():
        assert float(got.loc[name, reports.MONTH_NAMES[m - 1]]) == pytest.approx(v)


def test_weekly_sales_analysis(spark, sf0001, pdf):
    o = pdf["orders"][pdf["orders"].status != "Cancelled"]
    o = o.assign(week=o.order_date.map(monday))
    want = o.groupby("week").agg(orders=("order_id", "nunique"), customers=("customer_id", "nunique"))
    got = scenarios.sales_analysis(spark, sf0001, period="week").toPandas().set_index("period_start")
    assert len(got) == len(want)
    assert (got.sort_index()[["orders", "customers"]].values == want.sort_index().values).all()


def test_store_comparison_selection(spark, sf0001, pdf):
    region = pdf["stores"].region.dropna().iloc[0]
    got = scenarios.store_comparison(spark, sf0001, region=region).toPandas()
    assert set(got.store_id) == set(pdf["stores"][pdf["stores"].region == region].store_id)
    assert sorted(got["rank"]) == list(range(1, len(got) + 1))
    with_rev = got[got.revenue.notna()]
    mean = with_rev.revenue.astype(float).mean()
    assert list(with_rev.gap_to_mean) == pytest.approx(list(with_rev.revenue.astype(float) - mean))


def test_cohort_and_forecast_parameters(spark, sf0001):
    cohorts = analyses.cohort_analysis(spark, sf0001, periods_back=3, as_of="2025-07-01 00:00:00").toPandas()
    assert set(cohorts.cohort_month) <= {date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1)}
    assert cohorts.groupby("cohort_month")["offset"].max().to_dict() == {
        m: (6 - m.month) for m in cohorts.cohort_month.unique()
    }
    fc = analyses.forecast_model(spark, sf0001, horizon=6, confidence=0.8, as_of="2025-07-01 00:00:00").toPandas()
    assert list(fc.month) == [date(2025, m, 1) for m in range(7, 13)]
    assert all(fc.lower < fc.forecast) and all(fc.forecast < fc.upper)
