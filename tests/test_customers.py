"""Merging customers, predicting churn and loading exports that lack columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comptoir.plans import churn, customers
from comptoir.session import work_dir
from comptoir.sources import partial
from comptoir.sources.schema import CUSTOMERS, ORDERS
from comptoir.sources.tables import Tables


def test_emails_match_after_trimming_and_lower_casing_and_blank_ones_never(spark):
    # Made-up addresses.
    rows = [(5, "A@x.fr"), (3, "\ta@X.fr \n"), (9, "a@x.fr"), (4, " "), (6, " "), (7, None), (8, None), (2, "b@x.fr")]
    found = customers.merged_ids(spark.createDataFrame(rows, "customer_id long, email string")).collect()
    assert sorted(map(tuple, found)) == [(5, 3), (9, 3)]


def test_merged_customers_keep_all_orders_and_a_second_run_merges_nothing(spark, odd):
    t = Tables(spark, odd)
    first = customers.unify_customers(spark, t)
    total = first.agg(F.count("*") + F.sum("merged_customers"), F.sum("orders"), F.sum("total_spent")).first()
    on_file = t.orders.join(t.customers, "customer_id", "left_semi")
    assert tuple(total) == (t.customers.count(), *on_file.agg(F.count("*"), F.sum("total_amount")).first())
    folder = customers.merge_customers(spark, t)
    again = customers.merge_customers(spark, Tables(spark, folder))
    assert spark.read.parquet(f"{folder}/merged_customers.parquet").count() > 0
    assert spark.read.parquet(f"{again}/merged_customers.parquet").count() == 0


def test_churn_is_predicted_well_and_from_the_past_alone(spark, sf001):
    t = Tables(spark, sf001)
    found = churn.churn_prediction(spark, t).toPandas().set_index("customer_id").sort_index()
    share = found.churned.mean()
    assert len(found) >= 500 and found.index.is_unique and found.churn_probability.between(0, 1).all()
    assert ((found.churn_probability - found.churned) ** 2).mean() <= 0.9 * share * (1 - share)
    past = t.with_frames(
        retail_orders=t.raw("retail_orders").where("order_date < timestamp_ntz'2025-10-03 00:00:00'"),
        customers=t.customers.withColumns({"last_login_date": F.lit(None), "is_active": F.lit(False)}))
    blind = churn.churn_prediction(spark, past).toPandas().set_index("customer_id").sort_index()
    assert blind.churned.all() and (blind.index == found.index).all()
    assert (blind.churn_probability - found.churn_probability).abs().max() < 1e-6


def test_churn_without_earlier_orders_is_even(spark):
    orders = spark.createDataFrame([(1, 1, "2025-09-20 10:00:00", "Shipped", 5.0)], "order_id long, customer_id long, order_date string, status string, total_amount double")
    t = Tables(spark, None, {"retail_orders": orders, "customers": spark.createDataFrame([(1,), (2,)], "customer_id long")})
    assert [tuple(r) for r in churn.churn_prediction(spark, t).collect()] == [(1, 0.5, True)]


def test_absent_columns_take_their_default_and_nulls_stay(spark):
    rows = spark.createDataFrame([(1, None), (2, "Bronze")], "customer_id long, customer_segment string")
    needed = {n: F.lit("2025-01-01" if n == "registration_date" else "x") for n in ("first_name", "last_name", "email", "registration_date")}
    found = partial.complete_columns(rows.withColumns(needed), CUSTOMERS, F.lit("2026-02-03").cast("timestamp_ntz")).orderBy("customer_id").collect()
    assert [(r["customer_segment"], r["country"], r["is_active"], r["phone"], str(r["created_date"])[:10]) for r in found] == [
        (None, "France", True, None, "2026-02-03"), ("Bronze", "France", True, None, "2026-02-03")]


def test_an_export_without_a_required_column_is_refused_before_anything_is_written(spark, odd):
    folder, target = work_dir(spark, "exports"), work_dir(spark, "loaded")
    orders = spark.read.parquet(f"{odd}/retail_orders.parquet").select(*ORDERS.column_names)
    orders.drop("status", "notes").write.parquet(f"{folder}/a/retail_orders")
    orders.drop("store_id").write.parquet(f"{folder}/b/retail_orders")
    with pytest.raises(ValueError, match="store_id"):
        partial.load_exports(spark, [f"{folder}/a", f"{folder}/b"], ["retail_orders"], target)
    loaded = spark.read.parquet(partial.load_exports(spark, [f"{folder}/a"], ["retail_orders"], target) + "/retail_orders")
    assert loaded.count() == loaded.where("status = 'Pending'").count() == orders.count()
