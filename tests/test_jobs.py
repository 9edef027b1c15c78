"""Jobs that write: exact round trips, idempotent refreshes, retention, upserts and seeded generation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from comptoir.functions.expressions import month_start
from comptoir.plans import logs, marts, refresh
from comptoir.sources import files, generate
from comptoir.sources import month_tables as mt
from comptoir.sources.schema import RETAIL_TABLES
from comptoir.sources.tables import Tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="comptoir-test-")


def multiset(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_then_load_restores_every_row(spark, odd, fmt):
    out = scratch()
    written = {r["table_name"]: r["rows_written"] for r in files.export_tables(spark, odd, f"{out}/x", fmt).collect()}
    t = Tables(spark, odd)
    for spec in RETAIL_TABLES:
        back = files.read_export(spark, f"{out}/x/{spec.name}", spec, fmt)
        assert written[spec.name] == t.raw(spec.name).count()
        assert multiset(back) == multiset(t.raw(spec.name)), spec.name


def test_csv_load_counts_and_quarantine(spark, sf0001):
    out = scratch()
    files.export_tables_csv(spark, sf0001, f"{out}/csv")
    counts = {r["table_name"]: r for r in files.load_csv_exports(spark, f"{out}/csv", f"{out}/loaded").collect()}
    t = Tables(spark, sf0001)
    for spec in RETAIL_TABLES:
        r = counts[spec.name]
        assert r["rows_rejected"] == 0 and r["rows_loaded"] == t.raw(spec.name).count() == r["rows_read"]
    lines = spark.read.parquet(f"{out}/loaded/order_lines")
    assert "line_total" in lines.columns


def test_rejected_rows_go_to_quarantine(spark):
    out = scratch()
    # Made-up CSV rows for the test: one bad number, one missing required field, one short row.
    folder = f"{out}/csv/categories"
    spark.createDataFrame(
        [("category_id,name,description,parent_category_id,created_date",), ("1,Épicerie,,NULL,2024-01-01 00:00:00",),
         ("x2,Boissons,,,",), ("3,,desc,,",), ("4,Frais",)],
        "value string",
    ).coalesce(1).write.text(folder)
    r = files.load_csv_exports(spark, f"{out}/csv", f"{out}/loaded").first()
    assert (r["table_name"], r["rows_read"], r["rows_loaded"], r["rows_rejected"]) == ("categories", 4, 2, 2)


def test_recent_month_refresh_is_idempotent_and_replaces_touched_months(spark, sf0001):
    t = Tables(spark, sf0001)
    target = mt.create_month_table(spark, f"{scratch()}/recent")
    refresh.refresh_recent_months_once(spark, t, target, "2025-12-01")
    first = multiset(refresh.read_monthly_sales_or_empty(spark, target))
    refresh.refresh_recent_months_once(spark, t, target, "2025-12-01")
    assert multiset(refresh.read_monthly_sales_or_empty(spark, target)) == first
    refresh.refresh_recent_months_once(spark, t, target, "2026-01-01")
    months = set(mt.months_in(spark, target))
    assert months == {"2025-11-01", "2025-12-01"}
    full = refresh.month_store_sales(t.orders).where(F.col("sales_month") >= "2025-11-01")
    assert multiset(refresh.read_monthly_sales_or_empty(spark, target)) == multiset(full)


def test_changed_months_make_the_copy_equal_to_the_source(spark, sf0001):
    t = Tables(spark, sf0001)
    source = t.orders
    target = f"{scratch()}/copy"
    stale = source.where(month_start("order_date") != F.lit("2024-03-01").cast("date")).withColumn(
        "status", F.when(month_start("order_date") == F.lit("2025-06-01").cast("date"), "Pending").otherwise(F.col("status"))
    )
    refresh.write_order_months(spark, stale, target)
    actions = {str(r["sales_month"]): r["action"] for r in refresh.refresh_changed_months(spark, source, target).collect()}
    assert actions["2024-03-01"] == "added" and actions["2025-06-01"] == "rewritten"
    assert actions["2025-05-01"] == "unchanged"
    after = mt.read_months(spark, target).drop("sales_month")
    assert multiset(after.select(*source.columns)) == multiset(source)
    again = refresh.refresh_changed_months(spark, source, target).where("action <> 'unchanged'").count()
    assert again == 0


def test_rolling_window_drops_old_months_only(spark, sf0001):
    out = refresh.rolling_two_year_window(spark, sf0001, as_of="2026-03-15", target=f"{scratch()}/orders")
    months = sorted(str(r["sales_month"]) for r in out.collect())
    assert months[0] >= "2024-03-01" and "2024-03-01" in months


def test_refusing_to_delete_from_a_table_made_elsewhere(spark):
    path = scratch()
    with pytest.raises(PermissionError):
        mt.drop_months(spark, path, ["2024-01-01"])


def test_merge_of_loads_keeps_latest_and_is_idempotent(spark, odd):
    t = Tables(spark, odd)
    once = refresh.merge_latest(None, t.raw("retail_orders"), "order_id", "created_date")
    twice = refresh.merge_latest(once, t.raw("retail_orders"), "order_id", "created_date")
    assert multiset(once) == multiset(twice) == multiset(t.raw("retail_orders").dropDuplicates())


def test_log_append_skips_days_already_written(spark, sf0001):
    t = Tables(spark, sf0001)
    target = f"{scratch()}/log"
    first = logs.append_log_batches(spark, t.raw("audit_log"), target)
    assert first > 0 and logs.append_log_batches(spark, t.raw("audit_log"), target) == 0
    back = spark.read.parquet(target).drop("batch_day")
    assert multiset(back.select(*t.raw("audit_log").columns)) == multiset(t.raw("audit_log"))


def test_generator_is_independent_of_partitioning(spark):
    sizes = {"categories": 30, "products": 50, "stores": 5, "customers": 40, "orders": 60}
    a = generate.generate_retail_data(spark, sizes, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_retail_data(spark, sizes, seed=7)
        for name in a:
            assert multiset(a[name]) == multiset(b[name].repartition(5)), name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    from comptoir.operators import quality

    t = Tables(spark, None, dict(a))
    assert all(r["violations"] == 0 for r in quality.check_unique(spark, t).collect())
    assert all(r["violations"] == 0 for r in quality.check_domains(spark, t).collect())
    assert all(r["violations"] == 0 for r in quality.check_foreign_keys(spark, t).collect())


def test_priced_orders_follow_the_example(spark):
    lines = spark.createDataFrame([(1, 1, 1, 2, "100.00", "0.00")], "order_item_id bigint, order_id bigint, "
                                  "product_id bigint, quantity int, unit_price string, discount_percent string")
    lines = lines.select("order_item_id", "order_id", "product_id", "quantity",
                         F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
                         F.col("discount_percent").cast("decimal(5,2)").alias("discount_percent"))
    r = generate.price_lines(lines).first()
    assert [str(r[c]) for c in ("subtotal", "discount_amount", "tax_amount", "total_amount")] == [
        "200.00", "10.00", "38.00", "228.00"]


def test_mart_refresh_reports_row_counts(spark, sf0001):
    out = marts.refresh_marts(spark, sf0001, f"{scratch()}/marts")
    counts = {r["mart"]: r["row_count"] for r in out.collect()}
    assert counts["monthly_sales_summary"] == marts.monthly_sales_summary(spark, sf0001).count()
    assert list(counts) == [name for name, _ in marts.MARTS]


def test_offending_rows_agree_with_the_check_counts(spark, odd):
    from comptoir.operators import quality

    unique = {(r["table_name"], r["rule"]): r for r in quality.check_unique(spark, odd).collect()}
    for (table, rule), r in unique.items():
        assert quality.duplicate_key_rows(spark, odd, table, rule).count() == r["rows_involved"]
    for r in quality.check_foreign_keys(spark, odd).collect():
        assert quality.orphan_rows(spark, odd, r["table_name"], r["column_name"]).count() == r["violations"]
    for r in quality.check_domains(spark, odd).collect():
        assert quality.domain_violation_rows(spark, odd, r["rule"]).count() == r["violations"]
