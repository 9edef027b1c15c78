"""Loads that lose nothing, upserts that keep earlier loads, and roundings at the edge."""

from __future__ import annotations

import json
from datetime import datetime

from comptoir.functions.expressions import pct_rounded
from comptoir.plans.refresh import merge_order_loads
from comptoir.sources import files
from comptoir.sources.files import load_json_exports
from comptoir.sources.generate import generate_categories
from comptoir.sources.tables import Tables


def test_two_loads_into_one_target_keep_every_order(spark, sf0001, tmp_path):
    full = Tables(spark, sf0001)
    orders, lines = full.raw("retail_orders"), full.raw("order_lines")
    target = str(tmp_path / "merged")
    for rest in (0, 1):
        part = Tables(spark, sf0001, frames={
            "retail_orders": orders.where(f"order_id % 2 = {rest}"), "order_lines": lines.where(f"order_id % 2 = {rest}")})
        merged = merge_order_loads(spark, part, target)
    assert merged.count() == orders.select("order_id").distinct().count()
    assert spark.read.parquet(f"{target}/v000002/order_lines").count() == lines.select("order_item_id").distinct().count()


def test_a_folder_with_both_json_forms_loads_every_row_unchanged(spark, tmp_path):
    folder = tmp_path / "in" / "categories"
    folder.mkdir(parents=True)
    row = lambda i, text: {"category_id": i, "name": f"c{i}", "description": text, "created_date": str(datetime(2024, 1, 1))}
    (folder / "array.json").write_text(json.dumps([row(1, ""), row(2, "NULL")]))
    (folder / "lines.json").write_text("\n".join(json.dumps(row(i, None)) for i in (3, 4, 5)))
    done = load_json_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in done] == [("categories", 5, 5, 0)]
    texts = {r["category_id"]: r["description"] for r in spark.read.parquet(str(tmp_path / "out" / "categories")).collect()}
    assert texts == {1: "", 2: "NULL", 3: None, 4: None, 5: None}


def test_compressed_exports_load_every_row(spark, sf0001, tmp_path):
    for fmt, load in (("csv", files.load_csv_exports), ("json", load_json_exports)):
        source = tmp_path / fmt
        written = files.export_tables(spark, sf0001, str(source), fmt, "gzip").collect()
        assert all(f.name.endswith(f".{fmt}.gz") for f in source.glob("*/part-*"))
        loaded = load(spark, str(source), str(tmp_path / f"{fmt}_loaded")).collect()
        assert {(r["table_name"], r["rows_loaded"]) for r in loaded} == {tuple(r) for r in written}


def test_a_larger_load_is_sorted_in_more_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CLUSTERED_ROWS_PER_FILE", 10)
    folder = tmp_path / "in" / "categories"
    folder.mkdir(parents=True)
    (folder / "lines.json").write_text("\n".join(json.dumps({"category_id": i, "name": f"c{i}"}) for i in range(400)))
    assert [tuple(r) for r in load_json_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()] == [("categories", 400, 400, 0)]
    assert len(list((tmp_path / "out" / "categories").glob("part-*"))) >= 30


def test_as_many_categories_as_asked_for(spark):
    for n in (1, 15, 30, 70):
        rows = generate_categories(spark, n).collect()
        assert len(rows) == len({r["category_id"] for r in rows}) == len({r["name"] for r in rows}) == n


def test_percentages_round_once(spark):
    rows = spark.createDataFrame([(15002, 30001), (1, 8), (-1, 800), (1, 0)], "n long, d long")
    assert [r[0] for r in rows.select(pct_rounded("n", "d")).collect()] == [50.0, 12.5, -0.13, None]
