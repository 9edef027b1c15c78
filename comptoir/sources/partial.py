"""Loading exports of the same tables that don't all have the same columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.session import work_dir
from comptoir.sources.files import write_clustered
from comptoir.sources.schema import ALL_TABLES, TableSpec


def complete_columns(rows: DataFrame, spec: TableSpec, loaded_at: Column) -> DataFrame:
    """The declared columns of a table; what the input lacks takes its declared default.

    ``created_date`` becomes ``loaded_at`` and other optional columns null. A null in a column that is there stays null.
    Raises ``ValueError`` if a required column without a default is absent.
    """
    absent = [n for n in spec.column_names if n not in rows.columns]
    if missing := [n for n in absent if n in spec.required and n not in spec.defaults]:
        raise ValueError(f"the export of {spec.name} lacks required columns: {', '.join(missing)}")
    values = {"created_date": loaded_at} | {n: F.lit(v) for n, v in spec.defaults.items()}
    return rows.select(*(
        (values.get(n, F.lit(None)) if n in absent else F.col(n)).cast(t).alias(n) for n, t in spec.columns))


def load_exports(spark: SparkSession, exports: list[str], tables: list[str], target: str | None = None) -> str:
    """Load each table from all export folders (Parquet, a subfolder for each table) into one clustered table.

    Every input is checked before anything is written. Repeated rows stay. Returns the folder of the loaded tables.
    """
    target = (target or work_dir(spark, "exports_loaded")).rstrip("/")
    loaded_at = F.current_timestamp().cast("timestamp_ntz")
    found = {
        name: reduce(DataFrame.unionByName, [
            complete_columns(spark.read.parquet(f"{folder.rstrip('/')}/{name}"), ALL_TABLES[name], loaded_at) for folder in exports])
        for name in tables}
    for name, rows in found.items():
        write_clustered(rows, ALL_TABLES[name], f"{target}/{name}")
    return target


def default_counts(spark: SparkSession, folder: str, tables: list[str]) -> DataFrame:
    """For each loaded column with a declared default: its rows, nulls, and rows that hold the default."""
    frames = []
    for name in tables:
        defaults, kinds = ALL_TABLES[name].defaults, dict(ALL_TABLES[name].columns)
        each = [F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("rows_loaded"), F.count_if(F.col(c).isNull()).alias("null_rows"),
            F.count_if(F.col(c) == F.lit(v).cast(kinds[c])).alias("default_rows")) for c, v in defaults.items()]
        counted = spark.read.parquet(f"{folder}/{name}").agg(F.array(*each).alias("each"))
        frames.append(counted.select(F.lit(name).alias("table_name"), F.inline("each")))
    return reduce(DataFrame.unionByName, frames)
