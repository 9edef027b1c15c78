"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from comptoir.session import ensure_checkpoint_dir

#: White space between words: the ASCII space and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder so that later steps don't compute them again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def array_of_columns(rows: list[tuple], schema: str, spark: SparkSession) -> DataFrame:
    """A few rows as a DataFrame built from literals, so that the plan holds no Python objects."""
    kind = T._parse_datatype_string(schema)
    structs = [F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, kind.fields))) for r in rows]
    if not structs:
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in kind.fields))
    return spark.range(1).select(F.inline(F.array(*structs)))


def running_totals(df: DataFrame, group: str, order: str, value: str, rows_per_chunk: int = 20_000) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the rows of the same ``group`` that precede by ``order``.

    ``order`` is a long spread evenly over its range (a hash), the same for two rows only if they are copies. A
    group of any size is cut into chunks by ranges of ``order``; each chunk is summed by itself and starts where
    the chunks before it end, so no task holds a whole group.
    """
    chunks = max(1, -(-df.count() // rows_per_chunk))
    chunk = F.floor(F.col(order) / F.lit(2.0**64 / chunks))
    rows = df.withColumn("_chunk", chunk)
    by_chunk = rows.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_chunk.select(
        F.col(group).alias("_group"), F.col("_chunk").alias("_of"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = rows.join(starts, rows[group].eqNullSafe(starts["_group"]) & (rows["_chunk"] == starts["_of"]))
    return joined.withColumn("before", F.col("_start") + F.col("_inside")).drop("_chunk", "_inside", "_group", "_of", "_start")
