"""Month-partitioned Parquet tables maintained in place.

Refresh jobs replace whole months with dynamic partition overwrite, so untouched
months are never rewritten. Removing a month (one that lost all its rows, or one
that fell out of a retention window) deletes that partition's folder; this
module only deletes inside tables it created itself in the running process,
and refuses otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_COL = "sales_month"

_OWNED: set[str] = set()


def _norm(path: str) -> str:
    return path.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def create_month_table(spark: SparkSession, path: str) -> str:
    """Claim a new, empty folder for a month-partitioned table; refuses an existing path."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(f"{path} already exists; month tables are created in a new folder")
    fs.mkdirs(p)
    _OWNED.add(_norm(path))
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def months_in(spark: SparkSession, path: str, column: str = MONTH_COL) -> list[str]:
    """The month partition values present in a table folder (listing only, no scan)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{column}="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


def overwrite_months(df: DataFrame, path: str, column: str = MONTH_COL, small: bool = False) -> None:
    """Replace exactly the months present in ``df``; other months stay as they are.

    Large inputs are only sorted by month within each task (a shuffle on the
    month would send a whole month to one task). ``small=True`` is for inputs
    of bounded size, such as month-and-store aggregates or one micro-batch:
    they are gathered by month first, so each month is written as one file.
    """
    df = df.repartition(column) if small else df.sortWithinPartitions(column)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def drop_months(spark: SparkSession, path: str, months: list[str], column: str = MONTH_COL) -> list[str]:
    """Delete the given month partitions of a table this process created."""
    if _norm(path) not in _OWNED:
        raise PermissionError(f"{path} was not created by this process; not deleting its partitions")
    fs, p, jvm = _fs(spark, path)
    dropped = []
    for m in months:
        part = jvm.org.apache.hadoop.fs.Path(p, f"{column}={m}")
        if fs.exists(part):
            fs.delete(part, True)
            dropped.append(m)
    return dropped


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote in this run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def read_months(spark: SparkSession, path: str, column: str = MONTH_COL) -> DataFrame:
    """Read a month table, with the month as a date column."""
    return spark.read.parquet(path).withColumn(column, F.col(column).cast("date"))
