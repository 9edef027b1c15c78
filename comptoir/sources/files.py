"""Reading and writing the retail tables as files.

* CSV and JSON exports that read back to the same multiset of rows;
* typed loads of those exports, with null tokens, trimming and a quarantine
  of rows that fail a cast or a not-null rule;
* clustered table writes (range-partitioned and sorted by clustering keys,
  so Parquet min/max statistics prune files) and mart writes registered in the
  catalog.

Counts are taken with ``DataFrame.observe`` during the write, so a load or an
export reads its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import line_total
from comptoir.session import work_dir
from comptoir.sources.schema import ALL_TABLES, RETAIL_TABLES, TableSpec

#: Text that a CSV export uses for null (after trimming).
NULL_TOKENS = ["", "NULL", "null", "\\N"]
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Rows that one task sorts and writes as one file of a clustered table.
CLUSTERED_ROWS_PER_FILE = 1_000_000


def _ts_text(c) -> F.Column:
    """yyyy-MM-dd HH:mm:ss, with .ffffff only when the time has a fraction."""
    whole = F.date_format(c, TS_FORMAT)
    frac = F.date_format(c, TS_FORMAT + ".SSSSSS")
    return F.when(c.isNull(), F.lit(None)).when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)


def _export_frame(df: DataFrame, spec: TableSpec) -> DataFrame:
    cols = []
    for name, typ in spec.columns:
        c = F.col(name)
        cols.append(_ts_text(c).alias(name) if typ.startswith("timestamp") else c)
    return df.select(*cols)


def _write_counted(df: DataFrame, writer_fn) -> int:
    obs = Observation()
    writer_fn(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


def export_tables(
    spark: SparkSession, source, target: str | None = None, fmt: str = "csv", compression: str = "none"
) -> DataFrame:
    """Write each non-empty retail table as a folder of UTF-8 CSV (with header) or JSON Lines files.

    CSV quotes fields holding commas, quotes or line breaks and doubles quotes;
    null is an empty unquoted field and an empty string is ``""``. JSON keeps
    every key, writing null as null. ``compression`` names a codec for the files,
    such as ``gzip``. Returns (table_name, rows_written).
    """
    from comptoir.sources.tables import load_tables

    t = load_tables(spark, source)
    target = target or work_dir(spark, f"export_{fmt}")
    rows = []
    for spec in RETAIL_TABLES:
        df = t.raw(spec.name)
        if df.limit(1).count() == 0:
            continue
        out = _export_frame(df, spec)
        path = f"{target.rstrip('/')}/{spec.name}"
        if fmt == "csv":
            n = _write_counted(
                out,
                lambda d: d.write.mode("overwrite").option("compression", compression).option("header", True).option("quote", '"').option(
                    "escape", '"'
                ).option("nullValue", "").option("emptyValue", '""').option("encoding", "UTF-8").option(
                    "dateFormat", "yyyy-MM-dd"
                ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path),
            )
        elif fmt == "json":
            n = _write_counted(
                out,
                lambda d: d.write.mode("overwrite").option("compression", compression).option("ignoreNullFields", False).option(
                    "dateFormat", "yyyy-MM-dd"
                ).option("encoding", "UTF-8").json(path),
            )
        else:
            raise ValueError("fmt must be 'csv' or 'json'")
        rows.append((spec.name, n))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def export_tables_csv(spark: SparkSession, source, target: str | None = None, compression: str = "none") -> DataFrame:
    """CSV export of each non-empty retail table (see :func:`export_tables`)."""
    return export_tables(spark, source, target, "csv", compression)


def export_tables_json(spark: SparkSession, source, target: str | None = None, compression: str = "none") -> DataFrame:
    """JSON Lines export of each non-empty retail table (see :func:`export_tables`)."""
    return export_tables(spark, source, target, "json", compression)


def read_export(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "csv") -> DataFrame:
    """Read one exported table back with its declared schema (nulls and empty strings kept apart)."""
    reader = spark.read.schema(spec.ddl).option("timestampNTZFormat", TS_FORMAT + "[.SSSSSS]").option(
        "dateFormat", "yyyy-MM-dd"
    ).option("mode", "FAILFAST")
    if fmt == "csv":
        # A quoted empty field is an empty string, an unquoted one is null: read the former as a
        # marker that cannot occur in data, then turn the marker back into "".
        marker = "\u0000empty\u0000"
        df = reader.option("header", True).option("quote", '"').option("escape", '"').option(
            "multiLine", True
        ).option("emptyValue", marker).csv(path)
        return df.select(
            *[
                F.when(F.col(n) == marker, F.lit("")).otherwise(F.col(n)).alias(n) if t == "string" else F.col(n)
                for n, t in spec.columns
            ]
        )
    return reader.json(path)


def typed_rows(raw: DataFrame, spec: TableSpec, from_text: bool = True) -> DataFrame:
    """Cast text fields to the declared types, with a ``_rejected`` flag and the original fields in ``_raw``.

    ``from_text`` is for formats without nulls of their own, such as CSV: fields are trimmed and null tokens become
    null. A row is rejected when a non-null field fails its cast or a required column is null.
    """
    present = set(raw.columns)
    typed, bad = [], []
    for name, typ in spec.columns:
        if name in present:
            txt = F.col(name).cast("string")
            if from_text:
                txt = F.trim(txt)
                txt = F.when(txt.isin(NULL_TOKENS), F.lit(None)).otherwise(txt)
        else:
            txt = F.lit(spec.defaults.get(name)).cast("string")
        val = txt if typ == "string" else txt.try_cast(typ)
        typed.append(val.alias(name))
        bad.append(txt.isNotNull() & val.isNull())
        if name in spec.required:
            bad.append(val.isNull())
    rejected = F.lit(False)
    for b in bad:
        rejected = rejected | b
    return raw.select(*typed, rejected.alias("_rejected"), F.struct(*raw.columns).alias("_raw"))


def with_line_total(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumn("line_total", line_total()) if spec.name == "order_lines" else df


def write_clustered(df: DataFrame, spec: TableSpec, path: str, fmt: str = "parquet", rows: int = 0) -> None:
    """Write a table range-partitioned and sorted by its clustering keys.

    The number of partitions follows the given number of ``rows``, so that a task can sort its part in memory; tables
    that need no more partitions than there are cores are left to adaptive execution.
    """
    keys = list(spec.clustering)
    files = -(-rows // CLUSTERED_ROWS_PER_FILE)
    many = files > df.sparkSession.sparkContext.defaultParallelism
    ranges = df.repartitionByRange(files, *keys) if many else df.repartitionByRange(*keys)
    ranges.sortWithinPartitions(*keys).write.mode("overwrite").format(fmt).save(path)


def _load(spark: SparkSession, spec: TableSpec, raw: DataFrame, target: str, from_text: bool) -> tuple[int, int, int]:
    """Write accepted rows clustered, rejected rows with their original text to quarantine; count what was read and written.

    The rows read are counted on the input itself, so a row that neither table holds shows as a difference. The
    other counts come from the Parquet footers of the written files.
    """
    typed = typed_rows(raw, spec, from_text)
    good = with_line_total(typed.where(~F.col("_rejected")).drop("_rejected", "_raw"), spec)
    loaded_path = f"{target}/{spec.name}"
    quarantine_path = f"{target}/_quarantine/{spec.name}"
    n_read = raw.count()
    write_clustered(good, spec, loaded_path, rows=n_read)
    typed.where(F.col("_rejected")).select("_raw.*").write.mode("overwrite").parquet(quarantine_path)
    n_loaded = spark.read.parquet(loaded_path).count()
    n_bad = spark.read.parquet(quarantine_path).count()
    return n_read, n_loaded, n_bad


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A CSV export as text columns: header row, comma, double quotes, quoted line breaks.

    A short row is padded with nulls and extra fields are dropped.
    """
    text_schema = ", ".join(f"`{n}` string" for n in spec.column_names)
    return (
        spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
        .option("mode", "PERMISSIVE").option("encoding", "UTF-8").schema(text_schema).csv(path)
    )


def load_csv_exports(spark: SparkSession, exports: str, target: str | None = None) -> DataFrame:
    """Load the six tables from CSV export folders under ``exports``; write them clustered.

    Returns (table_name, rows_read, rows_loaded, rows_rejected). Loaded tables
    are written under ``target``, rejected rows under ``target/_quarantine``.
    """
    target = (target or work_dir(spark, "csv_load")).rstrip("/")
    rows = []
    for spec in RETAIL_TABLES:
        path = f"{exports.rstrip('/')}/{spec.name}"
        try:
            raw = read_csv_table(spark, path, spec)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                continue
            raise
        rows.append((spec.name, *_load(spark, spec, raw, target, True)))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


def read_json_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """JSON rows of one table, from a top-level array or JSON Lines, as text columns.

    A folder may mix both forms: each file is read by its own, told by whether
    its first line opens an array. Every field is read as text and cast
    afterwards, so a bad value rejects its row instead of silently turning to null.
    """
    text_schema = ", ".join(f"`{n}` string" for n in spec.column_names)
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.substring(F.ltrim("value"), 1, 1).alias("first"))
    # Lines of JSON Lines open an object, so a line that opens an array tells the other form.
    forms = lines.where("first <> ''").groupBy("file").agg(F.max(F.col("first") == "[").alias("is_array")).collect()
    reader = spark.read.schema(text_schema).option("encoding", "UTF-8")
    parts = [reader.option("multiLine", is_array).json(files)
             for is_array in (False, True) if (files := [r["file"] for r in forms if r["is_array"] == is_array])]
    if not parts:
        return spark.createDataFrame([], text_schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def load_json_exports(spark: SparkSession, exports: str, target: str | None = None) -> DataFrame:
    """Load the six tables from JSON folders (array or JSON Lines) under ``exports``."""
    target = (target or work_dir(spark, "json_load")).rstrip("/")
    rows = []
    for spec in RETAIL_TABLES:
        path = f"{exports.rstrip('/')}/{spec.name}"
        try:
            raw = read_json_table(spark, path, spec)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                continue
            raise
        rows.append((spec.name, *_load(spark, spec, raw, target, False)))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


def write_mart(df: DataFrame, name: str, root: str, fmt: str = "parquet") -> int:
    """Overwrite a mart at ``root/name``, register it in the catalog, and return its row count."""
    path = f"{root.rstrip('/')}/{name}"
    return _write_counted(
        df, lambda d: d.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)
    )


def scan_table(spark: SparkSession, name: str, fmt: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Read a named table through a connector: a file format at a path, or JDBC options."""
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(path) if path is not None else reader.load()
    spec = ALL_TABLES.get(name)
    if spec is None:
        return df
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns if n in df.columns])


# Reference SQL (DuckDB) for the tests: one row per non-empty table with its row count.
EXPORT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, count(*) AS rows_written FROM {s.name} HAVING count(*) > 0" for s in RETAIL_TABLES
)
