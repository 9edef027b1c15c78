"""The bundle of retail tables every analysis reads.

``Tables`` loads each table lazily from a folder of Parquet files (or takes
DataFrames directly) and gives the *deduplicated* views the analyses use:

* ``orders``: one row per ``order_id`` (loads sometimes repeat a row whole);
* ``lines``: one row per ``order_item_id`` with the derived ``line_total``.

Both deduplications are hash-partitioned on ``order_id``, so a later join of
orders to lines on ``order_id`` reuses that partitioning instead of shuffling
the largest table a second time. The number of partitions follows the stored
size of the two tables, so the memory of a task does not grow with them.

Dimension tables of fixed size (categories, products, stores) are broadcast
only after a size check (:meth:`Tables.dim`); customers grow with the data and
are always joined by shuffle, after the facts have been aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.expressions import line_total
from comptoir.session import input_bytes
from comptoir.sources.schema import ALL_TABLES

#: Largest row count of a dimension that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

#: Stored bytes of orders and lines per partition: some 250,000 lines, which take a few hundred MB in a task that
#: removes repeats, joins and aggregates them.
FACT_BYTES_PER_PARTITION = 4 * 1024 * 1024

# Results of the dimension size checks of tables read from folders, for this process.
_SIZE_CHECKS: dict[tuple[str, str, int], bool] = {}


@dataclass
class Tables:
    """Lazily loaded retail tables.

    ``root`` is a folder holding ``<name>.parquet`` for each table; ``frames``
    overrides or supplies tables as DataFrames (hand-built test rows, stream
    batches, CSV loads). ``unique`` names fact tables that are known to hold no
    repeated rows; they are read as they are stored, so their bucketing is kept.
    ``fact_bytes`` is the stored size of orders and lines, looked up under ``root``
    if not given.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    broadcast_max_rows: int = BROADCAST_MAX_ROWS
    unique: frozenset[str] = frozenset()
    fact_bytes: int | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _small: dict[str, bool] = field(default_factory=dict, repr=False)

    # -- raw tables -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        """The table as stored, with its declared column types; an absent column takes its declared default, or null."""
        if name in self._cache:
            return self._cache[name]
        if name in self.frames:
            df = self.frames[name]
        elif self.root is not None:
            df = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        else:
            raise KeyError(f"table {name!r} is neither given nor under a root folder")
        spec = ALL_TABLES.get(name)
        if spec is not None:
            present = set(df.columns)
            df = df.select(
                *[
                    (F.col(n) if n in present else F.lit(spec.defaults.get(n))).cast(t).alias(n)
                    for n, t in spec.columns
                ]
            )
        self._cache[name] = df
        return df

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables replaced."""
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self.broadcast_max_rows, self.unique - frames.keys(), self.fact_bytes)

    @property
    def categories(self) -> DataFrame:
        return self.raw("categories")

    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def stores(self) -> DataFrame:
        return self.raw("stores")

    @property
    def customers(self) -> DataFrame:
        return self.raw("customers")

    # -- deduplicated facts ----------------------------------------------
    def spread(self, facts: DataFrame, *keys: str) -> DataFrame:
        """Orders or lines hash-partitioned on ``keys`` (order_id if none are given), in a number of partitions that follows their stored size.

        Tables that need no more partitions than there are cores are left to adaptive execution.
        """
        keys = keys or ("order_id",)
        if self.fact_bytes is None:
            self.fact_bytes = 0 if self.root is None else input_bytes(self.spark, self.root)
        partitions = -(-self.fact_bytes // FACT_BYTES_PER_PARTITION)
        if partitions <= self.spark.sparkContext.defaultParallelism:
            return facts.repartition(*keys)
        return facts.repartition(partitions, *keys)

    def order_cols(self, *cols: str, live: bool = False) -> DataFrame:
        """Orders projected to ``cols``, one row per order_id.

        Repeated loads of an order are identical rows, so a whole-row distinct
        of the projection is a key deduplication; it runs as a hash aggregate
        on order_id's partitioning, after column pruning. ``live`` keeps orders
        whose status is not Cancelled.
        """
        wanted = ["order_id"] + [c for c in cols if c != "order_id"]
        if live and "status" not in wanted:
            src = self.raw("retail_orders").select(*wanted, "status").where(F.col("status") != "Cancelled")
            src = src.drop("status")
        else:
            src = self.raw("retail_orders").select(*wanted)
            if live:
                src = src.where(F.col("status") != "Cancelled")
        return src if "retail_orders" in self.unique else self.spread(src).dropDuplicates()

    @property
    def orders(self) -> DataFrame:
        """Every order column, one row per order_id."""
        return self.order_cols(*[c for c in self.raw("retail_orders").columns])

    def live_orders(self, *cols: str) -> DataFrame:
        """Orders whose status is not Cancelled (all columns unless ``cols`` are given)."""
        if not cols:
            cols = tuple(self.raw("retail_orders").columns)
        return self.order_cols(*cols, live=True)

    @property
    def lines(self) -> DataFrame:
        """One row per order_item_id, with line_total.

        Partitioned by order_id first, so the deduplication and a later join
        to orders share one shuffle of the line table.
        """
        if "__lines" not in self._cache:
            raw = self.raw("order_lines")
            deduped = raw if "order_lines" in self.unique else self.spread(raw).dropDuplicates()
            self._cache["__lines"] = deduped.withColumn("line_total", line_total())
        return self._cache["__lines"]

    # -- dimensions -------------------------------------------------------
    def is_small(self, name: str) -> bool:
        """Whether a table has at most ``broadcast_max_rows`` rows.

        Checked once with a bounded count; for tables read from a folder the
        answer is kept for the process, as input folders are not rewritten
        while they are being analysed.
        """
        key = None if name in self.frames or self.root is None else (self.root, name, self.broadcast_max_rows)
        if name not in self._small:
            if key is not None and key in _SIZE_CHECKS:
                self._small[name] = _SIZE_CHECKS[key]
            else:
                n = self.raw(name).limit(self.broadcast_max_rows + 1).count()
                self._small[name] = n <= self.broadcast_max_rows
                if key is not None:
                    _SIZE_CHECKS[key] = self._small[name]
        return self._small[name]

    def dim(self, name: str, *cols: str) -> DataFrame:
        """A dimension table (optionally projected), broadcast when its size is proven small."""
        df = self.raw(name)
        if cols:
            df = df.select(*cols)
        return F.broadcast(df) if self.is_small(name) else df


def load_tables(spark: SparkSession, source) -> Tables:
    """A ``Tables`` bundle from a folder path, or the bundle itself."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
