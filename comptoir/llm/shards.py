"""Shards of near equal bytes whose documents are alike: a k-d tree over document metadata.

A node is cut at the weighted median of its widest dimension, or at the quantile that leaves each side whole shards.
The cut is found from histograms of bytes: each pass over the slim rows narrows all open cuts 4096-fold, and only the
histograms, of a fixed size for each node, come to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.work import cut, read, running_totals

BINS, VALUE_BITS, TEXT_BITS, ID_BITS = 4096, 24, 20, 19


@dataclass
class Node:
    """Rows that go into ``shards`` shards from number ``first``; ``low`` to ``high`` holds the cut looked for."""

    first: int
    shards: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    wanted: float = 0.0


def _of_node(nodes: list[Node], value) -> Column:
    """``value(node)`` for the rows of each node, null for rows of others."""
    chosen = F.lit(None)
    for n in nodes:
        chosen = F.when(F.col("shard") == n.first, value(n)).otherwise(chosen)
    return chosen


def _keys(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Adds a long ``key0``, ``key1``... per dimension: its value, then hashes of text and id, so ties have an order.

    Copies of a text stay next to each other, yet a cut can go through a large group of them.
    """
    ends = rows.agg(*[f(d).alias(f"{d}_{n}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]).first()
    tie = F.pmod("text_crc32", F.lit(2**TEXT_BITS)) * 2**ID_BITS + F.pmod(F.xxhash64("id"), F.lit(2**ID_BITS))
    for k, d in enumerate(dimensions):
        low, high = ends[f"{d}_low"] or 0.0, ends[f"{d}_high"] or 0.0
        scaled = (F.col(d) - low) / (high - low or 1.0) * (2**VALUE_BITS - 1)
        rows = rows.withColumn(f"key{k}", F.floor(scaled).cast("long") * 2 ** (TEXT_BITS + ID_BITS) + tie)
    return rows


def _choose_dimensions(rows: DataFrame, nodes: list[Node], dimensions: int) -> None:
    ends = [f(f"key{k}").alias(f"{n}{k}") for k in range(dimensions) for n, f in (("low", F.min), ("high", F.max))]
    found = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum("size").alias("size"), *ends).collect()}
    for n in nodes:
        if r := found.get(n.first):
            n.dimension = max(range(dimensions), key=lambda k: r[f"high{k}"] - r[f"low{k}"])
            n.low, n.high = r[f"low{n.dimension}"], r[f"high{n.dimension}"] + 1
            n.wanted = r["size"] * (n.shards // 2) / n.shards


def _narrow(rows: DataFrame, nodes: list[Node]) -> None:
    """Moves each open cut into the histogram bin in which the bytes before it reach what is wanted."""
    width = {n.first: -(-(n.high - n.low) // BINS) for n in nodes}
    key = _of_node(nodes, lambda n: F.col(f"key{n.dimension}"))
    inside = rows.withColumn("key", key).where(
        (F.col("key") >= _of_node(nodes, lambda n: F.lit(n.low))) & (F.col("key") < _of_node(nodes, lambda n: F.lit(n.high))))
    bin_of = F.floor((F.col("key") - _of_node(nodes, lambda n: F.lit(n.low))) / _of_node(nodes, lambda n: F.lit(width[n.first])))
    counts: dict[int, list] = {}
    for r in inside.groupBy("shard", bin_of.alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        counts.setdefault(r["shard"], []).append((r["bin"], r["size"], r["rows"]))
    for n in nodes:
        low, w = n.low, width[n.first]
        for at, size, held in sorted(counts.get(n.first, [])):
            if n.wanted > size:
                n.wanted -= size
                n.low = low + (at + 1) * w
            elif held == 1 or w == 1:  # the row goes to the side that it brings nearer to its share
                n.low = n.high = low + at * w + (w if 2 * n.wanted >= size else 0)
                break
            else:
                n.low, n.high = low + at * w, min(n.high, low + (at + 1) * w)
                break
        else:
            n.high = n.low


def kd_shards(
    docs: DataFrame, shards: int | None = None, target_bytes: int = 2**30, dimensions: dict[str, Column] | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, size, text_crc32, shard, slot) per row: shards of near equal bytes, rows numbered from 0 inside each.

    ``shards`` defaults to the total over ``target_bytes``. ``dimensions`` are numeric columns of ``docs``; by default the length of the
    text on a log scale and its bytes per character, which tells scripts apart. The size of a row is its UTF-8 bytes
    plus 8, so null texts have a place too. Null values of a dimension count as 0. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    dimensions = dimensions or {
        "length": F.log2(F.length(text) + 1.0), "bytes_per_character": F.octet_length(text) / F.greatest(F.length(text), F.lit(1))}
    names = [f"_d{k}" for k in range(len(dimensions))]
    rows = cut(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in zip(names, dimensions.values())]))
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    rows = cut(_keys(rows, names).withColumn("shard", F.lit(0)))
    open_nodes = [Node(0, shards)]
    while open_nodes := [n for n in open_nodes if n.shards > 1]:
        _choose_dimensions(rows, open_nodes, len(names))
        while wide := [n for n in open_nodes if n.low < n.high]:
            _narrow(rows, wide)
        right = _of_node(open_nodes, lambda n: F.when(F.col(f"key{n.dimension}") >= n.low, n.first + n.shards // 2))
        rows = cut(rows.withColumn("shard", F.coalesce(right, F.col("shard"))))
        open_nodes = [m for n in open_nodes for m in (
            Node(n.first, n.shards // 2), Node(n.first + n.shards // 2, n.shards - n.shards // 2))]
    rows = rows.select("id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.xxhash64("id").alias("_order"), F.lit(1).alias("_one"))
    numbered = running_totals(rows, "shard", "_order", "_one")
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("before").cast("long").alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = kd_shards(read(spark, root, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
