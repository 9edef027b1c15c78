"""Near-duplicate documents: bottom-k sketches of word shingles, checked on the full sets.

One hash function turns a text into a set of shingle hashes; the ``sketch_size`` smallest are its sketch. Two texts
with Jaccard similarity of at least the threshold share most of their sketches, so they also meet among the rarest
sketch values of each. Inverted lists of these values give the candidates:

* short lists give pairs, which an estimate from the sketch of the union thins out before the exact comparison;
* long lists (large groups of near copies, passages that fill most of many documents) are compared block against
  block on the full sets inside a task, which returns only the links that join documents not joined before.

Texts with equal sets are one node from the start, so copies never multiply the work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.components import connected
from comptoir.llm.work import cut, read

#: Members up to which an inverted list gives all its pairs; longer lists are compared in blocks.
SHORT_LIST = 64
#: Documents in a block of a long list; a task holds two blocks.
BLOCK = 512
#: Values by which a document enters long lists. Two near copies miss each other in all with odds under 1 in a million.
LONG_LISTS = 8


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text counts as one run, an empty one as none.

    Words are split on ASCII white space and A to Z are lower-cased.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = np.zeros(len(found) - width + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i:len(found) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique((runs * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64))


def unshared_values(sketch_size: int, similarity: float, odds: float = 1e-7) -> int:
    """The number of sketch values that two texts of this similarity fail to share with at most these odds."""
    tail, k = 0.0, sketch_size
    while k > 0:
        tail += math.comb(sketch_size, k) * (1 - similarity) ** k * similarity ** (sketch_size - k)
        if tail > odds:
            break
        k -= 1
    return k


def sketches(docs: DataFrame, words: int, sketch_size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, digest, sketch) per row: set size, a digest equal for equal sets (null if empty), smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, heads = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                heads.append(found[:sketch_size])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(heads, pa.list_(pa.int64()))],
                names=["id", "n", "digest", "sketch"])

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return slim.mapInArrow(run, "id long, n long, digest binary, sketch array<long>")


def rare_values(nodes: DataFrame, sketch_size: int, percent: int) -> DataFrame:
    """(node, n, value, df): the rarest sketch values of each node that other nodes have too.

    As many as it takes for two similar nodes to have one in common; of values with long lists, the smallest few.
    """
    t = percent / 100
    values = nodes.select("node", "n", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    listed = values.join(shared, "value").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
    # A set that fits into its sketch has an exact bound; otherwise the odds decide.
    most = F.when(F.col("n") <= sketch_size, F.col("n") - F.ceil(F.col("n") * t) + 1).otherwise(
        F.lit(unshared_values(sketch_size, t) + 1))
    own = F.least("n", F.lit(sketch_size)) - F.size("shared")
    taken = F.slice("shared", 1, F.greatest(F.lit(0), most - own).cast("int"))
    is_long = lambda x: x["df"] > SHORT_LIST
    by_value = F.sort_array(F.transform(F.filter("shared", is_long), lambda x: F.struct(x["value"], x["df"])))
    long_lists = F.when(F.exists(taken, is_long), F.transform(
        F.slice(by_value, 1, LONG_LISTS), lambda x: F.struct(x["df"], x["value"]))).otherwise(F.slice("shared", 1, 0))
    picked = F.concat(F.filter(taken, lambda x: x["df"] <= SHORT_LIST), long_lists)
    return listed.select("node", "n", F.inline(picked)).select("node", "n", "value", "df")


def candidate_pairs(lists: DataFrame, nodes: DataFrame, sketch_size: int, percent: int) -> DataFrame:
    """(a, b): pairs that share a short list, have similar sizes and whose sketches suggest the similarity."""
    short = lists.where(F.col("df") <= SHORT_LIST)
    a, b = (short.select("value", F.col("node").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    pairs = a.join(b, "value").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    for x in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"of_{x}")), x)
    union = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, sketch_size)
    pairs = pairs.withColumn("union", union).withColumn(
        "both", F.size(F.array_intersect("union", F.array_intersect("of_a", "of_b"))))
    t, size = percent / 100, F.size("union")
    return pairs.where(F.col("both") >= t * size - 5 * F.sqrt(t * (1 - t) * size)).select("a", "b").distinct()


def _similar(overlap: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (a + b - overlap)


def verified_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have the similarity."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = shingle_set(x, words), shingle_set(y, words)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    for x in "ab":
        pairs = pairs.join(texts.select(F.col("node").alias(x), F.col("text").alias(f"of_{x}")), x)
    return pairs.where(linked("of_a", "of_b")).select("a", "b")


def links_in_blocks(lists: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the members of long lists, enough of them to connect what is linked.

    The members of a list are dealt into blocks, and every two blocks meet in a task that counts the overlap of each
    two full sets. Nothing is skipped, and each task returns fewer links than it has documents.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        nodes, sets = group["node"].to_numpy(), [shingle_set(x, words) for x in group["text"]]
        sizes = np.array([len(x) for x in sets])
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        above, links = list(range(len(sets))), []

        def root(i: int) -> int:
            while above[i] != i:
                above[i] = above[above[i]]
                i = above[i]
            return i

        for i, own in enumerate(sets):
            first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            count = last - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap = np.bincount(owners[at], minlength=len(sets))
            for j in np.flatnonzero(_similar(overlap, sizes[i], sizes, percent)):
                if (x := root(i)) != (y := root(int(j))):
                    above[max(x, y)] = min(x, y)
                    links.append((nodes[i], nodes[j]))
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    blocks = F.ceil(F.col("df") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = lists.where(F.col("df") > SHORT_LIST).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("value", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return dealt.join(texts, "node").groupBy("value", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, sketch_size: int = 32, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, n_shingles, component_id, kept) per row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at least ``percent``
    hundredths; a component is everything that links connect, named by its smallest id, which is the one kept.

    Null or blank texts have no shingles and are linked with nothing. Rows with the same id count as one document
    with several texts. A row without an id is kept and belongs to no component. An empty table gives no rows.
    """
    found = cut(sketches(docs, words, sketch_size, id_col, text_col))
    classes = found.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    classes = cut(classes)
    nodes = classes.select("node", "n", "sketch")
    lists = cut(rare_values(nodes, sketch_size, percent))
    pairs = cut(candidate_pairs(lists, nodes, sketch_size, percent))
    needed = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).unionByName(
        lists.where(F.col("df") > SHORT_LIST).select("node")).distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").cast("binary").alias("text"))
    texts = cut(texts.join(needed, "node", "left_semi"))
    links = verified_pairs(pairs, texts, words, percent).unionByName(links_in_blocks(lists, texts, words, percent))
    labels = connected(links)
    named = classes.select("digest", "node").join(labels, F.col("node") == labels["id"], "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    joined = found.select("id", "n", "digest").join(named, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller id; rows without an id stay."""
    copies = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where(~F.col("kept"))
    return docs.join(copies.select(F.col(id_col).alias("_copy")), F.col(id_col) == F.col("_copy"), "left_anti")


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near copies: three-word shingles, similarity 0.85."""
    return near_duplicates(read(spark, root, "documents"), words=3, percent=85)
