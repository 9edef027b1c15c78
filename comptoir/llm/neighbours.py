"""Nearest neighbours by inner product, with a vantage-point tree for each shard of the vectors.

One more component makes all vectors equally long, and then a larger inner product means a smaller distance, so the
triangle inequality can prune. A query skips a part of a tree when the distances from the vantage point prove that
nothing in it can be near enough. ``relax`` multiplies that bound: 1 is the exact search, more prunes sooner.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.work import cut, read

#: Vectors in a shard and queries in a block, which bound the memory of a task; vectors in a leaf of a tree.
SHARD, BLOCK, LEAF = 8_192, 1_024, 256


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, nodes): points reordered so that every node is a range, and per node its range, vantage point and children.

    A node is (start, end, vantage, left, right, nearest and farthest distance from the parent's vantage point).
    """
    order, nodes = np.arange(len(points)), []

    def build(start: int, end: int, near: float, far: float) -> int:
        at = len(nodes)
        nodes.append([start, end, -1, -1, -1, near, far])
        if end - start > LEAF:
            own = order[start:end]
            middle = points[own].mean(axis=0)
            vantage = own[np.argmax(((points[own] - middle) ** 2).sum(axis=1))]  # a point at the rim splits best
            distance = np.sqrt(((points[own] - points[vantage]) ** 2).sum(axis=1))
            by = np.argsort(distance, kind="stable")
            order[start:end], distance, half = own[by], distance[by], len(own) // 2
            nodes[at][2] = vantage
            nodes[at][3] = build(start, start + half, distance[0], distance[half - 1])
            nodes[at][4] = build(start + half, end, distance[half], distance[-1])
        return at

    build(0, len(points), 0.0, np.inf)
    return order, np.array(nodes, np.float64)


def search_tree(
    points: np.ndarray, ids: np.ndarray, order: np.ndarray, nodes: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, relax: float,
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, distances) of the ``k`` nearest points for each query but itself; the distance is infinite where there are fewer."""
    best = np.full((len(queries), k), np.inf)
    found = np.full((len(queries), k), -1, np.int64)
    lengths = (queries**2).sum(axis=1)

    def visit(at: int, active: np.ndarray) -> None:
        start, end, vantage, left, right = nodes[at, :5].astype(int)
        if not len(active):
            return
        if vantage < 0:
            rows = order[start:end]
            square = lengths[active, None] - 2 * queries[active] @ points[rows].T + (points[rows] ** 2).sum(axis=1)
            distance = np.sqrt(np.maximum(square, 0))
            distance[ids[rows] == own[active, None]] = np.inf
            everyone = np.hstack([best[active], distance])
            named = np.hstack([found[active], np.broadcast_to(ids[rows], distance.shape)])
            # Distances that differ by rounding alone count as equal, so that ties go to the smaller id.
            nearest = np.lexsort((named, np.round(everyone, 9)), axis=1)[:, :k]
            best[active] = np.take_along_axis(everyone, nearest, axis=1)
            found[active] = np.take_along_axis(named, nearest, axis=1)
            return
        away = np.sqrt(((queries[active] - points[vantage]) ** 2).sum(axis=1))
        bounds = [np.maximum(0, np.maximum(nodes[x, 5] - away, away - nodes[x, 6])) for x in (left, right)]
        first = bounds[0] <= bounds[1]
        for nearer in (True, False):
            for child, bound, mine in ((left, bounds[0], first), (right, bounds[1], ~first)):
                chosen = mine == nearer
                visit(child, active[chosen & (relax * bound <= best[active, -1] + 1e-7)])

    visit(0, np.arange(len(queries)))
    return found, best


def usable(vector: Column) -> Column:
    """True for vectors that are not null, empty or zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): for each row with ``is_query`` its ``k`` rows of largest inner product, itself left out.

    Scores are inner products of the original vectors in double precision; ties go to the smaller id. Rows without an
    id and vectors that ``usable`` refuses take no part. Of rows with the same id one vector counts, the smallest in
    Spark's order. Vectors are compared with those of the same length only.
    """
    clean = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = clean.where(usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = cut(rows.withColumn("size", F.size("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("q"), F.max(square).alias("longest"))
    sizes = cut(sizes.select(
        F.col("size").alias("_size"), F.ceil(F.col("n") / SHARD).cast("int").alias("shards"),
        F.greatest(F.ceil(F.col("q") / BLOCK), F.lit(1)).cast("int").alias("blocks"), "longest"))
    rows = rows.join(F.broadcast(sizes) if sizes.count() <= 10_000 else sizes, F.col("size") == F.col("_size"))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        points = np.stack(group["vector"].to_numpy())
        rest = np.sqrt(np.maximum(group["longest"].iloc[0] - (points**2).sum(axis=1), 0))
        order, nodes = build_tree(np.column_stack([points, rest]))
        return pd.DataFrame({
            "size": [group["size"].iloc[0]], "shard": [group["shard"].iloc[0]], "blocks": [group["blocks"].iloc[0]],
            "ids": [group["id"].to_numpy().tobytes()], "points": [np.column_stack([points, rest]).tobytes()],
            "order": [order.tobytes()], "nodes": [nodes.tobytes()]})

    trees = cut(rows.withColumn("shard", dealt("shards")).groupBy("size", "shard").applyInPandas(
        tree, "size int, shard int, blocks int, ids binary, points binary, order binary, nodes binary"))
    trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = rows.where("asks").withColumn("block", dealt("blocks")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    columns = "query_id long, vec_id long, score double"

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or index.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        t = index.iloc[0]
        ids = np.frombuffer(t["ids"], np.int64)
        points = np.frombuffer(t["points"]).reshape(len(ids), -1)
        asked, own = np.stack(queries["vector"].to_numpy()), queries["id"].to_numpy()
        padded = np.column_stack([asked, np.zeros(len(asked))])
        found, distances = search_tree(points, ids, np.frombuffer(t["order"], np.int64), np.frombuffer(t["nodes"]).reshape(-1, 7), padded, own, k, relax)
        row, column = np.nonzero(~np.isinf(distances))
        places = np.searchsorted(ids, found[row, column])
        score = (asked[row] * points[places, :-1]).sum(axis=1)
        return pd.DataFrame({"query_id": own[row], "vec_id": found[row, column], "score": score})

    pairs = asked.select("size", "shard", "block", "id", "vector").groupBy("size", "shard", "block").cogroup(
        trees.groupBy("size", "shard", "block")).applyInPandas(search, columns)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(id_col), "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every vector whose id is divisible by 20."""
    return nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
