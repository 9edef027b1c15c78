"""Products bought by the same customers, for cross-selling.

The number of customers who bought two products is a cell of a product of the purchase table with itself. It is counted
in square blocks of products: every task adds up its own customers in one small matrix at a time, and only the filled
cells are shuffled. A customer with very many products is spread over the blocks like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, is_live, ratio
from comptoir.sources.tables import load_tables

#: Products along one side of a block, and pairs formed at a time; both bound the memory of a task.
BLOCK, PAIRS = 2048, 4_000_000


def _pairs_of_rows(left: pa.ListArray, right: pa.ListArray, size: int) -> np.ndarray:
    """How often each (left, right) cell of a block occurs, with every pair formed within one row."""
    starts = right.offsets.to_numpy() - right.offsets[0].as_py()
    own, other = left.flatten().to_numpy(), right.flatten().to_numpy()
    rows = np.repeat(np.arange(len(left)), np.diff(left.offsets.to_numpy()))
    partners = np.diff(starts)[rows]
    ends = np.cumsum(partners)
    # Counts up through the partners of each product, beginning at those of its row.
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[rows] - ends + partners, partners)
    return np.bincount(np.repeat(own, partners) * size + other[places], minlength=size * size)


def common_rows(baskets: DataFrame, items: str = "items", size: int = BLOCK) -> DataFrame:
    """(a, b, common): in how many rows of ``baskets`` two numbers of the array ``items`` stand together.

    The numbers are whole and from 0, without repeats in a row. Both directions are given, and a number with itself.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, cells = None, None

        def filled() -> pa.RecordBatch:
            at = np.flatnonzero(cells)
            return pa.RecordBatch.from_arrays(
                [pa.array(block[0] * size + at // size), pa.array(block[1] * size + at % size), pa.array(cells[at])], names=["a", "b", "common"])

        for batch in batches:
            i, j = (batch.column(c).to_numpy() for c in (0, 1))
            pairs = np.cumsum(np.diff(batch.column(2).offsets.to_numpy()).astype(np.int64) * np.diff(batch.column(3).offsets.to_numpy()))
            new = (np.diff(i, prepend=-1) != 0) | (np.diff(j, prepend=-1) != 0) | (np.diff(pairs // PAIRS, prepend=0) != 0)
            cuts = [*np.flatnonzero(new), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if block != (i[start], j[start]):
                    if block is not None:
                        yield filled()
                    block, cells = (i[start], j[start]), np.zeros(size * size, np.int64)
                part = batch.slice(start, end - start)
                cells += _pairs_of_rows(part.column(2), part.column(3), size)
        if block is not None:
            yield filled()

    within = lambda block: F.transform(F.filter(items, lambda x: F.floor(x / size) == block), lambda x: x % size)
    blocks = F.array_distinct(F.transform(items, lambda x: F.floor(x / size)))
    rows = baskets.select(items, F.explode(blocks).alias("i")).select(items, "i", F.explode(blocks).alias("j"))
    rows = rows.select("i", "j", within(F.col("i")).alias("left"), within(F.col("j")).alias("right")).sortWithinPartitions("i", "j")
    return rows.mapInArrow(counted, "a long, b long, common long").groupBy("a", "b").agg(F.sum("common").alias("common"))


def product_recommendations(spark: SparkSession, source, top_n: int = 5) -> DataFrame:
    """For each product sold, the ``top_n`` products that most of its buyers also bought.

    A customer bought a product if one of their live orders has a line for it; how often and how much doesn't matter,
    so repeated rows need no removal. Only products on file count. ``share`` is the part of the product's buyers who
    bought the other one too; ties go to the lower id.
    """
    t = load_tables(spark, source)
    # One row for each product of the catalogue, numbered without gaps.
    numbers = t.products.select("product_id").where("product_id is not null").distinct().withColumn(
        "number", (F.row_number().over(Window.orderBy("product_id")) - 1).cast("long"))
    numbers = F.broadcast(numbers) if t.is_small("products") else numbers
    orders = t.raw("retail_orders").where(is_live() & F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    bought = orders.join(t.raw("order_lines").select("order_id", "product_id"), "order_id").join(numbers, "product_id")
    common = common_rows(bought.groupBy("customer_id").agg(F.collect_set("number").alias("items")))

    ranked = Window.partitionBy("a").orderBy(F.desc("common"), "b")
    best = common.where("a <> b").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_n)
    buyers = common.where("a = b").select("a", F.col("common").alias("buyers"))
    ids = numbers.select(F.col("number").alias("a"), "product_id")
    others = numbers.select(F.col("number").alias("b"), F.col("product_id").alias("recommended_product_id"))
    out = best.join(buyers, "a").join(ids, "a").join(others, "b").withColumn("share", ratio("common", "buyers"))
    return conform(
        out.withColumnRenamed("common", "common_buyers"),
        "product_id bigint, rank int, recommended_product_id bigint, buyers bigint, common_buyers bigint, share double")


# Reference SQL (DuckDB) for the tests.
PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (SELECT DISTINCT o.customer_id, l.product_id FROM retail_orders o JOIN order_lines l USING (order_id)
                WHERE o.status <> 'Cancelled' AND o.customer_id IS NOT NULL AND l.product_id IN (SELECT product_id FROM products)),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY 1),
common AS (SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS common_buyers
           FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY common_buyers DESC, recommended_product_id) AS rank,
       recommended_product_id, buyers, common_buyers, common_buyers::DOUBLE / buyers AS share
FROM common JOIN buyers USING (product_id) QUALIFY rank <= 5
"""
