"""Mixing sources to target weights by release times and deadlines.

Each source is cut into blocks of about equal bytes. With a weight w its block k may not be placed before slot k / w and
must be placed by slot (k + 1) / w. Serving the released block with the earliest deadline keeps every source within
one block of its target at any point, until the first source runs out. Weights are parts of a fixed period, so the
order of one period, worked out once, holds for every following one and each row finds its slot by itself.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.work import array_of_columns, cut, read, running_totals

#: Slots in a period. A source needs this share of the weight for slots of its own; the smaller ones share theirs.
PERIOD = 1_000


def quotas(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Whole slots per source in a period, by largest remainder; every source gets at least one."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, int(x)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))[: max(0, period - sum(slots.values()))]:
        slots[s] += 1
    while sum(slots.values()) > period:
        slots[max(slots, key=lambda s: slots[s])] -= 1
    return slots


def period_order(slots: dict[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source's blocks within a period: of the released blocks the one with the earliest deadline."""
    period, placed = sum(slots.values()), {s: [] for s in slots}
    names = sorted(slots, key=str)
    waiting = [(0, i) for i in range(len(names))]  # release time, source
    ready: list[tuple[int, int]] = []  # deadline, source
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            of = slots[names[i]]
            heapq.heappush(ready, (-(-(len(placed[names[i]]) + 1) * period // of), i))
        _, i = heapq.heappop(ready)
        own = placed[names[i]]
        own.append(slot)
        if len(own) < slots[names[i]]:
            heapq.heappush(waiting, (len(own) * period // slots[names[i]], i))
    return placed


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Weights that grow with the bytes of a source to this power; sources too small for a slot are summed under None."""
    scaled = sizes.select("source", F.pow(F.col("bytes").cast("double"), F.lit(power)).alias("weight"))
    total = scaled.agg(F.sum("weight")).first()[0]
    if not total:
        return {}
    large = scaled.where(F.col("source").isNotNull() & (F.col("weight") * PERIOD >= total)).collect()
    weights = {r["source"]: r["weight"] / total for r in large}
    rest = 1 - sum(weights.values())
    return weights | ({None: rest} if rest > 1e-9 else {})


def mixed_order(
    docs: DataFrame, weights: dict[str, float] | None = None, block_bytes: int = 65_536,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(id, source, bytes, block, slot, place): every row once; reading by (slot, place) gives the mix.

    Without ``weights`` a source counts with the square root of its bytes, which lifts small sources. Null sources and
    those without a weight share what the others leave, or one slot of a period if that is nothing. Inside a source the order is that of a
    hash of the id. When a source has run out, the others go on in their proportions. Null texts count as one byte.
    """
    rows = cut(docs.select(
        F.col(id_col), F.col(source_col).cast("string").alias("source"),
        (F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)) + 1).cast("long").alias("bytes"),
        F.xxhash64(F.col(id_col).cast("string")).alias("_order")))
    if weights is None:
        weights = tempered_weights(rows.groupBy("source").agg(F.sum("bytes").alias("bytes")))
    given = {s: w for s, w in weights.items() if s is not None and w > 0}
    slots = quotas(given | {None: weights.get(None) or max(1 - sum(given.values()), 1 / PERIOD)})
    order = period_order(slots)
    named = array_of_columns([(s, order[s]) for s in order if s is not None], "lane string, own array<int>", docs.sparkSession)
    rows = rows.join(F.broadcast(named), F.col("source") == F.col("lane"), "left").withColumn(
        "own", F.coalesce("own", F.array(*map(F.lit, order[None]))))
    rows = running_totals(rows, "lane", "_order", "bytes").withColumn("block", F.floor(F.col("before") / block_bytes))
    quota = F.size("own")
    slot: Column = F.floor(F.col("block") / quota) * sum(slots.values()) + F.get("own", (F.col("block") % quota).cast("int"))
    return rows.select(id_col, "source", "bytes", "block", slot.cast("long").alias("slot"), (F.col("before") % block_bytes).alias("place"))


def in_mixed_order(
    docs: DataFrame, id_col: str = "doc_id", position_col: str | None = None, block_bytes: int = 65_536, **options,
) -> DataFrame:
    """``docs`` sorted over all partitions by their place in the mix; rows without an id come last.

    With ``position_col`` that place is added as a long of this name, null without an id, so that later steps can keep
    the order of the mix after the table has been written and read again.
    """
    order = mixed_order(docs, id_col=id_col, block_bytes=block_bytes, **options).where(F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("_id")).agg(F.min(F.col("slot") * block_bytes + F.col("place")).alias("_at"))
    placed = docs.join(order, F.col(id_col) == F.col("_id"), "left").withColumn("_last", F.col("_at").isNull())
    position = [F.col("_at").alias(position_col)] if position_col else []
    return placed.orderBy("_last", "_at").select(*[docs[c] for c in docs.columns if c != position_col], *position)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    return mixed_order(read(spark, root, "documents"))
