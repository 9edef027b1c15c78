"""Phrases whose words occur together far more often than their parts do, with exact counts.

Texts are read once into chunks of numbered words. Words too rare to be part of a phrase are left out, the others get
ids over the whole corpus, and runs of ids are counted in quotient filters, which are merged shard by shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm import quotient_filters as qf
from comptoir.llm.token_files import in_slices, pack_bits, unpack_bits
from comptoir.llm.work import cut, read, running_totals
from comptoir.session import work_dir

#: Bytes of text that become one round of chunks, and keys a shard holds at most; both bound the memory of a task.
CHUNK_BYTES, SHARD_KEYS = 12 << 20, 1 << 20
MARKS = b".,;:!?\n\x0b\x0c\r"
#: What each byte of a text becomes: small letters, a blank between words, a line break between pieces.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[65:91] += 32
BYTES[9] = 32
BYTES[list(MARKS)] = 10


def numbered_words(texts: list[pa.Array]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All words as numbers from 1 with a 0 between pieces, the different words, and how often each occurs.

    The most frequent word has the number 1.
    """
    joined = b"\n".join([b"", *(x for t in texts for x in t.cast(pa.binary()).to_pylist()), b""])
    data = BYTES[np.frombuffer(joined, np.uint8)]
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    pieces = np.searchsorted(np.flatnonzero(data == 10), starts).astype(np.int32)
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    counts = np.bincount(codes, minlength=len(coded.dictionary))
    order = np.argsort(-counts, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(1, len(order) + 1)
    numbers = np.insert(number[codes], np.flatnonzero(np.diff(pieces)) + 1, 0)
    return numbers, coded.dictionary.take(pa.array(order)), counts[order]


def word_chunks(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(chunk, lang, length, numbers, words, counts): the texts of one language in a task, as :func:`numbered_words`."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, held = TaskContext.get().partitionId() << 32, defaultdict(list), 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal chunk
            for lang, texts in waiting.items():
                numbers, words, counts = numbered_words(texts)
                if len(words):
                    yield pa.RecordBatch.from_pydict({
                        "chunk": [chunk], "lang": [lang], "length": [len(numbers)],
                        "numbers": [pack_bits(numbers.astype(np.uint32), len(words).bit_length())],
                        "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())),
                        "counts": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(counts, pa.int64()))})
                    chunk += 1

        for batch in batches:
            for some in in_slices(batch, 1, CHUNK_BYTES // 4):
                some = some.filter(some.column(1).is_valid())
                langs = some.column(0).dictionary_encode()
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    waiting[lang].append(some.column(1).filter(pc.equal(langs.indices, i)))
                held += some.column(1).nbytes
                if held >= CHUNK_BYTES:
                    yield from close()
                    waiting, held = defaultdict(list), 0
                    pa.default_memory_pool().release_unused()
        yield from close()

    slim = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(chunks, "chunk long, lang string, length long, numbers binary, words array<string>, counts array<long>")


def count_phrases(chunks: DataFrame, known: DataFrame, words: int, total: int, longest: int, least: int) -> DataFrame:
    """(ids, times): the runs of 2 to ``longest`` known words within pieces that occur ``least`` times or more.

    ``known`` holds (chunk, numbers, ids): which id a chunk's numbers have; ``words`` is the number of ids and ``total``
    that of all words in the corpus.
    """
    width = max(1, words.bit_length())
    spaces = {n: qf.key_space(n, width, total, SHARD_KEYS) for n in range(2, longest + 1)}

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                length, packed, size, numbers, own = (batch.column(c)[i] for c in range(5))
                ids = np.zeros(size.as_py() + 1, np.uint64)
                ids[numbers.values.to_numpy()] = own.values.to_numpy()
                ids = ids[unpack_bits(packed.as_py(), size.as_py().bit_length())[:length.as_py()]]
                for n, space in spaces.items():
                    runs = np.lib.stride_tricks.sliding_window_view(ids, n) if len(ids) >= n else np.empty((0, n), np.uint64)
                    full = np.flatnonzero((runs != 0).all(axis=1))
                    shards, keys = space.stored([runs[full, k] for k in range(n)])
                    order = np.argsort(shards, kind="stable")
                    shards, keys = shards[order], keys[order]
                    rows = []
                    for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(shards)) + 1):
                        if len(part):
                            different, counts = np.unique(keys[part[0]:part[-1] + 1], return_counts=True)
                            rows.append({"n": n, "shard": int(shards[part[0]]), **qf.make_filter(different, counts, space.bits)})
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    def merged(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        space, shard = spaces[rows[0]["n"]], rows[0]["shard"]
        keys, counts = qf.merge([qf.read_filter(row, space.bits) for row in rows])
        keys, counts = keys[counts >= least], counts[counts >= least]
        ids = np.stack(space.ids(shard, keys), axis=1).astype(np.int64).reshape(-1)
        places = pa.array(np.arange(len(keys) + 1) * space.size, pa.int32())
        return pa.table({"ids": pa.ListArray.from_arrays(places, pa.array(ids)), "times": pa.array(counts, pa.int64())})

    binary = [pa.field(x, pa.binary()) for x in ("places", "remainders", "repeated", "counts")]
    schema = pa.schema([*(pa.field(x, pa.int32()) for x in ("n", "shard", "entries", "quotient_bits")), *binary])
    rows = chunks.join(known, "chunk").select("length", "numbers", F.size("words").alias("size"), "places", "ids")
    parts = rows.mapInArrow(filters, f"n int, shard int, {qf.COLUMNS}")
    return parts.groupBy("n", "shard").applyInArrow(merged, "ids array<long>, times long")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000, lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are told apart by blanks and tabs, with A to Z in lower case; marks and line breaks end a piece, which no
    phrase crosses. Phrases of 2 to ``longest`` words that occur ``least`` times or more (a) are candidates. Cutting one
    in two gives the counts of both parts (l, r) and a score of 1000000 * a * a / (l * r), rounded down; the cut with the
    lowest score counts, the earliest of equal ones. A phrase goes if a longer candidate that holds it has at least
    ``inside`` percent of its count. n is the number of words of the language. Documents without a language count as
    "und", null and empty texts have no words, repeated rows count as often as they occur, and an empty table gives no
    rows. Equal scores are ordered by a, then by phrase.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "phrases")
    word_chunks(docs, lang_col, text_col).write.parquet(folder)
    chunks = spark.read.parquet(folder)
    each = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "own"))
    totals = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    frequent = each.groupBy("lang", F.col("own.words").alias("word")).agg(F.sum("own.counts").alias("times")).where(F.col("times") >= least)
    rows = cut(frequent.withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1)).withColumn("_hash", F.xxhash64("lang", "word")))
    words = cut(running_totals(rows, "_all", "_hash", "_one").select((F.col("before") + 1).alias("id"), "lang", "word", "times"))
    known = each.select("chunk", "lang", (F.col("at") + 1).alias("place"), F.col("own.words").alias("word")).join(words, ["lang", "word"])
    known = known.groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("own"))
    known = known.select("chunk", F.col("own.place").alias("places"), F.col("own.id").alias("ids"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    found = cut(count_phrases(chunks, known, words.count(), total, longest, least))

    counts = words.select(F.array("id").alias("part"), "times", "lang").unionByName(
        found.select(F.col("ids").alias("part"), "times", F.lit(None).cast("string").alias("lang")))
    cuts = found.select("ids", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    left = counts.select(F.col("part").alias("first"), F.col("times").alias("l"), "lang")
    right = counts.select(F.col("part").alias("rest"), F.col("times").alias("r"))
    cuts = cuts.withColumn("first", F.slice("ids", 1, F.col("k"))).withColumn("rest", F.slice("ids", F.col("k") + 1, F.size("ids")))
    # Decimals of 13 digits keep the products exact: 35 digits at most.
    score = F.expr("(1000000 * cast(a as decimal(13, 0)) * cast(a as decimal(13, 0))) div (cast(l as decimal(13, 0)) * cast(r as decimal(13, 0)))")
    scored = cuts.join(left, "first").join(right, "rest").withColumn("score", score).groupBy("ids", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("ids") - n + 1), lambda i: F.slice("ids", i, n))))
    held = found.where(F.size("ids") > 2).select(F.explode(spans).alias("ids"), "times").groupBy("ids").agg(F.max("times").alias("longer"))
    free = scored.join(held, "ids", "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    last = free.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top)
    texts = last.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    texts = texts.groupBy("lang", "ids", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("own"))
    texts = texts.select("lang", F.array_join("own.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    ranked = texts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(totals) if totals.count() < 10_000 else totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(read(spark, root, "documents"))
