"""Removing passages that repeat across documents, on whole lines and inside running text.

Every line is normalised and hashed, digests are grouped over the whole corpus, and the earliest occurrence (smallest
document id, then first line) stays. Later occurrences go when they form a run of at least ``min_words`` words, so a
lone common line such as a greeting stays where it is.

Passages that begin or end inside a line are found by their windows of ``min_words`` words: each window that occurred
earlier goes. Windows inside a run of lines that goes anyway are left out. So that not every word of the corpus needs a row, each window first names the smallest hash of the shorter
runs in it. Equal windows name equal runs, hence only windows whose run is found twice are hashed and grouped.

Both steps compare the documents of a task with each other first. What is settled there is not compared again, so a
passage of every document sends one row from some hundred of them to its group, and each row is written once.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.work import cut, read

#: Scripts written without spaces between words (Thai to Khmer, kana, Chinese characters); each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
MARKS = "".join(c for c in map(chr, range(0x300, 0xFE30)) if unicodedata.category(c)[0] == "M")
WORD = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+(?:[{MARKS}]+[^\W_{UNSPACED}]*)*")
#: What goes with the last word of a passage on its line.
TAIL = re.compile(r"[^\w\s]*[^\S\n]*")
#: An odd factor and its inverse modulo 2**64, for hashes of runs of words from running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
#: Rows of runs or windows that a task compares with each other at once.
ROWS_AT_ONCE = 250_000


def line_digests(text: F.Column) -> F.Column:
    """An array with the digest of each line: letters and digits only, in lower case; null for lines without any."""

    def digest(line):
        bare = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
        return F.when(bare != "", F.unhex(F.md5(bare)))

    return F.transform(F.split(text, "\n"), digest)


def later_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lines): per document the numbers of its lines (from 0) that occurred earlier in the corpus.

    Only the digests with two occurrences or more meet their lines again, and the earliest place of a digest is found
    by partial aggregation, so a line that occurs in every document costs one row for each of them and no more.
    """
    lines = cut(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(line_digests(F.col(text_col).cast("string"))).alias("line", "digest")
    ).where("digest is not null"))
    first = lines.groupBy("digest").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("times"))
    later = lines.join(first.where("times > 1"), "digest").where(F.struct("id", "line") > F.col("first"))
    return later.groupBy("id").agg(F.collect_set("line").alias("lines"))


def _run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, from the hashes of the words."""
    n = len(hashes)
    powers = np.cumprod(np.full(n, FACTOR, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    runs = (sums[width:] - sums[:-width]) * np.cumprod(np.full(n - width + 1, INVERSE, np.uint64))
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (runs ^ (runs >> np.uint64(29))).view(np.int64)


def _windows(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of half a window, the place of the smallest of them in each window, and the hash of each window."""
    words = WORD.findall(text.lower()) if text else []
    if len(words) < min_words:
        return (np.empty(0, np.int64),) * 3
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    half = (min_words + 1) // 2
    runs = _run_hashes(hashes, half)
    inside = np.lib.stride_tricks.sliding_window_view(runs, min_words - half + 1)
    return runs, inside.argmin(axis=1) + np.arange(len(inside)), _run_hashes(hashes, min_words)


def _inside_line_runs(text: str, repeated: list[int] | None, min_words: int) -> np.ndarray | bool:
    """For each window whether all its words go with runs of repeated lines."""
    if not repeated or not (spans := _line_runs(text, {*repeated}, min_words)):
        return False
    places = np.array([m.start() for m in WORD.finditer(text)])
    starts, ends = np.array(spans).T
    gone = np.concatenate(([0], np.cumsum(np.searchsorted(starts, places, "right") > np.searchsorted(ends, places, "right"))))
    return gone[min_words:] - gone[:-min_words] == min_words


def _gathered(found: Iterable[tuple]) -> Iterator[list[np.ndarray]]:
    """The (document, array, ...) of several documents as long arrays, with the document of each element first."""
    held, rows = [], 0
    for document, *arrays in found:
        held.append((np.full(len(arrays[0]), document), *arrays))
        rows += len(arrays[0])
        if rows >= ROWS_AT_ONCE:
            yield [np.concatenate(x) for x in zip(*held)]
            held, rows = [], 0
    if rows:
        yield [np.concatenate(x) for x in zip(*held)]


def _group_keys(hashes: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """The hashes, but the row's number for each settled row, so that these rows spread over all tasks."""
    return np.where(settled, np.arange(len(hashes)), hashes)


def _occurred_earlier(documents: np.ndarray, starts: np.ndarray, digests: np.ndarray, min_words: int) -> np.ndarray:
    """For each window whether an equal one of these stands in a smaller document or, without overlap, earlier in its own."""
    order = np.lexsort((starts, documents, digests))
    new = np.concatenate(([True], np.diff(digests[order]) != 0))
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    earlier = np.empty(len(order), bool)
    earlier[order] = (documents[order] > documents[first]) | (starts[order] >= starts[first] + min_words)
    return earlier


def later_windows(docs: DataFrame, lines: DataFrame, min_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, starts): the first words (from 0) of the windows of ``min_words`` words that occurred earlier.

    ``text_hash`` tells the texts of one id apart; it is 0 where an id has one row only.
    A window that overlaps its own first occurrence, as in a text that repeats one word, does not count.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    slim = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def smallest_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                runs, smallest, _ = _windows(text, min_words)
                stays = ~np.bool_(_inside_line_runs(text, batch.column(2)[i].as_py(), min_words))
                yield i, runs[np.unique(smallest[np.broadcast_to(stays, smallest.shape)])]

        for batch in batches:
            for documents, runs in _gathered(smallest_runs(batch)):
                _, first, group, times = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)
                again = np.ones(len(runs), bool)
                again[first] = False
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(documents)), pa.array(runs), pa.array(_group_keys(runs, again)), pa.array(times[group])],
                    names=["id", "run", "key", "times"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shared_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                runs, smallest, windows = _windows(text, min_words)
                starts = np.flatnonzero(np.isin(runs[smallest], batch.column(2)[i].values.to_numpy()) & ~np.bool_(
                    _inside_line_runs(text, batch.column(4)[i].as_py(), min_words)))
                yield i, starts.astype(np.int32), windows[starts]

        for batch in batches:
            places = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_inverse=True)[1]
            for documents, starts, digests in _gathered(shared_windows(batch)):
                later = _occurred_earlier(places[documents], starts, digests, min_words)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(documents)) for c in (0, 3)), pa.array(starts), pa.array(_group_keys(digests, later)),
                     pa.array(later)], names=["id", "text_hash", "start", "key", "later"])

    # Both passes over the texts read the same shuffle by id.
    texts = slim.join(lines, "id", "left").select("id", "text", "lines")
    runs = texts.mapInArrow(named, f"id {kind}, run long, key long, times long")
    twice = runs.withColumn("times", F.sum("times").over(Window.partitionBy("key"))).where("times > 1")
    shared = twice.groupBy("id").agg(F.collect_set("run").alias("runs"))
    text_hash = F.when(F.count("*").over(Window.partitionBy("id")) > 1, F.xxhash64("text")).otherwise(0)
    marked = texts.join(shared, "id").select("id", "text", "runs", text_hash.alias("text_hash"), "lines")
    windows = marked.mapInArrow(hashed, f"id {kind}, text_hash long, start int, key long, later boolean")
    up_to_here = Window.partitionBy("key", "later").orderBy("id", "start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = windows.withColumn("first", F.first(F.struct("id", "start")).over(up_to_here)).where(
        F.col("later") | (F.col("id") > F.col("first.id")) | (F.col("start") >= F.col("first.start") + min_words))
    return later.groupBy("id", "text_hash").agg(F.collect_set("start").alias("starts"))


def _line_runs(text: str, repeated: set[int], min_words: int) -> list[tuple[int, int]]:
    """The (start, end) of each run of repeated lines of ``min_words`` words or more."""
    found, at, start, words = [], 0, None, 0
    for number, line in enumerate(_lines(text)):
        if number in repeated:
            if start is None:
                start, words = at, 0
            words += len(WORD.findall(line))
        elif start is not None and line.strip():  # blank lines inside a run go with it
            found.append((start, at, words))
            start = None
        at += len(line)
    if start is not None:
        found.append((start, at, words))
    return [(a, b) for a, b, n in found if n >= min_words]


def _word_runs(text: str, starts: list[int], min_words: int) -> list[tuple[int, int]]:
    """The (start, end) of what windows beginning at these words cover, with the marks and spaces that follow."""
    places, found = [m.span() for m in WORD.finditer(text)], []
    for first in sorted(starts):
        if found and first <= found[-1][1]:
            found[-1][1] = first + min_words
        else:
            found.append([first, first + min_words])
    spans = []
    for first, last in found:
        a, b = places[first][0], TAIL.match(text, places[last - 1][1]).end()
        b = min(b, places[last][0]) if last < len(places) else b
        if text[b:b + 1] == "\n" and (a == 0 or text[a - 1] == "\n"):
            b += 1  # nothing of the line is left
        spans.append((a, b))
    return spans


def _without(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the spans, and the (start, length) of each removed part."""
    kept, removed, at = [], [], 0
    for a, b in sorted(spans):
        if removed and a <= at:
            removed[-1] = (removed[-1][0], max(at, b) - removed[-1][0])
        else:
            kept.append(text[at:a])
            removed.append((a, b - a))
        at = max(at, b)
    return "".join([*kept, text[at:]]), removed


def _lines(text: str) -> list[str]:
    parts = text.split("\n")
    return [x + "\n" for x in parts[:-1]] + parts[-1:]


def drop_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the text, plus ``removed``: their places in the original text.

    ``removed`` is an array of (start, length) in characters of the original text, in order; it is empty where nothing
    was removed. Null texts stay null, rows without an id stay as they are, and rows with the same id count as one
    document. A column of ``docs`` named ``removed`` is replaced.
    """

    @F.pandas_udf("text string, removed array<struct<start: long, length: long>>")
    def cleaned(text: pd.Series, lines: pd.Series, starts: pd.Series) -> pd.DataFrame:
        done = []
        for x, own, inside in zip(text, lines, starts):
            spans = [] if x is None or own is None else _line_runs(x, {*own}, min_words)
            spans += [] if x is None or inside is None else _word_runs(x, inside, min_words)
            done.append(_without(x, spans) if spans else (x, []))
        spans = [[{"start": start, "length": length} for start, length in removed] for _, removed in done]
        return pd.DataFrame({"text": [x for x, _ in done], "removed": spans})

    lines = cut(later_occurrences(docs, id_col, text_col))
    marks = lines.select(F.col("id").alias("_id"), F.col("lines").alias("_lines"))
    # One row per id, so both joins use the same partitioning and the texts are shuffled once.
    inside = cut(later_windows(docs, lines, min_words, id_col, text_col).groupBy(F.col("id").alias("_of")).agg(
        F.map_from_entries(F.collect_list(F.struct("text_hash", "starts"))).alias("_by_text")))
    rows = docs.drop("removed").join(marks, F.col(id_col) == F.col("_id"), "left").join(inside, F.col(id_col) == F.col("_of"), "left")
    starts = F.coalesce(F.try_element_at("_by_text", F.xxhash64(F.col(text_col).cast("string"))), F.try_element_at("_by_text", F.lit(0).cast("long")))
    rows = rows.withColumn("_done", cleaned(F.col(text_col).cast("string"), "_lines", starts))
    kept = [F.col("_done.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "removed"]
    return rows.select(*kept, F.col("_done.removed").alias("removed"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text without repeated passages, and where they stood."""
    cleaned = drop_repeated_passages(read(spark, root, "documents"))
    return cleaned.select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))
