"""Grouping spelling variants: words that differ by one letter, found by two rare pairs of letters of each word.

One edit can't touch both of two disjoint pairs of letters (the pivots), so at least one of them also stands in the other
word, and among the rarest pairs there. An index of these rarest pairs is searched for the pivots. As both words are
equal but for one place, the text around a shared pair is compared along with it: the edit lies to one side of the
pair, in the near or the far half of that side, and all the rest is equal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.work import cut

#: Different words counted in a task before their counts are handed on.
WORDS_HELD = 1_000_000


def _letters_only(texts: pa.Array) -> bytes:
    """The texts in a row with A to Z in lower case and a blank for every byte outside the letters A-Z, a-z, À to ÿ."""
    data = np.frombuffer(b" " + b"\n".join(pc.drop_null(texts).cast(pa.binary()).to_pylist()), np.uint8).copy()
    upper = (data >= 65) & (data <= 90)
    data[upper] += 32
    accented = data == 0xC3  # the first byte of the letters from À to ÿ, and of no others
    accented[1:] |= accented[:-1]
    data[~(((data >= 97) & (data <= 122)) | accented)] = 32
    return data.tobytes()


def count_words(docs: DataFrame, shortest: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` letters occurs; words are runs of Latin letters."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array(list(held), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(held.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                held.update(_letters_only(batch.column(0).slice(at, 500)).split())
                if len(held) >= WORDS_HELD:
                    yield rows()
                    held.clear()
        yield rows()

    words = docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "word string, n long")
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))


def pairs_by_rarity(word: str, rank: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Where the three rarest pairs of letters begin (and others equal to the third), and the two pivots among them.

    The pivots are the two disjoint ones with the smallest sum of ranks, found by keeping the best single pair that
    ends before each place.
    """
    ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    third = sorted(ranks)[2]
    rarest = [i for i, r in enumerate(ranks) if r <= third]
    before, best, ended = None, None, 0
    for i in rarest:
        while rarest[ended] <= i - 2:
            if before is None or ranks[rarest[ended]] < ranks[before]:
                before = rarest[ended]
            ended += 1
        if before is not None and (best is None or ranks[before] + ranks[i] < ranks[best[0]] + ranks[best[1]]):
            best = (before, i)
    return rarest, best


def _around(word: str, pair: int, length: int, after: bool) -> Iterator[str]:
    """The word without the half of one side of a pair that holds the edit, for both halves.

    ``length`` is that of the word in the index: the halves are those of its letters ``after`` or before the pair.
    """
    own = len(word)
    if after:
        near = (length - pair - 2) // 2
        far = length - pair - 2 - near
        yield f"{pair} {length} {word[:pair + 2 + near]}>"
        yield f"{pair} {length} {word[:pair + 2]}>{word[own - far:]}" if far else ""
    else:
        pair += length - own  # all after the edit moves with the length
        near = pair // 2
        rest = own - (length - pair)
        yield f"{pair} {length} <{word[own - length + pair - near:]}" if rest >= 0 else ""
        yield f"{pair} {length} {word[:pair - near]}<{word[rest:]}" if rest >= 0 else ""


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): the pairs of words that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` holds (word, n) with different words of five letters or more.
    """
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("pair"))
    # One row for each pair of letters: the square of the alphabet at most.
    rank = {r["pair"]: i for i, r in enumerate(pairs.groupBy("pair").count().orderBy("count", "pair").collect())}
    shared = words.sparkSession.sparkContext.broadcast(rank)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, searching = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                rarest, (left, right) = pairs_by_rarity(word, shared.value)
                own = [k for i in rarest for side in (True, False) for k in _around(word, i, len(word), side)]
                search = [k for more in (-1, 0, 1) for i, side in ((left, True), (right, False)) for k in _around(word, i, len(word) + more, side)]
                both = {*filter(None, own)}, {*filter(None, search)}
                for some, is_search in zip(both, (False, True)):
                    found += map(xxhash.xxh3_64_intdigest, some)
                    owners += [row] * len(some)
                    searching += [is_search] * len(some)
            words_of = [batch.column(c).take(pa.array(owners, pa.int32())) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(found, np.uint64).view(np.int64)), pa.array(searching, pa.bool_()), *words_of], names=["key", "searching", "word", "n"])

    rows = cut(words.select("word", "n").mapInArrow(keys, "key long, searching boolean, word string, n long"))
    index = rows.where(~F.col("searching")).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = rows.where("searching").join(index, "key").where(F.levenshtein("word", "near", 1) == 1)
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.explode(ways).alias("way")).select("way.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that begins at each word ends.

    ``forms`` holds (word, form) with different words. Each round doubles how far a word looks ahead, and a form is at
    least twice as frequent as its word, so a few rounds reach every end.
    """
    ahead = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ahead = cut(ahead.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if ahead.where("_moved").limit(1).count() == 0:
            return ahead.select("word", "root")
        ahead = ahead.drop("_moved")


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, text_col: str = "text") -> DataFrame:
    """Every word of the corpus with its usual form: word, n, n_near, form, form_n, root.

    Words are runs of Latin letters (A-Z, a-z, À to ÿ) with A to Z in lower case, of at least ``shortest`` letters (5 or
    more) and ``least`` occurrences (n). Near words differ by exactly one inserted, deleted or replaced letter. The form
    is the most frequent near word, the first in alphabetical order of equal ones, if it is at least twice as frequent as
    the word; else null. The root is the last of the forms that follow each other, or the word itself. Null and empty
    texts have no words, repeated rows count as often as they occur, and an empty table gives no rows.
    """
    if shortest < 5:
        raise ValueError("words of fewer than five letters may lack two disjoint pairs among their rarest three")
    words = cut(count_words(docs, shortest, text_col).where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = (-F.col("best.less") >= 2 * F.col("n"))
    found = cut(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
