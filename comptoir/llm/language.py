"""Language identification: known words first, shorter and shorter character n-grams for unseen ones.

A model holds, for each language, the log frequency of its words and of the character n-grams inside them. A word of
the text that the model knows counts with its own frequencies. An unseen word is covered by its longest known n-grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.work import cut, read

WORD = re.compile(r"[^\W\d_]+")
LONGEST, REMEMBERED = 5, 200_000


@dataclass
class LanguageModel:
    """Log frequencies of words (n = 0) and n-grams per language, as one vector for each string."""

    languages: list[str]
    tables: dict[int, dict[str, np.ndarray]]
    unknown: np.ndarray
    seen: dict[str, np.ndarray] = field(default_factory=dict)

    def score(self, word: str) -> np.ndarray:
        """The log frequencies of a word, from its longest known parts if the word itself is unknown."""
        if (found := self.tables[0].get(word)) is not None:
            return found
        padded, total, at = f"<{word}>", np.zeros(len(self.languages)), 0
        while at < len(padded):
            for n in range(min(LONGEST, len(padded) - at), 0, -1):
                if (found := self.tables[n].get(padded[at:at + n])) is not None:
                    total, at = total + found, at + n
                    break
            else:
                total, at = total + self.unknown, at + 1
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 if the text has no letter or nothing was learned."""
        words = Counter(WORD.findall(text.lower())) if text else None
        if not words or not self.languages:
            return "und", 0.0
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        total = np.zeros(len(self.languages))
        for word, times in words.items():
            if (found := self.seen.get(word)) is None:
                found = self.seen[word] = self.score(word)
            total += times * found
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit(rows: list[tuple[str, str]], least: int = 2) -> LanguageModel:
    """A model from (language, text) rows; strings seen fewer than ``least`` times are left to shorter n-grams."""
    languages = sorted({x for x, _ in rows})
    counts = {n: [Counter() for _ in languages] for n in range(LONGEST + 1)}
    for language, text in rows:
        k = languages.index(language)
        for word, times in Counter(WORD.findall(text.lower())).items():
            counts[0][k][word] += times
            padded = f"<{word}>"
            for n in range(1, LONGEST + 1):
                for i in range(len(padded) - n + 1):
                    counts[n][k][padded[i:i + n]] += times
    tables = {}
    for n, per_language in counts.items():
        known = Counter()
        for c in per_language:
            known.update(c)
        strings = [s for s, times in known.items() if times >= least]
        totals = np.array([max(1, sum(c.values())) for c in per_language], float)
        table = np.array([[c[s] for c in per_language] for s in strings], float).reshape(len(strings), len(languages))
        # The same floor for every language, whatever the size of its sample.
        tables[n] = dict(zip(strings, np.log(table / totals + 0.5 / totals.max(initial=1))))
    return LanguageModel(languages, tables, np.zeros(len(languages)))


def training_rows(docs: DataFrame, per_language: int, characters: int, id_col: str, text_col: str, lang_col: str) -> list[tuple[str, str]]:
    """Up to ``per_language`` labelled texts of every language, picked by a hash of the id.

    The pick is spread over the corpus and does not depend on how the rows are stored. Longer texts count with their
    first ``characters`` characters. Beyond 100 languages each gets an equal part of the same total, at least one
    text, so what reaches the driver is bounded by the number of languages.
    """
    labelled = docs.where((F.length(text_col) > 0) & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.xxhash64(F.col(id_col).cast("string")).alias("pick"),
        F.substring(F.col(text_col), 1, characters).alias("text"))
    sizes = cut(labelled.groupBy("lang").agg(F.count("*").alias("texts"), F.min("pick").alias("first")))
    per_language = max(1, min(per_language, 100 * per_language // max(1, sizes.count())))
    picked = F.pmod("pick", F.lit(1_000_000)) < 2_000_000 * per_language / F.col("texts")
    few = labelled.join(F.broadcast(sizes), "lang").where(picked | (F.col("pick") == F.col("first")))
    order = Window.partitionBy("lang").orderBy("pick", "text")
    few = few.withColumn("rank", F.row_number().over(order))
    return [(r["lang"], r["text"]) for r in few.where(F.col("rank") <= per_language).select("lang", "text").collect()]


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row, from the whole text.

    Null texts and texts without a letter are ``und`` with score 0. Rows are judged one by one, so repeated rows and
    rows without an id get their own prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.tables, model.unknown))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(*shared.value)
        for rows in batches:
            found = [own.predict(x) for x in rows["text"]]
            yield pd.DataFrame({"id": rows["id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    kind = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInPandas(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the ids on which accuracy is measured."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str, per_language: int = 500, characters: int = 10_000) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = read(spark, root, "documents")
    model = fit(training_rows(docs.where(~held_out()), per_language, characters, "doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
