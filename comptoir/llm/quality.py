"""Quality rules: simple counts, and how far a document strays from the usual writing of its language.

A document's characters fall into classes and its words into the common words of several languages. Both histograms
are compared with those of all documents in the same language by Jensen-Shannon distance. Everything is a Spark
expression on one row, so a pass over the corpus needs no shuffle but for the few rows of language references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.work import SPACES, cut, read

#: Frequent function words of English, French, German, Spanish, Italian and Portuguese, as they stand inside a sentence.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "de", "la", "le", "et", "les", "der", "die", "und", "das", "el", "que", "y", "los",
    "di", "che", "e", "o",
)
#: Upper-case letters, digits and punctuation; lower-case letters, white space and everything else are three more classes.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r"\p{P}")
SYMBOLS = "[#*$%&|<>]+"


def _count(text: Column | str, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)


def with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds ``_text`` (null: empty), ``_words`` and ``_rest``.

    Words are runs of characters other than ASCII white space. ``_rest`` is the text without lower-case letters and
    spaces, the tenth of it in which all rarer characters are counted.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spaced = F.translate(F.col("_text"), SPACES, " " * len(SPACES))
    return docs.withColumn("_text", text).withColumn("_words", F.array_remove(F.split(spaced, " "), "")).withColumn(
        "_rest", F.regexp_replace("_text", r"[\p{Ll} ]+", ""))


def _with_following(column: str, step: int) -> Column:
    return F.transform(column, lambda h, i: F.xxhash64(h, F.get(column, i + step)))


def with_repeated_words(docs: DataFrame, window: int = 8) -> DataFrame:
    """Adds ``n_repeat_words``: words in runs of ``window`` words found twice or more, the first time included.

    Run hashes are built by doubling (1, 2, 4, 8 words), so ``window`` is a power of two. Only texts that repeat a
    run sort their runs to find the places.
    """
    docs = docs.withColumn("_runs", F.transform("_words", lambda w: F.xxhash64(w)))
    for doubling in range(window.bit_length() - 1):
        docs = docs.withColumn("_runs", _with_following("_runs", 2**doubling))
    docs = docs.withColumn("_runs", F.slice("_runs", 1, F.greatest(F.size("_words") - window + 1, F.lit(0))))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    docs = docs.withColumn("_placed", F.when(repeats, placed))
    same = lambda x, i: F.coalesce(F.get("_placed", i)["hash"] == x["hash"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + window - F.greatest(a["end"], s)).alias("n"), (s + window).alias("end")),
        lambda a: a["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_runs", "_placed")


def with_histograms(docs: DataFrame) -> DataFrame:
    """Adds ``_classes`` and ``_common``: counts per character class and per common word, each with the rest last."""
    size = F.length("_text")
    spaces = size - F.col("word_chars")
    small = size - F.length("_rest") - spaces + _count("_rest", r"[\x20\x09-\x0D]+")
    classes = [small, *(_count("_rest", f"{c}+") for c in CHARACTER_CLASSES)]
    docs = docs.withColumn("_known", F.filter("_words", lambda w: w.isin(*COMMON_WORDS)))
    common = [F.size("_known") - F.size(F.array_remove("_known", w)) for w in COMMON_WORDS]
    docs = docs.withColumn("_classes", F.array(*classes, spaces).cast("array<long>")).withColumn(
        "_common", F.array(*common).cast("array<long>"))
    whole = lambda counts, total: F.concat(counts, F.array(total.cast("long") - _sum(counts)))
    return docs.withColumn("_classes", whole(F.col("_classes"), size)).withColumn(
        "_common", whole(F.col("_common"), F.size("_words"))).drop("_known")


def features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the base counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and both histograms."""
    docs = with_words(docs, text_col)
    lines = F.filter(F.split("_text", "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    docs = docs.withColumn("_lines", lines).select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count("_rest", SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines")).drop("_lines")
    return with_histograms(with_repeated_words(docs))


def _divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram of counts from reference shares."""
    total = F.greatest(_sum(counts), F.lit(1))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(counts, reference, lambda c, q: (part(c / total, (c / total + q) / 2) + part(q, (c / total + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def language_references(found: DataFrame, lang_col: str = "lang") -> DataFrame:
    """(_lang, _references): the average histograms of every language over all rows of ``features``.

    The row for a null language holds the references of all languages, or its own if no document has a language.
    """
    sizes = {"_classes": len(CHARACTER_CLASSES) + 3, "_common": len(COMMON_WORDS) + 1}
    sums = [F.sum(F.col(c)[i]).alias(f"{c}{i}") for c, n in sizes.items() for i in range(n)]
    by_language = found.groupBy(F.col(lang_col).cast("string").alias("_lang")).agg(*sums)

    def shares(column: str) -> Column:
        counts = F.array(*[F.col(f"{column}{i}") for i in range(sizes[column])])
        return F.transform(counts, lambda x: x / F.greatest(_sum(counts), F.lit(1)))

    own = cut(by_language.select("_lang", F.struct(*[shares(c).alias(c) for c in sizes]).alias("_own")))
    labelled = own.where("_lang is not null")
    unlabelled = own.where("_lang is null").crossJoin(labelled.agg(F.collect_list("_own").alias("_all")))
    return labelled.select("_lang", F.array("_own").alias("_references")).unionByName(
        unlabelled.select("_lang", F.when(F.size("_all") > 0, F.col("_all")).otherwise(F.array("_own")).alias("_references")))


def with_verdicts(
    found: DataFrame, references: DataFrame, lang_col: str = "lang", min_words: int = 50, most_classes: float = 0.2, most_common: float = 0.35,
) -> DataFrame:
    """Adds the distances, ``base_failed`` and ``kept`` to rows of ``features``.

    Texts under ``min_words`` words say too little about their histograms, so only the base rules judge them. A text
    without a language is compared with the language it is nearest to.
    """

    def distances(reference: Column) -> Column:
        classes, common = _divergence(F.col("_classes"), reference["_classes"]), _divergence(F.col("_common"), reference["_common"])
        return F.struct(
            F.greatest(classes / most_classes, common / most_common).alias("worst"), classes.alias("classes"), common.alias("common"))

    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # One row per language, so the references fit into every task.
    found = found.join(F.broadcast(references), F.col(lang_col).cast("string").eqNullSafe(F.col("_lang")), "left")
    found = found.withColumn("_nearest", F.array_min(F.transform("_references", distances))).select(
        "*", base_failed.alias("base_failed"), F.col("_nearest.classes").alias("class_distance"),
        F.col("_nearest.common").alias("word_distance")).drop("_lang", "_references", "_nearest")
    usual = (F.col("class_distance") <= most_classes) & (F.col("word_distance") <= most_common)
    return found.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < min_words) | usual))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **limits) -> DataFrame:
    """A row per document with its id, language, counts, distances, ``base_failed`` and ``kept``.

    A null text counts as empty and fails the base rules; a null language is compared with the nearest one.
    Repeated rows are judged each by itself; an empty table gives no rows. ``limits`` are those of ``with_verdicts``.
    """
    slim = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found = features(slim).select(
        id_col, "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_classes", "_common")
    found = cut(found)
    return with_verdicts(found, language_references(found), "lang", **limits).drop("_classes", "_common")


def drop_poor_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that the quality rules reject; rows without an id stay."""
    rejected = quality_verdicts(docs, id_col=id_col, **options).where(~F.col("kept")).select(F.col(id_col).alias("_rejected"))
    return docs.join(rejected, F.col(id_col) == F.col("_rejected"), "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances from the usual writing of the language, and the verdict for every document."""
    return quality_verdicts(read(spark, root, "documents"))
