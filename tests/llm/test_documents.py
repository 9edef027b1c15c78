"""Corpus operators on small tables with odd rows: nulls, empty and long texts, ties, copies, clashing column names."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm import language, mixing, near_duplicates, packing, quality, shards, substrings

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, removed int, shard int, size string, block int"


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


#: Made-up texts: copies, a near copy, null, blank and very long texts, rows without an id, language or source.
ROWS = [
    (1, words(0, 200), "en", "a"), (2, words(0, 200), "en", "b"), (3, words(0, 198) + " x y", "en", "a"),
    (4, None, "en", None), (5, "", None, "a"), (6, " \n\t ", "fr", "b"), (7, words(1000, 60_000), None, None),
    (8, "one two", "en", "a"), (9, "One  TWO", "en", "a"), (None, words(0, 200), "fr", "a"), (10, "é" * 50, "fr", "é"),
    (11, words(0, 200), "en", "b"), (12, words(500, 60) + "\n" + words(0, 60), "en", "b"), (13, words(300, 9) + "\n" + words(0, 60), "en", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "c", 1, 2, "s", 3) for r in ROWS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_no_rows(none):
    found = [
        near_duplicates.near_duplicates(none), near_duplicates.drop_near_duplicates(none), substrings.drop_repeated_passages(none),
        quality.quality_verdicts(none), quality.drop_poor_documents(none), mixing.mixed_order(none), mixing.in_mixed_order(none),
        shards.kd_shards(none, shards=4), packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        language.identify(none, language.fit([]))]
    assert [df.count() for df in found] == [0] * len(found)


def test_near_duplicates_equal_brute_force(docs):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = min(3, len(found))
        return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()

    sets = {r[0]: shingles(r[1]) for r in ROWS if r[0] is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    assert len(found) == len(ROWS)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"]} == {i: (len(sets[i]), label[i]) for i in sets}
    assert [(r["component_id"], r["kept"]) for r in found if r["doc_id"] is None] == [(None, True)]
    kept = near_duplicates.drop_near_duplicates(docs, words=3, percent=85)
    assert kept.columns == docs.columns and kept.count() == 1 + sum(i == c for i, c in label.items())


def test_large_groups_of_near_copies_are_joined_without_listing_their_pairs(spark):
    base = words(0, 150).split()
    rows = [(i, " ".join([*base[:i % 140], f"edit{i}", *base[i % 140 + 1:]])) for i in range(300)] + [(999, words(5000, 150))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {r["component_id"] for r in found.collect()} == {0, 999}


def test_repeated_passages_go_and_their_places_are_kept(docs):
    found = {r["doc_id"]: r for r in substrings.drop_repeated_passages(docs).collect()}
    texts = {r[0]: r[1] for r in ROWS}
    assert found[2]["text"] == found[11]["text"] == "" and found[1]["text"] == texts[1]
    assert found[13]["text"] == words(300, 9) + "\n"
    assert found[3]["text"] == "x y" and found[12]["text"] == words(500, 60) + "\n"  # parts of a longer line of the first text
    for i in (2, 3, 11, 12, 13):
        [(start, length)] = found[i]["removed"]
        assert texts[i][:start] + texts[i][start + length:] == found[i]["text"]
    assert all(found[i]["text"] == texts[i] and found[i]["removed"] == [] for i in (1, 4, 5, 6, 7, 8, 9, 10, None))


def test_passages_inside_running_text_go(spark):
    # Made-up texts: a passage of 52 words, one of 60 Chinese characters and one of 49 words, each inside other text.
    passage, chinese = words(0, 52), "".join(chr(0x4E00 + 7 * i) for i in range(60))
    rows = [
        (1, f"One {passage}. Two\nthree"), (2, f"Four, {passage.upper()}; \"five\" six"), (3, f"甲{chinese}乙"), (4, f"丙{chinese}。丁"),
        (5, f"Seven {words(0, 49)} eight"), (6, "la " * 120)]
    found = substrings.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert (texts[2], texts[4]) == ('Four, "five" six', "丙丁")
    assert all(texts[i] == text for i, text in rows if i in (1, 3, 5)) and texts[6].split() == ["la"] * 50


def test_passages_are_removed_with_one_shuffle_of_the_texts(spark):
    rows = spark.createDataFrame([(i, words(0, 60), "kept") for i in range(3)], "doc_id long, text string, other string")
    plan = substrings.drop_repeated_passages(rows)._jdf.queryExecution().optimizedPlan()
    joins = re.findall(r"Join LeftOuter, (.*)", plan.toString())
    assert len(joins) == 2 and not any("hash" in condition for condition in joins)


def test_windows_are_found_with_one_shuffle_of_the_texts(spark):
    rows = spark.createDataFrame([(i, f"{words(1000 + 100 * i, 9)} {words(0, 60)}") for i in range(3)], "doc_id long, text string")
    found = substrings.later_windows(rows, substrings.later_occurrences(rows), 50)
    assert {r["id"]: sorted(r["starts"]) for r in found.collect()} == {1: [*range(9, 20)], 2: [*range(9, 20)]}
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_texts_of_one_id_lose_their_own_passages(spark):
    rows = [(1, words(0, 60)), (2, f"{words(100, 3)} {words(0, 60)}"), (2, f"{words(200, 7)} {words(0, 60)}"), (3, f"{words(0, 60)} end")]
    found = substrings.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].strip() for r in found) == sorted([words(0, 60), words(100, 3), words(200, 7), "end"])


def test_quality_counts_and_guards(docs):
    found = {r["doc_id"]: r for r in quality.quality_verdicts(docs).collect()}
    assert len(found) == len(ROWS)
    assert (found[4]["n_words"], found[4]["base_failed"], found[4]["kept"]) == (0, True, False)
    assert found[7]["n_words"] == 60_000 and found[7]["n_repeat_words"] == 0


def test_clean_texts_of_rare_languages_stay(spark):
    # Made-up texts: one in Hindi letters and one without a language among many in Latin letters.
    latin, hindi = [" ".join(chr(a + i % 20) + 3 * chr(a + i // 20) for i in range(60)) for a in (ord("a"), ord("क"))]
    rows = [(i, latin, "en") for i in range(400)] + [(900, hindi, "hi"), (901, hindi, None), (902, latin, None), (903, "#1 " * 2 + words(0, 60).upper(), None)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r["doc_id"] for r in found.where(~F.col("kept")).collect()} == {903}


def test_repeated_runs_count_each_word_once(spark):
    text = words(0, 12) + " " + words(0, 12) + " end"
    [row] = quality.quality_verdicts(spark.createDataFrame([(1, text + "\na\na", "en")], "doc_id long, text string, lang string")).collect()
    assert (row["n_repeat_words"], row["n_dup_lines"]) == (24, 1)


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = [(i, "same" * 50 if i % 3 == 0 else words(i, i % 90)) for i in range(3_000)] + [(None, None), (None, None)]
    found = shards.kd_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() - sizes.min() <= 3 * found["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])


def test_packing_restores_every_document(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(docs, file, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for i, text, *_ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = found[found.doc_id.isna() if i is None else found.doc_id == i].sort_values("piece")
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == list(own.ids_crc32)
        assert own.length.sum() == len(ids)
    for _, g in found.sort_values("offset").groupby("sequence_id"):
        assert list(g.offset) == [0, *np.cumsum(g.length)[:-1]] and g.length.sum() <= 256


def test_words_encode_as_whole_texts_do():
    import pyarrow as pa

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    # Made-up texts with marks, contractions, odd white space and text that looks like special tokens.
    texts = ["It's A.B., x. (y), z!.", "a b\x1cc  d\r\n\te", "<|endoftext|> <|EndOfText|>. é, É. ΑΣ. 12.5, don't.", "", "  ", None, ".,", "日本語。 text,"]
    ids, places = packing.WordTokenizer(definition).encode(pa.array(texts))
    whole = Tokenizer.from_str(definition)
    assert [list(ids[a:b]) for a, b in zip(places, places[1:])] == [whole.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_words_of_small_letters_go_to_the_model_alone(monkeypatch):
    texts = ["the été, thé über.", "", "straße\nça"]
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(name, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    words.learn([".", ",", ""])
    monkeypatch.setattr(words, "_encode", None)
    ids, places = words.encode(pa.array(texts))
    whole = Tokenizer.from_file(name).encode_batch(texts, add_special_tokens=False)
    assert [list(ids[a:b]) for a, b in zip(places, places[1:])] == [x.ids for x in whole]
    assert len(words.encode(pa.array([""]))[0]) == 0


def test_sources_stay_within_a_block_of_their_weights():
    slots = mixing.quotas({"a": 0.61, "b": 0.27, "c": 0.119, None: 0.001})
    order = mixing.period_order(slots)
    placed = {t: s for s, own in order.items() for t in own}
    assert sorted(placed) == list(range(mixing.PERIOD))
    done = dict.fromkeys(slots, 0)
    for t in range(mixing.PERIOD):
        done[placed[t]] += 1
        assert all(abs(done[s] - slots[s] * (t + 1) / mixing.PERIOD) < 1 for s in slots)


def test_the_mix_holds_every_row(docs):
    assert sorted(str(r[0]) for r in mixing.mixed_order(docs, block_bytes=100).collect()) == sorted(str(r[0]) for r in ROWS)
    assert mixing.in_mixed_order(docs).count() == len(ROWS) and mixing.in_mixed_order(docs).columns == docs.columns


def test_sequences_follow_the_order_of_the_mix(spark, tmp_path):
    rows = [(i, words(i, 150), "large" if i % 8 else "small") for i in range(400)] + [(None, words(0, 150), "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixing.in_mixed_order(docs, position_col="position", block_bytes=2_000).write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed").repartition(3)
    position = {r["doc_id"]: r["position"] for r in mixed.collect()}
    assert position.pop(None) is None and len(set(position.values())) == 400
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(mixed, file, capacity=1_000, position_col="position").toPandas()
    longest = found.sort_values(["sequence_id", "length", "offset"], ascending=[True, False, True]).groupby("sequence_id").doc_id.first()
    places = [position.get(i, 2**63 - 1) for i in longest]
    assert len(found) == len(rows) and len(places) > 100 and places == sorted(places)


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    [(right, n)] = found.where("held_out").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).collect()
    assert right >= 0.95 * n > 0


def test_every_labelled_language_is_learned(spark):
    rows = [(i, f"text{i}", f"l{i % 120}") for i in range(360)] + [(999, "long " * 50, "only long texts")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.training_rows(docs, 2, 100, "doc_id", "text", "lang")
    assert {x for x, _ in found} == {r[2] for r in rows} and max(len(text) for _, text in found) == 100


def test_texts_without_letters_have_no_language(docs):
    model = language.fit([("en", "one two w"), ("fr", "été é")] * 2)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert (found[4], found[5], found[6], found[8], found[10]) == ("und", "und", "und", "en", "fr")
