"""Phrases and spelling variants on made-up texts, against direct computation."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from comptoir.llm import phrases, quotient_filters, spellings

SCHEMA = "doc_id long, text string, lang string, word string, n int, rank int"
SMALL = {i: i + 32 for i in range(65, 91)}


def made_up(seed: int, documents: int) -> list[tuple]:
    """Texts over few words, with null, blank and very long ones, odd white space, repeated rows and missing languages."""
    rng = random.Random(seed)
    vocabulary = ["New", "york", "É x", "a", "b", "the", "THE", "of", "#1", "\U0001f600", "été", "City", "city."]
    rows = []
    for i in range(documents):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", "\n", ", "]) for w in rng.choices(vocabulary, k=rng.choice([0, 3, 40, 200])))
        rows.append((i, text, rng.choice(["en", "fr", None, "und"])))
    return [*rows, rows[5], (None, None, "en"), (8, "", None), (9, "new york city " * 20_000, "de"), (10, " .\n", "empty")]


def direct(rows: list[tuple], longest: int, least: int, inside: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        gone = {p[i:i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= inside * own[p[i:i + n]]}
        ranked = []
        for p, a in candidates.items():
            if p not in gone:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.mark.parametrize(("longest", "least", "inside", "top"), [(3, 10, 50, 2000), (4, 3, 80, 25)])
def test_phrases_equal_direct_computation(spark, monkeypatch, longest, least, inside, top):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(phrases, "SHARD_KEYS", 9_000)
    rows = made_up(1, 300)
    docs = spark.createDataFrame([(i, text, lang, "x", 1, 2) for i, text, lang in rows], SCHEMA).repartition(3)
    found = phrases.collocations(docs, longest, least, inside, top).collect()
    assert sorted(map(tuple, found)) == direct(rows, longest, least, inside, top) and len(found) > 50


def test_an_empty_table_has_no_phrases_and_no_words(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(none).count() == spellings.spelling_variants(none).count() == 0


@pytest.mark.parametrize(("size", "width", "shard_bits"), [(2, 1, 0), (2, 1, 1), (3, 21, 0), (3, 21, 7), (3, 26, 14), (4, 16, 0), (2, 32, 3)])
def test_keys_and_filters_give_back_what_they_hold(size, width, shard_bits):
    rng, space = np.random.default_rng(width), quotient_filters.KeySpace(size, width, shard_bits)
    ids = [rng.integers(0, 1 << width, 500, dtype=np.uint64) for _ in range(size)]
    shards, keys = space.stored(ids)
    expected, found = Counter(zip(*(x.tolist() for x in ids))), Counter()
    for shard in np.unique(shards):
        halves = [np.unique(part, return_counts=True) for part in np.array_split(keys[shards == shard], 2)]
        filters = [quotient_filters.make_filter(*half, space.bits) for half in halves]
        merged, counts = quotient_filters.merge([quotient_filters.read_filter(f, space.bits) for f in filters])
        found.update(dict(zip(zip(*(x.tolist() for x in space.ids(int(shard), merged))), counts.tolist())))
    assert found == expected and shards.max() < 1 << shard_bits


def test_hot_first_words_spread_over_the_shards():
    space = quotient_filters.key_space(3, 21, 10**8, 1 << 21)
    ids = [np.full(100_000, 5, np.uint64), *(np.arange(100_000, dtype=np.uint64) * np.uint64(k) % np.uint64(1 << 21) for k in (7, 11))]
    assert np.bincount(space.stored(ids)[0].astype(np.int64), minlength=64).max() < 2_000


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(150)]
    words = [w for w in stems for _ in range(rng.choice([1, 3, 4, 9, 30]))] + ["ÀÿABC", "àÿabc", "ÀÿaBc", "ÀÿaBc"] + ["aaaaa"] * 9 + ["aaaaaa"] * 3
    rng.shuffle(words)
    rows = [(i, " 1".join(words[i::20]), None, "x", 1, 2) for i in range(20)] + [(1, None, None, None, None, None), (None, "", None, None, None, None)]
    counts = {w: n for w, n in Counter(w.translate(SMALL) for w in words).items() if n >= 3}

    def one_edit(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        return a != b and any(a[:i] == b[:i] and (a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]) for i in range(len(b)))

    found = {r["word"]: r for r in spellings.spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found.keys() == counts.keys()
    for word, row in found.items():
        near = sorted((-n, w) for w, n in counts.items() if one_edit(w, word))
        form = near[0][1] if near and -near[0][0] >= 2 * counts[word] else None
        assert (row["n"], row["n_near"], row["form"], row["form_n"]) == (counts[word], len(near), form, counts.get(form))
        assert row["root"] == (found[form]["root"] if form else word)
    assert sum(r["n_near"] for r in found.values()) > 100
