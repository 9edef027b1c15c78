"""Token files: ids equal the tokenizer's, files read back exactly, single documents are found without the rest."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from comptoir.llm import token_files
from comptoir.session import work_dir


def definition(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Made-up texts: null, empty, long, equal ones, odd white space, text that looks like a special token.
TEXTS = [None, "", " ", "one two.", "one two.", "word " * 30_000, "a  b\n\n c\n", "<|endoftext|> end", "é ² 日本 x,", "No, it's\tA.B.\r\n"]
ROWS = [*((i * 7 % 10, text) for i, text in enumerate(TEXTS)), (None, "without an id"), (3, "a repeated id"), (3, "a repeated id")]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_of_any_white_space_get_the_tokenizers_ids(name):
    rng = random.Random(4)
    parts = [" ", "\n", "\t", " ", "a", "Bé", ".", ",", "'s", "1", "<|endoftext|>", "日", "\x0b", "İ", "\x85", "²", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(5_000)]
    with open(definition(name), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    for some in (texts, [t for t in texts if "\0" not in t]):  # the second time cut into words
        ids, places = encoder.encode(pa.array(some))
        whole = Tokenizer.from_file(definition(name)).encode_batch(some, add_special_tokens=False)
        assert [list(ids[a:b]) for a, b in zip(places, places[1:])] == [x.ids for x in whole]


@pytest.mark.parametrize("width", range(1, 33))
def test_bits_unpack_to_the_same_ids(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1_003, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == 126 * width and list(token_files.unpack_bits(packed, width)[:1_003]) == list(ids)


def test_documents_read_back_in_the_order_of_their_ids(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 5)
    folder = work_dir(spark, "tokens")
    docs = spark.createDataFrame([(*r, 7) for r in ROWS], "doc_id long, text string, start int").repartition(3)
    files = token_files.write_token_files(docs, definition(), folder).orderBy("file").collect()
    tokenizer = Tokenizer.from_file(definition())
    expected = [(-1 if i is None else i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for i, text in ROWS]
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    found = [(-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in rows]
    assert sorted(found) == sorted(expected) and [i for i, _ in found] == sorted(i for i, _ in expected)
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(ids) for _, ids in found])[:-1]]
    assert all(r["n_tokens"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4")) for r in rows)

    system, path = token_files.open_folder(folder)
    opened = [token_files.TokenFile(system, f"{path}/{f['name']}") for f in files]
    assert [list(f.document(k)) for f in opened for k in range(f.documents)] == [ids for _, ids in found]
    everything = [i for _, ids in found for i in ids]
    assert [list(f.ids(3, 11)) for f in opened if f.starts[-1] > 11][0] == everything[3:11]


def test_an_empty_table_gives_no_files(spark):
    folder = work_dir(spark, "tokens")
    assert token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), definition(), folder).count() == 0
    assert token_files.read_token_files(spark, folder).count() == 0


def test_few_texts_at_a_time_reach_a_task(spark, monkeypatch):
    slices = token_files.in_slices

    def checked(batch, column, size):
        assert batch.num_rows <= 1000
        return slices(batch, column, size)

    monkeypatch.setattr(token_files, "in_slices", checked)
    usual = spark.conf.get(token_files.BATCH_SETTING)
    docs = spark.range(2_500).coalesce(1).selectExpr("id AS doc_id", "'a text' AS text")
    files = token_files.write_token_files(docs, definition(), work_dir(spark, "tokens"))
    assert files.agg({"documents": "sum"}).first()[0] == 2_500
    assert spark.conf.get(token_files.BATCH_SETTING) == usual
