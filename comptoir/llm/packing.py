"""Packing documents into sequences of a fixed number of tokens by repeated best fit.

Each task tokenises its documents and packs the pieces by best fit, largest first. Nearly full bins are done. The
others become items of a next round, in which fewer and fewer groups of a bounded size meet, until one group is left
or a round merges hardly anything.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm.token_files import TEXT_BYTES, byte_letters, in_slices
from comptoir.llm.work import cut, read

#: What is known of a piece; a bin carries the records of its pieces as bytes, so a round moves them without reading them.
PIECE = np.dtype([
    ("id", "<i8"), ("no_id", "<i8"), ("piece", "<i8"), ("start", "<i8"), ("length", "<i8"), ("crc", "<i8"), ("position", "<i8")])
#: The position of documents that have none: after all others.
LAST = 2**63 - 1
#: Items that are packed together at most, which bounds the memory of a task.
GROUP = 50_000
#: Words remembered at most.
REMEMBERED = 400_000
SEPARATOR = "<|startoftext|>"
SMALL = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class WordTokenizer:
    """Token ids of texts, each different word encoded once.

    Right for tokenizers that drop white space and split letters from punctuation: there the ids of a text are those
    of its words, whatever stands around them.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        whole = [x for x, _ in split.pre_tokenize_str(normal.normalize_str(SMALL) if normal else SMALL)] if split else []
        #: Words that reach the model in one piece, written in the letters of byte-level vocabularies.
        self.one_piece = re.compile(f"[{SMALL}]+" if whole == [self._in_byte_letters(SMALL)] else "(?!)")
        self.known: dict[str, bytes] = {}

    def _in_byte_letters(self, word: str) -> str:
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def learn(self, words: list[str]) -> None:
        """Encodes the words: those of small letters by the model alone, others many at a time with a special token between them."""
        plain = []
        for w in words:
            if self.one_piece.fullmatch(w):
                self.known[w] = array("I", [t.id for t in self.model.tokenize(self._in_byte_letters(w))]).tobytes()
            elif "<|" in w:
                self.known[w] = self._encode(w).tobytes()
            else:
                plain.append(w)
        for i in range(0, len(plain), 200):
            some = plain[i:i + 200]
            ids = self._encode(SEPARATOR.join(some))
            ends = (4 * np.flatnonzero(ids == self.separator)).tolist()
            ids = ids.tobytes()
            for w, a, b in zip(some, [0, *(x + 4 for x in ends)], [*ends, len(ids)]):
                self.known[w] = ids[a:b]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes; a full stop or comma after a letter is a token of its own."""
        stems, tails = [], []
        for w in words:
            tail = w[-1] if len(w) > 1 and w[-1] in ".," and w[-2].isalpha() else ""
            w = w[:-1] if tail else w
            stems.append(w.lower() if w.isascii() and "<" not in w else w)
            tails.append(tail)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        self.learn([w for w in {*stems, ".", ","} if w not in known])
        return [known[w] + known[tail] if tail else known[w] for w, tail in zip(stems, tails)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text begins and ends in them."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        each = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        table = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))), np.frombuffer(b"".join(each), np.uint32))
        ids = table.take(coded.indices).flatten().to_numpy(zero_copy_only=False)
        places = np.concatenate(([0], np.cumsum(sizes[coded.indices.to_numpy(zero_copy_only=False)])))
        return ids, places[words.offsets.to_numpy() - words.offsets[0].as_py()]


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still takes it."""
    bins, free, n = np.empty(len(lengths), np.int64), {}, 0
    spaces = 0  # bit s is set if a bin has s tokens left
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        if fitting := spaces >> need:
            space = need + (fitting & -fitting).bit_length() - 1
            at = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            at, space, n = n, capacity, n + 1
        bins[i] = at
        if left := space - need:
            free.setdefault(left, []).append(at)
            spaces |= 1 << left
    return bins


def _pack(lengths: np.ndarray, records: list[bytes], capacity: int) -> pa.RecordBatch:
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    joined = [b"".join(records[i] for i in part) for part in np.split(order, first[1:])] if len(order) else []
    sums = np.add.reduceat(lengths[order], first) if len(order) else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(joined, pa.binary())], names=["length", "pieces"])


def _in_groups(batches: Iterator[tuple[np.ndarray, list[bytes]]], capacity: int) -> Iterator[pa.RecordBatch]:
    """Packs what arrives, at most ``GROUP`` items (and what the last batch adds) at a time."""
    lengths, records = [], []
    for more, own in batches:
        lengths.append(more)
        records += own
        if len(records) >= GROUP:
            yield _pack(np.concatenate(lengths), records, capacity)
            lengths, records = [], []
    if records:
        yield _pack(np.concatenate(lengths), records, capacity)


def tokenized_bins(
    docs: DataFrame, definition: str, capacity: int, id_col: str, text_col: str, position_col: str | None = None,
) -> DataFrame:
    """(length, pieces): the documents of each partition as token pieces, packed."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        words = WordTokenizer(shared.value)
        for batch in batches:
            for some in in_slices(batch, 1, TEXT_BYTES):
                ids, places = words.encode(some.column(1))
                found = []
                for doc, position, a, b in zip(some.column(0).to_pylist(), some.column(2).to_pylist(), places[:-1], places[1:]):
                    own = np.append(ids[a:b], np.uint32(0)).astype("<u4")
                    found += [(doc or 0, doc is None, k, start, len(part := own[start:start + capacity]), zlib.crc32(part), position)
                              for k, start in enumerate(range(0, len(own), capacity))]
                rows = np.array(found, PIECE)
                yield rows["length"], [rows[i:i + 1].tobytes() for i in range(len(rows))]

    position = F.coalesce(F.col(position_col).cast("long"), F.lit(LAST)) if position_col else F.lit(LAST)
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), position.alias("position"))
    return slim.mapInArrow(lambda batches: _in_groups(pieces(batches), capacity), "length long, pieces binary")


def merged_bins(bins: DataFrame, capacity: int, groups: int) -> DataFrame:
    """One more round with bins as items, dealt into ``groups`` by a hash of their content."""

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        for batch in batches:
            yield batch.column(0).to_numpy(), batch.column(1).to_pylist()

    dealt = bins.repartition(groups, F.xxhash64("pieces"))
    return dealt.mapInArrow(lambda batches: _in_groups(items(batches), capacity), "length long, pieces binary")


def in_order(bins: DataFrame) -> DataFrame:
    """The bins sorted over all partitions, each by the position of its longest piece.

    That piece fills most of a sequence, so a stretch of sequences holds the sources as the documents' order has them.
    Pieces of one document follow each other.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (np.frombuffer(x, PIECE) for x in batch.column(0).to_pylist())
            longest = np.array([x[x["length"].argmax()] for x in parts], PIECE)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(longest["position"]), pa.array(longest["piece"])], names=["pieces", "position", "piece"])

    rows = bins.select("pieces").mapInArrow(placed, "pieces binary, position long, piece long")
    return rows.orderBy("position", "piece").select("pieces")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, nearly_full: float = 0.995, id_col: str = "doc_id", text_col: str = "text",
    position_col: str | None = None,
) -> DataFrame:
    """A row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and a closing 0; only documents longer than ``capacity`` are cut, into pieces of that
    length and a rest. A null text counts as empty, so every row takes at least one token. Repeated rows are packed as
    often as they occur; a row without an id keeps a null id. With ``position_col`` the sequence ids rise with the
    documents' positions, so reading the sequences by their id keeps the order of the documents.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    left = cut(tokenized_bins(docs, definition, capacity, id_col, text_col, position_col))
    done, enough = [], int(nearly_full * capacity)
    before = None
    while True:
        done.append(left.where(F.col("length") >= enough))
        left = left.where(F.col("length") < enough)
        waiting = left.count()
        if before is not None and (before[1] == 1 or waiting > 0.99 * before[0]):
            break
        groups = max(1, -(-waiting // GROUP))
        before = (waiting, groups)
        left = cut(merged_bins(left, capacity, groups))
    bins = left
    for part in done:
        bins = bins.unionByName(part)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(x, PIECE) for x in batch.column(1).to_pylist()]
            if not parts:
                continue
            rows = np.concatenate(parts)
            sequence = np.repeat(batch.column(0).to_numpy(), [len(x) for x in parts])
            offset = np.concatenate([np.cumsum(x["length"]) - x["length"] for x in parts])
            columns = [pa.array(rows["id"], mask=rows["no_id"] == 1), *(pa.array(rows[c]) for c in ("piece", "start", "length", "crc"))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    if position_col:
        bins = cut(in_order(bins))
    numbered = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    rows = numbered.mapInArrow(
        unpacked, "id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return rows.withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack_documents(read(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))
