"""Token ids of a corpus in binary files: every id takes as few bits as the vocabulary needs.

A file holds documents in ascending order of their id. Their token ids follow each other in blocks; a block starts at
a byte of its own and holds whole documents, so numpy unpacks any part of it at once. The end of a file lists where
blocks and documents begin, so :class:`TokenFile` reads single documents without the rest.

    blocks     ids of ``width`` bits each, the lowest bit first, filled up to a multiple of eight ids
    index      int64 arrays: first byte and first id of each block, first id of each document (one more entry each,
               for the end), document ids; then a byte for each document, 1 if it has no id
    last bytes ``TAIL``: bytes of the index, numbers of blocks and documents, width, mark of the format
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from comptoir.llm.work import read
from comptoir.session import work_dir

TAIL, FORMAT = "<qqqi4s", b"bids"
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 16
#: Bytes of text that are encoded together, and words remembered at most, which bound the memory of a task.
TEXT_BYTES, REMEMBERED = 4 << 20, 400_000
#: Rows that Spark hands to Python at once: whole texts are large, and both sides hold them.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000

SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
#: White space whose blanks stand before more of it or before the end, so that cutting there would change the tokens.
INNER_BLANK = rf"(?:{SPACE}[ \n]|\n{SPACE})(?:{SPACE}|<|$)"
CUT = "\0"
LETTERS = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def byte_letters() -> str:
    """The letter by which byte-level vocabularies write each byte: printable ones as they are, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class TextEncoder:
    """Token ids of texts, each different word encoded once.

    Byte-level vocabularies split a text before each blank that other text follows, so there the ids of a text are
    those of its words. With any other kind of tokenizer every text is encoded as a whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before, model = parts["pre_tokenizer"] or {}, parts["model"]
        self.by_word = (
            parts["normalizer"] is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before["add_prefix_space"] and model["type"] == "BPE" and not any(
                model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            and all(x["special"] and not x["lstrip"] and not x["rstrip"] and x["content"][0] == "<" for x in parts["added_tokens"]))
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _letters_only(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        elif word[0] == " ":
            word = self.letters[32] + word[1:]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as bytes; a full stop or comma after letters is a token of its own."""
        known, others, found = self.known, [], []
        if len(known) > REMEMBERED:
            known.clear()
        for piece in pieces:
            own = known.get(piece)
            if own is None and self.by_word and (match := LETTERS.fullmatch(piece)):
                blank, word, mark = match.groups()
                own = known.get(blank + word)
                if own is None:
                    own = known[blank + word] = self._letters_only(blank + word)
                if mark:
                    if mark not in known:
                        known[mark] = array("I", self.tokenizer.encode(mark, add_special_tokens=False).ids).tobytes()
                    own += known[mark]
            elif own is None:
                others.append(len(found))
            found.append(own)
        for i, ids in zip(others, self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
            found[i] = array("I", ids.ids).tobytes()
            if len(pieces[i]) < 50:
                known[pieces[i]] = found[i]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text begins and ends in them; null is an empty text."""
        texts = pc.fill_null(texts, "")
        if self.by_word and not pc.any(pc.match_substring(texts, CUT), min_count=0).as_py():
            marked = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), "\n", f"{CUT}\n{CUT}")
            words = pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, INNER_BLANK), texts, marked), CUT)
        else:
            words = pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
        coded = words.flatten().dictionary_encode()
        each = self._learn(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        table = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))), np.frombuffer(b"".join(each), np.uint32))
        which = coded.indices.to_numpy(zero_copy_only=False)
        ids = table.take(coded.indices).flatten().to_numpy(zero_copy_only=False)
        places = np.concatenate(([0], np.cumsum(sizes[which])))
        return ids, places[words.offsets.to_numpy() - words.offsets[0].as_py()]


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """The ids with ``width`` bits each (up to 57, or 64), filled up with zeros to a multiple of eight ids."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    if width in (8, 16, 32, 64):
        return lanes.astype(f"<u{width // 8}").tobytes()
    packed = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        bits = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + width) // 8)):
            packed[:, byte + k] |= (bits >> np.uint64(8 * k)).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """The ids that :func:`pack_bits` stored, with the zeros that fill up the last eight."""
    kind = np.uint32 if width <= 32 else np.uint64
    if width in (8, 16, 32, 64):
        return np.frombuffer(packed, f"<u{width // 8}").astype(kind)
    rows = np.frombuffer(packed, np.uint8).reshape(-1, width)
    lanes = np.empty((len(rows), 8), kind)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        bits = np.zeros(len(rows), np.uint64)
        for k in range(-(-(shift + width) // 8)):
            bits |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        lanes[:, lane] = (bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return lanes.reshape(-1)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, local or remote, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, system: fs.FileSystem, path: str) -> None:
        self.file = system.open_input_file(path)
        tail = self.file.size() - struct.calcsize(TAIL)
        index, blocks, self.documents, self.width, mark = struct.unpack(TAIL, self.file.read_at(struct.calcsize(TAIL), tail))
        if mark != FORMAT:
            raise ValueError(f"{path} is no file of token ids")
        raw = self.file.read_at(index, tail - index)
        numbers = np.frombuffer(raw, "<i8", 2 * (blocks + 1) + 2 * self.documents + 1)
        self.first_bytes, self.first_ids, self.starts, self.doc_ids = np.split(
            numbers, np.cumsum([blocks + 1, blocks + 1, self.documents + 1]))
        self.without_id = np.frombuffer(raw, np.uint8, self.documents, numbers.nbytes) == 1

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop`` of the file; only the bytes that hold them are read."""
        found = []
        while start < stop:
            block = int(np.searchsorted(self.first_ids, start, "right")) - 1
            end = min(stop, int(self.first_ids[block + 1]))
            a, b = start - int(self.first_ids[block]), end - int(self.first_ids[block])
            first, groups = a // 8, -(-b // 8) - a // 8
            packed = self.file.read_at(groups * self.width, int(self.first_bytes[block]) + first * self.width)
            found.append(unpack_bits(packed, self.width)[a - 8 * first:b - 8 * first])
            start = end
        return np.concatenate(found) if found else np.empty(0, np.uint32)

    def document(self, number: int) -> np.ndarray:
        """The ids of the document at place ``number`` (from 0) of the file."""
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))


def in_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, few enough at a time for their texts to have about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // size, prepend=0)) if len(ends) else []
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode the documents and write them to files in ``folder``, in ascending order of their ids.

    A document is its token ids and a closing ``end_id``. A null text counts as empty, so every row takes at least one
    token. Repeated rows are written as often as they occur, equal ids ordered by their texts' hashes; rows without an
    id come first. An empty table gives no files. Returns the list of files, also kept as the table ``files`` in
    the folder: file, name, start (tokens in all files before it), tokens, documents. A file of a task that failed or
    ran twice is not on the list.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    width = max(1, (max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) - 1).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = None, TaskContext.get().partitionId()
        name = f"tokens-{number:06d}-{uuid.uuid4().hex}.bin"
        waiting, held = [], 0
        first_bytes, first_ids, lengths, doc_ids, without_id = [0], [0], [], [], []

        def close_block() -> None:
            file.write(packed := pack_bits(np.concatenate(waiting), width))
            first_bytes.append(first_bytes[-1] + len(packed))
            first_ids.append(first_ids[-1] + held)

        for batch in batches:
            for some in in_slices(batch, 1, TEXT_BYTES):
                if encoder is None:
                    encoder = TextEncoder(shared.value)
                    system, path = open_folder(folder)
                    system.create_dir(path)
                    file = system.open_output_stream(f"{path}/{name}")
                ids, places = encoder.encode(some.column(1))
                ids = np.insert(ids, places[1:], end_id)
                places = places + np.arange(len(places))
                doc_ids.append(pc.fill_null(some.column(0), 0).to_numpy(zero_copy_only=False))
                without_id.append(some.column(0).is_null().to_numpy(zero_copy_only=False))
                lengths.append(np.diff(places))
                for a, b in zip(places, places[1:]):
                    waiting.append(ids[a:b])
                    held += b - a
                    if held >= BLOCK_IDS:
                        close_block()
                        waiting, held = [], 0
                pa.default_memory_pool().release_unused()
        if encoder is None:
            return
        if waiting:
            close_block()
        lengths, starts = np.concatenate(lengths), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
        index = b"".join(np.asarray(x, "<i8").tobytes() for x in (first_bytes, first_ids, starts, np.concatenate(doc_ids)))
        index += np.concatenate(without_id).astype(np.uint8).tobytes()
        file.write(index + struct.pack(TAIL, len(index), len(first_ids) - 1, len(lengths), width, FORMAT))
        file.close()
        yield pa.RecordBatch.from_pylist([{"file": number, "name": name, "tokens": int(starts[-1]), "documents": len(lengths)}])

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    written = slim.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "file long, name string, tokens long, documents long")
    spark, listed = docs.sparkSession, folder.rstrip("/") + "/files"
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_ROWS if int(usual) <= 0 else min(int(usual), BATCH_ROWS)))
    try:
        written.write.parquet(f"{listed}.unordered")
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    # One row for each file, so that this window stays small.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{listed}.unordered").withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    files.select("file", "name", "start", "tokens", "documents").write.parquet(listed)
    return spark.read.parquet(listed)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents in the files of ``folder``: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32, ids.

    ``ids_crc32`` is the unsigned checksum of the ids as little-endian unsigned 32-bit numbers. Without ``with_ids``
    the ids themselves are left out.
    """
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(system, f"{path}/{row['name']}")
                for first, end in zip(file.first_ids, file.first_ids[1:]):
                    a, b = np.searchsorted(file.starts, (first, end))
                    ids = file.ids(int(first), int(end)).astype("<u4")
                    places = file.starts[a:b + 1] - first
                    found = [
                        pa.array(file.doc_ids[a:b], mask=file.without_id[a:b]), pa.array(file.starts[a:b] + row["start"]),
                        pa.array(np.diff(places)), pa.array([zlib.crc32(ids[x:y]) for x, y in zip(places, places[1:])], pa.int64())]
                    if with_ids:
                        found.append(pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(found, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(found)])

    files = spark.read.parquet(folder.rstrip("/") + "/files")
    return files.repartition(max(1, files.count())).select("name", "start").mapInArrow(documents, columns)


def documents_as_tokens(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents written as token files and read back; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_dir(spark, "token_files")
    write_token_files(read(spark, root, "documents"), tokenizer, folder)
    return read_token_files(spark, folder, with_ids=False)
