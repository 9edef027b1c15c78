"""Counters of packed keys in compact sorted filters, without loss.

A key of several word ids is turned into a shard and a stored key by steps that can be undone, so that any set of keys
spreads evenly. A filter holds the stored keys of one shard in order. The upper part of a key (the quotient) is told by
its place in a row of bits, the lower part (the remainder) is kept whole, so keys are exact. Filters of the same shard
merge by adding their counters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from comptoir.llm.token_files import pack_bits, unpack_bits

FACTOR = 0x9E3779B97F4A7C15
COLUMNS = "entries int, quotient_bits int, places binary, remainders binary, repeated binary, counts binary"


def _low(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _mixed(keys: np.ndarray) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class KeySpace:
    """Keys of ``size`` ids with ``width`` bits each, dealt to ``2 ** shard_bits`` shards."""

    size: int
    width: int
    shard_bits: int

    @property
    def bits(self) -> int:
        """Bits of a stored key; the shard holds the others."""
        return self.size * self.width - self.shard_bits

    def stored(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The shard and the stored key for each row of ids."""
        rest = np.uint64(self.width - self.shard_bits)
        keys = ids[0] & _low(int(rest))
        for more in ids[1:]:
            keys = (keys << np.uint64(self.width)) | more
        shards = (ids[0] >> rest) ^ (_mixed(keys) & _low(self.shard_bits))
        half = np.uint64(-(-self.bits // 2))
        keys = (keys * np.uint64(FACTOR)) & _low(self.bits)
        return shards, ((keys ^ (keys >> half)) * np.uint64(FACTOR)) & _low(self.bits)

    def ids(self, shard: int, keys: np.ndarray) -> list[np.ndarray]:
        """The rows of ids that :meth:`stored` made into these keys."""
        back, half = np.uint64(pow(FACTOR, -1, 2**64)), np.uint64(-(-self.bits // 2))
        keys = (keys * back) & _low(self.bits)
        keys = ((keys ^ (keys >> half)) * back) & _low(self.bits)
        rest = np.uint64(self.width - self.shard_bits)
        upper = np.uint64(shard) ^ (_mixed(keys) & _low(self.shard_bits))
        found = []
        for _ in range(self.size - 1):
            found.append(keys & _low(self.width))
            keys = keys >> np.uint64(self.width)
        return [(upper << rest) | keys, *reversed(found)]


def key_space(size: int, width: int, keys: int, per_shard: int) -> KeySpace:
    """Enough shards for ``keys`` keys at ``per_shard`` each, and for a stored key to fit into 64 bits."""
    return KeySpace(size, width, min(width, max((-(-keys // per_shard) - 1).bit_length(), size * width - 64, 0)))


def _stored_width(bits: int) -> int:
    return 64 if bits > 56 else bits


def make_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A filter of different keys in ascending order and their counts."""
    quotient_bits = min(bits, max(len(keys), 1).bit_length() - 1)
    low = bits - quotient_bits
    places = np.zeros(len(keys) + (1 << quotient_bits), np.bool_)
    places[(keys >> np.uint64(low)).astype(np.int64) + np.arange(len(keys))] = True
    repeated = counts > 1
    return {
        "entries": len(keys), "quotient_bits": quotient_bits, "places": np.packbits(places).tobytes(),
        "remainders": pack_bits(keys & _low(low), _stored_width(low)) if low else b"",
        "repeated": np.packbits(repeated).tobytes(), "counts": counts[repeated].astype("<i8").tobytes()}


def read_filter(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that :func:`make_filter` stored."""
    n, low = row["entries"], bits - row["quotient_bits"]
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(row["places"], np.uint8))) - np.arange(n)
    keys = quotients.astype(np.uint64) << np.uint64(low) if low < 64 else np.zeros(n, np.uint64)
    if low:
        keys = keys | unpack_bits(row["remainders"], _stored_width(low))[:n].astype(np.uint64)
    counts = np.ones(n, np.int64)
    counts[np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=n) == 1] = np.frombuffer(row["counts"], "<i8")
    return keys, counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of several filters in ascending order, each with the sum of its counts."""
    keys, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(keys, kind="stable")  # merges the parts, which are in order already
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
