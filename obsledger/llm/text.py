"""Word patterns, row identity, and views of Arrow text columns as plain byte arrays."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Text bytes that a task works on at once, few enough for its arrays to stay in the processor's cache. A longer text
#: is still taken whole, alone.
BLOCK_BYTES = 1 << 18


def row_identity() -> list[Column]:
    """Two columns, ``_id`` and ``_hash``, never null, that tell documents apart.

    Ids may be null or repeat with another text; rows equal in both columns are copies.
    """
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.xxhash64("text").alias("_hash")]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of the text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(lengths) - lengths) // size
        starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.binary()).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end in their bytes, and the number of each text's first word (one more at the end)."""
    inside = ~_SPACE[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]  # first bytes of words
    borders = starts[:-1][starts[:-1] < len(data)]
    edge[borders] = inside[borders]
    first = np.flatnonzero(edge)
    after = np.flatnonzero(~inside)
    stop = np.append(after, len(data))[np.searchsorted(after, first)]
    text = np.searchsorted(starts, first, "right") - 1
    return first, np.minimum(stop, starts[text + 1]), np.searchsorted(first, starts)


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    powers = []
    for x in (base, pow(base, -1, 2 ** 64)):
        factors = np.full(n + 1, x, np.uint64)
        factors[0] = 1
        powers.append(np.multiply.accumulate(factors))
    return tuple(powers)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any stretches of an array of bytes or other integers, each in constant time."""

    _bytes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, len(data).bit_length())  # few sizes, so that the powers are kept
        self._up, self._down = _powers(size)
        values = self._bytes[data] if data.dtype == np.uint8 else mixed(data.astype(np.uint64) + np.uint64(1))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self._up[:len(data)])])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Equal stretches have equal hashes, wherever they stand."""
        down = self._down[:len(self._sums)][starts]
        return mixed((self._sums[ends] - self._sums[starts]) * down)
