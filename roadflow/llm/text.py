"""Word splitting and hashing of whole Arrow string columns with NumPy.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All texts of a batch are handled at once
as one byte array, so the cost per word is a few array operations and no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
#: Bytes hashed at once, so that the arrays stay in the processor's cache.
CACHED_BYTES = 1 << 15
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset where each begins (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets * 0
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def sized(batches: Iterator[pa.RecordBatch], column: str,
          max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds at most ``max_bytes`` of ``column``.

    A single longer text makes a piece of its own. Bounds the memory of the
    array work below whatever the lengths of the texts.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


@lru_cache(maxsize=4)
def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed + 1).integers(0, 1 << 64, 256, dtype=np.uint64)


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd factor and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * CACHED_BYTES)
        for i, base in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each byte span; spans ascend and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        at = starts[low]
        high = max(int(np.searchsorted(ends, at + CACHED_BYTES, side="right")), low + 1)
        piece = data[at:ends[high - 1]]
        powers, inverse = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_byte_codes(seed)[piece] * powers[:-1], out=sums[1:])
        s, e = starts[low:high] - at, ends[low:high] - at
        out[low:high] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        low = high
    return mixed(out)


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive codes, by its first index."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(_FACTOR)
        out += codes[k:k + n]
    return mixed(out)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: byte spans, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, seed)

    def whole_runs(self, length: int) -> np.ndarray:
        """True for each first index whose run of ``length`` words stays in one text."""
        n = max(0, len(self.starts) - length + 1)
        return np.repeat(self.first[1:], self.counts)[:n] - np.arange(n) >= length


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find all words; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER_ASCII[data]
    space = IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= space[:-1]
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
