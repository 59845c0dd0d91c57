"""Periodic runs of words: stretches that repeat themselves at least three times over.

Blocks of 8, 16, 32, ... words that begin at multiples of their length are
looked up in their neighbourhood. A run whose period is about a block's length
holds such a block and its next copy, one period later. Where a block comes
back is a range-successor query on a wavelet tree over the suffix array. Three
or more copies lie at equal steps, and then only two distances can be periods
of a longer run: those at which the ends of the small repetitions meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadflow.llm.text import mixed, run_hashes, sized, split_words

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
#: Bytes of text searched at once; a longer text is searched alone.
SEARCHED_BYTES = 1 << 20
_PRIMES = (2147483647, 2147483629)
_BASE = 1234567891


class WaveletTree:
    """Order statistics of any range of an array of non-negative integers, for many ranges at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(ones) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(level: tuple, at: np.ndarray) -> np.ndarray:
        _, packed, before, _ = level
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def below(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """How many values of each range are less than ``x``."""
        less = np.zeros(len(low), np.int64)
        for level in self.levels:
            one_low, one_high = self._ones(level, low), self._ones(level, high)
            up = (x >> level[0] & 1).astype(bool)
            less += np.where(up, (high - one_high) - (low - one_low), 0)
            low = np.where(up, level[3] + one_low, low - one_low)
            high = np.where(up, level[3] + one_high, high - one_high)
        return less

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value with ``k`` smaller ones in each range."""
        value = np.zeros(len(low), np.int64)
        for level in self.levels:
            one_low, one_high = self._ones(level, low), self._ones(level, high)
            zeros = (high - one_high) - (low - one_low)
            up = k >= zeros
            value |= np.where(up, 1 << level[0], 0)
            k = np.where(up, k - zeros, k)
            low = np.where(up, level[3] + one_low, low - one_low)
            high = np.where(up, level[3] + one_high, high - one_high)
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, x: np.ndarray, none: int) -> np.ndarray:
        """The least value of each range that is at least ``x``, or ``none``."""
        less = self.below(low, high, x)
        found = np.full(len(low), none, np.int64)
        some = np.flatnonzero(less < high - low)
        found[some] = self.smallest(low[some], high[some], less[some])
        return found


@lru_cache(maxsize=4)
def _powers(bits: int, prime: int) -> np.ndarray:
    out, step = np.ones(1, np.uint64), _BASE
    for _ in range(bits):
        out = np.concatenate([out, out * np.uint64(step) % np.uint64(prime)])
        step = step * step % prime
    return out


class _Extensions:
    """How far two stretches of a sequence agree, by binary search over sums of codes."""

    def __init__(self, codes: np.ndarray):
        self.n, self.bits = len(codes), len(codes).bit_length()
        self.sums = []
        for prime in _PRIMES:
            p, powers = np.uint64(prime), _powers(self.bits, prime)
            terms = (codes % p) * powers[:self.n] % p
            self.sums.append((p, powers, np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % p])))

    def _equal(self, at: np.ndarray, length: int, step: np.ndarray) -> np.ndarray:
        same = np.ones(len(at), bool)
        for p, powers, sums in self.sums:
            here = (sums[at + length] + p - sums[at]) % p * powers[step] % p
            same &= here == (sums[at + step + length] + p - sums[at + step]) % p
        return same

    def stretch(self, at: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the longest stretch around ``at`` in which words ``step`` apart are equal."""
        low, high = at.copy(), at.copy()
        for k in range(self.bits - 1, -1, -1):
            length = 1 << k
            fits = np.flatnonzero(high + step + length <= self.n)
            high[fits] += length * self._equal(high[fits], length, step[fits])
            fits = np.flatnonzero(low >= length)
            low[fits] -= length * self._equal(low[fits] - length, length, step[fits])
        return low, high + step


def _blocks(codes: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffixes whose first ``least`` words come back, in order, and the aligned blocks that come back.

    For each block length the blocks' places and their ranges of the suffix
    order. The order is refined by doubling the compared length, up to the
    longest block that a run can need.
    """
    n, grams = len(codes), run_hashes(codes, least)
    order = np.argsort(grams)
    again = np.concatenate([[False], grams[order][1:] == grams[order][:-1], [False]])
    suffixes = order[again[1:] | again[:-1]]
    if not len(suffixes):
        return suffixes, []
    rank = np.arange(len(suffixes), len(suffixes) + 2 * n)
    slots, key, group = np.arange(len(suffixes)), grams[suffixes], np.zeros(len(suffixes), np.int64)
    length, found = least, []
    while True:
        order = np.lexsort((suffixes[slots], key, group))
        suffixes[slots], key, group = suffixes[slots][order], key[order], group[order]
        begins = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])]))
        sizes = np.diff(np.append(begins, len(slots)))
        group, size = np.repeat(slots[begins], sizes), np.repeat(sizes, sizes)
        rank[suffixes[slots]] = group
        slots, group, size = slots[size > 1], group[size > 1], size[size > 1]
        aligned = suffixes[slots] % length == 0
        found.append((length, suffixes[slots][aligned], group[aligned], (group + size)[aligned]))
        if not len(slots) or 6 * length > n:
            return suffixes, found
        key = rank[suffixes[slots] + length]
        length *= 2


def find_runs(codes: np.ndarray, least_length: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all maximal runs of at least three periods and ``least_length`` codes.

    The period is the smallest one of the run. Runs go by start, then period.
    """
    if least_length < 3:
        raise ValueError("a run has at least 3 words")
    none = (np.zeros(0, np.int64),) * 3
    n, least = len(codes), 1 << (least_length // 3).bit_length() - 1
    if n < least_length:
        return none
    suffixes, blocks = _blocks(codes, least)
    if not sum(len(at) for _, at, _, _ in blocks):
        return none
    tree, extend = WaveletTree(suffixes, (n - 1).bit_length()), _Extensions(codes)
    places, periods = [], []
    for length, at, low, high in blocks:
        # The shortest blocks also serve the periods below their length.
        begin, stop = at + (1 if length == least else length), at + 2 * length
        copies = []
        for _ in range(3):
            inside = begin < np.minimum(stop, n)
            copy = np.full(len(at), 2 * n)
            copy[inside] = tree.successor(low[inside], high[inside], begin[inside], 2 * n)
            copies.append(np.where(copy < stop, copy, 2 * n))
            begin = copies[-1] + 1
        for copy in copies:
            seen = copy < n
            places.append(at[seen])
            periods.append((copy - at)[seen])
        many = copies[2] < n
        here, there = at[many], copies[0][many]
        (a, b), (c, d) = (extend.stretch(x, (copies[1] - copies[0])[many]) for x in (here, there))
        for ends in (c - a, d - b):
            places.append(here[ends > 0])
            periods.append(ends[ends > 0])
    place, period = np.concatenate(places), np.concatenate(periods)
    inside = place + period < n
    start, end = extend.stretch(place[inside], period[inside])
    period = period[inside]
    long = end - start >= np.maximum(least_length, 3 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[:len(start)]
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def collapse_runs(docs: DataFrame, least_length: int = 24) -> DataFrame:
    """``docs`` with the periodic ``runs`` of each text and the text ``collapsed`` to one period of each.

    A run is a stretch of at least ``least_length`` words (maximal sequences
    without white space) and three periods that can't be made longer; ``start``
    counts words from 0. ``collapsed`` holds the words that no run has after
    its first period, joined by single spaces. A null text has no runs and
    stays null; an empty one stays empty. Columns of the three added names
    (``n_words`` too) are replaced. No rows are shuffled; memory grows with the
    longest text, by some 200 bytes for each of its words.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS),
                           T.StructField("collapsed", T.StringType())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches, "text", SEARCHED_BYTES):
            texts = batch.column(batch.schema.get_field_index("text"))
            words = split_words(texts)
            # Each text has its own codes, so that no run goes on into the next text.
            codes = mixed(words.hashes() ^ mixed(words.owner.astype(np.uint64) + np.uint64(1)))
            start, length, period = find_runs(codes, least_length)
            edge = np.zeros(len(codes) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            kept = np.cumsum(edge)[:-1] == 0
            owner = np.searchsorted(words.first, start, side="right") - 1
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - words.first[owner], length, period)],
                                              names=["start", "length", "period"])
            collapsed = []
            for i, text in enumerate(texts):
                own = slice(words.first[i], words.first[i + 1])
                spans = zip(words.starts[own][kept[own]].tolist(), words.ends[own][kept[own]].tolist())
                collapsed.append(b" ".join(words.data[a:b].tobytes() for a, b in spans) if text.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words.counts.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs).cast(_RUNS),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=schema.names)

    return docs.mapInArrow(found, schema)
