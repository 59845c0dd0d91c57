"""Removing passages that an earlier document already has.

A difference cover modulo 7 picks three of every seven word positions so that
any two positions meet picked ones after the same number of steps, at most
six. Two documents that share 13 words therefore share a 7-word anchor that
begins at a picked position in both. Only anchors are compared over all
documents; where one repeats, the windows around it are compared in full.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadflow.llm.lookups import (ASKS, CHUNK, answered, ask, carried, carry, chunked, joined, parts,
                                  received)
from roadflow.llm.text import mixed, run_hashes, split_words

PERIOD = 7
COVER = np.isin(np.arange(PERIOD), [1, 2, 4])
ANCHORS, WINDOWS = 0, 1


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group of them begins."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


def _repeated_anchors(_, keys: list[bytes], flags: list[bytes], __) -> list[bytes]:
    """For each anchor whether several documents have it."""
    tags, ends = joined(keys, np.uint32)
    shared, _ = joined(flags, bool)
    order, begins = _groups(tags)
    if not len(tags):
        return [b""] * len(keys)
    sizes = np.diff(np.append(begins, len(order)))
    again = np.zeros(len(tags), bool)
    again[order] = np.repeat((sizes > 1) | np.maximum.reduceat(shared[order], begins), sizes)
    return [np.packbits(part).tobytes() for part in np.split(again, ends[:-1])]


def _earlier_windows(_, keys: list[bytes], checks: list[bytes], firsts: list[bytes]) -> list[bytes]:
    """For each window whether a document before the chunk's first one has it."""
    hashes, ends = joined(keys, np.uint64)
    tags, own = joined(checks, np.uint32)[0], joined(firsts, np.int64)[0]
    order, begins = _groups(hashes, tags)
    earlier = np.zeros(len(hashes), bool)
    if len(hashes):
        least = np.repeat(np.minimum.reduceat(own[order], begins), np.diff(np.append(begins, len(order))))
        earlier[order] = least < own[order]
    return [np.packbits(part).tobytes() for part in np.split(earlier, ends[:-1])]


class _Chunk:
    """Words, anchors and windows of one chunk of documents."""

    def __init__(self, table: pa.Table, window: int):
        self.words = split_words(table.column("text"))
        self.codes = self.words.hashes()
        self.window, self.anchor = window, window - PERIOD + 1
        ids = table.column("doc_id")
        self.ids = np.where(ids.is_null().to_numpy(), np.iinfo(np.int64).max, ids.fill_null(0).to_numpy())
        owner = self.words.owner
        place = np.arange(len(owner)) - self.words.first[owner]
        whole = self.words.whole_runs(self.anchor)
        self.at = np.flatnonzero(COVER[place[:len(whole)] % PERIOD] & whole)
        self.anchors, self.which = np.unique(run_hashes(self.codes, self.anchor)[self.at], return_inverse=True)
        self.owner = owner

    def shared_anchors(self) -> np.ndarray:
        """Which distinct anchors lie in several documents of this chunk."""
        low, high = np.full(len(self.anchors), len(self.ids)), np.full(len(self.anchors), -1)
        np.minimum.at(low, self.which, self.owner[self.at])
        np.maximum.at(high, self.which, self.owner[self.at])
        return low < high

    def candidates(self, repeated: np.ndarray) -> None:
        """Hash the windows that begin at most six words before a repeated anchor."""
        marks = np.zeros(len(self.codes) + PERIOD, np.int64)
        marks[self.at] = repeated[self.which]
        sums = np.concatenate([[0], np.cumsum(marks)])
        whole = self.words.whole_runs(self.window)
        n = len(whole)
        self.starts = np.flatnonzero(whole & (sums[PERIOD:PERIOD + n] > sums[:n]))
        keys = run_hashes(self.codes, self.window)[self.starts]
        tags = run_hashes(mixed(self.codes ^ np.uint64(0x5851F42D4C957F2D)), self.window)[self.starts]
        tags = tags.astype(np.uint32)
        docs = self.ids[self.owner[self.starts]]
        order, begins = _groups(keys, tags)
        self.keys, self.tags = keys[order][begins], tags[order][begins]
        self.first = np.minimum.reduceat(docs[order], begins) if len(order) else docs
        self.group = np.zeros(len(order), np.int64)
        self.group[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
        self.docs = docs

    def repeated_words(self, earlier: np.ndarray) -> np.ndarray:
        """Words in a window that a document with a smaller id has, here or elsewhere."""
        starts = np.zeros(len(self.codes) + 1, np.int64)
        starts[1 + self.starts[earlier[self.group] | (self.docs > self.first[self.group])]] = 1
        sums = np.cumsum(starts)
        before = np.concatenate([np.zeros(min(self.window, len(sums)), np.int64), sums[:-self.window]])
        return (sums - before)[1:] > 0


def _cut(text: str, drop: np.ndarray, starts: np.ndarray) -> str:
    """``text`` without the marked words and the white space that follows them."""
    data, parts, at = text.encode(), [], 0
    edges = np.append(starts, len(data))
    parts.append(data[:starts[0]])
    for dropped, run in groupby(range(len(drop)), drop.__getitem__):
        n = sum(1 for _ in run)
        if not dropped:
            parts.append(data[edges[at]:edges[at + n]])
        at += n
    return b"".join(parts).decode()


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with every repeated word cut from ``text``; adds ``n_words`` and ``n_removed``.

    A word is repeated if it lies in ``window`` consecutive words that a
    document with a smaller ``doc_id`` also has, as both stood in the input. A
    null ``doc_id`` counts as the largest; documents with equal ids don't
    repeat each other. A null text has no words and stays null. A text without
    repeated words stays as it is. Columns of the two added names are replaced.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    docs = docs.drop("n_words", "n_removed")
    chunks, buckets = parts(docs)
    grouped = chunked(docs, chunks).groupBy(CHUNK)

    def ask_anchors(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        return ask(table.column(CHUNK)[0].as_py(), ANCHORS, buckets, chunk.anchors, chunk.anchors.astype(np.uint32),
                   chunk.shared_anchors(), np.zeros((len(chunk.anchors), 0), np.uint8))

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        number, chunk = table.column(CHUNK)[0].as_py(), _Chunk(table, window)
        repeated = received(answers, ANCHORS, buckets, chunk.anchors, bool)
        chunk.candidates(repeated)
        return pa.concat_tables([carry(number, np.packbits(repeated).tobytes()),
                                 ask(number, WINDOWS, buckets, chunk.keys, chunk.keys, chunk.tags, chunk.first)])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        bits = np.frombuffer(carried(answers), np.uint8)
        chunk.candidates(np.unpackbits(bits)[:len(chunk.anchors)].astype(bool))
        drop = chunk.repeated_words(received(answers, WINDOWS, buckets, chunk.keys, bool))
        removed = np.bincount(chunk.owner[drop], minlength=table.num_rows)
        first, texts = chunk.words.first, table.column("text").to_pylist()
        begins = np.concatenate([[0], np.cumsum([len((t or "").encode()) for t in texts])])
        for i in np.flatnonzero(removed):
            own = slice(first[i], first[i + 1])
            texts[i] = _cut(texts[i], drop[own], chunk.words.starts[own] - begins[i])
        out = table.drop_columns([CHUNK])
        out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        return (out.append_column("n_words", pa.array(chunk.words.counts.astype(np.int64)))
                .append_column("n_removed", pa.array(removed.astype(np.int64))))

    anchors = answered(grouped.applyInArrow(ask_anchors, ASKS), _repeated_anchors)
    windows = answered(grouped.cogroup(anchors.groupBy(CHUNK)).applyInArrow(ask_windows, ASKS), _earlier_windows)
    return grouped.cogroup(windows.groupBy(CHUNK)).applyInArrow(cut, schema)
