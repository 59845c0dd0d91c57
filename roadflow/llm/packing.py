"""Packing tokenized documents into sequences of one fixed length.

Each task keeps a fixed number of open windows and puts each piece where the
least room is left over; if it fits nowhere, the fullest window is closed. At
the end of a task its open windows are left over; those of several tasks are
packed again in the same way.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import stored

#: The vocabulary's split of a text into words; white space before a word stays apart from it but for one space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without two white-space characters in a row; without look-ahead it runs much faster.
SPLIT_SINGLE_SPACED = r"""'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+"""
_TWO_SPACES = re.compile(r"\s\s")
#: White space by the vocabulary's split, so long that the look-ahead in SPLIT would run out of stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
SEPARATOR_ID = 0

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
          "sequence_id bigint, offset bigint, sequence_tokens bigint, open boolean, task int")


@lru_cache(maxsize=2)
def _encoders(path: str, end_of_text: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks,
                                   special_tokens={end_of_text: max(ranks.values()) + 1})
                 for name, pattern in (("exact", SPLIT), ("single", SPLIT_SINGLE_SPACED)))


def _without_long_space(text: str, end_of_text: str) -> Iterator[str]:
    """``text`` cut around long white space, at places where its split begins a new word anyway.

    The last character before a word stays with the word.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or text.startswith(end_of_text, run.end())
        yield text[at:run.start()]
        at = run.end() if ends else run.end() - 1
        yield text[run.start():at]
    yield text[at:]


def token_ids(text: str, vocabulary: str, end_of_text: str = "<|endoftext|>") -> np.ndarray:
    """Ids of a text by the ranks in the file ``vocabulary``; the end-of-text string is one id."""
    exact, single = _encoders(vocabulary, end_of_text)
    ids = []
    for part in _without_long_space(text, end_of_text):
        encoder = exact if _TWO_SPACES.search(part) and not part.isspace() else single
        ids += encoder.encode(part, allowed_special="all") if end_of_text in part else encoder.encode_ordinary(part)
    return np.array(ids, np.uint32)


class OpenWindows:
    """At most ``limit`` open windows of ``size`` tokens, sorted by the room left."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.windows, self.made = size, limit, [], 0

    def put(self, pieces: list, tokens: int) -> list:
        """Place pieces that belong together; return the windows that this closed."""
        at = bisect_left(self.windows, (tokens,))
        closed = []
        if at < len(self.windows):
            room, order, held = self.windows.pop(at)
        else:
            if len(self.windows) == self.limit:
                closed.append(self.windows.pop(0)[2])
            room, order, held = self.size, self.made, []
            self.made += 1
        held = held + pieces
        if room == tokens:
            closed.append(held)
        else:
            insort(self.windows, (room - tokens, order, held))
        return closed

    def rest(self) -> list:
        return [held for _, _, held in self.windows]


def _rows(windows: list, late: bool, number: int, still_open: bool, task: int) -> pa.RecordBatch:
    """A row for each piece; a window's id says which pass and task made it, and its number there."""
    columns: list[list] = [[] for _ in range(10)]
    for held in windows:
        offset, total = 0, sum(p[2] for p in held)
        for doc_id, start, length, doc_tokens, ids in held:
            for column, value in zip(columns, (doc_id, start, length, doc_tokens, ids,
                                               (2 * task + late) << 32 | number, offset, total, still_open, task)):
                column.append(value)
            offset += length
        number += 1
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, open_windows: int = 128,
                   tasks_together: int = 64) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    A document is its token ids and then id 0; a null text is empty, so id 0
    alone. Documents longer than a sequence are cut at multiples of ``size``.
    Repeated rows are packed as often as they come. Returns a row for each
    piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id``,
    ``offset`` in the sequence and ``sequence_tokens``. Other columns of
    ``docs`` are left out. ``vocabulary`` is the path of a rank file.

    The open windows of up to ``tasks_together`` tasks are merged by one task,
    so what one task merges doesn't grow with the corpus.
    """
    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        windows, number = OpenWindows(size, open_windows), 0
        for batch in batches:
            done = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", vocabulary), np.uint32(SEPARATOR_ID))
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    done += windows.put([(doc_id, start, len(piece), len(ids), piece.tobytes())], len(piece))
                if len(done) >= 1000:
                    yield _rows(done, False, number, False, task)
                    number, done = number + len(done), []
            yield _rows(done, False, number, False, task)
            number += len(done)
        yield _rows(windows.rest(), False, number, True, task)

    def merge(table: pa.Table) -> pa.Table:
        group = table.column("task")[0].as_py() // tasks_together
        left: dict[str, list] = {}
        for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            left.setdefault(row["sequence_id"], []).append(
                tuple(row[k] for k in ("doc_id", "start", "length", "doc_tokens", "ids")))
        windows, done = OpenWindows(size, len(left)), []
        pieces = sorted((p for held in left.values() for p in held), key=lambda p: -p[2])
        for piece in pieces:
            done += windows.put([piece], piece[2])
        return pa.Table.from_batches([_rows(done + windows.rest(), True, 0, False, group)])

    first = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(first_pass, PIECES), "packing")
    merged = first.where("open").groupBy(F.floor(F.col("task") / tasks_together)).applyInArrow(merge, PIECES)
    return first.where("NOT open").unionByName(merged).select(
        "doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "sequence_tokens")
