"""Questions about hashed keys, from groups of documents to all others.

Documents are dealt into chunks. A chunk asks about each of its distinct keys
once, however often it holds the key, so a key that a third of all documents
share is asked about once per chunk. The questions are dealt by key into
buckets, and the answers return in the order asked, without the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = "_chunk"
ASKS = "_chunk int, kind int, bucket int, keys binary, checks binary, counts binary"
ANSWERS = "_chunk int, kind int, bucket int, answers binary"
_ASK_SCHEMA = pa.schema([(CHUNK, pa.int32()), ("kind", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()),
                         ("checks", pa.binary()), ("counts", pa.binary())])
_ANSWER_SCHEMA = pa.schema([(CHUNK, pa.int32()), ("kind", pa.int32()), ("bucket", pa.int32()),
                            ("answers", pa.binary())])
#: Kind of a row that only passes through a bucket on its way back to its chunk.
CARRIED = -1


def parts(df: DataFrame, chunks_each: int = 4) -> tuple[int, int]:
    """How many chunks and buckets: ``chunks_each`` chunks for every shuffle partition.

    Every chunk sends a row to every bucket, so more chunks mean fewer buckets.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks_each * partitions, max(1, 2 * partitions // chunks_each)


def chunked(docs: DataFrame, chunks: int) -> DataFrame:
    """``docs`` with a chunk number that follows from doc_id and text."""
    return docs.withColumn(CHUNK, F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the keys of each bucket that has any."""
    bucket = ((keys >> np.uint64(34)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in range(buckets):
        if bounds[b] < bounds[b + 1]:
            yield b, order[bounds[b]:bounds[b + 1]]


def packed_counts(counts: np.ndarray) -> bytes:
    """A byte for each count, which is 255 for larger ones; those follow in full."""
    small = np.minimum(counts, 255).astype(np.uint8)
    return small.tobytes() + counts[small == 255].astype(np.int64).tobytes()


def unpacked_counts(parts: list[bytes], ends: np.ndarray) -> np.ndarray:
    """The counts of all rows in one; ``ends`` says where each row's end."""
    out = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    for part, end, n in zip(parts, ends, np.diff(ends, prepend=0)):
        counts = out[end - n:end]
        counts[:] = np.frombuffer(part, np.uint8, n)
        counts[counts == 255] = np.frombuffer(part[n:], np.int64)
    return out


def ask(chunk: int, kind: int, buckets: int, keys: np.ndarray, sent: np.ndarray, checks: np.ndarray,
        counts: np.ndarray, pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.Table:
    """Rows that ask about ``keys``; ``sent``, ``checks`` and ``counts`` go to the bucket, place by place.

    ``pack`` turns a bucket's counts into bytes.
    """
    dealt = list(_dealt(keys, buckets))
    return pa.Table.from_arrays(
        [pa.array([chunk] * len(dealt), pa.int32()), pa.array([kind] * len(dealt), pa.int32()),
         pa.array([b for b, _ in dealt], pa.int32()),
         *(pa.array([x[at].tobytes() for _, at in dealt], pa.binary()) for x in (sent, checks)),
         pa.array([pack(counts[at]) for _, at in dealt], pa.binary())],
        schema=_ASK_SCHEMA)


def carry(chunk: int, content: bytes) -> pa.Table:
    """A row that comes back to the chunk as it is."""
    return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(
        (chunk, CARRIED, chunk, content, b"", b""), _ASK_SCHEMA)], schema=_ASK_SCHEMA)


def answered(asks: DataFrame, answer: Callable[[int, list[bytes], list[bytes], list[bytes]], list[bytes]]) -> DataFrame:
    """Let ``answer(kind, keys, checks, counts)`` see all rows of one kind in a bucket, and send its results back."""
    def reply(table: pa.Table) -> pa.Table:
        kinds, out = table.column("kind").to_numpy(), []
        for kind in np.unique(kinds):
            rows = table.filter(pa.array(kinds == kind))
            keys, checks, counts = (rows.column(c).to_pylist() for c in ("keys", "checks", "counts"))
            found = keys if kind == CARRIED else answer(int(kind), keys, checks, counts)
            out.append(pa.Table.from_arrays([rows.column(CHUNK), rows.column("kind"), rows.column("bucket"),
                                             pa.array(found, pa.binary())], schema=_ANSWER_SCHEMA))
        return pa.concat_tables(out)

    return asks.groupBy("bucket").applyInArrow(reply, ANSWERS)


def received(answers: pa.Table, kind: int, buckets: int, keys: np.ndarray, dtype) -> np.ndarray:
    """The answers to what ``ask`` asked about ``keys``, in their order."""
    rows = answers.filter(pa.array(answers.column("kind").to_numpy() == kind))
    by_bucket = dict(zip(rows.column("bucket").to_pylist(), rows.column("answers")))
    out = np.zeros(len(keys), dtype)
    for b, at in _dealt(keys, buckets):
        data = np.frombuffer(by_bucket[b].as_py(), np.uint8 if dtype is bool else dtype)
        out[at] = np.unpackbits(data)[:len(at)] if dtype is bool else data
    return out


def carried(answers: pa.Table) -> bytes:
    rows = answers.filter(pa.array(answers.column("kind").to_numpy() == CARRIED))
    return rows.column("answers")[0].as_py() if rows.num_rows else b""


def joined(parts: list[bytes], dtype) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows in one, and where each ends."""
    return np.frombuffer(b"".join(parts), dtype), np.cumsum([len(p) // np.dtype(dtype).itemsize for p in parts])
