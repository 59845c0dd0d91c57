"""Near-duplicate documents by a join of parity sketches of their shingles.

The hashes of a document's shingles are dealt into cells by value, and each
cell keeps their exclusive or. A shingle that only one of two documents has
changes one cell, so the number of cells that differ is at most the size of
the symmetric difference. For documents of about one size, similarity bounds
that size by some d; with more than d cells, similar documents agree in a cell
whole. Documents that share a cell are candidates; a longer sketch of single
bits rules most of them out, and the sets themselves decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.groups import join_groups, labelled, whole_groups
from roadflow.llm.lookups import ASKS, CHUNK, answered, ask, chunked, joined, parts, received
from roadflow.llm.storage import stored
from roadflow.llm.text import mixed, run_hashes, sized, split_words
from roadflow.operators.joins import lookup_join

SETS, CELLS = 0, 1
#: A sketch has at least so many bits, and four for each shingle, as a power of two.
LEAST_BITS = 512
#: Bytes of text whose words are held at once, and documents whose cells are.
PIECE_BYTES, PIECE_SETS = 1 << 19, 256
_FOUND = "document bigint, doc_id bigint, n_shingles bigint, class_id bigint, cells binary, sketch binary"


def document_number(doc_id: str = "doc_id", text: str = "text") -> Column:
    """``doc_id``, or a number above 2**62 from the text where it is null."""
    own = F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col(doc_id).cast("bigint"), own)


@lru_cache(maxsize=8)
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Least set size of each band, the cells and spare cells of the sets that begin there, and a full cell's size.

    The larger of two similar sets lies in the band of the smaller or the next.
    Cells with fewer shingles than a full one say little. As many as there are
    spare cells may be left out; twice as many are spare as chance makes light.
    """
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    starts = np.array(starts)
    small = starts[1:] - 1
    differ = (100 - percent) * (small + small * 100 // percent) // (100 + percent)
    held = percent / (100 - percent)     # shingles in a cell, on average
    light = {full: np.exp(-held) * (1 + held * (full - 1)) for full in (1, 2)}
    full = 2 if light[2] < 0.05 else 1
    spare = np.where(differ > 0, np.ceil(differ * 2 * light[full]).astype(np.int64) + 1, 0)
    return starts[:-1], np.where(differ > 0, differ + 1 + spare, 0), spare, full


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``words`` words of each text, A-Z in lower case.

    A shorter text has its whole sequence as one run, and none without words.
    Only so many texts as fill a piece are split at a time, as their words take many times their size.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sets = []
    for piece in sized([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", PIECE_BYTES):
        found = split_words(piece.column(0), lower=True)
        codes = found.hashes()
        runs = run_hashes(codes, words)
        for at, n in zip(found.first, found.counts):
            if n >= words:
                sets.append(np.unique(runs[at:at + n - words + 1]))
            else:
                sets.append(run_hashes(codes[at:at + n], int(n)) ^ np.uint64(n) if n else np.zeros(0, np.uint64))
    return sets


def cell_hashes(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the cells that each set is looked up by, and the set of each."""
    starts, cells, spare, full = _bands(percent)
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    band = np.searchsorted(starts, sizes, side="right") - 1
    keys, owners = [], []
    for group in (band, band - 1):
        used = np.flatnonzero((group >= 0) & (sizes > 0))
        used = used[cells[group[used]] > 0]
        if not len(used):
            continue
        tokens = np.concatenate([sets[i] for i in used])
        number = cells[group[used]]
        offset = np.cumsum(number) - number
        # Hashes ascend within a set, and so do their cells.
        cell = ((tokens >> np.uint64(32)) * np.repeat(number, sizes[used]).astype(np.uint64)) >> np.uint64(32)
        cell = cell.astype(np.int64) + np.repeat(offset, sizes[used])
        begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        parity, held = np.zeros(number.sum(), np.uint64), np.bincount(cell, minlength=number.sum())
        parity[cell[begins]] = np.bitwise_xor.reduceat(tokens, begins)
        owner = np.repeat(np.arange(len(used)), number)
        place = np.arange(len(owner)) - offset[owner]
        light = held < full
        # Similar sets agree in more cells than they may leave out, unless too many are light.
        many = np.bincount(owner[light], minlength=len(used)) > spare[group[used]]
        taken = ~light | many[owner]
        salt = mixed((group[used][owner] << 40 | place).astype(np.uint64) + np.uint64(1))
        keys.append(mixed(parity ^ salt)[taken])
        owners.append(used[owner[taken]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def bit_sketch(tokens: np.ndarray) -> bytes:
    """Parity of the hashes that fall on each bit."""
    bits = max(LEAST_BITS, 1 << int(4 * len(tokens) - 1).bit_length())
    places = (mixed(tokens) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).tobytes()


def sketches_near(sketches: list[bytes], sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs (a, b) of sketches may belong to sets that meet the similarity.

    The bits that differ are at most the shingles that differ. Of sketches of
    two lengths the longer one is folded: its halves' exclusive or is the
    sketch of half the length.
    """
    near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    lengths = np.array([len(s) for s in sketches])
    common = np.minimum(lengths[a], lengths[b]) if len(a) else a
    for length in np.unique(common[near]):
        pairs = np.flatnonzero(near & (common == length))
        used, place = np.unique(np.concatenate([a[pairs], b[pairs]]), return_inverse=True)
        rows = np.empty((len(used), length), np.uint8)
        for row, i in enumerate(used):
            rows[row] = np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint8).reshape(-1, length), axis=0)
        rows = rows.view(np.uint64)
        step = max(1, (16 << 20) // int(length))
        for low in range(0, len(pairs), step):
            some = np.arange(low, min(low + step, len(pairs)))
            apart = np.bitwise_count(rows[place[some]] ^ rows[place[len(pairs) + some]]).sum(axis=1, dtype=np.int64)
            total = sizes[a[pairs[some]]] + sizes[b[pairs[some]]]
            near[pairs[some]] = apart * (100 + percent) <= (100 - percent) * total
    return near


def _answer(kind: int, keys: list[bytes], checks: list[bytes], counts: list[bytes]) -> list[bytes]:
    if kind == SETS:        # the smallest document with the same set
        (a, ends), (b, _), (ids, _) = joined(keys, np.uint64), joined(checks, np.uint64), joined(counts, np.int64)
        order = np.lexsort((b, a))
        begins = np.flatnonzero(np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])))
        least = np.empty_like(ids)
        least[order] = np.repeat(np.minimum.reduceat(ids[order], begins), np.diff(np.append(begins, len(order))))
        return [part.tobytes() for part in np.split(least, ends[:-1])]
    (tags, ends), (shared, _) = joined(keys, np.uint32), joined(checks, bool)
    _, which, sizes = np.unique(tags, return_inverse=True, return_counts=True)
    again = (sizes > 1) | (np.bincount(which, weights=shared) > 0)
    return [np.packbits(part).tobytes() for part in np.split(again[which], ends[:-1])]


class _Chunk:
    """Shingle sets of a chunk of documents; equal sets are told apart by their first document only."""

    def __init__(self, table: pa.Table, words: int, percent: int):
        self.sets = shingle_sets(table.column("text"), words)
        self.ids = table.column("document").to_numpy()
        sums = [np.array([mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in self.sets], np.uint64)
                for salt in (0x1D8E4E27C47D124F, 0xEB44ACCAB455D165)]
        # Documents without shingles are like no other.
        empty = np.array([not len(s) for s in self.sets])
        sums[0][empty], sums[1][empty] = mixed(self.ids[empty].astype(np.uint64)), 0
        order = np.lexsort((self.ids, *sums))
        new = np.append(True, (sums[0][order][1:] != sums[0][order][:-1]) | (sums[1][order][1:] != sums[1][order][:-1]))
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.first = order[new]
        self.keys, self.checks = sums[0][self.first], sums[1][self.first]
        pieces = [(low, *cell_hashes([self.sets[i] for i in self.first[low:low + PIECE_SETS]], percent))
                  for low in range(0, len(self.first), PIECE_SETS)]
        self.owner = np.concatenate([low + owner for low, _, owner in pieces])
        self.cells, self.cell = np.unique(np.concatenate([cells for _, cells, _ in pieces]), return_inverse=True)

    def shared_cells(self) -> np.ndarray:
        return np.bincount(self.cell, minlength=len(self.cells)) > 1


def candidate_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row for each document with its class, the smallest document that has the same shingles.

    The first document of a class also gets its cells that others share and its
    sketch, if there is such a cell.
    """
    chunks, buckets = parts(docs)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", document_number().alias("document"))
    grouped = chunked(rows, chunks).groupBy(CHUNK)

    def questions(table: pa.Table) -> pa.Table:
        chunk, number = _Chunk(table, words, percent), table.column(CHUNK)[0].as_py()
        return pa.concat_tables([
            ask(number, SETS, buckets, chunk.keys, chunk.keys, chunk.checks, chunk.ids[chunk.first]),
            ask(number, CELLS, buckets, chunk.cells, chunk.cells.astype(np.uint32), chunk.shared_cells(),
                np.zeros((len(chunk.cells), 0), np.uint8))])

    def found(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, words, percent)
        classes = received(answers, SETS, buckets, chunk.keys, np.int64)
        shared = received(answers, CELLS, buckets, chunk.cells, bool)[chunk.cell]
        order = np.argsort(chunk.owner[shared], kind="stable")
        cells = np.split(chunk.cells[chunk.cell[shared]][order],
                         np.searchsorted(chunk.owner[shared][order], np.arange(1, len(chunk.first))))
        extra = [[None] * table.num_rows for _ in range(2)]
        for i, (row, own) in enumerate(zip(chunk.first, cells)):
            if len(own) and classes[i] == chunk.ids[row]:
                extra[0][row], extra[1][row] = own.tobytes(), bit_sketch(chunk.sets[row])
        return pa.Table.from_arrays(
            [table.column("document"), table.column("doc_id"), pa.array([len(s) for s in chunk.sets], pa.int64()),
             pa.array(classes[chunk.which]), *(pa.array(c, pa.binary()) for c in extra)],
            names=[field.split()[0] for field in _FOUND.split(", ")])

    answers = answered(grouped.applyInArrow(questions, ASKS), _answer)
    return grouped.cogroup(answers.groupBy(CHUNK)).applyInArrow(found, _FOUND)


def _cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, ends = joined(batch.column(1).to_pylist(), np.int64)
        owner = np.repeat(batch.column(0).to_numpy(), np.diff(np.append(0, ends)))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(owner)], names=["cell", "class_id"])


def _near_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of classes that their sketches don't rule out."""
    @F.arrow_udf("boolean")
    def near(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for a, b, n_a, n_b in columns:
            at = np.arange(len(a))
            yield pa.array(sketches_near(a.to_pylist() + b.to_pylist(), np.append(n_a.to_numpy(), n_b.to_numpy()),
                                         at, at + len(a), percent))

    sides = [sets.select(F.col("class_id").alias(k), F.col("sketch").alias(f"of_{k}"),
                         F.col("n_shingles").alias(f"n_{k}")) for k in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b").where(near("of_a", "of_b", "n_a", "n_b")).select("a", "b"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of documents whose shingle sets meet the similarity."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                             names=["document", "shingles"])

    @F.arrow_udf("boolean")
    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in columns:
            out = []
            for x, y in zip(a, b):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.array(out, pa.bool_())

    pairs = stored(pairs, "pairs")
    needed = stored(pairs.select(F.col("a").alias("document")).union(pairs.select("b")).distinct(), "needed")
    texts = lookup_join(docs.select(document_number().alias("document"), "text"), needed, "document", "left_semi")
    found = stored(texts.mapInArrow(sets, "document bigint, shingles binary"), "shingles")
    sides = [found.select(F.col("document").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(similar("of_a", "of_b")).select("a", "b").distinct()


def _close_pairs(percent: int):
    """Pairs from different components that share a cell and whose sketches don't rule them out."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["cell"]):
            ids, component, n = (table.column(c).to_numpy() for c in ("class_id", "component", "n_shingles"))
            sketches = table.column("sketch").to_pylist()
            stop = np.repeat(np.append(begins[1:], len(ids)), np.diff(np.append(begins, len(ids))))
            at, step = np.arange(len(ids)), 1
            while len(at := at[at + step < stop[at]]):
                a = at[component[at] != component[at + step]]
                a = a[sketches_near(sketches, n, a, a + step, percent)]
                if len(a):
                    found = np.sort(np.stack([ids[a], ids[a + step]]), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])
                step += 1

    return pairs


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that similar texts connect.

    A document's set are its distinct runs of ``words`` words; two documents
    are linked if their sets' intersection is at least ``percent`` % of their
    union. Texts without words (or null) are linked with nothing. Returns a row
    for each document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id that links reach) and ``document``, ``component``: the same with a
    number in place of a null id (``component_id`` is null if all ids are).
    Rows with equal doc_id count as one document. Other columns are left out.

    No link between different texts is lost, though not all pairs of a group
    are compared: first each text is compared with one other text that shares
    most cells with it; then groups that share cells meet until no more of them
    join; last, those pairs that share a cell and are not connected yet.
    """
    found = stored(candidate_sets(docs, words, percent), "shingle-sets")
    sets = found.where("cells IS NOT NULL").select("class_id", "n_shingles", "sketch", "cells")
    cells = stored(sets.select("class_id", "cells").mapInArrow(_cell_rows, "cell bigint, class_id bigint"), "cells")

    leaders = cells.groupBy("cell").agg(F.min("class_id").alias("b"), F.max("class_id").alias("last")).where("b < last")
    first = (cells.join(leaders, "cell").where("class_id > b").groupBy(F.col("class_id").alias("a"), "b").count()
             .groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b")))

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(similar_pairs(_near_pairs(pairs, sets, percent), docs, words, percent), "similar")

    links, groups = join_groups(cells.select(F.col("cell").alias("shared"), "class_id"), linked(first), linked)

    rows = stored(labelled(cells, groups), "labelled")
    split = rows.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_cells = rows.join(split.select("cell"), "cell").join(sets.select("class_id", "n_shingles", "sketch"), "class_id")
    close = (open_cells.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_close_pairs(percent), "a bigint, b bigint").distinct())
    more = similar_pairs(close, docs, words, percent)
    groups = connected_components(links.unionByName(more))

    unknown = F.lit(1 << 62)
    component = F.coalesce("component", "class_id")
    return found.join(groups, found["class_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.when(component < unknown, component).alias("component_id"), "document",
        component.alias("component"))
