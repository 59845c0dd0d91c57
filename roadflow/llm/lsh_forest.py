"""Near-duplicate documents by a forest of sorted MinHash signatures.

Every tree orders the documents by a signature of its own. Documents that are
much alike agree in the first values of some tree, so they share a region of
its order. A document is first compared with the first one of the smallest
region that it shares: the neighbour with the longest common prefix. When that
joins no more groups, regions that still hold several groups are compared in
full. A region begins at three common values; where it is crowded, it is split
by further values. The whole shingle sets decide on every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.groups import join_groups, labelled, whole_groups
from roadflow.llm.similar import bit_sketch, document_number, shingle_sets, similar_pairs, sketches_near
from roadflow.llm.storage import stored
from roadflow.llm.text import mixed, sized

TREES = 20
LEAST_DEPTH, DEPTH = 3, 6
#: A region with more documents is split by one more value, and compared block by block at the full depth.
CROWDED = 512
_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles hashed at once, so that the arrays stay in the processor's cache.
CACHED = 1 << 14
REGIONS = [f"region_{d}" for d in range(LEAST_DEPTH, DEPTH + 1)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Least values of the sets under each of the forest's hash functions, 32 bits each; sets are not empty."""
    out = np.empty((len(sets), len(_FACTORS)), np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    low = 0
    while low < len(sets):
        high = max(int(np.searchsorted(ends, (ends[low - 1] if low else 0) + CACHED, side="right")), low + 1)
        tokens = np.concatenate(sets[low:high])
        begins = np.append(0, ends[low:high - 1] - (ends[low - 1] if low else 0))
        for k, factor in enumerate(_FACTORS):
            out[low:high, k] = np.minimum.reduceat(tokens * factor, begins) >> np.uint64(32)
        low = high
    return out


def _signed(words: int):
    """Set size, fingerprint, signature and parity sketch of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches, "text"):
            sets = shingle_sets(batch.column(2), words)
            some = [i for i, s in enumerate(sets) if len(s)]
            found = [None] * len(sets)
            for i, row in zip(some, signatures([sets[i] for i in some])):
                found[i] = row.tobytes()
            prints = [pa.array(np.array([mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64)
                               .view(np.int64)) for salt in (0x6A09E667F3BCC908, 0x3C6EF372FE94F82B)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(s) for s in sets], pa.int64()), *prints, pa.array(found, pa.binary()),
                 pa.array([bit_sketch(s) if len(s) else None for s in sets], pa.binary())],
                names=["document", "doc_id", "n_shingles", "print_a", "print_b", "signature", "sketch"])

    return rows


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document and tree, a hash of the first values for every depth."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, TREES, DEPTH)
        prefix = np.broadcast_to(np.arange(TREES, dtype=np.uint64), values.shape[:2])
        columns = []
        for d in range(DEPTH):
            prefix = mixed(prefix * np.uint64(0x9E3779B97F4A7C15) + values[:, :, d] + np.uint64(1))
            columns.append(pa.array(prefix.ravel().view(np.int64)))
        owner = np.repeat(batch.column(0).to_numpy(), TREES)
        yield pa.RecordBatch.from_arrays([*columns[LEAST_DEPTH - 1:], pa.array(owner)], names=[*REGIONS, "class_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of shared regions with the first document of the smallest region they share, and its depth.

    A region's first row has none. A row alone at the edge of a task's share of
    the order stays, as the next task may hold its neighbour.
    """
    pending, first = None, True

    def rows(table: pa.Table, begins: np.ndarray, edges: tuple[bool, bool]) -> pa.RecordBatch:
        ids, n = table.column("class_id").to_numpy(), table.num_rows
        leader, depth = np.full(n, -1), np.zeros(n, np.int64)
        for d, region in enumerate(REGIONS, LEAST_DEPTH):
            column = table.column(region).to_numpy()
            new = np.append(True, column[1:] != column[:-1])
            start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            leader = np.where(new, leader, ids[start])
            depth = np.where(new, depth, d)
        sizes = np.diff(np.append(begins, n))
        kept = sizes > 1
        kept[:1] |= edges[0]
        kept[-1:] |= edges[1]
        kept = np.repeat(kept, sizes)
        out = table.append_column("leader", pa.array(leader, mask=leader == -1)).append_column("shared", pa.array(depth))
        return out.filter(pa.array(kept)).combine_chunks()

    for found in whole_groups(batches, REGIONS[:1]):
        if pending:
            yield from rows(*pending, (first, False)).to_batches()
            first = False
        pending = found
    if pending:
        yield from rows(*pending, (first, True)).to_batches()


def _least_agreement(percent: int) -> int:
    """Signature values that similar sets share at least, but for a chance of about one in a billion."""
    n, p = len(_FACTORS), percent / 100
    return floor(n * p - 6 * sqrt(n * p * (1 - p)))


def _bytes(signature: str = "signature"):
    """The lowest byte of each value, enough to compare two signatures."""
    @F.arrow_udf("binary")
    def low_bytes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([np.frombuffer(s, np.uint8)[::4].tobytes() for s in column.to_pylist()], pa.binary())

    return low_bytes(signature)


def _compared(percent: int):
    """Pairs of one group's documents from different components that may be similar.

    Signatures rule most pairs out; parity sketches, which bound the difference
    of two sets from below, also those a little under the wanted similarity.
    """
    least = _least_agreement(percent)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches, ["region", "block", "guests"]):
            ids, component = (table.column(c).to_numpy() for c in ("class_id", "component"))
            marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(ids), -1)
            sizes, sketches = table.column("n_shingles").to_numpy(), table.column("sketch").to_pylist()
            stop = np.repeat(np.append(begins[1:], len(ids)), np.diff(np.append(begins, len(ids))))
            at, step = np.arange(len(ids)), 1
            while len(at := at[at + step < stop[at]]):
                a = at[component[at] != component[at + step]]
                a = a[(marks[a] == marks[a + step]).sum(axis=1) >= least]
                a = a[sketches_near(sketches, sizes, a, a + step, percent)]
                found = np.sort(np.stack([ids[a], ids[a + step]]), axis=0)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])
                step += 1

    return pairs


def _likely(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose signatures may belong to similar sets."""
    @F.arrow_udf("boolean")
    def agree(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in columns:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(a), -1) for c in (a, b))
            yield pa.array((x == y).sum(axis=1) >= _least_agreement(percent))

    sides = [marks.select(F.col("class_id").alias(k), F.col("marks").alias(f"of_{k}")) for k in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(agree("of_a", "of_b")).select("a", "b")


def _open_pairs(rows: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that share a region and that signatures don't rule out.

    Of a crowded region at full depth, blocks of all rows meet blocks of the
    rows outside the region's largest component.
    """
    found = []
    for depth, region in enumerate(REGIONS, LEAST_DEPTH):
        held = rows.groupBy(region, "component").count()
        several = held.groupBy(region).agg(
            F.sum("count").alias("n"), F.max("count").alias("most"), F.count("*").alias("components"),
            F.max_by("component", F.struct("count", "component")).alias("main")).where("components > 1")
        rows = stored(rows.join(several, region), "regions").drop("components")
        here = F.lit(True) if depth == DEPTH else F.col("n") <= CROWDED
        found.append(rows.where(here).select(F.col(region).alias("region"), "class_id", "component", "n", "most", "main"))
        rows = rows.where(~here).drop("n", "most", "main")
        if depth == DEPTH or rows.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    blocks, guests = F.ceil(F.col("n") / CROWDED), F.ceil((F.col("n") - F.col("most")) / CROWDED)
    place = F.xxhash64("class_id")
    every = every.join(marks, "class_id")
    members = every.withColumns({"block": F.pmod(place, blocks), "guests": F.explode(F.sequence(F.lit(0), guests - 1))})
    visits = every.where("component <> main").withColumns(
        {"guests": F.pmod(place, guests), "block": F.explode(F.sequence(F.lit(0), blocks - 1))})
    key = ["region", "block", "guests"]
    columns = [F.col(c).cast("bigint").alias(c) for c in [*key, "class_id", "component", "n_shingles"]]
    columns += ["marks", "sketch"]
    # In a region of one block every row is there already.
    both = members.select(*columns).unionByName(visits.where(blocks > 1).select(*columns))
    return (both.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_compared(percent), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that similar texts connect.

    A document's set are its distinct runs of ``words`` words, A-Z in lower
    case (all words, if fewer); two documents are linked if their sets'
    intersection is at least ``percent`` % of their union. Texts without words
    (or null) are linked with nothing. Returns a row for each document:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id that links
    reach; null if all ids are) and ``component``, the same with a number from
    the text in place of a null id. Other columns are left out. ``doc_id``
    should tell texts apart: rows with one id and different texts are grouped
    each by its own text.

    Links are exact, but candidates are found by chance: at 85 % a pair in no
    crowded region is missed about once in 200 million, in the most crowded
    ones once in 13,000, if nothing else connects it.
    """
    rows = docs.select(document_number().alias("document"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(rows.mapInArrow(_signed(words), "document bigint, doc_id bigint, n_shingles bigint, print_a bigint, "
                                                    "print_b bigint, signature binary, sketch binary"), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("print_a", "print_b", "n_shingles")
               .agg(F.min("document").alias("class_id")))
    found = stored(signed.drop("signature", "sketch").join(classes, ["print_a", "print_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", "document", F.coalesce("class_id", "document").alias("class_id")), "classes")
    firsts = signed.join(classes.select(F.col("class_id").alias("document"), "print_a", "print_b"),
                         ["document", "print_a", "print_b"], "left_semi").dropDuplicates(["document"])
    firsts = stored(firsts.select(F.col("document").alias("class_id"), "n_shingles", "signature", "sketch"), "firsts")
    marks = firsts.select("class_id", "n_shingles", "sketch", _bytes().alias("marks"))

    forest = firsts.select("class_id", "signature").mapInArrow(_tree_rows, ", ".join(f"{c} bigint" for c in [*REGIONS, "class_id"]))
    forest = stored(forest.repartitionByRange(*REGIONS, "class_id").sortWithinPartitions(*REGIONS, "class_id").mapInArrow(
        _neighbours, ", ".join(f"{c} bigint" for c in [*REGIONS, "class_id", "leader", "shared"])), "forest")

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(similar_pairs(pairs, docs, words, percent), "similar")

    nearest = (forest.where("leader IS NOT NULL").groupBy(F.col("class_id").alias("a"), F.col("leader").alias("b"))
               .agg(F.sum("shared").alias("shared")).groupBy("a")
               .agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b")))
    regions = forest.select(*REGIONS, "class_id")
    links, groups = join_groups(regions.select(F.col(REGIONS[0]).alias("shared"), "class_id"), linked(
        _likely(nearest, marks, percent)), lambda pairs: linked(_likely(pairs, marks, percent)))
    more = linked(_open_pairs(labelled(regions, groups), marks, percent))
    groups = connected_components(links.unionByName(more))

    unknown = F.lit(1 << 62)
    component = F.coalesce("component", "class_id")
    return found.join(groups, found["class_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.when(component < unknown, component).alias("component_id"), component.alias("component"))
