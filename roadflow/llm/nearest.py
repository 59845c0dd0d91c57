"""Exact top-k search by inner product, as a join over Voronoi cells.

Queries are grouped by their nearest pivot. Summaries of the data's cells give
each group a score that all its answers reach; only vectors that can reach it
are sent to the group and compared there.

Bounds rule out little among vectors that are all far apart. So groups are put
together in a few columns of equally many queries, and a vector goes once to each
column that needs it, however many groups there do. Each column meets the vectors
in slices. A task holds one slice and one column's queries, both of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.storage import stored

#: Numbers in the vectors that a task holds, of queries and of others each.
HELD = 1 << 23
BLOCK = 8192
_FOUND = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("row", pa.int64()),
                    ("score", pa.float64())])


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The ``vector`` column as a matrix; shorter vectors end in zeros."""
    lists = batch.column(batch.schema.get_field_index("vector"))
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _nearest_pivot(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    square = (x ** 2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots ** 2).sum(1)
    cell = square.argmin(1)
    return cell, np.linalg.norm(x - pivots[cell], axis=1)


def _least_scores(q: np.ndarray, pivots: np.ndarray, others: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that at least ``k`` vectors other than itself reach.

    Every pivot is a vector of the data, with a known score; the ``others`` of
    a cell, which are no pivots, lie within the cell's radius.
    """
    exact = q @ pivots.T
    bound = np.hstack([exact, exact - np.linalg.norm(q, axis=1)[:, None] * radii])
    many = np.concatenate([np.ones(len(pivots)), others])
    order = np.argsort(-bound, axis=1)
    reached = np.cumsum(many[order], axis=1) >= k + 1     # one may be the query itself
    place = reached.argmax(1)
    rows = np.arange(len(q))
    return np.where(reached.any(1), bound[rows, order[rows, place]] - 1e-6, -np.inf)


def _reaching(x: np.ndarray, centres: np.ndarray, away: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Which vectors can reach the least score of which groups, whose queries are up to ``away`` from the centre."""
    # q.x = c.x + (q-c).x, and the second part is at most |q-c| |x|
    return x @ centres.T + np.linalg.norm(x, axis=1)[:, None] * away >= floor


def _best(q: np.ndarray, x: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which of the scored pairs (q, x) are among the ``k`` best of their q; equal scores go to the smaller x."""
    order = np.lexsort((x, -score, q))
    ordered = q[order]
    place = np.arange(len(q)) - np.searchsorted(ordered, ordered)
    return order[place < k]


def _grid(vectors: int, queries: int, width: int, tasks: int) -> tuple[int, int]:
    """Columns of queries and slices of vectors, so that as many vectors as queries are copied.

    There are at least ``tasks`` pairs of them, and more where a task would hold more than ``HELD`` numbers.
    """
    tasks = max(tasks, vectors * queries * (width / HELD) ** 2)
    columns = max(1, round((tasks * queries / vectors) ** 0.5))
    return columns, -int(-tasks // columns)


def nearest_by_product(vectors: DataFrame, is_query: str, k: int = 20, pivots: int = 64) -> DataFrame:
    """The ``k`` rows of largest inner product for each row that meets ``is_query``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of double); ``is_query`` is
    a condition on them. Every row but the query's own is a candidate. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to
    the smaller ``vec_id``; fewer rows if there are fewer candidates. Vectors
    that are null or hold null or non-finite components take no part; shorter
    vectors count as ending in zeros. Rows with equal ids are rows of their own.
    Products of integers are exact up to 2**53. Other columns are left out.

    ``pivots`` rows, drawn by hash, are all that goes to the driver, besides a
    summary of each of their cells.
    """
    sound = vectors.where("vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    rows = stored(sound.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"),
                               F.col("vector").cast("array<double>"), F.expr(is_query).alias("query")), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    drawn = rows.orderBy(F.xxhash64("row"), "row").limit(pivots).select("row", "vector").toArrow().to_batches()
    if not drawn:
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    centres = np.vstack([_matrix(b, width) for b in drawn])
    centre_rows = np.concatenate([b.column(0).to_numpy() for b in drawn])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
        for batch in batches:
            cell, away = _nearest_pivot(_matrix(batch, width), centres)
            # Equal pivots share one cell, so pivots are told by their row.
            other = ~np.isin(batch.column(0).to_numpy(), centre_rows)
            counts += np.bincount(cell[other], minlength=len(centres))
            np.maximum.at(radii, cell, away)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres), dtype=np.int32)), pa.array(counts),
                                          pa.array(radii)], names=["cell", "n", "radius"])

    summary = (rows.select("row", "vector").mapInArrow(cells, "cell int, n bigint, radius double").groupBy("cell")
               .agg(F.sum("n").alias("n"), F.max("radius").alias("radius")).orderBy("cell").toPandas())
    others, radii = summary["n"].to_numpy(), summary["radius"].to_numpy()

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            cell, away = _nearest_pivot(x, centres)
            least = _least_scores(x, centres, others, radii, k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away), pa.array(least)],
                                             names=[*batch.schema.names, "cell", "away", "least"])

    fields = "row bigint, vec_id bigint, vector array<double>"
    queries = stored(rows.where("query").select("row", "vec_id", "vector").mapInArrow(
        grouped, f"{fields}, cell int, away double, least double"), "grouped-queries")
    groups = (queries.groupBy("cell").agg(F.max("away").alias("away"), F.min("least").alias("least"),
                                          F.count("*").alias("n")).toPandas())      # a row for each pivot
    away, floor, held = np.zeros(len(centres)), np.full(len(centres), np.inf), np.zeros(len(centres), np.int64)
    away[groups["cell"]], floor[groups["cell"]], held[groups["cell"]] = groups["away"], groups["least"], groups["n"]
    asked = max(1, int(held.sum()))
    columns, slices = _grid(int(others.sum()) + len(centres), asked, width,
                            int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    # Groups follow each other through the columns, so a large one takes several.
    begins = np.cumsum(held) - held
    numbers = np.arange(columns)[:, None]
    shares = (numbers >= begins * columns // asked) & (numbers <= (begins + held) * columns // asked) & (held > 0)

    def needing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = _reaching(_matrix(batch, width), centres, away, floor) @ shares.T
            at, column = np.nonzero(needed)
            ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(needed)))])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(column.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "columns"])

    def drawn_share(seed: int):
        return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    place = F.get(F.lit(begins.tolist()), F.col("cell")) + drawn_share(1) * F.get(F.lit(held.tolist()), F.col("cell"))
    column, one_slice = F.floor(place * columns / asked), F.floor(drawn_share(2) * slices)
    left = (queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
            .select("row", "vec_id", "vector", "cell", "least", (column * slices + F.col("slice")).alias("part")))
    right = (rows.select("row", "vec_id", "vector").mapInArrow(needing, f"{fields}, columns array<int>")
             .withColumn("column", F.explode("columns"))
             .select("row", "vec_id", "vector", (F.col("column") * slices + one_slice).alias("part")))

    def solve(asking: pa.Table, data: pa.Table) -> pa.Table:
        if not asking.num_rows or not data.num_rows:
            return _FOUND.empty_table()
        data = data.sort_by([("vec_id", "ascending"), ("row", "ascending")])      # missing ids come last
        asking, data = (t.combine_chunks().to_batches()[0] for t in (asking, data))
        q, x = _matrix(asking, width), _matrix(data, width)
        q_row, x_row = asking.column(0).to_numpy(), data.column(0).to_numpy()
        cell, least = asking.column(3).to_numpy(), asking.column(4).to_numpy()
        out = []
        for c in np.unique(cell):
            reaching = np.flatnonzero(_reaching(x, centres[c:c + 1], away[c:c + 1], floor[c:c + 1])[:, 0])
            own = np.flatnonzero(cell == c)
            for some in np.array_split(own, -(-len(own) // 256)):
                found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
                for at in range(0, len(reaching), BLOCK):
                    near = reaching[at:at + BLOCK]
                    score = q[some] @ x[near].T
                    score[q_row[some, None] == x_row[near]] = -np.inf
                    bound = least[some]
                    if len(near) > k:
                        bound = np.maximum(bound, np.partition(score, len(near) - k, axis=1)[:, len(near) - k])
                    i, j = np.nonzero((score >= bound[:, None]) & (score > -np.inf))
                    found = [np.concatenate(p) for p in zip(found, (some[i], near[j], score[i, j]))]
                    best = _best(*found, k)
                    found = [p[best] for p in found]
                out.append(found)
        i, j, score = (np.concatenate(p) for p in zip(*out))
        return pa.Table.from_arrays([pa.array(q_row[i]), asking.column(1).take(pa.array(i)),
                                     data.column(1).take(pa.array(j)), pa.array(x_row[j]), pa.array(score)], schema=_FOUND)

    found = left.groupBy("part").cogroup(right.groupBy("part")).applyInArrow(
        solve, "query_row bigint, query_id bigint, vec_id bigint, row bigint, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
