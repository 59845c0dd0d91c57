"""Steps that similarity joins share: reading whole groups of sorted rows, and joining groups of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import connected_components
from roadflow.llm.storage import stored


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches cut between groups of equal keys, with the places where groups begin."""
    held = []

    def cut(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for k in keys:
            column = table.column(k).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        begins = cut(table)
        if not len(begins):
            continue
        same = held and all(held[-1].column(k)[-1] == table.column(k)[0] for k in keys)
        if same and len(begins) == 1:
            held.append(table)
            continue
        whole = pa.concat_tables([*held, table.slice(0, begins[-1])])
        if whole.num_rows:
            yield whole, cut(whole)
        held = [table.slice(begins[-1])]
    if held:
        whole = pa.concat_tables(held)
        yield whole, cut(whole)


def labelled(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``rows`` with the component of each class."""
    if groups is None:
        return rows.withColumn("component", F.col("class_id"))
    return (rows.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
            .withColumn("component", F.coalesce("component", "class_id")))


def join_groups(members: DataFrame, links: DataFrame,
                confirm: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame | None]:
    """Add links between groups of documents until none is found; returns all links and the groups.

    ``members`` (shared, class_id) says what documents may have in common. In
    each round one document of every group meets one of the group that leads
    most of what the first shares; ``confirm`` returns those of the pairs (a, b)
    that are links. Large groups of near copies come together so, without a
    comparison of all their pairs.
    """
    new, groups = links, None
    while not new.isEmpty():
        groups = stored(connected_components(links), "groups")
        rows = stored(labelled(members, groups), "labelled")
        leads = rows.groupBy("shared").agg(F.min(F.struct("component", "class_id")).alias("lead"),
                                           F.max("component").alias("last")).where("lead.component < last")
        pair = F.struct(F.col("class_id").alias("a"), F.col("lead.class_id").alias("b"))
        meetings = (rows.join(leads, "shared").where("component <> lead.component")
                    .groupBy("component", F.col("lead.component").alias("other"))
                    .agg(F.count("*").alias("often"), F.min(pair).alias("pair"))
                    .groupBy("component").agg(F.max_by("pair", F.struct("often", "other")).alias("pair")))
        new = confirm(meetings.select("pair.*"))
        links = links.unionByName(new)
    return links, groups
