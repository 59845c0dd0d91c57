"""Sums along a linked list whose elements lie scattered over the cluster.

Each round takes out elements that no neighbour of theirs leaves with, about a
third of all, and links their neighbours to each other. What is left fits in a
task after a number of rounds that grows with the logarithm of the list. Then
the elements return in reverse order, each with the sum at the next one plus
its own share. In all some three rows are moved for each element of the list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import stored

#: A list of so many elements is summed in one task.
SHORT = 1 << 14


def _short_sums(weights: list[str]):
    """Sums of a short list, by jumps that double in length."""
    def sums(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        after = table.column("next").fill_null(-1).to_numpy()[order]
        jump = np.where(after < 0, len(ids), np.searchsorted(ids[order], after))
        jump = np.append(jump, len(ids))
        found = [np.append(table.column(w).to_numpy()[order], 0) for w in weights]
        while (jump < len(ids)).any():
            found = [f + f[jump] * (jump < len(ids)) for f in found]
            jump = jump[jump]
        return pa.table([ids[order], *(f[:-1] for f in found)], names=["id", *weights])

    return sums


def sums_to_end(elements: DataFrame, weights: list[str]) -> DataFrame:
    """``id`` and, for each weight, its sum over the element and all that follow.

    ``elements`` (id, prev, next: non-negative bigint, and the ``weights``, bigint) form
    one list; ``prev`` of the first and ``next`` of the last are null.
    """
    rows = stored(elements.select("id", "prev", "next", *weights), "list")
    removed = []
    while rows.count() > SHORT:
        order = [F.xxhash64(F.lit(len(removed)), c) for c in ("id", "prev", "next")]
        leaves = F.col("prev").isNotNull() & F.col("next").isNotNull() & (order[0] < F.least(order[1], order[2]))
        gone, kept = rows.where(leaves), rows.where(~leaves)
        none = F.lit(None).cast("bigint")
        changes = gone.select(F.inline(F.array(
            F.struct(F.col("prev").alias("id"), none.alias("new_prev"), F.col("next").alias("new_next"), *weights),
            F.struct(F.col("next").alias("id"), F.col("prev").alias("new_prev"), none.alias("new_next"),
                     *(F.lit(0).cast("bigint").alias(w) for w in weights)))))
        both = kept.unionByName(changes, allowMissingColumns=True)
        removed.append(gone.select("id", "next", *weights))
        rows = stored(both.groupBy("id").agg(
            F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"),
            F.coalesce(F.max("new_next"), F.max("next")).alias("next"), *(F.sum(w).alias(w) for w in weights)), "list")

    schema = ", ".join(f"{c} bigint" for c in ("id", *weights))
    sums = stored(rows.groupBy().applyInArrow(_short_sums(weights), schema), "sums")
    for gone in reversed(removed):
        later = sums.select(F.col("id").alias("next"), *(F.col(w).alias(f"later_{w}") for w in weights))
        sums = sums.unionByName(stored(gone.join(later, "next").select(
            "id", *((F.col(w) + F.col(f"later_{w}")).alias(w) for w in weights)), "sums"))
    return sums
