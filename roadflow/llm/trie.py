"""The tree of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share a path from the root. An
Euler tour enters and leaves every node once, children between the two; summed
along the tour, the leaves and savings of a subtree are the difference between
entering and leaving its top. No step needs a task to see a whole subtree, or
all children of a node.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.ranking import sums_to_end
from roadflow.llm.storage import stored

KEY = ["depth", "key_a", "key_b"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each beginning of each conversation of ``turns`` (conv_id, turn, role, text).

    ``depth`` counts its turns, from 0; ``key_a`` and ``key_b`` are equal for
    equal beginnings of one depth, ``above_a`` and ``above_b`` are those of the
    beginning without the last turn. ``text_bytes`` is the length of the last
    text in UTF-8, and ``whole`` marks the conversation's full length.

    Turns go by ``turn`` (null first), those of one number in a fixed order
    that follows from role and text; repeated rows are turns of their own. A
    null role or text is empty. Rows with a null ``conv_id`` belong to no
    conversation and are left out. ``conversations`` (conv_id) names further
    conversations, for those without turns. One conversation's turns are put in
    order by one task, by hash, without their texts.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = stored(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(1).alias("kind"), "turn",
        F.xxhash64(*said).alias("hash_a"), F.xxhash64(F.lit("second"), *said).alias("hash_b"),
        F.octet_length(said[1]).cast("bigint").alias("text_bytes")), "turns")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")))
    rows = rows.unionByName(ids.distinct().withColumn("kind", F.lit(0)), allowMissingColumns=True)

    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "hash_a", "hash_b")
    own = {k: F.when(F.col("kind") == 1, F.xxhash64("depth", f"hash_{k}", "hash_a")).otherwise(F.lit(0).cast("bigint"))
           for k in "ab"}
    rows = rows.withColumns({"depth": F.row_number().over(order) - 1, "whole": F.lead("kind").over(order).isNull()})
    rows = rows.withColumns({f"own_{k}": own[k] for k in own})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"key_{k}": F.bit_xor(f"own_{k}").over(so_far) for k in own})
    return rows.select("conv_id", *KEY, *(F.col(f"key_{k}").bitwiseXOR(F.col(f"own_{k}")).alias(f"above_{k}") for k in own),
                       F.coalesce("text_bytes", F.lit(0).cast("bigint")).alias("text_bytes"), "whole")


def _family(nodes: DataFrame) -> DataFrame:
    """Each node with its parent, its neighbours among the parent's children, and its own children's ends.

    The children of a node are dealt into about as many shelves as the square
    root of all nodes: they are linked within a shelf, and then the shelves are.
    """
    shelves = max(1, isqrt(nodes.count()))
    shelf = ["depth", "above_a", "above_b", "shelf"]
    nodes = nodes.withColumn("shelf", F.pmod(F.xxhash64("node"), F.lit(shelves)))
    along = Window.partitionBy(*shelf[:3]).orderBy("shelf")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("above_a"),
                           F.col("key_b").alias("above_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    ends = stored(nodes.groupBy(*shelf).agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                            F.count("*").alias("held"))
                  .withColumns({"before": F.lag("last").over(along), "after": F.lead("first").over(along)})
                  .join(parents, shelf[:3], "left"), "shelves")
    children = ends.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.min_by("first", "shelf").alias("first_child"), F.max_by("last", "shelf").alias("last_child"),
        F.sum("held").alias("n_children"))
    within = Window.partitionBy(*shelf).orderBy("node")
    return (nodes.withColumns({"left": F.lag("node").over(within), "right": F.lead("node").over(within)})
            .join(ends.select(*shelf, "before", "after", "parent", "parent_conv_id"), shelf)
            .withColumns({"left": F.coalesce("left", "before"), "right": F.coalesce("right", "after")})
            .join(children, "node", "left").drop("before", "after", "shelf")
            .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))))


def prefix_tree(prefixes: DataFrame) -> DataFrame:
    """The tree of ``prefixes``, as ``conversation_prefixes`` returns them; one row for each distinct one.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id``
    that of the parent (null for the root), ``n_convs`` how many do. Over the
    subtree, its top included, ``n_leaves`` counts nodes without children and
    ``saved_bytes`` adds up the last texts' bytes that need no second copy, for
    every conversation but one. ``entered`` and ``left`` are the node's places
    in the tour. Without conversations there is no node.
    """
    nodes = stored(prefixes.groupBy(*KEY, "above_a", "above_b", "text_bytes")
                   .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    family = stored(_family(nodes), "family")

    def entering(c: str):
        return F.col(c) * 2

    def leaving(c: str):
        return F.col(c) * 2 + 1

    zero = F.lit(0).cast("bigint")
    arcs = family.select(F.inline(F.array(
        F.struct(entering("node").alias("id"), F.coalesce(leaving("left"), entering("parent")).alias("prev"),
                 F.coalesce(entering("first_child"), leaving("node")).alias("next"), F.lit(1).cast("bigint").alias("arcs"),
                 (F.col("n_children") == 0).cast("bigint").alias("leaves"),
                 ((F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved")),
        F.struct(leaving("node").alias("id"), F.coalesce(leaving("last_child"), entering("node")).alias("prev"),
                 F.coalesce(entering("right"), leaving("parent")).alias("next"), F.lit(1).cast("bigint").alias("arcs"),
                 zero.alias("leaves"), zero.alias("saved")))))
    sums = sums_to_end(arcs, ["arcs", "leaves", "saved"])
    enters = F.col("id") % 2 == 0
    totals = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        *(F.sum(F.when(enters, F.col(c)).otherwise(-F.col(c))).alias(name)
          for c, name in (("leaves", "n_leaves"), ("saved", "saved_bytes"))),
        *(F.max(F.when(enters == e, F.col("arcs"))).alias(name) for e, name in ((True, "to_end"), (False, "left_to_end"))))
    arcs_in_all = 2 * nodes.count()
    return family.drop("left", "right").join(totals, "node").select(
        "conv_id", *KEY, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        (F.lit(arcs_in_all) - F.col("to_end")).alias("entered"), (F.lit(arcs_in_all) - F.col("left_to_end")).alias("left"))
