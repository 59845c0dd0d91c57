"""The tree of conversation beginnings against one built in memory, and sums along a list."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from roadflow.llm import ranking
from roadflow.llm.queries import shared_beginnings
from roadflow.llm.trie import conversation_prefixes, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, depth string"


def made_up_conversations(rng, n=150):
    """Rows of conversations that often begin alike; some turns and texts are null."""
    rows = []
    for c in range(0, 3 * n, 3):
        at = rng.randrange(4)
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice(["hi", "yes é", None, "", "well then"]) if turn else ("hi" if at else "other")
            rows.append((c, turn if turn else None, ("user", "assistant", None)[turn % 3], text, "clash"))
    rows += [r for r in rows if r[0] in (30, 33)]      # every turn of two conversations twice
    return rows + [(None, 1, "user", "of no conversation", None)]


def expected_tree(rows, others):
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    for c in others:
        turns[c] += []
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in sorted(turns.items()):
        path = tuple(t[2:] for t in sorted(said))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        below = [out[p] for p in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        out[path] = (members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(below),
                     sum(b[5] for b in below) or 1, own + sum(b[6] for b in below),
                     hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
    return sorted(out.values(), key=str)


def test_tree_matches_one_in_memory(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SHORT", 50)
    rows = made_up_conversations(random.Random(2))
    others = [-5, 7, 8, 30, 4000]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in [*others, None]], "conv_id long")
    got = shared_beginnings(turns, ids).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected_tree(rows, others)
    got = prefix_tree(conversation_prefixes(turns)).collect()
    assert len({r.entered for r in got} | {r.left for r in got}) == 2 * len(got)
    assert all((r.left - r.entered == 1) == (r.n_children == 0) for r in got)


def test_without_conversations(spark):
    assert shared_beginnings(spark.createDataFrame([], TURNS)).count() == 0
    only = shared_beginnings(spark.createDataFrame([], TURNS), spark.range(3).select(F.col("id").alias("conv_id"))).collect()
    assert [tuple(r)[:7] for r in only] == [(0, 0, None, 3, 0, 1, 0)]
    assert only[0].ends_sha256 == hashlib.sha256(b"0,1,2").hexdigest()


def test_sums_along_a_scattered_list(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SHORT", 20)
    ids = list(range(0, 900, 3))
    random.Random(4).shuffle(ids)
    rows = list(zip(ids, [None, *ids], [*ids[1:], None], range(300), [1] * 300))
    found = ranking.sums_to_end(spark.createDataFrame(rows, "id long, prev long, next long, w long, one long"), ["w", "one"])
    got = {r.id: (r.w, r.one) for r in found.collect()}
    assert got == {x: (sum(range(k, 300)), 300 - k) for k, x in enumerate(ids)}
