"""Periodic runs against a comparison of every word with every later one."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from roadflow.llm.periodic import WaveletTree, collapse_runs, find_runs
from roadflow.llm.queries import periodic_run_digests
from roadflow.llm.text import mixed
from tests.llm.texts import documents, odd_texts, words


def all_runs(x, least=24):
    found = {}
    for q in range(1, len(x) // 3 + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_repeats(rng):
    """Pieces of repeated patterns, some of which repeat inside."""
    out = []
    for _ in range(rng.randrange(1, 5)):
        pattern = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 7, 8, 9, 16, 17, 30]))]
        if rng.random() < 0.4:
            pattern = [0] * rng.randrange(1, 20) + pattern
        out += [pattern[i % len(pattern)] for i in range(rng.randrange(1, 130))]
    return out


@pytest.mark.parametrize("least", [3, 6, 24])
def test_runs_match_all_comparisons(least):
    rng = random.Random(least)
    for _ in range(150):
        x = made_up_repeats(rng)
        got = find_runs(mixed(np.array(x, np.uint64) + np.uint64(7)), least)
        assert list(zip(*(c.tolist() for c in got))) == all_runs(x, least)


def test_range_successor():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 500, 300)
    tree = WaveletTree(values, 9)
    low = rng.integers(0, 300, 400)
    high, x = np.minimum(low + rng.integers(0, 60, 400), 300), rng.integers(0, 500, 400)
    want = [min((v for v in values[a:b].tolist() if v >= c), default=-1) for a, b, c in zip(low, high, x)]
    assert tree.successor(low, high, x, -1).tolist() == want


def odd_documents():
    rng = random.Random(3)
    rows = odd_texts()
    rows += [(1000 + k, " ".join(f"v{w}" for w in made_up_repeats(rng))) for k in range(60)]
    rows += [(2000, "a " * 50000), (2001, "ha\tha\n" * 11 + "ha ha"), (2002, "ha " * 23), (None, "bé c " * 20)]
    return rows


def test_collapsed_texts_and_digests(spark):
    rows = odd_documents()
    docs = documents(spark, rows).selectExpr("*", "'clash' AS runs")
    expected, digests = [], []
    for i, text in rows:
        w = words(text)
        # The two longest texts are one word over and over, and words that hardly repeat.
        runs = all_runs(w) if len(w) < 20000 else [(0, 50000, 1)] if w[0] == "a" else []
        drop = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = " ".join(x for k, x in enumerate(w) if k not in drop)
        expected.append((i or -1, len(w), runs, None if text is None else kept))
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        digests.append((i or -1, len(runs), *(x if x is not None else -1 for x in best),
                        best[1] * 1000 // best[2] if runs else -1,
                        hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
                        hashlib.sha256(kept.encode()).hexdigest()))
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "runs", "collapsed"]
    assert sorted(((r.doc_id or -1, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()),
                  key=str) == sorted(expected, key=str)
    assert sum(len(e[2]) for e in expected) > 50
    got = periodic_run_digests(docs).fillna(-1).collect()
    assert sorted((r.doc_id or -1, *r[1:]) for r in got) == sorted(digests)
    assert collapse_runs(documents(spark, [])).count() == 0
