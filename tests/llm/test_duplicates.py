"""Similar documents and repeated passages against brute force."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import lsh_forest, similar
from roadflow.llm.components import connected_components
from roadflow.llm.lsh_forest import near_duplicates
from roadflow.llm.passages import without_repeated_passages
from roadflow.llm.similar import link_similar
from tests.llm.texts import documents, odd_texts, words


def shingles(text, n):
    w = words(text, lower=True)
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


def expected_components(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in combinations(zip([i for i, _ in rows], sets), 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return sorted((i, len(s), root(i)) for (i, _), s in zip(rows, sets))


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80), (2, 60)])
def test_components_match_all_pairs(spark, n, percent):
    rows = odd_texts()
    got = link_similar(documents(spark, rows), words=n, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected_components(rows, n, percent)


@pytest.mark.parametrize("n,percent,crowded", [(5, 85, 512), (4, 80, 3)])
def test_forest_matches_all_pairs(spark, monkeypatch, n, percent, crowded):
    monkeypatch.setattr(lsh_forest, "CROWDED", crowded)
    rows = odd_texts(11)
    got = near_duplicates(documents(spark, rows), words=n, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected_components(rows, n, percent)


def test_forest_without_ids_or_rows(spark):
    text = " ".join(f"n{k}" for k in range(60))
    got = near_duplicates(documents(spark, [(None, text), (3, text), (None, "alone here"), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, -1), (-1, 3), (3, 3)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_chain_of_near_copies_is_one_group(spark):
    # Each text shares most words with the next, the first and last share few.
    rows = [(i, " ".join(f"t{k}" for k in range(8 * i, 8 * i + 150))) for i in range(30)]
    got = link_similar(documents(spark, rows), words=4, percent=85).collect()
    assert {r.component_id for r in got} == {0}


def test_null_ids_and_empty_table(spark):
    text = " ".join(f"n{k}" for k in range(60))
    got = link_similar(documents(spark, [(None, text), (3, text), (None, "alone here now ok fine"), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, -1), (-1, 3), (3, 3)]
    assert link_similar(documents(spark, [])).count() == 0
    assert without_repeated_passages(documents(spark, [])).count() == 0


def test_words_of_few_texts_are_held_at_once(monkeypatch):
    texts = pa.array([f"one two three four five {i} " * 5 for i in range(200)] + [None, "short"])
    whole, held, split = similar.shingle_sets(texts, 5), [], similar.split_words

    def watched(piece, lower):
        held.append(len(piece))
        return split(piece, lower)

    monkeypatch.setattr(similar, "PIECE_BYTES", 1000)
    monkeypatch.setattr(similar, "split_words", watched)
    pieces = similar.shingle_sets(texts, 5)
    assert max(held) < 12 and sum(held) == len(texts)
    assert len(pieces) == len(whole) and all(np.array_equal(a, b) for a, b in zip(pieces, whole))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


@pytest.mark.parametrize("window", [7, 13])
def test_cut_words_match_all_windows(spark, window):
    rows = odd_texts()
    first = {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        w = words(t)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    expected = []
    for i, t in rows:
        w = words(t)
        drop = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                drop[k:k + window] = [True] * window
        expected.append((i, len(w), sum(drop), [x for x, d in zip(w, drop) if not d]))
    docs = documents(spark, rows).selectExpr("*", "'clash' AS n_words")
    got = without_repeated_passages(docs, window=window)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in got.collect()) == sorted(expected)
    assert sum(e[2] for e in expected) > 500
