"""Quality rules: statistics of a text, and an isolation forest over them.

A document that random splits of the statistics isolate after few steps is
unlike the bulk of the corpus. How unlike it may be is set from labelled
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import mixed, run_hashes, sized, span_hashes, split_words, text_bytes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = np.isin(np.arange(256) & 0xDF, np.arange(65, 91)) | (np.arange(256) > 127)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _text_counts(texts: pa.Array) -> list[np.ndarray]:
    """One array for each of ``COUNTS``."""
    words = split_words(texts)
    _, offsets = text_bytes(texts)
    data, n, owner = words.data, len(texts), words.owner

    def bytes_in(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    breaks = np.sort(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    lines, first_word = np.unique(np.searchsorted(breaks, words.starts, side="right") - 1, return_index=True)
    begins, stops = breaks[lines], np.append(breaks, len(data))[lines + 1]
    stops = stops - (data[stops - 1] == 10) if len(lines) else stops
    line_owner = owner[first_word]
    keys = span_hashes(data, begins, stops) ^ mixed(line_owner.astype(np.uint64))
    _, earliest = np.unique(keys, return_index=True)
    dup_lines = np.bincount(line_owner, minlength=n) - np.bincount(line_owner[earliest], minlength=n)

    repeated = np.zeros(len(owner), bool)
    at = np.flatnonzero(words.whole_runs(3))
    if len(at):
        keys = run_hashes(words.hashes(), 3)[at] ^ mixed(owner[at].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = at[order[np.append(same, False) | np.append(False, same)]]
        for k in range(3):
            repeated[again + k] = True
    return [words.counts, bytes_in(~_SPACE & _STARTS_CHAR), bytes_in(_SYMBOL), dup_lines,
            np.bincount(owner[repeated], minlength=n), bytes_in(~_SPACE & ~_LETTER), bytes_in(_CAPITAL)]


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules look at, over the whole ``text`` (null: all 0).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in runs of three that the text repeats;
    ``n_marks``, ASCII characters in words that are no letters; ``n_capitals``,
    letters A-Z. Columns of these names in ``docs`` are replaced.
    """
    kind = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"

    @F.arrow_udf(kind)
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            pieces = sized(iter([pa.RecordBatch.from_arrays([column], names=["text"])]), "text")
            parts = [np.stack(_text_counts(piece.column(0))) for piece in pieces]
            found = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
            yield pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=COUNTS)

    return (docs.withColumn("_counts", counted("text"))
            .withColumns({c: F.col(f"_counts.{c}") for c in COUNTS}).drop("_counts"))


def _features(counts: np.ndarray) -> np.ndarray:
    """Rates by word or character from the columns of ``COUNTS``."""
    words, chars = np.maximum(counts[:, 0], 1.0), np.maximum(counts[:, 1], 1.0)
    return np.column_stack([np.log1p(counts[:, 0]), counts[:, 1] / words, counts[:, 2] / chars,
                            counts[:, 3] / words, counts[:, 4] / words, counts[:, 5] / chars,
                            counts[:, 6] / chars])


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, a row each, stored level by level.

    ``lengths`` holds the path length for each place at the deepest level; a
    leaf higher up passes its rows on to the left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    lengths: np.ndarray
    usual: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Anomaly score of each row of counts, from 0 to 1; the usual is about 0.5 or less."""
        x = _features(counts.astype(float))
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, threshold, lengths in zip(self.feature, self.threshold, self.lengths):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += lengths[node - len(feature)]
        return 2.0 ** (-total / max(len(self.lengths), 1) / self.usual)


def _mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fit_isolation_forest(stats: DataFrame, trees: int = 100, rows_per_tree: int = 256,
                         seed: int = 7) -> IsolationForest:
    """Grow ``trees`` of random splits, each from ``rows_per_tree`` rows of ``stats``.

    About ``trees * rows_per_tree`` rows are drawn by a hash of their counts and
    ``doc_id`` and sent to the driver: a bound that holds at any corpus size.
    """
    wanted, n = trees * rows_per_tree, max(stats.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1 << 30)) / float(1 << 30)
    pool = stats.where(draw < min(1.0, wanted / n)).select(*COUNTS).orderBy(*COUNTS).toPandas().to_numpy(float)
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(rows_per_tree)))
    feature = np.zeros((trees, (1 << depth) - 1), np.int64)
    threshold = np.full(feature.shape, np.inf)
    lengths = np.zeros((trees, 1 << depth))
    x = _features(pool)

    def grow(tree: int, node: int, level: int, rows: np.ndarray) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if level == depth or not len(spread):
            for _ in range(depth - level):
                node = 2 * node + 1
            lengths[tree, node - feature.shape[1]] = level + _mean_path(len(rows))
            return
        f = rng.choice(spread)
        t = rng.uniform(rows[:, f].min(), rows[:, f].max())
        feature[tree, node], threshold[tree, node] = f, t
        above = rows[:, f] > t
        grow(tree, 2 * node + 1, level + 1, rows[~above])
        grow(tree, 2 * node + 2, level + 1, rows[above])

    for tree in range(trees if len(x) else 0):
        grow(tree, 0, 0, x[rng.choice(len(x), min(rows_per_tree, len(x)), replace=False)])
    return IsolationForest(feature, threshold, lengths, max(_mean_path(min(rows_per_tree, len(x))), 1.0))


def with_anomaly_score(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """``stats`` with ``anomaly``, the forest's score of each row."""
    shared = stats.sparkSession.sparkContext.broadcast(forest)

    @F.arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in columns:
            yield pa.array(shared.value.scores(np.column_stack([a.to_numpy(zero_copy_only=False) for a in arrays])))

    return stats.withColumn("anomaly", score(*COUNTS))


def anomaly_threshold(scored: DataFrame, labels: DataFrame, max_loss: float = 0.01, bins: int = 2000) -> float:
    """Least score from which documents are rejected.

    Of all thresholds that reject at most ``max_loss`` of the documents labelled
    good (``quality`` 1), the one that rejects most of those labelled bad (0)
    over good ones. All labelled rows count. Without labels of both kinds
    nothing is rejected (a threshold above 1).
    """
    labelled = scored.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    table = labelled.groupBy(F.floor(F.col("anomaly") * bins).cast("int").alias("bin")).agg(
        F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")).collect()
    good, bad = np.zeros(bins + 2), np.zeros(bins + 2)
    for row in table:
        good[row["bin"]], bad[row["bin"]] = row["good"], row["bad"]
    if not good.sum() or not bad.sum():
        return 2.0
    lost, caught = (np.cumsum(x[::-1])[::-1] / x.sum() for x in (good, bad))
    gain = np.where(lost <= max_loss, caught - lost, -1.0)
    return int(gain.argmax()) / bins if gain.max() > 0 else 2.0


def judge_quality(stats: DataFrame, labels: DataFrame, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """``stats`` with ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` % of them in repeated runs. Of the others, those
    are kept whose anomaly score is below the threshold that ``labels``
    (doc_id, quality) give; the forest is grown from them alone.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    passed = stats.where(~F.col("base_failed"))
    forest = fit_isolation_forest(passed)
    limit = anomaly_threshold(with_anomaly_score(passed, forest), labels)
    return with_anomaly_score(stats, forest).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
