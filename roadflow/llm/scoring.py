"""Scoring texts with an interpolated bigram model (deleted interpolation).

The probability of a token after another mixes the maximum-likelihood
estimates of the pair, of the token alone and a uniform one. The weights
depend on how often the first token was seen, and are learned by expectation
maximisation on counts from which the event at hand is taken out, so that
each event is predicted by the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.lookups import (ASKS, CHUNK, answered, ask, chunked, joined, packed_counts, parts, received,
                                  unpacked_counts)
from roadflow.llm.storage import stored
from roadflow.llm.text import mixed, split_words

TOKENS, PAIRS = 0, 1
#: Stands behind the last word of every text; it is also what comes before the first.
END = np.uint64(0x2545F4914F6CDD1D)
#: Estimates are told apart by quarters of a doubling when weights are learned.
STEPS = 4
COUNTED = ("doc_id bigint, training boolean, n_tokens bigint, n_known bigint, log_counts double, types double, "
           "counts binary, pair_counts binary")


def _chunk_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token codes with an end for each text, pair codes, and each text's first token."""
    words = split_words(table.column("text"), lower=True)
    n = len(words.counts)
    codes = np.insert(words.hashes(), words.first[1:], END)
    first = words.first + np.arange(n + 1)
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[:1] = END
    return codes, mixed(before * np.uint64(0x9E3779B97F4A7C15) + codes), first


def _counted(codes: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, where each code is among them, and how often training has each."""
    distinct, which = np.unique(codes, return_inverse=True)
    return distinct, which, np.bincount(which[learned], minlength=len(distinct)).astype(np.int64)


def _corpus_counts(kind: int, keys: list[bytes], checks: list[bytes], counts: list[bytes]) -> list[bytes]:
    """For each key the sum of all chunks' counts."""
    tags, ends = joined(keys, np.uint64 if kind == TOKENS else np.uint32)
    if kind == PAIRS:
        tags = tags.astype(np.uint64) << np.uint64(8) | joined(checks, np.uint8)[0]
    _, which = np.unique(tags, return_inverse=True)
    total = np.bincount(which, weights=unpacked_counts(counts, ends))[which] if len(tags) else np.zeros(0)
    total = total.astype(np.int64 if kind == TOKENS else np.float32)
    return [part.tobytes() for part in np.split(total, ends[:-1])]


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Count every token and pair of tokens of ``docs`` over the rows where ``training`` is true.

    ``docs`` has doc_id, text (null: empty) and training. A row for each: its
    number of tokens, of known ones (seen in training), the sum of
    log10(count + 0.5), ``types`` (the sum of 1 / count over its training
    tokens, which adds up to the vocabulary), and the training count of each
    token and of each pair that ends there, as packed 32-bit floats.
    """
    # A bucket gets most of the distinct tokens and pairs, so there are more of them than usual.
    chunks, buckets = parts(docs, chunks_each=2)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "training")
    grouped = chunked(rows, chunks).groupBy(CHUNK)

    def questions(table: pa.Table) -> pa.Table:
        codes, pairs, first = _chunk_tokens(table)
        learned = np.repeat(table.column("training").to_numpy(), np.diff(first))
        number, out = table.column(CHUNK)[0].as_py(), []
        for kind, keys in ((TOKENS, codes), (PAIRS, pairs)):
            distinct, _, counts = _counted(keys, learned)
            sent = distinct if kind == TOKENS else distinct.astype(np.uint32)
            # 40 bits and the bucket tell pairs apart; tokens keep all bits, since their counts are exact.
            checks = np.zeros((len(distinct), 0), np.uint8) if kind == TOKENS else (
                distinct >> np.uint64(56)).astype(np.uint8)
            out.append(ask(number, kind, buckets, distinct, sent, checks, counts, packed_counts))
        return pa.concat_tables(out)

    def counted(table: pa.Table, answers: pa.Table) -> pa.Table:
        codes, pairs, first = _chunk_tokens(table)
        learned = np.repeat(table.column("training").to_numpy(), np.diff(first))
        found = []
        for kind, keys, dtype in ((TOKENS, codes, np.int64), (PAIRS, pairs, np.float32)):
            distinct, which = np.unique(keys, return_inverse=True)
            found.append(received(answers, kind, buckets, distinct, dtype)[which])
        counts, pair_counts = found
        begins = first[:-1]
        sums = [np.add.reduceat(x, begins) for x in (
            (counts > 0).astype(np.int64), np.log10(counts + 0.5), np.where(learned, 1 / np.maximum(counts, 1), 0.0))]
        packed = [pa.array([part.tobytes() for part in np.split(x.astype(np.float32), begins[1:])], pa.binary())
                  for x in (counts, pair_counts)]
        names = [field.split()[0] for field in COUNTED.split(", ")]
        return pa.Table.from_arrays([table.column("doc_id"), table.column("training"), pa.array(np.diff(first)),
                                     *map(pa.array, sums), *packed], names=names)

    answers = answered(grouped.applyInArrow(questions, ASKS), _corpus_counts)
    return grouped.cogroup(answers.groupBy(CHUNK)).applyInArrow(counted, COUNTED)


def _contexts(counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Training count of the token before each; before the first stands an end."""
    before = np.empty_like(counts)
    before[1:] = counts[:-1]
    before[np.append(0, ends[:-1])] = counts[ends - 1]
    return before


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one more for each doubling of its count."""
    return np.where(contexts >= 1, np.floor(np.log2(np.maximum(contexts, 1))) + 1, 0).astype(np.int64)


@dataclass(frozen=True)
class InterpolatedModel:
    tokens: int
    vocabulary: int
    weights: np.ndarray    # by context bucket: pair, token, uniform

    def probabilities(self, counts: np.ndarray, pairs: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        weights = self.weights[_bucket(contexts)]
        return (weights[:, 0] * pairs / np.maximum(contexts, 1) + weights[:, 1] * counts / max(self.tokens, 1)
                + weights[:, 2] / (self.vocabulary + 1))


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training events by context bucket and by the two estimates without the event itself."""
    for batch in batches:
        (counts, ends), (pairs, _) = (joined(c.to_pylist(), np.float32) for c in batch.columns)
        if not len(counts):
            continue
        contexts = _contexts(counts, ends).astype(float) - 1
        with np.errstate(divide="ignore"):
            pair = np.where((pairs > 1) & (contexts > 0), np.log2((pairs - 1.0) / np.maximum(contexts, 1)), -np.inf)
            token = np.log2(np.maximum(counts - 1.0, 0))
        steps = [np.where(np.isfinite(x), np.round(np.nan_to_num(x, neginf=0) * STEPS), 9999) for x in (pair, token)]
        key = (_bucket(contexts) * 20000 + steps[0] + 9000) * 20000 + steps[1]
        distinct, n = np.unique(key.astype(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n)], names=["event", "n"])


def learn_weights(counted: DataFrame, rounds: int = 40) -> InterpolatedModel:
    """Mixture weights from all training rows of ``corpus_counts``.

    Only a table of binned estimates reaches the driver; its size depends on
    the bins, not on the corpus.
    """
    known = counted.where("training")
    totals = known.agg(F.sum("n_tokens"), F.sum("types")).first()
    tokens, vocabulary = int(totals[0] or 0), round(totals[1] or 0)
    events = (known.select("counts", "pair_counts").mapInArrow(_events, "event bigint, n bigint")
              .groupBy("event").agg(F.sum("n").alias("n")).orderBy("event").toPandas())
    key, n = events["event"].to_numpy(), events["n"].to_numpy(float)
    bucket, pair, token = key // 20000 // 20000, key // 20000 % 20000 - 9000, key % 20000
    estimates = np.column_stack([
        np.where(pair == 9999, 0, 2.0 ** (np.where(pair == 9999, 0, pair) / STEPS)),
        np.where(token == 9999, 0, 2.0 ** (np.where(token == 9999, 0, token) / STEPS)) / max(tokens - 1, 1),
        np.full(len(key), 1 / (vocabulary + 1))])
    weights = np.full((64, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]     # nothing follows a context never seen
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (n / shares.sum(axis=1))[:, None]
        # A thousandth of an event each keeps every weight above zero.
        total = np.column_stack([np.bincount(bucket, weights=s, minlength=64) for s in shares.T]) + 1e-3
        total[0, 0] = 0
        weights = total / total.sum(axis=1, keepdims=True)
    return InterpolatedModel(tokens, vocabulary, weights)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score whole texts of ``docs`` (doc_id, text, training), learning from rows where training is true.

    Tokens are the words of the text with A-Z in lower case, then one end; a
    null text is empty and has the end alone; a null ``training`` is false.
    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by counts of
    single tokens plus a half) and ``score`` (log10 probability by the
    interpolated model). Other columns are left out; repeated rows count and
    are scored one by one.
    """
    ready = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    counted = stored(corpus_counts(ready), "token-counts")
    model = learn_weights(counted)

    @F.arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns_ in columns:
            (counts, ends), (pairs, _) = (joined(c.to_pylist(), np.float32) for c in columns_)
            if not len(counts):
                yield pa.array([], pa.float64())
                continue
            logs = np.log10(model.probabilities(counts, pairs, _contexts(counts, ends)))
            yield pa.array(np.add.reduceat(logs, np.append(0, ends[:-1])))

    spread = float(np.log10(model.tokens + 0.5 * (model.vocabulary + 1)))
    return counted.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * spread).alias("base_score"),
        score("counts", "pair_counts").alias("score"))
