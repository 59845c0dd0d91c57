"""Language identification by multinomial naive Bayes over character n-grams.

Letters are folded to lower case, everything else counts as a gap. Runs of
one to three characters are hashed to a fixed number of features, so a model
is one matrix of log-probabilities (features x languages) whose size depends
on neither the corpus nor its vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import sized

FEATURES = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray   # (FEATURES + 1, languages); the last row, for no feature, is zero
    priors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Folded code of every code point that is a letter, else 0."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)),
                       np.uint32, 0x110000)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features by order and position, each text's first position, and if it has a letter.

    Two gaps stand before each text, so that no feature spans two texts.
    """
    strings = [t or "" for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
    first = np.cumsum(lengths) - lengths
    points = np.frombuffer("".join(f"\n\n{s}" for s in [*strings, ""]).encode("utf-32-le"), np.uint32)
    codes = _letters()[points]
    letter = codes > 0
    features = np.full((len(ORDERS), len(codes)), FEATURES, np.int32)
    for row, n in enumerate(ORDERS):
        m = len(codes) - n + 1
        if m <= 0:
            continue
        mix = np.full(m, n, np.uint32)
        for k in range(n):
            mix = (mix ^ codes[k:k + m]) * np.uint32(0x9E3779B1)
        mix ^= mix >> np.uint32(15)
        whole = letter[:m] | letter[n - 1:]     # gaps alone say nothing
        features[row, :m][whole] = (mix % np.uint32(FEATURES)).astype(np.int32)[whole]
    return features, first, np.maximum.reduceat(letter, first) if len(first) else letter[:0]


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in sized(batches, "text", 1 << 20):
        labels = np.array(batch.column(1).to_pylist(), object)
        for label in set(labels):
            features, _, _ = text_features(batch.column(0).filter(pa.array(labels == label)))
            found = np.bincount(features.ravel(), minlength=FEATURES + 1)
            totals[label] = totals.get(label, 0) + found
    for label, found in totals.items():
        used = np.flatnonzero(found[:FEATURES])
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(used), pa.string()), pa.array(used.astype(np.int32)),
             pa.array(found[used].astype(np.int64))], names=["lang", "feature", "n"])


def fit_language_model(docs: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    About ``per_language`` distinct texts of each language are used (all, if it
    has fewer), drawn by their hash; that bounds the cost of training, and a
    rare language keeps all that it has, however often a text is copied. Priors
    come from every labelled row. Rows with a null text or lang are left out; without labelled rows the
    model has no language.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    copies = labelled.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n"))
    found = copies.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("texts")).collect()
    sizes, texts = ({r["lang"]: r[k] for r in found} for k in ("n", "texts"))
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0))
    if max(texts.values()) > per_language:
        share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / texts[k]))])
        draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
        labelled = labelled.where(draw < share[F.col("lang")])
    counts = (labelled.distinct().mapInArrow(_feature_counts, "lang string, feature int, n bigint")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros((FEATURES, len(languages)))
    found[counts["feature"], np.searchsorted(languages, counts["lang"].to_numpy(str))] = counts["n"]
    found += 0.5
    log_probs = np.zeros((FEATURES + 1, len(languages)), np.float32)
    log_probs[:-1] = np.log(found / found.sum(axis=0))
    weights = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, log_probs, np.log(weights / weights.sum()))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the learned languages.

    Only the whole ``text`` is looked at. A text that is null or has no letter
    gets ``und`` and score 0, as does any text if the model has no language.
    Columns of those two names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, log_probs, priors = (getattr(shared.value, k) for k in ("languages", "log_probs", "priors"))
        names = np.array([*languages, UNKNOWN], object)
        for column in columns:
            parts = []
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            for piece in sized(iter([batch]), "text", 1 << 20):
                features, first, known = text_features(piece.column(0))
                if not languages:
                    known = known & False
                    best, score = np.zeros(len(known), int), np.zeros(len(known))
                else:
                    if len(first) == 1:     # a very long text comes alone; counts take little memory
                        total = np.bincount(features.ravel(), minlength=FEATURES + 1)[None] @ log_probs + priors
                    else:
                        points = log_probs[features[0]]
                        for row in features[1:]:
                            points += log_probs[row]
                        total = np.add.reduceat(points, first, axis=0, dtype=np.float64) + priors
                    best = total.argmax(axis=1)
                    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                best = np.where(known, best, len(languages))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(names[best], pa.string()), pa.array(np.where(known, score, 0.0))],
                    fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    found = docs.withColumn("_language", predict("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"),
                              "score": F.col("_language.score")}).drop("_language")
