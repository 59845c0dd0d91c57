"""Language, quality and scoring models: held-out accuracy and brute force."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from roadflow.llm import language, quality, scoring
from tests.llm.texts import documents, made_up, odd_texts, words

SYLLABLES = {"xa": ["ka", "lo", "mi", "ru"], "xb": ["gre", "sti", "öl", "ung"], "xc": ["ção", "inha", "ou", "pe"]}


def spoken(lang, rng, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    labelled = [(k, spoken(lang, rng), lang) for k in range(60) for lang in SYLLABLES]
    model = language.fit_language_model(spark.createDataFrame(
        labelled + [(0, None, "xa"), (0, "ka lo", None)], "doc_id long, text string, lang string"), per_language=40)
    assert model.languages == sorted(SYLLABLES)
    unseen = [(k, spoken(lang, rng, 12).upper(), lang) for k in range(20) for lang in SYLLABLES]
    unseen += [(0, t, "und") for t in (None, "", "123 ... !?")] + [(0, spoken("xb", rng, 50000), "xb")]
    got = language.predict_language(spark.createDataFrame(unseen, "score long, text string, truth string"), model)
    assert got.columns == ["score", "text", "truth", "lang_pred"]
    rows = got.collect()
    assert all(r.lang_pred == r.truth for r in rows)
    assert all(r.score == 0 if r.truth == "und" else 0.3 < r.score <= 1 for r in rows)


def test_copies_of_a_text_leave_the_others_in_the_sample(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(spoken(lang, rng), lang) for _ in range(30) for lang in SYLLABLES],
                                 "text string, lang string")
    copied = docs.where("lang = 'xa'").limit(1).crossJoin(spark.range(5000)).drop("id")
    plain, model = (language.fit_language_model(d, per_language=40) for d in (docs, docs.unionByName(copied)))
    assert (model.log_probs == plain.log_probs).all()
    assert model.priors[model.languages.index("xa")] > math.log(0.9)


def test_a_text_scores_the_same_alone_and_among_others(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, spoken(lang, rng, 2), lang) for i, lang in enumerate([*SYLLABLES] * 12)],
                                 "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    together, alone = ({r.doc_id: r.score for r in language.predict_language(d, model).collect()}
                       for d in (docs.coalesce(1), docs.repartition(40)))
    assert together == pytest.approx(alone, abs=1e-5)


def test_no_labelled_texts(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    model = language.fit_language_model(docs)
    assert language.predict_language(docs, model).collect()[0].lang_pred == "und"
    assert language.predict_language(docs.limit(0), model).count() == 0


def expected_counts(text):
    text = text or ""
    w = words(text)
    runs = collections.Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    again = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        dup += bool(words(line)) and line in seen
        seen.add(line)
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), dup, len(again)


def test_rule_statistics(spark):
    texts = [t for _, t in odd_texts()] + ["a b\na b\n\n\na b \na b", "x y x y x y z", "\na\r\na\r\n", "#a*$ %&|<> é—é", "a\n"]
    docs = documents(spark, list(enumerate(texts)))
    got = {r.doc_id: tuple(r[c] for c in quality.COUNTS[:5]) for r in quality.rule_statistics(docs).collect()}
    assert got == {i: expected_counts(t) for i, t in enumerate(texts)}


def test_forest_rejects_junk_and_keeps_clean_texts(spark):
    rng = random.Random(3)
    clean = [(i, made_up(rng.randrange(60, 300), rng, 3000)) for i in range(400)]
    junk = [(1000 + i, " ".join(rng.choice(["$$##", "<|>", "A%B", "&&"]) + str(rng.random()) for _ in range(90)))
            for i in range(20)]
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in clean[::2] + junk[::2]] + [(5, None, None)],
                                   "doc_id long, quality int, toxic int")
    stats = quality.rule_statistics(documents(spark, clean + junk + [(2000, None), (2001, "short text")])).drop("text")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(stats, labels).collect()}
    assert not any(kept[i] for i, _ in junk) and not kept[2000] and not kept[2001]
    assert sum(kept[i] for i, _ in clean) >= 0.98 * len(clean)
    unlabelled = quality.judge_quality(stats, labels.limit(0)).where("NOT base_failed")
    assert unlabelled.where("NOT kept").count() == 0
    assert quality.judge_quality(stats.limit(0), labels).count() == 0


def test_scores(spark):
    rows = odd_texts()
    docs = documents(spark, rows).withColumn("training", F.col("doc_id") % 5 != 1)
    got = scoring.score_texts(docs).collect()
    tokens = [(i, [*words(t, lower=True), None]) for i, t in rows]
    counts = collections.Counter(w for i, ws in tokens for w in ws if i % 5 != 1)
    n, v = sum(counts.values()), len(counts)
    expected = sorted((i, len(ws), sum(counts[w] > 0 for w in ws), n,
                       sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)) for i, ws in tokens)
    for r, e in zip(sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got), expected):
        assert r[:4] == e[:4] and r[4] == pytest.approx(e[4], rel=1e-6)
    assert all(r.score < 0 for r in got)


def test_counts_of_any_size_are_packed():
    rows = [scoring.np.array(x, scoring.np.int64) for x in ([0, 1, 254, 255, 256, 1 << 40], [], [7], [300, 300])]
    ends = scoring.np.cumsum([len(x) for x in rows])
    packed = [scoring.packed_counts(x) for x in rows]
    assert scoring.unpacked_counts(packed, ends).tolist() == [c for x in rows for c in x.tolist()]
    assert len(packed[0]) == 6 + 3 * 8


def test_pairs_predict_better_than_single_tokens(spark):
    rng = random.Random(9)
    follows = {i: rng.sample(range(200), 2) for i in range(200)}

    def walk():
        at, out = rng.randrange(200), []
        for _ in range(80):
            out.append(f"s{at}")
            at = rng.choice(follows[at])
        return " ".join(out)

    docs = documents(spark, [(i, walk()) for i in range(300)]).withColumn("training", F.col("doc_id") % 5 != 1)
    held = scoring.score_texts(docs).where("NOT training").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] / held[2] > -0.6 and held[1] / held[2] < -2
    assert scoring.score_texts(docs.limit(0)).count() == 0


def test_probabilities_add_up_to_one(spark):
    docs = documents(spark, [(0, "a b a c"), (1, "a b b")]).withColumn("training", F.lit(True))
    counted = scoring.corpus_counts(docs)
    model = scoring.learn_weights(counted)
    singles, pairs = {"a": 3, "b": 3, "c": 1, "": 2}, {"a": 0, "b": 2, "c": 1, "": 0}   # after "a", which comes 3 times
    total = sum(model.probabilities(*(scoring.np.array([float(x)]) for x in (singles[w], pairs[w], 3)))[0] for w in singles)
    unseen = model.probabilities(*(scoring.np.array([x]) for x in (0.0, 0.0, 3.0)))[0]
    assert (model.tokens, model.vocabulary) == (9, 4)
    assert total + unseen == pytest.approx(1)
