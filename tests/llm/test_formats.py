"""Packing, chat formatting, archives, mixing and search: exact round trips and brute force."""

import base64
import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadflow.llm import chat, mixing, nearest, packing, warc
from roadflow.llm.queries import conversation_digests, tokenizer_file
from tests.llm.texts import documents, made_up, odd_texts


def test_ids_match_the_tokenizer_file():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = ["", " ", "a  b", "it's  \n\n x  y", "<|endoftext|> a", "don't we'll'd", "日本語   x", "a\x1cb \x1c c",
             " lead", "trail ", "1 2\n3", "'sx ' s", *(t or "" for _, t in odd_texts())]
    for text in texts:
        assert packing.token_ids(text, tokenizer_file("byte_bpe_50k.tiktoken")).tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


def test_ids_of_very_long_runs():
    # Made-up texts of one character over and over, which splitters find hard.
    tokenizer, vocabulary = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), tokenizer_file("byte_bpe_50k.tiktoken")
    n = 1_000_000
    for text in (" " * n + "x", "a" + "\n" * n + " b", " " * n, "x" * n, "a" + "\t" * 2000 + "b" + "\u3000" * 1500 + "c d",
                 "a" + " " * 1200 + "<|endoftext|>" + " " * 1200 + "!", "a  b" + " " * 999 + "\x1c" * 1100 + " c"):
        assert packing.token_ids(text, vocabulary).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:9]


def test_packing_keeps_every_id_once(spark):
    rows = odd_texts()
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(documents(spark, rows).repartition(5), vocabulary, size=128, open_windows=8).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    copies = collections.Counter(i for i, _ in rows)
    for i, text in rows:
        ids = np.append(packing.token_ids(text or "", vocabulary), np.uint32(0)).tobytes()
        starts = collections.defaultdict(set)
        for p in by_doc[i]:
            starts[p.start].add(bytes(p.ids))
        assert all(len(s) == 1 for s in starts.values())
        assert b"".join(next(iter(starts[s])) for s in sorted(starts)) == ids
        assert sum(p.length for p in by_doc[i]) == copies[i] * len(ids) // 4
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == np.cumsum([0, *(p.length for p in held[:-1])]).tolist()
        assert sum(p.length for p in held) == held[0].sequence_tokens <= 128
    assert sum(p.length for p in pieces) > 0.97 * 128 * len(by_sequence)
    assert packing.pack_documents(documents(spark, []), vocabulary).count() == 0


# Made-up turns, some with the template's control strings and escapes of them.
TURNS = [(1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", "<s>\\ [/INST\\] [/INST\\\\]"), (1, 3, "assistant", ""),
         (2, None, None, None), (2, 1, "assistant", " lead\n\n"), (2, 2, "assistant", "日本語 🙂"), (2, 2, "assistant", "日本語 🙂"),
         (3, 1, "[INST]", "<|endoftext|>"), (None, 1, "assistant", "x" * 5000)]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(turns, tokenizer_file("byte_bpe_50k.json")).collect()}
    for conv in {t[0] for t in TURNS}:
        said = [(r or "", t or "") for _, _, r, t in sorted((t for t in TURNS if t[0] == conv), key=lambda t: t[1] or 0)]
        learned = "".join(t for r, t in said if r == "assistant")
        row = got[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    formatted = chat.format_conversations(turns, tokenizer_file("byte_bpe_50k.json")).where("conv_id = 2").first()
    assert len(formatted.ids) == len(formatted.in_loss) and 0 < sum(formatted.in_loss) < len(formatted.ids)


def test_archives_read_back(spark, tmp_path):
    html = ["<p>same</p>", "<p>same</p>", None, "", "é" * 30000, "<p>same</p>", "other\r\n\r\nWARC/1.1\r\n"]
    pages = [(7 - i, f"http://e.example/{i}\n", h) for i, h in enumerate(html)]
    pages += [pages[0], (None, None, "<p>same</p>"), (None, None, "alone")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(table, warc.train_dictionary(table), archive_bytes=20000)
    got = warc.read_archives(archives).collect()
    assert len(got) == len(pages)
    responses = collections.Counter()
    for r in got:
        text = next(h or "" for i, _, h in pages if i == r.page_id and (i is not None or r.payload_bytes == len(h)))
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        same = [i for i, _, h in pages if (h or "") == text and i is not None]
        if r.record_type == "response":
            responses[text] += 1
            assert r.payload.decode() == text and r.refers_to is None and r.page_id == min(same, default=None)
        else:
            assert r.payload is None and r.refers_to == min(same)
    assert set(responses.values()) == {1} and len(responses) == len({h or "" for _, _, h in pages})
    long_only = warc.read_archives(warc.write_archives(table, b"", min_payload=12)).where("record_type = 'revisit'")
    assert long_only.count() == 0
    saved = warc.save_archives(archives, str(tmp_path)).collect()
    assert sum(s.records for s in saved) == len(pages)
    for s in saved:
        with open(s.path, "rb") as file:
            assert sum(1 for _ in warc.read_records(file.read())) == s.records
    assert warc.write_archives(table.limit(0), warc.train_dictionary(table.limit(0))).count() == 0


def test_sources_meet_their_weights(spark):
    rng = random.Random(4)
    rows = [(i, made_up(20, rng), "big" if i < 6000 else ("small" if i < 6600 else None), i % 3) for i in range(7000)]
    docs = spark.createDataFrame([*rows, (1, None, "big", 0), (2, "", "no text", 0)],
                                 "doc_id long, text string, source string, copy long")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0), ("no text", 1.0)],
                                    "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    sizes = {r.source: r["size"] for r in mixing.source_sizes(mixed).collect()}
    total = sum(len(t) for _, t, _, _ in rows)
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert sizes[source] == pytest.approx(share * total, rel=0.12)
    again = mixing.mix_sources(docs.repartition(3), weights)
    assert collections.Counter(mixed.collect()) == collections.Counter(again.collect())
    counts = collections.Counter(r.doc_id for r in mixed.where("source = 'small'").collect())
    mean = sum(counts.values()) / 600
    spread = sum((counts[i] - mean) ** 2 for i in range(6000, 6600)) / 600
    assert spread == pytest.approx(mean, rel=0.25)     # as of a Poisson variable
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_high_rates_take_several_draws(spark):
    docs = documents(spark, [(i, "word " * 10) for i in range(200)]).withColumn("source", F.lit("s"))
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    assert mixing.mix_sources(docs, weights, total_size=200 * 50 * 40).count() == pytest.approx(8000, rel=0.05)


def test_nearest_match_all_products(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 8)) * 20
    x = np.floor(centres[rng.integers(5, size=600)] + rng.normal(size=(600, 8)) * 4)
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (20, x[1].tolist()), (601, None),
                                                             (640, [1.0, None]), (660, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(4)
    got = nearest.nearest_by_product(vectors, "vec_id % 20 = 0", k=7, pivots=16).collect()
    sound = [(i, np.array(v)) for i, v in rows[:602]]
    expected = []
    for n, (i, q) in enumerate(sound):
        if i % 20 == 0:
            best = sorted((-float(q @ v), j) for m, (j, v) in enumerate(sound) if m != n)[:7]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == sorted(expected)
    few = nearest.nearest_by_product(vectors.where("vec_id IN (0, 1, 2)"), "vec_id = 1", k=7).collect()
    assert [r.rank for r in few] == [1, 2, 3]
    assert nearest.nearest_by_product(vectors.limit(0), "true").count() == 0


def test_vectors_are_copied_for_few_columns_however_many_there_are(spark):
    for vectors, queries, width, tasks in [(1, 1, 4, 8), (50_000, 2_500, 64, 200), (10 ** 8, 5 * 10 ** 6, 256, 200)]:
        columns, slices = nearest._grid(vectors, queries, width, tasks)
        assert columns * slices >= tasks
        assert max(vectors / slices, queries / columns) * width <= 1.5 * nearest.HELD
        assert vectors * columns <= 4 * (vectors * queries * columns * slices) ** 0.5


@pytest.mark.parametrize("pivots", [12, 64])
def test_nearest_among_equal_vectors(spark, pivots):
    rows = [(i, [9.0, 0.0] if i % 3 == 0 else [float(i % 7), float(i)]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    got = nearest.nearest_by_product(vectors, "vec_id % 3 = 0", k=25, pivots=pivots).collect()
    expected = []
    for i, q in rows[::3]:
        best = sorted((-float(np.dot(q, v)), j) for j, v in rows if j != i)[:25]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == sorted(expected)


def test_pipeline_keeps_columns_and_drops_copies(spark):
    docs = documents(spark, odd_texts()).withColumn("lang", F.lit("en"))
    columns = docs.columns
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        kept.append(docs.count())
    assert len(odd_texts()) > kept[0] > kept[1] >= kept[2] > 0
    assert corpus_pipeline.pack(spark, docs, "").count() > 0
    empty = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_documents_that_share_an_id_are_kept(spark):
    rng = random.Random(4)
    a, b, c = (made_up(80, rng, 5000) for _ in range(3))
    rows = [(2, f"{a} more"), (1, a), (2, b), (2, c), (2, c), (3, b), (None, f"{c} more")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, a), (2, b), (2, c)])


def test_runs_over_stored_tables(spark, sf_tiny):
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert packed.where("offset + length > 1024").count() == 0 and packed.count() > 0
    assert os.path.isdir(sf_tiny)
