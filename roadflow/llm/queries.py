"""Runnable jobs over the text tables: ``(spark, tables_dir) -> DataFrame``.

Each applies an operator of this package to a whole table with production
settings and returns a digest of what it made.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (chat, language, lsh_forest, mixing, nearest, packing, passages, periodic, quality, scoring, similar,
                          trie, warc)
from roadflow.llm.storage import stored
from roadflow.sources.tables import load_table

TOKENIZER_DIR = "TOKENIZER_DIR"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def id_share(modulus: int):
    """Remainder that assigns a document to training or held-out data."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece lies, and a checksum of its ids."""
    packed = packing.pack_documents(load_table(spark, base_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.tiktoken"), size=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth, by checksum of the id, is held out of training."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_share(4) == 2, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def conversation_digests(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Format conversations for training and read back what the output holds.

    Per conversation: its turns (``turns_sha256`` over role, line feed, text,
    line feed of each) and the text under the loss mask.
    """
    formatted = chat.format_conversations(conversations, tokenizer)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = chat.parse(text)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(chat.unescape(text[low:high]) for low, high in spans)
                rows.append((conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                 "formatted_chars bigint")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and list their records."""
    pages = load_table(spark, base_dir, "pages")
    archives = stored(warc.write_archives(pages, warc.train_dictionary(pages)), "archives")
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                               "refers_to", "url")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated so that sources weigh by the square root of their size, in random order."""
    docs = load_table(spark, base_dir, "documents")
    return mixing.mix_sources(docs, mixing.smoothed_weights(mixing.source_sizes(docs), exponent=0.5))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth vector by id the 20 others of largest product, in steps of 1/64 of a component."""
    steps = F.transform("embedding", lambda x: F.when(
        F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 64).cast("double")))
    vectors = load_table(spark, base_dir, "embeddings").select("vec_id", steps.alias("vector"))
    found = nearest.nearest_by_product(vectors, "vec_id % 20 = 0", k=20)
    return found.withColumn("score", F.col("score").cast("bigint"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    stats = stored(quality.rule_statistics(docs).drop("text"), "rule-statistics")
    return quality.judge_quality(stats, load_table(spark, base_dir, "labels"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 85 % alike."""
    found = similar.link_similar(load_table(spark, base_dir, "documents"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def first_of_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are 85 % alike; the first of each group is kept."""
    found = lsh_forest.near_duplicates(load_table(spark, base_dir, "documents"), words=5, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document; every fifth, by checksum of the id, is held out of the counts."""
    held_out = F.coalesce(id_share(5) == 1, F.lit(False))
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return scoring.score_texts(docs).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document in passages of 13 words that an earlier one has, and a digest of the others."""
    cut = passages.without_repeated_passages(load_table(spark, base_dir, "documents").select("doc_id", "text"))

    @F.arrow_udf("string")
    def words_sha256(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([hashlib.sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest()
                            for t in column], pa.string())

    return cut.select("doc_id", "n_words", "n_removed", words_sha256("text").alias("kept_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Of every document how many periodic runs it has, the one repeated most often, and digests of runs and other words."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"), least_length=24)
    # Runs go by start, then period, so the first of equals stays.
    most = F.reduce("runs", F.lit(None).cast(periodic.RUNS.elementType), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.coalesce(F.size("runs"), F.lit(0)).cast("bigint").alias("n_runs"), "most.*",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))


def _ends_sha256(prefixes: DataFrame) -> DataFrame:
    """For each whole conversation's key a digest of the ids that end there, ascending and joined by commas.

    The ids of a key are joined in pages first, by ranges of 1024, so that a
    conversation with very many copies makes few rows; a digest takes its pages
    one by one.
    """
    page = F.floor(F.col("conv_id") / 1024).alias("page")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pages = prefixes.where("whole").groupBy(*trie.KEY, page).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)],
                                              names=[*trie.KEY, "ends_sha256"])

        key, digest = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if at == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = at, hashlib.sha256(ids.encode())
            yield rows(done)
        if key:
            yield rows([(*key, digest.hexdigest())])

    return (pages.repartition(*trie.KEY).sortWithinPartitions(*trie.KEY, "page").select(*trie.KEY, "ids")
            .mapInArrow(digests, "depth int, key_a bigint, key_b bigint, ends_sha256 string"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of conversation beginnings: members, children, leaves and bytes saved by storing each text once."""
    prefixes = stored(trie.conversation_prefixes(turns, conversations), "prefixes")
    ends = stored(_ends_sha256(prefixes), "ends")
    return trie.prefix_tree(prefixes).join(ends, trie.KEY, "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
