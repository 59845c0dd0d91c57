"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps; the
result is written as Parquet and read again before the next one. All but the
last keep the columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import language, mixing, packing, passages, similar
from roadflow.llm.queries import tokenizer_file
from roadflow.llm.storage import stored
from roadflow.operators.joins import lookup_join
from roadflow.sources.tables import load_table

MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; drop texts without letters or without a clear language."""
    model = language.fit_language_model(docs)
    found = language.predict_language(docs, model)
    if not model.languages:     # nothing to learn from: nothing is known against a text
        return docs
    return (found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that similar texts connect (runs of five words, 80 %): the smallest doc_id.

    Sources may number their documents independently, so a document is told by
    its doc_id and text together.
    """
    numbered = docs.withColumn("_document", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2))
    linked = stored(similar.link_similar(numbered.select(F.col("_document").alias("doc_id"), "text"), words=5, percent=80)
                    .select("document", "component"), "groups")
    others = linked.where("document <> component").select(F.col("document").alias("_document"), "component")
    members = stored(others.union(others.select("component", "component")).distinct(), "members")
    first = (lookup_join(numbered.select("_document", "doc_id"), members, "_document", "inner").groupBy("component")
             .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_document")).alias("least")).select("least._document"))
    dropped = members.select("_document").join(first, "_document", "left_anti")
    kept = lookup_join(numbered, stored(dropped, "dropped"), "_document", "left_anti")
    # Rows that repeat both are few; only they need to meet.
    repeated = stored(linked.groupBy("document").count().where("count > 1").select(
        F.col("document").alias("_document")), "repeated")
    return (lookup_join(kept, repeated, "_document", "left_anti").unionByName(
        lookup_join(kept, repeated, "_document", "left_semi").dropDuplicates(["_document"])).select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has; drop texts of which nothing is left."""
    cut = passages.without_repeated_passages(docs, window=13)
    return (cut.where("n_words > n_removed").withColumn("n_chars", F.length("text").cast("bigint"))
            .select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh by the square root of their size, in random order."""
    weights = mixing.smoothed_weights(mixing.source_sizes(docs), exponent=0.5)
    return mixing.mix_sources(docs, weights).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), size=1024)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
