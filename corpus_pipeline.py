"""Prepares a document corpus for training a language model.

The stages run one after the other, each on all that its predecessor kept:
repetitive and broken texts go, one document of each group of near copies
stays, documents that hold benchmark items go, secrets are masked, and the rest
is encoded as piece ids.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/result")
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.benchmarks import find_leaks
from hearth.llm.near_duplicates import near_duplicate_groups, split_by_ids
from hearth.llm.pieces import piece_codec
from hearth.llm.repetition import judge_repetition
from hearth.llm.secrets import find_secrets, mask_secrets
from hearth.llm.storage import free_name, stored


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that pass the repetition rules. Null, empty and very short texts go."""
    verdict = free_name(docs, "repetition")
    return judge_repetition(docs, into=verdict).where(F.col(verdict)["kept"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies.

    Documents without an id are in no group and stay. Of rows that repeat an id, one stays.
    """
    groups = stored(near_duplicate_groups(docs).select("doc_id", "kept"))
    known = groups.where("doc_id is not null")
    gone = stored(known.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id"))
    kept = split_by_ids(docs, gone)[1]
    repeated = stored(known.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    several, single = split_by_ids(kept, repeated)
    return single.union(several.dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Removes documents that hold an item of the table ``benchmark``."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    leaks = find_leaks(docs.select(_text_key().alias("text_key"), "text"), items, doc_id="text_key")
    # Stored results have a known size: if they are small, no text is shuffled to join them.
    leaked = stored(leaks.select(F.col("doc_id").alias("leaked_key")).distinct())
    return docs.join(leaked, _text_key() == leaked["leaked_key"], "left_anti")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Masks the secrets in every text and brings ``n_chars`` up to date where a text changed."""
    found = find_secrets(docs, F.col("source"), F.substring_index("source", "/", 1))
    secrets, key = free_name(docs, "secrets"), free_name(docs, "secrets_key")
    found = found.where(F.size("secrets") > 0).select(F.col("text_key").alias(key), F.col("secrets").alias(secrets))
    found = stored(found.dropDuplicates([key]))
    joined = docs.join(found, _text_key() == found[key], "left")
    changed = F.col(secrets).isNotNull()
    masked = joined.withColumn("text", F.when(changed, mask_secrets(F.col("text"), F.col(secrets))).otherwise(F.col("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars"))).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds ``piece_ids``, and ``decodes_back``: whether they decode to the same text."""
    coded, ids, back = (free_name(docs, n) for n in ("coded", "piece_ids", "decodes_back"))
    rows = docs.withColumn(coded, piece_codec(spark).round_trip("text"))
    same = F.col(coded)["text"].eqNullSafe(F.coalesce("text", F.lit("")))
    return rows.select(*docs.columns, F.col(coded)["ids"].alias(ids), same.alias(back))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_found_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
