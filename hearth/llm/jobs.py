"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Every job has the form ``job(spark, tables_folder) -> DataFrame``. Texts are
summarised by digests, so that results are small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.benchmarks import find_leaks
from hearth.llm.language import language_of, learn_languages
from hearth.llm.licenses import find_licenses
from hearth.llm.near_duplicates import near_duplicate_groups
from hearth.llm.negatives import mine_hard_negatives
from hearth.llm.passages import remove_repeated_passages
from hearth.llm.pieces import piece_codec
from hearth.llm.quality import fit_quality, quality_score
from hearth.llm.repetition import judge_repetition
from hearth.llm.resampling import resample
from hearth.llm.samples import bounded_sample, held_out
from hearth.llm.secrets import KINDS, find_secrets, spans_text
from hearth.llm.shards import shard_rows
from hearth.llm.urls import judge_urls

SHARDS = 40
# Models are fitted on this many labelled documents at most; every document is scored.
QUALITY_SAMPLE = 8_000
LANGUAGE_SAMPLE = 8_000
GOOD = 0.7
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model fitted on labelled documents that aren't held out."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, tables, "labels").where(~held_out("doc_id") & F.col("quality").isNotNull()).select("doc_id", "quality")
    model = fit_quality(bounded_sample(docs, labels, QUALITY_SAMPLE), "text", "n_chars", "quality")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("text"), F.col("n_chars"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document and of its spans, learned from documents that aren't held out."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    known = docs.where(~held_out("doc_id") & F.col("lang").isNotNull()).select("doc_id", "lang")
    model = learn_languages(bounded_sample(docs.select("doc_id", "text"), known, LANGUAGE_SAMPLE))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def repetition_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, coverages and verdict of the repetition rules for every document."""
    judged = judge_repetition(_table(spark, tables, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "repetition.*")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per pair."""
    return find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text decoded from them."""
    docs = _table(spark, tables, "documents").select("doc_id", piece_codec(spark).round_trip("text").alias("coded"))
    docs = docs.select("doc_id", "coded.ids", F.col("coded.text").alias("decoded"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document, by kind, with how many look live and how many are copied widely."""
    found = find_secrets(_table(spark, tables, "documents"), F.col("source"), F.substring_index("source", "/", 1))
    named = F.filter("secrets", lambda s: s["kind"] != KINDS.index("token"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(spans_text(named), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_widespread"),
    )


def shard_plan(spark: SparkSession, tables: str) -> DataFrame:
    """A shard and a slot for every document, close to documents of like language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shard_rows(docs, ["lang", "source", "size"], "doc_id", SHARDS)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "curve_index")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = judge_urls(_table(spark, tables, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "judged.*")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that every document names, exactly or with a few wrong characters."""
    docs = _table(spark, tables, "documents").select("doc_id", find_licenses("text").alias("found"))
    joined = lambda labels: F.array_join(F.col("found")[labels], ",")
    return docs.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_phrases").alias("n_base"),
        "found.first_word",
        "found.last_word",
        joined("phrase_labels").alias("base_labels"),
        joined("labels").alias("labels"),
        "found.score",
        "found.notices",
    )


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives among all embeddings for every hundredth of them.

    A seventh of the rows carries the next label, as noise in the labels. Components
    are rounded down to 256ths, so that scores are exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = _table(spark, tables, "embeddings").where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), vector.alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    drawn = resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
