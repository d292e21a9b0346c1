"""Keyed merges into stored tables, without a transactional table format.

Each merge reads the current snapshot, combines it with the incoming batch,
writes a new snapshot folder and commits it (see ``LayerStore``). Applying a
batch twice, or batches in any order, gives the same final table, because
every merge keeps the largest version per doc_id and versions are content:
rows equal in doc_id and version are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.documents import latest_documents
from hearth.plans.layers import LayerStore
from hearth.plans.pipelines import silver_stream_rows
from hearth.schemas import BRONZE

VERSIONS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("version", T.IntegerType())])


def _current(store: LayerStore, layer: str, schema: T.StructType) -> DataFrame | None:
    return store.read(layer, schema) if store.latest_run() is not None else None


def upsert_latest_documents(spark: SparkSession, table_root: str, batch: DataFrame) -> DataFrame:
    """Merges a batch of bronze rows into a document table keyed by doc_id; returns the new table."""
    store = LayerStore(spark, table_root)
    current = _current(store, "documents", BRONZE)
    incoming = batch.select(*[f.name for f in BRONZE.fields])
    combined = incoming if current is None else current.unionByName(incoming)
    run = store.new_run()
    latest_documents(combined).write.mode("overwrite").parquet(store.path(run, "documents"))
    store.commit(run, ["documents"])
    return store.read("documents", BRONZE)


def upsert_silver_by_document(spark: SparkSession, table_root: str, batch: DataFrame) -> DataFrame:
    """Merges a batch of bronze rows into flat silver rows keyed by doc_id; returns the new rows.

    A registry of (doc_id, version) records each document's winning version,
    so a newer version with no areas still replaces the older rows.
    """
    store = LayerStore(spark, table_root)
    incoming = latest_documents(batch.select(*[f.name for f in BRONZE.fields]))
    new_versions = incoming.select("doc_id", "version")
    new_rows = silver_stream_rows(incoming).drop("landed_at")
    old_versions = _current(store, "versions", VERSIONS)
    if old_versions is None:
        versions, rows = new_versions, new_rows
    else:
        old_rows = store.read("rows")
        versions = old_versions.unionByName(new_versions).groupBy("doc_id").agg(F.max("version").alias("version"))
        kept_old = old_rows.join(versions, ["doc_id", "version"], "left_semi")
        fresh = new_versions.join(old_versions, ["doc_id", "version"], "left_anti")
        kept_new = new_rows.join(fresh, ["doc_id", "version"], "left_semi").join(
            versions, ["doc_id", "version"], "left_semi"
        )
        rows = kept_old.unionByName(kept_new)
    run = store.new_run()
    versions.write.mode("overwrite").parquet(store.path(run, "versions"))
    rows.write.mode("overwrite").parquet(store.path(run, "rows"))
    store.commit(run, ["versions", "rows"])
    return store.read("rows")
