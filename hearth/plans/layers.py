"""Versioned layer folders with an append-only commit log.

A run writes every layer into its own folder and, only after all of them
succeed, appends one record to the commit log. Readers resolve the newest
committed run, so a failed run never hides the layers of the last good one,
and a rerun replaces every layer at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import new_run_id, path_exists

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("layers", T.ArrayType(T.StringType())),
    ]
)


class LayerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> str:
        return new_run_id()

    def path(self, run_id: str, layer: str) -> str:
        return f"{self.root}/runs/{run_id}/{layer}"

    def commit(self, run_id: str, layers: list[str]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame([(run_id, now, list(layers))], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def latest_run(self, layer: str | None = None) -> str | None:
        """The newest committed run, or the newest one that wrote ``layer``."""
        log = f"{self.root}/_commits"
        if not path_exists(self.spark, log):
            return None
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(log)
        if layer is not None:
            commits = commits.where(F.array_contains("layers", layer))
        row = commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()
        return row["run_id"] if row else None

    def read(self, layer: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
        run_id = self.latest_run(layer)
        if run_id is None:
            raise FileNotFoundError(f"no committed {layer!r} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", "true")
        return reader.format(fmt).load(self.path(run_id, layer))
