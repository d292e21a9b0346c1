"""Appending documents to a bronze table and reporting the counts, as a loader does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def append_documents(spark: SparkSession, table: str, docs: DataFrame) -> DataFrame:
    """Appends the documents unchanged and returns one row: (inserted, total).

    Nothing is deduplicated: appending the same documents again adds them
    again. The inserted count is observed while writing, without a second
    pass over the input.
    """
    seen = Observation("appended")
    docs.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table)
    inserted = int(seen.get["rows"])
    total = spark.read.parquet(table).count()
    return spark.createDataFrame([(inserted, total)], "inserted bigint, total bigint")
