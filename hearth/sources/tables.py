"""Reading the input tables and writing layers and reports.

Every reader takes a declared schema, so a scan never runs an inference job
and a column missing from a file reads as null instead of changing the
schema. Parquet is used between layers; JSON lines and CSV are kept for
interchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a named table below a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the input tables under its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan line-delimited JSON; with a schema no inference pass runs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table. The codec suits rows that repeat most values of the row before."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


# A compressed file is read by one task, so none may grow with the table.
JSON_ROWS_PER_FILE = 1_000_000


def write_json_layer(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a layer as gzipped JSON lines, keeping null fields so a round trip is lossless."""
    options = {"ignoreNullFields": "false", "compression": "gzip", "maxRecordsPerFile": str(JSON_ROWS_PER_FILE)}
    df.write.mode(mode).options(**options).json(path)


# Text in reports is kept exactly: Spark's CSV writer and reader would otherwise
# trim leading and trailing spaces, which are significant in terms and names.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Overwrite a CSV report folder, with a header row and text kept exactly."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV report back, under its declared types when given."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartitions a batch scan that yields fewer partitions than the cluster can run.

    A small input file with one or two row groups is read by one or two
    tasks, and everything derived from it would stay that narrow. Large
    inputs already split into many partitions and are returned unchanged, so
    at scale this adds no shuffle. Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
