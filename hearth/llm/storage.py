"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearth.session import new_run_id, work_folder


def stored(rows: DataFrame) -> DataFrame:
    """Writes rows as Parquet below ``spark.checkpoint.dir`` and reads them back.

    This cuts the lineage: later steps see the same rows even if executors are
    lost. Each call has a folder of its own, named by a fresh run id.
    """
    path = work_folder(rows.sparkSession, "llm", new_run_id())
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
