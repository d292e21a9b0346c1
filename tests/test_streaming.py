"""Streaming jobs give the batch result whatever the trigger sizes, stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from hearth.plans import reference_sql as sql


def _stage(source_file: str, folder, order_col: str, parts: int) -> list[str]:
    """Splits a table into arrival-ordered files, as a landing folder would receive them."""
    table = pq.read_table(source_file).sort_by(order_col)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_landing_folder_lands_each_path_once(spark, tmp_path):
    """Restarts, files dated long ago, rewritten files, and names that a URI escapes."""
    from hearth.plans import catalog

    # Documents below are made up for the test.
    good = '{"province": "P", "population": 10, "areas": [{"name": "A", "population": 2}]}'
    folder = tmp_path / "landing zone 50%"

    def put(name: str, text: str, seconds: int) -> None:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
        os.utime(folder / name, (seconds, seconds))

    def landed(max_files: int | None = None) -> list[tuple]:
        rows = catalog.ingest_landing_folder(spark, str(folder), max_files).collect()
        return sorted((r.file_name, r.doc_index, r.arrived_at.replace(tzinfo=dt.timezone.utc).timestamp()) for r in rows)

    put("2024/a b.jsonl", good + "\n#not json\n" + good + "\n", 1_700_000_000)
    put("2024/c+d [1] 100%.json", "[" + good + ", 5]", 1_700_000_001)
    put("empty.jsonl", "", 1_700_000_002)
    first = [("2024/a b.jsonl", 1, 1_700_000_000), ("2024/a b.jsonl", 3, 1_700_000_000), ("2024/c+d [1] 100%.json", 1, 1_700_000_001)]
    assert landed() == landed() == first
    put("2024/a b.jsonl", good, 1_800_000_000)
    put("2001/%20.jsonl", good, 1_000_000_000)
    put("2024/copy.jsonl", good, 1_600_000_000)
    assert landed(max_files=1) == [("2001/%20.jsonl", 1, 1_000_000_000), *first, ("2024/copy.jsonl", 1, 1_600_000_000)]


def test_a_table_of_part_files_streams_and_resumes(spark, data_dir, tmp_path):
    """A table may be a folder; files added later continue the same stream, and gold follows them."""
    from hearth.plans import catalog

    bronze = spark.read.parquet(f"{data_dir}/sf0.001/bronze_documents.parquet")
    table, root = str(tmp_path / "bronze_documents.parquet"), f"file://{tmp_path}"
    bronze.repartition(3).write.parquet(table)
    first = catalog.bronze_to_silver_stream(spark, root).count()
    silver = catalog.layers(spark, root).silver().count()
    assert first > 0 and silver > 0
    bronze.write.mode("append").parquet(table)
    assert catalog.bronze_to_silver_stream(spark, root).count() == 2 * first
    assert catalog.layers(spark, root).silver().count() == 2 * silver
