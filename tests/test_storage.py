"""Stored layers stay small: rows of one area lie together, and wide rows are shuffled once at most."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from hearth.operators import cleaning, features
from hearth.plans import catalog
from hearth.sources import tables


def test_distinct_rows_of_an_area_stay_together(spark):
    rows = [(name, float(lat), year) for name in ("x", "y", None) for lat in range(20) for year in (2014, 2015, 2016)]
    rows += rows[::2] + [("x", -0.0, 2014), (None, -0.0, 2015)]
    df = spark.createDataFrame(rows, "name string, latitude double, year long").repartition(7)
    near = cleaning.drop_duplicate_rows(df, ["name", "latitude"])
    assert sorted(map(repr, near.collect())) == sorted(map(repr, df.distinct().collect())) and near.count() == 180
    parts = near.where("name is not null").select("name", "latitude", F.spark_partition_id()).distinct()
    assert parts.count() == 40


def test_record_ids_need_no_stored_copy_and_no_second_shuffle(spark, data_dir, monkeypatch):
    gold = catalog.layers(spark, f"{data_dir}/sf0.001").gold()
    monkeypatch.setattr(type(gold), "checkpoint", None)
    monkeypatch.setattr(features, "SLICE_BITS", 3)
    numbered = features.with_record_ids(gold)
    digests = [r[0] for r in numbered.orderBy("record_id").select(F.xxhash64(*gold.columns)).collect()]
    assert digests == sorted(digests) and numbered.select("record_id").distinct().count() == gold.count()


def test_json_layers_are_compressed_in_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "JSON_ROWS_PER_FILE", 40)
    df = spark.range(100).coalesce(1)
    tables.write_json_layer(df, str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) == 3 and all(f.name.endswith(".json.gz") for f in files)
    assert tables.read_json_lines(spark, str(tmp_path / "out"), df.schema).distinct().count() == 100
