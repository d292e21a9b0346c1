"""Landed-file parsing against a brute-force parser written with the json module."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from hearth.plans import catalog
from hearth.schemas import DOCUMENT


def _fits(value, dtype) -> bool:
    from pyspark.sql import types as T

    if value is None:
        return True
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict) and all(_fits(value.get(f.name), f.dataType) for f in dtype.fields)
    raise TypeError(dtype)


def brute_force(rows):
    docs, bad = set(), {}
    for name, arrived, content in set(rows):
        if name.endswith(".jsonl"):
            for i, line in enumerate(content.split("\n"), start=1):
                if not line.strip():
                    continue
                try:
                    obj = json.loads(line)
                except ValueError:
                    bad[(name, arrived, i)] = "malformed"
                    continue
                if not isinstance(obj, dict):
                    bad[(name, arrived, i)] = "malformed"
                elif _fits(obj, DOCUMENT):
                    docs.add((name, arrived, i))
                else:
                    bad[(name, arrived, i)] = "type_mismatch"
        elif name.endswith(".json"):
            try:
                arr = json.loads(content)
            except ValueError:
                arr = None
            if not isinstance(arr, list):
                bad[(name, arrived, 0)] = "malformed"
                continue
            for i, obj in enumerate(arr, start=1):
                if not isinstance(obj, dict):
                    bad[(name, arrived, i)] = "malformed"
                elif _fits(obj, DOCUMENT):
                    docs.add((name, arrived, i))
                else:
                    bad[(name, arrived, i)] = "type_mismatch"
    return docs, bad


def test_stated_rows_have_one_row_per_area(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = catalog.parse_landed_documents(spark, root)
    per_doc = rows.groupBy("file_name", "arrived_at", "doc_index").agg(
        F.max("areas_count").alias("n"), F.count("*").alias("rows"), F.min("area_pos").alias("first")
    )
    assert per_doc.where("coalesce(n, 0) = 0 and (rows != 1 or first != 0)").count() == 0
    assert per_doc.where("n > 0 and (rows != n or first != 1)").count() == 0


def test_inventory_counts_follow_the_first_arrival(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    inv = {r.file_name: r for r in catalog.landed_file_inventory(spark, root).collect()}
    table = spark.read.parquet(f"{root}/landed_files.parquet")
    rows = [(r.file_name, r.arrived_at, r.content) for r in table.collect()]
    firsts = {}
    for name, arrived, content in rows:
        if name not in firsts or arrived < firsts[name][1]:
            firsts[name] = (name, arrived, content)
    docs, bad = brute_force(list(firsts.values()))
    for name, r in inv.items():
        assert r.documents == sum(1 for d in docs if d[0] == name)
        assert r.quarantined == sum(1 for b in bad if b[0] == name)
        assert r.arrivals == len({a for n, a, _ in rows if n == name})
        assert r.content_changed == (len({c for n, _, c in rows if n == name}) > 1)
