"""Write/read round trips lose nothing: JSON lines layers and CSV reports."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hearth.plans import catalog
from hearth.schemas import SILVER
from hearth.sources.tables import read_csv_report, read_json_lines, write_csv_report, write_json_layer


def _rows(df):
    return Counter(tuple(r) for r in df.select(F.to_json(F.struct(*df.columns))).collect())


def test_silver_json_round_trip_is_exact(spark, data_dir, tmp_path):
    silver = catalog.layers(spark, f"{data_dir}/odd").silver()
    # add rows with an all-null value, null array elements, an empty array and accents
    extra = spark.createDataFrame(
        [("Île", None, None, "Éa", None, None, None, 0.1 + 0.2, None, None, None, None, [None, "gym"], False),
         ("Île", None, None, "Éa", None, None, None, 1e-300, None, None, None, None, [], True)],
        SILVER,
    )
    data = silver.unionByName(extra)
    path = str(tmp_path / "silver_json")
    write_json_layer(data, path)
    back = read_json_lines(spark, path, SILVER)
    assert back.schema == data.schema
    assert _rows(back) == _rows(data)


def test_report_csv_round_trip(spark, data_dir, tmp_path):
    for name, schema in catalog.REPORT_SCHEMAS.items():
        gold = catalog.layers(spark, f"{data_dir}/sf0.001").gold()
        report = catalog.all_reports(gold)[name]
        path = str(tmp_path / name)
        write_csv_report(report, path)
        back = read_csv_report(spark, path, schema)
        assert _rows(back) == _rows(report), name
