"""Small hand-worked cases for boundaries, nulls, ordering and weighting."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearth.operators import cleaning, features, model
from hearth.schemas import TAX_RATE


def test_flag_and_repair_coordinates(spark):
    df = spark.createDataFrame(
        [(42.0, -141.0), (83.0, -53.0), (95.0, -170.0), (None, -100.0), (60.0, -36.0)],
        "latitude double, longitude double",
    )
    flagged = cleaning.flag_invalid_coordinates(df)
    assert [r.invalid_coordinates for r in flagged.collect()] == [False, False, True, False, True]
    repaired = cleaning.repair_coordinates(flagged, cleaning.coordinate_means(flagged)).collect()
    # means include the invalid values: lat (42+83+95+60)/4 = 70, lon (-141-53-170-100-36)/5 = -100
    assert (repaired[2].latitude, repaired[2].longitude) == (70.0, -100.0)
    assert (repaired[4].latitude, repaired[4].longitude) == (70.0, -100.0)
    assert repaired[3].latitude is None
    valid = cleaning.coordinate_means(flagged, valid_only=True)
    assert valid == (62.5, -98.0)


def test_fill_median_takes_a_data_value(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    out = sorted(r.x for r in cleaning.fill_median(df, ["x"]).collect())
    assert out == [1, 2, 2, 3, 4]


def test_fill_median_leaves_an_all_null_column_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "x long, y long")
    assert [r.x for r in cleaning.fill_median(df, ["x", "y"]).collect()] == [None, None]


def test_fill_null_array(spark):
    df = spark.createDataFrame([(None,), ([],), (["gym"],)], "facilities array<string>")
    out = [r.facilities for r in cleaning.fill_null_array(df).collect()]
    assert out == [["Unknown"], [], ["gym"]]


def test_dedupe_respects_array_order(spark):
    df = spark.createDataFrame([(["gym", "garage"],), (["gym", "garage"],), (["garage", "gym"],)], "f array<string>")
    assert cleaning.drop_duplicate_rows(df).count() == 2


def test_iqr_fences_keep_the_bounds(spark):
    rows = [(float(x),) for x in range(1, 8)]
    df = spark.createDataFrame(rows + [(12.0,), (13.0,), (None,)], "x double")
    # Q1 and Q3 over 1..7, 12, 13 are 3 and 7: fences -3 and 13
    assert cleaning.iqr_bounds(df, "x") == (-3.0, 13.0)
    small = spark.createDataFrame(rows + [(None,)], "x double")
    assert cleaning.iqr_bounds(small, "x") == (-4.0, 12.0)
    kept = spark.createDataFrame([(12.0,), (13.0,), (None,)], "x double").where(cleaning.inside("x", (-4.0, 12.0)))
    assert [r.x for r in kept.collect()] == [12.0]


def test_outlier_chain_recomputes_on_survivors(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 10), (100, 11)], "a long, b long")
    counted = Observation()
    chained = cleaning.remove_outliers_chain(df, ["a", "b"], observation=counted)
    assert chained.count() == 3 and counted.get == {"a": 4, "b": 3}
    at_once_a = cleaning.iqr_bounds(df, "a")
    at_once_b = cleaning.iqr_bounds(df, "b")
    both = df.where(cleaning.inside("a", at_once_a) & cleaning.inside("b", at_once_b))
    assert both.count() == 4


def test_price_per_m2_zero_area_is_null(spark):
    df = spark.createDataFrame([(100.0, 0.0), (100.0, 4.0)], "average_price double, area_size_m2 double")
    assert [r.price_per_m2 for r in features.add_price_per_m2(df).collect()] == [None, 25.0]


def test_min_max_scale_constant_and_null(spark):
    df = spark.createDataFrame([(10.0, 7.0, 1.0), (20.0, 7.0, None), (30.0, 7.0, 3.0)], "a double, b double, c double")
    scaled, params = features.min_max_scale(df, ["a", "b", "c"])
    vals = [r.features_normalized for r in scaled.collect()]
    assert vals == [[0.0, 0.5, 0.0], [0.5, 0.5, None], [1.0, 0.5, 1.0]]
    assert [(r.position, r.rows) for r in params.orderBy("position").collect()] == [(1, 3), (2, 3), (3, 2)]


def _gold(spark, rows):
    schema = (
        "province string, name string, average_price double, rooms int, price_per_m2 double, "
        f"facilities array<string>, tax_rate {TAX_RATE.simpleString()}"
    )
    return spark.createDataFrame(rows, schema)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "average_price double, prediction double")
    m = model.regression_metrics(df).first()
    assert m.rmse == pytest.approx(math.sqrt(4 / 3))
    assert m.r2 == pytest.approx(-1.0)
