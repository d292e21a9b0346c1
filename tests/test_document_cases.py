"""Hand-worked cases for the document audits, province reports and weighted training rows.

All documents, prices and terms are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.operators import model
from hearth.schemas import BRONZE

NOON = dt.datetime(2024, 5, 1, 12)
TAX = (5.0, 7.0, 0.0, 12.0)
YEARS = tuple(range(2014, 2025))


def _area(population=10, latitude=60.0, jobs=("clerk",), amenities=("park",), years=YEARS, facilities=("gym",)):
    records = [(year, 300_000, 3, 100, list(facilities)) for year in years]
    return ("North", population, latitude, -100.0, 200.0, list(jobs), list(amenities), records)


def _bronze(spark, *docs):
    rows = [(doc_id, version, "made-up.json", NOON, landed, province, 15, tax, areas) for doc_id, version, landed, province, tax, areas in docs]
    return spark.createDataFrame(rows, BRONZE)


def _provinces(spark):
    return spark.createDataFrame([("P", 5.0, 7.0, 0.0, 12.0)], "province string, gst double, pst double, hst double, total_tax_rate double")


def test_weighted_rows_fit_the_same_model_as_their_copies(spark):
    copies = spark.range(40).select(
        (F.col("id") % 8).cast("double").alias("rooms"),
        (F.col("id") % 5).cast("double").alias("year"),
        F.explode(F.sequence(F.lit(1), F.col("id") % 4 + 1)).alias("copy"),
        (F.col("id") * 37 % 101).cast("double").alias("average_price"),
    )
    features = ["rooms", "year"]
    distinct = model.distinct_training_rows(copies, features)
    assert (distinct.count(), distinct.agg(F.sum(model.COPIES)).first()[0]) == (40, copies.count())
    pipeline = model.price_pipeline(features, settings={"maxIter": 3, "maxDepth": 3})
    rows = copies.select(*features).distinct().orderBy(*features)

    def prices(train):
        return [r.prediction for r in pipeline.fit(train).transform(rows).collect()]

    assert prices(distinct) == pytest.approx(prices(copies.withColumn(model.COPIES, F.lit(1.0))))
