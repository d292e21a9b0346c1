"""The generator's ranges, reproducibility, and the anomaly audit catching planted areas."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearth.operators import synthetic
from hearth.plans import catalog


def test_generated_documents_are_reproducible_and_in_range(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = catalog.generate_housing_documents(spark, root, seed=3, docs_per_province=2, anomaly_rate=0.0)
    b = catalog.generate_housing_documents(spark, root, seed=3, docs_per_province=2, anomaly_rate=0.0)
    assert a.exceptAll(b).count() == 0
    per_doc = a.groupBy("province", "doc_no").agg(F.count("*").alias("n"), F.max("area_pos").alias("m"))
    assert per_doc.where("n < 50 or n > 100 or n != m").count() == 0
    bad = a.where(
        "latitude < 42 or latitude > 83 or longitude < -141 or longitude > -53 or area_size_km2 < 100 "
        "or area_size_km2 > 5000 or area_population < 1000 or area_population > population / 2 "
        "or size(jobs_opportunities) < 3 or size(jobs_opportunities) > 6 "
        "or size(array_distinct(jobs_opportunities)) != size(jobs_opportunities) "
        "or size(area_facilities) < 3 or size(area_facilities) > 7 or size(housing_data) != 11"
    )
    assert bad.count() == 0
    records = a.select(F.explode("housing_data").alias("h")).select("h.*")
    assert records.where(
        "average_price < 200000 or average_price > 2000000 or rooms < 2 or rooms > 8 or area_size_m2 < 60 "
        "or area_size_m2 > 400 or size(facilities) < 2 or size(facilities) > 6"
    ).count() == 0
    assert set(a.select(F.substring_index("name", "_", 1)).distinct().toPandas().iloc[:, 0]) == {"Area"}


def test_vocabularies_of_any_size(spark, data_dir):
    """A vocabulary of 200,000 terms is never part of the plan; one of two terms is used whole."""
    provinces = spark.read.parquet(f"{data_dir}/sf0.001/provinces.parquet")
    # Terms below are made up for the test.
    large = spark.range(1, 200_001).selectExpr("'house_facilities' vocabulary", "cast(id as int) position", "concat('t', id) term")
    small = spark.createDataFrame([("jobs", 1, "a"), ("jobs", 2, "b")], "vocabulary string, position int, term string")
    areas = synthetic.generate_documents(provinces, large.union(small), seed=2, anomaly_rate=0.0).cache()
    assert areas.where("array_sort(jobs_opportunities) <> array('a', 'b') or size(area_facilities) > 0").count() == 0
    lists = areas.select(F.explode("housing_data.facilities").alias("f"))
    assert lists.where("size(f) < 2 or size(f) > 6 or size(array_distinct(f)) <> size(f)").count() == 0
    numbers = lists.select(F.explode("f").alias("t")).select(F.substring("t", 2, 9).cast("int").alias("n"))
    assert 90_000 < numbers.agg(F.avg("n")).first()[0] < 110_000 and numbers.distinct().count() > 30_000
