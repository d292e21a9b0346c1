"""Standard spellings, forecasts per area and pages of the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.operators import model
from hearth.plans import catalog


def test_standardized_silver_keeps_every_row(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        silver, out = catalog.bronze_to_silver(spark, root), catalog.standardize_silver(spark, root)
        assert out.schema == silver.schema
        assert out.count() == silver.count()


def test_area_forecasts_lie_on_the_line_through_the_records(spark):
    rows = [
        ("A", "x", 2020, 100.0), ("A", "x", 2021, 200.0), ("A", "x", 2021, 200.0), ("A", "x", None, 9.0),
        ("A", None, 2019, 50.0), ("A", None, 2019, 70.0), ("B", "x", 2022, 10.0),
    ]
    gold = spark.createDataFrame(rows, "province string, name string, year long, average_price double")
    got = {(r.province, r.name, r.year): r for r in model.price_forecast_by_area(gold, horizon=2).collect()}
    prices = {
        ("A", "x", 2023): 400.0, ("A", "x", 2024): 500.0, ("A", None, 2023): 60.0, ("A", None, 2024): 60.0,
        ("B", "x", 2023): 10.0, ("B", "x", 2024): 10.0,
    }
    assert {k: r.forecast_price for k, r in got.items()} == pytest.approx(prices)
    area = got["A", "x", 2023]
    assert (area.records, area.first_year, area.last_year) == (3, 2020, 2021)
    assert model.price_forecast_by_area(gold.limit(0)).count() == 0


def test_report_pages_partition_the_ordered_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pages = {
        catalog.affordability_by_region: catalog.affordability_by_region_page,
        catalog.regional_characteristics: catalog.regional_housing_characteristics_page,
    }
    for report, page in pages.items():
        rows = report(spark, root).select("province").orderBy(F.col("province")).collect()
        served = [r for k in (1, 2, 3, 4) for r in page(spark, root, k, 5).select("province").collect()]
        assert served == rows
        with pytest.raises(ValueError):
            page(spark, root, 0)
