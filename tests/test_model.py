"""Splits are reproducible and keep record copies together; models beat a mean predictor."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.operators import features, model
from hearth.plans import catalog


def test_keyed_split_keeps_copies_together_and_is_stable(spark, data_dir):
    frame = catalog.layers(spark, f"{data_dir}/sf0.01").model_frame()
    split = model.keyed_split(frame)
    record = [c for c in frame.columns if c not in model.COPY_COLUMNS]
    sides = split.groupBy(*record).agg(F.countDistinct("side").alias("sides"))
    assert sides.where("sides > 1").count() == 0
    share = sides.join(split.select(*record, "side").distinct(), record).agg(F.avg((F.col("side") == "test").cast("double"))).first()[0]
    assert 0.19 <= share <= 0.21
    again = model.keyed_split(frame.repartition(5))
    diff = split.exceptAll(again).count()
    assert diff == 0


def test_random_split_fraction_and_row_count(spark, data_dir):
    frame = catalog.layers(spark, f"{data_dir}/sf0.01").model_frame()
    split = model.random_split(frame)
    stats = split.groupBy("province").agg(F.count("*").alias("n"), F.avg((F.col("side") == "test").cast("double")).alias("t"))
    total = split.agg(F.avg((F.col("side") == "test").cast("double"))).first()[0]
    assert 0.19 <= total <= 0.21
    for r in stats.where("n >= 10000").collect():
        assert 0.19 <= r.t <= 0.21
    assert split.count() == frame.count()


def test_boosted_model_beats_the_training_mean(spark, data_dir):
    frame = catalog.layers(spark, f"{data_dir}/sf0.001").model_frame()
    split = model.random_split(frame)
    fitted = model.fit_price_model(
        split, model.EXTENDED_FEATURES, ["average_price", "prediction"], settings={"maxIter": 10}
    )
    preds = fitted.predictions
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    train_mean = model.complete_rows(split.where("side = 'train'"), model.EXTENDED_FEATURES).agg(F.avg("average_price")).first()[0]
    baseline = model.regression_metrics(preds.withColumn("prediction", F.lit(train_mean))).first()
    assert fitted.metrics.first().rmse < baseline.rmse


def test_boosting_reads_few_partitions_of_bounded_size(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 40 * cores)
    assert model.in_few_partitions(rows).rdd.getNumPartitions() == cores
    assert model.in_few_partitions(rows.limit(0)).count() == 0
    monkeypatch.setattr(model, "ROWS_PER_TASK", 1000 // (3 * cores) + 1)
    parts = model.in_few_partitions(rows)
    assert parts.rdd.getNumPartitions() == 3 * cores and parts.count() == 1000


def test_training_starts_few_tasks_for_each_tree(spark, monkeypatch):
    cores, seen = spark.sparkContext.defaultParallelism, []
    fit = model.GBTRegressor.fit
    monkeypatch.setattr(model.GBTRegressor, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(model, "distinct_training_rows", lambda rows, *_: rows.withColumn(model.COPIES, F.lit(1.0)).repartition(20 * cores))
    numbers = spark.range(400).select((F.col("id") % 7).cast("double").alias("rooms"), F.col("id").cast("double").alias(model.LABEL))
    model.fit_price_model(numbers.withColumn("side", F.lit("train")), ["rooms"], ["prediction"], settings={"maxIter": 2})
    assert seen == [cores]


def test_mean_baseline_fits_at_least_as_well_as_the_overall_mean(spark, data_dir):
    m = catalog.mean_baseline_metrics(spark, f"{data_dir}/sf0.01").first()
    assert 0 <= m.r2 <= 1


def test_forecast_extends_each_province(spark, data_dir):
    out = catalog.price_forecast(spark, f"{data_dir}/sf0.001", horizon=2)
    ahead = out.where("is_forecast").groupBy("province").count().collect()
    assert ahead and all(r["count"] == 2 for r in ahead)


@pytest.mark.parametrize("job, columns", [("advanced_predictions", model.EXTENDED_FEATURES), ("price_model_leak_free", model.LEAK_FREE_FEATURES)])
def test_stored_models_keep_their_error_bounds(spark, data_dir, job, columns):
    """The extended model must beat the training mean; the leak-free one may not be much worse."""
    root = f"{data_dir}/sf0.001"
    split = (model.random_split if job == "advanced_predictions" else model.keyed_split)(catalog.layers(spark, root).model_frame())
    predictions = getattr(catalog, job)(spark, root)
    usable = model.complete_rows(split, columns)
    assert predictions.count() == usable.where("side = 'test'").count()
    assert predictions.where("prediction is null or isnan(prediction)").count() == 0
    mean = usable.where("side = 'train'").agg(F.avg("average_price")).first()[0]
    baseline = model.regression_metrics(predictions.withColumn("prediction", F.lit(mean))).first().rmse
    rmse = model.regression_metrics(predictions).first().rmse
    assert rmse < baseline if job == "advanced_predictions" else rmse <= 1.1 * baseline


def test_landed_prices_come_from_the_stored_model(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    catalog.leak_free_model(spark, root)
    monkeypatch.setattr(model, "fit_price_model", None)  # scoring never fits
    rows = catalog.score_landed_prices(spark, root).collect()
    again = catalog.score_landed_prices(spark, root).collect()
    keys = [(r.file_name, r.doc_index, r.area_pos, r.record_pos) for r in rows]
    assert rows and len(set(keys)) == len(keys) and sorted(map(repr, rows)) == sorted(map(repr, again))
    areas = catalog.ingest_landed_files_incremental(spark, root)
    assert len(rows) == areas.agg(F.sum(F.when(F.size("housing_data") > 0, F.size("housing_data")))).first()[0]
    records = features.landed_record_features(areas, ["file_name", "doc_index", "area_pos"])
    gaps = records.withColumn("rooms", F.when(F.col("record_pos") > 1, F.col("rooms")))
    scored = model.score_prices(catalog.leak_free_model(spark, root), gaps, model.LEAK_FREE_FEATURES)
    complete = " and ".join(f"{c} is not null" for c in model.LEAK_FREE_FEATURES)
    assert scored.where(f"({complete}) <> (predicted_price is not null)").count() == 0
    assert scored.where("predicted_price is null").count() >= scored.where("record_pos = 1").count() > 0


def test_backtest_equals_refitting_each_year(spark):
    rnd = random.Random(4)
    rows = [(p, n, rnd.choice([None, *range(2014, 2020)]), float(rnd.randrange(10**5, 10**6))) for p in ("A", "B", None) for n in ("x", "y", None) for _ in range(9)]
    rows += [("C", "once", 2015, 5.0), ("C", "twice", 2015, 5.0), ("C", "twice", 2017, 9.0)]
    areas, missed = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for province, name, year, price in rows:
        if year:
            areas[province, name][year].append(price)
    for (province, _), years in areas.items():
        for year in years:
            past = [(y, p) for y in years if y < year for p in years[y]]
            if past:
                actual, last = np.mean(years[year]), np.mean(years[max(y for y, _ in past)])
                xs, ys = np.array(past).T
                line = np.polyfit(xs - 2000, ys, 1) if len(set(xs)) > 1 else [ys.mean()]
                missed[province, year].append((abs(np.polyval(line, year - 2000) - actual), abs(last - actual)))
    got = model.backtest_area_forecasts(spark.createDataFrame(rows, "province string, name string, year long, average_price double")).collect()
    assert {(r.province, r.year): r.areas for r in got} == {k: len(v) for k, v in missed.items()}
    for r in got:
        assert np.allclose([r.mean_abs_error, r.naive_mean_abs_error], np.mean(missed[r.province, r.year], axis=0), rtol=1e-7)
