"""Train/test splits, boosted-tree price models, metrics and a trend forecast.

Splits are drawn from a hash of the row (or of the record) and the seed, so
the same input gives the same sides under any partitioning or rerun. The
price models are MLlib pipelines; everything around them is aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.joins import join_on_keys

LABEL = "average_price"

# Feature lists of the price models, in order. The base and extended lists
# include price_per_m2, its interaction and the scaled price, which are
# derived from the label; the leak-free list leaves those three out.
BASE_FEATURES = [
    "latitude",
    "longitude",
    "population",
    "price_per_m2",
    "rooms",
    "GST",
    "HST",
    "PST",
    "total_tax_rate",
    "features_normalized_value",
    "population_price_interaction",
    "rooms_latitude_interaction",
]
EXTENDED_FEATURES = [
    "latitude",
    "longitude",
    "population",
    "price_per_m2",
    "rooms",
    "GST",
    "HST",
    "PST",
    "total_tax_rate",
    "features_normalized_value",
    "population_density",
    "facility_count",
    "population_price_interaction",
    "rooms_latitude_interaction",
    "year",
]
LABEL_DERIVED = ["price_per_m2", "features_normalized_value", "population_price_interaction"]
LEAK_FREE_FEATURES = [c for c in EXTENDED_FEATURES if c not in LABEL_DERIVED]

# Boosting settings of the published model.
GBT_SETTINGS = {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1}

# Columns of a model-frame row that are shared by every copy of one record.
COPY_COLUMNS = ("features_normalized_value", "facility")

# Weight of a training row: how many rows of the model frame it stands for.
COPIES = "copies"

# Boosting reads its rows hundreds of times, in tasks of at most about this many.
ROWS_PER_TASK = 1_000_000

_BUCKETS = 1_000_000


def _unit_draw(seed: int, cols: Sequence[Column]) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed and the given values."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def random_split(frame: DataFrame, seed: int = 123, test_fraction: float = 0.2) -> DataFrame:
    """Adds side 'train'/'test' row by row: copies of one record may land apart."""
    draw = _unit_draw(seed, [F.col(c) for c in frame.columns])
    return frame.withColumn("side", F.when(draw < F.lit(test_fraction), "test").otherwise("train"))


def keyed_split(frame: DataFrame, seed: int = 123, test_fraction: float = 0.2) -> DataFrame:
    """Adds side so every copy of one record (all columns but the copy ones) shares it."""
    record = [F.col(c) for c in frame.columns if c not in COPY_COLUMNS and c != "side"]
    draw = _unit_draw(seed, record)
    return frame.withColumn("side", F.when(draw < F.lit(test_fraction), "test").otherwise("train"))


def complete_rows(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Rows with every feature and the label present; the others can be neither fit nor scored."""
    return df.dropna(subset=[*features, label])


def distinct_training_rows(rows: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Each distinct set of features and label once, with the number of rows that share it as ``copies``.

    A record appears once per facility, which is no feature. Weighted by their
    number, its copies count as before but are fitted only once.
    """
    return rows.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias(COPIES))


def in_few_partitions(rows: DataFrame) -> DataFrame:
    """Stored rows in as few partitions as keep every core busy and hold ``ROWS_PER_TASK`` rows at most.

    Boosting runs several jobs per tree. With the many partitions a shuffle leaves,
    starting their tasks would take longer than the work in them.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(cores * max(1, -(-rows.count() // (cores * ROWS_PER_TASK))))


def predict_prices(model: PipelineModel, rows: DataFrame, features: Sequence[str], outputs: Sequence[str]) -> DataFrame:
    """Scores the rows that have every feature; returns the requested output columns."""
    return model.transform(complete_rows(rows, features)).select(*outputs)


def score_prices(model: PipelineModel, rows: DataFrame, features: Sequence[str], into: str = "predicted_price") -> DataFrame:
    """Adds the model's price to every row; null where a feature is null.

    The features come second, so columns of ``rows`` keep their values and nulls.
    """
    complete = reduce(and_, [F.col(f).isNotNull() for f in features])
    filled = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]
    scored = model.transform(rows.select(F.struct("*").alias("_row"), complete.alias("_complete"), *filled))
    return scored.select("_row.*", F.when(F.col("_complete"), F.col("prediction")).alias(into))


def price_pipeline(features: Sequence[str], label: str = LABEL, settings: dict | None = None) -> Pipeline:
    params = dict(GBT_SETTINGS, **(settings or {}))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, weightCol=COPIES, seed=7, checkpointInterval=10, **params)
    return Pipeline(stages=[assembler, gbt])


@dataclass
class PriceModel:
    model: PipelineModel
    predictions: DataFrame

    @property
    def metrics(self) -> DataFrame:
        return regression_metrics(self.predictions)


def regression_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: rows, rmse and r2 = 1 - SSE / SST; r2 is null when SST is 0.

    The label mean is one collected scalar, so SST is exact two-pass arithmetic.
    """
    y, p = F.col(label), F.col(prediction)
    mean_y = predictions.agg(F.avg(y)).first()[0]
    centered = y - F.lit(mean_y)
    stats = predictions.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(centered * centered).alias("sst"),
    )
    return stats.select(
        "rows",
        F.sqrt(F.try_divide(F.col("sse"), F.col("rows"))).alias("rmse"),
        F.when(F.col("sst") != 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )


def fit_price_model(
    split_frame: DataFrame,
    features: Sequence[str],
    outputs: Sequence[str],
    settings: dict | None = None,
) -> PriceModel:
    """Fits on the train side and scores the test side."""
    usable = complete_rows(split_frame, features)
    assembler, trees = price_pipeline(features, settings=settings).getStages()
    train = distinct_training_rows(usable.where(F.col("side") == "train"), features)
    train = assembler.transform(train).select("features", LABEL, COPIES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PipelineModel([assembler, trees.fit(in_few_partitions(train))])
    finally:
        train.unpersist()
    test = usable.where(F.col("side") == "test").drop("side")
    return PriceModel(model, predict_prices(model, test, features, outputs))


def mean_baseline_metrics(gold: DataFrame, weighting: Column) -> DataFrame:
    """RMSE and R2 of predicting each model-frame row's price by its province mean.

    Computed on gold with each row weighted by its model-frame copies, so the
    fan-out is never materialized: one pass for the means, one for the errors.
    """
    y, w = F.col(LABEL), F.col("_w")
    rows = gold.withColumn("_w", weighting.cast("double")).where(y.isNotNull() & (w > 0))
    means = rows.groupBy("province").agg((F.sum(w * y) / F.sum(w)).alias("_m"))
    overall = rows.agg((F.sum(w * y) / F.sum(w)).alias("m")).first()["m"]
    scored = join_on_keys(rows, means, ["province"])
    dev = y - F.lit(overall)
    agg = scored.agg(
        F.sum(w).alias("_rows"),
        F.sum(w * (y - F.col("_m")) * (y - F.col("_m"))).alias("_sse"),
        F.sum(w * dev * dev).alias("_sst"),
    )
    return agg.select(
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("_rows"))).alias("rmse"),
        F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def price_forecast(gold: DataFrame, horizon: int = 3) -> DataFrame:
    """Per province, a least-squares linear trend of the yearly mean price, extended ahead.

    Fits on the yearly means (one point per province and year), so a busy
    year does not outweigh a quiet one; returns the fitted trend for each
    observed year and the forecast for the next ``horizon`` years.
    """
    yearly = gold.groupBy("province", "year").agg(F.avg(LABEL).alias("avg_price"))
    fit = yearly.groupBy("province").agg(
        F.regr_slope("avg_price", "year").alias("slope"),
        F.regr_intercept("avg_price", "year").alias("intercept"),
        F.count("avg_price").cast("long").alias("years_used"),
        F.max("year").alias("last_year"),
    )
    ahead = fit.select(
        "*", F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)).alias("year")
    ).withColumn("avg_price", F.lit(None).cast("double"))
    observed = yearly.join(fit, "province")
    both = observed.unionByName(ahead.select(*observed.columns))
    return both.select(
        "province",
        F.col("year").cast("long").alias("year"),
        (F.col("year") > F.col("last_year")).alias("is_forecast"),
        "avg_price",
        (F.col("intercept") + F.col("slope") * F.col("year")).alias("trend_price"),
        "slope",
        "years_used",
    )


def price_forecast_by_area(gold: DataFrame, horizon: int = 3) -> DataFrame:
    """Per area, the least-squares line of price on year, read off at the coming years.

    An area is a province and a name; rows without a name form one area per
    province. Every area is forecast for the same years, those after the latest
    in ``gold``. An area seen in one year only keeps its mean price.
    """
    known = gold.where(F.col("year").isNotNull())
    last = F.lit(known.agg(F.max("year")).first()[0]).cast("long")
    lines = known.groupBy("province", "name").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("year").cast("long").alias("first_year"),
        F.max("year").cast("long").alias("last_year"),
        F.coalesce(F.regr_slope(LABEL, "year"), F.lit(0.0)).alias("_slope"),
        F.regr_avgx(LABEL, "year").alias("_mid_year"),
        F.regr_avgy(LABEL, "year").alias("_mid_price"),
    )
    ahead = lines.withColumn("year", F.explode(F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda k: last + k)))
    price = F.col("_mid_price") + F.col("_slope") * (F.col("year") - F.col("_mid_year"))
    return ahead.select("province", "name", "year", "records", "first_year", "last_year", price.alias("forecast_price"))


def backtest_area_forecasts(gold: DataFrame) -> DataFrame:
    """How far area forecasts would have missed each year's known prices, had they been made the year before.

    For every area and year, the line of ``price_forecast_by_area`` is fitted to the
    area's earlier years only, from running sums, and read off at the year. Returned per
    province and year: the areas compared, the mean absolute error against their mean
    price, and that of repeating the area's last known yearly mean.
    """
    area = Window.partitionBy("province", "name")
    known = gold.where(F.col("year").isNotNull() & F.col(LABEL).isNotNull())
    # Years since 2000 keep the sums of squares small, and so exact.
    x, y = F.col("year") - 2000, F.col(LABEL)
    sums = {"n": F.count(y), "sx": F.sum(x), "sy": F.sum(y), "sxx": F.sum(x * x), "sxy": F.sum(x * y)}
    yearly = known.groupBy("province", "name", "year").agg(*[v.alias(k) for k, v in sums.items()])
    earlier = area.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    mean = F.col("sy") / F.col("n")
    past = yearly.select(
        "province", "year", x.alias("x"), mean.alias("actual"), F.lag(mean).over(area.orderBy("year")).alias("naive"),
        *[F.sum(k).over(earlier).alias(k) for k in sums],
    ).where("n > 0")
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    spread = n * F.col("sxx") - sx * sx
    slope = F.when(spread > 0, (n * F.col("sxy") - sx * sy) / spread).otherwise(0.0)
    missed = past.withColumn("forecast", sy / n + slope * (F.col("x") - sx / n))
    return missed.groupBy("province", F.col("year").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("areas"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mean_abs_error"),
    )
