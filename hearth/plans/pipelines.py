"""The batch chain: bronze documents -> silver -> gold -> model frame -> reports.

Each step is a DataFrame function; the writers around them decide where the
layers live. Table-wide statistics are small collected scalars, and the
stored layers cut lineage between steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hearth.operators import cleaning, features, nested
from hearth.schemas import GOLD, SILVER, column_names
from hearth.sources.tables import write_table

FILL_COLUMNS = ("average_price", "rooms", "area_size_m2", "latitude", "longitude")
OUTLIER_COLUMNS = ("average_price", "rooms", "area_size_m2")
# What all yearly records of an area have in common.
AREA_COLUMNS = ("name", "province", "population", "area_population", "latitude", "longitude", "area_size_km2")
GOLD_CASTS = {"average_price": "double", "area_size_m2": "double", "rooms": "int"}

# Rank errors of the approximate statistics: medians may come from anywhere
# between the quartiles, quartiles within five percent of their rank.
APPROX_MEDIAN_ERROR = 0.25
APPROX_QUARTILE_ERROR = 0.05


def flatten_and_flag(bronze: DataFrame, keep: tuple = ()) -> DataFrame:
    """Silver rows before coordinate repair: one per housing record, flagged.

    ``keep`` carries extra document columns (such as doc_id) in front.
    """
    doc_cols = [*keep, *nested.DOCUMENT_COLUMNS]
    rows = nested.explode_housing(nested.explode_areas(bronze, doc_cols), doc_cols)
    return cleaning.flag_invalid_coordinates(rows)


def bronze_to_silver(bronze: DataFrame, valid_only: bool = False) -> DataFrame:
    """Flatten, flag impossible coordinates and replace them with table-wide means.

    The means are taken over all flattened rows, so each area weighs by its
    number of records; by default flagged values are included, with
    ``valid_only`` only unflagged ones count. They are computed on areas, so
    records are flattened only once.
    """
    areas = cleaning.flag_invalid_coordinates(nested.area_coordinates(bronze))
    means = cleaning.coordinate_means(areas, valid_only=valid_only, weight=F.col("records"))
    return cleaning.repair_coordinates(flatten_and_flag(bronze), means).select(*column_names(SILVER))


@dataclass
class GoldResult:
    gold: DataFrame
    scaler: DataFrame
    stage_counts: list[tuple[int, str, int]]


def silver_to_gold(silver: DataFrame, folder: str, approximate: bool = False) -> GoldResult:
    """Median fill, null facilities, dedupe, casts, chained outlier fences, price per m2, scaling.

    Statistics are exact (value at rank ceil(p*n)) unless ``approximate``,
    which uses one-pass sketches with bounded rank error. The deduplicated rows
    are stored in ``folder``, so each fence scans only the columns it needs. The
    rows kept at every stage are counted by the jobs that run anyway.
    """
    median_error = APPROX_MEDIAN_ERROR if approximate else 0.0
    quartile_error = APPROX_QUARTILE_ERROR if approximate else 0.0
    read, kept = Observation(), Observation()
    filled = cleaning.fill_median(silver, FILL_COLUMNS, relative_error=median_error)
    filled = cleaning.fill_null_array(filled, "facilities", "Unknown").observe(read, F.count(F.lit(1)).alias("silver"))
    typed = cleaning.cast_columns(cleaning.drop_duplicate_rows(filled, AREA_COLUMNS), GOLD_CASTS)
    write_table(typed, folder)
    distinct = silver.sparkSession.read.schema(typed.schema).parquet(folder)
    fenced = cleaning.remove_outliers_chain(distinct, OUTLIER_COLUMNS, 1.5, quartile_error, kept)
    scaled, scaler = features.min_max_scale(features.add_price_per_m2(fenced))
    counts = [("silver", read.get["silver"]), ("deduplicated", distinct.count())]
    counts += [(f"{column}_fenced", kept.get[column]) for column in OUTLIER_COLUMNS]
    return GoldResult(scaled.select(*column_names(GOLD)), scaler, [(i, name, rows) for i, (name, rows) in enumerate(counts, 1)])


def gold_to_model_frame(gold: DataFrame, keyed: bool = False) -> DataFrame:
    return features.model_frame(gold, keyed=keyed)


def silver_stream_rows(bronze: DataFrame) -> DataFrame:
    """Flattened, flagged, unrepaired rows with their source identity; works on streams."""
    rows = flatten_and_flag(bronze, keep=("doc_id", "version", "landed_at"))
    return rows.select("doc_id", "version", "landed_at", *column_names(SILVER))
