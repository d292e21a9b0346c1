"""Derived features: price per square metre, min-max scaling, the model frame."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.columns import facility_count, population_density, price_per_m2, total_tax_rate
from hearth.operators.nested import explode_positions, flatten_gold
from hearth.schemas import MODEL_FRAME_COLUMNS

# Record ids are numbered in 2 ** SLICE_BITS slices, so that none is large.
SLICE_BITS = 14

SCALED_COLUMNS = ("average_price", "area_size_m2", "price_per_m2")

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)


def add_price_per_m2(df: DataFrame) -> DataFrame:
    return df.withColumn("price_per_m2", price_per_m2("average_price", "area_size_m2"))


def explode_normalized(df: DataFrame, pos_name: str | None = None) -> DataFrame:
    """One row per scaled component as features_normalized_value; positions kept on request."""
    return explode_positions(df, "features_normalized", "features_normalized_value", pos_name)


def explode_facilities(df: DataFrame, pos_name: str | None = None) -> DataFrame:
    """One row per facility; an empty list gives no row."""
    return explode_positions(df, "facilities", "facility", pos_name)


def fit_min_max(df: DataFrame, cols: Sequence[str] = SCALED_COLUMNS) -> DataFrame:
    """Scaler parameters in one aggregate: (position, column_name, min_value, max_value, rows)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.count(x).alias(f"{c}__n")]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__n").cast("long").alias("rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.inline(rows))


def apply_min_max(df: DataFrame, params: list, out_col: str = "features_normalized") -> DataFrame:
    """Packs (x - min) / (max - min) of each fitted column into an array of doubles.

    A constant column scales to 0.5 and a null value stays null, so the
    array always has one element per column and positions never shift.
    """
    parts = []
    for p in sorted(params, key=lambda r: r["position"]):
        x = F.col(p["column_name"]).cast("double")
        lo, hi = p["min_value"], p["max_value"]
        if lo is None or hi is None:
            parts.append(F.lit(None).cast("double"))
        elif hi == lo:
            parts.append(F.when(x.isNotNull(), F.lit(0.5)))
        else:
            parts.append((x - F.lit(lo)) / F.lit(hi - lo))
    return df.withColumn(out_col, F.array(*parts))


def min_max_scale(df: DataFrame, cols: Sequence[str] = SCALED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Fits and applies the scaler; returns (scaled rows, parameters as a small DataFrame)."""
    params_df = fit_min_max(df, cols)
    params = [r.asDict() for r in params_df.collect()]
    spark: SparkSession = df.sparkSession
    return apply_min_max(df, params), spark.createDataFrame(params, SCALER_SCHEMA)


def interaction_terms(df: DataFrame) -> DataFrame:
    """Province population x price per m2, and rooms x latitude."""
    return df.withColumns(
        {
            "population_price_interaction": F.col("population") * F.col("price_per_m2"),
            "rooms_latitude_interaction": F.col("rooms") * F.col("latitude"),
        }
    )


def with_record_ids(gold: DataFrame) -> DataFrame:
    """Adds ``record_id``: the row's place, from 1, in an order of all rows that depends on their content alone.

    Gold rows are distinct, so ids are unique and the same on every run. The order
    goes by a hash first, which spreads rows evenly, and by all columns where hashes
    are equal. The first bits of the hash deal the rows into slices of about equal
    size; once the slices are counted, each is numbered on its own, in one shuffle.
    """
    columns = [F.col(c) for c in gold.columns]
    digest = F.xxhash64(*columns)
    slice_of = F.shiftright(digest, 64 - SLICE_BITS)
    counted = gold.groupBy(slice_of.alias("_slice")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select(F.col("_slice").alias("_at"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_slice").orderBy("_digest", *columns))
    numbered = gold.withColumns({"_digest": digest, "_slice": slice_of}).withColumn("_place", place)
    placed = numbered.join(F.broadcast(offsets), F.col("_slice") == F.col("_at"))
    return placed.select(*gold.columns, (F.col("_before") + F.col("_place")).alias("record_id"))


def model_frame(
    gold: DataFrame, keyed: bool = False, carry: Sequence[str] = (), only: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Widens gold: one row per gold row x scaled component x facility.

    ``carry`` names further columns of ``gold`` to keep, in front. ``only`` tests a
    facility; rows of others are never made (don't combine it with ``keyed``).

    Empty facilities give no rows. With ``keyed``, keeps ``record_id`` (see
    ``with_record_ids``) and adds ``component`` and ``facility_pos`` (1-based
    positions), so copies can be told apart.
    """
    df = flatten_gold(gold).withColumns(
        {
            "population_density": population_density("population", "area_size_km2"),
            "total_tax_rate": total_tax_rate("GST", "HST", "PST"),
            "facility_count": facility_count("facilities"),
            "features_normalized_type": F.lit(1).cast("long"),
        }
    )
    if only is not None:
        df = df.withColumn("facilities", F.filter("facilities", only)).where(F.size("facilities") > 0)
    df = explode_normalized(df, "component" if keyed else None)
    df = explode_facilities(df, "facility_pos" if keyed else None)
    df = interaction_terms(df)
    cols = (["record_id", "component", "facility_pos"] if keyed else []) + MODEL_FRAME_COLUMNS
    return df.select(*carry, *cols)


def landed_record_features(areas: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per yearly record of landed areas, with the model's features from its own values.

    They follow the rules of the model frame; a missing facility list counts as one
    facility. ``keep`` names columns of ``areas`` to keep; ``record_pos`` is the record's place.
    """
    records = areas.select("*", F.posexplode("housing_data").alias("_pos", "_record")).select(
        *keep, (F.col("_pos") + 1).alias("record_pos"), "_record.*", "latitude", "longitude", "population",
        *[F.col("tax_rate")[t].alias(t) for t in ("GST", "HST", "PST")], population_density("population", "area_size_km2").alias("population_density"),
    )
    return records.withColumns(
        {
            "total_tax_rate": total_tax_rate("GST", "HST", "PST"),
            "facility_count": F.when(F.col("facilities").isNull(), 1).otherwise(facility_count("facilities")),
            "rooms_latitude_interaction": F.col("rooms") * F.col("latitude"),
        }
    )
