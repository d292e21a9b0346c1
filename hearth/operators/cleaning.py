"""Cleaning operators: coordinate checks, fills, dedupe, casts, outliers.

Table-wide statistics (means, medians, quartiles, bounds) are computed by
one aggregate job each and returned to the driver as a handful of scalars,
then applied to every row as literals. That keeps each plan a single scan
instead of an aggregate joined back to its own input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hearth.functions.columns import LATITUDE_RANGE, LONGITUDE_RANGE, coordinates_invalid
from hearth.operators.ranks import approx_quantiles, exact_quantiles


def flag_invalid_coordinates(
    df: DataFrame,
    lat_range: tuple[float, float] = LATITUDE_RANGE,
    lon_range: tuple[float, float] = LONGITUDE_RANGE,
    flag: str = "invalid_coordinates",
) -> DataFrame:
    """Adds a never-null flag: true if a non-null coordinate is outside its range."""
    return df.withColumn(flag, coordinates_invalid("latitude", "longitude", lat_range, lon_range))


def column_means(df: DataFrame, cols: Sequence[str], where: Column | None = None, weight: Column | None = None) -> dict[str, float | None]:
    """Means of the given columns in one job, skipping nulls (optionally only where a condition holds).

    With ``weight``, a row counts that many times.
    """
    aggs = []
    for c in cols:
        value = F.col(c) if where is None else F.when(where, F.col(c))
        mean = F.avg(value) if weight is None else F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
        aggs.append(mean.alias(c))
    row = df.agg(*aggs).first()
    return {c: row[c] for c in cols}


def coordinate_means(df: DataFrame, valid_only: bool = False, flag: str = "invalid_coordinates", weight: Column | None = None) -> tuple:
    """Mean latitude and longitude; with ``valid_only`` only over unflagged rows."""
    where = ~F.col(flag) if valid_only else None
    means = column_means(df, ["latitude", "longitude"], where, weight)
    return means["latitude"], means["longitude"]


def repair_coordinates(df: DataFrame, means: tuple, flag: str = "invalid_coordinates") -> DataFrame:
    """Replaces both coordinates of flagged rows with the given means and keeps the flag."""
    lat, lon = means
    bad = F.col(flag)
    return df.withColumns(
        {
            "latitude": F.when(bad, F.lit(lat).cast("double")).otherwise(F.col("latitude")),
            "longitude": F.when(bad, F.lit(lon).cast("double")).otherwise(F.col("longitude")),
        }
    )


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    relative_error: float = 0.0,
) -> DataFrame:
    """Quantiles of several columns in one job: rows (column_name, p, n, value as double).

    The columns are unpivoted into (column_name, value) first, so all of them
    share one scan and one shuffle. Columns without values get no row.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    )
    long = df.select(pairs.alias("kv")).select("kv.column_name", "kv.value")
    if relative_error > 0:
        return approx_quantiles(long, "value", probs, ["column_name"], relative_error)
    return exact_quantiles(long, "value", probs, ["column_name"])


def quantile_table(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], relative_error: float = 0.0
) -> dict[tuple[str, float], float]:
    """Collects column_quantiles as {(column, p): value}; at most len(cols) * len(probs) rows."""
    rows = column_quantiles(df, cols, probs, relative_error).collect()
    return {(r["column_name"], float(r["p"])): r["value"] for r in rows}


def fill_median(
    df: DataFrame,
    cols: Sequence[str] = ("average_price", "rooms", "area_size_m2", "latitude", "longitude"),
    relative_error: float = 0.0,
) -> DataFrame:
    """Fills nulls with each column's median over all rows; a column without values stays null."""
    medians = quantile_table(df, cols, [0.5], relative_error)
    types = dict(df.dtypes)
    fills = {}
    for c in cols:
        m = medians.get((c, 0.5))
        if m is not None:
            fills[c] = F.coalesce(F.col(c), F.lit(m).cast(types[c]))
    return df.withColumns(fills) if fills else df


def fill_null_array(df: DataFrame, col: str = "facilities", value: str = "Unknown") -> DataFrame:
    """A null array becomes [value]; an empty array stays empty."""
    return df.withColumn(col, F.coalesce(F.col(col), F.array(F.lit(value))))


def drop_duplicate_rows(df: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Whole-row distinct, including struct and array columns (array order matters).

    Copies are merged map-side before the shuffle, so a heavily repeated row
    costs one row per task, not one per copy.

    With ``near``, rows that are equal in those columns stay beside each other, which
    makes the shuffle and whatever is stored from the result several times smaller.
    Rows with a null in the first of them are dealt out by their whole content, so
    that they don't gather in one task.
    """
    if not near:
        return df.dropDuplicates()
    place = F.when(F.col(near[0]).isNotNull(), F.xxhash64(*near)).otherwise(F.xxhash64(*df.columns))
    # Equal rows have equal places, so the rows needn't be shuffled again to be compared.
    return df.withColumn("_place", place).repartition("_place").dropDuplicates().drop("_place")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts columns; a value that does not fit becomes null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def iqr_bounds(df: DataFrame, column: str, k: float = 1.5, relative_error: float = 0.0) -> tuple:
    """Lower and upper fences Q1 - k*IQR and Q3 + k*IQR; (None, None) without values."""
    q = quantile_table(df, [column], [0.25, 0.75], relative_error)
    q1, q3 = q.get((column, 0.25)), q.get((column, 0.75))
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def inside(column: str, bounds: tuple) -> Column:
    """Whether lo <= x <= hi; null values and missing bounds are never inside."""
    lo, hi = bounds
    if lo is None or hi is None:
        return F.lit(False)
    x = F.col(column)
    return x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi))


def remove_outliers(df: DataFrame, column: str, k: float = 1.5, relative_error: float = 0.0) -> DataFrame:
    """Keeps rows inside the interquartile fences of one column, in a single pass over the kept rows."""
    return df.where(inside(column, iqr_bounds(df, column, k, relative_error)))


def remove_outliers_chain(
    df: DataFrame,
    columns: Sequence[str] = ("average_price", "rooms", "area_size_m2"),
    k: float = 1.5,
    relative_error: float = 0.0,
    observation: Observation | None = None,
) -> DataFrame:
    """Applies the fences of one column after the other, each taken from the rows that the earlier ones kept.

    Pass stored rows: finding a fence then reads only its own column and those of the
    earlier fences. ``observation`` gets the number of rows kept by each column's fence,
    from the first job that reads the result.
    """
    kept = F.lit(True)
    passed = []
    for column in columns:
        kept = kept & inside(column, iqr_bounds(df.where(kept), column, k, relative_error))
        passed.append(F.count_if(kept).alias(column))
    return (df.observe(observation, *passed) if observation else df).where(kept)


def null_profile(df: DataFrame) -> DataFrame:
    """One row with the null count of each top-level column, same names and order.

    A null struct or array counts; a struct with null fields, an empty array
    and NaN do not.
    """
    return df.select(*[F.count(F.when(F.col(c).isNull(), 1)).cast("long").alias(c) for c in df.columns])
