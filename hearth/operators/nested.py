"""Unnesting and nesting of province documents.

A document holds areas, and an area holds yearly housing records. Flattening
is a chain of generators (no shuffle); nesting back is two grouped
aggregations, each bounded by the size of one area or one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.ranks import row_positions
from hearth.schemas import AREA, HOUSING_RECORD

DOCUMENT_COLUMNS = ["province", "population", "tax_rate"]
AREA_FIELDS = ["name", "area_population", "latitude", "longitude", "area_size_km2"]
# What flat rows take from an area; jobs and amenities are dropped.
FLAT_FIELDS = ["name", "population", "latitude", "longitude", "area_size_km2", "housing_data"]
HOUSING_FIELDS = [f.name for f in HOUSING_RECORD.fields]


def explode_areas(bronze: DataFrame, keep: Sequence[str] = DOCUMENT_COLUMNS, fields: Sequence[str] = FLAT_FIELDS) -> DataFrame:
    """One row per area element as ``area``, with the given fields, beside the given document columns.

    Null or empty ``areas`` give no row. Fields are picked before the areas are
    unnested, so that the others are not even read.
    """
    areas = F.arrays_zip(*[F.col("areas")[f].alias(f) for f in fields])
    return bronze.select(*keep, F.explode(areas).alias("area"))


def area_coordinates(bronze: DataFrame) -> DataFrame:
    """Coordinates of every area, with its number of housing ``records``."""
    a = F.col("area")
    records = F.when(a["housing_data"].isNotNull(), F.size(a["housing_data"])).otherwise(0)
    rows = explode_areas(bronze, [], ["latitude", "longitude", "housing_data"])
    return rows.select(a["latitude"].alias("latitude"), a["longitude"].alias("longitude"), records.alias("records"))


def explode_housing(areas: DataFrame, keep: Sequence[str] = DOCUMENT_COLUMNS) -> DataFrame:
    """One row per housing record of each area: the silver row shape, without the flag.

    The area's ``population`` becomes ``area_population``; jobs and area
    amenities are dropped. Null or empty ``housing_data`` give no row.
    """
    a = F.col("area")
    rows = areas.select(
        *keep,
        a["name"].alias("name"),
        a["population"].alias("area_population"),
        a["latitude"].alias("latitude"),
        a["longitude"].alias("longitude"),
        a["area_size_km2"].alias("area_size_km2"),
        F.explode(a["housing_data"]).alias("h"),
    )
    return rows.select(*keep, *AREA_FIELDS, *[F.col("h")[f].alias(f) for f in HOUSING_FIELDS])


def area_rows(bronze: DataFrame, keep: Sequence[str], outer: bool = False) -> DataFrame:
    """One row per area with its 1-based ``area_pos`` and every area field.

    With ``outer``, a document with null or empty areas gives one row with
    ``area_pos`` 0 and null area fields, and ``areas_count`` is added.
    """
    if outer:
        base = bronze.select(
            *keep,
            F.when(F.col("areas").isNotNull(), F.size("areas")).cast("int").alias("areas_count"),
            F.posexplode_outer("areas").alias("_pos", "area"),
        )
        pos = F.when(F.col("area").isNull() & (F.coalesce(F.col("areas_count"), F.lit(0)) == 0), F.lit(0)).otherwise(
            F.col("_pos") + 1
        )
        keep = [*keep, "areas_count"]
    else:
        base = bronze.select(*keep, F.posexplode("areas").alias("_pos", "area"))
        pos = F.col("_pos") + 1
    a = F.col("area")
    fields = [
        a[f.name].alias("area_population" if f.name == "population" else f.name) for f in AREA.fields
    ]
    return base.select(*keep, pos.cast("int").alias("area_pos"), *fields)


def flatten_gold(gold: DataFrame) -> DataFrame:
    """Lifts the three tax rates out of ``tax_rate``; null when the struct is null."""
    t = F.col("tax_rate")
    return gold.withColumns({"GST": t["GST"], "HST": t["HST"], "PST": t["PST"]})


def explode_positions(df: DataFrame, array_col: str, value_name: str, pos_name: str | None = None) -> DataFrame:
    """One row per element; an empty or null array gives no row.

    With ``pos_name`` the 1-based position is kept, so copies stay apart.
    """
    others = [c for c in df.columns if c != array_col]
    if pos_name is None:
        return df.select(*others, F.explode(array_col).alias(value_name))
    exploded = df.select(*others, F.posexplode(array_col).alias(pos_name, value_name))
    return exploded.withColumn(pos_name, (F.col(pos_name) + 1).cast("int"))


def keep_columns(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Keeps the wanted columns that exist, in the requested order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def nest_documents(silver: DataFrame) -> DataFrame:
    """Folds flat rows back into documents, stated one row per area.

    A document is a distinct (province, population, tax_rate); its areas are
    the distinct area field tuples, ordered ascending with nulls first, and
    each area holds its records sorted by year and the other record fields.
    Grouping first by area and then by document keeps every group bounded by
    one area's or one document's size, never by a whole province.
    """
    record = F.struct(*[F.col(f) for f in HOUSING_FIELDS])
    per_area = silver.groupBy(*DOCUMENT_COLUMNS, *AREA_FIELDS).agg(
        F.array_sort(F.collect_list(record)).alias("housing_data")
    )
    # array_sort orders structs field by field with nulls first, which is
    # exactly the record order wanted: year, price, rooms, floor area, facilities.
    order = [F.col(c).asc_nulls_first() for c in AREA_FIELDS]
    placed = row_positions(per_area, order, group_cols=DOCUMENT_COLUMNS)
    return placed.select(*DOCUMENT_COLUMNS, F.col("_position").cast("int").alias("area_pos"), *AREA_FIELDS, "housing_data")
