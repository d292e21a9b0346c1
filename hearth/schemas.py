"""Declared schemas of every layer, so no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

TAX_RATE = T.StructType(
    [
        T.StructField("GST", T.DoubleType()),
        T.StructField("PST", T.DoubleType()),
        T.StructField("HST", T.DoubleType()),
        T.StructField("total_tax_rate", T.DoubleType()),
    ]
)

STRINGS = T.ArrayType(T.StringType())

HOUSING_RECORD = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("average_price", T.LongType()),
        T.StructField("rooms", T.LongType()),
        T.StructField("area_size_m2", T.LongType()),
        T.StructField("facilities", STRINGS),
    ]
)

AREA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("area_size_km2", T.DoubleType()),
        T.StructField("jobs_opportunities", STRINGS),
        T.StructField("area_facilities", STRINGS),
        T.StructField("housing_data", T.ArrayType(HOUSING_RECORD)),
    ]
)

# A province document as it is exported to the landing folder.
DOCUMENT = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("tax_rate", TAX_RATE),
        T.StructField("areas", T.ArrayType(AREA)),
    ]
)

# A landed document in the bronze table, with its identity and landing times.
BRONZE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + DOCUMENT.fields
)

SILVER = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("tax_rate", TAX_RATE),
        T.StructField("name", T.StringType()),
        T.StructField("area_population", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("area_size_km2", T.DoubleType()),
        T.StructField("year", T.LongType()),
        T.StructField("average_price", T.LongType()),
        T.StructField("rooms", T.LongType()),
        T.StructField("area_size_m2", T.LongType()),
        T.StructField("facilities", STRINGS),
        T.StructField("invalid_coordinates", T.BooleanType()),
    ]
)

_GOLD_TYPES = {
    "average_price": T.DoubleType(),
    "rooms": T.IntegerType(),
    "area_size_m2": T.DoubleType(),
}

GOLD = T.StructType(
    [T.StructField(f.name, _GOLD_TYPES.get(f.name, f.dataType)) for f in SILVER.fields]
    + [
        T.StructField("price_per_m2", T.DoubleType()),
        T.StructField("features_normalized", T.ArrayType(T.DoubleType())),
    ]
)

# Columns of the model frame (flattened_housing), in order.
MODEL_FRAME_COLUMNS = [
    "latitude",
    "longitude",
    "name",
    "population",
    "price_per_m2",
    "province",
    "rooms",
    "year",
    "features_normalized_type",
    "GST",
    "HST",
    "PST",
    "average_price",
    "area_size_km2",
    "population_density",
    "total_tax_rate",
    "facility_count",
    "features_normalized_value",
    "facility",
    "population_price_interaction",
    "rooms_latitude_interaction",
]

LANDED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

PAGE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("page", T.LongType()),
        T.StructField("page_size", T.LongType()),
    ]
)

PROVINCES = T.StructType(
    [
        T.StructField("province_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("gst", T.DoubleType()),
        T.StructField("pst", T.DoubleType()),
        T.StructField("hst", T.DoubleType()),
        T.StructField("total_tax_rate", T.DoubleType()),
    ]
)

VOCAB_TERMS = T.StructType(
    [
        T.StructField("vocabulary", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("term", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "bronze_documents": BRONZE,
    "landed_files": LANDED_FILES,
    "page_requests": PAGE_REQUESTS,
    "provinces": PROVINCES,
    "vocab_terms": VOCAB_TERMS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
