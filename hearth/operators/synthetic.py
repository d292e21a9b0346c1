"""Reproducible synthetic province documents and planted anomalies.

Every random value is a hash of the seed, the row's key and the field's
name, mapped to [0, 1). Output therefore depends only on the inputs and the
seed, never on partitioning or task order, and any area can be regenerated
on its own. Terms are drawn as positions in their vocabulary, which are then
joined with it, so a vocabulary may have any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.schemas import HOUSING_RECORD, TAX_RATE
from hearth.sources.tables import spread

_SCALE = 2**31

# Ranges of the generated values, bounds included.
AREAS_PER_DOCUMENT = (50, 100)
YEARS = (2014, 2024)
AREA_NAME_NUMBERS = 10_000
AREA_POPULATION_MIN = 1_000
LATITUDES = (42.0, 83.0)
LONGITUDES = (-141.0, -53.0)
AREA_KM2 = (100.0, 5000.0)
PRICES = (200_000, 2_000_000)
ROOMS = (2, 8)
FLOOR_M2 = (60, 400)
JOBS_PER_AREA = (3, 6)
AMENITIES_PER_AREA = (3, 7)
FACILITIES_PER_RECORD = (2, 6)
# Planted anomalies: impossible coordinates, luxury prices, inflated
# population, and an empty job list.
ANOMALY_KINDS = ["coordinates", "price", "population", "missing_jobs"]
ANOMALY_LATITUDES = (90.0, 100.0)
ANOMALY_LONGITUDES = (-180.0, -160.0)
ANOMALY_PRICES = (5_000_000, 10_000_000)


def draw(seed: int, key: Sequence[Column], field: str) -> Column:
    """A uniform value in [0, 1) determined by seed, key and field name."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), *key)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def draw_int(seed: int, key: Sequence[Column], field: str, lo: Column | int, hi: Column | int) -> Column:
    """A uniform integer in [lo, hi]."""
    lo_c, hi_c = F.lit(lo) if isinstance(lo, int) else lo, F.lit(hi) if isinstance(hi, int) else hi
    return (lo_c + F.floor(draw(seed, key, field) * (hi_c - lo_c + F.lit(1)))).cast("long")


def draw_real(seed: int, key: Sequence[Column], field: str, lo: float, hi: float, digits: int | None = None) -> Column:
    x = F.lit(lo) + draw(seed, key, field) * F.lit(hi - lo)
    return F.round(x, digits) if digits is not None else x


def draw_positions(seed: int, key: Sequence[Column], field: str, size: int, lo: int, hi: int) -> Column:
    """lo..hi distinct positions within 1..size, every set as likely (Floyd's sampling); all positions if there are fewer."""
    count = F.least(draw_int(seed, key, field + ":n", lo, hi), F.lit(size)).cast("int")
    lasts = F.when(count > 0, F.sequence(F.lit(size) - count + 1, F.lit(size))).otherwise(F.array().cast("array<int>"))

    def add(drawn: Column, last: Column) -> Column:
        position = draw_int(seed, [*key, last], field, 1, last).cast("int")
        return F.array_append(drawn, F.when(F.array_contains(drawn, position), last).otherwise(position))

    return F.aggregate(lasts, F.array().cast("array<int>"), add)


def vocabulary_sizes(vocab_terms: DataFrame) -> dict[str, int]:
    """Terms per vocabulary; their positions run from 1 without gaps."""
    return {r["vocabulary"]: int(r["size"]) for r in vocab_terms.groupBy("vocabulary").agg(F.max("position").alias("size")).collect()}


def look_up_terms(areas: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """Replaces drawn positions by their terms, in the order drawn.

    Each area's positions are listed, joined with the vocabulary and gathered again per
    area, so no task needs a whole vocabulary. The area itself travels with the first of
    its rows.
    """
    key = ["province", "doc_no", "area_pos"]

    def slot(vocabulary: str, year: Column, positions: Column) -> Column:
        return F.struct(F.lit(vocabulary).alias("vocabulary"), year.cast("long").alias("year"), positions.alias("positions"))

    slots = F.concat(
        F.array(
            slot("", F.lit(0), F.array(F.lit(0))),
            slot("jobs", F.lit(0), F.col("jobs_opportunities")),
            slot("area_amenities", F.lit(0), F.col("area_facilities")),
        ),
        F.transform("housing_data", lambda h: slot("house_facilities", h["year"], h["facilities"])),
    )
    area = F.struct(*[c for c in areas.columns if c not in key])
    listed = areas.select(*key, area.alias("area"), F.explode(slots).alias("slot"))
    area = F.when(F.col("slot.vocabulary") == "", F.col("area")).alias("area")
    listed = listed.select(*key, area, "slot.vocabulary", "slot.year", F.posexplode("slot.positions").alias("at", "position"))
    named = listed.join(vocab_terms.select("vocabulary", "position", "term"), ["vocabulary", "position"], "left")
    term = F.when(F.col("term").isNotNull(), F.struct("vocabulary", "year", "at", "term"))
    gathered = named.groupBy(*key).agg(F.first("area", ignorenulls=True).alias("area"), F.array_sort(F.collect_list(term)).alias("terms"))

    def terms(vocabulary: str, year: Column) -> Column:
        return F.transform(F.filter("terms", lambda t: (t["vocabulary"] == vocabulary) & (t["year"] == year)), lambda t: t["term"])

    records = F.transform("housing_data", lambda h: h.withField("facilities", terms("house_facilities", h["year"])))
    out = gathered.select(*key, "area.*", "terms").withColumns(
        {"jobs_opportunities": terms("jobs", F.lit(0)), "area_facilities": terms("area_amenities", F.lit(0)), "housing_data": records}
    )
    return out.select(*areas.columns)


def generate_documents(
    provinces: DataFrame,
    vocab_terms: DataFrame,
    seed: int = 0,
    docs_per_province: int = 1,
    anomaly_rate: float = 0.01,
) -> DataFrame:
    """Synthetic documents, stated one row per area.

    Key columns (province, doc_no, area_pos) drive every draw. The spread of
    work follows the provinces and documents; at scale, raise
    ``docs_per_province`` and the rows are spread by the explode over tasks.
    """
    sizes = vocabulary_sizes(vocab_terms)
    tax = F.struct(
        F.col("gst").cast("double").alias("GST"),
        F.col("pst").cast("double").alias("PST"),
        F.col("hst").cast("double").alias("HST"),
        F.col("total_tax_rate").cast("double").alias("total_tax_rate"),
    ).cast(TAX_RATE)
    docs = provinces.select(
        "province", "population", tax.alias("tax_rate"),
        F.explode(F.sequence(F.lit(1), F.lit(int(docs_per_province)))).alias("doc_no"),
    )
    docs = spread(docs)
    doc_key = [F.col("province"), F.col("doc_no")]
    n_areas = draw_int(seed, doc_key, "areas", *AREAS_PER_DOCUMENT).cast("int")
    areas = docs.select("*", F.explode(F.sequence(F.lit(1), n_areas)).alias("area_pos"))
    key = [F.col("province"), F.col("doc_no"), F.col("area_pos")]
    half = F.floor(F.col("population") / 2).cast("long")

    def record(year: Column) -> Column:
        k = [*key, year]
        return F.struct(
            year.cast("long").alias("year"),
            draw_int(seed, k, "price", *PRICES).alias("average_price"),
            draw_int(seed, k, "rooms", *ROOMS).alias("rooms"),
            draw_int(seed, k, "m2", *FLOOR_M2).alias("area_size_m2"),
            draw_positions(seed, k, "facilities", sizes.get("house_facilities", 0), *FACILITIES_PER_RECORD).alias("facilities"),
        )

    years = F.sequence(F.lit(YEARS[0]).cast("long"), F.lit(YEARS[1]).cast("long"))
    base = areas.select(
        "province",
        "doc_no",
        "area_pos",
        F.col("population").cast("long").alias("population"),
        "tax_rate",
        F.format_string(
            "Area_%d_%s", draw_int(seed, key, "name", 1, AREA_NAME_NUMBERS), F.substring("province", 1, 3)
        ).alias("name"),
        draw_int(seed, key, "area_population", F.lit(AREA_POPULATION_MIN), F.greatest(half, F.lit(AREA_POPULATION_MIN))).alias(
            "area_population"
        ),
        draw_real(seed, key, "latitude", *LATITUDES, digits=6).alias("latitude"),
        draw_real(seed, key, "longitude", *LONGITUDES, digits=6).alias("longitude"),
        draw_real(seed, key, "area_size_km2", *AREA_KM2).alias("area_size_km2"),
        draw_positions(seed, key, "jobs", sizes.get("jobs", 0), *JOBS_PER_AREA).alias("jobs_opportunities"),
        draw_positions(seed, key, "amenities", sizes.get("area_amenities", 0), *AMENITIES_PER_AREA).alias("area_facilities"),
        F.transform(years, record).alias("housing_data"),
    )
    named = look_up_terms(base, vocab_terms).withColumn("housing_data", F.col("housing_data").cast(T.ArrayType(HOUSING_RECORD)))
    planted = plant_anomalies(named, key, seed, anomaly_rate)
    return planted.drop("anomaly")


def plant_anomalies(areas: DataFrame, key: Sequence[Column], seed: int, rate: float) -> DataFrame:
    """Corrupts each area with probability ``rate`` in one of four ways; names it in ``anomaly``."""
    chosen = draw(seed, key, "anomaly") < F.lit(float(rate))
    kinds = F.array(*[F.lit(k) for k in ANOMALY_KINDS])
    kind = F.when(chosen, F.element_at(kinds, draw_int(seed, key, "anomaly_kind", 1, len(ANOMALY_KINDS)).cast("int")))
    out = areas.withColumn("anomaly", kind)

    def is_kind(k: str) -> Column:
        return F.coalesce(F.col("anomaly") == F.lit(k), F.lit(False))

    luxury = F.transform(
        "housing_data",
        lambda h: F.when(h.isNull(), h).otherwise(
            h.withField(
                "average_price",
                F.when(
                    h["average_price"].isNotNull(),
                    draw_int(seed, [*key, h["year"]], "anomaly_price", *ANOMALY_PRICES),
                ),
            )
        ),
    )
    return out.withColumns(
        {
            "latitude": F.when(is_kind("coordinates"), draw_real(seed, key, "anomaly_lat", *ANOMALY_LATITUDES, digits=6)).otherwise(
                F.col("latitude")
            ),
            "longitude": F.when(
                is_kind("coordinates"), draw_real(seed, key, "anomaly_lon", *ANOMALY_LONGITUDES, digits=6)
            ).otherwise(F.col("longitude")),
            "housing_data": F.when(is_kind("price"), luxury).otherwise(F.col("housing_data")),
            "area_population": F.when(is_kind("population"), F.col("population") * 2).otherwise(F.col("area_population")),
            "jobs_opportunities": F.when(is_kind("missing_jobs"), F.array().cast("array<string>")).otherwise(
                F.col("jobs_opportunities")
            ),
        }
    )


def inject_anomalies(area_table: DataFrame, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """Corrupts a seeded fraction of existing areas, keyed by (doc_id, version, area_pos)."""
    key = [F.col("doc_id"), F.col("version"), F.col("area_pos")]
    return plant_anomalies(area_table, key, seed, rate)
