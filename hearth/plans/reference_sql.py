"""Reference SQL (DuckDB dialect) stating what the housing jobs return.

Tests run these over the same input tables, registered as views under their
table names, and compare the results with the Spark jobs. Statements build
on each other through common table expressions: silver rows, then gold
rows, then the model frame and the reports.
"""

from __future__ import annotations

# Silver: one row per housing record, flagged and repaired with table-wide means.
SILVER_ROWS = """
flat_areas AS (
  SELECT b.province, b.population, b.tax_rate, unnest(b.areas) AS a FROM bronze_documents b
),
flat_rows AS (
  SELECT province, population, tax_rate, a.name AS name, a.population AS area_population,
         a.latitude AS latitude, a.longitude AS longitude, a.area_size_km2 AS area_size_km2,
         unnest(a.housing_data) AS h
  FROM flat_areas
),
flagged AS (
  SELECT province, population, tax_rate, name, area_population, latitude, longitude, area_size_km2,
         h.year AS year, h.average_price AS average_price, h.rooms AS rooms,
         h.area_size_m2 AS area_size_m2, h.facilities AS facilities,
         coalesce(latitude < 42 OR latitude > 83, false)
           OR coalesce(longitude < -141 OR longitude > -53, false) AS invalid_coordinates
  FROM flat_rows
),
coordinate_means AS (SELECT avg(latitude) AS mlat, avg(longitude) AS mlon FROM flagged),
silver AS (
  SELECT province, population, tax_rate, name, area_population,
         CASE WHEN invalid_coordinates THEN mlat ELSE latitude END AS latitude,
         CASE WHEN invalid_coordinates THEN mlon ELSE longitude END AS longitude,
         area_size_km2, year, average_price, rooms, area_size_m2, facilities, invalid_coordinates
  FROM flagged, coordinate_means
)"""

# Gold: exact medians and chained interquartile fences (quantile_disc is the
# value at rank ceil(p * n)), then price per square metre and min-max scaling.
GOLD_ROWS = (
    SILVER_ROWS
    + """,
medians AS (
  SELECT quantile_disc(average_price, 0.5) AS m_price, quantile_disc(rooms, 0.5) AS m_rooms,
         quantile_disc(area_size_m2, 0.5) AS m_m2, quantile_disc(latitude, 0.5) AS m_lat,
         quantile_disc(longitude, 0.5) AS m_lon
  FROM silver
),
filled AS (
  SELECT DISTINCT province, population, tax_rate, name, area_population,
         coalesce(latitude, m_lat) AS latitude, coalesce(longitude, m_lon) AS longitude, area_size_km2, year,
         CAST(coalesce(average_price, m_price) AS DOUBLE) AS average_price,
         CAST(coalesce(rooms, m_rooms) AS INTEGER) AS rooms,
         CAST(coalesce(area_size_m2, m_m2) AS DOUBLE) AS area_size_m2,
         coalesce(facilities, ['Unknown']) AS facilities, invalid_coordinates
  FROM silver, medians
),
price_fence AS (
  SELECT quantile_disc(average_price, 0.25) AS q1, quantile_disc(average_price, 0.75) AS q3 FROM filled
),
kept_price AS (
  SELECT f.* FROM filled f, price_fence
  WHERE average_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
rooms_fence AS (
  SELECT quantile_disc(rooms, 0.25) AS q1, quantile_disc(rooms, 0.75) AS q3 FROM kept_price
),
kept_rooms AS (
  SELECT f.* FROM kept_price f, rooms_fence
  WHERE rooms BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
m2_fence AS (
  SELECT quantile_disc(area_size_m2, 0.25) AS q1, quantile_disc(area_size_m2, 0.75) AS q3 FROM kept_rooms
),
kept AS (
  SELECT f.*, CASE WHEN area_size_m2 = 0 THEN NULL ELSE average_price / area_size_m2 END AS price_per_m2
  FROM kept_rooms f, m2_fence
  WHERE area_size_m2 BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
scaler AS (
  SELECT min(average_price) AS lo1, max(average_price) AS hi1, min(area_size_m2) AS lo2,
         max(area_size_m2) AS hi2, min(price_per_m2) AS lo3, max(price_per_m2) AS hi3
  FROM kept
),
gold AS (
  SELECT province, population, tax_rate, name, area_population, latitude, longitude, area_size_km2, year,
         average_price, rooms, area_size_m2, facilities, invalid_coordinates, price_per_m2,
         [CASE WHEN average_price IS NULL THEN NULL WHEN hi1 = lo1 THEN 0.5
               ELSE (average_price - lo1) / (hi1 - lo1) END,
          CASE WHEN area_size_m2 IS NULL THEN NULL WHEN hi2 = lo2 THEN 0.5
               ELSE (area_size_m2 - lo2) / (hi2 - lo2) END,
          CASE WHEN price_per_m2 IS NULL THEN NULL WHEN hi3 = lo3 THEN 0.5
               ELSE (price_per_m2 - lo3) / (hi3 - lo3) END] AS features_normalized
  FROM kept, scaler
)"""
)

# Gold rows with their report weight (3 x facilities) and tax sum.
WEIGHTED_GOLD = (
    GOLD_ROWS
    + """,
weighted AS (
  SELECT *, 3 * len(facilities) AS w, tax_rate.GST + tax_rate.HST + tax_rate.PST AS tax
  FROM gold WHERE len(facilities) > 0
)"""
)

BRONZE_TO_SILVER = "WITH " + SILVER_ROWS + "\nSELECT * FROM silver"

SILVER_TO_GOLD = "WITH " + GOLD_ROWS + "\nSELECT * FROM gold"

AFFORDABILITY_BY_REGION = (
    "WITH "
    + WEIGHTED_GOLD
    + """
SELECT province,
       sum(w * price_per_m2) / sum(CASE WHEN price_per_m2 IS NOT NULL THEN w END) AS avg_price_per_m2,
       sum(w * tax) / sum(CASE WHEN tax IS NOT NULL THEN w END) AS avg_total_tax_rate,
       50000e0 / nullif(sum(w * price_per_m2) / sum(CASE WHEN price_per_m2 IS NOT NULL THEN w END), 0)
         AS affordability_index
FROM weighted GROUP BY province"""
)

REGIONAL_CHARACTERISTICS = (
    "WITH "
    + WEIGHTED_GOLD
    + """
SELECT province,
       sum(w * average_price) / sum(CASE WHEN average_price IS NOT NULL THEN w END) AS avg_price,
       CAST(trunc(sum(w * rooms) / sum(CASE WHEN rooms IS NOT NULL THEN w END)) AS INTEGER) AS avg_rooms,
       sum(w * tax) / sum(CASE WHEN tax IS NOT NULL THEN w END) AS avg_total_tax_rate,
       CAST(coalesce(sum(CASE WHEN name IS NOT NULL THEN w END), 0) AS BIGINT) AS num_properties
FROM weighted GROUP BY province"""
)

COLUMN_QUANTILES = (
    "WITH "
    + SILVER_ROWS
    + """,
long_values AS (
  SELECT unnest(['average_price', 'rooms', 'area_size_m2', 'latitude', 'longitude']) AS column_name,
         unnest([CAST(average_price AS DOUBLE), CAST(rooms AS DOUBLE), CAST(area_size_m2 AS DOUBLE),
                 latitude, longitude]) AS value
  FROM silver
),
probs AS (SELECT unnest([0.25e0, 0.5e0, 0.75e0]) AS p)
SELECT column_name, p, CAST(count(value) AS BIGINT) AS n,
       CASE WHEN p = 0.25 THEN quantile_disc(value, 0.25) WHEN p = 0.5 THEN quantile_disc(value, 0.5)
            ELSE quantile_disc(value, 0.75) END AS value
FROM long_values, probs GROUP BY column_name, p"""
)

PRICE_QUARTILES_BY_PROVINCE_YEAR = (
    "WITH "
    + GOLD_ROWS
    + """
SELECT province, year, CAST(count(average_price) AS BIGINT) AS n,
       quantile_disc(average_price, 0.25) AS q1, quantile_disc(average_price, 0.5) AS median,
       quantile_disc(average_price, 0.75) AS q3
FROM gold GROUP BY province, year HAVING count(average_price) > 0"""
)

AFFORDABILITY_BY_REGION_RECORDS = (
    "WITH "
    + GOLD_ROWS
    + """
SELECT province, avg(price_per_m2) AS avg_price_per_m2,
       avg(tax_rate.GST + tax_rate.HST + tax_rate.PST) AS avg_total_tax_rate,
       50000e0 / nullif(avg(price_per_m2), 0) AS affordability_index
FROM gold GROUP BY province"""
)

REGIONAL_CHARACTERISTICS_FRACTIONAL = (
    "WITH "
    + WEIGHTED_GOLD
    + """
SELECT province,
       sum(w * average_price) / sum(CASE WHEN average_price IS NOT NULL THEN w END) AS avg_price,
       sum(w * rooms) / sum(CASE WHEN rooms IS NOT NULL THEN w END) AS avg_rooms,
       sum(w * tax) / sum(CASE WHEN tax IS NOT NULL THEN w END) AS avg_total_tax_rate,
       CAST(coalesce(sum(CASE WHEN name IS NOT NULL THEN w END), 0) AS BIGINT) AS num_properties
FROM weighted GROUP BY province"""
)

REGIONAL_CHARACTERISTICS_RECORDS = (
    "WITH "
    + GOLD_ROWS
    + """
SELECT province, avg(average_price) AS avg_price, avg(rooms) AS avg_rooms,
       avg(tax_rate.GST + tax_rate.HST + tax_rate.PST) AS avg_total_tax_rate,
       CAST(count(name) AS BIGINT) AS num_properties
FROM gold GROUP BY province"""
)

FACILITY_AVAILABILITY = (
    "WITH "
    + GOLD_ROWS
    + """,
totals AS (SELECT province, count(*) AS n FROM gold GROUP BY province),
terms AS (SELECT province, unnest(list_distinct(facilities)) AS facility FROM gold)
SELECT t.province, t.facility, CAST(count(*) AS BIGINT) AS records, count(*) / max(n) AS share
FROM terms t JOIN totals USING (province) GROUP BY t.province, t.facility"""
)

PRICE_TREND = (
    "WITH "
    + GOLD_ROWS
    + """,
yearly AS (SELECT province, year, CAST(count(*) AS BIGINT) AS records, avg(average_price) AS avg_price
           FROM gold GROUP BY province, year),
lagged AS (SELECT *, lag(year) OVER w AS prev_year, lag(avg_price) OVER w AS prev_avg
           FROM yearly WINDOW w AS (PARTITION BY province ORDER BY year))
SELECT province, year, records, avg_price, prev_year,
       CASE WHEN prev_year IS NOT NULL THEN avg_price - prev_avg END AS change,
       CASE WHEN prev_year IS NOT NULL THEN (avg_price - prev_avg) / nullif(prev_avg, 0) END AS pct_change
FROM lagged"""
)

SILVER_NULL_PROFILE = (
    "WITH "
    + SILVER_ROWS
    + """
SELECT count(*) - count(province) AS province, count(*) - count(population) AS population,
       count(*) - count(tax_rate) AS tax_rate, count(*) - count(name) AS name,
       count(*) - count(area_population) AS area_population, count(*) - count(latitude) AS latitude,
       count(*) - count(longitude) AS longitude, count(*) - count(area_size_km2) AS area_size_km2,
       count(*) - count(year) AS year, count(*) - count(average_price) AS average_price,
       count(*) - count(rooms) AS rooms, count(*) - count(area_size_m2) AS area_size_m2,
       count(*) - count(facilities) AS facilities, count(*) - count(invalid_coordinates) AS invalid_coordinates
FROM silver"""
)

GOLD_NULL_PROFILE = (
    "WITH "
    + GOLD_ROWS
    + """
SELECT count(*) - count(province) AS province, count(*) - count(population) AS population,
       count(*) - count(tax_rate) AS tax_rate, count(*) - count(name) AS name,
       count(*) - count(area_population) AS area_population, count(*) - count(latitude) AS latitude,
       count(*) - count(longitude) AS longitude, count(*) - count(area_size_km2) AS area_size_km2,
       count(*) - count(year) AS year, count(*) - count(average_price) AS average_price,
       count(*) - count(rooms) AS rooms, count(*) - count(area_size_m2) AS area_size_m2,
       count(*) - count(facilities) AS facilities, count(*) - count(invalid_coordinates) AS invalid_coordinates,
       count(*) - count(price_per_m2) AS price_per_m2, count(*) - count(features_normalized) AS features_normalized
FROM gold"""
)

MIN_MAX_SCALER_FIT = (
    "WITH "
    + GOLD_ROWS
    + """
SELECT 1 AS position, 'average_price' AS column_name, min(average_price) AS min_value,
       max(average_price) AS max_value, CAST(count(average_price) AS BIGINT) AS rows FROM kept
UNION ALL
SELECT 2, 'area_size_m2', min(area_size_m2), max(area_size_m2), CAST(count(area_size_m2) AS BIGINT) FROM kept
UNION ALL
SELECT 3, 'price_per_m2', min(price_per_m2), max(price_per_m2), CAST(count(price_per_m2) AS BIGINT) FROM kept"""
)

IQR_OUTLIER_FILTER = (
    "WITH "
    + SILVER_ROWS
    + """,
fence AS (SELECT quantile_disc(average_price, 0.25) AS q1, quantile_disc(average_price, 0.75) AS q3 FROM silver)
SELECT s.* FROM silver s, fence
WHERE average_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""
)

# Bronze document versions, each (doc_id, version) once.
DOCUMENT_VERSIONS = """
versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, version) AS copy_no FROM bronze_documents)
  WHERE copy_no = 1
),
version_areas AS (
  SELECT doc_id, version, province, population, tax_rate, unnest(areas) AS a,
         generate_subscripts(areas, 1) AS area_pos
  FROM versions
)"""

AREA_TABLE = (
    "WITH "
    + DOCUMENT_VERSIONS
    + """
SELECT doc_id, version, province, population, tax_rate, CAST(area_pos AS INTEGER) AS area_pos, a.name AS name,
       a.population AS area_population, a.latitude AS latitude, a.longitude AS longitude,
       a.area_size_km2 AS area_size_km2, a.jobs_opportunities AS jobs_opportunities,
       a.area_facilities AS area_facilities, CAST(coalesce(len(a.housing_data), 0) AS INTEGER) AS years
FROM version_areas"""
)

ATTACH_TAX_RATES = (
    "WITH "
    + DOCUMENT_VERSIONS
    + """
SELECT v.doc_id, v.version, v.province, p.province IS NOT NULL AS matched,
       p.gst, p.pst, p.hst, p.total_tax_rate
FROM versions v LEFT JOIN provinces p ON v.province = p.province"""
)

AUDIT_ANOMALIES = (
    "WITH "
    + DOCUMENT_VERSIONS
    + """,
kinds AS (
  SELECT province, 'coordinates' AS anomaly FROM version_areas
  WHERE coalesce(a.latitude < 42 OR a.latitude > 83, false) OR coalesce(a.longitude < -141 OR a.longitude > -53, false)
  UNION ALL
  SELECT province, 'price' FROM version_areas
  WHERE len(list_filter(a.housing_data, lambda h: h.average_price IS NOT NULL)) > 0
    AND len(list_filter(a.housing_data, lambda h: h.average_price < 5000000)) = 0
  UNION ALL
  SELECT province, 'population' FROM version_areas WHERE a.population > population
  UNION ALL
  SELECT province, 'missing_jobs' FROM version_areas
  WHERE a.jobs_opportunities IS NULL OR len(a.jobs_opportunities) = 0
)
SELECT province, anomaly, CAST(count(*) AS BIGINT) AS areas FROM kinds GROUP BY province, anomaly"""
)

OFF_VOCABULARY_TERMS = (
    "WITH "
    + DOCUMENT_VERSIONS
    + """,
terms AS (
  SELECT 'house_facilities' AS vocabulary, unnest(h.facilities) AS term
  FROM (SELECT unnest(a.housing_data) AS h FROM version_areas)
  UNION ALL
  SELECT 'jobs', unnest(a.jobs_opportunities) FROM version_areas
  UNION ALL
  SELECT 'area_amenities', unnest(a.area_facilities) FROM version_areas
)
SELECT vocabulary, term, CAST(count(*) AS BIGINT) AS occurrences FROM terms t
WHERE term IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocabulary = t.vocabulary AND v.term = t.term)
GROUP BY vocabulary, term"""
)

OUT_OF_ORDER_REVISIONS = """
WITH firsts AS (SELECT doc_id, version, min(landed_at) AS landed_at FROM bronze_documents GROUP BY doc_id, version)
SELECT n.doc_id, n.version, o.version AS older_version,
       CAST(floor((epoch_us(o.landed_at) - epoch_us(n.landed_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM firsts n JOIN firsts o ON n.doc_id = o.doc_id AND n.version > o.version AND n.landed_at < o.landed_at"""

LIVE_PRICE_BY_PROVINCE_YEAR = """
WITH records AS (
  SELECT province, unnest(a.housing_data) AS h
  FROM (SELECT province, unnest(areas) AS a FROM bronze_documents)
)
SELECT province, h.year AS year, CAST(count(*) AS BIGINT) AS elements,
       CAST(count(h.average_price) AS BIGINT) AS priced, CAST(sum(h.average_price) AS BIGINT) AS price_sum,
       min(h.average_price) AS min_price, max(h.average_price) AS max_price
FROM records GROUP BY province, h.year"""

LANDING_DELAY_BY_DAY = """
SELECT CAST(to_timestamp(floor(epoch_us(extracted_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(extracted_at) > 86400000000) AS BIGINT) AS late_documents,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(extracted_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM bronze_documents WHERE extracted_at IS NOT NULL GROUP BY 1"""

MEAN_BASELINE_METRICS = (
    "WITH "
    + WEIGHTED_GOLD
    + """,
rows_w AS (SELECT province, average_price AS y, w FROM weighted WHERE average_price IS NOT NULL),
means AS (SELECT province, sum(w * y) / sum(w) AS m FROM rows_w GROUP BY province),
overall AS (SELECT sum(w * y) / sum(w) AS m_all FROM rows_w)
SELECT CAST(sum(w) AS BIGINT) AS rows, sqrt(sum(w * (y - m) * (y - m)) / sum(w)) AS rmse,
       1 - sum(w * (y - m) * (y - m)) / nullif(sum(w * (y - m_all) * (y - m_all)), 0) AS r2
FROM rows_w JOIN means USING (province), overall"""
)

# Model frame: gold x scaled component x facility.
MODEL_FRAME_ROWS = (
    GOLD_ROWS
    + """,
frame_components AS (
  SELECT *, unnest(features_normalized) AS features_normalized_value FROM gold
),
model_frame AS (
  SELECT latitude, longitude, name, population, price_per_m2, province, rooms, year,
         CAST(1 AS BIGINT) AS features_normalized_type, tax_rate.GST AS GST, tax_rate.HST AS HST,
         tax_rate.PST AS PST, average_price, area_size_km2,
         CASE WHEN area_size_km2 = 0 THEN NULL ELSE population / area_size_km2 END AS population_density,
         tax_rate.GST + tax_rate.HST + tax_rate.PST AS total_tax_rate,
         CAST(len(facilities) AS INTEGER) AS facility_count, features_normalized_value,
         unnest(facilities) AS facility
  FROM frame_components
),
flattened_housing AS (
  SELECT *, population * price_per_m2 AS population_price_interaction, rooms * latitude AS rooms_latitude_interaction
  FROM model_frame
)"""
)

GOLD_TO_MODEL_FRAME = "WITH " + MODEL_FRAME_ROWS + "\nSELECT * FROM flattened_housing"

FLATTENED_HOUSING_PAGE = (
    "WITH "
    + MODEL_FRAME_ROWS
    + """
SELECT latitude, longitude, name, population, price_per_m2, province, rooms, year, GST, average_price,
       total_tax_rate, facility, population_price_interaction, rooms_latitude_interaction
FROM flattened_housing
ORDER BY ALL NULLS FIRST
LIMIT 100"""
)

_SEARCH_COLUMNS = """latitude, longitude, name, population, price_per_m2, province, rooms, year, GST, HST, PST,
       average_price, area_size_km2, population_density, total_tax_rate, facility_count, facility,
       population_price_interaction, rooms_latitude_interaction"""

# The default search pattern 'garage' has no regex symbols, so a case-insensitive
# substring test states the same match.
FACILITY_SEARCH_PAGE = (
    "WITH "
    + MODEL_FRAME_ROWS
    + f"""
SELECT {_SEARCH_COLUMNS}
FROM flattened_housing WHERE contains(lower(facility), 'garage')
ORDER BY ALL NULLS FIRST
LIMIT 100"""
)

FACILITY_SEARCH_LITERAL = FACILITY_SEARCH_PAGE

FACILITY_SEARCH_DISTINCT = (
    "WITH "
    + MODEL_FRAME_ROWS
    + f"""
SELECT DISTINCT {_SEARCH_COLUMNS}
FROM flattened_housing WHERE contains(lower(facility), 'garage')
ORDER BY ALL NULLS FIRST
LIMIT 100"""
)

REPAIR_COORDINATES_VALID_ONLY = (
    "WITH "
    + SILVER_ROWS.replace(
        "coordinate_means AS (SELECT avg(latitude) AS mlat, avg(longitude) AS mlon FROM flagged)",
        "coordinate_means AS (SELECT avg(latitude) FILTER (WHERE NOT invalid_coordinates) AS mlat,"
        " avg(longitude) FILTER (WHERE NOT invalid_coordinates) AS mlon FROM flagged)",
    )
    + "\nSELECT * FROM silver"
)

EXPORT_SILVER_JSON = BRONZE_TO_SILVER

# Flattened, flagged, unrepaired rows of any set of documents, with their identity.
_STREAM_ROWS = """
stream_areas AS (
  SELECT doc_id, version, landed_at, province, population, tax_rate, unnest(areas) AS a FROM {source}
),
stream_rows AS (
  SELECT doc_id, version, landed_at, province, population, tax_rate, a.name AS name,
         a.population AS area_population, a.latitude AS latitude, a.longitude AS longitude,
         a.area_size_km2 AS area_size_km2, unnest(a.housing_data) AS h
  FROM stream_areas
)
SELECT doc_id, version, {landed}province, population, tax_rate, name, area_population, latitude, longitude,
       area_size_km2, h.year AS year, h.average_price AS average_price, h.rooms AS rooms,
       h.area_size_m2 AS area_size_m2, h.facilities AS facilities,
       coalesce(latitude < 42 OR latitude > 83, false)
         OR coalesce(longitude < -141 OR longitude > -53, false) AS invalid_coordinates
FROM stream_rows"""

BRONZE_TO_SILVER_STREAM = "WITH " + _STREAM_ROWS.format(source="bronze_documents", landed="landed_at, ")

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) AS pick FROM bronze_documents
  ) WHERE pick = 1
)"""

UPSERT_SILVER_BY_DOCUMENT = "WITH " + _LATEST + "," + _STREAM_ROWS.format(source="latest", landed="")

LATEST_BRONZE_DOCUMENTS = (
    "WITH "
    + _LATEST
    + """,
with_areas AS (
  SELECT doc_id, version, source_file, extracted_at, landed_at, province, population, tax_rate,
         CAST(len(areas) AS INTEGER) AS areas_count,
         CASE WHEN coalesce(len(areas), 0) = 0 THEN [NULL] ELSE areas END AS area_list
  FROM latest
),
exploded AS (
  SELECT *, unnest(area_list) AS a, generate_subscripts(area_list, 1) AS pos FROM with_areas
)
SELECT doc_id, version, source_file, extracted_at, landed_at, province, population, tax_rate, areas_count,
       CAST(CASE WHEN coalesce(areas_count, 0) = 0 THEN 0 ELSE pos END AS INTEGER) AS area_pos,
       a.name AS name, a.population AS area_population, a.latitude AS latitude, a.longitude AS longitude,
       a.area_size_km2 AS area_size_km2, a.jobs_opportunities AS jobs_opportunities,
       a.area_facilities AS area_facilities, a.housing_data AS housing_data
FROM exploded"""
)

VALIDATE_BRONZE_DOCUMENTS = (
    "WITH "
    + DOCUMENT_VERSIONS
    + """,
doc_rules AS (
  SELECT doc_id, version, CAST(NULL AS INTEGER) AS area_pos, 'province_unknown' AS rule FROM versions v
  WHERE NOT EXISTS (SELECT 1 FROM provinces p WHERE p.province = v.province)
  UNION ALL
  SELECT doc_id, version, NULL, 'tax_missing' FROM versions
  WHERE tax_rate IS NULL OR tax_rate.GST IS NULL OR tax_rate.PST IS NULL OR tax_rate.HST IS NULL
  UNION ALL
  SELECT doc_id, version, NULL, 'tax_total_mismatch' FROM versions
  WHERE tax_rate.GST IS NOT NULL AND tax_rate.PST IS NOT NULL AND tax_rate.HST IS NOT NULL
    AND tax_rate.total_tax_rate IS NOT NULL
    AND abs(tax_rate.total_tax_rate - (tax_rate.GST + tax_rate.PST + tax_rate.HST)) > 1e-9
  UNION ALL
  SELECT doc_id, version, NULL, 'areas_missing' FROM versions WHERE coalesce(len(areas), 0) = 0
),
area_years AS (
  SELECT doc_id, version, CAST(area_pos AS INTEGER) AS area_pos, population, a,
         list_filter([h.year FOR h IN coalesce(a.housing_data, [])], lambda y: y IS NOT NULL) AS years
  FROM version_areas
),
area_rules AS (
  SELECT doc_id, version, area_pos, 'coordinates_invalid' AS rule FROM area_years
  WHERE coalesce(a.latitude < 42 OR a.latitude > 83, false) OR coalesce(a.longitude < -141 OR a.longitude > -53, false)
  UNION ALL
  SELECT doc_id, version, area_pos, 'coordinates_missing' FROM area_years
  WHERE a.latitude IS NULL OR a.longitude IS NULL
  UNION ALL
  SELECT doc_id, version, area_pos, 'population_too_large' FROM area_years WHERE a.population > population
  UNION ALL
  SELECT doc_id, version, area_pos, 'jobs_missing' FROM area_years
  WHERE a.jobs_opportunities IS NULL OR len(a.jobs_opportunities) = 0
  UNION ALL
  SELECT doc_id, version, area_pos, 'year_repeated' FROM area_years WHERE len(list_distinct(years)) < len(years)
  UNION ALL
  SELECT doc_id, version, area_pos, 'year_missing' FROM area_years
  WHERE len(list_filter(range(2014, 2025), lambda y: NOT list_contains(years, y))) > 0
)
SELECT * FROM doc_rules UNION ALL SELECT * FROM area_rules"""
)

PRICE_FORECAST = (
    "WITH "
    + GOLD_ROWS
    + """,
yearly AS (SELECT province, year, avg(average_price) AS avg_price FROM gold GROUP BY province, year),
fit AS (
  SELECT province, regr_slope(avg_price, year) AS slope, regr_intercept(avg_price, year) AS intercept,
         CAST(count(avg_price) AS BIGINT) AS years_used, max(year) AS last_year
  FROM yearly GROUP BY province
),
observed AS (
  SELECT y.province, y.year, false AS is_forecast, y.avg_price, intercept + slope * y.year AS trend_price,
         slope, years_used
  FROM yearly y JOIN fit USING (province)
),
ahead AS (
  SELECT province, CAST(last_year + k AS BIGINT) AS year, true AS is_forecast, CAST(NULL AS DOUBLE) AS avg_price,
         intercept + slope * (last_year + k) AS trend_price, slope, years_used
  FROM fit, range(1, 4) t(k)
)
SELECT * FROM observed UNION ALL SELECT * FROM ahead"""
)

BRONZE_TO_REPORTS = REGIONAL_CHARACTERISTICS

PROVINCE_REPORT_BUNDLE = f"""
SELECT 'affordability_by_region' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({AFFORDABILITY_BY_REGION})
UNION ALL
SELECT 'regional_characteristics', CAST(count(*) AS BIGINT) FROM ({REGIONAL_CHARACTERISTICS})
UNION ALL
SELECT 'regional_characteristics_fractional', CAST(count(*) AS BIGINT) FROM ({REGIONAL_CHARACTERISTICS_FRACTIONAL})
UNION ALL
SELECT 'facility_availability', CAST(count(*) AS BIGINT) FROM ({FACILITY_AVAILABILITY})
UNION ALL
SELECT 'price_trend', CAST(count(*) AS BIGINT) FROM ({PRICE_TREND})"""

GOLD_STAGE_COUNTS = (
    "WITH "
    + GOLD_ROWS
    + """
SELECT 1 AS stage_no, 'silver' AS stage, CAST(count(*) AS BIGINT) AS rows FROM silver
UNION ALL SELECT 2, 'deduplicated', CAST(count(*) AS BIGINT) FROM filled
UNION ALL SELECT 3, 'average_price_fenced', CAST(count(*) AS BIGINT) FROM kept_price
UNION ALL SELECT 4, 'rooms_fenced', CAST(count(*) AS BIGINT) FROM kept_rooms
UNION ALL SELECT 5, 'area_size_m2_fenced', CAST(count(*) AS BIGINT) FROM kept"""
)
