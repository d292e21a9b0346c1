"""Jobs compared with their reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from hearth.plans import catalog
from hearth.plans import reference_sql as sql

from conftest import assert_rows_match, duck_for

CASES = {
    "bronze_to_silver": sql.BRONZE_TO_SILVER,
    "silver_to_gold": sql.SILVER_TO_GOLD,
    "affordability_by_region": sql.AFFORDABILITY_BY_REGION,
    "affordability_by_region_records": sql.AFFORDABILITY_BY_REGION_RECORDS,
    "regional_characteristics": sql.REGIONAL_CHARACTERISTICS,
    "regional_characteristics_fractional": sql.REGIONAL_CHARACTERISTICS_FRACTIONAL,
    "regional_characteristics_records": sql.REGIONAL_CHARACTERISTICS_RECORDS,
    "column_quantiles": sql.COLUMN_QUANTILES,
    "price_quartiles_by_province_year": sql.PRICE_QUARTILES_BY_PROVINCE_YEAR,
    "facility_availability": sql.FACILITY_AVAILABILITY,
    "price_trend": sql.PRICE_TREND,
    "silver_null_profile": sql.SILVER_NULL_PROFILE,
    "gold_null_profile": sql.GOLD_NULL_PROFILE,
    "min_max_scaler_fit": sql.MIN_MAX_SCALER_FIT,
    "iqr_outlier_filter": sql.IQR_OUTLIER_FILTER,
    "area_table": sql.AREA_TABLE,
    "attach_tax_rates": sql.ATTACH_TAX_RATES,
    "audit_anomalies": sql.AUDIT_ANOMALIES,
    "anomaly_counts_stream": sql.AUDIT_ANOMALIES,
    "off_vocabulary_terms": sql.OFF_VOCABULARY_TERMS,
    "out_of_order_revisions": sql.OUT_OF_ORDER_REVISIONS,
    "live_price_by_province_year": sql.LIVE_PRICE_BY_PROVINCE_YEAR,
    "landing_delay_by_day": sql.LANDING_DELAY_BY_DAY,
    "mean_baseline_metrics": sql.MEAN_BASELINE_METRICS,
    "gold_to_model_frame": sql.GOLD_TO_MODEL_FRAME,
    "flattened_housing_page": sql.FLATTENED_HOUSING_PAGE,
    "facility_search_page": sql.FACILITY_SEARCH_PAGE,
    "facility_search_literal": sql.FACILITY_SEARCH_LITERAL,
    "facility_search_distinct": sql.FACILITY_SEARCH_DISTINCT,
    "repair_coordinates_valid_only": sql.REPAIR_COORDINATES_VALID_ONLY,
    "export_silver_json": sql.EXPORT_SILVER_JSON,
    "bronze_to_silver_stream": sql.BRONZE_TO_SILVER_STREAM,
    "upsert_silver_by_document": sql.UPSERT_SILVER_BY_DOCUMENT,
    "latest_bronze_documents": sql.LATEST_BRONZE_DOCUMENTS,
    "validate_bronze_documents": sql.VALIDATE_BRONZE_DOCUMENTS,
    "price_forecast": sql.PRICE_FORECAST,
    "bronze_to_reports": sql.BRONZE_TO_REPORTS,
    "province_report_bundle": sql.PROVINCE_REPORT_BUNDLE,
    "gold_stage_counts": sql.GOLD_STAGE_COUNTS,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = getattr(catalog, name)(spark, root)
    expected = duck_for(root).sql(CASES[name]).fetchall()
    assert_rows_match(got.collect(), expected)


def test_pipeline_counts_at_sf001(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck_for(root)
    silver = catalog.layers(spark, root).silver()
    gold = catalog.layers(spark, root).gold()
    assert silver.count() == con.sql(sql.BRONZE_TO_SILVER).fetchall().__len__()
    assert gold.count() == con.sql(sql.SILVER_TO_GOLD).fetchall().__len__()
