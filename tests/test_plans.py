"""Plan checks: pruned scans, no Python evaluation, and reports without the fan-out."""

from __future__ import annotations

from hearth.operators import nested
from hearth.plans import catalog, pipelines
from hearth.schemas import BRONZE


def _plan(df, mode: str = "simple") -> str:
    """The physical plan text, as printed by explain()."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    text = buf.getvalue()
    assert "Physical Plan" in text
    return text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_reports_read_gold_without_exploding(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("affordability_by_region", "regional_characteristics", "regional_characteristics_records"):
        plan = _plan(getattr(catalog, name)(spark, root))
        assert "Generate" not in plan, name
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_are_pruned(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = catalog.affordability_by_region_records(spark, root)
    df.collect()
    plan = _plan(df)
    assert "area_population" not in plan.split("ReadSchema")[-1]
    validation = catalog.page_request_validation(spark, root)
    read = _plan(validation).split("ReadSchema:")[-1]
    assert "requested_at" not in read


def test_distinct_search_shuffles_records_of_an_area_together(spark, data_dir):
    plan = _plan(catalog.facility_search_distinct(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(_place" in plan and "slice(features_normalized" in plan


def test_flattening_reads_only_the_area_fields_it_keeps(spark, tmp_path):
    record = (2015, 10, 3, 90, ["gym"])
    areas = [("A", 5, 1.0, 2.0, 3.0, ["clerk"], ["park"], [record, record]), None, ("B", 5, 4.0, None, 3.0, None, None, None)]
    spark.createDataFrame([{"areas": areas}, {"areas": []}, {"areas": None}], BRONZE).write.parquet(f"{tmp_path}/bronze")
    bronze = spark.read.schema(BRONZE).parquet(f"{tmp_path}/bronze")
    flat, places = pipelines.flatten_and_flag(bronze), nested.area_coordinates(bronze)
    for df in (flat, places):
        read = _plan(df, "formatted").split("ReadSchema:")[1].split("\n")[0]
        assert "housing_data" in read and "jobs_opportunities" not in read and "area_facilities" not in read
    assert [(r.name, r.latitude, r.year) for r in flat.collect()] == [("A", 1.0, 2015)] * 2
    assert [tuple(r) for r in places.collect()] == [(1.0, 2.0, 2), (None, None, 0), (4.0, None, 0)]


def test_no_python_evaluation_in_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in (
        "bronze_to_silver", "silver_null_profile", "gold_to_model_frame_keyed", "facility_availability", "price_trend",
        "area_table", "validate_bronze_documents", "off_vocabulary_terms", "audit_anomalies", "parse_landed_documents",
        "quarantine_landed_lines", "page_request_validation", "facility_search_page", "inject_anomalies",
        "generate_housing_documents", "keyed_train_test_split", "nest_silver_documents",
    ):
        plan = _plan(getattr(catalog, name)(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), name
