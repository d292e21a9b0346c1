"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input
Parquet tables, runs one job end to end and returns its result as a
DataFrame. Jobs that write (layers, reports, pages) write below the shared
working folder of the session (see ``hearth.session.work_folder``).

Silver and gold are stored once per input and reused by every downstream
job, as a data team would schedule them: the layer folder is keyed by a
fingerprint of the bronze files, and a run is only visible once committed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators import cleaning, documents, features, lookup, model, nested, pages, reports, standards, synthetic
from hearth.plans import merges, pipelines
from hearth.plans.layers import LayerStore
from hearth.schemas import DOCUMENT, GOLD, SILVER
from hearth.session import path_exists, work_folder
from hearth.streaming import jobs as stream_jobs
from hearth.sources import landed, loading
from hearth.sources.tables import (
    read_csv_report,
    read_json_lines,
    read_table,
    spread,
    table_path,
    write_csv_report,
    write_json_layer,
    write_table,
)

# Raise these when a change to the code makes stored layers or stream checkpoints out of date.
LAYER_FORMAT = "housing-layers-4"
STREAM_FORMAT = "1"

SILVER_STREAM = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + SILVER.fields
)


STAGE_COUNTS_SCHEMA = "stage_no int, stage string, rows bigint"


def landed_docs_schema() -> T.StructType:
    """Schema of landed documents in a bronze landing table."""
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("doc_index", T.IntegerType()),
        ]
        + DOCUMENT.fields
    )


def _fingerprint(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """A digest of the tables' files: names, sizes and modification times.

    Spark lists the files, so any file system it reads will do, and a table may
    be one file or a folder of them.
    """
    h = hashlib.sha1(LAYER_FORMAT.encode())
    meta = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    for name in names:
        path = table_path(root, name)
        files = spark.read.parquet(path).select(*meta).distinct()
        mark = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        h.update(f"{path}:{mark[0]}:{mark[1]}".encode())
    return h.hexdigest()[:16]


class HousingLayers:
    """Silver, gold and the scaler parameters of one bronze input, built once and reused."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        key = _fingerprint(spark, root, ["bronze_documents"])
        self.store = LayerStore(spark, work_folder(spark, "layers", key))

    def build_silver(self) -> None:
        run = self.store.new_run()
        bronze = spread(read_table(self.spark, self.root, "bronze_documents"))
        write_table(pipelines.bronze_to_silver(bronze), self.store.path(run, "silver"))
        self.store.commit(run, ["silver"])

    def build_gold(self, approximate: bool = False) -> None:
        """Cleans the committed silver into gold and commits gold with its scaler."""
        run = self.store.new_run()
        result = pipelines.silver_to_gold(self.silver(), self.store.path(run, "distinct_rows"), approximate)
        write_table(result.gold, self.store.path(run, "gold"))
        write_table(result.scaler.coalesce(1), self.store.path(run, "gold_min_max_scaler"))
        counts = self.spark.createDataFrame(result.stage_counts, STAGE_COUNTS_SCHEMA)
        write_table(counts.coalesce(1), self.store.path(run, "gold_stage_counts"))
        self.store.commit(run, ["gold", "gold_min_max_scaler", "gold_stage_counts"])

    GOLD_LAYERS = ("gold", "gold_min_max_scaler", "gold_stage_counts")

    def ensure(self) -> None:
        """Builds gold unless one committed run holds gold and all its companion tables."""
        run = self.store.latest_run("gold")
        if run is None or any(self.store.latest_run(layer) != run for layer in self.GOLD_LAYERS):
            self.build_gold()

    def silver(self) -> DataFrame:
        if self.store.latest_run("silver") is None:
            self.build_silver()
        return self.store.read("silver", SILVER)

    def gold(self) -> DataFrame:
        self.ensure()
        return self.store.read("gold", GOLD)

    def stage_counts(self) -> DataFrame:
        self.ensure()
        return self.store.read("gold_stage_counts", STAGE_COUNTS_SCHEMA)

    def scaler(self) -> DataFrame:
        self.ensure()
        return self.store.read("gold_min_max_scaler", features.SCALER_SCHEMA)

    def model_frame(self, keyed: bool = False) -> DataFrame:
        return pipelines.gold_to_model_frame(features.with_record_ids(self.gold()) if keyed else self.gold(), keyed=keyed)


def layers(spark: SparkSession, root: str) -> HousingLayers:
    """The stored silver and gold of the bronze table under ``root``."""
    return HousingLayers(spark, root)


def _out(spark: SparkSession, root: str, name: str, inputs: Sequence[str] = ("bronze_documents",)) -> str:
    """The folder of a job's output; each state of the input tables has its own."""
    return work_folder(spark, "out", _fingerprint(spark, root, inputs), name)


# ---------------------------------------------------------------- pipelines


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Flatten and flag bronze, repair coordinates with table-wide means, write silver."""
    hl = layers(spark, root)
    hl.build_silver()
    return hl.silver()


def repair_coordinates_valid_only(spark: SparkSession, root: str) -> DataFrame:
    """Silver, with flagged coordinates replaced by means over valid rows only."""
    return pipelines.bronze_to_silver(_bronze(spark, root), valid_only=True)


def standardize_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver with standard province names, tax rates and facility terms, written as a table of its own."""
    path = _out(spark, root, "standardized_silver", ["bronze_documents", "provinces", "vocab_terms"])
    terms = read_table(spark, root, "vocab_terms").where("vocabulary = 'house_facilities'")
    rows = standards.standardize_silver(layers(spark, root).silver(), read_table(spark, root, "provinces"), terms)
    write_table(rows, path)
    return spark.read.schema(SILVER).parquet(path)


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Clean silver into gold with exact medians and quartiles; write gold and its scaler."""
    hl = layers(spark, root)
    hl.build_gold()
    return hl.gold()


def silver_to_gold_approx(spark: SparkSession, root: str) -> DataFrame:
    """Gold with one-pass approximate medians and quartiles of bounded rank error."""
    path = _out(spark, root, "gold_approx")
    result = pipelines.silver_to_gold(layers(spark, root).silver(), path + "_distinct_rows", approximate=True)
    write_table(result.gold, path)
    write_table(result.scaler.coalesce(1), path + "_min_max_scaler")
    return spark.read.schema(GOLD).parquet(path)


def gold_to_model_frame(spark: SparkSession, root: str) -> DataFrame:
    """The model frame, written as the flattened_housing dataset."""
    path = _out(spark, root, "flattened_housing")
    write_table(layers(spark, root).model_frame(), path)
    return spark.read.parquet(path)


def gold_to_model_frame_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The model frame with record_id, component and facility_pos."""
    return layers(spark, root).model_frame(keyed=True)


def gold_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept after each cleaning stage from silver to gold, recorded when gold is built."""
    return layers(spark, root).stage_counts()


def min_max_scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """The stored scaler parameters behind gold's features_normalized."""
    return layers(spark, root).scaler()


# ---------------------------------------------------------------- statistics


def silver_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every silver column, to size the median fills."""
    return cleaning.null_profile(layers(spark, root).silver())


def gold_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every gold column, as the gold check reports it."""
    return cleaning.null_profile(layers(spark, root).gold())


QUANTILE_COLUMNS = ["average_price", "rooms", "area_size_m2", "latitude", "longitude"]
QUARTILES = [0.25, 0.5, 0.75]


def _quantile_grid(spark: SparkSession, silver: DataFrame, relative_error: float) -> DataFrame:
    """One row per column and quantile; a column without values has n = 0."""
    found = cleaning.column_quantiles(silver, QUANTILE_COLUMNS, QUARTILES, relative_error)
    grid = spark.createDataFrame([(c, p) for c in QUANTILE_COLUMNS for p in QUARTILES], "column_name string, p double")
    n = F.coalesce("n", F.lit(0)).cast("long").alias("n")
    return grid.join(found, ["column_name", "p"], "left").select("column_name", "p", n, F.col("value").cast("double").alias("value"))


def column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and medians of the silver columns that cleaning fills and filters on."""
    return _quantile_grid(spark, layers(spark, root).silver(), 0.0)


def column_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles and medians of the same columns, rank error within 1%."""
    return _quantile_grid(spark, layers(spark, root).silver(), 0.01)


def iqr_outlier_filter(spark: SparkSession, root: str, column: str = "average_price", k: float = 1.5) -> DataFrame:
    """Silver rows inside the interquartile fences of one column."""
    return cleaning.remove_outliers(layers(spark, root).silver(), column, k)


def _price_quartiles(spark: SparkSession, root: str, relative_error: float) -> DataFrame:
    from hearth.operators.ranks import approx_quantiles, exact_quantiles

    gold = layers(spark, root).gold()
    keys = ["province", "year"]
    if relative_error > 0:
        q = approx_quantiles(gold, "average_price", QUARTILES, keys, relative_error)
    else:
        q = exact_quantiles(gold, "average_price", QUARTILES, keys)
    wide = q.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).cast("double").alias(a)
          for p, a in zip(QUARTILES, ["q1", "median", "q3"])],
    )
    return wide.select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3")


def price_quartiles_by_province_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact price quartiles and median per province and year."""
    return _price_quartiles(spark, root, 0.0)


def approx_price_quartiles_by_province_year(spark: SparkSession, root: str) -> DataFrame:
    """One-pass sketch price quartiles per province and year, rank error within 1%."""
    return _price_quartiles(spark, root, 0.01)


# ---------------------------------------------------------------- reports


def _report(spark: SparkSession, df: DataFrame, name: str | None) -> DataFrame:
    if name is None:
        return df
    path = work_folder(spark, "out", "reports", name)
    write_csv_report(df, path)
    return df


def affordability_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per province: fan-out weighted price per m2, tax rate and affordability index; written as CSV."""
    gold = layers(spark, root).gold()
    return _report(spark, reports.affordability_by_region(gold), "affordability_by_region")


def affordability_by_region_records(spark: SparkSession, root: str) -> DataFrame:
    """The affordability report with every gold record counted once."""
    return reports.affordability_by_region(layers(spark, root).gold(), weighting="records")


def regional_characteristics(spark: SparkSession, root: str) -> DataFrame:
    """Per province: weighted mean price, truncated rooms, tax and property count; written as CSV."""
    gold = layers(spark, root).gold()
    return _report(spark, reports.regional_characteristics(gold), "regional_housing_characteristics")


def regional_characteristics_fractional(spark: SparkSession, root: str) -> DataFrame:
    """The regional report with mean rooms kept as a fraction."""
    return reports.regional_characteristics(layers(spark, root).gold(), fractional_rooms=True)


def regional_characteristics_records(spark: SparkSession, root: str) -> DataFrame:
    """The regional report with every gold record counted once."""
    return reports.regional_characteristics(layers(spark, root).gold(), weighting="records", fractional_rooms=True)


def facility_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per province and facility: records having it and their share; written as CSV."""
    gold = layers(spark, root).gold()
    return _report(spark, reports.facility_availability(gold), "facility_availability")


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per province and year: mean price and its change from the previous year with data; written as CSV."""
    gold = layers(spark, root).gold()
    return _report(spark, reports.price_trend(gold), "price_trend")


# ---------------------------------------------------------------- bronze documents


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "bronze_documents"))


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "landed_files"))


def _input_key(spark: SparkSession, root: str, names: list[str]) -> str:
    return _fingerprint(spark, root, names)


def area_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per area of each distinct document version, jobs and amenities kept."""
    return documents.area_table(_bronze(spark, root))


def attach_tax_rates(spark: SparkSession, root: str) -> DataFrame:
    """Tax rates looked up by exact province name, with unknown names flagged."""
    return documents.attach_tax_rates(_bronze(spark, root), read_table(spark, root, "provinces"))


def validate_bronze_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations per document or area, written as a violations table."""
    out = documents.validate_documents(_bronze(spark, root), read_table(spark, root, "provinces"))
    path = _out(spark, root, "bronze_violations")
    write_table(out, path)
    return spark.read.parquet(path)


def off_vocabulary_terms(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of facility, job and amenity terms outside their vocabulary."""
    return documents.off_vocabulary_terms(_bronze(spark, root), read_table(spark, root, "vocab_terms"))


def audit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per province and kind, the areas showing a planted anomaly."""
    return documents.audit_anomalies(_bronze(spark, root))


def out_of_order_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Document revisions that landed before an older version of the same document."""
    return documents.out_of_order_revisions(_bronze(spark, root))


def latest_bronze_documents(spark: SparkSession, root: str) -> DataFrame:
    """Newest version per doc_id, upserted into a keyed document table; one row per area."""
    table = work_folder(spark, "tables", "latest_bronze_" + _input_key(spark, root, ["bronze_documents"]))
    docs = merges.upsert_latest_documents(spark, table, _bronze(spark, root))
    return documents.document_area_rows(docs)


def upsert_silver_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Flat silver rows of each document's newest version, merged by doc_id."""
    table = work_folder(spark, "tables", "silver_by_document_" + _input_key(spark, root, ["bronze_documents"]))
    return merges.upsert_silver_by_document(spark, table, _bronze(spark, root))


def nest_silver_documents(spark: SparkSession, root: str) -> DataFrame:
    """Silver folded back into documents, stated one row per area."""
    return nested.nest_documents(layers(spark, root).silver())


def export_silver_json(spark: SparkSession, root: str) -> DataFrame:
    """Silver written as JSON lines and read back under the declared schema."""
    path = _out(spark, root, "silver_json")
    write_json_layer(layers(spark, root).silver(), path)
    return read_json_lines(spark, path, SILVER)


# ---------------------------------------------------------------- landed files


def parse_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every valid document of every arrival, one row per area."""
    files = landed.arrivals(_landed(spark, root))
    return landed.document_rows(landed.parse_documents(files))


def quarantine_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines and elements that cannot become documents, written to a quarantine folder."""
    files = landed.arrivals(_landed(spark, root))
    path = _out(spark, root, "quarantine", ["landed_files"])
    write_table(landed.quarantine(files), path)
    return spark.read.schema(landed.QUARANTINE_SCHEMA).parquet(path)


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file name: arrivals, format, and what its first arrival yields."""
    return landed.file_inventory(_landed(spark, root))


def land_bronze_documents(spark: SparkSession, root: str) -> DataFrame:
    """Appends parsed documents to the lasting landing table of this source; reports inserted and total."""
    files = landed.arrivals(_landed(spark, root))
    table = work_folder(spark, "tables", "landed_bronze_" + hashlib.sha1(table_path(root, "landed_files").encode()).hexdigest()[:16])
    return loading.append_documents(spark, table, landed.parse_documents(files))


# ---------------------------------------------------------------- serving


def flattened_housing_page(spark: SparkSession, root: str, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of flattened_housing, cut to its column whitelist."""
    frame = nested.keep_columns(layers(spark, root).model_frame(), lookup.FLATTENED_WHITELIST)
    return lookup.paginate(frame, page, limit)


def facility_search_page(spark: SparkSession, root: str, pattern: str = "garage", page: int = 1, limit: int = 100) -> DataFrame:
    """One page of flattened rows whose facility matches a case-insensitive regex."""
    return lookup.search_facility(layers(spark, root).gold(), pattern, page, limit)


def facility_search_distinct(spark: SparkSession, root: str, pattern: str = "garage", page: int = 1, limit: int = 100) -> DataFrame:
    """The facility search with identical hits kept once."""
    return lookup.search_facility(layers(spark, root).gold(), pattern, page, limit, distinct=True)


def facility_search_literal(spark: SparkSession, root: str, pattern: str = "garage", page: int = 1, limit: int = 100) -> DataFrame:
    """The facility search with the pattern taken as plain text."""
    return lookup.search_facility(layers(spark, root).gold(), pattern, page, limit, literal=True)


def page_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Status, effective page and page size of every logged request."""
    return lookup.validate_requests(read_table(spark, root, "page_requests"))


def _dataset_sizes(facility_counts: DataFrame, small: dict[str, DataFrame]) -> DataFrame:
    whole = F.coalesce(F.sum("rows"), F.lit(0)).cast("long")
    sizes = facility_counts.select(F.lit("flattened_housing").alias("dataset"), whole.alias("total_rows"))
    for name, rows in small.items():
        sizes = sizes.union(rows.select(F.lit(name), F.count(F.lit(1))))
    return sizes


def _answer_requests(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Answers the whole request log; stores and returns one row per request and one per returned record."""
    folder = _out(spark, root, "served", ["bronze_documents", "page_requests"])

    def keep(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    requests = read_table(spark, root, "page_requests")
    gold = layers(spark, root).gold()
    small = _small_datasets(spark, root, gold)
    placed = keep("gold_in_page_order", pages.in_page_order(gold))
    sizes = keep("range_sizes", pages.range_sizes(placed))
    counts = sizes.groupBy("facility").agg(F.sum("rows").alias("rows"))
    matches = keep("matches", lookup.match_patterns(requests, counts))
    answers = keep("requests", lookup.serve_requests(requests, _dataset_sizes(counts, small), counts, matches))
    detail = answers.join(requests.select("request_id", "route", "dataset", "facility"), "request_id")
    return answers, keep("rows", pages.served_rows(detail, matches, placed, sizes, small))


def serve_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Status, matching rows and page rows of every logged request; the records of each page are stored."""
    return _answer_requests(spark, root)[0]


def served_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """The records that every servable request of the log gets back, in page order."""
    return _answer_requests(spark, root)[1]


def _small_datasets(spark: SparkSession, root: str, gold: DataFrame) -> dict[str, DataFrame]:
    """The served datasets besides flattened_housing; the price model runs first if it never did."""
    return {
        "affordability_by_region": reports.affordability_by_region(gold),
        "regional_housing_characteristics": reports.regional_characteristics(gold),
        "advanced_predictions": advanced_predictions(spark, root),
    }


def fetch_dataset(spark: SparkSession, root: str, name: str, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of a served dataset, ordered by all of its served columns."""
    if name == "flattened_housing":
        return flattened_housing_page(spark, root, page, limit)
    if name == "advanced_predictions":
        return lookup.paginate(advanced_predictions(spark, root), page, limit)
    gold = layers(spark, root).gold()
    report = {"affordability_by_region": reports.affordability_by_region, "regional_housing_characteristics": reports.regional_characteristics}
    if name not in report:
        raise ValueError(f"unknown dataset {name!r}")
    return lookup.paginate(report[name](gold), page, limit)


def advanced_predictions_page(spark: SparkSession, root: str, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of the stored price predictions; the model runs first if it never did."""
    lookup.check_paging(page, limit)
    return fetch_dataset(spark, root, "advanced_predictions", page, limit)


def affordability_by_region_page(spark: SparkSession, root: str, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of the affordability report, ordered by province."""
    return fetch_dataset(spark, root, "affordability_by_region", page, limit)


def regional_housing_characteristics_page(spark: SparkSession, root: str, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of the regional characteristics report, ordered by province."""
    return fetch_dataset(spark, root, "regional_housing_characteristics", page, limit)


# ---------------------------------------------------------------- models


def keyed_train_test_split(spark: SparkSession, root: str, seed: int = 123) -> DataFrame:
    """The model frame split about 80/20 so copies of one record share a side."""
    return model.keyed_split(layers(spark, root).model_frame(), seed)


def random_train_test_split(spark: SparkSession, root: str, seed: int = 123) -> DataFrame:
    """The model frame split about 80/20 row by row."""
    return model.random_split(layers(spark, root).model_frame(), seed)


def _train(spark: SparkSession, root: str, name: str, split: DataFrame, columns, outputs) -> DataFrame:
    fitted = model.fit_price_model(split, columns, outputs)
    path = _out(spark, root, name)
    fitted.model.write().overwrite().save(f"{path}_model")
    write_table(fitted.predictions, path)
    predictions = spark.read.parquet(path)
    write_table(model.regression_metrics(predictions).coalesce(1), path + "_metrics")
    return predictions


def price_model_base(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on the twelve base features; held-out rows scored, metrics stored."""
    split = model.random_split(layers(spark, root).model_frame())
    outputs = ["latitude", "longitude", "average_price", "prediction"]
    return _train(spark, root, "base_predictions", split, model.BASE_FEATURES, outputs)


def price_model_extended(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on fifteen features; held-out rows written as advanced_predictions CSV."""
    split = model.random_split(layers(spark, root).model_frame())
    outputs = ["latitude", "longitude", "average_price", "prediction", "year", "facility_count"]
    out = _train(spark, root, "advanced_predictions", split, model.EXTENDED_FEATURES, outputs)
    write_csv_report(out, work_folder(spark, "out", "reports", "advanced_predictions"))
    return out


def advanced_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The stored extended-model predictions, trained first when absent or not written to the end."""
    path = _out(spark, root, "advanced_predictions")
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return price_model_extended(spark, root)


def price_model_leak_free(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees without label-derived features, split by record."""
    split = model.keyed_split(layers(spark, root).model_frame())
    outputs = ["latitude", "longitude", "average_price", "year", "facility_count", "prediction"]
    return _train(spark, root, "leak_free_predictions", split, model.LEAK_FREE_FEATURES, outputs)


def leak_free_model(spark: SparkSession, root: str) -> PipelineModel:
    """The stored leak-free price model of this input; it is fitted only if it never was."""
    path = _out(spark, root, "leak_free_predictions")
    # Predictions are written after the model, so they tell that it is complete.
    if not path_exists(spark, f"{path}/_SUCCESS"):
        price_model_leak_free(spark, root)
    return PipelineModel.load(f"{path}_model")


def score_landed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price estimates for every newly landed housing record, by the stored leak-free model; stored beside gold."""
    keys = ["file_name", "doc_index", "area_pos"]
    records = features.landed_record_features(ingest_landed_files_incremental(spark, root), [*keys, "province", "name"])
    scored = model.score_prices(leak_free_model(spark, root), records, model.LEAK_FREE_FEATURES)
    scored = scored.select(*keys, "record_pos", "province", "name", "year", "average_price", "predicted_price")
    path = _out(spark, root, "landed_price_estimates", ["bronze_documents", "landed_files"])
    write_table(scored, path)
    return spark.read.schema(scored.schema).parquet(path)


def mean_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R2 of predicting each model-frame row by its province mean."""
    gold = layers(spark, root).gold()
    return model.mean_baseline_metrics(gold, F.lit(reports.COMPONENTS) * F.size("facilities"))


def price_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Per province, the linear trend of yearly mean price and its next years."""
    return model.price_forecast(layers(spark, root).gold(), horizon)


def price_forecast_by_area(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Each area's price in the coming years, by the trend of its own records; stored beside gold."""
    path = _out(spark, root, f"price_forecast_by_area_{horizon}")
    forecast = model.price_forecast_by_area(layers(spark, root).gold(), horizon)
    write_table(forecast, path)
    return spark.read.schema(forecast.schema).parquet(path)


def price_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per province and year, how far area forecasts from earlier years miss the known prices."""
    return model.backtest_area_forecasts(layers(spark, root).gold())


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, root: str, name: str, table: str) -> tuple[str, str, str]:
    """Source, output and checkpoint of a stream over a table.

    The checkpoint belongs to the table's path, so files added later are read
    by the same stream.
    """
    path = table_path(root, table)
    key = hashlib.sha1(f"{STREAM_FORMAT}:{path}".encode()).hexdigest()[:16]
    base = work_folder(spark, "streams", f"{name}_{key}")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        path = f"{root.rstrip('/')}::{table}.parquet"
    return path, f"{base}/output", f"{base}/checkpoint"


def live_price_by_province_year(spark: SparkSession, root: str) -> DataFrame:
    """Raw price totals per province and year, kept current by a checkpointed stream."""
    source, out, ckpt = _stream_paths(spark, root, "live_price", "bronze_documents")
    stream_jobs.stream_live_prices(spark, source, out, ckpt)
    return spark.read.parquet(out)


def anomaly_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly audit kept current by a stream that counts each document version once."""
    source, out, ckpt = _stream_paths(spark, root, "anomaly_counts", "bronze_documents")
    stream_jobs.stream_anomaly_counts(spark, source, out, ckpt)
    return spark.read.parquet(out)


def landing_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per extraction day: documents, late arrivals and the largest delay, from a stream."""
    source, out, ckpt = _stream_paths(spark, root, "landing_delay", "bronze_documents")
    stream_jobs.stream_landing_delays(spark, source, out, ckpt)
    return spark.read.parquet(out)


def bronze_to_silver_stream(spark: SparkSession, root: str) -> DataFrame:
    """Flattened, flagged (unrepaired) rows appended by a restartable stream."""
    source, out, ckpt = _stream_paths(spark, root, "silver_stream", "bronze_documents")
    stream_jobs.stream_silver(spark, source, out, ckpt)
    return spark.read.schema(SILVER_STREAM).parquet(out)


def ingest_landed_files_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file name landed once, by a restartable stream; one row per area."""
    source, out, ckpt = _stream_paths(spark, root, "landed_ingest", "landed_files")
    stream_jobs.stream_landed_files(spark, source, out, ckpt)
    docs = stream_jobs.read_or_empty(spark, f"{out}/bronze", landed_docs_schema()).drop("batch")
    return landed.document_rows(docs)


def ingest_landing_folder(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lands every new raw file below ``folder`` into the bronze table of that folder; one row per area landed so far.

    Run it on a schedule: each run lands what was added since the last one, and a
    stopped run is taken up where it was. Lines that are no documents go to quarantine.
    """
    base = work_folder(spark, "streams", f"folder_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:16]}")
    stream_jobs.stream_landing_folder(spark, folder, f"{base}/output", f"{base}/checkpoint", max_files)
    docs = stream_jobs.read_or_empty(spark, f"{base}/output/bronze", landed_docs_schema()).drop("batch")
    return landed.document_rows(docs)


# ---------------------------------------------------------------- synthetic data


def generate_housing_documents(
    spark: SparkSession, root: str, seed: int = 0, docs_per_province: int = 1, anomaly_rate: float = 0.01
) -> DataFrame:
    """Synthetic province documents from the province and vocabulary lookups, one row per area."""
    terms = read_table(spark, root, "vocab_terms")
    return synthetic.generate_documents(read_table(spark, root, "provinces"), terms, seed, docs_per_province, anomaly_rate)


def inject_anomalies(spark: SparkSession, root: str, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """Existing bronze areas with a seeded fraction corrupted, the kind named in anomaly."""
    areas = documents.distinct_areas(_bronze(spark, root), ["doc_id", "version", "province", "population"])
    out = synthetic.inject_anomalies(areas, rate, seed)
    return out.select(
        "doc_id", "version", "area_pos", "province", "population", "name", "area_population", "latitude",
        "longitude", "area_size_km2", "jobs_opportunities", "area_facilities", "housing_data", "anomaly",
    )


# ---------------------------------------------------------------- report bundle and the whole chain

REPORT_SCHEMAS = {
    "affordability_by_region": "province string, avg_price_per_m2 double, avg_total_tax_rate double, affordability_index double",
    "regional_characteristics": "province string, avg_price double, avg_rooms int, avg_total_tax_rate double, num_properties bigint",
    "regional_characteristics_fractional": "province string, avg_price double, avg_rooms double, avg_total_tax_rate double, num_properties bigint",
    "facility_availability": "province string, facility string, records bigint, share double",
    "price_trend": "province string, year bigint, records bigint, avg_price double, prev_year bigint, change double, pct_change double",
}


def all_reports(gold: DataFrame) -> dict[str, DataFrame]:
    """The five province reports over one gold DataFrame."""
    return {
        "affordability_by_region": reports.affordability_by_region(gold),
        "regional_characteristics": reports.regional_characteristics(gold),
        "regional_characteristics_fractional": reports.regional_characteristics(gold, fractional_rooms=True),
        "facility_availability": reports.facility_availability(gold),
        "price_trend": reports.price_trend(gold),
    }


def write_report_bundle(spark: SparkSession, gold: DataFrame, folder: str) -> DataFrame:
    """Writes the five reports as CSV folders from one read of gold; returns (report, rows)."""
    cached = gold.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        for name, df in all_reports(cached).items():
            path = f"{folder.rstrip('/')}/{name}"
            write_csv_report(df, path)
            counts.append((name, read_csv_report(spark, path, REPORT_SCHEMAS[name]).count()))
    finally:
        cached.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


def province_report_bundle(spark: SparkSession, root: str) -> DataFrame:
    """All five province reports written as CSV from one read of gold; (report, rows)."""
    return write_report_bundle(spark, layers(spark, root).gold(), _out(spark, root, "report_bundle"))


def bronze_to_reports(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch chain as one job; layers become visible only when every stage succeeded."""
    store = LayerStore(spark, work_folder(spark, "chain", _input_key(spark, root, ["bronze_documents"])))
    run = store.new_run()
    silver = pipelines.bronze_to_silver(_bronze(spark, root))
    write_table(silver, store.path(run, "silver"))
    result = pipelines.silver_to_gold(spark.read.schema(SILVER).parquet(store.path(run, "silver")), store.path(run, "distinct_rows"))
    write_table(result.gold, store.path(run, "gold"))
    write_table(result.scaler.coalesce(1), store.path(run, "gold_min_max_scaler"))
    gold = spark.read.schema(GOLD).parquet(store.path(run, "gold"))
    write_table(pipelines.gold_to_model_frame(gold), store.path(run, "flattened_housing"))
    write_report_bundle(spark, gold, store.path(run, "reports"))
    store.commit(run, ["silver", "gold", "gold_min_max_scaler", "flattened_housing", "reports"])
    return reports.regional_characteristics(store.read("gold", GOLD))
