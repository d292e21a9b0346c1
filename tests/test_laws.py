"""Laws the jobs promise: admissible approximations, keyed copies, nesting round trips."""

from __future__ import annotations

import bisect
from collections import Counter

from pyspark.sql import functions as F

from hearth.operators import features
from hearth.plans import catalog, pipelines
from hearth.schemas import SILVER

from conftest import as_multiset


def _admissible(values, p, value, error):
    """True when value is a data value one of whose ranks lies within error*n of p*n."""
    ordered = sorted(values)
    lo, hi = bisect.bisect_left(ordered, value) + 1, bisect.bisect_right(ordered, value)
    if lo > hi:
        return False
    target, slack = p * len(ordered), error * len(ordered)
    return not (hi < target - slack or lo > target + slack)


def test_approximate_quantiles_are_admissible(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    silver = catalog.layers(spark, root).silver()
    cols = {c: [r[0] for r in silver.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect()]
            for c in catalog.QUANTILE_COLUMNS}
    for r in catalog.column_quantiles_approx(spark, root).collect():
        assert r.n == len(cols[r.column_name])
        assert _admissible(cols[r.column_name], r.p, r.value, 0.01), r
    gold = catalog.layers(spark, root).gold()
    groups: dict = {}
    for r in gold.select("province", "year", "average_price").where("average_price is not null").collect():
        groups.setdefault((r.province, r.year), []).append(r.average_price)
    for r in catalog.approx_price_quartiles_by_province_year(spark, root).collect():
        vals = groups[(r.province, r.year)]
        assert r.n == len(vals) and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _admissible(vals, p, v, 0.01), (r, p)


def test_keyed_model_frame_law(spark, data_dir):
    root = f"{data_dir}/odd"
    keyed = catalog.gold_to_model_frame_keyed(spark, root)
    assert keyed.groupBy("record_id", "component", "facility_pos").count().where("count > 1").count() == 0
    plain = catalog.layers(spark, root).model_frame()
    assert as_multiset(keyed.drop("record_id", "component", "facility_pos").collect()) == as_multiset(plain.collect())
    per_record = keyed.groupBy("record_id").agg(F.countDistinct("name", "year", "average_price", "rooms").alias("k"))
    assert per_record.where("k > 1").count() == 0


def test_nesting_round_trips_silver(spark, data_dir):
    root = f"{data_dir}/odd"
    silver = catalog.layers(spark, root).silver()
    nested_rows = catalog.nest_silver_documents(spark, root)
    flat = nested_rows.select(
        "province", "population", "tax_rate", "name", "area_population", "latitude", "longitude", "area_size_km2",
        F.explode("housing_data").alias("h"),
    ).select("*", "h.*").drop("h")
    cols = [c for c in SILVER.fieldNames() if c != "invalid_coordinates"]
    assert as_multiset(flat.select(*cols).collect()) == as_multiset(silver.select(*cols).collect())
    positions = nested_rows.groupBy("province", "population", "tax_rate").agg(
        F.count("*").alias("n"), F.max("area_pos").alias("m"), F.min("area_pos").alias("first")
    )
    assert positions.where("n != m or first != 1").count() == 0


def test_approximate_gold_keeps_every_step_but_the_statistics(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    silver = catalog.layers(spark, root).silver()
    approx = pipelines.silver_to_gold(silver, str(tmp_path / "rows"), approximate=True).gold
    exact = catalog.layers(spark, root).gold()
    assert [(f.name, f.dataType) for f in approx.schema] == [(f.name, f.dataType) for f in exact.schema]
    assert approx.where("facilities is null or price_per_m2 is null and area_size_m2 != 0").count() == 0
    assert approx.count() == approx.dropDuplicates().count()
    counts = Counter(r[0] for r in approx.select(F.size("features_normalized")).collect())
    assert set(counts) == {3}


def test_record_ids_are_gapless_and_the_same_on_every_run(spark, data_dir):
    gold = catalog.layers(spark, f"{data_dir}/sf0.001").gold()
    first = features.with_record_ids(gold).select("record_id", F.to_json(F.struct(*gold.columns)).alias("row")).collect()
    again = features.with_record_ids(gold.repartition(3)).select("record_id", F.to_json(F.struct(*gold.columns)).alias("row")).collect()
    assert sorted(r.record_id for r in first) == list(range(1, gold.count() + 1))
    assert dict(map(tuple, first)) == dict(map(tuple, again))
