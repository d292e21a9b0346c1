"""Exact quantiles and row positions against a brute-force computation."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from hearth.operators import ranks
from hearth.operators.ranks import approx_quantiles, exact_quantiles, exact_quantiles_by_rank, row_positions


def brute_quantile(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[max(1, math.ceil(p * len(vals))) - 1]


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        v = rng.choice([None, rng.randint(0, 50), rng.random() * 1000])
        rows.append((g, None if v is None else float(v)))
    rows += [("only_null", None), ("single", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    methods = [
        lambda d, parts: exact_quantiles(d, "v", probs, ["g"], num_partitions=parts),
        lambda d, parts: exact_quantiles(d, "v", probs, ["g"], num_partitions=parts, accuracy=20),
        lambda d, parts: exact_quantiles_by_rank(d, "v", probs, ["g"], num_partitions=parts),
    ]
    for method, parts in [(m, parts) for m in methods for parts in (1, 3, 16)]:
        got = {(r.g, r.p): (r.n, r.value) for r in method(df.repartition(parts), parts).collect()}
        for g in {r[0] for r in rows}:
            values = [v for gg, v in rows if gg == g]
            n = sum(v is not None for v in values)
            for p in probs:
                if n == 0:
                    assert (g, p) not in got
                else:
                    assert got[(g, p)] == (n, brute_quantile(values, p)), (g, p, parts)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 4, 1, 3, 9, 2, 6]], "v double")
    got = {r.p: r.value for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.0, 0.5: 3.0, 0.75: 5.0}


def test_approx_quantiles_within_rank_error(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for r in approx_quantiles(df, "v", [0.25, 0.5, 0.75], relative_error=0.01).collect():
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.value]
        target = r.p * len(values)
        assert min(abs(k - target) for k in ranks) <= 0.01 * len(values)


def test_row_positions_are_a_permutation_per_group(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 17 % 1000).alias("k"))
    out = row_positions(df, [F.col("k").asc()], ["g"], num_partitions=7).collect()
    for g in range(3):
        rows = sorted((r._position, r.k) for r in out if r.g == g)
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [k for _, k in rows] == sorted(k for _, k in rows)


def test_a_missed_bracket_falls_back_to_full_ranking(spark, monkeypatch):
    df = spark.createDataFrame([(float(x % 37),) for x in range(500)], "v double")
    expected = {r.p: r.value for r in exact_quantiles_by_rank(df, "v", [0.3, 0.5]).collect()}
    real = F.percentile_approx

    def wrong_sketch(col, percentage, accuracy):
        # a sketch that answers with the minimum everywhere, so every bracket misses
        return F.transform(real(col, percentage, accuracy), lambda x: F.lit(-1.0))

    monkeypatch.setattr(ranks.F, "percentile_approx", wrong_sketch)
    got = {r.p: r.value for r in exact_quantiles(df, "v", [0.3, 0.5]).collect()}
    assert got == expected


def test_null_group_keys_are_groups(spark):
    rows = [(None, float(v)) for v in range(10)] + [("a", float(v)) for v in range(5)]
    df = spark.createDataFrame(rows, "g string, v double")
    for method in (exact_quantiles, exact_quantiles_by_rank):
        got = {(r.g, r.p): r.value for r in method(df, "v", [0.5], ["g"]).collect()}
        assert got == {(None, 0.5): 4.0, ("a", 0.5): 2.0}
    placed = row_positions(df, [F.col("v").asc()], ["g"]).collect()
    assert sorted(r._position for r in placed if r.g is None) == list(range(1, 11))


def test_positions_meet_their_totals_without_another_shuffle(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = row_positions(spark.range(50), [F.col("id").desc()])
        assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
        assert {r.id + r._position for r in placed.collect()} == {50}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
