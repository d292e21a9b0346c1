"""Exact order statistics and row positions without a single-task bottleneck.

Spark's exact ``percentile_disc`` and an unpartitioned window both funnel a
whole group through one task. Here the rows are range-partitioned on
(group, value) instead, so a hot group is spread over many partitions; each
partition computes running counts locally, and a small table of
per-partition totals turns them into global ranks.

Quantile convention: the quantile at p of n non-null values is the value at
1-based rank ceil(p * n) in ascending order, never an interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.joins import join_on_keys
from hearth.session import shuffle_partitions

_GROUP = "_grp"
# Up to so many totals are sent to every task, so that the rows themselves needn't be shuffled to meet them.
MAX_BROADCAST_TOTALS = 100_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    return num_partitions or shuffle_partitions(df.sparkSession)


def _rank_of(p: Column, n: Column) -> Column:
    """ceil(p * n) in exact decimal arithmetic, at least 1."""
    exact = p.cast("decimal(20,12)") * n.cast("decimal(20,0)")
    return F.greatest(F.ceil(exact).cast("long"), F.lit(1).cast("long"))


def _with_positions(ranked: DataFrame, group_cols: list[str], weight: str, order: list[Column]) -> DataFrame:
    """Adds _hi (global running weight through the row) and _n (group total).

    The partition id is stored with the rows before it is used twice, so the
    per-partition totals and the running counts see the same assignment even
    if the range exchange were recomputed with a different sample.
    """
    ranked = ranked.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranked.groupBy("_pid", *group_cols).agg(F.sum(weight).alias("_pc"))
    by_group = Window.partitionBy(*group_cols)
    totals = totals.withColumn(
        "_off", F.sum("_pc").over(by_group.orderBy("_pid")) - F.col("_pc")
    ).withColumn("_n", F.sum("_pc").over(by_group))
    if totals.count() <= MAX_BROADCAST_TOTALS:
        totals = F.broadcast(totals)
    running = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranked.withColumn("_cum", F.sum(weight).over(running))
    return join_on_keys(local, totals, ["_pid", *group_cols]).withColumn("_hi", F.col("_off") + F.col("_cum"))


def exact_quantiles_by_rank(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles by ranking every distinct value of every group.

    Returns ``group_cols + [p, n, value]`` with one row per group that has at
    least one non-null value and per p; ``value`` keeps the column's type.
    Duplicated values are pre-aggregated into counts before any shuffle, but
    every distinct value is shuffled twice; ``exact_quantiles`` only ranks a
    narrow band and falls back to this for brackets that miss.
    """
    groups = list(group_cols)
    grouped = groups or [_GROUP]
    values = df.select(*[F.col(c) for c in groups], F.col(value_col).alias("_v"))
    if not groups:
        values = values.withColumn(_GROUP, F.lit(0))
    values = values.where(F.col("_v").isNotNull())
    hist = values.groupBy(*grouped, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = hist.repartitionByRange(
        _partitions(df, num_partitions), *[F.col(c).asc_nulls_first() for c in grouped], F.col("_v").asc()
    )
    positioned = _with_positions(ranked, grouped, "_c", [F.col("_v").asc()])
    targets = F.array(*[F.lit(float(p)) for p in probs])
    picked = (
        positioned.select(*grouped, "_v", "_c", "_hi", "_n", F.explode(targets).alias("p"))
        .withColumn("_r", _rank_of(F.col("p"), F.col("_n")))
        .where((F.col("_hi") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_hi")))
    )
    out = picked.select(*grouped, "p", F.col("_n").cast("long").alias("n"), F.col("_v").alias("value"))
    return out.drop(_GROUP) if not groups else out


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
    accuracy: int = 1_000,
    max_brackets: int = 100_000,
    max_window_band: int = 2_000_000,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, from two scans and a narrow band.

    1. One scan computes each group's exact count and sketch quantiles at
       p - 2/accuracy and p + 2/accuracy. The sketch's rank error is at most
       n/accuracy, so the exact quantile lies between those two values.
    2. A second scan counts the values below each bracket and aggregates the
       values inside it into (value, count) pairs: about 4n/accuracy rows per
       group instead of every distinct value, and no shuffle of the rest.
    3. The band is ranked, offset by the count below, and the value at rank
       ceil(p*n) is kept. A band whose size is checked to be small is ranked
       with one window per (group, p); a larger one with distributed row
       positions, so no task ever holds an unbounded share.

    Any (group, p) whose bracket misses the rank is recomputed by
    ``exact_quantiles_by_rank``, so the result is exact in every case.
    Returns ``group_cols + [p, n, value]``; ``value`` keeps the column's type.
    With more than ``max_brackets`` (group, p) pairs the work stays lazy and
    distributed; otherwise the few results are returned as a small table.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    grouped = groups or [_GROUP]
    values = df.select(*[F.col(c) for c in groups], F.col(value_col).alias("_v"))
    if not groups:
        values = values.withColumn(_GROUP, F.lit(0))
    values = values.where(F.col("_v").isNotNull())
    value_type = values.schema["_v"].dataType
    margin = 2.0 / accuracy
    probs = [float(p) for p in probs]
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    k = len(probs)
    sketch = values.groupBy(*grouped).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", lows + highs, accuracy).alias("_qs")
    )
    brackets = sketch.select(
        *grouped,
        "n",
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("p"),
                F.slice("_qs", 1, k).alias("lo"),
                F.slice("_qs", k + 1, k).alias("hi"),
            )
        ),
    ).withColumn("_r", _rank_of(F.col("p"), F.col("n")))
    bracket_rows = brackets.limit(max_brackets + 1).collect()
    small = len(bracket_rows) <= max_brackets
    if small:
        brackets = spark.createDataFrame(bracket_rows, brackets.schema)
        lookup = F.broadcast(brackets)
    else:
        brackets = brackets.checkpoint(eager=True)
        lookup = brackets
    v = F.col("_v")
    side = F.when(v < F.col("lo"), F.lit(-1)).when(v > F.col("hi"), F.lit(1)).otherwise(F.lit(0))
    classed = join_on_keys(values, lookup, grouped).select(*grouped, "p", "_r", side.alias("_side"), "_v")
    counted = classed.groupBy(*grouped, "p", "_r", "_side", F.when(F.col("_side") == 0, v).alias("_bv")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        below = counted.where(F.col("_side") == -1).select(*grouped, "p", F.col("_c").alias("_below"))
        band = counted.where(F.col("_side") == 0).select(*grouped, "p", "_r", F.col("_bv").alias("_v"), "_c")
        band = join_on_keys(band, below, [*grouped, "p"], "left").withColumn("_below", F.coalesce("_below", F.lit(0)))
        band_rows = band.count()
        if band_rows <= max_window_band:
            w = Window.partitionBy(*grouped, "p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
            positioned = band.withColumn("_hi", F.sum("_c").over(w))
        else:
            ranked = band.repartitionByRange(
                _partitions(df, num_partitions), *[F.col(c).asc_nulls_first() for c in grouped], F.col("p"), v
            )
            positioned = _with_positions(ranked, [*grouped, "p"], "_c", [v.asc()])
        reach = F.col("_below") + F.col("_hi")
        hit = (reach - F.col("_c") < F.col("_r")) & (F.col("_r") <= reach)
        picked = positioned.where(hit).select(*grouped, "p", F.col("_v").alias("value"))
        if small:
            picked_rows = picked.collect()
        else:
            picked = picked.checkpoint(eager=True)
    finally:
        counted.unpersist()
    if small:
        return _assemble_small(spark, values, bracket_rows, picked_rows, grouped, groups, probs, value_type, num_partitions)
    found = join_on_keys(brackets.select(*grouped, "p", F.col("n").cast("long").alias("n")), picked, [*grouped, "p"])
    missing = join_on_keys(brackets.select(*grouped, "p"), picked, [*grouped, "p"], "left_anti")
    if not missing.isEmpty():
        misses = missing.select(*grouped).distinct()
        redo = exact_quantiles_by_rank(join_on_keys(values, misses, grouped, "left_semi"), "_v", probs, grouped, num_partitions)
        redo = join_on_keys(redo, missing, [*grouped, "p"], "left_semi")
        found = join_on_keys(found, missing, [*grouped, "p"], "left_anti").unionByName(redo.select(*found.columns))
    out = found.select(*grouped, "p", "n", F.col("value").cast(value_type).alias("value"))
    return out.drop(_GROUP) if not groups else out


def _assemble_small(spark, values, bracket_rows, picked_rows, grouped, groups, probs, value_type, num_partitions):
    """Joins the collected brackets and picks; recomputes only the (group, p) pairs that missed."""

    def key(r) -> tuple:
        return tuple(r[c] for c in grouped) + (r["p"],)

    picks = {key(r): r["value"] for r in picked_rows}
    rows, missing = [], []
    for b in bracket_rows:
        k = key(b)
        if k in picks:
            rows.append(k[:-1] + (k[-1], int(b["n"]), picks[k]))
        else:
            missing.append(k)
    schema = T.StructType(
        [values.schema[c] for c in grouped]
        + [T.StructField("p", T.DoubleType()), T.StructField("n", T.LongType()), T.StructField("value", value_type)]
    )
    out = spark.createDataFrame(rows, schema)
    if missing:
        miss = spark.createDataFrame(missing, T.StructType(schema.fields[: len(grouped) + 1]))
        redo = exact_quantiles_by_rank(
            join_on_keys(values, F.broadcast(miss.select(*grouped).distinct()), grouped, "left_semi"),
            "_v", probs, grouped, num_partitions,
        )
        redo = join_on_keys(redo, F.broadcast(miss), [*grouped, "p"], "left_semi")
        out = out.unionByName(redo.select(*[f.name for f in schema.fields]))
        out = spark.createDataFrame(out.collect(), schema)
    return out.drop(_GROUP) if not groups else out


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    relative_error: float = 0.0001,
) -> DataFrame:
    """One-pass sketch quantiles per group, with rank error at most relative_error * n.

    Returns ``group_cols + [p, n, value]``; n is exact. The sketch is four
    times finer than the stated error, so the bound holds with room to spare.
    """
    groups = list(group_cols)
    accuracy = max(1, int(4.0 / relative_error + 0.5))
    v = F.col(value_col)
    agg = df.groupBy(*groups).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_qs"),
    )
    agg = agg.where(F.col("n") > 0)
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_qs").alias("value"))
    return agg.select(*groups, "n", F.inline(zipped)).select(*groups, "p", "n", "value")


def row_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``_position``: the 1-based position of each row in a total order, per group.

    Rows are range-partitioned on (group, order), so a large group spreads
    over many tasks; ties get consecutive positions in an unspecified order.
    """
    groups = list(group_cols)
    grouped = groups or [_GROUP]
    ranked = df.withColumn("_one", F.lit(1).cast("long"))
    if not groups:
        ranked = ranked.withColumn(_GROUP, F.lit(0))
    ranked = ranked.repartitionByRange(
        _partitions(df, num_partitions), *[F.col(c).asc_nulls_first() for c in grouped], *order
    )
    positioned = _with_positions(ranked, grouped, "_one", list(order))
    out = positioned.withColumnRenamed("_hi", "_position").drop("_pid", "_pc", "_off", "_n", "_cum", "_one")
    return out.drop(_GROUP) if not groups else out
