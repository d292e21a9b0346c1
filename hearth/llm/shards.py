"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is cut into bins at its quantiles. The bins are coordinates in a
grid, and the Hilbert curve visits neighbouring cells one after the other, so a
run of the order is narrow in every dimension and a reader can skip files by
the ranges of any of them. Shards are runs of equal length. All of it is built
from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.storage import stored
from hearth.operators.ranks import row_positions


def _turns(dimensions: int) -> tuple[list[int], list[int]]:
    """For each state and corner of a cell: the corner's place on the curve, and the state inside it.

    A state is the corner where the curve enters and the direction in which it
    leaves, as entry * dimensions + direction.
    """
    n, full = dimensions, (1 << dimensions) - 1
    gray = lambda i: i ^ (i >> 1)
    rotate = lambda x, by: ((x << by % n) | (x >> (n - by % n))) & full
    ones = lambda i: (~i & (i + 1)).bit_length() - 1
    places, states = [], []
    for state in range((full + 1) * n):
        entry, direction = divmod(state, n)
        for corner in range(full + 1):
            seen = rotate(corner ^ entry, n - (direction + 1) % n)
            place = next(i for i in range(full + 1) if gray(i) == seen)
            enter = gray(2 * ((place - 1) // 2)) if place else 0
            turn = 0 if place == 0 else ones(place - 1) % n if place % 2 == 0 else ones(place) % n
            places.append(place)
            states.append((entry ^ rotate(enter, direction + 1)) * n + (direction + turn + 1) % n)
    return places, states


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell with coordinates from 0 to 2**bits - 1."""
    n = len(coordinates)
    places, states = (F.array(*[F.lit(v) for v in t]) for t in _turns(n))

    def step(seen: Column, bit: Column) -> Column:
        corner = reduce(lambda a, b: a + b, [F.getbit(c.cast("int"), bit).cast("int") * (1 << k) for k, c in enumerate(coordinates)])
        at = seen["state"] * (1 << n) + corner
        return F.struct((seen["index"] * (1 << n) + places[at]).alias("index"), states[at].alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step, lambda seen: seen["index"])


def ordered_number(column: Column, kind: T.DataType) -> Column:
    """A number in the column's order; strings count by their first six bytes."""
    if isinstance(kind, T.StringType):
        return F.conv(F.hex(F.rpad(F.substring(F.encode(column, "utf-8"), 1, 6), 6, F.lit(b"\x00"))), 16, 10).cast("double")
    return column.cast("double")


def _bin(value: Column, cuts: list[float] | None) -> Column:
    """How many of the distinct cuts the value has reached; 0 for null."""
    edges = F.array(*[F.lit(float(c)) for c in sorted(set(cuts or []))]).cast("array<double>")
    return F.when(value.isNull(), F.lit(0)).otherwise(F.size(F.filter(edges, lambda cut: cut <= value)))


def shard_rows(rows: DataFrame, dimensions: list[str], key: str, shards: int = 40, bits: int = 5) -> DataFrame:
    """Adds ``curve_index``, ``shard`` (0 to shards - 1) and ``slot`` (from 0 within the shard).

    Rows are ordered by their place on the curve, then by ``key``, and cut into
    runs whose lengths differ by one at most, however often one value repeats.
    Null counts as the lowest value. Equal rows get places of their own. With
    fewer rows than shards some shards stay empty.
    """
    rows = stored(rows)
    numbers = [ordered_number(F.col(d), rows.schema[d].dataType) for d in dimensions]
    steps = 1 << bits
    cuts = rows.agg(*[F.percentile_approx(v, [k / steps for k in range(1, steps)], 10_000).alias(f"c{i}") for i, v in enumerate(numbers)]).first()
    placed = rows.withColumn("curve_index", hilbert_index([_bin(v, c) for v, c in zip(numbers, cuts)], bits))
    total = rows.count()
    placed = row_positions(placed, [F.col("curve_index").asc(), F.col(key).asc_nulls_first()])
    # Shard s holds the positions from s * total div shards up to the next shard's first.
    placed = placed.withColumn("shard", F.expr(f"cast((_position * {shards} - 1) div {total} as int)"))
    placed = placed.withColumn("slot", F.expr(f"_position - 1 - (shard * {total}L) div {shards}"))
    return placed.select(*rows.columns, "curve_index", "shard", "slot")
