"""Equi-joins where a null key matches a null key, as grouping treats them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on the named columns with null-safe equality, keeping one copy of each key.

    A plain ``join(right, keys)`` drops rows whose key is null, although
    ``groupBy`` keeps null as a group of its own; statistics joined back to
    their groups must match that.
    """
    keys = list(keys)
    renamed = {k: f"_rk{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*renamed.values())
