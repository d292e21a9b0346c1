"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every ``id`` in ``links`` (long columns ``a`` and ``b``) to ``component``, the smallest id it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    links never grows and rounds are few even for long chains. Each round is
    stored, so a lost executor costs no more than the round it worked on.
    """

    def downhill(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def rewire(pairs: DataFrame, both_ways: bool) -> DataFrame:
        seen = pairs.union(pairs.select("b", "a")) if both_ways else pairs
        lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        joined = seen.join(lowest, "a")
        if both_ways:
            return downhill(joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        return downhill(joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b"))))

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = stored(downhill(links))
    before, now = None, mark(pairs)
    while now != before:
        pairs = stored(rewire(rewire(pairs, True), False))
        before, now = now, mark(pairs)
    roots = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
