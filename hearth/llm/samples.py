"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from fitting: a fixed quarter, by a checksum of its id. A null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def bounded_sample(docs: DataFrame, labels: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """Joins ``docs`` with at most ``size`` rows of ``labels``, drawn evenly by a hash of the key.

    Only the drawn keys are broadcast, so their number bounds the broadcast and
    no text is shuffled.
    """
    drawn = labels.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(size)
    return docs.join(F.broadcast(drawn), key)
