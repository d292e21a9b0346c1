"""Importance resampling: draws the documents that look most like a target text collection.

Words come from an untrained regular-expression splitter over texts with A-Z in
lower case. Every run of consecutive words falls into one of a fixed number of
buckets by its CRC-32. A bucket that is more frequent in the target than in the
corpus has a positive gain, and a document's weight is the sum of its gains. A
Gumbel draw on top makes taking the highest scores a sample without replacement
in proportion to the weights.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from hearth.llm.storage import stored
from hearth.operators.ranks import row_positions

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bucket numbers of this many features are remembered within a task.
REMEMBERED = 1 << 19
FEATURES = "n_words long, n_features long, buckets array<int>, counts array<int>"


class _Buckets(dict):
    """The CRC-32 of each text asked for, continued from that of the words before it."""

    def __missing__(self, key: tuple[int, str]) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        before, word = key
        self[key] = value = crc32(word.encode(), before)
        return value


def text_features(text: Column | str, buckets: int, sizes: tuple[int, int] = (1, 1)) -> Column:
    """Counts the buckets of all runs of ``sizes[0]`` to ``sizes[1]`` consecutive words of each text.

    Gives ``n_words``, ``n_features`` (runs, repeats counted) and the distinct
    ``buckets`` with their ``counts``. Null and empty texts have none.
    """
    shortest, longest = sizes

    def features(column: pa.Array) -> pa.Array:
        split = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)
        codes = _Buckets()
        rows = []
        for text in column:
            lowered = (text.as_py() or "").encode().lower().decode()
            words = [word for word, _ in split.pre_tokenize_str(lowered)] if lowered else []
            found = np.zeros(0, dtype=np.int64)
            # ``runs[i]`` is the checksum of the run that starts at word i; each round makes all runs one word longer.
            runs = [0] * len(words)
            for size in range(1, longest + 1):
                runs = [codes[run, word if size == 1 else " " + word] for run, word in zip(runs, words[size - 1 :])]
                if size >= shortest:
                    found = np.concatenate([found, np.array(runs, dtype=np.int64) % buckets])
            distinct, counts = np.unique(found, return_counts=True)
            rows.append((len(words), len(found), distinct, counts))
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["n_words", "n_features", "buckets", "counts"])

    return F.arrow_udf(features, FEATURES).asNondeterministic()(text)


def _histogram(features: DataFrame, name: str) -> DataFrame:
    pairs = features.select(F.inline(F.arrays_zip("buckets", "counts")))
    return pairs.groupBy(F.col("buckets").alias("bucket")).agg(F.sum("counts").alias(name))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """The gain of every bucket: 1000 times the logarithm of how much more frequent it is in the target, rounded down.

    One is added to every count, so buckets that only one side has, or none, have a gain too.
    """
    both = corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    both = both.join(_histogram(corpus, "s"), "bucket", "left").join(_histogram(target, "t"), "bucket", "left").fillna(0)
    totals = both.agg(F.sum("s").alias("s"), F.sum("t").alias("t")).first()
    here = (F.col("t") + 1.0) * F.lit(float(totals["s"] + buckets))
    there = (F.col("s") + 1.0) * F.lit(float(totals["t"] + buckets))
    return both.select("bucket", F.floor(1000 * F.log(here / there)).alias("gain"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 20,
    buckets: int = 10_000,
    sizes: tuple[int, int] = (1, 1),
    seed: int = 2024,
) -> DataFrame:
    """Weighs every document by its likeness to ``target`` and draws ``percent`` of those with enough words.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (from 1, null if not drawn). Ties go to
    the smaller id. Null and empty texts weigh 0 and are never drawn. A null id
    is hashed as empty text; rows that repeat an id are ranked one after the
    other. Texts are split once. Only the gains, one number per bucket, pass
    through the driver. Other columns of ``docs`` are not read.
    """
    own = stored(docs.select(F.col(doc_id).alias("id"), text_features(F.col(text), buckets, sizes).alias("f")).select("id", "f.*"))
    wanted = stored(target.select(text_features(F.col(text), buckets, sizes).alias("f")).select("f.*"))
    gains = np.zeros(buckets, dtype=np.int64)
    for row in bucket_gains(own, wanted, buckets).collect():
        gains[row["bucket"]] = row["gain"]

    def weigh(found: pa.Array, counts: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(gains[found.flatten().to_numpy()] * counts.flatten().to_numpy())])
        return pa.array((sums[ends[1:]] - sums[ends[:-1]]).astype(np.int64))

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    weighed = own.select("id", "n_words", "n_features", F.arrow_udf(weigh, "long")("buckets", "counts").alias("weight"))
    scored = weighed.select("*", (F.col("weight") + gumbel).alias("score"), (F.col("n_words") >= min_words).alias("eligible"))
    size = own.where(F.col("n_words") >= min_words).count() * percent // 100
    placed = row_positions(scored, [F.col("score").desc(), F.col("id").asc_nulls_first()], ["eligible"])
    rank = F.when(F.col("eligible") & (F.col("_position") <= size), F.col("_position")).cast("long")
    return placed.select(F.col("id").alias(doc_id), "n_words", "n_features", "weight", "score", rank.alias("rank"))
