"""Quality classifier: a factorisation machine over words, structure and metadata.

Every text becomes a sparse vector: its distinct hashed words, a bin for each of
several structure statistics, and a bin for its recorded length. The score is a
linear part plus all pairwise interactions through low-rank factors, which the
sum-of-squares identity gives in time linear in the number of features:
sum over i < j of <v_i, v_j> x_i x_j = ((sum v_i x_i)**2 - sum (v_i x_i)**2) / 2.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm import words as W

BUCKETS = 1 << 15
BINS = 16
STATISTICS = ("words", "word length", "capitals", "digits", "symbols", "line length", "distinct words", "marks", "recorded length")
WIDTH = BUCKETS + BINS * len(STATISTICS)


class Features(NamedTuple):
    """Sparse rows one after the other: ``row``, column ``at`` and value ``x``, ordered by row."""

    row: np.ndarray
    at: np.ndarray
    x: np.ndarray


class QualityModel(NamedTuple):
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def _byte_class(characters: bytes) -> np.ndarray:
    out = np.zeros(256)
    out[list(characters)] = 1
    return out


_CAPITALS, _DIGITS = _byte_class(bytes(range(65, 91))), _byte_class(b"0123456789")
_SYMBOLS, _MARKS, _LINES = _byte_class(b"#*$%&|<>{}[]\\^~_=+@/"), _byte_class(b".,;:!?"), _byte_class(b"\n")


def features(column: pa.Array, recorded: pa.Array) -> Features:
    """Features of each text; ``recorded`` is a length from metadata, null if unknown."""
    texts = W.flat_texts(column)
    rows = len(column)
    words = W.find_words(W.lower_ascii(texts))
    # Distinct words of each text, by their bucket.
    pair = np.sort(words.text * BUCKETS + (words.hash % np.uint64(BUCKETS)).astype(np.int64))
    pair = pair[np.diff(pair, prepend=-1) != 0]
    row, at = pair // BUCKETS, pair % BUCKETS
    distinct = np.bincount(row, minlength=rows)

    def total(byte_class: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(byte_class[texts.data])])[texts.offsets])

    size, n = np.maximum(np.diff(texts.offsets), 1), np.bincount(words.text, minlength=rows)
    letters = W.per_text(texts, words.text, words.end - words.start)
    share = lambda part, whole: np.sqrt(part / np.maximum(whole, 1)) * BINS
    length = recorded.cast(pa.float64()).to_numpy(zero_copy_only=False)
    columns = [
        np.log2(n + 1), letters / np.maximum(n, 1), share(total(_CAPITALS), size), share(total(_DIGITS), size), share(total(_SYMBOLS), size),
        np.log2(size / (total(_LINES) + 1)), share(distinct, n), share(total(_MARKS), size), np.where(np.isnan(length), 0, np.log2(np.maximum(np.nan_to_num(length), 0) + 2)),
    ]
    bins = np.stack([np.clip(c, 0, BINS - 1).astype(np.int64) + BUCKETS + BINS * k for k, c in enumerate(columns)], axis=1)
    row = np.concatenate([row, np.repeat(np.arange(rows), len(columns))])
    x = np.concatenate([1 / np.sqrt(np.maximum(distinct, 1))[pair // BUCKETS], np.full(bins.size, 1 / np.sqrt(len(columns)))])
    order = np.argsort(row, kind="stable")
    return Features(row[order], np.concatenate([at, bins.ravel()])[order], x[order])


def _margins(model: QualityModel, f: Features) -> tuple[np.ndarray, np.ndarray]:
    """The score before the logistic function, and each row's summed factors."""
    first = np.flatnonzero(np.diff(f.row, prepend=-1))
    scaled = model.factors[f.at] * f.x[:, None]
    sums = np.add.reduceat(scaled, first, axis=0)
    squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), first)
    linear = np.add.reduceat(model.linear[f.at] * f.x, first)
    return model.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums


def fit_quality(sample: DataFrame, text: str, recorded: str, label: str, rank: int = 8, epochs: int = 12, batch: int = 64, rate: float = 0.02) -> QualityModel:
    """Fits the machine on a bounded sample with labels 0 and 1.

    Executors extract the features; only those of the sample are fitted here,
    by Adagrad on the logistic loss. Rows with a null label are left out.
    Without any row the model scores every text 0.5.
    """

    def extract(batches):
        for rows in batches:
            for part in W.chunks(rows, "text"):
                f = features(part.column("text"), part.column("recorded"))
                cuts = np.searchsorted(f.row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([part.column("key"), part.column("label"), pa.ListArray.from_arrays(cuts, f.at), pa.ListArray.from_arrays(cuts, f.x)], names=["key", "label", "at", "x"])

    rows = sample.where(F.col(label).isNotNull()).select(
        F.xxhash64(text, recorded).alias("key"), F.col(text).alias("text"), F.col(recorded).cast("double").alias("recorded"), F.col(label).cast("double").alias("label")
    )
    got = rows.mapInArrow(extract, "key long, label double, at array<long>, x array<double>").toArrow().sort_by("key").combine_chunks()
    rng = np.random.default_rng(7)
    linear, factors, bias = np.zeros(WIDTH), rng.normal(0, 0.05, (WIDTH, rank)), 0.0
    if not got.num_rows:
        return QualityModel(bias, linear, factors * 0)
    labels = got.column("label").to_numpy()
    cuts = np.concatenate([[0], np.cumsum(got.column("at").combine_chunks().value_lengths().to_numpy())])
    at, x = (got.column(c).combine_chunks().flatten().to_numpy() for c in ("at", "x"))
    seen_linear, seen_factors, seen_bias = np.full(WIDTH, 1e-3), np.full((WIDTH, rank), 1e-3), 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), batch):
            mine = order[k : k + batch]
            lengths = cuts[mine + 1] - cuts[mine]
            spot = np.arange(int(lengths.sum())) + np.repeat(cuts[mine] - (np.cumsum(lengths) - lengths), lengths)
            f = Features(np.repeat(np.arange(len(mine)), lengths), at[spot], x[spot])
            margin, sums = _margins(QualityModel(bias, linear, factors), f)
            slope = (1 / (1 + np.exp(-margin)) - labels[mine]) / len(mine)
            pull = slope[f.row] * f.x
            columns, which = np.unique(f.at, return_inverse=True)
            by_linear = np.bincount(which, pull) + 1e-5 * linear[columns]
            by_factor = pull[:, None] * (sums[f.row] - factors[f.at] * f.x[:, None])
            by_factor = np.stack([np.bincount(which, c) for c in by_factor.T], axis=1) + 1e-5 * factors[columns]
            seen_linear[columns] += by_linear**2
            seen_factors[columns] += by_factor**2
            seen_bias += slope.sum() ** 2
            linear[columns] -= 5 * rate * by_linear / np.sqrt(seen_linear[columns])
            factors[columns] -= rate * by_factor / np.sqrt(seen_factors[columns])
            bias -= rate * slope.sum() / np.sqrt(seen_bias)
    return QualityModel(float(bias), linear, factors)


def quality_score(text: Column, recorded: Column, model: QualityModel) -> Column:
    """The chance from 0 to 1 that a text is good. Null and empty texts are scored as texts without words."""

    def score(column: pa.Array, lengths: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in W.chunks(pa.record_batch([column, lengths], names=["t", "n"]), "t"):
            out.append(1 / (1 + np.exp(-_margins(model, features(part.column(0), part.column(1)))[0])))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(score, "double").asNondeterministic()(text, recorded.cast("double"))
