"""Quality rules from repetition: how much of a text lies in repeated n-grams and lines.

Gibberish, boilerplate and stuttering exports repeat themselves. For several
n-gram lengths this module measures the share of word characters covered by
n-grams that occur twice or more in the same text, and the share of characters
in lines equal to an earlier line. All of it is numpy over flat batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm import words as W

BASE_WINDOW = 8
SYMBOLS = "#*$%&|<>"

PROFILE = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [
        T.StructField("ngram_coverage", T.ArrayType(T.DoubleType())),
        T.StructField("dup_line_coverage", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits above which a text is rejected.

    ``ngram_limits`` maps an n-gram length to the highest allowed share of word
    characters inside n-grams that the text repeats. ``min_words`` and
    ``max_repeat_percent`` (share of words in repeated 8-word windows) are the
    base rules.
    """

    ngram_limits: tuple[tuple[int, float], ...] = ((5, 0.35), (8, 0.30), (10, 0.28))
    max_dup_line_coverage: float = 0.30
    min_words: int = 20
    max_repeat_percent: int = 30


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it did before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    more, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    more[order[1:]] |= same
    more[order[:-1]] |= same
    return more, again


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts, so that one sort serves a whole batch."""
    return hashes ^ W.mix(text.astype(np.uint64) + np.uint64(1))


def _covered_words(words: W.Words, size: int) -> np.ndarray:
    """Marks the words inside n-grams that their text holds twice or more."""
    at, grams = W.ngrams(words, size)
    at = at[_repeated(_own(grams, words.text[at]))[0]]
    steps = np.zeros(len(words.text) + 1, dtype=np.int64)
    steps[at] += 1
    steps[at + size] -= 1
    return np.cumsum(steps)[:-1] > 0


def _profile(column: pa.Array, sizes: tuple[int, ...]) -> pa.StructArray:
    texts = W.flat_texts(column)
    data, offsets = texts
    rows = len(offsets) - 1
    sums = W.byte_sums(texts)
    words = W.find_words(texts, sums)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[words.end] - points[words.start]
    n_words = np.bincount(words.text, minlength=rows)
    word_chars = W.per_text(texts, words.text, chars)

    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS.encode())] = True
    at_symbol = np.flatnonzero(symbol[data])
    n_symbols = np.bincount(np.searchsorted(offsets, at_symbol, side="right") - 1, minlength=rows)

    # Lines end at a newline or with the text. Only lines that hold a word count.
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    start = start[start < len(data)]
    owner = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, start)], offsets[owner + 1])
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, owner = start[full], end[full], owner[full]
    again = _repeated(_own(W.span_hashes(sums, start, end), owner))[1]
    line_chars = points[end] - points[start]
    all_line_chars = np.maximum(W.per_text(texts, owner, line_chars), 1)

    repeat_words = np.bincount(words.text[_covered_words(words, BASE_WINDOW)], minlength=rows)
    coverage = np.zeros((rows, len(sizes)))
    for k, size in enumerate(sizes):
        inside = _covered_words(words, size)
        coverage[:, k] = W.per_text(texts, words.text[inside], chars[inside]) / np.maximum(word_chars, 1)
    values = [
        pa.array(n_words),
        pa.array(word_chars),
        pa.array(n_symbols),
        pa.array(np.bincount(owner[again], minlength=rows)),
        pa.array(repeat_words),
        pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * len(sizes), coverage.ravel()),
        pa.array(W.per_text(texts, owner[again], line_chars[again]) / all_line_chars),
    ]
    return pa.StructArray.from_arrays(values, names=PROFILE.names)


def repetition_profile(text: Column | str, sizes: tuple[int, ...] = (5, 8, 10)) -> Column:
    """A struct of counts and coverages for each text.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in 8-word windows found twice or more);
    - ``ngram_coverage``: for each length in ``sizes``, the share of word
      characters inside repeated n-grams of that length;
    - ``dup_line_coverage``: the share of characters in repeated lines.

    Null and empty texts give zeros. Texts of any length are read whole.
    """

    def profile(column: pa.Array) -> pa.Array:
        parts = [_profile(c.column(0), sizes) for c in W.chunks(pa.record_batch([column], names=["t"]), "t")]
        return pa.concat_arrays(parts) if parts else _profile(column, sizes)

    # Marked as not deterministic so that a later filter isn't pushed below it, which would run it twice.
    return F.arrow_udf(profile, PROFILE).asNondeterministic()(text)


def judge_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text", into: str = "repetition") -> DataFrame:
    """Adds the struct ``into``: the profile, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or too many
    words in repeated windows. It is kept if it passes them and every coverage
    is within its limit. Null and empty texts fail. All columns and repeated
    rows stay; a column already named ``into`` is replaced.
    """
    sizes = tuple(size for size, _ in rules.ngram_limits)
    p = F.col(into)
    judged = docs.withColumn(into, repetition_profile(F.col(text), sizes))
    failed = (p["n_words"] < rules.min_words) | (100 * p["n_repeat_words"] > rules.max_repeat_percent * p["n_words"])
    kept = ~failed & (p["dup_line_coverage"] <= rules.max_dup_line_coverage)
    for k, (_, limit) in enumerate(rules.ngram_limits):
        kept = kept & (p["ngram_coverage"][k] <= limit)
    return judged.withColumn(into, p.withField("base_failed", failed).withField("kept", kept))
