"""Flat numpy views of a batch of texts: words, lines and rolling hashes.

A batch of texts stays one UTF-8 byte array with one offset per text, as Arrow
stores it. Words, lines and n-grams are found and hashed with whole-array
operations, so no Python object is made per word.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Hashes are 64-bit polynomials over random byte values;
a difference of prefix sums gives the hash of any span in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Another set of values gives hashes that are independent of the first ones.
_OTHER_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Texts(NamedTuple):
    """``data``: all bytes; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: number of its text, byte span and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def flat_texts(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return Texts(flat[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text each, to bound memory; a longer text stands alone."""
    lengths = np.diff(flat_texts(batch.column(column)).offsets)
    first, held = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if held and held + length > size:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += length
    if batch.num_rows > first:
        yield batch.slice(first)


def lower_ascii(texts: Texts) -> Texts:
    return Texts(_LOWER[texts.data], texts.offsets)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(_BASE_INVERSE)


def _powers_for(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(12, int(length).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``values``."""
    powers, _ = _powers_for(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, inverse = _powers_for(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def byte_sums(texts: Texts) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[texts.data])


def find_words(texts: Texts, sums: np.ndarray | None = None, spaces: np.ndarray = _SPACE) -> Words:
    """All words of all texts, in order; ``spaces`` says of every byte value whether it separates words."""
    data, offsets = texts
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~spaces[data]
    edge = inside[1:] != inside[:-1]
    # Two texts may meet without a space between them.
    seams = offsets[1:-1]
    seams = np.unique(seams[(seams > 0) & (seams < len(data))])
    seams = seams[inside[seams] & inside[seams + 1]]
    starts, ends = edge & inside[1:], edge & inside[:-1]
    starts[seams] = ends[seams] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(text, start, end, span_hashes(byte_sums(texts) if sums is None else sums, start, end))


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``size`` words of one text follow each other, and a rolling hash of each."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.flatnonzero(words.text[:count] == words.text[size - 1 :])
    return at, span_hashes(prefix_sums(words.hash), at, at + size)


def second_hashes(texts: Texts, words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the n-grams that start at the words ``at``, independent of those of ``ngrams``."""
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    again = span_hashes(prefix_sums(_OTHER_VALUES[texts.data]), words.start, words.end)
    return span_hashes(prefix_sums(again), at, at + size)


def first_of_each(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position of each distinct key, and for every key the number of its own."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def per_text(texts: Texts, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Entries (or their weights) added up for each text."""
    sums = np.bincount(owner, weights, minlength=len(texts.offsets) - 1)
    return sums if weights is None else np.rint(sums).astype(np.int64)
