"""Removal of passages that repeat across documents, with a count-min prefilter.

Every window of 13 words is counted in a sketch: partitions send sparse pieces
of it, which are merged slice by slice. A sketch only overestimates, so a window
that it has seen once is unique for certain. A second pass sends only the other
windows, and groups them by 96 bits of two independent hashes. No repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm import words as W

WINDOW = 13
# Cells in each of the sketch's rows: 2 rows of one bit a cell take 128 MiB, whatever the data.
CELL_BITS = 29
ROWS = 2
SLICE_BITS = 22
# Windows that a task holds: their hashes before it sends a piece of the sketch, their texts
# while it looks them up in the sketch, and those that may repeat before it sends them on.
HELD = 3_000_000
LOOKED_UP = 500_000
HELD_CANDIDATES = 600_000


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes if row == 0 else W.mix(hashes + np.uint64(row))) >> np.uint64(64 - bits)


def _pack(cells: np.ndarray) -> bytes:
    """Ascending cells as the gaps between them, one byte for most; 255 adds to the next gap."""
    gaps = np.diff(cells, prepend=np.uint64(0)).astype(np.int64)
    out = np.full(int((gaps // 255 + 1).sum()), 255, dtype=np.uint8)
    out[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return zstandard.compress(out.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


class Windows(NamedTuple):
    """All windows of some rows: for each, its row, its first word and its hash."""

    rows: pa.RecordBatch
    texts: W.Texts
    words: W.Words
    owner: np.ndarray
    at: np.ndarray
    hashes: np.ndarray


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Windows]:
    for batch in batches:
        for part in W.chunks(batch, "text"):
            texts = W.flat_texts(part.column("text"))
            words = W.find_words(texts)
            at, hashes = W.ngrams(words, size)
            yield Windows(part, texts, words, words.text[at], at, hashes)


def lowest_of_equal(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Marks the windows whose id is the smallest among those equal in both hashes."""
    order = np.lexsort((ids, checks, hashes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    lowest = ids[order[new]][np.cumsum(new) - 1]
    out = np.zeros(len(order), dtype=bool)
    out[order] = ids[order] == lowest
    return out


def repeated_cells(texts: DataFrame, size: int = WINDOW, bits: int = CELL_BITS) -> dict[int, bytes]:
    """Slices of the sketch as packed bitmaps of the cells that were hit twice or more."""
    slice_bits = min(SLICE_BITS, bits)
    width, slices = 1 << slice_bits, 1 << (bits - slice_bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
            hashes, numbers, pieces = np.concatenate(parts), [], []
            for row in range(ROWS):
                cells = np.sort(_cells(hashes, row, bits))
                new = np.diff(cells, prepend=~cells[:1]) != 0
                once, more = cells[new], np.unique(cells[~new])
                for k in range(slices):
                    mine = [x[slice(*np.searchsorted(x, np.array([k * width, (k + 1) * width], np.uint64)))] - np.uint64(k * width) for x in (once, more)]
                    if len(mine[0]):
                        numbers.append(row * slices + k)
                        pieces.append([_pack(x) for x in mine])
            columns = [pa.array([p[k] for p in pieces], pa.binary()) for k in (0, 1)]
            return pa.record_batch([pa.array(numbers, pa.int64()), *columns], names=["slice", "once", "more"])

        held, count = [], 0
        for found in _windows(batches, size):
            held.append(found.hashes)
            count += len(found.hashes)
            if count >= HELD:
                yield flush(held)
                held, count = [], 0
        if count:
            yield flush(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hits = None, np.zeros(width, np.uint8)

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current]), pa.array([zstandard.compress(np.packbits(hits > 1, bitorder="little").tobytes(), 1)], pa.binary())], names=["slice", "more"])

        for batch in batches:
            for k, once, more in zip(*(batch.column(c).to_pylist() for c in ("slice", "once", "more"))):
                if k != current:
                    if current is not None:
                        yield done()
                    current, hits = k, np.zeros(width, np.uint8)
                once = _unpack(once)
                hits[once] = np.minimum(hits[once] + 1, 2)
                hits[_unpack(more)] = 2
        if current is not None:
            yield done()

    pieces = texts.mapInArrow(sketch, "slice long, once binary, more binary")
    merged = pieces.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice long, more binary")
    return {k: more for k, more in merged.toLocalIterator()}


def _hit_again(slices: dict[int, bytes], hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes fall, in every row of the sketch, into cells that were hit twice or more.

    Hashes are looked up in order, so that only one slice is unpacked at a time.
    """
    slice_bits = min(SLICE_BITS, bits)
    left = np.arange(len(hashes))
    for row in range(ROWS):
        cells = _cells(hashes[left], row, bits)
        order = np.argsort(cells)
        cells, hit = cells[order], np.zeros(len(order), dtype=bool)
        cuts = np.searchsorted(cells, np.arange((1 << (bits - slice_bits)) + 1, dtype=np.uint64) << np.uint64(slice_bits))
        for k, (first, last) in enumerate(zip(cuts, cuts[1:])):
            packed = slices.get((row << (bits - slice_bits)) + k)
            if packed and last > first:
                marks = np.frombuffer(zstandard.decompress(packed), np.uint8)
                inside = cells[first:last] & np.uint64((1 << slice_bits) - 1)
                hit[first:last] = marks[(inside >> np.uint64(3)).astype(np.int64)] >> (inside & np.uint64(7)).astype(np.uint8) & 1
        left = left[order[hit]]
    return np.sort(left)


def looked_up(windows: Iterator[Windows], slices: dict[int, bytes], bits: int) -> Iterator[tuple[Windows, np.ndarray]]:
    """All parts, each with the numbers of its windows that may repeat. Several are looked up at once."""

    def found(parts: list[Windows]) -> Iterator[tuple[Windows, np.ndarray]]:
        maybe = _hit_again(slices, np.concatenate([p.hashes for p in parts]), bits)
        starts = np.cumsum([0, *(len(p.hashes) for p in parts)])
        for part, start, end in zip(parts, starts, starts[1:]):
            yield part, maybe[slice(*np.searchsorted(maybe, [start, end]))] - start

    parts, count = [], 0
    for part in windows:
        parts.append(part)
        count += len(part.hashes)
        if count >= LOOKED_UP:
            yield from found(parts)
            parts, count = [], 0
    if parts:
        yield from found(parts)


def _candidates(rows: DataFrame, size: int, bits: int) -> DataFrame:
    """Windows that may repeat: ``row_key``, ``at``, ``meet``, ``check`` and ``doc_id``.

    Of equal windows that one task holds, only those of its smallest document
    need to ``meet`` the other tasks' at their hashes. The rest repeat for
    certain; they have no ``doc_id`` and meet their own row.
    """
    shared = rows.sparkSession.sparkContext.broadcast(repeated_cells(rows.select("text"), size, bits))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
            hashes, checks, ids, keys, at = (np.concatenate(x) for x in zip(*parts))
            open_ = lowest_of_equal(hashes, checks, ids)
            meet, checks = np.where(open_, hashes.view(np.int64), keys), np.where(open_, checks, 0)
            for k in range(0, len(keys), 200_000):
                s = slice(k, k + 200_000)
                columns = [pa.array(keys[s]), pa.array(at[s]), pa.array(meet[s]), pa.array(checks[s]), pa.array(ids[s], mask=~open_[s])]
                yield pa.record_batch(columns, names=["row_key", "at", "meet", "check", "doc_id"])

        held, count = [], 0
        for found, maybe in looked_up(_windows(batches, size), shared.value, bits):
            owner, at = found.owner[maybe], found.at[maybe]
            checks = (W.second_hashes(found.texts, found.words, at, size) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ids, keys = found.rows.column("doc_id").to_numpy(), found.rows.column("row_key").to_numpy()
            first = np.searchsorted(found.words.text, np.arange(found.rows.num_rows))
            held.append((found.hashes[maybe], checks, ids[owner], keys[owner], (at - first[owner]).astype(np.int32)))
            count += len(owner)
            if count >= HELD_CANDIDATES:
                yield from flush(held)
                held, count = [], 0
        if count:
            yield from flush(held)

    return rows.mapInArrow(pick, "row_key long, at int, meet long, check int, doc_id long")


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW, bits: int = CELL_BITS
) -> DataFrame:
    """Removes every word covered by a window that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id`` (long), ``n_words``,
    ``n_removed`` and ``kept_text``, the words left, joined by one space.
    Windows are judged on the texts as given. Null texts have no words. Rows
    with equal ids count as one document and never empty each other; a null id
    counts as larger than any other.
    """
    last = np.iinfo(np.int64).max
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), whole.alias("text"))
    rows = rows.select("id", F.coalesce("id", F.lit(last)).alias("doc_id"), F.xxhash64("id", "text").alias("row_key"), "text")
    found = _candidates(rows.select("doc_id", "row_key", "text"), size, bits)
    found = found.withColumn("lowest", F.min("doc_id").over(Window.partitionBy("meet", "check"))).where("doc_id is null or lowest < doc_id")
    starts = found.groupBy("row_key").agg(F.collect_set("at").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text"):
                texts = W.flat_texts(part.column("text"))
                words = W.find_words(texts)
                first = np.searchsorted(words.text, np.arange(part.num_rows + 1))
                spots = part.column("starts")
                owner = np.repeat(np.arange(part.num_rows), spots.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
                at = first[owner] + spots.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                steps = np.zeros(len(words.text) + 1, dtype=np.int64)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + size, -1)
                keep = np.cumsum(steps)[:-1] == 0
                kept = words.text[keep]
                # Each kept word with the byte after it, which becomes a space; the last of a text has none.
                length = words.end[keep] - words.start[keep]
                closes = np.ones(len(kept), dtype=bool)
                closes[:-1] = kept[1:] != kept[:-1]
                taken = length + ~closes
                before = np.cumsum(taken) - taken
                data = np.append(texts.data, np.uint8(32))[np.arange(int(taken.sum())) + np.repeat(words.start[keep] - before, taken)]
                data[(before + length)[~closes]] = 32
                ends = np.concatenate([[0], np.cumsum(np.bincount(kept, taken, minlength=part.num_rows))]).astype(np.int64)
                clean = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes()))
                n = np.diff(first)
                removed = n - np.bincount(kept, minlength=part.num_rows)
                yield pa.record_batch([part.column("id"), pa.array(n), pa.array(removed), clean.cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    joined = rows.select("id", "row_key", "text").join(starts, "row_key", "left").select("id", "text", "starts")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
