"""SentencePiece BPE encoding and decoding as vectorised merge rounds.

The model file gives the vocabulary and its merge order. Texts are cut into
segments that no piece can span (a space begins a segment), equal segments are
encoded once per batch, and all of them are merged together: symbols lie in one
flat numpy array, each round finds the best pair of every segment, merges its
leftmost occurrences and compacts the array, until no segment has a pair left.
The ids equal those of the sentencepiece library for BPE models with byte
fallback and no text normalisation.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hearth.llm import words as W

SPACE = 0x2581
NEVER = np.iinfo(np.int32).max
CHUNK_BYTES = 1 << 20
_POINTS = 0x110000


class PieceModel(NamedTuple):
    """Lookup tables of one vocabulary; symbols at or above ``size`` are characters without a piece."""

    size: int
    symbol: np.ndarray  # by code point
    pair: np.ndarray  # sorted keys left * 2**32 + right
    merged: np.ndarray  # by position in ``pair``
    rank: np.ndarray  # by piece; lower merges first
    alone: np.ndarray  # by piece: merge only the leftmost occurrence per round
    byte_id: np.ndarray  # by byte
    surface: np.ndarray  # all pieces' decoded bytes
    surface_at: np.ndarray  # offsets into ``surface``
    is_byte: np.ndarray
    space_run: int  # length of the longest piece of spaces
    end_id: int


def load_model(path: str | None = None) -> PieceModel:
    """Reads a .model file; by default piece_bpe_32k.model in the folder $TOKENIZER_DIR."""
    import sentencepiece

    lib = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = lib.get_piece_size()
    pieces = [lib.id_to_piece(i) for i in range(size)]
    is_byte = np.array([lib.is_byte(i) for i in range(size)])
    special = np.array([lib.is_control(i) or lib.is_unknown(i) for i in range(size)])
    plain = {p: i for i, p in enumerate(pieces) if not is_byte[i] and not special[i]}
    scores = np.array([lib.get_score(i) for i in range(size)])
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

    symbol = np.arange(size, size + _POINTS, dtype=np.int32)
    for piece, i in plain.items():
        if len(piece) == 1:
            symbol[ord(piece)] = i

    def part(text: str) -> int | None:
        return int(symbol[ord(text)]) if len(text) == 1 else plain.get(text)

    found, alone = {}, np.zeros(size, dtype=bool)
    for piece, i in plain.items():
        for cut in range(1, len(piece)):
            left, right = part(piece[:cut]), part(piece[cut:])
            if left is not None and right is not None:
                found[(left << 32) + right] = i
                for x in (left, right):
                    if x < size and rank[i] <= rank[x]:
                        alone[x] = True
    pair = np.array(sorted(found), dtype=np.int64)

    byte_id = np.zeros(256, dtype=np.int32)
    for i in np.flatnonzero(is_byte):
        byte_id[int(pieces[i][3:5], 16)] = i
    surfaces = [
        bytes([int(p[3:5], 16)]) if is_byte[i] else b" \xe2\x81\x87 " if lib.is_unknown(i) else b"" if special[i] else p.replace(chr(SPACE), " ").encode()
        for i, p in enumerate(pieces)
    ]
    return PieceModel(
        size, symbol, pair, np.array([found[k] for k in pair.tolist()], dtype=np.int32), rank, alone, byte_id,
        np.frombuffer(b"".join(surfaces), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in surfaces])]), is_byte,
        max([len(p) for p in plain if set(p) == {chr(SPACE)}], default=1), lib.eos_id(),
    )


def _pair_ranks(model: PieceModel, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The piece that each pair makes, or -1."""
    keys = (left.astype(np.int64) << 32) + right
    at = np.minimum(np.searchsorted(model.pair, keys), len(model.pair) - 1)
    return np.where(model.pair[at] == keys, model.merged[at], -1)


def merge_rounds(model: PieceModel, symbols: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges all segments until none has a pair; returns symbols and their segments, in order.

    Merging every occurrence of a segment's best pair at once is the same as one
    by one, unless a longer piece that holds the new one merges earlier; such
    pieces take one merge a round.
    """
    done: list[tuple[np.ndarray, np.ndarray]] = []
    made = np.full(len(symbols), -1, dtype=np.int32)
    if len(symbols) > 1:
        made[:-1] = np.where(segment[1:] == segment[:-1], _pair_ranks(model, symbols[:-1], symbols[1:]), -1)
    while len(symbols):
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        ranks = np.where(made >= 0, model.rank[made], NEVER)
        best = np.minimum.reduceat(ranks, first)
        lengths = np.diff(np.append(first, len(symbols)))
        live = np.repeat(best < NEVER, lengths)
        if not live.all():
            done.append((symbols[~live], segment[~live]))
            symbols, segment, made, ranks = symbols[live], segment[live], made[live], ranks[live]
            best, lengths = best[best < NEVER], lengths[best < NEVER]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == np.repeat(best, lengths))
        # Of occurrences that overlap, every second one merges; of pieces that merge alone, the first.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        leftmost = np.diff(segment[at], prepend=-1) != 0
        tied = model.alone[made[at]]
        tied_segment = np.maximum.reduceat(tied, np.flatnonzero(leftmost))
        single = np.repeat(tied_segment, np.diff(np.append(np.flatnonzero(leftmost), len(at))))
        at = at[np.where(single, leftmost, place % 2 == 0)]
        symbols[at] = made[at]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        moved = np.cumsum(keep) - 1
        at = moved[at]
        symbols, segment, made = symbols[keep], segment[keep], made[keep]
        touched = np.zeros(len(symbols) + 1, dtype=bool)
        touched[at] = touched[at - 1] = True
        stale = np.flatnonzero(touched[:-1])
        made[stale] = -1
        stale = stale[stale + 1 < len(symbols)]
        stale = stale[segment[stale] == segment[stale + 1]]
        made[stale] = _pair_ranks(model, symbols[stale], symbols[stale + 1])
    if not done:
        return symbols, segment
    symbols, segment = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(segment, kind="stable")
    return symbols[order], segment[order]


def _spans(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start[i] .. start[i] + lengths[i] - 1, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(start - before, lengths)


def _to_bytes(model: PieceModel, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces characters without a piece by one id per UTF-8 byte; also returns the ids per symbol."""
    counts = np.ones(len(symbols), dtype=np.int64)
    odd = np.flatnonzero(symbols >= model.size)
    if not len(odd):
        return symbols, counts
    coded = [chr(c).encode() for c in (symbols[odd] - model.size).tolist()]
    counts[odd] = [len(c) for c in coded]
    out = np.repeat(symbols, counts)
    at = (np.cumsum(counts) - counts)[odd]
    out[_spans(at, counts[odd])] = model.byte_id[np.frombuffer(b"".join(coded), dtype=np.uint8)]
    return out, counts


def encode_batch(model: PieceModel, column: pa.Array) -> pa.ListArray:
    """Ids of each text, closed by the end id; null counts as empty."""
    texts = column.fill_null("").to_pylist()
    points = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(t) + 1 if t else 0 for t in texts], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    points = np.where(points == 32, SPACE, points)
    space = points == SPACE
    begins = np.zeros(len(points), dtype=bool)
    begins[offsets[:-1][lengths > 0]] = True
    begins[1:] |= space[1:] & ~space[:-1]
    # Long runs of spaces fall into blocks as long as the longest piece of spaces.
    run_start = np.maximum.accumulate(np.where(begins | ~space, np.arange(len(points)), 0))
    begins |= space & ((np.arange(len(points)) - run_start) % model.space_run == 0)
    # A newline is in no longer piece, so it stands alone.
    newline = points == 10
    begins |= newline
    begins[1:] |= newline[:-1]

    start = np.flatnonzero(begins)
    size = np.diff(np.append(start, len(points)))
    sums = W.prefix_sums(W.mix(points.astype(np.uint64) + np.uint64(1)))
    at, which = W.first_of_each(W.span_hashes(sums, start, start + size))
    symbols, segment = merge_rounds(model, model.symbol[points[_spans(start[at], size[at])]], np.repeat(np.arange(len(at)), size[at]))
    ids, counts = _to_bytes(model, symbols)
    per_segment = np.bincount(np.repeat(segment, counts), minlength=len(at))
    first = np.cumsum(per_segment) - per_segment

    owner = np.searchsorted(offsets, start, side="right") - 1
    flat = ids[_spans(first[which], per_segment[which])] if len(at) else np.zeros(0, dtype=np.int32)
    ends = np.cumsum(np.bincount(owner, per_segment[which], minlength=len(texts)).astype(np.int64))
    flat = np.insert(flat, ends, model.end_id)
    return pa.ListArray.from_arrays(np.concatenate([[0], ends + np.arange(1, len(texts) + 1)]).astype(np.int32), flat.astype(np.int32))


def decode_batch(model: PieceModel, column: pa.ListArray) -> pa.Array:
    """The text of each list of ids; null and empty lists give an empty text."""
    offsets = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    ids = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = model.surface_at[ids + 1] - model.surface_at[ids]
    data = model.surface[_spans(model.surface_at[ids], sizes)].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
    opens = np.zeros(len(column), dtype=bool)
    some = np.diff(offsets) > 0
    opens[some] = ~model.is_byte[ids[offsets[:-1][some]]]
    # The first piece carries the space that encoding put in front.
    parts = (data[a + (o and data[a : a + 1] == b" ") : b] for a, b, o in zip(ends, ends[1:], opens.tolist()))
    return pa.array([p.decode("utf-8", errors="replace") for p in parts], type=pa.string())


class PieceCodec(NamedTuple):
    """Functions on columns: text to ids (array of int), ids to text, and text to a struct of ``ids`` and the ``text`` they give back."""

    encode: Callable[[Column | str], Column]
    decode: Callable[[Column | str], Column]
    round_trip: Callable[[Column | str], Column]


def by_chunk(work: Callable[[pa.Array], pa.Array], size: int = CHUNK_BYTES) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Applies ``work`` to about ``size`` bytes of text at a time and hands on each result at once, so that none pile up."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for chunk in W.chunks(pa.record_batch([column], names=["t"]), "t", size):
                yield work(chunk.column(0))

    return run


def piece_codec(spark: SparkSession, path: str | None = None) -> PieceCodec:
    """Encodes and decodes with the vocabulary of a .model file, closing each text with the end id.

    Null texts encode as empty ones; null ids decode to an empty text. The
    tables of the vocabulary, a few megabytes whatever the data, are broadcast
    once; executors need no model file.
    """
    shared = spark.sparkContext.broadcast(load_model(path))

    def both(column: pa.Array) -> pa.Array:
        ids = encode_batch(shared.value, column)
        return pa.StructArray.from_arrays([ids, decode_batch(shared.value, ids)], names=["ids", "text"])

    to_ids = F.arrow_udf(by_chunk(lambda column: encode_batch(shared.value, column)), "array<int>").asNondeterministic()
    to_text = F.arrow_udf(lambda column: decode_batch(shared.value, column), "string").asNondeterministic()
    to_both = F.arrow_udf(by_chunk(both), "struct<ids:array<int>,text:string>").asNondeterministic()
    return PieceCodec(to_ids, to_text, to_both)
