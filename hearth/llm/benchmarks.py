"""Benchmark decontamination: BM25 search of test items with every training passage.

The test items form an inverted index in blocks. Every passage of every
document is a query, and those items are retrieved whose BM25 score reaches a
share of the score that the item would have with itself. As in block-max WAND,
blocks whose upper bound stays below the threshold are never scored: first from
rare words alone, then in full. Retrieved items count only if both their
question and their answer overlap with the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hearth.llm import words as W

K1, B = 1.2, 0.75
BLOCK = 8
GRAM = 3
MIN_WORDS = 5
# Items of fewer words count as leaked only while at most this share of all documents holds them, or so few.
SHORT_SHARE, SHORT_DOCS = 0.001, 10
# Letters and digits stay, capitals become small, other ASCII characters part words.
_PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], dtype=np.uint8)


class ItemIndex(NamedTuple):
    """``term`` holds the sorted word hashes; entries of ``item_term`` and ``weight`` belong to items by ``item_at``."""

    ids: list
    passage: int
    term: np.ndarray
    item_term: np.ndarray
    weight: np.ndarray  # share of the item's own score
    item_at: np.ndarray
    rare: np.ndarray  # by term: whether it takes part in the first bound
    post_at: np.ndarray  # by term: offsets into the block postings
    post_block: np.ndarray
    post_max: np.ndarray
    rest: np.ndarray  # by block: the most that common terms can add
    grams: list  # by item: hashes of its question's and its answer's n-grams


def _plain_words(column: pa.Array) -> W.Words:
    """Words of letters and digits; in scripts without spaces, every character is a word."""
    texts = W.flat_texts(column)
    data, offsets = _PLAIN[texts.data], texts.offsets
    lead = np.flatnonzero(data >= 0xE0)
    first, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    # UTF-8 of Thai and Lao; Burmese; Khmer; Chinese and Japanese; rarer ideographs.
    single = (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (first == 0xE1) & np.isin(second, [0x80, 0x81, 0x9E, 0x9F])
    single |= (first >= 0xE3) & (first <= 0xE9) | (first == 0xF0) & (second >= 0xA0) & (second <= 0xB3)
    lead = lead[single]
    if len(lead):
        cuts = np.union1d(lead, lead + np.where(data[lead] == 0xF0, 4, 3))
        cuts = cuts[cuts < len(data)]
        data, offsets = np.insert(data, cuts, 32), offsets + np.searchsorted(cuts, offsets)
    return W.find_words(W.Texts(data, offsets))


def _grams(hashes: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(hashes) - GRAM + 1))
    return np.unique(W.span_hashes(W.prefix_sums(hashes), at, at + GRAM))


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: the last sentence with at least GRAM words begins the answer."""
    body = text.rstrip()
    ends = [k + 1 for k, c in enumerate(body[:-1]) if c in ".?!:\n" and body[k + 1].isspace() or c == "\n"]
    for end in reversed(ends):
        if all(len(_plain_words(pa.array([half])).hash) >= GRAM for half in (body[end:], body[:end])):
            return body[:end], body[end:]
    return body, body


def build_index(ids: list, texts: list[str], threshold: float) -> ItemIndex | None:
    """Indexes items of at least MIN_WORDS words; None if there are none."""
    words = _plain_words(pa.array(texts, pa.string()))
    length = np.bincount(words.text, minlength=len(texts))
    # Items of like length and opening share a block, which keeps its bounds tight.
    chosen = [i for i in np.argsort(length, kind="stable").tolist() if length[i] >= MIN_WORDS]
    if not chosen:
        return None
    place = np.full(len(texts), -1)
    place[chosen] = np.arange(len(chosen))
    hashes, item = words.hash[place[words.text] >= 0], place[words.text[place[words.text] >= 0]]
    term, which = np.unique(hashes, return_inverse=True)
    pair, times = np.unique(item * len(term) + which, return_counts=True)
    item, which = pair // len(term), pair % len(term)
    df = np.bincount(which, minlength=len(term))
    size = length[chosen]
    idf = np.log(1 + (len(chosen) - df + 0.5) / (df + 0.5))
    weight = idf[which] * times * (K1 + 1) / (times + K1 * (1 - B + B * size[item] / size.mean()))
    weight /= np.bincount(item, weight)[item]

    # Common terms: as many of the most frequent ones as no item owes half the threshold to.
    order = np.argsort(-df[which], kind="stable")
    order = order[np.argsort(item[order], kind="stable")]
    running = np.cumsum(weight[order])
    before = np.concatenate([[0], running])[np.searchsorted(item[order], np.arange(len(chosen)))]
    heavy = running - before[item[order]] > threshold / 2
    limit = df[which[order[heavy]]].max() if heavy.any() else 0
    rare = df <= limit
    blocks = -(-len(chosen) // BLOCK)
    common = np.bincount(item, weight * ~rare[which], minlength=blocks * BLOCK)
    cell, at = np.unique(which * blocks + item // BLOCK, return_inverse=True)
    highest = np.zeros(len(cell))
    np.maximum.at(highest, at, weight)
    halves = [split_item(texts[i]) for i in chosen]
    questions, answers = (_plain_words(pa.array([h[k] for h in halves], pa.string())) for k in (0, 1))
    grams = [tuple(_grams(w.hash[w.text == k]) for w in (questions, answers)) for k in range(len(chosen))]
    return ItemIndex(
        [ids[i] for i in chosen], int(max(64, size.max())), term, which, weight, np.searchsorted(item, np.arange(len(chosen) + 1)), rare,
        np.searchsorted(cell // blocks, np.arange(len(term) + 1)), cell % blocks, highest, common.reshape(blocks, BLOCK).max(axis=1), grams,
    )


def short_items(ids: list, texts: list[str]) -> dict[int, dict[int, list]]:
    """Items of fewer than MIN_WORDS words: by their number of words and hash, their ids and texts."""
    words = _plain_words(pa.array(texts, pa.string()))
    length = np.bincount(words.text, minlength=len(texts))
    found: dict[int, dict[int, list]] = {}
    for size in range(1, MIN_WORDS):
        at, hashes = W.ngrams(words, size)
        whole = length[words.text[at]] == size
        for i, key in zip(words.text[at[whole]].tolist(), hashes[whole].tolist()):
            found.setdefault(size, {}).setdefault(key, []).append((ids[i], _even(texts[i])))
    return found


def _even(text: str) -> str:
    return " ".join(text.lower().split())


def search_short(short: dict[int, dict[int, list]], column: pa.Array, names: bool = True) -> list[tuple[int, object]]:
    """Text and item id (or the item's text) wherever a short item stands in a text as it is, but for capitals and spacing."""
    found = []
    words = _plain_words(column) if short else None
    for size, items in short.items():
        at, hashes = W.ngrams(words, size)
        hit = np.isin(hashes, np.array(list(items), dtype=np.uint64))
        for t, key in sorted(set(zip(words.text[at[hit]].tolist(), hashes[hit].tolist()))):
            text = _even(column[t].as_py())
            found += [(t, name if names else item) for name, item in items[key] if item in text]
    return found


def uncommon_short(rows: DataFrame, short: dict[int, dict[int, list]]) -> dict[int, dict[int, list]]:
    """Those short items that few documents hold. An item like "Yes." is ordinary language and gives nothing away.

    ``rows`` has the column ``text``. Every task counts its documents per item first.
    """
    shared = rows.sparkSession.sparkContext.broadcast(short)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            total += batch.num_rows
            for part in W.chunks(batch, "text"):
                counts.update(item for _, item in set(search_short(shared.value, part.column("text"), names=False)))
        yield pa.record_batch([pa.array([None, *counts], pa.string()), pa.array([total, *counts.values()], pa.int64())], names=["item", "docs"])

    counted = rows.mapInArrow(count, "item string, docs long").groupBy("item").agg(F.sum("docs").alias("docs"))
    docs = {r["item"]: r["docs"] for r in counted.collect()}
    most = max(SHORT_DOCS, SHORT_SHARE * docs.get(None, 0))
    kept = {size: {key: [i for i in named if docs.get(i[1], 0) <= most] for key, named in items.items()} for size, items in short.items()}
    return {size: found for size, items in kept.items() if (found := {key: named for key, named in items.items() if named})}


def search(index: ItemIndex, column: pa.Array, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
    """Verified hits in a batch of texts: text, item, score, and the overlap of question and answer.

    Passages are as long as the longest item and start every half length, so
    one of them holds most of any copied item.
    """
    words = _plain_words(column)
    step = max(1, index.passage // 2)
    spot = np.minimum(np.searchsorted(index.term, words.hash), len(index.term) - 1)
    hit = np.flatnonzero(index.term[spot] == words.hash)
    count = np.bincount(words.text, minlength=len(column))
    first_word = np.cumsum(count) - count
    passages = -(-count // step)
    first_passage = np.cumsum(passages) - passages
    text = words.text[hit]
    within = (hit - first_word[text]) // step
    passage = first_passage[text] + within
    # A word lies in the passage that starts in its stretch and in the one before.
    again = within > 0
    passage, terms = np.concatenate([passage, passage[again] - 1]), np.concatenate([spot[hit], spot[hit][again]])

    blocks = len(index.rest)
    rare = index.rare[terms]
    at, of = terms[rare], passage[rare]
    lengths = index.post_at[at + 1] - index.post_at[at]
    posts = np.arange(int(lengths.sum())) + np.repeat(index.post_at[at] - (np.cumsum(lengths) - lengths), lengths)
    cells, which = np.unique(np.repeat(of, lengths) * blocks + index.post_block[posts], return_inverse=True)
    bound = np.bincount(which, index.post_max[posts], minlength=len(cells)) + index.rest[cells % blocks]
    cells = cells[bound >= threshold]
    if not len(cells):
        return []
    order = np.argsort(passage, kind="stable")
    passage, terms = passage[order], terms[order]
    owner = np.searchsorted(first_passage, cells // blocks, side="right") - 1
    likely: dict[tuple[int, int], list[tuple[float, int]]] = {}
    present = np.zeros(len(index.term), dtype=bool)
    for cell, t in zip(cells.tolist(), owner.tolist()):
        p, block = divmod(cell, blocks)
        mine = terms[slice(*np.searchsorted(passage, [p, p + 1]))]
        present[mine] = True
        items = index.item_at[block * BLOCK : (block + 1) * BLOCK + 1]
        held = index.weight[items[0] : items[-1]] * present[index.item_term[items[0] : items[-1]]]
        present[mine] = False
        scores = np.add.reduceat(held, items[:-1] - items[0])
        for k in np.flatnonzero(scores >= threshold).tolist():
            likely.setdefault((t, block * BLOCK + k), []).append((float(scores[k]), p))
    found = []
    for (t, item), places in sorted(likely.items()):
        # The question alone may score higher than a full copy that two passages share.
        for score, p in sorted(places, reverse=True):
            begin = first_word[t] + (p - first_passage[t]) * step
            near = _grams(words.hash[max(first_word[t], begin - index.passage) : min(first_word[t] + count[t], begin + 2 * index.passage)])
            shares = [float(np.isin(grams, near).mean()) if len(grams) else 0.0 for grams in index.grams[item]]
            if min(shares) >= overlap:
                found.append((t, item, score, *shares))
                break
    return found


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", threshold: float = 0.6, overlap: float = 0.6, index_size: int = 20_000,
) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    One row per pair. ``score`` is the share of the item's own BM25 score that
    its best verified passage reaches; the overlaps are shares of word triples found
    there. Items are indexed ``index_size`` at a time, which bounds what is
    broadcast, and all of them are searched. Items with fewer than MIN_WORDS
    words count where they stand exactly, with score and overlaps 1, unless so many
    documents hold them that they are ordinary language. Items without letters or digits are not
    searched. Null texts hold nothing; repeated documents are reported each.
    """
    spark = docs.sparkSession
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("item_id", items.schema[item_id].dataType)]
        + [T.StructField(n, T.DoubleType()) for n in ("score", "question_overlap", "answer_overlap")]
    )
    id_type = to_arrow_type(schema["item_id"].dataType)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def searched(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, short = shared.value
            for batch in batches:
                for part in W.chunks(batch, "text"):
                    found = [(t, index.ids[i], *n) for t, i, *n in search(index, part.column("text"), threshold, overlap)] if index else []
                    found += [(t, name, 1.0, 1.0, 1.0) for t, name in search_short(short, part.column("text"))]
                    if found:
                        at, item, *numbers = zip(*found)
                        names = pa.array(item, id_type)
                        yield pa.record_batch([part.column("doc_id").take(pa.array(at)), names, *map(pa.array, numbers)], names=schema.names)

        return rows.mapInArrow(run, schema)

    out = spark.createDataFrame([], schema)
    held: list = []

    def flush() -> None:
        nonlocal out
        ids, texts = [r[0] for r in held], [r[1] for r in held]
        index, short = build_index(ids, texts, threshold), short_items(ids, texts)
        short = uncommon_short(rows.select("text"), short) if short else short
        if index or short:
            out = out.union(searched(spark.sparkContext.broadcast((index, short))))
        held.clear()

    for row in items.where(F.col(item_text).isNotNull()).select(item_id, item_text).toLocalIterator():
        held.append(row)
        if len(held) == index_size:
            flush()
    if held:
        flush()
    return out
