"""Language of texts and of the spans within them.

The script of a word narrows its candidate languages. Each word is scored by
letter sequences and by itself, under counts learned per language. Viterbi then
finds the best sequence of labels, where each change of language costs a fixed
penalty, so a few odd words don't break a span but a quoted passage stands out.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm import words as W

BUCKETS = 1 << 16
UNKNOWN = "und"
ODD_WORD, FOREIGN_SCRIPT = 30.0, 50.0
CHUNK_BYTES = 2 << 20
# First code points of script blocks; letters between two of them belong to the earlier one.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200,
    "khmer": 0x1780, "latin extended": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040,
    "bopomofo": 0x3100, "han": 0x3400, "hangul": 0xAC00, "han compatibility": 0xF900, "other": 0xFB00,
}
_STARTS = np.array(list(SCRIPTS.values()))
SPANS = "array<struct<start:int,end:int,lang:string>>"
RESULT = f"struct<lang:string,score:double,spans:{SPANS}>"


class LanguageModel(NamedTuple):
    names: list[str]
    scores: np.ndarray  # log-likelihood by bucket and language
    scripts: np.ndarray  # by script and language: whether the language uses it


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which characters begin, and their code points."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    b = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.int32)
    first, second, third, fourth = (b[at + k] for k in range(4))
    second, third, fourth = second & 0x3F, third & 0x3F, fourth & 0x3F
    two = (first & 0x1F) << 6 | second
    three = (first & 0x0F) << 12 | second << 6 | third
    four = (first & 0x07) << 18 | second << 12 | third << 6 | fourth
    return at, np.where(first < 0x80, first, np.where(first < 0xE0, two, np.where(first < 0xF0, three, four)))


class _Vocabulary(NamedTuple):
    """The distinct words of a batch: features as (word, bucket) pairs, script (-1: no letter), and each word's number."""

    owner: np.ndarray
    bucket: np.ndarray
    script: np.ndarray
    which: np.ndarray
    words: W.Words
    texts: W.Texts


def _vocabulary(column: pa.Array) -> _Vocabulary:
    texts = W.lower_ascii(W.flat_texts(column))
    sums = W.byte_sums(texts)
    words = W.find_words(texts, sums)
    first, which = W.first_of_each(words.hash)
    start, end = words.start[first], words.end[first]
    number = np.arange(len(first))

    # Features: every three bytes inside the word, its first two, its last three, and the whole word.
    inner = np.maximum(end - start - 2, 0)
    at = np.arange(int(inner.sum())) + np.repeat(start - (np.cumsum(inner) - inner), inner)
    spans = [
        (np.repeat(number, inner), W.span_hashes(sums, at, at + 3)),
        (number, ~W.span_hashes(sums, start, np.minimum(start + 2, end))),
        (number, W.mix(W.span_hashes(sums, np.maximum(end - 3, start), end) + np.uint64(3))),
        (number, W.mix(words.hash[first] + np.uint64(4))),
    ]
    owner = np.concatenate([o for o, _ in spans])
    bucket = (np.concatenate([h for _, h in spans]) % np.uint64(BUCKETS)).astype(np.int64)

    # A word has the script of its last letter.
    at, points = _code_points(texts.data)
    letter = _letters()[points]
    at, points = at[letter], points[letter]
    last = np.searchsorted(at, end) - 1
    script = np.full(len(first), -1)
    if len(at):
        has = (last >= 0) & (at[np.maximum(last, 0)] >= start)
        script[has] = np.searchsorted(_STARTS, points[last[has]], side="right") - 1
    return _Vocabulary(owner, bucket, script, which, words, texts)


def learn_languages(rows: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Counts features and scripts per language over ``rows``, a bounded sample.

    Executors count; what reaches this process is one row for each language and
    bucket. Rows with a null text or language are left out. A language uses a
    script if at least one word in a hundred is written in it.
    """

    def count(batches):
        for batch in batches:
            for part in W.chunks(batch, "text", CHUNK_BYTES):
                names = np.asarray(part.column("lang").to_pylist(), dtype=object)
                for name in sorted(set(names)):
                    mine = _vocabulary(part.column("text").filter(pa.array(names == name)))
                    uses = np.bincount(mine.which, minlength=len(mine.script))
                    seen = np.bincount(mine.bucket, uses[mine.owner], minlength=BUCKETS)
                    seen = np.concatenate([seen, np.bincount(mine.script + 1, uses, minlength=len(SCRIPTS) + 1)])
                    at = np.flatnonzero(seen)
                    yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(seen[at])], names=["lang", "at", "n"])

    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, at long, n double").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(names)))
    place = {name: k for k, name in enumerate(names)}
    table[counts.column("at").to_numpy(), [place[x] for x in counts.column("lang").to_pylist()]] = counts.column("n").to_numpy()
    seen, scripts = table[:BUCKETS] + smoothing, table[BUCKETS + 1 :]
    return LanguageModel(names, np.log(seen / seen.sum(axis=0)), scripts >= 0.01 * scripts.sum(axis=0))


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over many sequences at once: the label of every position.

    ``scores`` holds the sequences one after the other, a column per label. All
    of them advance together, longest first, so that a step handles every
    sequence that is still running.
    """
    order = np.argsort(-lengths, kind="stable")
    start, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    total = np.zeros((len(lengths), scores.shape[1]))
    best_before = np.zeros(len(scores), dtype=np.int16)
    changed = np.zeros(scores.shape, dtype=bool)
    for t, n in enumerate(running.tolist()):
        at, now = start[:n] + t, total[:n]
        if t:
            best = now.argmax(axis=1)
            from_best = now[np.arange(n), best] - penalty
            best_before[at] = best
            changed[at] = now < from_best[:, None]
            np.maximum(now, from_best[:, None], out=now)
        now += scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    label = total.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        at, mine = start[: running[t]] + t, label[: running[t]]
        labels[at] = mine
        if t:
            label[: running[t]] = np.where(changed[at, mine], best_before[at], mine)
    return labels


def _label_batch(model: LanguageModel, column: pa.Array, penalty: float) -> pa.StructArray:
    v = _vocabulary(column)
    rows, names = len(column), np.array([*model.names, UNKNOWN], dtype=object)
    per_word = np.stack([np.bincount(v.owner, model.scores[v.bucket, k], minlength=len(v.script)) for k in range(len(model.names))], axis=1)
    allowed = np.where((v.script >= 0)[:, None], model.scripts[v.script], False)
    # A word in a script that no language uses, or without a letter, favours none.
    none = ~allowed.any(axis=1)
    highest = np.where(allowed, per_word, -np.inf).max(axis=1, keepdims=True)
    highest[none] = 0
    # One odd word costs less than two changes of language, one in a foreign script more.
    per_word = np.where(allowed, np.maximum(per_word - highest, -ODD_WORD), -FOREIGN_SCRIPT)
    per_word[none] = 0
    text = v.words.text
    labels = best_labels(per_word[v.which], np.bincount(text, minlength=rows), penalty)

    points = np.concatenate([[0], np.cumsum((v.texts.data & 0xC0) != 0x80)])
    base = points[v.texts.offsets[:-1]]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text)) - 1
    owner = text[first]
    # Only words with letters count for the language of the text.
    size = np.where(v.script[v.which] >= 0, points[v.words.end] - points[v.words.start], 0)
    share = np.stack([np.bincount(text, size * (labels == k), minlength=rows) for k in range(len(model.names))], axis=1)
    lettered = share.sum(axis=1)
    main = np.where(lettered > 0, share.argmax(axis=1), len(model.names))
    keep = lettered[owner] > 0
    first, last, owner = first[keep], last[keep], owner[keep]
    spans = pa.StructArray.from_arrays(
        [
            pa.array((points[v.words.start[first]] - base[owner]).astype(np.int32)),
            pa.array((points[v.words.end[last]] - base[owner]).astype(np.int32)),
            pa.array(names[labels[first]], pa.string()),
        ],
        names=["start", "end", "lang"],
    )
    cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))]).astype(np.int32)
    score = np.where(lettered > 0, share.max(axis=1, initial=0) / np.maximum(lettered, 1), 0.0)
    return pa.StructArray.from_arrays([pa.array(names[main], pa.string()), pa.array(score), pa.ListArray.from_arrays(cuts, spans)], names=["lang", "score", "spans"])


def language_of(text: Column | str, model: LanguageModel, penalty: float = 20.0) -> Column:
    """A struct with ``lang``, ``score`` and ``spans`` for each text.

    ``spans`` lists stretches of one language with their code points (end
    exclusive); ``lang`` is the one with the most characters in words and
    ``score`` its share. A null text or one without a letter has the language
    ``und``, score 0 and no spans. Equal shares go to the first name. A model
    that has learned no language labels every text ``und``.
    """
    if not model.names:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))

    def label(column: pa.Array) -> pa.Array:
        batch = pa.record_batch([column], names=["t"])
        parts = [_label_batch(model, c.column(0), penalty) for c in W.chunks(batch, "t", CHUNK_BYTES)]
        return pa.concat_arrays(parts) if parts else _label_batch(model, column, penalty)

    return F.arrow_udf(label, RESULT).asNondeterministic()(text)
