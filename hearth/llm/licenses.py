"""License scan: exact phrases by their words, and short notices with a few wrong characters.

A notice of which at most k characters were changed, added or left out still holds
one of any k + 1 pieces of it unchanged. So each notice is cut into k + 1 seeds, one
automaton finds all seeds in one pass over a text, and only around a seed does a
bounded-error regular expression verify the notice, count its edits and give its span.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.llm import words as W

# Words that stand next to each other, whatever separates them, and the license they name.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Opening or typical sentences of common license notices, in lower case, and the license each stands for.
NOTICES = (
    ("permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("released under the mit license", "mit"),
    ("licensed under the apache license, version 2.0", "apache"),
    ("licensed under the gnu general public license", "gpl"),
    ("this program is free software: you can redistribute it and/or modify", "gpl"),
    ("licensed under the gnu lesser general public license", "lgpl"),
    ("licensed under the gnu affero general public license", "agpl"),
    ("redistribution and use in source and binary forms, with or without modification", "bsd"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("permission to use, copy, modify, and/or distribute this software for any purpose", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)
# One wrong character is allowed for every so many characters of a notice.
CHARS_PER_EDIT = 15

FOUND = (
    "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
    "notices array<struct<label: string, start: long, end: long, edits: int>>, labels array<string>, score double"
)

_BETWEEN_WORDS = np.array([b < 128 and not chr(b).isdigit() and not "a" <= chr(b) <= "z" for b in range(256)])
# A-Z in lower case, and every kind of space as a blank, so that a wrapped notice is found too.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


@dataclass(frozen=True)
class _Notice:
    label: str
    length: int
    edits: int
    pattern: regex.Pattern


class NoticeSearch:
    """Finds every place where a text holds a notice with at most its allowed number of edits."""

    def __init__(self, notices: Sequence[tuple[str, str]] = NOTICES, chars_per_edit: int = CHARS_PER_EDIT):
        self.notices, seeds = [], {}
        for phrase, label in notices:
            edits = len(phrase) // chars_per_edit
            pattern = regex.compile(f"(?b)(?:{regex.escape(phrase)}){{e<={edits}}}")
            cuts = np.linspace(0, len(phrase), edits + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(phrase[start:end], []).append((len(self.notices), start))
            self.notices.append(_Notice(label, len(phrase), edits, pattern))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """(label, start, end, edits) of every notice, by start; places of one notice don't overlap."""
        plain = text.encode().translate(_PLAIN).decode()
        found, reached = [], [0] * len(self.notices)
        for last, (size, places) in self.seeds.iter(plain):
            for which, offset in places:
                notice, start = self.notices[which], last + 1 - size - offset
                if last < reached[which]:
                    continue
                low = max(start - notice.edits, reached[which], 0)
                match = notice.pattern.search(plain, low, max(low, start + notice.length + notice.edits))
                if match:
                    reached[which] = match.end()
                    found.append((notice.label, match.start(), match.end(), sum(match.fuzzy_counts)))
        return sorted(found, key=lambda f: (f[1], f[2], f[0]))


def _phrase_places(texts: W.Texts, words: W.Words, phrase: str) -> np.ndarray:
    """The words at which a phrase starts. Two or more 64-bit hashes in a row must agree."""
    data = np.frombuffer(phrase.encode(), dtype=np.uint8)
    wanted = W.find_words(W.Texts(data, np.array([0, len(data)])), spaces=_BETWEEN_WORDS).hash
    last = len(words.hash) - len(wanted) + 1
    if last <= 0:
        return np.zeros(0, dtype=np.int64)
    same = words.text[:last] == words.text[len(wanted) - 1 :]
    for k, value in enumerate(wanted):
        same &= words.hash[k : last + k] == value
    return np.flatnonzero(same)


def _scan(column: pa.Array, phrases: Sequence[tuple[str, str]], search: NoticeSearch) -> list[tuple]:
    texts = W.lower_ascii(W.flat_texts(column))
    rows = len(texts.offsets) - 1
    words = W.find_words(texts, spaces=_BETWEEN_WORDS)
    counts = np.bincount(words.text, minlength=rows)
    before = np.concatenate([[0], np.cumsum(counts)])
    places: dict[int, list[tuple[int, str]]] = {}
    for phrase, label in phrases:
        for at in _phrase_places(texts, words, phrase).tolist():
            row = int(words.text[at])
            places.setdefault(row, []).append((at - int(before[row]), label))
    out = []
    for row, text in enumerate(column):
        exact, notices = places.get(row, []), search.find(text.as_py() or "")
        starts, named = [at for at, _ in exact], {label for _, label in exact}
        close = [1 - edits / (end - start) for _, start, end, edits in notices]
        out.append(
            (
                int(counts[row]), len(exact), min(starts, default=None), max(starts, default=None), sorted(named),
                [dict(zip(("label", "start", "end", "edits"), n)) for n in notices],
                sorted(named | {n[0] for n in notices}), 1.0 if exact else max(close, default=0.0),
            )
        )
    return out


def find_licenses(text: Column | str, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> Column:
    """Licenses that a text names or grants.

    Gives a struct with

    - ``n_words``: runs of letters, digits and characters beyond ASCII;
    - ``n_phrases``, ``first_word``, ``last_word`` and ``phrase_labels``: how often
      ``phrases`` stand in the text, the first and last word at which one starts
      (null without any), and what they name;
    - ``notices``: the ``notices`` found, with span (code points, end exclusive) and edits;
    - ``labels``: all labels, sorted, and ``score``: 1 if a phrase was found, else the
      share of the closest notice that is unchanged, 0 without one.

    Phrases and notices are given in lower case; capitals A-Z in texts are no
    difference. Null and empty texts hold nothing. Texts are read whole.
    """
    struct = pa.struct(
        [
            ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("phrase_labels", pa.list_(pa.string())),
            ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))),
            ("labels", pa.list_(pa.string())), ("score", pa.float64()),
        ]
    )
    phrases, notices = tuple(phrases), tuple(notices)

    def find(column: pa.Array) -> pa.Array:
        search = NoticeSearch(notices)
        rows = [r for part in W.chunks(pa.record_batch([column], names=["t"]), "t") for r in _scan(part.column(0), phrases, search)]
        return pa.array([dict(zip(struct.names, row)) for row in rows], type=struct)

    return F.arrow_udf(find, FOUND).asNondeterministic()(text)
