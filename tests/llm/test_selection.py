"""License scan, hard negatives and resampling against brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearth.llm import jobs, negatives
from hearth.llm.licenses import PHRASES, find_licenses
from hearth.llm.negatives import mine_hard_negatives
from hearth.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


TEXTS = [
    None, "", " \n", "MIT-License and mit License", "CC BY-NC, cc/by; Ümit license", "the apache license", "apache", "license mit",
    "É 中文 GNU General\nPublic   License x", "word " * 40_000 + "cc by", "Released under teh MIT license", "released under the ISC license",
    "Permission is hereby granted, free of charge,\nto any persn obtaining a copy of it", "\x00\x7fa\x80b {c}",
]  # a mix of exact names, near misses and odd characters


def test_license_phrases_match_brute_force(spark):
    rows = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3])], "i int, text string")
    for row in rows.withColumn("f", find_licenses("text")).collect():
        words = words_of(row.text)
        places = [(k, label) for phrase, label in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (row.f.n_words, row.f.n_phrases) == (len(words), len(places))
        assert (row.f.first_word, row.f.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.f.phrase_labels == sorted({label for _, label in places}) and set(row.f.phrase_labels) <= set(row.f.labels)
        assert 0 <= row.f.score <= 1 and (row.f.score == 1) >= bool(places)


def test_license_notices_with_wrong_characters(spark):
    phrase = "this program is free software: you can redistribute it and/or modify"
    rnd, rows = random.Random(5), []
    for k in range(200):
        letters = list(phrase)
        for _ in range(k % 8):
            at = rnd.randrange(len(letters))
            letters[at : at + 1] = rnd.choice([[], ["#"], [letters[at], "#"]])
        before = "é " * (k % 5)
        rows.append((k % 8, len(before), before + "".join(letters).upper() + " it."))
    for row in spark.createDataFrame(rows, "changes int, at int, text string").withColumn("f", find_licenses("text")).collect():
        if row.changes <= len(phrase) // 15:
            (notice,) = row.f.notices
            assert notice.label == "gpl" and notice.edits <= row.changes and row.f.score > 0.9
            assert abs(notice.start - row.at) <= row.changes and abs(notice.end - len(row.text) + 4) <= row.changes


def expected_negatives(rows: list[tuple]) -> set[tuple]:
    rows = sorted({r[0]: r for r in rows if None not in r and None not in r[2]}.values())
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, label, vector in rows:
        if a % 5:
            continue
        scored = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != a)
        for high, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high]
            out |= {(a, p, k, n, -high, -score) for k, (score, n, _) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("cell_rows, scale", [(1 << 17, 1), (40, 1), (1 << 17, 10**7)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, cell_rows, scale):
    """One block of anchors, several blocks, and scores beyond what a double holds exactly."""
    monkeypatch.setattr(negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(negatives, "STEP", 16)
    rnd = random.Random(scale)
    rows = [(i, rnd.randrange(3), [rnd.randrange(-9, 20) * scale + rnd.randrange(2) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, 1, rows[0][2]) for i in range(60)]  # a crowd of equal vectors
    rows += [(500, None, [1] * 6), (505, 1, None), (510, 1, [None] * 6), (515, 2, [0] * 6), (520, 2, [5, 5]), rows[5]]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>").withColumn("rank", F.lit("own"))
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(rows)
    assert mine_hard_negatives(table.limit(0), F.col("id") % 5 == 0).count() == 0


@pytest.mark.parametrize("sizes", [(1, 1), (1, 3), (2, 2)])
def test_resampling_matches_brute_force(spark, sizes):
    rnd = random.Random(1)
    texts = [" ".join(f"W{min(rnd.randrange(300), rnd.randrange(300))}" for _ in range(rnd.randrange(60))) for _ in range(300)]
    docs = [*enumerate([*texts, None, "", "é! " * 30]), (7, texts[7]), (None, texts[8])]
    target = [(" ".join(f"w{k}" for k in range(200, 290)),), (None,)]

    def features(text):
        words = words_of(text)
        runs = [" ".join(words[i : i + n]) for n in range(sizes[0], sizes[1] + 1) for i in range(len(words) - n + 1)]
        return Counter(zlib.crc32(r.encode()) % 500 for r in runs)

    own, wanted = [features(t) for _, t in docs], sum((features(t) for t, in target), Counter())
    here = sum(own, Counter())
    s, t = here.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (t and s + 500) / ((here[b] + 1) * (t + 500))))
    expected, drawn = [], []
    for (i, text), found in zip(docs, own):
        weight = sum(gain(b) * n for b, n in found.items())
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((-1 if i is None else i, found.total(), weight, score))
        if len(words_of(text)) >= 20:
            drawn.append((-score, -1 if i is None else i))
    got = resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "text string"), 10, buckets=500, sizes=sizes).collect()
    key = lambda r: -1 if r.doc_id is None else r.doc_id
    assert sorted((key(r), r.n_features, r.weight, r.score) for r in got) == sorted(expected)
    ranked = sorted((r["rank"], (-r.score, key(r))) for r in got if r["rank"] is not None)
    assert ranked == list(enumerate(sorted(drawn)[: len(drawn) // 10], 1))


def test_jobs_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (jobs.license_report, jobs.hard_negatives, jobs.benchmark_like_documents):
        assert job(spark, str(tmp_path)).collect() == []
