"""Corpus operators against brute force, an exact round trip or held-out accuracy.

All texts are made up for the tests, credentials included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearth.llm import near_duplicates
from hearth.llm.benchmarks import find_leaks
from hearth.llm.components import connected_components
from hearth.llm.language import language_of, learn_languages
from hearth.llm.near_duplicates import near_duplicate_groups
from hearth.llm.passages import lowest_of_equal, remove_repeated_passages
from hearth.llm.pieces import by_chunk, piece_codec
from hearth.llm.quality import fit_quality, quality_score
from hearth.llm.repetition import judge_repetition
from hearth.llm.secrets import find_secrets, mask_secrets, spans_text
from hearth.llm.shards import hilbert_index, shard_rows
from hearth.llm.urls import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, repetition string, secrets string"


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(words)]


def edited(words: list[str], seed: int, changes: int) -> list[str]:
    rnd, out = random.Random(seed), list(words)
    for _ in range(changes):
        out[rnd.randrange(len(out))] = f"x{rnd.randrange(10**6)}"
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  TWO", 5: "é ß 中文 😀", 6: "x" * 60_000}
    base = prose(1, 160)
    out |= {10 + k: " ".join(edited(base, k, k // 3)) for k in range(40)}
    out |= {60 + k: "\n".join([" ".join(prose(k, 30 + k)), "same line here", "same line here", " ".join(base[20:60])]) for k in range(40)}
    out |= {200: " ".join(base), 201: " ".join(prose(7, 6000)), 202: "la la la " * 50}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_repetition_counts(docs, texts):
    for row in judge_repetition(docs, into="judged").collect():
        text, words, judged = texts[row.doc_id] or "", words_of(texts[row.doc_id]), row.judged
        grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert judged.n_words == len(words) and judged.word_chars == sum(map(len, words))
        assert judged.n_repeat_words == len(repeated) and judged.n_dup_lines == len(lines) - len(set(lines))
        assert judged.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (judged.kept and judged.base_failed)
        assert row.repetition == "own"


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets):
            break
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_copies_among_texts_of_one_template(spark, monkeypatch):
    """Texts 2k and 2k + 1 share 90 of 110 shingles, all others only the template's 85 of 115."""
    monkeypatch.setattr(near_duplicates, "NODE", 64)
    monkeypatch.setattr(near_duplicates, "DEPTH", 4)
    template = [f"t{k}" for k in range(89)]
    rows = [(i, " ".join(template + [f"p{i // 2}_{k}" for k in range(5)] + [f"o{i}_{k}" for k in range(10)])) for i in range(3000)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(3000)}


def test_a_family_hands_on_members_not_pairs(spark, monkeypatch):
    """Copies with scattered edits: hundreds of pairs look similar, only some of them are."""
    monkeypatch.setattr(near_duplicates, "SLICE", 500)
    base = prose(3, 200, 10**6)
    texts = {k: " ".join(edited(base, k, 2 + k % 5)) for k in range(1, 81)}
    sets = {k: {tuple(t.split()[i : i + 5]) for i in range(196)} for k, t in texts.items()}
    similar = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(similar) > 2 * len(texts)

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    signed = docs.mapInArrow(near_duplicates._signatures, "doc_id long, n_shingles long, key1 long, key2 long, tokens array<long>, sketch binary")
    node = signed.select(F.lit(1).alias("node"), F.col("doc_id").alias("rep"), "n_shingles", "sketch", F.col("doc_id").alias("component"))
    groups = near_duplicates._groups_apart(node, 0.75).cache()
    assert groups.count() <= len(texts) and groups.first().slices > 1
    links = near_duplicates._confirm_groups(groups, docs.withColumnRenamed("doc_id", "rep"), 75).cache()
    assert {tuple(r) for r in links.collect()} <= set(similar) and links.count() < len(texts)
    reached = lambda pairs: {r.id: r.component for r in connected_components(pairs).collect()}
    assert reached(links) == reached(spark.createDataFrame(similar, "a long, b long"))


def test_a_set_of_texts_is_compared_in_one_node(spark):
    rows = [(1, 7), (1, 8), (2, 8), (2, 7), (3, 7), (3, 9), (4, 7), (4, 8), (4, 9)]
    nodes = near_duplicates._once(spark.createDataFrame(rows, "node long, rep long"))
    assert sorted((r.node, r.rep) for r in nodes.collect()) == [(1, 7), (1, 8), (3, 7), (3, 9), (4, 7), (4, 8), (4, 9)]


def test_texts_that_stay_are_not_shuffled_to_drop_copies(spark, monkeypatch):
    """Only the copy may meet the list of copies, however long that list is."""
    import corpus_pipeline

    texts = {k: " ".join(prose(k, 30, 10**6)) for k in range(1, 60)} | {60: " ".join(prose(1, 30, 10**6)), None: "no id"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "near_duplicate_groups", lambda docs: docs.select("doc_id", (F.col("doc_id") != 60).alias("kept")))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    joined = near_duplicates._marked(spark.createDataFrame([(60,)], "doc_id long"))
    assert [r.doc_id for r in docs.where(joined).collect()] == [60]
    assert "Union" in kept._jdf.queryExecution().optimizedPlan().toString()
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter((k, t) for k, t in texts.items() if k != 60)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {50: 50, 60: 50}


def test_repeated_passages_match_brute_force(docs, texts):
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        words = words_of(texts[i])
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for row in remove_repeated_passages(docs, bits=20).collect():
        words = words_of(texts[row.doc_id])
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_windows_with_the_same_hash_stay_apart():
    """Three windows collide in the first hash; only the two that also agree in the second are equal."""
    hashes, checks, ids = np.array([5, 5, 5, 9], np.uint64), np.array([1, 2, 1, 1], np.int32), np.array([3, 8, 4, 1])
    assert lowest_of_equal(hashes, checks, ids).tolist() == [True, True, False, True]


def test_pieces_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rnd = random.Random(3)
    parts = [" ", "  ", "\n", "the", "ing", "é", "中", "😀", "▁", "=", "==", "</s>", "\x00", " " * 17, "a" * 9, "0"]
    texts = ["", " ", "\n", "ab" * 3000, " " * 3000 + "the"] + ["".join(rnd.choices(parts, k=rnd.randint(1, 30))) for _ in range(400)]
    codec = piece_codec(spark)
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "i int, t string").select("i", codec.encode("t").alias("ids"), codec.round_trip("t").alias("both"))
    for row in rows.withColumn("back", codec.decode("ids")).collect():
        text = texts[row.i] if row.i >= 0 else ""
        assert row.ids == row.both.ids == library.encode(text, add_eos=True)
        assert row.back == row.both.text == library.decode(row.ids) == text.replace("▁", " ")


def test_encoded_chunks_are_handed_on_one_by_one():
    worked = []
    texts = pa.array(["abcd", None, "efgh", "i" * 20, ""])
    results = by_chunk(lambda column: worked.append(len(column)) or column, size=8)(iter([texts, texts[:0], texts[:1]]))
    assert next(results).to_pylist() == ["abcd", None, "efgh"] and worked == [3]
    assert [r.to_pylist() for r in results] == [["i" * 20], [""], ["abcd"]]


def test_secrets(spark):
    value, shared = "Zx81" * 6, "aB3d" * 8
    hexed = "0123456789abcdef" * 2
    texts = {
        1: f'é password = "{value}" and {hexed}', 2: "token=short secret:abcdefgh1", 3: f"key {shared} end", 4: f"key {shared} end",
        5: "AKIA" + "Z9" * 8, 6: None, 7: f"only here {value[::-1]} ok",
    }
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in texts.items()] + [(1, texts[1], "owner1")], "doc_id long, text string, source string")
    found = find_secrets(docs, F.col("source"), F.col("source"))
    got = {r.doc_id: r for r in found.select("doc_id", spans_text(F.col("secrets")).alias("spans"), "secrets").collect()}
    assert found.count() == 8
    assert got[1].spans == "assign:2:38,hex:44:76"
    # A value that is too short does not hide a later assignment.
    assert got[2].spans == "assign:12:28"
    assert got[3].spans == got[4].spans == got[6].spans == ""
    assert got[5].spans == "access:0:20" and got[7].spans == "token:10:34"
    masked = docs.where("doc_id = 1").join(found.dropDuplicates(["doc_id"]), "doc_id").select(mask_secrets(F.col("text"), F.col("secrets")).alias("m"))
    assert masked.first().m == "é [SECRET]\" and [SECRET]"


def test_secrets_of_a_text_with_thousands(spark):
    """Positions and masks against Python's own search; the keys are made up."""
    text = " ".join(f"é{k} AKIA{k:016d}" + (f" token={'ab' * 16}{k:05d}" if k % 3 == 0 else "") for k in range(3000))
    docs = spark.createDataFrame([(1, text, "s"), (2, "nothing", "s"), (3, None, "s")], "doc_id long, text string, source string")
    found = find_secrets(docs, F.col("source"), F.col("source")).drop("text_key").join(docs, "doc_id")
    got = {r.doc_id: r for r in found.select("doc_id", "secrets", mask_secrets(F.col("text"), F.col("secrets")).alias("masked")).collect()}
    keys = [m.span() for m in re.finditer("AKIA[A-Z0-9]{12,}", text)]
    assert [(s.start, s.end) for s in got[1].secrets if s.kind == 1] == keys
    assert got[1].masked == re.sub("AKIA[0-9]+|token=[0-9a-f]+", "[SECRET]", text)
    assert got[2].masked == "nothing" and got[3].masked is None


def test_leaks(spark, docs):
    items = [(k, " ".join(prose(900 + k, 30, 5000)) + ". " + " ".join(prose(950 + k, 6, 5000)) + ".") for k in range(30)]
    table = spark.createDataFrame([*items, (98, None), (99, "Yes.")], "item_id int, text string")
    # One copy amid prose, one in capitals with other marks, one question without its answer.
    hidden = [(1000, " ".join(prose(5, 300)) + " " + items[3][1] + " " + " ".join(prose(6, 300))), (1001, items[4][1].upper().replace(" ", ", ")), (1002, items[5][1].split(".")[0])]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(hidden, "doc_id long, text string"))
    for size in (20_000, 7):
        got = find_leaks(rows, table, index_size=size).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(1000, 3), (1001, 4)}


def test_hilbert_neighbours(spark):
    cells = spark.range(512).select(*[F.expr(f"cast(floor(id / {8**k}) % 8 as int)").alias(f"x{k}") for k in range(3)])
    path = cells.select("*", hilbert_index([F.col(f"x{k}") for k in range(3)], 3).alias("at")).orderBy("at").collect()
    assert [r.at for r in path] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(docs):
    rows = docs.select("doc_id", "lang", "source", F.length("text").alias("size"))
    placed = shard_rows(rows.union(rows), ["lang", "source", "size"], "doc_id", 7).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert len(placed) == 2 * rows.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en", "allow")], "host string, path string, action string")
    cases = {
        "http://A.com/en/x?q": ("a.com", "/en/x", "a.com/en/", "block"), "https://www.a.com/english": ("www.a.com", "/english", "www.a.com/en", "allow"),
        "http://ba.com/en/": ("ba.com", "/en/", "com/", "allow"), "http://a.com": ("a.com", "", None, "allow"), "a.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in [*cases, None]], "url string, host string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 7 and all(tuple(r.judged) == cases[r.url] and r.host == "own" for r in got)


def test_language_of_spans(spark):
    rnd = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "eit", "vor"], "ru": ["да", "не", "ко", "ра"]}
    say = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(n))
    model = learn_languages(spark.createDataFrame([(say(k, 40), k) for k in syllables for _ in range(30)], "text string, lang string"))
    cases = [(k, say(k, 15)) for k in syllables for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 -- 3")]
    got = spark.createDataFrame(cases, "lang string, text string").select("lang", language_of("text", model).alias("found")).collect()
    assert all(r.lang == r.found.lang for r in got)
    first, second = say("aa", 30), say("bb", 20)
    spans = spark.createDataFrame([(first + " " + second,)], "text string").select(language_of("text", model).alias("f")).first().f.spans
    assert [tuple(s) for s in spans] == [(0, len(first), "aa"), (len(first) + 1, len(first) + 1 + len(second), "bb")]


def test_quality_on_held_out_rows(spark):
    good = [(" ".join(prose(k, 60)) + ".", None, 1) for k in range(200)]
    bad = [(" ".join(w.upper() + "$$" for w in prose(k, 60)), 5, 0) for k in range(200)]
    rows = spark.createDataFrame([*good, *bad, (None, None, None)], "text string, n_chars int, label int")
    model = fit_quality(rows.where(F.xxhash64("text") % 2 == 0), "text", "n_chars", "label")
    scored = rows.where(F.xxhash64("text") % 2 != 0).select("label", quality_score(F.col("text"), F.col("n_chars"), model).alias("s")).where("label is not null").collect()
    assert sum((r.s > 0.5) == (r.label == 1) for r in scored) > 0.95 * len(scored)
    assert 0 <= rows.where("text is null").select(quality_score(F.col("text"), F.col("n_chars"), model).alias("s")).first().s <= 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicate_groups(none).count() == remove_repeated_passages(none, bits=20).count() == 0
    assert judge_repetition(none).count() == find_secrets(none, F.col("source"), F.col("source")).count() == 0
    assert shard_rows(none.select("doc_id", "lang"), ["lang"], "doc_id").count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    import corpus_pipeline

    items = spark.createDataFrame([(1, " ".join(prose(2, 25)))], "item_id int, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = docs.union(docs.limit(12))
    for name, stage in corpus_pipeline.STAGES:
        before, rows = rows, corpus_pipeline.stored(stage(spark, rows, str(tmp_path)))
        assert rows.columns[: len(docs.columns)] == docs.columns, name
        assert rows.count() <= before.count()
    left = {r.doc_id for r in rows.collect()}
    assert 201 in left and 62 not in left and not left & {0, 1, 2, 3, 202}
    assert rows.where("not decodes_back").count() == 0


def test_leak_behind_a_passage_with_only_the_question(spark):
    """The question alone fills one passage; the full copy further on lies across two."""
    question, answer = [f"q{k}" for k in range(49)], [f"a{k}" for k in range(10)]
    item = " ".join(question) + ". " + " ".join(answer)
    filler = [f"f{k}" for k in range(400)]
    text = " ".join(question + filler[:223] + question + answer + filler)
    docs = spark.createDataFrame([(1, text), (2, " ".join(question + filler))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.answer_overlap) for r in find_leaks(docs, items).collect()] == [(1, 7, 1.0)]


def test_leaks_of_short_and_unspaced_items(spark):
    items = {1: "Solve 2x + 1 = 9 for x. Answer: x = 4", 2: "水在标准大气压下的沸点是多少度?答案是一百度。", 3: "Define osmosis."}
    texts = {k: f"some words before {item} and some after" for k, item in items.items()}
    texts[2] = f"我们今天学习物理{items[2]}明天继续学习"
    texts[4] = "define: osmosis and solve for x"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_ordinary_words_leak_nothing(spark):
    docs = [(k, f"text {k} says yes. and other things") for k in range(40)] + [(50, "Define osmosis."), (51, None)]
    items = spark.createDataFrame([(1, "Yes."), (2, "other things"), (3, "Define osmosis.")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(50, 3)]
