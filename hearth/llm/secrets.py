"""Secret scan with corpus-wide ownership frequency.

Patterns find credential-like spans. The value of each is hashed and counted
over the whole corpus by distinct repositories and owners: a key that many
owners share is an example copied from documentation, a key of one owner looks
live. Ownership also decides over long random-looking tokens that no pattern
names: they are reported only if they belong to few owners.

All of it is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import stored
from hearth.operators.joins import join_on_keys

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9_+/-]{24,}"
KINDS = ("assign", "access", "hex", "token")
MASK = "[SECRET]"
# Matches of one text that are walked through at a time.
BLOCK = 256

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(items: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """Walks through a long array block by block and gathers the blocks' results.

    ``step(at, block)`` gives a struct of the next position ``at`` and the
    block's ``out``. An array that grows by one item at a time is copied for each
    item; here only short ones grow so.
    """

    def walk(items: Column) -> Column:
        def next_block(seen: Column, first: Column) -> Column:
            add = lambda done: F.struct(done["at"].alias("at"), F.concat(seen["out"], F.array(done["out"])).alias("out"))
            return _once(step(seen["at"], F.slice(items, first, BLOCK)), add)

        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(firsts, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out")), next_block)

    return _once(items, walk)


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches with their code-point positions.

    Splitting at the pattern gives the text between the matches; adding up the
    lengths of both gives every start.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(seen: Column, pair: Column) -> Column:
        begin = seen["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        value = F.regexp_extract(pair["found"], pattern, 2) if kind == 0 else pair["found"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["out"], F.array(span)).alias("out"))

    def block_step(at: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), none.alias("out")), step)

    spans = F.flatten(_in_blocks(pairs, block_step, f"array<array<{_SPAN}>>")["out"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def candidate_spans(text: Column) -> Column:
    """All candidates of a text: assignments of 8 characters or more, access keys, hex runs and mixed tokens.

    A mixed token has upper or lower case letters and digits and touches no other candidate.
    """
    assigned = F.filter(_spans(text, ASSIGNMENT, 0), lambda s: F.length(s["value"]) >= 8)
    named = F.concat(assigned, _spans(text, ACCESS_KEY, 1), _spans(text, HEX, 2))
    mixed = F.filter(_spans(text, TOKEN, 3), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    return F.struct(named.alias("named"), mixed.alias("mixed"))


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    max_owners: int = 1,
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of the text) and ``secrets``.

    ``secrets`` is an array ordered by start and kind, with ``start``, ``end``
    (code points, end exclusive), ``kind`` (position in KINDS), the numbers of
    distinct ``repositories`` and ``owners`` that hold the same value, and
    ``live`` (at most ``max_owners`` owners). Mixed tokens appear only if live.

    Null texts hold nothing. A null repository or owner counts as none of its
    own. Repeated rows and null ids are kept.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_key"),
        repository.alias("repository"), owner.alias("owner"), candidate_spans(whole).alias("found"),
    )
    apart = F.filter(
        F.col("found.mixed"),
        lambda m: ~F.exists(F.col("found.named"), lambda n: (n["start"] < m["end"]) & (m["start"] < n["end"])),
    )
    rows = stored(rows.select("doc_id", "text_key", "repository", "owner", F.concat("found.named", apart).alias("spans")))

    each = rows.select("doc_id", "text_key", "repository", "owner", F.explode("spans").alias("s"))
    each = each.select("doc_id", "text_key", "repository", "owner", "s.start", "s.kind", "s.end", F.sha2("s.value", 256).alias("digest"))
    # Copies of a value within one repository combine before the shuffle.
    holders = each.groupBy("digest", "repository", "owner").agg(F.count(F.lit(1)).alias("uses"))
    held = holders.groupBy("digest").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    judged = each.join(held, "digest").withColumn("live", F.col("owners") <= max_owners)
    judged = judged.where((F.col("kind") != KINDS.index("token")) | F.col("live"))
    secret = F.struct("start", "kind", "end", "repositories", "owners", "live")
    per_doc = judged.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(secret)).alias("secrets"))
    out = join_on_keys(rows.select("doc_id", "text_key"), per_doc, ["doc_id", "text_key"], "left")
    none = F.array().cast(per_doc.schema["secrets"].dataType)
    return out.select("doc_id", "text_key", F.coalesce("secrets", none).alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with every span replaced by a mask; overlapping spans share one."""

    def block_step(at: Column, block: Column) -> Column:
        end = F.greatest(at, F.array_max(F.transform(block, lambda s: s["end"])))

        def within(part: Column) -> Column:
            def step(seen: Column, s: Column) -> Column:
                piece = F.concat(seen["out"], F.substring(part, seen["at"] - at + 1, s["start"] - seen["at"]), F.lit(MASK))
                apart = s["start"] >= seen["at"]
                return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.when(apart, piece).otherwise(seen["out"]).alias("out"))

            return F.aggregate(block, F.struct(at.alias("at"), F.lit("").alias("out")), step)

        return _once(F.substring(text, at + 1, end - at), within)

    rest = lambda seen: F.concat(F.array_join(seen["out"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, _once(_in_blocks(secrets, block_step, "array<string>"), rest)).otherwise(text)
