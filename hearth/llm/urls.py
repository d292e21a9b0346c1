"""URL filter rules by host suffix and path prefix.

Each URL is expanded into the expressions a rule could have: every suffix of
its host joined with every prefix of its path that is as long as some rule's.
Expressions and rules meet in an equi-join on a short hash prefix; the full
digest then confirms, and the longest rule wins. All of it is built from SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null or without ``://``.

    The host reaches from the first ``://`` to the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; the path goes on to the next ``?`` or ``#``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", into: str = "judged") -> DataFrame:
    """Adds the struct ``into`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule
    fits its host and all subdomains if the URL's path starts with the rule's
    path. The longest fitting rule decides; of equally long ones that with the
    longer host, then the blocking one. Without a rule, ``rule`` is null and
    ``verdict`` is ``default``.

    Every row of ``pages`` stays, repeated ones too. Equal URLs are judged once.
    """
    # One small integer per distinct length of a rule's path, at most the length of the longest URL.
    lengths = [r[0] for r in rules.select(F.length("path").alias("n")).distinct().sort("n").collect()]
    rules = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
            (F.col("action") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), F.col("action").alias("verdict"),
        ).alias("fit"),
    ).withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))

    key = F.coalesce(F.col(url), F.lit(""))
    host, path = url_parts(F.col("url"))
    urls = pages.select(key.alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = urls.select("url", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("lengths"))
    expressions = expressions.select("url", "suffix", "path", F.explode("lengths").alias("n"))
    digests = expressions.select("url", _digest(F.col("suffix"), F.expr("left(path, n)")).alias("digest"))
    digests = digests.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    fits = digests.join(rules, "short").where(F.col("digest") == F.col("rule_digest"))
    best = fits.groupBy("url").agg(F.max("fit").alias("fit"))

    judged = urls.join(best, "url", "left").select(
        F.col("url").alias("_judged_url"),
        F.struct("host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict")).alias("_judged"),
    )
    joined = pages.join(judged, key == judged["_judged_url"], "left").withColumn(into, F.col("_judged"))
    return joined.drop("_judged_url", "_judged")
