"""Judge URLs by host and path rules, with native expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER = {upper: upper + 32 for upper in range(65, 91)}
#: Leading hex digits of an expression's digest that the join compares first.
PREFIX_DIGITS = 8
#: Characters of rules that are broadcast; a longer list is joined by shuffle.
BROADCAST_CHARS = 32 << 20
#: Ways that pages sharing an expression are spread over in that shuffle.
SPREAD = 64


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow",
               key: str = "page_id") -> DataFrame:
    """key, host, path, rule and verdict of every row's ``url``.

    ``rules`` are (verdict, host, path): a rule fits its host and all subdomains if the URL's path
    starts with the rule's. The longest fitting rule decides (of equally long ones that with the
    longer host); ``rule`` is null and the verdict ``default`` where none fits. A null URL or one
    without ``://`` has an empty host and path. Repeated rows are judged each for itself.

    A URL is expanded into its host suffixes times its path prefixes of the lengths that rules have.
    Short prefixes of their digests are joined with those of the rules, full digests confirm the
    hits, and each row keeps its best rule. The rules are broadcast, so pages are only shuffled by
    row, and a host with very many pages is spread like any other. A list of more than
    ``BROADCAST_CHARS`` characters is copied ``SPREAD`` times instead and shuffled with the pages, those
    of one host going to as many tasks.
    """
    listed = pages.sparkSession.createDataFrame(
        [(v, h.translate(_LOWER), p) for v, h, p in rules], "verdict string, rule_host string, rule_path string")
    full = _digest(F.col("rule_host"), F.col("rule_path"))
    listed = listed.select(
        full.alias("rule_digest"), F.substring(full, 1, PREFIX_DIGITS).alias("short"),
        F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"),
                 F.length("rule_host").alias("host_size"),
                 F.concat("rule_host", "rule_path").alias("rule"), "verdict").alias("found"))
    keys = ["short"]
    if sum(len(host) + len(path) for _, host, path in rules) <= BROADCAST_CHARS:
        listed = F.broadcast(listed)
    else:
        listed = listed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        keys.append("part")
    page = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("page_key"),
                        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in sorted({len(path) for _, _, path in rules} | {0})])
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                           lambda n: F.col("path").substr(F.lit(1), n))
    digests = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    best = (page.withColumn("digest", F.explode(digests)).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
            .withColumn("part", (F.col("row") % SPREAD).cast("int")).join(listed, keys, "left")
            .groupBy("row", "page_key", "host", "path")
            .agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("found"))).alias("best")))
    return best.select(F.col("page_key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
