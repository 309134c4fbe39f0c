"""Allowing and blocking URLs by host-suffix and path-prefix rules.

Each URL is expanded into every expression that a rule could have: its host and all
parent domains, each with the path prefixes of the lengths that rules use. The
expressions meet the rules in an equi-join on the first bytes of their digests;
the full digest confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read

PREFIX_HEX = 8  # four bytes of the digest
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def host_of(url: str = "url") -> Column:
    """What stands after the first :// up to /, ?, # or the end, with A-Z lowered; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: Column) -> Column:
    """The host and its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains when
    the path starts with the rule's. The longest host wins, then the longest path,
    then block over allow. Without a rule, and for a null or malformed URL, the
    verdict is ``default``. Repeated rows are judged each.
    """
    expression = F.concat("host", F.lit("\n"), "path")
    known = rules.filter("host is not null and path is not null").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")).withColumn("digest", F.sha2(expression, 256))
    # as many as there are different lengths, so at most the longest path
    lengths = [r.n for r in known.select(F.length("path").alias("n")).distinct().collect()]
    urls = pages.select(host_of().alias("host"), path_of().alias("path")).distinct()
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"),
                                    lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    expanded = (urls.filter("host <> ''").withColumn("h", F.explode(_parents(F.col("host"))))
                .withColumn("p", F.explode(prefixes))
                .withColumn("digest", F.sha2(F.concat("h", F.lit("\n"), "p"), 256)))
    short = known.select(F.substring("digest", 1, PREFIX_HEX).alias("short"), F.col("digest").alias("full"),
                         F.concat("host", "path").alias("rule"), "verdict")
    hits = (expanded.withColumn("short", F.substring("digest", 1, PREFIX_HEX)).join(short, "short")
            .filter(F.col("digest") == F.col("full"))
            .groupBy("host", "path").agg(F.max(F.struct(
                F.length("h").alias("h"), F.length("p").alias("p"), "verdict", "rule")).alias("best")))
    judged = pages.select("page_id", host_of().alias("host"), path_of().alias("path"))
    return judged.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the rules in RULES; what no rule fits is allowed."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(read(spark, tables_dir, "pages"), rules)
