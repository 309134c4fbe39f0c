"""Mixing sources to target shares of words by Pareto order sampling.

A source's target, divided by its size, is the number of copies each of its
documents should have. The whole part goes to every document. The rest is a
sample: documents are ranked by random odds divided by their inclusion odds, and
the ranking is cut where the missing words are reached. All documents of a source have
equal inclusion odds, so the sample keeps the source's mix of short and long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read, running_totals, stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def word_count() -> Column:
    """Number of runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Targets of sources (source, source_size), which share the total size by weight.

    Weights repeat over the sources in code-point order, null last. A target stops at
    ``max_copies`` times its source's size; the excess is shared again by weight.
    """
    ranked = running_totals(sizes.withColumn("rows", F.lit(1).cast("long")),
                            [F.col("source").asc_nulls_last()], ["source_size", "rows"])
    place = F.array(*(F.lit(w) for w in weights))
    ranked = stored(ranked.withColumn(
        "weight", F.element_at(place, (F.col("before_rows") % len(weights) + 1).cast("int"))), "sources")
    limit, level = F.col("source_size") * max_copies, 0.0
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    while True:  # words per unit of weight; rises until no further source is full
        full = limit <= F.col("weight") * level
        taken, open_weight = ranked.agg(F.sum(F.when(full, limit).otherwise(0)),
                                        F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        new = (total - taken) / open_weight if open_weight else level
        if new <= level:
            break
        level = new
    return ranked.select("source", "source_size", F.col("before_source_size").alias("source_start"),
                         F.least(limit.cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def _random_odds(seed: int) -> Column:
    """The same document gets the same number in every run."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) + 0.5) / 2.0**52
    return u / (1 - u)


def _with_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's plan and the rank: random odds over inclusion odds."""
    plan = plan.withColumnRenamed("source", "_source")
    share = F.col("target") / F.col("source_size") - F.col("whole")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["_source"])).drop("_source")
            .withColumn("rank", F.when(F.col("target") > F.col("whole") * F.col("source_size"),
                                       F.col("odds") / (share / (1 - share)))))


def mixing_plan(docs: DataFrame, seed: int = 7) -> DataFrame:
    """One row per source: its target, the copies every document gets, and the largest
    rank that gets one more (null: none)."""
    sized = stored(docs.select("source", word_count().alias("size"), _random_odds(seed).alias("odds")), "sizes")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
                     .withColumn("whole", whole.cast("long")), "targets")
    ranked = _with_source(sized, targets).select("source", "size", "rank")
    order = [F.col("source").asc_nulls_last(), F.col("rank")]
    placed = running_totals(ranked, order, ["size"]).join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    extra = F.col("before_size") - F.col("source_start") + F.col("size") / 2 < missing
    last = placed.filter(extra).groupBy("source").agg(F.max("rank").alias("last_rank"))
    last = last.withColumnRenamed("source", "_source")
    return stored(targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .drop("_source", "source_start"), "plan")


def with_copies(docs: DataFrame, seed: int = 7) -> DataFrame:
    """doc_id, text, source, lang and n_chars of ``docs`` with size, source_size, target
    and copies: how often the mix takes each document (0 to 3).

    A null source is a source of its own; null and empty texts weigh nothing; repeated
    rows are drawn together; an empty table gives an empty one.
    """
    sized = docs.select("doc_id", "text", "lang", "source", "n_chars", word_count().alias("size"),
                        _random_odds(seed).alias("odds"))
    more = F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False)).cast("long")
    return _with_source(sized, mixing_plan(docs, seed)).withColumn("copies", F.col("whole") + more)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document by the mix: doc_id, size, source_size, target, taken."""
    docs = read(spark, tables_dir, "documents")
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
