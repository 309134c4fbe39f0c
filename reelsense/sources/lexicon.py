"""Polarity lexicon files: ``term,<tag>,polarity`` per line, no header.

Lines are parsed as rows (line_no, line) so that "the last definition wins"
is an aggregate (``max_by`` over line_no) rather than a driver-side map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A polarity is an optional '-', digits, and an optional '.' with digits.
POLARITY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
WHITE = r"^\s+|\s+$"

# Boost step function: (polarity lower bound, extra copies), checked from the top.
REPEAT_STEPS = ((0.90, 32), (0.85, 16), (0.80, 8), (0.70, 4), (0.65, 2))


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load lexicon lines. A missing lexicon fails the read (PATH_NOT_FOUND)
    instead of silently boosting nothing."""
    return spark.read.parquet(path)


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split("line", ",")
    return lines.select(
        "line_no", "line",
        F.size(parts).alias("_n"),
        parts.getItem(0).alias("_raw_term"),
        F.regexp_replace(F.element_at(parts, 1), WHITE, "").alias("_term"),
        F.regexp_replace(F.when(F.size(parts) >= 3, F.element_at(parts, 3)), WHITE, "").alias("_pol"),
    )


def _reason() -> Column:
    return (F.when(F.col("_n") < 3, F.lit("too_few_fields"))
            .when(F.col("_term") == "", F.lit("empty_term"))
            .when(~F.col("_pol").rlike(POLARITY_PATTERN), F.lit("bad_polarity")))


def parse_lexicon(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (valid lines, quarantine).

    Valid lines carry line_no, raw_term (field 1 untrimmed), term (trimmed and
    lower-cased), polarity (double) and polarity_text (the decimal as written).
    Blank lines are skipped silently.
    """
    rows = _fields(lines.where(F.regexp_replace("line", WHITE, "") != ""))
    rows = rows.withColumn("_reason", _reason())
    valid = rows.where(F.col("_reason").isNull()).select(
        "line_no",
        F.col("_raw_term").alias("raw_term"),
        F.lower("_term").alias("term"),
        F.col("_pol").cast("double").alias("polarity"),
        F.col("_pol").alias("polarity_text"))
    quarantine = rows.where(F.col("_reason").isNotNull()).select(
        "line_no", "line", F.col("_reason").alias("reason"))
    return valid, quarantine


def repeats_of(polarity_text) -> Column:
    """Extra copies for a polarity, compared as the exact decimal written in the line."""
    p = (F.col(polarity_text) if isinstance(polarity_text, str) else polarity_text).cast("decimal(38,18)")
    expr = F.lit(0)
    for bound, copies in reversed(REPEAT_STEPS):
        expr = F.when(p >= F.lit(bound).cast("decimal(38,18)"), F.lit(copies)).otherwise(expr)
    return expr.cast("int")


def lexicon_table(valid: DataFrame, key: str = "term") -> DataFrame:
    """One row per term: the valid line with the largest line_no wins.

    ``key='term'`` folds case and trims; ``key='raw_term'`` keeps field 1 exactly.
    """
    latest = valid.groupBy(key).agg(F.max_by(F.struct("line_no", "polarity", "polarity_text"), "line_no").alias("w"))
    return latest.select(F.col(key).alias("term"), "w.polarity", "w.line_no", "w.polarity_text")


def with_repeats(table: DataFrame) -> DataFrame:
    return table.withColumn("repeats", repeats_of("polarity_text"))
