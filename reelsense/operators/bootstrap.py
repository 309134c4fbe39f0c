"""Confidence intervals of the ROC AUC from a Poisson bootstrap in one pass.

In a resample every row counts as often as a Poisson draw with mean 1 says. The draws of
n rows with one score and label add up to a Poisson draw with mean n, so the rows are
first counted by score, and a score shared by a third of all rows is still one row.
Draws are seeded by the score: they depend neither on partitions nor on the order of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsense.operators.metrics import DEFAULT_RANGES, _score_ranges
from reelsense.session import materialize, ship_by_value

ship_by_value()

RESAMPLES = 2000
DIGITS = 9  # scores closer than this are one score; sums of weights differ by less between runs


def _range_sums(resamples: int):
    """Sums of one range of scores: drawn positives and negatives, and ordered pairs within it."""

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score")
        pos, neg, pairs = np.zeros((3, resamples))
        for seed, p, n in zip(rows["seed"], rows["pos"], rows["neg"], strict=True):
            draw = np.random.default_rng(seed & (2**63 - 1))
            p, n = draw.poisson(p, resamples), draw.poisson(n, resamples)
            pairs += p * (neg + n / 2)
            pos += p
            neg += n
        return pd.DataFrame({"range": rows["range"].iloc[0], "resample": np.arange(resamples),
                             "pos": pos, "neg": neg, "pairs": pairs})
    return sums


def resampled_auc(df: DataFrame, score: str = "score", label: str = "label", resamples: int = RESAMPLES) -> DataFrame:
    """(resample, auc) of each resample that holds both classes; tied pairs count one half."""
    value = F.round(F.col(score).cast("double"), DIGITS) + 0.0  # no negative zero
    stats = materialize(df.groupBy(value.alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    ranges = max(DEFAULT_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = _score_ranges(stats, "score", ranges).withColumn("seed", F.xxhash64("score"))
    sums = ranged.groupBy("range").applyInPandas(
        _range_sums(resamples), "range int, resample int, pos double, neg double, pairs double")
    lower = Window.partitionBy("resample").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0.0))
    return (sums.withColumn("pairs", F.col("pairs") + F.col("pos") * below).groupBy("resample")
            .agg(F.sum("pairs").alias("u"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
            .where("p > 0 AND n > 0").select("resample", (F.col("u") / (F.col("p") * F.col("n"))).alias("auc")))


def auc_interval(df: DataFrame, score: str = "score", label: str = "label", level: float = 0.95,
                 resamples: int = RESAMPLES) -> DataFrame:
    """One row (lower, upper, resamples); the bounds are null when a class is missing."""
    tail = (1 - level) / 2
    return resampled_auc(df, score, label, resamples).agg(
        F.percentile("auc", F.lit(tail)).alias("lower"), F.percentile("auc", F.lit(1 - tail)).alias("upper"),
        F.count(F.lit(1)).alias("resamples"))
