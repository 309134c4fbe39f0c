"""Evaluation aggregates: ROC AUC (exact and binned), hard-label AUC, cluster accuracy.

Exact AUC is the Mann-Whitney statistic: for each positive, the negatives with
a lower score plus half the tied ones. It needs a running count of negatives in
score order. A single global window would pull every distinct score into one
task, so scores are first cut into ranges at approximate quantiles; each range
runs its own window, and a small per-range table (one row per range) supplies
the count of negatives in all lower ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsense.session import materialize

DEFAULT_RANGES = 256


def _score_ranges(stats: DataFrame, score: str, ranges: int) -> DataFrame:
    """Tag each distinct score with the index of its quantile range."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = stats.agg(F.percentile_approx(score, probs, 10000).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds))
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    return stats.withColumn("range", F.size(F.filter(arr, lambda b: b < F.col(score))))


def exact_auc(df: DataFrame, score: str = "score", label: str = "label",
              ranges: int | None = None) -> DataFrame:
    """One row (auc, positives, negatives); auc is null when a class is missing.

    ``ranges`` defaults to the larger of 256 and the shuffle partition count, so
    each range's window stays a small slice of the distinct scores.
    """
    if ranges is None:
        ranges = max(DEFAULT_RANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    s = F.col(score).cast("double")
    stats = (df.select(s.alias("score"), F.col(label).cast("double").alias("label"))
             .groupBy("score")
             .agg(F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
                  F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).cast("bigint").alias("neg")))
    # One row per distinct score; stored once because both the range bounds and
    # the ranked pass read it.
    stats = materialize(stats)
    tagged = _score_ranges(stats, "score", ranges)
    per_range = tagged.groupBy("range").agg(F.sum("neg").alias("range_neg"))
    # One row per range: the running total is over at most `ranges` rows.
    offsets = per_range.withColumn(
        "neg_before",
        F.coalesce(F.sum("range_neg").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    within = Window.partitionBy("range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    contrib = (tagged.join(F.broadcast(offsets.select("range", "neg_before")), "range")
               .withColumn("below", F.col("neg_before") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
               .select("pos", "neg", (F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("u")))
    totals = contrib.agg(F.sum("pos").cast("bigint").alias("positives"),
                         F.sum("neg").cast("bigint").alias("negatives"), F.sum("u").alias("u"))
    p, n = F.coalesce("positives", F.lit(0)), F.coalesce("negatives", F.lit(0))
    return totals.select(
        F.when((p > 0) & (n > 0), F.col("u") / (p * n).cast("double")).alias("auc"),
        p.cast("bigint").alias("positives"), n.cast("bigint").alias("negatives"))


def binned_auc(df: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """AUC after grouping scores into at most ``bins`` ranges of about equal size,
    each range treated as one tied score. Everything after the binning is over at
    most ``bins`` rows."""
    base = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    tagged = _score_ranges(base, "score", bins)
    per_bin = tagged.groupBy("range").agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).alias("neg"))
    w = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    u = per_bin.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    totals = u.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"),
                   F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("u"))
    return totals.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                                F.col("u") / (F.col("p") * F.col("n")).cast("double")).alias("auc"))


def hard_label_auc(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(auc, tpr, tnr) of 0/1 predictions; AUC of hard labels is (TPR + TNR) / 2."""
    agg = df.agg(
        F.count_if(F.col(label) == 1).alias("p"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if(F.col(label) == 0).alias("n"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"))
    tpr = F.when(F.col("p") > 0, F.col("tp") / F.col("p"))
    tnr = F.when(F.col("n") > 0, F.col("tn") / F.col("n"))
    return agg.select(((tpr + tnr) / 2).alias("auc"), tpr.alias("tpr"), tnr.alias("tnr"))


def agreement_counts(df: DataFrame, split: str = "split", cluster: str = "cluster",
                     label: str = "label") -> DataFrame:
    """Per split present: matches (cluster == label), total, share."""
    return (df.groupBy(split).agg(F.count_if(F.col(cluster) == F.col(label)).alias("matches"),
                                  F.count(F.lit(1)).alias("total"))
            .withColumn("share", F.when(F.col("total") > 0, F.col("matches") / F.col("total"))))


def cluster_accuracy(df: DataFrame, split: str = "split", cluster: str = "cluster",
                     label: str = "label", splits=("train", "test"), decider: str = "train") -> DataFrame:
    """Per split: share of rows whose cluster equals the label. When the train
    share is strictly below one half, both shares become 1 - share (one global
    relabelling of the two clusters). Empty splits give null. One aggregate pass."""
    s, m = F.col(split), F.col(cluster) == F.col(label)
    aggs = []
    for name in splits:
        aggs += [F.count_if((s == name) & m).alias(f"m_{name}"), F.count_if(s == name).alias(f"t_{name}")]
    share = {name: F.when(F.col(f"t_{name}") > 0, F.col(f"m_{name}") / F.col(f"t_{name}")) for name in splits}
    flipped = F.coalesce(share[decider] < 0.5, F.lit(False))
    rows = F.array(*[F.struct(F.lit(name).alias(split),
                              F.when(flipped, 1.0 - share[name]).otherwise(share[name]).alias("accuracy"),
                              flipped.alias("flipped")) for name in splits])
    return df.agg(*aggs).select(F.inline(rows))
