"""Quality selection by importance resampling between two n-gram models.

Words, punctuation marks and word pairs fall into hashed buckets. Their shares in
texts known as good (the target) and in the whole collection (the raw text) are two
generative models; a document's score is the log ratio of its probabilities under
them. Gumbel noise on the scores and a cut at the k-th largest draw k documents
without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read, running_totals, stored, text_hash
from reelsense.llm.words import WORD_BYTES, WordHasher, mix, slices

BUCKETS = 1 << 12
MAX_TARGETS = 20_000  # labelled good documents that make up the target model
REPEAT = np.uint64(1)  # stands for a word that repeats the one before it

# ASCII marks keep their place; white space, letters, digits and non-ASCII text become spaces.
MARK_BYTES = bytes(c if 33 <= c <= 126 and WORD_BYTES[c] == 32 else 32 for c in range(256))


def text_buckets(texts: list[bytes], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, word pair and run of marks, and the text it belongs to."""
    words, first = hasher.words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    words = np.where(same, REPEAT, words)
    paired = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(words[paired] * np.uint64(31) + words[paired + 1])
    marks, mark_first = hasher.words(texts, MARK_BYTES)
    features = np.concatenate((words, pairs, marks ^ np.uint64(0x5555)))
    owners = np.concatenate((owner, owner[paired], np.repeat(np.arange(len(texts)), np.diff(mark_first))))
    return (mix(features) % np.uint64(BUCKETS)).astype(np.int64), owners


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket that the partition's texts reach: counts in target and in all texts."""
    hasher, target, raw = WordHasher(), np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for b in slices(batches, "body"):
        bucket, owner = text_buckets(_texts(b["body"]), hasher)
        raw += np.bincount(bucket, minlength=BUCKETS)
        good = np.asarray(b["target"].to_pylist(), bool)
        target += np.bincount(bucket[good[owner]], minlength=BUCKETS)
    at = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(target[at]), pa.array(raw[at])],
                                     names=["bucket", "target", "raw"])


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Per bucket, log of its share in the target texts over its share in all texts.

    ``targets`` names the good documents (doc_id); at most MAX_TARGETS of them, chosen
    by hash, are used. Counts of the raw model cover all documents. Without targets
    every ratio is 0.
    """
    chosen = (targets.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGETS)
              .withColumn("target", F.lit(True)))
    rows = docs.select("doc_id", F.encode("text", "UTF-8").alias("body")).join(
        F.broadcast(chosen), "doc_id", "left").select("body", F.coalesce("target", F.lit(False)).alias("target"))
    counts = (rows.mapInArrow(_counts, "bucket long, target long, raw long")
              .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas())
    if not len(counts) or not counts.target.sum():
        return np.zeros(BUCKETS)
    raw = np.ones(BUCKETS)
    raw[counts.bucket] += counts.raw.astype(float)
    raw /= raw.sum()
    target = BUCKETS * raw  # buckets that the target hardly reaches stay near the raw model
    target[counts.bucket] += counts.target.astype(float)
    return np.log(target / target.sum()) - np.log(raw)


def _scorer(ratios: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for b in slices(batches, "body"):
            bucket, owner = text_buckets(_texts(b["body"]), hasher)
            total = np.bincount(owner, ratios[bucket], minlength=b.num_rows).astype(float)
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["text_hash"], pa.array(total, pa.float64())],
                                             names=["doc_id", "text_hash", "log_ratio"])
    return score


def scores(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """doc_id, text_hash and log_ratio of every row of ``docs``; a text without words scores 0."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       text_hash().alias("text_hash"), F.encode("text", "UTF-8").alias("body"))
    return rows.mapInArrow(_scorer(log_ratios(docs, targets)),
                           "doc_id long, text_hash long, log_ratio double")


def target_like(scored: DataFrame, labels: DataFrame) -> int:
    """How many documents score above the middle of the gap that best parts good from bad labels.

    Every labelled score is tried as a cut, so only their order matters, not their scale.
    Without labels of both kinds, all documents count.
    """
    graded = scored.join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
    good = F.sum((F.col("quality") == 1).cast("long"))
    levels = stored(graded.groupBy("log_ratio").agg(good.alias("good"), (F.count("*") - good).alias("bad")), "levels")
    total = levels.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    if not total.good or not total.bad:
        return scored.count()
    cut = (running_totals(levels, [F.col("log_ratio")], ["good", "bad"])
           .orderBy(F.col("before_good") - F.col("before_bad"), "log_ratio").first().log_ratio)
    below = levels.filter(F.col("log_ratio") < cut).agg(F.max("log_ratio")).first()[0]
    return scored.filter(F.col("log_ratio") >= (cut if below is None else (cut + below) / 2)).count()


def resample(docs: DataFrame, labels: DataFrame, seed: int = 11) -> DataFrame:
    """Draw the documents that look like the good ones: a row per row of ``docs`` with
    doc_id, text_hash, log_ratio, gumbel_key and kept.

    ``labels`` has doc_id and quality (1 good, 0 bad). As many documents are drawn as
    are target-like. Noise depends on the document alone, so reruns agree; repeated
    rows share one fate. Null texts count as empty.
    """
    scored = stored(scores(docs, labels.filter("quality = 1")), "scores")
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(2**52)) + 0.5) / 2.0**52
    keyed = scored.withColumn("gumbel_key", F.col("log_ratio") - F.log(-F.log(u)))
    k = target_like(scored, labels)
    ranked = running_totals(keyed.select("gumbel_key", F.lit(1).cast("long").alias("rows")),
                            [F.col("gumbel_key").desc()], ["rows"])
    cut = ranked.filter(F.col("before_rows") < k).agg(F.min("gumbel_key")).first()[0]
    return keyed.withColumn("kept", F.coalesce(F.col("gumbel_key") >= F.lit(cut).cast("double"), F.lit(False)))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its log ratio, its Gumbel key and whether it is kept."""
    chosen = resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return chosen.select("doc_id", "log_ratio", "gumbel_key", "kept")
