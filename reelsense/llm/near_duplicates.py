"""Similarity join of documents on the Jaccard index of their five-word shingles.

MinHash bands find documents that may be alike, and their connected components bound
what has to be compared. Within a component, pairs compare their MinHash values a few
at a time; a pair is dropped as soon as the posterior probability that it reaches the
threshold falls below a tolerance. The pairs left are verified on the full shingle
sets. Pairs live inside tasks only: large components are compared block against block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.components import components
from reelsense.llm.tables import read, stored, text_hash
from reelsense.llm.words import WordHasher, mix, shingles, slices

THRESHOLD = 0.8
TOLERANCE = 1e-6
# A pair at the threshold shares no band with probability (1 - 0.8^4)^32, under 1e-7.
BANDS, BAND_ROWS = 32, 4
STEP = 16  # MinHash values compared before each look at the posterior
BLOCK = 2_000  # documents of one component on one side of a comparison
TASK_DOCUMENTS = 1_000  # documents of small components compared in one group

_rng = np.random.default_rng(20)
FACTORS = _rng.integers(0, 2**32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
OFFSETS = _rng.integers(0, 2**32, BANDS * BAND_ROWS, np.uint32)


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The least number of equal values, of ``compared``, that keeps a pair.

    With a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior for the
    similarity, which exceeds the threshold t with the probability that n + 1 draws
    with chance t succeed at most m times.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += math.comb(compared + 1, m) * threshold**m * (1 - threshold)**(compared + 1 - m)
        if tail >= tolerance:
            return m
    return compared


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each text's shingles, one row per text; texts without shingles get the maximum."""
    out = np.full((len(FACTORS), len(first) - 1), 2**32 - 1, np.uint32)
    some = np.diff(first) > 0
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    if len(x):
        for row, a, b in zip(out, FACTORS, OFFSETS, strict=True):
            row[some] = np.minimum.reduceat(x * a + b, first[:-1][some])
    return out.T


def _digest(text: bytes, unique: np.ndarray) -> bytes:
    """Equal for equal shingle sets; a text without words equals only itself."""
    return hashlib.blake2b(unique.tobytes() or text, digest_size=16, person=b"set" if len(unique) else b"text").digest()


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for b in slices(batches, "body"):
        texts = [t or b"" for t in b["body"].to_pylist()]
        hashes, first = shingles(*hasher.words(texts))
        signs = signatures(hashes, first).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signs.shape[:2])
        for k in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + signs[:, :, k])
        bands = [list(k) if n else [] for k, n in zip(keys.view(np.int64), np.diff(first), strict=True)]
        digests = [_digest(t, np.unique(hashes[s:e])) for t, s, e in zip(texts, first, first[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], b["text_hash"], pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "digest", "bands"])


def compare(signs: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
            threshold: float = THRESHOLD) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of ``left``, those of ``right`` (with a higher number) that are similar enough."""
    steps = [(s, fewest_matches(s + STEP, threshold)) for s in range(0, signs.shape[1], STEP)]
    sizes = np.array([len(s) for s in sets])
    mark = np.zeros(max((int(s[-1]) for s in sets if len(s)), default=0) + 1, bool)
    for i in left:
        others = right[right > i]
        equal = np.zeros(len(others), int)
        for s, least in steps:
            if not len(others):
                break
            equal += (signs[others, s:s + STEP] == signs[i, s:s + STEP]).sum(1)
            others, equal = others[equal >= least], equal[equal >= least]
        if len(others):
            mark[sets[i]] = True
            shared = np.add.reduceat(mark[np.concatenate([sets[j] for j in others])],
                                     np.cumsum([0, *sizes[others[:-1]]]), dtype=int)
            mark[sets[i]] = False
            yield i, others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]


def _comparer(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare_group(table: pa.Table) -> pa.Table:
        """Links of the documents of one group, counted, and the smallest document each hangs on."""
        rows = table["row"].to_numpy()
        _, at = np.unique(rows, return_index=True)
        table, rows = table.take(pa.array(at)), rows[at]
        component, part = table["component"].to_numpy(), table["part"].to_numpy()
        copies = table["copies"].to_numpy()
        hashes, first = shingles(*WordHasher().words(table["body"].to_pylist()))
        signs = signatures(hashes, first)
        root, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        order = np.argsort(component, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            ids = np.unique(np.concatenate([hashes[first[k]:first[k + 1]] for k in group]), return_inverse=True)[1]
            ends = np.cumsum([first[k + 1] - first[k] for k in group])
            sets = [np.unique(s) for s in np.split(ids, ends[:-1])]
            sides = part[group]
            for side in np.unique(sides) if len(np.unique(sides)) > 1 else [None]:
                # two blocks meet each other only; one block meets itself
                left = np.arange(len(group)) if side is None else np.flatnonzero(sides == side)
                right = np.arange(len(group)) if side is None else np.flatnonzero(sides != side)
                for i, others in compare(signs[group], sets, left, right, threshold):
                    i, others = group[i], group[others]
                    links[i] += copies[others].sum()
                    links[others] += copies[i]
                    joined = np.unique(root[np.append(others, i)])
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
        return pa.table({"row": rows, "root": rows[root], "links": links})
    return compare_group


def _same_text(docs: DataFrame, found: DataFrame) -> Column:
    return (docs["doc_id"].eqNullSafe(found["_doc"])) & (docs["text_hash"] == found["_hash"])


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_hash, class_id, n_links, kept.

    n_links counts the other documents at or above the threshold, class_id is the smallest
    doc_id that links lead to, and one document of each class is kept. Texts with the
    same shingles are alike; one of one to four words has a single shingle, and texts
    without any word are alike only when equal. A null text counts as empty. The bands are
    set for thresholds of 0.8 or more.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"),
                        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("body"))
    rows = stored(texts.mapInArrow(_bands, "doc_id long, text_hash long, digest binary, bands array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "bands")
    sets = stored(rows.groupBy("digest").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "sets")

    bands = rows.join(sets, "row", "left_semi").select("row", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("row").alias("hub"), F.max("row").alias("other")).filter("hub <> other")
    near = components(bands.join(hubs, "band").select(F.col("row").alias("a"), F.col("hub").alias("b")))
    near = stored(near.unionByName(near.select(F.col("root").alias("a"), "root").distinct())
                  .withColumnsRenamed({"a": "row", "root": "component"}), "near")

    # small components share a group; of a large one, every two blocks meet in a group
    groups = near.count() // TASK_DOCUMENTS + 1
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    placed = (near.join(sizes, "component").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("task", F.when(F.col("blocks") == 1, F.struct(
                  F.pmod(F.xxhash64("component"), F.lit(groups)).alias("at"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
                  .otherwise(F.struct(F.col("component").alias("at"), F.least("part", "other").alias("low"),
                                      F.greatest("part", "other").alias("high")))))
    placed = (placed.join(sets.select("row", "copies"), "row").join(rows.select("row", "doc_id", "text_hash"), "row")
              .select("row", "component", "part", "copies", "task", F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")))
    linked = stored(texts.join(placed, _same_text(texts, placed))
                    .select("task", "row", "component", "part", "copies", "body").groupBy("task")
                    .applyInArrow(_comparer(threshold), "row long, root long, links long"), "links")

    classes = components(linked.select(F.col("row").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("row").agg(F.sum("links").alias("links"))
    sets = (sets.join(links, "row", "left").join(classes.withColumnRenamed("a", "row"), "row", "left")
            .select("digest", F.coalesce("root", "row").alias("class"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    members = stored(rows.select("row", "doc_id", "text_hash", "digest").join(sets, "digest"), "members")
    best = members.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("best"))
    return members.join(best, "class").select(
        "doc_id", "text_hash", F.col("best.doc_id").alias("class_id"), "n_links",
        (F.col("best.row") == F.col("row")).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies: doc_id, class_id, n_links, kept."""
    return similar_documents(read(spark, tables_dir, "documents")).drop("text_hash")
