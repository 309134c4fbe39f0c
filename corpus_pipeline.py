"""From raw documents to balanced training shards, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it leaves, with the
columns of the documents table; the last one adds their shard. ``run`` stores what a
stage returns and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.decontamination import WINDOW, scan_documents
from reelsense.llm.mixing import with_copies
from reelsense.llm.near_duplicates import similar_documents
from reelsense.llm.quality import resample
from reelsense.llm.sharding import into_shards
from reelsense.llm.tables import read, stored, text_hash

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are not in ``dropped`` (doc_id, text_hash)."""
    gone = dropped.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(gone["_doc"]) & (text_hash() == gone["_hash"])
    return docs.join(gone, same, "left_anti").select(*COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier draws."""
    return _without(docs, resample(docs, read(spark, tables_dir, "labels")).filter("not kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    found = stored(similar_documents(docs), "classes")
    rows = found.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    left = _without(docs, rows.filter("not kept"))
    # rows repeated in full cannot be told apart by the join
    return left if rows.filter("n > 1").isEmpty() else left.dropDuplicates(["doc_id", "text"])


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item.

    A passage is ten consecutive words hit. Shorter items are often everyday phrases; they
    count only where hits make up half of the document.
    """
    hits = F.col("hit_words")
    passage = F.exists(F.zip_with(F.slice(hits, WINDOW, F.size(hits) + 1), hits, lambda last, first: last - first),
                       lambda words: words == WINDOW - 1)
    mostly = (F.size(hits) > 0) & (2 * F.size(hits) >= F.col("n_words"))
    hit = scan_documents(docs, read(spark, tables_dir, "benchmark")).filter(F.coalesce(passage, F.lit(False)) | mostly)
    return _without(docs, hit.select("doc_id", F.xxhash64("body").alias("text_hash")))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return with_copies(docs).filter("copies > 0").select(*COLUMNS, copies.alias("_copy")).drop("_copy")


def sharded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard, 0 to 15, near equal in bytes."""
    return into_shards(docs.select(*COLUMNS), 16)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("mixing sources to target weights", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the sharded documents."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
