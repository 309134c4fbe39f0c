"""Document frequencies of the labelled corpus, kept current while review files land.

Every micro-batch stores the newest version of each path that it holds, with its distinct
terms, and counts these terms. Of two versions of a path the older one is taken back: a file
that replaces an earlier version takes back that version's terms, and a file that arrives too
late takes back its own. Only paths and times are compared with earlier batches; terms are
read again just for versions that are taken back. The summed changes of a batch are one part.
A batch replayed after a failure looks at the batches before it and rewrites the same parts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.text import file_name
from reelsense.operators.joins import broadcast_if_small
from reelsense.operators.tfidf import idf_expr
from reelsense.plans.corpus import with_text_features
from reelsense.sources.review_files import corpus_of, current_versions
from reelsense.streaming.review_stream import landing_stream, start_stream, write_part

# terms: null when the version has no body; batch: the micro-batch that brought it
VERSIONS = "path string, modified bigint, file_id bigint, terms array<string>, batch bigint"


def _taken_back(versions: DataFrame, batch_id: int) -> DataFrame:
    """(path, batch) of the versions that lose their place through this batch, one for each path at most."""
    # of equal versions the first to arrive stays
    version = F.struct("modified", "file_id", (-F.col("batch")).alias("age"))
    pairs = versions.groupBy("path").agg(F.max(F.when(F.col("batch") < batch_id, version)).alias("stored"),
                                         F.max(F.when(F.col("batch") == batch_id, version)).alias("landed"))
    return (pairs.where(F.col("stored").isNotNull() & F.col("landed").isNotNull())
            .select("path", (-F.least("stored", "landed")["age"]).alias("batch")))


def _counted(versions: DataFrame, change: int) -> DataFrame:
    """(term, change) for each term of each version; a null term counts the documents."""
    terms = F.concat("terms", F.array(F.lit(None).cast("string")))
    return versions.select(F.explode(terms).alias("term"), F.lit(change).cast("bigint").alias("change"))


def run_stream_document_frequency(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                                  available_now: bool = True, files_per_batch: int = 1):
    """Start the stream; returns the StreamingQuery. It resumes from ``checkpoint_dir``."""
    files = landing_stream(spark, landing_dir, files_per_batch).where(
        (corpus_of("path") == "labelled") & file_name("path").contains("_"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = with_text_features(current_versions(batch, payload=("body",)), "body")
        terms = F.when(F.col("body").isNotNull(), F.array_distinct("terms"))
        modified = F.coalesce(F.unix_micros("modified_at"), F.lit(-2**63))
        write_part(newest.select("path", modified.alias("modified"), "file_id", terms.alias("terms")), sink_dir, batch_id, "versions")
        versions = (batch.sparkSession.read.schema(VERSIONS).parquet(os.path.join(sink_dir, "versions"))
                    .where(F.col("batch") <= batch_id))
        replaced = _taken_back(versions, batch_id).persist()
        try:
            old = versions.join(broadcast_if_small(replaced), ["path", "batch"])
            changes = _counted(versions.where(F.col("batch") == batch_id), 1).unionAll(_counted(old, -1))
            write_part(changes.groupBy("term").agg(F.sum("change").alias("change")).where("change <> 0"), sink_dir, batch_id)
        finally:
            replaced.unpersist()

    return start_stream(files, handle, checkpoint_dir, available_now)


def document_frequency_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """(term, doc_freq, idf) after all committed micro-batches."""
    parts = spark.read.schema("term string, change bigint").parquet(os.path.join(sink_dir, "parts"))
    n_docs = parts.where("term IS NULL").agg(F.coalesce(F.sum("change"), F.lit(0))).scalar()
    return (parts.where("term IS NOT NULL").groupBy("term").agg(F.sum("change").alias("doc_freq"))
            .where("doc_freq > 0").withColumn("idf", idf_expr(n_docs, "doc_freq")))
