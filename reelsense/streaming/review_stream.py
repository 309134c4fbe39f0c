"""Continuous ingest and scoring of review files as they land.

The landing folder receives Parquet listing files (the ``review_files``
shape). A file-source stream picks them up; each micro-batch is reduced to the
current version per path within the batch and written to its own part of a
merge-on-read sink table (``<sink>/parts/batch=<id>``). Readers take, per
path, the version with the latest modified_at (ties to the larger file_id)
over all parts, so:

* a newer version replaces an older one whenever it arrives, and an older
  version arriving late never wins -- no row is dropped for being late;
* a micro-batch replayed after a failure rewrites the same part, so restarts
  neither lose nor duplicate a file (progress is in the stream checkpoint);
* each batch writes only its own rows; nothing rewrites the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsense.operators.linear import linear_margins, logistic_outputs, weight_table
from reelsense.operators.tfidf import document_frequency, term_counts
from reelsense.plans.corpus import with_text_features
from reelsense.sources import review_files as rf

REVIEW_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("title_id", T.LongType()),
])


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(REVIEW_FILES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def write_part(df: DataFrame, sink_dir: str, batch_id: int, kind: str = "parts") -> None:
    df.write.mode("overwrite").parquet(os.path.join(sink_dir, kind, f"batch={batch_id}"))


def read_sink_versions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The winning stored row per path over all committed parts."""
    parts = spark.read.parquet(os.path.join(sink_dir, "parts"))
    cols = [c for c in parts.columns if c not in ("path", "modified_at", "file_id", "batch")]
    best = parts.groupBy("path").agg(F.max(F.struct("modified_at", "file_id", *cols)).alias("v"))
    return best.select("path", "v.*")


def start_stream(query_df: DataFrame, handler, checkpoint_dir: str, available_now: bool, mode: str = "append"):
    writer = query_df.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ ingest

def run_stream_ingest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_batch: int = 1):
    """Start the ingest stream; returns the StreamingQuery.

    Each micro-batch also writes the files that it shows to be no document to
    ``<sink>/quarantine``. ``ingest_quarantine`` knows besides which versions a later
    batch has replaced.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every delivered version is kept (copies once), so readers can resolve
        # the winner per path and audit superseded files alike.
        rows = batch.dropDuplicates(["file_id"]).select(
            "file_id", "path", "body", "size_bytes", "modified_at", "title_id")
        write_part(rows, sink_dir, batch_id)
        write_part(_kept_out(rows), sink_dir, batch_id, "quarantine")

    return start_stream(landing_stream(spark, landing_dir, files_per_batch), handle, checkpoint_dir, available_now)


def _kept_out(files: DataFrame) -> DataFrame:
    audit = rf.file_audit(files)
    return audit.where(~F.col("kept")).select("file_id", "path", F.col("problem").alias("reason"))


def ingest_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current corpus records: corpus, path, id, stars, label, review (one per path)."""
    docs = rf.documents(read_sink_versions(spark, sink_dir))
    return docs.select("corpus", "path", "id", "stars", "label", F.col("text").alias("review"))


def ingest_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Delivered files kept out of the corpora, with the audit's reason."""
    return _kept_out(spark.read.parquet(os.path.join(sink_dir, "parts")).drop("batch"))


# ------------------------------------------------------------------ scoring

def prepare_scoring_model(spark: SparkSession, review_files: DataFrame, term_weights: DataFrame,
                          model_dir: str, model: str = "logistic_a") -> None:
    """Fix the scoring inputs before the stream starts: labelled document
    frequencies from the batch corpus, the model's term weights and intercept."""
    cur = rf.current_versions(review_files)
    lab = with_text_features(rf.documents(cur).where(F.col("corpus") == "labelled"))
    n_docs = lab.count()
    document_frequency(term_counts(lab, one_row=True), n_docs).write.mode("overwrite").parquet(os.path.join(model_dir, "idf"))
    weights, intercept = weight_table(term_weights, model)
    weights.write.mode("overwrite").parquet(os.path.join(model_dir, "weights"))
    b = intercept.first()["b"]
    spark.createDataFrame([(n_docs, float(b))], "n_docs bigint, intercept double") \
        .write.mode("overwrite").parquet(os.path.join(model_dir, "meta"))


def run_stream_scoring(spark: SparkSession, landing_dir: str, model_dir: str, sink_dir: str,
                       checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1):
    """Start the scoring stream against a prepared model folder."""
    meta = spark.read.parquet(os.path.join(model_dir, "meta")).first()
    n_docs, b = int(meta["n_docs"]), float(meta["intercept"])
    idf = spark.read.parquet(os.path.join(model_dir, "idf"))
    weights = spark.read.parquet(os.path.join(model_dir, "weights"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        cur = rf.current_versions(batch)
        docs = with_text_features(rf.documents(cur))
        keys = docs.select("path", "corpus")
        scored = logistic_outputs(linear_margins(term_counts(docs, one_row=True), keys, "path", weights, b, idf, n_docs))
        # Every current version is stored, documents or not, so a newer version
        # that leaves the corpora also retires the older score.
        rows = (cur.select("path", "modified_at", "file_id")
                .join(scored, "path", "left")
                .select("path", "modified_at", "file_id", "corpus", "margin", "probability", "prediction"))
        write_part(rows, sink_dir, batch_id)

    return start_stream(landing_stream(spark, landing_dir, files_per_batch), handle, checkpoint_dir, available_now)


def scoring_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest score per current document: corpus, path, margin, probability, prediction."""
    best = read_sink_versions(spark, sink_dir)
    return (best.where(F.col("corpus").isNotNull())
            .select("corpus", "path", "margin", "probability", F.col("prediction").cast("int")))
