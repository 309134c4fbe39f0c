"""Jobs that read delivered files and write corpora, feature tables and exports.

Each job has a ``run_*`` form taking input and output locations, and a form
taking ``(spark, tables_dir)`` that writes under a fresh folder of the
session's checkpoint root and returns the job's rows. Outputs are written with
an explicit mode; a rerun overwrites its own output folder, so every file
appears exactly once however often the job is restarted.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators import features as feat
from reelsense.plans.corpus import CORPUS_SQL, table
from reelsense.session import table_path, work_location
from reelsense.sources import jsonl, libsvm
from reelsense.sources import review_files as rf
from reelsense.sources.corpus_table import merge_batch, read_corpus


def run_ingest_labelled(spark: SparkSession, review_files_path: str, output: str) -> DataFrame:
    """Current labelled files -> JSON lines at ``output``/reviews; quarantine at ``output``/quarantine."""
    files = spark.read.parquet(review_files_path).where(F.col("path").rlike(rf.LABELLED_PATH))
    rows = rf.labelled_reviews(rf.current_versions(files))
    jsonl.write_jsonl(rows, os.path.join(output, "reviews"))
    rf.labelled_quarantine(rf.current_versions(rf.without_bodies(files))).write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return jsonl.read_jsonl(spark, os.path.join(output, "reviews"), jsonl.LABELLED_SCHEMA)


def run_ingest_unlabelled(spark: SparkSession, review_files_path: str, output: str) -> DataFrame:
    files = spark.read.parquet(review_files_path).where(F.col("path").rlike(rf.UNLABELLED_PATH))
    jsonl.write_jsonl(rf.unlabelled_reviews(rf.current_versions(files)), os.path.join(output, "reviews"))
    rf.unlabelled_quarantine(rf.current_versions(rf.without_bodies(files))).write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return jsonl.read_jsonl(spark, os.path.join(output, "reviews"), jsonl.UNLABELLED_SCHEMA)


def run_ingest_folder(spark: SparkSession, root: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Raw review folders (``train/pos``, ``train/neg``, ``test`` under ``root``) ->
    labelled and unlabelled JSON lines under ``output``; returns both corpora."""
    listing = os.path.join(output, "listing")
    rf.read_review_folder(spark, root).write.mode("overwrite").parquet(listing)
    return (run_ingest_labelled(spark, listing, os.path.join(output, "labelled")),
            run_ingest_unlabelled(spark, listing, os.path.join(output, "unlabelled")))


def scan_review_folder(spark: SparkSession, root: str) -> DataFrame:
    """Both corpora straight from the raw folders: corpus, path, id, stars, label, review."""
    return (rf.documents(rf.read_review_folder(spark, root))
            .select("corpus", "path", "id", "stars", "label", F.col("text").alias("review")))


def ingest_labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per current labelled file: path, id, stars, label, review."""
    return run_ingest_labelled(spark, table_path(tables_dir, "review_files"),
                               work_location(spark, "ingest_labelled"))


def ingest_unlabelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per current test file: path, id, review."""
    return run_ingest_unlabelled(spark, table_path(tables_dir, "review_files"),
                                 work_location(spark, "ingest_unlabelled"))


def run_file_audit(spark: SparkSession, review_files_path: str, output: str) -> DataFrame:
    audit = rf.file_audit(spark.read.parquet(review_files_path))
    audit.write.mode("overwrite").parquet(os.path.join(output, "audit"))
    stored = spark.read.parquet(os.path.join(output, "audit"))
    stored.where(~F.col("kept")).write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return stored


def review_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with its corpus, first problem and whether it is kept."""
    return run_file_audit(spark, table_path(tables_dir, "review_files"), work_location(spark, "file_audit"))


# ---------------------------------------------------------------- JSON-lines export

def run_jsonl_scan(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Valid records of an export; invalid lines (line_id, raw line, reason) go to
    ``output``/quarantine."""
    valid, bad = jsonl.scan_review_export(spark.read.parquet(lines_path))
    bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return valid


def jsonl_review_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the JSON-lines export, decoded with a declared shape."""
    return run_jsonl_scan(spark, table_path(tables_dir, "review_jsonl"), work_location(spark, "jsonl_scan"))


# ---------------------------------------------------------------- LIBSVM

def run_libsvm_scan(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Valid LIBSVM rows; invalid lines (line_id, raw line, reason) go to ``output``/quarantine."""
    valid, bad = libsvm.scan_libsvm(spark.read.parquet(lines_path))
    bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return valid


def libsvm_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid LIBSVM lines as (line_id, label, zero-based indices, values), width 262,144."""
    return run_libsvm_scan(spark, table_path(tables_dir, "svm_lines"), work_location(spark, "libsvm_scan"))


# ---------------------------------------------------------------- featurising

LABELLED_FEATURE_COLUMNS = ["path", "id", "label", "tokens", "terms", "ngrams", "indices", "weights"]
UNLABELLED_FEATURE_COLUMNS = ["path", "id", "tokens", "terms", "ngrams", "indices", "weights"]


def run_featurize_labelled(spark: SparkSession, jsonl_path: str, output: str) -> DataFrame:
    """Labelled JSON lines -> feature table (Parquet), LIBSVM export and saved IDF."""
    reviews = jsonl.read_jsonl(spark, jsonl_path, jsonl.LABELLED_SCHEMA)
    model = feat.fit_featurizer(reviews)
    model.write().overwrite().save(os.path.join(output, "featurizer"))
    table_df = feat.with_sparse_lists(model.transform(reviews))
    table_df.write.mode("overwrite").parquet(os.path.join(output, "features"))
    stored = spark.read.parquet(os.path.join(output, "features"))
    libsvm.write_libsvm(stored, os.path.join(output, "libsvm"))
    return stored.select(*LABELLED_FEATURE_COLUMNS)


def run_featurize_unlabelled(spark: SparkSession, jsonl_path: str, featurizer_path: str,
                             output: str) -> DataFrame:
    """Unlabelled JSON lines -> features with the saved labelled IDF (not refitted)."""
    reviews = jsonl.read_jsonl(spark, jsonl_path, jsonl.UNLABELLED_SCHEMA)
    model = PipelineModel.load(featurizer_path)
    table_df = feat.with_sparse_lists(model.transform(reviews))
    table_df.write.mode("overwrite").parquet(os.path.join(output, "features"))
    stored = spark.read.parquet(os.path.join(output, "features"))
    libsvm.write_libsvm(stored.withColumn("label", F.lit(0)), os.path.join(output, "libsvm"))
    return stored.select(*UNLABELLED_FEATURE_COLUMNS)


def featurize_labelled_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the labelled files as JSON lines, then featurize them with hashed TF-IDF."""
    base = work_location(spark, "featurize_labelled")
    run_ingest_labelled(spark, table_path(tables_dir, "review_files"), os.path.join(base, "ingest"))
    return run_featurize_labelled(spark, os.path.join(base, "ingest", "reviews"), os.path.join(base, "out"))


def featurize_unlabelled_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featurize the unlabelled corpus with the IDF fitted on the labelled corpus."""
    base = work_location(spark, "featurize_unlabelled")
    files = table_path(tables_dir, "review_files")
    run_ingest_labelled(spark, files, os.path.join(base, "ingest_labelled"))
    run_ingest_unlabelled(spark, files, os.path.join(base, "ingest_unlabelled"))
    run_featurize_labelled(spark, os.path.join(base, "ingest_labelled", "reviews"), os.path.join(base, "labelled"))
    return run_featurize_unlabelled(spark, os.path.join(base, "ingest_unlabelled", "reviews"),
                                    os.path.join(base, "labelled", "featurizer"), os.path.join(base, "unlabelled"))


def run_featurize_jsonl(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Labelled records of a JSON-lines export -> feature table and LIBSVM export."""
    valid, bad = jsonl.scan_review_export(spark.read.parquet(lines_path))
    bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    rows = valid.where(F.col("label").isNotNull())
    model = feat.fit_featurizer(rows)
    out = feat.with_sparse_lists(model.transform(rows))
    out.write.mode("overwrite").parquet(os.path.join(output, "features"))
    stored = spark.read.parquet(os.path.join(output, "features"))
    libsvm.write_libsvm(stored, os.path.join(output, "libsvm"))
    return stored.select("line_id", "id", "label", "terms", "ngrams", "indices", "weights")


def featurize_jsonl_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featurize the labelled records of the delivered JSON-lines export."""
    return run_featurize_jsonl(spark, table_path(tables_dir, "review_jsonl"), work_location(spark, "featurize_jsonl"))


def libsvm_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The LIBSVM lines of the labelled TF-IDF vectors, as written."""
    base = work_location(spark, "libsvm_export")
    run_ingest_labelled(spark, table_path(tables_dir, "review_files"), os.path.join(base, "ingest"))
    run_featurize_labelled(spark, os.path.join(base, "ingest", "reviews"), os.path.join(base, "out"))
    return spark.read.text(os.path.join(base, "out", "libsvm")).select(F.col("value").alias("line"))


def parquet_feature_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the labelled feature table as Parquet and read it back in a new session."""
    base = work_location(spark, "parquet_roundtrip")
    feats = featurize_labelled_tfidf(spark, tables_dir)
    target = os.path.join(base, "features")
    feats.select("path", "label", "terms", "indices", "weights").write.mode("errorifexists").parquet(target)
    return spark.newSession().read.parquet(target)


# ---------------------------------------------------------------- corpus upsert

def run_corpus_upsert(spark: SparkSession, review_files_path: str, table_dir: str) -> DataFrame:
    """Merge a delivered listing into the corpus table, then read the table back."""
    merge_batch(spark.read.parquet(review_files_path), table_dir)
    return read_corpus(spark, table_dir)


def review_corpus_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table keyed by path after merging the listing."""
    return run_corpus_upsert(spark, table_path(tables_dir, "review_files"), work_location(spark, "corpus_upsert"))


# DuckDB statements stating the results of the jobs above, used by the tests.
INGEST_LABELLED_REVIEWS_SQL = CORPUS_SQL + " SELECT path, id, stars, label, review FROM lab"

INGEST_UNLABELLED_REVIEWS_SQL = CORPUS_SQL + " SELECT path, id, review FROM unl"

REVIEW_FILE_AUDIT_SQL = CORPUS_SQL + """
, dl AS (SELECT DISTINCT file_id, path, body FROM review_files)
, tagged AS (
  SELECT dl.*, cur.file_id AS winner,
         CASE WHEN regexp_matches(dl.path, '^train/(pos|neg)/[^/]+$') THEN 'labelled'
              WHEN regexp_matches(dl.path, '^test/[^/]+$') THEN 'unlabelled' ELSE 'other' END AS corpus
  FROM dl JOIN cur USING (path)
), p AS (
  SELECT file_id, path, corpus,
         CASE WHEN file_id <> winner THEN 'superseded'
              WHEN corpus = 'other' THEN 'other_folder'
              WHEN body IS NULL THEN 'no_body'
              WHEN corpus = 'labelled' AND NOT contains(regexp_extract(path, '[^/]*$'), '_') THEN 'bad_name'
              WHEN len(regexp_extract_all(regexp_replace(lower(body), '<[^<>]*>', ' ', 'g'), '[A-Za-z0-9_]+')) = 0
                THEN 'blank' END AS problem
  FROM tagged
)
SELECT file_id, path, corpus, problem, (problem IS NULL OR problem = 'blank') AS kept FROM p"""

REVIEW_CORPUS_UPSERT_SQL = CORPUS_SQL + """
SELECT c.path, c.file_id, c.body, c.size_bytes, c.modified_at, c.title_id,
       (SELECT count(DISTINCT r.file_id) FROM review_files r WHERE r.path = c.path) AS versions
FROM cur c"""

JSONL_REVIEW_SCAN_SQL = """
WITH cleaned AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '^\\s+|\\s+$', '', 'g') AS j
  FROM review_jsonl
), typed AS (
  SELECT line_id, j, json_type(j) AS t, json_type(j, '$.id') AS id_t, json_type(j, '$.review') AS review_t,
         json_type(j, '$.label') AS label_t, json_type(j, '$.stars') AS stars_t
  FROM cleaned WHERE j <> '' AND json_valid(j)
)
SELECT line_id, json_extract_string(j, '$.id') AS id,
       CASE WHEN stars_t IS NULL OR stars_t = 'NULL' THEN NULL ELSE json_extract_string(j, '$.stars') END AS stars,
       CAST(json_extract(j, '$.label') AS BIGINT) AS label,
       json_extract_string(j, '$.review') AS review
FROM typed
WHERE t = 'OBJECT' AND id_t = 'VARCHAR' AND review_t = 'VARCHAR'
  AND (label_t IS NULL OR (label_t IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                           AND CAST(json_extract(j, '$.label') AS DOUBLE) IN (0, 1)))"""
