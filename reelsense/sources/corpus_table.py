"""A persistent review-corpus table keyed by path, maintained by batch upserts.

The table is merge-on-read: each merged batch is stored, deduplicated by file_id, as its
own part, named for the deliveries in it unless the caller names it. Readers resolve each
path to its winning version (latest modified_at, ties to the larger file_id) and count
its distinct file_ids. Because that resolution is a max and a distinct count:

* merging the same batch twice -- also after a stop mid-write, which simply
  rewrites that batch's part -- gives the same table;
* the result does not depend on how the listing is cut into batches or on the
  order they are merged in;
* a merge writes only the batch, never rewrites the table.

Compaction bounds what readers resolve. It stores one row per path, beside the file_ids
seen so far, and then adds one row to the table's log, which makes the stored rows count
in place of all parts before them. A stop before that row leaves the table as it was.
Replaced parts stay on disk until the owner of the storage removes them. Merges and
compactions of one table must not run at the same time.

Layout: ``parts/generation=<compactions before>/batch=<name>``, ``compacted/<name>/rows``
and ``/seen``, and ``log``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.session import path_exists
from reelsense.sources.review_files import current_versions

CORPUS_COLUMNS = ["path", "file_id", "body", "size_bytes", "modified_at", "title_id", "versions"]


def delivery_name(batch: DataFrame) -> str:
    """The same for the same set of deliveries, in any order, and different for others."""
    ids = batch.select("file_id").distinct()
    row = ids.agg(F.count("*").alias("n"), *(F.coalesce(F.bit_xor(F.xxhash64(F.lit(s), "file_id")), F.lit(0)).alias(f"h{s}")
                                             for s in range(2))).first()
    return f"{row['n']}-{row['h0'] & (2**64 - 1):016x}{row['h1'] & (2**64 - 1):016x}"


def _last_compaction(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """(number of compactions, folder of the last one)."""
    log = os.path.join(table_dir, "log")
    if not path_exists(spark, log):
        return 0, None
    last = spark.read.schema("generation int, name string").parquet(log).orderBy(F.desc("generation")).first()
    return (last["generation"], os.path.join(table_dir, "compacted", last["name"])) if last else (0, None)


def _parts_path(table_dir: str, generation: int) -> str:
    return os.path.join(table_dir, "parts", f"generation={generation}")


def merge_batch(batch: DataFrame, table_dir: str, batch_id: str | None = None) -> None:
    """Upsert one batch of listing rows into the table at ``table_dir``.

    A batch overwrites only the part of its own name: a replay of the same deliveries.
    """
    batch_id = batch_id or delivery_name(batch)
    generation, _ = _last_compaction(batch.sparkSession, table_dir)
    rows = batch.select("file_id", "path", "body", "size_bytes", "modified_at", "title_id").dropDuplicates(["file_id"])
    rows.write.mode("overwrite").parquet(os.path.join(_parts_path(table_dir, generation), f"batch={batch_id}"))


def read_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per path: the winning version and the number of distinct file_ids seen."""
    generation, compacted = _last_compaction(spark, table_dir)
    parts_path = _parts_path(table_dir, generation)
    if compacted is None:
        return current_versions(spark.read.parquet(parts_path).drop("batch"), with_versions=True).select(*CORPUS_COLUMNS)
    rows = spark.read.parquet(os.path.join(compacted, "rows"))
    if not path_exists(spark, parts_path):
        return rows
    parts = spark.read.parquet(parts_path).drop("batch")
    versions = _seen(spark, table_dir).groupBy("path").agg(F.count(F.lit(1)).alias("versions"))
    newest = current_versions(rows.drop("versions").unionByName(parts))
    return newest.join(versions, "path").select(*CORPUS_COLUMNS)


def _seen(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (path, file_id) of all deliveries ever merged."""
    generation, compacted = _last_compaction(spark, table_dir)
    places = [os.path.join(compacted, "seen")] if compacted else []
    if path_exists(spark, _parts_path(table_dir, generation)):
        places.append(_parts_path(table_dir, generation))
    found = [spark.read.parquet(p).select("path", "file_id") for p in places]
    return (found[0] if len(found) == 1 else found[0].unionByName(found[1])).distinct()


def compact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replace the table's parts by one stored row per path; returns these rows as stored."""
    generation, _ = _last_compaction(spark, table_dir)
    name = uuid.uuid4().hex
    target = os.path.join(table_dir, "compacted", name)
    read_corpus(spark, table_dir).write.parquet(os.path.join(target, "rows"))
    _seen(spark, table_dir).write.parquet(os.path.join(target, "seen"))
    (spark.createDataFrame([(generation + 1, name)], "generation int, name string").coalesce(1)
     .write.mode("append").parquet(os.path.join(table_dir, "log")))
    return spark.read.parquet(os.path.join(target, "rows"))
