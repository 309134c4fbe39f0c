"""Review-file listings and the corpora derived from them.

A listing row describes one delivered file (``file_id``) with its relative
``path`` and ``body``. Listing rows can repeat verbatim, and a path can be
delivered again as a newer version. The *current* version of a path is the one
with the latest ``modified_at``, ties going to the larger ``file_id``.

Labelled files live directly in ``train/pos`` or ``train/neg`` and are named
``<id>_<stars>.<ext>``; unlabelled files live directly in ``test``.

Picking the current version is a ``groupBy(path)`` with ``max`` over a struct
ordered by (modified_at, file_id). Spark can only sort for such an aggregate, and
would hold the bodies of a whole input split to do so. Each batch of rows is therefore
reduced to its newest versions as it is read: a file repeated a great many times
collapses before the shuffle, and memory does not depend on the size of a split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.text import file_name, tokenize
from reelsense.session import qualified, ship_by_value
from reelsense.sources.review_folder import ReviewFolder

ship_by_value()

LABELLED_PATH = r"^train/(pos|neg)/[^/]+$"
UNLABELLED_PATH = r"^test/[^/]+$"
CORPUS_PATH = r"^(train/(pos|neg)|test)/[^/]+$"

FILE_COLUMNS = ("file_id", "path", "body", "size_bytes", "modified_at", "landed_at", "title_id")


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_review_folder(spark: SparkSession, root: str) -> DataFrame:
    """A listing (file_id, path, body, size_bytes, modified_at, landed_at, title_id) of the
    files that lie directly in ``root``'s corpus folders, one row per file.

    Each file is read whole as UTF-8 text, empty files included; ``path`` is relative to
    ``root``. The delivery id is a hash of the location and modification time, so a
    rewritten file counts as a new version. A missing root fails the read.
    """
    spark.dataSource.register(ReviewFolder)
    location = qualified(spark, root)
    files = (spark.read.format("review_folder").option("slices", spark.sparkContext.defaultParallelism)
             .load(location))
    return files.select(
        F.xxhash64(F.lit(location), "path", "modified_at").alias("file_id"), "path", "body", "size_bytes",
        "modified_at", F.col("modified_at").alias("landed_at"), F.lit(None).cast("bigint").alias("title_id"))


def _newest_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps one row per path of each batch: the largest by the columns after the path, in order."""
    for batch in batches:
        path = batch["path"].dictionary_encode("encode").indices
        if len(path) > len(pc.unique(path)):
            rows = pa.Table.from_batches([batch]).append_column("_path", path)
            order = [("_path", "ascending"), *((c, "descending") for c in batch.schema.names if c != "path")]
            place = pc.sort_indices(rows, sort_keys=order, null_placement="at_end")
            sorted_path = path.take(place).to_numpy()
            batch = batch.take(place.filter(pa.array(np.diff(sorted_path, prepend=-1) != 0)))
        yield batch


def current_versions(files: DataFrame, with_versions: bool = False,
                     payload=("body", "size_bytes", "title_id")) -> DataFrame:
    """One row per path: its winning version (latest modified_at, then larger file_id).

    Only ``payload`` columns ride along in the aggregate buffer. With
    ``with_versions`` also counts the distinct file_ids seen for the path.
    """
    payload = [c for c in payload if c in files.columns]
    aggs = [F.max(F.struct("modified_at", "file_id", *payload)).alias("v")]
    if with_versions:
        aggs.append(F.countDistinct("file_id").alias("versions"))
    else:
        rows = files.select("path", "modified_at", "file_id", *payload)
        files = rows.mapInArrow(_newest_of_batch, rows.schema).repartition("path")
    out = files.groupBy("path").agg(*aggs)
    cols = ["path", "v.file_id", "v.modified_at"] + [f"v.{c}" for c in payload]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def without_bodies(files: DataFrame) -> DataFrame:
    """The listing with '' in place of every body, for steps that only ask whether there is one."""
    return files.withColumn("body", F.when(F.col("body").isNotNull(), F.lit("")))


def corpus_of(path) -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.rlike(LABELLED_PATH), F.lit("labelled"))
            .when(p.rlike(UNLABELLED_PATH), F.lit("unlabelled"))
            .otherwise(F.lit("other")))


def _labelled_fields(current: DataFrame) -> DataFrame:
    name = file_name("path")
    return current.where(F.col("path").rlike(LABELLED_PATH)).select(
        "path",
        F.substring_index(name, "_", 1).alias("id"),
        F.substring_index(F.split_part(name, F.lit("_"), F.lit(2)), ".", 1).alias("stars"),
        F.when(F.split_part("path", F.lit("/"), F.lit(2)) == "pos", F.lit(1)).otherwise(F.lit(0))
        .cast("bigint").alias("label"),
        F.col("body").alias("review"),
        name.contains("_").alias("_has_sep"),
        "file_id",
    )


def labelled_reviews(current: DataFrame) -> DataFrame:
    """(path, id, stars, label, review) for current labelled files with a body and a '_' name."""
    rows = _labelled_fields(current)
    return (rows.where(F.col("review").isNotNull() & F.col("_has_sep"))
            .select("path", "id", "stars", "label", "review"))


def labelled_quarantine(current: DataFrame) -> DataFrame:
    """Current labelled files kept out: null body or a name without '_'."""
    rows = _labelled_fields(current)
    reason = F.when(F.col("review").isNull(), F.lit("no_body")).otherwise(F.lit("bad_name"))
    return (rows.where(F.col("review").isNull() | ~F.col("_has_sep"))
            .select("file_id", "path", reason.alias("reason")))


def unlabelled_reviews(current: DataFrame) -> DataFrame:
    """(path, id, review) for current test files with a body. id stops at the first '_' or '.'."""
    return (current.where(F.col("path").rlike(UNLABELLED_PATH) & F.col("body").isNotNull())
            .select("path",
                    F.regexp_extract(file_name("path"), r"^[^_.]*", 0).alias("id"),
                    F.col("body").alias("review")))


def unlabelled_quarantine(current: DataFrame) -> DataFrame:
    return (current.where(F.col("path").rlike(UNLABELLED_PATH) & F.col("body").isNull())
            .select("file_id", "path", F.lit("no_body").alias("reason")))


def documents(current: DataFrame) -> DataFrame:
    """Both corpora as one table: corpus, path, id, stars, label (null when unlabelled), text.

    One pass over the current versions: the corpus is decided per row, so the
    listing is scanned and shuffled once for both corpora.
    """
    name = file_name("path")
    is_lab = F.col("path").rlike(LABELLED_PATH)
    rows = current.where(F.col("path").rlike(CORPUS_PATH) & F.col("body").isNotNull())
    rows = rows.where(~is_lab | name.contains("_"))
    return rows.select(
        F.when(is_lab, F.lit("labelled")).otherwise(F.lit("unlabelled")).alias("corpus"),
        "path",
        F.when(is_lab, F.substring_index(name, "_", 1))
        .otherwise(F.regexp_extract(name, r"^[^_.]*", 0)).alias("id"),
        F.when(is_lab, F.substring_index(F.split_part(name, F.lit("_"), F.lit(2)), ".", 1)).alias("stars"),
        F.when(is_lab, F.when(F.split_part("path", F.lit("/"), F.lit(2)) == "pos", F.lit(1)).otherwise(F.lit(0)))
        .cast("bigint").alias("label"),
        F.col("body").alias("text"),
        *([F.col("title_id")] if "title_id" in current.columns else []))


def file_audit(files: DataFrame) -> DataFrame:
    """One row per distinct file_id: corpus, the first problem that applies, kept.

    Problems in order: superseded, other_folder, no_body, bad_name, blank. Blank
    files (no token) stay in the corpora, so they are kept.
    """
    # two flags go through the shuffles in place of the body
    deliveries = files.select("file_id", "path", F.col("body").isNull().alias("no_body"),
                              (F.size(tokenize("body")) == 0).alias("blank")).dropDuplicates(["file_id"])
    winners = current_versions(files.select("path", "modified_at", "file_id")).select(
        "path", F.col("file_id").alias("winner_id"))
    joined = deliveries.join(winners, "path", "left")
    corpus = corpus_of("path")
    name = file_name("path")
    problem = (F.when(F.col("file_id") != F.col("winner_id"), F.lit("superseded"))
               .when(corpus == "other", F.lit("other_folder"))
               .when(F.col("no_body"), F.lit("no_body"))
               .when((corpus == "labelled") & ~name.contains("_"), F.lit("bad_name"))
               .when(F.col("blank"), F.lit("blank")))
    return (joined.select("file_id", "path", corpus.alias("corpus"), problem.alias("problem"))
            .withColumn("kept", F.col("problem").isNull() | (F.col("problem") == "blank")))
