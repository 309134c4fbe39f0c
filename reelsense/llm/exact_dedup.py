"""Exact duplicates by radix partitioning on the bytes of the texts.

Texts are split by their first digit, the groups that remain by the next one, and
so on, until a group holds one text or its texts have ended. The first digit is
the byte length with the leading bytes, so all texts of a group end together;
later digits widen by a fixed factor, so even texts of gigabytes take few rounds.
Texts are compared byte by byte; no digest decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read, stored

HEAD_BYTES = 16
WIDEN = 8


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its group of equal texts.

    Returns row (a unique number), doc_id, text_sha256, and grp: the same number
    for all rows of equal text, null where no other row has the text. A null text
    equals an empty one. Repeated rows count each; an empty table gives no rows.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", body.alias("body")).select(
        "doc_id", "body", F.length("body").alias("n_bytes"),
        F.substring("body", 1, HEAD_BYTES).alias("head"), F.sha2("body", 256).alias("text_sha256"))
    heads = (rows.groupBy("n_bytes", "head").agg(F.count("*").alias("n"))
             .filter("n > 1").select("n_bytes", "head", F.lit(True).alias("shared")))
    # only texts that share their first digit carry their bytes any further
    rows = stored(rows.join(heads, ["n_bytes", "head"], "left").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_sha256", "n_bytes", "head",
        F.coalesce("shared", F.lit(False)).alias("shared"),
        F.when(F.col("shared"), F.col("body")).alias("body")), "texts")

    digit = rows.filter("shared").select("row", "n_bytes", F.lit(0).cast("long").alias("grp"),
                                         F.struct("n_bytes", "head").alias("digit"))
    ended, at, width = [], HEAD_BYTES, HEAD_BYTES
    while True:
        split = (digit.groupBy("grp", "digit").agg(F.max("row").alias("next"), F.count("*").alias("n"))
                 .filter("n > 1").drop("n"))
        groups = stored(digit.join(split, ["grp", "digit"])
                        .select("row", "n_bytes", F.col("next").alias("grp")), "groups")
        ended.append(groups.filter(F.col("n_bytes") <= at))
        if groups.filter(F.col("n_bytes") > at).isEmpty():
            break
        width *= WIDEN
        digit = (rows.filter(F.col("shared") & (F.col("n_bytes") > at))
                 .select("row", F.substring("body", at + 1, width).alias("digit"))
                 .join(groups.filter(F.col("n_bytes") > at), "row"))
        at += width
    groups = ended[0]
    for more in ended[1:]:
        groups = groups.unionByName(more)
    return rows.select("row", "doc_id", "text_sha256").join(groups.select("row", "grp"), "row", "left")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays: of equal texts, the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256; exactly one row of a
    group is kept, also where a doc_id is repeated. A null doc_id stays only where
    all copies have none.
    """
    rows = copy_groups(read(spark, tables_dir, "documents"))
    best = (rows.filter("grp is not null").groupBy("grp")
            .agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")))
    alone = F.col("best").isNull()
    return rows.join(best, "grp", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
        "text_sha256")
