"""Cutting a collection into contiguous shards of equal byte size.

Documents are put in one global order, per-partition byte totals give every row
its offset in that order, and the order is cut where the offset passes each equal
share. Equal texts are neighbours in the order, and a cut that falls into a small
group of them moves to its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.tables import read, running_totals, stored, text_hash

SMALL_GROUP = 0.01  # of a shard: copies up to this size stay in one shard


def text_size() -> Column:
    """UTF-8 bytes of the text plus one for its separator; a null text counts as empty."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _order() -> Column:
    """The global order as one comparable value: text hash, then doc_id."""
    return F.struct(text_hash().alias("grp"),
                    F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"))


def offsets(docs: DataFrame) -> DataFrame:
    """Each document's place in the global order: bytes and rows before it."""
    sized = docs.select("doc_id", text_size().alias("size"),
                        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                        _order().alias("key"), F.lit(1).cast("long").alias("rows"))
    return stored(running_totals(sized, [F.col("key")], ["size", "rows"]), "offsets")


def cuts(placed: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The first key of each shard but the first; at most ``shards`` - 1 keys."""
    total = placed.agg(F.sum("size")).first()[0] or 0
    marks = F.array(*(F.lit(total * i // shards) for i in range(1, shards)))
    hit = F.filter(marks, lambda m: (m >= F.col("before_size")) &
                   (m < F.col("before_size") + F.col("size")))
    at = placed.filter(F.size(hit) > 0).select("key.grp", "key.id", F.size(hit).alias("n")).collect()
    weight = {r.grp: r.size for r in placed.filter(F.col("key.grp").isin([r.grp for r in at]))
              .groupBy("key.grp").agg(F.sum("size").alias("size")).collect()} if at else {}
    small = SMALL_GROUP * total / shards
    return sorted((r.grp, -2**63 if weight[r.grp] <= small else r.id) for r in at for _ in range(r.n))


def shard_of(key: Column, cut_keys: list[tuple[int, int]]) -> Column:
    """The shard of a key: the number of cuts at or before it."""
    number = F.lit(0)
    for grp, at in cut_keys:
        past = (key["grp"] > grp) | ((key["grp"] == grp) & (key["id"] >= at))
        number = number + past.cast("int")
    return number


def into_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with an int column shard from 0 to ``shards`` - 1, sizes near equal.

    All columns stay (one named shard is replaced). Nulls and empty texts weigh one
    byte; a single text larger than a share leaves some shards empty; an empty
    table gives an empty one.
    """
    return docs.withColumn("shard", shard_of(_order(), cuts(offsets(docs), shards)))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, with their slot in the shard.

    Returns doc_id, size, text_crc32, law ('bytes'), shard, slot (gapless from 0) and
    grown_shard (null: a further shard would move every cut).
    """
    placed = offsets(read(spark, tables_dir, "documents"))
    placed = placed.withColumn("shard", shard_of(F.col("key"), cuts(placed, 16)))
    starts = placed.groupBy("shard").agg(F.min("before_rows").alias("first"))
    # one row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before_rows") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
