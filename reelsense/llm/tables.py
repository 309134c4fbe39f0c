"""Reading, storing and globally ordering the tables of the text-collection jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.session import table_path, work_location


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_hash() -> Column:
    """Tells the texts of one doc_id apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from that copy.

    Later steps then see the same rows even when executors are lost meanwhile.
    """
    path = work_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: list[Column], amounts: list[str]) -> DataFrame:
    """Add ``before_<amount>``: the total over all rows that come earlier in a global order.

    Rows are split into key ranges; each range's total gives the next range its
    start, so no task ever sees more than one range. ``order`` must tell most
    rows apart; rows that tie on all of it count in any order.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                    "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(*(F.sum(a).alias(a) for a in amounts))
              .select("_range", *(F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_start_{a}")
                                  for a in amounts)))
    inside = (Window.partitionBy("_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    # one row per range: bounded by the number of partitions
    return (ranged.join(F.broadcast(starts), "_range")
            .select(*df.columns,
                    *((F.col(f"_start_{a}") + F.coalesce(F.sum(a).over(inside), F.lit(0)))
                      .alias(f"before_{a}") for a in amounts)))
