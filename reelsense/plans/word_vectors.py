"""Learning word vectors for vocabularies of any size."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.cooccurrence import associations, cooccurrences, factorize
from reelsense.plans.corpus import labelled
from reelsense.session import ship_by_value, work_location

ship_by_value()

WIDTH = 50


def run_cooccurrence_vectors(docs: DataFrame, output: str) -> DataFrame:
    """(term, occurrences, vector, context) for every term of ``docs`` (terms), stored at ``output``.

    The stored table has the columns that ``mean_word_vectors`` needs to embed documents. A
    term that never has a neighbour gets zeros.
    """
    counts = docs.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    vectors = factorize(associations(cooccurrences(docs)), WIDTH)
    zeros = F.array_repeat(F.lit(0.0), WIDTH)
    (counts.join(vectors, "term", "left")
     .select("term", "occurrences", F.coalesce("vector", zeros).alias("vector"), F.coalesce("context", zeros).alias("context"))
     .write.mode("overwrite").parquet(output))
    return docs.sparkSession.read.parquet(output)


def cooccurrence_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word vectors of the labelled terms from how often terms stand near each other."""
    return run_cooccurrence_vectors(labelled(spark, tables_dir).select("terms"),
                                    os.path.join(work_location(spark, "cooccurrence_vectors"), "vectors"))
