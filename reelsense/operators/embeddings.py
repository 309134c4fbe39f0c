"""Document vectors: the mean of a document's word vectors.

The divisor is the document's full term count, unknown terms included, so a
document whose terms are mostly unknown gets a short vector; an empty document
gets the zero vector.

A table of word vectors of checked size is held by every task, which adds up each
document's vectors as its row passes: nothing is shuffled. Larger tables are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsense.operators.joins import is_small
from reelsense.session import ship_by_value

ship_by_value()

DEFAULT_DIM = 50
HELD_VECTORS = 200_000  # a vector is 400 bytes


def _vector_sums(known: pa.Array, columns: np.ndarray, keys: list[str]) -> Callable:
    """Replaces each row's terms by their number, the number of known ones and the sum of their vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["_terms"]
            row = pc.list_parent_indices(lists).to_numpy()
            words = pc.list_flatten(lists)
            place = pc.fill_null(pc.index_in(words, value_set=known, skip_nulls=True), -1).to_numpy(zero_copy_only=False)
            size = np.bincount(row[words.is_valid().to_numpy(zero_copy_only=False)], minlength=len(lists))
            row, place = row[place >= 0], place[place >= 0]
            sums = np.stack([np.bincount(row, column[place], len(lists)) for column in columns], axis=1, dtype=float)
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * len(columns), pa.int32()), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keys), vectors, pa.array(size), pa.array(np.bincount(row, minlength=len(lists)))],
                names=[*keys, "_sum", "terms", "known"])
    return run


def _summed_in_place(docs: DataFrame, vectors: DataFrame, keys: list[str], terms: str, dim: int, one_row: bool) -> DataFrame:
    held = vectors.select("term", F.slice(F.col("vector").cast("array<double>"), 1, dim).alias("vector")).toArrow()
    known = held["term"].combine_chunks()
    columns = np.ascontiguousarray(np.array(held["vector"].to_pylist(), float).reshape(-1, dim).T)
    schema = T.StructType([*(docs.schema[k] for k in keys), T.StructField("_sum", T.ArrayType(T.DoubleType())),
                           T.StructField("terms", T.LongType()), T.StructField("known", T.LongType())])
    sums = docs.select(*keys, F.col(terms).alias("_terms")).mapInArrow(_vector_sums(known, columns, keys), schema)
    if one_row:
        return sums
    total = F.array(*(F.sum(F.col("_sum")[i]) for i in range(dim)))
    return sums.groupBy(*keys).agg(total.alias("_sum"), F.sum("terms").alias("terms"), F.sum("known").alias("known"))


def _summed_by_join(docs: DataFrame, vectors: DataFrame, keys: list[str], terms: str, dim: int) -> DataFrame:
    counts = (docs.select(*keys, F.explode_outer(terms).alias("term"))
              .groupBy(*keys, "term").agg(F.count("term").alias("n")))
    hit = counts.join(vectors.select("term", F.col("vector").cast("array<double>").alias("vector")), "term", "left")
    total = F.array(*(F.coalesce(F.sum(F.col("n") * F.col("vector")[i]), F.lit(0.0)) for i in range(dim)))
    return hit.groupBy(*keys).agg(
        total.alias("_sum"), F.sum("n").cast("bigint").alias("terms"),
        F.coalesce(F.sum(F.when(F.col("vector").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("known"))


def mean_word_vectors(docs: DataFrame, vectors: DataFrame, key: str = "path", terms: str = "terms",
                      dim: int = DEFAULT_DIM, carry=(), one_row: bool = False) -> DataFrame:
    """(key, carry..., embedding array<double>, terms bigint, known bigint) for every document.

    ``vectors`` is (term, vector array<float|double>) with unique terms. With ``one_row``
    every document is known to stand on one row, which spares grouping the rows.
    """
    keys = [key, *carry]
    if is_small(vectors, HELD_VECTORS):
        sums = _summed_in_place(docs, vectors, keys, terms, dim, one_row)
    else:
        sums = _summed_by_join(docs, vectors, keys, terms, dim)
    mean = F.transform("_sum", lambda x: F.when(F.col("terms") > 0, x / F.col("terms")).otherwise(F.lit(0.0)))
    return sums.select(*keys, mean.alias("embedding"), "terms", "known")
