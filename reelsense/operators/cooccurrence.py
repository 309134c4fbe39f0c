"""Word vectors from how often terms stand near each other.

The association of two terms is the positive part of their pointwise mutual information.
That matrix is as wide as the vocabulary, so it stays a table of its non-zero entries and is
factorised by subspace iteration: each step multiplies it by a few columns, a join and
a sum per term. The columns of a vocabulary of checked size are sent to every task, so the
table stays where it is; larger ones are joined by shuffle, so the vocabulary can be larger
than any machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.operators.joins import broadcast_if_small, is_small
from reelsense.session import materialize

REACH = 5  # words between two neighbours, at most
COLUMNS = 64  # of the subspace: one per bit of a term's hash
STEPS = 6
HELD_TERMS = 200_000  # a term's columns take 512 bytes

Batches = Iterator[pa.RecordBatch]


def cooccurrences(docs: DataFrame, terms: str = "terms", reach: int = REACH) -> DataFrame:
    """(term, other, n): ordered pairs of positions at most ``reach`` apart in one document."""
    size = F.size(terms)

    def apart(d: int):
        pairs = F.arrays_zip(F.slice(terms, 1, size - d).alias("term"), F.slice(terms, d + 1, size - d).alias("other"))
        return F.when(size > d, pairs).otherwise(F.array().cast("array<struct<term:string,other:string>>"))

    # a pair and its reverse are counted as one, in the order of their terms
    pairs = docs.select(F.explode(F.concat(*(apart(d) for d in range(1, reach + 1)))).alias("pair"))
    first, second = F.least("pair.term", "pair.other"), F.greatest("pair.term", "pair.other")
    counts = pairs.groupBy(first.alias("term"), second.alias("other")).agg(F.count(F.lit(1)).alias("n"))
    forth = F.struct("term", "other", "n")
    back = F.struct(F.col("other").alias("term"), F.col("term").alias("other"), "n")
    twice = F.struct("term", "other", (2 * F.col("n")).alias("n"))
    return counts.select(F.inline(F.when(F.col("term") == F.col("other"), F.array(twice)).otherwise(F.array(forth, back))))


def associations(counts: DataFrame) -> DataFrame:
    """(term, other, m): positive pointwise mutual information; pairs without any are left out."""
    counts = materialize(counts)
    # stored, so that adaptive execution can split the joins on very common terms
    totals = materialize(counts.groupBy("term").agg(F.sum("n").cast("double").alias("r")))
    everything = totals.agg(F.sum("r")).first()[0] or 0.0
    held = broadcast_if_small(totals)
    rated = (counts.join(held, "term").withColumnRenamed("r", "r_term")
             .join(held.select(F.col("term").alias("other"), F.col("r").alias("r_other")), "other"))
    m = F.log(F.col("n") * F.lit(everything) / F.col("r_term") / F.col("r_other"))
    return rated.select("term", "other", m.alias("m")).where("m > 0")


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _products(batches: Batches) -> Batches:
    total = np.zeros(COLUMNS**2)
    for b in batches:
        if b.num_rows:
            y = _rows(b["y"])
            total += (y.T @ y).ravel()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(COLUMNS**2)), pa.array(total)], names=["at", "total"])


def gram(rows: DataFrame) -> np.ndarray:
    """Scalar products of the columns of ``rows`` (term, y): COLUMNS by COLUMNS numbers."""
    out = np.zeros(COLUMNS**2)
    for r in rows.select("y").mapInArrow(_products, "at long, total double").groupBy("at").agg(F.sum("total")).collect():
        out[r[0]] = r[1]
    return out.reshape(COLUMNS, COLUMNS)


def _rotation(*pairs: tuple[str, np.ndarray]) -> Callable[[Batches], Batches]:
    def rotate(batches: Batches) -> Batches:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([b["term"], *(_lists(_rows(b[c]) @ basis) for c, basis in pairs)],
                                                 names=["term", *(c for c, _ in pairs)])
    return rotate


def orthonormal(rows: DataFrame) -> DataFrame:
    """The same column space with orthonormal columns; directions it lacks become zero columns."""
    values, axes = np.linalg.eigh(gram(rows))
    keep = values > 1e-12 * max(values[-1], 1e-300)
    basis = axes * np.where(keep, 1 / np.sqrt(np.where(keep, values, 1)), 0)
    return rows.mapInArrow(_rotation(("y", basis)), "term string, y array<double>")


def multiply(matrix: DataFrame, rows: DataFrame, held: bool = False) -> DataFrame:
    """The matrix (term, other, m) times the columns of ``rows`` (term, y), which every task holds if ``held``."""
    right = rows.select(F.col("term").alias("other"), "y")
    sums = (matrix.join(F.broadcast(right) if held else right, "other").groupBy("term")
            .agg(*(F.sum(F.col("m") * F.col("y")[i]).alias(f"y{i}") for i in range(COLUMNS))))
    return sums.select("term", F.array(*(f"y{i}" for i in range(COLUMNS))).alias("y"))


def factorize(matrix: DataFrame, width: int = 50, steps: int = STEPS) -> DataFrame:
    """(term, vector, context): ``width`` values each, so that vector . context comes close to m.

    ``matrix`` (term, other, m) is symmetric. Terms without an entry have no row.
    """
    # a term's entries lie together, so that few sums have to move
    matrix = materialize(matrix.repartition("term"))
    sign = F.transform(F.sequence(F.lit(0), F.lit(COLUMNS - 1)), lambda i: F.getbit(F.xxhash64("term"), i) * 2.0 - 1.0)
    rows = materialize(matrix.select("term").distinct().select("term", sign.alias("y")))
    held = is_small(rows, HELD_TERMS)
    for _ in range(steps):
        rows = orthonormal(materialize(multiply(matrix, rows, held)))
    images = materialize(multiply(matrix, rows, held))
    squares, axes = np.linalg.eigh(gram(images))
    squares, axes = squares[::-1][:width], axes[:, ::-1][:, :width]
    root = np.sqrt(np.sqrt(np.maximum(squares, 0)))
    # both factors get the same share of a direction's weight
    inverse = np.where(root > 1e-6 * root[0], 1 / np.maximum(root, 1e-300), 0) if root[0] > 0 else root
    both = rows.withColumnRenamed("y", "vector").join(images.withColumnRenamed("y", "context"), "term")
    return both.mapInArrow(_rotation(("vector", axes * root), ("context", axes * inverse)),
                           "term string, vector array<double>, context array<double>")
