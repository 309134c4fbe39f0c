"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the sums and the centred products of all vectors; the covariance matrix that
results is as wide as one vector, however many there are. Its main components come from
FEAST contour integration, and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.feast import largest_eigenpairs
from reelsense.llm.tables import read

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**30  # entries beyond it could overflow the sums

WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
            "explained double, identity_error double")

Batches = Iterator[pa.RecordBatch]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows whose vector is complete and finite.

    Vectors must have one length; those of another length than most are left out, like
    entries beyond LARGEST.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = rows.filter((F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) <= LARGEST)))
    usual = sound.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return sound.filter(F.size("embedding") == (usual.width if usual else 0))


def _grid(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch on an integer grid, one per row."""
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * values).astype(np.int64).reshape(batch.num_rows, -1) + OFFSET


def _sums(batches: Batches) -> Batches:
    n, total = 0, np.zeros(1, np.int64)
    for b in batches:
        if b.num_rows:
            n, total = n + b.num_rows, total + _grid(b).sum(0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))],
                                         names=["at", "total", "n"])


def grid_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their sum, exactly."""
    rows = (vectors.select("embedding").mapInArrow(_sums, "at long, total long, n long")
            .groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").collect())
    return (rows[0].n if rows else 0), np.array([r.total for r in rows], np.int64)


def _products(mean: np.ndarray, basis: np.ndarray) -> Callable[[Batches], Batches]:
    def products(batches: Batches) -> Batches:
        total = np.zeros((basis.shape[1],) * 2)
        for b in batches:
            if b.num_rows:
                centred = (_grid(b) - mean) @ basis
                total += centred.T @ centred
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "total"])
    return products


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors after projecting them on the columns of ``basis``."""
    rows = (vectors.select("embedding").mapInArrow(_products(mean, basis), "at long, total double")
            .groupBy("at").agg(F.sum("total").alias("total")).collect())  # one row per matrix entry
    out = np.zeros(basis.shape[1] ** 2)
    out[[r.at for r in rows]] = [r.total for r in rows]
    return out.reshape(basis.shape[1], -1) / n


def _deviations(grid: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n * x - sum)^2, exactly, also beyond 64 bits."""
    apart = n * grid - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * len(sums) < 2.0**62:
        return pa.array((apart**2).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array(map(str, (apart.astype(object) ** 2).sum(1)), pa.string()).cast(pa.decimal128(38, 0))


def _whitener(n: int, sums: np.ndarray, basis: np.ndarray, explained: np.ndarray, error: float) -> Callable[[Batches], Batches]:
    def whiten(batches: Batches) -> Batches:
        k = basis.shape[1]
        for b in batches:
            grid, row = _grid(b), np.repeat(np.arange(b.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [b["vec_id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), b.num_rows)),
                 pa.array(np.full(len(row), n)), _deviations(grid, n, sums).take(pa.array(row)),
                 pa.array(((grid - sums / n) @ basis).ravel()), pa.array(np.tile(explained, b.num_rows)),
                 pa.array(np.full(len(row), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return whiten


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row per usable vector of ``vectors`` (vec_id, embedding) and component, numbered from 1
    by falling variance.

    Vectors are put on an integer grid first. deviation is the squared distance from their sum,
    times n; whitened the coordinate on the component in standard deviations; explained the
    component's share of the whole variance; identity_error the largest entry by which the
    covariance of the results differs from the identity. Vectors that are null or hold null or
    non-finite entries are left out; repeated rows count each. Where the vectors span fewer
    dimensions there are fewer components, and none where all vectors are equal.
    """
    usable = usable_vectors(vectors)
    n, sums = grid_sums(usable)
    if not n:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    v = covariance(usable, n, sums / n, np.eye(len(sums)))
    values, axes = largest_eigenpairs(v, components)
    basis = axes / np.sqrt(values)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    error = float(np.abs(covariance(usable, n, sums / n, basis) - np.eye(len(values))).max())
    return usable.mapInArrow(_whitener(n, sums, basis, values / np.trace(v), error), WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its eight main components; a deviation beyond 64 bits is null."""
    return whiten(read(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
