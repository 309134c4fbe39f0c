"""How well a fitted topic model describes documents: the variational bound of their likelihood.

MLlib's own bound works through the whole vocabulary again for each document. Here a
document costs only its own terms, with the topic shares that the model infers for it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.operators.tfidf import sparse_parts
from reelsense.session import ship_by_value

ship_by_value()


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of ln(gamma(x)) for x above 0."""
    y = x + 10
    inner = 1 / (y * y)
    series = inner * (1 / 12 - inner * (1 / 120 - inner * (1 / 252 - inner / 240)))
    return np.log(y) - 0.5 / y - series - sum(1 / (x + i) for i in range(10))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.ravel(x)]).reshape(np.shape(x))


def _document_bounds(log_terms: np.ndarray, alpha: np.ndarray) -> Callable:
    """Sums the bound and the number of terms over a task's documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = tokens = 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            row = pc.list_parent_indices(batch["indices"]).to_numpy()
            term, count = (pc.list_flatten(batch[c]).to_numpy() for c in ("indices", "counts"))
            length = np.bincount(row, count, batch.num_rows)
            shares = pc.list_flatten(batch["topics"]).to_numpy().reshape(batch.num_rows, -1)
            gamma = shares * (alpha.sum() + length)[:, None]
            log_shares = digamma(gamma) - digamma(gamma.sum(axis=1))[:, None]
            bound += count @ np.logaddexp.reduce(log_shares[row] + log_terms[term], axis=1)
            bound += ((alpha - gamma) * log_shares + _log_gamma(gamma) - _log_gamma(alpha)).sum()
            bound += (math.lgamma(alpha.sum()) - _log_gamma(gamma.sum(axis=1))).sum()
            tokens += length.sum()
        yield pa.RecordBatch.from_arrays([pa.array([float(bound)]), pa.array([float(tokens)])], names=["bound", "tokens"])
    return run


def topic_bounds(model, docs: DataFrame) -> tuple[float, float]:
    """(log-likelihood, log-perplexity) bounds of ``docs`` (features) under an LDA model fitted online."""
    weights = model.topicsMatrix().toArray()
    eta = model.getTopicConcentration() if model.isSet("topicConcentration") else 1 / weights.shape[1]
    log_terms = digamma(weights) - digamma(weights.sum(axis=0))
    indices, counts = sparse_parts("features")
    parts = (model.transform(docs.select("features")).select(
        indices.alias("indices"), counts.alias("counts"), vector_to_array("topicDistribution").alias("topics"))
        .where(F.size("indices") > 0)
        .mapInArrow(_document_bounds(log_terms, np.array(model.estimatedDocConcentration())), "bound double, tokens double"))
    bound, tokens = parts.agg(F.coalesce(F.sum("bound"), F.lit(0.0)), F.coalesce(F.sum("tokens"), F.lit(0.0))).first()
    bound += float(((eta - weights) * log_terms + _log_gamma(weights) - math.lgamma(eta)).sum())
    bound += float((math.lgamma(eta * len(weights)) - _log_gamma(weights.sum(axis=0))).sum())
    return bound, -bound / tokens if tokens else math.nan
