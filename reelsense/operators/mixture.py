"""Posterior component probabilities of a fitted Gaussian mixture, in log space.

MLlib's mixture model turns densities into probabilities in linear space and
adds a small epsilon, so rows far from every component (all densities
underflow) come out near 1/k for every component. Here the posteriors are
computed from the model's parameters as log-densities and normalised with the
log-sum-exp shift, which stays exact for such rows. The parameters (k means
and k covariance matrices) are small; the rows are processed in Arrow batches
with numpy inside the tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelsense.session import ship_by_value

ship_by_value()

# Unit roundoff, the eigenvalue cut-off scale MLlib's Gaussians use.
EPSILON = np.finfo(float).eps / 2


def component_terms(weights, means, covs):
    """Per component: (log weight, mean, projection onto the non-null eigenbasis
    scaled by 1/sqrt(eigenvalue), log pseudo-determinant, dimension).

    A singular covariance (a component collapsed onto a subspace) uses the
    pseudo-inverse and pseudo-determinant with the full dimension in the
    normalising constant -- the density the mixture was fitted with.
    """
    out = []
    for w, mu, cov in zip(weights, means, covs):
        vals, vecs = np.linalg.eigh(np.asarray(cov, dtype=float))
        tol = EPSILON * vals.max() * len(vals)
        keep = vals > tol
        proj = vecs[:, keep] / np.sqrt(vals[keep])
        out.append((float(np.log(w)), np.asarray(mu, dtype=float), proj,
                    float(np.sum(np.log(vals[keep]))), len(vals)))
    return out


def log_posteriors(x: np.ndarray, terms) -> np.ndarray:
    """Rows of posterior probabilities for the row vectors ``x`` (n x d)."""
    logs = np.column_stack([
        lw - 0.5 * (np.sum(((x - mu) @ proj) ** 2, axis=1) + logdet + dim * np.log(2 * np.pi))
        for lw, mu, proj, logdet, dim in terms])
    logs -= logs.max(axis=1, keepdims=True)
    post = np.exp(logs)
    return post / post.sum(axis=1, keepdims=True)


def assign_components(df: DataFrame, weights, means, covs, vec: str = "embedding") -> DataFrame:
    """Add probability (array<double>, one per component) and cluster (most
    likely component, ties to the lower index)."""
    terms = component_terms(weights, means, covs)
    schema = T.StructType(df.schema.fields + [
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("cluster", T.IntegerType())])

    def run(batches):
        for pdf in batches:
            if len(pdf):
                x = np.stack([np.asarray(v, dtype=float) for v in pdf[vec]])
                post = log_posteriors(x, terms)
                pdf["probability"] = list(post)
                pdf["cluster"] = post.argmax(axis=1).astype("int32")
            else:
                pdf["probability"] = []
                pdf["cluster"] = np.array([], dtype="int32")
            yield pdf

    return df.mapInPandas(run, schema)
