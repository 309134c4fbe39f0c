"""The logistic fit against an exact Newton solution of the same objective."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsense.plans import training as tr


def _exact(train, lam=0.05):
    cols = sorted({int(i) for r in train for i in r["u"]["indices"]})
    pos = {c: k for k, c in enumerate(cols)}
    X = np.zeros((len(train), len(cols)))
    y = np.array([r["label"] for r in train])
    for i, r in enumerate(train):
        for j, v in zip(r["u"]["indices"], r["u"]["values"]):
            X[i, pos[int(j)]] = v
    sd = X.std(axis=0, ddof=1)
    keep = sd > 0
    A = np.hstack([X[:, keep] / sd[keep], np.ones((len(train), 1))])
    d, n = int(keep.sum()), len(train)
    theta = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(A @ theta)))
        g = A.T @ (p - y) / n
        g[:d] += lam * theta[:d]
        H = (A * (p * (1 - p) / n)[:, None]).T @ A
        H[np.arange(d), np.arange(d)] += lam
        step = np.linalg.solve(H, g)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    w = np.zeros(len(cols))
    w[keep] = theta[:d] / sd[keep]
    return dict(zip(cols, w)), theta[d]


def test_logistic_fit_reaches_the_optimum(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    _, rows = tr.featurized(tr._reviews(spark, tables))
    train = rows.where(F.col("split") == "train").select("label", F.unwrap_udt("features").alias("u")).collect()
    exact_w, exact_b = _exact(train)
    got = {r["bucket"]: r["weight"] for r in tr.logistic_fit(spark, tables).collect()}
    assert abs(got[None] - exact_b) <= max(1e-3 * abs(exact_b), 1e-6)
    for bucket, w in exact_w.items():
        assert abs(got.get(bucket, 0.0) - w) <= max(1e-3 * abs(w), 1e-6), bucket
    assert set(got) - {None} <= set(exact_w)


def test_reloaded_model_scores_identically(spark, data_root, tmp_path):
    from pyspark.ml import PipelineModel

    tables = os.path.join(data_root, "sf0.001")
    reviews = tr._reviews(spark, tables)
    featurizer, rows = tr.featurized(reviews)
    model = tr.scoring_model(featurizer, tr.logistic().fit(rows.where(F.col("split") == "train")))
    target = str(tmp_path / "model")
    tr.save_model(model, target)
    with pytest.raises(Exception, match="already exists"):
        tr.save_model(model, target)
    reloaded = PipelineModel.load(target)
    a = {r["path"]: r["probability"] for r in tr._score(model, reviews).collect()}
    b = {r["path"]: r["probability"] for r in tr._score(reloaded, reviews).collect()}
    assert a == b
