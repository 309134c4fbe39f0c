"""Fitted MLlib models agree with their parameters applied independently."""

import os

import numpy as np
from pyspark.sql import functions as F
from reelsense.operators.mixture import component_terms, log_posteriors
from reelsense.plans import clustering as cl


def test_log_space_posteriors_match_direct_densities():
    rng = np.random.default_rng(3)
    means = [np.zeros(3), np.ones(3) * 2]
    covs = [np.eye(3), np.diag([0.5, 1.0, 2.0])]
    x = rng.normal(size=(20, 3)) * 2
    post = log_posteriors(x, component_terms([0.3, 0.7], means, covs))

    def pdf(v, mu, cov):
        d = v - mu
        return np.exp(-0.5 * d @ np.linalg.solve(cov, d)) / np.sqrt((2 * np.pi) ** 3 * np.linalg.det(cov))

    for row, p in zip(x, post):
        direct = np.array([0.3 * pdf(row, means[0], covs[0]), 0.7 * pdf(row, means[1], covs[1])])
        assert np.allclose(p, direct / direct.sum(), atol=1e-12)
    # Far from both components the densities underflow, but the posterior stays
    # exact: the log-density gap here is about 37,000 in favour of component 0.
    far = log_posteriors(np.array([[400.0, 400.0, 400.0]]), component_terms([0.3, 0.7], means, covs))
    assert far[0, 0] == 1.0 and far[0, 1] == 0.0


def test_mixture_assignment_agrees_with_confident_mllib_rows(spark, data_root):
    rows = cl.embedded_labelled(spark, os.path.join(data_root, "sf0.001"))
    model = cl.fit_gmm(rows.where(F.col("split") == "train"))
    ours = {r["path"]: r for r in cl.gmm_posteriors(rows, model).collect()}
    from pyspark.ml.functions import vector_to_array
    theirs = model.transform(cl._vectors(rows)).select(
        "path", vector_to_array("probability").alias("p"), "prediction").collect()
    confident = 0
    for r in theirs:
        mine = ours[r["path"]]
        assert abs(sum(mine["probability"]) - 1.0) < 1e-9
        if max(r["p"]) > 0.999:
            confident += 1
            assert mine["cluster"] == int(r["prediction"])
    assert confident > 0
