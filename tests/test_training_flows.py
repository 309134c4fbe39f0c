"""Whole training jobs on document vectors and on the library's own LIBSVM export."""

import os

import numpy as np
import pytest

from reelsense.plans import clustering, file_jobs
from reelsense.plans.training import run_embedding_logistic_job, run_svm_export_job


def test_document_vectors_predict_the_unlabelled_reviews(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    rows, report = run_embedding_logistic_job(spark, f"{tables}/review_files.parquet", f"{tables}/word_vectors.parquet", str(tmp_path))
    rows = rows.collect()
    unlabelled = file_jobs.ingest_unlabelled_reviews(spark, tables).collect()
    assert {(r.path, r.id) for r in rows} == {(r.path, r.id) for r in unlabelled} and len(rows) == len(unlabelled)
    assert all(r.prediction == (r.probability > 0.5) for r in rows) and len(report) == 3
    # the optimum of the same objective by Newton's method: penalised on standardised weights
    known = clustering.embed_with_vectors(spark, tables).join(
        file_jobs.ingest_labelled_reviews(spark, tables).select("path", "label"), "path").collect()
    x, y = np.array([r.embedding for r in known]), np.array([r.label for r in known], float)
    scale = x.std(0, ddof=1)
    z, w = np.c_[x / scale, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    penalty = 0.05 * np.r_[np.ones(x.shape[1]), 0]
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(z) + np.diag(penalty), z.T @ (p - y) / len(z) + penalty * w)
    vectors = {r.path: r.features.toArray() for r in spark.read.parquet(str(tmp_path / "unlabelled_vectors")).collect()}
    for r in rows:
        assert r.probability == pytest.approx(1 / (1 + np.exp(-np.r_[vectors[r.path] / scale, 1] @ w)), rel=0.01)


def test_svm_trains_on_its_own_export(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    row = run_svm_export_job(spark, f"{tables}/review_files.parquet", str(tmp_path)).first()
    assert row.train_rows + row.test_rows == file_jobs.ingest_labelled_reviews(spark, tables).count()
    assert row.auc is None or 0 <= row.auc <= 1
    assert spark.read.parquet(str(tmp_path / "weights")).count() == row.nonzero_weights
