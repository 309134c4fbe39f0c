"""Boosted features, fixed mixtures and stored clustering against their laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsense.functions.splits import split_bucket
from reelsense.plans import clustering, file_jobs, training
from reelsense.plans.corpus import table
from reelsense.plans.lexicon_jobs import boosted_reviews


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_boosting_raises_only_weights_of_strong_terms(spark, tables):
    plain = {r.path: r for r in file_jobs.featurize_labelled_tfidf(spark, tables).collect()}
    boosted = {r.path: r for r in training.lexicon_boost_tfidf_vectors(spark, tables).collect()}
    assert plain.keys() == boosted.keys()
    raised = 0
    for path, row in boosted.items():
        assert row["indices"] == plain[path]["indices"] and row["label"] == plain[path]["label"]
        gain = np.subtract(row["weights"], plain[path]["weights"])
        assert (gain > -1e-9).all()
        raised += (gain > 1e-9).any()
    assert raised > 0


def test_a_lexicon_without_matches_leaves_reviews_unchanged(spark):
    reviews = spark.createDataFrame([("a", "Good film"), ("b", "")], "path string, review string")
    lexicon = spark.createDataFrame([("unseen", 32), ("film", 0)], "term string, repeats int")
    assert sorted(map(tuple, boosted_reviews(reviews, lexicon).collect())) == [("a", "Good film"), ("b", "")]


def test_reported_cross_validation_is_the_mean_of_its_folds(spark, tables, tmp_path):
    _, report = training.run_logistic_job(spark, os.path.join(tables, "review_files.parquet"), str(tmp_path))
    assert all(0 <= v <= 1 for v in report.values())
    rows = spark.read.parquet(str(tmp_path / "features")).where("split = 'train'")
    rows = rows.withColumn("fold", split_bucket("path", 123322) % 3)
    aucs = []
    for fold in range(3):
        scored = training.logistic().fit(rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold))
        aucs.append(training.metrics.hard_label_auc(scored).first()["auc"])
    assert abs(np.mean(aucs) - report["cv_mean_hard_auc"]) < 1e-9


def test_supplied_mixture_matches_direct_densities(spark, tables):
    model = sorted({r.component: r for r in table(spark, tables, "mixtures").where("model = 'gmm_a'").collect()}.items())
    vectors = {r.path: np.array(r.embedding) for r in clustering.embedded_labelled(spark, tables).collect()}
    for r in clustering.gmm_assign_fixed(spark, tables).collect():
        logs = []
        for _, c in model:
            cov, gap = np.reshape(c["covariance"], (50, 50)), vectors[r.path] - np.array(c["mean"])
            logs.append(np.log(c["weight"]) - 0.5 * (np.linalg.slogdet(cov)[1] + gap @ np.linalg.solve(cov, gap)))
        assert abs(r.probability0 - 1 / (1 + np.exp(logs[1] - logs[0]))) < 1e-7
        assert abs(r.probability0 + r.probability1 - 1) < 1e-12 and r.cluster == int(r.probability1 > r.probability0)


def test_learned_vectors_are_clustered_as_stored(spark, tables):
    rows = clustering.word2vec_kmeans_job(spark, tables).collect()
    train = np.array([r.embedding for r in rows if r.split == "train"])
    assert all(r.distance <= r.other_distance for r in rows)
    assert sum(r.distance for r in rows if r.split == "train") <= ((train - train.mean(axis=0)) ** 2).sum() + 1e-9


def test_document_vector_is_the_mean_of_learned_word_vectors(spark, tmp_path, tables):
    stored = clustering.run_embed_word2vec(spark, tables, str(tmp_path))
    from pyspark.ml.feature import Word2VecModel
    words = {r.word: r.vector.toArray() for r in Word2VecModel.load(str(tmp_path / "word2vec")).getVectors().collect()}
    docs = {r.path: r.terms for r in clustering.labelled(spark, tables).select("path", "terms").collect()}
    for r in stored.collect():
        want = np.mean([words[t] for t in docs[r.path]], axis=0) if docs[r.path] else np.zeros(50)
        assert np.allclose(r.embedding, want, atol=1e-6)


def test_term_weights_follow_the_bucket_weights(spark, tables):
    fitted = {r.bucket: r.weight for r in training.logistic_fit(spark, tables).collect()}
    rows = training.logistic_term_weights(spark, tables).collect()
    sizes = {}
    for r in rows:
        sizes[r.bucket] = sizes.get(r.bucket, 0) + 1
    assert all(r.bucket_terms == sizes[r.bucket] and abs(r.weight - fitted.get(r.bucket, 0.0)) < 1e-6 for r in rows)
