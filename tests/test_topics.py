"""Topic models: all terms count, and separate word groups form separate topics."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reelsense.operators.topics import topic_bounds
from reelsense.plans import clustering


def _vectors(spark, docs):
    df = clustering.with_buckets(spark.createDataFrame(list(enumerate(docs)), "path long, terms array<string>"))
    return clustering.bucket_vectorizer(df).transform(df)


def test_separate_word_groups_form_two_topics(spark):
    sea, sky = ["wave", "salt", "reef", "tide"], ["star", "moon", "cloud", "comet"]
    rows = _vectors(spark, [sea * 5, sky * 5] * 300)
    mixed = clustering.fit_lda(rows).transform(rows).select(
        "path", vector_to_array("topicDistribution").alias("topics")).collect()
    top = {r.path % 2: r.topics.index(max(r.topics)) for r in mixed}
    assert top[0] != top[1]
    assert all(r.topics[top[r.path % 2]] > 0.9 and abs(sum(r.topics) - 1) < 1e-9 for r in mixed)


def test_a_rare_term_counts(spark):
    rows = _vectors(spark, [["common"] * 3, ["common", "once"]])
    sizes = [r.n for r in rows.orderBy("path").select(F.size(F.filter(vector_to_array("features"), lambda x: x > 0)).alias("n")).collect()]
    assert sizes == [1, 2]


def test_fitted_topics_hold_every_weight(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = clustering.lda_fit(spark, tables).groupBy("topic").agg(F.count_distinct("bucket").alias("n"), F.sum("weight").alias("w")).collect()
    assert len(got) == 2 and got[0].n == got[1].n > 1000 and all(abs(r.w - 1) < 1e-6 for r in got)


def test_mixture_has_its_covariances(spark, data_root):
    rows = clustering.gmm_fit(spark, os.path.join(data_root, "sf0.001")).collect()
    assert abs(sum(r.weight for r in rows) - 1) < 1e-9
    for r in rows:
        assert len(r.covariance) == 2500 and all(r.covariance[i * 51] >= 0 for i in range(50))


def test_bounds_agree_with_the_models_own(spark):
    rows = [(Vectors.sparse(6, {i % 3: 4.0, 3 + i % 2: 1.0 + i % 5}),) for i in range(40)] + [(Vectors.sparse(6, {}),)]
    docs = spark.createDataFrame(rows, ["features"])
    model = clustering.fit_lda(docs, max_iter=10)
    likelihood, perplexity = topic_bounds(model, docs)
    assert likelihood == pytest.approx(model.logLikelihood(docs), rel=1e-4)
    assert perplexity == pytest.approx(model.logPerplexity(docs), rel=1e-4)
