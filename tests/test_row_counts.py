"""Words are counted and word vectors added up row by row: no task holds a document's words as groups."""

import math
import os

import pytest

from reelsense.operators import lexicon_boost as lb
from reelsense.operators import tfidf as tf
from reelsense.operators.embeddings import mean_word_vectors
from reelsense.plans import clustering, lexicon_jobs, text_stats

DOCS = [("a", ["x", "y", "x"]), ("b", []), ("c", None), ("a", ["x", "z"]), (None, ["z", None]), (None, ["z"])]


def _docs(spark, rows=DOCS):
    return spark.createDataFrame(rows, "path string, terms array<string>")


def _groupings(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate [" in line]


def test_counts_merge_rows_with_equal_keys(spark):
    expected = {("a", "x", 3), ("a", "y", 1), ("a", "z", 1), (None, "z", 2), (None, None, 1)}
    assert {tuple(r) for r in tf.term_counts(_docs(spark)).collect()} == expected
    assert {tuple(r) for r in lb.token_occurrences(_docs(spark), ["path"], "terms").collect()} == expected


def test_vectors_merge_rows_with_equal_keys(spark):
    vectors = spark.createDataFrame([("x", [1.0, 2.0]), ("z", [0.5, 0.0])], "term string, vector array<float>")
    got = {r["path"]: (r["embedding"], r["terms"], r["known"]) for r in mean_word_vectors(_docs(spark), vectors, dim=2).collect()}
    assert got == {"a": ([0.7, 1.2], 5, 4), "b": ([0.0, 0.0], 0, 0), "c": ([0.0, 0.0], 0, 0), None: ([0.5, 0.0], 2, 2)}


def test_documents_on_one_row_are_not_grouped(spark):
    docs = _docs(spark, DOCS[:3])
    vectors = spark.createDataFrame([("x", [3.0])], "term string, vector array<float>")
    counts, embedded = tf.term_counts(docs, one_row=True), mean_word_vectors(docs, vectors, dim=1, one_row=True)
    assert not _groupings(counts) and not _groupings(embedded)
    assert {tuple(r) for r in counts.collect()} == {("a", "x", 2), ("a", "y", 1)}
    assert math.isclose(embedded.where("path = 'a'").first()["embedding"][0], 2.0)


@pytest.mark.parametrize("job", [
    clustering.embed_with_vectors,
    clustering.embedded_labelled,
    clustering.kmeans_assign_fixed,
    clustering.kmeans_cost,
    clustering.cluster_accuracy,
    text_stats.bigram_counts,
    text_stats.term_tfidf,
    lexicon_jobs.lexicon_boost_text,
])
def test_jobs_do_not_group_words_by_document(spark, data_root, job):
    assert not [g for g in _groupings(job(spark, os.path.join(data_root, "sf0.01"))) if "path" in g and "term" in g or "bigram" in g and "path" in g]


def test_small_vocabularies_leave_the_counts_in_place(spark):
    counts = tf.term_counts(_docs(spark, DOCS[:2]), one_row=True)
    weighted = tf.term_tfidf(counts, tf.document_frequency(counts, 2))
    assert "ResolvedHint (strategy=broadcast)" in weighted._jdf.queryExecution().analyzed().toString()
    assert {tuple(r)[:3] for r in weighted.collect()} == {("x", "a", 2), ("y", "a", 1)}
