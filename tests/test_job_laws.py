"""Jobs without a SQL statement, checked by laws, round trips and brute force."""

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from reelsense.plans import clustering, file_jobs, lexicon_jobs, text_stats
from reelsense.plans.text_stats import REMOVE_STOP_WORDS_SQL
from reelsense.functions.text import remove_stop_words, tokenize
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_hashed_counts_sum_to_terms(spark, tables):
    counts = text_stats.hashed_term_counts(spark, tables).groupBy("path").agg(F.sum("count").alias("s"))
    terms = text_stats.remove_stop_words(spark, tables).select("path", F.size("terms").alias("n"))
    joined = terms.join(counts, "path", "left").where(F.coalesce("s", F.lit(0)) != F.col("n"))
    assert joined.count() == 0


def test_bucket_weights_match_feature_vectors(spark, tables):
    weights = {(r["path"], r["bucket"]): r["weight"] for r in text_stats.tfidf_vector_weights(spark, tables).collect()}
    feats = file_jobs.featurize_labelled_tfidf(spark, tables).collect()
    seen = 0
    for r in feats:
        assert list(r["indices"]) == sorted(r["indices"])
        for b, w in zip(r["indices"], r["weights"]):
            assert math.isclose(weights[(r["path"], b)], w, rel_tol=1e-12, abs_tol=1e-12)
            seen += 1
    assert seen == len(weights)


def test_unlabelled_features_reuse_labelled_idf(spark, tables):
    idf = {r["bucket"]: r["idf"] for r in text_stats.tfidf_vector_weights(spark, tables)
           .select("bucket", "idf").distinct().collect()}
    n = file_jobs.ingest_labelled_reviews(spark, tables).count()
    counts = {(r["path"], r["bucket"]): r["count"] for r in text_stats.hashed_term_counts(spark, tables)
              .where(F.col("corpus") == "unlabelled").collect()}
    for r in file_jobs.featurize_unlabelled_tfidf(spark, tables).collect():
        for b, w in zip(r["indices"], r["weights"]):
            expect = counts[(r["path"], b)] * idf.get(b, math.log(n + 1))
            assert math.isclose(w, expect, rel_tol=1e-12, abs_tol=1e-12)


def test_vocabulary_size_laws_and_estimate(spark, tables):
    row = text_stats.vocabulary_size(spark, tables).first()
    assert row["distinct_buckets"] <= row["distinct_terms"] <= row["distinct_tokens"]
    con = duck(tables)
    exact = dict(con.execute(REMOVE_STOP_WORDS_SQL.replace(
        " SELECT corpus, path, terms FROM docs",
        " SELECT corpus, count(DISTINCT t) FROM (SELECT corpus, unnest(terms) AS t FROM docs) GROUP BY corpus")).fetchall())
    assert exact["labelled"] == row["distinct_terms"]
    for r in text_stats.vocabulary_size_approx(spark, tables).collect():
        assert abs(r["approx_distinct_terms"] - exact.get(r["corpus"], 0)) <= 0.05 * exact.get(r["corpus"], 0)


def test_random_split_is_whole_and_within_bounds(spark, tables):
    df = text_stats.holdout_split_random(spark, tables)
    n = df.count()
    test_n = df.where(F.col("split") == "test").count()
    assert df.select("path").distinct().count() == n
    assert abs(test_n - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    again = text_stats.holdout_split_random(spark, tables)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))


def test_libsvm_export_round_trips(spark, tables):
    lines = file_jobs.libsvm_export(spark, tables)
    as_rows = lines.select(F.monotonically_increasing_id().alias("line_id"), "line")
    from reelsense.sources.libsvm import scan_libsvm
    valid, bad = scan_libsvm(as_rows)
    assert bad.count() == 0 and valid.count() == lines.count()
    feats = {(int(r["label"]), tuple(r["indices"])) for r in file_jobs.featurize_labelled_tfidf(spark, tables).collect()}
    back = {(int(r["label"]), tuple(r["indices"])) for r in valid.collect()}
    assert back == feats


def test_boosted_files_append_only_strong_terms(spark, tables):
    rep = {r["term"]: r["repeats"] for r in lexicon_jobs.polarity_repeats(spark, tables).collect()}
    files = {r["path"]: r["boosted"] for r in lexicon_jobs.lexicon_boost_files(spark, tables).collect()}
    con = duck(tables)
    bodies = dict(con.execute("""
        SELECT path, arg_max(body, (modified_at, file_id)) FROM review_files GROUP BY path""").fetchall())
    import re
    for path, boosted in files.items():
        body = bodies[path]
        assert boosted.startswith(body)
        toks = set(re.findall(r"[A-Za-z0-9_]+", re.sub(r"<[^<>]*>", " ", body.lower())))
        strong = sorted(t for t in toks if rep.get(t, 0) > 0)
        suffix = " ".join(" ".join([t] * rep[t]) for t in strong)
        assert boosted == (body + " " + suffix if strong else body)


def test_lloyd_centres_are_means_of_their_rows(spark, tables):
    res = clustering.kmeans_lloyd_from_centroids(spark, tables).collect()
    assert sum(r["size"] for r in res) == clustering.embedded_labelled(spark, tables).where(
        F.col("split") == "train").count()
    assert all(1 <= r["steps"] <= 20 for r in res)
    long_form = clustering.kmeans_centers(spark, tables).collect()
    by = {(r["cluster"], r["dim"]): r["value"] for r in long_form}
    for r in res:
        assert [by[(r["cluster"], d)] for d in range(50)] == list(r["center"])


def test_boosted_files_are_written_under_the_new_root(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "boosted")
    rows = lexicon_jobs.run_lexicon_boost_files(
        spark, os.path.join(tables, "review_files.parquet"), os.path.join(tables, "lexicon_lines.parquet"), root)
    expected = {r["path"]: r["boosted"] for r in rows.collect()}
    written = {}
    for path in glob.glob(os.path.join(root, "**", "*.txt"), recursive=True):
        with open(path, encoding="utf-8", newline="") as f:
            written[os.path.relpath(path, root)] = f.read()
    assert written == expected
    again = lexicon_jobs.run_lexicon_boost_files(
        spark, os.path.join(tables, "review_files.parquet"), os.path.join(tables, "lexicon_lines.parquet"), root)
    assert {r["path"]: r["boosted"] for r in again.collect()} == expected


def test_jsonl_features_match_recomputed_idf(spark, tables):
    feats = file_jobs.featurize_jsonl_tfidf(spark, tables).collect()
    valid = file_jobs.jsonl_review_scan(spark, tables).where(F.col("label").isNotNull())
    docs = valid.select("line_id", tokenize("review").alias("tokens")).withColumn(
        "terms", remove_stop_words("tokens"))
    counts = {}
    for r in tf_bucket_counts(docs).collect():
        counts.setdefault(r["line_id"], {})[r["bucket"]] = r["count"]
    n = valid.count()
    df = {}
    for per in counts.values():
        for b in per:
            df[b] = df.get(b, 0) + 1
    assert len(feats) == n
    for r in feats:
        per = counts.get(r["line_id"], {})
        assert list(r["indices"]) == sorted(per)
        for b, w in zip(r["indices"], r["weights"]):
            assert math.isclose(w, per[b] * math.log((n + 1) / (df[b] + 1)), rel_tol=1e-12, abs_tol=1e-12)


def tf_bucket_counts(docs):
    from reelsense.operators.tfidf import bucket_counts
    return bucket_counts(docs, "line_id")
