"""Physical-plan properties the jobs rely on at scale."""

import os
import re

from reelsense.plans import lexicon_jobs, text_stats
from reelsense.sources import libsvm


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_scan_is_pruned_and_filtered(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    plan = _plan(text_stats.tokenize_tag(spark, tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "landed_at" not in scan
    assert "RLIKE(path" in scan
    # Versions are combined map-side before the shuffle on path.
    assert "partial_max(struct(modified_at" in plan


def test_lexicon_join_is_broadcast_and_reuses_path_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    plan = _plan(lexicon_jobs.lexicon_match(spark, tables))
    assert "BroadcastHashJoin" in plan
    # The only shuffles are the listing's path shuffle and the lexicon's term shuffle:
    # counting per (document, term) reuses the path partitioning.
    assert plan.count("Exchange hashpartitioning") == 2


def test_bucket_idf_is_broadcast(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    plan = _plan(text_stats.tfidf_vector_weights(spark, tables))
    assert "BroadcastHashJoin" in plan


def test_libsvm_fields_are_split_once(spark):
    lines = spark.createDataFrame([(1, "1 3:0.5 7:2"), (2, "0 7:1 3:1")], "line_id long, line string")
    valid, bad = libsvm.scan_libsvm(lines)
    assert [(r["line_id"], r["indices"], r["values"]) for r in valid.collect()] == [(1, [2, 6], [0.5, 2.0])]
    assert [(r["line_id"], r["reason"]) for r in bad.collect()] == [(2, "indices_not_ascending")]
    # once the line, once each field: a filter on the status must not repeat them
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2
