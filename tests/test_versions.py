"""The current version of a path is found without holding the bodies of an input split."""

import datetime as dt
import os

import pytest

from reelsense.plans import clustering
from reelsense.sources import review_files as rf
from reelsense.streaming.review_stream import REVIEW_FILES_SCHEMA

T, HOUR = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
ROWS = [
    (1, "a", "old", 3, T, T, 1),
    (3, "a", "new", 3, T + HOUR, T, None),
    (2, "a", "smaller id", 3, T + HOUR, T, 1),
    (3, "a", "new", 3, T + HOUR, T, None),
    (4, "b", None, None, T, T, 2),
    (5, "b", "no time", 7, None, T, 2),
    (6, None, "no path", 7, T, T, 2),
    (7, None, "no path, later", 7, T + HOUR, T, 2),
]


@pytest.mark.parametrize("parts", [1, 3])
def test_newest_version_wins(spark, parts):
    files = spark.createDataFrame(ROWS, REVIEW_FILES_SCHEMA).repartition(parts)
    got = {r["path"]: (r["file_id"], r["body"]) for r in rf.current_versions(files).collect()}
    assert got == {"a": (3, "new"), "b": (4, None), None: (7, "no path, later")}
    flags = {r["path"]: r["body"] for r in rf.current_versions(rf.without_bodies(files)).collect()}
    assert flags == {"a": "", "b": None, None: ""}


@pytest.mark.parametrize("job", [
    clustering.embed_with_vectors, clustering.kmeans_assign_fixed, clustering.kmeans_cost, clustering.cluster_accuracy])
def test_bodies_are_not_sorted_before_they_are_dealt_out(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    reading = plan[plan.rindex("Exchange"):]
    assert "Aggregate" not in reading and "Sort" not in reading
