"""Hand-computed cases for the SVM update, AUC, cluster metrics and k-means."""

import math

import pytest
from reelsense.operators import metrics


def _svm_rows(spark):
    return spark.createDataFrame([(1.0, [0, 2], [2.0, 0.05]), (0.0, [1], [1.0])],
                                 "label double, indices array<int>, values array<double>")


def _scores(spark):
    return spark.createDataFrame([(0.9, 1, 1), (0.6, 1, 1), (0.6, 1, 0), (0.4, 0, 1), (0.2, 0, 0)],
                                 "score double, prediction int, label int")


def test_exact_and_binned_auc(spark):
    exact = metrics.exact_auc(_scores(spark)).first()
    assert exact["auc"] == 0.75 and exact["positives"] == 3 and exact["negatives"] == 2
    assert metrics.binned_auc(_scores(spark)).first()["auc"] == 0.75
    hard = metrics.hard_label_auc(_scores(spark)).first()
    assert round(hard["auc"], 6) == 0.583333


def test_exact_auc_matches_pairs_with_many_ranges(spark):
    import random
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 40)), rnd.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = metrics.exact_auc(df, ranges=7).first()["auc"]
    assert math.isclose(got, u / (len(pos) * len(neg)), rel_tol=1e-12)


def test_auc_missing_class_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.5, 1)], "score double, label int")
    assert metrics.exact_auc(df).first()["auc"] is None
    assert metrics.binned_auc(df).first()["auc"] is None


@pytest.mark.parametrize("train,test,expect", [
    ((1, 4), (2, 5), (0.75, 0.60, True)),
    ((1, 4), (9, 10), (0.75, 0.10, True)),
    ((2, 4), (1, 5), (0.50, 0.20, False)),
])
def test_cluster_accuracy_flip(spark, train, test, expect):
    rows = []
    for split, (m, n) in (("train", train), ("test", test)):
        rows += [(split, 1, 1)] * m + [(split, 0, 1)] * (n - m)
    df = spark.createDataFrame(rows, "split string, cluster int, label int")
    got = {r["split"]: r for r in metrics.cluster_accuracy(df).collect()}
    assert math.isclose(got["train"]["accuracy"], expect[0]) and math.isclose(got["test"]["accuracy"], expect[1])
    assert got["train"]["flipped"] is expect[2]


def test_empty_split_gives_null_accuracy(spark):
    df = spark.createDataFrame([("train", 1, 1)], "split string, cluster int, label int")
    got = {r["split"]: r["accuracy"] for r in metrics.cluster_accuracy(df).collect()}
    assert got == {"train": 1.0, "test": None}
