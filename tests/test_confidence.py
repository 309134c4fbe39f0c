"""The AUC's confidence interval and the log-likelihood ratio on small and made-up data."""

import math
import random

import pytest
from pyspark.sql import functions as F

from reelsense.operators.bootstrap import auc_interval
from reelsense.operators.collocations import collocations


def test_interval_matches_a_plain_bootstrap(spark):
    draw = random.Random(5)
    rows = [(round(draw.gauss(label, 1), 1), label) for label in (0, 1) for _ in range(60)]

    def auc(rows):
        pos, neg = ([s for s, y in rows if y == v] for v in (1, 0))
        return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)

    plain = sorted(auc([draw.choice(rows) for _ in rows]) for _ in range(1500))
    df = spark.createDataFrame(rows, "score double, label int")
    got = auc_interval(df).first()
    assert plain[8] < got.lower < plain[75] and plain[-75] < got.upper < plain[-8]
    assert got.resamples == 2000 and got.lower < auc(rows) < got.upper
    assert auc_interval(df.repartition(7, F.rand(1))).first() == got


def test_no_interval_without_both_classes(spark):
    df = spark.createDataFrame([(0.5, 1), (0.7, 1)], "score double, label int")
    for rows in (df, df.limit(0)):
        assert tuple(auc_interval(rows).first()) == (None, None, 0)


def test_collocations_by_hand(spark):
    docs = spark.createDataFrame([(["good", "movie"],), (["good", "movie"],), (["bad", "plot"],), (["alone"],), ([],)],
                                 "terms array<string>")
    got = {(r.first, r.second): r for r in collocations(docs).collect()}
    good = got["good", "movie"]
    assert len(got) == 2 and good.occurrences == 2 and good.together
    assert good.expected == pytest.approx(4 / 3) and good.llr == pytest.approx(2 * (2 * math.log(1.5) + math.log(3)))
    assert collocations(docs.limit(0)).count() == 0
