"""Word vectors from co-occurrences against counts and eigenvalues in numpy."""

import os
from collections import Counter

import numpy as np
import pytest

from reelsense.operators.cooccurrence import COLUMNS, cooccurrences, multiply
from reelsense.plans.clustering import fit_word2vec
from reelsense.plans.corpus import labelled
from reelsense.plans.word_vectors import cooccurrence_word_vectors, run_cooccurrence_vectors


def counted(docs, reach=5):
    return Counter((a, b) for terms in docs for i, a in enumerate(terms)
                   for j, b in enumerate(terms[max(0, i - reach):i + reach + 1], max(0, i - reach)) if i != j)


def association_matrix(docs):
    terms = sorted({t for d in docs for t in d})
    at, c = {t: i for i, t in enumerate(terms)}, np.zeros((len(terms),) * 2)
    for (a, b), n in counted(docs).items():
        c[at[a], at[b]] = n
    r = c.sum(1)
    with np.errstate(all="ignore"):
        return terms, np.where(c > 0, np.maximum(np.log(c * r.sum() / np.outer(r, r)), 0), 0)


def test_counts(spark):
    docs = [list("abcdefgab"), ["a"], [], ["a", "a", "b"], list("aaaaaaaa")]
    got = cooccurrences(spark.createDataFrame([(d,) for d in docs], "terms array<string>")).collect()
    assert {(r.term, r.other): r.n for r in got} == counted(docs) and len(got) == len(counted(docs))


def test_pairs_are_dealt_out_once(spark):
    plan = cooccurrences(spark.createDataFrame([(["a", "b"],)], "terms array<string>"))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange") == 1


def test_held_columns_give_the_same_product(spark):
    matrix = spark.createDataFrame([("a", "b", 2.0), ("b", "a", 2.0), ("a", "a", 1.0)], "term string, other string, m double")
    rows = spark.createDataFrame([("a", [1.0] * COLUMNS), ("b", [3.0] * COLUMNS)], "term string, y array<double>")
    for held in (True, False):
        assert {r.term: r.y for r in multiply(matrix, rows, held).collect()} == {"a": [7.0] * COLUMNS, "b": [2.0] * COLUMNS}


def test_vectors_come_close_to_the_best(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = [r.terms for r in labelled(spark, tables).select("terms").collect()]
    terms, m = association_matrix(docs)
    rows = {r.term: r for r in cooccurrence_word_vectors(spark, tables).collect()}
    assert sorted(rows) == terms and {t: r.occurrences for t, r in rows.items()} == Counter(t for d in docs for t in d)
    vector, context = (np.array([rows[t][c] for t in terms]) for c in ("vector", "context"))
    assert vector.shape == context.shape == (len(terms), 50)
    best = np.sort(np.linalg.eigvalsh(m) ** 2)[::-1][:50].sum()
    assert (m**2).sum() - ((m - vector @ context.T) ** 2).sum() >= 0.85 * best


@pytest.mark.parametrize("extra", [[], [["alone"]]])
def test_word_groups_end_apart(spark, tmp_path, extra):
    rng = np.random.default_rng(4)
    groups = [[f"{g}{i}" for i in range(12)] for g in "xy"]
    docs = [rng.choice(groups[i % 2], 20).tolist() for i in range(60)] + extra
    rows = run_cooccurrence_vectors(spark.createDataFrame([(d,) for d in docs], "terms array<string>"), str(tmp_path / "v")).collect()
    mean = {g: np.mean([r.vector for r in rows if r.term[0] == g], 0) for g in "xy"}
    unit = {g: v / np.linalg.norm(v) for g, v in mean.items()}
    assert abs(unit["x"] @ unit["y"]) < 0.3
    assert all(np.array(r.vector) @ unit[r.term[0]] > np.array(r.vector) @ unit["y" if r.term[0] == "x" else "x"]
               for r in rows if r.term != "alone")
    assert all(not any(r.vector + r.context) for r in rows if r.term == "alone")


def test_no_terms(spark, tmp_path):
    rows = run_cooccurrence_vectors(spark.createDataFrame([([],)], "terms array<string>"), str(tmp_path / "v"))
    assert rows.collect() == []


def test_too_many_terms_for_word2vec_fail_early(spark):
    docs = spark.createDataFrame([(["a", "b", "b"],)], "terms array<string>")
    with pytest.raises(ValueError, match="2 terms"):
        fit_word2vec(docs, size=50, max_values=99)
