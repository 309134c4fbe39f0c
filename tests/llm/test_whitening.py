"""Whitening against numpy's own eigenvectors and exact integers."""

import os

import numpy as np
import pytest

from reelsense.llm.feast import eigenvalues_above, largest_eigenpairs
from reelsense.llm.whitening import whiten, whitened_embeddings

VECTORS = "vec_id long, embedding array<double>, n string"


def expected(rows, k):
    """(vec_id, component): deviation, whitened up to its sign, explained."""
    grid = np.array([np.floor(1024 * np.array(v, float)).astype(np.int64) + 100_000 for _, v in rows])
    n, sums = len(grid), grid.sum(0)
    centred = grid - sums / n
    v = centred.T @ centred / n
    values, axes = np.linalg.eigh(v)
    out = {}
    for c in range(1, k + 1):
        for (i, _), x, row in zip(rows, centred @ axes[:, -c] / np.sqrt(values[-c]), grid.tolist(), strict=True):
            out[i, c] = (sum((n * a - int(s)) ** 2 for a, s in zip(row, sums, strict=True)), x, values[-c] / np.trace(v))
    return out


def check(got, want):
    assert {(r.vec_id, r.component) for r in got} == want.keys() and len(got) == len(want)
    sign = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        deviation, x, explained = want[r.vec_id, r.component]
        sign.setdefault(r.component, np.sign(x * r.whitened))
        assert int(r.deviation) == deviation
        assert r.whitened == pytest.approx(sign[r.component] * x, abs=1e-8)
        assert r.explained == pytest.approx(explained, rel=1e-9) and r.identity_error < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    usable = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    got = whitened_embeddings(spark, tables).collect()
    if len({i for i, _ in usable}) == len(usable):
        check(got, expected(usable, 8))
    else:
        assert len(got) == 8 * len(usable)


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    good = [(i, rng.normal(size=3).tolist()) for i in range(20)]
    bad = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [1.0, float("nan"), 2.0]), (94, [float("inf"), 1.0, 1.0]), (95, [1.0])]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in good + bad], VECTORS)
    check(whiten(rows).collect(), expected(good, 3))
    for few in ([], bad[:2], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whiten(spark.createDataFrame([(i, v, "") for i, v in few], VECTORS)).collect() == []
    # huge entries: the squares need more than 64 bits
    wide = [(i, [(1e6 + i) * 3.0**i, -1e6 * i * i]) for i in range(6)]
    check(whiten(spark.createDataFrame([(i, v, "") for i, v in wide], VECTORS)).collect(), expected(wide, 2))


@pytest.mark.parametrize("spectrum", [np.arange(40.0), np.ones(12), np.repeat([5.0, 4.0, 3.0, 1.0], [3, 4, 3, 20]),
                                      np.logspace(6, -6, 30), np.r_[np.zeros(10), 1.0, 2.0], np.ones(1)])
def test_eigenpairs(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(spectrum),) * 2))
    v = (q * spectrum) @ q.T
    v = (v + v.T) / 2
    want = np.sort(spectrum)[::-1][:8]
    want = want[want > 0]
    values, axes = largest_eigenpairs(v, 8)
    assert values == pytest.approx(want, rel=1e-9)
    assert np.abs(v @ axes - axes * values).max() < 1e-12 * spectrum.max()
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12
    for shift in (-1.0, 0.5, 1.5, 3.3, 1e9):
        assert eigenvalues_above(v, shift) == (spectrum > shift).sum()
