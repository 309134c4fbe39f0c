"""Similar documents against a comparison of all pairs."""

import os

import numpy as np
import pytest

from reelsense.operators import neighbours
from reelsense.plans.clustering import embed_with_vectors


@pytest.mark.parametrize("list_vectors,block", [(4000, 20_000), (60, 50), (60, 300)])
def test_recall(spark, data_root, monkeypatch, list_vectors, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    docs = embed_with_vectors(spark, os.path.join(data_root, "sf0.01")).select("path", "embedding").toPandas()
    found = neighbours.most_similar(spark.createDataFrame(docs), list_vectors=list_vectors).toPandas()
    vectors = np.stack(docs["embedding"])
    keep = np.linalg.norm(vectors, axis=1) > 0
    names, units = docs["path"][keep].to_numpy(), vectors[keep] / np.linalg.norm(vectors[keep], axis=1)[:, None]
    near = units @ units.T
    np.fill_diagonal(near, -2)
    tenth = dict(zip(names, np.sort(near, axis=1)[:, -10], strict=True))
    place = {n: i for i, n in enumerate(names)}
    exact = near[found["path"].map(place), found["neighbour"].map(place)]
    assert len(found) == 10 * len(names) and not found.duplicated(["path", "neighbour"]).any()
    assert np.allclose(found["similarity"], exact, atol=1e-9)
    assert np.mean(found["similarity"] >= found["path"].map(tenth) - 1e-9) >= 0.9
    ordered = found.sort_values(["path", "similarity", "neighbour"], ascending=[True, False, True])
    assert (ordered["rank"].to_numpy().reshape(-1, 10) == np.arange(1, 11)).all()


def test_vectors_travel_to_groups_of_lists():
    rng = np.random.default_rng(1)
    pivots = rng.normal(size=(100, 5))
    groups = neighbours._grouped(pivots / np.linalg.norm(pivots, axis=1)[:, None], 25)
    assert len(groups) == 100 and set(groups) == {0, 1, 2, 3}


def test_equal_vectors_and_few_documents(spark):
    rows = [(f"a{i:02}", [1.0, 2.0]) for i in range(30)] + [("b", [2.0, 1.0]), ("zero", [0.0, 0.0])]
    df = spark.createDataFrame(rows, "path string, embedding array<double>")
    found = neighbours.most_similar(df).toPandas()
    assert (found.groupby("path").size() == 10).all() and found["path"].nunique() == 31
    assert list(found[found["path"] == "a03"].sort_values("rank")["neighbour"])[:4] == ["a00", "a01", "a02", "a04"]
    few = neighbours.most_similar(df.where("path IN ('a01', 'b', 'zero')")).collect()
    assert sorted(tuple(r)[:3] for r in few) == [("a01", 1, "b"), ("b", 1, "a01")]
    assert neighbours.most_similar(df.limit(0)).count() == 0
