"""The most similar documents of every document, by the cosine of their vectors.

Equal vectors are searched once, whatever number of documents has them. The distinct
vectors are dealt into lists: each goes to the nearest of some pivot vectors. A vector is
then compared with the lists whose pivots are nearest to it. How many lists that takes is
measured, not guessed: the true neighbours of a sample are found by comparing the sample
with all vectors.

Lists whose pivots are near each other form a group. A vector travels once to each group
that holds one of its lists, not once to each list, and brings back its best few of the
whole group. Large and much visited groups are cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsense.session import materialize, ship_by_value

ship_by_value()

LIST_VECTORS = 4000  # average length of a list
MAX_LISTS = 65_536  # pivots are held by every task
SAMPLE = 256  # vectors whose true neighbours are found to choose the number of lists
RECALL = 0.97  # share of the sample's neighbours that the chosen lists must hold
BLOCK_VECTORS = 100_000  # of one side of a comparison, and average size of a group of lists
DIGITS = 12


def _distinct_vectors(docs: DataFrame, key: str, vec: str, k: int) -> tuple[DataFrame, DataFrame]:
    """(key, unit) of the documents with a direction, and (id, unit, members) of the distinct
    unit vectors with their first k + 1 documents."""
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform(vec, lambda x: F.round(x / F.col("_norm"), DIGITS) + 0.0)
    rows = materialize(docs.withColumn("_norm", norm).where("_norm > 0").select(F.col(key).alias("key"), unit.alias("unit")))
    place = F.row_number().over(Window.partitionBy("unit").orderBy("key"))
    members = (rows.withColumn("_place", place).where(F.col("_place") <= k + 1)
               .groupBy("unit").agg(F.sort_array(F.collect_list("key")).alias("members")))
    return rows, materialize(members.select(F.col("members")[0].alias("id"), "unit", "members"))


def _chosen(vectors: DataFrame, seed: int, n: int) -> tuple[list[str], np.ndarray]:
    """``n`` vectors in the order of a hash, the same in every run."""
    rows = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(n).select("id", "unit").collect()
    return [r["id"] for r in rows], np.array([r["unit"] for r in rows])


def _nearest_lists(pivots: np.ndarray, probes: int, sizes: np.ndarray | None, k: int):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):  # bounds the table of vectors by pivots
                part = batch.iloc[start:start + 256]
                order = np.argsort(-(np.stack(part["unit"]) @ pivots.T), axis=1, kind="stable").astype(np.int32)
                # short lists: go on until k others are among them
                wanted = probes + np.zeros(len(part), int) if sizes is None else np.maximum(
                    probes, 1 + (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1))
                yield part.assign(lists=[row[:n] for row, n in zip(order, wanted, strict=True)])
    return place


def _placed(vectors: DataFrame, pivots: np.ndarray, probes: int, sizes: np.ndarray | None = None, k: int = 0) -> DataFrame:
    """(id, unit, lists): at least the ``probes`` nearest lists, the vector's own first."""
    return vectors.select("id", "unit").mapInPandas(_nearest_lists(pivots, probes, sizes, k),
                                                    "id string, unit array<double>, lists array<int>")


def _best(found: DataFrame, k: int) -> DataFrame:
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.col("similarity").desc(), "other"))
    return found.withColumn("_r", best).where(F.col("_r") <= k).drop("_r")


def _top_pairs(ids, queries: np.ndarray, others, items: np.ndarray, k: int) -> pd.DataFrame:
    """For each query its ``k`` nearest items other than itself: (id, other, similarity, item)."""
    ids, others = np.asarray(ids, object), np.asarray(others, object)
    found = []
    for start in range(0, len(ids), 512):
        near = np.round(queries[start:start + 512] @ items.T, DIGITS)
        near[ids[start:start + 512, None] == others[None, :]] = -np.inf
        top = np.argpartition(-near, min(k, len(others)) - 1, axis=1)[:, :k]
        row = np.repeat(np.arange(len(top)), top.shape[1])
        kept = np.isfinite(near[row, top.ravel()])
        row, item = row[kept], top.ravel()[kept]
        found.append((start + row, item, near[row, item]))
    query, item, similarity = (np.concatenate(part) for part in zip(*found, strict=True))
    if not len(query):
        return pd.DataFrame()  # Spark takes no empty column of strings from pandas
    return pd.DataFrame({"id": ids[query], "other": others[item], "similarity": similarity, "item": item})


def lists_to_search(homes: DataFrame, pivots: np.ndarray, k: int, recall: float = RECALL) -> int:
    """The smallest number of nearest lists that hold the wanted share of true neighbours.

    ``homes`` holds each vector with its own list.
    """
    if len(pivots) <= 1:
        return 1
    ids, sample = _chosen(homes, 2, SAMPLE)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _top_pairs(ids, sample, batch["id"], np.stack(batch["unit"]), k)
            own = np.array([lists[0] for lists in batch["lists"]])
            if len(found):
                yield found.assign(list=own[found["item"]]).drop(columns="item")

    pairs = homes.mapInPandas(compare, "id string, other string, similarity double, list int")
    rank = np.argsort(np.argsort(-(sample @ pivots.T), axis=1, kind="stable"), axis=1)
    row = {name: i for i, name in enumerate(ids)}
    needed = sorted(rank[row[r["id"]], r["list"]] + 1 for r in _best(pairs, k).select("id", "list").collect())
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if needed else 1


def _grouped(pivots: np.ndarray, size: int) -> np.ndarray:
    """The group of each list, ``size`` lists on average: that of the nearest of the first pivots."""
    return np.argmax(pivots @ pivots[:-(-len(pivots) // size)].T, axis=1) if len(pivots) else np.zeros(0, int)


def _with_groups(groups: np.ndarray):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(groups=[groups[lists].astype(np.int32) for lists in batch["lists"]])
    return add


def _best_of_lists(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query its ``k`` nearest others in the lists that it visits: (id, other, similarity)."""
    if queries.empty or others.empty:
        return pd.DataFrame()
    names = pd.factorize(pd.concat([queries["query"], others["id"]]))[0]
    mine, theirs = names[:len(queries)], names[len(queries):]
    points, items, own = np.stack(queries["point"]), np.stack(others["unit"]), others["list"].to_numpy()
    row, wanted = np.repeat(np.arange(len(queries)), queries["lists"].map(len)), np.concatenate(queries["lists"].to_list())
    best, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), int)
    for number in np.unique(own):
        at, visitors = np.flatnonzero(own == number), row[wanted == number]
        listed = items[at].T
        for start in range(0, len(visitors), 512):
            q = visitors[start:start + 512]
            near = points[q] @ listed
            near[mine[q][:, None] == theirs[at]] = -np.inf
            top = np.argpartition(-near, min(k, len(at)) - 1, axis=1)[:, :k]
            near, item = np.hstack([best[q], np.take_along_axis(near, top, 1)]), np.hstack([found[q], at[top]])
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(near, top, 1), np.take_along_axis(item, top, 1)
    q, place = np.nonzero(np.isfinite(best))
    if not len(q):
        return pd.DataFrame()  # Spark takes no empty column of strings from pandas
    return pd.DataFrame({"id": queries["query"].to_numpy()[q], "other": others["id"].to_numpy()[found[q, place]],
                         "similarity": np.round(best[q, place], DIGITS)})


def _search(vectors: DataFrame, k: int, list_vectors: int, recall: float) -> DataFrame:
    """(id, other, similarity): the ``k`` nearest other vectors of each vector."""
    lists = min(MAX_LISTS, max(1, round(vectors.count() / list_vectors)))
    _, pivots = _chosen(vectors, 1, lists)
    homes = materialize(_placed(vectors, pivots, 1))
    sizes = np.zeros(lists, int)
    for row in homes.groupBy(F.col("lists")[0].alias("list")).count().collect():  # at most MAX_LISTS rows
        sizes[row["list"]] = row["count"]
    groups = _grouped(pivots, max(1, BLOCK_VECTORS // list_vectors))
    placed = materialize(_placed(vectors, pivots, lists_to_search(homes, pivots, k, recall), sizes, k)
                         .mapInPandas(_with_groups(groups), "id string, unit array<double>, lists array<int>, groups array<int>"))
    items = placed.select("id", "unit", F.col("lists")[0].alias("list"), F.col("groups")[0].alias("group"))
    visits = (placed.withColumn("group", F.explode(F.array_distinct("groups")))
              .select("id", "unit", F.filter("lists", lambda _, i: F.col("groups")[i] == F.col("group")).alias("list"), "group"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias(name))

    # at most MAX_LISTS rows
    cuts = F.broadcast(materialize(blocks(items, "item_blocks").join(blocks(visits, "visit_blocks"), "group")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """A row goes to one block of its own side, which meets every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        part = F.pmod(F.xxhash64("id"), own).cast("int")  # both sides need keys of one type to meet
        return rows.join(cuts, "group").select("id", "unit", "list", "group", part.alias(own), every)

    cell = ["group", "item_blocks", "visit_blocks"]
    queries = dealt(visits, "visit_blocks", "item_blocks").withColumnsRenamed({"id": "query", "unit": "point", "list": "lists"})
    found = (queries.groupBy(*cell)
             .cogroup(dealt(items, "item_blocks", "visit_blocks").groupBy(*cell))
             .applyInPandas(lambda visitors, others: _best_of_lists(visitors, others, k), "id string, other string, similarity double"))
    return _best(found, k)


def most_similar(docs: DataFrame, key: str = "path", vec: str = "embedding", k: int = 10,
                 list_vectors: int = LIST_VECTORS, recall: float = RECALL) -> DataFrame:
    """(key, rank, neighbour, similarity): the ``k`` most similar other documents of each.

    ``key`` is a unique string. Documents without a direction (all zeros) take no part. A
    document has fewer neighbours only where fewer others exist.
    """
    rows, vectors = _distinct_vectors(docs, key, vec, k)
    near = _search(vectors, k, list_vectors, recall)
    members = vectors.select(F.col("id").alias("other"), "members")
    same = vectors.select("id", F.lit(1.0).alias("similarity"), F.explode("members").alias("other"))
    found = near.join(members, "other").select("id", "similarity", F.explode("members").alias("other")).unionByName(same)
    entry = F.struct((-F.col("similarity")).alias("far"), F.col("other").alias("neighbour"))
    best = _best(found, k + 1).groupBy("id").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    # stored, so that adaptive execution can split a vector that very many documents have
    lists = materialize(vectors.select("id", "unit").join(best, "id").drop("id"))
    others = F.slice(F.filter("found", lambda x: x["neighbour"] != F.col("key")), 1, k)
    return (rows.join(lists, "unit").select("key", F.posexplode(others).alias("place", "x"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("rank"), F.col("x.neighbour").alias("neighbour"),
                    (-F.col("x.far")).alias("similarity")))
