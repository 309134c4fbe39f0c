"""Matching multiword lexicon terms in running text.

A lexicon joins the words of a phrase by ``_``; in a review they stand apart. Every place
where a phrase's words follow each other is found by a join on the joined words, so
the work is spread over the tokens however long one document is. Only the places found
go on to a short scan per document that settles overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.operators.joins import broadcast_if_small


def lexicon_phrases(lexicon: DataFrame) -> DataFrame:
    """(phrase, words, polarity) of the terms (term, polarity) that hold two or more words.

    Words are the non-empty pieces between ``_``, joined by single spaces in ``phrase``;
    ``words`` is their number. Of terms with equal words the largest polarity counts. Terms
    with pieces that are no tokens can't occur and are left out.
    """
    pieces = F.filter(F.split("term", "_"), lambda w: w != "")
    return (lexicon.select(pieces.alias("pieces"), "polarity")
            .filter((F.size("pieces") > 1) & F.forall("pieces", lambda w: w.rlike("^[a-z0-9]+$")))
            .groupBy(F.array_join("pieces", " ").alias("phrase"), F.size("pieces").alias("words"))
            .agg(F.max("polarity").alias("polarity")))


def _first_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places to take: from left to right, the longest phrase at the first free token."""
    for b in batches:
        places = b["places"].flatten()
        starts, ends = (pc.struct_field(places, f).to_pylist() for f in ("start", "end"))
        edges = np.concatenate(([0], np.cumsum(pc.list_value_length(b["places"]).to_numpy(zero_copy_only=False)))).tolist()
        taken, owner = [], []
        for doc, (first, last) in enumerate(pairwise(edges)):
            free = 0
            for i in range(first, last):
                if starts[i] >= free:
                    taken.append(i)
                    owner.append(doc)
                    free = ends[i]
        rows, chosen = pa.array(owner, pa.int64()), places.take(pa.array(taken, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*(b[c].take(rows) for c in b.schema.names if c != "places"), pc.struct_field(chosen, "phrase"),
             pc.struct_field(chosen, "polarity")],
            names=[c for c in b.schema.names if c != "places"] + ["phrase", "polarity"])


def phrase_matches(docs: DataFrame, phrases: DataFrame, key_cols=("corpus", "path"), tokens: str = "tokens") -> DataFrame:
    """(key..., phrase, occurrences, polarity) for every phrase taken in a document.

    ``docs`` has one row per key. Matches never overlap: reading from the first token, the
    longest phrase that starts at a token is taken and reading goes on behind it.
    """
    keys = list(key_cols)
    lengths = [r.words for r in phrases.select("words").distinct().orderBy("words").collect()]
    if not lengths:
        phrases = phrases.limit(0)
    n = F.size(tokens)

    def runs(words: int):
        # sequence() counts down where its end lies before its start
        first = F.when(n >= words, F.sequence(F.lit(0), n - words)).otherwise(F.array().cast("array<int>"))
        return F.transform(first, lambda i: F.struct(
            i.alias("start"), (i + words).alias("end"), F.array_join(F.slice(tokens, i + 1, words), " ").alias("phrase")))

    table = broadcast_if_small(phrases.select("phrase", "words", "polarity"))
    found = docs.select(*keys, F.explode(F.concat(*map(runs, lengths or [2]))).alias("run")).select(*keys, "run.*")
    found = found.join(table, "phrase").filter(F.col("end") - F.col("start") == F.col("words"))
    place = F.struct("start", (-F.col("words")).alias("longest"), "end", "phrase", "polarity")
    placed = found.groupBy(*keys).agg(F.sort_array(F.collect_list(place)).alias("places"))
    columns = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return (placed.mapInArrow(_first_longest, f"{columns}, phrase string, polarity double")
            .groupBy(*keys, "phrase").agg(F.count(F.lit(1)).alias("occurrences"), F.first("polarity").alias("polarity")))
