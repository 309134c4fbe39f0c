"""Term statistics and TF-IDF, in term-keyed and hashed-bucket form.

Term-keyed form: explode terms, count per (document, term), count documents
per term, and join. Document frequencies grow with the vocabulary: they are stored,
and every task holds them while their checked number is small, so the far more
numerous counts stay in place. Larger ones are joined by shuffle; only a stored side
lets adaptive execution split the very common terms, which it cannot do beside an
aggregate on the same key.

Bucket form: ``HashingTF`` (MurmurHash3 x86_32, seed 42, of the UTF-8 term,
modulo the width) gives each document's bucket counts without a shuffle; the
bucket document frequencies have at most ``num_features`` rows, a proven bound,
so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsense.operators.joins import broadcast_if_small
from reelsense.session import materialize, ship_by_value

ship_by_value()

DEFAULT_NUM_FEATURES = 262144


def idf_expr(n_docs, doc_freq) -> Column:
    """ln((N + 1) / (df + 1)), no minimum frequency."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    d = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    return F.log((n.cast("double") + 1.0) / (d.cast("double") + 1.0))


def row_count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery: evaluated once when the plan
    runs, instead of as a separate action while the plan is being built."""
    return df.select(F.count(F.lit(1))).scalar()


def _counted(keys: list[str], count: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.list_flatten(batch["_words"]).dictionary_encode("encode")
            width = max(1, len(words.dictionary))
            row = pc.list_parent_indices(batch["_words"]).to_numpy().astype(np.int64)
            pairs, n = np.unique(row * width + words.indices.to_numpy(), return_counts=True)
            row, word = pa.array(pairs // width), pa.array(pairs % width)
            yield pa.RecordBatch.from_arrays([*(batch[k].take(row) for k in keys), words.dictionary.take(word), pa.array(n)],
                                             names=[*keys, "term", count])
    return run


def exploded_counts(docs: DataFrame, keys: list[str], words: str, count: str) -> DataFrame:
    """(keys..., term, ``count``) of each distinct word of a row.

    Rows are counted batch by batch, so a task never holds the words of all its documents.
    """
    schema = T.StructType([*(docs.schema[k] for k in keys), T.StructField("term", T.StringType()), T.StructField(count, T.LongType())])
    return docs.select(*keys, F.col(words).alias("_words")).mapInArrow(_counted(keys, count), schema)


def term_counts(docs: DataFrame, key="path", terms: str = "terms", one_row: bool = False) -> DataFrame:
    """(key..., term, tf): occurrences of each distinct term per document.

    ``key`` may be a list: columns functionally dependent on the document (such
    as its label) ride along instead of being joined back later. With ``one_row``
    every document is known to stand on one row, which spares grouping the rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = exploded_counts(docs, keys, terms, "tf")
    return counts if one_row else counts.groupBy(*keys, "term").agg(F.sum("tf").alias("tf"))


def document_frequency(counts: DataFrame, n_docs) -> DataFrame:
    """(term, doc_freq, idf) from per-document term counts."""
    return (counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
            .withColumn("idf", idf_expr(n_docs, "doc_freq")))


def term_tfidf(counts: DataFrame, doc_freq: DataFrame) -> DataFrame:
    """Join counts with document frequencies: tfidf = tf * idf, no normalisation."""
    return (counts.join(broadcast_if_small(materialize(doc_freq)), "term")
            .withColumn("tfidf", F.col("tf") * F.col("idf")))


def hashing_tf(num_features: int = DEFAULT_NUM_FEATURES, input_col: str = "terms",
               output_col: str = "tf") -> HashingTF:
    return HashingTF(numFeatures=num_features, inputCol=input_col, outputCol=output_col)


def sparse_parts(vector_col: str):
    """(indices, values) of an ML vector column without densifying it."""
    u = F.unwrap_udt(vector_col)
    return u.getField("indices"), u.getField("values")


def bucket_counts(docs: DataFrame, key_cols, terms: str = "terms",
                  num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(key..., bucket, count) per document and hit bucket; colliding terms add up."""
    key_cols = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    hashed = hashing_tf(num_features, terms, "_tf").transform(docs.select(*key_cols, terms))
    idx, val = sparse_parts("_tf")
    return (hashed.select(*key_cols, F.explode(F.arrays_zip(idx.alias("b"), val.alias("c"))).alias("e"))
            .select(*key_cols, F.col("e.b").cast("int").alias("bucket"), F.col("e.c").cast("bigint").alias("count")))


def bucket_idf(counts: DataFrame, n_docs) -> DataFrame:
    """(bucket, df, idf): at most num_features rows."""
    return (counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", idf_expr(n_docs, "df")))


def bucket_weights(counts: DataFrame, idf: DataFrame, n_docs=None) -> DataFrame:
    """Join bucket counts with the (bounded, broadcast) bucket IDF; weight = count * idf.

    Buckets the IDF has never seen get ln(N + 1) when ``n_docs`` is given.
    """
    joined = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
    fallback = idf_expr(n_docs, F.lit(0)) if n_docs is not None else F.lit(None).cast("double")
    return (joined.withColumn("idf", F.coalesce("idf", fallback))
            .withColumn("weight", F.col("count") * F.col("idf")))
