"""The featurising pipeline as MLlib stages, so it saves and reloads with a model.

tokens (SQL expression) -> terms (stop words removed) -> bigrams -> hashed
term counts -> IDF weights. Every stage is a JVM transformer; fitting runs one
distributed document-frequency aggregation (a width-sized vector per task,
combined in a tree), and transforming is a map-only pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, NGram, SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame

from reelsense.functions.stopwords import ENGLISH_STOP_WORDS
from reelsense.functions.text import TAG_PATTERN, WORD_PATTERN
from reelsense.operators.tfidf import DEFAULT_NUM_FEATURES, hashing_tf, sparse_parts


def tokenizer_stage(text_col: str = "review") -> SQLTransformer:
    statement = (f"SELECT *, regexp_extract_all(regexp_replace(lower(coalesce({text_col}, '')), "
                 f"'{TAG_PATTERN}', ' '), '{WORD_PATTERN}', 0) AS tokens FROM __THIS__")
    return SQLTransformer(statement=statement)


def feature_stages(text_col: str = "review", num_features: int = DEFAULT_NUM_FEATURES,
                   with_ngrams: bool = True) -> list:
    stages = [tokenizer_stage(text_col),
              StopWordsRemover(inputCol="tokens", outputCol="terms",
                               stopWords=list(ENGLISH_STOP_WORDS), caseSensitive=True)]
    if with_ngrams:
        stages.append(NGram(n=2, inputCol="terms", outputCol="ngrams"))
    stages += [hashing_tf(num_features, "terms", "tf"), IDF(inputCol="tf", outputCol="features")]
    return stages


def fit_featurizer(df: DataFrame, text_col: str = "review", num_features: int = DEFAULT_NUM_FEATURES,
                   with_ngrams: bool = True) -> PipelineModel:
    return Pipeline(stages=feature_stages(text_col, num_features, with_ngrams)).fit(df)


def with_sparse_lists(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Add indices (ascending buckets) and weights from a sparse vector column."""
    idx, val = sparse_parts(vector_col)
    return df.withColumn("indices", idx).withColumn("weights", val)
