"""Property checks over generated texts: counting laws and partition-independent splits."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelsense.functions.splits import split_bucket
from reelsense.functions.text import remove_stop_words, tokenize
from reelsense.operators import lexicon_boost as lb
from reelsense.operators import tfidf as tf
from reelsense.sources.lexicon import lexicon_table, parse_lexicon, with_repeats

WORDS = ["good", "bad", "not", "the", "film", "Plot", "great", "AWFUL", "a_b", "10", "café", "<br />", "<i>", ">"]
texts = st.lists(st.lists(st.sampled_from(WORDS + [" ", ",", "\n", "!!"]), max_size=30).map("".join),
                 min_size=1, max_size=6)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _python_tokens(text):
    return re.findall(r"[A-Za-z0-9_]+", re.sub(r"<[^<>]*>", " ", text.lower()))


@SETTINGS
@given(texts)
def test_bucket_counts_sum_to_term_counts(spark, docs):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(docs)], "path string, text string")
    df = df.withColumn("tokens", tokenize("text")).withColumn("terms", remove_stop_words("tokens"))
    got = {r["path"]: list(r["tokens"]) for r in df.collect()}
    assert got == {str(i): _python_tokens(t) for i, t in enumerate(docs)}
    sums = {r["path"]: r["s"] for r in tf.bucket_counts(df, "path").groupBy("path").agg(F.sum("count").alias("s")).collect()}
    for r in df.collect():
        assert sums.get(r["path"], 0) == len(r["terms"])


@SETTINGS
@given(texts)
def test_boosting_adds_repeats_once_per_distinct_term(spark, docs):
    lines = spark.createDataFrame([(1, "great,x,0.95"), (2, "film,x,0.66"), (3, "awful,x,-0.9")],
                                  "line_no long, line string")
    valid, _ = parse_lexicon(lines)
    lex = with_repeats(lexicon_table(valid, "term"))
    repeats = {"great": 32, "film": 2, "awful": 0}
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(docs)], "path string, text string")
    df = df.withColumn("tokens", tokenize("text"))
    totals = {r["path"]: r["s"] for r in lb.boosted_counts(df, lex, key_cols=("path",))
              .groupBy("path").agg(F.sum("count").alias("s")).collect()}
    for i, t in enumerate(docs):
        toks = _python_tokens(t)
        want = len(toks) + sum(repeats.get(w, 0) for w in set(toks))
        assert totals.get(str(i), 0) == want


@SETTINGS
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=40, unique=True), st.integers(1, 7))
def test_split_bucket_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    one = {r["key"]: r["b"] for r in df.coalesce(1).select("key", split_bucket("key").alias("b")).collect()}
    many = {r["key"]: r["b"] for r in df.repartition(parts).select("key", split_bucket("key").alias("b")).collect()}
    assert one == many and all(0 <= b < 100 for b in one.values())
