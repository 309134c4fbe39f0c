"""Hand-computed cases for tokens, terms, bigrams, lexicon parsing and boosting."""

import math
import time

from pyspark.sql import functions as F

from reelsense.functions.text import bigrams, remove_stop_words, tokenize
from reelsense.operators import lexicon_boost as lb
from reelsense.operators import tfidf as tf
from reelsense.sources.lexicon import lexicon_table, parse_lexicon, repeats_of, with_repeats


def _tokens(spark, texts, markup="tag"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = df.select("i", tokenize("text", markup).alias("tokens"))
    out = out.withColumn("terms", remove_stop_words("tokens")).withColumn("ngrams", bigrams("terms"))
    return {r["i"]: r for r in out.collect()}


def test_tag_and_greedy_markup(spark):
    texts = ["Good<br />lost words<br />END", "Good<br />\nkept<br />end", "a<b\r>c<d>e"]
    tag = _tokens(spark, texts, "tag")
    greedy = _tokens(spark, texts, "greedy")
    assert tag[0]["tokens"] == ["good", "lost", "words", "end"]
    assert greedy[0]["tokens"] == ["good", "end"]
    assert tag[1]["tokens"] == greedy[1]["tokens"] == ["good", "kept", "end"]
    # A carriage return ends a line for the greedy rule, so the span stops there.
    assert greedy[2]["tokens"] == ["a", "b", "c", "e"]


def test_words_terms_and_bigrams(spark):
    rows = _tokens(spark, ["Don't stop, 10/10 a_b", "Café naïve", "It was NOT good.", "", "?!", None])
    assert rows[0]["tokens"] == ["don", "t", "stop", "10", "10", "a_b"]
    assert rows[0]["terms"] == ["stop", "10", "10", "a_b"]
    assert rows[1]["tokens"] == ["caf", "na", "ve"]
    assert rows[2]["terms"] == ["not", "good"]
    assert rows[2]["ngrams"] == ["not good"]
    for i in (3, 4, 5):
        assert rows[i]["tokens"] == [] and rows[i]["terms"] == [] and rows[i]["ngrams"] == []


def _lexicon(spark, lines):
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")
    valid, bad = parse_lexicon(df)
    return with_repeats(lexicon_table(valid, "term")), bad, valid


def test_lexicon_last_definition_wins_and_quarantine(spark):
    lex, bad, _ = _lexicon(spark, ["fine,x,0.1", "great,x,0.75", "awful,x,-0.95", "fine,x,0.66",
                                   "   ", "two,fields", ",x,0.5", "odd,x,n/a", "sci,x,1e-3", " Big_Word ,x, 0.9 ,extra"])
    table = {r["term"]: r for r in lex.collect()}
    assert table["fine"]["polarity"] == 0.66 and table["fine"]["line_no"] == 4
    assert table["big_word"]["repeats"] == 32
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {6: "too_few_fields", 7: "empty_term", 8: "bad_polarity", 9: "bad_polarity"}


def test_repeat_steps(spark):
    cases = {"-0.95": 0, "0.649": 0, "0.65": 2, "0.699": 2, "0.70": 4, "0.799": 4, "0.80": 8,
             "0.85": 16, "0.899": 16, "0.90": 32, "1": 32}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["r"] for r in df.select("p", repeats_of("p").alias("r")).collect()}
    assert got == cases


def test_boosted_counts_are_additive(spark):
    lex, _, _ = _lexicon(spark, ["fine,x,0.1", "great,x,0.75", "awful,x,-0.95", "fine,x,0.66"])
    docs = spark.createDataFrame([("a", "fine fine."), ("b", "Great plot."), ("c", "great.\nfine."),
                                  ("d", "awful.")], "path string, text string")
    docs = docs.withColumn("tokens", tokenize("text"))
    counts = {(r["path"], r["term"]): r["count"]
              for r in lb.boosted_counts(docs, lex, key_cols=("path",)).collect()}
    assert counts[("a", "fine")] == 4
    assert counts[("b", "great")] == 5
    assert counts[("c", "great")] == 5 and counts[("c", "fine")] == 3
    assert counts[("d", "awful")] == 1


def test_boost_text_appends_sorted_terms(spark):
    lex, _, _ = _lexicon(spark, ["zeta,x,0.7", "alpha,x,0.65", "meh,x,0.1"])
    docs = spark.createDataFrame([("a", "Zeta and alpha, alpha meh"), ("b", "nothing here")],
                                 "path string, body string").withColumn("tokens", tokenize("body"))
    out = {r["path"]: r["boosted"] for r in lb.boost_text(docs, lex).collect()}
    assert out["a"] == "Zeta and alpha, alpha meh alpha alpha zeta zeta zeta zeta"
    assert out["b"] == "nothing here"


def test_last_line_literal_boost(spark):
    df = spark.createDataFrame([("a", "x\nGreat <b>fine</b> film\n"), ("b", "x\n\n"), ("c", "one\r\ntwo")],
                               "path string, body string")
    rows = {r["path"]: r for r in df.select("path", lb.last_line("body").alias("l"),
                                            lb.literal_words(lb.last_line("body")).alias("w")).collect()}
    assert rows["a"]["l"] == "Great <b>fine</b> film"
    assert sorted(rows["a"]["w"]) == ["Great", "film"]
    assert rows["b"]["l"] == ""
    assert rows["c"]["l"] == "two"


def test_term_tfidf_hand_case(spark):
    docs = spark.createDataFrame([("d1", ["good", "good", "movie"]), ("d2", ["bad", "movie"]), ("d3", ["movie"])],
                                 "path string, terms array<string>")
    counts = tf.term_counts(docs)
    df = tf.document_frequency(counts, tf.row_count(docs))
    idf = {r["term"]: r["idf"] for r in df.collect()}
    assert idf["movie"] == 0.0 and math.isclose(idf["good"], math.log(2)) and math.isclose(idf["bad"], math.log(2))
    w = {(r["path"], r["term"]): r["tfidf"] for r in tf.term_tfidf(counts, df).collect()}
    assert round(w[("d1", "good")], 6) == 1.386294
    buckets = {tuple(r) for r in tf.bucket_counts(docs, "path").select("path", "bucket", "count").collect()}
    assert ("d1", 113432, 2) in buckets and ("d2", 145380, 1) in buckets and ("d3", 210223, 1) in buckets


def test_bucket_counts_sum_to_term_count(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "x", "z"]), ("b", []), ("c", ["w"] * 7)],
                                 "path string, terms array<string>")
    sums = {r["path"]: r["s"] for r in tf.bucket_counts(docs, "path").groupBy("path")
            .agg(F.sum("count").alias("s")).collect()}
    assert sums == {"a": 4, "c": 7}


def test_long_separator_runs_do_not_overflow(spark):
    text = "good" + "!" * 200_000 + " <b>" + "x" * 1000 + "</b> end"
    df = spark.createDataFrame([(text,)], "body string")
    row = df.select(tokenize("body").alias("t"), lb.literal_words(lb.last_line("body")).alias("w")).first()
    assert row["t"] == ["good", "x" * 1000, "end"]
    assert sorted(row["w"]) == ["end", "good"]


def test_last_line_of_a_long_text_is_quick(spark):
    df = spark.createDataFrame([("a" * 1_000_000 + "\nlast",), ("x\r\ny\r",), ("x\n\n",), ("",)], "body string")
    begin = time.monotonic()
    assert [r.l for r in df.select(lb.last_line("body").alias("l")).collect()] == ["last", "y", "", ""]
    assert time.monotonic() - begin < 10
