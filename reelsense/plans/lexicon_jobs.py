"""Lexicon jobs: parsing, repeats, matching, boosting and coverage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.text import is_stop_word, tokenize
from reelsense.operators import lexicon_boost as lb
from reelsense.operators import tfidf as tf
from reelsense.operators.joins import broadcast_if_small
from reelsense.plans.corpus import CORPUS_SQL, LEXICON_SQL, documents, labelled, lexicon, review_files
from reelsense.plans.text_stats import labelled_term_stats
from reelsense.session import file_system, qualified, ship_by_value, table_path, work_location
from reelsense.sources.lexicon import (lexicon_table as build_table, parse_lexicon, read_lexicon_lines,
                                       repeats_of, with_repeats)
from reelsense.sources.review_files import current_versions

ship_by_value()


def run_lexicon_table(spark: SparkSession, lexicon_path: str, output: str) -> DataFrame:
    """Parse lexicon lines; malformed lines (line_no, line, reason) go to
    ``output``/quarantine. A missing lexicon fails the job."""
    valid, bad = parse_lexicon(read_lexicon_lines(spark, lexicon_path))
    bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return with_repeats(build_table(valid, "term"))


def lexicon_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One polarity per case-folded term; the last valid definition wins."""
    table = run_lexicon_table(spark, table_path(tables_dir, "lexicon_lines"), work_location(spark, "lexicon"))
    return table.select("term", "polarity", "line_no")


def lexicon_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, bad = parse_lexicon(read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines")))
    return bad


def polarity_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra copies boosting appends per term: 0, 2, 4, 8, 16 or 32 by polarity."""
    return lexicon(spark, tables_dir).select("term", "polarity", "repeats")


def lexicon_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the distinct tokens that are lexicon terms, with occurrences and repeats."""
    docs = documents(spark, tables_dir)
    return lb.lexicon_match(docs, lexicon(spark, tables_dir)).select(
        "corpus", "path", "term", "occurrences", "polarity", "repeats")


def lexicon_boost_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and distinct token: occurrences plus the term's boost repeats."""
    return lb.boosted_counts(documents(spark, tables_dir), lexicon(spark, tables_dir), one_row=True)


def boosted_term_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of labelled terms after boosting. Boosting only raises counts of
    terms already present, so the unboosted document frequencies still hold."""
    docs, _, df, _ = labelled_term_stats(spark, tables_dir)
    boosted = lb.boosted_counts(docs, lexicon(spark, tables_dir), key_cols=("path",), one_row=True)
    terms = boosted.where(~is_stop_word("term"))
    return (tf.term_tfidf(terms.withColumnRenamed("count", "tf"), df.select("term", "idf"))
            .select("path", "term", "tf", "tfidf"))


def boosted_reviews(reviews: DataFrame, lex: DataFrame) -> DataFrame:
    """The reviews with their strong lexicon terms appended to the text."""
    suffix = lb.boost_suffix(reviews.select("path", tokenize("review").alias("tokens")), lex)
    return (reviews.join(suffix, "path", "left")
            .withColumn("review", F.concat_ws(" ", "review", "suffix")).drop("suffix"))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: documents, documents the lexicon touches, matched and added tokens.

    One pass: tokens are exploded with a placeholder row for token-free
    documents, matched against the broadcast lexicon, summed per document, then
    per corpus.
    """
    docs = documents(spark, tables_dir).select("corpus", "path", "tokens")
    lex = broadcast_if_small(lexicon(spark, tables_dir).select("term", "repeats"))
    occ = (docs.select("corpus", "path", F.explode_outer("tokens").alias("term"))
           .join(lex, "term", "left")
           # Unmatched tokens fold into one null-term group per document map-side.
           .withColumn("term", F.when(F.col("repeats").isNotNull(), F.col("term")))
           .groupBy("corpus", "path", "term")
           .agg(F.count("repeats").alias("occ"), F.first("repeats").alias("repeats")))
    per_doc = occ.groupBy("corpus", "path").agg(
        F.sum("occ").alias("m"), F.sum(F.when(F.col("occ") > 0, F.col("repeats"))).alias("a"))
    per_corpus = per_doc.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("m") > 0).alias("matched_documents"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("matched_tokens"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("added_tokens"))
    corpora = spark.createDataFrame([("labelled",), ("unlabelled",)], "corpus string")
    out = corpora.join(per_corpus, "corpus", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "corpus",
        F.coalesce("documents", z).alias("documents"),
        F.coalesce("matched_documents", z).alias("matched_documents"),
        F.coalesce("matched_tokens", z).alias("matched_tokens"),
        F.coalesce("added_tokens", z).alias("added_tokens"),
        F.when(F.col("documents") > 0, F.col("matched_documents") / F.col("documents")).alias("coverage"))


def dominant_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-topic mixture per labelled review from lexicon polarity (positive vs
    negative token shares) mapped to its dominant topic; a tie gives topic 1.
    One pass over the documents; token-free documents keep a placeholder row."""
    docs = labelled(spark, tables_dir).select("path", "tokens")
    lex = broadcast_if_small(lexicon(spark, tables_dir).select("term", "polarity"))
    pq = (docs.select("path", F.explode_outer("tokens").alias("term")).join(lex, "term", "left")
          .groupBy("path").agg(F.count_if(F.col("polarity") > 0).alias("p"),
                               F.count_if(F.col("polarity") < 0).alias("q")))
    p, q = F.col("p").cast("double"), F.col("q").cast("double")
    share0 = F.when(p + q > 0, p / (p + q)).otherwise(F.lit(0.5))
    share1 = F.when(p + q > 0, q / (p + q)).otherwise(F.lit(0.5))
    return pq.select("path", share0.alias("share0"), share1.alias("share1"),
                     F.when(share0 > share1, 0).otherwise(1).cast("int").alias("topic"))


BOOST_FILE_PATH = r"^(train|test)/.*\.txt$"


def boost_candidates(files: DataFrame) -> DataFrame:
    """Current files with a body under train/ or test/ ending in '.txt'."""
    cur = current_versions(files.where(F.col("path").rlike(BOOST_FILE_PATH)), payload=("body",))
    return cur.where(F.col("body").isNotNull()).select("path", "body")


def boosted_files(files: DataFrame, lex: DataFrame) -> DataFrame:
    """(path, boosted) for every candidate file."""
    cand = boost_candidates(files).withColumn("tokens", tokenize("body"))
    return lb.boost_text(cand, lex, key="path", text="body")


def write_text_files(rows, root):
    """Write each (path, text) row as the file root/path (run inside executors)."""
    import pandas as pd

    fs, base = file_system(root)
    for batch in rows:
        out = []
        for path, text in zip(batch["path"], batch["text"]):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"refusing to write outside the output root: {path!r}")
            target = f"{base.rstrip('/')}/{path}"
            fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
            data = text.encode("utf-8")
            with fs.open_output_stream(target) as f:
                f.write(data)
            out.append((path, len(data)))
        yield pd.DataFrame(out, columns=["path", "bytes"]).astype({"bytes": "int64"})


def run_lexicon_boost_files(spark: SparkSession, review_files_path: str, lexicon_path: str,
                            output_root: str) -> DataFrame:
    """Write boosted copies of the review files under ``output_root`` with the same
    relative paths. The source files are never modified, so a rerun rewrites the
    same bytes instead of boosting twice. Returns (path, boosted)."""
    files = spark.read.parquet(review_files_path)
    valid, _ = parse_lexicon(read_lexicon_lines(spark, lexicon_path))
    lex = with_repeats(build_table(valid, "term"))
    boosted = boosted_files(files, lex)
    root = qualified(spark, output_root)
    written = boosted.withColumnRenamed("boosted", "text").mapInPandas(lambda it: write_text_files(it, root), "path string, bytes long")
    written.write.mode("overwrite").parquet(os.path.join(output_root, "_manifest"))
    return boosted


def lexicon_boost_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted review texts: body, then the strong lexicon terms repeated."""
    out = work_location(spark, "lexicon_boost_files")
    return run_lexicon_boost_files(spark, table_path(tables_dir, "review_files"),
                                   table_path(tables_dir, "lexicon_lines"), out)


def lexicon_boost_last_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal boost: only the last line of each file, case-sensitive terms
    (field 1 untrimmed), signed polarity. One row per file and boosted word."""
    files = boost_candidates(review_files(spark, tables_dir))
    valid, _ = parse_lexicon(read_lexicon_lines(spark, table_path(tables_dir, "lexicon_lines")))
    lex = build_table(valid, "raw_term").withColumn("repeats", repeats_of("polarity_text"))
    strong = broadcast_if_small(lex.where(F.col("repeats") > 0).select("term", "repeats"))
    words = files.select("path", F.explode(lb.literal_words(lb.last_line("body"))).alias("term"))
    return words.join(strong, "term").select("path", "term", "repeats")


# DuckDB statements stating the results of the jobs above, used by the tests.
LEXICON_TABLE_SQL = CORPUS_SQL + LEXICON_SQL + " SELECT term, polarity, line_no FROM lexr"

POLARITY_REPEATS_SQL = CORPUS_SQL + LEXICON_SQL + " SELECT term, polarity, repeats FROM lexr"

_OCC = """
, occ AS (
  SELECT corpus, path, term, count(*) AS occurrences
  FROM (SELECT corpus, path, unnest(tokens) AS term FROM docs) GROUP BY corpus, path, term
)"""

LEXICON_MATCH_SQL = CORPUS_SQL + LEXICON_SQL + _OCC + """
SELECT occ.corpus, occ.path, occ.term, occ.occurrences, lexr.polarity, lexr.repeats
FROM occ JOIN lexr USING (term)"""

LEXICON_BOOST_TEXT_SQL = CORPUS_SQL + LEXICON_SQL + _OCC + """
SELECT occ.corpus, occ.path, occ.term, CAST(occ.occurrences + coalesce(lexr.repeats, 0) AS BIGINT) AS count
FROM occ LEFT JOIN lexr USING (term)"""

BOOSTED_TERM_TFIDF_SQL = CORPUS_SQL + LEXICON_SQL + _OCC + """
SELECT occ.path, occ.term, CAST(occ.occurrences + coalesce(lexr.repeats, 0) AS BIGINT) AS tf,
       (occ.occurrences + coalesce(lexr.repeats, 0)) * dfreq.idf AS tfidf
FROM occ LEFT JOIN lexr USING (term) JOIN dfreq USING (term)
WHERE occ.corpus = 'labelled'"""

LEXICON_COVERAGE_SQL = CORPUS_SQL + LEXICON_SQL + _OCC + """
, m AS (
  SELECT corpus, path, sum(occurrences) AS mt, sum(repeats) AS added FROM occ JOIN lexr USING (term)
  GROUP BY corpus, path
), c AS (SELECT * FROM (VALUES ('labelled'), ('unlabelled')) t(corpus))
SELECT c.corpus,
       (SELECT count(*) FROM docs d WHERE d.corpus = c.corpus) AS documents,
       (SELECT count(*) FROM m WHERE m.corpus = c.corpus) AS matched_documents,
       CAST(coalesce((SELECT sum(mt) FROM m WHERE m.corpus = c.corpus), 0) AS BIGINT) AS matched_tokens,
       CAST(coalesce((SELECT sum(added) FROM m WHERE m.corpus = c.corpus), 0) AS BIGINT) AS added_tokens,
       CASE WHEN (SELECT count(*) FROM docs d WHERE d.corpus = c.corpus) > 0
            THEN (SELECT count(*) FROM m WHERE m.corpus = c.corpus) * 1.0
                 / (SELECT count(*) FROM docs d WHERE d.corpus = c.corpus) END AS coverage
FROM c"""

DOMINANT_TOPIC_SQL = CORPUS_SQL + LEXICON_SQL + """
, pq AS (
  SELECT path, count(*) FILTER (WHERE polarity > 0) AS p, count(*) FILTER (WHERE polarity < 0) AS q
  FROM (SELECT path, unnest(tokens) AS term FROM labdocs) JOIN lexr USING (term) GROUP BY path
), s AS (
  SELECT d.path, coalesce(p, 0) AS p, coalesce(q, 0) AS q FROM labdocs d LEFT JOIN pq USING (path)
), sh AS (
  SELECT path, CASE WHEN p + q > 0 THEN p * 1.0 / (p + q) ELSE 0.5 END AS share0,
               CASE WHEN p + q > 0 THEN q * 1.0 / (p + q) ELSE 0.5 END AS share1 FROM s
)
SELECT path, share0, share1, CAST(CASE WHEN share0 > share1 THEN 0 ELSE 1 END AS INTEGER) AS topic FROM sh"""

_BOOST_FILES = """
, bf AS (SELECT path, body FROM cur WHERE body IS NOT NULL AND regexp_matches(path, '^(train|test)/.*\\.txt$'))
"""

LEXICON_BOOST_FILES_SQL = CORPUS_SQL + LEXICON_SQL + _BOOST_FILES + """
, toks AS (
  SELECT DISTINCT path, t AS term FROM (
    SELECT path, unnest(regexp_extract_all(regexp_replace(lower(body), '<[^<>]*>', ' ', 'g'), '[A-Za-z0-9_]+')) AS t
    FROM bf)
), strong AS (
  SELECT path, string_agg(array_to_string(list_transform(range(repeats), lambda i: term), ' '), ' ' ORDER BY term)
         AS suffix
  FROM toks JOIN lexr USING (term) WHERE repeats > 0 GROUP BY path
)
SELECT bf.path, CASE WHEN strong.suffix IS NULL THEN bf.body ELSE bf.body || ' ' || strong.suffix END AS boosted
FROM bf LEFT JOIN strong USING (path)"""

LEXICON_BOOST_LAST_LINE_SQL = CORPUS_SQL + LEXICON_SQL + _BOOST_FILES + r"""
, lastline AS (
  SELECT path, regexp_extract(regexp_replace(body, '(\r\n|\r|\n)$', ''), '([^\r\n]*)$', 1) AS line FROM bf
), words AS (
  SELECT DISTINCT path, w AS term FROM (
    SELECT path, unnest(regexp_split_to_array(line, '(<[^\n\r\x{85}\x{2028}\x{2029}]+>|[^A-Za-z0-9_])+')) AS w
    FROM lastline) WHERE w <> ''
), rawlex AS (
  SELECT raw_term AS term, arg_max(ptxt, line_no) AS ptxt FROM lexvalid GROUP BY raw_term
), rawr AS (
  SELECT term, CAST(CASE WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.65 THEN 0
                         WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.70 THEN 2
                         WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.80 THEN 4
                         WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.85 THEN 8
                         WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.90 THEN 16 ELSE 32 END AS INTEGER) AS repeats
  FROM rawlex
)
SELECT words.path, words.term, rawr.repeats FROM words JOIN rawr USING (term) WHERE rawr.repeats > 0"""
