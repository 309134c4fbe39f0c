"""Loading the corpora from a folder of tables, with tokens and terms attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.stopwords import ENGLISH_STOP_WORDS
from reelsense.functions.text import bigrams, remove_stop_words, tokenize
from reelsense.session import table_path
from reelsense.sources import review_files as rf
from reelsense.sources.lexicon import lexicon_table, parse_lexicon, read_lexicon_lines, with_repeats


def review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.read_review_files(spark, table_path(tables_dir, "review_files"))


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rf.current_versions(review_files(spark, tables_dir))


def with_text_features(df: DataFrame, text: str = "text", markup: str = "tag") -> DataFrame:
    """Attach tokens (lower-case words) and terms (tokens without stop words)."""
    return (df.withColumn("tokens", tokenize(text, markup))
            .withColumn("terms", remove_stop_words("tokens")))


def documents(spark: SparkSession, tables_dir: str, markup: str = "tag", paths: str = rf.CORPUS_PATH) -> DataFrame:
    """Both corpora: corpus, path, id, stars, label, text, tokens, terms.

    Only files whose path matches ``paths`` are read further than their path.
    """
    files = review_files(spark, tables_dir).where(F.col("path").rlike(paths))
    return with_text_features(rf.documents(rf.current_versions(files)), "text", markup)


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir, paths=rf.LABELLED_PATH)


def unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir, paths=rf.UNLABELLED_PATH)


def with_bigrams(df: DataFrame) -> DataFrame:
    return df.withColumn("ngrams", bigrams("terms"))


def lexicon_at(spark: SparkSession, path: str) -> DataFrame:
    """(term, polarity, line_no, polarity_text, repeats): one row per case-folded term."""
    valid, _ = parse_lexicon(read_lexicon_lines(spark, path))
    return with_repeats(lexicon_table(valid, "term"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_at(spark, table_path(tables_dir, "lexicon_lines"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


# DuckDB statement prefix stating the corpora in SQL, used as the reference for
# tests: current versions, both corpora, tokens and terms.
CORPUS_SQL = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM review_files) WHERE rn = 1
), named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS name FROM cur
), lab AS (
  SELECT path, split_part(name, '_', 1) AS id,
         split_part(split_part(name, '_', 2), '.', 1) AS stars,
         CAST(CASE WHEN split_part(path, '/', 2) = 'pos' THEN 1 ELSE 0 END AS BIGINT) AS label,
         body AS review
  FROM named
  WHERE regexp_matches(path, '^train/(pos|neg)/[^/]+$') AND body IS NOT NULL AND contains(name, '_')
), unl AS (
  SELECT path, regexp_extract(name, '^[^_.]*') AS id, body AS review
  FROM named WHERE regexp_matches(path, '^test/[^/]+$') AND body IS NOT NULL
), docs0 AS (
  SELECT 'labelled' AS corpus, path, id, label, review AS text FROM lab
  UNION ALL
  SELECT 'unlabelled' AS corpus, path, id, CAST(NULL AS BIGINT) AS label, review AS text FROM unl
), docs1 AS (
  SELECT *, regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '<[^<>]*>', ' ', 'g'),
                               '[A-Za-z0-9_]+') AS tokens
  FROM docs0
), docs AS (
  SELECT *, list_filter(tokens, lambda t: NOT list_contains({_sql_list(ENGLISH_STOP_WORDS)}, t)) AS terms
  FROM docs1
), labdocs AS (
  SELECT * FROM docs WHERE corpus = 'labelled'
), nlab AS (
  SELECT count(*) AS n FROM labdocs
), tc AS (
  SELECT path, term, count(*) AS tf FROM (SELECT path, unnest(terms) AS term FROM labdocs) GROUP BY path, term
), dfreq AS (
  SELECT term, count(*) AS doc_freq, ln((n + 1.0) / (count(*) + 1.0)) AS idf FROM tc, nlab GROUP BY term, n
)"""

# DuckDB prefix for the parsed lexicon (one row per case-folded term, repeats).
LEXICON_SQL = """
, lexlines AS (
  SELECT line_no, line, string_split(line, ',') AS f FROM lexicon_lines
  WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
), lexvalid AS (
  SELECT line_no, f[1] AS raw_term,
         lower(regexp_replace(f[1], '^\\s+|\\s+$', '', 'g')) AS term,
         regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS ptxt
  FROM lexlines
  WHERE len(f) >= 3 AND regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') <> ''
    AND regexp_matches(regexp_replace(f[3], '^\\s+|\\s+$', '', 'g'), '^-?[0-9]+(\\.[0-9]+)?$')
), lex AS (
  SELECT term, CAST(arg_max(ptxt, line_no) AS DOUBLE) AS polarity, max(line_no) AS line_no,
         arg_max(ptxt, line_no) AS ptxt FROM lexvalid GROUP BY term
), lexr AS (
  SELECT term, polarity, line_no,
         CAST(CASE WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.65 THEN 0
                   WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.70 THEN 2
                   WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.80 THEN 4
                   WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.85 THEN 8
                   WHEN CAST(ptxt AS DECIMAL(38,18)) < 0.90 THEN 16 ELSE 32 END AS INTEGER) AS repeats
  FROM lex
)"""
