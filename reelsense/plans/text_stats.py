"""Token, term and TF-IDF jobs over the review corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.functions.splits import split_bucket, split_label
from reelsense.operators import collocations as col
from reelsense.operators import tfidf as tf
from reelsense.session import materialize
from reelsense.plans.corpus import CORPUS_SQL, documents, labelled, with_bigrams


def tokenize_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every review after removing markup tag by tag."""
    return documents(spark, tables_dir, "tag").select("corpus", "path", "tokens")


def tokenize_greedy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens under the literal greedy rule: per line, first '<' to last '>' is removed."""
    return documents(spark, tables_dir, "greedy").select("corpus", "path", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms: tokens without English function words; negations, order and repeats kept."""
    return documents(spark, tables_dir).select("corpus", "path", "terms")


def bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-joined pairs of consecutive terms of each document."""
    return with_bigrams(documents(spark, tables_dir)).select("corpus", "path", "ngrams")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and hit bucket of the 262,144-wide hashed space: term count."""
    return tf.bucket_counts(documents(spark, tables_dir), ["corpus", "path"])


def labelled_term_stats(spark: SparkSession, tables_dir: str):
    """(labelled docs, per-document term counts, document frequencies, N).

    The labelled documents feed both the count N and the term counts, so they
    are stored once rather than re-derived from the listing for each.
    """
    docs = materialize(labelled(spark, tables_dir).select("path", "label", "tokens", "terms"))
    n_docs = tf.row_count(docs)
    counts = tf.term_counts(docs, one_row=True)
    return docs, counts, tf.document_frequency(counts, n_docs), n_docs


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled term's document frequency and ln((N+1)/(df+1))."""
    _, _, df, _ = labelled_term_stats(spark, tables_dir)
    return df


def term_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of each term in each labelled review (term-keyed, no collisions)."""
    _, counts, df, _ = labelled_term_stats(spark, tables_dir)
    return tf.term_tfidf(counts, df).select("path", "term", "tf", "doc_freq", "tfidf")


def tfidf_vector_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed TF-IDF weights of each labelled review, bucket by bucket."""
    docs = labelled(spark, tables_dir)
    n_docs = tf.row_count(docs)
    counts = tf.bucket_counts(docs, "path")
    idf = tf.bucket_idf(counts, n_docs)
    return tf.bucket_weights(counts, idf).select("path", "bucket", "count", "idf", "weight")


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, total terms and distinct tokens, terms and buckets of the labelled corpus.

    Distinct counts are exact: each is a distinct aggregate over exploded words.
    """
    docs = labelled(spark, tables_dir).select("path", "tokens", "terms")
    hashed = tf.hashing_tf(input_col="terms", output_col="tf").transform(docs)
    idx, _ = tf.sparse_parts("tf")
    base = hashed.select("path", "tokens", "terms", idx.alias("buckets")).cache()
    try:
        doc_stats = base.agg(F.count(F.lit(1)).alias("documents"),
                             F.coalesce(F.sum(F.size("terms")), F.lit(0)).cast("bigint").alias("total_terms"))
        tokens = base.select(F.explode("tokens").alias("w")).agg(F.count_distinct("w").alias("distinct_tokens"))
        terms = base.select(F.explode("terms").alias("w")).agg(F.count_distinct("w").alias("distinct_terms"))
        buckets = base.select(F.explode("buckets").alias("w")).agg(F.count_distinct("w").alias("distinct_buckets"))
        row = {}
        for part in (doc_stats, tokens, terms, buckets):
            row.update(part.first().asDict())
    finally:
        base.unpersist()
    return spark.createDataFrame(
        [(row["documents"], row["total_terms"], row["distinct_tokens"], row["distinct_terms"],
          row["distinct_buckets"])],
        "documents bigint, total_terms bigint, distinct_tokens bigint, distinct_terms bigint, distinct_buckets bigint")


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per corpus (relative error ~1%)."""
    docs = documents(spark, tables_dir)
    corpora = spark.createDataFrame([("labelled",), ("unlabelled",)], "corpus string")
    est = (docs.select("corpus", F.explode("terms").alias("term"))
           .groupBy("corpus").agg(F.approx_count_distinct("term", 0.01).cast("double").alias("approx_distinct_terms")))
    return (corpora.join(est, "corpus", "left")
            .select("corpus", F.coalesce("approx_distinct_terms", F.lit(0.0)).alias("approx_distinct_terms")))


def top_terms_by_label(spark: SparkSession, tables_dir: str, k: int = 20, salts: int | None = None) -> DataFrame:
    """The k terms with the largest total TF-IDF per label, ties by term.

    Two-stage top-k: totals are ranked within (label, hash(term) % salts)
    groups first, so no task ranks a label's whole vocabulary; only
    salts * k candidates per label reach the final ranking.
    """
    if salts is None:
        salts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs, _, df, _ = labelled_term_stats(spark, tables_dir)
    # counts are summed before the frequencies join: whole numbers, so equal totals tie exactly
    counts = tf.term_counts(docs, ["path", "label"], one_row=True).groupBy("label", "term").agg(
        F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("documents"))
    totals = tf.term_tfidf(counts, df).withColumnRenamed("tfidf", "total_tfidf")
    order = [F.col("total_tfidf").desc(), F.col("term").asc()]
    salted = totals.withColumn("_salt", F.pmod(F.xxhash64("term"), F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("label", "_salt").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return (ranked.where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int"), "term", "total_tfidf", "documents"))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bigram and label: labelled documents containing it and its total count."""
    docs = with_bigrams(labelled(spark, tables_dir))
    # most bigrams are rare: they are dealt out before grouping, as combining them first would save little
    per_doc = tf.exploded_counts(docs, ["label"], "ngrams", "n").withColumnRenamed("term", "bigram").repartition("bigram")
    return (per_doc.groupBy("bigram", "label")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("n").cast("bigint").alias("occurrences")))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive terms of the labelled reviews, rated by how far they keep together beyond chance."""
    return col.collocations(labelled(spark, tables_dir))


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus and label: document count, empty ones, mean, lower median and
    maximum term count, and documents longer than 1000 terms.

    The median is ``percentile_disc(0.5)``, whose buffer holds one count per
    distinct length, not one entry per document.
    """
    docs = documents(spark, tables_dir).select("corpus", "label", F.size("terms").alias("n"))
    stats = docs.groupBy("corpus", "label").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("n") == 0).alias("empty_documents"),
        F.avg("n").alias("mean_terms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("bigint").alias("median_terms"),
        F.max("n").cast("bigint").alias("max_terms"),
        F.count_if(F.col("n") > 1000).alias("over_1000"))
    return stats.select("corpus", "label", "documents", "empty_documents", "mean_terms",
                        "median_terms", "max_terms", "over_1000")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test by md5 bucket of '123321:' + path: below 90 is train."""
    docs = labelled(spark, tables_dir).select("path")
    return (docs.withColumn("bucket", split_bucket("path"))
            .withColumn("split", split_label("bucket")))


def holdout_split_random(spark: SparkSession, tables_dir: str, seed: int = 123321) -> DataFrame:
    """Random 0.9/0.1 split with a seed: each document is test with probability 0.1.

    The documents are first put in a fixed partitioning (hash of path into the
    session's shuffle partition count, rows sorted by path), so the same seed,
    input and partitioning give the same split.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = labelled(spark, tables_dir).select("path").repartition(parts, "path").sortWithinPartitions("path")
    return docs.withColumn("split", F.when(F.rand(seed) < 0.9, "train").otherwise("test"))


# DuckDB statements stating the results of the jobs above, used by the tests.
TOKENIZE_TAG_SQL = CORPUS_SQL + " SELECT corpus, path, tokens FROM docs"

REMOVE_STOP_WORDS_SQL = CORPUS_SQL + " SELECT corpus, path, terms FROM docs"

BIGRAMS_SQL = CORPUS_SQL + """
SELECT corpus, path, list_transform(range(1, len(terms)), lambda i: terms[i] || ' ' || terms[i + 1]) AS ngrams
FROM docs"""

DOCUMENT_FREQUENCY_SQL = CORPUS_SQL + " SELECT term, doc_freq, idf FROM dfreq"

TERM_TFIDF_SQL = CORPUS_SQL + """
SELECT tc.path, tc.term, tc.tf, dfreq.doc_freq, tc.tf * dfreq.idf AS tfidf
FROM tc JOIN dfreq USING (term)"""

CORPUS_PROFILE_SQL = CORPUS_SQL + """
, lens AS (
  SELECT corpus, label, len(terms) AS n,
         row_number() OVER (PARTITION BY corpus, label ORDER BY len(terms)) AS r,
         count(*) OVER (PARTITION BY corpus, label) AS c
  FROM docs
)
SELECT corpus, label, count(*) AS documents, count(*) FILTER (WHERE n = 0) AS empty_documents,
       avg(n) AS mean_terms, CAST(max(n) FILTER (WHERE r = CAST(ceil(c / 2.0) AS BIGINT)) AS BIGINT) AS median_terms,
       CAST(max(n) AS BIGINT) AS max_terms, count(*) FILTER (WHERE n > 1000) AS over_1000
FROM lens GROUP BY corpus, label"""

BIGRAM_COUNTS_SQL = CORPUS_SQL + """
, bg AS (
  SELECT path, label, unnest(list_transform(range(1, len(terms)), lambda i: terms[i] || ' ' || terms[i + 1])) AS bigram
  FROM labdocs
), per_doc AS (SELECT path, label, bigram, count(*) AS n FROM bg GROUP BY path, label, bigram)
SELECT bigram, label, count(*) AS documents, CAST(sum(n) AS BIGINT) AS occurrences
FROM per_doc GROUP BY bigram, label"""

COLLOCATIONS_SQL = CORPUS_SQL + """
, bg AS (
  SELECT unnest(list_transform(range(1, len(terms)), lambda i: {'a': terms[i], 'b': terms[i + 1]})) AS p FROM labdocs
), pairs AS (SELECT p.a AS first, p.b AS second, count(*) AS k FROM bg GROUP BY ALL
), cells AS (
  SELECT first, second, k::DOUBLE AS k, (sum(k) OVER (PARTITION BY first))::DOUBLE AS r,
         (sum(k) OVER (PARTITION BY second))::DOUBLE AS c, (sum(k) OVER ())::DOUBLE AS n
  FROM pairs
)
SELECT first, second, k::BIGINT AS occurrences, r * c / n AS expected, k * n > r * c AS together,
       2 * (k * ln(k * n / (r * c))
            + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - c))) ELSE 0 END
            + CASE WHEN c > k THEN (c - k) * ln((c - k) * n / ((n - r) * c)) ELSE 0 END
            + CASE WHEN n - r - c + k > 0 THEN (n - r - c + k) * ln((n - r - c + k) * n / ((n - r) * (n - c))) ELSE 0 END) AS llr
FROM cells"""

HOLDOUT_SPLIT_SQL = CORPUS_SQL + """
SELECT path, CAST(('0x' || substr(md5('123321:' || path), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket,
       CASE WHEN ('0x' || substr(md5('123321:' || path), 1, 8))::BIGINT % 100 < 90 THEN 'train' ELSE 'test' END AS split
FROM labdocs"""

TOP_TERMS_BY_LABEL_SQL = CORPUS_SQL + """
, totals AS (
  SELECT d.label, tc.term, sum(tc.tf * dfreq.idf) AS total_tfidf, count(*) AS documents
  FROM tc JOIN dfreq USING (term) JOIN labdocs d USING (path) GROUP BY d.label, tc.term
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY total_tfidf DESC, term ASC) AS rank FROM totals
)
SELECT label, CAST(rank AS INTEGER) AS rank, term, total_tfidf, documents FROM ranked WHERE rank <= 20"""

# Greedy markup removal in DuckDB: RE2's '.' also crosses \r, U+0085, U+2028 and
# U+2029, so the span is spelled out to stop at every line break.
TOKENIZE_GREEDY_SQL = CORPUS_SQL + r"""
SELECT corpus, path,
       regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '<[^\n\r\x{85}\x{2028}\x{2029}]*>', ' ', 'g'),
                          '[A-Za-z0-9_]+') AS tokens
FROM docs"""
