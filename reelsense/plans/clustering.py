"""Document-vector and clustering jobs: mean word vectors, k-means, mixtures, topics."""

from __future__ import annotations

import os

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans, LDA
from pyspark.ml.feature import CountVectorizer, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.splits import split_bucket, split_label
from reelsense.operators import kmeans as km
from reelsense.operators import metrics
from reelsense.operators.embeddings import mean_word_vectors
from reelsense.operators.mixture import assign_components
from reelsense.operators.neighbours import most_similar
from reelsense.operators.sql_views import AGREEING_SQL, sql_over
from reelsense.operators.topics import topic_bounds
from reelsense.plans.corpus import CORPUS_SQL, labelled, table
from reelsense.session import work_location


def embed_with_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-wide mean of each labelled review's supplied word vectors (unknown terms count in the divisor)."""
    return mean_word_vectors(labelled(spark, tables_dir), table(spark, tables_dir, "word_vectors"), one_row=True)


def similar_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten labelled reviews most similar to each labelled review, by document vector."""
    return most_similar(embed_with_vectors(spark, tables_dir))


def embedded_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, split, label, embedding) for every labelled review."""
    docs = labelled(spark, tables_dir)
    emb = mean_word_vectors(docs, table(spark, tables_dir, "word_vectors"), carry=("label",), one_row=True)
    return (emb.withColumn("split", split_label(split_bucket("path")))
            .select("path", "split", "label", "embedding"))


def kmeans_assign_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest supplied centre (model kmeans_a) and squared distance for every labelled review."""
    centers = km.centers_from_table(table(spark, tables_dir, "centroids"), "kmeans_a")
    return km.assign(embedded_labelled(spark, tables_dir), centers).select(
        "path", "split", "label", "cluster", "distance")


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances over train and test together."""
    return kmeans_assign_fixed(spark, tables_dir).agg(
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("wssse"), F.count(F.lit(1)).alias("rows"))


def cluster_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split, agreement of cluster and label, flipped when train agreement is below one half."""
    return metrics.cluster_accuracy(kmeans_assign_fixed(spark, tables_dir))


def agreement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: reviews whose cluster equals their label, total and share."""
    return metrics.agreement_counts(kmeans_assign_fixed(spark, tables_dir))


def filter_agreeing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews whose assigned cluster equals their class label, selected
    with SQL over the assignments registered as a view."""
    return sql_over(kmeans_assign_fixed(spark, tables_dir), AGREEING_SQL)


def _lloyd_result(spark: SparkSession, tables_dir: str):
    train = embedded_labelled(spark, tables_dir).where(F.col("split") == "train")
    start = km.centers_from_table(table(spark, tables_dir, "centroids"), "kmeans_a")
    centers, steps = km.lloyd(train, start)
    return train, centers, steps


def kmeans_lloyd_from_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lloyd iterations on training vectors from the supplied centres until they settle."""
    train, centers, steps = _lloyd_result(spark, tables_dir)
    sizes = km.assign(train, centers).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    model = spark.createDataFrame([(i, c, steps) for i, c in enumerate(centers)],
                                  "cluster int, center array<double>, steps int")
    return (model.join(sizes, "cluster", "left")
            .select("cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "steps"))


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settled centres in long form: one row per cluster and dimension."""
    _, centers, _ = _lloyd_result(spark, tables_dir)
    return spark.createDataFrame([(i, d, float(v)) for i, c in enumerate(centers) for d, v in enumerate(c)],
                                 "cluster int, dim int, value double")


# ------------------------------------------------------------------ MLlib estimators

def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("embedding"))


def _fit_on_stored(estimator, data: DataFrame):
    """Fit an iterative estimator on a stored copy of its input columns, so its
    passes read the vectors instead of re-deriving them from the reviews."""
    stored = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(stored)
    finally:
        stored.unpersist()


def fit_kmeans(train: DataFrame, k: int = 2, seed: int = 2):
    return _fit_on_stored(KMeans(k=k, seed=seed, featuresCol="features"), _vectors(train).select("features"))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLlib k-means (k = 2, seed 2) on the training document vectors; centres and sizes."""
    train = embedded_labelled(spark, tables_dir).where(F.col("split") == "train")
    model = fit_kmeans(train)
    sizes = list(model.summary.clusterSizes)
    return spark.createDataFrame(
        [(i, [float(x) for x in c], int(sizes[i])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center array<double>, size bigint")


def run_kmeans_job(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Embed, split, fit k = 2, assign every row, report accuracy and cost; saves the model."""
    rows = embedded_labelled(spark, tables_dir)
    model = fit_kmeans(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(output, "kmeans_model"))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = km.assign(rows, centers)
    acc = metrics.cluster_accuracy(assigned)
    wssse = assigned.agg(F.coalesce(F.sum("distance"), F.lit(0.0))).first()[0]
    return acc.withColumn("wssse", F.lit(float(wssse)))


def kmeans_embedding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole k-means job; one row per split with accuracy, flip and total cost."""
    return run_kmeans_job(spark, tables_dir, work_location(spark, "kmeans_job"))


def fit_gmm(train: DataFrame, k: int = 2, seed: int = 2) -> GaussianMixtureModel:
    return _fit_on_stored(GaussianMixture(k=k, seed=seed, featuresCol="features"), _vectors(train).select("features"))


def gmm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component full-covariance Gaussian mixture: weight, mean and covariance
    (row by row) per component."""
    train = embedded_labelled(spark, tables_dir).where(F.col("split") == "train")
    model = fit_gmm(train)
    return spark.createDataFrame(
        [(i, float(w), g["mean"].toArray().tolist(), g["cov"].toArray().ravel().tolist())
         for i, (w, g) in enumerate(zip(model.weights, model.gaussiansDF.collect(), strict=True))],
        "component int, weight double, mean array<double>, covariance array<double>")


def gmm_posteriors(rows: DataFrame, model: GaussianMixtureModel) -> DataFrame:
    """Exact log-space posteriors of ``rows`` under a fitted mixture."""
    gauss = model.gaussiansDF.collect()
    return assign_components(rows, list(model.weights), [g["mean"].toArray() for g in gauss],
                             [g["cov"].toArray() for g in gauss])


def gmm_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior component probabilities and most likely component of each labelled review."""
    rows = embedded_labelled(spark, tables_dir)
    model = fit_gmm(rows.where(F.col("split") == "train"))
    return gmm_posteriors(rows, model).select("path", "split", "label", "probability", "cluster")


def run_gmm_job(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    rows = embedded_labelled(spark, tables_dir)
    model = fit_gmm(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(output, "gmm_model"))
    return metrics.cluster_accuracy(gmm_posteriors(rows, model))


def gmm_embedding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mixture job: per split accuracy of the mixture's components; model saved."""
    return run_gmm_job(spark, tables_dir, work_location(spark, "gmm_job"))


def gmm_assign_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior probabilities and most likely component of each labelled review under
    the supplied two-component mixture (model gmm_a)."""
    model = (table(spark, tables_dir, "mixtures").where(F.col("model") == "gmm_a")
             .dropDuplicates(["component"]).orderBy("component").collect())
    covariances = [np.reshape(c["covariance"], (len(c["mean"]), -1)) for c in model]
    rows = assign_components(embedded_labelled(spark, tables_dir), [c["weight"] for c in model],
                             [c["mean"] for c in model], covariances)
    return rows.select("path", "split", "label", F.col("probability")[0].alias("probability0"),
                       F.col("probability")[1].alias("probability1"), "cluster")


# ------------------------------------------------------------------ topics

TOPIC_BUCKETS = 1 << 18


def with_buckets(docs: DataFrame) -> DataFrame:
    """Adds each term's hash bucket. Every term counts, and the topics' width stays bounded."""
    return docs.withColumn("buckets", F.transform("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(TOPIC_BUCKETS)).cast("string")))


def bucket_vectorizer(train: DataFrame):
    """Counts per bucket that occurs in ``train``; empty buckets would outweigh the words."""
    return CountVectorizer(inputCol="buckets", outputCol="features", vocabSize=TOPIC_BUCKETS).fit(train)


def _term_count_vectors(spark: SparkSession, tables_dir: str, with_model: bool = False):
    """Bucket counts of the labelled reviews."""
    docs = with_buckets(labelled(spark, tables_dir)).withColumn("split", split_label(split_bucket("path")))
    cv = bucket_vectorizer(docs.where(F.col("split") == "train"))
    rows = cv.transform(docs).select("path", "split", "label", "features")
    return (cv, rows) if with_model else rows


def fit_lda(train: DataFrame, k: int = 2, max_iter: int = 50, seed: int = 2):
    return _fit_on_stored(LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features"),
                          train.select("features"))


def lda_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-topic LDA (50 iterations) on training term counts: each topic's weight for
    every hash bucket that the training terms reach."""
    cv, rows = _term_count_vectors(spark, tables_dir, with_model=True)
    model = fit_lda(rows.where(F.col("split") == "train"))
    buckets = spark.createDataFrame([(i, int(b)) for i, b in enumerate(cv.vocabulary)], "i int, bucket int")
    pairs = F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t")
    return (model.describeTopics(model.vocabSize()).select("topic", pairs)
            .select("topic", F.col("t.termIndices").alias("i"), F.col("t.termWeights").alias("weight"))
            .join(buckets, "i").select(F.col("topic").cast("int").alias("topic"), "bucket", "weight"))


def lda_topic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled review's two topic proportions under the fitted topic model."""
    rows = _term_count_vectors(spark, tables_dir)
    model = fit_lda(rows.where(F.col("split") == "train"))
    return model.transform(rows).select("path", "split", "label",
                                        vector_to_array("topicDistribution").alias("topics"))


def lda_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood and log-perplexity bounds of the topic model on the training reviews."""
    rows = _term_count_vectors(spark, tables_dir)
    train = rows.where(F.col("split") == "train")
    return spark.createDataFrame([topic_bounds(fit_lda(train), train)],
                                 "log_likelihood double, log_perplexity double")


def dominant_of(topics: str = "topics") -> F.Column:
    """Topic 0 only when its share is strictly larger; a tie gives 1."""
    return F.when(F.col(topics)[0] > F.col(topics)[1], 0).otherwise(1).cast("int")


def run_lda_job(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    rows = _term_count_vectors(spark, tables_dir)
    model = fit_lda(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(output, "lda_model"))
    mixed = model.transform(rows).withColumn("topics", vector_to_array("topicDistribution"))
    return metrics.cluster_accuracy(mixed.withColumn("cluster", dominant_of("topics")))


def lda_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic job: per split accuracy of the dominant topic against the label."""
    return run_lda_job(spark, tables_dir, work_location(spark, "lda_job"))


# ------------------------------------------------------------------ word vectors

# Word2Vec keeps two vectors per term in the memory of the driver and of every task.
MAX_WORD2VEC_VALUES = 1_000_000_000


def fit_word2vec(docs: DataFrame, size: int = 50, min_count: int = 0, seed: int = 1,
                 partitions: int = 8, max_values: int = MAX_WORD2VEC_VALUES):
    """Skip-gram Word2Vec, trained apart in ``partitions`` tasks and merged. The vectors
    depend on that number, so it is fixed and not taken from the cluster. A vocabulary
    whose vectors hold more than ``max_values`` numbers fails before training starts."""
    counts = docs.select(F.explode("terms").alias("term")).groupBy("term").count()
    terms = counts.where(F.col("count") >= min_count).count()
    if terms * size > max_values:
        raise ValueError(f"{terms} terms are too many for Word2Vec: raise min_count, or learn the vectors "
                         "with word_vectors.run_cooccurrence_vectors, which has no such limit")
    return Word2Vec(vectorSize=size, minCount=min_count, seed=seed, numPartitions=partitions,
                    inputCol="terms", outputCol="w2v").fit(docs)


def word2vec_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skip-gram word vectors (50 wide, minimum count 0) for the labelled terms."""
    model = fit_word2vec(labelled(spark, tables_dir).select("terms"))
    return model.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))


def run_embed_word2vec(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    docs = labelled(spark, tables_dir)
    model = fit_word2vec(docs.select("terms"))
    model.write().overwrite().save(os.path.join(output, "word2vec"))
    vectors = model.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))
    out = mean_word_vectors(docs, vectors, carry=("label",), one_row=True)
    out.write.mode("overwrite").parquet(os.path.join(output, "embeddings"))
    return spark.read.parquet(os.path.join(output, "embeddings"))


def embed_word2vec_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit word vectors, embed every labelled review as its mean vector, store the table."""
    return run_embed_word2vec(spark, tables_dir, work_location(spark, "embed_word2vec"))


def run_stored_kmeans(spark: SparkSession, embeddings_path: str, output: str) -> DataFrame:
    """Cluster a stored table of document vectors (path, label, embedding) in two.

    Fits on the train split and assigns every row. Accuracy per split and the total cost
    go to ``output``/report, the model to ``output``/kmeans_model.
    """
    rows = (spark.read.parquet(embeddings_path)
            .select("path", split_label(split_bucket("path")).alias("split"), "label", "embedding"))
    model = fit_kmeans(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(os.path.join(output, "kmeans_model"))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    # equal vectors give a single centre
    other = F.greatest(*(km.squared_distance("embedding", c) for c in centers)) if len(centers) > 1 else F.lit(None)
    km.assign(rows, centers).withColumn("other_distance", other.cast("double")) \
        .write.mode("overwrite").parquet(os.path.join(output, "assigned"))
    assigned = spark.read.parquet(os.path.join(output, "assigned"))
    cost = assigned.select(F.coalesce(F.sum("distance"), F.lit(0.0))).scalar()
    metrics.cluster_accuracy(assigned).withColumn("wssse", cost) \
        .write.mode("overwrite").parquet(os.path.join(output, "report"))
    return assigned


def word2vec_kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn document vectors, store them, and cluster the reviews from the stored table."""
    base = work_location(spark, "word2vec_kmeans")
    run_embed_word2vec(spark, tables_dir, base)
    return run_stored_kmeans(spark, os.path.join(base, "embeddings"), os.path.join(base, "clusters"))


# DuckDB statements stating the results of the jobs above, used by the tests.
_EMBED_SQL = """
, wv AS (SELECT term, vector FROM word_vectors)
, dtc AS (
  SELECT path, term, count(*) AS n FROM (SELECT path, unnest(terms) AS term FROM labdocs) GROUP BY path, term
), known AS (SELECT path, sum(n) AS known FROM dtc JOIN wv USING (term) GROUP BY path)
, dims AS (
  SELECT dtc.path, i, sum(dtc.n * CAST(wv.vector[i] AS DOUBLE)) AS s
  FROM dtc JOIN wv USING (term) CROSS JOIN (SELECT unnest(range(1, 51)) AS i) GROUP BY dtc.path, i
), sums AS (SELECT path, list(s ORDER BY i) AS sums FROM dims GROUP BY path)
, emb AS (
  SELECT d.path, d.label,
         CASE WHEN len(d.terms) = 0 OR x.sums IS NULL THEN list_transform(range(1, 51), lambda i: 0.0::DOUBLE)
              ELSE list_transform(x.sums, lambda v: v / len(d.terms)) END AS embedding,
         CAST(len(d.terms) AS BIGINT) AS terms, CAST(coalesce(k.known, 0) AS BIGINT) AS known
  FROM labdocs d LEFT JOIN known k USING (path) LEFT JOIN sums x USING (path)
)"""

EMBED_WITH_VECTORS_SQL = CORPUS_SQL + _EMBED_SQL + " SELECT path, embedding, terms, known FROM emb"

_ASSIGN_SQL = _EMBED_SQL + """
, cents AS (SELECT DISTINCT model, cluster, center FROM centroids WHERE model = 'kmeans_a')
, dist AS (
  SELECT e.path, e.label, c.cluster,
         list_sum(list_transform(range(1, 51), lambda i: (e.embedding[i] - c.center[i]) * (e.embedding[i] - c.center[i]))) AS d
  FROM emb e CROSS JOIN cents c
), best AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY d, cluster) AS r FROM dist
), assigned AS (
  SELECT path,
         CASE WHEN ('0x' || substr(md5('123321:' || path), 1, 8))::BIGINT % 100 < 90 THEN 'train' ELSE 'test' END AS split,
         label, CAST(cluster AS INTEGER) AS cluster, d AS distance
  FROM best WHERE r = 1
)"""

KMEANS_ASSIGN_FIXED_SQL = CORPUS_SQL + _ASSIGN_SQL + " SELECT * FROM assigned"

KMEANS_COST_SQL = CORPUS_SQL + _ASSIGN_SQL + " SELECT coalesce(sum(distance), 0.0) AS wssse, count(*) AS rows FROM assigned"

AGREEMENT_COUNTS_SQL = CORPUS_SQL + _ASSIGN_SQL + """
SELECT split, count(*) FILTER (WHERE cluster = label) AS matches, count(*) AS total,
       count(*) FILTER (WHERE cluster = label) * 1.0 / count(*) AS share
FROM assigned GROUP BY split"""

FILTER_AGREEING_SQL = CORPUS_SQL + _ASSIGN_SQL + """
SELECT path, split, label, cluster FROM assigned WHERE cluster = label"""

CLUSTER_ACCURACY_SQL = CORPUS_SQL + _ASSIGN_SQL + """
, sp AS (SELECT * FROM (VALUES ('train'), ('test')) t(split))
, sh AS (
  SELECT sp.split, (SELECT count(*) FILTER (WHERE cluster = label) * 1.0 / nullif(count(*), 0)
                    FROM assigned a WHERE a.split = sp.split) AS share FROM sp
), fl AS (SELECT coalesce((SELECT share < 0.5 FROM sh WHERE split = 'train'), false) AS flipped)
SELECT sh.split, CASE WHEN fl.flipped THEN 1.0 - sh.share ELSE sh.share END AS accuracy, fl.flipped
FROM sh CROSS JOIN fl"""
