"""Training jobs: L2 logistic regression and the L1 SVM, on TF-IDF or document vectors,
with or without lexicon boosting."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.functions.splits import split_bucket, split_label
from reelsense.operators import features as feat
from reelsense.operators import metrics
from reelsense.operators.embeddings import DEFAULT_DIM, mean_word_vectors
from reelsense.operators.linear import svm_l1_train
from reelsense.operators.tfidf import hashing_tf, sparse_parts
from reelsense.plans.clustering import embedded_labelled
from reelsense.plans.corpus import labelled, lexicon_at, table, with_text_features
from reelsense.plans.file_jobs import run_featurize_labelled, run_ingest_labelled, run_ingest_unlabelled
from reelsense.plans.lexicon_jobs import boosted_reviews
from reelsense.plans.text_stats import document_frequency
from reelsense.session import table_path, work_location
from reelsense.sources import jsonl, libsvm
from reelsense.sources.text_out import prediction_lines, write_prediction_file

# L2 strength, iteration cap and tolerance of the logistic model. The penalty is
# on standardised coefficients: 0.05 * 0.5 * sum((s_j * w_j)^2).
LOGISTIC_REG = 0.05
LOGISTIC_MAX_ITER = 200
LOGISTIC_TOL = 1e-9


def logistic(features: str = "features") -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol="label", regParam=LOGISTIC_REG, elasticNetParam=0.0,
                              standardization=True, maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL)


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews in the shape of the ingested JSON lines, with their split."""
    docs = labelled(spark, tables_dir)
    return (docs.select("path", "id", "stars", F.col("label").cast("double").alias("label"),
                        F.col("text").alias("review"))
            .withColumn("split", split_label(split_bucket("path"))))


def featurized(reviews: DataFrame):
    """Fit the featurizer (IDF over all given labelled reviews) and apply it.

    Returns (featurizer model, rows with label, split and the TF-IDF vector).
    """
    featurizer = feat.fit_featurizer(reviews, with_ngrams=False)
    rows = featurizer.transform(reviews).select("path", "label", "split", "features")
    return featurizer, rows


def _weights_frame(spark: SparkSession, lr) -> DataFrame:
    coef = lr.coefficients
    if hasattr(coef, "indices"):
        pairs = zip(coef.indices, coef.values)
    else:
        pairs = enumerate(coef.toArray())
    rows = [(int(i), float(v)) for i, v in pairs if v != 0.0]
    rows.append((None, float(lr.intercept)))
    return spark.createDataFrame(rows, "bucket int, weight double")


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the L2 logistic model on the training reviews' TF-IDF vectors
    (IDF over all labelled reviews): one row per non-zero bucket weight and one
    (bucket null) for the intercept."""
    _, rows = featurized(_reviews(spark, tables_dir))
    lr = logistic().fit(rows.where(F.col("split") == "train"))
    return _weights_frame(spark, lr)


def logistic_fit_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same L2 logistic model on the 50-wide mean word vectors."""
    rows = embedded_labelled(spark, tables_dir).where(F.col("split") == "train")
    data = rows.select(F.col("label").cast("double").alias("label"), array_to_vector("embedding").alias("features"))
    lr = logistic().fit(data)
    out = [(i, float(v)) for i, v in enumerate(lr.coefficients.toArray())] + [(None, float(lr.intercept))]
    return spark.createDataFrame(out, "dim int, weight double")


def cross_validate(train: DataFrame, folds: int = 3, seed: int = 123322):
    """k-fold cross-validation of the logistic model with one parameter candidate.

    Folds come from an md5 bucket of the path (another seed than the hold-out), so
    they do not depend on partitioning. Metric: AUC of the hard 0/1 predictions.
    """
    lr = logistic()
    grid = ParamGridBuilder().addGrid(lr.regParam, [LOGISTIC_REG]).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label",
                                              metricName="areaUnderROC")
    with_folds = train.withColumn("fold", (split_bucket("path", seed) % folds).cast("int"))
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold")
    return cv.fit(with_folds)


def cross_validate_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold hard-label AUC of the logistic model on the training reviews."""
    _, rows = featurized(_reviews(spark, tables_dir))
    cvm = cross_validate(rows.where(F.col("split") == "train"))
    return spark.createDataFrame([(3, float(cvm.avgMetrics[0]))], "folds int, mean_auc double")


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; an existing path fails unless overwrite is asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def scoring_model(featurizer: PipelineModel, lr) -> PipelineModel:
    """One saveable model: tokenizing, stop words, hashing, fitted IDF, classifier."""
    return PipelineModel(stages=list(featurizer.stages) + [lr])


def _score(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    prob = vector_to_array("probability")[1]
    return (model.transform(reviews).select("path", "id", prob.alias("probability"))
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int")))


def evaluate_logistic(rows: DataFrame) -> dict:
    """Metrics of the logistic model on ``rows`` (path, label, split, features): cross-validated
    on the train split, then on the test split by a model of the train split."""
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    cvm = cross_validate(train)
    holdout = cvm.bestModel.transform(test).withColumn("score", vector_to_array("probability")[1])
    return {"cv_mean_hard_auc": float(cvm.avgMetrics[0]),
            "holdout_roc_auc": metrics.exact_auc(holdout, "score", "label").first()["auc"],
            "holdout_hard_auc": metrics.hard_label_auc(holdout, "prediction", "label").first()["auc"]}


def publish_predictions(scored: DataFrame, report: dict, output: str) -> DataFrame:
    """Store predictions as a table and as text lines, and the metrics beside them."""
    spark = scored.sparkSession
    scored.write.mode("overwrite").parquet(os.path.join(output, "predictions_table"))
    stored = spark.read.parquet(os.path.join(output, "predictions_table"))
    write_prediction_file(prediction_lines(stored), os.path.join(output, "predictions.txt"), overwrite=True)
    spark.createDataFrame([tuple(report.values())], ", ".join(f"{k} double" for k in report)) \
        .write.mode("overwrite").parquet(os.path.join(output, "metrics"))
    return stored.select("path", "id", "probability", "prediction")


def run_logistic_job(spark: SparkSession, review_files_path: str, output: str,
                     lexicon_path: str | None = None) -> tuple[DataFrame, dict]:
    """Featurize, cross-validate on the train split, report hold-out metrics, refit on
    all labelled reviews, save, reload and predict the unlabelled reviews.

    With a lexicon, the reviews of both corpora are boosted first. Returns (predictions, metrics).
    """
    lab = run_ingest_labelled(spark, review_files_path, os.path.join(output, "labelled"))
    unl = run_ingest_unlabelled(spark, review_files_path, os.path.join(output, "unlabelled"))
    if lexicon_path is not None:
        lexicon = lexicon_at(spark, lexicon_path)
        lab, unl = boosted_reviews(lab, lexicon), boosted_reviews(unl, lexicon)
    lab = lab.withColumn("label", F.col("label").cast("double")).withColumn("split", split_label(split_bucket("path")))
    featurizer, rows = featurized(lab)
    # the folds, the hold-out model and the final model all read the vectors
    rows.write.mode("overwrite").parquet(os.path.join(output, "features"))
    rows = spark.read.parquet(os.path.join(output, "features"))
    report = evaluate_logistic(rows)
    final = scoring_model(featurizer, logistic().fit(rows))
    model_path = os.path.join(output, "model")
    save_model(final, model_path)
    return publish_predictions(_score(PipelineModel.load(model_path), unl), report, output), report


def logistic_cv_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole logistic job; returns the unlabelled predictions (metrics are written)."""
    preds, _ = run_logistic_job(spark, table_path(tables_dir, "review_files"), work_location(spark, "logistic_job"))
    return preds


def boosted_logistic_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole logistic job on lexicon-boosted reviews; returns the unlabelled predictions."""
    preds, _ = run_logistic_job(spark, table_path(tables_dir, "review_files"), work_location(spark, "boosted_job"),
                                table_path(tables_dir, "lexicon_lines"))
    return preds


def run_embedding_logistic_job(spark: SparkSession, review_files_path: str, word_vectors_path: str,
                               output: str) -> tuple[DataFrame, dict]:
    """The logistic job on document vectors in place of TF-IDF: evaluate, fit on all labelled
    reviews, save, reload and predict the unlabelled reviews. Returns (predictions, metrics)."""
    word_vectors = spark.read.parquet(word_vectors_path)
    vectors = {}
    for name, ingest, carry in (("labelled", run_ingest_labelled, ("label",)), ("unlabelled", run_ingest_unlabelled, ("id",))):
        reviews = ingest(spark, review_files_path, os.path.join(output, name))
        target = os.path.join(output, f"{name}_vectors")
        (mean_word_vectors(with_text_features(reviews, "review"), word_vectors, carry=carry, one_row=True)
         .select("path", *carry, array_to_vector("embedding").alias("features")).write.mode("overwrite").parquet(target))
        vectors[name] = spark.read.parquet(target)
    rows = (vectors["labelled"].withColumn("label", F.col("label").cast("double"))
            .withColumn("split", split_label(split_bucket("path"))))
    report = evaluate_logistic(rows)
    model_path = os.path.join(output, "model")
    save_model(PipelineModel(stages=[logistic().fit(rows)]), model_path)
    return publish_predictions(_score(PipelineModel.load(model_path), vectors["unlabelled"]), report, output), report


def embedding_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole logistic job on document vectors; returns the unlabelled predictions."""
    preds, _ = run_embedding_logistic_job(spark, table_path(tables_dir, "review_files"), table_path(tables_dir, "word_vectors"),
                                          work_location(spark, "embedding_job"))
    return preds


def run_boosted_features(spark: SparkSession, review_files_path: str, lexicon_path: str, output: str) -> DataFrame:
    """Hashed TF-IDF vectors of the boosted labelled reviews, stored for training at ``output``/features."""
    lab = run_ingest_labelled(spark, review_files_path, os.path.join(output, "labelled"))
    boosted = boosted_reviews(lab, lexicon_at(spark, lexicon_path))
    vectors = feat.fit_featurizer(boosted, with_ngrams=False).transform(boosted)
    target = os.path.join(output, "features")
    feat.with_sparse_lists(vectors).select("path", "label", "indices", "weights").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def lexicon_boost_tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled review's hashed TF-IDF vector after lexicon boosting."""
    return run_boosted_features(spark, table_path(tables_dir, "review_files"), table_path(tables_dir, "lexicon_lines"),
                                work_location(spark, "boosted_features"))


def run_feature_comparison(spark: SparkSession, review_files_path: str, lexicon_path: str, word_vectors_path: str,
                           output: str) -> DataFrame:
    """Hold-out ROC AUC of the logistic model on four kinds of features: TF-IDF or document
    vectors, with or without lexicon boosting. Written to ``output``/comparison."""
    plain = (run_ingest_labelled(spark, review_files_path, os.path.join(output, "labelled"))
             .withColumn("label", F.col("label").cast("double")).withColumn("split", split_label(split_bucket("path"))))
    word_vectors = spark.read.parquet(word_vectors_path)
    sizes = plain.agg(F.count_if(F.col("split") == "train").alias("train"),
                      F.count_if(F.col("split") == "test").alias("test")).first()
    compared = []
    for boosted in (False, True):
        reviews = boosted_reviews(plain, lexicon_at(spark, lexicon_path)) if boosted else plain
        embedded = mean_word_vectors(with_text_features(reviews, "review"), word_vectors, carry=("label", "split"), one_row=True)
        paths = {"tfidf": featurized(reviews)[1],
                 "embedding": embedded.select("label", "split", array_to_vector("embedding").alias("features"))}
        for name, vectors in paths.items():
            target = os.path.join(output, f"{name}-{'boosted' if boosted else 'plain'}")
            vectors.select("label", "split", "features").write.mode("overwrite").parquet(target)
            rows = spark.read.parquet(target)
            model = logistic().fit(rows.where(F.col("split") == "train"))
            scored = model.transform(rows.where(F.col("split") == "test"))
            auc = metrics.exact_auc(scored.withColumn("score", vector_to_array("probability")[1])).first()["auc"]
            compared.append((boosted, name, auc, sizes["train"], sizes["test"]))
    result = spark.createDataFrame(
        compared, "lexicon boolean, features string, auc double, train_rows bigint, test_rows bigint")
    result.write.mode("overwrite").parquet(os.path.join(output, "comparison"))
    return result


def feature_path_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features classify best: one row of hold-out ROC AUC for each of the four kinds."""
    return run_feature_comparison(
        spark, *(table_path(tables_dir, t) for t in ("review_files", "lexicon_lines", "word_vectors")),
        work_location(spark, "feature_comparison"))


def logistic_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted logistic weight of every labelled term, with the number of terms that share
    its hash bucket. Terms that only test reviews hold have weight 0."""
    weights = logistic_fit(spark, tables_dir).where(F.col("bucket").isNotNull())
    terms = document_frequency(spark, tables_dir).select("term", "doc_freq", F.array("term").alias("terms"))
    bucket = sparse_parts("tf")[0][0]
    hashed = hashing_tf().transform(terms).select("term", "doc_freq", bucket.alias("bucket"))
    # at most one weight for each of the 262,144 buckets
    return (hashed.withColumn("bucket_terms", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
            .join(F.broadcast(weights), "bucket", "left")
            .select("term", "bucket", "bucket_terms", "doc_freq", F.coalesce("weight", F.lit(0.0)).alias("weight")))


def model_save_reload_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training reviews, save with its featurisation, reload in a new
    session and score every unlabelled review."""
    base = work_location(spark, "model_reload")
    featurizer, rows = featurized(_reviews(spark, tables_dir))
    model = scoring_model(featurizer, logistic().fit(rows.where(F.col("split") == "train")))
    save_model(model, os.path.join(base, "model"))
    run_ingest_unlabelled(spark, table_path(tables_dir, "review_files"), os.path.join(base, "unlabelled"))
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(os.path.join(base, "model"))
    unl = other.read.schema(jsonl.UNLABELLED_SCHEMA).json(os.path.join(base, "unlabelled", "reviews"))
    return _score(reloaded, unl).select("path", "probability", "prediction")


# ------------------------------------------------------------------ L1 SVM

def _svm_rows(spark: SparkSession, tables_dir: str):
    valid, bad = libsvm.scan_libsvm(table(spark, tables_dir, "svm_lines"))
    return valid.withColumn("split", split_label(split_bucket("line_id"))), bad


def svm_weights_frame(spark: SparkSession, weights) -> DataFrame:
    return spark.createDataFrame([(int(i), float(w)) for i, w in enumerate(weights) if w != 0.0],
                                 "index int, weight double")


def svm_l1_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero weights of the hinge-loss L1 SVM (0.05, no intercept) on the training LIBSVM rows."""
    rows, _ = _svm_rows(spark, tables_dir)
    w = svm_l1_train(rows.where(F.col("split") == "train"), libsvm.DEFAULT_NUM_FEATURES)
    return svm_weights_frame(spark, w)


def run_svm_job(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Scan, split, train, save weights, score hold-out rows by w.x, report ROC AUC."""
    valid, bad = libsvm.scan_libsvm(spark.read.parquet(lines_path))
    bad.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    rows = valid.withColumn("split", split_label(split_bucket("line_id")))
    return train_and_report_svm(rows, output)


def train_and_report_svm(rows: DataFrame, output: str) -> DataFrame:
    """Train the SVM on ``rows`` (line_id, label, indices, values, split) and report its hold-out
    ROC AUC; the weights are written to ``output``/weights."""
    spark = rows.sparkSession
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    w = svm_l1_train(train, libsvm.DEFAULT_NUM_FEATURES)
    weights = svm_weights_frame(spark, w)
    weights.write.mode("overwrite").parquet(os.path.join(output, "weights"))
    stored = spark.read.parquet(os.path.join(output, "weights"))
    # Weights have at most one row per feature: a bounded broadcast.
    hits = (test.select("line_id", F.inline(F.arrays_zip(F.col("indices").alias("index"), F.col("values").alias("x"))))
            .join(F.broadcast(stored), "index")
            .groupBy("line_id").agg(F.sum(F.col("x") * F.col("weight")).alias("s")))
    scored = test.select("line_id", "label").join(hits, "line_id", "left") \
        .withColumn("score", F.coalesce("s", F.lit(0.0)))
    auc = metrics.exact_auc(scored, "score", "label").first()["auc"]
    counts = rows.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                F.count_if(F.col("split") == "test").alias("test_rows")).first()
    return spark.createDataFrame([(auc, counts["train_rows"], counts["test_rows"], int((w != 0).sum()))],
                                 "auc double, train_rows bigint, test_rows bigint, nonzero_weights bigint")


def svm_l1_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole SVM job on the LIBSVM lines; one row of AUC, row counts and non-zero weights."""
    return run_svm_job(spark, table_path(tables_dir, "svm_lines"), work_location(spark, "svm_job"))


def run_svm_export_job(spark: SparkSession, review_files_path: str, output: str) -> DataFrame:
    """Export the labelled reviews as LIBSVM lines, then train and test the SVM from the written files.

    A line's own text decides its split, so equal lines stay together.
    """
    run_ingest_labelled(spark, review_files_path, os.path.join(output, "labelled"))
    run_featurize_labelled(spark, os.path.join(output, "labelled", "reviews"), output)
    lines = spark.read.text(os.path.join(output, "libsvm")).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    parsed = libsvm.parse_libsvm_lines(lines).where(F.col("status") == "valid")
    (parsed.select("line_id", "label", "indices", "values", split_label(split_bucket("line")).alias("split"))
     .write.mode("overwrite").parquet(os.path.join(output, "svm_rows")))
    return train_and_report_svm(spark.read.parquet(os.path.join(output, "svm_rows")), output)


def svm_export_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SVM on the library's own LIBSVM export; one row of AUC, row counts and non-zero weights."""
    return run_svm_export_job(spark, table_path(tables_dir, "review_files"), work_location(spark, "svm_export"))


def run_embedding_svm(spark: SparkSession, review_files_path: str, word_vectors_path: str, output: str) -> DataFrame:
    """Train the L1 SVM on document vectors and report its hold-out ROC AUC.

    Each dimension is divided by its standard deviation over the training rows, since the
    penalty can hold every weight of unscaled vectors at 0. Weights and deviations are
    written to ``output``/weights.
    """
    reviews = run_ingest_labelled(spark, review_files_path, os.path.join(output, "labelled"))
    rows = (mean_word_vectors(with_text_features(reviews, "review"), spark.read.parquet(word_vectors_path), carry=("label",), one_row=True)
            .select(F.col("label").cast("double").alias("label"), split_label(split_bucket("path")).alias("split"), "embedding"))
    rows.write.mode("overwrite").parquet(os.path.join(output, "vectors"))
    rows = spark.read.parquet(os.path.join(output, "vectors"))
    dims = range(DEFAULT_DIM)
    train = rows.where(F.col("split") == "train")
    found = train.agg(F.count(F.lit(1)), *(F.stddev_samp(F.col("embedding")[i]) for i in dims)).first()
    train_rows, deviations = found[0], [float(d or 0.0) for d in found[1:]]
    scaled = F.array(*(F.col("embedding")[i] / d if d > 0 else F.lit(0.0) for i, d in enumerate(deviations)))
    points = rows.select("label", "split", F.array(*map(F.lit, dims)).alias("indices"), scaled.alias("values"))
    w = svm_l1_train(points.where(F.col("split") == "train"), DEFAULT_DIM)
    spark.createDataFrame([(i, float(w[i]), deviations[i]) for i in dims], "dim int, weight double, deviation double") \
        .write.mode("overwrite").parquet(os.path.join(output, "weights"))
    score = sum((F.col("values")[i] * float(w[i]) for i in dims), F.lit(0.0))
    report = metrics.exact_auc(points.where(F.col("split") == "test").withColumn("score", score)).first()
    return spark.createDataFrame(
        [(report["auc"], train_rows, report["positives"] + report["negatives"], int((w != 0).sum()), (w + 0.0).tolist())],
        "auc double, train_rows bigint, test_rows bigint, nonzero_weights bigint, weights array<double>")


def svm_l1_on_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The L1 SVM on 50-wide document vectors: AUC, row counts and weights."""
    return run_embedding_svm(spark, table_path(tables_dir, "review_files"), table_path(tables_dir, "word_vectors"),
                             work_location(spark, "embedding_svm"))
