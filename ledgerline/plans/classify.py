"""Classifier evaluation over ``pixel_rows``: a holdout tree, and a forest
compared with Gaussian naive Bayes by ten-fold cross-validation.

Each function takes a session and the folder of input tables and returns a
DataFrame; :func:`classifier_comparison` runs the whole job and writes its
side outputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import classify as ops
from ledgerline.operators import forest as forests
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import read_pixel_rows

SEED = 1


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.labelled_rows(read_pixel_rows(spark, tables_dir))


def parse_pixel_rows(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Valid CSV lines as 36 features and a label; the others are listed in ``rejects_dir``."""
    pixel_row_rejects(spark, tables_dir).write.parquet(rejects_dir or fresh_dir(spark, "pixel-rejects"))
    return _rows(spark, tables_dir).select("row_no", "file", "features", "label")


def pixel_row_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that are not 36 numbers and a label, with the reason."""
    return ops.row_rejects(read_pixel_rows(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return ops.holdout_split(_rows(spark, tables_dir), seed).select("row_no", "split")


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows that several steps read, so that they are made once."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stratified_folds(_rows(spark, tables_dir))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _folds(spark, tables_dir).select("row_no", "label", "fold")


def gaussian_nb_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.gaussian_nb_fit(_rows(spark, tables_dir))


def gaussian_nb_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.gaussian_nb_cv(_stored(_folds(spark, tables_dir), "folds"))


def random_forest_cv(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return ops.forest_cv(_stored(_folds(spark, tables_dir), "folds"), seed=seed)


@dataclass
class TreeHoldout:
    """A tree fitted on the training split, with every row's prediction."""

    model: forests.Forest
    labels: list[float]
    predictions: DataFrame  # row_no, split, label, prediction


def fit_tree_holdout(spark: SparkSession, tables_dir: str, seed: int = SEED) -> TreeHoldout:
    rows = _stored(ops.holdout_split(_rows(spark, tables_dir), seed), "holdout")
    labels = ops.class_labels(rows)
    model = ops.fit_tree(rows.where(F.col("split") == "train"), labels, seed=seed)
    predictions = ops.predict(model, rows, labels).select("row_no", "split", "label", "prediction")
    return TreeHoldout(model, labels, predictions)


def decision_tree_holdout(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Train and test accuracy of the holdout tree."""
    return ops.accuracy_by(fit_tree_holdout(spark, tables_dir, seed).predictions, "split")


def decision_tree_predictions(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return fit_tree_holdout(spark, tables_dir, seed).predictions


def pixel_scoring_job(spark: SparkSession, tables_dir: str, seed: int = SEED,
                      model_dir: str | None = None) -> DataFrame:
    """Train a forest on the training split, save it, and classify the other rows
    with the reloaded model: ``row_no, file, prediction``.

    The rows to classify are used without their label, as new data would be.
    """
    model_dir = model_dir or fresh_dir(spark, "pixel-forest")
    rows = _stored(ops.holdout_split(_rows(spark, tables_dir), seed), "scoring")
    train = rows.where("split = 'train'")
    labels = ops.class_labels(train)
    forests.save(forests.fit(train, labels, seed), labels, model_dir)
    forest, labels = forests.load(spark, model_dir)
    unlabelled = rows.where("split = 'test'").select("row_no", "file", "features")
    return forests.classify(forest, unlabelled, labels).select("row_no", "file", "prediction")


def tune_forest(rows: DataFrame, depths: Sequence[int], seed: int, model_dir: str) -> DataFrame:
    """Choose how deep a forest's trees may grow, then save it under ``model_dir`` and measure it.

    Every depth is cross-validated on the ``train`` rows of ``rows`` (see
    ``holdout_split``); the best mean accuracy wins, the smaller depth on a tie.
    The reloaded forest is measured on the ``test`` rows, which have no part in
    the choice.  Columns: ``max_depth, mean_accuracy, chosen, test_accuracy``
    (null for depths not chosen).
    """
    spark = rows.sparkSession
    train = rows.where("split = 'train'").drop("split")
    folds = _stored(ops.stratified_folds(train), "tuning-folds")
    means = {depth: scores.agg(F.avg("accuracy")).first()[0]
             for depth, scores in ops.forest_cv_by_depth(folds, sorted(depths), seed).items()}
    best = max(means, key=means.get)  # the first, so the smallest, of equals
    labels = ops.class_labels(folds)
    forests.save(forests.fit(folds, labels, seed, max_depth=best), labels, model_dir)
    forest, labels = forests.load(spark, model_dir)
    tested = ops.accuracy_by(forests.classify(forest, rows.where("split = 'test'"), labels), "split").first()
    return spark.createDataFrame(
        [(depth, mean, depth == best, tested.accuracy if tested and depth == best else None)
         for depth, mean in means.items()],
        "max_depth int, mean_accuracy double, chosen boolean, test_accuracy double")


def forest_tuning_job(spark: SparkSession, tables_dir: str, depths: Sequence[int] = (5, 10, 30),
                      seed: int = SEED, model_dir: str | None = None) -> DataFrame:
    """The depth of the forest's trees chosen by cross-validation, see :func:`tune_forest`."""
    rows = _stored(ops.holdout_split(_rows(spark, tables_dir), seed), "tuning")
    return tune_forest(rows, depths, seed, model_dir or fresh_dir(spark, "tuned-forest"))


def confusion_matrix(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    preds = fit_tree_holdout(spark, tables_dir, seed).predictions
    return ops.confusion_matrix(preds.where(F.col("split") == "test"))


def tree_nodes(spark: SparkSession, tables_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    fitted = fit_tree_holdout(spark, tables_dir, seed)
    return ops.tree_nodes(spark, fitted.model, fitted.labels, out_dir or fresh_dir(spark, "tree"))


def _cv_scores(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    folds = _stored(_folds(spark, tables_dir), "folds")
    forest = _stored(ops.forest_cv(folds, seed=seed), "forest-scores").withColumn("model", F.lit("random_forest"))
    bayes = ops.gaussian_nb_cv(folds).withColumn("model", F.lit("gaussian_nb"))
    return forest.unionByName(bayes).select("model", "fold", "rows", "accuracy")


def score_summary(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return ops.score_summary(_cv_scores(spark, tables_dir, seed))


def two_sample_ttest(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return ops.two_sample_ttest(_cv_scores(spark, tables_dir, seed), "random_forest", "gaussian_nb")


def classifier_comparison(spark: SparkSession, tables_dir: str, seed: int = SEED,
                          out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """The whole classifier job.

    Writes under ``out_dir``: rejected lines, the tree's train and test
    accuracy, its test confusion matrix, its node table, the fold scores and
    the t-test.  Returns one row per model with its evaluation.
    """
    out_dir = out_dir or fresh_dir(spark, "classifiers")
    mode = "overwrite" if overwrite else "errorifexists"
    ops.row_rejects(read_pixel_rows(spark, tables_dir)).write.mode(mode).parquet(f"{out_dir}/rejects")

    def holdout_branch() -> None:
        fitted = fit_tree_holdout(spark, tables_dir, seed)
        ops.accuracy_by(fitted.predictions, "split").write.mode(mode).parquet(f"{out_dir}/tree_accuracy")
        (ops.confusion_matrix(fitted.predictions.where(F.col("split") == "test"))
         .write.mode(mode).parquet(f"{out_dir}/confusion_matrix"))
        (ops.tree_nodes(spark, fitted.model, fitted.labels, f"{out_dir}/tree_model")
         .write.mode(mode).parquet(f"{out_dir}/tree_nodes"))

    def cv_branch() -> None:
        _cv_scores(spark, tables_dir, seed).write.mode(mode).parquet(f"{out_dir}/fold_scores")

    # The holdout tree and the cross-validation are independent; submitting
    # them together lets their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(holdout_branch), pool.submit(cv_branch)]:
            done.result()
    scores = spark.read.parquet(f"{out_dir}/fold_scores")
    ops.two_sample_ttest(scores, "random_forest", "gaussian_nb").write.mode(mode).parquet(f"{out_dir}/ttest")
    tree_row = (spark.read.parquet(f"{out_dir}/tree_accuracy").where(F.col("split") == "test")
                .select(F.lit("decision_tree").alias("model"), F.lit("holdout").alias("evaluation"),
                        F.col("accuracy").alias("mean_accuracy"),
                        F.lit(None).cast("double").alias("std_accuracy")))
    cv_rows = ops.score_summary(scores).select(
        "model", F.lit("cv10").alias("evaluation"), "mean_accuracy", "std_accuracy")
    return tree_row.unionByName(cv_rows)
