"""Labelled numeric rows: parsing, splits, folds, naive Bayes and trees.

Rows are ``row_no, features array<double>, label double``.  Naive Bayes is a
pure aggregation: per class and feature a count, a sum and a sum of squares,
which gives every cross-validation model from one pass (a fold's model is the
totals minus that fold).  Trees and forests are tables, grown by
:mod:`ledgerline.operators.forest`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import numeric
from ledgerline.operators import forest
from ledgerline.operators.indexing import prefix_offsets

FEATURES = 36
FOLDS = 10
TEST_FRACTION = 0.3
#: Variance smoothing: this share of the largest feature variance is added to
#: every class variance, as Gaussian naive Bayes conventionally does.
VAR_SMOOTHING = 1e-9
MAX_CLASSES = 10_000


def parse_rows(lines: DataFrame, n_features: int = FEATURES) -> DataFrame:
    """Check each non-blank line; adds ``features``, ``label`` and ``reason``.

    ``reason`` is null for a valid line, ``width`` when it does not hold
    ``n_features + 1`` fields and ``number`` when a field is not a finite
    decimal number.  Blank lines are dropped.
    """
    stripped = numeric.strip_ascii_whitespace(F.col("line"))
    # The parse is a column of its own, so later expressions read it instead
    # of evaluating it again inside each conditional.
    parsed = (lines.withColumn("_s", stripped).where(F.col("_s") != "")
              .withColumn("_p", numeric.numeric_line(F.col("_s"), n_features + 1)))
    reason = (F.when(F.col("_p.fields") != n_features + 1, F.lit("width"))
              .when(F.col("_p.values").isNull(), F.lit("number")))
    values = F.col("_p.values")
    return (parsed.withColumn("reason", reason)
            .withColumn("features", F.slice(values, 1, n_features))
            .withColumn("label", F.element_at(values, n_features + 1))
            .drop("_s", "_p"))


def labelled_rows(lines: DataFrame, n_features: int = FEATURES) -> DataFrame:
    """Valid lines as ``row_no, file, features, label``."""
    return (parse_rows(lines, n_features).where(F.col("reason").isNull())
            .select("row_no", "file", "features", "label"))


def row_rejects(lines: DataFrame, n_features: int = FEATURES) -> DataFrame:
    """Invalid non-blank lines as ``row_no, file, line, reason``."""
    return (parse_rows(lines, n_features).where(F.col("reason").isNotNull())
            .select("row_no", "file", "line", "reason"))


def unit_hash(key: Column, seed: int) -> Column:
    """A seeded pseudo-random number in [0, 1) that depends on ``key`` alone."""
    scale = 1 << 53
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(scale)).cast("double") / scale


def holdout_split(rows: DataFrame, seed: int = 1, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Adds ``split``: ``test`` for about ``test_fraction`` of rows, by a hash of ``row_no``.

    The assignment does not depend on partitioning or on the other rows, so it
    is the repeatable form of ``randomSplit``.  It is not stratified.
    """
    return rows.withColumn("split", F.when(unit_hash(F.col("row_no"), seed) < test_fraction,
                                           F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(rows: DataFrame, k: int = FOLDS) -> DataFrame:
    """Adds ``fold``: per label, rows in ``row_no`` order cut into ``k`` consecutive runs.

    With n rows of a label, the first ``n mod k`` runs hold ``ceil(n/k)`` rows
    and the rest ``floor(n/k)``.  Ranks within a label come from
    :func:`prefix_offsets`, so a large class is never ranked in one task.
    """
    ranked = prefix_offsets(rows, ["label"], ["row_no"], output="_rank")
    # Class sizes from the (checkpointed) ranked rows, so the input is not
    # computed again.  There are few: the class count is checked.
    class_labels(ranked)
    sizes = ranked.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    q = F.expr(f"_n div {k}")
    rem = F.col("_n") % k
    big = rem * (q + 1)
    fold = F.when(F.col("_rank") < big, F.expr(f"_rank div ((_n div {k}) + 1)")).otherwise(
        rem + F.expr(f"(_rank - (_n % {k}) * ((_n div {k}) + 1)) div greatest(_n div {k}, 1)"))
    return ranked.join(F.broadcast(sizes), "label").withColumn("fold", fold.cast("int")).drop("_rank", "_n")


def _moments(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` and feature index: count, mean and sum of squared distances from it."""
    return (rows.select(*keys, F.posexplode("features").alias("i", "x"))
            .groupBy(*keys, "i").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                                     (F.var_pop("x") * F.count(F.lit(1))).alias("m2")))


def _merged(parts: str) -> list[Column]:
    """``n, mean, m2`` of an array column of such moments, taken together."""
    n = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, p: total + p["n"])
    mean = F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["n"] * p["mean"]) / n
    m2 = F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["m2"]
                     + p["n"] * (p["mean"] - mean) * (p["mean"] - mean))
    return [n.alias("n"), mean.alias("mean"), m2.alias("m2")]


def _nb_model(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Gaussian naive Bayes per ``keys`` from per-(key, label, feature) moments."""
    per_feature = moments.withColumn("var", F.col("m2") / F.col("n"))
    overall = (moments.groupBy(*keys, "i")
               .agg(F.sort_array(F.collect_list(F.struct("label", "n", "mean", "m2"))).alias("parts"))
               .select(*keys, *_merged("parts"))
               .groupBy(*keys).agg((F.max(F.col("m2") / F.col("n")) * VAR_SMOOTHING).alias("eps")))
    per_class = per_feature.groupBy(*keys, "label").agg(
        F.first("n").alias("rows"),
        F.sort_array(F.collect_list(F.struct("i", "mean", "var"))).alias("stats"))
    totals = per_class.groupBy(*keys).agg(F.sum("rows").alias("_all"))
    joined = per_class.join(overall, list(keys)).join(totals, list(keys))
    return joined.select(
        *keys, "label", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.col("_all")).alias("prior"),
        F.transform("stats", lambda s: s["mean"]).alias("mean"),
        F.transform("stats", lambda s: s["var"] + F.col("eps")).alias("variance"))


def gaussian_nb_fit(rows: DataFrame) -> DataFrame:
    """Class priors, per-class feature means and smoothed population variances."""
    moments = _moments(rows.withColumn("_all", F.lit(0)), ["_all", "label"])
    return _nb_model(moments.withColumnRenamed("_all", "_g"), ["_g"]).drop("_g")


def _nb_scores(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the models of each key into one array, sorted by label.

    Each class carries the parts of its score that do not depend on the row:
    ``constant`` = log prior - sum of log(2 pi variance) / 2, and
    ``precision`` = 1 / (2 variance) per feature.
    """
    half_log_2pi = 0.5 * math.log(2 * math.pi)
    constant = F.log("prior") - F.aggregate(
        "variance", F.lit(0.0), lambda acc, v: acc + F.lit(half_log_2pi) + 0.5 * F.log(v))
    entry = F.struct("label", constant.alias("constant"), "mean",
                     F.transform("variance", lambda v: 1.0 / (2 * v)).alias("precision"))
    return models.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("models"))


def nb_predict(rows: DataFrame, packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``prediction``: the label of highest log prior plus Gaussian log
    likelihood; ties go to the smaller label."""
    def score(m: Column) -> Column:
        terms = F.arrays_zip(F.col("features").alias("x"), m["mean"].alias("mu"),
                             m["precision"].alias("p"))
        spread = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + (t["x"] - t["mu"])
                             * (t["x"] - t["mu"]) * t["p"])
        return F.struct((m["constant"] - spread).alias("score"), (-m["label"]).alias("neg_label"))

    best = F.array_max(F.transform("models", score))
    return rows.join(packed, list(keys)).withColumn(
        "prediction", -best["neg_label"]).drop("models")


def gaussian_nb_cv(rows_with_folds: DataFrame, k: int = FOLDS) -> DataFrame:
    """Per fold: rows and accuracy of a model fitted on the other folds.

    One aggregation gives per-(fold, label, feature) moments; a fold's training
    moments are those of the other folds merged, so the models of all folds cost
    one pass over the data.  They are small (the class count is checked first)
    and are sent to the rows.
    """
    class_labels(rows_with_folds)
    train = (_moments(rows_with_folds, ["fold", "label"]).groupBy("label", "i")
             .agg(F.sort_array(F.collect_list(F.struct("fold", "n", "mean", "m2"))).alias("folds"))
             .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
             .withColumn("parts", F.filter("folds", lambda p: p["fold"] != F.col("fold")))
             .where(F.size("parts") > 0)
             .select("fold", "label", "i", *_merged("parts")))
    packed = _nb_scores(_nb_model(train, ["fold"]), ["fold"])
    predicted = nb_predict(rows_with_folds, F.broadcast(packed), ["fold"])
    return accuracy_by(predicted, "fold")


def accuracy_by(predicted: DataFrame, key: str) -> DataFrame:
    """Per ``key``: ``rows`` and ``accuracy``, the share with prediction equal to label."""
    return predicted.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def class_labels(rows: DataFrame, max_classes: int = MAX_CLASSES) -> list[float]:
    """The distinct labels, sorted; the class count is checked before collecting."""
    labels = [r.label for r in rows.select("label").distinct().limit(max_classes + 1).collect()]
    if len(labels) > max_classes:
        raise ValueError(f"more than {max_classes} classes")
    return sorted(labels)


def fit_tree(train: DataFrame, labels: Sequence[float], seed: int = 1, max_depth: int = 30) -> forest.Forest:
    """A Gini classification tree grown to pure leaves or ``max_depth``."""
    # Every row costs more than in a forest, whose trees look at few features.
    return forest.fit(train, labels, seed, num_trees=1, max_depth=max_depth, random=False,
                      task_rows=forest.TASK_ROWS // 4)


def predict(model: forest.Forest, rows: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Adds ``prediction`` as an original label value; ``rows`` need no label."""
    return forest.classify(model, rows, labels)


def forest_cv(rows_with_folds: DataFrame, seed: int = 1, num_trees: int = 10, max_depth: int = 30) -> DataFrame:
    """Per fold: rows and accuracy of a forest trained on the other folds.

    The trees of all folds grow together, in the same passes over the rows.
    """
    return forest_cv_by_depth(rows_with_folds, [max_depth], seed, num_trees)[max_depth]


def forest_cv_by_depth(rows_with_folds: DataFrame, depths: Sequence[int], seed: int = 1,
                       num_trees: int = 10) -> dict[int, DataFrame]:
    """:func:`forest_cv` for several depths.

    A tree of less depth is the upper part of a deeper one, so trees grow once.
    """
    labels = class_labels(rows_with_folds)
    folds = sorted(r.fold for r in rows_with_folds.select("fold").distinct().collect())
    grown = forest.fit(rows_with_folds, labels, seed, num_trees, max(depths), folds=folds)
    fitted = {d: grown if d == max(depths) else forest.cut_off(grown, d) for d in depths}
    return {d: accuracy_by(forest.classify(f, rows_with_folds, labels), "fold") for d, f in fitted.items()}


def tree_nodes(spark: SparkSession, model: forest.Forest, labels: Sequence[float], path: str) -> DataFrame:
    """The fitted tree as a node table, numbered in pre-order from the root.

    The model is saved under ``path`` and the table made from what is read back.
    """
    forest.save(model, labels, path)
    return forest.node_table(*forest.load(spark, path)).orderBy("node_id")


def confusion_matrix(predicted: DataFrame) -> DataFrame:
    """Counts by true and predicted class over every pair of classes seen, zeros included.

    The class grid is built by exploding the class list twice, so its size is
    the square of the number of classes, not of the rows.
    """
    classes = predicted.select(F.col("label").alias("c")).union(
        predicted.select(F.col("prediction").alias("c"))).agg(
        F.sort_array(F.collect_set("c")).alias("cs"))
    grid = (classes.select(F.explode("cs").alias("label"), "cs")
            .select("label", F.explode("cs").alias("prediction")))
    counts = predicted.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def score_summary(scores: DataFrame) -> DataFrame:
    """Per model: folds, plain mean and population deviation of fold accuracies."""
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"))


def two_sample_ttest(scores: DataFrame, first: str, second: str) -> DataFrame:
    """Unpaired two-sample t-test on pooled variance between two models' scores.

    ``t`` is positive when ``first`` scores higher; ``p`` is two-sided, from the
    regularised incomplete beta function at ``df / (df + t^2)``.  Both are null
    when the pooled variance is zero.  The test treats the samples as
    independent even when they share folds.
    """
    stats = scores.where(F.col("model").isin(first, second)).groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("accuracy").alias("m"),
        F.var_samp("accuracy").alias("v"))

    def pick(name: str, c: str) -> Column:
        return F.max(F.when(F.col("model") == name, F.col(c)))

    one = stats.agg(pick(first, "n").alias("n1"), pick(first, "m").alias("m1"),
                    pick(first, "v").alias("v1"), pick(second, "n").alias("n2"),
                    pick(second, "m").alias("m2"), pick(second, "v").alias("v2"))
    dof = F.col("n1") + F.col("n2") - 2
    pooled = ((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2")) / dof
    t = F.when(pooled > 0, (F.col("m1") - F.col("m2"))
               / F.sqrt(pooled * (1.0 / F.col("n1") + 1.0 / F.col("n2"))))
    x = dof / (dof + t * t)
    p = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Beta"),
                        F.lit("regularizedBeta"), x, dof / 2.0, F.lit(0.5)).cast("double")
    return one.select(t.alias("t"), dof.cast("int").alias("df"), F.when(t.isNotNull(), p).alias("p"))
