"""Per-mailbox k-means and topic models over the word features, plus topics
over the messages themselves.

Models are tables: k-means centres ``mailbox, cluster, center`` and topic
weights ``mailbox, vocab_size, topic, term, weight``.  Saving writes them with
``partitionBy('mailbox')``, so each mailbox's model sits in a folder named
after it, and loading reads them back unchanged.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import kmeans as km
from ledgerline.operators import lda
from ledgerline.operators import mail as mail_ops
from ledgerline.operators import vocabulary as voc
from ledgerline.plans.mail import indexed_word_vectors
from ledgerline.session import checkpoint_dir, fresh_dir
from ledgerline.sources.tables import load_stop_words, read_mail_files

SEED = 1
KEY = "mailbox"


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-feature vectors, checkpointed once: fitting, costing and
    assigning all read them, and the mail pipeline behind them is long."""
    checkpoint_dir(spark)
    return indexed_word_vectors(spark, tables_dir).checkpoint(eager=True)


def fit_mailbox_kmeans(points: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Fit every mailbox's restarts; returns ``(kept centres, restart costs)``."""
    centres = km.fit(points, KEY, seed=seed)
    costs = km.restart_costs(points, centres, KEY).persist(StorageLevel.MEMORY_AND_DISK)
    return km.kept_centres(centres, costs, KEY), costs


def mailbox_kmeans(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Four centres per mailbox, best of ten restarts, with each centre's size."""
    points = _points(spark, tables_dir)
    model, _ = fit_mailbox_kmeans(points, seed)
    return km.model_with_sizes(model, km.assignments(points, model, KEY), KEY)


def kmeans_restart_costs(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    _, costs = fit_mailbox_kmeans(_points(spark, tables_dir), seed)
    return costs.select(KEY, F.col("restart").cast("int"), "sum_squared_distance", "kept")


def kmeans_assign(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    points = _points(spark, tables_dir)
    model, _ = fit_mailbox_kmeans(points, seed)
    return km.assignments(points, model, KEY)


def kmeans_cost(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    points = _points(spark, tables_dir)
    model, _ = fit_mailbox_kmeans(points, seed)
    return km.costs(km.assignments(points, model, KEY), KEY)


def save_kmeans(model: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save per-mailbox centres, one folder per mailbox; fails if ``path`` exists
    unless ``overwrite``."""
    (model.select(KEY, "cluster", "center").write.mode("overwrite" if overwrite else "errorifexists")
     .partitionBy(KEY).parquet(path))


def load_kmeans(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(f"cluster int, center array<double>, {KEY} string").parquet(path)
            .select(KEY, "cluster", "center"))


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def kmeans_model_round_trip(spark: SparkSession, tables_dir: str, seed: int = SEED,
                            path: str | None = None) -> DataFrame:
    """Save the per-mailbox models and return them as loaded back."""
    model, _ = fit_mailbox_kmeans(_points(spark, tables_dir), seed)
    path = path or fresh_dir(spark, "kmeans-models")
    save_kmeans(model, path)
    return load_kmeans(spark, path)


def mail_kmeans_job(spark: SparkSession, tables_dir: str, seed: int = SEED,
                    out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fit, save, reload and check the per-mailbox models; report their costs.

    Costs are recomputed from the reloaded centres, so the reported sums are
    those of the saved models.
    """
    out_dir = out_dir or fresh_dir(spark, "mail-kmeans")
    points = _points(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model, _ = fit_mailbox_kmeans(points, seed)
    save_kmeans(model, f"{out_dir}/models", overwrite=overwrite)
    loaded = load_kmeans(spark, f"{out_dir}/models")
    if not _same_rows(loaded, model.select(KEY, "cluster", "center")):
        raise RuntimeError("reloaded k-means models differ from the saved ones")
    cost = km.costs(km.assignments(points, loaded, KEY), KEY)
    centers = loaded.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.transform(F.sort_array(F.collect_list(F.struct("cluster", "center"))),
                    lambda c: c["center"]).alias("centers"))
    return centers.join(cost, KEY).select(KEY, "clusters", "sum_distance", "sum_squared_distance",
                                          "centers")


def kmeans_all_mailboxes(spark: SparkSession, tables_dir: str, seed: int = SEED,
                         path: str | None = None) -> DataFrame:
    """One four-centre k-means over the word features of every mailbox together,
    best of ten restarts, saved as a model and reloaded: ``cluster, center, size``."""
    path = path or fresh_dir(spark, "kmeans-all")
    return km.fit_single_ml(_points(spark, tables_dir), path, seed=seed)


def fit_mailbox_topics(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return lda.fit_grouped(_points(spark, tables_dir), KEY, seed=seed)


def save_topics(topics: DataFrame, path: str, overwrite: bool = False) -> None:
    (topics.write.mode("overwrite" if overwrite else "errorifexists").partitionBy(KEY).parquet(path))


def load_topics(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(f"vocab_size int, topic int, term int, weight double, {KEY} string")
            .parquet(path).select(KEY, "vocab_size", "topic", "term", "weight"))


def mail_lda_job(spark: SparkSession, tables_dir: str, seed: int = SEED,
                 out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fit three topics per mailbox over its indexed feature vectors, save the
    models under each mailbox's name, reload and check them."""
    out_dir = out_dir or fresh_dir(spark, "mail-lda")
    topics = fit_mailbox_topics(spark, tables_dir, seed).persist(StorageLevel.MEMORY_AND_DISK)
    save_topics(topics, f"{out_dir}/models", overwrite=overwrite)
    loaded = load_topics(spark, f"{out_dir}/models")
    keys = [KEY, "topic", "term"]
    differ = (topics.select(*keys, F.col("weight").alias("a"))
              .join(loaded.select(*keys, F.col("weight").alias("b")), keys, "full")
              .where(F.col("a").isNull() | F.col("b").isNull()
                     | (F.abs(F.col("a") - F.col("b")) > 1e-12 * F.abs(F.col("a")))))
    if not differ.isEmpty():
        raise RuntimeError("reloaded topic models differ from the saved ones")
    return loaded


def lda_model_round_trip(spark: SparkSession, tables_dir: str, seed: int = SEED,
                         path: str | None = None) -> DataFrame:
    path = path or fresh_dir(spark, "lda-models")
    save_topics(fit_mailbox_topics(spark, tables_dir, seed), path)
    return load_topics(spark, path).select(KEY, "topic", "term", "weight")


def _message_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = mail_ops.messages(read_mail_files(spark, tables_dir))
    cleaned = mail_ops.cleaned_messages(msgs, load_stop_words(spark, tables_dir))
    return cleaned.select(F.col("message_id").alias("doc_id"),
                          F.filter(voc.word_tokens(F.col("text")),
                                   lambda w: F.char_length(w) >= voc.MIN_WORD_LENGTH).alias("words"))


def message_topics(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Three topics over the messages, each a document of its cleaned long words.

    Returns every word's rank and weight in each topic: ``topic, rank, word, weight``.
    """
    return lda.fit_corpus_topics(_message_documents(spark, tables_dir), seed=seed).topics()


def message_lda_job(spark: SparkSession, tables_dir: str, seed: int = SEED,
                    out_dir: str | None = None) -> DataFrame:
    """The whole topic job over messages: fit three topics by expectation maximisation,
    save the model, reload and check it, and return every word's occurrences in each topic."""
    path = out_dir or fresh_dir(spark, "message-lda")
    fitted = lda.fit_corpus_topics(_message_documents(spark, tables_dir), seed=seed)
    fitted.save(path)
    loaded = lda.CorpusTopics.load(spark, path)
    if not fitted.terms.exceptAll(loaded.terms).isEmpty() or fitted.terms.count() != loaded.terms.count():
        raise RuntimeError("the reloaded topic model differs from the saved one")
    return loaded.occurrences()


def message_topic_mixture(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each message's mixture of the three message-level topics: ``message_id, mixture``.

    Messages without long words have no mixture and no row.
    """
    documents = _message_documents(spark, tables_dir)
    return lda.fit_corpus_topics(documents, seed=seed).mixtures(documents).withColumnRenamed("doc_id", "message_id")
