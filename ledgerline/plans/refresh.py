"""Keep per-mailbox cleaned corpora current as mail files are added or changed.

A state folder holds three tables:

- ``manifest/run=<n>``: every file's path, modification time and mailbox as
  seen by run ``n``;
- ``corpora``: one row per mailbox (corpus text and message statistics),
  partitioned by mailbox;
- ``commits/run=<n>``: written last, marking run ``n`` complete.

A run compares the current files with the manifest of the last committed run.
A file is changed when its path is new or gone, or its modification time
differs or is unknown.  Only mailboxes holding a changed file are rebuilt, from
all of their current files, and their corpus partitions are replaced with a
dynamic partition overwrite.  A run that stops before its commit is simply run
again: it finds the same changes and rewrites the same partitions, so text is
never appended twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.mailtext import path_parts
from ledgerline.operators import mail as ops
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import load_stop_words, read_mail_files

CORPUS_SCHEMA = "mailbox string, text string, messages bigint, total_bytes bigint, avg_bytes bigint"


def _last_committed_run(spark: SparkSession, state_dir: str) -> int:
    try:
        row = spark.read.parquet(f"{state_dir}/commits").agg(F.max("run")).first()
    except AnalysisException:
        return -1
    return -1 if row[0] is None else int(row[0])


def _manifest(spark: SparkSession, state_dir: str, run: int) -> DataFrame:
    if run < 0:
        return spark.createDataFrame([], "path string, modified_at timestamp, mailbox string")
    return spark.read.parquet(f"{state_dir}/manifest/run={run}")


def changed_mailboxes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Mailboxes holding a file that is new, gone, or has a new or unknown time."""
    cur = current.select("path", F.col("modified_at").alias("cur_t"), F.col("mailbox").alias("cur_m"))
    prev = previous.select("path", F.col("modified_at").alias("prev_t"), F.col("mailbox").alias("prev_m"))
    changed = cur.join(prev, "path", "full").where(
        F.col("cur_m").isNull() | F.col("prev_m").isNull() | F.col("cur_t").isNull()
        | ~F.col("cur_t").eqNullSafe(F.col("prev_t")))
    return changed.select(F.coalesce("cur_m", "prev_m").alias("mailbox")).distinct()


def rebuild(files: DataFrame, affected: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Corpus and statistics of each affected mailbox from its current files.

    A mailbox left without readable messages gets a row with null text, which
    marks its stored corpus as removed.
    """
    msgs = ops.messages(files).join(affected, "mailbox", "left_semi")
    corpus = ops.mailbox_corpus(ops.cleaned_messages(msgs, stop_words))
    stats = ops.mailbox_stats(msgs, keep_empty=True)
    return (affected.join(corpus, "mailbox", "left").join(stats, "mailbox", "left")
            .select("mailbox", "text", "messages", "total_bytes", "avg_bytes"))


def refresh_corpora(spark: SparkSession, files: DataFrame, stop_words: Sequence[str],
                    state_dir: str, stop_after: str | None = None) -> DataFrame:
    """One run; returns the stored corpora (``mailbox, text``) after it.

    ``stop_after`` ('corpora' or 'manifest') ends the run early, as an
    interruption would, leaving it uncommitted.
    """
    last = _last_committed_run(spark, state_dir)
    run = last + 1
    parts = path_parts(F.col("path"))
    current = files.select("path", "modified_at", parts["mailbox"].alias("mailbox"))
    affected = changed_mailboxes(current, _manifest(spark, state_dir, last)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        (rebuild(files, affected, stop_words).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("mailbox")
         .parquet(f"{state_dir}/corpora"))
    finally:
        affected.unpersist()
    if stop_after != "corpora":
        current.write.mode("overwrite").parquet(f"{state_dir}/manifest/run={run}")
        if stop_after != "manifest":
            (spark.createDataFrame([(run,)], "run int").write.mode("overwrite")
             .parquet(f"{state_dir}/commits/run={run}"))
    return stored_corpora(spark, state_dir)


def stored_corpora(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current corpora: ``mailbox, text`` for mailboxes with messages."""
    try:
        stored = spark.read.schema(CORPUS_SCHEMA).parquet(f"{state_dir}/corpora")
    except AnalysisException:
        return spark.createDataFrame([], "mailbox string, text string")
    return stored.where(F.col("text").isNotNull()).select("mailbox", "text")


def refresh_mailbox_corpora(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Refresh the corpora kept in ``state_dir`` from the ``mail_files`` table and return them.

    Without an earlier state every mailbox is built.
    """
    state_dir = state_dir or fresh_dir(spark, "corpora-state")
    files = read_mail_files(spark, tables_dir)
    stop = load_stop_words(spark, tables_dir)
    return refresh_corpora(spark, files, stop, state_dir)
