"""Per-mailbox long-word counts kept current while message files arrive.

Each arriving message is cleaned and tokenised inside its row, its long words
are counted with a streaming aggregation in update mode, and the changed
counts are written to a versioned, replay-safe table (see
:mod:`ledgerline.streaming.sinks`).  Files are counted each time they arrive,
as copies in several folders are counted each time by the batch job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import mail as mail_ops
from ledgerline.operators import vocabulary as voc
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import load_stop_words
from ledgerline.streaming import sinks
from ledgerline.streaming.authlog import StreamPaths


def run_word_counts(spark: SparkSession, files_stream: DataFrame, stop_words: Sequence[str],
                    paths: StreamPaths) -> DataFrame:
    """Consume the available files and return ``mailbox, word, word_count``."""
    cleaned = mail_ops.cleaned_messages(mail_ops.messages(files_stream), stop_words)
    counts = voc.word_counts(voc.long_words(voc.tokens(cleaned)))
    sinks.run_to_end(sinks.start_versioned_upserts(counts, paths.counts, paths.checkpoint("words"),
                                                   ["mailbox", "word"]))
    return sinks.read_latest(spark, paths.counts, ["mailbox", "word"], ["word_count"],
                             "mailbox string, word string, word_count bigint")


def stream_word_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Long-word counts per mailbox over ``mail_files`` read as a stream."""
    paths = StreamPaths(state_dir or fresh_dir(spark, "stream-words"))
    files = sinks.stream_table(spark, tables_dir, "mail_files").select(
        "path", "modified_at", "raw")
    return run_word_counts(spark, files, load_stop_words(spark, tables_dir), paths).select(
        "mailbox", "word", F.col("word_count").cast("bigint"))
