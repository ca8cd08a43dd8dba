"""Mail cleaning and word statistics over ``mail_files`` and ``stop_words``.

Each function takes a session and the folder of input tables and returns a
DataFrame.  The jobs (:func:`mail_cleaning_job`, :func:`word_feature_job`)
also write their files and refuse to replace existing output unless asked to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import mailtext as mt
from ledgerline.operators import mail as ops
from ledgerline.operators import vocabulary as voc
from ledgerline.operators.sketches import approx_distinct
from ledgerline.session import checkpoint_dir, fresh_dir, require_absent
from ledgerline.sources import textfiles
from ledgerline.sources.tables import load_stop_words, read_mail_files


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.messages(read_mail_files(spark, tables_dir))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cleaned_messages(_messages(spark, tables_dir), load_stop_words(spark, tables_dir))


def read_mail_store(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Messages as ``mailbox, folder, message_id, raw``; unreadable files are listed in ``rejects_dir``."""
    unreadable_mail_files(spark, tables_dir).write.parquet(rejects_dir or fresh_dir(spark, "mail-rejects"))
    return _messages(spark, tables_dir)


def unreadable_mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects of :func:`read_mail_store`: files whose content is null."""
    return ops.unreadable_files(read_mail_files(spark, tables_dir))


def mailbox_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mail_paths(read_mail_files(spark, tables_dir))


def mailbox_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per mailbox and their floored mean size in bytes."""
    return ops.mailbox_stats(_messages(spark, tables_dir)).drop("total_bytes")


def sent_mail_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`mailbox_stats`, for messages in sent-mail folders only."""
    return ops.mailbox_stats(_messages(spark, tables_dir), folders=mt.SENT_FOLDERS).drop("total_bytes")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lines(_messages(spark, tables_dir))


def strip_subject_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select(
        "message_id", "line_no", mt.strip_subject_tag(F.col("text")).alias("text"))


def scrub_mail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select(
        "message_id", "line_no", mt.scrub_line(mt.strip_subject_tag(F.col("text"))).alias("text"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    stop = load_stop_words(spark, tables_dir)
    return _lines(spark, tables_dir).select(
        "message_id", "line_no", mt.remove_stop_words(F.col("text"), stop).alias("text"))


def clean_message_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    stop = load_stop_words(spark, tables_dir)
    return ops.clean_lines(_lines(spark, tables_dir), stop).select(
        "mailbox", "message_id", "line_no", "text")


def mailbox_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mailbox_corpus(_cleaned(spark, tables_dir))


def mail_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Clean the mail store, write one corpus per mailbox and the unreadable
    files, and return message count and mean size per mailbox."""
    out_dir = out_dir or fresh_dir(spark, "mail-cleaning")
    if not overwrite:
        require_absent(spark, [f"{out_dir}/corpora", f"{out_dir}/rejects"])
    files = read_mail_files(spark, tables_dir)
    msgs = ops.messages(files)
    stop = load_stop_words(spark, tables_dir)
    textfiles.write_joined_texts(ops.cleaned_messages(msgs, stop), f"{out_dir}/corpora", overwrite=overwrite)
    (ops.unreadable_files(files).write.mode("overwrite" if overwrite else "errorifexists")
     .parquet(f"{out_dir}/rejects"))
    return ops.mailbox_stats(msgs).drop("total_bytes")


def read_mailbox_corpora(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each mailbox corpus to its own file, then read the files back whole."""
    out_dir = out_dir or fresh_dir(spark, "corpora")
    textfiles.write_joined_texts(_cleaned(spark, tables_dir), out_dir)
    return textfiles.read_texts(spark, out_dir, separator=" ")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case tokens of each mailbox corpus with their 0-based position."""
    return voc.tokens_with_position(_cleaned(spark, tables_dir))


def long_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.long_words(tokenize_words(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.word_counts(voc.long_words(voc.tokens(_cleaned(spark, tables_dir))))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.top_words(_counts(spark, tables_dir))


def word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.word_share(voc.top_words(_counts(spark, tables_dir)))


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each word sets its mailbox apart from the others."""
    return voc.distinctive_words(_counts(spark, tables_dir))


def mail_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who writes to whom, and how many messages."""
    return ops.exchanges(_messages(spark, tables_dir))


def word_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.features_from_messages(_cleaned(spark, tables_dir))


def word_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.feature_lines(word_features(spark, tables_dir))


def indexed_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return voc.feature_vector(word_features(spark, tables_dir))


def write_word_feature_files(features: DataFrame, out_dir: str, overwrite: bool = False) -> None:
    """One headerless CSV per mailbox, most frequent word first (at most k lines each)."""
    textfiles.write_ordered_lines(voc.feature_lines(features), out_dir, key="mailbox",
                                  order="row_id", overwrite=overwrite)


def word_feature_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """From the mail store to per-mailbox top-word features written as CSV files."""
    out_dir = out_dir or fresh_dir(spark, "word-features")
    # At most 300 rows a mailbox, needed for the files and for the result.
    checkpoint_dir(spark)
    features = word_features(spark, tables_dir).checkpoint()
    write_word_feature_files(features, out_dir, overwrite=overwrite)
    return features


def read_word_feature_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word-feature files, then read them back as vectors with row ids."""
    out_dir = out_dir or fresh_dir(spark, "word-features")
    write_word_feature_files(word_features(spark, tables_dir), out_dir)
    return load_word_vectors(spark, out_dir)


def load_word_vectors(spark: SparkSession, in_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """The vectors in a folder of word-feature files; lines that do not parse are listed in ``rejects_dir``."""
    vectors, rejects = textfiles.read_numeric_files(spark, in_dir)
    rejects.write.parquet(rejects_dir or fresh_dir(spark, "word-feature-rejects"))
    return vectors


def approx_distinct_words_by_mailbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact long-word occurrences and an HLL++ estimate of distinct long words."""
    words = voc.long_words(voc.tokens(_cleaned(spark, tables_dir)))
    return approx_distinct(words, "mailbox", "word", "long_words", "distinct_words")


def mail_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message files grouped into conversations by subject and shared addresses."""
    return ops.threads(_messages(spark, tables_dir))


def mail_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each person of the mail network is."""
    return ops.network_rank(ops.exchanges(_messages(spark, tables_dir)))


def mailbox_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per mailbox: volume and size, word totals and its top word.

    All inputs are one row per mailbox (or per mailbox and word, aggregated
    first), so the joins are between per-mailbox tables.
    """
    msgs = _messages(spark, tables_dir)
    stats = ops.mailbox_stats(msgs, keep_empty=True).select("mailbox", "messages", "total_bytes")
    cleaned = ops.cleaned_messages(msgs, load_stop_words(spark, tables_dir))
    counts = voc.word_counts(voc.long_words(voc.tokens(cleaned)))
    totals = counts.groupBy("mailbox").agg(
        F.sum("word_count").cast("bigint").alias("long_words"),
        F.count(F.lit(1)).alias("distinct_long_words"))
    top = (voc.word_share(voc.top_words(counts)).where(F.col("word_rank") == 1)
           .select("mailbox", F.col("word").alias("top_word"), F.col("word_share").alias("top_share")))
    return (stats.join(totals, "mailbox", "left").join(top, "mailbox", "left")
            .select("mailbox", "messages", "total_bytes",
                    F.coalesce("long_words", F.lit(0)).cast("bigint").alias("long_words"),
                    F.coalesce("distinct_long_words", F.lit(0)).cast("bigint").alias("distinct_long_words"),
                    "top_word", "top_share"))
