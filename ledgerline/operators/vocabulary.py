"""Word statistics per mailbox: tokens, counts, top words and word features.

Counts come straight from cleaned messages: tokens are exploded per message
and counted with a partial-plus-final aggregation, so no per-mailbox string is
ever built.  The top-k cut is a ranked window that Spark limits per group
before the shuffle, and everything after it is bounded by k rows per mailbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.mailtext import word_tokens
from ledgerline.operators.indexing import prefix_offsets
from ledgerline.session import checkpoint_dir

MIN_WORD_LENGTH = 5
TOP_WORDS = 300


def tokens(texts: DataFrame, key: str = "mailbox", text: str = "text") -> DataFrame:
    """One row per token occurrence of a text column: ``key, word`` (lower-cased)."""
    return texts.select(key, F.explode(word_tokens(F.col(text))).alias("word"))


def tokens_with_position(cleaned: DataFrame) -> DataFrame:
    """Tokens of each mailbox's corpus with their 0-based position in it.

    The corpus is the mailbox's cleaned messages in message-id order, so a
    token's position is the number of tokens in earlier messages plus its index
    in its own message.  Those message offsets are a running sum computed in
    bounded blocks (:func:`prefix_offsets`), not in one task per mailbox.
    """
    per_message = cleaned.select("mailbox", "message_id",
                                 word_tokens(F.col("text")).alias("words"))
    offsets = prefix_offsets(per_message, ["mailbox"], ["message_id"],
                             weight=F.size("words"), output="start")
    return offsets.select("mailbox", "start", F.posexplode("words").alias("i", "word")).select(
        "mailbox", (F.col("start") + F.col("i")).cast("bigint").alias("position"), "word")


def long_words(words: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Tokens of at least ``min_length`` characters."""
    return words.where(F.char_length("word") >= min_length)


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per ``(mailbox, word)``."""
    return words.groupBy("mailbox", "word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words per mailbox, ties by word; ``word_rank`` from 1."""
    w = Window.partitionBy("mailbox").orderBy(F.desc("word_count"), F.asc("word"))
    return (counts.withColumn("word_rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("word_rank") <= k)
            .select("mailbox", "word", "word_rank", "word_count"))


def word_share(top: DataFrame) -> DataFrame:
    """Each kept word's count over the sum of the kept words' counts in its mailbox."""
    total = F.sum("word_count").over(Window.partitionBy("mailbox"))
    return top.withColumn("word_share", F.col("word_count") / total)


def word_features(shares: DataFrame) -> DataFrame:
    """``word_len, word_count, word_share`` per kept word, at full precision."""
    return shares.select("mailbox", "word", "word_rank",
                         F.char_length("word").cast("bigint").alias("word_len"),
                         "word_count", "word_share")


def feature_vector(features: DataFrame) -> DataFrame:
    """``mailbox, row_id, features``: row ids from 0 in rank order, vectors as doubles."""
    return features.select(
        "mailbox", (F.col("word_rank") - 1).cast("bigint").alias("row_id"),
        F.array(F.col("word_len").cast("double"), F.col("word_count").cast("double"),
                F.col("word_share")).alias("features"))


def feature_lines(features: DataFrame) -> DataFrame:
    """Headerless CSV text of each feature row: ``len,count,share`` with six decimals."""
    return features.select(
        "mailbox", (F.col("word_rank") - 1).cast("bigint").alias("row_id"),
        F.format_string("%d,%d,%.6f", "word_len", "word_count", "word_share").alias("line"))


def features_from_messages(cleaned: DataFrame, k: int = TOP_WORDS,
                           min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Cleaned messages -> word features, the whole featurising chain."""
    counts = word_counts(long_words(tokens(cleaned), min_length))
    return word_features(word_share(top_words(counts, k)))


def distinctive_words(counts: DataFrame) -> DataFrame:
    """How much each word sets its mailbox apart: ``mailbox, word, word_count, mailboxes, score``.

    ``mailboxes`` is the number of mailboxes that use the word.  The score is
    the word's share of its mailbox's words times the logarithm of all mailboxes
    over those: 0 for a word that all use.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    totals = counts.groupBy("mailbox").agg(F.sum("word_count").alias("total"))
    usage = counts.groupBy("word").agg(F.count(F.lit(1)).alias("mailboxes"))
    rarity = F.ln(F.lit(totals.count()) / F.col("mailboxes"))
    return (counts.join(usage, "word").join(totals, "mailbox")
            .select("mailbox", "word", "word_count", "mailboxes",
                    (F.col("word_count") / F.col("total") * rarity).alias("score")))
