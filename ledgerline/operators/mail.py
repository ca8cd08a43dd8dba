"""Mail-store operators: messages, statistics, cleaned lines and corpora.

A mail store is a table with one row per message file (``path, modified_at,
raw``).  The mailbox is the first directory under ``maildir/`` and groups every
per-mailbox result.  Cleaning is a per-row expression; only statistics and
corpora shuffle, by mailbox, after partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import mailtext as mt
from ledgerline.operators.graph import connected_components, weighted_rank
from ledgerline.session import written


def mail_paths(files: DataFrame) -> DataFrame:
    """Each path with the mailbox, folder and file name derived from it."""
    parts = mt.path_parts(F.col("path"))
    return files.select("path", parts["mailbox"].alias("mailbox"),
                        parts["folder"].alias("folder"), parts["file_name"].alias("file_name"))


def messages(files: DataFrame) -> DataFrame:
    """Readable messages: ``mailbox, folder, message_id, raw`` (null ``raw`` left out)."""
    parts = mt.path_parts(F.col("path"))
    return files.where(F.col("raw").isNotNull()).select(
        parts["mailbox"].alias("mailbox"), parts["folder"].alias("folder"),
        F.col("path").alias("message_id"), "raw")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files whose content could not be read (null ``raw``), for a rejects output."""
    return files.where(F.col("raw").isNull()).select("path", "modified_at")


def mailbox_stats(msgs: DataFrame, folders: Sequence[str] | None = None,
                  keep_empty: bool = False) -> DataFrame:
    """Per mailbox: ``messages`` and ``avg_bytes``, the floored mean UTF-8 size.

    ``folders`` restricts the count to messages whose folder's first segment is
    one of them.  Mailboxes whose messages total 0 bytes are left out unless
    ``keep_empty``.
    """
    if folders is not None:
        msgs = msgs.where(F.split_part("folder", F.lit("/"), F.lit(1)).isin(list(folders)))
    stats = msgs.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.octet_length("raw")).cast("bigint").alias("total_bytes"))
    if not keep_empty:
        stats = stats.where(F.col("total_bytes") > 0)
    return stats.select("mailbox", "messages",
                        F.expr("total_bytes div messages").alias("avg_bytes"),
                        "total_bytes")


def lines(msgs: DataFrame) -> DataFrame:
    """One row per message line: ``mailbox, message_id, line_no`` (from 1), ``text``."""
    return msgs.select("mailbox", "message_id",
                       F.posexplode(mt.message_lines(F.col("raw"))).alias("pos", "text")
                       ).select("mailbox", "message_id",
                                (F.col("pos") + 1).cast("bigint").alias("line_no"), "text")


def clean_lines(line_rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Lines cleaned for word statistics; empty results kept."""
    return line_rows.withColumn("text", mt.clean_line(F.col("text"), stop_words))


def cleaned_messages(msgs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """One row per message with its non-empty cleaned lines joined by spaces.

    The whole message is cleaned inside one row with higher-order functions, so
    no shuffle is needed to put its lines back together.
    """
    return msgs.select("mailbox", "message_id",
                       mt.clean_message_text(F.col("raw"), stop_words).alias("text"))


def mailbox_corpus(cleaned: DataFrame) -> DataFrame:
    """Each mailbox's cleaned messages joined by spaces in message-id order.

    Every mailbox with a message appears; its text is ``''`` when no line
    survives cleaning.  The text is one value per mailbox, so its size is the
    mailbox's cleaned size.
    """
    ordered = F.sort_array(F.collect_list(
        F.when(F.col("text") != "", F.struct("message_id", "text"))))
    return cleaned.groupBy("mailbox").agg(
        F.array_join(F.transform(ordered, lambda m: m["text"]), " ").alias("text"))


def mailbox_corpus_from_lines(clean: DataFrame) -> DataFrame:
    """:func:`mailbox_corpus` computed from per-line rows, for comparison."""
    per_message = clean.groupBy("mailbox", "message_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(
            F.when(F.col("text") != "", F.struct("line_no", "text")))), lambda x: x["text"]),
            " ").alias("text"))
    return mailbox_corpus(per_message)


def _headers(msgs: DataFrame) -> DataFrame:
    """Per file: ``message_id`` (its path), ``message``, ``senders``, ``recipients`` and ``subject``.

    Copies of a message in several folders or mailboxes have the same
    Message-ID and so the same ``message``; a file without one is its own.
    """
    headers = mt.header_lines(F.col("raw"))
    parsed = msgs.select(
        "message_id", F.get(mt.header_values(headers, "message-id"), F.lit(0)).alias("id"),
        mt.addresses(mt.header_values(headers, "from")).alias("senders"),
        mt.addresses(mt.header_values(headers, "to|cc|bcc")).alias("recipients"),
        mt.bare_subject(F.get(mt.header_values(headers, "subject"), F.lit(0))).alias("subject"))
    message = F.when(F.col("id") != "", F.concat(F.lit("id "), "id")).otherwise(F.concat(F.lit("file "), "message_id"))
    return parsed.withColumn("message", message).drop("id")


def exchanges(msgs: DataFrame) -> DataFrame:
    """Messages from each sender to each recipient: ``sender, recipient, messages``.

    Addresses come from the From, To, Cc and Bcc headers.  Copies of a message
    in several folders or mailboxes have the same Message-ID and count once.
    """
    return (_headers(msgs)
            .withColumn("sender", F.explode("senders")).withColumn("recipient", F.explode("recipients"))
            .select("sender", "recipient", "message").distinct()
            .groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("messages")))


def threads(msgs: DataFrame) -> DataFrame:
    """Group message files into conversations: ``path, thread_id, messages``.

    Messages don't say what they answer.  Two files belong together if they
    are copies of one message, or have the same subject (reply and forward marks
    aside) and an address in common; a thread is all that is connected this way.
    ``thread_id`` is its first path and ``messages`` counts different messages.

    Files are not compared in pairs: each is linked to the first file with the
    same message, and to the first with the same subject and address.
    """
    files = written(_headers(msgs).select("message_id", "message", "subject",
                                          F.array_union("senders", "recipients").alias("people")), "mail-headers")
    same_message = files.select("message_id", F.struct("message", F.lit("").alias("person")).alias("key"))
    same_subject = (files.where("subject != ''").withColumn("person", F.explode("people"))
                    .select("message_id", F.struct(F.concat(F.lit("subject "), "subject").alias("message"), "person")
                            .alias("key")))
    keys = same_message.unionByName(same_subject)
    first = keys.groupBy("key").agg(F.min("message_id").alias("first"), F.count(F.lit(1)).alias("files"))
    links = keys.join(first.where("files > 1").drop("files"), "key").select("message_id", "first")
    found = connected_components(links, "message_id", "first")
    grouped = files.join(found.withColumnRenamed("node", "message_id"), "message_id", "left").select(
        "message_id", "message", F.coalesce("component_id", "message_id").alias("thread_id"))
    sizes = (grouped.select("thread_id", "message").distinct()
             .groupBy("thread_id").agg(F.count(F.lit(1)).alias("messages")))
    return grouped.join(sizes, "thread_id").select(F.col("message_id").alias("path"), "thread_id", "messages")


def network_rank(exchanged: DataFrame, damping: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """How central each person of the mail network is: ``address, rank``.

    The PageRank of the graph of :func:`exchanges`, weighted by messages; mail to
    oneself doesn't count.  A person ranks high when people who rank high send
    them a large share of their mail.  Ranks sum to 1.
    """
    between = exchanged.where("sender != recipient")
    totals = between.groupBy("sender").agg(F.sum("messages").alias("sent"))
    links = between.join(totals.hint("merge"), "sender").select(
        F.col("sender").alias("source"), F.col("recipient").alias("target"),
        (F.col("messages") / F.col("sent")).alias("share"))
    return weighted_rank(links, damping, tolerance).withColumnRenamed("node", "address")
