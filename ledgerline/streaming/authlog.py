"""Failed-login counts kept current over the log read as a stream.

Repeated deliveries are removed with streaming ``dropDuplicates`` on
``(host, seq)``; its state (RocksDB when configured, partitioned by key) is
the memory of every failure already counted, so a copy is dropped however
late it arrives, and a failure is counted however late it arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.authlog import syslog_event_time
from ledgerline.operators import authlog as ops
from ledgerline.session import fresh_dir
from ledgerline.streaming import sinks

COUNT_SCHEMA = {"remote_ip": "remote_ip string, attempts bigint",
                "username": "username string, attempts bigint"}
REJECT_SCHEMA = "host string, seq bigint, line string, reason string"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoints."""

    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def run_failure_counts(spark: SparkSession, log_stream: DataFrame, key: str, paths: StreamPaths,
                       with_rejects: bool = True) -> DataFrame:
    """Consume the available log and return the running failure count per ``key``."""
    parsed = ops.parsed_failure_lines(log_stream).select(
        "host", "seq", "received_at", "line", "remote_ip", "username", "reason")
    failures = parsed.where(F.col("reason").isNull()).dropDuplicates(ops.FAILURE_KEY)
    counts = failures.groupBy(key).agg(F.count(F.lit(1)).alias("attempts"))
    queries = [sinks.start_versioned_upserts(counts, paths.counts, paths.checkpoint(f"by_{key}"), [key])]
    if with_rejects:
        rejects = parsed.where(F.col("reason").isNotNull()).dropDuplicates(ops.FAILURE_KEY)
        queries.append(sinks.start_batches(rejects.select("host", "seq", "line", "reason"),
                                           paths.rejects, paths.checkpoint("rejects")))
    sinks.run_to_end(*queries)
    return sinks.read_latest(spark, paths.counts, [key], ["attempts"], COUNT_SCHEMA[key])


def run_hourly_counts(spark: SparkSession, log_stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Failures per address and event hour; late lines update the hour they happened in."""
    parsed = (ops.parsed_failure_lines(log_stream)
              .where(F.col("reason").isNull() & F.col("received_at").isNotNull())
              .select("host", "seq", "received_at", "remote_ip",
                      syslog_event_time(F.col("line"), F.col("received_at")).alias("event_time")))
    hourly = (parsed.dropDuplicates(ops.FAILURE_KEY)
              .where(F.col("event_time").isNotNull())
              .groupBy("remote_ip", F.date_trunc("hour", "event_time").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("attempts")))
    sinks.run_to_end(sinks.start_versioned_upserts(hourly, paths.counts, paths.checkpoint("hourly"),
                                                   ["remote_ip", "hour_start"]))
    return sinks.read_latest(spark, paths.counts, ["remote_ip", "hour_start"], ["attempts"],
                             "remote_ip string, hour_start timestamp, attempts bigint")


def stream_failures_by_ip(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running failed-attempt counts per address; rejects go to their own output."""
    paths = StreamPaths(state_dir or fresh_dir(spark, "stream-by-ip"))
    return run_failure_counts(spark, sinks.stream_table(spark, tables_dir, "auth_log"),
                              "remote_ip", paths)


def stream_failures_by_user(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running failed-attempt counts per account name."""
    paths = StreamPaths(state_dir or fresh_dir(spark, "stream-by-user"))
    return run_failure_counts(spark, sinks.stream_table(spark, tables_dir, "auth_log"),
                              "username", paths, with_rejects=False)


def failures_hourly_by_ip_stream(spark: SparkSession, tables_dir: str,
                                 state_dir: str | None = None) -> DataFrame:
    """Failures per address and event hour over the log stream."""
    paths = StreamPaths(state_dir or fresh_dir(spark, "stream-hourly"))
    return run_hourly_counts(spark, sinks.stream_table(spark, tables_dir, "auth_log"), paths)


def run_attack_sessions(spark: SparkSession, log_stream: DataFrame, paths: StreamPaths,
                        gap_seconds: int = 1800, late_days: int = 3) -> DataFrame:
    """Consume the available log and return each address's attack sessions so far.

    The stream keeps failures per address and second; sessions are cut from
    those counts when read.  So a late failure still counts and may extend or
    join sessions, and the rows do not depend on the order of arrival.
    ``closed`` marks sessions that ended over ``gap_seconds`` before the
    watermark, which is ``late_days`` behind the latest failure.
    """
    event_time = syslog_event_time(F.col("line"), F.col("received_at"))
    failures = (ops.parsed_failure_lines(log_stream).where(F.col("reason").isNull())
                .select("host", "seq", "remote_ip", event_time.alias("event_time"))
                .where(F.col("event_time").isNotNull()).dropDuplicates(ops.FAILURE_KEY))
    sinks.run_to_end(sinks.start_versioned_upserts(
        ops.attempts_per_second(failures), paths.counts, paths.checkpoint("seconds"), ["remote_ip", "event_time"]))
    per_second = sinks.read_latest(spark, paths.counts, ["remote_ip", "event_time"], ["attempts"],
                                   "remote_ip string, event_time timestamp, attempts bigint")
    sessions = ops.sessions_of(ops.session_starts(per_second, gap_seconds))
    latest = F.lit(per_second.agg(F.unix_seconds(F.max("event_time"))).first()[0])
    return sessions.withColumn(
        "closed", F.unix_seconds("session_end") + gap_seconds < latest - late_days * 86400)


def attack_sessions_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Attack sessions per address, kept current over the log stream."""
    paths = StreamPaths(state_dir or fresh_dir(spark, "stream-sessions"))
    return run_attack_sessions(spark, sinks.stream_table(spark, tables_dir, "auth_log"), paths)


def run_incremental_load(spark: SparkSession, log_stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Load newly arrived failed logins into the failed-login table; returns its contents.

    Each run consumes what arrived since the last committed batch.  The
    deduplication state merges on ``(host, seq)``, so redelivered rows add
    nothing, and each batch writes its own folder, so a replayed batch
    replaces rather than repeats its rows.  Rejected lines go to their own
    table, also once per ``(host, seq)``.
    """
    parsed = ops.parsed_failure_lines(log_stream)
    unique = parsed.dropDuplicates(ops.FAILURE_KEY)
    loaded = unique.where(F.col("reason").isNull()).select(
        "host", "seq", "received_at", "username", "remote_ip", "remote_port", "version",
        F.col("line").alias("raw_line"))
    rejects = unique.where(F.col("reason").isNotNull()).select("host", "seq", "line", "reason")
    sinks.run_to_end(
        sinks.start_batches(loaded, paths.counts, paths.checkpoint("failed_logins")),
        sinks.start_batches(rejects, paths.rejects, paths.checkpoint("rejects")))
    return sinks.read_batches(spark, paths.counts,
                              "host string, seq bigint, received_at timestamp, username string, "
                              "remote_ip string, remote_port string, version string, raw_line string")


def failed_logins_incremental_load(spark: SparkSession, tables_dir: str,
                                   state_dir: str | None = None) -> DataFrame:
    """One run of the incremental load over the ``auth_log`` table folder."""
    paths = StreamPaths(state_dir or fresh_dir(spark, "failed-logins"))
    return run_incremental_load(spark, sinks.stream_table(spark, tables_dir, "auth_log"), paths)
