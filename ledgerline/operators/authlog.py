"""Failed SSH login analysis as DataFrame operators.

The log is filtered and parsed with built-in expressions, repeated deliveries
of a line (same host and seq) are removed with one shuffle on ``(host, seq)``,
which spreads evenly even when one address or account dominates, and every
report rolls up from the per-(address, account) pair counts.  Those counts are
a partial-plus-final hash aggregation, so a hot key never gathers its raw rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.authlog import (
    FAILED_PASSWORD_MARKER,
    normalize_username,
    parse_failure,
    syslog_event_time,
)
from ledgerline.operators.indexing import prefix_offsets
from ledgerline.session import checkpoint_dir

FAILURE_KEY = ["host", "seq"]


def drop_copies(rows: DataFrame) -> DataFrame:
    """Remove repeated deliveries of a line.

    Lines equal in ``(host, seq)`` are identical copies, so a distinct over the
    projected columns keeps exactly one row per ``(host, seq)``.  Unlike
    ``dropDuplicates`` on the key, which keeps string columns with ``first``
    and so runs as a sort aggregate, this is a hash aggregate; the shuffle is
    still keyed by ``(host, seq)`` among its columns, which spreads evenly.
    """
    return rows.distinct()


def failed_password_lines(log: DataFrame) -> DataFrame:
    """Lines recording a failed password attempt, once per ``(host, seq)``."""
    return drop_copies(log.where(F.col("line").contains(FAILED_PASSWORD_MARKER))
                       .select("host", "seq", "line"))


def parsed_failure_lines(log: DataFrame, marker: str = FAILED_PASSWORD_MARKER) -> DataFrame:
    """Every line with ``marker`` (failed passwords) parsed, repeats not yet removed.

    Columns: ``host, seq, received_at, line, user_field, username, remote_ip,
    remote_port, version, reason`` (reason null when the line parses).
    """
    parsed = (log.where(F.col("line").contains(marker))
              .select("host", "seq", "received_at", "line",
                      parse_failure(F.col("line"), marker).alias("p")))
    return parsed.select(
        "host", "seq", "received_at", "line",
        F.col("p.user_field").alias("user_field"),
        normalize_username(F.col("p.user_field")).alias("username"),
        F.col("p.remote_ip").alias("remote_ip"),
        F.col("p.remote_port").alias("remote_port"),
        F.col("p.version").alias("version"),
        F.col("p.reason").alias("reason"),
    )


def failed_logins(log: DataFrame) -> DataFrame:
    """Parsed failed logins, one per ``(host, seq)``; unparsable lines left out."""
    return drop_copies(parsed_failure_lines(log).where(F.col("reason").isNull())
                       .select("host", "seq", "received_at", "username", "remote_ip",
                               "remote_port", "version", F.col("line").alias("raw_line")))


def failure_rejects(log: DataFrame) -> DataFrame:
    """Failed-password lines that do not parse, with the reason, once per ``(host, seq)``."""
    return drop_copies(parsed_failure_lines(log).where(F.col("reason").isNotNull())
                       .select("host", "seq", "line", "reason"))


def dated_failures(log: DataFrame) -> DataFrame:
    """Every failed-password line with the time it happened and why it is rejected, if it is.

    Columns: ``host, event_time, username, remote_ip, remote_port, line,
    reason``.  ``reason`` is as in :func:`failure_rejects`, or ``no_time`` for a
    line without a valid stamp.  Copies are kept: plain files have each line once.
    """
    event_time = syslog_event_time(F.col("line"), F.col("received_at"))
    return parsed_failure_lines(log).withColumn("event_time", event_time).select(
        "host", "event_time", "username", "remote_ip", "remote_port", "line",
        F.coalesce("reason", F.when(F.col("event_time").isNull(), F.lit("no_time"))).alias("reason"))


def failure_keys(log: DataFrame) -> DataFrame:
    """The narrow form the reports need: ``host, seq, remote_ip, username``, deduplicated.

    Parsing happens before the shuffle, so only short fields cross it.
    """
    return drop_copies(parsed_failure_lines(log).where(F.col("reason").isNull())
                       .select("host", "seq", "remote_ip", "username"))


def username_mapping(log: DataFrame) -> DataFrame:
    """Each distinct raw user field with the account name it counts as."""
    failures = drop_copies(parsed_failure_lines(log).where(F.col("reason").isNull())
                           .select("host", "seq", "user_field", "username"))
    # The account name is a function of the user field, so grouping by both
    # gives one row per user field.
    return failures.groupBy("user_field", "username").agg(F.count(F.lit(1)).alias("failures"))


def pair_counts(failures: DataFrame) -> DataFrame:
    """Attempts per ``(remote_ip, username)``; the table every report rolls up from."""
    return failures.groupBy("remote_ip", "username").agg(F.count(F.lit(1)).alias("attempts"))


def _total(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.groupBy(key).agg(F.sum("attempts").alias("attempts"))


def failures_by_user(pairs: DataFrame) -> DataFrame:
    """Attempts per account name, most attacked first."""
    return _total(pairs, "username").orderBy(F.desc("attempts"), F.asc("username"))


def failures_by_ip(pairs: DataFrame) -> DataFrame:
    """Attempts per remote address, most active first."""
    return _total(pairs, "remote_ip").orderBy(F.desc("attempts"), F.asc("remote_ip"))


def ip_user_sets(pairs: DataFrame) -> DataFrame:
    """Attempts and the sorted set of account names per remote address."""
    # Pairs are distinct, so collecting names per address already yields a set.
    return pairs.groupBy("remote_ip").agg(
        F.sum("attempts").alias("attempts"),
        F.sort_array(F.collect_list("username")).alias("usernames"))


def failures_by_ip_user(pairs: DataFrame) -> DataFrame:
    """Pair counts ordered by address text descending, then name ascending."""
    return (pairs.select("remote_ip", "username", "attempts")
            .orderBy(F.desc("remote_ip"), F.asc("username")))


def failures_by_user_ip(pairs: DataFrame) -> DataFrame:
    """Pair counts keyed by name first, ordered by name descending, then address."""
    return (pairs.select("username", "remote_ip", "attempts")
            .orderBy(F.desc("username"), F.asc("remote_ip")))


def _breakdown(other: str) -> Column:
    """Per-key list of ``struct(name, attempts)``, attempts descending, then name."""
    entry = F.struct((-F.col("attempts")).alias("order"), F.col(other).alias("name"),
                     F.col("attempts").alias("attempts"))
    return F.transform(F.sort_array(F.collect_list(entry)),
                       lambda e: F.struct(e["name"].alias("name"),
                                          e["attempts"].alias("attempts")))


def users_by_ip(pairs: DataFrame) -> DataFrame:
    """One list of ``(user, attempts)`` per remote address."""
    return pairs.groupBy("remote_ip").agg(_breakdown("username").alias("users"))


def ips_by_user(pairs: DataFrame) -> DataFrame:
    """One list of ``(address, attempts)`` per account name."""
    return pairs.groupBy("username").agg(_breakdown("remote_ip").alias("ips"))


def ip_profile(pairs: DataFrame) -> DataFrame:
    """Each address with its total and per-user breakdown, most active first.

    The join of per-address totals with per-address lists is fused into one
    aggregation over the pair counts: both sides come from the same rows, so
    the join could never drop or repeat a key.
    """
    return (pairs.groupBy("remote_ip")
            .agg(F.sum("attempts").alias("attempts"), _breakdown("username").alias("users"))
            .orderBy(F.desc("attempts"), F.asc("remote_ip")))


def user_profile(pairs: DataFrame) -> DataFrame:
    """Each account name with its total and per-address breakdown, most attacked first."""
    return (pairs.groupBy("username")
            .agg(F.sum("attempts").alias("attempts"), _breakdown("remote_ip").alias("ips"))
            .orderBy(F.desc("attempts"), F.asc("username")))


def ip_profile_by_join(pairs: DataFrame) -> DataFrame:
    """:func:`ip_profile` written as the join of totals with lists, for comparison."""
    return (_total(pairs, "remote_ip").join(users_by_ip(pairs), "remote_ip", "inner")
            .orderBy(F.desc("attempts"), F.asc("remote_ip")))


def user_profile_by_join(pairs: DataFrame) -> DataFrame:
    """:func:`user_profile` written as the join of totals with lists, for comparison."""
    return (_total(pairs, "username").join(ips_by_user(pairs), "username", "inner")
            .orderBy(F.desc("attempts"), F.asc("username")))


#: Report name -> (builder over pair counts, how to total its attempts).
REPORTS = {
    "failures_by_user": failures_by_user,
    "failures_by_ip": failures_by_ip,
    "ip_user_sets": ip_user_sets,
    "failures_by_ip_user": failures_by_ip_user,
    "users_by_ip": users_by_ip,
    "ip_profile": ip_profile,
    "ips_by_user": ips_by_user,
    "user_profile": user_profile,
}


def report_attempts(report: DataFrame) -> Column:
    """Attempts held by one row of any report, nested lists included."""
    cols = set(report.columns)
    if "attempts" in cols:
        return F.col("attempts")
    nested = "users" if "users" in cols else "ips"
    return F.aggregate(F.col(nested), F.lit(0).cast("bigint"),
                       lambda acc, e: acc + e["attempts"])


def report_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Row count and total attempts of each report, one row per report."""
    rows = None
    for name, report in reports.items():
        row = report.agg(F.count(F.lit(1)).alias("report_rows"),
                         F.coalesce(F.sum(report_attempts(report)), F.lit(0)).cast("bigint")
                         .alias("attempts_total")).select(F.lit(name).alias("report"), "*")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def failures_by_host(failures: DataFrame) -> DataFrame:
    """Failed attempts per reporting host and remote address, busiest pair of
    each host first: which machines an address targets."""
    return (failures.groupBy("host", "remote_ip").agg(F.count(F.lit(1)).alias("attempts"))
            .orderBy(F.asc("host"), F.desc("attempts"), F.asc("remote_ip")))


def timed_attempts(log: DataFrame, marker: str = FAILED_PASSWORD_MARKER) -> DataFrame:
    """Parsed password attempts with the event time of their syslog stamp, once per ``(host, seq)``.

    ``marker`` opens the attempts to take, failed ones by default.
    """
    event_time = syslog_event_time(F.col("line"), F.col("received_at"))
    return drop_copies(parsed_failure_lines(log, marker).where(F.col("reason").isNull())
                       .select("host", "seq", "remote_ip", "username", event_time.alias("event_time")))


def _join_by_chunk(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Attach per-chunk columns, matching a null address to itself."""
    right = chunks.withColumnRenamed("remote_ip", "_ip").withColumnRenamed("chunk", "_chunk")
    joined = rows.join(right, rows["remote_ip"].eqNullSafe(right["_ip"])
                       & (rows["chunk"] == right["_chunk"]))
    return joined.drop("_ip", "_chunk")


def attempts_per_second(events: DataFrame) -> DataFrame:
    """``remote_ip, event_time, attempts``; rows without an event time are left out."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy("remote_ip", "event_time").agg(F.count(F.lit(1)).alias("attempts")))


def session_starts(per_second: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Add ``session_start`` to counts from :func:`attempts_per_second`.

    A session ends when an address stays silent for more than ``gap_seconds``
    of event time.

    No address gathers its rows in one task: events are counted per address and
    second before (a partial aggregation, and syslog stamps carry whole
    seconds), then cut into one-hour chunks, so each ordered window holds at
    most 3600 rows.  Chunks are linked by two small windows over the per-chunk
    summaries: the last event before a chunk decides whether its first event
    opens a session, and the latest session start before a chunk names the
    session its leading events continue.  The per-second counts feed both
    links, so they are checkpointed once to the session's checkpoint folder
    and the log is parsed a single time.
    """
    by_ip = Window.partitionBy("remote_ip").orderBy("chunk")
    in_chunk = Window.partitionBy("remote_ip", "chunk").orderBy("event_time")
    checkpoint_dir(per_second.sparkSession)
    per_second = per_second.withColumn("chunk", F.date_trunc("hour", "event_time")).checkpoint(eager=True)
    chunk_ends = (per_second.groupBy("remote_ip", "chunk")
                  .agg(F.max("event_time").alias("chunk_last"))
                  .select("remote_ip", "chunk", F.lag("chunk_last").over(by_ip).alias("before")))
    previous = F.coalesce(F.lag("event_time").over(in_chunk), F.col("before"))
    gap = F.unix_seconds("event_time") - F.unix_seconds(previous)
    flagged = (_join_by_chunk(per_second, chunk_ends)
               .withColumn("opened", F.when(previous.isNull() | (gap > gap_seconds),
                                            F.col("event_time"))))
    carried = (flagged.groupBy("remote_ip", "chunk").agg(F.max("opened").alias("last_opened"))
               .select("remote_ip", "chunk",
                       F.max("last_opened").over(by_ip.rowsBetween(Window.unboundedPreceding, -1))
                       .alias("carried")))
    running = F.last("opened", ignorenulls=True).over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_join_by_chunk(flagged, carried)
            .select("remote_ip", "event_time", "attempts",
                    F.coalesce(running, F.col("carried")).alias("session_start")))


def sessions_of(starts: DataFrame) -> DataFrame:
    """One row per session of :func:`session_starts`.

    Columns: ``remote_ip, session_start, session_end, duration_seconds, attempts``.
    """
    sessions = (starts.groupBy("remote_ip", "session_start")
                .agg(F.max("event_time").alias("session_end"), F.sum("attempts").alias("attempts")))
    return sessions.select("remote_ip", "session_start", "session_end",
                           (F.unix_seconds("session_end") - F.unix_seconds("session_start"))
                           .alias("duration_seconds"), "attempts")


def attack_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each address's failures as sessions split by idle gaps, see :func:`session_starts`."""
    return (sessions_of(session_starts(attempts_per_second(events), gap_seconds))
            .orderBy("remote_ip", "session_start"))


def session_accounts(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How many account names each attack session tried, and the most tried one.

    One account with all attempts is guessing at a password, many with few
    each are spraying.  Of names tried equally often the first in byte order is
    reported.  Columns: ``remote_ip, session_start, attempts, accounts,
    top_account, top_attempts``.
    """
    checkpoint_dir(events.sparkSession)
    tried = (events.where(F.col("event_time").isNotNull())
             .groupBy("remote_ip", "event_time", "username").agg(F.count(F.lit(1)).alias("n"))
             .checkpoint(eager=True))
    starts = session_starts(tried.groupBy("remote_ip", "event_time").agg(F.sum("n").alias("attempts")),
                            gap_seconds).select(F.col("remote_ip").alias("_ip"),
                                                F.col("event_time").alias("_time"), "session_start")
    per_account = (tried.join(starts, F.col("remote_ip").eqNullSafe(F.col("_ip"))
                              & (F.col("event_time") == F.col("_time")))
                   .groupBy("remote_ip", "session_start", "username").agg(F.sum("n").alias("n")))
    top = F.min(F.struct((-F.col("n")).alias("rank"), "username"))
    return (per_account.groupBy("remote_ip", "session_start")
            .agg(F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("accounts"), top.alias("top"))
            .select("remote_ip", "session_start", "attempts", "accounts",
                    F.col("top.username").alias("top_account"), (-F.col("top.rank")).alias("top_attempts")))


def logins_after_failures(failures: DataFrame, logins: DataFrame) -> DataFrame:
    """Logins from addresses that had failed before: possible break-ins.

    Both inputs come from :func:`timed_attempts`; rows without an event time are
    left out.  One row per login with an earlier failure of its address:
    ``host, seq, event_time, username, remote_ip, failures_before,
    account_failures_before`` (those with the login's name) and ``last_failure_at``.

    Failures before a login are a running sum over the address's attempts in
    time order, taken in blocks, so a busy address is spread over tasks.  The
    sum also names the last failure: the one at which it was reached.
    """
    logins = logins.where(F.col("event_time").isNotNull())
    nobody = F.lit(None)

    def with_failures_before(keys: list[str]) -> DataFrame:
        counted = (failures.where(F.col("event_time").isNotNull())
                   .groupBy(*keys, "event_time").agg(F.count(F.lit(1)).alias("attempts"))
                   .select(*keys, "event_time", "attempts", F.lit(True).alias("failed"),
                           nobody.cast("string").alias("host"), nobody.cast("bigint").alias("seq")))
        rows = counted.unionByName(logins.select(
            *keys, "event_time", F.lit(0).cast("bigint").alias("attempts"), F.lit(False).alias("failed"),
            "host", "seq"))
        # At the same second a login comes first, so only earlier failures count.
        return prefix_offsets(rows, keys, ["event_time", "failed", "host", "seq"], F.col("attempts"), "before")

    by_ip = with_failures_before(["remote_ip"])
    reached = by_ip.where("failed").select("remote_ip", (F.col("before") + F.col("attempts")).alias("before"),
                                           F.col("event_time").alias("last_failure_at"))
    found = (by_ip.where("NOT failed AND before > 0").join(reached, ["remote_ip", "before"])
             .select("host", "seq", "event_time", "remote_ip", F.col("before").alias("failures_before"),
                     "last_failure_at"))
    by_account = with_failures_before(["remote_ip", "username"]).where("NOT failed").select(
        "host", "seq", "username", F.col("before").alias("account_failures_before"))
    return found.join(by_account, ["host", "seq"]).select(
        "host", "seq", "event_time", "username", "remote_ip", "failures_before",
        "account_failures_before", "last_failure_at")
