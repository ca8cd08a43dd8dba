"""Failed-login reports over an ``auth_log`` table, one function per report.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; :func:`auth_failure_reports` runs the whole job and writes
all eight reports plus the rejected lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.authlog import ACCEPTED_PASSWORD_MARKER
from ledgerline.operators import attacks
from ledgerline.operators import authlog as ops
from ledgerline.operators.sketches import approx_distinct, frequent_items
from ledgerline.session import fresh_dir, require_absent
from ledgerline.sources.logs import read_log_lines
from ledgerline.sources.tables import read_auth_log


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pair_counts(ops.failure_keys(read_auth_log(spark, tables_dir)))


def filter_failed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines recording a failed password attempt, once per host and seq."""
    return ops.failed_password_lines(read_auth_log(spark, tables_dir))


def parse_failed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed password lines parsed into user, address, port and version."""
    return ops.failed_logins(read_auth_log(spark, tables_dir))


def failed_login_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed password lines that do not parse, with the reason."""
    return ops.failure_rejects(read_auth_log(spark, tables_dir))


def normalize_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw user field with the account name it is counted as."""
    return ops.username_mapping(read_auth_log(spark, tables_dir))


def failures_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.failures_by_user(_pairs(spark, tables_dir))


def failures_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.failures_by_ip(_pairs(spark, tables_dir))


def ip_user_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ip_user_sets(_pairs(spark, tables_dir))


def failures_by_ip_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.failures_by_ip_user(_pairs(spark, tables_dir))


def failures_by_user_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.failures_by_user_ip(_pairs(spark, tables_dir))


def users_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.users_by_ip(_pairs(spark, tables_dir))


def ips_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ips_by_user(_pairs(spark, tables_dir))


def ip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ip_profile(_pairs(spark, tables_dir))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_profile(_pairs(spark, tables_dir))


def failures_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per reporting host and remote address."""
    return ops.failures_by_host(ops.failure_keys(read_auth_log(spark, tables_dir)))


def attack_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each address's failures grouped into sessions split by 30 idle minutes."""
    return ops.attack_sessions(ops.timed_attempts(read_auth_log(spark, tables_dir)), gap_seconds)


def session_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account names tried in each attack session, to tell spraying from guessing."""
    return ops.session_accounts(ops.timed_attempts(read_auth_log(spark, tables_dir)))


def logins_after_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Password logins from addresses that had failed to log in before."""
    log = read_auth_log(spark, tables_dir)
    return ops.logins_after_failures(ops.timed_attempts(log),
                                     ops.timed_attempts(log, ACCEPTED_PASSWORD_MARKER))


def distributed_attacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account name, the hour in which the most addresses tried it."""
    return attacks.distributed_attacks(ops.timed_attempts(read_auth_log(spark, tables_dir)))


def address_bans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bans of 24 hours at an address's fifth failure within an hour, with the failures each would stop."""
    return attacks.address_bans(ops.timed_attempts(read_auth_log(spark, tables_dir)))


def text_log_failures(spark: SparkSession, logs: str, file_time: datetime | None = None,
                      rejects_dir: str | None = None) -> DataFrame:
    """Failed logins in plain syslog files, one file per host and named after it.

    ``logs`` is a file, a folder or a pattern.  Lines carry neither a year nor a
    time of receipt: both follow from ``file_time``, by default each file's
    modification time.  Returns ``host, event_time, username, remote_ip,
    remote_port``.  Failure lines that do not parse or have no valid stamp are
    listed with the reason in ``rejects_dir``, which must not exist.
    """
    rejects_dir = rejects_dir or fresh_dir(spark, "text-log-rejects")
    failures = ops.dated_failures(read_log_lines(spark, logs, file_time))
    failures.where("reason IS NOT NULL").select("host", "line", "reason").write.parquet(rejects_dir)
    return failures.where("reason IS NULL").drop("line", "reason")


def approx_distinct_users_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact attempts and an HLL++ estimate of distinct account names per address."""
    failures = ops.failure_keys(read_auth_log(spark, tables_dir))
    return approx_distinct(failures, "remote_ip", "username", "attempts", "distinct_users")


def approx_top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses behind at least 1% of failures, counted with bounded memory."""
    failures = ops.failure_keys(read_auth_log(spark, tables_dir))
    return frequent_items(failures, "remote_ip", min_share=0.01, exclude_below=0.005,
                          rel_error=0.01, estimate_name="attempts")


def write_auth_reports(spark: SparkSession, log: DataFrame, out_dir: str,
                       overwrite: bool = False) -> dict[str, str]:
    """Write the eight reports and the rejects table under ``out_dir``.

    The pair counts are written first and every other report is derived from
    that written table, which cuts lineage back to the raw log.  Without
    ``overwrite`` an existing report makes the job fail instead of replacing it.
    Returns report name -> path.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    paths = {name: f"{out_dir}/{name}" for name in [*ops.REPORTS, "rejects"]}
    if not overwrite:
        require_absent(spark, paths.values())
    parsed = ops.drop_copies(
        ops.parsed_failure_lines(log)
        .select("host", "seq", "remote_ip", "username", "reason",
                F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (parsed.where("reason IS NOT NULL").select("host", "seq", "line", "reason")
         .write.mode(mode).parquet(paths["rejects"]))
        pairs = ops.pair_counts(parsed.where("reason IS NULL"))
        ops.failures_by_ip_user(pairs).write.mode(mode).parquet(paths["failures_by_ip_user"])
    finally:
        parsed.unpersist()
    stored_pairs = spark.read.parquet(paths["failures_by_ip_user"])
    derived = [name for name in ops.REPORTS if name != "failures_by_ip_user"]

    def write(name: str) -> None:
        ops.REPORTS[name](stored_pairs).write.mode(mode).parquet(paths[name])

    # The derived reports are independent jobs over the small pair table;
    # submitting them together lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(derived)) as pool:
        list(pool.map(write, derived))
    return paths


def auth_failure_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """The whole log job; returns the per-address profile report as written."""
    log = read_auth_log(spark, tables_dir)
    paths = write_auth_reports(spark, log, out_dir or fresh_dir(spark, "auth-reports"),
                               overwrite=overwrite)
    return (spark.read.parquet(paths["ip_profile"])
            .orderBy(F.desc("attempts"), F.asc("remote_ip")))


def auth_report_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row count and attempts total of each written report, for cross-checking them."""
    log = read_auth_log(spark, tables_dir)
    paths = write_auth_reports(spark, log, out_dir or fresh_dir(spark, "auth-reports"))
    reports = {name: spark.read.parquet(paths[name]) for name in ops.REPORTS}
    return ops.report_totals(reports)
