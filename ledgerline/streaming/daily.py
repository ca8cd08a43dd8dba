"""A daily report of password logins, kept as a table while log rows arrive.

The stream counts failures and logins per day and address, each line once.
After every run the report is worked out from those counts, and the days whose
numbers changed are replaced in the table; the files of other days stay.  A run
that stops before or while it replaces days leaves counts that are complete, so
the next one finds the same differences and finishes the work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.authlog import ACCEPTED_PASSWORD_MARKER, FAILED_PASSWORD_MARKER, syslog_event_time
from ledgerline.operators import authlog as ops
from ledgerline.session import fresh_dir, written
from ledgerline.streaming import sinks
from ledgerline.streaming.authlog import StreamPaths

COLUMNS = ["day", "failures", "logins", "addresses", "new_addresses"]
REPORT_SCHEMA = "day date, failures bigint, logins bigint, addresses bigint, new_addresses bigint"


def counts_by_day(log: DataFrame) -> DataFrame:
    """``day, remote_ip, failures, logins`` of a log or log stream; days are UTC days of event time."""
    def attempts(marker: str) -> DataFrame:
        event_time = syslog_event_time(F.col("line"), F.col("received_at"))
        return ops.parsed_failure_lines(log, marker).where(F.col("reason").isNull()).select(
            *ops.FAILURE_KEY, "remote_ip", event_time.alias("event_time"),
            F.lit(marker == FAILED_PASSWORD_MARKER).alias("failed"))

    events = (attempts(FAILED_PASSWORD_MARKER).unionByName(attempts(ACCEPTED_PASSWORD_MARKER))
              .where(F.col("event_time").isNotNull()).dropDuplicates([*ops.FAILURE_KEY, "failed"]))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    return events.groupBy(day.alias("day"), "remote_ip").agg(
        F.count_if("failed").alias("failures"), F.count_if(~F.col("failed")).alias("logins"))


def report_of(counts: DataFrame) -> DataFrame:
    """One row per day: failures, logins, and the addresses behind the failures.

    ``new_addresses`` are those without a failure on an earlier day.
    """
    failed = F.col("failures") > 0
    first = F.min(F.when(failed, F.col("day"))).over(Window.partitionBy("remote_ip"))
    return (counts.withColumn("first_day", first).groupBy("day")
            .agg(F.sum("failures").alias("failures"), F.sum("logins").alias("logins"),
                 F.count_if(failed).alias("addresses"),
                 F.count_if(failed & (F.col("day") == F.col("first_day"))).alias("new_addresses")))


def stored_report(spark: SparkSession, path: str) -> DataFrame:
    """The report table as it is, empty before the first run."""
    try:
        return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA)


def run_daily_report(spark: SparkSession, log_stream: DataFrame, paths: StreamPaths) -> DataFrame:
    """Take the log rows that arrived since the last run; returns the report table after it."""
    keys = ["day", "remote_ip"]
    sinks.run_to_end(sinks.start_versioned_upserts(
        counts_by_day(log_stream), paths.counts, paths.checkpoint("daily"), keys))
    counts = sinks.read_latest(spark, paths.counts, keys, ["failures", "logins"],
                               "day date, remote_ip string, failures bigint, logins bigint")
    report = f"{paths.root}/report"
    # Written elsewhere first: the table can't be replaced while it is compared.
    changed = written(report_of(counts).join(stored_report(spark, report), COLUMNS, "left_anti"), "changed-days")
    (changed.select(*COLUMNS).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(report))
    return stored_report(spark, report)


def daily_login_report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The daily report over the ``auth_log`` table folder, kept in ``state_dir``."""
    paths = StreamPaths(state_dir or fresh_dir(spark, "daily-logins"))
    return run_daily_report(spark, sinks.stream_table(spark, tables_dir, "auth_log"), paths)
