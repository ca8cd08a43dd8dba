"""The daily login report: its SQL statement, late and repeated rows over several
runs, and days that stay untouched."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from table_checks import assert_same_rows, rows_of
from ledgerline.plans.authlog_sql import DAILY_LOGIN_REPORT_SQL
from ledgerline.streaming import daily, sinks
from ledgerline.streaming.authlog import StreamPaths

SCHEMA = "host string, seq bigint, received_at timestamp, line string"


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_report_sql(spark, request, tables, scratch):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(daily.daily_login_report(spark, tables_dir, scratch), DAILY_LOGIN_REPORT_SQL, tables_dir)


def _line(seq, day, ip, what="Failed"):
    """A made-up log line of March 2025."""
    return ("h", seq, dt.datetime(2025, 3, 20), f"Mar {day:2d} 10:00:00 h sshd[1]: {what} password for root from {ip} port 22 ssh2")


def _files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/report/day=*/*.parquet")}


def test_runs_add_up(spark, scratch):
    day = lambda d: dt.date(2025, 3, d)

    def run(rows):
        if rows:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = sinks.stream_folder(spark, f"{scratch}/log", SCHEMA)
        return rows_of(daily.run_daily_report(spark, stream, StreamPaths(f"{scratch}/state")))

    first = [_line(1, 5, "a"), _line(2, 5, "a"), _line(3, 6, "b"), _line(4, 7, "b", "Accepted"), _line(5, 7, "c", "Accepted")]
    assert run(first) == [(day(5), 2, 0, 1, 1), (day(6), 1, 0, 1, 1), (day(7), 0, 2, 0, 0)]
    before = _files(f"{scratch}/state")
    assert run([]) == [(day(5), 2, 0, 1, 1), (day(6), 1, 0, 1, 1), (day(7), 0, 2, 0, 0)]
    assert _files(f"{scratch}/state") == before
    # A copy of an earlier line, and a late failure that makes b known a day before.
    assert run([_line(1, 5, "a"), _line(6, 5, "b")]) == [(day(5), 3, 0, 2, 2), (day(6), 1, 0, 1, 0), (day(7), 0, 2, 0, 0)]
    kept = {path: time for path, time in before.items() if "day=2025-03-07" in path}
    assert kept and kept.items() <= _files(f"{scratch}/state").items()


def test_stop_before_the_report_is_written(spark, scratch, monkeypatch):
    spark.createDataFrame([_line(1, 5, "a")], SCHEMA).write.parquet(f"{scratch}/log")
    stream = sinks.stream_folder(spark, f"{scratch}/log", SCHEMA)
    paths = StreamPaths(f"{scratch}/state")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(daily, "written", stop)
        with pytest.raises(KeyboardInterrupt):
            daily.run_daily_report(spark, stream, paths)
    assert rows_of(daily.run_daily_report(spark, stream, paths)) == [(dt.date(2025, 3, 5), 1, 0, 1, 1)]
