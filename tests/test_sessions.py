"""Attack sessions and per-host counts: a brute-force session split of made-up
events, and the SQL statements of both results on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from table_checks import assert_same_rows, rows_of
from ledgerline.operators import authlog as ops
from ledgerline.plans import authlog as plans
from ledgerline.plans import authlog_sql as sql

GAP = 1800
BASE = dt.datetime(2025, 3, 1, 22, 0, 0)


def brute_sessions(events, gap):
    """Sessions by walking each address's sorted times one by one."""
    out = []
    by_ip = {}
    for ip, t in events:
        if t is not None:
            by_ip.setdefault(ip, []).append(t)
    for ip, times in by_ip.items():
        times.sort()
        start = end = times[0]
        count = 1
        for t in times[1:]:
            if (t - end).total_seconds() > gap:
                out.append((ip, start, end, int((end - start).total_seconds()), count))
                start, count = t, 0
            end = t
            count += 1
        out.append((ip, start, end, int((end - start).total_seconds()), count))
    return sorted(out, key=repr)


def _events_df(spark, events):
    return spark.createDataFrame(events, "remote_ip string, event_time timestamp")


def _at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_sessions_split_at_gaps_and_span_hours(spark):
    events = [
        # a session lasting four hours, one attempt every 20 minutes
        *[("a", _at(i * 1200)) for i in range(13)],
        # silent for exactly the gap: same session; one second more: a new one
        ("b", _at(0)), ("b", _at(GAP)), ("b", _at(2 * GAP + 1)),
        # repeats in the same second, and a row without an event time
        ("c", _at(3599)), ("c", _at(3599)), ("c", _at(3600)), ("c", None),
        # a gap that crosses empty hours
        ("d", _at(10)), ("d", _at(5 * 3600)),
        (None, _at(7)),
    ]
    got = rows_of(ops.attack_sessions(_events_df(spark, events), GAP))
    assert got == brute_sessions(events, GAP)
    assert ("a", _at(0), _at(12 * 1200), 12 * 1200, 13) in got


def test_sessions_match_brute_force_on_random_events(spark):
    rng = random.Random(7)
    events = [(f"10.0.0.{rng.randrange(4)}", _at(rng.randrange(0, 6 * 3600, rng.choice([1, 60, 900]))))
              for _ in range(600)]
    got = rows_of(ops.attack_sessions(_events_df(spark, events), GAP))
    assert got == brute_sessions(events, GAP)


def test_sessions_keep_every_attempt(spark):
    events = [("a", _at(i * 3000)) for i in range(5)] + [("a", _at(1))] * 3
    got = ops.attack_sessions(_events_df(spark, events), GAP)
    assert sum(r.attempts for r in got.collect()) == len(events)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["attack_sessions", "session_accounts", "logins_after_failures"])
def test_attempts_in_time_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(getattr(plans, name)(spark, tables_dir), getattr(sql, f"{name.upper()}_SQL"), tables_dir)


def test_session_accounts_case(spark):
    tries = [("a", _at(0), "root"), ("a", _at(5), "bob"), ("a", _at(9), "bob"), ("a", _at(9000), "root"),
             ("b", _at(0), "x"), ("b", _at(1), "X"), ("b", None, "x")]
    events = spark.createDataFrame(tries, "remote_ip string, event_time timestamp, username string")
    assert rows_of(ops.session_accounts(events)) == [
        ("a", _at(0), 3, 2, "bob", 2), ("a", _at(9000), 1, 1, "root", 1), ("b", _at(0), 2, 2, "X", 1)]


def test_logins_after_failures_case(spark):
    columns = "host string, seq bigint, remote_ip string, username string, event_time timestamp"
    failures = spark.createDataFrame([("h", 1, "a", "root", _at(0)), ("g", 1, "a", "bob", _at(5)),
                                      ("h", 2, "a", "bob", _at(5)), ("h", 3, "a", "bob", _at(9))], columns)
    logins = spark.createDataFrame([("h", 4, "a", "bob", _at(9)), ("h", 5, "a", "root", _at(0)),
                                    ("h", 6, "b", "bob", _at(99))], columns)
    # The failure in the second of the login is not before it.
    assert rows_of(ops.logins_after_failures(failures, logins)) == [
        ("h", 4, _at(9), "bob", "a", 3, 2, _at(5))]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_failures_by_host_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(plans.failures_by_host(spark, tables_dir), sql.FAILURES_BY_HOST_SQL, tables_dir)


def test_failures_by_host_adds_up_to_failures_by_ip(spark, sf001):
    by_host = plans.failures_by_host(spark, sf001).groupBy("remote_ip").sum("attempts")
    by_ip = plans.failures_by_ip(spark, sf001)
    assert rows_of(by_host) == rows_of(by_ip)
