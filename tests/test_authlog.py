"""Failed-login parsing and reports: hand-built cases, SQL statements of each
report on the test tables, and the laws that tie the reports together."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from table_checks import assert_same_rows, rows_of
from ledgerline.operators import authlog as ops
from ledgerline.plans import authlog as plans
from ledgerline.plans import authlog_sql as sql

PREFIX = "Jan  1 00:00:00 host sshd[1]: "
# Made-up syslog messages covering the parsing rules, with expected fields.
CASES = [
    ("Failed password for root from 192.0.2.1 port 4001 ssh2", ("root", "192.0.2.1", "4001", "ssh2")),
    ("Failed password for invalid user admin from 192.0.2.1 port 4002 ssh2",
     ("admin", "192.0.2.1", "4002", "ssh2")),
    ("Failed password for Root from 2001:db8::1 port 4003 ssh2 extra", ("Root", "2001:db8::1", "4003", "ssh2")),
    ("Failed password for invalid user  from 192.0.2.2 port 4004 ssh2", ("", "192.0.2.2", "4004", "ssh2")),
    ("message repeated 5 times: [ Failed password for root from 192.0.2.1 port 4005 ssh2]",
     ("root", "192.0.2.1", "4005", "ssh2]")),
    ("Failed password for root from 192.0.2.9 port 4010 ssh2\r", ("root", "192.0.2.9", "4010", "ssh2\r")),
    ("Accepted password for root from 192.0.2.3 port 4006 ssh2", "filtered"),
    ("failed password for root from 192.0.2.3 port 4007 ssh2", "filtered"),
    ("Failed publickey for root from 192.0.2.3 port 4007 ssh2", "filtered"),
    ("Failed password for root from 192.0.2.4 port 4008", "no_version"),
    ("Failed password for invalid user a from b from 192.0.2.4 port 4009 ssh2", "no_port"),
    ("Failed password for root", "no_from"),
]


@pytest.fixture
def case_log(spark):
    rows = [("h", i, None, PREFIX + msg) for i, (msg, _) in enumerate(CASES)]
    rows += [("h", 0, None, PREFIX + CASES[0][0])]  # a second delivery of seq 0
    rows += [("h", 100, None, None), ("h", 101, None, "")]
    return spark.createDataFrame(rows, "host string, seq bigint, received_at timestamp, line string")


def test_parse_cases(case_log):
    got = {r.seq: (r.username, r.remote_ip, r.remote_port, r.version)
           for r in ops.failed_logins(case_log).collect()}
    rejected = {r.seq: r.reason for r in ops.failure_rejects(case_log).collect()}
    for seq, (_, expected) in enumerate(CASES):
        if expected == "filtered":
            assert seq not in got and seq not in rejected
        elif isinstance(expected, str):
            assert rejected[seq] == expected
        else:
            assert got[seq] == expected


def test_profile_on_cases(case_log):
    pairs = ops.pair_counts(ops.failure_keys(case_log))
    top = ops.ip_profile(pairs).first()
    assert top.remote_ip == "192.0.2.1" and top.attempts == 3
    assert [(u.name, u.attempts) for u in top.users] == [("root", 2), ("admin", 1)]


def test_fused_profiles_equal_join_form(spark, sf001):
    pairs = plans._pairs(spark, sf001)
    assert rows_of(ops.ip_profile(pairs)) == rows_of(ops.ip_profile_by_join(pairs))
    assert rows_of(ops.user_profile(pairs)) == rows_of(ops.user_profile_by_join(pairs))


@pytest.mark.parametrize("name", [
    "filter_failed_logins", "parse_failed_logins", "failed_login_rejects", "normalize_usernames",
    "failures_by_user", "failures_by_ip", "ip_user_sets", "failures_by_ip_user",
    "failures_by_user_ip", "users_by_ip", "ips_by_user", "ip_profile", "user_profile",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(plans, name)(spark, tables), getattr(sql, name.upper() + "_SQL"), tables)


def test_report_order(spark, sf001):
    rows = plans.failures_by_ip_user(spark, sf001).collect()
    keys = [(r.remote_ip.encode(), r.username.encode()) for r in rows]
    assert all(a[0] > b[0] or (a[0] == b[0] and a[1] <= b[1]) for a, b in zip(keys, keys[1:]))
    prof = plans.user_profile(spark, sf001).collect()
    assert all(a.attempts >= b.attempts for a, b in zip(prof, prof[1:]))


def test_job_writes_reports_that_agree(spark, sf001, scratch):
    out = f"{scratch}/reports"
    profile = plans.auth_failure_reports(spark, sf001, out_dir=out)
    assert_same_rows(profile, sql.IP_PROFILE_SQL, sf001)
    with pytest.raises(Exception):
        plans.write_auth_reports(spark, spark.read.parquet(f"{sf001}/auth_log.parquet"), out)
    totals = {r.report: (r.report_rows, r.attempts_total)
              for r in ops.report_totals({n: spark.read.parquet(f"{out}/{n}") for n in ops.REPORTS}).collect()}
    n_failures = plans.parse_failed_logins(spark, sf001).count()
    assert {t for _, t in totals.values()} == {n_failures}
    assert len({totals[n][0] for n in ["failures_by_ip", "ip_user_sets", "users_by_ip", "ip_profile"]}) == 1
    assert len({totals[n][0] for n in ["failures_by_user", "ips_by_user", "user_profile"]}) == 1
    nested = spark.read.parquet(f"{out}/users_by_ip").select(F.sum(F.size("users"))).first()[0]
    assert nested == totals["failures_by_ip_user"][0]
    rejects = spark.read.parquet(f"{out}/rejects")
    assert_same_rows(rejects, sql.FAILED_LOGIN_REJECTS_SQL, sf001)


def test_missing_input_fails_early(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        plans.auth_failure_reports(spark, f"{scratch}/nowhere")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_users(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    approx = {r.remote_ip: (r.attempts, r.distinct_users)
              for r in plans.approx_distinct_users_by_ip(spark, tables).collect()}
    exact = {r.remote_ip: (r.attempts, len(r.usernames)) for r in plans.ip_user_sets(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for ip, (attempts, n) in exact.items():
        assert approx[ip][0] == attempts
        assert abs(approx[ip][1] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_addresses(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {r.remote_ip: r.attempts for r in plans.failures_by_ip(spark, tables).collect()}
    n = sum(exact.values())
    got = {r.remote_ip: r.attempts for r in plans.approx_top_addresses(spark, tables).collect()}
    for ip, count in exact.items():
        if count >= 0.01 * n:
            assert ip in got
        if count < 0.005 * n:
            assert ip not in got
    for ip, estimate in got.items():
        assert abs(estimate - exact[ip]) <= 0.01 * exact[ip]


def test_failures_in_plain_log_files(spark, scratch):
    # Made-up syslog lines around a new year, some of them damaged.
    line = lambda stamp, rest: f"{stamp} h sshd[1]: Failed password for {rest}"
    web = [line("Dec 31 23:59:58", "root from 192.0.2.1 port 1 ssh2"), line("Jan  2 00:00:01", "ann from 192.0.2.1 port 2 ssh2"),
           line("Jan  3 00:00:00", "early from 192.0.2.1 port 2 ssh2"), line("Feb 30 00:00:00", "root from 192.0.2.1 port 3 ssh2"),
           line("Jan  1 00:00:00", "nobody"), "", "Jan  1 00:00:02 h CRON[2]: session opened"]
    db = [line("Jan  1 10:00:00", "invalid user x\ry from 192.0.2.9 port 4 ssh2")] * 2
    os.mkdir(f"{scratch}/logs")
    for name, lines in {"web.example": web, "db.example": db}.items():
        with open(f"{scratch}/logs/{name}", "w", newline="") as file:
            file.write("".join(f"{text}\n" for text in lines))
    found = plans.text_log_failures(spark, f"{scratch}/logs", datetime(2026, 1, 1, 12), f"{scratch}/rejects")
    utc = found.withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"))
    assert sorted(map(tuple, utc.collect())) == [
        ("db.example", "2026-01-01 10:00:00", "x\ry", "192.0.2.9", "4")] * 2 + [
        ("web.example", "2025-01-03 00:00:00", "early", "192.0.2.1", "2"),
        ("web.example", "2025-12-31 23:59:58", "root", "192.0.2.1", "1"),
        ("web.example", "2026-01-02 00:00:01", "ann", "192.0.2.1", "2")]
    rejects = spark.read.parquet(f"{scratch}/rejects").select("host", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("web.example", "no_from"), ("web.example", "no_time")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        plans.text_log_failures(spark, f"{scratch}/missing", rejects_dir=f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")
