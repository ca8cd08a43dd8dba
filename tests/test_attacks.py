"""Attacks from many addresses and the replay of a blocking rule, against
brute-force versions on made-up failures and the SQL statements of both."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from table_checks import assert_same_rows, rows_of
from ledgerline.operators import attacks
from ledgerline.plans import authlog as plans
from ledgerline.plans import authlog_sql as sql

BASE = dt.datetime(2025, 3, 1, 10, 0, 0)
HOUR, DAY = 3600, 86400


def _at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def _events(spark, tries):
    """Failures from ``(username, remote_ip, seconds)``; seconds may be null."""
    rows = [(name, ip, None if s is None else _at(s)) for name, ip, s in tries]
    return spark.createDataFrame(rows, "username string, remote_ip string, event_time timestamp")


def brute_attacks(tries):
    out = {}
    for name, _, start in tries:
        inside = [ip for other, ip, s in tries if other == name and start <= s < start + HOUR]
        found = (len(set(inside)), -start, len(inside))
        out[name] = max(out.get(name, found), found)
    return sorted(((name, _at(-s), ips, n) for name, (ips, s, n) in out.items()), key=repr)


def brute_bans(times):
    """Bans of one address as ``(start, blocked)``, failure by failure."""
    out, counted = [], []
    for t in sorted(times):
        if out and t < out[-1][0] + DAY:
            out[-1][1] += 1
            continue
        counted.append(t)
        if len(counted) >= 5 and t - counted[-5] <= HOUR:
            out.append([t, 0])
            counted = []
    return out


def test_distributed_attacks_case(spark):
    tries = [("root", "a", 0), ("root", "b", 3000), ("root", "c", 3600), ("", "a", 5), ("Root", "a", 7),
             (None, "a", 1), (None, "b", 2), ("gone", "a", None)]
    assert rows_of(attacks.distributed_attacks(_events(spark, tries))) == sorted([
        ("root", _at(0), 2, 2), ("", _at(5), 1, 1), ("Root", _at(7), 1, 1), (None, _at(1), 2, 2)], key=repr)


def test_distributed_attacks_match_brute_force(spark):
    rng = random.Random(3)
    tries = [(rng.choice(["root", "root", "bob", "amy"]), f"10.0.0.{rng.randrange(12)}",
              rng.randrange(0, 8 * HOUR, rng.choice([1, 600, 1800]))) for _ in range(500)]
    assert rows_of(attacks.distributed_attacks(_events(spark, tries))) == brute_attacks(tries)


def test_address_bans_case(spark):
    at = {
        "exact": [0, 900, 1800, 2700, 3600],  # an hour from first to fifth
        "slow": [0, 900, 1800, 2700, 3601],
        "burst": [5] * 8 + [5 + DAY - 1] + [5 + DAY] * 5,  # the ban ends at the same second a day later
        "few": [1, 2, 3, 4],
        None: [1] * 5,
    }
    events = _events(spark, [("root", ip, s) for ip, times in at.items() for s in times])
    assert rows_of(attacks.address_bans(events)) == sorted([
        ("exact", _at(3600), _at(3600 + DAY), 0), ("burst", _at(5), _at(5 + DAY), 4),
        ("burst", _at(5 + DAY), _at(5 + 2 * DAY), 0), (None, _at(1), _at(1 + DAY), 0)], key=repr)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_address_bans_match_brute_force(spark, batch_rows):
    """Also when an address's attempts come in many batches."""
    rng = random.Random(5)
    tries = [("root", f"10.0.0.{rng.randrange(6)}", rng.randrange(0, 9 * DAY, rng.choice([1, 700])))
             for _ in range(4000)]
    want = [(ip, _at(start), _at(start + DAY), blocked) for ip in {ip for _, ip, _ in tries}
            for start, blocked in brute_bans([s for _, other, s in tries if other == ip])]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        got = rows_of(attacks.address_bans(_events(spark, tries)))
    finally:
        spark.conf.set(setting, before)
    assert len(want) > 20 and got == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", ["distributed_attacks", "address_bans"])
def test_attacks_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(getattr(plans, name)(spark, tables_dir), getattr(sql, f"{name.upper()}_SQL"), tables_dir)


def test_no_failures(spark):
    none = _events(spark, [])
    assert rows_of(attacks.distributed_attacks(none)) == rows_of(attacks.address_bans(none)) == []
