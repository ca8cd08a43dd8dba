"""Conversations and central people of a mail store, against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from table_checks import rows_of
from ledgerline.operators import mail as ops
from ledgerline.plans import mail as plans

SUBJECTS = ["Budget", "RE: budget", "Fw: Re:  Budget", "lunch", "re:Lunch ", "FWD:", "", "Re: reply: x", None]


def _store(spark, mails):
    """A made-up mail store from ``(path, id, sender, recipients, subject)``."""
    def raw(number, sender, recipients, subject):
        lines = [f"From: {sender}", f"To: {', '.join(recipients)}"]
        lines += [f"Message-ID: {number}"] if number else []
        lines += [f"Subject: {subject}"] if subject is not None else []
        return "\n".join([*lines, "", "Subject: not a header"])

    rows = [(path, None, raw(*rest)) for path, *rest in mails]
    return ops.messages(spark.createDataFrame(rows, "path string, modified_at timestamp, raw string"))


def brute_threads(mails):
    def bare(subject):
        subject = " ".join((subject or "").lower().split())
        while re.match("(re|fwd?):", subject):
            subject = subject.split(":", 1)[1].strip()
        return subject

    def linked(a, b):
        people = {a[2], *a[3]} & {b[2], *b[3]}
        return (a[1] and a[1] == b[1]) or (bare(a[4]) and bare(a[4]) == bare(b[4]) and people)

    out, left = [], list(mails)
    while left:
        thread = [left.pop()]
        for mail in thread:
            found = [other for other in left if linked(mail, other)]
            thread += found
            left = [other for other in left if other not in found]
        messages = len({m[1] or m[0] for m in thread})
        out += [(m[0], min(t[0] for t in thread), messages) for m in thread]
    return sorted(out, key=repr)


def test_threads_case(spark):
    mails = [("maildir/a/in/1.", "m1", "ann@x", ["bob@x"], "Budget"),
             ("maildir/b/in/1.", "m1", "ann@x", ["bob@x"], "Budget"),
             ("maildir/b/in/2.", "m2", "cyd@x", ["bob@x"], "Fw: Re:  Budget"),
             ("maildir/b/in/3.", "m3", "dan@x", ["eve@x"], "budget"),
             ("maildir/b/in/4.", "", "ann@x", ["bob@x"], "RE: "),
             ("maildir/b/in/5.", "", "ann@x", ["bob@x"], None)]
    first = "maildir/a/in/1."
    assert rows_of(ops.threads(_store(spark, mails))) == [
        (first, first, 2), ("maildir/b/in/1.", first, 2), ("maildir/b/in/2.", first, 2),
        ("maildir/b/in/3.", "maildir/b/in/3.", 1), ("maildir/b/in/4.", "maildir/b/in/4.", 1),
        ("maildir/b/in/5.", "maildir/b/in/5.", 1)]


def test_threads_match_brute_force(spark):
    rng = random.Random(4)
    people = [f"p{i}@x" for i in range(25)]
    mails = [(f"maildir/m{rng.randrange(9)}/in/{i}.", rng.choice(["", f"id{rng.randrange(60)}"]), rng.choice(people),
              rng.sample(people, rng.randrange(1, 3)), rng.choice(SUBJECTS)) for i in range(90)]
    assert rows_of(ops.threads(_store(spark, mails))) == brute_threads(mails)


def exact_rank(exchanged):
    """The ranks by solving their linear equations."""
    pairs = [(a, b, n) for a, b, n in exchanged if a != b]
    people = sorted({p for a, b, _ in pairs for p in (a, b)})
    at, size = {p: i for i, p in enumerate(people)}, len(people)
    passes = np.zeros((size, size))
    for a, b, n in pairs:
        passes[at[b], at[a]] = n
    sent = passes.sum(axis=0)
    passes = np.where(sent > 0, passes / np.where(sent > 0, sent, 1), 1 / size)
    ranks = np.linalg.solve(np.eye(size) - 0.85 * passes, np.full(size, 0.15 / size))
    return dict(zip(people, ranks))


def _assert_ranks(got, exchanged):
    want, got = exact_rank(exchanged), {r["address"]: r["rank"] for r in got.collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    for person, rank in want.items():
        assert got[person] == pytest.approx(rank, rel=1e-4), person


@pytest.mark.parametrize("exchanged", [
    [("a", "b", 3)],
    [("a", "b", 1), ("b", "a", 5), ("b", "c", 5), ("c", "c", 9), ("d", "a", 2)],
    [(f"p{i}", "hub", 1) for i in range(50)] + [("hub", "top", 1), ("top", "hub", 1)],
])
def test_network_rank_solves_its_equations(spark, exchanged):
    table = spark.createDataFrame(exchanged, "sender string, recipient string, messages bigint")
    _assert_ranks(ops.network_rank(table), exchanged)


def test_network_rank_of_nobody(spark):
    assert rows_of(ops.network_rank(spark.createDataFrame([("a", "a", 1)], "sender string, recipient string, messages bigint"))) == []


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_whole_store(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    _assert_ranks(plans.mail_network_rank(spark, tables_dir), rows_of(plans.mail_exchanges(spark, tables_dir)))
    threads = rows_of(plans.mail_threads(spark, tables_dir))
    assert [t[0] for t in threads] == sorted((r.message_id for r in plans.read_mail_store(spark, tables_dir).collect()), key=repr)
    assert all(thread <= path and messages >= 1 for path, thread, messages in threads)
