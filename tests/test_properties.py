"""Property tests: the parsers against plain-Python statements of their rules
on generated lines, running offsets against a Python running sum on skewed
groups, fold sizes, plans free of Python evaluation, and results unchanged by
repartitioning the input."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_checks import rows_of
from ledgerline.operators import authlog as auth_ops
from ledgerline.operators import classify as cls_ops
from ledgerline.operators.indexing import prefix_offsets
from ledgerline.plans import authlog, mail
from ledgerline.sources.logs import read_csv_lines, read_log_lines

MARKER = "Failed password for "


def python_parse(line):
    """The failed-password rules written directly in Python."""
    if line is None or MARKER not in line:
        return None
    record = line.split(MARKER)[1]
    if " from " not in record:
        return "no_from"
    user, rest = record.split(" from ")[0], record.split(" from ")[1]
    if " port " not in rest:
        return "no_port"
    ip, tail = rest.split(" port ")[0], rest.split(" port ")[1]
    if " " not in tail:
        return "no_version"
    if "invalid user " in user:
        user = user[user.index("invalid user ") + len("invalid user "):]
    return (user, ip, tail.split(" ")[0], tail.split(" ")[1])


_pieces = st.sampled_from(["Failed password for ", " from ", " port ", "invalid user ", " ", "root",
                           "10.0.0.1", "ssh2", "]", "\r", "\t", "é", "x"])
_lines = st.lists(_pieces, min_size=0, max_size=12).map("".join)
_settings = settings(max_examples=25, deadline=None,
                     suppress_health_check=[HealthCheck.function_scoped_fixture])


@_settings
@given(st.lists(_lines, min_size=1, max_size=40))
def test_parser_matches_python_rules(spark, lines):
    # Generated syslog-like lines built from the delimiters of the format.
    df = spark.createDataFrame([("h", i, None, ln) for i, ln in enumerate(lines)],
                               "host string, seq bigint, received_at timestamp, line string")
    got = {r.seq: (r.username, r.remote_ip, r.remote_port, r.version)
           for r in auth_ops.failed_logins(df).collect()}
    got.update({r.seq: r.reason for r in auth_ops.failure_rejects(df).collect()})
    want = {i: python_parse(ln) for i, ln in enumerate(lines) if python_parse(ln) is not None}
    assert got == want


@_settings
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "c"]), st.integers(0, 9)),
                min_size=1, max_size=200),
       st.integers(1, 9))
def test_prefix_offsets_match_running_sum(spark, rows, blocks):
    # Skewed made-up groups: most rows may fall in one key.
    data = [(g, i, w) for i, (g, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, o bigint, w bigint")
    got = {r.o: r.offset for r in prefix_offsets(df, ["g"], ["o"], F.col("w"), num_blocks=blocks).collect()}
    running, want = {}, {}
    for g, o, w in data:
        want[o] = running.get(g, 0)
        running[g] = running.get(g, 0) + w
    assert got == want


@_settings
@given(st.lists(st.sampled_from([1.0, 2.0, 7.0]), min_size=1, max_size=120))
def test_folds_are_balanced(spark, labels):
    df = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "row_no long, label double")
    folds = cls_ops.stratified_folds(df).collect()
    assert len(folds) == len(labels)
    for lab in set(labels):
        sizes = [sum(1 for r in folds if r.label == lab and r.fold == f) for f in range(10)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        ordered = sorted((r.row_no, r.fold) for r in folds if r.label == lab)
        assert [f for _, f in ordered] == sorted(f for _, f in ordered)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_operators_stay_in_the_jvm(spark, sf001):
    for df in [authlog.ip_profile(spark, sf001), authlog.user_profile(spark, sf001),
               mail.word_features(spark, sf001), mail.clean_message_lines(spark, sf001)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = spark.read.parquet(f"{sf001}/auth_log.parquet")
    a = auth_ops.ip_profile(auth_ops.pair_counts(auth_ops.failure_keys(log)))
    b = auth_ops.ip_profile(auth_ops.pair_counts(auth_ops.failure_keys(log.repartition(13, "line"))))
    assert rows_of(a) == rows_of(b)


def test_raw_log_and_csv_files(spark, scratch):
    # Made-up syslog lines and CSV rows written as plain text files.
    lines = ["Jan  1 00:00:00 h sshd[1]: Failed password for root from 192.0.2.1 port 1 ssh2",
             "Jan  1 00:00:01 h sshd[1]: Failed password for root from 192.0.2.1 port 2 ssh2",
             "Jan  1 00:00:02 h sshd[1]: Accepted password for ann from 192.0.2.3 port 3 ssh2"]
    with open(f"{scratch}/auth.log", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    log = read_log_lines(spark, f"{scratch}/auth.log")
    top = auth_ops.ip_profile(auth_ops.pair_counts(auth_ops.failure_keys(log))).first()
    assert (top.remote_ip, top.attempts) == ("192.0.2.1", 2)
    assert log.where("received_at IS NULL").count() == 0
    session = auth_ops.attack_sessions(auth_ops.timed_attempts(log)).first()
    assert (session.remote_ip, session.attempts) == ("192.0.2.1", 2)
    good = ",".join(["1"] * 36)
    with open(f"{scratch}/rows.csv", "w") as fh:
        fh.write(f"{good},3\n{good},7.0\nshort,row\n")
    rows = cls_ops.labelled_rows(read_csv_lines(spark, f"{scratch}/rows.csv")).orderBy("row_no").collect()
    assert [r.label for r in rows] == [3.0, 7.0]
    with pytest.raises(Exception):
        read_log_lines(spark, f"{scratch}/missing.log")


def test_mail_tree_reader(spark, scratch):
    import os
    from ledgerline.operators import mail as mail_ops
    from ledgerline.sources.logs import read_mail_tree
    # Made-up messages in a small store: CRLF line ends, nested and underscore folders.
    messages = {"maildir/ann/inbox/1.": "Subject: Budget\r\n\r\nfirst body\r\n",
                "maildir/ann/projects/plan/2.": "second body\n",
                "maildir/ann/_sent_mail/4.": "sent note",
                "maildir/ann/projects/_old/deep/5.": "deep note",
                "maildir/bob/sent/3.": "third",
                "maildir/bob/sent/_draft": "hidden name",
                "maildir/bob/sent/6.": "",
                "maildir/cy/" + "a/" * 10 + ".kept/7.": "very deep note"}
    for rel, text in messages.items():
        os.makedirs(os.path.dirname(f"{scratch}/{rel}"), exist_ok=True)
        with open(f"{scratch}/{rel}", "w", newline="") as fh:
            fh.write(text)
    files = read_mail_tree(spark, f"{scratch}/maildir")
    got = {r.path: r.raw for r in files.collect()}
    assert got == messages
    folders = sorted((r.mailbox, r.folder) for r in mail_ops.messages(files).collect())
    assert folders == [("ann", "_sent_mail"), ("ann", "inbox"), ("ann", "projects/_old/deep"),
                       ("ann", "projects/plan"), ("bob", "sent"), ("bob", "sent"), ("bob", "sent"),
                       ("cy", "a/" * 10 + ".kept")]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_log_reports_plan_shape(spark, sf001):
    plan = _physical(authlog.ip_profile(spark, sf001))
    # Only the needed columns are read, copies are removed by a hash aggregate,
    # and pair counts are aggregated partially before their shuffle.
    assert "ReadSchema: struct<host:string,seq:bigint,line:string>" in plan
    assert "SortAggregate" not in plan
    assert "partial_count(1)" in plan


def test_word_features_plan_shape(spark, sf001):
    plan = _physical(mail.word_features(spark, sf001))
    # The top-k cut runs per group before the shuffle, and the scan skips
    # the modification time.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<path:string,raw:string>" in plan
    assert "partial_count(1)" in plan
