"""Corpus refresh runs: additions, changes, removals, unknown times and
interrupted runs all end in the corpora a full rebuild would give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, rows_of
from ledgerline.operators import mail as ops
from ledgerline.plans import mail_sql
from ledgerline.plans import refresh

STOP = ["the", "is", "a"]
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)
SCHEMA = "path string, modified_at timestamp, raw string"


def _scratch_corpus(spark, rows):
    files = spark.createDataFrame(rows, SCHEMA)
    return ops.mailbox_corpus(ops.cleaned_messages(ops.messages(files), STOP))


def _run(spark, rows, state, stop_after=None):
    return refresh.refresh_corpora(spark, spark.createDataFrame(rows, SCHEMA), STOP, state, stop_after)


def test_runs_follow_changes(spark, scratch):
    state = f"{scratch}/state"
    # Made-up mail files for three mailboxes.
    v1 = [("maildir/ann/inbox/1.", T0, "hello the world\n"), ("maildir/ann/sent/2.", T0, "second note"),
          ("maildir/bob/inbox/1.", T0, "bob text"), ("maildir/cy/inbox/1.", T0, "cy only")]
    assert rows_of(_run(spark, v1, state)) == rows_of(_scratch_corpus(spark, v1))
    # Changed text with a new time, a new file, a removed mailbox and an unknown time.
    v2 = [("maildir/ann/inbox/1.", T1, "changed words"), ("maildir/ann/sent/2.", T0, "second note"),
          ("maildir/ann/inbox/3.", T1, "third arrives"), ("maildir/bob/inbox/1.", None, "bob text")]
    assert rows_of(_run(spark, v2, state)) == rows_of(_scratch_corpus(spark, v2))
    assert rows_of(_run(spark, v2, state)) == rows_of(_scratch_corpus(spark, v2))
    committed = spark.read.parquet(f"{state}/commits").agg(F.max("run")).first()[0]
    assert committed == 2


@pytest.mark.parametrize("stop_after", ["corpora", "manifest"])
def test_interrupted_run_is_redone(spark, scratch, stop_after):
    state = f"{scratch}/state"
    v1 = [("maildir/ann/inbox/1.", T0, "alpha beta"), ("maildir/bob/inbox/1.", T0, "gamma")]
    v2 = [("maildir/ann/inbox/1.", T1, "alpha changed"), ("maildir/bob/inbox/1.", T0, "gamma"),
          ("maildir/bob/inbox/2.", T1, "delta")]
    _run(spark, v1, state)
    _run(spark, v2, state, stop_after=stop_after)
    assert rows_of(_run(spark, v2, state)) == rows_of(_scratch_corpus(spark, v2))
    assert rows_of(_run(spark, v2, state)) == rows_of(_scratch_corpus(spark, v2))


def test_table_in_two_runs_equals_rebuild(spark, sf001, scratch):
    state = f"{scratch}/state"
    files = spark.read.parquet(f"{sf001}/mail_files.parquet")
    stop = refresh.load_stop_words(spark, sf001)
    early = files.where(F.pmod(F.xxhash64("path"), F.lit(10)) < 6)
    refresh.refresh_corpora(spark, early, stop, state)
    final = refresh.refresh_corpora(spark, files, stop, state)
    assert_same_rows(final, mail_sql.MAILBOX_CORPUS_SQL, sf001)


def test_registered_job(spark, data_root):
    tables = f"{data_root}/odd"
    assert_same_rows(refresh.refresh_mailbox_corpora(spark, tables), mail_sql.MAILBOX_CORPUS_SQL, tables)
