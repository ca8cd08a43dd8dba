"""Streaming jobs: results after consuming the whole table equal the batch
results, and restarts over newly arrived files or replayed batches neither
lose nor recount rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from ledgerline.plans import authlog_sql, mail_sql
from ledgerline.streaming import authlog as stream
from ledgerline.streaming import mail as mail_stream
from ledgerline.streaming import sinks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streams_equal_batch_results(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    assert_same_rows(stream.stream_failures_by_ip(spark, tables, f"{scratch}/ip"),
                     authlog_sql.FAILURES_BY_IP_SQL, tables)
    assert_same_rows(spark.read.parquet(f"{scratch}/ip/rejects").drop("batch"),
                     authlog_sql.FAILED_LOGIN_REJECTS_SQL, tables)
    assert_same_rows(stream.stream_failures_by_user(spark, tables, f"{scratch}/user"),
                     authlog_sql.FAILURES_BY_USER_SQL, tables)
    assert_same_rows(stream.failures_hourly_by_ip_stream(spark, tables, f"{scratch}/hour"),
                     authlog_sql.FAILURES_HOURLY_BY_IP_SQL, tables)
    assert_same_rows(stream.failed_logins_incremental_load(spark, tables, f"{scratch}/load"),
                     authlog_sql.PARSE_FAILED_LOGINS_SQL, tables)
    assert_same_rows(stream.attack_sessions_stream(spark, tables, f"{scratch}/sessions"),
                     authlog_sql.ATTACK_SESSIONS_STREAM_SQL, tables)
    assert_same_rows(mail_stream.stream_word_counts(spark, tables, f"{scratch}/words"),
                     mail_sql.WORD_COUNTS_SQL, tables)


def _landing_parts(spark, tables, landing):
    """Split the log into three arrival files; the last repeats rows of the first."""
    log = spark.read.parquet(f"{tables}/auth_log.parquet")
    part = F.pmod(F.xxhash64("host", "seq"), F.lit(3))
    files = [log.where(part == 0), log.where(part == 1),
             log.where(part == 2).unionByName(log.where(part == 0).limit(500))]
    for i, df in enumerate(files):
        df.coalesce(1).write.parquet(f"{landing}/arrival-{i}")
    return [f"{landing}/arrival-{i}" for i in range(3)]


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, as if the run stopped just before committing it."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_counts_survive_restarts_and_replays(spark, sf001, scratch):
    parts = _landing_parts(spark, sf001, f"{scratch}/staged")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    schema = spark.read.parquet(parts[0]).schema
    paths = stream.StreamPaths(f"{scratch}/state")

    def run():
        return stream.run_failure_counts(spark, sinks.stream_folder(spark, landing, schema, 1),
                                         "remote_ip", paths)

    def arrive(i):
        src = glob.glob(f"{parts[i]}/part-*.parquet")[0]
        os.link(src, f"{landing}/{i}.parquet")

    arrive(0)
    first = {r.remote_ip: r.attempts for r in run().collect()}
    assert sum(first.values()) > 0
    arrive(1)
    arrive(2)
    run()
    _drop_last_commit(paths.checkpoint("by_remote_ip"))
    _drop_last_commit(paths.checkpoint("rejects"))
    run()
    final = run()
    assert_same_rows(final, authlog_sql.FAILURES_BY_IP_SQL, sf001)
    rejects = sinks.read_batches(spark, paths.rejects, stream.REJECT_SCHEMA)
    assert_same_rows(rejects, authlog_sql.FAILED_LOGIN_REJECTS_SQL, sf001)


def test_incremental_load_runs(spark, sf001, scratch):
    parts = _landing_parts(spark, sf001, f"{scratch}/staged")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    schema = spark.read.parquet(parts[0]).schema
    paths = stream.StreamPaths(f"{scratch}/state")
    for i in range(3):
        os.link(glob.glob(f"{parts[i]}/part-*.parquet")[0], f"{landing}/{i}.parquet")
        table = stream.run_incremental_load(spark, sinks.stream_folder(spark, landing, schema, 1), paths)
        if i == 1:
            _drop_last_commit(paths.checkpoint("failed_logins"))
    assert table.groupBy("host", "seq").count().where("count > 1").count() == 0
    assert_same_rows(table, authlog_sql.PARSE_FAILED_LOGINS_SQL, sf001)
    again = stream.run_incremental_load(spark, sinks.stream_folder(spark, landing, schema, 1), paths)
    assert again.count() == table.count()


def test_snapshots_replace_old_batches_in_reads(spark, scratch):
    # Made-up counts: every batch raises the count of one of three keys.
    sink, schema = f"{scratch}/counts", "k string, n bigint"
    read = lambda: dict(sinks.read_latest(spark, sink, ["k"], ["n"], schema).collect())
    opened = lambda: {f.rsplit("/", 2)[1] for f in sinks._versions(spark, sink).inputFiles()}
    assert read() == {}
    want = {}
    for batch in range(8):
        want["abc"[batch % 3]] = batch
        rows = spark.createDataFrame([("abc"[batch % 3], batch)], schema)
        sinks._batch_writer(sink)(rows, batch)
        if batch == 2:
            sinks.write_snapshot(spark, sink, ["k"], batch)
        assert read() == want
    assert opened() == {"upto=2", *(f"batch={b}" for b in range(3, 8))}
    sinks.write_snapshot(spark, sink, ["k"], 7)
    assert opened() == {"upto=7"} and read() == want
    os.remove(f"{sink}-snapshots/upto=7/_SUCCESS")  # as if the job had stopped while writing it
    assert "upto=2" in opened() and read() == want
    sinks.write_snapshot(spark, sink, ["k"], 7)
    assert opened() == {"upto=7"} and read() == want


def test_streams_take_snapshots_as_they_go(spark, scratch):
    # Made-up log rows, one file and so one batch at a time.
    line = "Jan  1 00:00:00 h sshd[1]: Failed password for root from 192.0.2.{} port 1 ssh2"
    schema = "host string, seq bigint, received_at timestamp, line string"
    for i in range(7):
        spark.createDataFrame([("h", i, None, line.format(i % 2))], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    rows = sinks.stream_folder(spark, f"{scratch}/in", schema, 1)
    counts = stream.ops.parsed_failure_lines(rows).groupBy("remote_ip").count()
    sinks.run_to_end(sinks.start_versioned_upserts(counts, f"{scratch}/out", f"{scratch}/ck", ["remote_ip"], snapshot_every=3))
    assert sinks._complete(spark, f"{scratch}/out-snapshots", "upto") == [2, 5]
    found = sinks.read_latest(spark, f"{scratch}/out", ["remote_ip"], ["count"], "remote_ip string, count bigint")
    assert dict(found.collect()) == {"192.0.2.0": 4, "192.0.2.1": 3}
