"""Mail cleaning and word statistics: cleaning cases, SQL statements of each
result on the test tables, round trips of the written files and the laws of
the word statistics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, rows_of
from ledgerline.functions import mailtext as mt
from ledgerline.operators import mail as ops
from ledgerline.operators import vocabulary as voc
from ledgerline.plans import mail as plans
from ledgerline.plans import mail_sql as sql
from ledgerline.sources import textfiles

STOP = ["is", "the", "we", "we", "a", "there"]

# Made-up mail lines and their cleaned forms.
CLEANING_CASES = [
    ("From: ann@example.com", ""),
    ("Subject: Budget review", "Budget review"),
    ("Subject: Re: Budget review", ""),
    ("Meeting moved to 10:30 today", ""),
    (":-) great result", "great result"),
    ("Visit www.example.com for details", "Visit"),
    ("Visit http://example.com for details", ""),
    ("--- Forwarded by desk ---", ""),
    ("Use a MIME-compliant system today", ""),
    ("Note The following section of this message contains a file attachment here", "Note"),
    ("-----Original Message-----", "Original Message"),
    ("=== Weekly update ===", "Weekly update"),
    ("There is the e-mail we don't want", "There email dont want"),
    ("price\tlist café $1,200.50", "pricelist caf 120050"),
    ("tail\r", "tail"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING_CASES)], "i int, t string")
    got = dict(df.select("i", mt.clean_line(F.col("t"), STOP).alias("c")).collect())
    for i, (_, expected) in enumerate(CLEANING_CASES):
        assert got[i] == expected, CLEANING_CASES[i]


def test_scrub_keeps_leading_space(spark):
    df = spark.createDataFrame([(":-) great result",)], "t string")
    assert df.select(mt.scrub_line(F.col("t"))).first()[0] == " great result"


def test_lines_and_paths(spark):
    # Made-up mail store rows: a trailing newline, an empty file, CRLF and a nested folder.
    rows = [("maildir/ann/inbox/1.", None, "a\nb\n"), ("maildir/ann/_sent_mail/2.", None, ""),
            ("maildir/bob/projects/budget/3.", None, "x\r\ny"), ("maildir/bob/inbox/4.", None, None)]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, raw string")
    msgs = ops.messages(files)
    assert sorted((r.mailbox, r.folder) for r in msgs.collect()) == [
        ("ann", "_sent_mail"), ("ann", "inbox"), ("bob", "projects/budget")]
    got = sorted((r.message_id[-2:], r.line_no, r.text) for r in ops.lines(msgs).collect())
    assert got == [("1.", 1, "a"), ("1.", 2, "b"), ("3.", 1, "x\r"), ("3.", 2, "y")]
    assert ops.unreadable_files(files).count() == 1


def test_stats_case(spark):
    rows = [("maildir/ann/inbox/1.", None, "x" * 10), ("maildir/ann/inbox/2.", None, "x" * 15),
            ("maildir/ann/sent/3.", None, "x" * 21), ("maildir/bob/inbox/4.", None, "x" * 7),
            ("maildir/cy/inbox/5.", None, "")]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, raw string")
    stats = {r.mailbox: (r.messages, r.avg_bytes) for r in ops.mailbox_stats(ops.messages(files)).collect()}
    assert stats == {"ann": (3, 15), "bob": (1, 7)}
    sent = ops.mailbox_stats(ops.messages(files), folders=mt.SENT_FOLDERS).collect()
    assert [(r.mailbox, r.messages, r.avg_bytes) for r in sent] == [("ann", 1, 21)]


def test_word_feature_case(spark):
    cleaned = spark.createDataFrame([("m", "a", "Energy energy ENERGY power, power trading gas deal")],
                                    "mailbox string, message_id string, text string")
    feats = voc.features_from_messages(cleaned)
    lines = sorted((r.row_id, r.line) for r in voc.feature_lines(feats).collect())
    assert lines == [(0, "6,3,0.500000"), (1, "5,2,0.333333"), (2, "7,1,0.166667")]
    top2 = voc.features_from_messages(cleaned, k=2)
    assert sorted(r.line for r in voc.feature_lines(top2).collect()) == ["5,2,0.400000", "6,3,0.600000"]
    tie = spark.createDataFrame([("m", "a", "zebra apple")], "mailbox string, message_id string, text string")
    assert [r.word for r in voc.features_from_messages(tie, k=1).collect()] == ["apple"]


@pytest.mark.parametrize("name", [
    "read_mail_store", "mailbox_from_path", "mailbox_stats", "sent_mail_stats",
    "strip_subject_tag", "scrub_mail_lines", "remove_stop_words", "clean_message_lines",
    "mailbox_corpus", "tokenize_words", "long_words", "word_counts", "top_words",
    "word_share", "word_features", "word_feature_lines", "indexed_word_vectors", "mailbox_profile",
    "unreadable_mail_files", "distinctive_words",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(plans, name)(spark, tables), getattr(sql, name.upper() + "_SQL"), tables)


def test_token_positions_survive_small_blocks(spark, sf001):
    cleaned = plans._cleaned(spark, sf001)
    per_message = cleaned.select("mailbox", "message_id", F.size(mt.word_tokens(F.col("text"))).alias("n"))
    from ledgerline.operators.indexing import prefix_offsets
    many = prefix_offsets(per_message, ["mailbox"], ["message_id"], weight=F.col("n"), num_blocks=23)
    one = prefix_offsets(per_message, ["mailbox"], ["message_id"], weight=F.col("n"), num_blocks=1)
    assert rows_of(many) == rows_of(one)


def test_corpus_from_lines_equals_corpus(spark, sf001):
    stop = plans.load_stop_words(spark, sf001)
    msgs = plans._messages(spark, sf001)
    assert rows_of(ops.mailbox_corpus(ops.cleaned_messages(msgs, stop))) == \
        rows_of(ops.mailbox_corpus_from_lines(ops.clean_lines(ops.lines(msgs), stop)))


def test_cleaning_job_writes_corpora(spark, sf001, scratch):
    out = f"{scratch}/job"
    stats = plans.mail_cleaning_job(spark, sf001, out_dir=out)
    assert_same_rows(stats, sql.MAILBOX_STATS_SQL, sf001)
    assert_same_rows(textfiles.read_texts(spark, f"{out}/corpora", separator=" "), sql.MAILBOX_CORPUS_SQL, sf001)
    with pytest.raises(Exception):
        plans.mail_cleaning_job(spark, sf001, out_dir=out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpora_round_trip(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    assert_same_rows(plans.read_mailbox_corpora(spark, tables, out_dir=f"{scratch}/c"),
                     sql.MAILBOX_CORPUS_SQL, tables)


def test_text_round_trip_edge_values(spark, scratch):
    # Made-up texts: empty, with a newline inside and ending in one.
    rows = [("a", ""), ("b", "x\ny"), ("c", "z\n"), ("d", " lead")]
    df = spark.createDataFrame(rows, "mailbox string, text string")
    textfiles.write_texts(df, f"{scratch}/t")
    assert sorted(textfiles.read_texts(spark, f"{scratch}/t").collect()) == sorted(df.collect())


def test_texts_stream_into_one_file_per_group_in_order(spark, scratch):
    # Made-up messages: some empty, a group with nothing else, and lines inside a text.
    rows = [("a", i, f"m{i}" if i % 3 else "") for i in range(200)] + [("b", 1, ""), ("b", 2, ""), ("c", 1, "x\ny ")]
    df = spark.createDataFrame(rows, "mailbox string, message_id int, text string").repartition(7, "message_id")
    textfiles.write_joined_texts(df, f"{scratch}/t")
    found = dict(textfiles.read_texts(spark, f"{scratch}/t", separator=" ").collect())
    assert found == {"a": " ".join(f"m{i}" for i in range(200) if i % 3), "b": "", "c": "x\ny "}
    assert spark.read.text(f"{scratch}/t").select("_metadata.file_path").distinct().count() == 3


def test_feature_files_round_trip(spark, sf001, scratch):
    out = f"{scratch}/f"
    feats = plans.word_feature_job(spark, sf001, out_dir=out)
    assert_same_rows(feats, sql.WORD_FEATURES_SQL, sf001)
    vectors, rejects = textfiles.read_numeric_files(spark, out)
    assert rejects.count() == 0
    want = {(r.mailbox, r.row_id): r.features for r in voc.feature_vector(feats).collect()}
    got = {(r.mailbox, r.row_id): r.features for r in vectors.collect()}
    assert got.keys() == want.keys()
    for key, vec in got.items():
        assert vec[:2] == want[key][:2] and abs(vec[2] - want[key][2]) <= 5e-7
    with pytest.raises(Exception):
        plans.write_word_feature_files(feats, out)


def test_unreadable_files_are_listed(spark, odd_dir, scratch):
    messages = plans.read_mail_store(spark, odd_dir, rejects_dir=f"{scratch}/r")
    files = spark.read.parquet(f"{odd_dir}/mail_files.parquet")
    assert messages.count() == files.where("raw IS NOT NULL").count()
    assert spark.read.parquet(f"{scratch}/r").count() == files.where("raw IS NULL").count() > 0


def test_cleaning_job_writes_nothing_if_one_output_exists(spark, sf001, scratch):
    spark.range(1).write.parquet(f"{scratch}/rejects")
    with pytest.raises(FileExistsError):
        plans.mail_cleaning_job(spark, sf001, out_dir=scratch)
    assert os.listdir(scratch) == ["rejects"]


def test_numeric_file_rejects(spark, scratch):
    rows = [("m", 0, "1,2,0.5"), ("m", 1, "1,,0.5"), ("m", 2, "x,2,3"), ("n", 0, "4,5,6")]
    df = spark.createDataFrame(rows, "mailbox string, row_id long, line string")
    textfiles.write_ordered_lines(df, f"{scratch}/n", key="mailbox", order="row_id")
    assert plans.load_word_vectors(spark, f"{scratch}/n", rejects_dir=f"{scratch}/r").count() == 2
    assert spark.read.parquet(f"{scratch}/r").count() == 2
    vectors, rejects = textfiles.read_numeric_files(spark, f"{scratch}/n")
    assert sorted((r.mailbox, r.row_id, r.features) for r in vectors.collect()) == [
        ("m", 0, [1.0, 2.0, 0.5]), ("n", 0, [4.0, 5.0, 6.0])]
    assert sorted((r.row_id, r.line) for r in rejects.collect()) == [(1, "1,,0.5"), (2, "x,2,3")]


def test_a_group_of_any_size_gets_one_file_in_order(spark, scratch):
    rows = [(g, i, f"{g} {i}") for g, n in (("large", 5000), ("small", 3)) for i in range(n)]
    df = spark.createDataFrame(rows[::-1], "host string, seq long, line string").repartition(7)
    textfiles.write_named_files(df, f"{scratch}/n", key="host", order="seq", task_lines=100)
    for group in ("large", "small"):
        with open(f"{scratch}/n/{group}", encoding="utf-8") as file:
            assert file.read() == "".join(f"{line}\n" for g, _, line in rows if g == group)
    assert sorted(os.listdir(f"{scratch}/n")) == ["large", "small"]
    with pytest.raises(FileExistsError):
        textfiles.write_named_files(df, f"{scratch}/n", key="host", order="seq")


def test_shares_sum_to_one_and_top_cut(spark, sf001):
    feats = plans.word_features(spark, sf001)
    sums = feats.groupBy("mailbox").agg(F.sum("word_share").alias("s"), F.max("word_rank").alias("k"))
    for r in sums.collect():
        assert abs(r.s - 1) < 1e-9 and r.k <= 300


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_words(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counts = plans.word_counts(spark, tables).groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("d"), F.sum("word_count").alias("n"))
    exact = {r.mailbox: (r.n, r.d) for r in counts.collect()}
    got = {r.mailbox: (r.long_words, r.distinct_words)
           for r in plans.approx_distinct_words_by_mailbox(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for mb, (n, d) in exact.items():
        assert got[mb][0] == n and abs(got[mb][1] - d) <= 0.05 * d


def test_path_edge_cases(spark):
    # Made-up store paths: no folder, deep nesting, an underscore folder, spaces.
    rows = [("maildir/ann/1.",), ("maildir/ann/projects/a/b/2.",), ("maildir/b ob/_sent_mail/3.",),
            ("archive/maildir/cy/inbox/4.",)]
    got = {r.path: (r.mailbox, r.folder, r.file_name)
           for r in ops.mail_paths(spark.createDataFrame(rows, "path string")).collect()}
    assert got == {"maildir/ann/1.": ("ann", "", "1."),
                   "maildir/ann/projects/a/b/2.": ("ann", "projects/a/b", "2."),
                   "maildir/b ob/_sent_mail/3.": ("b ob", "_sent_mail", "3."),
                   "archive/maildir/cy/inbox/4.": ("cy", "inbox", "4.")}


def test_mail_exchanges_case(spark):
    # Made-up messages: two copies of one, folded and repeated headers, a name with an angle bracket, no id.
    first = "Message-ID: <1>\r\nFrom: Ann <ANN@x.org>\r\nTo: bob@x.org,\r\n\tcy@x.org, bob@x.org\r\n\r\nTo: no@x.org"
    raws = [first, first, "from: ann@x.org\nCC: \"Bob\" <bob@x.org>, nobody\nSubject: x\nTo:\n\nbody",
            "From: ann@x.org\nBcc: bob@x.org", "\nFrom: ann@x.org\nTo: bob@x.org", "", "From: ann@x.org\n\nTo: bob@x.org",
            "Message-ID: \nFrom : ann@x.org\nFrom: cy@x.org\nTo: cy@x.org"]
    msgs = spark.createDataFrame([(f"f{i}", r) for i, r in enumerate(raws)], "message_id string, raw string")
    assert rows_of(ops.exchanges(msgs)) == [
        ("ann@x.org", "bob@x.org", 3), ("ann@x.org", "cy@x.org", 1), ("cy@x.org", "cy@x.org", 1)]
