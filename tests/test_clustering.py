"""Per-group k-means and topic models: planted structure, a brute-force
Lloyd's run from the same starts, costs recomputed from centres, and model
round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import rows_of
from ledgerline.operators import kmeans as km
from ledgerline.operators import lda
from ledgerline.plans import clustering as plans


def _points(spark, rows):
    return spark.createDataFrame(rows, "mailbox string, row_id long, features array<double>")


def test_cost_case(spark):
    centres = [(c, [float(c), 0.0, 0.0]) for c in (0, 100, 200, 300)]
    model = spark.createDataFrame([("m", i, v) for i, (_, v) in enumerate(centres)],
                                  "mailbox string, cluster int, center array<double>")
    pts = _points(spark, [("m", j, [float(c), s, 0.0]) for j, (c, s) in
                          enumerate((c, s) for c in (0, 100, 200, 300) for s in (2.0, -2.0))])
    cost = km.costs(km.assignments(pts, model, "mailbox"), "mailbox").first()
    assert cost.sum_distance == pytest.approx(16) and cost.sum_squared_distance == pytest.approx(32)


def test_planted_clusters_per_mailbox(spark):
    rows = []
    for mb, shift in (("a", 0.0), ("b", 1000.0)):
        for j, (c, s) in enumerate((c, s) for c in (0, 100, 200, 300) for s in (2.0, -2.0, 1.0)):
            rows.append((mb, j, [c + shift, s, 0.0]))
    pts = _points(spark, rows)
    model, costs = plans.fit_mailbox_kmeans(pts, seed=5)
    got = {}
    for r in model.collect():
        got.setdefault(r.mailbox, []).append(round(r.center[0]))
    assert sorted(got["a"]) == [0, 100, 200, 300]
    assert sorted(got["b"]) == [1000, 1100, 1200, 1300]
    kept = costs.where("kept").groupBy("mailbox").count().collect()
    assert sorted((r.mailbox, r["count"]) for r in kept) == [("a", 1), ("b", 1)]


def test_few_distinct_points(spark):
    pts = _points(spark, [("m", 0, [1.0, 1.0]), ("m", 1, [1.0, 1.0]), ("m", 2, [5.0, 5.0])])
    model, _ = plans.fit_mailbox_kmeans(pts)
    sized = km.model_with_sizes(model, km.assignments(pts, model, "mailbox"), "mailbox").collect()
    assert sorted((r.center, r.size) for r in sized) == [([1.0, 1.0], 2), ([5.0, 5.0], 1)]
    cost = km.costs(km.assignments(pts, model, "mailbox"), "mailbox").first()
    assert cost.sum_squared_distance == 0


def _lloyd(points: np.ndarray, centres: np.ndarray, rounds: int) -> np.ndarray:
    centres = centres.copy()
    for _ in range(rounds):
        d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        nearest = d2.argmin(axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = points[nearest == c].mean(axis=0)
    return centres


def test_matches_brute_force_lloyd(spark, sf001):
    pts = plans._points(spark, sf001).persist()
    starts = km.initial_centres(pts, "mailbox", seed=3).collect()
    final = km.fit(pts, "mailbox", seed=3).collect()
    by_group = {}
    for r in pts.collect():
        by_group.setdefault(r.mailbox, []).append(r.features)
    start_map, final_map = {}, {}
    for r in starts:
        start_map.setdefault((r.mailbox, r.restart), {})[r.cluster] = r.center
    for r in final:
        final_map.setdefault((r.mailbox, r.restart), {})[r.cluster] = r.center
    checked = 0
    for (mb, restart), cs in start_map.items():
        init = np.array([cs[c] for c in sorted(cs)])
        want = _lloyd(np.array(by_group[mb]), init, km.ROUNDS)
        got = np.array([final_map[(mb, restart)][c] for c in sorted(cs)])
        assert np.allclose(got, want, rtol=1e-9, atol=1e-9)
        checked += 1
    assert checked == 10 * len(by_group)


def test_a_group_in_many_blocks_equals_lloyd_without_broadcasts(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(km, "BLOCK", 5)
    values = np.random.default_rng(3).random((60, 2))
    pts = _points(spark, [("m", i, v.tolist()) for i, v in enumerate(values)])
    starts = {r.cluster: r.center for r in km.initial_centres(pts, "mailbox", restarts=1).collect()}
    centres = km.fit(pts, "mailbox", rounds=2, restarts=1)
    found = {r.cluster: r.center for r in centres.collect()}
    want = _lloyd(values, np.array([starts[c] for c in range(4)]), 2)
    assert np.allclose([found[c] for c in range(4)], want)
    cost = km.restart_costs(pts, centres, "mailbox").first()
    nearest = ((values[:, None] - want) ** 2).sum(axis=2).min(axis=1)
    assert cost.kept and cost.sum_squared_distance == pytest.approx(nearest.sum())


def test_restart_costs_consistent(spark, sf001):
    restart = plans.kmeans_restart_costs(spark, sf001, seed=2)
    cost = plans.kmeans_cost(spark, sf001, seed=2)
    kept = {r.mailbox: r.sum_squared_distance for r in restart.where("kept").collect()}
    best = {r.mailbox: r.m for r in restart.groupBy("mailbox").agg(F.min("sum_squared_distance").alias("m")).collect()}
    assert kept.keys() == best.keys()
    for mb, v in kept.items():
        assert v == pytest.approx(best[mb])
    for r in cost.collect():
        assert r.sum_squared_distance == pytest.approx(kept[r.mailbox], rel=1e-9)


def test_job_reports_consistent_costs(spark, sf001, scratch):
    out = f"{scratch}/km"
    rows = plans.mail_kmeans_job(spark, sf001, out_dir=out).collect()
    pts = {}
    for r in plans._points(spark, sf001).collect():
        pts.setdefault(r.mailbox, []).append(r.features)
    for r in rows:
        p, c = np.array(pts[r.mailbox]), np.array(r.centers)
        d = np.sqrt(((p[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)).min(axis=1)
        assert r.clusters == len(r.centers) <= 4
        assert r.sum_distance == pytest.approx(d.sum()) and r.sum_squared_distance == pytest.approx((d * d).sum())
    with pytest.raises(Exception):
        plans.save_kmeans(plans.load_kmeans(spark, f"{out}/models"), f"{out}/models")


def test_kmeans_round_trip_exact(spark, sf001, scratch):
    model, _ = plans.fit_mailbox_kmeans(plans._points(spark, sf001))
    model = model.persist()
    plans.save_kmeans(model, f"{scratch}/m")
    loaded = plans.load_kmeans(spark, f"{scratch}/m")
    assert plans._same_rows(loaded, model)


def test_em_recovers_planted_topics():
    rng = np.random.default_rng(0)
    blocks = [range(0, 5), range(5, 10), range(10, 15)]
    docs = np.zeros((60, 15))
    for d in range(60):
        docs[d, list(blocks[d % 3])] = rng.integers(20, 40, size=5)
    weights = lda.em_topics(docs, 3, 50, lda.default_doc_concentration(3), 1.1, seed=4)
    weights = weights / weights.sum(axis=0, keepdims=True)
    tops = [set(np.argsort(-weights[:, k])[:5]) for k in range(3)]
    assert sorted(min(b) for t in tops for b in [sorted(t)]) == [0, 5, 10]
    for t in tops:
        assert any(t == set(b) for b in blocks)


def test_lda_job_rows_and_round_trip(spark, sf001, scratch):
    topics = plans.mail_lda_job(spark, sf001, out_dir=f"{scratch}/lda")
    mailboxes = plans._points(spark, sf001).select("mailbox").distinct().count()
    assert topics.count() == 9 * mailboxes
    assert topics.where("weight < 0").count() == 0
    sums = topics.groupBy("mailbox", "topic").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    assert {r.vocab_size for r in topics.collect()} == {3}
    again = plans.lda_model_round_trip(spark, sf001, path=f"{scratch}/lda2")
    a = {(r.mailbox, r.topic, r.term): r.weight for r in again.collect()}
    b = {(r.mailbox, r.topic, r.term): r.weight for r in topics.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-12 * abs(b[k]) for k in a)


def test_message_topics(spark, sf001):
    topics = plans.message_topics(spark, sf001).collect()
    assert sorted({r.topic for r in topics}) == [0, 1, 2]
    assert all(len(r.word) >= 5 and r.weight > 0 for r in topics)


def test_message_topic_model_keeps_rare_words_and_reloads(spark, scratch):
    # Made-up documents; "lonely" is used once.
    rows = [(i, ["budget", "meeting"] if i % 2 else ["garden", "flowers"]) for i in range(20)] + [(99, ["lonely"]), (100, [])]
    docs = spark.createDataFrame(rows, "doc_id int, words array<string>")
    fitted = lda.fit_corpus_topics(docs)
    topics = rows_of(fitted.topics())
    assert sorted(r[0] for r in topics if r[2] == "lonely" and r[3] > 0) == [0, 1, 2]
    assert sorted(r[:2] for r in topics) == [(t, rank) for t in range(3) for rank in range(1, 6)]
    fitted.save(f"{scratch}/model")
    again = lda.CorpusTopics.load(spark, f"{scratch}/model")
    assert rows_of(again.topics()) == topics
    assert again.mixtures(docs).count() == 21


def test_topic_rounds_equal_one_matrix_however_documents_are_partitioned(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = [f"word{i}" for i in range(12)]
    rows = [(d, rng.choice(words[4 * (d % 3):4 * (d % 3) + 5] if d % 3 < 2 else words, 30).tolist()) for d in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, words array<string>")
    models = [lda.fit_corpus_topics(docs.repartition(n), iterations=5, alpha=1.5, block_words=60) for n in (2, 3)]
    two, three = ({r.word: r.counts for r in m.terms.collect()} for m in models)
    assert two.keys() == three.keys()
    assert all(np.allclose(two[w], three[w], atol=1e-9) for w in two)
    assert all(abs(sum(two[w]) - sum(ws.count(w) for _, ws in rows)) < 1e-6 for w in two)

    # In a single block the start is that of the whole matrix, whose cells come in the same order.
    counts = np.array([[ws.count(w) for w in sorted(words)] for _, ws in rows], float)
    start = np.random.default_rng([1, 0])
    with monkeypatch.context() as patched:
        patched.setattr(np.random, "default_rng", lambda _: start)
        want = lda.em_topics(counts, 3, 5, 1.5, 1.1, seed=0)
    found = {r.word: r.counts for r in lda.fit_corpus_topics(docs, iterations=5, alpha=1.5).terms.collect()}
    assert np.allclose([found[w] for w in sorted(words)], want)
    empty = lda.fit_corpus_topics(docs.limit(0))
    assert empty.topics().count() == empty.mixtures(docs).count() == 0


def test_topic_rounds_need_no_broadcasts(spark, no_broadcasts):
    docs = spark.createDataFrame([(1, ["garden", "flowers"]), (2, ["budget"])], "doc_id int, words array<string>")
    fitted = lda.fit_corpus_topics(docs, iterations=2)
    assert sum(fitted.totals()) == pytest.approx(3)
    assert fitted.mixtures(docs).count() == 2


def test_single_model_over_all_mailboxes(spark, sf001, scratch):
    rows = plans.kmeans_all_mailboxes(spark, sf001, path=f"{scratch}/all").collect()
    n_points = plans._points(spark, sf001).count()
    assert 1 <= len(rows) <= 4 and sum(r.size for r in rows) == n_points
    pts = np.array([r.features for r in plans._points(spark, sf001).collect()])
    centres = np.array([r.center for r in sorted(rows, key=lambda r: r.cluster)])
    nearest = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    sizes = {r.cluster: r.size for r in rows}
    assert all(int((nearest == c).sum()) == sizes[c] for c in sizes)


def test_message_topic_mixture(spark, sf001):
    mixtures = plans.message_topic_mixture(spark, sf001).collect()
    assert mixtures and all(len(r.mixture) == 3 and abs(sum(r.mixture) - 1) < 1e-6 for r in mixtures)
    assert len({r.message_id for r in mixtures}) == len(mixtures)


def test_message_lda_job_counts_every_word(spark, sf001):
    from ledgerline.plans import mail

    counts = {r.word: r.n for r in mail.word_counts(spark, sf001).groupBy("word").agg(F.sum("word_count").alias("n")).collect()}
    topics = plans.message_lda_job(spark, sf001)
    assert topics.select("vocab_size").distinct().first()[0] == len(counts)
    per_word = topics.groupBy("word").agg(F.sum("occurrences").alias("n"), F.count("*").alias("topics")).collect()
    assert len(per_word) == len(counts)
    assert all(r.topics == 3 and abs(r.n - counts[r.word]) < 1e-6 * counts[r.word] for r in per_word)
    assert all(abs(r.s - 1) < 1e-9 for r in topics.groupBy("topic").agg(F.sum("weight").alias("s")).collect())
