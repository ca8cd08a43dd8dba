"""Learned operators on held-out rows, and near vectors against all pairs."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import queries, toxicity, urls, vectors
from ledgerline.llm.components import saved


def _scores(df, labels, column):
    rows = df.where("held_out").join(labels, "doc_id").select("predicted", column).collect()
    hits = sum(r.predicted == r[column] == 1 for r in rows)
    return hits / max(sum(r.predicted for r in rows), 1), hits / max(sum(r[column] or 0 for r in rows), 1), rows


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.1"


def test_toxicity_on_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    precision, recall, _ = _scores(queries.toxicity_scores(spark, tables), labels, "toxic")
    assert precision > 0.95 and recall > 0.85


def test_quality_on_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    precision, recall, rows = _scores(queries.quality_scores(spark, tables), labels, "quality")
    assert precision > 0.95 and recall > 0.98
    assert sum(r.predicted == 0 and r.quality == 0 for r in rows) > 0.8 * sum(r.quality == 0 for r in rows)


def test_folding_and_exempt_phrases():
    # Invented insult, spelt with digits and look-alike letters.
    lexicon = toxicity.Lexicon({" grobl": 3.0}, ["grobl stone"])
    density = lexicon.matcher()
    assert density("You GR0BLER!") == density("a grоbl.") > 0
    assert density("the grobl stone") == density("ungrobl") == density("") == 0


def test_harmless_phrases_are_learned_from_clean_texts(spark):
    # "grobl" is an invented insult that also names a stone.
    rnd = random.Random(3)
    filler = lambda: " ".join("".join(rnd.choices("abcdefhijk", k=5)) for _ in range(12))
    rows = [(i, f"{filler()} {rnd.choice(['you', 'a'])} grobl {filler()}", 1) for i in range(40)]
    rows += [(100 + i, f"{filler()} a grobl stone {filler()}" if i < 3 else filler(), 0) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.learn_lexicon(frame, frame)
    assert "grobl stone" in lexicon.exceptions and "a grobl" not in lexicon.exceptions
    tests = [(1, "polished grobl stone for sale"), (2, "what a grobl"), (3, "grobl stone, grobl!")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id int, text string"), lexicon).collect()}
    assert scores[1] < 0.01 and min(scores[2], scores[3]) > 0.2


def test_models_without_examples(spark, tables):
    documents = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(documents, labels)
    assert all(0 <= r.score < 0.1 for r in toxicity.score_toxicity(documents, lexicon).collect())


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 64))
    rows = [(i, c.tolist(), i % 3) for i, c in enumerate(centres)]
    for k in range(400):  # near copies at different distances, many of the first
        c = centres[0] if k < 150 else centres[rng.integers(300)]
        label = 0 if k < 150 else int(rng.integers(3))
        rows.append((1000 + k, (c + rng.normal(size=64) * rng.uniform(0, 0.25)).tolist(), label))
    rows += [(5000, rows[3][1], rows[3][2]), (5001, None, 1), (5002, [0.0] * 64, 1), (5003, [math.nan] * 64, 1),
             (5004, rows[4][1], None), (5005, [1.0], 1), (5006, [None] + [1.0] * 63, 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_vectors(frame).collect()}
    usable = [r for r in rows if r[0] < 5001]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    links = near.sum(axis=1) - 1
    got = np.array([found[r[0]].n_links for r in usable])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() > 1000
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(5001, 5007))
    assert vectors.near_vectors(frame.limit(0)).count() == 0


def test_other_lengths_and_repeated_ids_change_no_links(spark):
    rng = np.random.default_rng(6)
    close = [(10 + i, (np.arange(1.0, 9) + rng.normal(size=8) * 0.01).tolist(), 1) for i in range(100)]
    far = rng.normal(size=(2, 8)) * [[1], [-1]]
    odd = [(i, [float(i), 1.0, 2.0], 1) for i in (1, 2)] + [(3, [5.0], 1)]
    twice = [(200, far[0].tolist(), 2), (201, (far[0] + 0.001).tolist(), 2), (200, far[1].tolist(), 2),
             (5, (far[1] + 0.001).tolist(), 2), (300, far[1].tolist(), 2)]
    frame = spark.createDataFrame(close + odd + twice, "vec_id bigint, embedding array<double>, label int")
    found = sorted(map(tuple, vectors.near_vectors(frame).collect()))
    assert [r for r in found if 10 <= r[0] < 200] == [(i, 99, 10) for i in range(10, 110)]
    assert [r for r in found if r[0] < 5] == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    assert [r for r in found if r[0] in (5, *range(200, 400))] == \
        [(5, 2, 5), (200, 1, 200), (200, 2, 5), (201, 1, 200), (300, 2, 5)]


def test_more_vectors_get_more_pivots_and_lose_no_links(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(3000, 32))
    near = centres + rng.normal(size=centres.shape) * 0.12
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*centres, *near])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").cache()
    entries = frame.select(F.col("embedding").alias("vector"))
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum() - len(rows)
    for room in (6000, 60):
        monkeypatch.setattr(vectors, "PIVOTS_FOR", room)
        assert len(vectors._pivots(entries, 128)[32]) == round(128 * math.sqrt(6000 / room))
        found = vectors.near_vectors(frame).agg(F.sum("n_links")).first()[0]
        assert 0.9 * links <= found <= links and links > 3000


def test_urls_by_rule_and_by_model(spark):
    rnd = random.Random(1)
    given = [("https://a.b.com/x", "a.b.com", "/x", "com/"), ("HTTP://WWW.example.com/en/1?q", "www.example.com", "/en/1", "www.example.com/en/"),
             ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"), ("http://xcom/", "xcom", "/", None),
             ("http://a.com", "a.com", "", None), (None, "", "", None), ("no scheme", "", "", None),
             ("x://y.net/es/://z", "y.net", "/es/://z", "net/es/")]
    many = [(f"https://s{rnd.randint(1, 99)}.{end}/{rnd.randint(1, 9999)}",) for end in ("com", "net/es") for _ in range(100)]
    frame = spark.createDataFrame([(g[0],) for g in given] + many, "url string").withColumn("page_id", F.monotonically_increasing_id())
    rows = urls.judge_urls(frame, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"])
    rows = {r.url: r for r in rows.join(frame, "page_id").collect()}
    for url, host, path, rule in given:
        assert (rows[url].host, rows[url].path, rows[url].rule) == (host, path, rule), url
        assert rows[url].verdict in ("allow", "block")
    assert rows[given[0][0]].verdict == "allow" and rows[given[2][0]].verdict == "block"
    assert urls.judge_urls(frame.limit(0), ["com/"], []).count() == 0


def test_pipeline_keeps_clashing_columns_and_treats_repeated_ids_as_documents(spark, data_root):
    rnd = random.Random(2)
    text = lambda n: " ".join(str(rnd.random()) for _ in range(n))  # made up; each word is new
    shared = text(12)
    names = ["row", "_row", "spans", "pass", "starts", "others", "block", "size", "k", "shard", "doc", "list", "Row_"]
    rows = [(None if i % 2 else 7, f"{text(30)} {shared} {text(9)}", "en", "src", 1, *([i] * len(names))) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 + ", ".join(f"`{n}` int" for n in names))
    current = saved(docs.coalesce(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = saved(stage(spark, current, data_root).coalesce(1))
        assert current.columns == docs.columns
        assert current.select(names).where(" OR ".join(f"`{n}` != spans" for n in names)).count() == 0
        assert current.count() == 8
        if name == "repeated passages":
            assert sum(shared in r.text for r in current.collect()) == 1
    assert corpus_pipeline.STAGES[-1][1](spark, current, data_root).count() > 0


def test_pipeline_keeps_columns_and_survives_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "twice " * 3, "en", None, 1),
                                 (3, "", "en", "src", 0), (3, "", "en", "src", 0)], docs.schema)
    path = os.path.join(data_root, "sf0.001")
    for source in (docs.unionByName(odd), docs.limit(0)):
        current = source
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = saved(stage(spark, saved(current), path))
            assert current.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, current, path)
        assert (packed.count() > 0) == (source.count() > 0)
