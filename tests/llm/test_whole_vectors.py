"""Hard negatives and whitening against plain versions, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import negatives, whitening

SCHEMA = "vec_id bigint, embedding array<double>, label int, row int, cell int, vector int, size int, block int"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with copies, ties, a repeated id and rows that can't take part."""
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=7) + (i % 3)).tolist(), i % 3) for i in range(120)]
    rows += [(200 + i, rows[5][1], i % 3) for i in range(30)]
    rows += [(7, rng.normal(size=7).tolist(), 1), (300, [0.0] * 7, 0)]
    return rows


@pytest.fixture(scope="module")
def odd():
    nan, inf = float("nan"), float("inf")
    return [(400, None, 1), (401, [1.0, None] + [0.0] * 5, 1), (402, [nan] * 7, 1), (403, [inf] * 7, 1)]


def _table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], SCHEMA).repartition(3)


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (5, 7, 3), (33, 40, 65), (64, 64, 64), (70, 131, 90)]:
        for top in (10, 1 << 24):
            a = rng.integers(-top, top, shape[:2])
            b = rng.integers(-top, top, shape[1:])
            assert (negatives.strassen(a, b, leaf=8) == a @ b).all()


@pytest.mark.parametrize("tile", [8192, 40])
def test_negatives_equal_sorting_all_rows(spark, vectors, odd, tile):
    rows = vectors + [(500, vectors[9][1], None), (501, [2.0, 3.0], 2), (502, [], 2)]
    found = negatives.hard_negatives(_table(spark, rows + odd), F.col("vec_id") % 10 == 0, tile=tile).collect()
    part = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None]
    want = []
    for a, anchor in enumerate(part):
        if anchor[0] % 10:
            continue
        score = lambda r: sum(x * y for x, y in zip(anchor[1], r[1]))
        ranked = sorted(((-score(r), r[0], r[2]) for b, r in enumerate(part) if b != a))
        for ps, positive, _ in [r for r in ranked if r[2] == anchor[2]][:5]:
            near = [(ns, i) for ns, i, label in ranked if label != anchor[2] and 80 * -ps <= 100 * -ns <= 100 * -ps]
            want += [(anchor[0], positive, k, i, -ps, -ns) for k, (ns, i) in enumerate(near[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 50


def test_no_anchors_or_rows_give_no_negatives(spark, vectors):
    assert negatives.hard_negatives(_table(spark, []), F.lit(True)).count() == 0
    assert negatives.hard_negatives(_table(spark, vectors), F.lit(False)).count() == 0


def test_whitened_vectors_equal_a_plain_decomposition(spark, vectors, odd, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 70)  # ten rows a block
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rows = [(i, [1e5 + x for x in v], label) for i, v, label in vectors]
    found, fitted = whitening.whiten(_table(spark, rows + odd + [(500, [1.0], 1), (501, [], 1)]), components=4)
    found = found.collect()
    x = np.array([v for _, v, _ in rows])
    assert sorted(r.vec_id for r in found) == sorted(i for i, *_ in rows)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.variances, variance[::-1][:4]) and fitted.identity_error < 1e-9
    assert fitted.n == len(rows) and np.isclose(fitted.total_variance, variance.sum())
    got = np.array([r.whitened for r in found])
    want = (np.array([r.vector for r in found]) - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(4), atol=1e-9)


def test_vectors_without_variance_have_no_components(spark):
    found, fitted = whitening.whiten(_table(spark, [(i, [1.0, 2.0], 1) for i in range(5)]))
    assert [r.whitened for r in found.collect()] == [[]] * 5 and fitted.variances == []
    found, fitted = whitening.whiten(_table(spark, []))
    assert found.count() == fitted.n == 0
    found, fitted = whitening.whiten(_table(spark, [(i, [float(i), 2.0 * i], 1) for i in range(5)]))
    assert len(fitted.variances) == 1 and found.count() == 5
