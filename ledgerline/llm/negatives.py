"""Mines hard negatives: for an anchor and a positive, rows of other labels that score almost as high.

Scores are exact integer inner products.  Anchors and candidates are dealt to
tiles of bounded size and every tile of anchors meets every tile of candidates
in one cell, where a Strassen multiplication scores all of them.  A cell keeps
only the best few of each anchor, and such short lists merge into the best of
all cells: first the positives, then, in a second pass over the cells, the
negatives in the score window that each positive sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.session import ship_package

#: Components must stay below this, so that no inner product of up to 32,768 of them leaves 64 bits.
MAX_COMPONENT = 1 << 24

#: Anchors scored at once in a cell.
STRIP = 512

_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """The exact product of two matrices of 64-bit integers.

    Both are cut into quarters, filled up with zeros where a side is odd, and
    multiplied with seven products instead of eight, down to sides of ``leaf``.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _small_product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles hold integers up to 2^53 exactly and multiply much faster."""
    largest = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores in each row, of equal ones the first."""
    scores = np.where(allowed, scores, _NONE)
    if scores.shape[1] > k:
        allowed = allowed & (scores >= np.partition(scores, -k, axis=1)[:, -k:][:, :1])
    row, column = np.nonzero(allowed)
    order = np.lexsort((-scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256, tile: int = 8192,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest allowed negatives of every anchor and positive.

    ``anchors`` is a condition on ``vec_id`` or ``label`` that marks the anchors.
    A score is the inner product of two vectors whose components ``x`` are
    ``floor(scale * x)``; higher comes first, then the smaller id.  An anchor's
    positives are the first ``positives`` other rows with its label.  For each,
    the first ``negatives`` rows of other labels are returned whose score is
    within ``window``, in percent of the positive's score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; anchors without positives, or positives without negatives,
    give no rows.  Rows take no part if their label or vector is null or the
    vector holds null, infinite or undefined numbers or any of 2^24 or more
    after scaling.  A shorter vector counts as filled up with zeros.  Rows that
    repeat an id count as rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double") * scale) < MAX_COMPONENT))
    # Written, so that a row keeps its number in both passes.
    rows = saved(vectors.where(F.col(label_col).isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"),
        F.col(label_col).alias("label"), scaled.cast("array<int>").alias("vector")), "scaled")
    chosen = rows.where(anchors)
    sides = [max(-(-df.count() // tile), 1) for df in (chosen, rows)]
    kind = dict(rows.dtypes)["vec_id"]

    def in_cells(df: DataFrame, own: int) -> DataFrame:
        """Each row in all cells of its tile: one for every tile of the other side."""
        mine = F.pmod(F.xxhash64("row"), F.lit(sides[own]))
        other = F.explode(F.sequence(F.lit(0), F.lit(sides[1 - own] - 1)))
        df = df.withColumn("_mine", mine).withColumn("_other", other)
        a, b = ("_mine", "_other") if own == 0 else ("_other", "_mine")
        return df.withColumn("cell", F.col(a) * sides[1] + F.col(b)).drop("_mine", "_other")

    def positives_of(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for strip, right_, scores in _scored(left, right):
            same = strip["label"].to_numpy()[:, None] == right_["label"].to_numpy()
            same &= strip["row"].to_numpy()[:, None] != right_["row"].to_numpy()
            i, j = best(scores, same, positives)
            found.append(pd.DataFrame({"anchor": strip["row"].to_numpy()[i], "row": right_["row"].to_numpy()[j],
                                       "id": right_["vec_id"].to_numpy()[j], "score": scores[i, j]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "row", "id", "score"])

    def negatives_of(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for strip, right_, scores in _scored(left, right):
            other = strip["label"].to_numpy()[:, None] != right_["label"].to_numpy()
            for place in range(positives):
                limits = [_limits(p[place]["score"], window) if place < len(p) else (1, 0) for p in strip["positives"]]
                low, high = np.array(limits, np.int64).T[:, :, None]
                i, j = best(scores, other & (scores >= low) & (scores <= high), negatives)
                found.append(pd.DataFrame({"anchor": strip["row"].to_numpy()[i], "place": place,
                                           "row": right_["row"].to_numpy()[j], "id": right_["vec_id"].to_numpy()[j],
                                           "score": scores[i, j]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "place", "row", "id", "score"])

    candidates = in_cells(rows, 1)
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row"))
    near = (in_cells(chosen, 0).groupBy("cell").cogroup(candidates.groupBy("cell"))
            .applyInPandas(positives_of, f"anchor bigint, row bigint, id {kind}, score bigint")
            .withColumn("place", first("anchor")).where(F.col("place") <= positives)
            .groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("positives")))
    anchored = saved(chosen.join(near, chosen.row == near.anchor).drop("anchor"), "positives")
    hard = (in_cells(anchored, 0).groupBy("cell").cogroup(candidates.groupBy("cell"))
            .applyInPandas(negatives_of, f"anchor bigint, place int, row bigint, id {kind}, score bigint")
            .withColumn("rank", first("anchor", "place")).where(F.col("rank") <= negatives)
            .withColumnsRenamed({"row": "negative", "id": "negative_id", "score": "negative_score"}))
    positive = F.col("positives")[F.col("place")]
    return (hard.join(anchored.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), "positives"),
                      "anchor")
            .select("anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id",
                    positive["score"].alias("positive_score"), "negative_score"))


def _limits(score: int, window: tuple[int, int]) -> tuple[int, int]:
    """The lowest and highest integer within ``window`` percent of ``score``."""
    return -(-window[0] * int(score) // 100), window[1] * int(score) // 100


def _scored(left: pd.DataFrame, right: pd.DataFrame):
    """The anchors of a cell in strips, with its candidates in order of id and all scores."""
    if not len(left) or not len(right):
        return
    right = right.sort_values(["vec_id", "row"])
    width = max(max(map(len, side["vector"])) for side in (left, right))
    factor = _matrix(right, width).T
    for at in range(0, len(left), STRIP):
        strip = left.iloc[at:at + STRIP]
        yield strip, right, strassen(_matrix(strip, width), factor)


def _matrix(rows: pd.DataFrame, width: int) -> np.ndarray:
    lengths = rows["vector"].map(len).to_numpy()
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.concatenate(rows["vector"].tolist())
    return out
