"""Near-duplicate vectors through an index of pivot permutations.

A few reference vectors, the pivots, describe every vector by the order of those
nearest to it.  The index has an inverted list for each pair of pivots; a vector
is in the lists of all pairs among its first few.  Members of a list that share
enough of their longer permutations are candidates, and only those are verified
with their exact cosine.  More vectors get more pivots, so that lists stay short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import in_blocks, saved, spanning_links, whole_groups
from ledgerline.operators.graph import connected_components
from ledgerline.session import ship_package

#: About half as many vectors as are compared in one piece of work.
BLOCK = 1024

#: Up to so many vectors of a length, the given number of pivots is used.
PIVOTS_FOR = 50_000

#: Pivots are less similar to each other than this.
PIVOT_COSINE = 0.9


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """The numbers of the ``depth`` nearest pivots of each unit vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :depth]


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, pivots: int = 128,
                 listed: int = 5, depth: int = 12, min_shared: int = 6, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id`` for every row.

    Two vectors of one label are linked if the index finds them and their cosine
    is at least ``min_cosine``.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable, the row's own
    without links.  Vectors of each length have pivots of their own: ``pivots``
    of the vectors, those with the lowest hash that are not close to each other.  Beyond :data:`PIVOTS_FOR`
    vectors their number grows with the square root of the vectors, which keeps
    the average list as long as before.  Every vector is indexed.  A vector is listed under
    the pairs of its ``listed`` nearest pivots and must share ``min_shared`` of
    its ``depth`` nearest to be verified.

    Rows link with nothing if their label or vector is null, the vector is empty
    or zero, or holds null, infinite or undefined numbers.  Only vectors of one
    length link.  Equal vectors are one entry that counts for all its rows.
    Ids must not be null; rows that repeat an id count as rows of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = (F.col(label_col).isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), values.alias("vector"))
    entries = saved(rows.where(usable).groupBy("label", "vector")
                    .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                    .withColumn("entry", F.monotonically_increasing_id()), "entries")
    reference = _pivots(entries, pivots)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby(frame["vector"].map(len)):
                unit, own = _unit(np.array(part["vector"].tolist())), reference[width]
                order = nearest_pivots(unit, own, depth)
                head = np.sort(order[:, :listed], axis=1).astype(np.int64)
                a, b = np.triu_indices(head.shape[1], 1)
                pairs = head[:, a] * len(own) + head[:, b] if len(a) else np.zeros((len(head), 1), np.int64)
                yield pd.DataFrame({"entry": part["entry"], "label": part["label"], "copies": part["copies"],
                                    "width": width, "unit": [u.tobytes() for u in unit],
                                    "near": [o.astype(np.int32).tobytes() for o in order], "pairs": list(pairs)})

    kind = dict(rows.dtypes)
    # The low bits of a list's key are the length of its vectors: lengths never meet.
    key = F.shiftleft(F.xxhash64("label", "width", "pair"), 16).bitwiseOR(F.col("width") % (1 << 16))
    members = (entries.drop("first_id").mapInPandas(describe, f"entry bigint, label {kind['label']}, copies bigint, "
                                                              "width bigint, unit binary, near binary, pairs array<bigint>")
               .withColumn("pair", F.explode("pairs")).drop("pairs").withColumn("list", key))

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, "list"):
            near, n_pivots = np.array([np.frombuffer(n, np.int32) for n in group["near"]]), len(reference[group["width"].iloc[0]])
            marks = np.zeros((len(group), n_pivots), np.float32)
            np.put_along_axis(marks, near.astype(np.int64), 1, axis=1)
            a, b = np.nonzero(np.triu(marks @ marks.T >= min(min_shared, near.shape[1]), 1))
            label, pair = group["label"].to_numpy(), group["pair"].to_numpy()
            same = (label[a] == label[b]) & (pair[a] == pair[b])
            a, b = a[same], b[same]
            unit = np.array([np.frombuffer(u) for u in group["unit"]])
            close = np.concatenate([np.einsum("ij,ij->i", unit[a[s:s + 65536]], unit[b[s:s + 65536]])
                                    for s in range(0, len(a), 65536)] or [np.empty(0)]) >= min_cosine
            a, b = a[close], b[close]
            if not len(a):
                continue
            entry, copies = group["entry"].to_numpy(), group["copies"].to_numpy()
            linked = np.zeros((len(group), len(group)), bool)
            linked[a, b] = linked[b, a] = True
            links = np.array(spanning_links(linked))
            yield pd.DataFrame({"a": entry[links[:, 0]], "b": entry[links[:, 1]], "n": 0})
            # A pair meets in several lists; it counts in that of its lowest two shared pivots,
            # and there only where its two blocks meet.
            block, head = group["block"].to_numpy(), np.sort(near[:, :listed], axis=1).astype(np.int64)
            once = (block[a] != block[b]) | (group["i"].iloc[0] == group["j"].iloc[0])
            a, b = a[once], b[once]
            shared = np.where((head[a][:, :, None] == head[b][:, None, :]).any(axis=2), head[a], n_pivots)
            shared.sort(axis=1)
            counts = (shared[:, 0] * n_pivots + shared[:, 1] == pair[a]) if shared.shape[1] > 1 else np.ones(len(a), bool)
            a, b = a[counts], b[counts]
            n = np.bincount(a, copies[b], len(group)) + np.bincount(b, copies[a], len(group))
            yield pd.DataFrame({"a": entry, "b": entry, "n": n.astype(np.int64)})[n > 0]

    found = saved(in_blocks(members, "list", "entry", BLOCK).mapInPandas(
        verify, "a bigint, b bigint, n bigint"), "links")
    counts = found.groupBy(F.col("a").alias("entry")).agg(F.sum("n").alias("n"))
    groups = saved(connected_components(found.where("a != b")).withColumnRenamed("node", "entry")
                   .join(entries.select("entry", "first_id"), "entry"), "groups")
    smallest = groups.groupBy("component_id").agg(F.min("first_id").alias("smallest"))
    groups = groups.join(smallest, "component_id").select("entry", "smallest")
    described = (entries.join(counts, "entry", "left").join(groups, "entry", "left")
                 .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("smallest", "first_id").alias("component_id")))
    return (rows.join(described, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def _pivots(entries: DataFrame, pivots: int) -> dict[int, np.ndarray]:
    """Unit vectors to describe the others by, for each length of vectors."""
    known = entries.select("vector", F.size("vector").alias("width")).distinct()
    wanted = {r.width: math.ceil(pivots * max(1.0, math.sqrt(r.n / PIVOTS_FOR)))
              for r in known.groupBy("width").agg(F.count("*").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("width").orderBy(F.xxhash64("vector"), "vector"))
    found: dict[int, list] = {width: [] for width in wanted}
    for row in known.withColumn("place", place).where(F.col("place") <= 4 * max(wanted.values(), default=0)).collect():
        found[row.width].append((row.place, row.vector))
    return {width: _apart(_unit(np.array([v for _, v in sorted(rows)])), wanted[width]) for width, rows in found.items()}


def _apart(unit: np.ndarray, wanted: int) -> np.ndarray:
    """The first ``wanted`` vectors that are not close to one before them.

    Pivots in a large group of near copies would describe its members by noise.
    """
    kept, n = np.empty((min(wanted, len(unit)), unit.shape[1])), 0
    for vector in unit:
        if n < len(kept) and (kept[:n] @ vector < PIVOT_COSINE).all():
            kept[n] = vector
            n += 1
    return kept[:n]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that very large numbers don't overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
