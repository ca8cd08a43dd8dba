"""K-means fitted separately per group, for every group and restart at once.

Lloyd's algorithm is written as DataFrame rounds.  Points are packed into blocks
of bounded size once.  In each round a block meets the centres of all restarts
of its group, and hands back the number and sum of the points nearest each
(ties to the lower cluster); new centres are the means, and an empty cluster
keeps its centre.  All groups and restarts advance together, so the number of
Spark jobs does not grow with the number of groups.  Each round's centres are
checkpointed, which keeps the plan the same size every round (caching instead
nests the plans, and planning then slows down round by round).  Joins are
sort-merge joins, so that no round sends a table through the driver.  Starting
centres are distinct points chosen by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

K = 4
ROUNDS = 10
RESTARTS = 10

#: Points that one block holds on average.
BLOCK = 4096


def squared_distance(a: Column, b: Column, dim: int | None = None) -> Column:
    """Squared Euclidean distance between two equally long double arrays.

    With the width ``dim`` known, the sum is written out term by term, which
    Spark compiles; otherwise it is a higher-order fold over the elements.
    """
    if dim:
        total = F.lit(0.0)
        for i in range(dim):
            diff = a.getItem(i) - b.getItem(i)
            total = total + diff * diff
        return total
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, d: acc + d)


def vector_width(points: DataFrame) -> int:
    """The common length of the ``features`` arrays (checked to be uniform)."""
    row = points.agg(F.min(F.size("features")).alias("lo"), F.max(F.size("features")).alias("hi")).first()
    if row.lo != row.hi:
        raise ValueError("feature vectors differ in length")
    return int(row.hi or 0)


def initial_centres(points: DataFrame, key: str, k: int = K, restarts: int = RESTARTS,
                    seed: int = 1) -> DataFrame:
    """``k`` distinct points per ``(key, restart)`` by seeded hash order.

    A group with fewer than ``k`` distinct points gets all of them.
    """
    distinct = points.select(key, "features").distinct()
    order = F.xxhash64(F.lit(seed), F.col("restart"), F.col(key), F.col("features"))
    w = Window.partitionBy(key, "restart").orderBy(order, F.col("features"))
    return (distinct.withColumn("restart", F.explode(F.sequence(F.lit(0), F.lit(restarts - 1))))
            .withColumn("cluster", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("cluster") < k)
            .select(key, "restart", "cluster", F.col("features").alias("center")))


def _packed(centres: DataFrame, key: str) -> DataFrame:
    return centres.groupBy(key, "restart").agg(
        F.sort_array(F.collect_list(F.struct("cluster", "center"))).alias("cs"))


def assign(points: DataFrame, centres: DataFrame, key: str, dim: int | None = None) -> DataFrame:
    """Each point's nearest centre per restart: adds ``restart, cluster, center, d2``."""
    nearest = F.array_min(F.transform("cs", lambda c: F.struct(
        squared_distance(F.col("features"), c["center"], dim).alias("d2"),
        c["cluster"].alias("cluster"), c["center"].alias("center"))))
    return (points.join(_packed(centres, key), key)
            .select(*points.columns, "restart", nearest.alias("n"))
            .select(*points.columns, "restart", F.col("n.cluster").alias("cluster"),
                    F.col("n.center").alias("center"), F.col("n.d2").alias("d2")))


def _blocks(points: DataFrame, key: str) -> DataFrame:
    """Points packed into rows of about :data:`BLOCK`: ``key, features``, one vector after the other.

    A group's points are dealt by their values, so equal points share a block.
    """
    sizes = points.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_n"))
    return (points.join(sizes.hint("merge"), key).groupBy(key, F.pmod(F.xxhash64("features"), F.col("_n")).alias("_part"))
            .agg(F.flatten(F.sort_array(F.collect_list("features"))).alias("features")).drop("_part"))


def _members(blocks: DataFrame, centres: DataFrame, key: str, dim: int) -> DataFrame:
    """What each block adds to every cluster: ``key, restart, cluster, center, n, sums, d2``.

    ``n`` points are nearest to ``center`` (ties to the lower cluster), and
    ``sums`` adds them up.  ``d2`` is the restart's squared cost, in the row of
    its first cluster.
    """
    packed = centres.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("restart", "cluster", "center"))).alias("cs")).select(
        key, F.col("cs.restart").alias("restart"), F.col("cs.cluster").alias("cluster"),
        F.flatten("cs.center").alias("center"))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = batch.column(0), []
            for at in range(batch.num_rows):
                points, restart, cluster, centre = (batch.column(c)[at].values.to_numpy(zero_copy_only=False)
                                                    for c in range(1, 5))
                points, centre = points.reshape(-1, dim), centre.reshape(-1, dim)
                restarts = len(np.unique(restart))
                d2 = np.zeros((len(points), len(centre)))
                for i in range(dim):
                    d2 += (points[:, i, None] - centre[:, i]) ** 2
                d2 = d2.reshape(len(points), restarts, -1)
                own = np.where(np.isnan(d2), np.inf, d2).argmin(axis=2)
                place = (own + np.arange(restarts) * d2.shape[2]).ravel()
                sums = [np.bincount(place, np.repeat(points[:, i], restarts), len(centre)) for i in range(dim)]
                cost = np.zeros((restarts, d2.shape[2]))
                cost[:, 0] = np.take_along_axis(d2, own[:, :, None], 2)[:, :, 0].sum(axis=0)
                rows.append((np.full(len(centre), at), restart, cluster, centre, np.bincount(place, minlength=len(centre)),
                             np.stack(sums, axis=1), cost.ravel()))
            if rows:
                at, restart, cluster, centre, n, sums, cost = map(np.concatenate, zip(*rows))
                vectors = [pa.ListArray.from_arrays(np.arange(0, v.size + 1, dim, dtype=np.int32), v.ravel())
                           for v in (centre, sums)]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(at)), pa.array(restart, pa.int32()), pa.array(cluster, pa.int32()), vectors[0],
                     pa.array(n, pa.int64()), vectors[1], pa.array(cost)],
                    [key, "restart", "cluster", "center", "n", "sums", "d2"])

    kind = blocks.schema[key].dataType.simpleString()
    return blocks.join(packed.hint("merge"), key).select(key, "features", "restart", "cluster", "center").mapInArrow(
        nearest, f"{key} {kind}, restart int, cluster int, center array<double>, n bigint, sums array<double>, d2 double")


def fit(points: DataFrame, key: str, k: int = K, rounds: int = ROUNDS, restarts: int = RESTARTS,
        seed: int = 1) -> DataFrame:
    """Final centres of every ``(key, restart)``: ``key, restart, cluster, center``.

    ``points`` holds ``key, row_id, features``.  Each round's centres (a few small
    rows per group and restart) are checkpointed, so every round plans the same
    short query and a lost executor never recomputes earlier rounds.  A cluster
    without members keeps its centre.
    """
    checkpoint_dir(points.sparkSession)
    points = points.select(key, "features").checkpoint(eager=True)
    dim = vector_width(points)
    blocks = _blocks(points, key).checkpoint(eager=True)
    centres = initial_centres(points, key, k, restarts, seed).checkpoint(eager=True)
    for _ in range(rounds if dim else 0):
        total = _members(blocks, centres, key, dim).groupBy(key, "restart", "cluster").agg(
            F.first("center").alias("center"), F.sum("n").alias("n"),
            F.array(*[F.sum(F.col("sums")[i]) for i in range(dim)]).alias("sums"))
        centres = total.select(key, "restart", "cluster", F.when(F.col("n") > 0, F.transform(
            "sums", lambda s: s / F.col("n"))).otherwise(F.col("center")).alias("center")).checkpoint(eager=True)
    return centres


def restart_costs(points: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """Per ``(key, restart)``: squared cost at its final centres and whether it is kept.

    The kept restart has the least cost, ties to the lower restart.
    """
    costs = _members(_blocks(points, key), centres, key, max(vector_width(points), 1)).groupBy(key, "restart").agg(
        F.sum("d2").alias("sum_squared_distance"))
    best = Window.partitionBy(key).orderBy("sum_squared_distance", "restart")
    return costs.withColumn("kept", F.row_number().over(best) == 1)


def kept_centres(centres: DataFrame, costs: DataFrame, key: str) -> DataFrame:
    """The centres of each group's kept restart: ``key, cluster, center``."""
    kept = costs.where("kept").select(key, "restart")
    return centres.join(kept, [key, "restart"]).select(key, "cluster", "center")


def assignments(points: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """Each point with its nearest centre of its own group and the Euclidean distance."""
    assigned = assign(points, model.withColumn("restart", F.lit(0)), key)
    return assigned.select(key, "row_id", "features", "cluster", "center",
                           F.sqrt("d2").alias("distance"))


def costs(assigned: DataFrame, key: str) -> DataFrame:
    """Per group: sum of distances and of squared distances to the nearest centre."""
    return assigned.groupBy(key).agg(F.sum("distance").alias("sum_distance"),
                                     F.sum(F.col("distance") * F.col("distance")).alias("sum_squared_distance"))


def model_with_sizes(model: DataFrame, assigned: DataFrame, key: str) -> DataFrame:
    """Centres with ``size``, the number of points nearest each."""
    sizes = assigned.groupBy(key, "cluster").agg(F.count(F.lit(1)).alias("size"))
    return (model.join(sizes, [key, "cluster"], "left")
            .select(key, "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """The nearest of a few given centres, as ``d2, cluster``; they are part of the expression, so no join."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(F.col("features"), F.array(*[F.lit(float(v)) for v in c]), len(c)).alias("d2"),
                 F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)]))


def fit_single_ml(points: DataFrame, path: str, k: int = K, rounds: int = ROUNDS,
                  restarts: int = RESTARTS, seed: int = 1) -> DataFrame:
    """One k-means model over all ``points`` with ``pyspark.ml``, best of ``restarts``.

    For data that is one large group rather than many small ones.  Each
    restart is a distributed ``KMeans`` fit from a random start; the kept one
    has the least squared cost recomputed at its final centres (ties to the
    lower restart).  It is saved under ``path`` as a ``KMeansModel`` and
    loaded back; returns ``cluster, center, size`` of the loaded model.
    """
    from pyspark.ml.clustering import KMeans, KMeansModel
    from pyspark.ml.functions import array_to_vector

    data = (points.select("features", array_to_vector("features").alias("_v"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        def one(restart: int):
            model = KMeans(k=k, maxIter=rounds, initMode="random", seed=seed + restart,
                           featuresCol="_v").fit(data)
            cost = data.agg(F.sum(_nearest(model.clusterCenters())["d2"])).first()[0]
            return cost, restart, model

        # Restarts are independent distributed fits, submitted together.
        with ThreadPoolExecutor(max_workers=restarts) as pool:
            fitted = list(pool.map(one, range(restarts)))
        best = min(fitted, key=lambda f: (f[0], f[1]))
        best[2].write().save(path)
        centres = KMeansModel.load(path).clusterCenters()
        sizes = data.groupBy(_nearest(centres)["cluster"].alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
        model = points.sparkSession.createDataFrame(
            [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, center array<double>")
        return model.join(sizes, "cluster", "left").fillna(0, ["size"])
    finally:
        data.unpersist()
