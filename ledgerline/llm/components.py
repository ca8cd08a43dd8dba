"""Comparing the members of large groups, and the fewest links between what is alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir


def saved(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back, so that it is made once."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lowest_hashes(rows: DataFrame, key: str, size: int, of: int) -> DataFrame:
    """The ``size`` rows with the lowest hash of ``key``, out of a table of about ``of`` rows.

    Only rows below a threshold four times as high as needed are sorted, so
    what reaches the sorting task does not grow with the input or its tasks.
    """
    value, share = F.xxhash64(key), min(4 * size / max(of, 1), 1.0)
    limit = min(int(-(1 << 63) + share * (1 << 64)), (1 << 63) - 1)
    return rows.where(value <= limit).orderBy(value, key).limit(size)


def in_blocks(members: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Deal the members of each ``key`` to comparisons of two blocks of about ``size``.

    Adds ``block`` and the pair ``i <= j`` of blocks that meet; all members of a
    key meet each other in some pair.  Keys with one member are dropped.  Rows
    come sorted by ``key, i, j``, ready for :func:`whole_groups`.
    """
    counts = members.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    return (members.join(counts.hint("merge"), key)
            .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("i", F.least("block", "_other"))
            .withColumn("j", F.greatest("block", "_other"))
            .drop("_n", "_other")
            .repartition(key, "i", "j").sortWithinPartitions(key, "i", "j"))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of equal ``key, i, j`` in sorted batches, each whole."""
    held = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([held, batch], ignore_index=True) if len(held) else batch
        keys = rows[[key, "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)][:len(keys)])
        for start, end in zip(starts[:-1], starts[1:]):
            yield rows.iloc[start:end]
        held = rows.iloc[starts[-1]:] if len(starts) else rows
    if len(held):
        yield held


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Fewest pairs that connect what the symmetric matrix ``near`` connects."""
    links: list[tuple[int, int]] = []
    left = np.flatnonzero(near.sum(axis=1) > near.diagonal())
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            current = reached.pop()
            found = near[current, left]
            links += [(current, int(other)) for other in left[found]]
            reached += left[found].tolist()
            left = left[~found]
    return links
