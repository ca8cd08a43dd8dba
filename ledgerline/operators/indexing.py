"""Running offsets within ordered groups, without sending a group to one task.

``sum(w) OVER (PARTITION BY g ORDER BY o)`` gathers each group ``g`` in one
task, so a group holding a third of the rows would hold a third of the job.
:func:`prefix_offsets` computes the same running sum in three steps: a range
partitioning on ``(g, o)`` cuts large groups into blocks of bounded size, a
window inside each block gives local offsets, and a small table of block totals
(one row per block and group) gives each block's starting offset.  The
range-partitioned table is checkpointed so block numbers stay fixed if tasks
are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def prefix_offsets(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   weight: Column | None = None, output: str = "offset",
                   num_blocks: int | None = None) -> DataFrame:
    """Add ``output``: the sum of ``weight`` over the rows before this one in its group.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``; the
    order must be total (ties would make "before" ambiguous).  Null is a group
    like others.  With the default weight of 1 the result is the 0-based row
    number within the group.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    weight = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    blocks = num_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cached = (df.withColumn("_w", weight)
              .repartitionByRange(blocks, *group_cols, *order_cols)
              .withColumn("_block", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    # Cached first, so writing the checkpoint does not compute the input again.
    ranged = cached.checkpoint(eager=True)
    cached.unpersist()
    before = Window.unboundedPreceding, -1
    local = Window.partitionBy("_block", *group_cols).orderBy(*order_cols).rowsBetween(*before)
    block_totals = ranged.groupBy("_block", *group_cols).agg(F.sum("_w").alias("_bt"))
    across = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(*before)
    keys = ["_block", *group_cols]
    block_start = block_totals.select(
        *[F.col(c).alias(f"_of{i}") for i, c in enumerate(keys)],
        F.coalesce(F.sum("_bt").over(across), F.lit(0)).alias("_start"))
    same_group = [F.col(c).eqNullSafe(F.col(f"_of{i}")) for i, c in enumerate(keys)]
    return (ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
            .join(block_start, same_group)
            .withColumn(output, (F.col("_start") + F.col("_local")).cast("bigint"))
            .drop("_w", "_local", "_start", "_block", *[f"_of{i}" for i in range(len(keys))]))
