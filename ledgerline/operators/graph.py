"""Graphs stored as tables of links: what is connected, and how central each node is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir, written

#: Rounds of a ranking between two looks at how much it still changes.
ROUNDS_PER_STEP = 6


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component_id`` for every node with a link; the id is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours, until only stars are left.  That takes
    about as many rounds as the logarithm of the longest chain.  Rows are only
    joined to one minimum per node and aggregated: the links of a node pass
    through one task of a join, which never holds them at once.  Every round is checkpointed.  Links from a node
    to itself are ignored.  Joins are sort-merge joins: a broadcast in every
    round would pile up in the driver's memory.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where("hi > lo").distinct().checkpoint(eager=True))
    before = None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = (both.where("v > u").join(nearest.hint("merge"), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest.hint("merge"), "u").where("v > m")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")))
        edges = (small.unionByName(smallest.select(F.col("u").alias("hi"), F.col("m").alias("lo")))
                 .distinct().checkpoint(eager=True))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).unionByName(roots)


def weighted_rank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """PageRank over ``source, target, share``: ``node, rank``, summing to 1.

    The shares of a source sum to 1.  In every round a node's amount is 1 plus
    ``damping`` times the shares of the amounts that link to it.  Nodes without
    targets would deal theirs out equally, which scales all amounts alike, so
    dividing by the total at the end does the same.

    Amounts only grow.  It ends when none grew by more than ``tolerance`` in the
    last rounds: what is still to come is then at most that share of any amount.
    No round sends a table through the driver.
    """
    checkpoint_dir(links.sparkSession)
    links = written(links, "rank-links")
    nodes = (links.select(F.col("source").alias("node")).union(links.select("target")).distinct()
             .withColumn("amount", F.lit(1.0)).checkpoint(eager=True))
    amounts, growth = nodes, None
    while growth is None or growth > tolerance:
        before = amounts.withColumnRenamed("amount", "before")
        for _ in range(ROUNDS_PER_STEP):
            passed = (links.join(amounts.hint("merge"), links["source"] == amounts["node"])
                      .select(F.col("target").alias("node"), (F.col("share") * F.col("amount") * damping).alias("amount")))
            amounts = nodes.unionByName(passed).groupBy("node").agg(F.sum("amount").alias("amount"))
        amounts = amounts.checkpoint(eager=True)
        growth, total = amounts.join(before.hint("merge"), "node").agg(
            F.coalesce(F.max(F.col("amount") - F.col("before")), F.lit(0.0)), F.sum("amount")).first()
    return amounts.select("node", (F.col("amount") / F.lit(total)).alias("rank"))
