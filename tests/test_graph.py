"""Graph operators on small made-up graphs."""

from __future__ import annotations

import pytest

from table_checks import rows_of
from ledgerline.operators import graph


def test_components_are_found_without_broadcasts(spark, no_broadcasts):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = graph.connected_components(spark.createDataFrame(chain, "a bigint, b bigint"))
    assert rows_of(found) == sorted([(i, 0) for i in range(41)] + [(100, 100), (101, 100)], key=repr)


def test_ranks_are_found_without_broadcasts(spark, no_broadcasts):
    links = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "source string, target string, share double")
    assert [r["rank"] for r in graph.weighted_rank(links, 0.85, 1e-5).collect()] == pytest.approx([0.5, 0.5])
