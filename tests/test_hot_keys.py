"""Measures per key where one key holds most rows: right results, and plans that reduce its rows in many tasks."""

from __future__ import annotations

import math

import pytest

from emporium.operators import bridge_measures, stats


@pytest.fixture
def without_broadcasts(spark):
    """As on large tables, where neither side of a join is small enough to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_volume_and_review_shares_of_a_hot_seller(spark, without_broadcasts):
    items = spark.createDataFrame([("o1", "s"), ("o1", "s"), ("o2", "s"), ("o2", "t")], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("s",), ("t",), ("t",)], "seller_id string")
    bridge = items.join(sellers, "seller_id")
    volume = bridge_measures.volume(bridge, "seller_id")
    assert sorted(map(tuple, volume.collect())) == [("s", 2, 3), ("t", 1, 2)]
    reviews = spark.createDataFrame(
        [("o1", 1, 0, 1), ("o2", 0, 1, 5)], "order_id string, dim_is_one_star int, dim_is_five_star int, review_score int"
    )
    shares = bridge_measures.review_shares(bridge, reviews, "seller_id", "ones")
    assert sorted(map(tuple, shares.collect())) == [("s", 0.5, 0.5, 3.0), ("t", 0.0, 1.0, 5.0)]
    for measure in (volume, shares):
        last, _, below = _plan(measure).partition("Exchange hashpartitioning(seller_id")
        assert "Join" not in last and "partial_" in below and "Exchange hashpartitioning(order_id" in below


def test_density_of_a_hot_group(spark, without_broadcasts):
    values = [1.0, 1.0, 2.0, 4.0]
    rows = [(5, v) for v in values] + [(1, 3.0), (2, 7.0), (2, 7.0), (None, 1.0), (5, None)]
    density = stats.grouped_density(spark.createDataFrame(rows, "score int, days double"), "days", "score", points=5)
    mean = sum(values) / 4
    h = math.sqrt(sum((v - mean) ** 2 for v in values) / 3) * 4**-0.2
    found = sorted(map(tuple, density.collect()))
    assert [r[:2] for r in found] == [(5, i) for i in range(5)]
    for _, point, x, share in found:
        assert x == pytest.approx(1 - 3 * h + point * (3 + 6 * h) / 4)
        expected = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in values) / (4 * h * math.sqrt(2 * math.pi))
        assert share == pytest.approx(expected)
    assert "_part" in _plan(density).partition("SortMergeJoin")[2]
