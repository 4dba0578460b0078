"""The forest that grows in groups: one forest whatever the groups' size, as good as Spark ML's."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from emporium.models import wait
from emporium.models.forest import forest_predictions


@pytest.fixture(scope="module")
def split(spark):
    # Made-up rows: the label follows two of the four features. Whole labels have exact sums.
    rng = random.Random(23)
    rows = []
    for i in range(3000):
        x = [rng.random(), rng.random(), float(rng.randint(1, 5)), rng.random()]
        rows.append((f"o{i % 2900}", x, float(round(40 * x[0] + 5 * x[2] + rng.gauss(0, 5))), i % 2900 % 4 == 0))
    return spark.createDataFrame(rows, "order_id string, features array<double>, label double, is_test boolean").persist()


def _sorted(scored):
    return sorted(map(tuple, scored.collect()))


def test_groups_and_partitions_do_not_change_the_forest(split):
    params = replace(wait.WAIT_FOREST, n_trees=10)
    whole = _sorted(forest_predictions(split, params))
    assert len(whole) == split.filter("is_test").count()
    in_groups = _sorted(forest_predictions(split.repartition(5), replace(params, group_rows=100)))
    assert [row[:2] for row in in_groups] == [row[:2] for row in whole]
    assert [row[2] for row in in_groups] == pytest.approx([row[2] for row in whole])


def test_a_leaf_holds_its_least_number_of_rows(split):
    # With no room for a split, every tree is its sample's mean.
    params = replace(wait.WAIT_FOREST, least_leaf=2000)
    mean = split.filter("NOT is_test").agg(F.avg("label")).first()[0]
    predictions = {row[2] for row in forest_predictions(split, params).collect()}
    assert len(predictions) == 1 and predictions.pop() == pytest.approx(mean, rel=0.01)
    assert len({row[2] for row in forest_predictions(split, replace(params, group_rows=100)).collect()}) == 1
