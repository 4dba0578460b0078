"""Split, scaling and model laws: reproducible holdouts, bounded predictions, beating the mean."""

from __future__ import annotations

import random
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from emporium.models import wait
from emporium.operators import orders
from emporium.plans import jobs, storage


@pytest.fixture(scope="module")
def training(spark, cat001):
    return orders.order_training_data(cat001).persist()


def _shares(split):
    per_order = split.groupBy("order_id").agg(F.min(F.col("is_test").cast("int")).alias("lo"), F.max(F.col("is_test").cast("int")).alias("hi"))
    row = per_order.agg(F.avg("hi").alias("share"), F.sum((F.col("lo") != F.col("hi")).cast("int")).alias("mixed")).first()
    return row["share"], row["mixed"]


def _mse(scored):
    return scored.agg(F.avg(F.pow(F.col("wait_time") - F.col("prediction"), 2))).first()[0]


def _synthetic(spark, n=600, outliers=0, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.random() for _ in range(3)]
        y = 10 * x[0] + 5 * x[1] + rng.gauss(0, 0.5)
        if i < outliers:
            y += 500.0
        rows.append((f"o{i}", x, y))
    return spark.createDataFrame(rows, "order_id string, features array<double>, label double")


def test_promised_wait_error_counts_every_row(training):
    row = wait.regression_mse(training).first()
    assert row["model_name"] == "promised_wait" and row["n_rows"] == training.count()


def test_table_forest_beats_the_training_mean_where_there_is_signal(spark):
    # Made-up numeric table: the target depends on the first column only.
    rng = random.Random(11)
    rows = []
    for _ in range(1500):
        a, b = rng.uniform(0, 10), rng.uniform(0, 10)
        rows.append((3.0 * a + rng.gauss(0, 1), a, b))
    table = spark.createDataFrame(rows, "target double, a double, b double")
    scored = wait.table_random_forest(table, seed=3).persist()
    n_test, test_sum = scored.agg(F.count("target"), F.sum("target")).first()
    total = sum(r[0] for r in rows)
    assert abs(n_test / len(rows) - 0.25) <= 0.02
    train_mean = (total - test_sum) / (len(rows) - n_test)
    mse = scored.agg(F.avg(F.pow(F.col("target") - F.col("prediction"), 2))).first()[0]
    base = scored.agg(F.avg(F.pow(F.col("target") - F.lit(train_mean), 2))).first()[0]
    assert mse < base


def test_model_jobs_write_their_test_error(spark, sf001):
    scored = jobs.wait_decision_tree(spark, sf001)
    error = storage.read_snapshot(spark, storage.tables_root(spark), "wait_decision_tree_error").first()
    squares = [(r["wait_time"] - r["prediction"]) ** 2 for r in scored.collect()]
    assert (error["model_name"], error["n_rows"]) == ("wait_decision_tree", len(squares))
    assert error["mse"] == pytest.approx(sum(squares) / len(squares))


def test_compared_models_are_fitted_side_by_side(cat001, training, monkeypatch):
    both, grow = threading.Barrier(2), wait.forest_predictions

    def boosting(rows, seed):
        both.wait(timeout=60)
        return wait.wait_decision_tree(rows, seed)

    def forest(split, params):
        both.wait(timeout=60)
        return grow(split, replace(params, n_trees=3))

    monkeypatch.setattr(wait, "wait_huber_boosting", boosting)
    monkeypatch.setattr(wait, "forest_predictions", forest)
    board = wait.wait_model_comparison(training, orders.order_training_parcel(cat001, training)).collect()
    assert [row.model_name for row in board] == ["decision_tree", "huber_boosting", "random_forest", "train_mean"]
    assert board[0].mse == pytest.approx(board[1].mse) and all(row.n_train > row.n_test > 0 for row in board)
