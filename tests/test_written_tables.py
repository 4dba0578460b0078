"""Jobs that write tables, in a session that has a shared checkpoint folder but no warehouse folder set."""

from __future__ import annotations

from functools import partial

import pytest

from emporium.models import wait
from emporium.models.huber import HuberBoostingParams
from emporium.plans import jobs, storage

#: Jobs, each with a folder of versions that it writes.
WRITTEN = {
    "broken_references": "broken_order_items",
    "customer_training_data": "customer_features",
    "matching_csv_export": "exports/matching_table",
    "feature_tables_build": "seller_features",
    "model_export_score": "models/wait_decision_tree",
    "monthly_metrics_report": "monthly_report",
    "delivery_promise": "delivery_promise_shares",
    "order_training_data": "order_features",
    "payment_reconciliation": "unbalanced_orders",
    "product_training_data": "product_features",
    "review_training_data": "review_features",
    "seller_training_data": "seller_features",
    "table_profile_approx": "table_profile_approx",
    "table_profile": "table_profile",
    "wait_decision_tree": "wait_decision_tree_error",
}


@pytest.fixture
def checkpoints(spark, monkeypatch, tmp_path) -> str:
    """The checkpoint folder of a cluster on which the warehouse is Spark's default."""
    started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    settings = {"WAREHOUSE_CONF": f"file:{started_in}/spark-warehouse", "CHECKPOINT_CONF": f"file:{tmp_path}/shared"}
    for name, value in settings.items():
        monkeypatch.setattr(storage, name, f"emporium.test.{name}")
        spark.conf.set(f"emporium.test.{name}", value)
    monkeypatch.setattr(storage, "_is_local", lambda _: False)
    return settings["CHECKPOINT_CONF"]


@pytest.mark.parametrize("job", WRITTEN)
def test_job_writes_beside_the_checkpoints(spark, sf001, checkpoints, job):
    assert getattr(jobs, job)(spark, sf001).count() > 0
    assert len(storage.list_dirs(spark, f"{checkpoints}/emporium/tables/{WRITTEN[job]}")) == 1


def test_a_warehouse_that_is_set_is_used_whatever_its_name(spark, checkpoints):
    spark.conf.set(storage.WAREHOUSE_CONF, "file:/shared/spark-warehouse")
    assert storage.tables_root(spark) == "file:/shared/spark-warehouse/emporium"


def test_a_cluster_without_either_folder_is_refused(spark, checkpoints):
    spark.conf.unset(storage.CHECKPOINT_CONF)
    with pytest.raises(RuntimeError, match="shared folder"):
        storage.tables_root(spark)


def test_boosting_job_writes_beside_the_checkpoints(spark, sf001, checkpoints, monkeypatch):
    few = partial(wait.wait_huber_boosting, params=HuberBoostingParams(n_trees=2))
    monkeypatch.setattr(wait, "wait_huber_boosting", few)
    n_rows = jobs.wait_huber_boosting(spark, sf001).count()
    root = storage.tables_root(spark)
    assert root == f"{checkpoints}/emporium/tables"
    assert storage.read_snapshot(spark, root, "wait_huber_boosting_error").first()["n_rows"] == n_rows > 0
