"""Changes to fitted forests that Spark's estimators have no setting for."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from emporium.plans.storage import scratch_dir


def forest_nodes(spark: SparkSession, path: str):
    """The nodes of a saved forest: ``treeID`` and ``nodeData``, whose ``rawCount`` is its training rows."""
    return spark.read.parquet(f"{path}/data")


def without_small_splits(model: RandomForestRegressionModel, least_rows: int) -> RandomForestRegressionModel:
    """``model`` with every node of fewer than ``least_rows`` training rows turned into a leaf.

    A split depends only on the rows of its node, so the result is the forest
    that would have grown had such nodes never been split. Rows count as often as
    a tree's bootstrap sample drew them. The saved form of the model is changed
    and loaded again; a node keeps its own prediction.
    """
    spark = SparkSession.active()
    fitted, changed = (scratch_dir(spark, name) for name in ("forest-fitted", "forest-changed"))
    model.write().save(fitted)
    node = F.col("nodeData")
    is_small = node["rawCount"] < least_rows
    for child in ("leftChild", "rightChild"):
        node = node.withField(child, F.when(is_small, F.lit(-1)).otherwise(F.col("nodeData")[child]))
    # What hung below a new leaf stays in the table, where no node leads to it any more.
    forest_nodes(spark, fitted).withColumn("nodeData", node).write.parquet(f"{changed}/data")
    spark.read.parquet(f"{fitted}/treesMetadata").write.parquet(f"{changed}/treesMetadata")
    spark.read.text(f"{fitted}/metadata").coalesce(1).write.text(f"{changed}/metadata")
    return RandomForestRegressionModel.load(changed)
