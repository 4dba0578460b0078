"""Wait-time models: fit on the training side of the order split, score the holdout.

Each model reads the order feature table, splits it by order and fits with
Spark ML. Inputs of a fit are persisted so tree learners, which pass over
their input once per level, do not recompute the feature joins.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.models.features import (
    DEFAULT_SEED,
    ORDER_FEATURES,
    PARCEL_FEATURES,
    feature_matrix,
    minmax_apply,
    minmax_bounds,
    random_row_split,
    train_test_split,
    with_vector,
)
from emporium.models.forest import ForestParams, forest_predictions
from emporium.models.huber import HuberBoostingParams, fit_huber_boosting
from emporium.operators.orders import ORDER_TRAINING_DATA_SQL

TREE_TEST_SHARE = 0.30
SEARCH_TEST_SHARE = 0.33
# Spark trees stop at depth 30; "no depth limit" means that.
MAX_TREE_DEPTH = 30
# Deep forests grow many nodes per level. A larger statistics budget lets one
# pass over the data split more nodes, and cached node ids spare shipping the
# trees to every task on every pass; neither changes the fitted model.
FOREST_MEMORY_MB = 1024
# Rows that a node of the wait-time forest needs to be split.
LEAST_SPLIT = 15
# 100 bootstrapped trees, 2 of the 12 features tried per split, at least 4 rows per leaf.
WAIT_FOREST = ForestParams(
    n_trees=100, features_per_split=2, least_leaf=4, least_split=LEAST_SPLIT, max_depth=MAX_TREE_DEPTH, seed=DEFAULT_SEED
)


def decision_tree() -> DecisionTreeRegressor:
    """Regression tree: depth at most 9, at least 18 rows per leaf.

    A node must hold 10 rows to be split; with 18 rows per leaf every split
    node already holds 36.
    """
    return DecisionTreeRegressor(
        featuresCol="features_vec", labelCol="label", maxDepth=9, minInstancesPerNode=18, seed=DEFAULT_SEED
    )


def table_forest(
    n_features: int, seed: int | None = None, max_depth: int = MAX_TREE_DEPTH, least_leaf: int = 8
) -> RandomForestRegressor:
    """100 bootstrapped trees, 40% of the features (at least one) per split, 8 rows per leaf."""
    per_split = max(1, int(0.4 * n_features))
    return RandomForestRegressor(
        featuresCol="features_vec",
        labelCol="label",
        numTrees=100,
        bootstrap=True,
        featureSubsetStrategy=str(per_split),
        minInstancesPerNode=least_leaf,
        maxDepth=max_depth,
        maxMemoryInMB=FOREST_MEMORY_MB,
        cacheNodeIds=True,
        seed=seed if seed is not None else DEFAULT_SEED,
    )


def split_features(training: DataFrame, features: Sequence[str], test_share: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Feature rows of the order table with an order-level ``is_test`` and a vector column."""
    return with_vector(train_test_split(feature_matrix(training, features), test_share, seed))


def _fit_predict(estimator, split: DataFrame) -> tuple[DataFrame, object]:
    split = split.persist()
    model = estimator.fit(split.filter(~F.col("is_test")))
    scored = model.transform(split.filter(F.col("is_test")))
    return scored.select("order_id", F.col("label").alias("wait_time"), "prediction"), model


def wait_decision_tree(training: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tree on the eight order features; one row per test row."""
    scored, _ = _fit_predict(decision_tree(), split_features(training, ORDER_FEATURES, TREE_TEST_SHARE, seed))
    return scored


def scaled_split(training: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The order split with features min-max scaled by the training rows' bounds."""
    split = train_test_split(feature_matrix(training, ORDER_FEATURES), TREE_TEST_SHARE, seed).persist()
    bounds = minmax_bounds(split.filter(~F.col("is_test")), len(ORDER_FEATURES))
    return with_vector(minmax_apply(split, bounds), "scaled")


def wait_huber_boosting(
    training: DataFrame, params: HuberBoostingParams | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Min-max scaling fitted on training rows, then Huber boosting; one row per test row."""
    split = scaled_split(training, seed).persist()
    model = fit_huber_boosting(split.filter(~F.col("is_test")), params)
    scored = model.transform(split.filter(F.col("is_test")))
    return scored.select("order_id", F.col("label").alias("wait_time"), "prediction")


def wait_random_forest(training_parcel: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Forest on the twelve order and parcel features; one row per test row."""
    features = (*ORDER_FEATURES, *PARCEL_FEATURES)
    split = train_test_split(feature_matrix(training_parcel, features), TREE_TEST_SHARE, seed)
    return forest_predictions(split, WAIT_FOREST).withColumnRenamed("label", "wait_time")


def table_random_forest(
    numeric: DataFrame,
    target: str = "target",
    seed: int | None = None,
    max_depth: int = MAX_TREE_DEPTH,
    least_leaf: int = 8,
) -> DataFrame:
    """Forest on any numeric table: every other column is a feature; a random 25% is held out.

    The trees are held by Spark's driver and grow with the rows; on large tables,
    bound them by ``max_depth`` and ``least_leaf``.
    """
    features = [c for c in numeric.columns if c != target]
    draw_seed = seed if seed is not None else random.randrange(1 << 31)
    assembled = VectorAssembler(inputCols=features, outputCol="features_vec").transform(
        numeric.withColumn("label", F.col(target))
    )
    split = random_row_split(assembled, 0.25, draw_seed).persist()
    model = table_forest(len(features), seed, max_depth, least_leaf).fit(split.filter(~F.col("is_test")))
    return model.transform(split.filter(F.col("is_test"))).select(target, "prediction")


def mse_of(scored: DataFrame, truth: str, prediction: str, model_name: str) -> DataFrame:
    """One row: model name, rows used and mean squared error."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.pow(F.col(truth) - F.col(prediction), 2)).alias("mse")
    ).select(F.lit(model_name).alias("model_name"), "n_rows", "mse")


def regression_mse(training: DataFrame) -> DataFrame:
    """Error of the promised wait used as a fixed predictor of the actual wait."""
    return mse_of(training, "wait_time", "expected_wait_time", "promised_wait")


def wait_model_comparison(training: DataFrame, training_parcel: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test error of the tree, boosting and forest models and of the training mean, on one split.

    The models are fitted side by side: the boosting's many short jobs leave most of a
    cluster idle.
    """
    tree_split = split_features(training, ORDER_FEATURES, TREE_TEST_SHARE, seed).persist()
    n_train, n_test = _side_counts(tree_split)

    def tree_row() -> tuple:
        return "decision_tree", n_train, n_test, _mse(_fit_predict(decision_tree(), tree_split)[0])

    def boosting_row() -> tuple:
        return "huber_boosting", n_train, n_test, _mse(wait_huber_boosting(training, seed=seed))

    def forest_row() -> tuple:
        forest_split = with_sides(training_parcel, tree_split).persist()
        scored = forest_predictions(forest_split, WAIT_FOREST).withColumnRenamed("label", "wait_time")
        return "random_forest", *_side_counts(forest_split), _mse(scored)

    def mean_row() -> tuple:
        mean_label = tree_split.filter(~F.col("is_test")).agg(F.avg("label")).first()[0]
        baseline = tree_split.filter(F.col("is_test")).agg(F.avg(F.pow(F.col("label") - F.lit(mean_label), 2))).first()[0]
        return "train_mean", n_train, n_test, float(baseline)

    models = (tree_row, boosting_row, forest_row, mean_row)
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        rows = list(pool.map(lambda row: row(), models))
    return training.sparkSession.createDataFrame(rows, "model_name string, n_train bigint, n_test bigint, mse double")


def _side_counts(split: DataFrame) -> tuple[int, int]:
    """Training and test rows."""
    counts = {r["is_test"]: r["count"] for r in split.groupBy("is_test").count().collect()}
    return counts.get(False, 0), counts.get(True, 0)


def with_sides(training_parcel: DataFrame, split: DataFrame) -> DataFrame:
    """The forest's feature rows, each order on the side that ``split`` gives it."""
    sides = split.select("order_id", "is_test").distinct()
    return with_vector(feature_matrix(training_parcel, (*ORDER_FEATURES, *PARCEL_FEATURES)).join(sides, "order_id"))


def _mse(scored: DataFrame) -> float:
    return float(scored.agg(F.avg(F.pow(F.col("wait_time") - F.col("prediction"), 2))).first()[0])


def complete_feature_rows(training: DataFrame, features: Sequence[str] = ORDER_FEATURES) -> DataFrame:
    """Order feature rows with every feature and the wait time present, features as columns."""
    cond = F.col("wait_time").isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return training.filter(cond).select(
        "order_id", *[F.col(c).cast("double").alias(c) for c in features], F.col("wait_time").alias("label")
    )


def fit_tree_model(training: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """The wait-time tree as a saveable pipeline: assemble the eight features, then the tree."""
    rows = train_test_split(complete_feature_rows(training), TREE_TEST_SHARE, seed)
    train = rows.filter(~F.col("is_test")).persist()
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=list(ORDER_FEATURES), outputCol="features_vec"), decision_tree()])
    return pipeline.fit(train)


def export_and_score(model: PipelineModel, path: str, table: DataFrame) -> DataFrame:
    """Save ``model`` to ``path``, load it back and score every row of ``table`` with both."""
    model.write().save(path)
    loaded = PipelineModel.load(path)
    first = model.transform(table).withColumnRenamed("prediction", "_fitted").drop("features_vec")
    both = loaded.transform(first)
    return both.select(
        "order_id", F.col("_fitted").alias("prediction"), F.col("prediction").alias("reloaded_prediction")
    )


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

REGRESSION_MSE_SQL = f"""
SELECT 'promised_wait' AS model_name, count(*) AS n_rows, avg(pow(wait_time - expected_wait_time, 2)) AS mse
FROM ({ORDER_TRAINING_DATA_SQL}) t
"""
