"""How many days to promise at purchase, so that a given share of orders arrives in time.

The share is a quantile of the waits, not their mean, so trees are boosted on
the quantile (pinball) loss: each tree separates orders that arrive after the
current promise from those before it, and each leaf moves its promise by the
quantile of what is left. Training orders are split in halves. A model is
fitted on each half and shifted so that it holds on the other half, whose orders
it has never seen; promises are the mean of both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import days
from emporium.models.features import DEFAULT_SEED, feature_array, split_bucket, train_test_split, with_vector
from emporium.models.forest import QUANTILE_ACCURACY
from emporium.operators.geo import geo_first_point, located_shoppers
from emporium.operators.orders import complete_delivered_orders, order_basket, order_distance, order_parcel_dims
from emporium.operators.orders import with_wait_times
from emporium.plans.storage import written
from emporium.sources.catalog import Catalog

IN_TIME_SHARE = 0.9
TEST_SHARE = 0.30
#: Stands for a missing feature: below every real value, so that a tree can tell it apart.
MISSING = -1000.0


@dataclass(frozen=True)
class QuantileBoostingParams:
    """Small trees with large leaves: a leaf's quantile is only as good as its number of rows."""

    n_trees: int = 12
    learning_rate: float = 0.4
    max_depth: int = 4
    least_leaf_share: float = 0.04
    seed: int = DEFAULT_SEED


@dataclass
class QuantileBoostingModel:
    init: float
    learning_rate: float
    trees: list[RandomForestRegressionModel] = field(default_factory=list)
    leaf_values: list[dict[int, float]] = field(default_factory=list)

    def _step(self, df: DataFrame, k: int, features_col: str, out: str) -> DataFrame:
        tree = self.trees[k].copy()
        tree.setFeaturesCol(features_col).setPredictionCol("").setLeafCol("_leafvec")
        leaf = vector_to_array(F.col("_leafvec"))[0].cast("int")
        return (
            tree.transform(df)
            .withColumn(out, F.col(out) + F.lit(self.learning_rate) * _lookup(self.leaf_values[k], leaf))
            .drop("_leafvec")
        )

    def transform(self, df: DataFrame, features_col: str = "features_vec", out: str = "prediction") -> DataFrame:
        """Adds ``out``: the initial value plus every tree's scaled leaf value."""
        scored = df.withColumn(out, F.lit(self.init))
        for k in range(len(self.trees)):
            scored = self._step(scored, k, features_col, out)
        return scored


def _lookup(values: dict[int, float], leaf: Column) -> Column:
    # One parsed expression: hundreds of literal columns would take longer to build than to use.
    entries = ", ".join(f"{key}, double('{value!r}')" for key, value in values.items())
    return F.coalesce(F.element_at(F.expr(f"map({entries})"), leaf), F.lit(0.0))


def purchase_features(cat: Catalog) -> tuple[DataFrame, list[str]]:
    """Each order of ``order_wait_time`` once, with its waits and what was known when it was placed.

    Orders without items, shopper or place keep a row; what they lack is ``MISSING``.
    """
    orders = with_wait_times(complete_delivered_orders(cat["shop_orders"])).select(
        "order_id", "wait_time", "expected_wait_time", "order_purchase_timestamp", "customer_id"
    )
    # Repeated rows of an order are copies; should they differ, the least one counts.
    once = orders.groupBy("order_id").agg(F.min(F.struct(*orders.columns[1:])).alias("_o")).select("order_id", "_o.*")
    shoppers = located_shoppers(cat, geo_first_point(cat["geo_points"])).select(
        "customer_id", F.col("geolocation_lat").alias("_lat"), F.col("geolocation_lng").alias("_lng")
    )
    bought = F.col("order_purchase_timestamp")
    joined = (
        once.join(shoppers, "customer_id", "left")
        .join(order_basket(cat), "order_id", "left")
        .join(order_parcel_dims(cat), "order_id", "left")
        .join(order_distance(cat), "order_id", "left")
        .withColumns(
            {
                "_day": days(F.lit("2020-01-01").cast("timestamp_ntz"), bought),
                "_month": F.month(bought),
                "_weekday": F.dayofweek(bought),
                "_hour": F.hour(bought),
            }
        )
    )
    known = [name for name in joined.columns if name not in (*orders.columns,)]
    filled = [F.coalesce(F.col(name).cast("double"), F.lit(MISSING)).alias(name) for name in known]
    return joined.select("order_id", "wait_time", "expected_wait_time", *filled), known


def fit_quantile_boosting(train: DataFrame, share: float, params: QuantileBoostingParams | None = None) -> QuantileBoostingModel:
    """Boost trees towards the ``share`` quantile of ``label`` given ``features_vec``.

    Only per-leaf values reach the driver, at most 2^depth of them per tree.
    """
    p = params or QuantileBoostingParams()
    data = train.select(F.col("features_vec").alias("_x"), F.col("label").alias("_y"))
    quantile = F.percentile_approx("_y", share, QUANTILE_ACCURACY)
    init, n_rows = data.agg(quantile, F.count(F.lit(1))).first()
    model = QuantileBoostingModel(init=float(init), learning_rate=p.learning_rate)
    state = data.withColumn("_f", F.lit(float(init))).persist()
    for k in range(p.n_trees):
        late = state.withColumn("_late", (F.col("_y") > F.col("_f")).cast("double"))
        tree = RandomForestRegressor(
            featuresCol="_x",
            labelCol="_late",
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy="all",
            maxDepth=p.max_depth,
            minInstancesPerNode=max(1, int(p.least_leaf_share * n_rows)),
            seed=p.seed + k,
        ).fit(late)
        tree.setPredictionCol("").setLeafCol("_leafvec")
        leaf = vector_to_array(F.col("_leafvec"))[0].cast("int").alias("_leaf")
        left = F.percentile_approx(F.col("_y") - F.col("_f"), share, QUANTILE_ACCURACY)
        values = tree.transform(state).groupBy(leaf).agg(left).collect()
        model.trees.append(tree)
        model.leaf_values.append({int(number): float(value) for number, value in values})
        before, state = state, model._step(state, k, "_x", "_f").persist()
        state.count()
        before.unpersist()
    state.unpersist()
    return model


def delivery_promise(
    cat: Catalog,
    share: float = IN_TIME_SHARE,
    seed: int = DEFAULT_SEED,
    params: QuantileBoostingParams | None = None,
) -> DataFrame:
    """``promised_days`` for a random 30% of the delivered orders, learned from the others.

    At least two training orders are needed; with fewer, or none, nothing is promised (NULL).
    """
    rows, known = purchase_features(cat)
    rows = train_test_split(rows.withColumn("features", feature_array(known)).drop(*known), TEST_SHARE, seed)
    half = split_bucket(F.col("order_id"), seed + 1) % 2
    rows = with_vector(written(rows.withColumn("_half", half), "promise-features")).withColumn("label", F.col("wait_time"))
    train, test = rows.where("NOT is_test"), rows.where("is_test")
    promises = []
    sizes = {row["_half"]: row["count"] for row in train.groupBy("_half").count().collect()}
    if len(sizes) == 2:
        for own in (0, 1):
            model = fit_quantile_boosting(train.where(F.col("_half") == own), share, params)
            unseen = model.transform(train.where(F.col("_half") != own), out="_promise")
            late = unseen.agg(F.percentile_approx(F.col("label") - F.col("_promise"), share, QUANTILE_ACCURACY)).first()[0]
            test = model.transform(test, out=f"_promise{own}")
            promises.append(F.col(f"_promise{own}") + F.lit(float(late)))
    promised = sum(promises) / len(promises) if promises else F.lit(None).cast("double")
    return test.select("order_id", "wait_time", "expected_wait_time", promised.alias("promised_days"))


def in_time_shares(promised: DataFrame) -> DataFrame:
    """One row: orders, and the share of them that arrived within the learned promise and within the shop's own."""

    def share(promise: str) -> F.Column:
        return F.avg((F.col("wait_time") <= F.col(promise)).cast("double"))

    return promised.agg(
        F.count(F.lit(1)).alias("n_orders"),
        share("promised_days").alias("in_time_share"),
        share("expected_wait_time").alias("shop_in_time_share"),
    )
