"""Per-key review shares and sales volume measured over the bridge table.

Sellers and products share these two measures, differing only in the key and
in one column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def review_shares(bridge: DataFrame, reviews: DataFrame, key: str, one_star_name: str) -> DataFrame:
    """Mean one-star flag, five-star flag and score per key.

    The bridge is first reduced to distinct (order, key) pairs, so an order
    counts once per key however many units it holds; each review row of the
    order then counts once. Pairs are dealt out by order, so the rows of a hot
    key are reduced in many tasks before they meet.
    """
    pairs = bridge.select("order_id", key).repartition("order_id").distinct()
    return (
        pairs.join(reviews, "order_id")
        .groupBy(key)
        .agg(
            F.avg("dim_is_one_star").alias(one_star_name),
            F.avg("dim_is_five_star").alias("share_of_five_stars"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )


def volume(bridge: DataFrame, key: str) -> DataFrame:
    """Distinct orders and bridge rows (units) per key, counted by order first as in ``review_shares``."""
    rows = bridge.select("order_id", key).repartition("order_id")
    pairs = rows.groupBy("order_id", key).agg(F.count(F.lit(1)).alias("_units"))
    return pairs.groupBy(key).agg(F.count("order_id").alias("n_orders"), F.sum("_units").alias("quantity"))
