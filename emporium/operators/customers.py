"""Measures per person: purchases, spend, timing and reviews over all of a person's shopper ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import money_sum
from emporium.operators.matching import delivered_orders
from emporium.operators.orders import order_price_freight, order_review_score, order_wait_time
from emporium.sources.catalog import Catalog


def orders_of_persons(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Order rows with the person who bought; orders of unknown shoppers drop out."""
    persons = shoppers.select("customer_id", "customer_unique_id").distinct()
    return orders.select("order_id", "customer_id", "order_purchase_timestamp").join(persons, "customer_id")


def customer_training_data(cat: Catalog) -> DataFrame:
    """One feature row per person with a delivered order.

    Items and reviews are summed per order before they meet the person, so a
    repeated order row counts once and a very active person's rows arrive
    reduced. Persons without items have quantity and money 0; means without
    any value are NULL.
    """
    orders = (
        orders_of_persons(delivered_orders(cat["shop_orders"]), cat["shoppers"])
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("order_purchase_timestamp").alias("_first"), F.max("order_purchase_timestamp").alias("_last"))
    )
    units = cat["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("_units"))
    waits = order_wait_time(cat).groupBy("order_id").agg(
        F.max("wait_time").alias("_wait"), F.max("delay_vs_expected").alias("_delay")
    )
    reviews = order_review_score(cat).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("dim_is_one_star").alias("_one"),
        F.sum("dim_is_five_star").alias("_five"),
        F.count("review_score").alias("_scored"),
        F.sum("review_score").alias("_score"),
    )
    joined = orders
    for part in (units, order_price_freight(cat), waits, reviews):
        joined = joined.join(part, "order_id", "left")
    return joined.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).alias("quantity"),
        money_sum("price").alias("price"),
        money_sum("freight_value").alias("freight_value"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.avg("_wait").alias("wait_time"),
        F.avg("_delay").alias("delay_vs_expected"),
        F.try_divide(F.sum("_one"), F.sum("_reviews")).alias("share_of_one_stars"),
        F.try_divide(F.sum("_five"), F.sum("_reviews")).alias("share_of_five_stars"),
        F.try_divide(F.sum("_score"), F.sum("_scored")).alias("avg_review_score"),
    )


def repeat_buyer_review_gap(cat: Catalog) -> DataFrame:
    """Mean review score of repeat against first purchases, per purchase month.

    A purchase is a repeat if the same person has a strictly earlier order, of
    any status. Each scored review row counts for its order.
    """
    orders = (
        orders_of_persons(cat["shop_orders"], cat["shoppers"])
        .groupBy("order_id")
        .agg(F.min(F.struct("order_purchase_timestamp", "customer_unique_id")).alias("_order"))
        .select("order_id", "_order.*")
    )
    first = orders.groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("_first"))
    scores = (
        cat["order_reviews"]
        .where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_score"))
    )
    repeat = F.col("order_purchase_timestamp") > F.col("_first")
    counted = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(scores, "order_id")
    sums = (
        counted.join(first, "customer_unique_id")
        .groupBy(F.last_day(F.col("order_purchase_timestamp").cast("date")).alias("month_end"))
        .agg(
            F.coalesce(F.sum(F.when(repeat, F.col("_n"))), F.lit(0)).alias("n_repeat_reviews"),
            F.coalesce(F.sum(F.when(~repeat, F.col("_n"))), F.lit(0)).alias("n_first_reviews"),
            F.sum(F.when(repeat, F.col("_score"))).alias("_repeat"),
            F.sum(F.when(~repeat, F.col("_score"))).alias("_first_sum"),
        )
    )
    means = sums.withColumn("repeat_review_score", F.try_divide("_repeat", "n_repeat_reviews")).withColumn(
        "first_review_score", F.try_divide("_first_sum", "n_first_reviews")
    )
    return means.select(
        "month_end",
        "n_repeat_reviews",
        "n_first_reviews",
        "repeat_review_score",
        "first_review_score",
        (F.col("repeat_review_score") - F.col("first_review_score")).alias("score_gap"),
    )
