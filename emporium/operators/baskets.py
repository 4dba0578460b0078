"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.matching import matching_table
from emporium.sources.catalog import Catalog


def products_bought_together(cat: Catalog) -> DataFrame:
    """Every pair of different products that share a delivered order, with its lift over chance.

    Work follows the pairs that exist: orders are joined with themselves by
    order, so no product meets another one that it was never bought with. Pairs
    are counted before the products' own order counts join.
    """
    baskets = matching_table(cat).select("order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    everything = baskets.agg(F.count_distinct("order_id").alias("_orders"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_together"))
    )
    return (
        pairs.join(per_product.select(F.col("product_id").alias("product_a"), F.col("_n").alias("n_orders_a")), "product_a")
        .join(per_product.select(F.col("product_id").alias("product_b"), F.col("_n").alias("n_orders_b")), "product_b")
        .crossJoin(F.broadcast(everything))  # one row
        .select(
            "product_a",
            "product_b",
            "n_together",
            "n_orders_a",
            "n_orders_b",
            (F.col("n_together").cast("double") * F.col("_orders") / F.col("n_orders_a") / F.col("n_orders_b")).alias("lift"),
        )
    )
