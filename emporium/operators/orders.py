"""Order features: timing, review flags, basket, price, distance and parcel size.

Every per-order aggregate over ``order_items`` is one ``groupBy('order_id')``
so the joins that assemble the order feature table all share that hash
partitioning instead of reshuffling per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import days, days_sql, is_five_star, is_one_star, money_sum, no_nulls
from emporium.operators.geo import GEO_ITEM_DISTANCE_SQL, geo_item_distance
from emporium.operators.matching import delivered_orders
from emporium.sources.catalog import Catalog

ORDER_TRAINING_COLUMNS = [
    "order_id",
    "wait_time",
    "expected_wait_time",
    "delay_vs_expected",
    "dim_is_five_star",
    "dim_is_one_star",
    "review_score",
    "number_of_products",
    "number_of_sellers",
    "price",
    "freight_value",
    "distance_seller_customer",
]

PARCEL_COLUMNS = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def complete_delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered order rows with no NULL in any column; repeated rows stay repeated."""
    return delivered_orders(orders).filter(no_nulls(orders))


def with_wait_times(orders: DataFrame) -> DataFrame:
    """Adds wait, promised wait and lateness (never negative) in fractional days."""
    return orders.withColumns(
        {
            "wait_time": days("order_purchase_timestamp", "order_delivered_customer_date"),
            "expected_wait_time": days("order_purchase_timestamp", "order_estimated_delivery_date"),
            "delay_vs_expected": F.greatest(
                days("order_estimated_delivery_date", "order_delivered_customer_date"), F.lit(0.0)
            ),
        }
    )


def order_wait_time(cat: Catalog) -> DataFrame:
    """Actual wait, promised wait and lateness for every complete delivered order row."""
    return with_wait_times(complete_delivered_orders(cat["shop_orders"])).select(
        "order_id", "wait_time", "expected_wait_time", "delay_vs_expected"
    )


def order_review_score(cat: Catalog) -> DataFrame:
    """One row per review row: five-star and one-star flags and the score."""
    return cat["order_reviews"].select(
        "order_id",
        is_five_star().alias("dim_is_five_star"),
        is_one_star().alias("dim_is_one_star"),
        "review_score",
    )


def order_basket(cat: Catalog) -> DataFrame:
    """Highest item number, distinct sellers and money totals per order, in one pass."""
    return cat["order_items"].groupBy("order_id").agg(
        F.max("order_item_id").alias("number_of_products"),
        F.count_distinct("seller_id").alias("number_of_sellers"),
        money_sum("price").alias("price"),
        money_sum("freight_value").alias("freight_value"),
    )


def order_number_products(cat: Catalog) -> DataFrame:
    """Highest ``order_item_id`` per order; a numbering gap makes it exceed the row count."""
    return cat["order_items"].groupBy("order_id").agg(F.max("order_item_id").alias("number_of_products"))


def order_number_sellers(cat: Catalog) -> DataFrame:
    """Exact count of distinct non-NULL sellers per order."""
    return cat["order_items"].groupBy("order_id").agg(F.count_distinct("seller_id").alias("number_of_sellers"))


def order_price_freight(cat: Catalog) -> DataFrame:
    """Total item price and freight per order, exact to the cent."""
    return cat["order_items"].groupBy("order_id").agg(
        money_sum("price").alias("price"), money_sum("freight_value").alias("freight_value")
    )


def order_distance(cat: Catalog) -> DataFrame:
    """Mean seller-to-shopper distance per order, each item row weighing 1."""
    return (
        geo_item_distance(cat)
        .groupBy("order_id")
        .agg(F.avg("distance_seller_customer").alias("distance_seller_customer"))
    )


def order_training_data(cat: Catalog) -> DataFrame:
    """The order feature table: one row per review of each complete delivered order.

    Inner joins on ``order_id`` of timing, review flags, basket aggregates and
    mean distance. Every combination of matching rows is a row, so a second
    review or a repeated order row gives a second feature row.
    """
    return (
        order_wait_time(cat)
        .join(order_review_score(cat), "order_id")
        .join(order_basket(cat), "order_id")
        .join(order_distance(cat), "order_id")
        .select(*ORDER_TRAINING_COLUMNS)
    )


def order_parcel_dims(cat: Catalog) -> DataFrame:
    """Parcel weight (summed) and largest dimensions over an order's distinct known products."""
    pairs = cat["order_items"].select("order_id", "product_id").distinct()
    products = cat["products"].select("product_id", *PARCEL_COLUMNS)
    return (
        pairs.join(products, "product_id")
        .groupBy("order_id")
        .agg(
            F.coalesce(F.sum("product_weight_g"), F.lit(0.0)).alias("product_weight_g"),
            F.max("product_length_cm").alias("product_length_cm"),
            F.max("product_height_cm").alias("product_height_cm"),
            F.max("product_width_cm").alias("product_width_cm"),
        )
    )


def order_training_parcel(cat: Catalog, training: DataFrame | None = None) -> DataFrame:
    """Order features plus parcel size, keeping only rows with no NULL in the 16 columns."""
    base = training if training is not None else order_training_data(cat)
    joined = base.join(order_parcel_dims(cat), "order_id", "left").select(*ORDER_TRAINING_COLUMNS, *PARCEL_COLUMNS)
    return joined.filter(no_nulls(joined))


def order_training_estimate(cat: Catalog, training: DataFrame | None = None) -> DataFrame:
    """Order features plus the promised wait recomputed from each joined order row."""
    base = training if training is not None else order_training_data(cat)
    orders = cat["shop_orders"].select(
        "order_id",
        days("order_purchase_timestamp", "order_estimated_delivery_date").alias("estimate_wait_time"),
    )
    return base.join(orders, "order_id").select(*ORDER_TRAINING_COLUMNS, "estimate_wait_time")


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.



COMPLETE_DELIVERED_SQL = """
SELECT * FROM shop_orders
WHERE order_status = 'delivered'
  AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
  AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
"""

ORDER_WAIT_TIME_SQL = f"""
SELECT order_id,
  {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS wait_time,
  {days_sql('order_purchase_timestamp', 'order_estimated_delivery_date')} AS expected_wait_time,
  CASE WHEN {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} > 0
       THEN {days_sql('order_estimated_delivery_date', 'order_delivered_customer_date')} ELSE 0.0 END
    AS delay_vs_expected
FROM ({COMPLETE_DELIVERED_SQL}) o
"""

ORDER_REVIEW_SCORE_SQL = """
SELECT order_id,
  CASE WHEN review_score = 5 THEN 1 ELSE 0 END AS dim_is_five_star,
  CASE WHEN review_score = 1 THEN 1 ELSE 0 END AS dim_is_one_star,
  review_score
FROM order_reviews
"""

ORDER_NUMBER_PRODUCTS_SQL = """
SELECT order_id, max(order_item_id) AS number_of_products FROM order_items GROUP BY order_id
"""

ORDER_NUMBER_SELLERS_SQL = """
SELECT order_id, count(DISTINCT seller_id) AS number_of_sellers FROM order_items GROUP BY order_id
"""

ORDER_PRICE_FREIGHT_SQL = """
SELECT order_id,
  CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS price,
  CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18, 2))), 0) AS DOUBLE) AS freight_value
FROM order_items GROUP BY order_id
"""

ORDER_DISTANCE_SQL = f"""
SELECT order_id, avg(distance_seller_customer) AS distance_seller_customer
FROM ({GEO_ITEM_DISTANCE_SQL}) d GROUP BY order_id
"""

ORDER_TRAINING_DATA_SQL = f"""
SELECT w.order_id, w.wait_time, w.expected_wait_time, w.delay_vs_expected,
  r.dim_is_five_star, r.dim_is_one_star, r.review_score,
  np.number_of_products, ns.number_of_sellers, pf.price, pf.freight_value, d.distance_seller_customer
FROM ({ORDER_WAIT_TIME_SQL}) w
JOIN ({ORDER_REVIEW_SCORE_SQL}) r ON r.order_id = w.order_id
JOIN ({ORDER_NUMBER_PRODUCTS_SQL}) np ON np.order_id = w.order_id
JOIN ({ORDER_NUMBER_SELLERS_SQL}) ns ON ns.order_id = w.order_id
JOIN ({ORDER_PRICE_FREIGHT_SQL}) pf ON pf.order_id = w.order_id
JOIN ({ORDER_DISTANCE_SQL}) d ON d.order_id = w.order_id
"""

ORDER_PARCEL_DIMS_SQL = """
SELECT x.order_id,
  coalesce(sum(p.product_weight_g), 0.0) AS product_weight_g,
  max(p.product_length_cm) AS product_length_cm,
  max(p.product_height_cm) AS product_height_cm,
  max(p.product_width_cm) AS product_width_cm
FROM (SELECT DISTINCT order_id, product_id FROM order_items) x
JOIN products p ON p.product_id = x.product_id
GROUP BY x.order_id
"""

ORDER_TRAINING_PARCEL_SQL = f"""
SELECT t.*, d.product_weight_g, d.product_length_cm, d.product_height_cm, d.product_width_cm
FROM ({ORDER_TRAINING_DATA_SQL}) t
LEFT JOIN ({ORDER_PARCEL_DIMS_SQL}) d ON d.order_id = t.order_id
WHERE t.wait_time IS NOT NULL AND t.expected_wait_time IS NOT NULL AND t.delay_vs_expected IS NOT NULL
  AND t.dim_is_five_star IS NOT NULL AND t.dim_is_one_star IS NOT NULL AND t.review_score IS NOT NULL
  AND t.number_of_products IS NOT NULL AND t.number_of_sellers IS NOT NULL AND t.price IS NOT NULL
  AND t.freight_value IS NOT NULL AND t.distance_seller_customer IS NOT NULL
  AND d.product_weight_g IS NOT NULL AND d.product_length_cm IS NOT NULL
  AND d.product_height_cm IS NOT NULL AND d.product_width_cm IS NOT NULL
"""

ORDER_TRAINING_ESTIMATE_SQL = f"""
SELECT t.*, {days_sql('o.order_purchase_timestamp', 'o.order_estimated_delivery_date')} AS estimate_wait_time
FROM ({ORDER_TRAINING_DATA_SQL}) t JOIN shop_orders o ON o.order_id = t.order_id
"""
