"""Seller features: place, hand-over delay, shopper wait, review shares, volume.

Two seller feature sets exist. The main one deduplicates place rows, clamps
the mean hand-over delay at zero and looks only at delivered orders. The
variant keeps complete place rows as they are, keeps the delay signed and
looks at orders of any status.

A single seller may own a large share of all items. Every per-seller measure
here is a partial aggregate (``avg``, ``count``, distinct counts expanded by
Spark into a two-level aggregation), so the hot seller is combined map-side
and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import MONEY, days, days_sql
from emporium.operators.bridge_measures import review_shares, volume
from emporium.operators.matching import MATCHING_TABLE_SQL, delivered_orders, matching_table
from emporium.operators.orders import ORDER_REVIEW_SCORE_SQL, order_review_score
from emporium.operators.running import running_totals
from emporium.plans.storage import written
from emporium.sources.catalog import Catalog

SELLER_PLACE = ["seller_id", "seller_city", "seller_state"]


def seller_features(cat: Catalog) -> DataFrame:
    """Distinct (seller, city, state) rows; two spellings of a city are two rows."""
    return cat["sellers"].select(*SELLER_PLACE).distinct()


def seller_features_complete(cat: Catalog) -> DataFrame:
    """Seller rows with no NULL in any of the four columns, repeats kept."""
    return cat["sellers"].dropna(how="any").select(*SELLER_PLACE)


def _items_with_orders(cat: Catalog, orders: DataFrame) -> DataFrame:
    items = cat["order_items"].select("order_id", "seller_id", "shipping_limit_date")
    orders = orders.select(
        "order_id", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date"
    )
    return items.join(orders, "order_id").select(
        "seller_id",
        "order_id",
        days("shipping_limit_date", "order_delivered_carrier_date").alias("_delay"),
        days("order_purchase_timestamp", "order_delivered_customer_date").alias("_wait"),
    )


def seller_delay_wait_time(cat: Catalog) -> DataFrame:
    """Mean hand-over lateness (clamped at 0 after averaging) and mean wait, delivered orders."""
    rows = _items_with_orders(cat, delivered_orders(cat["shop_orders"]))
    return rows.groupBy("seller_id").agg(
        # greatest() skips NULL, so a seller without any carrier date gets 0.
        F.greatest(F.avg("_delay"), F.lit(0.0)).alias("delay_to_carrier"),
        F.avg("_wait").alias("wait_time"),
    )


def seller_delay_signed(cat: Catalog) -> DataFrame:
    """Signed mean hand-over delay and mean wait per seller, orders of any status."""
    rows = _items_with_orders(cat, cat["shop_orders"])
    return rows.groupBy("seller_id").agg(
        F.avg("_delay").alias("delay_to_carrier"), F.avg("_wait").alias("seller_wait_time")
    )


def seller_order_delay(cat: Catalog) -> DataFrame:
    """The signed delay and wait per (seller, order) pair, orders of any status."""
    rows = _items_with_orders(cat, cat["shop_orders"])
    return rows.groupBy("seller_id", "order_id").agg(
        F.avg("_delay").alias("delay_to_carrier"), F.avg("_wait").alias("seller_wait_time")
    )


def seller_review_score(cat: Catalog, bridge: DataFrame | None = None) -> DataFrame:
    """Per seller, one-star and five-star shares and mean score; an order counts once per seller."""
    bridge = bridge if bridge is not None else matching_table(cat)
    return review_shares(bridge, order_review_score(cat), "seller_id", "share_one_stars")


def seller_quantity(cat: Catalog, bridge: DataFrame | None = None) -> DataFrame:
    """Per seller, distinct delivered orders and units sold; units sum to the bridge's rows."""
    bridge = bridge if bridge is not None else matching_table(cat)
    return volume(bridge, "seller_id")


def seller_training_data(cat: Catalog, bridge: DataFrame | None = None) -> DataFrame:
    """The seller feature table (10 columns)."""
    bridge = bridge if bridge is not None else matching_table(cat)
    return (
        seller_features(cat)
        .join(seller_delay_wait_time(cat), "seller_id")
        .join(seller_review_score(cat, bridge), "seller_id")
        .join(seller_quantity(cat, bridge), "seller_id")
        .select(
            *SELLER_PLACE,
            "delay_to_carrier",
            "wait_time",
            "share_one_stars",
            "share_of_five_stars",
            "avg_review_score",
            "n_orders",
            "quantity",
        )
    )


def seller_training_signed(cat: Catalog, bridge: DataFrame | None = None) -> DataFrame:
    """The variant seller feature table: complete rows, signed delay, shares, volume."""
    bridge = bridge if bridge is not None else matching_table(cat)
    return (
        seller_features_complete(cat)
        .join(seller_delay_signed(cat), "seller_id")
        .join(seller_review_score(cat, bridge), "seller_id")
        .join(seller_quantity(cat, bridge), "seller_id")
        .select(
            *SELLER_PLACE,
            "delay_to_carrier",
            "seller_wait_time",
            "share_one_stars",
            "share_of_five_stars",
            "avg_review_score",
            "n_orders",
            "quantity",
        )
    )


def seller_removal_curve(cat: Catalog, bridge: DataFrame | None = None) -> DataFrame:
    """Rating and sales that are left as the worst-rated sellers are removed one after another.

    One row per removed seller, lowest mean score first and ties by id. What is
    left includes sellers without any score, who are never removed. Reviews and
    items are summed per order, then per seller, before sellers are put in order.
    """
    bridge = bridge if bridge is not None else matching_table(cat)
    pairs = bridge.select("order_id", "seller_id").distinct()
    scores = cat["order_reviews"].groupBy("order_id").agg(
        F.sum("review_score").alias("_score"), F.count("review_score").alias("_scores")
    )
    prices = cat["order_items"].groupBy("order_id", "seller_id").agg(F.sum(F.col("price").cast(MONEY)).alias("_price"))
    sold = pairs.join(scores, "order_id", "left").join(prices, ["order_id", "seller_id"])
    sellers = written(
        sold.groupBy("seller_id").agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("_score", "_scores", "_price")]
        ),
        "seller-sales",
    )
    everything = sellers.agg(*[F.sum(name).alias(f"{name}_all") for name in ("_score", "_scores", "_price")])
    rated = sellers.where("_scores > 0").withColumns(
        {"avg_review_score": F.col("_score") / F.col("_scores"), "_one": F.lit(1).cast("long")}
    )
    removed = running_totals(rated, ["avg_review_score", "seller_id"], ["_one", "_score", "_scores", "_price"])
    # ``everything`` is one row.
    score, scores, price = (F.col(f"{n}_all") - F.col(f"{n}_until") for n in ("_score", "_scores", "_price"))
    return removed.join(F.broadcast(everything)).select(
        F.col("_one_until").alias("n_removed"),
        "seller_id",
        "avg_review_score",
        F.try_divide(score, scores).alias("review_score_left"),
        price.cast("double").alias("price_left"),
    )


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.



SELLER_FEATURES_SQL = "SELECT DISTINCT seller_id, seller_city, seller_state FROM sellers"

SELLER_FEATURES_COMPLETE_SQL = """
SELECT seller_id, seller_city, seller_state FROM sellers
WHERE seller_id IS NOT NULL AND seller_zip_code_prefix IS NOT NULL
  AND seller_city IS NOT NULL AND seller_state IS NOT NULL
"""

SELLER_DELAY_WAIT_TIME_SQL = f"""
SELECT i.seller_id,
  CASE WHEN avg({days_sql('i.shipping_limit_date', 'o.order_delivered_carrier_date')}) > 0
       THEN avg({days_sql('i.shipping_limit_date', 'o.order_delivered_carrier_date')}) ELSE 0.0 END
    AS delay_to_carrier,
  avg({days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')}) AS wait_time
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY i.seller_id
"""

SELLER_DELAY_SIGNED_SQL = f"""
SELECT i.seller_id,
  avg({days_sql('i.shipping_limit_date', 'o.order_delivered_carrier_date')}) AS delay_to_carrier,
  avg({days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')}) AS seller_wait_time
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
GROUP BY i.seller_id
"""

SELLER_ORDER_DELAY_SQL = f"""
SELECT i.seller_id, i.order_id,
  avg({days_sql('i.shipping_limit_date', 'o.order_delivered_carrier_date')}) AS delay_to_carrier,
  avg({days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')}) AS seller_wait_time
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
GROUP BY i.seller_id, i.order_id
"""

SELLER_REVIEW_SCORE_SQL = f"""
SELECT m.seller_id,
  avg(r.dim_is_one_star) AS share_one_stars,
  avg(r.dim_is_five_star) AS share_of_five_stars,
  avg(r.review_score) AS avg_review_score
FROM (SELECT DISTINCT order_id, seller_id FROM ({MATCHING_TABLE_SQL}) x) m
JOIN ({ORDER_REVIEW_SCORE_SQL}) r ON r.order_id = m.order_id
GROUP BY m.seller_id
"""

SELLER_QUANTITY_SQL = f"""
SELECT seller_id, count(DISTINCT order_id) AS n_orders, count(*) AS quantity
FROM ({MATCHING_TABLE_SQL}) m GROUP BY seller_id
"""

SELLER_TRAINING_DATA_SQL = f"""
SELECT f.seller_id, f.seller_city, f.seller_state, d.delay_to_carrier, d.wait_time,
  r.share_one_stars, r.share_of_five_stars, r.avg_review_score, q.n_orders, q.quantity
FROM ({SELLER_FEATURES_SQL}) f
JOIN ({SELLER_DELAY_WAIT_TIME_SQL}) d ON d.seller_id = f.seller_id
JOIN ({SELLER_REVIEW_SCORE_SQL}) r ON r.seller_id = f.seller_id
JOIN ({SELLER_QUANTITY_SQL}) q ON q.seller_id = f.seller_id
"""

SELLER_TRAINING_SIGNED_SQL = f"""
SELECT f.seller_id, f.seller_city, f.seller_state, d.delay_to_carrier, d.seller_wait_time,
  r.share_one_stars, r.share_of_five_stars, r.avg_review_score, q.n_orders, q.quantity
FROM ({SELLER_FEATURES_COMPLETE_SQL}) f
JOIN ({SELLER_DELAY_SIGNED_SQL}) d ON d.seller_id = f.seller_id
JOIN ({SELLER_REVIEW_SCORE_SQL}) r ON r.seller_id = f.seller_id
JOIN ({SELLER_QUANTITY_SQL}) q ON q.seller_id = f.seller_id
"""

SELLER_REMOVAL_CURVE_SQL = f"""
WITH pairs AS (SELECT DISTINCT order_id, seller_id FROM ({MATCHING_TABLE_SQL}) m),
reviews AS (SELECT order_id, sum(review_score) AS score, count(review_score) AS scores FROM order_reviews GROUP BY order_id),
prices AS (SELECT order_id, seller_id, sum(CAST(price AS DECIMAL(18, 2))) AS price FROM order_items GROUP BY order_id, seller_id),
s AS (
  SELECT p.seller_id, coalesce(sum(r.score), 0) AS score, coalesce(sum(r.scores), 0) AS scores, sum(i.price) AS price
  FROM pairs p
  LEFT JOIN reviews r ON r.order_id = p.order_id
  JOIN prices i ON i.order_id = p.order_id AND i.seller_id = p.seller_id
  GROUP BY p.seller_id
),
ranked AS (
  SELECT *, row_number() OVER w AS n_removed, sum(score) OVER w AS gone_score, sum(scores) OVER w AS gone_scores,
    sum(price) OVER w AS gone_price
  FROM s WHERE scores > 0
  WINDOW w AS (ORDER BY score / scores, seller_id COLLATE "binary" ROWS UNBOUNDED PRECEDING)
),
total AS (SELECT sum(score) AS score, sum(scores) AS scores, sum(price) AS price FROM s)
SELECT n_removed, seller_id, r.score / r.scores AS avg_review_score,
  (t.score - gone_score) / nullif(t.scores - gone_scores, 0) AS review_score_left,
  CAST(t.price - gone_price AS DOUBLE) AS price_left
FROM ranked r, total t
"""
