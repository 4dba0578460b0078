"""Delivery and sales monitoring over time: seller lateness, delays per state, category sales, repeat buyers.

These monitoring tables use the same timing and money columns as the feature
tables. They group by a party or category and a month, so a hot seller,
state or category is split across months and combined map-side by partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import days, money_sum
from emporium.operators.matching import delivered_orders
from emporium.operators.orders import (
    COMPLETE_DELIVERED_SQL,
    ORDER_DISTANCE_SQL,
    complete_delivered_orders,
    order_distance,
    with_wait_times,
)
from emporium.sources.catalog import Catalog


def _month_end(ts: str):
    return F.last_day(F.col(ts).cast("date"))


def seller_monthly_lateness(cat: Catalog) -> DataFrame:
    """Per seller and delivery month: units, orders, late hand-over and late delivery shares.

    Over items of delivered orders with a delivery date (repeated rows count
    each time). ``share_late_handover`` is the share of units with a carrier
    date that reached the carrier after the seller's shipping limit (NULL when
    none has a carrier date); ``share_late_delivery`` the share delivered
    after the promised day; ``avg_handover_delay`` the mean signed days from
    the limit to the carrier.
    """
    items = cat["order_items"].select("order_id", "seller_id", "shipping_limit_date")
    orders = delivered_orders(cat["shop_orders"]).select(
        "order_id", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"
    ).filter(F.col("order_delivered_customer_date").isNotNull())
    rows = items.join(orders, "order_id")
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    late_handover = F.when(carrier.isNotNull(), (carrier > limit).cast("int"))
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late_delivery = (delivered.cast("date") > promised.cast("date")).cast("int")
    return rows.groupBy("seller_id", _month_end("order_delivered_customer_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
        F.avg(late_handover).alias("share_late_handover"),
        F.avg(late_delivery).alias("share_late_delivery"),
        F.avg(days("shipping_limit_date", "order_delivered_carrier_date")).alias("avg_handover_delay"),
    )


def state_delivery_delay(cat: Catalog) -> DataFrame:
    """Per shopper state and delivery month: complete delivered order rows, mean wait, lateness, distance.

    Orders whose shopper is unknown drop out; the mean distance skips orders
    without a complete seller and shopper location.
    """
    rows = with_wait_times(complete_delivered_orders(cat["shop_orders"])).select(
        "order_id", "customer_id", "order_delivered_customer_date", "wait_time", "delay_vs_expected"
    )
    shoppers = cat["shoppers"].select("customer_id", "customer_state")
    located = rows.join(shoppers, "customer_id").join(order_distance(cat), "order_id", "left")
    return located.groupBy("customer_state", _month_end("order_delivered_customer_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("wait_time").alias("avg_wait_time"),
        F.avg("delay_vs_expected").alias("avg_delay_vs_expected"),
        F.avg("distance_seller_customer").alias("avg_distance"),
    )


def category_monthly_revenue(cat: Catalog) -> DataFrame:
    """Per English category and delivery month: items, orders, item revenue and freight.

    Over items of delivered orders with a delivery date whose product has a
    translated category; repeated rows count each time and money is summed
    exactly to the cent. Months without sales of a category are absent.
    """
    orders = delivered_orders(cat["shop_orders"]).select("order_id", "order_delivered_customer_date").filter(
        F.col("order_delivered_customer_date").isNotNull()
    )
    items = cat["order_items"].select("order_id", "product_id", "price", "freight_value")
    names = cat["category_names"].select("product_category_name", F.col("product_category_name_english").alias("category"))
    products = cat["products"].select("product_id", "product_category_name").join(
        names, "product_category_name"
    )
    rows = items.join(orders, "order_id").join(products, "product_id")
    return rows.groupBy("category", _month_end("order_delivered_customer_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"),
    )



def repeat_buyer_share(cat: Catalog) -> DataFrame:
    """Per purchase month: orders, persons buying, and persons who had bought before.

    A person is a ``customer_unique_id`` (one person may hold many shopper
    ids); orders of any status count, and orders whose shopper is unknown drop
    out. A person is a repeat buyer in a month when one of their orders that
    month was placed after their first purchase ever. The first purchase per
    person is a partial aggregate; joining it back on the person is left to
    adaptive execution, which splits a very active person's rows.
    """
    orders = cat["shop_orders"].select("order_id", "customer_id", "order_purchase_timestamp")
    persons = cat["shoppers"].select("customer_id", "customer_unique_id")
    rows = orders.join(persons, "customer_id")
    first = rows.groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("_first"))
    flagged = rows.join(first, "customer_unique_id").withColumn(
        "_repeat", F.when(F.col("order_purchase_timestamp") > F.col("_first"), F.col("customer_unique_id"))
    )
    per_month = flagged.groupBy(_month_end("order_purchase_timestamp").alias("month_end")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_unique_id").alias("n_persons"),
        F.count_distinct("_repeat").alias("n_repeat_persons"),
    )
    return per_month.withColumn("share_repeat_persons", F.col("n_repeat_persons") / F.col("n_persons"))

# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

SELLER_MONTHLY_LATENESS_SQL = """
SELECT i.seller_id, last_day(CAST(o.order_delivered_customer_date AS DATE)) AS month_end,
  count(*) AS n_items, count(DISTINCT i.order_id) AS n_orders,
  avg(CASE WHEN o.order_delivered_carrier_date IS NOT NULL
           THEN CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 ELSE 0 END END)
    AS share_late_handover,
  avg(CASE WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) THEN 1 ELSE 0 END)
    AS share_late_delivery,
  avg(date_diff('microsecond', i.shipping_limit_date, o.order_delivered_carrier_date) / 86400e6) AS avg_handover_delay
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""

STATE_DELIVERY_DELAY_SQL = f"""
SELECT s.customer_state, last_day(CAST(o.order_delivered_customer_date AS DATE)) AS month_end,
  count(*) AS n_orders,
  avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400e6) AS avg_wait_time,
  avg(CASE WHEN date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) > 0
           THEN date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400e6
           ELSE 0.0 END) AS avg_delay_vs_expected,
  avg(d.distance_seller_customer) AS avg_distance
FROM ({COMPLETE_DELIVERED_SQL}) o
JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN ({ORDER_DISTANCE_SQL}) d ON d.order_id = o.order_id
GROUP BY 1, 2
"""


CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT c.product_category_name_english AS category, last_day(CAST(o.order_delivered_customer_date AS DATE)) AS month_end,
  count(*) AS n_items, count(DISTINCT i.order_id) AS n_orders,
  CAST(coalesce(sum(CAST(i.price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(sum(CAST(i.freight_value AS DECIMAL(18, 2))), 0) AS DOUBLE) AS freight
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
JOIN category_names c ON c.product_category_name = p.product_category_name
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""

REPEAT_BUYER_SHARE_SQL = """
WITH r AS (
  SELECT o.order_id, s.customer_unique_id AS person, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN shoppers s ON s.customer_id = o.customer_id
),
f AS (SELECT person, min(ts) AS first_ts FROM r GROUP BY person),
m AS (
  SELECT last_day(CAST(r.ts AS DATE)) AS month_end,
    count(DISTINCT r.order_id) AS n_orders,
    count(DISTINCT r.person) AS n_persons,
    count(DISTINCT CASE WHEN r.ts > f.first_ts THEN r.person END) AS n_repeat_persons
  FROM r JOIN f ON f.person = r.person GROUP BY 1
)
SELECT *, n_repeat_persons / n_persons AS share_repeat_persons FROM m
"""
