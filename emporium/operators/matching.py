"""Bridge ("matching") tables between orders, shoppers, items, products and sellers.

The bridge has one row per unit sold in a delivered order and carries the five
ids that the seller, product and geography features join on. Repeated rows are
intended: a seller listed twice in ``sellers`` makes each of its units appear
twice, exactly as the equi-join chain defines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.catalog import Catalog

BRIDGE_COLUMNS = ["customer_id", "customer_unique_id", "order_id", "product_id", "seller_id"]

DELIVERED = "delivered"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``delivered`` (case and spaces matter)."""
    return orders.filter(F.col("order_status") == F.lit(DELIVERED))


def _delivered_with_items(cat: Catalog) -> DataFrame:
    orders = delivered_orders(cat["shop_orders"]).select("order_id", "customer_id")
    shoppers = cat["shoppers"].select("customer_id", "customer_unique_id")
    items = cat["order_items"].select("order_id", "product_id", "seller_id")
    return orders.join(shoppers, "customer_id", "left").join(items, "order_id", "left")


def matching_table(cat: Catalog) -> DataFrame:
    """One row per item of a delivered order with its shopper, person, product and seller.

    Orders without items and items whose product or seller is unknown drop
    out; an order whose shopper is unknown stays with a NULL person id.
    """
    products = cat["products"].select("product_id")
    sellers = cat["sellers"].select("seller_id")
    return (
        _delivered_with_items(cat)
        .join(products, "product_id")
        .join(sellers, "seller_id")
        .select(*BRIDGE_COLUMNS)
    )


def matching_table_all_sellers(cat: Catalog) -> DataFrame:
    """The bridge table plus one otherwise-NULL row per seller row without a delivered sale.

    Products and then sellers are the preserved sides of left joins, so unsold
    products appear only until the seller join, which drops them.
    """
    base = _delivered_with_items(cat).withColumnRenamed("product_id", "item_product_id")
    with_products = cat["products"].select("product_id").join(
        base, F.col("product_id") == F.col("item_product_id"), "left"
    )
    with_products = with_products.drop("item_product_id").withColumnRenamed("seller_id", "item_seller_id")
    return (
        cat["sellers"]
        .select("seller_id")
        .join(with_products, F.col("seller_id") == F.col("item_seller_id"), "left")
        .select(*BRIDGE_COLUMNS)
    )


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

MATCHING_TABLE_SQL = """
SELECT o.customer_id, s.customer_unique_id, o.order_id, i.product_id, i.seller_id
FROM shop_orders o
LEFT JOIN shoppers s ON s.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
JOIN sellers se ON se.seller_id = i.seller_id
WHERE o.order_status = 'delivered'
"""

MATCHING_TABLE_ALL_SELLERS_SQL = f"""
WITH m AS ({MATCHING_TABLE_SQL}),
unsold AS (
  SELECT se.seller_id FROM sellers se
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.seller_id = se.seller_id)
)
SELECT * FROM m
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), seller_id
FROM unsold
"""
