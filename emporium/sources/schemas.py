"""Declared schemas of the nine marketplace tables.

Every read binds these types instead of inferring them, so a text file and a
Parquet file of the same table give the same DataFrame. Timestamps are local
shop time without a zone (``TimestampNTZType``); zip prefixes are integers,
so a leading zero is not part of the key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

SHOP_ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
)

SHOPPERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", I),
    ("customer_city", S),
    ("customer_state", S),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", I),
    ("seller_city", S),
    ("seller_state", S),
)

# The two length columns keep the source's spelling ("lenght").
PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", D),
    ("product_description_lenght", D),
    ("product_photos_qty", D),
    ("product_weight_g", D),
    ("product_length_cm", D),
    ("product_height_cm", D),
    ("product_width_cm", D),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)

# source_order is the row's position in the recorded file; it orders the
# points of a zip prefix.
GEO_POINTS = _schema(
    ("source_order", L),
    ("geolocation_zip_code_prefix", I),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

SCHEMAS: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "shoppers": SHOPPERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "order_reviews": ORDER_REVIEWS,
    "order_payments": ORDER_PAYMENTS,
    "geo_points": GEO_POINTS,
}
