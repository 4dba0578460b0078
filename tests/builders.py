"""Small hand-built catalogs for edge-case tests; every row here is made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from emporium.sources.catalog import Catalog
from emporium.sources.schemas import SCHEMAS


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def catalog(spark: SparkSession, **tables: list[dict]) -> Catalog:
    """A catalog whose tables hold the given rows (missing columns NULL); other tables are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        tuples = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        frames[name] = spark.createDataFrame(tuples, schema)
    return Catalog(frames)


def order(order_id: str, customer_id: str = "c1", status: str = "delivered", **dates) -> dict:
    """A complete delivered order unless told otherwise; dates as ISO text."""
    base = {
        "order_purchase_timestamp": "2022-01-01 00:00:00",
        "order_approved_at": "2022-01-01 01:00:00",
        "order_delivered_carrier_date": "2022-01-02 00:00:00",
        "order_delivered_customer_date": "2022-01-05 00:00:00",
        "order_estimated_delivery_date": "2022-01-10 00:00:00",
    }
    base.update(dates)
    row = {"order_id": order_id, "customer_id": customer_id, "order_status": status}
    row.update({k: (ts(v) if v is not None else None) for k, v in base.items()})
    return row


def item(order_id: str, n: int, product_id: str = "p1", seller_id: str = "s1", price: float = 10.0,
         freight: float = 1.0, limit: str = "2022-01-02 00:00:00") -> dict:
    return {
        "order_id": order_id,
        "order_item_id": n,
        "product_id": product_id,
        "seller_id": seller_id,
        "shipping_limit_date": ts(limit),
        "price": price,
        "freight_value": freight,
    }


def shopper(customer_id: str = "c1", zip_prefix: int = 1000, unique_id: str | None = None) -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": unique_id or f"u-{customer_id}",
        "customer_zip_code_prefix": zip_prefix,
        "customer_city": "city",
        "customer_state": "SP",
    }


def seller(seller_id: str = "s1", zip_prefix: int = 2000, city: str | None = "town") -> dict:
    return {"seller_id": seller_id, "seller_zip_code_prefix": zip_prefix, "seller_city": city, "seller_state": "RJ"}


def product(product_id: str = "p1", category: str | None = "cat_a", **attrs) -> dict:
    row = {"product_id": product_id, "product_category_name": category}
    row.update(attrs)
    return row


def review(review_id: str, order_id: str, score: int | None, message: str | None = None,
           created: str = "2022-01-06 00:00:00") -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_message": message,
        "review_creation_date": ts(created),
    }


def point(source_order: int, zip_prefix: int, lat: float | None, lng: float | None) -> dict:
    return {
        "source_order": source_order,
        "geolocation_zip_code_prefix": zip_prefix,
        "geolocation_lat": lat,
        "geolocation_lng": lng,
        "geolocation_city": "city",
        "geolocation_state": "SP",
    }
