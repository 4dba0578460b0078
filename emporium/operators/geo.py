"""Geography: one representative point per zip prefix, located parties, item distances.

The representative point table has one row per zip prefix. Prefixes are
integers of at most five digits, so it can never exceed 100,000 rows; that
bound is what makes broadcasting it safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import haversine_km
from emporium.operators.matching import MATCHING_TABLE_SQL, delivered_orders
from emporium.sources.catalog import Catalog

GEO_VALUE_COLUMNS = ["geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"]

# Zip prefixes are integers of at most five digits.
MAX_ZIP_PREFIXES = 100_000


def geo_first_point(geo_points: DataFrame) -> DataFrame:
    """Per zip prefix, each column's first non-NULL value in source order.

    ``min_by`` skips rows whose ordering key is NULL, so keying each column on
    ``source_order`` only where that column is present picks its first recorded
    value; latitude and longitude may therefore come from different rows. It
    is a partial aggregate, so a prefix holding many points is combined
    map-side before the shuffle.
    """
    order = F.col("source_order")
    return geo_points.groupBy("geolocation_zip_code_prefix").agg(
        *[
            F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)
            for c in GEO_VALUE_COLUMNS
        ]
    )


def _located(parties: DataFrame, zip_col: str, first_point: DataFrame) -> DataFrame:
    points = first_point.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"), "geolocation_lat", "geolocation_lng"
    )
    return parties.join(F.broadcast(points), F.col(zip_col) == F.col("_zip"), "left").drop("_zip")


def located_sellers(cat: Catalog, first_point: DataFrame | None = None) -> DataFrame:
    """Every seller row with the representative point of its zip prefix (NULL if none)."""
    fp = first_point if first_point is not None else geo_first_point(cat["geo_points"])
    return _located(cat["sellers"], "seller_zip_code_prefix", fp)


def located_shoppers(cat: Catalog, first_point: DataFrame | None = None) -> DataFrame:
    """Every shopper row with the representative point of its zip prefix (NULL if none)."""
    fp = first_point if first_point is not None else geo_first_point(cat["geo_points"])
    return _located(cat["shoppers"], "customer_zip_code_prefix", fp)


def geo_locate_parties(cat: Catalog) -> DataFrame:
    """Seller and shopper rows stacked with a ``role`` column and their zip point."""
    fp = geo_first_point(cat["geo_points"])
    sellers = located_sellers(cat, fp).select(
        F.lit("seller").alias("role"),
        F.col("seller_id").alias("party_id"),
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
        "geolocation_lat",
        "geolocation_lng",
    )
    shoppers = located_shoppers(cat, fp).select(
        F.lit("customer").alias("role"),
        F.col("customer_id").alias("party_id"),
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        "geolocation_lat",
        "geolocation_lng",
    )
    return sellers.unionByName(shoppers)


def _complete(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def geo_item_distance(cat: Catalog) -> DataFrame:
    """Seller-to-shopper great-circle distance for every complete bridge row.

    Equivalent to the bridge table joined to the located seller rows on
    ``seller_id`` and to the located shopper rows on ``customer_id``, with rows
    holding any NULL dropped. The plan pairs each id with its located rows
    first, on the small party tables: a seller listed k times becomes k * k
    rows there, before the join with the item fact table, and incomplete
    parties are filtered out before any fact row is shuffled. Shopper ids are
    unique, so a shopper's located row is its bridge row too.
    """
    fp = geo_first_point(cat["geo_points"])
    seller_geo = _complete(
        located_sellers(cat, fp),
        ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "geolocation_lat", "geolocation_lng"],
    ).select(
        "seller_id",
        F.col("geolocation_lat").alias("seller_lat"),
        F.col("geolocation_lng").alias("seller_lng"),
    )
    # One row per (bridge seller row, located seller row) pair.
    seller_pairs = cat["sellers"].select("seller_id").join(seller_geo, "seller_id")

    shopper_geo = _complete(
        located_shoppers(cat, fp),
        [
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
            "geolocation_lat",
            "geolocation_lng",
        ],
    ).select(
        "customer_id",
        "customer_unique_id",
        F.col("geolocation_lat").alias("customer_lat"),
        F.col("geolocation_lng").alias("customer_lng"),
    )
    orders = delivered_orders(cat["shop_orders"]).select("order_id", "customer_id")
    items = cat["order_items"].select("order_id", "product_id", "seller_id")
    products = cat["products"].select("product_id")
    return (
        orders.join(shopper_geo, "customer_id")
        .join(items, "order_id")
        .join(products, "product_id")
        .join(seller_pairs, "seller_id")
        .select(
            "order_id",
            "customer_id",
            "customer_unique_id",
            "product_id",
            "seller_id",
            "seller_lat",
            "seller_lng",
            "customer_lat",
            "customer_lng",
            haversine_km("seller_lng", "seller_lat", "customer_lng", "customer_lat").alias(
                "distance_seller_customer"
            ),
        )
    )


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

GEO_FIRST_POINT_SQL = """
SELECT geolocation_zip_code_prefix,
  arg_min(geolocation_lat, source_order) FILTER (WHERE geolocation_lat IS NOT NULL) AS geolocation_lat,
  arg_min(geolocation_lng, source_order) FILTER (WHERE geolocation_lng IS NOT NULL) AS geolocation_lng,
  arg_min(geolocation_city, source_order) FILTER (WHERE geolocation_city IS NOT NULL) AS geolocation_city,
  arg_min(geolocation_state, source_order) FILTER (WHERE geolocation_state IS NOT NULL) AS geolocation_state
FROM geo_points
GROUP BY geolocation_zip_code_prefix
"""

GEO_LOCATE_PARTIES_SQL = f"""
WITH g AS ({GEO_FIRST_POINT_SQL})
SELECT 'seller' AS role, s.seller_id AS party_id, s.seller_zip_code_prefix AS zip_code_prefix,
  s.seller_city AS city, s.seller_state AS state, g.geolocation_lat, g.geolocation_lng
FROM sellers s LEFT JOIN g ON g.geolocation_zip_code_prefix = s.seller_zip_code_prefix
UNION ALL
SELECT 'customer', c.customer_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
  g.geolocation_lat, g.geolocation_lng
FROM shoppers c LEFT JOIN g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
"""

GEO_ITEM_DISTANCE_SQL = f"""
WITH m AS ({MATCHING_TABLE_SQL}),
p AS ({GEO_LOCATE_PARTIES_SQL}),
j AS (
  SELECT m.order_id, m.customer_id, m.customer_unique_id, m.product_id, m.seller_id,
    s.geolocation_lat AS seller_lat, s.geolocation_lng AS seller_lng,
    c.geolocation_lat AS customer_lat, c.geolocation_lng AS customer_lng
  FROM m
  JOIN p s ON s.role = 'seller' AND s.party_id = m.seller_id
  JOIN p c ON c.role = 'customer' AND c.party_id = m.customer_id
  WHERE m.customer_unique_id IS NOT NULL
    AND s.zip_code_prefix IS NOT NULL AND s.city IS NOT NULL AND s.state IS NOT NULL
    AND s.geolocation_lat IS NOT NULL AND s.geolocation_lng IS NOT NULL
    AND c.zip_code_prefix IS NOT NULL AND c.city IS NOT NULL AND c.state IS NOT NULL
    AND c.geolocation_lat IS NOT NULL AND c.geolocation_lng IS NOT NULL
)
SELECT *, 2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians(customer_lat - seller_lat) / 2), 2)
    + cos(radians(seller_lat)) * cos(radians(customer_lat)) * pow(sin(radians(customer_lng - seller_lng) / 2), 2)
  ))) AS distance_seller_customer
FROM j
"""
