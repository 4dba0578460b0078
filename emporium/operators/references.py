"""Rows whose keys lead nowhere. Joins drop them silently, so they are counted and set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.catalog import Catalog

#: Child table, its key column, parent table, the parent's key column.
REFERENCES = (
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("shoppers", "customer_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
)


def _parent_keys(cat: Catalog, parent: str, parent_column: str, name: str) -> DataFrame:
    return cat[parent].select(F.col(parent_column).alias(name)).distinct()


def broken_references(cat: Catalog) -> DataFrame:
    """Per reference: child rows, those with a NULL key, those whose key has no parent, and such keys.

    Child rows are counted by key before they meet the parents, so a key that
    many rows share is one row in the join.
    """

    def counted(child: str, column: str, parent: str, parent_column: str) -> DataFrame:
        keys = cat[child].groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        known = _parent_keys(cat, parent, parent_column, "_key").withColumn("_known", F.lit(True))
        broken = F.col("_key").isNotNull() & F.col("_known").isNull()
        return keys.join(known, "_key", "left").select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in (
                ("n_rows", F.col("_n")),
                ("n_null", F.when(F.col("_key").isNull(), F.col("_n"))),
                ("n_broken", F.when(broken, F.col("_n"))),
            )],
            F.count_if(broken).alias("n_missing_keys"),
        )

    return reduce(DataFrame.unionByName, [counted(*reference) for reference in REFERENCES])


def broken_rows(cat: Catalog, child: str) -> DataFrame:
    """Whole rows of ``child`` with a broken key, once per ``broken_column``."""
    parts = [
        cat[child]
        .where(F.col(column).isNotNull())
        .join(_parent_keys(cat, parent, parent_column, column), column, "left_anti")
        .select(*cat[child].columns, F.lit(column).alias("broken_column"))
        for table, column, parent, parent_column in REFERENCES
        if table == child
    ]
    return reduce(DataFrame.unionByName, parts)
