"""Review features: comment length, score and the order's main product category."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporium.functions.expressions import MONEY
from emporium.sources.catalog import Catalog
from emporium.sources.text import MISSING_MARKERS


def review_length(cat: Catalog) -> DataFrame:
    """Comment length in Unicode code points, untrimmed; 0 for no comment or a missing marker."""
    msg = F.col("review_comment_message")
    length = F.when(msg.isNull() | msg.isin(*MISSING_MARKERS), F.lit(0)).otherwise(F.length(msg))
    return cat["order_reviews"].select("review_id", length.cast("int").alias("length_review"), "review_score")


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), which Spark has no function for."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def review_word_scores(cat: Catalog) -> DataFrame:
    """For every word of the comments: reviews that use it, one-star reviews among them, mean score.

    A word is a letter with all letters and combining marks after it, in lower
    case and composed form. Missing markers hold no words. Each review counts
    once per word, and words are counted within tasks before they are shuffled.
    """
    message = F.col("review_comment_message")
    written = cat["order_reviews"].where(message.isNotNull() & ~message.isin(*MISSING_MARKERS))
    words = F.regexp_extract_all(composed(F.lower(message)), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    used = written.select("review_score", F.explode(F.array_distinct(words)).alias("word"))
    return used.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("review_score") == 1).alias("n_one_star"),
        F.avg("review_score").alias("avg_review_score"),
    )


def order_main_category(cat: Catalog) -> DataFrame:
    """Per order, the raw category with the highest exact price total.

    Ties go to the smallest category name. ``min_by`` over the key (-spend,
    category) is a partial aggregate, so an order with very many items never
    has to be sorted or gathered in one task.
    """
    items = cat["order_items"].select("order_id", "product_id", "price")
    products = cat["products"].select("product_id", "product_category_name").filter(
        F.col("product_category_name").isNotNull()
    )
    spend = (
        items.join(products, "product_id")
        .groupBy("order_id", "product_category_name")
        .agg(F.sum(F.col("price").cast(MONEY)).alias("_spend"))
    )
    return spend.groupBy("order_id").agg(
        F.min_by("product_category_name", F.struct(-F.col("_spend"), F.col("product_category_name"))).alias(
            "product_category_name"
        )
    )


def review_main_category(cat: Catalog) -> DataFrame:
    """One row per review of an order that has a main category."""
    reviews = cat["order_reviews"].select("review_id", "order_id")
    return reviews.join(order_main_category(cat), "order_id").select(
        "review_id", "order_id", "product_category_name"
    )


def review_training_data(cat: Catalog) -> DataFrame:
    """The review feature table: length and score joined to main category on ``review_id`` alone.

    A review id on k rows of each side gives k * k rows, across orders too.
    """
    return (
        review_length(cat)
        .join(review_main_category(cat), "review_id")
        .select("review_id", "length_review", "review_score", "order_id", "product_category_name")
    )


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

_MARKER_LIST = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)

REVIEW_LENGTH_SQL = f"""
SELECT review_id,
  CAST(CASE WHEN review_comment_message IS NULL OR review_comment_message IN ({_MARKER_LIST}) THEN 0
            ELSE length(review_comment_message) END AS INTEGER) AS length_review,
  review_score
FROM order_reviews
"""

REVIEW_MAIN_CATEGORY_SQL = """
WITH spend AS (
  SELECT i.order_id, p.product_category_name, sum(CAST(i.price AS DECIMAL(18, 2))) AS spend
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL
  GROUP BY i.order_id, p.product_category_name
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY spend DESC, product_category_name COLLATE "binary" ASC) AS rn
  FROM spend
)
SELECT r.review_id, r.order_id, k.product_category_name
FROM order_reviews r JOIN ranked k ON k.order_id = r.order_id AND k.rn = 1
"""

REVIEW_TRAINING_DATA_SQL = f"""
SELECT l.review_id, l.length_review, l.review_score, m.order_id, m.product_category_name
FROM ({REVIEW_LENGTH_SQL}) l JOIN ({REVIEW_MAIN_CATEGORY_SQL}) m ON m.review_id = l.review_id
"""
