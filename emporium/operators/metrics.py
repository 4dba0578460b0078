"""Value distributions, histograms and monthly business metrics.

Monthly series come in two shapes. Sparse ones have a row only for months
with data. Calendar ones have a row for every month from the first to the
last, labelled by the month's last day. The calendar is generated from a
one-row min/max aggregate with ``explode(sequence(...))``, so it is as long as
the span of months, never as long as the data, and it joins the monthly
aggregates on ``month_end``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import days, money_sum
from emporium.operators.matching import delivered_orders
from emporium.operators.orders import (
    COMPLETE_DELIVERED_SQL,
    ORDER_WAIT_TIME_SQL,
    complete_delivered_orders,
    order_wait_time,
    with_wait_times,
)
from emporium.sources.catalog import Catalog

HISTOGRAM_BINS = 10


# Frequencies and histograms


def value_counts(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """``column_name, value, n`` for one column: exact counts of its non-NULL values as text."""
    return (
        df.select(F.col(column).cast("string").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(label or column).alias("column_name"), "value", "n")
    )


def value_frequencies(cat: Catalog) -> DataFrame:
    """Exact value counts of review score, order status, shopper state and seller state."""
    parts = [
        value_counts(cat["order_reviews"], "review_score"),
        value_counts(cat["shop_orders"], "order_status"),
        value_counts(cat["shoppers"], "customer_state"),
        value_counts(cat["sellers"], "seller_state"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_histogram_of(values: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram per ``column_name`` of a (``column_name``, ``v``) table.

    Bins split [min, max] evenly (a constant column spans +-0.5); each holds
    [lower, upper) and the last also holds the maximum. Empty bins appear with
    n = 0. The per-column bounds are one row per column, so joining them back
    is a broadcast of a table whose size is the number of columns.
    """
    values = values.filter(F.col("v").isNotNull())
    stats = values.groupBy("column_name").agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
    same = F.col("_min") == F.col("_max")
    stats = stats.select(
        "column_name",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    bin_of = F.least(
        F.lit(bins), (F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))).cast("int")
    )
    counts = (
        values.join(F.broadcast(stats), "column_name")
        .select("column_name", bin_of.alias("bin"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select("column_name", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
            (F.col("_lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def numeric_histogram(cat: Catalog, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Ten equal-width bins of item price and of review score."""
    values = (
        cat["order_items"]
        .select(F.lit("price").alias("column_name"), F.col("price").cast("double").alias("v"))
        .unionByName(
            cat["order_reviews"].select(
                F.lit("review_score").alias("column_name"), F.col("review_score").cast("double").alias("v")
            )
        )
    )
    return numeric_histogram_of(values, bins)


# Calendars


def month_calendar(months: DataFrame, column: str = "month_end") -> DataFrame:
    """Every month end from the earliest to the latest of ``months[column]``, none skipped."""
    bounds = months.agg(F.min(column).alias("_first"), F.max(column).alias("_last"))
    return bounds.filter(F.col("_first").isNotNull()).select(
        F.explode(
            F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("_start")
    ).select(F.last_day("_start").alias("month_end"))


def _month_end(ts: str) -> Column:
    return F.last_day(F.col(ts).cast("date"))


# Delivery-month revenue


def delivered_payment_rows(cat: Catalog) -> DataFrame:
    """Delivered orders left-joined to their payments, with a delivery date.

    An order with two payments gives two rows, an unpaid one a row with NULL
    payment; repeated rows multiply.
    """
    orders = delivered_orders(cat["shop_orders"]).select("order_id", "order_delivered_customer_date")
    payments = cat["order_payments"].select("order_id", "payment_value")
    return orders.join(payments, "order_id", "left").filter(F.col("order_delivered_customer_date").isNotNull())


def monthly_revenue(cat: Catalog) -> DataFrame:
    """Payment total per (year, month) of delivery; months without rows are absent."""
    rows = delivered_payment_rows(cat)
    ts = F.col("order_delivered_customer_date")
    return rows.groupBy(F.year(ts).alias("year_delivery"), F.month(ts).alias("month_delivery")).agg(
        money_sum("payment_value").alias("payment_value")
    )


def revenue_pivot(cat: Catalog) -> DataFrame:
    """One row per calendar month (1-12), one column per delivery year; absent cells are NULL.

    The year columns are the distinct delivery years. They are collected from
    the delivered orders alone, so payments are joined once.
    """
    year = F.year("order_delivered_customer_date").alias("year")
    years = delivered_orders(cat["shop_orders"]).select(year).where("year IS NOT NULL").distinct().collect()
    return (
        monthly_revenue(cat)
        .groupBy("month_delivery")
        .pivot("year_delivery", sorted(row.year for row in years))
        .agg(F.first("payment_value"))
        .orderBy("month_delivery")
    )


def _delivery_month_stats(cat: Catalog) -> DataFrame:
    return (
        delivered_payment_rows(cat)
        .groupBy(_month_end("order_delivered_customer_date").alias("month_end"))
        .agg(F.count(F.lit(1)).alias("n"), money_sum("payment_value").alias("payment_value"))
    )


def monthly_order_rows(cat: Catalog) -> DataFrame:
    """Order-payment rows per delivery month over a gap-free calendar (0 when empty)."""
    stats = _delivery_month_stats(cat)
    return (
        month_calendar(stats)
        .join(stats, "month_end", "left")
        .select("month_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def monthly_revenue_filled(cat: Catalog) -> DataFrame:
    """Payment total per delivery month over a gap-free calendar (0 when empty)."""
    stats = _delivery_month_stats(cat)
    return (
        month_calendar(stats)
        .join(stats, "month_end", "left")
        .select("month_end", F.coalesce("payment_value", F.lit(0.0)).alias("payment_value"))
    )


def _review_month_stats(cat: Catalog) -> DataFrame:
    return cat["order_reviews"].groupBy(_month_end("review_creation_date").alias("month_end")).agg(
        F.avg("review_score").alias("review_score")
    )


def monthly_review_score(cat: Catalog) -> DataFrame:
    """Mean review score per creation month over a gap-free calendar (NULL when none)."""
    stats = _review_month_stats(cat)
    return month_calendar(stats).join(stats, "month_end", "left").select("month_end", "review_score")


def _purchase_month_stats(cat: Catalog) -> DataFrame:
    return cat["shop_orders"].groupBy(_month_end("order_purchase_timestamp").alias("month_end")).agg(
        F.count_distinct("order_id").alias("n")
    )


def monthly_orders_purchased(cat: Catalog) -> DataFrame:
    """Distinct orders per purchase month over a gap-free calendar, any status."""
    stats = _purchase_month_stats(cat)
    return (
        month_calendar(stats)
        .join(stats, "month_end", "left")
        .select("month_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def monthly_metrics_report(cat: Catalog) -> DataFrame:
    """Order-payment rows, revenue, mean review score and purchases per month.

    One calendar spans the months of all four measures; a measure without rows in
    a month is filled as its own series is (0, 0, NULL, 0). Measures are stacked,
    and the calendar looks its months up among them, so each is computed once.
    """
    missing = {"n": "bigint", "payment_value": "double", "review_score": "double", "purchased": "bigint"}

    def stacked(stats: DataFrame) -> DataFrame:
        columns = [F.col(c) if c in stats.columns else F.lit(None).cast(t).alias(c) for c, t in missing.items()]
        return stats.where("month_end IS NOT NULL").select("month_end", *columns)

    months = (
        stacked(_delivery_month_stats(cat))
        .unionByName(stacked(_review_month_stats(cat)))
        .unionByName(stacked(_purchase_month_stats(cat).withColumnRenamed("n", "purchased")))
        .groupBy("month_end")
        .agg(*[F.max(c).alias(c) for c in missing])
    )
    # One row holds all months with data: no more than a calendar.
    known = months.agg(
        F.min("month_end").alias("_first"),
        F.max("month_end").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("month_end", F.struct(*missing)))).alias("_known"),
    )
    calendar = F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH"))
    found = known.where("_first IS NOT NULL").select("_known", F.explode(calendar).alias("_start"))
    found = found.select(F.last_day("_start").alias("month_end"), F.try_element_at("_known", F.last_day("_start")).alias("_m"))
    return found.select(
        "month_end",
        F.coalesce("_m.n", F.lit(0)).cast("bigint").alias("n_order_rows"),
        F.coalesce("_m.payment_value", F.lit(0.0)).alias("revenue"),
        F.col("_m.review_score").alias("avg_review_score"),
        F.coalesce("_m.purchased", F.lit(0)).cast("bigint").alias("n_orders_purchased"),
    )


# Wait and delay distributions


def wait_days_distribution(cat: Catalog) -> DataFrame:
    """Order rows per whole day waited (rounded down), any status."""
    wait = F.floor(days("order_purchase_timestamp", "order_delivered_customer_date")).cast("bigint")
    return (
        cat["shop_orders"]
        .select(wait.alias("wait_days"))
        .filter(F.col("wait_days").isNotNull())
        .groupBy("wait_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def delay_days_distribution(cat: Catalog) -> DataFrame:
    """Complete delivered order rows per whole day late (0 when on time)."""
    return (
        order_wait_time(cat)
        .select(F.floor("delay_vs_expected").cast("bigint").alias("delay_days"))
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_shipping_delay(cat: Catalog) -> DataFrame:
    """Rows, mean wait and mean lateness of complete delivered orders per delivery month."""
    rows = with_wait_times(complete_delivered_orders(cat["shop_orders"]))
    return rows.groupBy(_month_end("order_delivered_customer_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("wait_time").alias("avg_wait_time"),
        F.avg("delay_vs_expected").alias("avg_delay_vs_expected"),
    )


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

VALUE_FREQUENCIES_SQL = """
SELECT 'review_score' AS column_name, CAST(review_score AS VARCHAR) AS value, count(*) AS n
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY review_score
UNION ALL
SELECT 'order_status', order_status, count(*) FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
UNION ALL
SELECT 'customer_state', customer_state, count(*) FROM shoppers WHERE customer_state IS NOT NULL GROUP BY customer_state
UNION ALL
SELECT 'seller_state', seller_state, count(*) FROM sellers WHERE seller_state IS NOT NULL GROUP BY seller_state
"""

NUMERIC_HISTOGRAM_SQL = """
WITH v AS (
  SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM order_items WHERE price IS NOT NULL
  UNION ALL
  SELECT 'review_score', CAST(review_score AS DOUBLE) FROM order_reviews WHERE review_score IS NOT NULL
),
s AS (
  SELECT column_name,
    CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
    CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v GROUP BY column_name
),
c AS (
  SELECT v.column_name, least(10, 1 + CAST(floor(10 * (v.v - s.lo) / (s.hi - s.lo)) AS INTEGER)) AS bin, count(*) AS n
  FROM v JOIN s ON s.column_name = v.column_name GROUP BY 1, 2
),
g AS (SELECT s.*, b.bin FROM s, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) b)
SELECT g.column_name, g.bin,
  g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10.0) AS lower,
  g.lo + g.bin * ((g.hi - g.lo) / 10.0) AS upper,
  coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.column_name = g.column_name AND c.bin = g.bin
"""

_DELIVERED_PAYMENTS = """
SELECT o.order_id, o.order_delivered_customer_date AS d, p.payment_value
FROM shop_orders o LEFT JOIN order_payments p ON p.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year_delivery, CAST(month(d) AS INTEGER) AS month_delivery,
  CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18, 2))), 0) AS DOUBLE) AS payment_value
FROM ({_DELIVERED_PAYMENTS}) x GROUP BY 1, 2
"""


def _calendar_sql(months: str) -> str:
    return f"""
SELECT last_day(CAST(gs AS DATE)) AS month_end
FROM (SELECT min(month_end) AS a, max(month_end) AS b FROM ({months}) m) bounds,
  generate_series(CAST(date_trunc('month', a) AS TIMESTAMP), CAST(date_trunc('month', b) AS TIMESTAMP), INTERVAL 1 MONTH) t(gs)
"""


_DELIVERY_MONTHS = f"""
SELECT last_day(CAST(d AS DATE)) AS month_end, count(*) AS n,
  CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18, 2))), 0) AS DOUBLE) AS payment_value
FROM ({_DELIVERED_PAYMENTS}) x GROUP BY 1
"""

_REVIEW_MONTHS = """
SELECT last_day(CAST(review_creation_date AS DATE)) AS month_end, avg(review_score) AS review_score
FROM order_reviews GROUP BY 1
"""

_PURCHASE_MONTHS = """
SELECT last_day(CAST(order_purchase_timestamp AS DATE)) AS month_end, count(DISTINCT order_id) AS n
FROM shop_orders GROUP BY 1
"""

MONTHLY_ORDER_ROWS_SQL = f"""
SELECT c.month_end, coalesce(s.n, 0) AS n
FROM ({_calendar_sql(_DELIVERY_MONTHS)}) c LEFT JOIN ({_DELIVERY_MONTHS}) s ON s.month_end = c.month_end
"""

MONTHLY_REVENUE_FILLED_SQL = f"""
SELECT c.month_end, coalesce(s.payment_value, 0.0) AS payment_value
FROM ({_calendar_sql(_DELIVERY_MONTHS)}) c LEFT JOIN ({_DELIVERY_MONTHS}) s ON s.month_end = c.month_end
"""

MONTHLY_REVIEW_SCORE_SQL = f"""
SELECT c.month_end, s.review_score
FROM ({_calendar_sql(_REVIEW_MONTHS)}) c LEFT JOIN ({_REVIEW_MONTHS}) s ON s.month_end = c.month_end
"""

MONTHLY_ORDERS_PURCHASED_SQL = f"""
SELECT c.month_end, coalesce(s.n, 0) AS n
FROM ({_calendar_sql(_PURCHASE_MONTHS)}) c LEFT JOIN ({_PURCHASE_MONTHS}) s ON s.month_end = c.month_end
"""

_ALL_MONTHS = f"""
SELECT month_end FROM ({_DELIVERY_MONTHS}) a UNION ALL SELECT month_end FROM ({_REVIEW_MONTHS}) b
UNION ALL SELECT month_end FROM ({_PURCHASE_MONTHS}) c
"""

MONTHLY_METRICS_REPORT_SQL = f"""
SELECT c.month_end, coalesce(d.n, 0) AS n_order_rows, coalesce(d.payment_value, 0.0) AS revenue,
  r.review_score AS avg_review_score, coalesce(p.n, 0) AS n_orders_purchased
FROM ({_calendar_sql(_ALL_MONTHS)}) c
LEFT JOIN ({_DELIVERY_MONTHS}) d ON d.month_end = c.month_end
LEFT JOIN ({_REVIEW_MONTHS}) r ON r.month_end = c.month_end
LEFT JOIN ({_PURCHASE_MONTHS}) p ON p.month_end = c.month_end
"""

WAIT_DAYS_DISTRIBUTION_SQL = """
SELECT CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6) AS BIGINT)
    AS wait_days, count(*) AS n
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

DELAY_DAYS_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(delay_vs_expected) AS BIGINT) AS delay_days, count(*) AS n
FROM ({ORDER_WAIT_TIME_SQL}) w GROUP BY 1
"""

MONTHLY_SHIPPING_DELAY_SQL = f"""
SELECT last_day(CAST(o.order_delivered_customer_date AS DATE)) AS month_end, count(*) AS n_orders,
  avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400e6) AS avg_wait_time,
  avg(CASE WHEN date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) > 0
           THEN date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400e6
           ELSE 0.0 END) AS avg_delay_vs_expected
FROM ({COMPLETE_DELIVERED_SQL}) o GROUP BY 1
"""
