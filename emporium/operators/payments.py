"""What orders cost, what was paid for them, and what customers have paid since they came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import MONEY
from emporium.operators.customers import orders_of_persons
from emporium.operators.matching import delivered_orders
from emporium.sources.catalog import Catalog


def _amount(column: str) -> Column:
    return F.coalesce(F.col(column).cast(MONEY), F.lit(0).cast(MONEY))


def paid_per_order(cat: Catalog) -> DataFrame:
    """``order_id``, ``n_payments`` and exact ``paid``; repeated payment rows count once."""
    once = cat["order_payments"].groupBy("order_id", "payment_sequential").agg(F.max(_amount("payment_value")).alias("paid"))
    return once.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"), F.sum("paid").alias("paid"))


def payment_reconciliation(cat: Catalog) -> DataFrame:
    """Cost and payments of every order named in orders, items or payments, and the difference, exact to the cent.

    Repeated rows count once. The three tables are reduced to one row per order
    and stacked, so they meet in a single shuffle and no order is lost.
    """
    items = cat["order_items"].groupBy("order_id", "order_item_id").agg(F.max(_amount("price") + _amount("freight_value")).alias("cost"))
    cost = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("cost").alias("cost"))
    status = cat["shop_orders"].select("order_id", "order_status")
    stacked = status.unionByName(cost, allowMissingColumns=True).unionByName(paid_per_order(cat), allowMissingColumns=True)

    def total(column: str) -> Column:
        return F.coalesce(F.max(column), F.lit(0))

    sums = stacked.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        total("n_items").alias("n_items"),
        total("n_payments").alias("n_payments"),
        total("cost").alias("_cost"),
        total("paid").alias("_paid"),
    )
    return sums.select(
        "order_id",
        "order_status",
        "n_items",
        "n_payments",
        F.col("_cost").cast("double").alias("item_total"),
        F.col("_paid").cast("double").alias("paid_total"),
        (F.col("_paid") - F.col("_cost")).cast("double").alias("difference"),
    )


def customer_lifetime_value(cat: Catalog) -> DataFrame:
    """Per joining month and month since: persons who joined, those who bought, their payments, and the running sum per person.

    Delivered orders of known shoppers count, by month of purchase. Months without
    purchases have a row up to the latest month of all orders.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    orders = (
        orders_of_persons(delivered_orders(cat["shop_orders"]), cat["shoppers"])
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min(month).alias("_month"))
        .join(paid_per_order(cat), "order_id", "left")
    )
    # A person's orders become one row per month before the person's first month is looked up among them.
    monthly = orders.groupBy("customer_unique_id", "_month").agg(F.sum("paid").alias("paid"))
    joined = monthly.groupBy("customer_unique_id").agg(
        F.min("_month").alias("_joined"), F.collect_list(F.struct("_month", "paid")).alias("_months")
    )
    active = (
        joined.select("_joined", F.inline("_months"))
        .groupBy("_joined", "_month")
        .agg(F.count(F.lit(1)).alias("n_active"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))
    )
    # From here on there is at most one row per pair of calendar months.
    cohorts = active.groupBy("_joined").agg(
        F.max(F.when(F.col("_month") == F.col("_joined"), F.col("n_active"))).alias("n_persons"),
        F.map_from_entries(F.collect_list(F.struct("_month", F.struct("n_active", "paid")))).alias("_known"),
        F.max("_month").alias("_last"),
    )
    last = cohorts.agg(F.max("_last").alias("_end"))
    months = F.sequence("_joined", "_end", F.expr("INTERVAL 1 MONTH"))
    rows = cohorts.join(F.broadcast(last)).select("_joined", "n_persons", "_known", F.posexplode(months).alias("_since", "_month"))
    rows = rows.withColumn("_m", F.try_element_at("_known", F.col("_month")))
    paid = F.coalesce("_m.paid", F.lit(0))
    until = Window.partitionBy("_joined").orderBy("_since")
    return rows.select(
        F.last_day("_joined").alias("cohort_month_end"),
        F.col("_since").alias("months_since"),
        "n_persons",
        F.coalesce("_m.n_active", F.lit(0)).alias("n_active"),
        paid.cast("double").alias("payment_value"),
        (F.sum(paid).over(until).cast("double") / F.col("n_persons")).alias("value_per_person"),
    )
