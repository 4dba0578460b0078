"""Structured Streaming: the order wait-time table, two monthly metrics, and alerts of unhappy reviews.

Each job reads a folder of Parquet files as they arrive, with a declared
schema, and records its progress in a checkpoint folder; restarting with the
same checkpoint resumes where it stopped, so no row is lost or counted twice.

* The wait-time stream is stateless: each arriving order row either yields a
  row or not, appended through Spark's file sink, whose commit log makes the
  output exactly-once.
* The two monthly streams keep one running aggregate per month in Spark's
  state store. There is no watermark on purpose: a row that arrives after
  later months were seen still counts in its own month. The state has one
  entry per calendar month, so it stays small however long the stream runs.
  Each micro-batch writes the complete current totals as a new committed
  snapshot; a batch replayed after a failure writes the same totals again.

* The review alerts join two streams. Both sides are kept in state without a time
  limit, as items may arrive long after a review or before it. State grows with
  the orders; on large shops, let Spark keep it in RocksDB
  (``spark.sql.streaming.stateStore.providerClass``).

All of them use the ``availableNow`` trigger by default: process what has
arrived, then stop. Scheduling that periodically, or passing another
trigger, keeps the tables current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.expressions import money_sum
from emporium.operators.matching import delivered_orders
from emporium.operators.orders import complete_delivered_orders, with_wait_times
from emporium.plans import storage
from emporium.sources.schemas import ORDER_ITEMS, ORDER_REVIEWS, SHOP_ORDERS


def _source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def delivered_orders_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the wait-time row of every arriving complete delivered order row to ``output_dir``."""
    orders = _source(spark, source_dir, SHOP_ORDERS, max_files_per_trigger)
    rows = with_wait_times(complete_delivered_orders(orders)).select(
        "order_id", "wait_time", "expected_wait_time", "delay_vs_expected"
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger).start()


def read_appended(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows committed so far by an append stream (the sink's log decides which files count)."""
    return spark.read.parquet(output_dir)


def _snapshot_sink(output_root: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        storage.write_snapshot(batch, output_root, name)

    return write


def monthly_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    payments: DataFrame,
    output_root: str,
    checkpoint_dir: str,
    *,
    name: str = "monthly_revenue_stream",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running payment totals per delivery (year, month) as delivered order rows arrive.

    Each arriving order row is joined to the static payments table exactly as
    the batch metric does: every payment row counts, an unpaid order counts
    with no payment.
    """
    orders = _source(spark, source_dir, SHOP_ORDERS, max_files_per_trigger)
    rows = (
        delivered_orders(orders)
        .select("order_id", "order_delivered_customer_date")
        .join(payments.select("order_id", "payment_value"), "order_id", "left")
        .filter(F.col("order_delivered_customer_date").isNotNull())
    )
    ts = F.col("order_delivered_customer_date")
    totals = rows.groupBy(F.year(ts).alias("year_delivery"), F.month(ts).alias("month_delivery")).agg(
        money_sum("payment_value").alias("payment_value")
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_sink(output_root, name))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger).start()


def review_score_monthly_stream(
    spark: SparkSession,
    source_dir: str,
    output_root: str,
    checkpoint_dir: str,
    *,
    name: str = "review_score_monthly_stream",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running count and mean of review scores per creation month as reviews arrive."""
    reviews = _source(spark, source_dir, ORDER_REVIEWS, max_files_per_trigger)
    month_end = F.last_day(F.col("review_creation_date").cast("date"))
    totals = reviews.groupBy(month_end.alias("month_end")).agg(
        F.count("review_score").alias("n_reviews"), F.avg("review_score").alias("review_score")
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_sink(output_root, name))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger).start()


def read_totals(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """The latest committed totals of a monthly stream."""
    return storage.read_snapshot(spark, output_root, name)


def unhappy_review_alerts_stream(
    spark: SparkSession,
    reviews_dir: str,
    items_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one alert per one-star review and seller of its order, once both the review and an item have arrived.

    Repeated reviews and items, in one batch or in different ones, never give a second alert.
    """
    reviews = (
        _source(spark, reviews_dir, ORDER_REVIEWS, max_files_per_trigger)
        .where("review_score = 1")
        .select("review_id", "order_id", "review_creation_date", "review_comment_message")
        .dropDuplicates(["review_id", "order_id"])
    )
    sellers = _source(spark, items_dir, ORDER_ITEMS, max_files_per_trigger).select("order_id", "seller_id")
    alerts = reviews.join(sellers.dropDuplicates(["order_id", "seller_id"]), "order_id").select(
        "review_id", "order_id", "seller_id", "review_creation_date", "review_comment_message"
    )
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, trigger).start()


UNHAPPY_REVIEW_ALERTS_SQL = """
SELECT DISTINCT r.review_id, r.order_id, i.seller_id, r.review_creation_date, r.review_comment_message
FROM order_reviews r JOIN order_items i ON i.order_id = r.order_id
WHERE r.review_score = 1
"""
