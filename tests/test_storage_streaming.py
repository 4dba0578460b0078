"""Snapshot tables, feature-table reruns, and streams that stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import rows_equal, spark_rows
from emporium.operators import metrics, orders
from emporium.plans import feature_tables, storage
from emporium.streaming import jobs as streams


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="emporium-run-")


def test_snapshot_reader_ignores_uncommitted_versions(spark):
    root = _scratch()
    first = storage.write_snapshot(spark.range(3), root, "t")
    assert storage.read_snapshot(spark, root, "t").count() == 3
    # A stopped write leaves a newer folder without the commit marker.
    os.makedirs(storage.local_path(f"{root}/t/v99999999999999999999-stopped"))
    assert storage.latest_snapshot(spark, root, "t") == first
    storage.write_snapshot(spark.range(5), root, "t")
    assert storage.read_snapshot(spark, root, "t").count() == 5


def test_feature_tables_rerun_replaces_each_table_whole(spark, cat001):
    root = _scratch()
    first = {r["table_name"]: r["n_rows"] for r in feature_tables.build_feature_tables(spark, cat001, root).collect()}
    second = {r["table_name"]: r["n_rows"] for r in feature_tables.build_feature_tables(spark, cat001, root).collect()}
    assert first == second
    assert set(first) == set(feature_tables.FEATURE_TABLES)
    assert storage.read_snapshot(spark, root, "order_features").count() == orders.order_training_data(cat001).count()


def _chunks(df, n=4):
    keyed = df.withColumn("_k", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)))
    # Arrival order unrelated to time: odd chunks first, then even ones.
    order = [*range(1, n, 2), *range(0, n, 2)]
    return [keyed.filter(F.col("_k") == k).drop("_k") for k in order]


def test_wait_time_stream_survives_restarts(spark, cat001):
    base = _scratch()
    source, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    for i, chunk in enumerate(_chunks(cat001["shop_orders"])):
        chunk.write.mode("append").parquet(source)
        if i % 2 == 1:
            streams.delivered_orders_stream(spark, source, out, ckpt, max_files_per_trigger=2).awaitTermination()
    # A restart with nothing new adds nothing.
    streams.delivered_orders_stream(spark, source, out, ckpt).awaitTermination()
    problem = rows_equal(spark_rows(streams.read_appended(spark, out)), spark_rows(orders.order_wait_time(cat001)))
    assert problem is None, problem


def test_monthly_streams_match_batch_after_restarts(spark, cat001):
    base = _scratch()
    src_o, src_r = f"{base}/orders", f"{base}/reviews"
    for i, (co, cr) in enumerate(zip(_chunks(cat001["shop_orders"]), _chunks(cat001["order_reviews"]))):
        co.write.mode("append").parquet(src_o)
        cr.write.mode("append").parquet(src_r)
        if i % 2 == 1:
            streams.monthly_revenue_stream(spark, src_o, cat001["order_payments"], f"{base}/out", f"{base}/ck1").awaitTermination()
            streams.review_score_monthly_stream(spark, src_r, f"{base}/out", f"{base}/ck2").awaitTermination()
    revenue = streams.read_totals(spark, f"{base}/out", "monthly_revenue_stream")
    assert rows_equal(spark_rows(revenue), spark_rows(metrics.monthly_revenue(cat001))) is None
    scores = streams.read_totals(spark, f"{base}/out", "review_score_monthly_stream")
    month_end = F.last_day(F.col("review_creation_date").cast("date"))
    batch = cat001["order_reviews"].groupBy(month_end.alias("month_end")).agg(
        F.count("review_score").alias("n_reviews"), F.avg("review_score").alias("review_score")
    )
    assert rows_equal(spark_rows(scores), spark_rows(batch)) is None


def test_wait_time_stream_stopped_mid_backlog_resumes_exactly(spark, cat001):
    import time

    base = _scratch()
    source, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    for chunk in _chunks(cat001["shop_orders"], n=6):
        chunk.write.mode("append").parquet(source)
    query = streams.delivered_orders_stream(
        spark, source, out, ckpt, max_files_per_trigger=1, trigger={"processingTime": "1 second"}
    )
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    streams.delivered_orders_stream(spark, source, out, ckpt).awaitTermination()
    problem = rows_equal(spark_rows(streams.read_appended(spark, out)), spark_rows(orders.order_wait_time(cat001)))
    assert problem is None, problem
