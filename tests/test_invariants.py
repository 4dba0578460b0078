"""Laws that tie queries together, and plan properties every relational job must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows_equal, spark_rows
from emporium.operators import  metrics, orders, reviews, sellers
from emporium.sources.catalog import Catalog


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_totals_agree_across_the_three_shapes(cat001):
    sparse = _total(metrics.monthly_revenue(cat001), "payment_value")
    filled = _total(metrics.monthly_revenue_filled(cat001), "payment_value")
    pivot = metrics.revenue_pivot(cat001)
    wide = sum(v for r in pivot.collect() for k, v in r.asDict().items() if k != "month_delivery" and v is not None)
    assert sparse == pytest.approx(filled, rel=1e-12)
    assert sparse == pytest.approx(wide, rel=1e-12)


def test_order_rows_sum_to_the_joined_rows(cat001):
    assert _total(metrics.monthly_order_rows(cat001), "n") == metrics.delivered_payment_rows(cat001).count()


def test_histogram_counts_sum_to_non_null_values(cat001):
    hist = metrics.numeric_histogram(cat001)
    assert _total(hist.filter("column_name = 'price'"), "n") == cat001["order_items"].filter("price IS NOT NULL").count()
    assert _total(hist.filter("column_name = 'review_score'"), "n") == cat001["order_reviews"].filter("review_score IS NOT NULL").count()


def test_value_counts_sum_to_non_null_counts(cat001):
    freq = metrics.value_frequencies(cat001)
    assert _total(freq.filter("column_name = 'order_status'"), "n") == cat001["shop_orders"].count()


def test_delay_days_sum_to_the_wait_time_rows(cat001):
    assert _total(metrics.delay_days_distribution(cat001), "n") == orders.order_wait_time(cat001).count()


def test_repartitioning_changes_no_relational_result(spark, cat001):
    shuffled = Catalog({name: df.repartition(7) for name, df in cat001.items()})
    for build in (orders.order_training_data, sellers.seller_training_data, reviews.review_training_data, metrics.monthly_metrics_report):
        assert rows_equal(spark_rows(build(shuffled)), spark_rows(build(cat001))) is None, build.__name__

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def test_filters_and_columns_reach_the_scan(cat001):
    plan = orders.order_wait_time(cat001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan
    plan = metrics.value_frequencies(cat001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<review_score:int>" in plan


def test_revenue_pivot_cells_equal_monthly_revenue(cat001):
    revenue = {(r["year_delivery"], r["month_delivery"]): r["payment_value"] for r in metrics.monthly_revenue(cat001).collect()}
    pivot = metrics.revenue_pivot(cat001).collect()
    cells = {}
    for row in pivot:
        for key, value in row.asDict().items():
            if key != "month_delivery" and value is not None:
                cells[(int(key), row["month_delivery"])] = value
    assert cells == revenue
    assert [r["month_delivery"] for r in pivot] == sorted(r["month_delivery"] for r in pivot)
