"""Histograms, monthly calendars and distributions on hand-worked cases."""

from __future__ import annotations

from datetime import date

import pytest

from builders import catalog, item, order, review
from emporium.operators import metrics


def test_histogram_bins_include_empty_ones_and_the_maximum(spark):
    values = spark.createDataFrame([("v", float(x)) for x in range(1, 6)], "column_name string, v double")
    rows = metrics.numeric_histogram_of(values).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 0, 1, 0, 0, 1, 0, 1, 0, 1]
    assert rows[0]["lower"] == 1.0 and rows[-1]["upper"] == pytest.approx(5.0)


def test_histogram_of_a_constant_column_spans_half_a_unit(spark):
    values = spark.createDataFrame([("v", 3.0), ("v", 3.0)], "column_name string, v double")
    rows = metrics.numeric_histogram_of(values).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == pytest.approx(3.5)
    assert sum(r["n"] for r in rows) == 2


def _payments_catalog(spark):
    return catalog(
        spark,
        shop_orders=[
            order("jan", order_delivered_customer_date="2022-01-20 00:00:00"),
            order("mar", order_delivered_customer_date="2022-03-03 00:00:00"),
        ],
        order_payments=[
            {"order_id": "jan", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1, "payment_value": 10.0},
            {"order_id": "jan", "payment_sequential": 2, "payment_type": "voucher", "payment_installments": 1, "payment_value": 5.0},
        ],
    )


def test_monthly_revenue_and_gap_free_calendars(spark):
    cat = _payments_catalog(spark)
    revenue = {(r["year_delivery"], r["month_delivery"]): r["payment_value"] for r in metrics.monthly_revenue(cat).collect()}
    assert revenue == {(2022, 1): 15.0, (2022, 3): 0.0}
    rows = [tuple(r) for r in metrics.monthly_order_rows(cat).orderBy("month_end").collect()]
    assert rows == [(date(2022, 1, 31), 2), (date(2022, 2, 28), 0), (date(2022, 3, 31), 1)]
    filled = [r["payment_value"] for r in metrics.monthly_revenue_filled(cat).orderBy("month_end").collect()]
    assert filled == [15.0, 0.0, 0.0]


def test_monthly_review_score_leaves_empty_months_null(spark):
    cat = catalog(
        spark,
        order_reviews=[
            review("a", "o", 5, created="2022-01-02 00:00:00"),
            review("b", "o", 3, created="2022-01-20 00:00:00"),
            review("c", "o", 1, created="2022-03-02 00:00:00"),
        ],
    )
    got = [r["review_score"] for r in metrics.monthly_review_score(cat).orderBy("month_end").collect()]
    assert got == [4.0, None, 1.0]


def test_wait_days_round_down_also_when_negative(spark):
    cat = catalog(
        spark,
        shop_orders=[
            order("a", order_purchase_timestamp="2022-01-01 00:00:00", order_delivered_customer_date="2022-01-02 12:00:00"),
            order("b", status="canceled", order_purchase_timestamp="2022-01-01 12:00:00", order_delivered_customer_date="2022-01-01 00:00:00"),
        ],
    )
    got = sorted((r["wait_days"], r["n"]) for r in metrics.wait_days_distribution(cat).collect())
    assert got == [(-1, 1), (1, 1)]


def test_report_calendar_spans_every_measure(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o", order_purchase_timestamp="2021-11-15 00:00:00", order_delivered_customer_date="2022-01-05 00:00:00")],
        order_reviews=[review("r", "o", 4, created="2022-02-01 00:00:00")],
    )
    rows = metrics.monthly_metrics_report(cat).orderBy("month_end").collect()
    assert [r["month_end"] for r in rows] == [date(2021, 11, 30), date(2021, 12, 31), date(2022, 1, 31), date(2022, 2, 28)]
    assert [r["n_orders_purchased"] for r in rows] == [1, 0, 0, 0]
    assert [r["n_order_rows"] for r in rows] == [0, 0, 1, 0]
    assert [r["avg_review_score"] for r in rows] == [None, None, None, 4.0]


def test_value_frequencies_compare_text_exactly(spark):
    cat = catalog(spark, shop_orders=[order("a"), order("b", status="Delivered"), order("c", status="delivered ")])
    got = {r["value"]: r["n"] for r in metrics.value_frequencies(cat).filter("column_name = 'order_status'").collect()}
    assert got == {"delivered": 1, "Delivered": 1, "delivered ": 1}


def test_items_unused_by_revenue(spark):
    cat = catalog(spark, order_items=[item("o", 1)])
    assert metrics.monthly_revenue(cat).count() == 0
