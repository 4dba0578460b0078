"""Payments against costs, and customers' value by the month they joined, worked out by hand."""

from __future__ import annotations

from datetime import date

from builders import catalog, item, order, shopper
from pyspark.sql import functions as F

from emporium.operators import payments
from emporium.plans import jobs, storage


def _payment(order_id, place, value):
    return {"order_id": order_id, "payment_sequential": place, "payment_type": "voucher", "payment_installments": 1, "payment_value": value}


def test_every_order_is_reconciled_to_the_cent(spark):
    cat = catalog(
        spark,
        shop_orders=[order("even"), order("even"), order("short", status="canceled"), order("bare")],
        order_items=[item("even", 1, price=0.1, freight=0.2), item("even", 1, price=0.1, freight=0.2), item("short", 1, price=9.99), item("lost", 1)],
        order_payments=[_payment("even", 1, 0.1), _payment("even", 2, 0.2), _payment("even", 2, 0.2), _payment("short", 1, 10.0), _payment("paid", 1, 5.0)],
    )
    assert sorted(map(tuple, payments.payment_reconciliation(cat).collect())) == [
        ("bare", "delivered", 0, 0, 0.0, 0.0, 0.0),
        ("even", "delivered", 1, 2, 0.3, 0.3, 0.0),
        ("lost", None, 1, 0, 11.0, 0.0, -11.0),
        ("paid", None, 0, 1, 0.0, 5.0, 5.0),
        ("short", "canceled", 1, 1, 10.99, 10.0, -0.99),
    ]


def test_customers_value_since_they_joined(spark):
    def bought(key, customer, day, **more):
        return order(key, customer, order_purchase_timestamp=f"{day} 10:00:00", **more)

    cat = catalog(
        spark,
        shop_orders=[
            bought("o1", "a1", "2022-01-05"), bought("o1", "a1", "2022-01-05"), bought("o2", "a2", "2022-03-31"),
            bought("o3", "b", "2022-01-31"), bought("o4", "c", "2022-02-01"), bought("o5", "b", "2022-09-01", status="canceled"),
            bought("o6", "nobody", "2022-10-01"),
        ],
        shoppers=[shopper("a1", unique_id="a"), shopper("a2", unique_id="a"), shopper("b"), shopper("c")],
        order_payments=[_payment("o1", 1, 10.0), _payment("o1", 1, 10.0), _payment("o2", 1, 5.0), _payment("o3", 1, 1.0)],
    )
    january, february = date(2022, 1, 31), date(2022, 2, 28)
    assert sorted(map(tuple, payments.customer_lifetime_value(cat).collect())) == [
        (january, 0, 2, 2, 11.0, 5.5), (january, 1, 2, 0, 0.0, 5.5), (january, 2, 2, 1, 5.0, 8.0),
        (february, 0, 1, 1, 0.0, 0.0), (february, 1, 1, 0, 0.0, 0.0),
    ]


def test_totals_of_the_marketplace(spark, sf001, cat001):
    found = jobs.payment_reconciliation(spark, sf001)
    paid = cat001["order_payments"].dropDuplicates(["order_id", "payment_sequential"]).agg(F.sum("payment_value")).first()[0]
    totals = found.agg(F.sum("paid_total"), F.count_if(F.col("difference") != 0), F.count_distinct("order_id"), F.count("*")).first()
    assert abs(totals[0] - paid) < 0.01 and totals[2] == totals[3]
    assert storage.read_snapshot(spark, storage.tables_root(spark), "unbalanced_orders").count() == totals[1]
    cohorts = jobs.customer_lifetime_value(spark, sf001)
    assert cohorts.where("months_since = 0 AND n_active != n_persons").count() == 0
    persons = jobs.customer_training_data(spark, sf001).count()
    assert cohorts.where("months_since = 0").agg(F.sum("n_persons")).first()[0] == persons
