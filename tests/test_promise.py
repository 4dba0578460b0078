"""The delivery promise: quantiles are learned, most orders arrive in time, and odd orders get a promise too."""

from __future__ import annotations

import random

import numpy as np
import pytest
from builders import catalog, order

from emporium.models import promise
from emporium.operators import orders
from emporium.plans import jobs, storage


def _loss(wait, promised):
    return np.where(wait > promised, 0.9 * (wait - promised), 0.1 * (promised - wait)).mean()


def test_nine_in_ten_held_out_orders_arrive_in_time(spark, sf001, cat001):
    found = jobs.delivery_promise(spark, sf001).toPandas()
    waits = orders.order_wait_time(cat001).select("order_id", "wait_time").distinct().toPandas()
    assert found.order_id.is_unique and 0.27 <= len(found) / waits.order_id.nunique() <= 0.33
    assert 0.85 <= (found.wait_time <= found.promised_days).mean() <= 0.95
    trained = waits[~waits.order_id.isin(found.order_id)].wait_time
    assert _loss(found.wait_time, found.promised_days) < _loss(found.wait_time, np.quantile(trained, 0.9))
    shares = storage.read_snapshot(spark, storage.tables_root(spark), "delivery_promise_shares").first()
    assert shares.in_time_share == pytest.approx((found.wait_time <= found.promised_days).mean())
    assert shares.n_orders == len(found) and 0 < shares.shop_in_time_share <= 1


def test_few_orders_without_items_or_places(spark):
    rows = [order(f"o{i}", customer_id=f"c{i}") for i in range(12)]
    found = promise.delivery_promise(catalog(spark, shop_orders=[*rows, rows[0]])).collect()
    assert len(found) == len({r.order_id for r in found}) == 4
    assert all(r.promised_days == r.wait_time == 4.0 for r in found)
    assert promise.delivery_promise(catalog(spark)).count() == 0
