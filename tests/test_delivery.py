"""Delivery monitoring on hand-worked orders, and text folders whose files disagree."""

from __future__ import annotations

import pytest
from builders import catalog, item, order, seller

from emporium.operators import delivery
from emporium.sources.text import read_text_fields


def test_delivery_during_the_promised_day_is_on_time(spark):
    orders = [
        order("noon", order_delivered_customer_date="2022-01-10 12:00:00"),
        order("next", order_delivered_customer_date="2022-01-11 00:00:00"),
    ]
    cat = catalog(spark, shop_orders=orders, order_items=[item("noon", 1), item("next", 1)], sellers=[seller()])
    (row,) = delivery.seller_monthly_lateness(cat).collect()
    assert (row.n_items, row.share_late_delivery) == (2, 0.5)


def test_files_with_columns_in_another_order_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("city,state\nrio,RJ\n")
    (tmp_path / "b.csv").write_text("state,city\nRJ,rio\n")
    with pytest.raises(Exception, match="header"):
        read_text_fields(spark, str(tmp_path)).collect()
