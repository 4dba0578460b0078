"""Small tables worked out by hand, with the expected values written out."""

from __future__ import annotations

from datetime import date

import pytest
from builders import catalog, item, order, point, product, review, seller, shopper
from emporium.operators import geo, metrics, orders, profiling, sellers


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sellers_of_an_order_count_once(spark):
    items = [item("o1", 1, seller_id="a"), item("o1", 2, seller_id="b"), item("o1", 3, seller_id="a"), item("o2", 1, seller_id="a")]
    cat = catalog(spark, order_items=[*items, items[0]])
    assert _rows(orders.order_number_sellers(cat)) == [("o1", 2), ("o2", 1)]


def _shop(spark):
    """Two delivered orders and a canceled one. s2 sells in o1 and o3; s1 is listed twice, once without a city."""
    return catalog(
        spark,
        shop_orders=[
            order("o1", order_delivered_carrier_date="2022-01-03 12:00:00"),
            order("o2", "c2", order_delivered_customer_date="2022-01-09 00:00:00"),
            order("o3", "c2", status="canceled", order_delivered_carrier_date="2022-01-01 00:00:00", order_delivered_customer_date=None),
        ],
        shoppers=[shopper("c1", 1000), shopper("c2", 3000)],
        sellers=[seller("s1", 2000), seller("s1", 2000, city=None), seller("s2", 9999)],
        products=[product("p1", "cat_a", product_weight_g=100.0), product("p2", "cat_b"), product("p3", None)],
        category_names=[{"product_category_name": "cat_a", "product_category_name_english": "Toys"}],
        order_items=[item("o1", 1, "p1", "s1", 10.0), item("o1", 2, "p1", "s2", 20.0), item("o2", 1, "p1", "s1", 5.5), item("o3", 1, "p2", "s2")],
        order_reviews=[review("r1", "o1", 5), review("r2", "o2", 1), review("r3", "o2", 2)],
        geo_points=[point(1, 1000, 0.0, 0.0), point(2, 2000, 0.0, 1.0), point(3, 3000, 0.0, 3.0)],
    )


def test_estimate_repeats_the_promised_wait_per_order_row(spark):
    cat = _shop(spark)
    twice = cat.replace(shop_orders=cat["shop_orders"].union(cat["shop_orders"].where("order_id = 'o1'")))
    # s2 has no place, so o1 keeps the distance of s1 alone: one degree of the equator.
    degree = pytest.approx(111.195, abs=0.001)
    found = orders.order_training_estimate(twice).select(
        "order_id", "wait_time", "review_score", "price", "distance_seller_customer", "estimate_wait_time"
    )
    # Two rows of o1 meet two rows of o1; o2 has two reviews.
    assert _rows(found) == [("o1", 4.0, 5, 30.0, degree, 9.0)] * 4 + [
        ("o2", 8.0, 1, 5.5, pytest.approx(222.39, abs=0.001), 9.0),
        ("o2", 8.0, 2, 5.5, pytest.approx(222.39, abs=0.001), 9.0),
    ]


def test_parties_get_the_point_of_their_zip_prefix(spark):
    assert _rows(geo.geo_locate_parties(_shop(spark))) == [
        ("customer", "c1", 1000, "city", "SP", 0.0, 0.0),
        ("customer", "c2", 3000, "city", "SP", 0.0, 3.0),
        ("seller", "s1", 2000, "town", "RJ", 0.0, 1.0),
        ("seller", "s1", 2000, None, "RJ", 0.0, 1.0),
        ("seller", "s2", 9999, "town", "RJ", None, None),
    ]


def test_signed_delay_per_seller_and_order(spark):
    # Hand-over was due on 2 January: o1 went out 1.5 days late, o2 in time, o3 a day early.
    assert _rows(sellers.seller_order_delay(_shop(spark))) == [
        ("s1", "o1", 1.5, 4.0), ("s1", "o2", 0.0, 8.0), ("s2", "o1", 1.5, 4.0), ("s2", "o3", -1.0, None),
    ]


def test_signed_seller_table(spark):
    # Columns: place, mean signed delay and wait of any status, one-star and five-star shares, mean score, orders, units.
    # Both listings of s1 double its units, and only the complete one keeps a row.
    assert _rows(sellers.seller_training_signed(_shop(spark))) == [
        ("s1", "town", "RJ", 0.75, 6.0, pytest.approx(1 / 3), pytest.approx(1 / 3), pytest.approx(8 / 3), 2, 4),
        ("s2", "town", "RJ", 0.25, 4.0, 0.0, 1.0, 5.0, 1, 1),
    ]


def test_monthly_shipping_delay(spark):
    cat = catalog(
        spark,
        shop_orders=[
            order("o1"),
            order("o2", order_delivered_customer_date="2022-01-12 00:00:00"),
            order("o3", order_delivered_customer_date="2022-03-02 00:00:00"),
            order("o4", status="shipped"),
        ],
    )
    assert _rows(metrics.monthly_shipping_delay(cat)) == [(date(2022, 1, 31), 2, 7.5, 1.0), (date(2022, 3, 31), 1, 60.0, 51.0)]


def test_missing_dates_by_status(spark):
    cat = catalog(
        spark,
        shop_orders=[
            order("o1"), order("o2", order_approved_at=None), order("o3", status="Delivered", order_delivered_customer_date=None),
            order("o4", status="shipped", order_delivered_carrier_date=None, order_delivered_customer_date=None),
        ],
    )
    # Columns: rows, then rows without approval, hand-over, delivery and promise.
    assert _rows(profiling.missing_by_status(cat["shop_orders"])) == [
        ("Delivered", 1, 0, 0, 1, 0), ("delivered", 2, 1, 0, 0, 0), ("shipped", 1, 0, 1, 1, 0),
    ]
