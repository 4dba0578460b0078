"""Seller, product and review features on hand-worked cases."""

from __future__ import annotations

import pytest

from builders import catalog, item, order, product, review, seller, shopper
from emporium.operators import reviews, sellers


def _delivered(spark, items, **extra):
    tables = dict(
        shop_orders=[order("o1"), order("o2")],
        order_items=items,
        shoppers=[shopper("c1")],
        sellers=[seller("s1")],
        products=[product("p1")],
    )
    tables.update(extra)
    return catalog(spark, **tables)


def test_clamp_applies_to_the_mean_delay_not_each_row(spark):
    # Handed over 3 days early on one item and 1 day late on another.
    cat = _delivered(
        spark,
        [item("o1", 1, limit="2022-01-05 00:00:00"), item("o2", 1, limit="2022-01-01 00:00:00")],
    )
    main = sellers.seller_delay_wait_time(cat).first()
    signed = sellers.seller_delay_signed(cat).first()
    assert main["delay_to_carrier"] == 0.0
    assert signed["delay_to_carrier"] == pytest.approx(-1.0)


def test_no_carrier_dates_gives_zero_or_null(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o1", order_delivered_carrier_date=None)],
        order_items=[item("o1", 1)],
    )
    assert sellers.seller_delay_wait_time(cat).first()["delay_to_carrier"] == 0.0
    assert sellers.seller_delay_signed(cat).first()["delay_to_carrier"] is None


def test_seller_review_shares_count_an_order_once(spark):
    cat = _delivered(
        spark,
        [item("o1", 1), item("o1", 2), item("o1", 3), item("o2", 1)],
        order_reviews=[review("r1", "o1", 5), review("r2", "o2", 1)],
    )
    row = sellers.seller_review_score(cat).first()
    assert (row["share_one_stars"], row["share_of_five_stars"], row["avg_review_score"]) == (0.5, 0.5, 3.0)


def test_repeated_seller_counts_units_twice_but_the_order_once(spark):
    cat = _delivered(spark, [item("o1", 1)], sellers=[seller("s1"), seller("s1")])
    row = sellers.seller_quantity(cat).first()
    assert (row["n_orders"], row["quantity"]) == (1, 2)


def test_seller_features_keep_spellings_and_complete_rows_keep_repeats(spark):
    cat = catalog(spark, sellers=[seller("s1"), seller("s1"), seller("s1", city="TOWN"), seller("s2", city=None)])
    assert sellers.seller_features(cat).count() == 3
    assert sellers.seller_features_complete(cat).count() == 3


def test_review_length_counts_code_points_and_nulls_markers(spark):
    cat = catalog(
        spark,
        order_reviews=[
            review("a", "o", 5, "ótimo"),
            review("b", "o", 5, " x "),
            review("c", "o", 5, ""),
            review("d", "o", 5, "NA"),
            review("e", "o", 5, None),
            review("f", "o", 5, "ók"),
            review("g", "o", 5, "a\r\nb"),
        ],
    )
    got = {r["review_id"]: r["length_review"] for r in reviews.review_length(cat).collect()}
    assert got == {"a": 5, "b": 3, "c": 0, "d": 0, "e": 0, "f": 3, "g": 4}


def test_main_category_breaks_ties_by_name_and_ignores_null_category(spark):
    cat = catalog(
        spark,
        order_items=[
            item("o", 1, "pb1", price=30.0),
            item("o", 2, "pb2", price=30.0),
            item("o", 3, "pa", price=60.0),
            item("o", 4, "pn", price=500.0),
        ],
        products=[product("pb1", "b"), product("pb2", "b"), product("pa", "a"), product("pn", None)],
        order_reviews=[review("r", "o", 5)],
    )
    assert reviews.review_main_category(cat).first()["product_category_name"] == "a"


def test_shared_review_id_gives_k_squared_rows(spark):
    cat = catalog(
        spark,
        order_items=[item("o1", 1), item("o2", 1)],
        products=[product("p1", "a")],
        order_reviews=[review("r", "o1", 5), review("r", "o2", 4)],
    )
    assert reviews.review_training_data(cat).count() == 4
