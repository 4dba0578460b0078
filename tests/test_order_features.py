"""Order, bridge and geography features on hand-worked cases."""

from __future__ import annotations

import pytest

from builders import catalog, item, order, point, product, review, seller, shopper
from emporium.operators import geo, matching, orders


def test_wait_times_and_lateness(spark):
    cat = catalog(
        spark,
        shop_orders=[
            order("late", order_purchase_timestamp="2022-01-01 00:00:00",
                  order_estimated_delivery_date="2022-01-10 00:00:00",
                  order_delivered_customer_date="2022-01-11 12:00:00"),
            order("early", order_purchase_timestamp="2022-01-01 00:00:00",
                  order_estimated_delivery_date="2022-01-10 00:00:00",
                  order_delivered_customer_date="2022-01-05 00:00:00"),
            order("no_approval", order_approved_at=None),
            order("other_case", status="Delivered"),
        ],
    )
    rows = {r["order_id"]: r for r in orders.order_wait_time(cat).collect()}
    assert set(rows) == {"late", "early"}
    assert rows["late"]["wait_time"] == pytest.approx(10.5)
    assert rows["late"]["expected_wait_time"] == pytest.approx(9.0)
    assert rows["late"]["delay_vs_expected"] == pytest.approx(1.5)
    assert rows["early"]["wait_time"] == pytest.approx(4.0)
    assert rows["early"]["delay_vs_expected"] == 0.0


def test_review_flags_keep_null_scores(spark):
    cat = catalog(spark, order_reviews=[review("r1", "o", 5), review("r2", "o", 1), review("r3", "o", 3), review("r4", "o", None)])
    got = sorted((r["dim_is_five_star"], r["dim_is_one_star"], r["review_score"] is None) for r in orders.order_review_score(cat).collect())
    assert got == sorted([(1, 0, False), (0, 1, False), (0, 0, False), (0, 0, True)])


def test_number_of_products_is_the_highest_item_number(spark):
    cat = catalog(spark, order_items=[item("o", 1), item("o", 3)])
    assert orders.order_number_products(cat).first()["number_of_products"] == 3


def test_price_freight_is_exact_to_the_cent(spark):
    cat = catalog(spark, order_items=[item("o", k, price=0.1, freight=0.2) for k in range(1, 11)])
    row = orders.order_price_freight(cat).first()
    assert row["price"] == 1.0 and row["freight_value"] == 2.0


def test_parcel_weighs_distinct_products_once(spark):
    cat = catalog(
        spark,
        order_items=[item("o", 1, "heavy"), item("o", 2, "heavy"), item("o", 3, "light")],
        products=[
            product("heavy", product_weight_g=500.0, product_length_cm=10.0, product_height_cm=1.0, product_width_cm=1.0),
            product("light", product_weight_g=200.0, product_length_cm=30.0, product_height_cm=2.0, product_width_cm=1.0),
        ],
    )
    row = orders.order_parcel_dims(cat).first()
    assert row["product_weight_g"] == 700.0 and row["product_length_cm"] == 30.0


def _complete_order_catalog(spark, **overrides):
    tables = dict(
        shop_orders=[order("o1"), order("o2")],
        order_items=[item("o1", 1), item("o2", 1)],
        shoppers=[shopper("c1", 1000)],
        sellers=[seller("s1", 2000)],
        products=[product("p1", product_weight_g=None, product_length_cm=5.0, product_height_cm=5.0, product_width_cm=5.0)],
        order_reviews=[review("r1", "o1", 5), review("r2", "o1", 4)],
        geo_points=[point(1, 1000, 0.0, 0.0), point(2, 2000, 1.0, 0.0)],
    )
    tables.update(overrides)
    return catalog(spark, **tables)


def test_training_rows_one_per_review(spark):
    rows = orders.order_training_data(_complete_order_catalog(spark)).collect()
    assert [r["order_id"] for r in rows] == ["o1", "o1"]


def test_parcel_keeps_zero_weight_and_drops_null_length(spark):
    cat = _complete_order_catalog(spark)
    kept = orders.order_training_parcel(cat).collect()
    assert len(kept) == 2 and all(r["product_weight_g"] == 0.0 for r in kept)
    cat = _complete_order_catalog(spark, products=[product("p1", product_weight_g=1.0, product_length_cm=None, product_height_cm=5.0, product_width_cm=5.0)])
    assert orders.order_training_parcel(cat).count() == 0


def test_first_point_takes_each_column_from_its_first_present_row(spark):
    cat = catalog(spark, geo_points=[point(2, 1, 2.0, 6.0), point(1, 1, None, 5.0)])
    row = geo.geo_first_point(cat["geo_points"]).first()
    assert (row["geolocation_lat"], row["geolocation_lng"]) == (2.0, 5.0)


@pytest.mark.parametrize(
    "a,b,km",
    [((0.0, 0.0), (0.0, 1.0), 111.195), ((0.0, 60.0), (1.0, 60.0), 55.597), ((0.0, 0.0), (180.0, 0.0), 20015.087)],
)
def test_haversine_distance(spark, a, b, km):
    from emporium.functions.expressions import haversine_km

    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "lng1 double, lat1 double, lng2 double, lat2 double")
    got = df.select(haversine_km("lng1", "lat1", "lng2", "lat2").alias("d")).first()["d"]
    assert got == pytest.approx(km, abs=1e-3)


def test_distance_is_weighted_by_item(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o")],
        order_items=[item("o", 1, seller_id="near"), item("o", 2, seller_id="near"), item("o", 3, seller_id="far")],
        shoppers=[shopper("c1", 1000)],
        sellers=[seller("near", 2000), seller("far", 3000)],
        products=[product("p1")],
        geo_points=[point(1, 1000, 0.0, 0.0), point(2, 2000, 1.0, 0.0), point(3, 3000, 4.0, 0.0)],
    )
    near = 111.19492664455873
    got = orders.order_distance(cat).first()["distance_seller_customer"]
    assert got == pytest.approx((2 * near + 4 * near) / 3, rel=1e-6)


def test_repeated_seller_multiplies_bridge_rows(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o")],
        order_items=[item("o", 1)],
        shoppers=[shopper("c1")],
        sellers=[seller("s1"), seller("s1", city="TOWN")],
        products=[product("p1")],
    )
    assert matching.matching_table(cat).count() == 2


def test_all_sellers_bridge_keeps_unsold_sellers_not_unsold_products(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o")],
        order_items=[item("o", 1)],
        shoppers=[shopper("c1")],
        sellers=[seller("s1"), seller("idle")],
        products=[product("p1"), product("unsold")],
    )
    rows = [tuple(r) for r in matching.matching_table_all_sellers(cat).collect()]
    assert sorted(rows, key=str) == sorted([("c1", "u-c1", "o", "p1", "s1"), (None, None, None, None, "idle")], key=str)


def test_unknown_shopper_stays_in_bridge(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o", customer_id="ghost")],
        order_items=[item("o", 1)],
        sellers=[seller("s1")],
        products=[product("p1")],
    )
    row = matching.matching_table(cat).first()
    assert row["customer_id"] == "ghost" and row["customer_unique_id"] is None
