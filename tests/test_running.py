"""Running totals, quantiles and ranks over many ranges, and the seller removal curve, against plain Python."""

from __future__ import annotations

import random
import statistics

import pytest
from builders import catalog, item, order, product, review, seller, shopper

from emporium.operators import running, sellers


@pytest.fixture(scope="module")
def values(spark):
    random.seed(19)
    rows = [(random.choice("ab"), float(random.choice([-2.5, 0, 1, 1, 1, 7, random.randint(0, 900)]))) for _ in range(3000)]
    counts = spark.createDataFrame(rows, "g string, value double").groupBy("g", "value").count()
    return rows, counts.withColumnRenamed("count", "n")


def test_running_totals_continue_across_ranges(values):
    rows, counts = values
    found = running.running_totals(counts, ["value"], ["n"], ["g"]).collect()
    assert len(found) == len(set(rows))
    assert all(r.n_until == sum(g == r.g and v <= r.value for g, v in rows) for r in found)


def test_quantiles_and_ranks(values):
    rows, counts = values
    found = {r.g: r["quantiles"] for r in running.quantiles(counts, ["g"], [0.25, 0.5, 0.75]).collect()}
    ranks = {(r.g, r.value): r["rank"] for r in running.mean_ranks(counts, ["g"]).collect()}
    for group in "ab":
        own = sorted(v for g, v in rows if g == group)
        assert found[group] == pytest.approx(statistics.quantiles(own, n=4, method="inclusive"))
        for value in set(own):
            places = [i + 1 for i, v in enumerate(own) if v == value]
            assert ranks[group, value] == sum(places) / len(places)


def test_worst_sellers_leave_first(spark):
    # s1 and s3 tie on their mean score; s4 has no score and stays; the order of s2 and s3 counts for both.
    cat = catalog(
        spark,
        shop_orders=[order(f"o{i}") for i in range(1, 6)] + [order("o9", status="canceled")],
        shoppers=[shopper()],
        products=[product()],
        sellers=[seller("s1"), seller("s1", city="TOWN"), seller("s2"), seller("s3"), seller("s4")],
        order_items=[
            item("o1", 1, seller_id="s3", price=10.1), item("o1", 2, seller_id="s3", price=0.2),
            item("o2", 1, seller_id="s1", price=5.0), item("o3", 1, seller_id="s2", price=7.0),
            item("o4", 1, seller_id="s4", price=100.0), item("o5", 1, seller_id="s2", price=1.0),
            item("o5", 2, seller_id="s3", price=2.0), item("o9", 1, seller_id="s2", price=50.0),
        ],
        order_reviews=[
            review("r1", "o1", 1), review("r2", "o2", 3), review("r3", "o3", 4), review("r4", "o4", None),
            review("r5", "o5", 5), review("r6", "o9", 1),
        ],
    )
    found = sorted(map(tuple, sellers.seller_removal_curve(cat).collect()))
    assert found == [
        (1, "s1", 3.0, pytest.approx((1 + 4 + 5 + 5) / 4), 120.3),
        (2, "s3", 3.0, pytest.approx(4.5), 108.0),
        (3, "s2", 4.5, None, 100.0),
    ]
