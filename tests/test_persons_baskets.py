"""Persons, baskets, review words and broken references on hand-worked rows, all made up for the tests."""

from __future__ import annotations

from math import erfc, sqrt

import numpy as np
import pytest
from builders import catalog, item, order, seller, shopper

from emporium.operators import baskets, customers, references, reviews, stats


def review(order_id: str, score: int | None, message: str | None = None) -> dict:
    return {"review_id": f"r-{order_id}", "order_id": order_id, "review_score": score, "review_comment_message": message}


def test_persons_keep_orders_without_items_or_reviews(spark):
    cat = catalog(
        spark,
        shop_orders=[
            order("o1", "c1"),
            order("o1", "c1"),
            order("o2", "c2", order_purchase_timestamp="2022-01-03 00:00:00"),
            order("o3", "c3"),
            order("o4", "c1", status="canceled"),
            order("o5", "unknown"),
        ],
        shoppers=[shopper("c1", unique_id="ann"), shopper("c2", unique_id="ann"), shopper("c3", unique_id="bo")],
        order_items=[item("o1", 1, price=10.1), item("o1", 1, price=10.1), item("o2", 1, price=5.0)],
        order_reviews=[review("o1", 5), review("o1", 5), review("o2", 1), review("o2", None)],
    )
    rows = {r.customer_unique_id: r for r in customers.customer_training_data(cat).collect()}
    ann, bo = rows["ann"], rows["bo"]
    assert (ann.n_orders, ann.quantity, ann.price, ann.freight_value) == (2, 3, 25.2, 3.0)
    assert (ann.wait_time, ann.delay_vs_expected) == (3.0, 0.0)
    assert (ann.share_of_one_stars, ann.share_of_five_stars) == (0.25, 0.5)
    assert ann.avg_review_score == pytest.approx(11 / 3)
    assert (bo.n_orders, bo.quantity, bo.price, bo.avg_review_score, bo.share_of_one_stars) == (1, 0, 0.0, None, None)
    assert len(rows) == 2


def test_later_orders_of_a_person_are_repeats(spark):
    cat = catalog(
        spark,
        shop_orders=[
            order("o1", "c1"),
            order("o2", "c2", status="canceled", order_purchase_timestamp="2022-01-03 00:00:00"),
            order("o3", "c3", order_purchase_timestamp="2022-02-03 00:00:00"),
        ],
        shoppers=[shopper("c1", unique_id="ann"), shopper("c2", unique_id="ann"), shopper("c3", unique_id="bo")],
        order_reviews=[review("o1", 5), review("o2", 1), review("o2", 2), review("o2", None), review("o3", 4)],
    )
    january, february = sorted(customers.repeat_buyer_review_gap(cat).collect())
    assert tuple(january)[1:] == (2, 1, 1.5, 5.0, -3.5)
    assert tuple(february)[1:] == (0, 1, None, 4.0, None)


def test_products_bought_together(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o1"), order("o2"), order("o3"), order("o4", status="shipped")],
        shoppers=[shopper()],
        sellers=[seller()],
        products=[{"product_id": p} for p in "abc"],
        order_items=[
            item("o1", 1, "a"), item("o1", 2, "b"), item("o1", 3, "b"), item("o2", 1, "a"), item("o3", 1, "b"),
            item("o3", 2, "a"), item("o3", 3, "c"), item("o4", 1, "a"), item("o4", 2, "c"),
        ],
    )
    found = {tuple(r)[:5]: r.lift for r in baskets.products_bought_together(cat).collect()}
    assert found == {("a", "b", 2, 3, 2): 1.0, ("a", "c", 1, 3, 1): 1.0, ("b", "c", 1, 2, 1): 1.5}


def test_words_ignore_case_and_how_accents_are_written(spark):
    messages = [("o1", 1, "Não, não chegou!"), ("o2", 3, "NÃO"), ("o3", None, "nao2dia"), ("o4", 1, "NA"), ("o5", 1, None)]
    cat = catalog(spark, order_reviews=[review(*m) for m in messages])
    found = {r.word: tuple(r)[1:] for r in reviews.review_word_scores(cat).collect()}
    assert found == {"não": (2, 1, 2.0), "chegou": (1, 1, 1.0), "nao": (1, 0, None), "dia": (1, 0, None)}


def test_broken_references_are_counted_and_set_aside(spark):
    cat = catalog(
        spark,
        shop_orders=[order("o1", "c1"), order("o2", "C1"), order("o3", None)],
        shoppers=[shopper("c1")],
        order_items=[item("o2", 1), item("x", 1), item("x", 2), item("y", 1)],
        products=[{"product_id": "p1"}],
    )
    rows = {(r.child_table, r.child_column): tuple(r)[3:] for r in references.broken_references(cat).collect()}
    assert len(rows) == 9
    assert rows["shop_orders", "customer_id"] == (3, 1, 1, 1)
    assert rows["order_items", "order_id"] == (4, 0, 3, 2)
    assert rows["order_items", "product_id"] == (4, 0, 0, 0)
    assert rows["order_items", "seller_id"] == (4, 0, 4, 1)
    assert rows["order_payments", "order_id"] == (0, 0, 0, 0)
    aside = references.broken_rows(cat, "order_items").groupBy("broken_column").count().collect()
    assert dict(map(tuple, aside)) == {"order_id": 3, "seller_id": 4}


def test_odds_match_newton_steps(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 + 1.2 * x[:, 0])))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int")
    found = {r.variable: r for r in stats.significant_odds(df, "y", ["a", "b"], alpha=1.1).collect()}
    design, beta = np.column_stack([x, np.ones(400)]), np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-design @ beta))
        information = design.T @ (design * (chance * (1 - chance))[:, None])
        beta += np.linalg.solve(information, design.T @ (y - chance))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    for name, coef, error in zip(["a", "b", "intercept"], beta, errors):
        assert found[name].coef == pytest.approx(coef, abs=1e-8)
        assert found[name].p_value == pytest.approx(erfc(abs(coef / error) / sqrt(2)), abs=1e-6)
