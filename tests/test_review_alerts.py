"""Alerts of one-star reviews: once per review, order and seller, whatever arrives first, again or after a restart."""

from __future__ import annotations

import tempfile

from builders import item, review

from emporium.sources.schemas import ORDER_ITEMS, ORDER_REVIEWS
from emporium.streaming import jobs as streams


def test_alerts_come_once_both_sides_are_there(spark):
    base = tempfile.mkdtemp(prefix="emporium-alerts-")

    def arrive(reviews, items):
        for name, schema, rows in (("reviews", ORDER_REVIEWS, reviews), ("items", ORDER_ITEMS, items)):
            tuples = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
            spark.createDataFrame(tuples, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        folders = (f"{base}/{name}" for name in ("reviews", "items", "out", "checkpoint"))
        streams.unhappy_review_alerts_stream(spark, *folders).awaitTermination()
        found = streams.read_appended(spark, f"{base}/out").collect()
        return sorted((r.review_id, r.order_id, r.seller_id, r.review_comment_message) for r in found)

    early = [item("o1", 1, seller_id="a"), item("o1", 2, seller_id="a"), item("o1", 3, seller_id="b")]
    assert arrive([review("r2", "o2", 1, "bad"), review("r3", "o1", 2)], early) == []
    # The review of o1 comes after its items, those of o2 after the review; r2 is also about o1.
    first = [("r1", "o1", "a", None), ("r1", "o1", "b", None), ("r2", "o1", "a", "bad"), ("r2", "o1", "b", "bad"), ("r2", "o2", "c", "bad")]
    assert arrive([review("r1", "o1", 1), review("r2", "o1", 1, "bad")], [item("o2", 1, seller_id="c")]) == first
    # Repeats add nothing; a further seller is told.
    again = [item("o2", 1, seller_id="c"), item("o2", 2, seller_id="d"), *early]
    assert arrive([review("r1", "o1", 1), review("r4", "none", 1)], again) == sorted([*first, ("r2", "o2", "d", "bad")])
