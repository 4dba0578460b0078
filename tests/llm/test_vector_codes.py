"""Vector codes against plain Python that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from emporium.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts=16, entries=64, rounds=2):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {}
    for key, vector, *_ in kept:
        numbers = [math.floor(256 * x) for x in vector]
        width = len(numbers) // parts
        whole[key] = [numbers[i * width : (i + 1) * width] for i in range(parts)]
    books = [[whole[key][p] for key in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for cut in whole.values():
                members[nearest(cut[p], book)[1]].append(cut[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members, book)]
    coded = {key: [nearest(cut[p], books[p]) for p in range(parts)] for key, cut in whole.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {
        key: ("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)) for key, found in coded.items()
    }, hashlib.sha256(text.encode()).hexdigest()


def _rows(count, width):
    random.seed(13)
    # Few different values make many ties.
    rows = [(i, [random.choice((-0.3, -0.004, 0.0, 0.2, 0.21)) for _ in range(width)], random.choice((1, 2, None)), "x") for i in range(count)]
    rows[5] = (5, None, 1, "x")
    rows[6] = (6, [None, *rows[6][1][1:]], 1, "x")
    rows[7] = (7, [float("nan"), *rows[7][1][1:]], 1, "x")
    rows[8] = (8, [float("-inf"), *rows[8][1][1:]], 1, "x")
    return rows


def test_codes_match_all_entries_compared(spark, tmp_path):
    rows = _rows(700, 48)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, digest = _plain(rows)
    found = vector_codes.embeddings_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(expected)
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels = {row[0]: row[2] for row in rows}
    for row in found:
        same = [error for key, (_, error) in expected.items() if labels[key] == labels[row.vec_id]]
        assert row.label_error == sum(same)


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(1)
    for spread in (3, 300, vector_codes.LARGEST):
        parts, entries = rng.integers(-spread, spread, (2000, 4)), rng.integers(-spread, spread, (64, 4))
        pivots = vector_codes.choose_pivots(entries[None], 4)[0]
        to_pivots = np.sqrt(np.square(parts[:, None] - pivots).sum(axis=2)).astype(np.float32)
        code, distance = vector_codes.nearest_entries(parts, to_pivots, entries, pivots)
        everything = np.square(parts[:, None] - entries).sum(axis=2)
        assert (code == everything.argmin(axis=1)).all() and (distance == everything.min(axis=1)).all()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1, "a"), (1, [1.0, 2.0, 3.0], 1, "a"), (None, [0.0, 0.0, 0.0], None, None)]
    rows += [(2, [1.0], 1, "a"), (3, [], 1, "a"), (4, [3e38, 0.0, 0.0], 1, "a")]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    codes = found.codes.collect()
    # Lengths that parts don't divide are filled up; a length of its own leaves a vector out.
    assert sorted((r.vec_id or 0, r.error) for r in codes) == [(0, 0), (1, 0), (1, 0), (4, 0)]
    assert found.codebooks.shape == (2, 4, 2)
    nothing = spark.createDataFrame([(1, None, 1, "a")], SCHEMA)
    assert vector_codes.compress_vectors(nothing).codes.count() == 0
    assert vector_codes.compress_vectors(nothing.limit(0), keep=("label",)).codes.columns == ["vec_id", "label", "code", "error"]
