"""Column links against plain Python, and references found on the marketplace tables."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from emporium.operators import links, references
from emporium.plans import jobs


def _spearman(pairs):
    if len(pairs) < 2:
        return None
    ranked = []
    for values in zip(*pairs):
        order = sorted(values)
        rank = {v: order.index(v) + (order.count(v) + 1) / 2 for v in set(values)}
        ranked.append([rank[v] for v in values])
    mean = (len(pairs) + 1) / 2
    a, b = ([r - mean for r in ranks] for ranks in ranked)
    spread = math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    return sum(x * y for x, y in zip(a, b)) / spread if spread else None


def _cramers_v(pairs):
    n, cells = len(pairs), Counter(pairs)
    left, right = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    r, k = len(left), len(right)
    if n < 2 or r == 1 or k == 1 or r == n or k == n:
        return None
    chi = sum((cells[a, b] - left[a] * right[b] / n) ** 2 / (left[a] * right[b] / n) for a in left for b in right) / n
    corrected = max(0.0, chi - (r - 1) * (k - 1) / (n - 1))
    return math.sqrt(corrected / min((r - 1) * (n - r) / (n - 1), (k - 1) * (n - k) / (n - 1)))


def test_column_links_match_plain_python(spark):
    random.seed(23)
    columns = ["x", "t", "y", "copy", "flat", "u", "renamed", "one", "id", "never"]
    rows = []
    for i in range(400):
        x, t = random.choice([None, 0, 1, 1, 5]), random.choice([None, "a", "A", "b ", "b"])
        rows.append((x, t, random.choice([None, None if x is None else float(x), 2.5, -1.0]), x, 7, random.choice("pqr"), t and f"<{t}>", "s", f"k{i}", None))
    schema = "x int, t string, y double, copy long, flat int, u string, renamed string, one string, id string, never string"
    found = links.column_links({"m": spark.createDataFrame(rows, schema).repartition(3)}).collect()
    expected = {}
    for measure, names, plain in (("spearman", ("x", "y", "copy", "flat"), _spearman), ("cramers_v", ("t", "u", "renamed", "one", "id", "never"), _cramers_v)):
        for a, b in itertools.combinations(names, 2):
            pairs = [(r[columns.index(a)], r[columns.index(b)]) for r in rows]
            pairs = [p for p in pairs if None not in p]
            expected["m", a, b, measure, len(pairs)] = plain(pairs)
    assert {tuple(r)[:5]: r.strength for r in found} == {k: v if v is None else pytest.approx(v, abs=1e-9) for k, v in expected.items()}
    assert len(found) == len(expected)
    assert expected["m", "t", "renamed", "cramers_v", sum(r[1] is not None for r in rows)] == pytest.approx(1)


def test_references_are_found_without_being_told(spark, sf001, cat001):
    found = {tuple(r)[:4]: r for r in jobs.reference_discovery(spark, sf001).collect()}
    missing = {(r.child_table, r.child_column, r.parent_table): r.n_missing_keys for r in references.broken_references(cat001).collect()}
    for child, column, parent, parent_column in references.REFERENCES:
        row = found[child, column, parent, parent_column]
        assert row.n_values - row.n_found == missing[child, column, parent]
        assert row.coverage > 0.8
    assert all(found[(*key[2:], *key[:2])].n_found == row.n_found for key, row in found.items())


def test_references_of_small_tables(spark):
    parents = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "b")], "id long, name string")
    children = spark.createDataFrame([(1, "1"), (1, "a "), (9, None), (None, "b")], "parent int, word string")
    found = {tuple(r) for r in links.reference_discovery({"p": parents, "c": children}).collect()}
    # Repeated whole rows leave ``id`` a key; text is never compared with numbers, and spaces count.
    assert found == {
        ("c", "parent", "p", "id", 2, 1, 0.5, True), ("p", "id", "c", "parent", 3, 1, 1 / 3, False),
        ("c", "word", "p", "name", 3, 1, 1 / 3, False), ("p", "name", "c", "word", 2, 1, 0.5, False),
    }
