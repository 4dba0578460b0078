"""Random forests of deep trees that grow in Spark's tasks and never meet in one place.

Spark ML holds a fitted forest on its driver and reads all rows for every level
of the trees. Trees without a depth limit have about as many nodes as rows, so
here a forest is grown and used in one go:

1. Each feature is cut into at most ``BINS`` bins, as Spark ML does.
2. While nodes hold more than ``group_rows`` rows, a pass over the table sums up
   labels by node, feature and bin, and splits all of these nodes. Only their
   splits, a few per tree and ``group_rows`` rows, are known to the driver.
3. Rows then go to the node that they reach in each tree. There the rest of the
   branch grows, and rows to be predicted follow it down to a leaf.
4. A row's prediction is the mean over the trees.

A node's choice of features and a row's place in a tree's bootstrap sample are
hashes of the seed, so neither partitions nor ``group_rows`` change the forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.plans.storage import written

BINS = 32
#: Steps at which a feature's values are read; features with fewer than ``BINS`` values keep them all.
LEVELS = 1000
QUANTILE_ACCURACY = 10_000
#: Chances that a bootstrap sample has a row at most 0, 1, 2, ... times.
DRAWN = np.cumsum([exp(-1) / factorial(k) for k in range(12)])


@dataclass(frozen=True)
class ForestParams:
    """Rows count as often as a tree's bootstrap sample has them."""

    n_trees: int = 100
    features_per_split: int = 2
    least_leaf: int = 4
    least_split: int = 15
    max_depth: int = 30
    group_rows: int = 1 << 17
    seed: int = 42


class Nodes:
    """The upper nodes of all trees; node k is the root of tree k. Children stand side by side."""

    def __init__(self, p: ForestParams, n_rows: int):
        self.key = _mixed(np.arange(p.n_trees, dtype=np.uint64) + _mixed(np.array([p.seed], np.uint64)))
        self.depth = np.zeros(p.n_trees, int)
        self.rows = np.full(p.n_trees, float(n_rows))
        self.mean = np.zeros(p.n_trees)
        self.feature, self.cut, self.child = (np.full(p.n_trees, -1) for _ in range(3))
        self.is_leaf = np.zeros(p.n_trees, bool)

    def split(self, node: int, feature: int, cut: int, mean: float, left: float, right: float) -> None:
        self.mean[node], self.is_leaf[node] = mean, feature < 0
        if feature >= 0:
            self.feature[node], self.cut[node], self.child[node] = feature, cut, len(self.key)
            self.key = np.append(self.key, _children(self.key[node : node + 1]))
            self.depth = np.append(self.depth, [self.depth[node] + 1] * 2)
            self.rows = np.append(self.rows, [left, right])
            self.mean = np.append(self.mean, [0.0, 0.0])
            self.is_leaf = np.append(self.is_leaf, [False, False])
            self.feature, self.cut, self.child = (np.append(x, [-1, -1]) for x in (self.feature, self.cut, self.child))

    def large(self, p: ForestParams) -> np.ndarray:
        """Nodes that are still to be split and too large for a single group."""
        return np.flatnonzero((self.feature < 0) & ~self.is_leaf & (self.rows > p.group_rows) & (self.depth < p.max_depth))

    def reached(self, codes: np.ndarray, n_trees: int) -> np.ndarray:
        """The lowest of these nodes that each row comes to, in each tree."""
        at = np.tile(np.arange(n_trees), (len(codes), 1))
        row = np.arange(len(codes))[:, None]
        while (is_split := self.feature[at] >= 0).any():
            below = self.child[at] + (codes[row, self.feature[at]] > self.cut[at])
            at = np.where(is_split, below, at)
        return at


def _mixed(x: np.ndarray) -> np.ndarray:
    """64 evenly spread bits for each number (SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _children(keys: np.ndarray) -> np.ndarray:
    return _mixed(np.repeat(keys, 2) + np.tile(np.arange(2, dtype=np.uint64), len(keys)))


def tried_features(keys: np.ndarray, width: int, count: int) -> np.ndarray:
    """``count`` different features for each node."""
    draws = _mixed(keys[:, None] ^ _mixed(np.arange(width, dtype=np.uint64)))
    return np.argsort(draws, axis=1)[:, :count]


def bin_sums(codes, rows, at, tried, weights, labels) -> tuple[np.ndarray, np.ndarray]:
    """Weights and weighted labels of ``rows`` by node (``at``), tried feature and bin."""
    shape = (len(tried), BINS)
    counts, sums = np.zeros((2, len(tried), tried.shape[1], BINS))
    for k in range(tried.shape[1]):
        cell = at * BINS + codes[rows, tried[at, k]]
        counts[:, k] = np.bincount(cell, weights, len(tried) * BINS).reshape(shape)
        sums[:, k] = np.bincount(cell, labels, len(tried) * BINS).reshape(shape)
    return counts, sums


def best_splits(counts, sums, tried, p: ForestParams) -> tuple[np.ndarray, ...]:
    """Each node's best feature (-1: it stays a leaf), the last bin on its left side, mean label and rows on both sides."""
    total, whole = counts[:, 0].sum(1)[:, None, None], sums[:, 0].sum(1)[:, None, None]
    left, part = counts.cumsum(2)[:, :, :-1], sums.cumsum(2)[:, :, :-1]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = (whole / total)[:, 0, 0]
        gain = part**2 / left + (whole - part) ** 2 / right - whole**2 / total
    # Less than this is rounding.
    least_gain = 1e-9 * np.abs(whole * np.nan_to_num(mean)[:, None, None])
    is_fit = (left >= p.least_leaf) & (right >= p.least_leaf) & (total >= p.least_split)
    gain = np.where(is_fit & (gain > least_gain), gain, 0).reshape(len(tried), -1)
    node, best = np.arange(len(tried)), gain.argmax(1)
    slot, cut = best // (BINS - 1), best % (BINS - 1)
    feature = np.where(gain[node, best] > 0, tried[node, slot], -1)
    return feature, cut, mean, left[node, slot, cut], right[node, slot, cut]


def _branch(codes, weights, labels, key, depth: int, p: ForestParams) -> np.ndarray:
    """Grow all that hangs below one node, level by level; returns the mean of the leaf that each row reaches."""
    predicted = np.zeros(len(codes))
    rows, at, keys = np.arange(len(codes)), np.zeros(len(codes), int), np.array([key])
    while len(rows):
        tried = tried_features(keys, codes.shape[1], p.features_per_split)
        feature, cut, mean, _, _ = best_splits(*bin_sums(codes, rows, at, tried, weights[rows], labels[rows]), tried, p)
        predicted[rows] = mean[at]
        is_split = (feature >= 0) & (depth < p.max_depth)
        goes_on = is_split[at]
        rows, at = rows[goes_on], at[goes_on]
        at = 2 * (np.cumsum(is_split) - 1)[at] + (codes[rows, feature[at]] > cut[at])
        keys, depth = _children(keys[is_split]), depth + 1
    return predicted


def binned(features: pa.Array, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of every feature, one line per row."""
    values = features.flatten().to_numpy().reshape(len(features), len(cuts))
    return np.stack([np.searchsorted(cut, values[:, k]) for k, cut in enumerate(cuts)], axis=1).astype(np.uint8)


def _read(batch: pa.RecordBatch, cuts: list[np.ndarray], nodes: Nodes, n_trees: int) -> tuple[np.ndarray, ...]:
    """Binned features, how often each tree's sample has each row (never those to be predicted), and nodes reached."""
    codes = binned(batch["features"], cuts)
    is_test = batch["is_test"].to_numpy(zero_copy_only=False)
    draws = _mixed(batch["draw"].to_numpy().view(np.uint64)[:, None] ^ nodes.key[:n_trees])
    weights = np.searchsorted(DRAWN, draws / 2.0**64, side="right").astype(np.uint8)
    return codes, np.where(is_test[:, None], 0, weights).astype(np.uint8), is_test, nodes.reached(codes, n_trees)


def _summed(cuts, nodes: Nodes, large: np.ndarray, p: ForestParams) -> Callable:
    """Sums of the large nodes, one row per node and task."""
    place = np.full(len(nodes.key), -1)
    place[large] = np.arange(len(large))
    tried = tried_features(nodes.key[large], len(cuts), p.features_per_split)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((2, *tried.shape, BINS))
        for batch in batches:
            codes, weights, _, at = _read(batch, cuts, nodes, p.n_trees)
            row, tree = np.nonzero((weights > 0) & (place[at] >= 0))
            drawn = weights[row, tree].astype(float)
            more = bin_sums(codes, row, place[at[row, tree]], tried, drawn, drawn * batch["label"].to_numpy()[row])
            counts, sums = counts + more[0], sums + more[1]
        yield pa.RecordBatch.from_pydict(
            {"node": pa.array(large, pa.int32()), "counts": [x.tobytes() for x in counts], "sums": [x.tobytes() for x in sums]}
        )

    return run


def _chosen(nodes: Nodes, width: int, p: ForestParams) -> Callable:
    """The split of one large node, from its sums of all tasks."""

    def run(table: pa.Table) -> pa.Table:
        node = table["node"][0].as_py()
        tried = tried_features(nodes.key[node : node + 1], width, p.features_per_split)
        counts, sums = (sum(np.frombuffer(x) for x in table[c].to_pylist()).reshape(1, -1, BINS) for c in ("counts", "sums"))
        names = ("feature", "cut", "mean", "n_left", "n_right")
        return pa.table({"node": pa.array([node], pa.int32())} | dict(zip(names, best_splits(counts, sums, tried, p))))

    return run


def _dealt(cuts, nodes: Nodes, p: ForestParams) -> Callable:
    """Rows by the node that they reach in each tree, packed; leaves have only rows to be predicted, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, weights, is_test, at = _read(batch, cuts, nodes, p.n_trees)
            labels, ids = batch["label"].to_numpy(), batch["row"].to_numpy()
            row, tree = np.nonzero(is_test[:, None] | (weights > 0) & ~nodes.is_leaf[at])
            order = np.lexsort((is_test[row], at[row, tree]))
            row, tree = row[order], tree[order]
            reached, first = np.unique(at[row, tree], return_index=True)
            out = []
            for node, own, trees in zip(reached.tolist(), np.split(row, first[1:]), np.split(tree, first[1:])):
                n = np.searchsorted(is_test[own], True)
                train, test = own[:n], own[n:]
                packed = (codes[train], weights[train, trees[:n]], labels[train], codes[test], ids[test])
                part = int(ids[0]) if nodes.is_leaf[node] else 0
                out.append({"node": node, "part": part} | dict(zip(PACKED, (x.tobytes() for x in packed))))
            yield pa.RecordBatch.from_pylist(out, DEALT)

    return run


PACKED = ("codes", "weights", "labels", "test_codes", "test_rows")
DEALT = pa.schema([("node", pa.int32()), ("part", pa.int64()), *((name, pa.binary()) for name in PACKED)])


def _predicted(nodes: Nodes, width: int, p: ForestParams) -> Callable:
    """Grow the branch below one node, and predict the rows that reach it."""

    def run(table: pa.Table) -> pa.Table:
        node = table["node"][0].as_py()
        kinds = (np.uint8, np.uint8, np.float64, np.uint8, np.int64)
        codes, weights, labels, test_codes, ids = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in zip(PACKED, kinds)
        )
        if nodes.is_leaf[node]:
            predicted = np.full(len(ids), nodes.mean[node])
        elif not len(labels):
            ids, predicted = ids[:0], np.zeros(0)  # a sample without rows has no say
        else:
            every = np.concatenate([codes, test_codes]).reshape(-1, width)
            drawn = np.concatenate([weights, np.zeros(len(ids))])
            weighted = drawn * np.concatenate([labels, np.zeros(len(ids))])
            predicted = _branch(every, drawn, weighted, nodes.key[node], nodes.depth[node], p)[len(labels) :]
        return pa.table({"row": ids, "prediction": predicted})

    return run


def _cuts(values: list[float]) -> np.ndarray:
    """Upper ends of all bins but the last."""
    distinct = np.unique(values)
    if len(distinct) > BINS:
        distinct = np.unique(np.array(values)[np.arange(1, BINS) * len(values) // BINS])
    return distinct[: BINS - 1]


def bin_cuts(train: DataFrame) -> tuple[list[np.ndarray], int]:
    """Where the bins of each of ``features`` end, and the number of rows."""
    width, n_rows = train.agg(F.max(F.size("features")), F.count(F.lit(1))).first()
    if not n_rows:
        raise ValueError("trees need training rows")
    levels = F.lit([(i + 0.5) / LEVELS for i in range(LEVELS)])
    values = [F.percentile_approx(F.col("features")[k], levels, QUANTILE_ACCURACY).alias(f"_{k}") for k in range(width)]
    return [_cuts(found) for found in train.agg(*values).first()], n_rows


def forest_predictions(split: DataFrame, params: ForestParams | None = None) -> DataFrame:
    """``order_id, label, prediction`` of the ``is_test`` rows, by a forest grown on the others.

    ``split`` has ``order_id``, ``features`` (array<double>), ``label`` and ``is_test``.
    """
    p = params or ForestParams()
    copy = F.row_number().over(Window.partitionBy("order_id").orderBy("features", "label"))
    rows = written(
        split.select("order_id", "features", "label", "is_test", F.xxhash64("order_id", copy).alias("draw")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "forest-rows",
    )
    cuts, n_rows = bin_cuts(rows.where("NOT is_test"))

    read = rows.select("row", "draw", "features", "label", "is_test")
    nodes = Nodes(p, n_rows)
    while len(large := nodes.large(p)):
        sums = read.mapInArrow(_summed(cuts, nodes, large, p), "node int, counts binary, sums binary")
        splits = sums.groupBy("node").applyInArrow(
            _chosen(nodes, len(cuts), p), "node int, feature long, cut long, mean double, n_left double, n_right double"
        )
        for found in sorted(splits.collect()):
            nodes.split(*found)

    dealt = read.mapInArrow(_dealt(cuts, nodes, p), f"node int, part long, {', '.join(f'{name} binary' for name in PACKED)}")
    by_tree = dealt.groupBy("node", "part").applyInArrow(_predicted(nodes, len(cuts), p), "row long, prediction double")
    predictions = by_tree.groupBy("row").agg(F.avg("prediction").alias("prediction"))
    return rows.where("is_test").join(predictions, "row").select("order_id", "label", "prediction")
