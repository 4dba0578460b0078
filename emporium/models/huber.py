"""Gradient boosting of regression trees on the Huber loss.

Spark's own boosted trees offer squared and absolute loss only. This estimator
follows Friedman's M-TreeBoost ("Greedy Function Approximation", 2001):

1. Start from the median of the training labels.
2. Each round, set delta to the alpha-quantile of the absolute residuals and
   fit a regression tree to the residuals clipped to +-delta, on a random
   in-bag share of the training rows, trying a random subset of features at
   each split.
3. Reset every leaf to its in-bag median residual plus the mean clipped
   deviation from that median, then add the leaf value times the learning
   rate to every row's running prediction.

Rounds depend on each other, so what counts is how long one takes. Features are
cut into bins once, and rows are kept in blocks of arrays beside their residuals.
A round is one short job per level of its tree, which sums up residuals by node
and bin, and one that reads each leaf's residuals at about ``LEVELS`` even steps.
Only these sums and steps come to the driver, whatever the number of rows. A step
is off by half its width at most in each partition, and partitions err
independently. The residuals are checkpointed to the shared checkpoint folder
every few rounds, so the lineage stays short and a lost executor recomputes only
since the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.models.forest import BINS, QUANTILE_ACCURACY, ForestParams, Nodes
from emporium.models.forest import best_splits, bin_cuts, bin_sums, binned, tried_features

#: Even steps at which a distribution is read; an odd number, so that the middle one is the median.
LEVELS = 401
#: A partition has at most so many rows, and fewer while there are idle cores, but not below the least number.
ROWS_PER_PARTITION = 200_000
LEAST_ROWS_PER_PARTITION = 10_000
#: From so many partitions on, their sums are added up in tasks before they come to the driver.
MANY_PARTITIONS = 64

#: Binned features, the rounds whose sample has a row (a bit each), and residuals.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class HuberBoostingParams:
    """``features_per_split`` takes what Spark ML's ``featureSubsetStrategy`` does."""

    n_trees: int = 100
    learning_rate: float = 0.1
    alpha: float = 0.99
    max_depth: int = 8
    features_per_split: str = "1"
    min_rows_per_leaf: int = 20
    min_rows_per_split: int = 13
    subsample: float = 0.6
    seed: int = 42
    checkpoint_interval: int = 10


@dataclass
class HuberBoostingModel:
    """``leaf_values`` has a value for every node of every tree; only those of leaves are used."""

    init: float
    learning_rate: float
    cuts: list[np.ndarray]
    trees: list[Nodes] = field(default_factory=list)
    leaf_values: list[np.ndarray] = field(default_factory=list)

    def transform(self, df: DataFrame, features_col: str = "features_vec", out: str = "prediction") -> DataFrame:
        """Adds ``out``: the initial value plus every tree's scaled leaf value."""

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            codes = binned(features, self.cuts)
            steps = sum((values[_leaves(tree, codes)] for tree, values in zip(self.trees, self.leaf_values)), np.zeros(len(codes)))
            return pa.array(self.init + self.learning_rate * steps)

        return df.withColumn(out, score(vector_to_array(features_col)))


def _leaves(tree: Nodes, codes: np.ndarray) -> np.ndarray:
    return tree.reached(codes, 1)[:, 0]


def _n_tried(strategy: str, width: int) -> int:
    """Features tried per split, as Spark ML counts them for a single tree."""
    named = {"auto": width, "all": width, "sqrt": ceil(sqrt(width)), "log2": max(1, ceil(log2(width))), "onethird": ceil(width / 3)}
    if strategy in named:
        return named[strategy]
    return min(width, int(strategy)) if strategy.isdigit() else ceil(float(strategy) * width)


def _delta(residuals: np.ndarray, weights: np.ndarray, alpha: float) -> float:
    """The ``alpha`` quantile of the weighted absolute residuals."""
    sizes = np.abs(residuals)
    order = np.argsort(sizes)
    reached = np.cumsum(weights[order])
    return float(sizes[order][min(np.searchsorted(reached, alpha * reached[-1]), len(order) - 1)])


def _drawn(seed: int, share: float) -> Column:
    """Whether a round's sample has a row, by its values and the seed, so partitions don't matter."""
    draw = F.pmod(F.xxhash64(vector_to_array("_x"), "_y", F.lit(seed)), F.lit(1 << 20))
    return draw < F.lit(int(share * (1 << 20)))


def _blocks(data: DataFrame, cuts: list[np.ndarray], init: float, p: HuberBoostingParams) -> RDD[Block]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = batch["drawn"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), p.n_trees)
            parts = (binned(batch["features"], cuts), np.packbits(drawn, axis=1), batch["_y"].to_numpy() - init)
            yield pa.RecordBatch.from_pydict({name: [part.tobytes()] for name, part in zip(("codes", "drawn", "residuals"), parts)})

    def unpacked(row) -> Block:
        residuals = np.frombuffer(row.residuals)
        codes, drawn = (np.frombuffer(part, np.uint8).reshape(len(residuals), -1) for part in (row.codes, row.drawn))
        return codes, drawn, residuals

    drawn = F.array(*[_drawn(p.seed + m, p.subsample) for m in range(p.n_trees)]).alias("drawn")
    rows = data.select("features", "_y", drawn).mapInArrow(packed, "codes binary, drawn binary, residuals binary")
    return rows.rdd.map(unpacked)


def _in_bag(blocks: Iterator[Block], m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for codes, drawn, residuals in blocks:
        is_drawn = (drawn[:, m // 8] >> (7 - m % 8) & 1).astype(bool)
        yield codes[is_drawn], residuals[is_drawn]


def _level(tree: Nodes, large: np.ndarray, tried: np.ndarray, delta: float, m: int) -> Callable:
    """Rows and clipped residuals of the nodes to be split, by tried feature and bin."""
    place = np.full(len(tree.key), -1)
    place[large] = np.arange(len(large))

    def run(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
        total = np.zeros((2, *tried.shape, BINS))
        for codes, residuals in _in_bag(blocks, m):
            at = place[_leaves(tree, codes)]
            rows = np.flatnonzero(at >= 0)
            total += bin_sums(codes, rows, at[rows], tried, np.ones(len(rows)), np.clip(residuals[rows], -delta, delta))
        yield total

    return run


def _steps(tree: Nodes, m: int) -> Callable:
    """Each leaf's residuals at even steps: leaves, residuals, and how many rows each stands for."""

    def run(blocks: Iterator[Block]) -> Iterator[tuple[np.ndarray, ...]]:
        parts = [(_leaves(tree, codes), residuals) for codes, residuals in _in_bag(blocks, m)]
        if parts:
            leaf, residuals = map(np.concatenate, zip(*parts))
            order = np.lexsort((residuals, leaf))
            found, first, n_rows = np.unique(leaf[order], return_index=True, return_counts=True)
            n_steps = np.ceil(n_rows / np.maximum(1, tree.rows[found] / LEVELS)).astype(int)
            of, width = np.repeat(np.arange(len(found)), n_steps), n_rows / n_steps
            step = np.arange(len(of)) - np.repeat(np.cumsum(n_steps) - n_steps, n_steps)
            yield found[of], residuals[order][first[of] + ((step + 0.5) * width[of]).astype(int)], width[of]

    return run


def _values(leaf: np.ndarray, residuals: np.ndarray, weights: np.ndarray, delta: float, n_nodes: int) -> np.ndarray:
    """Each leaf's median residual plus the mean clipped deviation from it."""
    order = np.lexsort((residuals, leaf))
    leaf, residuals, weights = leaf[order], residuals[order], weights[order]
    total = np.bincount(leaf, weights, n_nodes)
    middle = np.searchsorted(np.cumsum(weights), np.cumsum(total) - total / 2)
    median = residuals[np.minimum(middle, len(residuals) - 1)]
    deviation = np.bincount(leaf, weights * np.clip(residuals - median[leaf], -delta, delta), n_nodes)
    return np.where(total > 0, median + deviation / np.maximum(total, 1), 0.0)


def _moved(tree: Nodes, steps: np.ndarray) -> Callable:
    def run(block: Block) -> Block:
        codes, drawn, residuals = block
        return codes, drawn, residuals - steps[_leaves(tree, codes)]

    return run


def fit_huber_boosting(
    train: DataFrame,
    params: HuberBoostingParams | None = None,
    features_col: str = "features_vec",
    label_col: str = "label",
) -> HuberBoostingModel:
    """Fit the boosted model on ``train`` (a features vector and a label per row)."""
    p = params or HuberBoostingParams()
    data = train.select(F.col(features_col).alias("_x"), F.col(label_col).cast("double").alias("_y"))
    data = data.withColumn("features", vector_to_array("_x")).persist()
    cuts, n_rows = bin_cuts(data)
    levels = F.lit([(i + 0.5) / LEVELS for i in range(LEVELS)])
    labels = np.array(data.agg(F.percentile_approx("_y", levels, QUANTILE_ACCURACY)).first()[0])
    init = float(labels[LEVELS // 2])
    delta = _delta(labels - init, np.ones(LEVELS), p.alpha)
    model = HuberBoostingModel(init=init, learning_rate=p.learning_rate, cuts=cuts)

    cores = train.sparkSession.sparkContext.defaultParallelism
    n_parts = max(1, ceil(n_rows / ROWS_PER_PARTITION), min(cores, n_rows // LEAST_ROWS_PER_PARTITION))
    state = _blocks(data.repartition(n_parts), cuts, init, p).persist()
    state.checkpoint()
    state.count()
    data.unpersist()

    shape = ForestParams(
        n_trees=1,
        features_per_split=_n_tried(p.features_per_split, len(cuts)),
        least_leaf=p.min_rows_per_leaf,
        least_split=p.min_rows_per_split,
        max_depth=p.max_depth,
        group_rows=max(2 * p.min_rows_per_leaf, p.min_rows_per_split) - 1,  # smaller nodes are leaves
    )
    before = None
    for m in range(p.n_trees):
        grown = replace(shape, seed=p.seed + m)
        tree = Nodes(grown, n_rows)
        while len(large := tree.large(grown)):
            tried = tried_features(tree.key[large], len(cuts), grown.features_per_split)
            sums = state.mapPartitions(_level(tree, large, tried, delta, m))
            counts, labels = sums.treeReduce(np.add, depth=1 + (n_parts >= MANY_PARTITIONS))
            for node, *found in zip(large, *best_splits(counts, labels, tried, grown)):
                tree.split(node, *found)
        if before is not None:
            before.unpersist()  # the first level has filled this round's state
        found = state.mapPartitions(_steps(tree, m)).collect()
        leaf, residuals, weights = map(np.concatenate, zip(*found))
        if not len(leaf):
            continue  # too few rows for this round's sample to have any
        values = _values(leaf, residuals, weights, delta, len(tree.key))
        delta = _delta(residuals - p.learning_rate * values[leaf], weights, p.alpha)
        model.trees.append(tree)
        model.leaf_values.append(values)
        before, state = state, state.map(_moved(tree, p.learning_rate * values)).persist()
        if (m + 1) % p.checkpoint_interval == 0:
            state.checkpoint()
    for held in (before, state):
        if held is not None:
            held.unpersist()
    return model
