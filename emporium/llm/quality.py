"""A quality classifier: random-indexing word vectors pooled per document, and a small neural network.

Every token bucket has a fixed random index vector with a few non-zero places.
A token's word vector is the sum of the index vectors of its neighbours over
the whole corpus, so tokens used alike have similar vectors. A document is the
mean of its tokens' vectors with a few measures of repetition; a two-layer
network turns that into a logit, and a temperature fitted on rows the network
has not learned from turns the logit into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.language import in_fold
from emporium.llm.words import Texts, blocks, class_runs, hash_prefixes, hash_ranges, mix

TOKEN_BUCKETS = 1 << 13
DIMENSIONS = 32
#: Non-zero places of an index vector, and neighbours on either side.
INDEX_PLACES = 2
NEIGHBOURS = 2
#: The network learns from so many labelled rows at most, chosen by a hash of their ids.
MAX_LABELLED = 20_000
HIDDEN = 24
GOOD_FROM = 0.3

#: Runs of letters and digits, and runs of other characters, are tokens; white space parts them.
_CLASSES = np.full(256, 2, dtype=np.uint8)
_CLASSES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_CLASSES[[b for b in range(256) if b >= 0x80 or chr(b).isalnum()]] = 1

_random = np.random.default_rng(7)
_PLACES = _random.integers(0, DIMENSIONS, (INDEX_PLACES, TOKEN_BUCKETS))
_SIGNS = _random.choice([-1.0, 1.0], (INDEX_PLACES, TOKEN_BUCKETS))


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Token buckets of a block and the rows' offsets among them."""
    starts, ends, offsets = class_runs(texts, _CLASSES)
    hashes = hash_ranges(hash_prefixes(texts.data, lower=False), starts, ends)
    return (hashes >> np.uint64(64 - TOKEN_BUCKETS.bit_length() + 1)).astype(np.int64), offsets


def context_sums(docs: DataFrame) -> DataFrame:
    """One row per token bucket: occurrences ``n`` and the summed index vectors of its neighbours, ``v0`` and on."""
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(TOKEN_BUCKETS * DIMENSIONS)
        seen = np.zeros(TOKEN_BUCKETS, dtype=np.int64)
        for _, texts in blocks(batches, "text"):
            tokens, offsets = tokens_of(texts)
            rows = np.repeat(np.arange(texts.rows), np.diff(offsets))
            seen += np.bincount(tokens, minlength=TOKEN_BUCKETS)
            for step in range(1, NEIGHBOURS + 1):
                together = rows[step:] == rows[:-step]
                left, right = tokens[:-step][together], tokens[step:][together]
                for word, other in ((left, right), (right, left)):
                    for places, signs in zip(_PLACES, _SIGNS):
                        sums += np.bincount(word * DIMENSIONS + places[other], signs[other], len(sums))
        used = np.flatnonzero(seen)
        vectors = sums.reshape(TOKEN_BUCKETS, DIMENSIONS)[used].T
        columns = [pa.array(used, pa.int32()), pa.array(seen[used], pa.int64()), *map(pa.array, vectors)]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "n", *names])

    parts = docs.select("text").mapInArrow(run, "bucket int, n long, " + ", ".join(f"{v} double" for v in names))
    return parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("n", *names)])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors by token bucket, from all documents; the table's size does not depend on them."""
    table = context_sums(docs).toPandas()
    vectors = np.zeros((TOKEN_BUCKETS, DIMENSIONS), dtype=np.float32)
    if len(table):
        n = table["n"].to_numpy(float)
        means = table[[f"v{i}" for i in range(DIMENSIONS)]].to_numpy() / n[:, None]
        means -= np.average(means, axis=0, weights=n)
        vectors[table["bucket"]] = means / (np.linalg.norm(means, axis=1, keepdims=True) + 0.05)
    return vectors


def features(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """A row per text: mean word vector, its length, log token count, and shares of distinct tokens and pairs."""
    tokens, offsets = tokens_of(texts)
    count = np.diff(offsets)
    sums = np.zeros((len(tokens) + 1, DIMENSIONS))
    np.cumsum(vectors[tokens], axis=0, dtype=np.float64, out=sums[1:])
    pooled = np.diff(sums[offsets], axis=0) / np.maximum(count, 1)[:, None]

    rows = np.repeat(np.arange(texts.rows, dtype=np.uint64), count)
    single = mix(rows * np.uint64(TOKEN_BUCKETS) + tokens.astype(np.uint64))
    pairs = mix(single[:-1] + np.uint64(3) * single[1:]) if len(single) else single
    stutter = np.zeros(len(tokens), dtype=bool)
    stutter[1:] = single[1:] == single[:-1]

    def distinct(keys: np.ndarray) -> np.ndarray:
        _, first = np.unique(keys, return_index=True)
        return np.bincount(rows[first].astype(np.int64), minlength=texts.rows) / np.maximum(count, 1)

    extra = [
        np.linalg.norm(pooled, axis=1),
        np.log1p(count),
        distinct(single),
        distinct(pairs),
        np.bincount(rows.astype(np.int64), stutter, texts.rows) / np.maximum(count, 1),
    ]
    return np.column_stack([pooled, *extra]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the scaling of the features, both layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, texts: Texts) -> np.ndarray:
        """Probability of good quality by row."""
        inputs = (features(texts, self.vectors) - self.centre) / self.spread
        return _probability(_logits(inputs, self.layers)[0] / self.temperature)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def _logits(inputs: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    into, into_bias, out, out_bias = layers
    hidden = np.tanh(inputs @ into + into_bias)
    return hidden @ out + out_bias, hidden


def fit_network(inputs: np.ndarray, good: np.ndarray, epochs: int = 60, batch: int = 256, rate: float = 0.01):
    """Two layers fitted by Adam on the cross-entropy, with a little weight decay."""
    random = np.random.default_rng(11)
    layers = [
        random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, HIDDEN),
        np.zeros(1),
    ]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for epoch in range(epochs):
        order = random.permutation(len(inputs))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            x = inputs[chosen]
            logits, hidden = _logits(x, tuple(layers))
            error = (_probability(logits) - good[chosen]) / len(chosen)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            gradients = [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, gradient in enumerate(gradients):
                gradient = gradient + 1e-4 * layers[i]
                first[i] += 0.1 * (gradient - first[i])
                second[i] += 0.001 * (gradient**2 - second[i])
                scale = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                layers[i] = layers[i] - rate * (1 - epoch / epochs) * first[i] / (1 - 0.9**step) / scale
    return tuple(layers)


def fit_temperature(logits: np.ndarray, good: np.ndarray) -> float:
    """The temperature with the least cross-entropy on rows the network has not seen."""
    choices = np.geomspace(0.25, 8, 61)
    losses = [-np.mean(np.log(np.where(good > 0, p := _probability(logits / t), 1 - p) + 1e-12)) for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Word vectors from all of ``docs``; the network from at most ``max_labelled`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels and ids are
    left out; where labels of one document differ, the larger one holds.
    Without labelled rows every score is one half.
    """
    vectors = word_vectors(docs)
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    names = [f"f{i}" for i in range(DIMENSIONS + 5)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            columns = [rows.column("_good"), *map(pa.array, features(texts, shared.value).T)]
            yield pa.RecordBatch.from_arrays(columns, names=["_good", *names])

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most max_labelled rows
        .select("text", "_good")
        .mapInArrow(run, "_good double, " + ", ".join(f"{f} float" for f in names))
        .orderBy(*names)
        .toPandas()
    )
    good, inputs = rows["_good"].to_numpy(), rows[names].to_numpy(float)
    if not len(rows):
        empty = (np.zeros((len(names), HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
        return QualityModel(vectors, np.zeros(len(names)), np.ones(len(names)), empty, 1.0)
    centre, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    inputs = (inputs - centre) / spread
    aside = np.arange(len(inputs)) % 5 == 0 if len(inputs) >= 50 else np.ones(len(inputs), dtype=bool)
    learned = ~aside if len(inputs) >= 50 else aside
    layers = fit_network(inputs[learned], good[learned])
    return QualityModel(vectors, centre, spread, layers, fit_temperature(_logits(inputs[aside], layers)[0], good[aside]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row's whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            columns = [rows.column("doc_id"), pa.array(shared.value.score(texts).astype(float))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a network that learned from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality_model(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return score_quality(docs, model).select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"),
    )
