"""Score texts by a hashed maximum-entropy language model.

The next token is predicted in two steps: its class, then the token within the
class, each by a softmax over weights of the context's hashed features: the last
word, the word before it alone (a skip), the last two together, and how these two
end, which says something even of words never seen. The most frequent tokens
share out classes between them. All others are classed by how they end, so the
context has a say in every token, however rare; within such a class a token's
chance follows its smoothed count over the whole corpus.

Weights start at the corpus's counts, where the context says nothing. Training
goes over the corpus in rounds. In each, every task improves the current weights
on its own documents by gradient steps, and the weights of all tasks are
averaged. Counts of rare tokens are joined, never held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.language import in_fold
from emporium.llm.tables import stored
from emporium.llm.words import Texts, blocks, words_of

#: Frequent tokens are dealt into classes of equal size; the others have a class for each group of endings.
CLASSES = 31
CLASS_TOKENS = 32
ENDINGS = 32
#: Weights by feature: one row for each class's own frequency, then the hashed features of contexts.
FEATURE_BUCKETS = 1 << 12
FEATURES = CLASSES + FEATURE_BUCKETS
#: Training documents are split by hash into so many rounds.
ROUNDS = 2
STEP_TOKENS = 8192
RATE = 0.1
#: Tokens whose counts every task knows; the counts of others are joined.
KNOWN_TOKENS = 1 << 16
_END = np.uint64(0x5851F42D4C957F2D)


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each row's words, A-Z as a-z, and one end token; the rows' offsets; and the groups of endings."""
    words = words_of(texts, lower=True)
    # The last three bytes, punctuation included; of shorter words, all there are.
    ending = np.zeros(len(words.ends), dtype=np.uint32)
    for step in (1, 2, 3):
        place = words.ends - step
        byte = np.where(place >= words.starts, texts.data[np.maximum(place, 0)], 0).astype(np.uint32)
        byte += 32 * ((byte >= ord("A")) & (byte <= ord("Z"))).astype(np.uint32)
        ending = (ending + byte) * np.uint32(0x9E3779B1)
    ending = (ending >> np.uint32(16)) % np.uint32(ENDINGS)
    tokens = np.insert(words.hashes, words.row_offsets[1:], _END)
    return tokens, words.row_offsets + np.arange(texts.rows + 1), np.insert(ending, words.row_offsets[1:], 0).astype(np.int64)


def token_counts(docs: DataFrame) -> DataFrame:
    """``token``, the group of its ``ending``, and its occurrences ``n`` in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, "text"):
            all_tokens, _, endings = tokens_of(texts)
            tokens, first, n = np.unique(all_tokens.view(np.int64), return_index=True, return_counts=True)
            columns = [pa.array(tokens), pa.array(endings[first], pa.int32()), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["token", "ending", "n"])

    found = docs.select("text").mapInArrow(run, "token long, ending int, n long")
    return found.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent tokens with their counts (by hash, ascending) and ranks, and totals over all tokens.

    ``rest`` has the chances in each group of endings, in counts: one more than
    its count for each token there, and one for all unseen ones.
    """

    tokens: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    total: int
    distinct: int
    rest: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token, or -1."""
        if not len(self.tokens):
            return np.full(len(tokens), -1)
        place = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[place] == tokens, place, -1)

    def targets(self, place: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and place in the class; frequent tokens are dealt out in turn, so classes weigh alike."""
        rank = np.where(place >= 0, self.ranks[place] if len(self.ranks) else 0, CLASSES * CLASS_TOKENS)
        frequent = rank < CLASSES * CLASS_TOKENS
        return np.where(frequent, rank % CLASSES, CLASSES + endings), np.where(frequent, rank // CLASSES, 0)

    def first_weights(self) -> np.ndarray:
        """Weights that give every class, and every token within its class, the chance that its count suggests."""
        counts = np.ones(CLASSES * CLASS_TOKENS)
        frequent = self.ranks < len(counts)
        counts[self.ranks[frequent]] += self.counts[frequent]
        members = counts.reshape(CLASS_TOKENS, CLASSES).T
        weights = np.zeros((FEATURES, CLASSES + ENDINGS + CLASS_TOKENS), dtype=np.float32)
        mass = np.concatenate([members.sum(axis=1), self.rest])
        weights[0, : CLASSES + ENDINGS] = np.log(mass / mass.sum())
        weights[:CLASSES, CLASSES + ENDINGS :] = np.log(members / members.sum(axis=1, keepdims=True))
        return weights


def _features(tokens: np.ndarray, offsets: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Feature buckets of every token's context; before a row's first word stands the end token."""
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))

    def before(values: np.ndarray, step: int, first: np.uint64) -> np.ndarray:
        moved = np.full(len(values), first, dtype=np.uint64)
        moved[step:] = values[:-step]
        return np.where(place >= step, moved, first)

    one, two = (before(tokens, step, _END) for step in (1, 2))
    groups = endings.astype(np.uint64)
    ends = [before(groups, step, np.uint64(ENDINGS)) for step in (1, 2)]
    last_ends = ends[0] * np.uint64(64) + ends[1]
    kinds = [one, two, last_ends, one * np.uint64(0x9E3779B97F4A7C15) + two]
    mixed = [((kind + np.uint64(i + 1)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32) for i, kind in enumerate(kinds)]
    hashed = [value % np.uint64(FEATURE_BUCKETS) + np.uint64(CLASSES) for value in mixed]
    return np.stack([np.zeros(len(tokens), np.uint64), *hashed]).astype(np.int64).T  # each kind lies together


def _softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights.take(features[:, 1], axis=0)
    for kind in features.T[2:]:
        logits += weights.take(kind, axis=0)
    own = features[:, 0]
    logits += weights.take(own, axis=0) if own.any() else weights[0]
    # Within these bounds neither a chance nor a sum of chances leaves the range of 32-bit floats.
    np.clip(logits, -80, 80, out=logits)
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(logits.shape[1], np.float32))[:, None]
    return logits


def _step(weights: np.ndarray, slopes: np.ndarray, features: np.ndarray, target: np.ndarray) -> None:
    """One gradient step, each feature at a rate of its own that falls with the slopes it has seen."""
    error = _softmax(weights, features)
    error[np.arange(len(target)), target] -= 1
    constant = not features[:, 0].any()
    if constant:  # one row for all tokens: its slopes are plain sums
        whole = error.sum(axis=0)
        features = features[:, 1:]
    flat = features.T.ravel()
    used = np.flatnonzero(np.bincount(flat, minlength=FEATURES))
    kinds = features.shape[1]
    sums = [np.bincount(flat, np.tile(e, kinds), FEATURES)[used] for e in error.T.astype(float)]
    slope = np.column_stack(sums).astype(np.float32)
    if constant:
        used, slope = np.append(used, 0), np.vstack([slope, whole])
    slopes[used] += (slope**2).mean(axis=1)
    weights[used] -= RATE * slope / np.sqrt(slopes[used] + 1)[:, None]


@dataclass
class LanguageModel:
    """Vocabulary, and weights by feature bucket: class columns, then columns within the class."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def learn(self, texts: Texts, classes: np.ndarray, members: np.ndarray, slopes: np.ndarray) -> None:
        """Improve the weights on a block of texts."""
        tokens, offsets, endings = tokens_of(texts)
        features = _features(tokens, offsets, endings)
        target, member = self.vocabulary.targets(self.vocabulary.find(tokens.view(np.int64)), endings)
        for low in range(0, len(tokens), STEP_TOKENS):
            part = slice(low, low + STEP_TOKENS)
            _step(classes, slopes[0], features[part], target[part])
            inside = np.flatnonzero(target[part] < CLASSES) + low
            if len(inside):
                _step(members, slopes[1], _with_class(features.T.take(inside, axis=1).T, target[inside]), member[inside])

    def log_chance(self, tokens: np.ndarray, offsets: np.ndarray, endings: np.ndarray, target: np.ndarray, member: np.ndarray) -> np.ndarray:
        """Natural log of each token's chance; for tokens classed by their ending, of that class."""
        classes, members = np.split(self.weights, [CLASSES + ENDINGS], axis=1)
        features = _features(tokens, offsets, endings)
        out = np.empty(len(tokens))
        for low in range(0, len(tokens), STEP_TOKENS):
            part = slice(low, low + STEP_TOKENS)
            own = target[part]
            out[part] = np.log(_softmax(classes, features[part])[np.arange(len(own)), own] + 1e-12)
            inside = np.flatnonzero(own < CLASSES) + low
            chance = _softmax(members, _with_class(features.T.take(inside, axis=1).T, target[inside]))
            out[inside] += np.log(chance[np.arange(len(inside)), member[inside]] + 1e-12)
        return out


def _with_class(features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The class stands for the constant feature, and changes what the last word means."""
    out = features.copy(order="K")
    out[:, 0] = classes
    out[:, 1] = (features[:, 1] * 37 + classes * 1009) % FEATURE_BUCKETS + CLASSES
    return out


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals over ``counts`` and its ``KNOWN_TOKENS`` most frequent tokens."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = counts.orderBy(F.desc("n"), "token").limit(KNOWN_TOKENS).toPandas()
    order = np.argsort(known["token"].to_numpy(np.int64))
    tokens, n = known["token"].to_numpy(np.int64)[order], known["n"].to_numpy(np.int64)[order]
    rest = np.ones(ENDINGS)
    for ending, mass in counts.groupBy("ending").agg(F.sum(F.col("n") + 1)).collect():  # one row per group
        rest[ending] += mass
    frequent = known.head(CLASSES * CLASS_TOKENS)
    np.subtract.at(rest, frequent["ending"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64) + 1)
    return Vocabulary(tokens, n, order, int(total), int(distinct), rest)


def fit_language_model(docs: DataFrame, vocabulary: Vocabulary) -> LanguageModel:
    """Train on all of ``docs``, a hashed part of them in each round."""
    model = LanguageModel(vocabulary, vocabulary.first_weights())
    names = [f"w{i}" for i in range(model.weights.shape[1])]
    for part in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start = shared.value
            classes, members = (w.copy() for w in np.split(start.weights, [CLASSES + ENDINGS], axis=1))
            slopes, seen = np.zeros((2, FEATURES), dtype=np.float32), 0
            for _, texts in blocks(batches, "text"):
                start.learn(texts, classes, members, slopes)
                seen += len(texts.data)
            if seen:
                learned = np.hstack([classes, members]).astype(float) * seen
                bucket = pa.array(np.arange(FEATURES), pa.int32())
                size = pa.array(np.full(FEATURES, float(seen)))
                yield pa.RecordBatch.from_arrays([bucket, size, *map(pa.array, learned.T)], names=["bucket", "size", *names])

        chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).select("text")
        schema = "bucket int, size double, " + ", ".join(f"{w} double" for w in names)
        total = chosen.mapInArrow(run, schema).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("size", *names)])
        table = total.toPandas()  # one row per feature bucket
        if len(table):
            weights = np.zeros_like(model.weights)
            weights[table["bucket"]] = table[names].to_numpy() / table[["size"]].to_numpy()
            model = LanguageModel(vocabulary, weights)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id`` and the log10 probabilities of every whole text, by models of ``training``.

    ``base_score`` sums the smoothed counts of the tokens, ``score`` is the
    maximum-entropy model's. ``n_tokens`` counts words and the end; ``n_known``
    those that ``training`` has; ``train_tokens`` all tokens there. Null texts
    have the end alone. Every row is scored for itself, also repeated ones.
    """
    counts = stored(token_counts(training), "lm-counts")
    vocabulary = fit_vocabulary(counts)
    model = fit_language_model(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    everything = vocabulary.total + vocabulary.distinct + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        own = shared.value
        for rows, texts in blocks(batches, "text"):
            tokens, offsets, endings = tokens_of(texts)
            place = own.vocabulary.find(tokens.view(np.int64))
            known = place >= 0
            count = np.where(known, own.vocabulary.counts[place] if len(own.vocabulary.counts) else 0, 0)
            base = np.where(known, np.log10((count + 1) / everything), 0)
            target, member = own.vocabulary.targets(place, endings)
            score = own.log_chance(tokens, offsets, endings, target, member) / np.log(10)
            score += np.where(target >= CLASSES, np.log10(everything / own.vocabulary.rest[endings]) + base, 0)
            sums = [np.add.reduceat(v, offsets[:-1]) for v in (known.astype(np.int64), base, score)]
            rare = np.flatnonzero(~known)
            rare_offsets = np.searchsorted(rare, offsets)
            columns = {
                "row": pa.array(np.arange(row, row + texts.rows)),
                "doc_id": rows.column("doc_id"),
                "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                "known": pa.array(sums[0]),
                "base": pa.array(sums[1]),
                "model": pa.array(sums[2]),
                "rare": pa.ListArray.from_arrays(pa.array(rare_offsets, pa.int32()), pa.array(tokens[rare].view(np.int64))),
            }
            row += texts.rows
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_tokens long, known long, base double, model double, rare array<long>"
    scored = stored(docs.select("doc_id", "text").mapInArrow(run, schema), "lm-scores")
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(everything)))).alias("rare_base"),
    )
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_base).alias("base_score"),
        (F.col("model") + rare_base).alias("score"),
    )


def documents_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, by models of the documents outside the held-out seventh."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = in_fold("doc_id", 7, 2)
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
