"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.words import Texts, blocks

#: Lengths of the character n-grams, each hashed into this many buckets.
GRAM_LENGTHS = (2, 3)
BUCKETS = 1 << 14
SMOOTHING = 0.5
#: A text's evidence counts as that of so many n-grams at most, so the score of a mixed text stays below one.
EVIDENCE_GRAMS = 64
UNDETERMINED = "und"
#: Documents below this score are not sure enough to be kept.
SURE_FROM = 0.5

_LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a block, A-Z as a-z, and the rows' offsets among them."""
    raw = texts.data.tobytes().translate(_LOWER)
    text = raw.decode("utf-8", "replace")
    starts = np.concatenate(([0], np.cumsum(texts.data & 0xC0 != 0x80)))
    offsets = starts[texts.offsets]
    if len(text) != offsets[-1]:  # bytes that are not UTF-8
        rows = [raw[a:b].decode("utf-8", "replace") for a, b in zip(texts.offsets, texts.offsets[1:])]
        text, offsets = "".join(rows), np.concatenate(([0], np.cumsum([len(row) for row in rows], dtype=np.int64)))
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def gram_buckets(codes: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the n-gram that begins at each place; the last places have none."""
    count = max(0, len(codes) - length + 1)
    value = np.full(count, length, dtype=np.uint64)
    for place in range(length):
        value = value * np.uint64(0x9E3779B97F4A7C15) + codes[place : place + count]
    value *= np.uint64(0xD6E8FEB86659FD93)
    return (value >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and log probabilities by (n-gram length, language, bucket)."""

    languages: list[str]
    prior: np.ndarray
    log_chance: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language (-1: no letter) and its probability, by row."""
        codes, offsets = characters(texts)
        total = np.zeros((len(self.languages), texts.rows))
        grams = np.zeros(texts.rows)
        for k, length in enumerate(GRAM_LENGTHS):
            buckets = gram_buckets(codes, length)
            last = np.maximum(offsets[1:] - length + 1, offsets[:-1])
            first = np.minimum(offsets[:-1], len(buckets))
            last = np.minimum(last, len(buckets))
            grams += last - first
            for language in range(len(self.languages)):
                sums = np.concatenate(([0.0], np.cumsum(self.log_chance[k, language][buckets], dtype=np.float64)))
                total[language] += sums[last] - sums[first]
        total *= np.minimum(1, EVIDENCE_GRAMS / np.maximum(grams, 1))
        total += self.prior[:, None]
        total -= total.max(axis=0)
        chance = np.exp(total)
        chance /= chance.sum(axis=0)
        best = chance.argmax(axis=0)
        letters = np.concatenate(([0], np.cumsum(_letters()[codes])))[offsets]
        found = np.diff(letters) > 0
        return np.where(found, best, -1), np.where(found, chance.max(axis=0), 0.0)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """Occurrences by (lang, kind, bucket) over all rows of ``labelled``; kind is the place in GRAM_LENGTHS or -1 for texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch, texts in blocks(batches, "text"):
            codes, offsets = characters(texts)
            encoded = batch.column("lang").dictionary_encode()
            names = encoded.dictionary.to_pylist()
            language = encoded.indices.to_numpy(zero_copy_only=False)
            for name, n in zip(names, np.bincount(language, minlength=len(names))):
                rows[name] = rows.get(name, 0) + int(n)
                counts.setdefault(name, np.zeros((len(GRAM_LENGTHS), BUCKETS), dtype=np.int64))
            owner = np.repeat(language, np.diff(offsets))
            left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
            for k, length in enumerate(GRAM_LENGTHS):
                buckets = gram_buckets(codes, length)
                inside = left[: len(buckets)] >= length
                cells = (owner[: len(buckets)] * BUCKETS + buckets)[inside]
                found = np.bincount(cells, minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
                for i, name in enumerate(names):
                    counts[name][k] += found[i]
        for name, table in counts.items():
            kinds, buckets = np.nonzero(table)
            columns = {
                "lang": pa.array([name] * (len(kinds) + 1), pa.string()),
                "kind": pa.array(np.append(kinds, -1), pa.int32()),
                "bucket": pa.array(np.append(buckets, 0), pa.int32()),
                "n": pa.array(np.append(table[kinds, buckets], rows[name]), pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    cells = labelled.select("text", "lang").mapInArrow(run, "lang string, kind int, bucket int, n long")
    return cells.groupBy("lang", "kind", "bucket").agg(F.sum("n").alias("n"))


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from every row with a non-null ``lang`` and its whole text.

    The model's size is the number of languages times the buckets, however
    many rows there are.
    """
    cells = gram_counts(labelled.where(F.col("lang").isNotNull())).toPandas()
    languages = sorted(cells["lang"].unique())
    counts = np.zeros((len(GRAM_LENGTHS), max(1, len(languages)), BUCKETS))
    rows = np.ones(max(1, len(languages)))
    at = cells["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
    kind, bucket, n = (cells[c].to_numpy() for c in ("kind", "bucket", "n"))
    grams = kind >= 0
    counts[kind[grams], at[grams], bucket[grams]] = n[grams]
    rows[at[~grams]] += n[~grams]
    smooth = counts + SMOOTHING
    log_chance = np.log(smooth / smooth.sum(axis=2, keepdims=True)).astype(np.float32)
    return LanguageModel(languages or [UNDETERMINED], np.log(rows / rows.sum()), log_chance)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, from each row's whole text.

    Null texts and texts without a letter get ``und`` and score 0, as do all
    texts if nothing was there to learn from. Ties go to the first language in
    order. Input columns of the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(*kept)
    schema = source.limit(0).withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for rows, texts in blocks(batches, "text"):
            best, score = shared.value.predict(texts)
            columns = [*rows.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    return source.mapInArrow(run, schema)


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to a fold, by the CRC-32 of its key as text; null keys count as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def documents_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def known_language(spark: SparkSession, docs: DataFrame, sure_from: float = SURE_FROM) -> DataFrame:
    """The rows of ``docs`` whose language can be told with a score of at least ``sure_from``."""
    model = fit_language_model(docs)
    return identify_language(docs, model).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= sure_from)
    ).select(*docs.columns)
