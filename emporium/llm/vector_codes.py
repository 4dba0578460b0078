"""Compress vectors to a few bytes: one code per part, from codebooks fitted to all vectors.

A vector's components become whole numbers and are cut into equal parts. Each
part is coded by the nearest entry of its position's codebook. All sums and
distances are exact whole numbers, so every run on any number of tasks gives
the same codes.

Finding the nearest entry needs few distances. Each part's distances to a few
fixed pivots are computed once and kept. By the triangle inequality, the
difference between a part's and an entry's distance to a pivot can't exceed
the distance between part and entry. Entries are tried in the order of that
lower bound, until it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
#: Components are multiplied by this before they are rounded down.
SCALE = 256
#: Whole components beyond this count as this, so that sums of squares fit 64 bits.
LARGEST = 1 << 27
#: Distances to pivots are kept as 32-bit floats; bounds give way by this share of them.
ROUNDING = 1e-6


@dataclass(frozen=True)
class CompressedVectors:
    """``codes``: ``vec_id``, the columns kept, ``code`` (binary, one byte a part) and ``error``; codebooks by part and entry."""

    codes: DataFrame
    codebooks: np.ndarray


def _whole(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Rows by part positions by components, as whole numbers; short last parts are filled with zeros."""
    scaled = np.floor(np.clip(vectors.astype(np.float64) * SCALE, -LARGEST, LARGEST)).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, -scaled.shape[1] % parts))).reshape(len(scaled), parts, -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def choose_pivots(codebooks: np.ndarray, count: int) -> np.ndarray:
    """For each part position, ``count`` entries that lie far from each other."""
    chosen = [codebooks[:, 0]]
    nearest = _squared(codebooks, chosen[0][:, None])
    for _ in range(count - 1):
        chosen.append(codebooks[np.arange(len(codebooks)), nearest.argmax(axis=1)])
        nearest = np.minimum(nearest, _squared(codebooks, chosen[-1][:, None]))
    return np.stack(chosen, axis=1)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part, ties to the lower one, and the squared distance."""
    bounds = np.zeros((len(parts), len(entries)), np.float32)
    for place, pivot in enumerate(pivots):
        own, theirs = to_pivots[:, place, None], np.sqrt(_squared(entries, pivot)).astype(np.float32)
        np.maximum(bounds, np.abs(own - theirs) - np.float32(ROUNDING) * (own + theirs), out=bounds)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    code = np.full(len(parts), len(entries))
    rows = np.arange(len(parts))
    for _ in range(len(entries)):
        entry = bounds.argmin(axis=1)
        low = bounds[np.arange(len(rows)), entry].astype(np.float64)
        still = low * low <= best[rows]
        if not still.all():
            rows, entry, bounds = rows[still], entry[still], bounds[still]
        if not len(rows):
            break
        distance = _squared(parts[rows], entries[entry])
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < code[rows]))
        best[rows[better]], code[rows[better]] = distance[better], entry[better]
        bounds[np.arange(len(rows)), entry] = np.inf
    return code, best


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _with_pivot_distances(vectors: DataFrame, kept: list[str], width: int, parts: int, pivots: np.ndarray) -> DataFrame:
    """Whole components and distances to the pivots of every vector of ``width`` finite components."""
    fields = [field for field in vectors.schema.fields if field.name in kept]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", whole array<int>, to_pivots array<float>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            batch = batch.filter(pc.equal(pc.list_value_length(column), width))
            if not batch.num_rows:
                continue
            # Null components become NaN and are dropped with the others that are not finite.
            values = _matrix(batch.column("embedding"), np.float64)
            finite = np.isfinite(values).all(axis=1)
            whole = _whole(values[finite], parts)
            if not len(whole):
                continue
            distances = np.sqrt(_squared(whole[:, :, None], pivots)).astype(np.float32)
            lists = [
                pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * m[0].size, m.reshape(-1))
                for m in (whole.astype(np.int32), distances)
            ]
            batch = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *lists], names=[*kept, "whole", "to_pivots"])

    return vectors.select(*kept, "embedding").mapInArrow(run, schema)


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray):
    """Each batch with its parts, codes and squared distances, by row and part position."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = _matrix(batch.column("whole"), np.int64).reshape(batch.num_rows, *codebooks.shape[::2])
        to_pivots = _matrix(batch.column("to_pivots"), np.float32).reshape(batch.num_rows, *pivots.shape[:2])
        found = [
            nearest_entries(parts[:, place], to_pivots[:, place], codebooks[place], pivots[place])
            for place in range(len(codebooks))
        ]
        yield batch, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refined(prepared: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts that they code. Unused entries stay."""
    count, entries, width = codebooks.shape
    sums = [f"sum_{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count * entries, width + 1), np.int64)
        for _, parts, codes, _ in _assigned(batches, codebooks, pivots):
            places = (codes + np.arange(count) * entries).reshape(-1)
            np.add.at(totals, places, np.pad(parts.reshape(-1, width), ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(totals[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in totals[used].T)], names=["place", *sums, "n"])

    schema = "place long, " + ", ".join(f"{name} long" for name in [*sums, "n"])
    found = prepared.select("whole", "to_pivots").mapInArrow(run, schema)
    refined = codebooks.reshape(-1, width).copy()
    # One row for each used entry: at most as many as the codebooks hold.
    for row in found.groupBy("place").agg(*[F.sum(name) for name in [*sums, "n"]]).collect():
        refined[row[0]] = [total // row[-1] for total in row[1:-1]]
    return refined.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame,
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    pivots: int = PIVOTS,
) -> CompressedVectors:
    """Code every vector of ``vectors`` (``vec_id``, ``embedding`` and the columns named by ``keep``).

    Vectors that are null, empty, or hold a null or non-finite component are left
    out, as are those of another length than the vector with the smallest id.
    Codebooks begin as the parts of the ``entries`` (at most 256) vectors with the
    smallest ids, null ids last and equal ids by their vectors. Repeated rows stay
    repeated. Without any vector, the codebooks are empty.
    """
    kept = ["vec_id", *keep]
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    if not first:
        nothing = vectors.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).limit(0)
        return CompressedVectors(nothing, np.zeros((parts, 0, 0), np.int64))
    width = len(first[0][0])
    start = np.array([row[0] for row in first if len(row[0]) == width])
    codebooks = _whole(start, parts).transpose(1, 0, 2)
    fixed = choose_pivots(codebooks, pivots)
    prepared = stored(_with_pivot_distances(vectors, kept, width, parts, fixed), "vector-parts")
    for _ in range(rounds):
        codebooks = _refined(prepared, codebooks, fixed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distances in _assigned(batches, codebooks, fixed):
            code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            columns = [*(batch.column(name) for name in kept), code, pa.array(distances.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "code", "error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in prepared.schema.fields if f.name in kept)
    return CompressedVectors(prepared.mapInArrow(run, f"{schema}, code binary, error long"), codebooks)


def embeddings_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = compress_vectors(vectors, keep=("label",))
    codes = stored(found.codes, "vector-codes")
    by_label = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "vector-labels")
    digest = hashlib.sha256(",".join(map(str, found.codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
