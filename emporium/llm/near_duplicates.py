"""Near-duplicate documents by MinHash signatures, confirmed on full shingle sets.

Documents with equal shingle sets form one node. Every node posts itself under
the (coordinate, value) pairs of its signature. Two sets that are similar
enough share at least ``MIN_MATCHES`` coordinates, hence also one of the
``COORDINATES - MIN_MATCHES + 1`` rarest of either, so only those prefixes are
posted; pairs no other node has are skipped. Nodes that meet in a posting list
and match often enough form candidate clusters. Within a cluster, full sets are
compared, and links make up components.

Neither step emits all pairs of a group: each compares its members in blocks
and returns one link per member. Lists and clusters larger than a block are cut
into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.tables import stored, whole_groups
from emporium.llm.words import Texts, blocks, mix, word_runs, words_of

SHINGLE_WORDS = 4
#: Sets are linked when the intersection has this many percent of the union.
SIMILAR_PERCENT = 80
#: At a similarity of 0.8, fewer than 14 of 32 coordinates match for one pair in a million.
COORDINATES = 32
MIN_MATCHES = 14
#: Members compared with each other in one task.
BLOCK_MEMBERS = 512

_FACTORS = np.random.default_rng(32).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_OTHER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Texts, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles in ascending order, and the rows' offsets among them.

    A row with fewer words than a shingle has all its words as one shingle; a
    row without words has none.
    """
    words = words_of(texts, lower=True)
    runs, offsets = word_runs(words, length)
    count = np.diff(words.row_offsets)
    short = np.flatnonzero((count > 0) & (count < length))
    if len(short):
        whole = mix(words.hashes[words.row_offsets[short]] + _OTHER)
        for place in range(1, length - 1):
            more = count[short] > place
            whole[more] = mix(whole[more] * _OTHER + words.hashes[words.row_offsets[short[more]] + place])
        runs = np.insert(runs, offsets[short], whole)
        offsets = np.concatenate(([0], np.cumsum(np.diff(offsets) + np.bincount(short, minlength=texts.rows))))
    for start, end in zip(offsets, offsets[1:]):
        runs[start:end].sort()
    first = np.ones(len(runs), dtype=bool)
    first[1:] = runs[1:] != runs[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return runs[first], np.concatenate(([0], np.cumsum(first)))[offsets]


def _set_keys(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit key per row that equal sets share."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets ^ _OTHER))))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (key of the shingle set) and ``signature`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            sets, offsets = shingle_sets(texts, shingle_words)
            size = np.diff(offsets)
            least = np.zeros((texts.rows, COORDINATES), dtype=np.int32)
            if len(sets):
                filled = size > 0
                for k, factor in enumerate(_FACTORS):
                    found = np.minimum.reduceat(sets * factor, offsets[:-1][filled])
                    least[filled, k] = (mix(found) >> np.uint64(33)).astype(np.int32)
            signature = pa.ListArray.from_arrays(
                pa.array(np.arange(0, least.size + 1, COORDINATES), pa.int32()), pa.array(least.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(size, pa.int64()), pa.array(_set_keys(sets, offsets)), signature],
                names=["doc_id", "n_shingles", "node", "signature"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, node long, signature array<int>"
    )


def prefix_postings(nodes: DataFrame) -> DataFrame:
    """``posting`` (coordinate and value), ``members`` (length of its list), ``node`` and ``signature``.

    Only the rarest coordinates of each node are posted, and none that it
    shares with nobody.
    """
    entry = F.transform(
        "signature", lambda value, place: F.shiftleft(place.cast("long"), 32).bitwiseOR(value.cast("long"))
    )
    entries = nodes.select("node", F.explode(entry).alias("posting"))
    lists = entries.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1")
    shared = entries.join(lists, "posting")
    ranked = shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("members", "posting"))).alias("shared"))
    own = F.lit(COORDINATES) - F.size("shared")
    prefix = F.slice("shared", 1, F.greatest(F.lit(0), F.lit(COORDINATES - MIN_MATCHES + 1) - own))
    return (
        ranked.select("node", F.explode(prefix).alias("entry"))
        .select("node", "entry.*")
        .join(nodes.select("node", "signature"), "node")
    )


def _tiles(members: Column, node: str) -> Column:
    """The tiles in which a member meets every block of its group, its own included."""
    blocks_ = F.ceil(members / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64(node), blocks_).cast("int")
    other = F.sequence(F.lit(0), blocks_ - 1)
    return F.transform(other, lambda b: F.least(own, b) * blocks_ + F.greatest(own, b))


def _local_components(linked: np.ndarray) -> np.ndarray:
    """For each member the least member it is connected with, from a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(linked)).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _links_in_groups(grouped: DataFrame, value: str, links: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Compare the members of every (``key``, ``tile``) and return a link from each to the least it is connected with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, ("key", "tile")):
            nodes = table.column("node").to_numpy()
            values = table.column(value).combine_chunks()
            left, right = [], []
            for start, end in zip(offsets, offsets[1:]):
                if end - start > 1:
                    label = _local_components(links(values.slice(start, end - start)))
                    moved = np.flatnonzero(label != np.arange(len(label)))
                    left.append(nodes[start + moved])
                    right.append(nodes[start + label[moved]])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], names=["a", "b"])

    sorted_ = grouped.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return sorted_.mapInArrow(run, "a long, b long")


def _often_matching(signatures_: pa.Array) -> np.ndarray:
    values = signatures_.flatten().to_numpy().reshape(len(signatures_), COORDINATES)
    matches = np.zeros((len(values), len(values)), dtype=np.int8)
    for column in values.T:
        matches += column[:, None] == column
    return matches >= MIN_MATCHES


def _similar(sets: pa.Array) -> np.ndarray:
    """Which of the full sets are similar, counted exactly."""
    members = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets]
    size = np.array([len(m) for m in members])
    shared, place, count = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(members)), size)
    several = count[place] > 1
    column = np.cumsum(count > 1)[place[several]] - 1
    owner = owner[several]
    common = np.zeros((len(members), len(members)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 4096
    for low in range(0, int((count > 1).sum()), width):
        start, end = np.searchsorted(column, (low, low + width))
        table = np.zeros((len(members), width), dtype=np.float32)
        table[owner[start:end], column[start:end] - low] = 1
        common += table @ table.T
    union = size[:, None] + size - common
    return 100 * common.astype(np.float64) >= SIMILAR_PERCENT * union


def _sets_of(docs: DataFrame, clustered: DataFrame, shingle_words: int) -> DataFrame:
    """``clustered`` (node, doc_id, key, members) with each node's full set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            sets, offsets = shingle_sets(texts, shingle_words)
            # Another text under the same doc_id is another node.
            same = _set_keys(sets, offsets) == rows.column("node").to_numpy()
            packed = pa.array([sets[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("key", "members", "node")), packed], names=["key", "members", "node", "set"]
            ).filter(pa.array(same))

    texts = docs.select("doc_id", "text").join(clustered, "doc_id").select("key", "members", "node", "text")
    return texts.mapInArrow(run, "key long, members long, node long, set binary")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Component of every document among those with similar sets of ``shingle_words``-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether that is the document's own).
    Texts without words, null ones included, are linked with nothing. Rows that
    repeat a text belong together; rows without a doc_id stay by themselves.
    """
    table = stored(signatures(docs, shingle_words), "near-signatures")
    known = table.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = stored(
        known.groupBy("node").agg(F.min(F.struct("doc_id", "signature")).alias("least")).select("node", "least.*"),
        "near-nodes",
    )
    postings = prefix_postings(nodes).withColumn("tile", F.explode(_tiles(F.col("members"), "node")))
    close = _links_in_groups(
        postings.select(F.col("posting").alias("key"), "tile", "node", "signature"), "signature", _often_matching
    )
    clusters = stored(connected_components(close, "near-candidates"), "near-clusters")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    clustered = (
        clusters.join(sizes, "component")
        .join(nodes.select("node", "doc_id"), "node")
        .select("doc_id", "node", F.col("component").alias("key"), "members")
    )
    tiled = _sets_of(docs, clustered, shingle_words).withColumn("tile", F.explode(_tiles(F.col("members"), "node")))
    linked = stored(
        connected_components(_links_in_groups(tiled.select("key", "tile", "node", "set"), "set", _similar), "near-links"),
        "near-components",
    )
    least = linked.join(nodes.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("least"))
    by_node = linked.join(least, "component").select("node", F.col("least").alias("linked_id"))
    own = nodes.select("node", F.col("doc_id").alias("node_id")).join(by_node, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("linked_id", "node_id")).otherwise(F.col("doc_id"))
    return (
        table.drop("signature")
        .join(own, "node", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    removed = near_duplicates(docs, shingle_words).where("NOT kept").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns)
