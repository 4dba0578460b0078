"""Align the tokens of two tokenizers, and count over all documents which tokens stand for each other.

Two tokens are linked where their bytes overlap. For every pair of linked
tokens, an inverted index holds bitmaps of documents: within a block of
documents, bit planes say which documents link the pair, and how often (plane k
stands for 2**k links). Only words of 64 documents with a bit set are kept.
Population counts of the merged planes give the links and documents of a pair;
through the same bitmaps, the counts return to the documents.

Neither tokenizer joins bytes across the border between a visible character and
a space. So texts are cut there, and each different piece of a block is encoded
and aligned once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.tables import stored, whole_groups
from emporium.llm.words import Texts, blocks, texts_of

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: Bytes of text whose documents share bitmaps.
BLOCK_BYTES = 2 << 20
#: Longest piece, in characters, for the faster of two encoders with equal results; its pattern fails on long white space.
SHORT_PIECE = 1000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Place of a word of 64 documents within a plane; planes follow each other at this distance.
PLANE_WORDS = 1 << 16

_SPACE = 0x20
#: Bytes that end a visible character for sure: ASCII ones, and any after the first byte of a two-byte letter.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True


@dataclass(frozen=True)
class Alignment:
    """``documents``: one row per document. ``pairs``: ``a``, ``b``, ``documents``, ``links``, ``best`` of linked token ids."""

    documents: DataFrame
    pairs: DataFrame


class _Entries:
    """The bytes of every token of one tokenizer."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.array([len(entry) for entry in entries])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def spell(self, tokens: np.ndarray) -> np.ndarray:
        """The bytes of all ``tokens``, joined."""
        sizes = self.sizes[tokens]
        return self.data[np.arange(sizes.sum()) + np.repeat(self.starts[tokens] - np.cumsum(sizes) + sizes, sizes)]


class _Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        # One thread per task: Spark has given the other cores to other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_buffer(byte_model)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        # Byte-level entries show printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [byte for byte in range(256) if byte not in set(shown)]
        table = {byte: byte for byte in shown} | {0x100 + i: byte for i, byte in enumerate(hidden)}
        vocabulary = json.loads(byte_model)["model"]["vocab"]
        first = [b""] * self.byte_level.get_vocab_size()
        for entry, token in vocabulary.items():
            first[token] = entry.translate(table).encode("latin-1")
        # Ids grow in the order in which entries merge, so they are ranks too. Special entries are plain text here.
        special = {token for token, added in self.byte_level.get_added_tokens_decoder().items() if added.special}
        ranks = {first[token]: token for token in vocabulary.values() if token not in special}
        self.ranked = Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        second = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.entries = (_Entries(first), _Entries(second))
        #: Whether no token crosses from a visible character to a space, so that texts may be cut there.
        self.may_cut = not any(re.search("[^▁]▁", name) for name in names)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text, which begins with a space; the second tokenizer adds its own."""
        first = [
            self.ranked.encode_ordinary(text)
            if len(text) <= SHORT_PIECE
            else self.byte_level.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        return first, self.pieces.encode([text[1:] for text in texts], num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(byte_model: bytes, piece_model: bytes) -> _Tokenizers:
    return _Tokenizers(byte_model, piece_model)


@lru_cache(maxsize=1)
def _decimals(size: int) -> np.ndarray:
    """Every id as text, followed by one of the three separators."""
    return np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(size)], dtype=object)


def _cut(texts: Texts, may_cut: bool) -> tuple[pa.Array, np.ndarray]:
    """Pieces of the texts, a space put before each text, and the pieces' offsets by row."""
    data = np.insert(texts.data, texts.offsets[:-1], _SPACE)
    rows = texts.offsets + np.arange(len(texts.offsets))
    begins = np.zeros(len(data) + 1, bool)
    if may_cut:
        visible = _VISIBLE[data]
        visible[1:] |= _TWO_BYTES[data[:-1]]
        begins[1:-1] = (data[1:] == _SPACE) & visible[:-1]
        # A single space at the end stays with its word: the second tokenizer can't be given it alone.
        begins[rows[1:] - 1] = False
    begins[rows] = True
    starts = np.flatnonzero(begins)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, rows)


@dataclass(frozen=True)
class _Aligned:
    """Different pieces with their groups as text, counts (a, b, groups, links), and links by piece."""

    right: np.ndarray
    groups: list[str]
    counts: np.ndarray
    links: np.ndarray
    link_offsets: np.ndarray


def _align(pieces: pa.Array, tokenizers: _Tokenizers) -> _Aligned:
    own = texts_of(pieces)
    right = np.ones(own.rows, bool)
    tokens, owners = [], []
    for found, entries in zip(tokenizers.encode(pieces.to_pylist()), tokenizers.entries):
        counts = np.fromiter(map(len, found), np.int64, len(found))
        tokens.append(np.fromiter(chain.from_iterable(found), np.int64, counts.sum()))
        owners.append(np.repeat(np.arange(own.rows), counts))
        # Pieces of another length than their tokens are wrong; the others are compared byte by byte.
        same = np.bincount(owners[-1], entries.sizes[tokens[-1]], own.rows) == np.diff(own.offsets)
        bytes_owner = np.repeat(np.arange(own.rows), np.diff(own.offsets))
        spelled, given = entries.spell(tokens[-1][same[owners[-1]]]), same[bytes_owner]
        same[bytes_owner[given][spelled != own.data[given]]] = False
        right &= same
    for side, owner in enumerate(owners):
        keep = right[owner]
        tokens[side], owners[side] = tokens[side][keep], owner[keep]

    # Both sides spell the same bytes, so ends compare across them. A link ends where either token does, a group where both do.
    ends = [np.cumsum(entries.sizes[side]) - 1 for side, entries in zip(tokens, tokenizers.entries)]
    is_end = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 0), bool)
    for flags, end in zip(is_end, ends):
        flags[end] = True
    link_ends = np.flatnonzero(is_end.any(axis=0))
    linked = [(np.cumsum(flags) - flags)[link_ends] for flags in is_end]
    is_group_end = is_end.all(axis=0)
    groups = [(np.cumsum(is_group_end) - is_group_end)[end] for end in ends]

    decimals = _decimals(max(len(entries.sizes) for entries in tokenizers.entries))
    texts = np.empty(sum(map(len, tokens)), object)
    before = [np.searchsorted(groups[1], groups[0], side="left"), np.searchsorted(groups[0], groups[1], side="right")]
    for mark, (side, group, others) in enumerate(zip(tokens, groups, before), start=1):
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        texts[np.arange(len(group)) + others] = decimals[side, last * mark]
    ordered = texts.tolist()
    link_owners = owners[0][linked[0]]
    counted = (*owners, owners[0][is_group_end[ends[0]]], link_owners)
    counts = np.stack([np.bincount(owner, minlength=own.rows) for owner in counted], axis=1)
    offsets = np.concatenate(([0], np.cumsum(counts[:, 0] + counts[:, 1]))).tolist()
    return _Aligned(
        right,
        ["".join(ordered[low:high]) for low, high in zip(offsets, offsets[1:])],
        counts,
        tokens[0][linked[0]] << 32 | tokens[1][linked[1]],
        np.concatenate(([0], np.cumsum(counts[:, 3]))),
    )


def _bitmaps(rows: np.ndarray, codes: np.ndarray, aligned: _Aligned) -> pa.StructArray:
    """For each pair of the block, its planes' words that have a bit, and the population counts."""
    pairs, pair = np.unique(aligned.links, return_inverse=True)
    many = aligned.counts[codes, 3]
    which = np.arange(many.sum()) + np.repeat(aligned.link_offsets[codes] - np.cumsum(many) + many, many)
    # Links in the order of pair and document: the length of a run says how often a document links a pair.
    links = np.sort(pair[which] * (PLANE_WORDS * 64) + np.repeat(rows, many))
    begins = np.flatnonzero(np.append(True, links[1:] != links[:-1])[: len(links)])
    times = np.diff(begins, append=len(links))
    words, bits = np.divmod(links[begins], 64)
    documents = np.bincount(words // PLANE_WORDS, minlength=len(pairs))
    bits = np.uint64(1) << bits.astype(np.uint64)

    found = [(np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)]
    for plane in range(int(times.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(times >> plane & 1)
        if not len(chosen):
            continue
        begins = np.flatnonzero(np.append(True, words[chosen][1:] != words[chosen][:-1]))
        owner, word = np.divmod(words[chosen][begins], PLANE_WORDS)
        found.append((owner, word + plane * PLANE_WORDS, np.bitwise_or.reduceat(bits[chosen], begins)))
    owner, place, bits = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(owner, kind="stable")
    owner, place, bits = owner[order], place[order], bits[order]
    present = np.flatnonzero(documents)
    offsets = np.searchsorted(owner, np.append(present, len(pairs))).astype(np.int32)
    links = np.bitwise_count(bits).astype(np.int64) << place // PLANE_WORDS
    return pa.StructArray.from_arrays(
        [
            pa.array(pairs[present] >> 32, pa.int32()),
            pa.array(pairs[present] & 0xFFFFFFFF, pa.int32()),
            pa.array(documents[present]),
            pa.array(np.diff(np.concatenate(([0], np.cumsum(links)))[offsets])),
            pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(bits.view(np.int64))),
        ],
        names=["a", "b", "documents", "links", "places", "bits"],
    )


POSTING = "struct<a:int,b:int,documents:long,links:long,places:array<int>,bits:array<long>>"


def encode_and_align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Rows of two kinds: documents with their aligned groups, and postings of linked pairs; ``block`` ties them together.

    Document rows have ``place``, ``doc_id``, the four counts and ``groups``: ids
    of the first tokenizer, ``|``, those of the second, for each stretch of bytes
    that both cut alike, joined by ``;``. Posting rows have ``posting`` alone.
    """
    models = []
    for path in (byte_tokenizer, piece_tokenizer):
        with open(path, "rb") as file:
            models.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(models)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ("n_a", "n_b", "n_groups", "n_links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for batch, texts in blocks(batches, "text", BLOCK_BYTES):
            pieces, offsets = _cut(texts, tokenizers.may_cut)
            encoded = pieces.dictionary_encode()
            aligned = _align(encoded.dictionary, tokenizers)
            codes = encoded.indices.to_numpy().astype(np.int64)
            rows = np.repeat(np.arange(texts.rows), np.diff(offsets))
            wrong = np.bincount(rows, ~aligned.right[codes], texts.rows) > 0
            wrong |= np.diff(texts.offsets) == 0
            keep = ~wrong[rows]
            rows, codes = rows[keep], codes[keep]
            sums = [np.bincount(rows, aligned.counts[codes, i], texts.rows).astype(np.int64) for i in range(4)]
            bounds = np.searchsorted(rows, np.arange(texts.rows + 1))
            listed = codes.tolist()
            groups = [
                "".join(map(aligned.groups.__getitem__, listed[low:high]))[:-1] for low, high in zip(bounds[:-1], bounds[1:])
            ]
            postings = _bitmaps(rows, codes, aligned)
            columns = {
                "place": pa.array(np.arange(texts.rows), pa.int32()),
                "doc_id": batch.column("doc_id"),
                **{name: pa.array(values) for name, values in zip(counts, sums)},
                "groups": pa.array(groups, pa.string()),
            }
            empty = {name: pa.nulls(len(postings), column.type) for name, column in columns.items()}
            for part, posting in ((columns, pa.nulls(texts.rows, postings.type)), (empty, postings)):
                yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(posting), pa.int64()), **part, "posting": posting})
            block += 1

    schema = f"block long, place int, doc_id {id_type}, {', '.join(f'{c} long' for c in counts)}, groups string, posting {POSTING}"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _returned(scored: DataFrame) -> DataFrame:
    """Through the bitmaps, sums over each document's links: how many have the best count, and all counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, ["block"]):
            for low, high in zip(offsets[:-1], offsets[1:]):
                part = table.slice(low, high - low).combine_chunks()
                sizes = part.column("places").combine_chunks().value_lengths().to_numpy()
                place = part.column("places").combine_chunks().flatten().to_numpy()
                bits = part.column("bits").combine_chunks().flatten().to_numpy()
                best, count = (np.repeat(part.column(c).to_numpy().astype(np.int64), sizes) for c in ("best", "links"))
                sums = np.zeros((2, 64 * (int((place % PLANE_WORDS).max()) + 1)), np.int64)
                for bit in range(64):
                    has = np.flatnonzero(bits >> bit & 1)
                    plane, word = np.divmod(place[has], PLANE_WORDS)
                    for total, value in zip(sums, (best, count)):
                        np.add.at(total, word * 64 + bit, value[has] << plane)
                rows = np.flatnonzero(sums[1])
                columns = [np.full(len(rows), part.column("block")[0].as_py()), rows.astype(np.int32), *sums[:, rows]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "place", "n_best", "count_sum"])

    by_block = scored.repartition("block").sortWithinPartitions("block")
    return by_block.mapInArrow(run, "block long, place int, n_best long, count_sum long")


def align_tokenizers(aligned: DataFrame) -> Alignment:
    """Pair counts over all documents and their sums per document, from the stored rows of ``encode_and_align``.

    ``best`` pairs have the highest number of links of all pairs with their
    ``b``, ties included. Documents keep the columns of ``aligned`` and gain
    ``n_best`` and ``count_sum``. Null and empty texts, and those that a tokenizer
    doesn't give back byte by byte, have no tokens: their counts are 0. Repeated
    rows count each time, and a null ``doc_id`` is kept.
    """
    postings = aligned.where("posting IS NOT NULL").select("block", "posting.*")
    totals = postings.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    # A token has at most as many partners as the other tokenizer has tokens.
    best = F.max("links").over(Window.partitionBy("b")) == F.col("links")
    pairs = stored(totals.withColumn("best", best), "token-pairs")
    scored = postings.drop("documents", "links").join(pairs.drop("documents"), ["a", "b"])
    documents = aligned.where("posting IS NULL").drop("posting")
    found = documents.join(_returned(scored.drop("a", "b")), ["block", "place"], "left").drop("block", "place")
    return Alignment(found.fillna(0, ["n_best", "count_sum"]), pairs)


def documents_alignment(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Counts of aligned tokens of every document, and a digest of the groups.

    The tokenizers lie in ``tokenizers_dir``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aligned = encode_and_align(docs, os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    documents = align_tokenizers(stored(aligned.withColumn("groups", digest), "token-alignment")).documents
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return documents.select(*columns, F.col("groups").alias("groups_sha256"))
