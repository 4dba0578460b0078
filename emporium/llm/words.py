"""Hashed words of whole texts, computed for many rows at once in numpy.

Tasks receive Arrow batches, cut into blocks of a few megabytes, and every
function here works on the bytes of a whole block. A word is a maximal run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; words never cross rows. Each word becomes a 64-bit hash of its bytes,
so a block of texts is one integer array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. Arrays of eight bytes per text byte stay small, whatever the batch size.
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20210).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _ascii_lower(codes: np.ndarray) -> np.ndarray:
    lowered = codes.copy()
    lowered[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return lowered


_LOWER_CODES = _ascii_lower(_BYTE_CODES)


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of a block of rows; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """Words of a block: their hashes and byte ranges; row i has words ``row_offsets[i]`` to ``row_offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_offsets: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.row_offsets) - 1), np.diff(self.row_offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return Texts(raw, offsets - offsets[0])


def blocks(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text, or one row that has more."""
    for batch in batches:
        texts = texts_of(batch.column(column))
        start = 0
        while start < texts.rows:
            limit = texts.offsets[start] + max_bytes
            stop = max(start + 1, int(np.searchsorted(texts.offsets, limit, side="right")) - 1)
            low, high = texts.offsets[start], texts.offsets[stop]
            yield batch.slice(start, stop - start), Texts(texts.data[low:high], texts.offsets[start : stop + 1] - low)
            start = stop


@lru_cache(maxsize=1)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(_BASE_INVERSE)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return _powers_up_to(max(BLOCK_BYTES, 1 << int(size).bit_length()))


def hash_prefixes(data: np.ndarray, lower: bool) -> np.ndarray:
    """Running sums from which the hash of any byte range follows; see ``hash_ranges``."""
    power, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * power[: len(data)], out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal ranges have equal hashes wherever they stand."""
    _, inverse = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_ranges(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the word offsets of the rows."""
    size = len(texts.data)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(_SPACE[texts.data], out=inside[:size])
    edges = np.empty(size + 1, dtype=bool)
    edges[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=edges[1:])
    starts = edges & inside
    ends = edges & ~inside
    # A row that begins inside a run of word bytes ends the word of the row before it.
    joints = texts.offsets[1:-1]
    joints = joints[(joints > 0) & (joints < size)]
    joints = joints[inside[joints] & inside[joints - 1]]
    starts[joints] = True
    ends[joints] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, texts.offsets)


def class_runs(texts: Texts, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of maximal runs of one byte class other than 0, and the runs' offsets by row.

    ``classes`` has the class of each of the 256 bytes. Runs never cross rows.
    """
    code = classes[texts.data]
    change = np.ones(len(code) + 1, dtype=bool)
    np.not_equal(code[1:], code[:-1], out=change[1:-1])
    change[texts.offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    keep = code[starts] != 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(starts, texts.offsets)


def words_of(texts: Texts, lower: bool = False) -> Words:
    """All words of a block; ``lower`` reads A-Z as a-z."""
    starts, ends, row_offsets = word_ranges(texts)
    return Words(hash_ranges(hash_prefixes(texts.data, lower), starts, ends), starts, ends, row_offsets)


def word_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within a row, and the runs' offsets by row.

    A row with fewer words has no run.
    """
    total = len(words.hashes)
    counts = np.maximum(np.diff(words.row_offsets) - (length - 1), 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    if total < length:
        return np.empty(0, np.uint64), offsets
    runs = np.zeros(total - length + 1, dtype=np.uint64)
    for place in range(length):
        runs *= np.uint64(_BASE)
        runs += words.hashes[place : place + len(runs)]
    keep = np.arange(offsets[-1]) + np.repeat(words.row_offsets[:-1] - offsets[:-1], counts)
    return mix(runs[keep]), offsets


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(hashes, twice) if len(twice) else np.zeros(len(hashes), dtype=bool)
