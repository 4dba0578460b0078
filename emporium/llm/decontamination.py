"""Find benchmark items in documents, also reworded ones, by the words they share.

An item can only stand in a text where a stretch of its length has enough of its
words. So the words of every item are counted in every line of a few words of
all documents, and sums over neighbouring lines rule out what has too few. In
what is left, each stretch is compared word by word: how much of the item stands
there in the same order, and whether the item's end, its answer, does. No item
that this comparison accepts is lost before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.words import Texts, blocks, class_runs, hash_prefixes, hash_ranges, texts_of

BUCKETS = 1 << 13
LINE_WORDS = 8
#: Items with more words are looked for in equal parts, so that counts fit a byte.
PART_WORDS = 64
#: An item counts as found if this share of its words stands in order in a stretch of its length,
FOUND_FROM = 0.8
#: or this share together with its last words, the answer.
REWORDED_FROM = 0.6
ANSWER_WORDS = 4
#: Items compared in one pass over the documents,
ITEMS_AT_ONCE = 10_000
#: and those counted together, so that their table stays in the processor's cache.
TABLE_ITEMS = 256

_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[[b for b in range(256) if b >= 0x80 or chr(b).isalnum()]] = 1


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters and digits, A-Z as a-z, and the rows' offsets among them."""
    starts, ends, offsets = class_runs(texts, _CLASSES)
    return hash_ranges(hash_prefixes(texts.data, lower=True), starts, ends), offsets


def _buckets(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _lines(buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms in lines of ``LINE_WORDS``, each row from a new line, filled up with an extra bucket; and lines by row."""
    count = np.diff(offsets)
    lines = -(-count // LINE_WORDS)
    line_offsets = np.concatenate(([0], np.cumsum(lines)))
    table = np.full(line_offsets[-1] * LINE_WORDS, BUCKETS, dtype=np.int64)
    table[np.arange(len(buckets)) + np.repeat(line_offsets[:-1] * LINE_WORDS - offsets[:-1], count)] = buckets
    return table.reshape(-1, LINE_WORDS), line_offsets


def _counts(members: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Words of each item in each line; ``members`` has a row per bucket and a column per item."""
    out = np.zeros((len(lines), members.shape[1]), dtype=np.uint8)
    for low in range(0, len(lines), 1024):  # some lines at a time stay in the processor's cache
        part, sums = lines[low : low + 1024], out[low : low + 1024]
        for column in part.T:
            sums += members[column]
    return out


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & every
    return len(item) - row.bit_count()


@dataclass(frozen=True)
class Items:
    """Benchmark items: ids and terms."""

    ids: list
    terms: list[np.ndarray]

    def tables(self) -> list[ItemTable]:
        """The items, some in each table, by the number of lines to search at once."""
        size = np.array([len(t) for t in self.terms], dtype=np.int64)
        parts = -(-size // PART_WORDS)
        span = -(-(-(-size // parts) + LINE_WORDS - 1) // LINE_WORDS)
        order = np.argsort(span, kind="stable")
        chosen = [order[low : low + TABLE_ITEMS] for low in range(0, len(order), TABLE_ITEMS)]
        return [ItemTable(c, [self.terms[i] for i in c], span[c], parts[c]) for c in chosen]


class ItemTable:
    """Finds the lines from which on an item may stand, for some items at once.

    A stretch as long as the item, cut into as many parts as the item, has in
    one of them at least the average of the words needed. Wherever that part
    begins in a line, the ``span`` of lines from there on holds it. For items of
    one part, the words must also stand in order there. Words of neighbouring
    rows and words in the same bucket may add to a count, never take from it.
    """

    def __init__(self, items: np.ndarray, terms: list[np.ndarray], span: np.ndarray, parts: np.ndarray) -> None:
        self.items, self.span = items, span
        self.size = np.array([len(t) for t in terms])
        needed = np.ceil(REWORDED_FROM * self.size / parts - 1e-9)
        self.least = needed.astype(np.uint8)
        self.least_in_order = np.where(parts == 1, needed, 0)
        # The number of each bucket among those of the item, and a bit for each place it has there.
        self.numbers = np.zeros((BUCKETS + 1, len(items)), dtype=np.uint8)
        self.places = np.zeros((len(items), PART_WORDS + 1), dtype=np.uint64)
        for column, own in enumerate(terms):
            buckets, number = np.unique(_buckets(own), return_inverse=True)
            if parts[column] == 1:
                self.numbers[buckets, column] = np.arange(1, len(buckets) + 1)
                np.bitwise_or.at(self.places[column], number + 1, np.uint64(1) << np.arange(len(own), dtype=np.uint64))
            else:
                self.numbers[buckets, column] = 1
        self.members = (self.numbers > 0).astype(np.uint8)

    def candidates(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lines and items that may stand there."""
        counts = _counts(self.members, lines)
        sums, summed = counts.copy(), 1
        found = []
        for span in np.unique(self.span):
            low, high = np.searchsorted(self.span, (span, span + 1))
            for summed in range(summed, span):
                sums[: max(0, len(lines) - summed), low:] += counts[summed:, low:]
            summed = span
            line, column = np.divmod(np.flatnonzero(sums[:, low:high] >= self.least[low:high]), high - low)
            column += low
            enough = self._in_order(lines.ravel(), line, column) >= self.least_in_order[column]
            found.append((line[enough], self.items[column[enough]]))
        line, item = zip(*found)
        return np.concatenate(line), np.concatenate(item)

    def _in_order(self, buckets: np.ndarray, line: np.ndarray, column: np.ndarray) -> np.ndarray:
        """``common_in_order`` of many items of one part, each with all stretches that begin in its line."""
        if not len(line):
            return np.zeros(0)
        size = min(int(self.size[column].max()), PART_WORDS)
        margin = size // 8
        row = np.full(len(line), ~np.uint64(0))
        for step in range(-margin, LINE_WORDS + size + margin):
            place = np.clip(line * LINE_WORDS + step, 0, len(buckets) - 1)
            number = self.numbers.ravel().take(buckets[place] * len(self.items) + column)
            hit = row & self.places.ravel().take(column * (PART_WORDS + 1) + number)
            row = (row + hit) | (row - hit)
        return np.bitwise_count(~row)


def _share_found(item: np.ndarray, text: np.ndarray, starts: np.ndarray) -> float:
    """Largest share of the item found in order in a stretch of its length from one of ``starts``; 0 if not enough."""
    size = len(item)
    width, margin = min(len(text), size), size // 8
    starts = np.unique(np.clip(starts, 0, len(text) - width))
    low = starts[0]
    known = np.concatenate(([0], np.cumsum(np.isin(text[low : starts[-1] + width], item))))
    words = known[starts - low + width] - known[starts - low]
    enough = words >= REWORDED_FROM * size
    starts = starts[enough]
    answer = item[-ANSWER_WORDS:]
    best = 0.0
    # Stretches that begin near each other are compared at once first: none has more of the item than all together.
    groups = np.split(starts, np.flatnonzero(np.diff(starts // max(LINE_WORDS, size // 2))) + 1) if len(starts) else []
    while groups:
        group = groups.pop()
        stretch = text[max(0, group[0] - margin) : group[-1] + width + margin]
        share = common_in_order(item, stretch) / size
        if share <= best or share < REWORDED_FROM:
            continue
        if len(group) > 1:
            groups += np.array_split(group, 2)
            continue
        ends = np.lib.stride_tricks.sliding_window_view(stretch, len(answer)) if len(stretch) >= len(answer) else []
        if share >= FOUND_FROM or (len(ends) and (ends == answer).all(axis=1).any()):
            best = share
    return best


def _search(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        tables = wanted.tables()
        for rows, texts in blocks(batches, "text"):
            terms, offsets = terms_of(texts)
            lines, line_offsets = _lines(_buckets(terms), offsets)
            near = [np.empty((2, 0), dtype=np.int64), *(table.candidates(lines) for table in tables)]
            line, item = np.concatenate(near, axis=1)
            owner = np.searchsorted(line_offsets, line, side="right") - 1
            order = np.lexsort((line, item, owner))
            line, item, owner = line[order], item[order], owner[order]
            first = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(item, prepend=-1))
            found = []
            for low, high in zip(first, [*first[1:], len(line)]):
                row, own = owner[low], wanted.terms[item[low]]
                # A later part of a long item may be what was found, so the item may begin before.
                back = len(own) if len(own) > PART_WORDS else 0
                begin = (line[low:high] - line_offsets[row]) * LINE_WORDS
                starts = (begin[:, None] + np.arange(-back, LINE_WORDS)).ravel()
                share = _share_found(own, terms[offsets[row] : offsets[row + 1]], starts)
                if share:
                    found.append((row, wanted.ids[item[low]], share))
            owners, ids, shares = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(owners, pa.int64())),
                    pa.array(ids, pa.string()),
                    pa.array(shares, pa.float64()),
                ],
                names=["doc_id", "item", "share"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, item string, share double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` (of the item found in order) of every benchmark item in a document.

    ``benchmark`` has ``item_id`` and ``text``. Items are compared with all
    documents some thousands at a time. Items and texts without words match
    nothing; an item of few words is found wherever these stand. Repeated rows
    give repeated results.
    """
    kind = benchmark.schema["item_id"].dataType
    passes = max(1, -(-benchmark.count() // ITEMS_AT_ONCE) * 2 - 1)  # hashed parts differ in size
    found = None
    for part in range(passes):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        table = chosen.select(F.col("item_id").cast("string").alias("id"), "text").toPandas()
        terms, offsets = terms_of(texts_of(pa.array(table["text"], pa.string(), from_pandas=True)))
        filled = np.flatnonzero(np.diff(offsets) > 0)
        items = Items([table["id"][i] for i in filled], [terms[offsets[i] : offsets[i + 1]] for i in filled])
        leaks = _search(docs, items)
        found = leaks if found is None else found.union(leaks)
    return found.select("doc_id", F.col("item").cast(kind).alias("item_id"), "share")


def documents_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaking = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
