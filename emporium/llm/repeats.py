"""Remove passages of 200 bytes or more that occur elsewhere in the corpus, by a distributed suffix array.

A suffix is compared on its first ``LENGTH`` bytes: two suffixes that agree on
them are a repeat. Sorting the suffixes at every byte would move two hundred
times the corpus, so most are settled before. Every window of ``LENGTH`` bytes
has a least hashed gram, which equal windows share; neighbouring windows with
the same gram form a stretch. Stretches whose gram occurs nowhere else hold no
repeat, and stretches found twice as a whole are all repeat. Only the others, at
the rims of repeated passages, are compared suffix by suffix. Stretches that
share a gram meet in one task, which sorts their suffixes. Where a gram has too
many different stretches for that, as at the rim of a passage that much of the
corpus quotes, its suffixes enter a common suffix array: sampled splitters deal
them out by their leading bytes, each range is sorted, and neighbours are
compared, also across the ranges' boundaries.

Equal texts are worked on once; a text is known by a 64-bit hash. Distinct texts are written in buckets by key, so
later joins move only positions, never texts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import stored, whole_groups
from emporium.llm.words import Texts, blocks, hash_prefixes, hash_ranges, repeated
from emporium.plans.storage import scratch_dir

LENGTH = 200
GRAM = 32
_GRAMS = LENGTH - GRAM + 1
_BLOCK = 1 << 20
#: Texts and suffixes sampled for each range of the suffix array.
SAMPLED_TEXTS = 16
SAMPLED_SUFFIXES = 64
#: Different stretches of one gram that are compared in one task.
GRAM_STRETCHES = 2048


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(texts: Texts) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with the same least gram.

    ``row``, ``start`` (of the first window, in the row), ``windows``, ``gram``,
    ``span`` (hash of all bytes of the windows) and ``again`` (whether the gram
    occurs more than once in the stretch).
    """
    if len(texts.data) < LENGTH:
        return {c: np.empty(0, np.int64) for c in ("row", "start", "windows", "gram", "span", "again")}
    sums = hash_prefixes(texts.data, lower=False)
    places = np.arange(len(texts.data) - GRAM + 1)
    grams = hash_ranges(sums, places, places + GRAM)
    least = _sliding_least(grams, _GRAMS)
    # A window ends in the row in which it starts.
    row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))[: len(least)]
    inside = places[: len(least)] + LENGTH <= texts.offsets[1:][row]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new), len(least))
    ends = np.minimum(stop[np.searchsorted(stop, starts, side="right")], texts.offsets[1:][row[starts]] - LENGTH + 1)
    gram = least[starts]
    first = grams[starts[:, None] + np.arange(_GRAMS)] == gram[:, None]
    last = grams[(ends - 1)[:, None] + np.arange(_GRAMS)] == gram[:, None]
    leftmost = starts + first.argmax(axis=1)
    rightmost = ends - 1 + _GRAMS - 1 - last[:, ::-1].argmax(axis=1)
    return {
        "row": row[starts],
        "start": starts - texts.offsets[row[starts]],
        "windows": ends - starts,
        "gram": gram.view(np.int64),
        "span": hash_ranges(sums, starts, ends - 1 + LENGTH).view(np.int64),
        "again": leftmost != rightmost,
    }


def _pieces(texts: Texts) -> Iterator[tuple[int, Texts]]:
    """The block itself, or a long single text in overlapping pieces with their places."""
    if texts.rows > 1 or len(texts.data) <= 2 * _BLOCK:
        yield 0, texts
        return
    for low in range(0, len(texts.data) - LENGTH + 1, _BLOCK):
        piece = texts.data[low : low + _BLOCK + LENGTH - 1]
        yield low, Texts(piece, np.array([0, len(piece)]))


def _all_stretches(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, "text", _BLOCK):
            for low, piece in _pieces(block):
                found = stretches(piece)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": rows.column("key").take(pa.array(found["row"])),
                        "copies": rows.column("copies").take(pa.array(found["row"])),
                        "start": pa.array(found["start"] + low, pa.int64()),
                        "windows": pa.array(found["windows"], pa.int64()),
                        "gram": pa.array(found["gram"]),
                        "span": pa.array(found["span"]),
                        "again": pa.array(found["again"].astype(bool)),
                    }
                )

    schema = "key long, copies long, start long, windows long, gram long, span long, again boolean"
    return texts.select("key", "copies", "text").mapInArrow(run, schema)


def _stretch_table(texts: DataFrame, gram_stretches: int) -> DataFrame:
    """Per text the stretches that matter.

    ``whole`` ones are repeats, and ``open`` ones are to be compared suffix by
    suffix; those with more than ``gram_stretches`` others are ``crowded``.
    """
    every = _all_stretches(texts)
    pick = F.xxhash64("key", "start")
    spans = every.groupBy("gram", "span").agg(
        F.sum("copies").alias("found"), F.min(pick).alias("least_pick"), F.max("again").alias("any_again")
    )
    grams = spans.groupBy("gram").agg(F.count("*").alias("spans"))
    matter = spans.join(grams, "gram").where("found > 1 OR spans > 1 OR any_again")
    whole = F.col("found") > 1
    # Of equal stretches one is compared with the others of the same gram.
    is_open = ((F.col("spans") > 1) | F.col("any_again")) & (pick == F.col("least_pick"))
    crowded = F.col("spans") > gram_stretches
    kept = every.select("gram", "span", "key", "start", "windows").join(matter, ["gram", "span"])
    kept = kept.select(
        "key", "start", "windows", "gram", whole.alias("whole"), is_open.alias("open"), crowded.alias("crowded")
    )
    return kept.where("whole OR open").groupBy("key").agg(
        F.collect_list(F.struct("start", "windows", "gram", "whole", "open", "crowded")).alias("stretches")
    )


def _lists(rows: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row and fields of every stretch in a batch."""
    lists = rows.column("stretches").fill_null([])
    fields = lists.type.value_type
    values = lists.flatten().flatten()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return owner, {fields[i].name: v.to_numpy(zero_copy_only=False) for i, v in enumerate(values)}


def _open_stretches(texts: DataFrame) -> DataFrame:
    """The bytes of the stretches to compare with those of the same gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, "text", _BLOCK):
            owner, found = _lists(rows)
            chosen = np.flatnonzero(found["open"] & ~found["crowded"].astype(bool))
            start, windows = found["start"][chosen], found["windows"][chosen]
            low = block.offsets[owner[chosen]] + start
            yield pa.RecordBatch.from_pydict(
                {
                    "gram": pa.array(found["gram"][chosen]),
                    "key": rows.column("key").take(pa.array(owner[chosen])),
                    "start": pa.array(start),
                    "settled": pa.array(found["whole"][chosen].astype(bool)),
                    "bytes": pa.array(
                        [block.data[a : a + n + LENGTH - 1].tobytes() for a, n in zip(low, windows)], pa.binary()
                    ),
                }
            )

    return texts.select("key", "text", "stretches").mapInArrow(
        run, "gram long, key long, start long, settled boolean, bytes binary"
    )


def _repeated_in_grams(open_stretches: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``windows`` of the runs of unsettled suffixes that equal another one of their gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["gram"]):
            data = pa.array(table.column("bytes").to_pylist(), pa.large_binary())
            offsets = np.frombuffer(data.buffers()[1], np.int64)[: len(data) + 1]
            sums = hash_prefixes(np.frombuffer(data.buffers()[2], np.uint8)[: offsets[-1]], lower=False)
            windows = np.diff(offsets) - LENGTH + 1
            owner = np.repeat(np.arange(len(windows)), windows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = place + offsets[owner]
            same = repeated(hash_ranges(sums, at, at + LENGTH)) & ~table.column("settled").to_numpy()[owner]
            joined = np.zeros(len(same) + 1, dtype=bool)
            joined[1:-1] = same[1:] & same[:-1] & (owner[1:] == owner[:-1])
            first = np.flatnonzero(same & ~joined[:-1])
            last = np.flatnonzero(same & ~joined[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(table.column("key").to_numpy()[owner[first]]),
                    pa.array(table.column("start").to_numpy()[owner[first]] + place[first]),
                    pa.array(last - first + 1),
                ],
                names=["key", "start", "windows"],
            )

    sorted_ = open_stretches.repartition("gram").sortWithinPartitions("gram")
    return sorted_.mapInArrow(run, "key long, start long, windows long")


def _leading_bytes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first eight bytes of each suffix as a number in the order of the bytes."""
    value = np.zeros(len(places), dtype=np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | data[places + i]
    return (value ^ np.uint64(1 << 63)).view(np.int64)


def _ranges(columns: Sequence[np.ndarray], splitters: np.ndarray) -> np.ndarray:
    """Number of splitters (rows in ascending order) at or before each row of ``columns``."""
    low = np.searchsorted(splitters[:, 0], columns[0], side="left")
    high = np.searchsorted(splitters[:, 0], columns[0], side="right")
    if len(columns) == 1:
        return high
    for value in np.unique(low[low < high]):
        tied = np.flatnonzero((low == value) & (low < high))
        low[tied] += _ranges([c[tied] for c in columns[1:]], splitters[value : high[tied[0]], 1:])
    return low


def _open_suffixes(texts: DataFrame, splitters: np.ndarray) -> DataFrame:
    """The suffixes to compare, with the range between the splitters to which each belongs.

    ``lead`` is the first eight bytes, ``rest`` a hash of all ``LENGTH``;
    ``settled`` suffixes are known repeats.
    """
    shared = texts.sparkSession.sparkContext.broadcast(splitters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, "text", _BLOCK):
            owner, found = _lists(rows)
            chosen = np.flatnonzero(found["open"] & found["crowded"])
            owner, start, windows, whole = (x[chosen] for x in (owner, *map(found.get, ("start", "windows", "whole"))))
            sums = hash_prefixes(block.data, lower=False)
            # A few stretches at a time: a window takes more room here than a byte of text.
            cuts = np.searchsorted(np.cumsum(windows), np.arange(0, windows.sum(), _BLOCK // 4))
            for low, high in zip(cuts, [*cuts[1:], len(windows)]):
                n = windows[low:high]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                own = np.repeat(owner[low:high], n)
                place = np.repeat(start[low:high], n) + step
                at = place + block.offsets[own]
                lead = _leading_bytes(block.data, at)
                rest = hash_ranges(sums, at, at + LENGTH).view(np.int64)
                key = rows.column("key").to_numpy()[own]
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": pa.array(_ranges([lead, rest, key], shared.value).astype(np.int32)),
                        "lead": pa.array(lead),
                        "rest": pa.array(rest),
                        "key": pa.array(key),
                        "start": pa.array(place),
                        "settled": pa.array(np.repeat(whole[low:high].astype(bool), n)),
                    }
                )

    return texts.select("key", "text", "stretches").mapInArrow(
        run, "range int, lead long, rest long, key long, start long, settled boolean"
    )


def _splitters(texts: DataFrame, ranges: int) -> np.ndarray:
    """Splitters of the suffixes' order, from those of a hashed sample of the texts."""
    enough = SAMPLED_TEXTS * ranges / max(1, texts.count())
    chosen = texts.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(min(1, enough) * (1 << 20)))
    suffixes = _open_suffixes(chosen, np.empty((0, 3), np.int64)).select("lead", "rest", "key")
    sample = suffixes.orderBy(F.xxhash64("key", "rest")).limit(SAMPLED_SUFFIXES * ranges).toPandas()
    ordered = sample.sort_values(["lead", "rest", "key"]).to_numpy(np.int64)
    return ordered[np.linspace(0, len(ordered), ranges, endpoint=False, dtype=int)[1:]] if len(ordered) else ordered


def _repeated_suffixes(suffixes: DataFrame, ranges: int) -> DataFrame:
    """``key`` and ``start`` of the unsettled suffixes that equal another one.

    The order is split also within equal suffixes, so a passage of a third of
    all texts fills many ranges. The first and last suffix of every range are
    compared with those of the others.
    """
    names = ["lead", "rest", "key", "start", "settled"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        held_same, first = False, True

        def out(rows: pa.Table, same: np.ndarray, edge: np.ndarray) -> Iterator[pa.RecordBatch]:
            wanted = edge | (same & ~rows.column("settled").to_numpy())
            rows = rows.append_column("same", pa.array(same)).append_column("edge", pa.array(edge))
            yield from rows.filter(pa.array(wanted)).combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            lead, rest = table.column("lead").to_numpy(), table.column("rest").to_numpy()
            equal = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
            same = np.zeros(len(lead), dtype=bool)
            same[1:] |= equal
            same[:-1] |= equal
            same[0] |= held_same
            edge = np.zeros(len(lead), dtype=bool)
            edge[0] = first and len(lead) > 1
            yield from out(table.slice(0, len(lead) - 1), same[:-1], edge[:-1])
            first = first and len(lead) == 1
            held, held_same = table.slice(len(lead) - 1), bool(same[-1])
        if held is not None:
            yield from out(held, np.array([held_same]), np.array([True]))

    ordered = suffixes.repartitionById(ranges, "range").sortWithinPartitions("lead", "rest")
    schema = "lead long, rest long, key long, start long, settled boolean, same boolean, edge boolean"
    compared = stored(ordered.select(*names).mapInArrow(run, schema), "repeat-suffixes")
    edges = compared.where("edge")
    across = edges.groupBy("lead", "rest").agg(F.count("*").alias("edges")).where("edges > 1")
    at_edges = edges.where("NOT same AND NOT settled").join(across, ["lead", "rest"])
    return compared.where("same AND NOT settled").select("key", "start").union(at_edges.select("key", "start"))


def _removal(texts: DataFrame) -> DataFrame:
    """Cut the repeats out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in blocks(batches, "text", _BLOCK):
            cover = np.zeros(len(block.data) + 1, dtype=np.int32)

            def mark(owner: np.ndarray, start: np.ndarray, windows: np.ndarray) -> None:
                at = block.offsets[owner] + start
                np.add.at(cover, at, 1)
                np.add.at(cover, at + windows + LENGTH - 1, -1)

            size = np.diff(block.offsets)
            copied = np.flatnonzero((rows.column("copies").to_numpy() > 1) & (size >= LENGTH))
            mark(copied, np.zeros(len(copied), np.int64), size[copied] - LENGTH + 1)
            owner, found = _lists(rows)
            mark(owner, found["start"], found["windows"])

            gone = np.cumsum(cover[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = block.offsets[:-1][size > 0]
            begins[heads] = gone[heads]
            kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets, block.offsets[1:])]
            counted = [np.concatenate(([0], np.cumsum(flags)))[block.offsets] for flags in (gone, begins)]
            yield pa.RecordBatch.from_pydict(
                {
                    "key": rows.column("key"),
                    "n_bytes": pa.array(size, pa.int64()),
                    "n_removed": pa.array(np.diff(counted[0]), pa.int64()),
                    "n_spans": pa.array(np.diff(counted[1]), pa.int64()),
                    "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                    # A repeat may begin or end within a character.
                    "kept_text": pa.array([k.decode("utf-8", "ignore") for k in kept]),
                }
            )

    schema = "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return texts.select("key", "copies", "text", "stretches").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, gram_stretches: int = GRAM_STRETCHES) -> DataFrame:
    """All columns of ``docs`` with what remains of each text.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` (of the remaining bytes) and ``kept_text``; input columns of
    these names are replaced. A byte is removed if a string of 200 bytes that
    covers it also starts elsewhere, in the same text or another; every
    occurrence goes, the first included. Texts are taken as UTF-8 bytes, null
    as none. Rows that repeat a text of 200 bytes or more lose it.
    """
    spark = docs.sparkSession
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(*[c for c in docs.columns if c not in added], F.xxhash64(text).alias("_key"))
    name = f"repeat_texts_{uuid.uuid4().hex}"
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.xxhash64(text).alias("key"), text.alias("text"))
        .groupBy("key")  # copies of a text meet within each task first, so a common one isn't sent whole time and again
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
        .repartition(count, "key")
        .write.bucketBy(count, "key")
        .option("compression", "zstd")
        .option("path", scratch_dir(spark, "repeat-texts"))
        .saveAsTable(name)
    )
    texts = spark.table(name)
    # The plan knows files and buckets by now; the name was only needed to write them, and the files stay.
    spark.sql(f"DROP TABLE {name}")
    found = stored(
        _stretch_table(texts.where(F.octet_length("text") >= LENGTH), gram_stretches), "repeat-stretches"
    )
    few = found.where(F.exists("stretches", lambda s: s["open"] & ~s["crowded"]))
    repeats = _repeated_in_grams(_open_stretches(texts.join(few, "key")))
    crowded = texts.join(found.where(F.exists("stretches", lambda s: s["open"] & s["crowded"])), "key")
    single = _repeated_suffixes(_open_suffixes(crowded, _splitters(crowded, count)), count)
    whole = found.select("key", F.explode(F.filter("stretches", lambda s: s["whole"])).alias("s"))
    removed = whole.select("key", "s.start", "s.windows").union(repeats).union(single.withColumn("windows", F.lit(1)))
    removed = stored(
        removed.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("stretches")), "repeat-removed"
    )
    results = _removal(texts.join(removed, "key", "left")).withColumnRenamed("key", "_key")
    return keyed.join(results, "_key").drop("_key")


def documents_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and the hash of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out; documents of which no word remains go."""
    cut = remove_repeats(docs).withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
