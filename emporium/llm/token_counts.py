"""Count the tokens of documents in flat token files that have no index.

A file is a row of 16-bit token ids in which an end-of-document id follows every
document. Files are searched in blocks, each by one vectorised comparison. A
document may begin in an earlier block: a running maximum over the blocks' last
separators says where, and a running sum gives the documents' numbers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.files import new_file, read_ranges
from emporium.llm.tables import stored
from emporium.plans.storage import scratch_dir

END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 4 << 20
#: Blocks that one task searches.
TASK_BLOCKS = 8
#: Rank file, in the folder that the environment variable ``TOKENIZER_DIR`` names, that is used unless another is given.
TOKENIZER = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the pattern, which would run out of stack on a million characters of it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes):
    import tiktoken

    lines = (line.split() for line in rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding, text: str) -> list[int]:
    """Token ids of ``text``, long white space included.

    The pattern takes white space as one piece, but for its last character if
    text follows: that one goes with what follows. Long runs are cut so by hand.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode_ordinary(text[done : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode every text and append it to its task's file; returns ``file``, ``place`` (from 0) and ``doc_id``.

    ``tokenizer`` is a rank file of fewer than 2**16 tokens; tasks get its
    content, so it may lie on the driver alone. Null texts are documents
    without tokens.
    """
    with open(tokenizer, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, stream, place = _encoding(shared.value), None, 0
        for batch in batches:
            if stream is None and batch.num_rows:
                uri, stream = new_file(folder, ".tokens")
            for text in batch.column("text").to_pylist():
                ids = encode(encoding, text or "")
                stream.write(np.array([*ids, END_OF_DOCUMENT], dtype="<u2").tobytes())
            if batch.num_rows:
                places = pa.array(np.arange(place, place + batch.num_rows))
                place += batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uri] * batch.num_rows), places, batch.column("doc_id")], names=["file", "place", "doc_id"]
                )
        if stream is not None:
            stream.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(run, f"file string, place long, doc_id {kind}")
    return stored(rows, "token-files")


def _sizes(files: DataFrame) -> DataFrame:
    """``file`` and ``tokens`` of each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            found = [fs.FileSystem.from_uri(uri) for uri in batch.column("file").to_pylist()]
            size = [store.get_file_info(path).size // 2 for store, path in found]
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(size, pa.int64())], names=["file", "tokens"])

    return files.select("file").mapInArrow(run, "file string, tokens long")


def count_tokens(files: DataFrame, end: int = END_OF_DOCUMENT, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``place`` (from 0), ``start`` and ``n_tokens`` of every document in the files named by ``files``.

    Separators are not counted. Tokens after the last separator are a document
    too; an empty file has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, tokens in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "tokens"))):
                low = block * block_tokens
                high = min(tokens, low + block_tokens)
                (data,) = read_ranges(file, [(2 * low, 2 * (high - low))])
                ids = np.frombuffer(data, "<u2")
                ends = np.flatnonzero(ids == end) + low
                if high == tokens and ids[-1] != end:
                    ends = np.append(ends, tokens)
                before = np.concatenate(([-1], ends[:-1]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "file": pa.array([file] * len(ends), pa.string()),
                        "block": pa.array([block] * len(ends), pa.int64()),
                        "within": pa.array(np.arange(len(ends))),
                        "end": pa.array(ends, pa.int64()),
                        "before": pa.array(before[: len(ends)], pa.int64(), mask=np.arange(len(ends)) == 0),
                    }
                )

    last = F.floor((F.col("tokens") - 1) / block_tokens)
    parts = _sizes(files).where("tokens > 0").select("file", "tokens", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    # Rows of blocks are small but stand for much to read, so the number of tasks follows the blocks.
    found = parts.repartition(parts.count() // TASK_BLOCKS + 1, "file", "block").mapInArrow(
        run, "file string, block long, within long, end long, before long"
    )
    found = stored(found, "token-ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        found.groupBy("file", "block")
        .agg(F.count("*").alias("ends"), F.max("end").alias("last_end"))
        .select(
            "file",
            "block",
            F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("places"),
            F.coalesce(F.max("last_end").over(earlier), F.lit(-1)).alias("carried"),
        )
    )
    start = F.coalesce("before", "carried") + 1
    return found.join(carried, ["file", "block"]).select(
        "file", (F.col("places") + F.col("within")).alias("place"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )


def documents_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, counted in token files of all documents."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    written = write_token_files(docs, scratch_dir(spark, "tokens"), tokenizer)
    counts = count_tokens(written.select("file").distinct())
    return written.join(counts, ["file", "place"]).select("doc_id", "n_tokens", "file", "start")
