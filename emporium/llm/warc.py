"""Web archives (WARC 1.1): write pages as compressed records with an index, and read selected records back."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.files import new_file, read_ranges
from emporium.llm.tables import stored
from emporium.plans.storage import scratch_dir

#: Equal payloads are stored once from this size on.
REVISIT_BYTES = 1000
#: Bytes of an archive that one task reads.
READ_BYTES = 32 << 20
DATE = "1970-01-01T00:00:00Z"
_ID = "urn:page:"


def _record(page_id, url: str | None, html: str | None, digest: str, refers_to, date: str) -> bytes:
    """One record, compressed by itself so that it can be read alone."""
    payload = (html or "").encode()
    kind = "response" if refers_to is None else "revisit"
    # A revisit has the HTTP header alone, with the full payload's length.
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <{_ID}{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, payload length by the HTTP header, and payload of a compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rsplit(b": ", 1)[1]), payload


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the index.

    The index has ``file``, ``offset``, ``length``, ``url`` and ``digest`` of
    every record. Of equal payloads of at least ``REVISIT_BYTES``, the row with
    the largest page_id is stored as a response, and the others refer to it;
    rows that repeat that page_id are stored again. Null payloads are empty.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    sized = pages.select("page_id", "digest", F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    shared = sized.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = pages.join(stored(shared, "warc-shared"), "digest", "left").withColumn("refers_to", refers)
    names = ["page_id", "url", "html", "digest", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, offset = None, 0
        for batch in batches:
            if stream is None and batch.num_rows:
                uri, stream = new_file(folder, ".warc.gz")
            offsets, lengths = [], []
            for i in range(batch.num_rows):
                record = _record(*(batch.column(c)[i].as_py() for c in names), date)
                stream.write(record)
                offsets.append(offset)
                lengths.append(len(record))
                offset += len(record)
            if offsets:
                columns = [pa.array([uri] * len(offsets)), pa.array(offsets), pa.array(lengths)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, batch.column("url"), batch.column("digest")],
                    names=["file", "offset", "length", "url", "digest"],
                )
        if stream is not None:
            stream.close()

    schema = "file string, offset long, length long, url string, digest string"
    # Only files of tasks that ended well are in the written index.
    return stored(records.select(*names).mapInArrow(run, schema), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, sorted by place so that near ones come in one read.

    Returns ``page_id`` (text, null if the record has none), ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` (null for
    revisits). A stored payload that does not match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def own(value: str | None) -> str | None:
            return value[len(_ID) + 1 : -1] or None if value else None

        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                places.setdefault(file, []).append((offset, length))
            for file, ranges in places.items():
                out = []
                for data in read_ranges(file, ranges):
                    fields, size, payload = parse_record(data)
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {file}")
                    refers_to = own(fields.get("WARC-Refers-To"))
                    whole = payload.decode() if kind == "response" else None
                    out.append((own(fields["WARC-Record-ID"]), size, digest, kind, refers_to, whole))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
    # Index rows are small but stand for much to read, so the number of tasks follows the archives' bytes.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1
    near = index.withColumn("part", F.floor(F.col("offset") / READ_BYTES)).repartition(tasks, "file", "part")
    return (
        near.sortWithinPartitions("file", "offset")
        .select("file", "offset", "length")
        .mapInArrow(run, ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names))
    )


def pages_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    index = write_archives(pages, scratch_dir(spark, "warc"))
    kind = pages.schema["page_id"].dataType
    ids = {c: F.col(c).cast(kind) for c in ("page_id", "refers_to")}
    return read_archives(index).drop("payload").withColumns(ids)
