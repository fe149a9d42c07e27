"""Web archives whose records are compressed one by one with a shared dictionary.

An archive (``.warc.zst``) begins with a skippable frame that holds a Zstandard dictionary built
from the archive's own first records; every record is a frame of its own, so a reader can start at
any of them. Spark writes and reads the files, so they can lie wherever Spark can write.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from taskstream.workspace import stage

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame. It stands between records, where the text writer wants a line end.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20
LEVEL = 3
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names an equal page."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """A record as a row of RECORD_SCHEMA. The digest is computed anew where the payload is there."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind = fields["WARC-Type"]
    if kind == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (
        page_of(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        size,
        digest,
        kind,
        page_of(fields.get("WARC-Refers-To")),
        payload if kind == "response" else None,
    )


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, then a frame per record; nothing if there are no records."""
    first: list[bytes] = []
    size = 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first, level=LEVEL, k=512, d=8)
    except zstandard.ZstdError:  # too few or too uniform records to train on
        dictionary = zstandard.ZstdCompressionDict(b"".join(first)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
    dictionary.precompute_compress(level=LEVEL)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for records in (first, records):
        for record in records:
            yield compressor.compress(record)


def read_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    at, view = 8 + size, memoryview(data)
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame = decompressor.decompressobj()
        parts, step = [], 64 << 10
        while not frame.eof:
            parts.append(frame.decompress(view[at : at + step]))
            at += len(view[at : at + step])
        at -= len(frame.unused_data)
        yield b"".join(parts)


def revisits(rows: DataFrame) -> DataFrame:
    """Payloads that rows with a smaller id than the largest hold too: ``id``, ``key``, ``refers_to``."""
    keys = rows.where("key is not null").select("id", "key")
    last = keys.groupBy("key").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Read back from a table, so that Spark can split the join where very many pages are equal.
    last = stage(last.select("key", "refers_to"), rows.sparkSession, "repeated-pages")
    return keys.join(last, "key").where("id < refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "2026-01-01T00:00:00Z",
) -> None:
    """Writes one record per page to archives in a new ``folder``, one archive per partition.

    The payload is the page's HTML in UTF-8; null counts as empty. Of equal payloads of at least
    1,000 bytes, the page with the largest id is a response and the others are revisits of it;
    smaller ones are all responses. ``date`` is the records' WARC-Date. A null URL gives a record
    without target, a null id one that no record can refer to. Each row gives one record, also if its
    id repeats: equal rows with the largest id are all responses. Other columns are ignored. An archive is a few dozen MB if the
    partitions are of Spark's usual size, and a reader holds one at a time.
    """

    def run(batches):
        def records():
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    yield warc_record(*row, date)

        for frame in archive_frames(records()):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    payload = F.encode(html_col, "UTF-8")
    key = F.when(F.length(payload) >= MIN_REVISIT_BYTES, F.sha2(payload, 256))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), key.alias("key"))
    rows = rows.join(revisits(rows), ["id", "key"], "left").select("id", "url", "html", "refers_to")
    frames = rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", SEPARATOR).option("compression", "none").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, with their payloads; a revisit has none.

    A record whose payload doesn't match its digest or length raises an error.
    """

    def run(batches):
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in read_archive(archive.as_py()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 4 << 20:
                        yield to_batch(rows)
                        rows, size = [], 0
                yield to_batch(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD_SCHEMA)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in RECORD_SCHEMA.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])
