"""Web archives in the WARC format with Zstandard compression (.warc.zst).

An archive begins with a skippable frame that holds the compression dictionary; each record after it is
a frame of its own, so a reader can start at any record. Records with a payload that another record
holds too are written as revisits of it, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.common import as_bytes, read_table, rows_of
from parkflow.sources.snapshots import new_location

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
#: An empty skippable frame. Spark's text writer ends each row, here a whole archive, with it.
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGIC, 0)
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 400
_SAMPLE_BYTES = 8 << 10
MIN_REVISIT_BYTES = 0
DATE = "2025-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _escaped(value: str) -> str:
    return "".join(c if " " < c < "\x7f" and c != "%" else "".join(f"%{b:02X}" for b in c.encode()) for c in value)


def _unescaped(value: str) -> str:
    from urllib.parse import unquote

    return unquote(value)


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, revisit: bool) -> bytes:
    """One WARC record: a response with the payload, or a revisit of the page `first` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _uri(page_id, digest)), ("WARC-Date", DATE),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    fields += [("WARC-Target-URI", _escaped(url))] if url is not None else []
    fields += [("Page-ID", page_id)] if page_id is not None else []
    fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _uri(first, digest)), ("Refers-To-Page-ID", first)] if revisit else []
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = [line.partition(b":") for line in head.split(b"\r\n")[1:]]
    return {k.decode().lower(): v.strip().decode() for k, _, v in lines}


def read_record(record: bytes) -> tuple:
    """The columns of a record, in the order of `read_archives`; ValueError if headers, lengths or digest don't fit."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type")
    if not head.startswith(b"WARC/1.") or not gap or kind not in ("response", "revisit") or "warc-record-id" not in fields:
        raise ValueError(f"not a response or revisit record: {head[:80]!r}")
    if len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes, but the header says {fields['content-length']}")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not fit its length or digest")
    number = lambda name: int(fields[name]) if name in fields else None
    url = _unescaped(fields["warc-target-uri"]) if "warc-target-uri" in fields else None
    return number("page-id"), url, kind, number("refers-to-page-id"), digest, size, payload if kind == "response" else None


def read_archive(archive: bytes) -> Iterator[tuple]:
    """The records of one archive. ValueError if it has no dictionary, or a frame that is not one record."""
    data = memoryview(archive)
    magic, size = struct.unpack_from("<II", data) if len(data) >= 8 else (0, 0)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary")
    reader, at = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8:8 + size]))), 8 + size
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            at += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise ValueError(f"no frame begins at byte {at}")
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(data[at:at + _READ]))
            at += min(_READ, len(data) - at)
        at -= len(frame.unused_data)
        yield read_record(b"".join(parts))


def dictionary(pages: DataFrame, size: int = DICTIONARY_BYTES, samples: int = DICTIONARY_SAMPLES) -> bytes:
    """A compression dictionary from the beginnings of `samples` payloads, drawn by a hash of the page."""
    hashed = pages.filter("length(html) > 0").withColumn("hash", F.xxhash64("page_id", "url"))
    # Hashes alone decide which pages are drawn, so that tasks don't each send their candidates' texts.
    last = hashed.select("hash").orderBy("hash").limit(samples).agg(F.max("hash")).first()[0]
    drawn = hashed.filter(F.col("hash") <= F.lit(last)).select(F.substring("html", 1, _SAMPLE_BYTES).alias("html")).limit(samples).collect()
    texts = [r.html.encode() for r in drawn]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:  # too few texts to learn from; any bytes can serve as a dictionary
        return b"".join(texts)[-size:] or b"<html>"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> str:
    """Write `pages` (page_id, url, html) as archives of about `archive_bytes` each in the new folder `path`.

    Null html is an empty payload. Of pages with equal payloads of at least `min_revisit_bytes` bytes, that
    with the largest page_id is the response (all rows that repeat this id are), and the others revisit it.
    A page without an id gives way to any other. Spark's text writer commits the archives, so a task that
    runs again leaves no second copy. A payload has to fit in a task's memory.
    """
    digested = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"),
                            F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    shared = (digested.filter(F.col("size") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    marked = digested.join(shared.repartition("sha1"), "sha1", "left").select(
        "page_id", "url", "html", "first", (F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))).alias("revisit"))
    trained = dictionary(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained))
        begin = struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained
        frames, size = [begin], 0
        for batch in rows_of(batches, 500):
            ids, urls, firsts, revisits = (batch.column(c).to_pylist() for c in ("page_id", "url", "first", "revisit"))
            for page_id, url, payload, first, revisit in zip(ids, urls, as_bytes(batch.column("html")), firsts, revisits, strict=True):
                frames.append(writer.compress(write_record(page_id, url, payload, payload_digest(payload), first, revisit)))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)])], ["archive"])
                    frames, size = [begin], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)])], ["archive"])

    archives = marked.mapInArrow(run, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME.decode("ascii")).text(path)
    return path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    payload_bytes and payload_digest are those of the full payload, for revisits too, which have a null
    payload. A record whose headers, lengths or digest don't fit fails the read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in rows_of(batches, 1):
            content = batch.column("content")[0].as_py()
            rows, size = [], 0
            for record in read_archive(content) if content else ():
                rows.append(dict(zip(schema.names, record, strict=True)))
                size += record[5]
                if size >= 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    return files.mapInArrow(run, _RECORD)


def run_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the whole pages table, reads the archives back and lists their records without the payloads."""
    path = write_archives(read_table(spark, folder, "pages"), new_location(spark, "archives"))
    return read_archives(spark, path).drop("payload", "url").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
