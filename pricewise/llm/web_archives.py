"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block; version 1 record headers have five fields and version 2 ten, with the
declared length last in both. Each record is cut out by that length and becomes a WARC response, or a
revisit if an earlier capture holds the same payload. WARC identifiers follow from the content, so a task that
runs twice writes the same records. Archives are gzip files in any store that Spark reads and writes.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.tables import stored

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Payloads under this many bytes are always written out.
LEAST_REVISIT_BYTES = 0
CHUNK = 1 << 16
_ARC = "url string, archive_date string, content_type string, http_head binary, payload binary, digest string"


class Inflated:
    """Reads a gzip file, of one or many members, piece by piece."""

    def __init__(self, packed: memoryview):
        self.packed, self.at, self.ready = packed, 0, bytearray()
        self.member = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.member.eof:
            self.at -= len(self.member.unused_data)
            self.member = zlib.decompressobj(31)
        if self.at >= len(self.packed):
            return False
        self.ready += self.member.decompress(self.packed[self.at:self.at + CHUNK])
        self.at = min(self.at + CHUNK, len(self.packed))
        return True

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or what is left of them."""
        while len(self.ready) < size and self._more():
            pass
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to and with ``mark``; None at the end of the file."""
        start = 0
        while (found := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self._more():
                return None
        return self.take(found + len(mark))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(archive: memoryview) -> Iterator[tuple[str | None, str, str, bytes]]:
    """URL, archive date, content type and body of each record of an ARC file.

    A header line without as many fields as the file's version has, or without a length, is broken. All from there up to
    the next line with a date and a length in their places comes as one record without a URL. Line breaks between
    records are skipped.
    """
    reader = Inflated(archive)
    fields, broken = 0, []
    while (line := reader.until(b"\n")) is not None:
        if not (broken or line.strip()):
            continue
        parts = line.decode("utf-8", "replace").strip().split(" ")
        if not fields:  # the version block declares its own length and holds the version in its first line
            block = reader.take(int(parts[-1]))
            fields = {b"1": 5, b"2": 10}[block.split(b" ", 1)[0]]
            continue
        own = parts[-fields + 1:]  # only the URL, which comes first, may hold spaces
        if len(parts) < fields or not own[-1].isdecimal() or broken and not own[1].isdecimal():
            broken.append(line)
            continue
        if broken:
            yield None, "", "", b"".join(broken)
            broken = []
        yield " ".join(parts[:-fields + 1]), own[1], own[2], reader.take(int(own[-1]))
    broken.append(reader.take(len(reader.ready)))
    if any(broken):
        yield None, "", "", b"".join(broken)


def _split_response(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload; bodies of other protocols have no head."""
    end = body.find(b"\r\n\r\n") if body.startswith(b"HTTP/") else -1
    return (body[:end + 4], body[end + 4:]) if end >= 0 else (b"", body)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("url", "archive_date", "content_type", "http_head", "payload", "digest")
    kinds = (pa.string(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string())
    pack = lambda rows: pa.record_batch({n: pa.array(c, k) for n, k, c in zip(names, kinds, zip(*rows))})
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for url, date, kind, body in arc_records(memoryview(content.as_buffer())):
                head, payload = _split_response(body)
                rows.append((url, date, kind, head, payload, payload_digest(payload)))
                size += len(body)
                if size > 1 << 22:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files under a path; what follows a broken header has a null URL."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, _ARC)


def _warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records as bytes, without the two line breaks that end them."""
    def identifier(url: str, date: str, digest: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {url}')}>"

    def time(date: str) -> str:
        d = date.ljust(14, "0")
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            first, url, date, head = row["first"], row["url"], row["archive_date"], row["http_head"]
            revisit = first is not None and (first["archive_date"], first["url"]) != (date, url) and len(row["payload"]) >= LEAST_REVISIT_BYTES
            block = head if revisit else head + row["payload"]
            lines = [f"WARC-Type: {'revisit' if revisit else 'response' if head else 'resource'}", f"WARC-Record-ID: {identifier(url, date, row['digest'])}",
                     f"WARC-Date: {time(date)}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{row['digest']}",
                     f"WARC-Block-Digest: sha1:{payload_digest(block)}", f"Content-Type: {'application/http;msgtype=response' if head else row['content_type']}"]
            if revisit:
                lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                          f"WARC-Refers-To: {identifier(first['url'], first['archive_date'], row['digest'])}",
                          f"WARC-Refers-To-Target-URI: {first['url']}", f"WARC-Refers-To-Date: {time(first['archive_date'])}"]
            lines += [f"X-Payload-Length: {len(row['payload'])}", f"Content-Length: {len(block)}"]
            out.append(VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block)
        yield pa.record_batch({"value": pa.array(out, pa.binary())})


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Write the records of ARC files as WARC files.

    Of captures with equal payloads the earliest stays a response (by archive date, then URL); the others become revisits
    that refer to it. Records without an HTTP head become resources. What follows a broken header is left out; ``read_arc`` gives it.
    """
    records = read_arc(spark, arc_path).where("url is not null")
    # Stored first, so that the join can spread a payload that very many pages share over several tasks.
    repeated = stored(records.groupBy("digest").agg(F.min(F.struct("archive_date", "url")).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"))
    warc = records.join(repeated, "digest", "left").mapInArrow(_warc, "value binary")
    # Spark's text writer passes bytes through and ends each record with the separator, which is what WARC asks for.
    warc.select(F.col("value").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            reader, headers, heads, blocks, size = Inflated(memoryview(content.as_buffer())), [], [], [], 0
            while reader.until(VERSION) is not None:
                lines = reader.until(b"\r\n\r\n").decode().strip().split("\r\n")
                own = dict(line.split(": ", 1) for line in lines)
                head, payload = _split_response(reader.take(int(own["Content-Length"])))
                reader.take(len(RECORD_END))
                headers.append(list(own.items()))
                heads.append(head)
                blocks.append(payload)
                size += len(payload)
                if size > 1 << 22:
                    yield _read_batch(headers, heads, blocks)
                    headers, heads, blocks, size = [], [], [], 0
            if headers:
                yield _read_batch(headers, heads, blocks)


def _read_batch(headers: list, heads: list[bytes], blocks: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"headers": pa.array(headers, pa.map_(pa.string(), pa.string())), "http_head": pa.array(heads, pa.binary()), "payload": pa.array(blocks, pa.binary())})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Headers, HTTP head and payload of all records of the WARC files under a path."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, "headers map<string,string>, http_head binary, payload binary")
