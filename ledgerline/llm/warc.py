"""Web archives: pages as WARC records, compressed one by one with a shared Zstandard dictionary.

Pages of a site resemble each other, but a record compressed alone cannot refer to the others.  So each file starts with a
dictionary trained on its own records, in a frame that decoders skip, and every record is a frame of its own that can be
read without those before it.  A page whose content was archived already is stored as a revisit that names the first one.

Files are written by Spark's text sink, one record a row, so a lost task leaves nothing behind and any file system that Spark
knows will do.  The sink puts a separator behind each row; here that is an empty frame, which decoders skip as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader, BytesIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import join_common, stored

_EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"  # skippable frame 0x184D2A50 of length 0
_DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveRule:
    """Payloads of ``min_revisit`` bytes or more are stored once.  Dictionaries of ``dictionary_bytes`` are trained on the
    first ``training_bytes`` of a file."""

    min_revisit: int = 100
    dictionary_bytes: int = 112_640
    training_bytes: int = 1 << 23
    level: int = 6


def _uri(key: str | None) -> str:
    return "urn:page" if key is None else f"urn:page:{quote(key, safe='')}"


def _key(uri: str | None) -> str | None:
    return unquote(uri[9:]) if uri and uri.startswith("urn:page:") else None


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_uri(row['key'])}>"), ("WARC-Date", date)]
    if row["url"] is not None:
        fields.append(("WARC-Target-URI", quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")))
    fields += [("WARC-Payload-Digest", f"sha256:{row['digest']}"), ("Content-Type", "application/http; msgtype=response")]
    if revisit:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<{_uri(row['refers_to'])}>")]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _trained(records: list[bytes], rule: ArchiveRule) -> zstandard.ZstdCompressionDict | None:
    """A dictionary, or none where the records are too few or too small to learn from."""
    if sum(map(len, records)) < 10 * rule.dictionary_bytes:
        return None
    try:
        return zstandard.train_dictionary(rule.dictionary_bytes, records, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _frames(rule: ArchiveRule, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frames of one file: its dictionary, then a frame for each record."""
    records = (_record(row, date) for batch in batches for at in range(0, batch.num_rows, 100) for row in batch.slice(at, 100).to_pylist())
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= rule.training_bytes:
            break
    dictionary = _trained(first, rule)
    frames: list[bytes] = []
    if dictionary is not None:
        content = dictionary.as_bytes()
        frames.append(_DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
    compressor = zstandard.ZstdCompressor(level=rule.level, dict_data=dictionary, write_checksum=True)
    waiting = 0
    for source in (first, records):
        for record in source:
            frames.append(compressor.compress(record))
            waiting += len(frames[-1])
            if waiting >= 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                frames, waiting = [], 0
    if frames:
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])


def _first_copies(pages: DataFrame, rule: ArchiveRule) -> DataFrame:
    """key, digest and refers_to of the pages whose content a page of smaller key has."""
    described = stored(pages.where(F.col("bytes") >= rule.min_revisit).select("id", "digest"), "page-digests")
    first = described.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return join_common(described, first, "digest", "copies").where("id <> refers_to").distinct()


def write_archives(
    pages: DataFrame, path: str, rule: ArchiveRule = ArchiveRule(), key: str = "page_id", url: str = "url", html: str = "html", date: dt.datetime | None = None
) -> None:
    """Writes ``pages`` to WARC files in the new folder ``path``, a file for each task and a record for each row.

    Of pages with equal content the one of smallest ``key`` is a response and the others revisit it; short ones are all
    responses, and so are rows that repeat the whole of it.  A null ``html`` is an empty page, a null ``url`` is left out, and
    other columns are ignored.  An empty table gives a folder without records.  ``date`` is the time of capture, by default
    now.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col(html), F.lit(""))
    pages = pages.select(
        F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("bytes")
    )
    placed = pages.drop("bytes").join(_first_copies(pages, rule), ["id", "digest"], "left")
    rows = placed.select(F.col("id").cast("string").alias("key"), "url", "html", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    frames = rows.mapInArrow(lambda b: _frames(rule, stamp, b), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).text(path)


def _fields(stream: BytesIO) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _records(content: bytes) -> Iterator[tuple]:
    """Type, key, url, key of the page referred to, and digest, size and bytes of the payload of each record of a file."""
    dictionary, start = None, 0
    if content[:4] == _DICTIONARY_FRAME:
        start = 8 + int.from_bytes(content[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(content[8:start])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(BytesIO(memoryview(content)[start:]), read_across_frames=True)
    with reader:
        stream = BufferedReader(reader, 1 << 20)
        while stream.readline():
            fields = _fields(stream)
            block = BytesIO(stream.read(int(fields["content-length"])))
            stream.read(4)
            block.readline()
            http = _fields(block)
            payload = None if fields["warc-type"] == "revisit" else block.read()
            yield (
                fields["warc-type"],
                _key(fields["warc-record-id"].strip("<>")),
                fields.get("warc-target-uri"),
                _key(fields.get("warc-refers-to", "").strip("<>")),
                fields["warc-payload-digest"].partition(":")[2],
                int(http["content-length"]),
                payload,
            )


_READ = pa.schema(
    [
        ("record_type", pa.string()),
        ("key", pa.string()),
        ("url", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for record in _records(content.as_py()):
                rows.append(record)
                size += len(record[-1] or b"")
                if size >= 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _READ.types, strict=True)], schema=_READ)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _READ.types, strict=True)], schema=_READ)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files in ``path``: record_type, key, url, refers_to, payload_digest, payload_bytes and payload.

    ``key`` and ``refers_to`` are texts; the payload of a revisit is null, its digest and size are those of the page it
    stands for.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "record_type string, key string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
    return files.mapInArrow(_read, schema)
