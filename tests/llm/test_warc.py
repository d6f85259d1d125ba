"""Archives hold every page, byte for byte, and store equal content once."""

import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerline.llm.warc import ArchiveRule, read_archives, write_archives
from tests.llm.conftest import prose


def page(text):
    return f"<html><head><title>Made-up page</title></head><body><p>{text}</p></body></html>"


ROWS = [(i, f"http://site.test/{i}?q=a b\r\n", page(prose(i % 40, 60)), "d") for i in range(400)]
ROWS += [(1000, None, None, "d"), (1001, "http://site.test/é", "", None), (1002, "http://site.test/s", "short", "d"), (1003, "http://site.test/s", "short", "d")]
ROWS += [(1004, "http://site.test/long", "日本語🙂\r\n\r\nWARC/1.1 " * 100_000, "d"), (7, "http://site.test/7?q=a b\r\n", page(prose(7, 60)), "d")]


def expected(rows, least=100):
    first = {}
    for key, _, html, _ in rows:
        first[html or ""] = min(key, first.get(html or "", key))
    found = []
    for key, _, html, _ in rows:
        data = (html or "").encode()
        revisit = len(data) >= least and first[html or ""] != key
        found.append((str(key), len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", str(first[html or ""]) if revisit else None))
    return sorted(found, key=str)


@pytest.mark.parametrize("rule", [ArchiveRule(), ArchiveRule(dictionary_bytes=2000, training_bytes=30_000)])
def test_pages_come_back_from_their_archives(spark, scratch, rule):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, digest string").coalesce(2)
    write_archives(pages, f"{scratch}/pages", rule)
    records = read_archives(spark, f"{scratch}/pages").collect()
    assert sorted(((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records), key=str) == expected(ROWS)
    texts = {r[0]: (r[2] or "").encode() for r in ROWS}
    assert all(bytes(r.payload) == texts[int(r.key)] for r in records if r.record_type == "response")


def test_any_decoder_reads_a_file_with_its_dictionary(spark, scratch):
    rule = ArchiveRule(dictionary_bytes=2000, training_bytes=30_000)
    write_archives(spark.createDataFrame(ROWS[:400], "page_id long, url string, html string, digest string"), f"{scratch}/pages", rule)
    files = spark.read.format("binaryFile").load(f"{scratch}/pages").where(F.col("length") > 0).collect()
    assert files
    for f in files:
        data = bytes(f.content)
        assert data[:4] == bytes.fromhex("5d2a4d18")
        size = int.from_bytes(data[4:8], "little")
        decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size])).decompressobj(read_across_frames=True)
        assert decoder.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_an_empty_table_has_no_records(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
