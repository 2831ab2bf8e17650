import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from tickerhouse.llm.common import shared_path
from tickerhouse.llm.warc import read_archives, write_archives

SCHEMA = "record_id long, uri string, payload binary"
DATE = "2025-01-01T00:00:00Z"


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_payloads_come_back_and_copies_are_revisits(spark):
    big = bytes(range(256)) * 3000
    rows = [
        (1, "http://a.example/", b"one"), (2, "http://b.example/x y\r\n", b"two\r\n\r\nWARC/1.1"), (5, None, b"one"), (3, "u", b"one"),
        (4, "u", b""), (6, "u", b""), (7, "u", big), (8, "u", big), (8, "u", big), (None, "u", b"two\r\n\r\nWARC/1.1"), (None, "u", b"lone"),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("payload_bytes", F.lit(9)).repartition(3)
    for min_bytes in (0, 4):
        files = write_archives(
            table, shared_path(spark, "test-archives"), DATE, min_bytes, chunk_bytes=1000, archive_bytes=2000
        )
        chunks = read_archives(files, chunk_bytes=777).orderBy("record_id", "chunk_no").collect()
        last = [c for c in chunks if c.is_last]
        holders = {}
        for i, _, data in rows:
            holders[data] = max(holders.get(data, -1), -1 if i is None else i)
        expected = []
        for i, _, data in rows:
            revisit = len(data) >= min_bytes and holders[data] not in (-1, i)
            expected.append((i, "revisit" if revisit else "response", holders[data] if revisit else None, len(data), digest(data)))
        got = [(c.record_id, c.record_type, c.refers_to, c.payload_bytes, c.payload_digest) for c in last]
        assert sorted(got, key=str) == sorted(expected, key=str)
        assert all(c.intact for c in last if c.record_type == "response")
        joined = b"".join(c.data for c in chunks if c.record_id == 2)
        assert joined == rows[1][2]
        so_far = [c for c in chunks if c.record_id == 8 and c.chunk_no == 10]
        assert {(c.payload_bytes, c.payload_digest) for c in so_far} == {(777 * 11, digest(big[: 777 * 11]))}
        assert max(len(c.data) for c in chunks if c.data) == 777


def test_an_archive_is_plain_gzip(spark):
    table = spark.createDataFrame([(1, "http://a.example/", b"<p>hello")], SCHEMA)
    files = write_archives(table, shared_path(spark, "test-archives"), DATE)
    text = gzip.open(files.first().file.removeprefix("file:"), "rb").read()
    head, http, body, end = text.split(b"\r\n\r\n", 3)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and body == b"<p>hello" and end == b""
    assert f"Content-Length: {len(http) + 4 + len(body)}".encode() in head


def test_no_records(spark):
    files = write_archives(spark.createDataFrame([], SCHEMA), shared_path(spark, "test-archives"), DATE)
    assert read_archives(files).count() == 0
