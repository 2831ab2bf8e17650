"""WARC archives written and read as tables of payload chunks.

A payload crosses between Spark and the archive code as rows of record, chunk
number and bytes, so neither side holds a whole record. The reader carries
the payload's length and SHA-1 from chunk to chunk and gives the values so far with each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import stored

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = (
    "record_id long, chunk_no long, record_type string, refers_to long, uri string, is_last boolean, "
    "payload_bytes long, payload_digest string, intact boolean, data binary"
)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def with_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add each record's ``payload_bytes``, ``payload_sha1`` (hex) and ``refers_to``.

    ``records`` has record_id, uri and payload (binary). Of records with equal
    payloads of at least ``min_bytes``, that with the largest record_id holds
    the payload; the others refer to it. Records that share this largest id all
    hold it. A record without an id is never referred to.
    """
    digested = records.select(
        "record_id", "uri", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_sha1"),
    )
    # Stored, so that the join below is between plain shuffles, which Spark splits where one payload is hot.
    holders = stored(
        digested.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_sha1")
        .agg(F.max("record_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1 and refers_to is not null").drop("copies"),
        "payload-holders",
    )
    own = F.col("record_id").eqNullSafe(F.col("refers_to"))
    return digested.join(holders, "payload_sha1", "left").withColumn("refers_to", F.when(~own, F.col("refers_to")))


def _record_head(record_id, uri, refers_to, payload_bytes, sha1, date) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c.group()):02X}", uri or f"urn:record:{record_id}")
    revisit = refers_to is not None
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:record:{record_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else payload_bytes)}",
    ]
    if revisit:
        fields += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return ("\r\n".join(fields) + "\r\n\r\n" + http).encode()


def write_archives(
    records: DataFrame, folder: str, date: str, min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write records (record_id, uri, payload) as gzipped WARC files into a shared ``folder``; return the list of files.

    ``date`` is the records' WARC-Date. A file ends after the record that takes
    it past ``archive_bytes``. A task that runs twice writes new files, and
    only those of the run that Spark accepted are in the returned
    ``file`` column, so read the archives by this list. A null payload must be
    replaced before; a null uri becomes the record's own name.
    """

    def write(batches):
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        files, out, pack = [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if out is None:
                        files.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                        out = system.open_output_stream(f"{root}/{files[-1].rsplit('/', 1)[1]}", compression=None)
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    head = [row[c] for c in ("record_id", "uri", "refers_to", "payload_bytes", "payload_sha1")]
                    out.write(pack.compress(_record_head(*head, date)))
                out.write(pack.compress(row["data"]))
                if row["is_last"]:
                    out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                    if out.tell() >= archive_bytes:
                        out.close()
                        out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["file"])

    held = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.floor(F.greatest(F.length(held) - 1, F.lit(0)) / chunk_bytes).cast("int")
    chunks = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(i.alias("chunk_no"), (i == last).alias("is_last"),
                           F.substring(held, i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data")),
    )
    rows = with_revisits(records, min_bytes).select(
        "record_id", "uri", "refers_to", "payload_bytes", "payload_sha1", F.inline(chunks)
    )
    return stored(rows.mapInArrow(write, "file string"), "archive-list")


def _fields(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _record_number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").rsplit(":", 1)[-1]
    return int(digits) if digits.lstrip("-").isdigit() else None


def archive_chunks(stream, chunk_bytes: int, with_data: bool):
    """Yield the chunk rows of an open, unpacked archive stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        head = stream.readline()
        left -= len(head)
        length = None
        while head.strip():
            head = stream.readline()
            left -= len(head)
            if head.lower().startswith(b"content-length:"):
                length = int(head.split(b":")[1])
        declared = fields["warc-payload-digest"].removeprefix("sha1:")
        fixed = (fields["warc-type"], _record_number(fields.get("warc-refers-to")), fields["warc-target-uri"])
        record_id = _record_number(fields["warc-record-id"])
        if fields["warc-type"] == "revisit":
            yield record_id, 0, *fixed, True, length, declared, True, None
            continue
        digest, done, chunk_no = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left - done))
            digest.update(data)
            done += len(data)
            last = done >= left or not data
            so_far = base64.b32encode(digest.digest()).decode()
            intact = so_far == declared and done == length if last else None
            yield record_id, chunk_no, *fixed, last, done, so_far, intact, data if with_data else None
            chunk_no += 1
            if last:
                break


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Read archives listed in column ``file`` as payload chunks.

    Each row has the payload's length and upper-case base32 SHA-1 up to and
    with its chunk; where ``is_last``, these are the record's own, and ``intact``
    tells whether they agree with its header. A revisit is one row, with length
    and digest from its header and no data.
    """
    schema = pa.schema([
        ("record_id", pa.int64()), ("chunk_no", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("uri", pa.string()), ("is_last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("intact", pa.bool_()), ("data", pa.binary()),
    ])

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = _file_system(name)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    for row in archive_chunks(stream, chunk_bytes, with_data):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if len(rows) >= 5000 or held >= 16 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, _CHUNKS)
