"""Web archives (WARC 1.1) compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; after it
comes one frame per record, so that a reader needs one record in memory at a
time. A page whose content another page has too is stored as a revisit."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import fresh_dir
from quarry.sources.tables import read_table, write_new_parquet

#: Marks the skippable frame with the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 16 << 10
RECORD = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


class ArchiveError(ValueError):
    """An archive that breaks its format."""


def _line(value: str) -> str:
    """``value`` without characters that would end a header line."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def record_bytes(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit has the HTTP header of its page, but no payload;
    the header still gives the length of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": _line(url), "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    headers["Content-Length"] = str(len(block))
    return "WARC/1.1\r\n{}\r\n\r\n".format("\r\n".join(f"{k}: {v}" for k, v in headers.items())).encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        raise ArchiveError("a header does not end")
    first, *lines = head.decode().split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def parse_record(data: bytes) -> dict:
    """Read one record and check its version, lengths and digest."""
    version, headers, rest = _headers(data)
    if not version.startswith("WARC/1."):
        raise ArchiveError(f"not a WARC record: {version[:20]!r}")
    length = int(headers.get("content-length", -1))
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"a block of {len(rest) - 4} bytes is declared with {length}")
    _, http, payload = _headers(rest[:length])
    revisit = headers["warc-type"] == "revisit"
    size, digest = int(http["content-length"]), base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ArchiveError(f"the payload of {headers['warc-record-id']} differs from its length or digest")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
            "refers_to": headers["warc-refers-to"].strip("<>") if revisit else None,
            "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload}


def dictionary_for(samples: list[bytes]) -> bytes:
    """A dictionary from sample records; empty if they are too few or small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_archive(file: BinaryIO) -> Iterator[dict]:
    """The records of an archive, one at a time."""
    head = file.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_MAGIC:
        raise ArchiveError("the archive does not start with a dictionary frame")
    size = struct.unpack("<I", head[4:])[0]
    dictionary = file.read(size)
    if len(dictionary) != size:
        raise ArchiveError("the dictionary frame is cut off")
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    left = b""
    while True:
        left = left or file.read(1 << 16)
        if not left:
            return
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not left and not (left := file.read(1 << 16)):
                raise ArchiveError("the last record is cut off")
            parts.append(frame.decompress(left))
            left = frame.unused_data
        yield parse_record(b"".join(parts))


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    out, name, size, count, compressor, written = None, "", 0, 0, None, []
    for batch in slices(batches, "payload"):
        rows = batch.to_pylist()
        records = [record_bytes(r["record_id"], r["url"] or "", r["payload"] or b"", r["digest"], r["refers_to"], date) for r in rows]
        for i, record in enumerate(records):
            if out is None:
                dictionary = dictionary_for(records[i:i + 200])
                compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
                name, size, count = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                out = store.open_output_stream(f"{path}/{name}")
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            frame = compressor.compress(record)
            out.write(frame)
            size, count = size + len(frame), count + 1
            if size >= ARCHIVE_BYTES:
                out.close()
                written.append((f"{folder}/{name}", count))
                out = None
    if out is not None:
        out.close()
        written.append((f"{folder}/{name}", count))
    yield pa.RecordBatch.from_arrays([pa.array([w[0] for w in written], pa.string()), pa.array([w[1] for w in written], pa.int64())],
                                     names=["archive", "records"])


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (record_id, url, payload, digest, refers_to) to new
    archives in ``folder``, which all executors must share, and return their
    names and numbers of records.

    A task that runs again writes archives of new names. Only those of the
    tasks that counted are in the result, so read archives by it."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    source = records.select("record_id", "url", "digest", "refers_to", "payload")
    found = source.mapInArrow(lambda batches: _write(batches, folder, date), "archive string, records bigint")
    return write_new_parquet(found, f"{folder}-list")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for archive, expected in zip(*(c.to_pylist() for c in batch.select(["archive", "records"]).columns)):
            store, path = fs.FileSystem.from_uri(archive)
            count, size, rows = 0, 0, []
            with store.open_input_stream(path) as file:
                for row in read_archive(file):
                    rows.append(row)
                    count, size = count + 1, size + row["payload_bytes"]
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        size, rows = 0, []
            yield pa.RecordBatch.from_pylist(rows, schema)
            if count != expected:
                raise ArchiveError(f"{archive} has {count} records instead of {expected}")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (archive, records), one archive per task at
    a time: record_id, record_type, refers_to, payload_digest (lower-case
    hex), payload_bytes and payload (null for revisits)."""
    n = max(1, archives.count())
    return archives.repartition(n, "archive").mapInArrow(_read, RECORD)


def page_records(pages: DataFrame) -> DataFrame:
    """Records of ``pages`` (page_id, url, html); null html is empty. Of pages
    with equal content of at least LEAST_SHARED_BYTES bytes, the one with the
    largest page_id is stored and the others refer to it. Pages without a
    page_id are stored and never referred to."""
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    payload = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    known = payload.withColumn("digest", F.sha1("payload"))
    shared = (known.where((F.length("payload") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
              .groupBy(F.col("digest").alias("_digest")).agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    joined = known.join(shared, (F.col("digest") == F.col("_digest")), "left")
    return joined.select(name("page_id").alias("record_id"), "url", "payload", "digest",
                         F.when(F.col("stored") != F.col("page_id"), name("stored")).alias("refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write ``pages`` to archives, read these back and list what they hold."""
    archives = write_archives(page_records(read_table(spark, root, "pages")), fresh_dir(spark, "warc"))
    number = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("bigint")
    return read_archives(archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
