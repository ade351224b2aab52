"""Write web pages as WARC archives, normalise the archives, and read them back.

Archives arrive as one gzip stream per file, which can only be read from the
start. The normaliser inflates such a file once, compresses every record as a
gzip member of its own, and writes an index of offsets beside the new archive,
so that single records can be read. Files lie on shared storage; the tables
returned by each step name the files that count, so leftovers of lost tasks do
no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.llm.files import file_system, map_file, write_file
from tradescreen.llm.text import stored

ARCHIVE_BYTES = 64 << 20
"""Payload after which a task begins a new archive."""
SHARED_BYTES = 1000
"""Smallest payload that later records may refer to."""
BROADCAST_ROWS = 2_000_000
"""Most references (32 MB) that are sent to all executors; more are joined by a shuffle."""
LEVEL = 3
VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, records long"
Record = tuple[dict[str, str], bytes]


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that has its headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"urn:page:{page_id}" if page_id is not None else uuid.uuid4().urn
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
               "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
               "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    block = http if refers_to is not None else http + payload
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase) -> Iterator[Record]:
    """Headers and block of every record of an inflated archive, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if len(block) < int(headers["Content-Length"]):
            raise ValueError("the archive ends within a record")
        yield headers, block


def references(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``refers_to`` for pages whose payload another page holds.

    Of equal payloads of at least ``SHARED_BYTES`` bytes, the page with the
    largest id keeps its own.
    """
    prints = pages.where(F.octet_length("payload") >= SHARED_BYTES).select("page_id", "digest")
    keepers = prints.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return prints.join(keepers, "digest").where("page_id <> refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write one record per page into archives of one gzip stream each; returns ``archive``, ``records``.

    Needs ``page_id`` (unique), ``url`` and ``html``. A null page has an empty
    payload; a null url leaves the record without a target. A page without id
    keeps its own payload. Repeated rows become repeated records. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    links = stored(references(pages), "revisits")
    links = F.broadcast(links) if links.count() <= BROADCAST_ROWS else links
    folder, date = storage.fresh_dir(spark, "warc"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            write_file(path, b"".join([*parts, coder.flush()]))
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], ["archive", "records"])

        records = size = 0
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if not records:
                    coder, parts = zlib.compressobj(LEVEL, wbits=31), []
                parts.append(coder.compress(build_record(page_id, url, payload, digest, refers_to, date)))
                records, size = records + 1, size + len(payload)
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    records = size = 0
        if records:
            yield closed()

    return stored(pages.join(links, "page_id", "left").select("page_id", "url", "payload", "digest", "refers_to")
                  .mapInArrow(write, ARCHIVES), "archives")


def _per_archive(archives: DataFrame, function, schema: str) -> DataFrame:
    """Apply a function to the path of each archive, each in a task of its own as far as cores allow."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield from function(path)

    tasks = max(1, min(archives.count(), 4 * archives.sparkSession.sparkContext.defaultParallelism))
    return archives.select("archive").repartition(tasks).mapInArrow(apply, schema)


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite archives with a gzip member per record, and an index file beside each.

    ``archives`` names files in ``archive``; these may be one gzip stream or
    several. The index has a line per record: its id, offset and length.
    """
    folder = storage.fresh_dir(archives.sparkSession, "warc_by_record")

    def normalise(path: str) -> Iterator[pa.RecordBatch]:
        target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, own = file_system(target)
        system.create_dir(own.rpartition("/")[0], recursive=True)
        index, offset = [], 0
        with gzip.open(pa.BufferReader(map_file(path))) as stream, system.open_output_stream(own, compression=None) as out:
            for headers, block in read_records(io.BufferedReader(stream, 1 << 20)):
                lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items()).encode()
                member = gzip.compress(VERSION + b"\r\n" + lines + b"\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)
                out.write(member)
                index.append(f"{headers['WARC-Record-ID']}\t{offset}\t{len(member)}\n")
                offset += len(member)
        write_file(f"{target}.idx", "".join(index).encode())
        yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([len(index)])], ["archive", "records"])

    return stored(_per_archive(archives, normalise, ARCHIVES), "archives_by_record")


def read_indexed(path: str) -> Iterator[Record]:
    """The records of a normalised archive, each inflated from the offset that the index gives."""
    data = map_file(path)
    for line in map_file(f"{path}.idx").to_pybytes().decode().splitlines():
        _, offset, length = line.split("\t")
        member = zlib.decompress(memoryview(data)[int(offset):int(offset) + int(length)], wbits=31)
        yield next(read_records(io.BytesIO(member)))


def _page_number(record_id: str | None) -> int | None:
    kind, _, number = (record_id or "").strip("<>").rpartition(":")
    return int(number) if kind == "urn:page" else None


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    hexadecimal), ``record_type``, ``refers_to``, ``url`` and ``damaged``. Length
    and digest are taken from the payload that was read; a revisit has those of
    the record it refers to, or nulls if that is missing. ``damaged`` tells that
    the payload isn't the one whose digest the record's headers state.
    """
    def read(path: str) -> Iterator[pa.RecordBatch]:
        rows = []
        for headers, block in read_indexed(path):
            size = digest = None
            if headers["WARC-Type"] == "response":
                payload = memoryview(block)[block.index(b"\r\n\r\n") + 4:]
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            stated = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            rows.append((_page_number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                         _page_number(headers.get("WARC-Refers-To")), headers.get("WARC-Target-URI"), stated))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                         ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "stated"])

    records = stored(_per_archive(archives, read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                                  "refers_to long, url string, stated string"), "records")
    needed = records.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    originals = (records.where("record_type = 'response'").join(needed, "page_id", "left_semi").dropDuplicates(["page_id"])
                 .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest")))
    originals = stored(originals, "originals")
    originals = F.broadcast(originals) if originals.count() <= BROADCAST_ROWS else originals
    digest = F.coalesce("payload_digest", "digest")
    return (records.join(originals, "refers_to", "left")
            .select("page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), digest.alias("payload_digest"), "record_type",
                    "refers_to", "url", (~digest.eqNullSafe(F.col("stated"))).alias("damaged")))
