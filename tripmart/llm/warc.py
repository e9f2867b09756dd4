"""WARC archives: writing tables of pages, and reading archives in parallel byte ranges.

An archive is a chain of gzip members, one for each record.  A reading task gets
a range of bytes, looks for the first gzip magic in it whose member decodes to a
WARC header, follows the chain from there, and owns the records that start
inside its range; the last one may end outside.  So one large archive is read by
as many tasks as it has ranges.  Uncompressed archives are read the same way by
the heads of their records.  In one compressed as a whole all records belong to
the task with its start, which reads it as a stream.

Files are opened with ``pyarrow.fs`` from the path's URI.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import written

MAGIC = b"\x1f\x8b\x08"

#: Bytes fetched from a file, and bytes decompressed, at a time.
CHUNK, PIECE = 1 << 20, 1 << 14

RECORD_TYPES = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _record(row: dict, date: str) -> bytes:
    """One record; a revisit has the HTTP header of the page that it repeats, but no payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["uri"] or "")
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        header |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v != "")
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for k in range(batch.num_rows):
                    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = gzip.compress(_record({c: batch[c][k].as_py() for c in batch.schema.names}, date)) + gzip.flush()
                    size += out.write(data)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], names=["path", "bytes"])

    return run


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", text_column: str = "html", least_revisit: int = 1000) -> DataFrame:
    """Write a record for each page and return the archives, ``path, bytes``.

    Record ids are ``urn:page:`` with the page's id.  Among pages with equal
    UTF-8 payloads of at least ``least_revisit`` bytes the one with the largest
    id is stored in full and the others refer to it; a null text is an empty
    payload, a null address is left out.  Of rows that repeat an id each gets its
    record.  Each task writes an archive of its own under a new name, and only
    archives of tasks that succeeded are returned, so repeated tasks do no harm.
    """
    payload = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(uri_column).cast("string").alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(stored.where("n > 1").select("digest", "first"), "digest", "left")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = rows.select(name("id").alias("record_id"), F.when(F.col("first") != F.col("id"), name("first")).alias("refers_to"), "uri", "digest", "payload")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(rows.mapInArrow(_write(folder, date), "path string, bytes bigint"), "archives")


class _Window:
    """Bytes of a file from any place on, fetched as needed."""

    def __init__(self, file: BinaryIO, at: int, size: int) -> None:
        self.file, self.size, self.first, self.read, self.data = file, size, at, 0, b""

    @property
    def at(self) -> int:
        return self.first + self.read

    def fill(self, least: int) -> int:
        """Have ``least`` bytes, or all that are left; how many there are."""
        if len(self.data) - self.read < least:
            parts, end = [self.data[self.read :]], self.first + len(self.data)
            self.first, self.read = self.at, 0
            while end - self.first < least and end < self.size:
                self.file.seek(end)
                parts.append(self.file.read(min(CHUNK, self.size - end)))
                end += len(parts[-1])
            self.data = b"".join(parts)
        return len(self.data) - self.read

    def peek(self, n: int) -> bytes:
        return self.data[self.read : self.read + n]

    def move(self, at: int) -> None:
        """Go on from any place of the file, back or ahead."""
        if self.first <= at <= self.first + len(self.data):
            self.read = at - self.first
        else:
            self.first, self.read, self.data = at, 0, b""

    def find(self, mark: bytes, end: int) -> bool:
        """Move to the next place before ``end`` where ``mark`` begins; whether there is one."""
        while self.at < end and self.fill(len(mark)) >= len(mark):
            found = self.data.find(mark, self.read)
            if found >= 0:
                self.read = found
                return self.at < end
            self.read = len(self.data) - len(mark) + 1  # it may begin in the last bytes
        return False


class _Damaged(Exception):
    """Bytes that are no whole record or gzip member."""


def _is_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def _content(window: _Window) -> Iterator[bytes]:
    """The content of the gzip member at the window's place, in pieces; the window ends up behind it."""
    gzip = zlib.decompressobj(31)
    while not gzip.eof:
        if not window.fill(1):
            raise _Damaged
        piece = window.peek(PIECE)
        try:
            yield gzip.decompress(piece)
        except zlib.error as error:
            raise _Damaged from error
        window.read += len(piece) - len(gzip.unused_data)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", errors="replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}


def _record_size(head: bytes) -> int:
    """Bytes of a record with this head, from the length of its block that every record states."""
    length = _headers(head).get("content-length", "")
    if not head.startswith(b"WARC/") or not length.isdecimal():
        raise _Damaged
    return len(head) + 4 + int(length)


def _records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records in a stream of bytes, each as soon as it is complete."""
    data, size = bytearray(), None
    for piece in pieces:
        data += piece
        while True:
            if size is None:
                while data.startswith(b"\r\n"):
                    del data[:2]
                end = data.find(b"\r\n\r\n")
                if end < 0:
                    break
                size = _record_size(bytes(data[:end]))
            if len(data) < size:
                break
            yield bytes(data[:size])
            del data[:size]
            size = None


def _plain_record(window: _Window) -> bytes | None:
    """The uncompressed record at the window's place, which then moves behind it; None if there is no whole one."""
    end, held = -1, 0
    while end < 0:
        more = window.fill(held + 4096)
        end = window.data.find(b"\r\n\r\n", window.read) - window.read
        if more == held or more > CHUNK:
            break
        held = more
    if end < 0:
        return None
    try:
        size = _record_size(window.peek(end))
    except _Damaged:
        return None
    if window.fill(size + 4) < size or window.peek(size + 4)[size:] not in (b"\r\n\r\n", b""):
        return None
    record = window.peek(size)
    window.read += size
    return record


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    kind, payload, size = fields.get("warc-type"), block, len(block)
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size, payload = int(_headers(http).get("content-length", 0)), None
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": size,
        "payload": payload,
    }


def records_in(file: BinaryIO, size: int, start: int, end: int) -> Iterator[dict]:
    """The records of an archive that start in [start, end); those of a gzip member start where it does."""
    window = _Window(file, 0, size)
    window.fill(5)
    plain = window.peek(5) == b"WARC/"
    window.move(start)
    while window.find(b"WARC/1." if plain else MAGIC, end):
        at = window.at
        if plain:
            record = _plain_record(window)
            if record is None:
                window.move(at + 1)
            else:
                yield _parsed(record)
            continue
        window.fill(4096)
        if not _is_record(window.peek(4096)):
            window.move(at + 1)
            continue
        try:
            yield from map(_parsed, _records(_content(window)))
        except _Damaged:
            window.move(at + 1)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD_TYPES.split(", "))])
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            held, size = [], 0
            with store.open_input_file(path) as file:
                for record in records_in(file, row["bytes"], row["start"], row["end"]):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


def read_warc(archives: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of the archives ``path, bytes``, each read once, whatever the size of the ranges.

    Columns: ``record_id, record_type, uri, refers_to, payload_digest,
    payload_bytes, payload``; a revisit has no payload but the size that its HTTP
    header gives.  Damaged members and records are skipped and reading goes on at the
    next one.  Archives may be compressed by record, as a whole or not at all; in the
    last an archive held by a page is told from records of its own only by their order.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = archives.where("bytes > 0").select("path", "bytes", starts.alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("bytes"), F.col("start") + range_bytes))
    # A given number, as adaptive execution would merge these few small rows into one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(_read, RECORD_TYPES)


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """The archives of a folder as ``path, bytes``, for ``read_warc``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("length").alias("bytes"))
