"""Write pages to WARC archives and read archives as a table of chunks.

Archives are gzip files with one member per record, so other WARC tools can
read them. A page whose payload equals that of a page with a larger page_id
becomes a revisit record that refers to it. Reading never holds a whole
record: a payload is returned as rows of (record id, chunk number, data), each
with the length and digest of the payload so far; the last chunk of a record
has those of all of it.

Every attempt of a task writes a file of its own, and only files named in the
stored list of finished tasks are read, so tasks can be repeated at any time.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

#: Payloads of fewer bytes are stored again each time.
LEAST_REVISIT = 1000

CHUNK_BYTES = 1 << 20

#: An archive is closed once it holds this much.
ARCHIVE_BYTES = 1 << 30

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "archive string, record_id string, record_type string, refers_to string, chunk_no int, data binary, payload_bytes long, payload_digest string, last boolean"
ARROW_CHUNKS = pa.schema(
    [("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk_no", pa.int32())]
    + [("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())]
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: memoryview, digest: str, refers_to: int | None, date: str) -> int:
    """Write one record as a gzip member, its payload chunk by chunk; return the bytes written."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", _base32(digest)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(head) + (0 if revisit else len(payload)))),
    ]
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    packer, size = zlib.compressobj(6, zlib.DEFLATED, 31), 0
    start = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    size += out.write(packer.compress(start.encode() + head))
    for i in range(0, 0 if revisit else len(payload), CHUNK_BYTES):
        size += out.write(packer.compress(payload[i : i + CHUNK_BYTES]))
    return size + out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (page_id, url, html) to archives in ``folder``; return the list of archives.

    Null html is an empty payload. Of equal payloads of LEAST_REVISIT bytes or
    more, the page with the largest page_id is the response and the others
    revisit it; repeated rows of that page are responses too.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("first"))
    rows = rows.join(write_and_read(spark, first, f"{folder}/payloads"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(f"{folder}/archives")
        system.create_dir(base, recursive=True)
        out, name, size, records = None, "", 0, 0
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(posixpath.join(base, name), compression=None)
                size += write_record(out, page.as_py(), url.as_py(), memoryview(payload.as_buffer()), digest.as_py(), refers_to.as_py(), date)
                records += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch({"archive": [f"{folder}/archives/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.record_batch({"archive": [f"{folder}/archives/{name}"], "records": [records]})

    columns = rows.select("page_id", "url", "payload", "digest", "refers_to")
    return write_and_read(spark, columns.mapInArrow(write, "archive string, records long"), f"{folder}/written")


class _Members:
    """The bytes of a gzip file with many members, read a little at a time."""

    def __init__(self, source: BinaryIO):
        self.source, self.held, self.packed, self.unpacker = source, b"", b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.unpacker.eof:
            self.packed, self.unpacker = self.unpacker.unused_data + self.packed, zlib.decompressobj(31)
        self.packed = self.packed or self.source.read(1 << 16)
        if not self.packed:
            return False
        self.held += self.unpacker.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.unpacker.unconsumed_tail
        return True

    def read(self, n: int) -> bytes:
        """The next ``n`` bytes, fewer only at the end."""
        parts = []
        while n and (self.held or self._more()):
            part, self.held = self.held[:n], self.held[n:]
            parts.append(part)
            n -= len(part)
        return b"".join(parts)

    def until_blank_line(self) -> bytes:
        """All up to the next blank line, which is passed over; none at the end."""
        while b"\r\n\r\n" not in self.held:
            if not self._more():
                return b""
        out, _, self.held = self.held.partition(b"\r\n\r\n")
        return out


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(source: BinaryIO, chunk: int = CHUNK_BYTES) -> Iterator[dict]:
    """Rows of the chunk table for each record of an archive.

    A record without payload has one chunk without data; a revisit has the
    length and digest of the payload it refers to. A payload that does not
    have the digest its record names is an error.
    """
    members = _Members(source)
    while head := members.until_blank_line():
        fields = _fields(head)
        left = int(fields["content-length"])
        http = members.until_blank_line()
        left -= len(http) + 4
        name = lambda field: fields.get(field, "<>").removeprefix("<").removesuffix(">") or None
        row = {"record_id": name("warc-record-id"), "record_type": fields["warc-type"], "refers_to": name("warc-refers-to")}
        told = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "data": None, "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": told, "last": True}
        else:
            digest, number, size = hashlib.sha1(), 0, 0
            while True:
                data = members.read(min(chunk, left))
                if len(data) < min(chunk, left):
                    raise ValueError(f"{row['record_id']} is cut off")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                yield row | {"chunk_no": number, "data": data, "payload_bytes": size, "payload_digest": digest.hexdigest(), "last": not left}
                number += 1
                if not left:
                    break
            if digest.hexdigest() != told:
                raise ValueError(f"{row['record_id']} does not have the digest {told}")
        members.read(4)  # two line breaks end a record


def read_archives(archives: DataFrame, chunk: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives listed in the column ``archive``."""
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path)
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as source:
                    for row in read_records(source, chunk):
                        rows.append(row | {"archive": path})
                        size += len(row["data"] or b"") + 200
                        if size >= 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, ARROW_CHUNKS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, ARROW_CHUNKS)

    return archives.select("archive").repartition(n).mapInArrow(read, CHUNKS)


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages under ``root`` to archives and list the records read back."""
    archives = write_archives(read_table(spark, root, "pages"), job_dir(spark, "warc"))
    number = lambda c: F.try_element_at(F.split(c, ":"), F.lit(3)).try_cast("long")
    return read_archives(archives).where("last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
