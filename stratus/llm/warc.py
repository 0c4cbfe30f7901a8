"""Web archives (WARC 1.1): a writer with revisit records, and a Spark data source that reads them.

The writer compresses every record as a gzip member of its own and notes the member's length in the
gzip header (extra field "sl"). The reader unpacks a record's headers first, tests the pushed-down
predicates on them, and unpacks the payload only of records that pass and only if it is asked for.
It also reads archives without that field, and uncompressed ones.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratus.llm.common import save
from stratus.session import run_folder

#: Compression level of zlib, from 1 (fast) to 9 (small).
LEVEL = 1
#: Payloads below this size are always stored, never replaced by a reference.
REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:page:"
_HEAD_BYTES = 4096

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, content_type string, payload binary"
)
#: Columns that are a header's value as it stands.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}


def _member(record: bytes) -> bytes:
    """A gzip member whose header tells its own length."""
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = struct.pack("<4sLBBH2sHLL", b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, 24 + len(body) + 8, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<LL", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with refers_to a revisit, which keeps the HTTP headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if refers_to is None else "revisit"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{_PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_PAGE_URN}{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http;msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    head = "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return head.encode() + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = fs.FileSystem.from_uri(folder)
        name, size, rows = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0, 0
        # A repeated task has the same pages and replaces the file; an unfinished one is never read.
        draft = f"{inner}/{name}.{uuid.uuid4().hex}.part"
        with system.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    payload = (html.as_py() or "").encode()
                    size += out.write(_member(page_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)))
                    rows += 1
        system.move(draft, f"{inner}/{name}")
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": rows, "bytes": size}])

    return run


def revisits(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Pages whose payload another page already has: page_id, digest and refers_to.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the largest page_id keeps it.
    Works on digests only. The chosen pages are saved, so that Spark may split the join where one
    payload is very frequent.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = save(spark, pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "digests")
    large = digests.where(F.col("size") >= REVISIT_BYTES).select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return large.join(save(spark, kept, "kept-payloads"), "digest").where("page_id != refers_to").distinct()


def write_warc(spark: SparkSession, pages: DataFrame, folder: str | None = None, date: str | None = None) -> DataFrame:
    """Writes one record per page and returns the files: path, records, bytes.

    pages has page_id (long), url and html. A null html is an empty payload, a null url has no
    target, a null page_id an empty record id; repeated rows each get a record. Every partition
    becomes one file.
    """
    folder = folder or run_folder(spark, "warc")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, inner = fs.FileSystem.from_uri(folder)
    system.create_dir(inner)
    again = revisits(spark, pages).select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "refers_to")
    rows = pages.select("page_id", "url", "html")
    digest = F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    marked = rows.join(again, (F.col("page_id") == F.col("id")) & (digest == F.col("of")), "left")
    marked = marked.select("page_id", "url", "html", "refers_to")
    return save(spark, marked.mapInArrow(_writer(folder, date), "path string, records long, bytes long"), "warc-files")


class _Member:
    """A gzip member being read: gives unpacked bytes, and moves the file behind the member."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file, self._start, self._length = file, file.tell(), None
        head = file.read(24)
        if len(head) == 24 and head[3] == 4 and head[12:14] == b"sl":
            self._length = struct.unpack("<L", head[16:20])[0]
        file.seek(self._start)
        self._unpack = zlib.decompressobj(31)

    def read(self, size: int) -> bytes:
        """Up to size bytes; fewer at the member's end only."""
        out = []
        while size > 0 and not self._unpack.eof:
            data = self._unpack.unconsumed_tail or self._file.read(1 << 16 if self._length is None else _HEAD_BYTES)
            part = self._unpack.decompress(data, size)
            if not data and not part:
                raise EOFError("the archive is cut short")
            out.append(part)
            size -= len(part)
        return b"".join(out)

    def finish(self) -> None:
        if self._length is None:
            while not self._unpack.eof:
                self.read(1 << 20)
            self._file.seek(-len(self._unpack.unused_data), io.SEEK_CUR)
        else:
            self._file.seek(self._start + self._length)


class _Plain:
    """An uncompressed record."""

    def __init__(self, file: io.BufferedReader) -> None:
        self.read = file.read
        self._file = file

    def finish(self) -> None:
        pass


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a folded line continues the one before."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records(file: io.BufferedReader, wanted: dict[str, set[str]], payload: bool, http: bool = True) -> Iterator[dict[str, Any]]:
    """The records whose headers have one of the wanted values, as columns of SCHEMA.

    wanted maps columns that are headers to values. Without payload and http, only headers are read.
    """
    while start := file.peek(2)[:2]:
        if start[:1] in (b"\r", b"\n"):
            file.read(1)
            continue
        source = _Member(file) if start == b"\x1f\x8b" else _Plain(file)
        begin, head = file.tell(), b""
        while not (end := re.search(rb"\r?\n\r?\n", head)):
            if not (more := source.read(_HEAD_BYTES)):
                raise EOFError("a record has no end of headers")
            head += more
        head, rest = head[: end.start()], head[end.end() :]
        fields = _fields(head)
        length = int(fields.get("content-length", 0))
        row: dict[str, Any] = {column: fields.get(name.lower()) for column, name in _HEADERS.items()}
        if all(row[column] in values for column, values in wanted.items()):
            digest = fields.get("warc-payload-digest", "").partition(":")[2]
            is_http = (row["content_type"] or "").startswith("application/http")
            row |= {"payload_digest": _hex(digest), "payload_length": None if is_http else length, "payload": None}
            if payload or (http and is_http):
                need = length if payload else min(length, _HEAD_BYTES)
                block = rest[:need] + source.read(max(0, need - len(rest)))
                if is_http:
                    http_head, _, block = block.partition(b"\r\n\r\n")
                    size = _fields(http_head).get("content-length")
                    row["payload_length"] = int(size) if size and size.isdigit() else None
                if payload and row["record_type"] != "revisit":
                    row |= {"payload": block, "payload_length": len(block)}
            yield row
        source.finish()
        if isinstance(source, _Plain):
            file.seek(begin + end.end() + length)


def _hex(digest: str) -> str | None:
    """A digest in hexadecimal; archives have it in base 32."""
    if len(digest) == 32:
        return base64.b32decode(digest.upper()).hex()
    return digest.lower() or None


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder or file)``.

    Columns left out of a schema given to the reader are not decoded; without payload, payloads are
    skipped. Equality and IN on columns that are headers are tested before anything else is read.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(schema, self.options["path"])


class WarcReader(DataSourceReader):
    """Plans one partition for each file."""

    def __init__(self, schema: StructType, path: str) -> None:
        self._schema, self._path, self._wanted = schema, path, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column not in _HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self._wanted[column] = self._wanted.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        system, inner = fs.FileSystem.from_uri(self._path)
        info = system.get_file_info(inner)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(inner))
        names = sorted(f.path for f in found if re.search(r"\.warc(\.gz)?$", f.path))
        return [InputPartition(name) for name in names] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        system, _ = fs.FileSystem.from_uri(self._path)
        names, schema = self._schema.names, to_arrow_schema(self._schema)
        rows, size = [], 0
        with io.BufferedReader(system.open_input_file(partition.value), 1 << 20) as file:
            for row in records(file, self._wanted, "payload" in names, "payload_length" in names):
                rows.append({name: row[name] for name in names})
                size += 500 + len(row["payload"] or b"")
                if size >= 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records of an archive file or folder, read by WarcSource; turns on Spark's push-down to it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(path)


def page_archive(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archives all pages, reads the archives back and returns what they hold of each page.

    Columns page_id, payload_bytes, payload_digest (SHA-1, lower-case hex), record_type and refers_to
    (page_id of the record that has the payload). Size and digest of stored payloads are taken from the
    bytes read back, those of revisits from their headers.
    """
    folder = run_folder(spark, "warc")
    write_warc(spark, pages, folder)
    wanted = "record_type string, record_id string, refers_to string, payload_digest string, payload_length long, payload binary"

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_warc(spark, folder, wanted).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
