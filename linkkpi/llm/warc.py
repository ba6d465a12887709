"""Read and write WARC web archives as a Spark data source named ``warc``.

Reading plans one partition for each archive file.  Filters on record type and
other header fields are pushed into the reader: it parses a record's
header first, and skips the payload of a record that no one wants.

Files are written with each record compressed on its own.  Each compressed record
states its length in gzip's extra field, so the reader can jump over it after
inflating its header alone.  Plain archives, and compressed ones without that
field, are read too.

Paths are opened by executors through pyarrow, so an archive may lie in any store
that pyarrow reaches and all executors share.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from linkkpi.llm.common import table
from linkkpi.session import new_work_dir, saved

# Column: name of its WARC header field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
_ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_length", pa.int64()), ("payload", pa.binary())])
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"
_BATCH_BYTES = 16 << 20
# gzip's extra subfield "sl": lengths of the compressed data and of the record, as 32-bit numbers.
_MEMBER = struct.Struct("<4s4sBBH2sHII")
_MAGIC = b"\x1f\x8b\x08\x04"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _clean(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def encode_record(row: dict) -> bytes:
    """A WARC record with an HTTP response; a revisit keeps only the HTTP header, which states the payload's length."""
    payload = row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    fields = [(name, row[c]) for c, name in HEADERS.items() if row[c] is not None]
    if row["record_type"] == "revisit":
        fields.append(("WARC-Profile", _PROFILE))
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {_clean(v)}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def compress_record(record: bytes) -> bytes:
    """``record`` as a gzip member that states its own length; 4 GiB at most."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -zlib.MAX_WBITS)
    data = packer.compress(record) + packer.flush()
    head = _MEMBER.pack(_MAGIC, b"\0\0\0\0", 0, 255, 12, b"sl", 8, len(data), len(record))
    return head + data + struct.pack("<II", zlib.crc32(record), len(record))


def _fields(stream) -> dict[str, str] | None:
    """Header fields of the record that ``stream`` stands at, in lower case; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _row(fields: dict[str, str], block: bytes) -> dict:
    row = {c: fields.get(name.lower()) for c, name in HEADERS.items()}
    payload, length = block, None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        for line in head.split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length" and value.strip().isdigit():
                length = int(value)
    if row["record_type"] == "revisit":
        return row | {"payload_length": length, "payload": None}
    return row | {"payload_length": len(payload), "payload": payload}


@dataclass
class Wanted(InputPartition):
    """One archive file, and the header values to keep; a field that isn't named may have any."""

    path: str
    values: dict[str, list]

    def accepts(self, fields: dict[str, str]) -> bool:
        return all(fields.get(HEADERS[c].lower()) in allowed for c, allowed in self.values.items())


def _plain_records(stream, wanted: Wanted) -> Iterator[dict]:
    while (fields := _fields(stream)) is not None:
        length = int(fields.get("content-length", 0))
        if wanted.accepts(fields):
            yield _row(fields, stream.read(length))
        else:
            stream.seek(length, io.SEEK_CUR)


def _packed_records(stream, wanted: Wanted) -> Iterator[dict]:
    while head := stream.read(_MEMBER.size):
        magic, _, _, _, _, name, _, packed, _ = _MEMBER.unpack(head)
        if magic != _MAGIC or name != b"sl":
            raise ValueError("a compressed record doesn't state its length, though the first one does")
        end = stream.tell() + packed + 8
        inflate = zlib.decompressobj(-zlib.MAX_WBITS)
        seen, left = b"", b""
        while b"\r\n\r\n" not in seen and stream.tell() < end - 8:
            left = stream.read(min(1024, end - 8 - stream.tell()))
            seen += inflate.decompress(left)
        start = io.BytesIO(seen)
        fields = _fields(start) or {}
        if wanted.accepts(fields):
            rest = seen[start.tell() :] + inflate.decompress(stream.read(end - 8 - stream.tell())) + inflate.flush()
            yield _row(fields, rest[: int(fields.get("content-length", 0))])
        stream.seek(end)


def read_records(wanted: Wanted) -> Iterator[dict]:
    """The wanted records of one archive file, in order."""
    system, path = _open(wanted.path)
    with system.open_input_file(path) as raw:
        head = raw.read(_MEMBER.size)
        raw.seek(0)
        if head[:4] == _MAGIC and head[12:14] == b"sl":
            yield from _packed_records(raw, wanted)
        elif head[:2] == b"\x1f\x8b":
            yield from _plain_records(gzip.GzipFile(fileobj=raw), wanted)
        else:
            yield from _plain_records(io.BufferedReader(raw), wanted)


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.values: dict[str, list] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and IN filters on header columns; Spark applies the others itself."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
                continue
            values = [f.value] if isinstance(f, EqualTo) else list(f.value)
            kept = self.values.get(column, values)
            self.values[column] = [v for v in values if v in kept and v is not None]

    def partitions(self) -> list[InputPartition]:
        system, path = _open(self.path)
        info = system.get_file_info(path)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(path))
        named = sorted(f.path for f in files if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._")
        scheme = self.path.split("://")[0] + "://" if "://" in self.path else ""
        host = self.path.split("://")[1].split("/")[0] if scheme and scheme != "file://" and system.type_name == "hdfs" else ""
        # without files there is one partition that reads nothing
        return [Wanted(f"{scheme}{host}{p}", self.values) for p in named] or [Wanted("", {})]

    def read(self, partition: Wanted) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in read_records(partition) if partition.path else ():
            rows.append(row)
            size += len(row["payload"] or b"") + 500
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


@dataclass
class Written(WriterCommitMessage):
    hidden: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a hidden file; the files of the attempts that count are renamed when all are done."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name = f".part-{uuid.uuid4().hex}.warc.gz"
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(compress_record(encode_record(row)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        for m in filter(None, messages):
            system.move(f"{folder}/{m.hidden}", f"{folder}/{m.hidden[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        for m in filter(None, messages):
            system.delete_file(f"{folder}/{m.hidden}")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``, and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to ``spark`` and let filters reach it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


_ID = "urn:page:"
# Equal payloads shorter than this are stored each time.
LEAST_REVISIT_BYTES = 100


def page_records(pages: DataFrame, *, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """A record for each page (page_id, url, html); a null html is an empty payload.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id keeps the payload and the others refer to it.  Only ids and
    digests are shuffled to find them.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    keys = saved(pages.select("page_id", digest.alias("digest"), F.octet_length(payload).alias("size")), "digests")
    keys = keys.where(F.col("size") >= least_bytes).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = saved(keys.join(first, "digest").where("page_id > first").select("page_id", "first"), "revisits")
    return (
        pages.select("page_id", "url", payload.alias("payload"))
        .join(revisits, "page_id", "left")
        .select(
            F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
            F.concat(F.lit(f"<{_ID}"), "page_id", F.lit(">")).alias("record_id"),
            F.concat(F.lit(f"<{_ID}"), "first", F.lit(">")).alias("refers_to"),
            F.col("url").alias("target_uri"),
            F.lit(_DATE).alias("date"),
            F.concat(F.lit("sha256:"), F.sha2("payload", 256)).alias("payload_digest"),
            F.octet_length("payload").cast("long").alias("payload_length"),
            F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
        )
    )


def stored_pages(records: DataFrame) -> DataFrame:
    """Per archived page its payload's length and digest, its record type and the page it refers to.

    The digest of a stored payload is computed from the payload that was read.
    """

    def page(c: str):
        return F.regexp_extract(c, f"{_ID}(-?[0-9]+)", 1)

    digest = F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1))
    return records.select(
        page("record_id").cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        digest.otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to").cast("long")).alias("refers_to"),
        "target_uri",
    )


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the landed pages as WARC files in the shared folder, and report what the archive holds."""
    register(spark)
    folder = new_work_dir(spark, "archive")
    page_records(table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    return stored_pages(spark.read.format("warc").load(folder))
