"""WARC archives as a Spark data source: writes and reads gzipped records.

Each record is a gzip member of its own that names its length, so a reader that does not want it
steps over it without inflating it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition, WriterCommitMessage

from snapline.sources.storage import resolve

#: Columns of a record and the WARC headers that hold them.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
#: What a revisit record's header must name: its payload equals another record's.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
_MOST_HEAD = 1 << 16


def encode(row: dict) -> bytes:
    """A gzip member with one record. A record without payload still tells the payload's length in its HTTP header."""
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = [f"{name}: {' '.join(row[column].split())}" for column, name in HEADERS.items() if row[column] is not None]
    if row["record_type"] == "revisit":
        fields.append(f"WARC-Profile: {SAME_PAYLOAD}")
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload or b'')}"]
    record = "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + http + (payload or b"") + b"\r\n\r\n"
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def members(file) -> Iterator[bytes | None]:
    """The gzip members of an open file, each as compressed bytes. Without the length field a member is inflated to find its end."""
    buffer = b""
    while True:
        buffer += file.read(max(0, 24 - len(buffer)))
        if not buffer:
            return
        if buffer[:2] != b"\x1f\x8b":
            raise ValueError("not a gzipped WARC file")
        if buffer[3] & 4 and buffer[12:14] == b"sl":
            size = struct.unpack("<I", buffer[16:20])[0]
            buffer += file.read(max(0, size - len(buffer)))
            yield buffer[:size]
            buffer = buffer[size:]
            continue
        inflate, parts, piece = zlib.decompressobj(31), [], buffer
        while True:
            inflate.decompress(piece)
            parts.append(piece)
            if inflate.eof:
                break
            if not (piece := file.read(1 << 20)):
                raise ValueError("a WARC record is cut off")
        buffer = inflate.unused_data
        whole = b"".join(parts)
        yield whole[: len(whole) - len(buffer)]


def decode(member: bytes, wanted, payload: bool) -> dict | None:
    """The record of a member, or None if ``wanted`` rejects its headers; its payload only if asked for."""
    inflate = zlib.decompressobj(31)
    start = inflate.decompress(member, _MOST_HEAD)
    while (end := start.find(b"\r\n\r\n")) < 0:
        if inflate.eof or not inflate.unconsumed_tail:
            raise ValueError("a WARC record has no end of its headers")
        start += inflate.decompress(inflate.unconsumed_tail, _MOST_HEAD)
    fields = dict(line.partition(":")[::2] for line in start[:end].decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, value in fields.items()}
    row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    if not wanted(row):
        return None
    length, block = int(fields["content-length"]), end + 4
    http = "http" in fields.get("content-type", "")
    if payload or http and start.find(b"\r\n\r\n", block) < 0:
        start += inflate.decompress(inflate.unconsumed_tail) + inflate.flush()
    body = start.find(b"\r\n\r\n", block) + 4 if http else block
    row["payload_bytes"] = length - (body - block)
    if http:
        inner = dict(line.lower().partition(b":")[::2] for line in start[block:body].split(b"\r\n"))
        row["payload_bytes"] = int(inner.get(b"content-length", row["payload_bytes"]))
    row["payload"] = start[body : block + length] if payload and row["record_type"] != "revisit" else None
    return row


@dataclass
class Files(InputPartition):
    names: list[str]


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    """Plans whole files into partitions, and drops records by their headers before their payload is inflated."""

    def __init__(self, path: str, columns: list[str], partition_bytes: int):
        self.path, self.columns, self.partition_bytes, self.filters = path, columns, partition_bytes, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        filesystem, root = resolve(self.path)
        found = filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
        planned: list[Files] = []
        room = 0
        for info in sorted((i for i in found if i.path.endswith(".warc.gz")), key=lambda i: i.path):
            if room < info.size or not planned:
                planned.append(Files([]))
                room = self.partition_bytes
            planned[-1].names.append(info.path)
            room -= info.size
        return planned or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve(self.path)
        wanted = lambda row: all(row[column] in values for column, values in self.filters)
        schema = pa.schema([(c, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for name in partition.names:
            with filesystem.open_input_stream(name, compression=None) as file:
                for member in members(file):
                    row = decode(member, wanted, "payload" in self.columns)
                    if row is None:
                        continue
                    rows.append({c: row[c] for c in self.columns})
                    size += len(row["payload"] or b"") + 200
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceWriter):
    """One file per task. A file gets its final name when the whole write is committed."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> Written:
        filesystem, root = resolve(self.path)
        filesystem.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(f"{root}/{name}.tmp", compression=None) as file:
            for row in iterator:
                file.write(encode(row.asDict()))
        return Written(name)

    def commit(self, messages) -> None:
        filesystem, root = resolve(self.path)
        for message in messages:
            if message:
                filesystem.move(f"{root}/{message.name}.tmp", f"{root}/{message.name}")

    def abort(self, messages) -> None:
        filesystem, root = resolve(self.path)
        for message in messages:
            if message:
                filesystem.delete_file(f"{root}/{message.name}.tmp")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``.

    A schema given to the reader chooses the columns; without ``payload`` no payload is inflated.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names, int(self.options.get("partitionbytes", 128 << 20)))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets it take filters."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_archives(records: DataFrame, path: str) -> None:
    register(records.sparkSession)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    records.select(names).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    register(spark)
    kinds = dict(part.split() for part in SCHEMA.split(", "))
    return spark.read.format("warc").schema(", ".join(f"{c} {kinds[c]}" for c in columns or kinds)).load(path)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Records for pages ``(page_id, url, html)``; NULL HTML is an empty payload.

    Of equal payloads of at least ``least_bytes`` the page with the largest id is stored as a
    response, and the others become revisits that refer to it. Payloads are equal if their SHA-256 is. Pages without an
    id are always stored, each under a random record id. Dates are in UTC.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html")).withColumns({"digest": F.sha1("html"), "content": F.sha2("html", 256), "bytes": F.octet_length("html").cast("bigint")})
    stored = rows.where(F.col("bytes") >= least_bytes).groupBy("content").agg(F.max("page_id").alias("stored_id"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    repeated = F.coalesce((F.col("bytes") >= least_bytes) & (F.col("page_id") < F.col("stored_id")), F.lit(False))
    return rows.join(stored, "content", "left").select(
        F.when(repeated, "revisit").otherwise("response").alias("record_type"),
        F.coalesce(urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(repeated, urn(F.col("stored_id"))).alias("refers_to"),
        F.col("bytes").alias("payload_bytes"),
        F.when(~repeated, F.col("html")).alias("payload"),
    )
