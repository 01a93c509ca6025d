"""Web archives as a Spark data source.

``register(spark)`` adds the format ``warc``. It writes files gzipped record by record, and each member
states its sizes in an extra field, so a reader unpacks a record's headers, tests them against the pushed
filters and steps over the rest when the payload isn't wanted. Archives from elsewhere, gzipped in any way
or plain, are streamed instead: headers are tested first too, and unwanted payloads aren't kept. Paths
may be anything that ``pyarrow.fs`` opens; they must be reachable from all executors.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from tallyloom.session import fresh_path

#: payload_digest is the lower-case hex SHA-1 of the full payload as the headers state it, null where they
#: don't. payload_bytes is the payload's length, for revisits that of the HTTP headers if given. payload is null
#: for revisits. The payload of a record that holds no HTTP message is its whole block.
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
MANIFEST = "_files.json"
HEAD_BYTES = 4096
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pack(record: bytes) -> bytes:
    """One gzip member with an extra field ``sl``: bytes of the whole member and of the record."""
    deflate = zlib.compressobj(5, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"sl", 8)
    total = len(head) + 8 + len(body) + 8
    return head + struct.pack("<II", total, len(record)) + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
              "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{row['refers_to']}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = (f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def states_sizes(head: bytes) -> bool:
    return head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"sl"


def records(file: io.BufferedReader) -> Iterator[tuple[bytes, object]]:
    """For each record of any archive its first bytes and a function that gives the whole record."""
    head = file.read(24)
    file.seek(0)
    if states_sizes(head):
        yield from ((start, whole) for start, _, whole in members(file))
        return
    stream = gzip.GzipFile(fileobj=file) if head[:2] == b"\x1f\x8b" else file
    while line := stream.readline():
        if not line.strip():  # between records
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        top = b"\r\n".join(x.rstrip(b"\r\n") for x in lines) + b"\r\n\r\n"
        left = int(parsed(top)["content-length"])
        start = stream.read(min(HEAD_BYTES, left))
        left -= len(start)
        rest = []

        def whole(top=top, start=start, left=left, rest=rest) -> bytes:
            if not rest:
                rest.append(stream.read(left))
            return top + start + rest[0]

        yield top + start, whole
        while not rest and left > 0:
            left -= len(stream.read(min(left, 1 << 20))) or left


def members(file: io.BufferedReader) -> Iterator[tuple[bytes, int, object]]:
    """For each record its first bytes, where its member starts, and a function that gives the whole record."""
    at = 0
    while len(head := file.read(24)) == 24:
        if not states_sizes(head):
            raise ValueError(f"no skip lengths in the archive's member at byte {at}")
        total, _ = struct.unpack("<II", head[16:24])
        packed = file.read(min(HEAD_BYTES, total - 24))
        start = zlib.decompressobj(-15).decompress(packed, HEAD_BYTES)

        def whole(packed=packed, rest=total - 24 - len(packed)) -> bytes:
            return zlib.decompressobj(-15).decompress(packed + file.read(rest))

        yield start, at, whole
        at += total
        file.seek(at)


def parsed(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if _}


def hex_digest(stated: str | None) -> str | None:
    """A stated SHA-1, in base 32 or hex, as lower-case hex; null for other digests."""
    kind, _, value = (stated or "").partition(":")
    if kind.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def named_files(store: fs.FileSystem, path: str) -> list[str] | None:
    """The files that the folder's manifest names, or None without a manifest."""
    if store.get_file_info(f"{path}/{MANIFEST}").type == fs.FileType.NotFound:
        return None
    with store.open_input_file(f"{path}/{MANIFEST}") as file:
        return json.loads(file.read())


def name_files(store: fs.FileSystem, path: str, names: list[str]) -> None:
    with store.open_output_stream(f"{path}/{MANIFEST}", compression=None) as out:
        out.write(json.dumps(names).encode())


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes a file per task, or more when one would exceed ``max_file_bytes``; a manifest names the committed ones."""

    def __init__(self, path: str, max_file_bytes: int, before: list[str]):
        self.path, self.most, self.before = path, max_file_bytes, before

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(pack(record_bytes(batch.slice(i, 1).to_pylist()[0], date)))
                if out.tell() >= self.most:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        name_files(store, folder, self.before + [name for m in messages if m for name in m.files])

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay unnamed, so no reader takes them."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if getattr(f, "attribute", None) and len(f.attribute) == 1 else None
            if name in (None, "payload", "payload_bytes"):
                yield f
            elif isinstance(f, EqualTo):
                self.tests.append((name, "in", (f.value,)))
            elif isinstance(f, In):
                self.tests.append((name, "in", tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.tests.append((name, "starts", f.value))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(folder).type == fs.FileType.File:
            return [InputPartition(folder)]
        names = named_files(store, folder)
        if names is None:
            names = sorted(f.base_name for f in store.get_file_info(fs.FileSelector(folder)) if f.base_name.endswith((".warc", ".warc.gz")))
        return [InputPartition(f"{folder}/{name}") for name in names] or [InputPartition(None)]

    def wanted(self, row: dict) -> bool:
        return all(row[name] is not None and (row[name] in value if how == "in" else row[name].startswith(value))
                   for name, how, value in self.tests)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with io.BufferedReader(store.open_input_file(partition.value), 1 << 20) as file:
            for start, whole in records(file):
                end = start.find(b"\r\n\r\n")
                if end < 0:  # longer headers than the part unpacked first
                    start = whole()
                    end = start.find(b"\r\n\r\n")
                fields = parsed(start[:end])
                row = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
                       "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                       "payload_digest": hex_digest(fields.get("warc-payload-digest"))}
                if not self.wanted(row):
                    continue
                if {"payload", "payload_bytes"} & {*self.columns}:
                    row |= self.payload(fields, start, end + 4, whole)
                yield tuple(row[name] for name in self.columns)

    def payload(self, fields: dict[str, str], start: bytes, block: int, whole) -> dict:
        """payload and payload_bytes of a record whose block begins at ``block``; unpacks no more than the columns need."""
        stop, http, revisit = block + int(fields["content-length"]), 0, fields["warc-type"] == "revisit"
        if fields.get("content-type", "").startswith("application/http"):
            http = start.find(b"\r\n\r\n", block)
            if http < 0:
                start = whole()
                http = start.find(b"\r\n\r\n", block)
            http = http if http >= 0 else stop
        if revisit:
            stated = parsed(start[block:http])
            return {"payload": None, "payload_bytes": int(stated["content-length"]) if stated.get("content-length", "").isdigit() else None}
        body = min(http + 4, stop) if http else block
        if "payload" in self.columns and len(start) < stop:
            start = whole()
        return {"payload": start[body:stop], "payload_bytes": stop - body}


class WarcSource(DataSource):
    """Format ``warc``. Give a schema with some of the columns to leave the others, payloads above all, unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        store, folder = fs.FileSystem.from_uri(self.options["path"])
        store.create_dir(folder, recursive=True)
        before = [] if overwrite else named_files(store, folder) or []
        # A manifest from the start, so that the files of a write that fails are never taken for an archive.
        name_files(store, folder, before)
        return WarcWriter(self.options["path"], int(self.options.get("max_file_bytes", 1 << 30)), before)


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, least_revisit_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    Of the rows with equal payloads of at least ``least_revisit_bytes``, the one with the largest page_id
    becomes a response and the others revisit it; the rest are all responses. A null html is an empty
    payload; a null page_id is the smallest. Of repeated rows one is the response. An empty table
    gives an archive without records.
    """
    register(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    heads = pages.select("page_id", "url", F.sha1(html).alias("payload_digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"), html.alias("html"))
    payload, page = ["payload_digest", "payload_bytes"], F.struct("page_id", "url")
    first = heads.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy(*payload).agg(
        F.max(page).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written out, its size is known when the joins are planned: while it is small, no payload is shuffled.
    repeated = fresh_path(pages.sparkSession, "repeated-payloads")
    first.write.parquet(repeated)
    rows = heads.join(pages.sparkSession.read.parquet(repeated), payload, "left")
    shared, leads = F.col("first").isNotNull(), page.eqNullSafe(F.col("first"))
    responses = rows.where(~shared).select("page_id", "url", *payload, "html")
    responses = responses.union(rows.where(shared & leads).groupBy("page_id", "url", *payload).agg(F.first("html").alias("html")))
    # Revisits go without payloads: one for each time a row occurs, less the response.
    times = F.count("*") - F.when(F.first(leads), 1).otherwise(0)
    revisits = rows.where(shared).groupBy("page_id", "url", *payload, "first").agg(times.alias("n")).where("n > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))

    def name(page_id):
        return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("null")))

    def records(kind: str, rows: DataFrame, refers_to, body) -> DataFrame:
        return rows.select(name(F.col("page_id")).alias("record_id"), F.lit(kind).alias("record_type"), F.col("url").alias("target_uri"),
                           refers_to.cast("string").alias("refers_to"), *payload, body.cast("binary").alias("payload"))

    records("response", responses, F.lit(None), F.encode("html", "UTF-8")).union(
        records("revisit", revisits, name(F.col("first.page_id")), F.lit(None))).write.format("warc").mode("append").save(path)


def page_number(column: str):
    """The page_id in a record name that ``archive_pages`` gave."""
    return F.expr(f"try_cast(substring_index({column}, ':', -1) AS bigint)")
