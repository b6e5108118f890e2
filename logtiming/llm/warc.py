"""WARC 1.1 archives as a Spark data source, and web pages archived with repeated payloads stored once.

Register the source once a session, then use it like any other format::

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Reading plans tasks of whole files, small files together.  Each record's headers are parsed first;
a record whose type or headers a filter rules out is passed over without reading its payload, and
``payload=false`` passes over all payloads.  Files ending in ``.gz`` are unpacked on the way.
Comparisons of a column with a constant are pushed down; Spark checks every filter again.

Writing gives each task attempt files of its own.  Once all tasks are done, a manifest names the
files that count, and reading a folder with manifests follows them, so files of failed or repeated
attempts are never read.

Defined results: null payloads are empty; null fields are left out of the headers and read back as
null; control characters in header values are percent-encoded and stay so.  Addresses are read and
written as they are, with the percent signs and spaces that they hold.
"""

from __future__ import annotations

import gzip
import io
import json
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from logtiming.llm.joins import sent_if_small
from logtiming.session import run_folder

#: Column, and the header that holds it.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "date": "WARC-Date",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes bigint, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
TASK_BYTES = 128 << 20
BATCH_BYTES = 4 << 20


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else "file://" + path.removeprefix("file:"))


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with the filter pushdown that it needs."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], schema.names)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, frozenset[str] | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if name in HEADERS:
                if isinstance(one, (EqualTo, EqualNullSafe)) and one.value is not None:
                    self.wanted.append((name, frozenset([one.value])))
                elif isinstance(one, In):
                    self.wanted.append((name, frozenset(one.value)))
                elif isinstance(one, IsNotNull):
                    self.wanted.append((name, None))
            yield one

    def partitions(self) -> list[Files]:
        files, root = _located(self.path)
        found = files.get_file_info(root)
        if found.type == fs.FileType.File:
            return [Files([root])]
        listed = {info.base_name: info for info in files.get_file_info(fs.FileSelector(root))}
        manifests = [info for name, info in listed.items() if name.startswith("_manifest-")]
        names = [name for name in listed if name.endswith((".warc", ".warc.gz"))]
        if manifests:
            names = [name for info in manifests for name in json.loads(files.open_input_stream(info.path).read())]
        tasks, held = [], TASK_BYTES
        for name in sorted(names):
            if held + listed[name].size > TASK_BYTES:
                tasks.append(Files([]))
                held = 0
            tasks[-1].paths.append(listed[name].path)
            held += listed[name].size
        return tasks or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, _ = _located(self.path)
        names = [*HEADERS, "payload_bytes", "payload"]
        types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for path in partition.paths if partition else ():
            rows, size = [], 0
            with files.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for row in self._records(stream):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[tuple]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = _read_headers(stream)
            left = int(headers.get("content-length", 0))
            values = [_value(headers.get(header.lower())) for header in HEADERS.values()]
            known = dict(zip(HEADERS, values, strict=True))
            if all(known[name] is not None if allowed is None else known[name] in allowed for name, allowed in self.wanted):
                length = left
                if "application/http" in headers.get("content-type", ""):
                    start = stream.tell()
                    stream.readline()
                    inner = _read_headers(stream)
                    left -= stream.tell() - start
                    # A revisit keeps the length that its payload had.
                    length = int(inner.get("content-length", left))
                payload = None
                if self.payload:
                    payload, left = stream.read(left), 0
                yield (*values, length, payload)
            stream.seek(left, io.SEEK_CUR)


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip(" \t")
    return headers


def _value(header: str | None) -> str | None:
    return None if header is None else header.removeprefix("<").removesuffix(">")


def _header(value: str) -> str:
    """The value as it is, but for control characters, which would break the header line."""
    return "".join(quote(c) if unicodedata.category(c) == "Cc" else c for c in value)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, names: list[str]):
        self.path, self.names = path, names

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = _located(self.path)
        files.create_dir(root, recursive=True)
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc")
                    out = files.open_output_stream(f"{root}/{names[-1]}", buffer_size=1 << 20)
                out.write(_record(row))
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = _located(self.path)
        files.create_dir(root, recursive=True)
        names = [name for message in messages if message for name in message.names]
        with files.open_output_stream(f"{root}/_manifest-{uuid.uuid4().hex}") as out:
            out.write(json.dumps(names).encode())


def _record(row: dict) -> bytes:
    payload = bytes(row.get("payload") or b"")
    is_revisit = row["record_type"] == "revisit"
    length = row.get("payload_bytes") if is_revisit else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length or 0}\r\n\r\n".encode()
    block = http + (b"" if is_revisit else payload)
    lines = ["WARC/1.1"]
    for name, header in HEADERS.items():
        if row.get(name) is not None:
            value = _header(row[name])
            lines.append(f"{header}: <{value}>" if name in ("record_id", "refers_to") else f"{header}: {value}")
    if is_revisit:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def page_records(spark: SparkSession, pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """One record per page (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id is a
    response and the others revisit it.  A null page_id revisits any page that has an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    # Only payloads that occur again take part in the join, so that pages seldom have to be shuffled.
    repeated = (
        rows.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("times"))
        .where("times > 1 and first_id is not null").select("digest", "first_id")
    )
    path = f"{run_folder(spark, 'archives')}/repeated"
    repeated.write.parquet(path)
    repeated = sent_if_small(spark.read.parquet(path))

    def page(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.col(column))

    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(repeated, "digest", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        page("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, page("first_id")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        "payload_bytes",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages to archives in ``folder`` (by default a new one) and read back what they hold.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.  A response's size and
    digest come from the payload as read, a revisit's from its headers.
    """
    folder = folder or run_folder(spark, "archives")
    register(spark)
    page_records(spark, pages).write.format("warc").mode("append").save(folder)

    def page_id(column: str) -> Column:
        return F.regexp_replace(column, "^urn:page:", "").cast("bigint")

    is_response = F.col("record_type") == "response"
    return spark.read.format("warc").load(folder).select(
        page_id("record_id").alias("page_id"),
        F.when(is_response, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
