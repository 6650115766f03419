"""Web archives (WARC 1.1) as a Spark data source, for reading and writing.

Files are dealt to partitions by size. A reader parses the header of each record first.
Conditions on header fields are tested there, and the payload of a record that they rule
out, or of which no column is asked for, is passed over without being decoded.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.operators.joins import checked_broadcast
from tidewater.session import configure, materialize, new_run_dir
from tidewater.sources.tables import read_table

#: Columns that come from the record's header, with the names of its fields.
FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, payload binary"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"

#: Bytes of a partition when files are dealt, and of an archive before the next begins.
PARTITION_BYTES, FILE_BYTES = 128 << 20, 1 << 30
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_ROWS = 1000


@dataclass
class Files(InputPartition):
    """Archives that one task reads, in this order."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """Archives that one task wrote."""

    names: list[str]


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Fields up to the next empty line, names in lower case."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _http_payload(block: io.BufferedIOBase, length: int, is_revisit: bool) -> tuple[int, int]:
    """Size of the payload of an HTTP message, and how many of its bytes follow here. A
    revisit has none, but tells the size of the payload it stands for."""
    start = block.tell()
    block.readline()
    fields = _headers(block)
    here = length - (block.tell() - start)
    return (int(fields.get("content-length", here)) if is_revisit else here), here


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality, ``isin``, ``startswith`` and not-null on header fields."""
        kinds = {EqualTo: "equal", In: "in", IsNotNull: "known", StringStartsWith: "starts"}
        for condition in filters:
            kind, column = kinds.get(type(condition)), getattr(condition, "attribute", ("",))
            if kind and column[0] in FIELDS:
                self.tests.append((kind, column[0], getattr(condition, "value", None)))
            else:
                yield condition

    def partitions(self) -> list[Files]:
        fs, root = FileSystem.from_uri(self.path)
        info = fs.get_file_info(root)
        found = [info] if info.type == FileType.File else fs.get_file_info(FileSelector(root, recursive=True))
        archives = sorted((f.path, f.size) for f in found if f.type == FileType.File and re.search(r"\.warc(\.gz)?$", f.path))
        parts, room = [], 0
        for path, size in archives:
            if "/_" in path[len(root) :]:
                continue
            if not parts or size > room:
                parts.append(Files([]))
                room = PARTITION_BYTES
            parts[-1].paths.append(path)
            room -= size
        return parts or [Files([])]

    def _wanted(self, row: dict[str, str | None]) -> bool:
        tests = {
            "equal": lambda found, value: found == value,
            "in": lambda found, value: found in value,
            "known": lambda found, value: True,
            "starts": lambda found, value: found.startswith(value),
        }
        return all(row[column] is not None and tests[kind](row[column], value) for kind, column, value in self.tests)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        columns = set(self.schema.names)
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"not at the start of a WARC record: {line[:40]!r}")
                continue
            fields = _headers(stream)
            end = stream.tell() + int(fields["content-length"])
            row = {name: fields.get(field) for name, field in FIELDS.items()}
            for name in ("record_id", "refers_to"):
                row[name] = row[name] and row[name].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            if self._wanted(row):
                if columns & {"payload", "payload_bytes"}:
                    size = here = end - stream.tell()
                    if fields.get("content-type", "").startswith("application/http"):
                        size, here = _http_payload(stream, here, row["record_type"] == "revisit")
                    row["payload_bytes"] = size
                    if "payload" in columns and row["record_type"] != "revisit":
                        row["payload"] = stream.read(here)
                yield row
            stream.seek(end)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(self.path)
        schema = to_arrow_schema(self.schema)

        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in rows], f.type) for f in schema], schema=schema)

        for path in partition.paths:
            with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
                stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
                rows, size = [], 0
                for row in self._records(stream):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if len(rows) == _ROWS or size > 16 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's records to files of its own. They appear in the folder when
    the whole job has succeeded, so a task that runs again leaves nothing twice."""

    def __init__(self, path: str):
        self.path, self.hidden = path, f"_writing-{uuid.uuid4().hex}"

    def _response(self, row: dict, now: str) -> bytes:
        payload = row.get("payload") or b""
        is_revisit = row["record_type"] == "revisit"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
        uri, refers_to = row.get("target_uri"), row.get("refers_to")
        fields = {
            "WARC-Record-ID": f"<{row['record_id']}>",
            "WARC-Date": row.get("date") or now,
            "WARC-Target-URI": uri and _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", uri),
            "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
            "WARC-Refers-To": refers_to and f"<{refers_to}>",
            "WARC-Profile": _SAME_PAYLOAD if is_revisit else None,
            "Content-Type": "application/http;msgtype=response",
        }
        return _record(row["record_type"], fields, http.encode() + (b"" if is_revisit else payload))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = FileSystem.from_uri(self.path)
        fs.create_dir(f"{root}/{self.hidden}")
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size > FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    file, size = fs.open_output_stream(f"{root}/{self.hidden}/{names[-1]}", compression=None), 0
                    about = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": now, "Content-Type": "application/warc-fields"}
                    file.write(_record("warcinfo", about, b"format: WARC File Format 1.1\r\n"))
                size += file.write(self._response(row, now)) or 0
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        fs, root = FileSystem.from_uri(self.path)
        for name in (name for message in messages if message for name in message.names):
            fs.move(f"{root}/{self.hidden}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        fs, root = FileSystem.from_uri(self.path)
        if fs.get_file_info(f"{root}/{self.hidden}").type == FileType.Directory:
            fs.delete_dir(f"{root}/{self.hidden}")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc")``. The path
    is a folder or one archive, plain or compressed, in any store that Arrow can open.
    Writing takes the columns of ``SCHEMA`` but for ``date``, which may be left out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced: use mode('append')")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The records of the archives at ``path``. Name the columns that are needed: others
    are not decoded."""
    configure(spark)
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(WarcSource)
    wanted = [field for field in StructType.fromDDL(SCHEMA) if not columns or field.name in columns]
    return spark.read.format("warc").schema(StructType(wanted)).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Add ``records`` to the folder ``path`` as compressed archives."""
    spark = configure(records.sparkSession)
    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def page_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 0
) -> DataFrame:
    """One record for each page. Of pages with the same payload of at least
    ``min_revisit_bytes``, the one with the largest id is stored as ``response``; the
    others are ``revisit`` records that refer to it.

    A null page has an empty payload. Repeated rows with the largest id are all stored.
    A page without an id is only stored when no page with an id has its payload; its
    record's name ends in ``:`` then.
    """
    rows = pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("record_id"),
        F.col(id_col).alias("id"),
        F.col(url_col).alias("target_uri"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    alike = rows.filter(F.col("payload_bytes") >= min_revisit_bytes).groupBy("sha1").agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("keep")
    )
    alike = materialize(alike.filter("n > 1").select(F.col("sha1").alias("same"), "keep"), "warc")
    placed = rows.join(checked_broadcast(alike), F.col("sha1") == F.col("same"), "left")
    again = F.col("same").isNotNull() & ~F.col("id").eqNullSafe(F.col("keep"))
    return placed.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        "target_uri",
        F.when(again, F.concat(F.lit("urn:page:"), F.col("keep").cast("string"))).alias("refers_to"),
        base32(F.col("sha1")).alias("payload_digest"),
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def base32(digest: Column) -> Column:
    """A SHA-1 digest in base 32, as archives write it, from hexadecimal digits."""

    @F.pandas_udf("string")
    def encoded(digits):
        return digits.map(lambda d: b32encode(bytes.fromhex(d)).decode())

    return encoded(digest)


def page_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to archives, as their record headers tell when read back."""
    path = new_run_dir(spark, "warc")
    write_archives(page_records(read_table(spark, folder, "pages", "page_id", "url", "html")), path)
    columns = ("record_type", "record_id", "refers_to", "payload_digest", "payload_bytes")
    found = read_archives(spark, path, *columns).filter(F.col("record_type").isin("response", "revisit"))

    def page(name: str) -> Column:
        return F.nullif(F.regexp_replace(name, "^urn:page:", ""), F.lit("")).cast("long")

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
