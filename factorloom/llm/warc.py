"""Write web pages as WARC 1.1 archives, and read archives of any size in parallel.

Each record is a separate gzip member, which makes archives splittable. A reader scans its split
for the gzip magic bytes, validates each candidate's header and checksum, and reads every record
that starts within the split, even if it ends beyond it.

Tasks open files through PyArrow, which supports local and mounted directories, HDFS, S3 and GCS.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factorloom.llm.documents import document_key, utf8
from factorloom.operators.skew import fan_out, salted_join
from factorloom.session import materialize

_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maximum size in bytes of a stored (uncompressed) deflate block.
_STORED_BLOCK = 65_535
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
# Approximate in-memory size of a record's parsed headers.
_HEADER_BYTES = 2048

_RECORDS = (
    "path string, offset long, length long, headers map<string, string>, "
    "http_headers map<string, string>, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Returns the ``path`` and ``length`` of each file. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id becomes a ``response`` record, and the others
    become ``revisit`` records without a payload. Each task writes a temporary file and renames it
    on completion, so retries leave no partial or duplicate archives. ``folder`` is resolved the
    same way as in Spark's built-in writers.

    Null html is written as an empty payload, and the header for a null url or id is omitted. Null
    ids sort last. Rows with the same id and payload are either all responses or all revisits.
    Payloads are never truncated, other columns are ignored, and empty input produces no files.
    """
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        document_key("page_id", "html")[0],
        # Escape line breaks, since a header must fit on one line.
        replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")),
        utf8("html"),
        sha2(utf8("html"), 256),
    ).toDF("page_id", "doc", "url", "payload", "digest")
    duplicates = materialize(
        hashed_pages.groupBy("digest")
        .agg(
            F.min(struct("doc", "page_id", "url")).alias("first"),
            count("*").alias("count"),
        )
        .where("count > 1")
    )
    counts = duplicates.select("digest", "count")
    joined = salted_join(
        hashed_pages, duplicates.drop("count"), ["digest"], left_counts=counts
    )
    is_revisit = (F.length("payload") >= min_revisit_bytes) & (
        col("first.doc") < col("doc")
    )
    date = f"{(captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = joined.withColumn("first", when(is_revisit, col("first"))).select(
        _serialize_record(date)
    )
    prefix = _qualify_path(pages.sparkSession, f"{folder}/{uuid.uuid4().hex}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(r.as_py(), wbits=_GZIP) for batch in batches for r in batch[0]
        )
        if (first_member := next(members, None)) is None:
            return
        task = TaskContext.get()
        path = f"{prefix}-{task.partitionId():06d}.warc.gz"
        filesystem, target_path = _resolve_filesystem(path)
        temp_path = f"{target_path}.{task.taskAttemptId()}.open"
        filesystem.create_dir(target_path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            length = stream.write(first_member) + sum(map(stream.write, members))
        filesystem.move(temp_path, target_path)
        yield pa.record_batch({"path": [path], "length": [length]})

    return materialize(records.mapInArrow(write_partition, "path string, length long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of every ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile")
    reader = reader.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.load(folder).select("path", "length")


def read_warc(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the archives, listed by ``path`` and ``length``, in splits of ``split_bytes``.

    Returns one row per record with its ``path``, its gzip member's ``offset`` and ``length``, its
    ``headers`` and ``http_headers`` keyed by lowercase name, and its ``payload``. Corrupt or
    truncated members are skipped, leaving a gap between offsets. Archives nested in a payload are
    not expanded. An archive compressed as one gzip member is streamed by a single task.
    """
    row_type = to_arrow_type(StructType.fromDDL(_RECORDS))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            filesystem, path = _resolve_filesystem(split["path"])
            with filesystem.open_input_file(path) as file:
                members = _Archive(file).owned(split["start"], split_bytes)
                for member, record in (
                    (m, record) for m in members for record in m.records
                ):
                    rows.append((split["path"], member.offset, member.length, *record))
                    buffered_bytes += _HEADER_BYTES + len(record.payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    split_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = archives.where("length > 0").select("path", split_offsets.alias("start"))
    return fan_out(splits, ["path", "start"]).mapInArrow(read_partition, _RECORDS)


def _serialize_record(date: str) -> Column:
    """Serialize a page as a WARC record. Column ``first`` holds the page it revisits, if any."""
    is_revisit = isnotnull("first")
    http = _serialize_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    block = when(is_revisit, http).otherwise(concat(http, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("doc", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first.doc", "first.url")),
        "WARC-Refers-To-Target-URI": col("first.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Refers-To-Page-ID": col("first.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http)
        + when(is_revisit, 0).otherwise(F.length("payload")),
    }
    return concat(_serialize_header("WARC/1.1", fields), block, lit(_BLANK_LINE)).alias(
        "record"
    )


def _serialize_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header block to bytes, omitting null fields."""
    lines = (
        concat(lit(f"{k}: "), lit(value).cast("string")) for k, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(doc_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", col(doc_col).cast("string"), "digest", url_col))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so that executors do not resolve it against their local disk."""
    sc = spark.sparkContext
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(jvm_path)
        .toString()
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    if not re.match(r"(?!file:)[\w+.-]+:/", path):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


class _Record(NamedTuple):
    headers: dict[str, str]
    http_headers: dict[str, str] | None
    payload: bytes


class _Member(NamedTuple):
    offset: int
    length: int
    records: Iterable[_Record]


class _Archive:
    """A WARC reader that can locate records starting from any byte offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_at = b"", 0

    def owned(self, start: int, length: int) -> Iterator[_Member]:
        """Iterate over the gzip members that start within the given byte range."""
        scan_start, end, step = start, start + length, _STORED_BLOCK
        while scan_start and not self._in_step(scan_start, end):
            scan_start, step = max(0, scan_start - step), 2 * step
        return (
            member for member in self._scan(scan_start, end) if member.offset >= start
        )

    def _in_step(self, start: int, end: int) -> bool:
        """Check that the first member from ``start`` is top-level, not nested in a payload.

        A nested member is only visible within a stored deflate block, so a contiguous run of
        members must be top-level if it exceeds the maximum block size or reaches end of file.
        """
        if (first_member := next(self._scan(start, end), None)) is None:
            return True
        offset = first_member.offset + first_member.length
        while offset < self._size and offset - first_member.offset <= _STORED_BLOCK:
            if (member := self._member(offset)) is None:
                return False
            offset += member.length
        return True

    def _scan(self, offset: int, end: int) -> Iterator[_Member]:
        while offset < min(end, self._size):
            magic_index = self._read(offset).find(_MAGIC)
            if magic_index:
                offset += (
                    magic_index if magic_index > 0 else _READ_BYTES - len(_MAGIC) + 1
                )
            elif member := self._member(offset):
                yield member
                offset += member.length
            else:
                offset += 1

    def _member(self, offset: int) -> _Member | None:
        """Return the gzip member at ``offset``, or None if it is invalid, incomplete or empty.

        The checksum is in the trailer, so a member too large to buffer is decompressed twice:
        once to validate it and once to read it.
        """
        n_batches = 0
        try:
            for records, end in self._batches(offset):
                n_batches += 1
        except (zlib.error, ValueError):
            return None
        if n_batches > 1:
            records = (record for batch, _ in self._batches(offset) for record in batch)
        return _Member(offset, end - offset, records) if records else None

    def _batches(self, offset: int) -> Iterator[tuple[list[_Record], int]]:
        """Yield record batches from the member at ``offset``, each with the position reached."""
        decompressor = zlib.decompressobj(_GZIP)
        data = bytearray()
        parse_threshold = _BATCH_BYTES
        while not decompressor.eof:
            chunk = self._read(offset)
            data += decompressor.decompress(chunk)
            if not chunk or not b"WARC/".startswith(data[:5]):
                raise ValueError("the member is cut short or holds no record")
            offset += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof or len(data) >= parse_threshold:
                records, bytes_consumed = _parse_records(bytes(data), decompressor.eof)
                del data[:bytes_consumed]
                parse_threshold = max(_BATCH_BYTES, 2 * len(data))
                if records or decompressor.eof:
                    yield records, offset

    def _read(self, offset: int) -> bytes:
        end = min(offset + _READ_BYTES, self._size)
        if offset < self._buffer_at or end > self._buffer_at + len(self._buffer):
            self._buffer, self._buffer_at = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_at : end - self._buffer_at]


def _parse_records(data: bytes, is_last: bool) -> tuple[list[_Record], int]:
    """Parse the complete records at the start of ``data``; return them and their end offset.

    Only a member's last chunk must consist entirely of complete records, though it may omit the
    trailing blank line.
    """
    records, offset = [], 0
    while offset < len(data):
        headers, start = _parse_header_fields(data, offset)
        length = headers.get("content-length", "")
        end = start + int(length) if length.isdecimal() else start
        if not is_last and end + len(_BLANK_LINE) > len(data):
            break
        if "warc-type" not in headers or not length.isdecimal() or end > len(data):
            raise ValueError("the data holds something other than whole records")
        block = data[start:end]
        offset = end + len(_BLANK_LINE)
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, start = _parse_header_fields(block, 0) if is_http else (None, 0)
        records.append(_Record(headers, http_headers, block[start:]))
    return records, offset


def _parse_header_fields(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Return the fields after a header's first line, by lowercase name, and its end offset."""
    end = data.find(_BLANK_LINE, offset)
    header = data[offset : end if end >= 0 else None]
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    return fields, offset + len(header) + len(_BLANK_LINE)
