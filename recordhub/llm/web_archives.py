"""Convert legacy ARC web archives (versions 1 and 2) to WARC 1.1, and read WARC files.

Each task streams whole plain or gzipped files one record at a time, so parallelism is per file.
Identifiers, dates, types, digests and revisits are derived with Spark expressions.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordhub.llm.batches import Columns, attach, nest_row, map_batches, unnest_row
from recordhub.scratch import stage
from recordhub.storage import Folder

MIN_REVISIT_BYTES = 100

# ARC header line fields. The URL pattern allows spaces because legacy crawlers left them unescaped.
_ARC_START = r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<media_type>\S*)"
_ARC_V2 = r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
_ARC_LENGTH = r"(?P<length>\d{1,18})\r?\n"
_ARC_HEADERS = {
    1: re.compile(f"{_ARC_START} {_ARC_LENGTH}", re.ASCII),
    2: re.compile(f"{_ARC_START} {_ARC_V2} {_ARC_LENGTH}", re.ASCII),
}

# Maps column names to WARC header names, in output order.
_WARC_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE_RECORD_SCHEMA = (
    "file STRING, position LONG, error STRING, http_head BINARY, payload BINARY"
)
ARC_SCHEMA = (
    f"{_BASE_RECORD_SCHEMA}, version INT, url STRING, ip STRING, date STRING, media_type STRING, "
    "status STRING, checksum STRING, location STRING"
)
WARC_SCHEMA = _BASE_RECORD_SCHEMA + "".join(
    f", {column} STRING" for column in _WARC_HEADERS
)

_HEADER_TO_COLUMN = {header.lower(): column for column, header in _WARC_HEADERS.items()}
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 4 << 20


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.arc`` and ``.arc.gz`` files in a directory, returning one row per record.

    ``position`` is the uncompressed byte offset. Content is split into ``http_head`` (empty unless
    the record is an HTTP response) and ``payload``. Corrupt input produces a row with ``error``
    set. Parsing resumes at the next header after ``bad_header``, and stops for that file after
    ``truncated`` or ``bad_compression``.
    """
    return _read(spark, path, "arc", _parse_arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files, one row per record; see ``read_arc``."""
    return _read(spark, path, "warc", _parse_warc_records, WARC_SCHEMA)


def to_warc(records: DataFrame) -> DataFrame:
    """Convert each valid row from ``read_arc`` to a WARC record.

    Version blocks become ``warcinfo``, HTTP and DNS responses become ``response``, and everything
    else becomes ``resource``. The ID is a deterministic UUIDv5 of file name, position, date and
    URL. Invalid dates default to the Unix epoch, and null content becomes empty. Duplicate rows
    produce identical records, extra columns are ignored, and empty input returns no rows.
    """
    http_head, payload = (
        F.coalesce(column, F.lit(b"")) for column in ("http_head", "payload")
    )
    is_warcinfo = F.col("url").startswith("filedesc:")
    is_http = F.length(http_head) > 0
    timestamp = F.try_make_timestamp_ntz(
        *(
            F.rpad("date", 14, "0").substr(start, length).try_cast("int")
            for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
        )
    )
    date = F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z"))
    return records.filter("error IS NULL").select(
        F.when(is_warcinfo, "warcinfo")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
        .alias("record_type"),
        _record_id(F.concat_ws(" ", "file", "position", "date", "url")).alias(
            "record_id"
        ),
        F.coalesce(date, F.lit("1970-01-01T00:00:00Z")).alias("date"),
        F.when(~is_warcinfo, F.expr("replace(url, ' ', '%20')")).alias("url"),
        F.when(
            ~is_warcinfo & ~F.col("ip").isin("-", "0", "0.0.0.0"), F.col("ip")
        ).alias("ip"),
        F.when(~is_warcinfo, _digest(payload)).alias("payload_digest"),
        F.when(is_http, "application/http; msgtype=response")
        .when(F.col("media_type").contains("/"), F.col("media_type"))
        .otherwise("application/octet-stream")
        .alias("content_type"),
        http_head.alias("http_head"),
        payload.alias("payload"),
    )


def mark_revisits(
    records: DataFrame,
    order_by: Column | str = "date",
    min_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes`` by marking duplicates as revisits.

    A revisit keeps its HTTP headers and payload digest and references the first capture by
    ``order_by``. Ties go to the lowest record ID, and a duplicated row never references itself.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    capture = F.struct(F.struct(order_by).alias("order"), "record_id", "url", "date")
    dedup_key = F.when(is_eligible, F.col("payload_digest")).otherwise(
        F.col("record_id")
    )
    keyed = nest_row(records, dedup_key.alias("key"), capture.alias("capture"))
    first_captures = keyed.groupBy("key").agg(
        F.min("capture").alias("first"), F.count("*").alias("n")
    )
    joined = attach(
        keyed,
        first_captures.filter("n > 1"),
        "key",
        row_bytes="300 + octet_length(first.url)",
    )
    is_revisit = F.col("first.record_id") != F.col("row.record_id")
    return unnest_row(
        joined,
        record_type=F.when(is_revisit, "revisit").otherwise(F.col("row.record_type")),
        payload=F.when(is_revisit, F.lit(b"")).otherwise(F.col("row.payload")),
        refers_to=F.when(is_revisit, F.col("first.record_id")),
        refers_to_url=F.when(is_revisit, F.col("first.url")),
        refers_to_date=F.when(is_revisit, F.col("first.date")),
        profile=F.when(is_revisit, _REVISIT_PROFILE),
    )


def write_warc(records: DataFrame, path: str) -> DataFrame:
    """Write one ``.warc.gz`` file per partition and return the ``write_gzip_members`` manifest.

    Null or missing header columns are omitted. Line breaks in header values become spaces.
    """
    block = F.concat(
        *(F.coalesce(column, F.lit(b"")) for column in ("http_head", "payload"))
    )
    records = records.withColumn("block_digest", _digest(block))
    headers = [
        F.concat(F.lit(f"{header}: "), F.regexp_replace(column, r"[\r\n]", " "))
        for column, header in _WARC_HEADERS.items()
        if column in records.columns
    ]
    length_header = F.concat(
        F.lit("Content-Length: "), F.length(block), F.lit("\r\n\r\n")
    )
    record_header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *headers, length_header
    ).cast("binary")
    members = records.select(F.concat(record_header, block, F.lit(b"\r\n\r\n")))
    return write_gzip_members(members, path, "warc")


def convert_arc_to_warc(
    spark: SparkSession, source: str, target: str, order_by: Column | str = "date"
) -> tuple[DataFrame, DataFrame]:
    """Convert a directory of ARC files to a new directory of WARC files, deduplicating payloads.

    Returns the output file manifest and a lazy (file, position, error) report of skipped records.
    """
    records = read_arc(spark, source)
    manifest = write_warc(mark_revisits(to_warc(records), order_by), target)
    return manifest, records.filter("error IS NOT NULL").select(
        "file", "position", "error"
    )


def write_gzip_members(
    members: DataFrame, path: str, extension: str, level: int = 1
) -> DataFrame:
    """Write a binary column as gzip members to a new directory; return a (file, records) manifest.

    Each partition's file is written atomically, and a retried task overwrites its own output.
    """
    folder = Folder.at(members.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    folder.create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filename = f"part-{TaskContext.get().partitionId():06d}.{extension}.gz"
        counts = []

        def compress_batches() -> Iterator[bytes]:
            for batch in batches:
                counts.append(len(batch))
                yield b"".join(
                    zlib.compress(x.as_buffer(), level, wbits=31) for x in batch[0]
                )

        folder.write(filename, compress_batches())
        yield [filename], [sum(counts)]

    return stage(
        map_batches(
            members.toDF("member"), write_partition, "file STRING, records LONG"
        )
    )


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _record_id(name: Column) -> Column:
    hex_digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_str = F.concat_ws(
        "-",
        hex_digest.substr(1, 8),
        hex_digest.substr(9, 4),
        F.concat(F.lit("5"), hex_digest.substr(14, 3)),
        F.concat(variant, hex_digest.substr(18, 3)),
        hex_digest.substr(21, 12),
    )
    return F.concat(F.lit("<urn:uuid:"), uuid_str, F.lit(">"))


def _read(
    spark: SparkSession,
    path: str,
    extension: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema: str,
) -> DataFrame:
    folder = Folder.at(spark, path)
    columns = StructType.fromDDL(schema).names

    def read_file(filename: str) -> Iterator[dict]:
        with folder.open(filename) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
            )
            try:
                yield from parse(stream)
            except EOFError:
                yield {"error": "truncated"}
            except (gzip.BadGzipFile, zlib.error):
                yield {"error": "bad_compression"}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for filename in (
            filename for batch in batches for filename in batch[0].to_pylist()
        ):
            for record in read_file(filename):
                buffer.append(record | {"file": filename})
                buffer_bytes += 500 + len(record.get("payload", b""))
                if buffer_bytes >= _READ_BYTES:
                    yield [[row.get(column) for row in buffer] for column in columns]
                    buffer, buffer_bytes = [], 0
        yield [[row.get(column) for row in buffer] for column in columns]

    pattern = f"*.{{{extension},{extension}.gz}}"
    files = spark.read.load(path, "binaryFile", pathGlobFilter=pattern)
    return map_batches(
        files.select(F.substring_index("path", "/", -1).alias("name")),
        read_partition,
        schema,
    )


def _parse_arc_records(stream: BinaryIO) -> Iterator[dict]:
    version, position, is_resyncing = 1, 0, False
    while line := stream.readline(_READ_BYTES):
        start, position = position, position + len(line)
        if line.isspace():
            continue
        text = line.decode(errors="replace")
        if text.startswith("filedesc:"):
            # The version block's header already uses the format of the version it declares.
            version = 2 if _ARC_HEADERS[2].fullmatch(text) else 1
        header = _ARC_HEADERS[version].fullmatch(text)
        if header:
            length = int(header["length"])
            position += length
            metadata = {"position": start, "version": version}
            yield header.groupdict() | metadata | _read_content(
                stream, length, text[:4].lower() == "http"
            )
        elif not is_resyncing:
            yield {"position": start, "error": "bad_header"}
        is_resyncing = header is None


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    position, is_resyncing = 0, False
    while line := stream.readline(_READ_BYTES):
        start, position = position, position + len(line)
        if line.isspace():
            continue
        header_lines = []
        while line.startswith(b"WARC/") and (
            header_line := stream.readline(_READ_BYTES)
        ):
            position += len(header_line)
            if header_line.isspace():
                break
            header_lines.append(header_line)
        headers = _parse_header_fields(b"".join(header_lines).decode(errors="replace"))
        length_match = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        if length_match:
            length = int(length_match[0])
            position += length
            record = {
                column: headers.get(name) for name, column in _HEADER_TO_COLUMN.items()
            }
            is_http = headers.get("content-type", "").startswith("application/http")
            yield record | {"position": start} | _read_content(stream, length, is_http)
        elif not is_resyncing:
            yield {"position": start, "error": "bad_header"}
        is_resyncing = length_match is None


def _parse_header_fields(text: str) -> dict[str, str]:
    fields = (
        line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", text).split("\n")
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def _read_content(stream: BinaryIO, length: int, may_be_http: bool) -> dict:
    """Read ``length`` bytes in chunks so a corrupt length cannot cause a huge upfront allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    block, payload_start = b"".join(chunks), 0
    if may_be_http and block.startswith(b"HTTP/"):
        payload_start = (
            separator.end() if (separator := _HEAD_END.search(block)) else len(block)
        )
    error = "truncated" if length else None
    return {
        "http_head": block[:payload_start],
        "payload": block[payload_start:],
        "error": error,
    }
