"""WARC 1.1 (ISO 28500) support: serialize and parse records, and read and write standard WARC files.

A record consists of a *head*, a payload and two CRLFs. The head is the WARC header, followed by the HTTP header if
the record contains an HTTP message. Everything except file reading is implemented with DataFrame expressions.
"""

import gzip
import io
import re
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.llm.texts import BLOCK_BYTES

VERSION_LINE = "WARC/1.1"
CRLF = "\r\n"
HEADER_TERMINATOR = 2 * CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"

# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
SPARK_BASE32_ALPHABET = string.digits + string.ascii_uppercase[:22]
BASE32_ALPHABET = string.ascii_uppercase + "234567"

_UNSAFE_URI_PATTERN = r"[\x00-\x20\x7F]"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)


class MalformedWarcError(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


def hex_to_base32(sha1: ColumnLike) -> Column:
    """Convert a hex SHA-1 digest to the upper-case Base32 encoding used in WARC headers."""
    chunks = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*chunks), SPARK_BASE32_ALPHABET, BASE32_ALPHABET)


def build_record_id(digest: ColumnLike) -> Column:
    """Build a version 8 UUID (RFC 9562) record id from a hex digest of the record's identifying fields."""
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def escape_uri(url: ColumnLike) -> Column:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""

    def encode_char(char: Column) -> Column:
        return F.when(
            char.rlike(_UNSAFE_URI_PATTERN), F.concat(F.lit("%"), F.hex(char))
        ).otherwise(char)

    url = as_column(url)
    return F.when(
        url.rlike(_UNSAFE_URI_PATTERN),
        F.array_join(F.transform(F.split(url, ""), encode_char), ""),
    ).otherwise(url)


def build_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(CRLF, F.lit(first_line), *lines), F.lit(HEADER_TERMINATOR)
    )


def get_header_field(head: ColumnLike, name: str) -> Column:
    """Extract a WARC header field from a head or a full record. Returns null if the field is missing or empty."""
    value = F.regexp_extract(
        _extract_first_header(head), rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def serialize_record(head: ColumnLike, payload: ColumnLike) -> Column:
    """Serialize a head and payload into the bytes of a WARC record."""
    return F.concat(head, payload, F.lit(HEADER_TERMINATOR.encode()))


def split_records(records: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Split ``record`` into ``head`` and ``payload``, retaining ``keep_cols``. Inverse of :func:`serialize_record`.

    Rows with a null record are dropped. A record whose length does not match its header raises an error.
    """
    record = F.col("record")
    block_start = F.col("_block_start")
    block_bytes = F.col("_block_bytes")
    parsed = records.dropna(subset="record").select(
        *keep_cols,
        "record",
        _header_length(record).alias("_block_start"),
        get_header_field(record, "Content-Length")
        .try_cast("long")
        .alias("_block_bytes"),
        F.lower(get_header_field(record, "Content-Type"))
        .startswith("application/http")
        .alias("_is_http"),
    )
    is_valid = F.startswith(record, F.lit(b"WARC/")) & F.endswith(
        record, F.lit(HEADER_TERMINATOR.encode())
    )
    is_valid &= (block_bytes >= 0) & (
        F.length(record) - block_start - len(HEADER_TERMINATOR) == block_bytes
    )
    http_header_bytes = F.when(
        F.col("_is_http"),
        F.least(_header_length(F.substr(record, block_start + 1)), block_bytes),
    ).otherwise(0)
    head_bytes = (
        F.when(is_valid, block_start + http_header_bytes)
        .otherwise(F.raise_error("not a whole WARC record"))
        .cast("int")
    )
    return parsed.select(*keep_cols, "record", head_bytes.alias("_head_bytes")).select(
        *keep_cols,
        F.expr("substr(record, 1, _head_bytes) AS head"),
        F.expr(
            f"substr(record, _head_bytes + 1, length(record) - _head_bytes - {len(HEADER_TERMINATOR)}) AS payload"
        ),
    )


def write_warc_files(
    records: DataFrame,
    output_dir: str,
    compression: str = "gzip",
    records_per_file: int = 10_000,
) -> None:
    """Write the ``record`` column to a new directory as standard WARC files, compressed per file."""
    # Spark's text writer does not validate the bytes, so the two CRLFs that end a record can be the line separator.
    lines = records.selectExpr(
        f"string(substr(record, 1, length(record) - {len(HEADER_TERMINATOR)})) AS line"
    ).dropna()
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression, lineSep=HEADER_TERMINATOR
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its ``file`` and zero-based ``position``.

    A task loads the raw file and decompresses it record by record, so each file must fit in task memory.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                yield from _read_record_batches(file_path.as_py(), content.as_buffer())

    files = spark.read.load(path, "binaryFile").select("path", "content")
    return files.mapInArrow(parse_files, "file string, position long, record binary")


def _extract_first_header(data: ColumnLike) -> Column:
    return F.substring_index(as_column(data).cast("string"), HEADER_TERMINATOR, 1)


def _header_length(data: Column) -> Column:
    return F.octet_length(_extract_first_header(data)) + len(HEADER_TERMINATOR)


def _read_record_batches(
    file_path: str, content: pa.Buffer
) -> Iterator[pa.RecordBatch]:
    stream = io.BufferedReader(pa.BufferReader(content))
    rows = []
    batch_bytes = 0
    decompressed = gzip.open(stream) if stream.peek().startswith(GZIP_MAGIC) else stream
    for position, record in enumerate(_iter_records(file_path, decompressed)):
        rows.append({"file": file_path, "position": position, "record": record})
        batch_bytes += len(record)
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_records(file_path: str, stream: BinaryIO) -> Iterator[bytes]:
    """Yield records, finding boundaries by Content-Length only because a payload may itself look like a record."""
    while line := stream.readline():
        header_lines = [line]
        while header_lines[0].startswith(b"WARC/") and header_lines[-1] not in (
            CRLF.encode(),
            b"",
        ):
            header_lines.append(stream.readline())
        length_match = _CONTENT_LENGTH_PATTERN.search(b"".join(header_lines))
        expected_bytes = (
            int(length_match[1]) + len(HEADER_TERMINATOR) if length_match else 0
        )
        body = stream.read(expected_bytes)
        if len(body) < expected_bytes or not body.endswith(HEADER_TERMINATOR.encode()):
            raise MalformedWarcError(
                f"{file_path} holds a WARC record that is not whole"
            )
        yield b"".join([*header_lines, body])
