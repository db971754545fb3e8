"""Read and write web archives (WARC 1.1) as a table of chunked records.

Each record is a sequence of rows (record_id, chunk_no, is_last, warc_headers, http_headers, data), each holding a
size-limited chunk of its payload. Reads and writes are streamed, so records of any size are processed in constant
memory. Tasks access files through PyArrow, which supports shared mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.batches import SLICE_BYTES, objects, slices
from barloom.storage import Location, to_arrow_uri

CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS + 16
_WRITE_COLUMNS = (
    "record_id",
    "chunk_no",
    "is_last",
    "warc_headers",
    "http_headers",
    "data",
)


class Chunk(NamedTuple):
    """One row of a chunked record, as returned by the reader.

    The size and SHA-1 are cumulative over the payload through this chunk. On the last chunk, ``is_intact`` indicates
    whether the digest matches the declared one. It is null for revisit records and those with no declared SHA-1.
    """

    record_id: str | None
    chunk_no: int
    is_last: bool
    warc_headers: str
    http_headers: bytes
    data: bytes
    bytes_so_far: int
    sha1_so_far: str
    is_intact: bool | None


_SCHEMA = pa.schema(
    zip(
        Chunk._fields,
        "string int64 bool string binary binary int64 string bool".split(),
    )
)


def header(name: str) -> Column:
    """Extract a field value from ``warc_headers``, or null if it is missing or empty."""
    return nullif(regexp_extract("warc_headers", _field_pattern(name), 1), lit(""))


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records (record_id, warc_headers, http_headers, payload) into chunks. An empty payload yields one chunk."""
    last_chunk_sql = f"greatest(length(payload) - 1, 0) div {chunk_bytes}"
    return records.selectExpr(
        "*", f"explode(sequence(0, {last_chunk_sql})) AS chunk_no"
    ).selectExpr(
        "record_id",
        "chunk_no",
        f"chunk_no = {last_chunk_sql} AS is_last",
        "warc_headers",
        "http_headers",
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data",
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Repartition and sort shuffled or stored chunks so that each record's chunks are contiguous and in order."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = 1 << 30, gzip_level: int = 1
) -> int:
    """Write chunks to a new or empty folder, one gzip member per record, and return the record count.

    Raises unless each record's chunks are contiguous and in order, as returned by ``split_into_chunks``,
    ``read_chunks`` and ``restore_record_order``. Files roll over at the first record boundary after ``archive_bytes``.
    Each file is written to a temporary path and renamed when complete. Task retries use the same final names, so
    losing an executor does not duplicate records.
    """
    location = Location(chunks.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = to_arrow_uri(location.make_folder().qualified())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressed_chunks = _compress_chunks(batches, gzip_level)
        for file_index, first_chunk in enumerate(compressed_chunks):
            fs, root = FileSystem.from_uri(uri)
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            record_count = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=CHUNK_BYTES
            ) as archive:
                for data, ends_record in chain([first_chunk], compressed_chunks):
                    archive.write(data)
                    record_count += ends_record
                    if ends_record and archive.tell() >= archive_bytes:
                        break
            fs.move(
                temp_path,
                f"{root}/archive-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz",
            )
            yield pa.record_batch({"records": [record_count]})

    return (
        chunks.select(*_WRITE_COLUMNS)
        .mapInArrow(write_partition, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()[0]
    )


def _compress_chunks(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield the compressed bytes for each chunk and whether the chunk ends a record."""
    expected_key = None
    for batch in slices(batches, "data"):
        for record_id, chunk_no, is_last, warc_headers, http_headers, data in zip(
            *map(objects, batch.columns)
        ):
            if (record_id, chunk_no) != (expected_key or (record_id, 0)):
                raise ValueError(
                    f"chunk {chunk_no} of record {record_id} is out of order"
                )
            if not chunk_no:
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                data = warc_headers.encode() + http_headers + data
            yield (
                compressor.compress(data + _RECORD_END) + compressor.flush()
                if is_last
                else compressor.compress(data)
            ), is_last
            expected_key = None if is_last else (record_id, chunk_no + 1)
    if expected_key:
        raise ValueError(f"record {expected_key[0]} lacks its last chunk")


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all .warc and .warc.gz files in a folder as ``Chunk`` rows. Raises on truncated or malformed archives."""
    if chunk_bytes < 1:
        raise ValueError("a chunk holds at least one byte")

    def to_record_batch(rows: list[Chunk]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows), _SCHEMA.types)), schema=_SCHEMA
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(objects(batch["path"]) for batch in batches):
            fs, path = FileSystem.from_uri(to_arrow_uri(uri))
            with io.BufferedReader(
                fs.open_input_stream(path, compression="detect"), CHUNK_BYTES
            ) as archive:
                for chunk in parse_archive(archive, chunk_bytes, uri):
                    rows.append(chunk)
                    buffered_bytes += (
                        len(chunk.warc_headers)
                        + len(chunk.http_headers)
                        + len(chunk.data)
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    # With the content column pruned, binaryFile only lists the files and assigns them to partitions by size.
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return archives.select("path").mapInArrow(
        read_partition, from_arrow_schema(_SCHEMA)
    )


def parse_archive(
    archive: BinaryIO, chunk_bytes: int, name: str = "the archive"
) -> Iterator[Chunk]:
    """Parse an uncompressed WARC stream into chunks. HTTP headers are excluded from the payload."""
    while first_line := archive.readline(_MAX_HEADER_BYTES):
        if first_line.isspace():
            continue
        headers = (first_line + _read_headers(archive, _MAX_HEADER_BYTES)).decode(
            errors="replace"
        )
        length = _get_header_field(headers, "Content-Length")
        record_id = _get_header_field(headers, "WARC-Record-ID") or None
        if not first_line.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"{name} has a malformed record: {headers[:80]!r}")
        has_http = (
            _get_header_field(headers, "Content-Type")
            .lower()
            .startswith("application/http")
        )
        http_headers = (
            _read_headers(archive, min(int(length), _MAX_HEADER_BYTES))
            if has_http
            else b""
        )
        payload_size = int(length) - len(http_headers)
        digest = hashlib.sha1()
        for chunk_no in count():
            end = min((chunk_no + 1) * chunk_bytes, payload_size)
            data = archive.read(end - chunk_no * chunk_bytes)
            if chunk_no * chunk_bytes + len(data) < end:
                raise ValueError(f"{name} ends inside record {record_id}")
            digest.update(data)
            is_last = end == payload_size
            is_intact = (
                _matches_declared_digest(digest.digest(), headers) if is_last else None
            )
            yield Chunk(
                record_id,
                chunk_no,
                is_last,
                headers,
                http_headers,
                data,
                end,
                digest.hexdigest(),
                is_intact,
            )
            if is_last:
                break


def _read_headers(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``max_bytes``."""
    lines = []
    while max_bytes and (line := archive.readline(max_bytes)):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _matches_declared_digest(digest: bytes, headers: str) -> bool | None:
    algorithm, _, declared_digest = (
        _get_header_field(headers, "WARC-Payload-Digest").upper().partition(":")
    )
    if algorithm != "SHA1" or _get_header_field(headers, "WARC-Type") == "revisit":
        return None
    return declared_digest in (digest.hex().upper(), base64.b32encode(digest).decode())


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])"


def _get_header_field(headers: str, name: str) -> str:
    match = re.search(_field_pattern(name), headers)
    return match[1] if match else ""
