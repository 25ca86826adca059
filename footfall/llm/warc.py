"""Read and write WARC archives (ISO 28500) as a table of chunks, so that no record has to fit in memory.

A record is one or more rows, keyed by `record_id` and `chunk_no`. Each has the record's `headers`, its `http_head`
(empty unless the record holds an HTTP message), its `payload_bytes` and one chunk of the payload as `data`.
`read_archives` returns such rows and `write_archives` accepts them, so archives can be filtered and copied as a stream.

Tasks open the files through pyarrow, which supports shared mounts, HDFS, S3, GCS and Azure storage.
"""

import base64
import hashlib
import io
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.errors import FootfallError
from footfall.llm.tasks import SLICE_BYTES, prepare_session, slice_by_size
from footfall.scratch import materialize
from footfall.sources.files import Directory

CHUNK_BYTES = 1 << 20

CHUNK_COLUMNS = [
    "record_id",
    "chunk_no",
    "headers",
    "http_head",
    "payload_bytes",
    "data",
]

_READ_CHUNKS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "sha1_so_far": pa.string(),
        "digest_ok": pa.bool_(),
        "archive": pa.string(),
    }
)
_ARCHIVES_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "stored_bytes": pa.int64()}
)

_MAX_HEAD_BYTES = 1 << 20
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Header names are case-insensitive, so those used in lookups are normalized to the standard's spelling.
_CANONICAL_HEADER_NAMES = {
    name.lower(): name
    for name in (
        "WARC-Record-ID",
        "WARC-Type",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Refers-To",
        "WARC-Profile",
        "WARC-Payload-Digest",
        "Content-Type",
        "Content-Length",
    )
}


class ArchiveError(FootfallError):
    """Raised when an archive is corrupt, or a record's chunks are missing or inconsistent with its size."""


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record's binary `payload` into chunks. A null or empty payload produces one empty chunk."""
    payload = F.coalesce("payload", F.lit(b""))
    chunk_numbers = F.sequence(
        F.lit(0),
        F.greatest(F.ceil(F.length(payload) / chunk_bytes) - 1, F.lit(0)).cast("int"),
    )
    data = F.substring(payload, F.col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    chunks = records.withColumn("chunk_no", F.explode(chunk_numbers))
    return chunks.withColumns(
        {"payload_bytes": F.length(payload).cast("long"), "data": data}
    ).select(CHUNK_COLUMNS)


def write_archives(chunks: DataFrame, folder: str, gzip_level: int = 3) -> DataFrame:
    """Add one `.warc.gz` file per partition to `folder` and return each `archive`, its `records` and `stored_bytes`.

    A record's chunks must be consecutive within one partition, as `to_chunks` and `read_archives` produce them. Each
    record is a separate gzip member. A file is moved into place only when complete, and task retries reuse its name,
    so losing an executor cannot duplicate or truncate a record. Empty partitions write no file.
    """
    spark = chunks.sparkSession
    prepare_session(spark)
    folder_uri = Directory(spark, folder).create().uri
    job_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_size(batch["size"])
            for row in batch[row_slice].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_system, path = _resolve_filesystem(quote(folder_uri, safe=":/@"))
        file_name = f"part-{TaskContext.get().partitionId():05d}-{job_id}.warc.gz"
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        file = file_system.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        )
        try:
            with file:
                n_records = _write_records(
                    file, itertools.chain([first_row], rows), gzip_level
                )
                stored_bytes = file.tell()
        except Exception:
            file_system.delete_file(temp_path)
            raise
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            [[file_name], [n_records], [stored_bytes]], schema=_ARCHIVES_SCHEMA
        )

    formatted_chunks = chunks.select(
        *CHUNK_COLUMNS, F.length("data").alias("size")
    ).withColumn("headers", _format_warc_header())
    return materialize(
        formatted_chunks.mapInArrow(
            write_partition, from_arrow_schema(_ARCHIVES_SCHEMA)
        )
    )


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every record in the `.warc` and `.warc.gz` files at `path` as chunks. A corrupt file fails the job.

    Returns the chunk columns plus: `is_last`; `sha1_so_far`, the hex SHA-1 of the payload up to the end of this chunk;
    `digest_ok`, on the last chunk, whether the payload matches the SHA-1 the record declares for it, if any; and the
    source `archive`. A record with an empty payload has one empty chunk.
    """
    prepare_session(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            file_system, file_path = _resolve_filesystem(uri)
            with io.BufferedReader(
                file_system.open_input_stream(file_path), CHUNK_BYTES
            ) as stream:
                yield from _to_record_batches(_read_records(stream, uri, chunk_bytes))

    return files.select("_metadata.file_path").mapInArrow(
        read_files, from_arrow_schema(_READ_CHUNKS_SCHEMA)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _format_warc_header() -> Column:
    """Serialize a record's WARC header, omitting null fields and percent-encoding line breaks in values."""

    def format_field(name: Column, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(name, F.lit(": "), escaped, F.lit("\r\n"))

    content_length = (F.length("http_head") + F.col("payload_bytes")).cast("string")
    fields = F.transform(
        F.map_entries("headers"),
        lambda field: format_field(field["key"], field["value"]),
    )
    header_lines = [
        format_field(F.lit("WARC-Record-ID"), F.col("record_id")),
        fields,
        format_field(F.lit("Content-Length"), content_length),
    ]
    return F.concat_ws("", F.lit("WARC/1.1\r\n"), *header_lines, F.lit("\r\n")).cast(
        "binary"
    )


def _write_records(file: BinaryIO, chunks: Iterator[dict], gzip_level: int) -> int:
    n_records = 0
    for first_chunk in chunks:
        compressor = zlib.compressobj(gzip_level, zlib.DEFLATED, _GZIP_WBITS)
        file.write(
            compressor.compress(first_chunk["headers"] + first_chunk["http_head"])
        )
        chunk = first_chunk
        remaining_bytes = first_chunk["payload_bytes"]
        for chunk_no in itertools.count():
            is_expected_chunk = chunk and (chunk["record_id"], chunk["chunk_no"]) == (
                first_chunk["record_id"],
                chunk_no,
            )
            if not is_expected_chunk or len(chunk["data"]) > remaining_bytes:
                raise ArchiveError(
                    f"Chunk {chunk_no} of record {first_chunk['record_id']} is missing or does not fit."
                )
            file.write(compressor.compress(chunk["data"]))
            remaining_bytes -= len(chunk["data"])
            if not remaining_bytes:
                break
            chunk = next(chunks, None)
        file.write(compressor.compress(_END_OF_RECORD) + compressor.flush())
        n_records += 1
    return n_records


def _read_records(
    stream: BinaryIO, archive_uri: str, chunk_bytes: int
) -> Iterator[dict]:
    while version_line := stream.readline(_MAX_HEAD_BYTES):
        if not version_line.strip():
            continue
        headers = _parse_fields(_read_head(stream, _MAX_HEAD_BYTES))
        if (
            not version_line.startswith(b"WARC/")
            or not headers.get("Content-Length", "").isdecimal()
        ):
            raise ArchiveError(f"{archive_uri} has a record without a valid header.")
        content_length = int(headers.pop("Content-Length"))
        is_http = headers.get("Content-Type", "").lower().startswith("application/http")
        http_head = (
            _read_head(stream, min(content_length, _MAX_HEAD_BYTES)) if is_http else b""
        )
        remaining_bytes = content_length - len(http_head)
        digest = hashlib.sha1()
        record = {
            "record_id": headers.pop("WARC-Record-ID", None),
            "headers": headers,
            "http_head": http_head,
        }
        record |= {"payload_bytes": remaining_bytes, "archive": archive_uri}

        for chunk_no in range(max(1, -(-remaining_bytes // chunk_bytes))):
            data = stream.read(min(remaining_bytes, chunk_bytes))
            if len(data) < min(remaining_bytes, chunk_bytes):
                raise ArchiveError(
                    f"{archive_uri} ends within record {record['record_id']}."
                )
            digest.update(data)
            remaining_bytes -= len(data)
            chunk = {
                "chunk_no": chunk_no,
                "data": data,
                "is_last": not remaining_bytes,
                "sha1_so_far": digest.hexdigest(),
            }
            yield record | chunk | {
                "digest_ok": (
                    None
                    if remaining_bytes
                    else _matches_declared_digest(headers, digest.digest())
                )
            }


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty one, but no more than `max_bytes` bytes."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_fields(raw_header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated names with commas."""
    fields, name = {}, None
    for line in raw_header.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = _CANONICAL_HEADER_NAMES.get(name.lower(), name)
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _matches_declared_digest(headers: dict[str, str], digest: bytes) -> bool | None:
    algorithm, _, declared_digest = (
        headers.get("WARC-Payload-Digest", "").lower().partition(":")
    )
    if algorithm != "sha1" or headers.get("WARC-Type") == "revisit":
        return None
    return (
        declared_digest == digest.hex()
        or declared_digest == base64.b32encode(digest).decode().lower()
    )


def _to_record_batches(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["data"]) + len(chunk["http_head"]) + 1024
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _READ_CHUNKS_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _READ_CHUNKS_SCHEMA)
