"""Make WARC files seekable and read their records by index.

A WARC compressed as a single gzip stream is not splittable: one task must read it from the start.
Normalization decompresses the stream once, rewrites each record as a separate gzip member and
writes a sidecar index of member offsets. Any number of tasks can then read a file in parallel, and
filtering the index limits which records are read.

Tasks open files through `pyarrow.fs`, so the directories must be on a supported file system that
all executors can access: `file`, `hdfs`, `s3` or `gs`.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from pathlib import PurePosixPath
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from adtally.llm.frames import materialize_and_clean_shuffle, repartition_by_keys
from adtally.storage.folders import as_uri

INDEX_SCHEMA = "offset bigint, length bigint, record_type string, record_id string, url string, digest string"
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when a WARC stream is malformed or truncated."""


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path.

    Spark leaves non-ASCII characters unescaped, but Arrow requires them to be percent-encoded.
    """
    return FileSystem.from_uri(quote(uri, safe="%/:@=+"))


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read the next record's raw header and its fields by lowercase name. Both are empty at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return b"", {}
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
    lines, fields, name = [line], {}, ""
    while (line := stream.readline(_CHUNK_BYTES)).strip():
        lines.append(line)
        value = line.decode(errors="replace")
        if name and value[0] in " \t":
            fields[name] = f"{fields[name]} {value.strip()}".strip()
        else:
            name, _, value = value.partition(":")
            fields[name := name.lower()] = value.strip()
    if not line or not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record's header is cut off or gives no length")
    return b"".join([*lines, line]), fields


def _extract_index_fields(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "digest": fields.get("warc-payload-digest"),
    }


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[bytes, dict[str, str]]]:
    """Yield each record as a gzip member, holding only one compressed record in memory."""
    while True:
        header, fields = _read_header(stream)
        if not header:
            return
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
                raise CorruptArchiveError("the file ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield b"".join(
            [*parts, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        ), fields


@contextmanager
def _open_decompressed(files: FileSystem, path: str) -> Iterator[BinaryIO]:
    with io.BufferedReader(
        files.open_input_stream(path, compression=None), _CHUNK_BYTES
    ) as raw:
        yield gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw


@contextmanager
def _open_atomic_writer(
    files: FileSystem, folder: str, name: str
) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it, so failed or retried tasks are safe."""
    temp_path = f"{folder}/_{uuid4().hex}"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    files.move(temp_path, f"{folder}/{name}")


def _normalize_file(source: str, target: str, level: int) -> dict:
    source_fs, source_path = _resolve_uri(source)
    target_fs, target_dir = _resolve_uri(target)
    target_fs.create_dir(target_dir)
    stem = PurePosixPath(source_path).name.partition(".")[0]
    name = f"{stem}-{zlib.crc32(source_path.encode()):08x}.warc.gz"
    manifest_row = {
        "source": source,
        "archive": f"{target}/{name}",
        "records": 0,
        "error": None,
    }
    with (
        _open_decompressed(source_fs, source_path) as stream,
        _open_atomic_writer(target_fs, target_dir, f"{name}.idx") as index,
        _open_atomic_writer(target_fs, target_dir, name) as archive,
    ):
        try:
            for member, fields in _iter_gzip_members(stream, level):
                entry = {
                    "offset": archive.tell(),
                    "length": len(member),
                    **_extract_index_fields(fields),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                manifest_row["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            manifest_row["error"] = str(exc)
    return manifest_row


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 1
) -> DataFrame:
    """Rewrite each file in a directory or glob to `target`, with a JSON Lines `.idx` sidecar.

    An input file may be a single gzip stream, multiple streams split at arbitrary offsets, or
    uncompressed. Records of every type and size are copied byte for byte and compressed at zlib
    `level`. Reruns write identical files.

    Returns one row per file: `source`, `archive`, the number of `records` and an `error`, which is
    null unless the file is corrupt. Records before the corruption are kept. An empty file produces
    an empty archive.
    """
    target_uri = as_uri(spark, target)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            manifest_rows = [
                _normalize_file(path, target_uri, level)
                for path in batch[0].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)

    paths_df = (
        spark.read.format("binaryFile").load(source).select("_metadata.file_path")
    )
    return materialize_and_clean_shuffle(
        paths_df.mapInArrow(normalize_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in a normalized directory: `archive` plus the sidecar columns."""
    entries_df = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.idx", mode="FAILFAST"
    )
    archive = regexp_replace("_metadata.file_path", r"\.idx$", "")
    return entries_df.select(archive.alias("archive"), "*")


def _fetch_records(entries: pa.RecordBatch) -> Iterator[dict]:
    for archive, archive_entries in groupby(
        entries.to_pylist(), key=lambda entry: entry["archive"]
    ):
        fs, path = _resolve_uri(archive)
        with io.BufferedReader(fs.open_input_file(path), _CHUNK_BYTES) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                record = io.BytesIO(
                    zlib.decompress(file.read(entry["length"]), _GZIP_WBITS)
                )
                _, fields = _read_header(record)
                payload = record.read(int(fields["content-length"]))
                if fields.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(b"\r\n\r\n")[2]
                yield {
                    **_extract_index_fields(fields),
                    "headers": list(fields.items()),
                    "payload": payload,
                }


def read_records(index_df: DataFrame, split_bytes: int = 1 << 20) -> DataFrame:
    """Read the records referenced by `read_index` rows, with their `headers` and full `payload`.

    The payload of an HTTP message is its body. Archives are distributed across tasks in splits of
    `split_bytes`, regardless of skew in file sizes.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (record for batch in batches for record in _fetch_records(batch)):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    locations_df = index_df.select("archive", "offset", "length")
    partitioned_df = repartition_by_keys(
        locations_df, "archive", expr(f"offset DIV {split_bytes}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("archive", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
