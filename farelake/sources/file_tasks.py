"""Executor-side file operations: listing, reading Parquet footers and copying. Executors only need pyarrow."""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from datetime import datetime
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq

# Maps Hadoop URI schemes to their pyarrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

MAGIC = b"PAR1"
TRAILER_BYTES = 8
FILES_PER_BATCH = 64
COPY_BYTES = 8 << 20

FileSystemCache = dict[str, tuple[pyarrow.fs.FileSystem, str]]


def list_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, pattern: str
) -> Iterator[pa.RecordBatch]:
    """List the files whose names match `pattern` in each input folder."""
    fs_cache: FileSystemCache = {}
    for folder in (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ):
        fs, path = _resolve_path(folder, fs_cache)
        matches = (
            (f"{folder}/{file.base_name}", file.size, file.mtime_ns // 10**6)
            for file in fs.get_file_info(pyarrow.fs.FileSelector(path))
            if file.is_file and fnmatchcase(file.base_name, pattern)
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, file)) for file in matches], schema
        )


def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each `file_path` to its `target`, verify the copy by checksum, and add the result as `identical`."""
    fs_cache: FileSystemCache = {}
    for batch in batches:
        results = [
            _copy_and_verify(file["file_path"], file["target"], fs_cache)
            for file in batch.to_pylist()
        ]
        yield batch.append_column("identical", pa.array(results, pa.bool_()))


def describe_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_chunks: bool
) -> Iterator[pa.RecordBatch]:
    """Add footer metadata to each listed file, or `error_text` if the footer cannot be parsed."""
    fs_cache: FileSystemCache = {}
    for batch in batches:
        for start in range(0, batch.num_rows, FILES_PER_BATCH):
            files = batch.slice(start, FILES_PER_BATCH).to_pylist()
            records = [
                file
                | _parse_footer(
                    _read_footer_bytes(file["file_path"], fs_cache), with_chunks
                )
                for file in files
            ]
            yield pa.RecordBatch.from_pylist(records, schema)


def _read_footer_bytes(path: str, fs_cache: FileSystemCache) -> bytes:
    """Read a file's raw footer. Storage errors propagate so that Spark retries the task."""
    with _open_input_file(path, fs_cache) as file:
        size = file.size()
        trailer = file.read_at(min(size, TRAILER_BYTES), max(size - TRAILER_BYTES, 0))
        length = int.from_bytes(trailer[:4], "little") + TRAILER_BYTES
        if not trailer.endswith(MAGIC) or length > size:
            return trailer
        return MAGIC + file.read_at(length, size - length)


def _copy_and_verify(source: str, target: str, fs_cache: FileSystemCache) -> bool:
    fs, path = _resolve_path(target, fs_cache)
    fs.create_dir(posixpath.dirname(path))
    with _open_input_file(source, fs_cache) as reader, fs.open_output_stream(
        path, compression=None
    ) as writer:
        source_checksum = _checksum(reader, writer)
    with _open_input_file(target, fs_cache) as reader:
        return _checksum(reader) == source_checksum


def _checksum(
    reader: pa.NativeFile, writer: pa.NativeFile | None = None
) -> tuple[int, int]:
    """Return a file's length and CRC-32, also copying its bytes to `writer` if given."""
    checksum = 0
    while block := reader.read(COPY_BYTES):
        checksum = zlib.crc32(block, checksum)
        if writer is not None:
            writer.write(block)
    return reader.tell(), checksum


def _open_input_file(path: str, fs_cache: FileSystemCache) -> pa.NativeFile:
    fs, fs_path = _resolve_path(path, fs_cache)
    return fs.open_input_file(fs_path)


def _resolve_path(
    path: str, fs_cache: FileSystemCache
) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    authority, _, relative_path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    )
    root = f"{SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    if root not in fs_cache:
        fs_cache[root] = pyarrow.fs.FileSystem.from_uri(root)
    fs, base_path = fs_cache[root]
    return fs, f"{base_path.rstrip('/')}/{relative_path}"


def _parse_footer(footer_bytes: bytes, with_chunks: bool) -> dict:
    try:
        footer = pq.read_metadata(pa.BufferReader(footer_bytes))
    except (pa.ArrowException, OSError) as error:
        return {"error_text": str(error).strip()}
    row_groups = (
        [footer.row_group(index) for index in range(footer.num_row_groups)]
        if with_chunks
        else []
    )
    return {
        "num_rows": footer.num_rows,
        "fields": [
            _describe_field(index + 1, footer.schema.column(index))
            for index in range(footer.num_columns)
        ],
        "chunks": [
            {
                "row_group_id": group_id,
                "row_group_rows": group.num_rows,
                **_describe_chunk(group.column(index)),
            }
            for group_id, group in enumerate(row_groups)
            for index in range(group.num_columns)
        ],
    }


def _describe_field(position: int, column: pq.ColumnSchema) -> dict:
    return {
        "field_position": position,
        "field_name": column.path,
        "physical_type": column.physical_type,
        "logical_type": (
            None if column.logical_type.type == "NONE" else str(column.logical_type)
        ),
    }


def _describe_chunk(chunk: pq.ColumnChunkMetaData) -> dict:
    metadata = {
        "column_name": chunk.path_in_schema,
        "codec": chunk.compression,
        "compressed_bytes": chunk.total_compressed_size,
    }
    try:
        statistics = chunk.statistics
        if statistics is None or not statistics.has_min_max:
            return metadata
        min_value, max_value = statistics.min, statistics.max
    except (OverflowError, ValueError):
        return metadata
    if isinstance(min_value, datetime):
        min_value = min_value.replace(tzinfo=None)
        max_value = max_value.replace(tzinfo=None)
        metadata |= {"first_time": min_value, "last_time": max_value}
        min_value = min_value.isoformat(" ", "seconds")
        max_value = max_value.isoformat(" ", "seconds")
    return metadata | {"stats_min": str(min_value), "stats_max": str(max_value)}
