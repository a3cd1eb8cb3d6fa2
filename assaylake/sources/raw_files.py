"""List and read raw files.

A listing has one row per file, with its `object_key` and `location` but no content, so files can be
filtered before any are opened. `inspect_files` then flags unreadable files, and `read_blocks` reads
the rest, regardless of size.

Spark's built-in readers skip empty files and names that start with `_` or `.`, and fail on some others.
Here the executors list and open objects through Arrow, so Arrow must support the storage URI scheme.
"""

import io
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    overlay,
    regexp_replace,
    sequence,
    substr,
    when,
)

from assaylake import filesystem
from assaylake.session import add_package_to_worker_path
from assaylake.workspace import materialize

BLOCK_BYTES_CONFIG_KEY = "spark.assaylake.blockBytes"
BLOCK_BYTES = 16 * 2**20
MISSING = "no such file"

_ENTRY_SCHEMA = pa.schema({"location": pa.string(), "size": pa.int64()})
_INSPECTION_RESULT_TYPE = pa.struct(
    {"size": pa.int64(), "is_document": pa.bool_(), "fault": pa.string()}
)
# Folders are repartitioned across tasks at each level up to this depth, then listed recursively.
_PARALLEL_LISTING_DEPTH = 3
_MAX_OPEN_ATTEMPTS = 3

# Hadoop checksum files and in-progress output.
_TEMP_FILE_PATTERN = r"/_temporary/|/\.[^/]*\.crc\z|\._COPYING_\z"
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".lz4", ".zst")
_HADOOP_ONLY_COMPRESSED_EXTENSIONS = (".deflate", ".snappy")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a single file, or the files under a folder or glob, with the full path as `object_key`."""
    roots = filesystem.expand_glob(spark, path)
    if not roots:
        raise FileNotFoundError(path)
    files = _walk(
        spark.createDataFrame(
            pa.table([roots, [None] * len(roots)], schema=_ENTRY_SCHEMA)
        )
    )
    return files.select(
        regexp_replace("location", r"\A(\w+://[^/]*)?/", "").alias("object_key"),
        "location",
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that lists a folder's non-empty files on each trigger, with `object_key` relative to the folder.

    The consumer identifies new files using a persisted ledger, which can track any number of files,
    unlike the in-memory state of Spark's file source.
    """
    root = filesystem.to_portable_path(spark, folder).rstrip("/")
    triggers = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    files = _walk(
        triggers.select(
            lit(root).alias("location"), lit(None).cast("bigint").alias("size")
        )
    )
    return files.filter("size > 0").select(
        substr("location", lit(len(root) + 2)).alias("object_key"), "location"
    )


def resolve_s3_uri(spark: SparkSession, uri: Column, buckets_root: str) -> Column:
    """Resolve an `s3://<bucket>/<key>` URI against `buckets_root`: a folder with one subfolder per bucket, or `s3://`.

    URIs come from messages. A malformed URI, or one that would escape its bucket's folder, resolves to null.
    """
    if buckets_root == "s3://":
        return when(uri.startswith(buckets_root), uri)
    is_safe_uri = uri.rlike(r"\As3:/(?:/(?!\.{1,2}(?:/|\z))[^/\x00]++){2,}+\z")
    return when(
        is_safe_uri,
        overlay(
            uri,
            lit(filesystem.to_portable_path(spark, buckets_root).rstrip("/")),
            1,
            len("s3:/"),
        ),
    )


def _distribute_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to an explicit count so that AQE does not coalesce the tiny work-item rows into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _walk(roots: DataFrame) -> DataFrame:
    """Recursively list the files at the given locations. A null size marks an entry that has not been listed yet."""
    add_package_to_worker_path(roots.sparkSession)
    entries = roots
    for level in range(_PARALLEL_LISTING_DEPTH + 1):
        entries = _distribute_across_tasks(entries, "location") if level else entries
        list_level = partial(_list_folders, recursive=level == _PARALLEL_LISTING_DEPTH)
        entries = entries.mapInArrow(list_level, "location string, size bigint")
    return entries.filter(
        isnotnull("size") & ~col("location").rlike(_TEMP_FILE_PATTERN)
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(_ENTRY_SCHEMA)
        for location in batch["location"].filter(batch["size"].is_null()).to_pylist():
            arrow_fs, path = filesystem.resolve_arrow_path(location)
            entries = [arrow_fs.get_file_info(path)]
            if not entries[0].is_file:
                entries = arrow_fs.get_file_info(
                    fs.FileSelector(path, allow_not_found=True, recursive=recursive)
                )
            locations = [location + entry.path.removeprefix(path) for entry in entries]
            yield pa.record_batch(
                [
                    locations,
                    [entry.size if entry.is_file else None for entry in entries],
                ],
                _ENTRY_SCHEMA,
            )


def inspect_files(files: DataFrame) -> DataFrame:
    """Add `size`, `is_document` and any read error (`fault`) to a listing that has `file_type`, and materialize it.

    Compressed files are validated by decompressing them once, so a corrupt file yields no records instead of partial data.
    """

    @arrow_udf("struct<size: bigint, is_document: boolean, fault: string>")
    def inspect(locations: pa.Array, file_types: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_inspect, locations.to_pylist(), file_types.to_pylist())),
            _INSPECTION_RESULT_TYPE,
        )

    add_package_to_worker_path(files.sparkSession)
    return materialize(
        _distribute_across_tasks(files, "location").select(
            "*", inline(array(inspect("location", "file_type")))
        )
    )


def _inspect(
    location: str | None, file_type: str | None
) -> tuple[int | None, bool | None, str | None]:
    if location is None:
        return None, None, MISSING
    last_error = None
    for _ in range(_MAX_OPEN_ATTEMPTS):
        try:
            arrow_fs, path = filesystem.resolve_arrow_path(location)
            if not (file_info := arrow_fs.get_file_info(path)).is_file:
                return None, None, MISSING
            if location.endswith(_HADOOP_ONLY_COMPRESSED_EXTENSIONS):
                return file_info.size, None, "unsupported compression"
            with _open(location) as stream:
                first_line, _ = _read_first_line(stream)
                while location.endswith(_COMPRESSED_EXTENSIONS) and stream.read(
                    BLOCK_BYTES
                ):
                    pass
            return (
                file_info.size,
                file_type == "json" and bool(re.match(rb"\s*(\[|\{\s*\Z)", first_line)),
                None,
            )
        except (OSError, pa.ArrowInvalid) as error:
            last_error = str(error)
    return None, None, last_error


def read_blocks(inspected_files: DataFrame) -> DataFrame:
    """Read the `content` of the readable files in line-aligned blocks that can be parsed independently.

    Each CSV block repeats the header. A JSON document is a single block, and a compressed file is
    read by a single task. `continues` is true for every block except a file's first.
    """
    block_bytes = int(
        inspected_files.sparkSession.conf.get(BLOCK_BYTES_CONFIG_KEY, str(BLOCK_BYTES))
    )
    is_unsplittable = col("is_document") | greatest(
        *(col("location").endswith(ext) for ext in _COMPRESSED_EXTENSIONS)
    )
    max_offset = when(is_unsplittable, 0).otherwise(col("size") - 1)
    splits_df = inspected_files.filter("fault IS NULL AND size > 0").withColumn(
        "start", explode(sequence(lit(0), max_offset, lit(block_bytes)))
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, buffered_bytes = [], 0
            splits = batch.select(
                ["location", "file_type", "is_document", "start"]
            ).to_pylist()
            for row_index, split in enumerate(splits):
                for block_index, content in enumerate(
                    _iter_blocks(**split, block_bytes=block_bytes)
                ):
                    blocks.append(
                        (row_index, content, bool(block_index or split["start"]))
                    )
                    if (buffered_bytes := buffered_bytes + len(content)) >= BLOCK_BYTES:
                        yield _with_blocks(batch, blocks)
                        blocks, buffered_bytes = [], 0
            if blocks:
                yield _with_blocks(batch, blocks)

    output_schema = splits_df.withColumns(
        {"content": lit(b""), "continues": lit(False)}
    ).schema.toNullable()
    blocks = _distribute_across_tasks(splits_df, "location", "start").mapInArrow(
        read_splits, output_schema
    )
    return blocks.withColumn("content", col("content").cast("string")).drop(
        "location", "start", *_INSPECTION_RESULT_TYPE.names
    )


def _with_blocks(
    batch: pa.RecordBatch, blocks: list[tuple[int, bytes, bool]]
) -> pa.RecordBatch:
    row_indices, contents, continuation_flags = map(pa.array, zip(*blocks))
    return (
        batch.take(row_indices)
        .append_column("content", contents)
        .append_column("continues", continuation_flags)
    )


def _open(location: str) -> BinaryIO:
    arrow_fs, path = filesystem.resolve_arrow_path(location)
    is_compressed = location.endswith(_COMPRESSED_EXTENSIONS)
    return io.BufferedReader(
        arrow_fs.open_input_stream(path)
        if is_compressed
        else arrow_fs.open_input_file(path)
    )


def _read_first_line(stream: BinaryIO) -> tuple[bytes, int]:
    """Return the first non-blank line and the byte offset after it."""
    offset = 0
    for line in stream:
        text = line if offset else line.removeprefix(_BYTE_ORDER_MARK)
        offset = offset + len(line)
        if text.strip():
            return text, offset
    return b"", offset


def _read_whole_lines(stream: BinaryIO, size: int) -> bytes:
    """Read the complete lines that start within the next `size` bytes."""
    lines = stream.read(max(size, 0))
    return lines + stream.readline() if lines and not lines.endswith(b"\n") else lines


def _iter_blocks(
    location: str, file_type: str, is_document: bool, start: int, block_bytes: int
) -> Iterator[bytes]:
    with _open(location) as stream:
        first_line, offset = _read_first_line(stream)
        header = first_line if file_type == "csv" else b""
        if is_document:
            yield first_line + stream.read()
            return
        if start > offset:
            offset = stream.seek(start - 1) + len(stream.readline())
        yield (header if start else first_line) + _read_whole_lines(
            stream, start + block_bytes - offset
        )
        while location.endswith(_COMPRESSED_EXTENSIONS) and (
            lines := _read_whole_lines(stream, block_bytes)
        ):
            yield header + lines
