"""Small-file compaction. Large files are never rewritten, so the cost scales with the amount of appended data."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, from_json, lit, pmod, spark_partition_id

from assaylake.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20

# Streams and ledgers compact a partition or bucket once it has this many excess small files.
SURPLUS_FILES = 32

_LARGE_ENOUGH = 0.75


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    surplus_files: int = 1,
    dates: Iterable[date | None] | None = None,
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Compact small files into files of about `target_bytes`, in all partitions or only those for `dates`.

    A partition within the target size becomes one file. A partition is skipped if its file count would
    drop by less than `surplus_files`. `merge` may reduce the small files' rows before they are rewritten.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    table = table.with_optional_columns()
    partitions = defaultdict(dict)
    for file, size in table.files(dates).items():
        partitions[table.date_of(file)][file] = size
    num_buckets = table.buckets() if table.bucket_by else 1

    small_files, target_file_counts = [], {}
    for day, sizes in partitions.items():
        fits_one_file = sum(sizes.values()) <= target_bytes
        candidates = {
            file: size
            for file, size in sizes.items()
            if fits_one_file or size < _LARGE_ENOUGH * target_bytes
        }
        target_count = max(round(sum(candidates.values()) / target_bytes), num_buckets)
        if len(candidates) - target_count >= surplus_files * num_buckets:
            small_files += candidates
            target_file_counts[day] = target_count
    if small_files:
        rows = merge(table.read_files(small_files))
        table.replace_files(
            small_files,
            (
                rows
                if table.bucket_by
                else _repartition_by_output_file(rows, table, target_file_counts)
            ),
        )


def compact_after_append(
    table: Table,
    batch: str | None = None,
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Keep the file count bounded after an append. If `batch` is given, check only its partitions."""
    if not (table.feeds_job and table.new_batches()):
        dates = set(map(table.date_of, table.files_of(batch))) if batch else None
        compact(table, surplus_files=SURPLUS_FILES, dates=dates, merge=merge)


def _repartition_by_output_file(
    rows: DataFrame, table: Table, target_file_counts: Mapping[date | None, int]
) -> DataFrame:
    offsets = accumulate(target_file_counts.values(), initial=0)
    task_ranges = {
        str(day or ""): [offset, count]
        for (day, count), offset in zip(target_file_counts.items(), offsets)
    }
    partition_key = concat_ws("", table.partition_by) if table.partition_by else lit("")
    task_range = from_json(lit(json.dumps(task_ranges)), "map<string, array<int>>")[
        partition_key
    ]
    # Hashing the input partition ID distributes even identical rows, and the ID is stable across task retries.
    task_id = task_range[0] + pmod(
        F.hash(spark_partition_id(), *rows.columns), task_range[1]
    )
    return (
        rows.withColumn("_task", task_id)
        .repartitionById(sum(target_file_counts.values()), "_task")
        .drop("_task")
    )
