"""Plain Parquet tables at a fixed location, with writes that are safe to retry or interrupt.

Spark writes new files to a hidden staging folder. They are renamed into place only after the write
succeeds, so a failed job leaves the table unchanged. The renames are first recorded in a manifest, so
the next access to the table completes an interrupted commit. A named batch keeps its manifest as a
commit marker.

Replaced files are not deleted. They are moved to `_retired/` next to the table and never read again.
A table supports one writer at a time.
"""

import dataclasses
import json
import posixpath
import re
import threading
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from assaylake import filesystem
from assaylake.operators.joins import skew_aware_join
from assaylake.operators.layout import repartition_for_write
from assaylake.schemas import Schema, to_ddl
from assaylake.sources import catalog

_BASE = "base"
_BATCH_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.+-]*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PENDING = "_pending"
_BUCKETS = "_buckets"
_NOTES = "_batches"
_NEW, _DONE = f"{_NOTES}/new", f"{_NOTES}/done"
_REPLACED = f"{_DONE}/{_BASE}"
_STARTED = f"{_NOTES}/started"

_rename_lock = threading.RLock()


def validate_batch_name(name: str) -> str:
    """Return the name, or raise `ValueError` if it is reserved or not a safe file name."""
    if name == _BASE or not _BATCH_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a run or batch: use letters, digits, '_', '.' and '-'"
        )
    return name


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize out of unions and joins."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
        )
        .limit(0)
    )


def create_single_row_df(
    spark: SparkSession, schema: Schema, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame from literals. Unlike `createDataFrame`, this needs no Python worker."""
    literals = (
        lit(values[name]).cast(dtype).alias(name) for name, dtype in schema.items()
    )
    return spark.range(1, numPartitions=1).select(*literals)


def read_layer(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read plain Parquet, partitioned or not, with an explicit schema."""
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(filesystem.escape_glob(path))
        .selectExpr(*schema)
    )


def stream_layer(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream rows from plain Parquet files as they arrive under a folder."""
    # By default Spark skips a new file whose modification time is a week behind the newest one.
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFileAge", "36500d")
        .parquet(path)
        .selectExpr(*schema)
    )


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Build a null-safe IN predicate on a date column, using literals to enable partition pruning."""
    dates = set(dates)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {None}))
    predicate = (
        expr(f"{column} IS NOT NULL AND {column} IN ({date_literals})")
        if date_literals
        else lit(False)
    )
    return predicate | isnull(column) if None in dates else predicate


@dataclass(frozen=True)
class Table:
    """A file-based table, optionally partitioned by the date column `partition_by`.

    A table with `bucket_by` can be joined on those columns without being shuffled. Its bucket count is
    the session's number of shuffle partitions at the time of the first write.

    `starts_from` adopts existing Parquet files in place, without copying them. These external files are
    never modified; their rows are copied into the table when it is first rewritten.

    With `feeds_job`, each batch is listed in `new_batches` until the downstream job acknowledges it.
    `on_change` is called after each write and must be idempotent.

    Writes shuffle by `partition_by`. Pass `rebalance=False` if the input is already partitioned that way.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    file_format: str = "parquet"
    optional_columns: Schema = field(default_factory=dict)
    starts_from: str | None = None
    feeds_job: bool = False
    on_change: Callable[[], None] = lambda: None

    def with_columns(self, schema: Schema) -> Self:
        """Return this table with an extended schema. The added columns read as null in files that lack them."""
        return dataclasses.replace(self, schema=self.schema | schema)

    def with_optional_columns(self) -> Self:
        """Return this table with its optional columns, which only some writes populate but rewrites must preserve."""
        return self.with_columns(self.optional_columns)

    def exists(self) -> bool:
        """Return whether the table has a `starts_from` source or a committed write."""
        return self.starts_from is not None or self._has(_NOTES)

    def has_adopted_rows(self) -> bool:
        """Return whether some rows are still stored externally, at `starts_from`."""
        return self.starts_from is not None and not self._has(_REPLACED)

    def dates(self) -> list[date | None]:
        """List the partition dates in the table's own folder."""
        return [self.date_of(folder) for folder in self._entries()]

    def date_of(self, relative_path: str) -> date | None:
        """Parse the partition date from a file or folder path relative to the table root."""
        value = relative_path.partition("/")[0].partition("=")[2]
        return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)

    def files(self, dates: Iterable[date | None] | None = None) -> dict[str, int]:
        """Return the size of each of the table's own files, optionally limited to the given partitions."""
        self._finish_renames()
        if not self.partition_by:
            return filesystem.get_file_sizes(self.spark, self.path, "[^_.]*")
        folders = (
            [f"{self.partition_by}=*"] if dates is None else map(self._folder_of, dates)
        )
        listings = (
            filesystem.get_file_sizes(self.spark, self.path, f"{folder}/[^_.]*")
            for folder in folders
        )
        return {file: size for listing in listings for file, size in listing.items()}

    def read(self, dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions without listing the files of any others.

        The returned DataFrame does not see later appends, and becomes invalid once its files are replaced.
        """
        if dates is not None:
            dates = set(dates)
            df = self.read_files(map(self._folder_of, dates.intersection(self.dates())))
        elif not self._has(_NOTES):
            df = create_empty_df(self.spark, self.schema)
        elif self.bucket_by:
            df = catalog.read_bucketed(
                self.spark, self.path, self.schema, self.bucket_by, self.buckets()
            )
        else:
            df = self.read_files([""])
        if self.has_adopted_rows():
            df = df.union(self.read_adopted())
        return df if dates is None else df.filter(is_in_dates(self.partition_by, dates))

    def read_adopted(self) -> DataFrame:
        """Read the rows that are still stored externally, at `starts_from`."""
        if self.has_adopted_rows():
            return read_layer(self.spark, self.starts_from, self.schema)
        return create_empty_df(self.spark, self.schema)

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given files or folders, relative to the table root."""
        paths = [filesystem.escape_glob(f"{self.path}/{file}") for file in files]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(
            paths, self.file_format, to_ddl(self.schema), basePath=self.path
        )
        return df.selectExpr(*self.schema)

    def matching(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join the table with a batch. If the join keys equal `bucket_by`, only the batch is shuffled."""
        batch_keys = batch.select(*keys).distinct()
        if list(keys) == list(self.bucket_by):
            return self.read().join(
                batch_keys.repartition(self.buckets(), *keys), list(keys), "left_semi"
            )
        return skew_aware_join(self.read(), batch_keys, keys, "left_semi")

    def buckets(self) -> int:
        """Return the table's bucket count, defaulting to the number of shuffle partitions before the first write."""
        if self._has(_BUCKETS):
            return int(filesystem.read_text(self.spark, f"{self.path}/{_BUCKETS}"))
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def has_taken(self, batch: str) -> bool:
        """Return whether a batch with this name was ever committed, even if its files have since been replaced."""
        return self._note_of(batch) is not None

    def has_absorbed(self, batch: str) -> bool:
        """Return whether any of the batch's files were replaced, so that it can no longer be read separately."""
        return not all(
            filesystem.exists(self.spark, f"{self.path}/{file}")
            for file in self.files_of(batch)
        )

    def files_of(self, batch: str) -> list[str]:
        """List the files that a batch added."""
        manifest_path = self._note_of(batch)
        return self._read_note(manifest_path)["files"] if manifest_path else []

    def read_batch(self, batch: str) -> DataFrame:
        """Read one batch. The result is empty if the batch is uncommitted or any of its files were replaced."""
        return self.read_files([] if self.has_absorbed(batch) else self.files_of(batch))

    def batches(self, pattern: str) -> list[str]:
        """List all committed batches whose names match a glob pattern."""
        self._finish_renames()
        return [
            posixpath.basename(path)
            for path in filesystem.glob_paths(
                self.spark, self.path, f"{_NOTES}/*/{pattern}"
            )
        ]

    def new_batches(self) -> list[str]:
        """List the batches that the downstream job has not acknowledged yet, oldest first."""
        self._finish_renames()
        names = filesystem.glob_paths(self.spark, f"{self.path}/{_NEW}", "*")
        return sorted(names, key=lambda name: self._read_note(f"{_NEW}/{name}")["time"])

    def acknowledge(self, batch: str) -> None:
        """Mark a batch as processed, removing it from `new_batches`."""
        filesystem.move_all(
            self.spark, self.path, [(f"{_NEW}/{batch}", f"{_DONE}/{batch}")]
        )

    def append(
        self, df: DataFrame, batch: str | None = None, rebalance: bool = True
    ) -> None:
        """Append rows, skipping the write if a batch with the same name is already committed."""
        is_replay = batch is not None and self.has_taken(batch)
        if is_replay or self.has_adopted_rows():
            # The last callback may have been interrupted. It may also copy in the external rows, which must
            # happen before the append so that the rewrite does not replace this batch's files.
            self.on_change()
        if not is_replay:
            manifest_path = (
                f"{_NEW if self.feeds_job else _DONE}/{batch}" if batch else _STARTED
            )
            self._write(df, manifest_path, rebalance=rebalance)

    def replace_batch(self, df: DataFrame, batch: str) -> None:
        """Write or overwrite a small named batch, unless another write has already replaced any of its files."""
        if not self.has_absorbed(batch):
            manifest_path = f"{_DONE}/{batch}"
            previous_files = self.files_of(batch)
            self._write(
                df,
                manifest_path,
                lambda _: [*previous_files, manifest_path],
                rebalance=False,
            )

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table. The input may be derived from the table itself."""
        self._write(df, _REPLACED, lambda _: self._entries(), rebalance)

    def copy_in(self, df: DataFrame) -> None:
        """Like `replace`, for rows read directly from files. Dates that are already co-located are not shuffled."""
        self.replace(
            repartition_for_write(df, self.partition_by) if self.partition_by else df,
            rebalance=False,
        )

    def replace_partitions(
        self, df: DataFrame, dates: Iterable[date | None] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in `df`, drop any others listed in `dates`, and leave the rest unchanged."""
        dates = set(dates)
        if self.has_adopted_rows():
            dates.update(
                day for (day,) in df.select(self.partition_by).distinct().collect()
            )
            unchanged_df = self.read().filter(~is_in_dates(self.partition_by, dates))
            unchanged_df = (
                unchanged_df
                if rebalance
                else repartition_for_write(unchanged_df, self.partition_by)
            )
            self.replace(unchanged_df.union(df.select(*self.schema)), rebalance)
        else:
            self._write(
                df,
                _STARTED,
                lambda partitions: partitions | set(map(self._folder_of, dates)),
                rebalance,
            )

    def replace_files(self, files: Iterable[str], df: DataFrame) -> None:
        """Replace the given files with `df`, keeping its current partitioning."""
        self._write(df, _STARTED, lambda _: files, rebalance=False)

    def _folder_of(self, day: date | None) -> str:
        return f"{self.partition_by}={day or _NULL_PARTITION}"

    def _has(self, relative_path: str) -> bool:
        self._finish_renames()
        return filesystem.exists(self.spark, f"{self.path}/{relative_path}")

    def _entries(self) -> list[str]:
        self._finish_renames()
        return filesystem.glob_paths(
            self.spark,
            self.path,
            f"{self.partition_by}=*" if self.partition_by else "part-*",
        )

    def _note_of(self, batch: str) -> str | None:
        return next(
            filter(
                self._has,
                (f"{state}/{validate_batch_name(batch)}" for state in (_NEW, _DONE)),
            ),
            None,
        )

    def _read_note(self, manifest_path: str) -> dict:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.path}/{manifest_path}")
        )

    def _finish_renames(self) -> None:
        with _rename_lock:
            if not filesystem.exists(self.spark, f"{self.path}/{_PENDING}"):
                return
            filesystem.move_all(
                self.spark, self.path, self._read_note(_PENDING)["renames"]
            )
        self.on_change()

    def _write(
        self,
        df: DataFrame,
        manifest_path: str,
        get_replaced_paths: Callable[[set[str]], Iterable[str]] = lambda _: (),
        rebalance: bool = True,
    ) -> None:
        """Stage and commit `df`, archiving the paths that `get_replaced_paths` returns for the written partitions."""
        self._finish_renames()
        with filesystem.working_folder(self.spark, f"{self.path}/_staging") as write_id:
            staging_dir = f"_staging/{write_id}"
            retired_dir = f"../_retired/{posixpath.basename(self.path)}/{write_id}"
            self._stage(df, f"{self.path}/{staging_dir}", rebalance)
            files = filesystem.glob_paths(
                self.spark,
                f"{self.path}/{staging_dir}",
                "*/part-*" if self.partition_by else "part-*",
            )
            entries = set(self._entries())
            replaced_paths = get_replaced_paths(set(map(posixpath.dirname, files)))
            to_retire = {
                entry
                for entry in replaced_paths
                if entry in entries or ("/" in entry and self._has(entry))
            }
            # A new or overwritten partition is moved with a single folder rename.
            retained = {"", *entries} - to_retire
            to_publish = {
                file if posixpath.dirname(file) in retained else posixpath.dirname(file)
                for file in files
            }
            renames = [
                *((entry, f"{retired_dir}/{entry}") for entry in sorted(to_retire)),
                *((f"{staging_dir}/{entry}", entry) for entry in sorted(to_publish)),
                (
                    _PENDING,
                    (
                        f"{staging_dir}/{_PENDING}"
                        if manifest_path not in to_retire and self._has(manifest_path)
                        else manifest_path
                    ),
                ),
            ]
            manifest_json = json.dumps(
                {"time": time.time_ns(), "files": files, "renames": renames}
            )
            filesystem.write_text(self.spark, f"{self.path}/{_PENDING}", manifest_json)
            self._finish_renames()

    def _stage(self, df: DataFrame, folder: str, rebalance: bool) -> None:
        df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            )
        )
        if self.bucket_by:
            if not self._has(_BUCKETS):
                filesystem.write_text(
                    self.spark, f"{self.path}/{_BUCKETS}", str(self.buckets())
                )
            catalog.write_bucketed(df, folder, self.bucket_by, self.buckets())
            return
        if self.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df = df.hint("rebalance", self.partition_by) if rebalance else df
            df = df.sortWithinPartitions(self.partition_by, *self.sort_by)
        options = catalog.PARQUET_OPTIONS if self.file_format == "parquet" else {}
        df.write.save(
            folder, self.file_format, partitionBy=self.partition_by, **options
        )
