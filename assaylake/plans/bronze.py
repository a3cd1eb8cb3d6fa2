"""Ingest raw files into Bronze."""

import hashlib
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from assaylake import schemas
from assaylake.functions.paths import FILE_TYPES, extract_file_type
from assaylake.operators.lineage import (
    add_lineage,
    resolve_load_date,
    filter_loadable_files,
)
from assaylake.operators.records import parse_records, split_files_into_pieces
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently
from assaylake.sources.raw_files import inspect_files, list_files, read_blocks
from assaylake.sources.tables import Table

AUTO_DETECT_FILE_TYPE = "auto"


def load_bronze(
    source: str | DataFrame,
    file_type: str,
    entity: str,
    target: Table,
    run: Run,
    load_date_mode: str = "FROM_PATH",
    static_load_date: date | None = None,
) -> str:
    """Append records from raw files to a Bronze table with lineage columns, and return the batch name.

    `source` is either a path (file, directory or glob), read entirely as `entity`, or a DataFrame of landed
    objects (`object_key`, plus `content` or `location`), filtered to the entity's directories. `file_type` is
    `json`, `csv` or `auto`, which infers the type from the extension and skips unsupported files. A run loads
    each path, or its single DataFrame, once: a retry completes an interrupted load and is otherwise a no-op.
    """
    file_type = file_type.lower()
    if file_type not in (*FILE_TYPES, AUTO_DETECT_FILE_TYPE):
        raise ValueError(
            f"unknown file type {file_type!r}; choose from {', '.join(FILE_TYPES)}, {AUTO_DETECT_FILE_TYPE}"
        )
    if entity not in schemas.ENTITY_FIELDS:
        raise ValueError(
            f"unknown entity {entity!r}; choose from {', '.join(schemas.ENTITY_FIELDS)}"
        )
    load_date = resolve_load_date(load_date_mode, static_load_date, run.date)

    if isinstance(source, str):
        resolved_type = (
            extract_file_type(col("object_key"))
            if file_type == AUTO_DETECT_FILE_TYPE
            else lit(file_type)
        )
        files = (
            list_files(target.spark, source)
            .withColumn("file_type", resolved_type)
            .filter(isnotnull("file_type"))
        )
        batch = run.batch(
            f"{file_type}.{hashlib.sha256(source.encode()).hexdigest()[:16]}"
        )
    else:
        allowed_types = (
            FILE_TYPES if file_type == AUTO_DETECT_FILE_TYPE else (file_type,)
        )
        files = filter_loadable_files(source).filter(
            (col("entity_type") == entity) & col("file_type").isin(*allowed_types)
        )
        batch = run.batch(file_type)

    land_files(
        add_lineage(files, lit(run.id), lit(run.started_at), load_date),
        entity,
        target,
        batch,
    )
    return batch


def load_by_folder(
    lake: Lake,
    files: DataFrame,
    run: Run,
    load_date_mode: str,
    static_load_date: date | None = None,
) -> None:
    """Load files from `filter_loadable_files` into each entity's Bronze table, using the run ID as the batch name."""
    load_date = resolve_load_date(load_date_mode, static_load_date, run.date)
    inspected = inspect_files(
        add_lineage(files, lit(run.id), lit(run.started_at), load_date)
    )
    load_tasks = (
        partial(
            land_files,
            inspected.filter(col("entity_type") == entity),
            entity,
            table,
            run.id,
        )
        for entity, table in lake.bronze_tables.items()
    )
    run_concurrently(lake.spark, *load_tasks)


def land_files(files: DataFrame, entity: str, target: Table, batch: str) -> None:
    """Parse the files and append their records to the target, unless the batch was already written.

    `files` must have `file_type` and lineage columns. Unreadable files are recorded separately (see
    `get_unreadable_files_table`) and do not fail the load. Fields outside the entity's schema are
    kept if the target has an `extra_fields` column.
    """
    if target.has_taken(batch):
        return
    if "location" in files.columns:
        inspected = files if "fault" in files.columns else inspect_files(files)
        if not (unreadable := inspected.filter(isnotnull("fault"))).isEmpty():
            get_unreadable_files_table(target).replace_batch(unreadable, batch)
        files = read_blocks(inspected)
    chunks = split_files_into_pieces(files, gather_by="load_date")
    records = parse_records(
        chunks,
        schemas.ENTITY_FIELDS[entity],
        keep_extra_fields="extra_fields" in target.schema,
    )
    target.append(records, batch, rebalance=False)


def get_unreadable_files_table(target: Table) -> Table:
    """Return the table that records a Bronze table's unreadable source files and their failure reasons."""
    return Table(
        target.spark,
        f"{target.path}/_unreadable/files",
        schemas.UNREADABLE_FILES,
        file_format="json",
    )
