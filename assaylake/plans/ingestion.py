"""Event-driven ingestion: route arrivals, register each execution once and load its file.

Two ledgers provide exactly-once semantics. New executions are first recorded as a batch in
`admitted_executions`. Their files are loaded into Bronze under that batch name, and only then are they
recorded in `finished_executions`. After an interruption, that batch completes before a later one starts.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from assaylake import schemas
from assaylake.functions.paths import (
    FILE_TYPES,
    extract_key,
    extract_load_date,
    object_path,
)
from assaylake.operators.arrivals import (
    ignored_arrivals,
    ingest_requests,
    route_arrivals,
)
from assaylake.operators.executions import (
    announced_executions,
    dead_letters,
    decode_messages,
    queued_executions,
)
from assaylake.operators.joins import skew_aware_join
from assaylake.operators.lineage import add_lineage
from assaylake.plans.bronze import land_files
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently
from assaylake.sources.compaction import compact_after_append
from assaylake.sources.ledgers import insert_if_absent
from assaylake.sources.raw_files import MISSING, inspect_files, resolve_s3_uri
from assaylake.workspace import cached, materialize


def route_notifications(lake: Lake, events: DataFrame, run: Run) -> DataFrame:
    """Write a JSON ingest request for each order or product file notification, and return the requests."""
    arrivals = materialize(route_arrivals(events))
    requests = ingest_requests(arrivals)
    run_concurrently(
        lake.spark,
        lambda: lake.request_messages.append(requests, run.id),
        lambda: keep_ignored_arrivals(lake, arrivals),
    )
    return requests


def keep_ignored_arrivals(lake: Lake, arrivals: DataFrame) -> None:
    """Idempotently record each arrival that produces no ingest request, with the reason."""
    insert_if_absent(
        lake.ignored_arrivals,
        ignored_arrivals(arrivals).distinct(),
        ["event_id", "record_index"],
    )


def keep_dead_letters(lake: Lake, messages: DataFrame) -> None:
    """Idempotently record each delivery of an invalid queue message in the dead-letter table, with the reason."""
    insert_if_absent(
        lake.dead_letters, dead_letters(messages), list(schemas.MESSAGE_POSITION)
    )


def register_queued_executions(lake: Lake, batches: DataFrame) -> None:
    """Register executions from queue batches, skipping those already in the ledger."""
    with cached(decode_messages(batches)) as messages:
        executions = queued_executions(messages)
        run_concurrently(
            lake.spark,
            partial(_register_executions, lake, executions),
            partial(keep_dead_letters, lake, messages),
        )


def register_notified_executions(lake: Lake, events: DataFrame) -> None:
    """Register executions from arrival notifications, skipping those already in the ledger."""
    with cached(route_arrivals(events)) as arrivals:
        executions = announced_executions(ingest_requests(arrivals))
        run_concurrently(
            lake.spark,
            partial(_register_executions, lake, executions),
            partial(keep_ignored_arrivals, lake, arrivals),
        )


def _register_executions(lake: Lake, executions: DataFrame) -> None:
    insert_if_absent(
        lake.admitted_executions,
        executions,
        ["execution_name"],
        f"executions.{uuid.uuid4().hex}",
    )


def load_pending_executions(lake: Lake, landed: str | DataFrame) -> None:
    """Load each pending execution's file into its Bronze table and record the outcome.

    `landed` is a DataFrame of objects or a storage root: `s3://`, or a directory with one subdirectory
    per bucket. The root is never listed; only the requested paths are opened.
    """
    ledger = lake.admitted_executions
    for batch in ledger.new_batches():
        executions = ledger.read_batch(batch)
        if not (lake.finished_executions.has_taken(batch) or executions.isEmpty()):
            files = _resolve_requested_files(executions, landed)
            load_tasks = (
                partial(_load_entity_files, lake, files, entity, batch)
                for entity in lake.bronze_tables
            )
            loaded_rows = reduce(
                DataFrame.union, run_concurrently(lake.spark, *load_tasks)
            )
            lake.finished_executions.append(
                _build_execution_outcomes(executions, files, loaded_rows), batch
            )
        ledger.acknowledge(batch)
    compact_after_append(ledger)
    compact_after_append(lake.finished_executions)


def _resolve_requested_files(
    executions: DataFrame, landed: str | DataFrame
) -> DataFrame:
    """Return executions whose file exists and has a supported type, with the file's columns and any `fault`."""
    source_path = col("source_file_path")
    supported = executions.withColumn("file_type", lower("file_type")).filter(
        col("file_type").isin(*FILE_TYPES)
    )
    if isinstance(landed, str):
        path_columns = {
            "object_key": extract_key(source_path),
            "location": resolve_s3_uri(executions.sparkSession, source_path, landed),
        }
        return inspect_files(supported.withColumns(path_columns)).filter(
            ~col("fault").eqNullSafe(MISSING)
        )
    objects = landed.withColumn(
        "source_file_path", object_path(col("bucket"), col("object_key"))
    )
    matched = skew_aware_join(objects, supported, ["source_file_path"], "inner")
    return matched.withColumn("fault", lit(None).cast("string"))


def _load_entity_files(
    lake: Lake, files: DataFrame, entity: str, batch: str
) -> DataFrame:
    """Load one entity's files; return the `execution_name` and `id` of each row written, read back from Bronze."""
    entity_files = files.filter(col("entity_type") == entity)
    with_lineage = add_lineage(
        entity_files,
        col("pipeline_run_id"),
        col("received_at"),
        extract_load_date(col("object_key")),
    )
    bronze = lake.bronze_tables[entity].with_columns(schemas.EXECUTION_LINEAGE)
    land_files(with_lineage, entity, bronze, batch)
    loaded_rows = (
        bronze.read() if bronze.has_absorbed(batch) else bronze.read_batch(batch)
    )
    return loaded_rows.select(
        "execution_name", col(next(iter(schemas.ENTITY_FIELDS[entity]))).alias("id")
    )


def _build_execution_outcomes(
    executions: DataFrame, files: DataFrame, loaded_rows: DataFrame
) -> DataFrame:
    """Add each execution's status and row counts. Only queued requests can have an unsupported entity or file type."""
    existing_files = files.select(
        "execution_name", "fault", lit(True).alias("is_present")
    ).distinct()
    counts = loaded_rows.groupBy("execution_name").agg(
        count("*").alias("rows_loaded"), count_if(isnull("id")).alias("rows_without_id")
    )
    status = (
        when(
            ~lower("file_type").isin(*FILE_TYPES).eqNullSafe(True),
            "UNSUPPORTED_FILE_TYPE",
        )
        .when(isnull("is_present"), "MISSING_FILE")
        .when(
            ~col("entity_type").isin(*schemas.ENTITY_FIELDS).eqNullSafe(True),
            "UNSUPPORTED_ENTITY",
        )
        .when(isnotnull("fault"), "UNREADABLE_FILE")
        .otherwise("LOADED")
    )
    return (
        executions.join(existing_files, "execution_name", "left")
        .join(counts, "execution_name", "left")
        .fillna(0, ["rows_loaded", "rows_without_id"])
        .withColumns(
            {
                "status": status,
                "load_date": extract_load_date(extract_key(col("source_file_path"))),
            }
        )
    )
