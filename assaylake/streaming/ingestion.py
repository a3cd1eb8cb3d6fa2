"""Streaming ingestion: notifications to ingest requests, queue messages to the execution ledger, and files to Bronze."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assaylake import schemas
from assaylake.operators.arrivals import ingest_requests, route_arrivals
from assaylake.operators.executions import (
    dead_letters,
    decode_messages,
    to_delivery_counts,
    with_execution_name,
)
from assaylake.operators.lineage import validate_load_date_mode, filter_loadable_files
from assaylake.plans.bronze import load_by_folder
from assaylake.plans.chain import carry_new_batches
from assaylake.plans.ingestion import keep_ignored_arrivals
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently
from assaylake.sources.compaction import compact_after_append
from assaylake.sources.ledgers import insert_if_absent, filter_new_keys
from assaylake.streaming.batches import start_micro_batch_stream
from assaylake.workspace import cached


def stream_requests(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write deduplicated ingest requests from a stream of notifications.

    Requests are deduplicated against the stored table. Streaming state would either expire at the
    watermark, missing redeliveries that arrive days late, or grow without bound.
    """

    def route_batch(batch_df: DataFrame, _: Run) -> None:
        with cached(route_arrivals(batch_df)) as arrivals:
            requests = (
                with_execution_name(ingest_requests(arrivals))
                .select(*schemas.NAMED_REQUESTS)
                .distinct()
            )
            run_concurrently(
                lake.spark,
                lambda: insert_if_absent(
                    lake.ingest_requests, requests, ["execution_name"]
                ),
                lambda: keep_ignored_arrivals(lake, arrivals),
            )

    return start_micro_batch_stream(lake, "requests", events, route_batch, every)


def stream_ledger(
    lake: Lake, queue: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count deliveries per execution from a stream of queue batches, and store the dead letters."""

    def update_ledger(batch_df: DataFrame, run: Run) -> None:
        with cached(decode_messages(batch_df)) as messages:
            run_concurrently(
                lake.spark,
                lambda: lake.execution_deliveries.upsert(
                    to_delivery_counts(messages), run.id
                ),
                lambda: lake.dead_letters.append(dead_letters(messages), run.id),
            )
        compact_after_append(lake.dead_letters)

    return start_micro_batch_stream(lake, "ledger", queue, update_ledger, every)


def stream_to_bronze(
    lake: Lake,
    files: DataFrame,
    load_date_mode: str = "CURRENT_DATE",
    static_load_date: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load the order and product files that `watch_files` discovers into Bronze, routed by folder and extension."""
    validate_load_date_mode(load_date_mode, static_load_date)

    def load_batch(listing: DataFrame, run: Run) -> None:
        _land_new_files(lake, listing, run, load_date_mode, static_load_date)

    return start_micro_batch_stream(
        lake, "bronze", filter_loadable_files(files), load_batch, every
    )


def stream_through_lake(
    lake: Lake,
    files: DataFrame,
    load_date_mode: str = "CURRENT_DATE",
    static_load_date: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Like `stream_to_bronze`, but also propagate each batch through Silver to the affected Gold dates.

    The two jobs share a checkpoint, so a lake can switch between them without loading a file twice.
    """
    validate_load_date_mode(load_date_mode, static_load_date)

    def process_batch(listing: DataFrame, run: Run) -> None:
        if _land_new_files(lake, listing, run, load_date_mode, static_load_date):
            carry_new_batches(lake, run)
            silver_tables = (
                lake.curated_orders,
                lake.rejected_orders,
                lake.rejected_products,
            )
            for table in (
                *lake.bronze_tables.values(),
                *silver_tables,
                lake.audit_runs,
            ):
                compact_after_append(table, run.id)

    return start_micro_batch_stream(
        lake, "bronze", filter_loadable_files(files), process_batch, every
    )


def _land_new_files(
    lake: Lake,
    listing: DataFrame,
    run: Run,
    load_date_mode: str,
    static_load_date: date | None,
) -> bool:
    """Load the listed files that no earlier run has recorded in the ledger; return whether there were any.

    Files are recorded before they are loaded, so a replay loads the same files even if more have arrived since.
    """
    file_ledger = lake.watched_files
    if not file_ledger.has_taken(run.id):
        with cached(listing), cached(
            filter_new_keys(file_ledger, listing, ["location"])
        ) as new_files:
            if new_files.isEmpty():
                return False
            file_ledger.append(new_files, run.id)
    load_by_folder(
        lake,
        filter_loadable_files(file_ledger.read_batch(run.id)),
        run,
        load_date_mode,
        static_load_date,
    )
    compact_after_append(file_ledger)
    return True
