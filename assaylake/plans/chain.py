"""End-to-end pipelines across Bronze, Silver and Gold."""

from functools import partial

from pyspark.sql import DataFrame

from assaylake.plans import silver
from assaylake.plans.bronze import AUTO_DETECT_FILE_TYPE, load_bronze
from assaylake.plans.gold import publish_gold, refresh_gold
from assaylake.plans.ingestion import (
    register_notified_executions,
    load_pending_executions,
)
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently


def rebuild_from_bronze(lake: Lake, run: Run) -> None:
    """Fully rebuild Silver and Gold from Bronze. The product history is merged, not reset."""
    with silver.covering_new_batches(lake):
        silver.replace_silver_tables(lake, run)
        # Order IDs are unique because validation has just deduplicated them.
        publish = partial(
            publish_gold, lake, run, drop_other_dates=True, unique_ids=True
        )
        run_concurrently(
            lake.spark, partial(silver.audit_all_orders, lake, run), publish
        )


def run_all_layers(
    lake: Lake, events: DataFrame, landed: str | DataFrame, run: Run
) -> None:
    """Load all files from arrival notifications that are not yet loaded, then rebuild Silver and Gold."""
    register_notified_executions(lake, events)
    load_pending_executions(lake, landed)
    rebuild_from_bronze(lake, run)


def carry_new_orders(lake: Lake, source: str | DataFrame, run: Run) -> None:
    """Process a batch of order files incrementally through all layers, recomputing only the affected data."""
    load_bronze(source, AUTO_DETECT_FILE_TYPE, "orders", lake.bronze_orders, run)
    carry_new_batches(lake, run)


def carry_new_batches(lake: Lake, run: Run) -> None:
    """Process pending Bronze batches through to Gold, oldest first, each under the run that loaded it."""
    silver.load_new_products(lake, run)
    bronze = lake.bronze_orders
    for batch in bronze.new_batches():
        if bronze.has_absorbed(batch) or lake.curated_orders.has_absorbed(batch):
            # A table was rewritten while this batch was pending, so the batch's rows can no longer be identified.
            rebuild_from_bronze(lake, run)
            return
        # Skip product-only batches, since auditing zero orders would raise a false alert.
        if bronze.files_of(batch) or not lake.bronze_products.has_taken(batch):
            batch_run = run.that_loaded(batch)
            silver.add_batch(lake, batch_run, batch, bronze.read_batch(batch))
            refresh = partial(
                refresh_gold, lake, batch_run, lake.curated_orders.read_batch(batch)
            )
            run_concurrently(
                lake.spark, partial(silver.audit_batch, lake, batch_run, batch), refresh
            )
        bronze.acknowledge(batch)
