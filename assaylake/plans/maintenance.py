"""Maintenance jobs for a live lake: repairs, compaction and reconciliation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    isnotnull,
    lit,
    now,
    struct,
)

from assaylake import schemas
from assaylake.operators import repairs
from assaylake.operators.marts import filter_sales
from assaylake.operators.order_states import get_valid_deliveries
from assaylake.operators.products import product_master
from assaylake.plans.gold import collect_load_dates, order_dates, republish_dates
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run
from assaylake.reports.reconciliation import (
    find_control_total_mismatches,
    control_totals,
)
from assaylake.sources.compaction import TARGET_FILE_BYTES, compact
from assaylake.sources.ledgers import insert_if_absent
from assaylake.sources.tables import Table, is_in_dates
from assaylake.workspace import materialize

logger = logging.getLogger(__name__)


def remove_duplicate_orders(lake: Lake) -> None:
    """Remove duplicates appended by reruns from their load date partitions, and mark the affected Gold dates stale."""
    curated = lake.curated_orders
    duplicates = materialize(repairs.find_duplicate_orders(curated.read()))
    mark_stale_dates(lake, duplicates)
    deduplicated = materialize(repairs.deduplicate_orders(duplicates))
    dates = collect_load_dates(
        duplicates.select("load_date").exceptAll(deduplicated.select("load_date"))
    )
    unique_orders = repairs.exclude_orders(curated.read(dates), deduplicated)
    curated.replace_partitions(
        unique_orders.unionByName(deduplicated.filter(is_in_dates("load_date", dates))),
        dates,
    )


def backfill_unknown_products(lake: Lake, run: Run) -> None:
    """Backfill late-arriving products, rewriting only the affected partitions, and mark their Gold dates stale."""
    curated = lake.curated_orders
    master = materialize(
        product_master(lake.bronze_products.read()).select(*schemas.PRODUCT_FIELDS)
    )
    backfilled = repairs.backfill_unknown_products(
        curated.read(), master, run.id
    ).filter("is_backfilled")
    mark_stale_dates(lake, filter_sales(backfilled))
    if dates := collect_load_dates(backfilled):
        curated.replace_partitions(
            repairs.backfill_unknown_products(curated.read(dates), master, run.id),
            dates,
        )


def mark_stale_dates(lake: Lake, orders: DataFrame) -> None:
    """Mark the orders' dates as stale. Call this before a repair, as a restart could not find them afterwards."""
    dates = orders.filter(isnotnull("order_date")).select("order_date").distinct()
    insert_if_absent(lake.stale_dates, dates, ["order_date"])


def refresh_stale_dates(lake: Lake, run: Run) -> None:
    """Recompute the Gold dates that repairs marked stale, then clear the stale dates table."""
    stale = lake.stale_dates.read()
    if dates := order_dates(stale):
        republish_dates(lake, run, dates)
        lake.stale_dates.replace(stale.limit(0))


def compact_layer(
    lake: Lake, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact a table partitioned by load date, recording each partition's file and row counts before and after."""

    def get_partition_stats(suffix: str) -> DataFrame:
        files = table.read_files(table.files()).select(
            "load_date", input_file_name().alias("file")
        )
        counts = count_distinct("file").alias(f"files_{suffix}"), count("*").alias(
            f"rows_{suffix}"
        )
        return files.groupBy(struct("load_date").alias("partition")).agg(*counts)

    before = materialize(get_partition_stats("before"))
    compact(table, target_bytes)
    metadata = {
        "table_path": lit(table.path),
        "load_date": col("partition.load_date"),
        "compacted_at": now(),
    }
    lake.compactions.append(
        before.join(get_partition_stats("after"), "partition", "full").withColumns(
            metadata
        )
    )


def compact_layers(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the small files of the Bronze, Silver and audit tables."""
    silver_tables = (lake.curated_orders, lake.rejected_orders, lake.rejected_products)
    for table in filter(
        Table.files, (*lake.bronze_tables.values(), *silver_tables, lake.audit_runs)
    ):
        compact_layer(lake, table, target_bytes)


def replay_quarantine(lake: Lake) -> None:
    """Write the orders that can be recovered from the quarantine, leaving the quarantine unchanged."""
    recovered = repairs.recover_misdated_orders(
        lake.rejected_orders.read(), lake.curated_orders.read()
    )
    lake.recovered_orders.replace(recovered)


def upsert_order_states(lake: Lake, orders: DataFrame, run: Run) -> None:
    """Upsert a batch of Bronze orders into the table holding the latest record for each order."""
    lake.latest_orders.upsert(get_valid_deliveries(orders), run.id)


def reconcile_layers(lake: Lake) -> list[str]:
    """Store the control totals of the written tables, then log and return any mismatches."""
    totals = control_totals(
        bronze_orders=lake.bronze_orders.read(),
        rejected_orders=lake.rejected_orders.read(),
        curated_orders=lake.curated_orders.read(),
        fact_sales=lake.fact_sales.read(),
        daily_product_sales=lake.daily_product_sales.read(),
        category_sales=lake.category_sales.read(),
    )
    lake.control_totals.replace(totals)
    mismatches = find_control_total_mismatches(lake.control_totals.read())
    for mismatch in mismatches:
        logger.error("layers do not reconcile: %s", mismatch)
    return mismatches
