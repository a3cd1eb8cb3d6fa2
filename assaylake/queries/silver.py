"""Silver-layer queries for curating and repairing orders and products."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from assaylake.operators import products
from assaylake.operators.order_states import to_order_states
from assaylake.operators.orders import quarantine_orders, validate_orders
from assaylake.plans import maintenance
from assaylake.plans.run import Run
from assaylake.plans.silver import extend_silver, rebuild_silver
from assaylake.queries.inputs import (
    daily_run,
    create_empty_lake,
    create_lake_from_inputs,
    read_input,
)

# Cutoff for queries that split Bronze into two loads. Orders ingested at or after it go in the second load.
SECOND_LOAD_FROM = datetime(2026, 4, 10, tzinfo=UTC)


def _split_into_two_loads(
    orders: DataFrame, second_from: datetime
) -> list[tuple[Run, DataFrame]]:
    is_second_load = col("ingestion_timestamp") >= second_from
    return [
        (daily_run(1), orders.filter(~is_second_load)),
        (daily_run(2), orders.filter(is_second_load)),
    ]


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated orders after a full Silver rebuild, which also writes the quarantines, audit and alert."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_orders", "bronze_products")
    rebuild_silver(lake, daily_run())
    return lake.curated_orders.read()


def silver_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined orders, each with its JSON record and first failed validation rule."""
    quarantine = create_empty_lake(spark).rejected_orders
    quarantine.replace(
        quarantine_orders(
            validate_orders(read_input(spark, data_dir, "bronze_orders")),
            daily_run().id,
        )
    )
    return quarantine.read()


def silver_rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined products, each with its JSON record and first missing field."""
    quarantine = create_empty_lake(spark).rejected_products
    quarantine.replace(
        products.quarantine_products(
            read_input(spark, data_dir, "bronze_products"), daily_run().id
        )
    )
    return quarantine.read()


def silver_incremental_load(
    spark: SparkSession, data_dir: str, second_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Count Silver rows per run, load date and outcome after two incremental loads from Bronze."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_products")
    for run, orders in _split_into_two_loads(
        read_input(spark, data_dir, "bronze_orders"), second_from
    ):
        extend_silver(lake, run, orders)
    all_orders = lake.curated_orders.read().unionByName(
        lake.rejected_orders.read(), allowMissingColumns=True
    )
    outcome = coalesce("rejection_reason", lit("CURATED")).alias("outcome")
    return all_orders.groupBy("pipeline_run_id", "load_date", outcome).agg(
        count("*").alias("row_count")
    )


def silver_repeat_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated orders after removing duplicates appended by reruns."""
    lake = create_lake_from_inputs(spark, data_dir, "silver_orders")
    maintenance.remove_duplicate_orders(lake)
    return lake.curated_orders.read()


def silver_unknown_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated orders after backfilling late-arriving products."""
    lake = create_lake_from_inputs(spark, data_dir, "silver_orders", "bronze_products")
    maintenance.backfill_unknown_products(lake, daily_run())
    return lake.curated_orders.read()


def order_latest_state_upsert(
    spark: SparkSession, data_dir: str, second_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Return the latest state of each order after upserting Bronze orders in two loads."""
    lake = create_empty_lake(spark)
    for run, orders in _split_into_two_loads(
        read_input(spark, data_dir, "bronze_orders"), second_from
    ):
        maintenance.upsert_order_states(lake, orders, run)
    return to_order_states(lake.latest_orders.read())


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and return quarantined orders that were rejected only for their date format."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_orders")
    rebuild_silver(lake, daily_run())
    maintenance.replay_quarantine(lake)
    return lake.recovered_orders.read()


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product master with a variant count per product. Later variants do not update the master."""
    return products.master_with_variants(read_input(spark, data_dir, "bronze_products"))


def product_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that refer to the same product."""
    return products.find_duplicate_groups(
        read_input(spark, data_dir, "bronze_products")
    )
