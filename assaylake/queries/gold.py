"""Queries that publish and refresh Gold, standalone or as the last stage of the full pipeline."""

import dataclasses
import uuid
from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from assaylake import schemas
from assaylake.functions.measures import sales_measures
from assaylake.operators import marts, scd
from assaylake.operators.audit import dq_alerts
from assaylake.operators.orders import (
    curate_orders,
    plan_enrichment_grid,
    validate_orders,
)
from assaylake.operators.products import daily_product_states, product_master
from assaylake.plans import chain, gold, maintenance, quality, rollback
from assaylake.plans.run import run_concurrently
from assaylake.queries.inputs import (
    RUN_DATE,
    daily_run,
    create_empty_lake,
    create_lake_from_inputs,
    read_input,
    read_sales,
)
from assaylake.reports.reconciliation import reconcile_catalog_with_files
from assaylake.sources import catalog
from assaylake.workspace import materialize

# First load dates of the late-arriving order batch and of the second fact table batch.
LATE_BATCH_FROM = date(2026, 2, 26)
SECOND_DELIVERY_FROM = date(2026, 2, 1)


def _loaded_on_or_after(start_date: date) -> Column:
    return isnotnull("load_date") & (col("load_date") >= start_date)


def _generate_database_name() -> str:
    return f"gold_{uuid.uuid4().hex}"


def clean_daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily product sales directly from Bronze, previewing Gold without writing any table."""
    run = daily_run()
    orders = read_input(spark, data_dir, "bronze_orders")
    master = product_master(read_input(spark, data_dir, "bronze_products"))
    curated = curate_orders(
        validate_orders(orders), master, run.id, plan_enrichment_grid(orders, master)
    )
    return marts.daily_product_sales(
        marts.filter_sales(curated), run.id, unique_ids=True
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five Gold tables as files and in the catalog, and return daily product sales."""
    lake = create_lake_from_inputs(
        spark,
        data_dir,
        "silver_orders",
        "dim_product",
        database=_generate_database_name(),
    )
    gold.publish_gold(lake, daily_run())
    return lake.daily_product_sales.read()


def gold_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return order, unit and sales totals per day and category."""
    mart = create_empty_lake(spark).category_sales
    mart.replace_partitions(
        marts.category_sales(read_sales(spark, data_dir), daily_run().id)
    )
    return mart.read()


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sales fact table."""
    mart = create_empty_lake(spark).fact_sales
    mart.replace_partitions(marts.fact_sales(read_sales(spark, data_dir)))
    return mart.read()


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the date dimension, covering the days with sales."""
    dimension = create_empty_lake(spark).dim_date
    dimension.replace(marts.dim_date(read_sales(spark, data_dir)))
    return dimension.read()


def gold_dim_product_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product dimension after its initial load into an empty lake."""
    lake = create_empty_lake(spark)
    gold.merge_ordered_products(lake, read_sales(spark, data_dir), RUN_DATE)
    return lake.dim_product.read()


def gold_dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ordered products into the existing SCD Type 2 product dimension and return it."""
    lake = create_lake_from_inputs(spark, data_dir, "dim_product")
    gold.merge_ordered_products(lake, read_sales(spark, data_dir), RUN_DATE)
    return lake.dim_product.read()


def gold_late_order_refresh(
    spark: SparkSession, data_dir: str, late_from: date = LATE_BATCH_FROM
) -> DataFrame:
    """Return daily product sales after one run publishes the earlier loads and another refreshes for late orders."""
    lake = create_lake_from_inputs(spark, data_dir, "silver_orders")
    sales = marts.filter_sales(lake.curated_orders.read())
    is_late = _loaded_on_or_after(late_from)
    lake.daily_product_sales.replace_partitions(
        marts.daily_product_sales(sales.filter(~is_late), daily_run(1).id)
    )
    gold.refresh_product_sales(lake, daily_run(2), sales.filter(is_late))
    return lake.daily_product_sales.read()


def gold_backfill_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, backfill unknown products, refresh the stale dates and return category sales."""
    lake = create_lake_from_inputs(spark, data_dir, "silver_orders", "bronze_products")
    gold.publish_gold(lake, daily_run(1))
    maintenance.backfill_unknown_products(lake, daily_run(2))
    maintenance.refresh_stale_dates(lake, daily_run(2))
    return lake.category_sales.read()


def catalog_fact_append(
    spark: SparkSession, data_dir: str, second_from: date = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Load the sales facts into a catalog table in two batches and return its daily control totals."""
    database = _generate_database_name()
    catalog.create_database(spark, database, create_empty_lake(spark).gold)
    table = f"{database}.fact_sales"
    sales = read_sales(spark, data_dir)
    is_second_batch = _loaded_on_or_after(second_from)
    for batch_df in (sales.filter(~is_second_batch), sales.filter(is_second_batch)):
        catalog.create_or_append(marts.fact_sales(batch_df), table)
    return (
        spark.table(table)
        .groupBy("order_date")
        .agg(count("*").alias("row_count"), *sales_measures())
    )


def dim_product_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension from all Bronze product records and return it."""
    lake = create_empty_lake(spark)
    gold.rebuild_product_dimension(
        lake, daily_product_states(read_input(spark, data_dir, "bronze_products"))
    )
    return lake.dim_product.read()


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for ordered products that differ from the dimension's current rows."""
    history = read_input(spark, data_dir, "dim_product")
    incoming = marts.product_variants(read_sales(spark, data_dir))
    return scd.detect_changes(
        history, incoming, "product_id", list(schemas.PRODUCT_ATTRIBUTES)
    )


def dim_product_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose SCD history fails integrity checks, with a count per violation type."""
    return scd.find_history_violations(
        read_input(spark, data_dir, "dim_product"), "product_id"
    )


def arrivals_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process arrival events and raw files through all layers of an empty lake, and return daily product sales."""
    lake = create_empty_lake(spark)
    events = read_input(spark, data_dir, "arrival_events")
    landing_files = read_input(spark, data_dir, "landing_files")
    chain.run_all_layers(lake, events, landing_files, daily_run())
    return lake.daily_product_sales.read()


def incremental_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from Bronze, incrementally load the landed order files and return category sales."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_orders", "bronze_products")
    chain.rebuild_from_bronze(lake, daily_run(1))
    chain.carry_new_orders(
        lake, read_input(spark, data_dir, "landing_files"), daily_run(2)
    )
    return lake.category_sales.read()


def lake_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what an external reader sees in each published table after an initial load, a refresh and a rebuild."""
    database = _generate_database_name()
    lake = create_lake_from_inputs(spark, data_dir, database=database)
    seed_tables = ("bronze_orders", "bronze_products", "dim_product")
    run_concurrently(
        spark,
        *(
            partial(lake.published[name].copy_in, read_input(spark, data_dir, name))
            for name in seed_tables
        ),
    )
    rebuild = partial(chain.rebuild_from_bronze, lake)
    refresh = partial(
        chain.carry_new_orders, lake, read_input(spark, data_dir, "landing_files")
    )
    snapshots = []
    for run_number, job in enumerate((rebuild, refresh, rebuild), 1):
        run = dataclasses.replace(
            daily_run(run_number), started_at=datetime.combine(RUN_DATE, time(), UTC)
        )
        job(run)
        counts = reconcile_catalog_with_files(spark, database, lake.published)
        snapshots.append(
            materialize(counts.select(lit(run.id).alias("pipeline_run_id"), "*"))
        )
    return reduce(DataFrame.union, snapshots)


def ingest_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, roll back the ingest runs that raised a data quality alert and return category sales."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_orders", "bronze_products")
    chain.rebuild_from_bronze(lake, daily_run(1))
    rollback.withdraw_runs(
        lake, dq_alerts(quality.compute_ingest_run_audits(lake)), daily_run(2)
    )
    return lake.category_sales.read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's control totals after a full rebuild; mismatches are logged as errors."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_orders", "bronze_products")
    chain.rebuild_from_bronze(lake, daily_run())
    maintenance.reconcile_layers(lake)
    return lake.control_totals.read()
