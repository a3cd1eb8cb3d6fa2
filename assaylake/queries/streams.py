"""Queries that replay the full input through each streaming job in batches, restarting it between batches."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from assaylake import schemas
from assaylake.functions.paths import extract_entity, extract_load_date
from assaylake.queries.inputs import (
    RUN_DATE,
    create_empty_lake,
    create_lake_from_inputs,
    read_input,
)
from assaylake.streaming import ingestion, layers, monitoring
from assaylake.streaming.replay import FileFeed, RowFeed, replay


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ingest requests stored from a stream of arrival events."""
    lake = create_empty_lake(spark)
    events = RowFeed(read_input(spark, data_dir, "arrival_events"), "event_time")
    replay(partial(ingestion.stream_requests, lake), events)
    return lake.ingest_requests.read()


def stream_execution_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of executions and message deliveries after streaming the request queue."""
    lake = create_empty_lake(spark)
    queue = RowFeed(read_input(spark, data_dir, "queue_batches"), "received_at")
    replay(partial(ingestion.stream_ledger, lake), queue)
    return lake.execution_deliveries.read().drop(*schemas.MESSAGE_POSITION)


def stream_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per entity and file name after streaming files from a watched directory."""
    lake = create_empty_lake(spark)
    files = FileFeed(read_input(spark, data_dir, "landing_files"), "modified_at")
    replay(
        partial(
            ingestion.stream_to_bronze,
            lake,
            load_date_mode="STATIC",
            static_load_date=RUN_DATE,
        ),
        files,
    )

    def count_rows_per_file(entity: str, key_column: str) -> DataFrame:
        return (
            lake.bronze_tables[entity]
            .read()
            .groupBy(lit(entity).alias("entity_type"), "source_file_name", "load_date")
            .agg(
                count("*").alias("row_count"),
                count_if(isnull(key_column)).alias("rows_without_id"),
            )
        )

    return count_rows_per_file("orders", "order_id").unionByName(
        count_rows_per_file("products", "product_id")
    )


def stream_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category sales after streaming each batch of files from a watched directory through all layers.

    Product files arrive first, followed by order files by load date, so the result matches a full rebuild.
    """
    lake = create_empty_lake(spark)
    object_key = col("object_key")
    replay_date = when(
        extract_entity(object_key) == "orders", extract_load_date(object_key)
    )
    files = FileFeed(
        read_input(spark, data_dir, "landing_files").withColumn("due", replay_date),
        "due",
    )
    replay(
        partial(ingestion.stream_through_lake, lake, load_date_mode="FROM_PATH"), files
    )
    return lake.category_sales.read().drop("pipeline_run_id")


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated orders after streaming Bronze into Silver in load date order."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_products")
    orders = RowFeed(read_input(spark, data_dir, "bronze_orders"), "load_date")
    replay(partial(layers.stream_to_silver, lake), orders)
    return lake.curated_orders.read()


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category sales aggregated from a stream of curated orders."""
    lake = create_empty_lake(spark)
    curated_orders = RowFeed(read_input(spark, data_dir, "silver_orders"), "load_date")
    replay(partial(layers.stream_category_mart, lake), curated_orders)
    return lake.category_sales.read().drop("pipeline_run_id")


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each product, upserted from a stream of Bronze products."""
    lake = create_empty_lake(spark)
    products = RowFeed(
        read_input(spark, data_dir, "bronze_products"), "ingestion_timestamp"
    )
    replay(partial(layers.stream_latest_products, lake), products)
    return lake.latest_products.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly data quality scores computed from a stream of Bronze orders."""
    lake = create_empty_lake(spark)
    orders = RowFeed(
        read_input(spark, data_dir, "bronze_orders"), "ingestion_timestamp"
    )
    replay(partial(monitoring.stream_hourly_quality, lake), orders)
    return lake.quality_windows.read()


def stream_report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and latency of each report request from the request and response streams."""
    lake = create_empty_lake(spark)
    requests = RowFeed(read_input(spark, data_dir, "report_requests"), "requested_at")
    responses = RowFeed(
        read_input(spark, data_dir, "analysis_responses"), "responded_at"
    )
    replay(partial(monitoring.stream_request_outcomes, lake), requests, responses)
    # Both streams have ended, so treat any pending request as timed out.
    return monitoring.get_current_outcomes(
        lake, now=datetime.max.replace(tzinfo=UTC)
    ).drop("requested_at")
