"""Queries for file arrival notifications, the request queue, landing files and Bronze ingestion."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, unix_date

from assaylake import schemas
from assaylake.functions.times import utc_date
from assaylake.operators.arrivals import route_arrivals
from assaylake.operators.executions import decode_messages
from assaylake.plans import ingestion, maintenance
from assaylake.plans.bronze import AUTO_DETECT_FILE_TYPE, load_bronze
from assaylake.queries.inputs import RUN_DATE, daily_run, create_empty_lake, read_input
from assaylake.reports import profiling, reconciliation

# Inclusive lower bounds on ingestion time for the second and third loads in `bronze_compaction`.
LATER_LOADS_FROM = (
    datetime(2026, 3, 21, tzinfo=UTC),
    datetime(2026, 4, 10, tzinfo=UTC),
)


def arrivals_to_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an ingest request for each order or product file notification, excluding other arrivals."""
    events = read_input(spark, data_dir, "arrival_events")
    return ingestion.route_notifications(
        create_empty_lake(spark), events, daily_run()
    ).drop("event_time")


def arrival_routing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity each arrival record was routed to, or the reason it was ignored."""
    events = read_input(spark, data_dir, "arrival_events")
    return route_arrivals(events).select(*schemas.ARRIVAL_OUTCOMES).distinct()


def queue_to_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register queued executions, deduplicated by file and run ID, and return the execution ledger."""
    lake = create_empty_lake(spark)
    ingestion.register_queued_executions(
        lake, read_input(spark, data_dir, "queue_batches")
    )
    return lake.admitted_executions.read()


def queue_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue messages that cannot start a run, with their rejection reasons."""
    lake = create_empty_lake(spark)
    ingestion.keep_dead_letters(
        lake, decode_messages(read_input(spark, data_dir, "queue_batches"))
    )
    return lake.dead_letters.read()


def raw_to_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order files into Bronze using the load dates in their paths, and return the table."""
    target = create_empty_lake(spark).bronze_orders
    load_bronze(
        read_input(spark, data_dir, "landing_files"),
        AUTO_DETECT_FILE_TYPE,
        "orders",
        target,
        daily_run(),
        "FROM_PATH",
    )
    return target.read()


def raw_to_bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all product files into Bronze with the day before the run as the load date, and return the table."""
    target = create_empty_lake(spark).bronze_products
    landing_files = read_input(spark, data_dir, "landing_files")
    load_bronze(
        landing_files,
        AUTO_DETECT_FILE_TYPE,
        "products",
        target,
        daily_run(),
        "STATIC",
        RUN_DATE - timedelta(days=1),
    )
    return target.read()


def raw_to_bronze_with_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order files into Bronze, preserving undeclared fields (including nested ones) as JSON."""
    target = create_empty_lake(spark).bronze_orders.with_columns(schemas.EXTRA_FIELDS)
    load_bronze(
        read_input(spark, data_dir, "landing_files"),
        AUTO_DETECT_FILE_TYPE,
        "orders",
        target,
        daily_run(),
        "FROM_PATH",
    )
    return target.read()


def arrivals_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files referenced by arrival events into Bronze and return each execution's result."""
    lake = create_empty_lake(spark)
    ingestion.register_notified_executions(
        lake, read_input(spark, data_dir, "arrival_events")
    )
    ingestion.load_pending_executions(
        lake, read_input(spark, data_dir, "landing_files")
    )
    return lake.finished_executions.read().drop(
        "execution_name", "file_type", "rows_without_id", "fault"
    )


def queue_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load queued files into Bronze and return each execution's result, or the reason it loaded no rows."""
    lake = create_empty_lake(spark)
    ingestion.register_queued_executions(
        lake, read_input(spark, data_dir, "landing_queue_batches")
    )
    ingestion.load_pending_executions(
        lake, read_input(spark, data_dir, "landing_files")
    )
    return lake.finished_executions.read().drop("fault")


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze after three loads (one file per day), two compactions and a replay of the first load."""
    lake = create_empty_lake(spark)
    orders = read_input(spark, data_dir, "bronze_orders")
    load_number_col = sum(
        (col("ingestion_timestamp") >= start).cast("int") for start in LATER_LOADS_FROM
    )
    ingestion_day = unix_date(utc_date("ingestion_timestamp"))

    def append_load(load_number: int) -> None:
        batch = orders.filter(load_number_col == load_number)
        if days := sorted(
            day for (day,) in batch.select(ingestion_day).distinct().collect()
        ):
            batch = batch.repartitionById(
                len(days), array_position(lit(days), ingestion_day).cast("int")
            )
        lake.bronze_orders.append(batch, f"load_{load_number}", rebalance=False)

    append_load(0)
    for load_number in (1, 2):
        append_load(load_number)
        maintenance.compact_layer(lake, lake.bronze_orders)
    append_load(0)
    return lake.bronze_orders.read()


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's layout and its counts of readable and malformed records."""
    return profiling.file_inventory(read_input(spark, data_dir, "landing_files"))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of each landing file."""
    return profiling.inferred_schemas(read_input(spark, data_dir, "landing_files"))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extra, missing and mistyped fields per order or product file, for follow-up with its producer."""
    return profiling.schema_drift(read_input(spark, data_dir, "landing_files"))


def landing_arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files and arrival notifications that do not match one-to-one."""
    return reconciliation.reconcile_files_with_arrivals(
        read_input(spark, data_dir, "landing_files"),
        read_input(spark, data_dir, "arrival_events"),
    )


def request_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile queued requests with the runs loaded into Bronze."""
    return reconciliation.reconcile_requests_with_loads(
        read_input(spark, data_dir, "queue_batches"),
        read_input(spark, data_dir, "bronze_orders"),
        read_input(spark, data_dir, "bronze_products"),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, blank and distinct counts for every column of both Bronze tables."""

    def profile_table(table_name: str) -> DataFrame:
        column_stats = profiling.profile_columns(
            read_input(spark, data_dir, table_name)
        )
        return column_stats.select(lit(table_name).alias("table_name"), "*")

    return profile_table("bronze_orders").unionByName(profile_table("bronze_products"))
