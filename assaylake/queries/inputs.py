"""Input tables and pipeline run helpers shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assaylake import schemas
from assaylake.operators.audit import latest_audits, parse_audit_documents
from assaylake.operators.marts import filter_sales
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run
from assaylake.sources.tables import read_layer
from assaylake.workspace import new_scratch_path

INPUT_TABLES = {
    "landing_files": schemas.LANDING_FILES,
    "arrival_events": schemas.ARRIVAL_EVENTS,
    "queue_batches": schemas.QUEUE_BATCHES,
    "landing_queue_batches": schemas.QUEUE_BATCHES,
    "bronze_orders": schemas.BRONZE_ORDERS,
    "bronze_products": schemas.BRONZE_PRODUCTS,
    "silver_orders": schemas.CURATED_ORDERS,
    "dim_product": schemas.DIM_PRODUCT,
    "audit_documents": schemas.STORED_OBJECTS,
    "report_requests": schemas.REPORT_REQUESTS,
    "analysis_responses": schemas.ANALYSIS_RESPONSES,
}

# Business date for all queries, fixed to keep results reproducible.
RUN_DATE = date(2026, 5, 14)

_LAKE_TABLE_NAMES = {"silver_orders": "curated_orders"}


def daily_run(run_number: int = 1) -> Run:
    """Return the run with the given sequence number on `RUN_DATE`."""
    return Run(f"run_{RUN_DATE:%Y%m%d}_{run_number:02d}", RUN_DATE)


def _input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from `INPUT_TABLES`."""
    return read_layer(
        spark, _input_path(data_dir, table_name), INPUT_TABLES[table_name]
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated orders that qualify as sales."""
    return filter_sales(read_input(spark, data_dir, "silver_orders"))


def read_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid audit for each run."""
    return latest_audits(
        parse_audit_documents(read_input(spark, data_dir, "audit_documents"))
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_lake_from_inputs(
    spark: SparkSession, data_dir: str, *table_names: str, database: str | None = None
) -> Lake:
    """Create a lake in the shared scratch directory, seeded with the given input tables."""
    input_paths = {
        _LAKE_TABLE_NAMES.get(name, name): _input_path(data_dir, name)
        for name in table_names
    }
    return Lake(
        spark, new_scratch_path(spark, "lake"), existing=input_paths, database=database
    )
