"""Reconciliation checks between adjacent pipeline stages. Each side is aggregated before joining."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from assaylake import schemas
from assaylake.functions.measures import round_money
from assaylake.functions.paths import object_path
from assaylake.functions.times import seconds_between
from assaylake.operators.arrivals import ingest_requests, route_arrivals
from assaylake.operators.executions import decode_messages
from assaylake.operators.lineage import filter_loadable_files
from assaylake.operators.rules import filter_accepted
from assaylake.sources.tables import Table, create_single_row_df, read_layer

_AMOUNT_TOLERANCE = 0.005


def reconcile_files_with_arrivals(landed: DataFrame, events: DataFrame) -> DataFrame:
    """Find loadable files with zero or multiple arrival events, and events with no matching file."""
    files = filter_loadable_files(landed).select(
        object_path(col("bucket"), col("object_key")).alias("source_file_path"),
        lit(True).alias("has_landed"),
    )
    arrivals = ingest_requests(route_arrivals(events)).select(
        "source_file_path", "event_id", "event_time"
    )
    per_path = (
        files.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("source_file_path")
        .agg(
            F.max("has_landed").alias("has_landed"),
            count_distinct("event_id").alias("events"),
            F.min("event_time").alias("first_event_time"),
        )
    )
    problem = (
        when(col("events") == 0, "NOT_ANNOUNCED")
        .when(isnull("has_landed"), "FILE_MISSING")
        .when(col("events") > 1, "ANNOUNCED_AGAIN")
    )
    return per_path.filter(problem.isNotNull()).select(
        "source_file_path", problem.alias("problem"), "events", "first_event_time"
    )


def reconcile_requests_with_loads(
    batches: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare queued requests with Bronze row counts per run ID and compute the request-to-load delay."""

    def tag_rows(df: DataFrame, count_name: str, timestamp_column: str) -> DataFrame:
        return df.select(
            "pipeline_run_id",
            lit(count_name).alias("counted_as"),
            col(timestamp_column).alias("at"),
        )

    is_request = col("counted_as") == "deliveries"
    count_columns = ("deliveries", "order_rows", "product_rows")
    runs = (
        tag_rows(filter_accepted(decode_messages(batches)), "deliveries", "received_at")
        .unionByName(tag_rows(orders, "order_rows", "ingestion_timestamp"))
        .unionByName(tag_rows(products, "product_rows", "ingestion_timestamp"))
        .groupBy("pipeline_run_id")
        .agg(
            *(
                count_if(col("counted_as") == name).alias(name)
                for name in count_columns
            ),
            F.min(when(is_request, col("at"))).alias("requested_at"),
            F.min(when(~is_request, col("at"))).alias("loaded_at"),
        )
    )
    status = (
        when(isnull("loaded_at"), "NOT_LOADED")
        .when(isnull("requested_at"), "NOT_REQUESTED")
        .otherwise("LOADED")
    )
    delay = seconds_between("requested_at", "loaded_at")
    return runs.select(
        "pipeline_run_id",
        status.alias("status"),
        *count_columns,
        delay.alias("delay_seconds"),
    )


def reconcile_audits_with_silver(
    audits: DataFrame, curated_orders: DataFrame
) -> DataFrame:
    """Find runs that have no audit or whose curated row count differs from the audited valid order count."""
    stored_counts = curated_orders.groupBy("pipeline_run_id").agg(
        count("*").alias("stored_rows"),
        count_distinct("order_id").alias("stored_orders"),
    )
    runs = (
        audits.select(
            "pipeline_run_id", col("valid_orders_count").alias("audited_rows")
        )
        .join(stored_counts, "pipeline_run_id", "full")
        .fillna(0, ["stored_rows", "stored_orders"])
    )
    audited_rows = col("audited_rows")
    stored_rows = col("stored_rows")
    problem = (
        when(audited_rows.isNull(), "NO_AUDIT")
        .when((stored_rows == 0) & (audited_rows > 0), "NOTHING_WRITTEN")
        .when(stored_rows < audited_rows, "ROWS_MISSING")
        .when(stored_rows > audited_rows, "ROWS_EXTRA")
    )
    return runs.filter(problem.isNotNull()).select(
        "pipeline_run_id",
        problem.alias("problem"),
        audited_rows,
        stored_rows,
        "stored_orders",
    )


def control_totals(
    *,
    bronze_orders: DataFrame,
    rejected_orders: DataFrame,
    curated_orders: DataFrame,
    fact_sales: DataFrame,
    daily_product_sales: DataFrame,
    category_sales: DataFrame,
) -> DataFrame:
    """Return the row count of each dataset, plus total quantity and sales for Gold datasets."""

    def sum_measures(quantity_column: str, amount_column: str) -> list[Column]:
        return [
            coalesce(F.sum(quantity_column), lit(0)),
            round_money(coalesce(F.sum(amount_column), lit(0.0))),
        ]

    null_measures = [lit(None).cast("bigint"), lit(None).cast("double")]
    datasets = {
        "bronze_orders": (bronze_orders, null_measures),
        "rejected_orders": (rejected_orders, null_measures),
        "curated_orders": (curated_orders, null_measures),
        "fact_sales": (fact_sales, sum_measures("quantity", "order_amount")),
        "daily_product_sales": (
            daily_product_sales,
            sum_measures("total_quantity", "total_sales"),
        ),
        "category_sales": (
            category_sales,
            sum_measures("total_quantity", "total_sales"),
        ),
    }
    totals = (
        df.agg(lit(name), count("*"), *measures)
        for name, (df, measures) in datasets.items()
    )
    return reduce(DataFrame.union, totals).toDF(*schemas.CONTROL_TOTALS)


def find_control_total_mismatches(totals: DataFrame) -> list[str]:
    """Return a message for each mismatch among the six control totals, or an empty list if they reconcile."""
    totals_by_dataset = {row.dataset: row for row in totals.collect()}
    mismatches = []
    bronze_count = totals_by_dataset["bronze_orders"].row_count
    silver_count = (
        totals_by_dataset["rejected_orders"].row_count
        + totals_by_dataset["curated_orders"].row_count
    )
    if bronze_count != silver_count:
        mismatches.append(
            f"bronze_orders has {bronze_count} rows, but {silver_count} are curated or rejected"
        )
    fact = totals_by_dataset["fact_sales"]
    for mart in (
        totals_by_dataset["daily_product_sales"],
        totals_by_dataset["category_sales"],
    ):
        if mart.total_quantity != fact.total_quantity:
            mismatches.append(
                f"{mart.dataset} has {mart.total_quantity} units, but fact_sales has {fact.total_quantity}"
            )
        rounding_tolerance = _AMOUNT_TOLERANCE * (mart.row_count + 2)
        both_nan = math.isnan(mart.total_sales) and math.isnan(fact.total_sales)
        if not (
            both_nan
            or math.isclose(
                mart.total_sales, fact.total_sales, abs_tol=rounding_tolerance
            )
        ):
            mismatches.append(
                f"{mart.dataset} has sales of {mart.total_sales}, but fact_sales has {fact.total_sales}"
            )
    return mismatches


def reconcile_catalog_with_files(
    spark: SparkSession, database: str, tables: Mapping[str, Table]
) -> DataFrame:
    """Return each table's row counts by catalog name and by path, plus units sold, using plain Spark reads."""

    def build_count_rows(name: str, table: Table) -> DataFrame:
        is_sales = table.partition_by == "order_date"
        units = (
            col("quantity" if "quantity" in table.schema else "total_quantity")
            if is_sales
            else lit(None)
        )
        catalog_rows = spark.table(f"{database}.{name}").select(lit(1), lit(0), units)
        file_rows = read_layer(spark, table.path, table.schema).select(
            lit(0), lit(1), lit(None)
        )
        zero_row = {
            "catalog_rows": 0,
            "file_rows": 0,
            "total_quantity": 0 if is_sales else None,
        }
        df = (
            create_single_row_df(spark, dict.fromkeys(zero_row, "bigint"), zero_row)
            .union(catalog_rows)
            .union(file_rows)
        )
        return df.withColumn("table_name", lit(name))

    sums = (
        F.sum(name).alias(name)
        for name in ("catalog_rows", "file_rows", "total_quantity")
    )
    return (
        reduce(DataFrame.union, (build_count_rows(*table) for table in tables.items()))
        .groupBy("table_name")
        .agg(*sums)
    )
