"""Helpers for simulating a large orders table and measuring a job's shuffle volume."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from assaylake import schemas
from assaylake.session import clone_session
from tests.frames import order, product
from tests.test_plans import get_shuffle_write_bytes

NUM_ORDERS = 40_000


def small_tasks() -> AbstractContextManager:
    """Return a context manager that patches `ROWS_PER_TASK` to a tenth of `NUM_ORDERS`."""
    return patch("assaylake.operators.layout.ROWS_PER_TASK", NUM_ORDERS // 10)


def session_without_broadcasts(
    spark: SparkSession, partitions: int = 4
) -> SparkSession:
    """Clone the session with automatic broadcast joins disabled."""
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return clone_session(
        spark,
        dict.fromkeys(threshold_keys, -1)
        | {"spark.sql.shuffle.partitions": partitions},
    )


def _generate_rows(
    spark: SparkSession, count: int, defaults: dict, **expressions: str
) -> DataFrame:
    columns = {
        name: expr(expressions[name]) if name in expressions else lit(defaults[name])
        for name in defaults
    }
    return spark.range(count, numPartitions=4).withColumns(columns)


def generate_bronze_orders(spark: SparkSession) -> DataFrame:
    """Generate eight days of Bronze orders with duplicate and null ids, late and invalid rows, and product skew."""
    load_date_expr = "date_add(DATE '2026-03-10', int(id DIV 5000))"
    return _generate_rows(
        spark,
        NUM_ORDERS,
        order(""),
        order_id="CASE WHEN id % 997 = 0 THEN NULL WHEN id % 53 = 0 THEN string(id DIV 2) ELSE string(id) END",
        customer_id="sha2(string(id), 512)",
        product_id="if(id % 3 = 0, '0', string(id % 120))",
        order_date=f"concat(date_sub({load_date_expr}, if(id % 50 = 0, int(id % 7), 0)), ' 10:00:00')",
        quantity="id % 101",
        pipeline_run_id="concat('load_', id DIV 2000)",
        load_date=f"if(id % 499 = 0, NULL, {load_date_expr})",
    ).select(*schemas.BRONZE_ORDERS)


def generate_bronze_products(spark: SparkSession) -> DataFrame:
    """Generate Bronze products that match most of the generated orders."""
    expressions = {"product_id": "string(id)", "category": "string(id % 5)"}
    return _generate_rows(spark, 100, product(""), **expressions).select(
        *schemas.BRONZE_PRODUCTS
    )


def measure_shuffle_ratio(spark: SparkSession, job: Callable[[], object]) -> float:
    """Return the job's shuffle write bytes relative to one full shuffle of the orders table."""
    bytes_before_baseline = get_shuffle_write_bytes(spark)
    generate_bronze_orders(spark).repartition("load_date").write.format("noop").mode(
        "append"
    ).save()
    bytes_after_baseline = get_shuffle_write_bytes(spark)
    job()
    return (get_shuffle_write_bytes(spark) - bytes_after_baseline) / (
        bytes_after_baseline - bytes_before_baseline
    )
