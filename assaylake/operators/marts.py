"""Build the Gold tables from curated orders."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, month, quarter, year

from assaylake import schemas
from assaylake.functions.measures import sales_measures
from assaylake.operators.ranking import keep_last
from assaylake.operators.rules import is_complete


def is_sale() -> Column:
    """Return whether a curated order has all fields required for aggregation, regardless of status."""
    return is_complete(
        ["order_id", "order_date", "quantity", "unit_price", "order_amount"]
    )


def filter_sales(curated_orders: DataFrame) -> DataFrame:
    """Return the curated orders that count as sales."""
    return curated_orders.filter(is_sale())


def _aggregate_sales(
    sales: DataFrame, grain: list[str], run_id: str, unique_ids: bool
) -> DataFrame:
    return (
        sales.groupBy(*grain)
        .agg(*sales_measures(unique_ids))
        .withColumn("pipeline_run_id", lit(run_id))
    )


def daily_product_sales(
    sales: DataFrame, run_id: str, unique_ids: bool = False
) -> DataFrame:
    """Aggregate orders, units and sales by date, product id, product name and category."""
    return _aggregate_sales(
        sales,
        ["order_date", "product_id", "product_name", "category"],
        run_id,
        unique_ids,
    )


def category_sales(
    sales: DataFrame, run_id: str, unique_ids: bool = False
) -> DataFrame:
    """Aggregate orders, units and sales by date and category, from order grain as distinct counts are non-additive."""
    return _aggregate_sales(sales, ["order_date", "category"], run_id, unique_ids)


def fact_sales(sales: DataFrame) -> DataFrame:
    """Build the star schema's fact table at order grain."""
    return sales.select(*schemas.FACT_SALES)


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the `year`, `month` and `quarter` of `order_date`."""
    order_date = col("order_date")
    return df.withColumns(
        {
            "year": year(order_date),
            "month": month(order_date),
            "quarter": quarter(order_date),
        }
    )


def dim_date(df: DataFrame) -> DataFrame:
    """Return each distinct `order_date` with its year, month and quarter."""
    return with_date_parts(df.select("order_date").distinct())


def build_dim_date(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Build `dim_date` from known dates, avoiding a table scan."""
    date_array = expr(f"array({', '.join(repr(str(day)) for day in dates)})").cast(
        "array<date>"
    )
    return with_date_parts(
        spark.range(1, numPartitions=1).select(explode(date_array).alias("order_date"))
    )


def last_product_orders(sales: DataFrame) -> DataFrame:
    """Return each product's most recently loaded order, with the product attributes on that order."""
    order_by = ["load_date", "order_timestamp", "order_id"]
    return keep_last(
        sales.select(*schemas.LAST_PRODUCT_ORDERS), ["product_id"], order_by
    )


def product_variants(df: DataFrame) -> DataFrame:
    """Return the distinct combinations of product id, name, category and brand."""
    return df.select(*schemas.PRODUCT_FIELDS).distinct()
