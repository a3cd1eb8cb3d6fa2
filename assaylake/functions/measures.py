"""Business measures shared by all marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    count_distinct,
    lit,
    try_divide,
)


def round_money(amount: Column) -> Column:
    """Round an amount half up to cents. Round sums only once, after aggregation."""
    return F.round(amount, 2)


def total_orders() -> Column:
    """Count the distinct orders in a group."""
    return count_distinct("order_id").alias("total_orders")


def total_sales() -> Column:
    """Sum the order amounts in a group and round to cents."""
    return round_money(F.sum("order_amount")).alias("total_sales")


def sales_measures(unique_ids: bool = False) -> list[Column]:
    """Return the aggregates for distinct order count, total quantity and total sales.

    For a distinct count, Spark first shuffles by group and order ID, so a skewed group is spread across tasks and only
    partial aggregates reach a single task. Set `unique_ids` to skip that shuffle if order IDs are unique and non-null.
    """
    order_count = count("*").alias("total_orders") if unique_ids else total_orders()
    return [order_count, F.sum("quantity").alias("total_quantity"), total_sales()]


def dq_score(valid_count: Column, total_count: Column) -> Column:
    """Return the percentage of valid rows, rounded half to even to two decimals, or 0 if there are no rows.

    Uses decimal division because doubles cannot distinguish an exact rounding tie from a nearby value.
    """
    percentage = try_divide(
        valid_count.cast("decimal(16,0)") * 100, total_count.cast("decimal(16,0)")
    )
    return coalesce(bround(percentage, 2).cast("double"), lit(0.0))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def is_finite_positive(number: Column) -> Column:
    """Check that a number is finite and greater than zero."""
    return (number > 0) & (number < float("inf"))
