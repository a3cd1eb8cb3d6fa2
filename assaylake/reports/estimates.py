"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from assaylake.functions.measures import is_finite
from assaylake.functions.text import is_blank
from assaylake.functions.times import month_start

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_GROUPS = 512


def daily_reach_sketches(sales: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of customer IDs per day and category."""
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    return sales.groupBy("order_date", "category").agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category at the `DAY`, `MONTH` and `ALL` grains from daily sketches."""
    starts = {
        "DAY": col("order_date"),
        "MONTH": month_start("order_date"),
        "ALL": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def amount_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return order amount min, max and quantiles per month and category, with rank error up to 1/`accuracy`."""
    quantiles = percentile_approx("order_amount", list(_QUANTILES.values()), accuracy)
    return (
        sales.filter(is_finite(col("order_amount")))
        .groupBy(month_start("order_date").alias("order_month"), "category")
        .agg(
            count("*").alias("row_count"),
            F.min("order_amount").alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("order_amount").alias("max_amount"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find non-blank strings with a relative frequency above `support`, returning none below `support / 2`.

    Each task builds a frequent-items sketch per column, so the long tail is never shuffled. The
    sketches are sized for an error below `support / 4` and merged in two stages so that no
    single task receives them all.
    """
    # At most 2 / support values can have a frequency of support / 2 or more, so no candidate is missed.
    max_items_tracked = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    partial_sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("total_rows"),
        *(
            call_function(
                "approx_top_k_accumulate", name, lit(max_items_tracked)
            ).alias(name)
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", name, lit(max_items_tracked)
        )
        return call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias(
            name
        )

    # Group by a constant so that empty input yields no groups; Spark cannot merge zero sketches.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(F.sum("total_rows").alias("total_rows"), *map(estimate_top_k, columns))
        .unpivot("total_rows", list(columns), "column_name", "candidates")
        .select(
            "column_name",
            inline("candidates").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            ~is_blank("key_value")
            & (col("estimated_rows") > 0.75 * support * col("total_rows"))
        )
    )
