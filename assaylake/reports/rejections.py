"""Reports on why Bronze orders are rejected or reach Silver without a matching product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from assaylake import schemas
from assaylake.functions.text import trim_and_lower, is_blank, null_if_blank
from assaylake.operators.joins import skew_aware_join
from assaylake.operators.orders import check_order_fields
from assaylake.operators.products import valid_products, validate_products
from assaylake.operators.ranking import total_order
from assaylake.operators.repairs import find_duplicate_orders
from assaylake.operators.rules import ARRIVAL_ORDER, Rule, filter_rejected


def rejections_by_load_date(validated_orders: DataFrame) -> DataFrame:
    """Count rejected orders per load date and reason, with their share of that date's orders."""
    outcome_counts = validated_orders.groupBy("load_date", "rejection_reason").agg(
        count("*").alias("rejected_rows")
    )
    share = col("rejected_rows") / F.sum("rejected_rows").over(
        Window.partitionBy("load_date")
    )
    return filter_rejected(outcome_counts.withColumn("share_of_rows", share))


def rule_failures(validated_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and fail only that rule."""
    failure_flags = validated_df.select(
        "rejection_reason",
        *(when(rule.broken, 1).otherwise(0).alias(rule.reason) for rule in rules)
    ).withColumn("faults", sum(col(rule.reason) for rule in rules))
    rule_counts = (
        struct(
            lit(reason).alias("rule"),
            lit(rule_number).alias("rule_number"),
            count_if(col(reason) == 1).alias("failing_rows"),
            count_if(col("rejection_reason") == reason).alias("first_rows"),
            count_if((col(reason) == 1) & (col("faults") == 1)).alias("only_rows"),
        )
        for rule_number, (reason, _) in enumerate(rules, start=1)
    )
    return failure_flags.agg(array(*rule_counts).alias("tallies")).select(
        inline("tallies")
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Report duplicate order IDs. A `variants` count above 1 means that the duplicates have conflicting values."""
    payload = struct(*(name for name in schemas.ORDER_FIELDS if name != "order_id"))
    # Each distinct count adds a copy of its input to the shuffle, so filter to duplicate IDs first.
    duplicates = find_duplicate_orders(orders.filter(~is_blank("order_id")))
    return duplicates.groupBy("order_id").agg(
        count("*").alias("row_count"),
        count_distinct("source_file_name").alias("file_count"),
        count_distinct("pipeline_run_id").alias("run_count"),
        count_distinct(payload).alias("variants"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def orders_with_rejected_corrections(orders: DataFrame) -> DataFrame:
    """Find orders whose first record is invalid and whose later valid records are rejected as duplicates."""
    record = col("delivery")
    reason = col("rejection_reason")
    arrival_sort_key = struct(*total_order(orders, ["order_id"], ARRIVAL_ORDER))
    per_order = (
        check_order_fields(
            orders.filter(~is_blank("order_id")).withColumn(
                "delivery", arrival_sort_key
            )
        )
        .groupBy("order_id")
        .agg(
            F.min(when(reason.isNotNull(), struct(record, reason))).alias("faulty"),
            F.min(when(reason.isNull(), record)).alias("sound"),
        )
    )
    return per_order.filter(col("faulty.delivery") < col("sound")).select(
        "order_id",
        col("faulty.rejection_reason").alias("first_reason"),
        col("faulty.delivery.source_file_name").alias("first_file"),
        col("sound.source_file_name").alias("good_file"),
        (col("sound.quantity") * col("sound.unit_price")).alias("order_amount"),
    )


def products_without_master(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Find product IDs in orders that match no valid product, with the likely cause and affected order counts."""
    valid_ids = valid_products(products).select("product_id").distinct()
    order_keys = orders.filter(~is_blank("product_id")).select(
        "product_id", null_if_blank("order_id").alias("order_id")
    )
    unmatched = (
        skew_aware_join(order_keys, valid_ids, ["product_id"], "left_anti")
        .groupBy("product_id")
        .agg(
            count("*").alias("order_rows"),
            count_distinct("order_id").alias("order_ids"),
        )
    )
    rejected_ids = (
        filter_rejected(validate_products(products))
        .select("product_id", lit(True).alias("was_rejected"))
        .distinct()
    )
    suggested_ids = valid_ids.groupBy(
        trim_and_lower("product_id").alias("folded_id")
    ).agg(F.min("product_id").alias("suggested_id"))
    enriched = skew_aware_join(
        unmatched.join(rejected_ids, "product_id", "left").withColumn(
            "folded_id", trim_and_lower("product_id")
        ),
        suggested_ids,
        ["folded_id"],
    )
    cause = (
        when(col("was_rejected"), "PRODUCT_REJECTED")
        .when(isnotnull("suggested_id"), "SPELLING")
        .otherwise("NEVER_DELIVERED")
    )
    return enriched.select(
        "product_id", cause.alias("cause"), "suggested_id", "order_rows", "order_ids"
    )
