"""Data repairs for existing Silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
)

from assaylake import schemas
from assaylake.functions.text import trim_and_lower
from assaylake.functions.times import parse_known_formats
from assaylake.operators.joins import UNKNOWN, find_existing_keys, skew_aware_join
from assaylake.operators.orders import field_rules, order_amount
from assaylake.operators.ranking import find_duplicate_keys, keep_first
from assaylake.operators.rules import filter_accepted, apply_rules


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return all rows whose order ID occurs more than once."""
    return skew_aware_join(
        orders, find_duplicate_keys(orders, ["order_id"]), ["order_id"], "left_semi"
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate by order ID, keeping the row from the earliest pipeline run."""
    return keep_first(orders, ["order_id"], ["pipeline_run_id"])


def exclude_orders(orders: DataFrame, excluded_orders: DataFrame) -> DataFrame:
    """Drop rows whose order ID is in `excluded_orders`. Null IDs never match, so those rows are kept."""
    return skew_aware_join(
        orders, excluded_orders.select("order_id"), ["order_id"], "left_anti"
    )


def backfill_unknown_products(
    curated: DataFrame, product_master: DataFrame, run_id: str
) -> DataFrame:
    """Return all curated orders, backfilling `UNKNOWN` products that are now in the product master.

    Adds `is_backfilled`. Only rows with an unknown product are joined.
    """
    attributes = list(schemas.PRODUCT_ATTRIBUTES)
    is_unknown = array(*attributes) == array_repeat(lit(UNKNOWN), len(attributes))
    updates = product_master.select(
        "product_id",
        struct(*attributes, lit(run_id).alias("pipeline_run_id")).alias("update"),
    )
    updated_columns = {
        name: coalesce(f"update.{name}", name)
        for name in (*attributes, "pipeline_run_id")
    }
    enriched = (
        skew_aware_join(curated.filter(is_unknown), updates, ["product_id"])
        .withColumns(updated_columns | {"is_backfilled": isnotnull("update")})
        .drop("update")
    )
    return (
        curated.filter(~is_unknown)
        .withColumn("is_backfilled", lit(False))
        .unionByName(enriched)
    )


def recover_misdated_orders(quarantined: DataFrame, curated: DataFrame) -> DataFrame:
    """Recover quarantined orders that were rejected only for using a known alternate timestamp format.

    Returns one row per order ID, excluding IDs that are already in the curated orders.
    """
    misdated = quarantined.filter(
        col("rejection_reason") == "INVALID_ORDER_DATE"
    ).select(
        inline(array(from_json("raw_record", schemas.to_ddl(schemas.ORDER_FIELDS)))),
        "source_file_name",
        "load_date",
    )
    reparsed = misdated.withColumn(
        "order_timestamp", parse_known_formats(col("order_date"))
    )
    deduped = keep_first(
        filter_accepted(apply_rules(reparsed, field_rules())),
        ["order_id"],
        ["load_date", "source_file_name"],
    )
    return (
        deduped.join(
            find_existing_keys(curated, deduped, ["order_id"]), "order_id", "left_anti"
        )
        .withColumns(
            {
                "order_amount": order_amount(),
                "order_status": trim_and_lower("order_status"),
            }
        )
        .select(*schemas.RECOVERED_ORDERS)
    )
