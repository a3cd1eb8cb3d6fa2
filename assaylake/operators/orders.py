"""Validate, deduplicate and enrich Bronze orders to produce curated orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from assaylake import schemas
from assaylake.functions.text import trim_and_lower
from assaylake.functions.times import parse_timestamp, utc_date
from assaylake.operators.joins import enrich_with_defaults, skew_aware_join
from assaylake.operators.layout import PartitionGrid
from assaylake.operators.ranking import flag_duplicates
from assaylake.operators.rules import (
    ARRIVAL_ORDER,
    Rule,
    filter_accepted,
    apply_rules,
    blank_to_null,
    build_quarantine_records,
)

# Allowed order statuses, after trimming and lower-casing.
ORDER_STATUSES = ("completed", "pending", "cancelled")
DUPLICATE_REASON = "DUPLICATE_ORDER_ID"


def field_rules() -> list[Rule]:
    """Return the row-level rules for standardized orders, in priority order. A null status passes."""
    return [
        Rule("NULL_ORDER_ID", isnull("order_id")),
        Rule("NULL_CUSTOMER_ID", isnull("customer_id")),
        Rule("NULL_PRODUCT_ID", isnull("product_id")),
        Rule("INVALID_ORDER_DATE", isnull("order_timestamp")),
        Rule("NULL_QUANTITY", isnull("quantity")),
        Rule("INVALID_QUANTITY", col("quantity") <= 0),
        Rule("NULL_UNIT_PRICE", isnull("unit_price")),
        Rule("INVALID_UNIT_PRICE", col("unit_price") <= 0),
        Rule(
            "INVALID_ORDER_STATUS",
            ~trim_and_lower("order_status").isin(*ORDER_STATUSES),
        ),
    ]


def order_rules(extra_rules: Sequence[Rule] = ()) -> list[Rule]:
    """Return the field rules, followed by `extra_rules` and finally the duplicate id rule."""
    return [
        *field_rules(),
        *extra_rules,
        Rule(DUPLICATE_REASON, col("is_repeat") & isnotnull("order_id")),
    ]


def standardize_orders(orders: DataFrame) -> DataFrame:
    """Convert blank ids to null and add `order_timestamp`."""
    order_timestamp = parse_timestamp(col("order_date"))
    return blank_to_null(orders, schemas.ORDER_KEYS).withColumn(
        "order_timestamp", order_timestamp
    )


def check_order_fields(orders: DataFrame) -> DataFrame:
    """Apply row-level validation to orders. Requires no shuffle and supports streaming DataFrames."""
    return apply_rules(standardize_orders(orders), field_rules())


def validate_orders(
    orders: DataFrame,
    existing_ids: DataFrame | None = None,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Label each Bronze order with the first rule it fails.

    Only the first delivery of an id can be accepted. Duplicates are flagged before validation, so later
    deliveries count as duplicates even if the first is invalid. `existing_ids` holds distinct
    `order_id`s seen in previous runs.
    """
    flagged = flag_duplicates(orders, "order_id", ARRIVAL_ORDER)
    if existing_ids is not None:
        joined = skew_aware_join(
            flagged,
            existing_ids.select("order_id", lit(True).alias("_known")),
            ["order_id"],
        )
        flagged = joined.withColumn(
            "is_repeat", col("is_repeat") | isnotnull("_known")
        ).drop("_known")
    return apply_rules(standardize_orders(flagged), order_rules(extra_rules))


def order_amount() -> Column:
    """Return quantity times unit price, without rounding."""
    return col("quantity") * col("unit_price")


def plan_enrichment_grid(
    orders: DataFrame, product_master: DataFrame
) -> PartitionGrid | None:
    """Plan bounded-size partitions for joining a large orders table to products, clustered by load date."""
    return PartitionGrid.fit(orders, product_master, "load_date", ["product_id"])


def accepted_dates(validated: DataFrame) -> DataFrame:
    """Return the order date and load date that each accepted order will have after curation."""
    return filter_accepted(validated).select(
        utc_date("order_timestamp").alias("order_date"), "load_date"
    )


def curate_orders(
    validated: DataFrame,
    product_master: DataFrame,
    run_id: str,
    grid: PartitionGrid | None = None,
) -> DataFrame:
    """Enrich accepted orders with product attributes, using `UNKNOWN` for products missing from the master.

    A quantity that overflows a 32-bit integer becomes null, which excludes the order from Gold, but
    its `order_amount` is preserved.
    """
    derived_cols = {
        "order_date": utc_date("order_timestamp"),
        "quantity": col("quantity").try_cast("int"),
        "order_amount": order_amount(),
        "order_status": trim_and_lower("order_status"),
        "pipeline_run_id": lit(run_id),
    }
    orders = filter_accepted(validated).select(
        *schemas.PARSED_ORDER, "order_status", "load_date"
    )
    enriched = enrich_with_defaults(
        orders, product_master, ["product_id"], schemas.PRODUCT_ATTRIBUTES, grid=grid
    )
    return enriched.withColumns(derived_cols).select(*schemas.CURATED_ORDERS)


def quarantine_orders(validated: DataFrame, run_id: str) -> DataFrame:
    """Build quarantine records for rejected orders, with their seven source fields as JSON."""
    return build_quarantine_records(validated, "order_id", schemas.ORDER_FIELDS, run_id)
