"""Compute the latest state of each order, for consumers that need upsert semantics on the order id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from assaylake import schemas
from assaylake.functions.text import trim_and_lower
from assaylake.functions.times import parse_timestamp
from assaylake.operators.orders import check_order_fields
from assaylake.operators.rules import filter_accepted


def get_valid_deliveries(orders: DataFrame) -> DataFrame:
    """Return the Bronze orders that pass the field rules, in the schema that `latest_deliveries` expects."""
    ingested_at = col("ingestion_timestamp")
    return filter_accepted(check_order_fields(orders)).select(
        *schemas.ORDER_FIELDS,
        ingested_at.alias("first_ingested"),
        ingested_at.alias("last_ingested")
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each order. The input may include earlier results of this function.

    Fields keep their raw values because they are tie-breakers and must sort consistently across loads.
    """
    value_cols = [name for name in schemas.ORDER_FIELDS if name != "order_id"]
    aggregated = deliveries.groupBy("order_id").agg(
        F.max(struct("last_ingested", *value_cols)).alias("latest"),
        F.min("first_ingested").alias("first_ingested"),
    )
    return aggregated.select("order_id", "latest.*", "first_ingested").select(
        *schemas.LATEST_ORDER_DELIVERIES
    )


def to_order_states(deliveries: DataFrame) -> DataFrame:
    """Convert the latest deliveries to order states by parsing the timestamp and normalizing the status."""
    derived_cols = {
        "order_timestamp": parse_timestamp(col("order_date")),
        "order_status": trim_and_lower("order_status"),
    }
    return deliveries.withColumns(derived_cols).select(*schemas.ORDER_STATES)
