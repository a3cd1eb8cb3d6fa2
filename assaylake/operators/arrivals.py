"""Convert file-arrival notifications to ingest requests. No step shuffles, so streaming input is supported."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode_outer, when

from assaylake import schemas
from assaylake.functions.json_text import (
    get_array_elements,
    get_variant_field,
    parse_object,
    cast_variant,
)
from assaylake.functions.paths import (
    decode_key,
    extract_entity,
    extract_file_type,
    object_path,
)
from assaylake.functions.times import format_run_id

_ROUTED_OUTCOMES = {entity: entity.upper() for entity in schemas.ENTITY_FIELDS}


def parse_arrivals(events: DataFrame) -> DataFrame:
    """Explode notifications into one row per record. An event with no records produces one row with index -1."""
    records = events.withColumn(
        "notification", parse_object(col("payload"), "Records")
    ).select(
        "event_id",
        "event_time",
        isnull("notification").alias("is_malformed"),
        posexplode_outer(get_array_elements(col("notification.Records"))).alias(
            "position", "record"
        ),
    )
    return records.select(
        "event_id",
        "event_time",
        "is_malformed",
        coalesce("position", lit(-1)).alias("record_index"),
        cast_variant(
            get_variant_field(col("record"), "$.s3.bucket.name"), "string"
        ).alias("bucket"),
        decode_key(
            cast_variant(get_variant_field(col("record"), "$.s3.object.key"), "string")
        ).alias("object_key"),
    )


def route_arrivals(events: DataFrame) -> DataFrame:
    """Return each arrival record with its `outcome`: the target entity or the reason it is ignored."""
    key = col("object_key")
    outcome = (
        when(col("is_malformed"), "MALFORMED")
        .when(col("record_index") < 0, "NO_RECORDS")
        .when(isnull("bucket") | key.isNull(), "INCOMPLETE_RECORD")
        .when(key.endswith("/"), "FOLDER")
        .when(extract_file_type(key).isNull(), "UNSUPPORTED_TYPE")
    )
    for entity, entity_outcome in _ROUTED_OUTCOMES.items():
        outcome = outcome.when(extract_entity(key) == entity, entity_outcome)
    return (
        parse_arrivals(events)
        .withColumn("outcome", outcome.otherwise("UNSUPPORTED_ENTITY"))
        .drop("is_malformed")
    )


def ingest_requests(arrivals: DataFrame) -> DataFrame:
    """Build one request per routed arrival. Run ids derive from event time, so they are stable on redelivery."""
    key = col("object_key")
    return arrivals.filter(col("outcome").isin(*_ROUTED_OUTCOMES.values())).select(
        "event_id",
        "event_time",
        object_path(col("bucket"), key).alias("source_file_path"),
        extract_entity(key).alias("entity_type"),
        extract_file_type(key).alias("file_type"),
        format_run_id("event_time").alias("pipeline_run_id"),
    )


def ignored_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return arrivals that produce no ingest request, with the reason in `outcome`."""
    return arrivals.filter(~col("outcome").isin(*_ROUTED_OUTCOMES.values())).select(
        *schemas.ARRIVAL_OUTCOMES
    )
