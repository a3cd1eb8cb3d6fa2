"""Deduplicate queued ingest requests into one execution per file and run id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, md5, posexplode, struct

from assaylake import schemas
from assaylake.functions.json_text import parse_object, cast_variant
from assaylake.operators.ranking import keep_first
from assaylake.operators.rules import (
    Rule,
    filter_accepted,
    apply_rules,
    filter_rejected,
)


def with_execution_name(requests: DataFrame) -> DataFrame:
    """Add `execution_name`, the request's idempotency key: the MD5 of its path and run id."""
    return requests.withColumn(
        "execution_name", md5(concat("source_file_path", "pipeline_run_id"))
    )


def decode_messages(batches: DataFrame) -> DataFrame:
    """Return one row per queue message with its request fields, and a `rejection_reason` if it is invalid."""
    request = col("request")
    messages = (
        batches.select(
            "batch_id",
            "received_at",
            posexplode("records").alias("record_index", "message"),
        )
        .select("batch_id", "record_index", "received_at", "message.*")
        .withColumn("request", parse_object(col("body"), *schemas.INGEST_REQUEST))
        .withColumns(
            {
                name: cast_variant(request[name], "string")
                for name in ("source_file_path", "pipeline_run_id")
            }
        )
        .withColumns(
            {
                name: request[name].cast("string")
                for name in ("entity_type", "file_type")
            }
        )
    )
    rules = [
        Rule("MALFORMED_BODY", request.isNull()),
        Rule("MISSING_PATH", isnull("source_file_path")),
        Rule("MISSING_RUN_ID", isnull("pipeline_run_id")),
    ]
    return with_execution_name(apply_rules(messages, rules).drop("request"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return a dead-letter record for every delivery of a rejected message."""
    return (
        filter_rejected(messages)
        .withColumnRenamed("rejection_reason", "reason")
        .select(*schemas.DEAD_LETTERS)
    )


def queued_executions(messages: DataFrame) -> DataFrame:
    """Return one execution per `execution_name`, taken from its earliest valid message."""
    valid_messages = filter_accepted(messages).select(
        *schemas.EXECUTIONS, *schemas.MESSAGE_POSITION
    )
    first_messages = keep_first(
        valid_messages, ["execution_name"], ["received_at", *schemas.MESSAGE_POSITION]
    )
    return first_messages.select(*schemas.EXECUTIONS)


def announced_executions(requests: DataFrame) -> DataFrame:
    """Return one execution per distinct ingest request, using its event time as `received_at`."""
    executions = with_execution_name(requests).withColumnRenamed(
        "event_time", "received_at"
    )
    return keep_first(executions.select(*schemas.EXECUTIONS), ["execution_name"], [])


def to_delivery_counts(messages: DataFrame) -> DataFrame:
    """Map each valid message to a delivery count of one, as input to `tally_deliveries`."""
    received_at = col("received_at")
    metrics = {
        "deliveries": lit(1).cast("bigint"),
        "first_received_at": received_at,
        "last_received_at": received_at,
    }
    return (
        filter_accepted(messages)
        .withColumns(metrics)
        .select(*schemas.EXECUTION_DELIVERIES)
    )


def tally_deliveries(tallies: DataFrame) -> DataFrame:
    """Sum the delivery counts per execution, keeping the request and position of its first message."""
    message = struct(
        "first_received_at",
        *schemas.MESSAGE_POSITION,
        "source_file_path",
        "pipeline_run_id"
    )
    aggregated = tallies.groupBy("execution_name").agg(
        F.min(message).alias("first"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return aggregated.select("*", "first.*").select(*schemas.EXECUTION_DELIVERIES)
