"""Data quality audits for pipeline runs: metrics, alerts and parsing of stored audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    struct,
    when,
    window,
)

from assaylake import schemas
from assaylake.functions.json_text import parse_object, cast_variant
from assaylake.functions.measures import dq_score
from assaylake.functions.times import parse_date
from assaylake.operators.orders import DUPLICATE_REASON, check_order_fields
from assaylake.operators.ranking import keep_last
from assaylake.operators.rules import Rule, filter_accepted, apply_rules

# A score below this percentage raises an alert with this subject.
ALERT_THRESHOLD = 95
ALERT_SUBJECT = "Data Quality Alert"
NO_REASON = "NONE"


def is_below_threshold(threshold: int = ALERT_THRESHOLD) -> Column:
    """Check whether `dq_score` is strictly below the threshold."""
    return col("dq_score") < threshold


def audit_summary(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, quality score and top rejection reason per group in a single pass over the orders.

    Without `by`, returns exactly one row, even for empty input. Ties between reasons are broken alphabetically.
    """
    reason = col("rejection_reason")
    row_count = col("count")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_count)), lit(0))

    top_reason = F.min(when(reason.isNotNull(), struct(-row_count, reason)))[
        "rejection_reason"
    ]
    counts = (
        validated.groupBy(*by, reason)
        .count()
        .groupBy(*by)
        .agg(
            count_where(lit(True)).alias("raw_orders_count"),
            count_where(reason.isNull()).alias("valid_orders_count"),
            count_where(reason.isNotNull()).alias("rejected_orders_count"),
            count_where(reason == DUPLICATE_REASON).alias("duplicate_orders_count"),
            coalesce(top_reason, lit(NO_REASON)).alias("top_rejection_reason"),
        )
    )
    score = dq_score(col("valid_orders_count"), col("raw_orders_count"))
    return counts.withColumn("dq_score", score).select(*by, *schemas.AUDIT_METRICS)


def dq_alerts(audits: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Build a ready-to-send alert for each audited run that scores below the threshold."""
    message = format_string(
        "Run %s scored %s, below the threshold of %s: of %s orders read, %s were valid and %s were rejected.",
        "pipeline_run_id",
        "dq_score",
        lit(threshold),
        "raw_orders_count",
        "valid_orders_count",
        "rejected_orders_count",
    )
    alert_cols = {
        "threshold": lit(threshold),
        "subject": lit(ALERT_SUBJECT),
        "message": message,
    }
    return (
        audits.filter(is_below_threshold(threshold))
        .withColumns(alert_cols)
        .select(*schemas.ALERTS)
    )


def hourly_quality(orders: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Compute the field validation pass rate of Bronze orders per ingestion hour. Supports streaming input."""
    counts = (
        check_order_fields(orders)
        .groupBy(window("ingestion_timestamp", "1 hour"))
        .agg(
            count("*").alias("raw_rows"),
            count_if(isnull("rejection_reason")).alias("sound_rows"),
        )
    )
    score = dq_score(col("sound_rows"), col("raw_rows")).alias("dq_score")
    scored = counts.select(
        col("window.start").alias("window_start"), "raw_rows", "sound_rows", score
    )
    return scored.withColumn("alert", is_below_threshold(threshold))


def parse_audit_documents(objects: DataFrame) -> DataFrame:
    """Parse each object's JSON `content` into typed columns, setting `rejection_reason` for invalid audits."""
    required_fields = schemas.RUN_ID | schemas.AUDIT_METRICS
    document = col("document")
    parsed = objects.withColumn(
        "document", parse_object(col("content"), *schemas.AUDIT_DOCUMENT)
    ).select(
        "object_key",
        "modified_at",
        "document",
        *(
            cast_variant(document[name], data_type).alias(name)
            for name, data_type in required_fields.items()
        ),
        parse_date(cast_variant(document["load_date"], "string")).alias("load_date"),
    )
    rules = [
        Rule("MALFORMED_DOCUMENT", document.isNull()),
        *(Rule(f"MISSING_{name.upper()}", isnull(name)) for name in required_fields),
    ]
    return apply_rules(parsed, rules).drop("document")


def latest_audits(parsed: DataFrame) -> DataFrame:
    """Return the most recently stored valid audit for each run."""
    return keep_last(
        filter_accepted(parsed), ["pipeline_run_id"], ["modified_at", "object_key"]
    )
