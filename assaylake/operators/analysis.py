"""LLM analysis of pipeline runs: request building, response parsing and reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from assaylake import schemas
from assaylake.functions.json_text import get_variant_field, parse_object, cast_variant
from assaylake.functions.times import seconds_between
from assaylake.operators.joins import skew_aware_join
from assaylake.operators.ranking import keep_first, keep_last
from assaylake.operators.running import MIN, with_running_aggregates

# Response token limit, allowed priorities and the default object key for a run's audit.
MAX_TOKENS = 700
PRIORITIES = ("Low", "Medium", "High")
AUDIT_KEY_FORMAT = f"gold/{schemas.AUDIT_FOLDER}/%s.json"

RESPONSE_ORDER = ("responded_at", "response_id")
RESPONSE_DEADLINE_SECONDS = 300

_PROMPT_LABELS = {
    "pipeline_run_id": "Run id",
    "raw_orders_count": "Raw orders",
    "valid_orders_count": "Valid orders",
    "rejected_orders_count": "Rejected orders",
    "duplicate_orders_count": "Duplicate orders",
    "dq_score": "Data quality score",
    "top_rejection_reason": "Top rejection reason",
}
_PROMPT_PREFIX = "Below is the audit of one run of an order pipeline. Explain it to the team on call.\n"
_PROMPT_SUFFIX = (
    "\nAnswer with JSON only, without markdown: one object with the string fields summary, root_cause,"
    " business_impact, recommendation and priority. The priority is Low, Medium or High."
)


def default_audit_key() -> Column:
    """Return the default audit object key for `pipeline_run_id`."""
    return format_string(AUDIT_KEY_FORMAT, "pipeline_run_id")


def with_analysis_requests(
    audits: DataFrame, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Add the LLM request columns `max_tokens`, `prompt` and JSON `request_body` to each audit."""
    metric_lines = (
        concat(lit(f"{label}: "), col(name).cast("string"))
        for name, label in _PROMPT_LABELS.items()
    )
    prompt = concat_ws("\n", lit(_PROMPT_PREFIX), *metric_lines, lit(_PROMPT_SUFFIX))
    block = struct(lit("text").alias("type"), col("prompt").alias("text"))
    message = struct(lit("user").alias("role"), array(block).alias("content"))
    body = to_json(struct("max_tokens", array(message).alias("messages")))
    return audits.withColumns(
        {"max_tokens": lit(max_tokens), "prompt": prompt}
    ).withColumn("request_body", body)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's `body` with a `status` and any analysis fields parsed from its first content block."""
    parsed = (
        responses.withColumn("_envelope", parse_object(col("body"), "content"))
        .withColumn(
            "_text",
            cast_variant(
                get_variant_field(col("_envelope.content"), "$[0].text"), "string"
            ),
        )
        .withColumn("_analysis", parse_object(col("_text"), *schemas.ANALYSIS))
        .withColumns(
            {
                name: cast_variant(col("_analysis")[name], "string")
                for name in schemas.ANALYSIS
            }
        )
    )
    status = (
        when(isnull("_text"), "BAD_ENVELOPE")
        .when(isnull("_analysis"), "BAD_TEXT")
        .when(greatest(*map(isnull, schemas.ANALYSIS)), "MISSING_FIELD")
        .when(~col("priority").isin(*PRIORITIES), "UNKNOWN_PRIORITY")
        .otherwise("OK")
    )
    return parsed.withColumn("status", status).drop(
        "body", "_envelope", "_text", "_analysis"
    )


def _has_all_fields() -> Column:
    return col("status").isin("OK", "UNKNOWN_PRIORITY")


def parse_analyses(responses: DataFrame) -> DataFrame:
    """Return every response with its `status`, setting all five analysis fields to null if any is missing."""
    analysis_cols = {
        name: when(_has_all_fields(), col(name)) for name in schemas.ANALYSIS
    }
    return parse_responses(responses).withColumns(analysis_cols)


def quality_reports(
    requests: DataFrame, audits: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row per requested run with its audit and latest complete analysis, or an error `status`.

    `audits` must have one row per `object_key`, as returned by `parse_audit_documents`. A run's latest
    request determines which audit is used.
    """
    run_key = ["pipeline_run_id"]
    latest_requests = keep_last(
        requests.filter(isnotnull(*run_key)), run_key, ["requested_at", "request_id"]
    ).select(
        *run_key, coalesce("audit_json_key", default_audit_key()).alias("object_key")
    )
    is_valid = isnull("rejection_reason")
    metrics = audits.select(
        "object_key",
        is_valid.alias("is_usable"),
        *(when(is_valid, col(name)).alias(name) for name in schemas.REPORT_METRICS),
    )
    analyses = (
        parse_responses(responses)
        .filter(_has_all_fields())
        .select(*run_key, *RESPONSE_ORDER, *schemas.ANALYSIS)
    )
    latest_analyses = keep_last(analyses, run_key, RESPONSE_ORDER)
    joined = skew_aware_join(latest_requests, metrics, ["object_key"]).join(
        latest_analyses, run_key, "left"
    )
    status = (
        when(isnull("is_usable"), "NO_AUDIT")
        .when(~col("is_usable"), "BAD_AUDIT")
        .when(isnull("summary"), "NO_ANALYSIS")
        .otherwise("OK")
    )
    return joined.select(
        *run_key,
        status.alias("status"),
        *schemas.REPORT_METRICS,
        *(when(col("is_usable"), col(name)).alias(name) for name in schemas.ANALYSIS),
    )


def request_outcomes(
    requests: DataFrame,
    responses: DataFrame,
    deadline_seconds: int = RESPONSE_DEADLINE_SECONDS,
) -> DataFrame:
    """Match each request to its run's first response at or after the request time and within the deadline.

    A range join would pair all requests and responses of a high-volume run. Instead, this forward as-of
    join unions both and takes a running minimum of the responses in descending time order.
    """
    request_events = requests.filter(isnotnull("pipeline_run_id")).select(
        "pipeline_run_id", col("requested_at").alias("at"), "request_id"
    )
    response_events = responses.select(
        "pipeline_run_id", col("responded_at").alias("at"), "response_id"
    )
    with_next_response = with_running_aggregates(
        request_events.unionByName(response_events, allowMissingColumns=True),
        {"next": when(isnotnull("response_id"), struct("at", "response_id"))},
        order_by=[desc("at"), asc_nulls_first("request_id"), "response_id"],
        by=["pipeline_run_id"],
        fold=MIN,
    )
    latency = seconds_between("at", "next.at")
    within_deadline = latency <= deadline_seconds
    return with_next_response.filter(isnotnull("request_id")).select(
        "request_id",
        "pipeline_run_id",
        col("at").alias("requested_at"),
        when(within_deadline, "ANSWERED").otherwise("WAITING").alias("status"),
        when(within_deadline, col("next.response_id")).alias("response_id"),
        when(within_deadline, latency).alias("latency_seconds"),
    )


def best_outcomes(outcomes: DataFrame) -> DataFrame:
    """Deduplicate outcomes computed at different times, keeping the earliest response for each request."""
    flagged = outcomes.withColumn("_unanswered", isnull("response_id"))
    return keep_first(
        flagged, ["request_id"], ["_unanswered", "latency_seconds", "response_id"]
    ).drop("_unanswered")


def mark_timed_out(
    outcomes: DataFrame, now: Column, deadline_seconds: int = RESPONSE_DEADLINE_SECONDS
) -> DataFrame:
    """Mark `WAITING` requests as `TIMED_OUT` if their deadline is before `now`."""
    is_overdue = (col("status") == "WAITING") & (
        seconds_between("requested_at", now) > deadline_seconds
    )
    return outcomes.withColumn(
        "status", when(is_overdue, "TIMED_OUT").otherwise(col("status"))
    )
