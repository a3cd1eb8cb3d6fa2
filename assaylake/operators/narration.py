"""Generate a narrative summary for each audited run."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from assaylake import schemas
from assaylake.operators.analysis import parse_analyses, with_analysis_requests
from assaylake.operators.audit import NO_REASON, is_below_threshold
from assaylake.operators.orders import DUPLICATE_REASON
from assaylake.workspace import materialize

# Sends a JSON request body to a hosted model and returns the JSON response body.
ModelClient = Callable[[str], str]

_HIGH_PRIORITY_THRESHOLD = 80

# Maps each rejection reason prefix to its likely root cause and recommended action.
_PLAYBOOK = {
    NO_REASON: ("No order broke a rule.", "Nothing needs to be done."),
    DUPLICATE_REASON: (
        "Orders were delivered again.",
        "Check the sender's retries and look for files loaded twice.",
    ),
    "INVALID_ORDER_DATE": (
        "Order times are not in the agreed format.",
        "Fix the format and replay the quarantine.",
    ),
    "NULL_": (
        "A required field is often left empty.",
        "Check the export's field mapping and resend the orders.",
    ),
    "": (
        "A field holds values that the rules forbid.",
        "Go through the quarantined orders with the sender.",
    ),
}
_EMPTY_RUN_PLAYBOOK_ENTRY = (
    "No orders arrived.",
    "Check that the export ran and that its files were announced.",
)


def generate_model_narratives(
    audits: DataFrame,
    client: ModelClient,
    tasks: int = 8,
    threads_per_task: int = 4,
    max_attempts: int = 3,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Generate a narrative for each audit using a hosted language model.

    Executors make at most `tasks * threads_per_task` concurrent calls to respect the service's rate
    limit. A call that exhausts its retries gets the status `BAD_ENVELOPE` without failing the others.
    Responses are materialized immediately, so downstream actions never call the model again.
    """
    logger_name = __name__

    def call_with_retries(request_body: str) -> str | None:
        for attempt in range(max_attempts):
            time.sleep(pause_seconds * (2**attempt - 1))
            try:
                return client(request_body)
            except Exception as error:
                logging.getLogger(logger_name).warning(
                    "model call failed on attempt %d: %r", attempt + 1, error
                )
        return None

    def fetch_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                yield batch[["pipeline_run_id"]].assign(
                    body=list(pool.map(call_with_retries, batch["request_body"]))
                )

    responses = (
        with_analysis_requests(audits)
        .select("pipeline_run_id", "request_body")
        .repartition(tasks, "pipeline_run_id")
        .mapInPandas(fetch_responses, "pipeline_run_id string, body string")
    )
    return parse_analyses(materialize(responses)).select(
        "pipeline_run_id", "status", *schemas.ANALYSIS
    )


def generate_playbook_narratives(audits: DataFrame) -> DataFrame:
    """Generate a rule-based narrative for each audit, for deployments without access to a model."""
    raw_count = col("raw_orders_count")
    invalid_count = col("rejected_orders_count") - col("duplicate_orders_count")
    reason = col("top_rejection_reason")
    playbook_entry = coalesce(
        when(raw_count == 0, lit(list(_EMPTY_RUN_PLAYBOOK_ENTRY))),
        *(
            when(reason.startswith(prefix), lit(list(entry)))
            for prefix, entry in _PLAYBOOK.items()
        ),
    )
    narrative = {
        "summary": format_string(
            "%s of %s orders were valid, a score of %s.",
            "valid_orders_count",
            raw_count,
            "dq_score",
        ),
        "root_cause": playbook_entry[0],
        "business_impact": format_string(
            "Up to %s orders are missing from the sales figures.", invalid_count
        ),
        "recommendation": playbook_entry[1],
        "priority": when(is_below_threshold(_HIGH_PRIORITY_THRESHOLD), "High")
        .when(is_below_threshold(), "Medium")
        .otherwise("Low"),
    }
    return audits.withColumns(narrative).select("pipeline_run_id", *schemas.ANALYSIS)
