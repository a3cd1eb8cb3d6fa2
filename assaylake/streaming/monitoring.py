"""Continuous monitoring of order data quality and analysis latency."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from assaylake import schemas
from assaylake.functions.times import MICROS_PER_SECOND
from assaylake.operators.analysis import (
    RESPONSE_DEADLINE_SECONDS,
    request_outcomes,
    mark_timed_out,
)
from assaylake.operators.audit import ALERT_THRESHOLD, hourly_quality
from assaylake.operators.joins import skew_aware_join
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently
from assaylake.session import temporarily_set
from assaylake.sources.compaction import compact_after_append
from assaylake.streaming.batches import start_micro_batch_stream

_REQUEST_COLUMNS = ("request_id", "pipeline_run_id", "requested_at")
_STATE_PARTITIONS = 4


def stream_hourly_quality(
    lake: Lake,
    orders: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Update the hourly quality scores from a stream of Bronze orders.

    There is no watermark, so late rows are never dropped. The state is two counters per hour, and rows
    are pre-aggregated before the shuffle, so a few state partitions suffice regardless of the session's setting.
    """

    def upsert_windows(updated_windows: DataFrame, _: Run) -> None:
        # A replayed batch must still be evaluated to update the state store. The upsert is idempotent.
        lake.quality_windows.upsert(updated_windows)

    with temporarily_set(
        orders.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return start_micro_batch_stream(
            lake,
            "quality_windows",
            hourly_quality(orders, threshold),
            upsert_windows,
            every,
            "update",
        )


def stream_request_outcomes(
    lake: Lake,
    requests: DataFrame,
    responses: DataFrame,
    deadline_seconds: int = RESPONSE_DEADLINE_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Match a stream of report requests to a stream of model responses.

    A request is stored as `WAITING` until a response within its deadline has been seen, regardless of
    arrival order or lateness; `get_current_outcomes` reports which requests have timed out. A
    stream-stream outer join could only guarantee this up to a watermark. Each batch filters the
    history to its own pipeline runs and time range.
    """

    def update_outcomes(batch_df: DataFrame, run: Run) -> None:
        event_micros = unix_micros(coalesce("requested_at", "responded_at"))
        earliest, latest = batch_df.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if earliest is None:
            return
        margin = deadline_seconds * MICROS_PER_SECOND
        time_range = timestamp_micros(lit(earliest - margin)), timestamp_micros(
            lit(latest + margin)
        )
        run_ids = batch_df.select("pipeline_run_id").distinct()

        def with_history(
            new_df: DataFrame, history_df: DataFrame, time_column: str
        ) -> DataFrame:
            in_range_df = history_df.filter(
                col(time_column).between(*time_range)
            ).select(*new_df.columns)
            return new_df.unionByName(
                skew_aware_join(in_range_df, run_ids, ["pipeline_run_id"], "left_semi")
            )

        new_requests = batch_df.filter(isnotnull("request_id")).select(
            *_REQUEST_COLUMNS
        )
        new_responses = batch_df.filter(isnotnull("response_id")).select(
            *schemas.RESPONSE_TIMES
        )
        candidate_requests = with_history(
            new_requests, lake.request_outcomes.table.read(), "requested_at"
        )
        candidate_responses = with_history(
            new_responses, lake.response_times.read(), "responded_at"
        )
        run_concurrently(
            lake.spark,
            lambda: lake.request_outcomes.upsert(
                request_outcomes(
                    candidate_requests, candidate_responses, deadline_seconds
                ),
                run.id,
            ),
            lambda: lake.response_times.append(new_responses, run.id),
        )
        compact_after_append(lake.response_times)

    events = requests.select(*_REQUEST_COLUMNS).unionByName(
        responses.select(*schemas.RESPONSE_TIMES), allowMissingColumns=True
    )
    return start_micro_batch_stream(
        lake, "request_outcomes", events, update_outcomes, every
    )


def get_current_outcomes(
    lake: Lake,
    now: datetime | None = None,
    deadline_seconds: int = RESPONSE_DEADLINE_SECONDS,
) -> DataFrame:
    """Return the stored outcomes, marking unanswered requests past their deadline as `TIMED_OUT`.

    `now` defaults to the latest event time among the requests and responses processed so far.
    """
    outcomes = lake.request_outcomes.read()
    as_of = lit(now)
    if now is None:
        event_times = outcomes.select("requested_at").union(
            lake.response_times.read().select("responded_at")
        )
        as_of = timestamp_micros(
            lit(event_times.agg(unix_micros(F.max("requested_at"))).first()[0] or 0)
        )
    return mark_timed_out(outcomes, as_of, deadline_seconds)
