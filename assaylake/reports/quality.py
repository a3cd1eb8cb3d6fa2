"""Data quality trends and incidents. Expects one audit per run, as returned by `operators.audit.latest_audits`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from assaylake.functions.times import utc_date
from assaylake.operators.audit import ALERT_THRESHOLD, is_below_threshold
from assaylake.operators.running import with_running_aggregates


def _percentage(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator * 100.0, denominator), lit(0.0))


def score_trend(audits: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Return daily run and alert counts with the daily and rolling 7-day percentage of valid orders."""
    metrics = {
        "runs": count("*"),
        "alert_runs": count_if(is_below_threshold(threshold)),
        "raw_rows": F.sum("raw_orders_count"),
        "valid_rows": F.sum("valid_orders_count"),
    }
    daily_metrics = audits.groupBy(utc_date("modified_at").alias("day")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    # Explode each day into the seven rolling windows that contain it; age 0 is the window ending on that day.
    rolling_metrics = (
        daily_metrics.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("audit_date"))
        .agg(
            *(F.sum(when(col("age") == 0, col(name))).alias(name) for name in metrics),
            _percentage(F.sum("valid_rows"), F.sum("raw_rows")).alias("week_score"),
        )
    )
    day_score = _percentage(col("valid_rows"), col("raw_rows")).alias("day_score")
    return rolling_metrics.filter(isnotnull("runs")).select(
        "audit_date", *metrics, day_score, "week_score"
    )


def incidents(audits: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Group consecutive alerting runs into incidents. Empty runs neither extend nor close an incident."""
    runs = audits.filter(col("raw_orders_count") != 0).select(
        "pipeline_run_id", "dq_score", "rejected_orders_count", "top_rejection_reason"
    )
    # Gaps and islands: runs in the same incident share the same running count of passing runs.
    numbered_runs = with_running_aggregates(
        runs,
        {"good_runs": (~is_below_threshold(threshold)).cast("int")},
        order_by=["pipeline_run_id"],
    )
    incident_keys = ["good_runs", "good_runs_overall"]
    per_reason = (
        numbered_runs.filter(is_below_threshold(threshold))
        .groupBy(*incident_keys, "top_rejection_reason")
        .agg(
            F.min("pipeline_run_id").alias("first_run_id"),
            F.max("pipeline_run_id").alias("last_run_id"),
            count("*").alias("runs"),
            F.sum("rejected_orders_count").alias("rejected_rows"),
            F.min("dq_score").alias("worst_score"),
        )
    )
    per_incident = per_reason.groupBy(*incident_keys).agg(
        F.min("first_run_id").alias("first_run_id"),
        F.max("last_run_id").alias("last_run_id"),
        F.sum("runs").alias("runs"),
        F.sum("rejected_rows").alias("rejected_rows"),
        F.min("worst_score").alias("worst_score"),
        F.min(struct(-col("runs"), "top_rejection_reason"))[
            "top_rejection_reason"
        ].alias("main_reason"),
    )
    return per_incident.withColumn(
        "is_open", col("good_runs") == col("good_runs_overall")
    ).drop(*incident_keys)
