"""Write data quality audits, alerts and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from assaylake import schemas
from assaylake.operators.analysis import default_audit_key, quality_reports
from assaylake.operators.audit import (
    ALERT_THRESHOLD,
    audit_summary,
    dq_alerts,
    latest_audits,
    parse_audit_documents,
)
from assaylake.operators.narration import ModelClient, generate_model_narratives
from assaylake.operators.orders import validate_orders
from assaylake.operators.rules import filter_rejected
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently
from assaylake.sources.ledgers import insert_if_absent
from assaylake.sources.tables import create_single_row_df
from assaylake.workspace import materialize


def audit_run(validated: DataFrame, run: Run) -> DataFrame:
    """Eagerly compute a run's audit as a single-row DataFrame with no lineage back to the orders."""
    metadata = {
        "pipeline_run_id": run.id,
        "audit_timestamp": run.started_at,
        "load_date": run.date,
    }
    metrics = audit_summary(validated).first().asDict()
    return create_single_row_df(
        validated.sparkSession,
        schemas.AUDIT_DOCUMENT | schemas.AUDIT_RUNS,
        metrics | metadata,
    )


def record_audit(
    lake: Lake, audit: DataFrame, run: Run, threshold: int = ALERT_THRESHOLD
) -> None:
    """Write a run's audit document and row, overwriting any earlier ones, and raise an alert on a low score.

    The row is written last, so its presence marks the run as complete.
    """
    run_concurrently(
        lake.spark,
        lambda: lake.audit_documents.write(audit),
        lambda: raise_alerts(lake, audit, threshold),
    )
    lake.audit_runs.replace_batch(audit, run.id)


def raise_alerts(
    lake: Lake, audits: DataFrame, threshold: int = ALERT_THRESHOLD
) -> None:
    """Insert an alert for each low-scoring run that has none yet. Sending them is left to downstream consumers."""
    insert_if_absent(lake.alerts, dq_alerts(audits, threshold), ["pipeline_run_id"])


def compute_ingest_run_audits(lake: Lake) -> DataFrame:
    """Return an audit for each run that loaded orders into Bronze, detecting duplicates across all runs."""
    return audit_summary(
        validate_orders(lake.bronze_orders.read()), ["pipeline_run_id"]
    )


def record_ingest_run_audits(lake: Lake, run: Run) -> None:
    """Write an audit document for each run that loaded orders into Bronze."""
    lake.audit_documents.write(
        compute_ingest_run_audits(lake).withColumn("load_date", lit(run.date))
    )


def import_audits(lake: Lake, audit_objects: DataFrame) -> DataFrame:
    """Parse stored JSON audits, record the invalid ones and return the latest valid audit for each run."""
    parsed = materialize(parse_audit_documents(audit_objects))
    lake.unusable_audits.replace(filter_rejected(parsed))
    return latest_audits(parsed)


def publish_quality_reports(
    lake: Lake,
    requests: DataFrame,
    responses: DataFrame,
    audit_objects: DataFrame | None = None,
) -> DataFrame:
    """Write a report for each requested run that has an audit and an analysis; return every run's status.

    Audits are read from `audit_objects` (stored JSON files) if given, otherwise from the lake's audit documents.
    """
    if audit_objects is None:
        default_columns = {
            "object_key": default_audit_key(),
            "rejection_reason": lit(None),
        }
        audits = lake.audit_documents.read().withColumns(default_columns)
    else:
        audits = parse_audit_documents(audit_objects)
    reports = materialize(quality_reports(requests, audits, responses))
    lake.quality_reports.write(reports.filter(col("status") == "OK"))
    return reports


def report_new_runs(lake: Lake, client: ModelClient) -> None:
    """Use a hosted model to analyse each audited run that has no report, and write the reports.

    A failed or malformed response produces no report, so that run is retried on the next call.
    """
    reported_runs = lake.quality_reports.read().select("pipeline_run_id")
    audits = materialize(
        lake.audit_documents.read().join(reported_runs, "pipeline_run_id", "left_anti")
    )
    analyses = generate_model_narratives(audits, client).filter(isnotnull("summary"))
    lake.quality_reports.write(audits.join(analyses, "pipeline_run_id"))
