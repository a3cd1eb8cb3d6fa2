"""Data quality queries for audits, alerts, rejection analysis and narrative reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from assaylake import schemas
from assaylake.operators.analysis import parse_analyses, with_analysis_requests
from assaylake.operators.audit import is_below_threshold, parse_audit_documents
from assaylake.operators.narration import generate_playbook_narratives
from assaylake.operators.orders import order_rules, validate_orders
from assaylake.operators.rules import filter_accepted
from assaylake.plans import quality
from assaylake.queries.inputs import (
    daily_run,
    create_empty_lake,
    create_lake_from_inputs,
    read_audits,
    read_input,
)
from assaylake.reports import rejections
from assaylake.reports.quality import incidents, score_trend
from assaylake.reports.reconciliation import reconcile_audits_with_silver
from assaylake.sources.documents import RunDocumentStore


def silver_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all Bronze orders as a single run, store the audit and raise an alert if needed."""
    run = daily_run()
    audit = quality.audit_run(
        validate_orders(read_input(spark, data_dir, "bronze_orders")), run
    )
    quality.record_audit(create_empty_lake(spark), audit, run)
    alert = is_below_threshold().alias("alert")
    return audit.select(
        "pipeline_run_id", *schemas.AUDIT_METRICS, alert, "audit_timestamp", "load_date"
    )


def ingest_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return an audit for every run that loaded orders into Bronze."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_orders")
    quality.record_ingest_run_audits(lake, daily_run())
    return lake.audit_documents.read().drop("load_date")


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for ingest runs below the quality threshold and return the alerts table."""
    lake = create_lake_from_inputs(spark, data_dir, "bronze_orders")
    quality.raise_alerts(lake, quality.compute_ingest_run_audits(lake))
    return lake.alerts.read()


def rejection_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected orders by load date and rejection reason."""
    return rejections.rejections_by_load_date(
        validate_orders(read_input(spark, data_dir, "bronze_orders"))
    )


def order_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders failing each validation rule: in total, as the first failure and as the only failure."""
    return rejections.rule_failures(
        validate_orders(read_input(spark, data_dir, "bronze_orders")), order_rules()
    )


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs and report whether their records conflict."""
    return rejections.duplicate_orders(read_input(spark, data_dir, "bronze_orders"))


def orders_lost_to_bad_first_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders excluded from Silver because a correction to an invalid first record was rejected as a duplicate."""
    return rejections.orders_with_rejected_corrections(
        read_input(spark, data_dir, "bronze_orders")
    )


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs in orders that have no match in the product master, with the likely cause."""
    return rejections.products_without_master(
        read_input(spark, data_dir, "bronze_orders"),
        read_input(spark, data_dir, "bronze_products"),
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored JSON audits into one typed row per run, recording invalid documents separately."""
    audits = quality.import_audits(
        create_empty_lake(spark), read_input(spark, data_dir, "audit_documents")
    )
    return audits.select(
        "pipeline_run_id", "object_key", *schemas.AUDIT_METRICS, "load_date"
    )


def quality_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day quality scores."""
    return score_trend(read_audits(spark, data_dir))


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive runs below the quality threshold into incidents."""
    return incidents(read_audits(spark, data_dir))


def audit_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose audit counts do not match the curated orders stored in Silver."""
    return reconcile_audits_with_silver(
        read_audits(spark, data_dir), read_input(spark, data_dir, "silver_orders")
    )


def analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LLM analysis request for each valid stored audit."""
    audits = filter_accepted(
        parse_audit_documents(read_input(spark, data_dir, "audit_documents"))
    )
    requests = with_analysis_requests(audits)
    return requests.select(
        "object_key", "pipeline_run_id", "max_tokens", "prompt", "request_body"
    )


def audit_playbook_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each audited run's likely cause, recommendation and priority from fixed rules, without an LLM."""
    return generate_playbook_narratives(read_audits(spark, data_dir))


def analysis_response_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five analysis fields of each recorded model response, or how it breaks the agreed format."""
    analyses = parse_analyses(read_input(spark, data_dir, "analysis_responses"))
    return analyses.select(
        "response_id", "pipeline_run_id", "status", *schemas.ANALYSIS
    )


def audit_to_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested run's audit to its recorded analysis and store the complete reports."""
    return quality.publish_quality_reports(
        create_empty_lake(spark),
        read_input(spark, data_dir, "report_requests"),
        read_input(spark, data_dir, "analysis_responses"),
        read_input(spark, data_dir, "audit_documents"),
    )


def run_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish audit and report documents keyed by run ID, then read them all back."""
    lake = create_empty_lake(spark)
    stored_audits = read_input(spark, data_dir, "audit_documents")
    lake.audit_documents.write(quality.import_audits(lake, stored_audits))
    requests, responses = (
        read_input(spark, data_dir, name)
        for name in ("report_requests", "analysis_responses")
    )
    quality.publish_quality_reports(lake, requests, responses, stored_audits)

    def read_documents(store: RunDocumentStore, kind: str) -> DataFrame:
        object_key = concat(
            lit(store.path.removeprefix(f"{lake.root}/") + "/"),
            "pipeline_run_id",
            lit(".json"),
        )
        return store.read().select(
            object_key.alias("object_key"), lit(kind).alias("kind"), "*"
        )

    audits = read_documents(lake.audit_documents, "AUDIT")
    reports = read_documents(lake.quality_reports, "REPORT")
    return audits.unionByName(reports, allowMissingColumns=True)
