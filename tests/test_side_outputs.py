"""Tests that jobs write their side outputs and do not duplicate them on rerun."""

import json
from pathlib import Path

from assaylake import Run
from assaylake.plans import ingestion, quality
from assaylake.queries import ingestion_sql, quality_sql
from assaylake.queries.inputs import read_audits, read_input
from assaylake.queries.shared_sql import AUDITS_CTE
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    fetch_sql_rows,
    collect_sorted_values,
)


def test_routing_writes_json_messages_and_records_ignored_arrivals(
    spark, lake, odd_dir
):
    for _ in range(2):
        ingestion.route_notifications(
            lake, read_input(spark, odd_dir, "arrival_events"), Run("one")
        )

    files = Path(lake.request_messages.path).rglob("*.json")
    messages = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    requests_sql = f"SELECT * EXCLUDE (event_id) FROM ({ingestion_sql.ARRIVALS_TO_INGEST_REQUESTS})"
    assert_same_rows(messages, fetch_sql_rows(connect_duckdb(odd_dir), requests_sql))
    ignored_sql = f"FROM ({ingestion_sql.ARRIVAL_ROUTING_OUTCOMES}) WHERE outcome NOT IN ('ORDERS', 'PRODUCTS')"
    assert_same_rows(
        lake.ignored_arrivals.read(),
        fetch_sql_rows(connect_duckdb(odd_dir), ignored_sql),
    )


def test_invalid_audit_documents_are_recorded(spark, lake, odd_dir):
    quality.import_audits(lake, read_input(spark, odd_dir, "audit_documents"))
    expected_sql = f"WITH {AUDITS_CTE} SELECT object_key FROM audit_documents EXCEPT SELECT object_key FROM usable_audits"
    assert_same_rows(
        lake.unusable_audits.read().select("object_key"),
        fetch_sql_rows(connect_duckdb(odd_dir), expected_sql),
    )


def test_writes_one_report_per_run_with_audit_and_analysis(spark, lake, odd_dir):
    input_dfs = [
        read_input(spark, odd_dir, name)
        for name in ("report_requests", "analysis_responses", "audit_documents")
    ]
    for _ in range(2):
        quality.publish_quality_reports(lake, *input_dfs)
    expected_sql = f"SELECT * EXCLUDE (status) FROM ({quality_sql.AUDIT_TO_QUALITY_REPORT}) WHERE status = 'OK'"
    assert_same_rows(
        lake.quality_reports.read(),
        fetch_sql_rows(connect_duckdb(odd_dir), expected_sql),
    )


def test_reports_default_to_audits_stored_in_lake(spark, lake, odd_dir):
    audits_df = read_audits(spark, odd_dir)
    lake.audit_documents.write(audits_df)
    requests_df, responses_df = (
        read_input(spark, odd_dir, name)
        for name in ("report_requests", "analysis_responses")
    )
    quality.publish_quality_reports(lake, requests_df, responses_df)
    report_scores = collect_sorted_values(
        lake.quality_reports.read(), "pipeline_run_id", "dq_score"
    )
    assert report_scores and set(report_scores) <= set(
        collect_sorted_values(audits_df, "pipeline_run_id", "dq_score")
    )
