"""Tests for data quality scores, alerts, reconciliation and LLM calls. Model responses are mocked."""

import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import isnull, lit

from assaylake import Run, schemas
from assaylake.functions.measures import dq_score
from assaylake.operators.narration import (
    generate_model_narratives,
    generate_playbook_narratives,
)
from assaylake.operators.rules import Rule
from assaylake.plans import chain, maintenance, silver
from assaylake.plans.quality import raise_alerts, report_new_runs
from assaylake.queries import quality, quality_sql
from assaylake.queries.shared_sql import AUDITS_CTE, VALIDATED_ORDERS_CTE, DQ_SCORE_EXPR
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_values,
)
from tests.frames import create_df, order


def create_audit_documents_df(spark, **scores: float):
    default_metrics = dict.fromkeys(schemas.AUDIT_COUNTS, 1) | {
        "top_rejection_reason": "NONE"
    }
    rows = (
        default_metrics | {"pipeline_run_id": run_id, "dq_score": score}
        for run_id, score in scores.items()
    )
    return create_df(spark, schemas.AUDIT_DOCUMENT, rows)


def test_dq_score_rounds_half_to_even(spark):
    cases = {
        (0, 0): 0.0,
        (1, 800): 0.12,
        (3, 800): 0.38,
        (203, 20_000): 1.02,
        (18_999 * 10**9, 20_000 * 10**9): 95.0,
    }
    scores = (
        spark.range(1)
        .select(
            *(
                dq_score(lit(valid_count), lit(total_count))
                for valid_count, total_count in cases
            )
        )
        .first()
    )
    assert list(scores) == list(cases.values())


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir", "empty_dir"])
def test_run_produces_exactly_one_audit_record(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        WITH {VALIDATED_ORDERS_CTE},
        counted AS (
            SELECT count(*) AS total, total - count(reason) AS good,
                count(*) FILTER (reason = 'DUPLICATE_ORDER_ID') AS repeated
            FROM judged
        ),
        reasons AS (SELECT reason FROM judged WHERE reason IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        SELECT total, good, total - good, repeated, {DQ_SCORE_EXPR} AS score, coalesce((FROM reasons), 'NONE'), score < 95
        FROM counted
    """
    (audit,) = collect_rows(quality.silver_run_audit(spark, data_dir))
    assert audit.pop("audit_timestamp")
    expected_metrics = connect_duckdb(data_dir).execute(sql).fetchone()
    assert tuple(audit.values()) == (
        "run_20260514_01",
        *expected_metrics,
        date(2026, 5, 14),
    )


def test_alerts_include_metrics_for_each_run_below_threshold(spark, data_dir):
    sql = f"""
        SELECT * EXCLUDE (duplicate_orders_count, top_rejection_reason), 95 AS threshold
        FROM ({quality_sql.INGEST_RUN_QUALITY}) WHERE dq_score < 95
    """
    alerts = collect_rows(quality.quality_alerts(spark, data_dir))
    assert {alert.pop("subject") for alert in alerts} == {"Data Quality Alert"}
    for alert in alerts:
        message = alert.pop("message")
        assert all(str(value) in message for value in alert.values())
    assert_same_rows(alerts, fetch_sql_rows(connect_duckdb(data_dir), sql))


def test_alerts_fire_once_per_run_and_only_below_threshold(spark, lake):
    raise_alerts(lake, create_audit_documents_df(spark, low=94.99, level=95.0))
    raise_alerts(lake, create_audit_documents_df(spark, low=90.0, empty=0.0))
    assert collect_sorted_values(lake.alerts.read(), "pipeline_run_id", "dq_score") == [
        ("empty", 0.0),
        ("low", 94.99),
    ]


def test_custom_rule_rejects_orders_like_built_in_rules(spark, lake):
    orders_df = create_df(
        spark, schemas.BRONZE_ORDERS, [order("O1", order_status=None), order("O2")]
    )
    silver.extend_silver(
        lake,
        Run("strict"),
        orders_df,
        [Rule("NULL_STATUS", isnull("order_status"))],
        threshold=50,
    )
    assert collect_sorted_values(
        lake.rejected_orders.read(), "order_id", "rejection_reason"
    ) == [("O1", "NULL_STATUS")]
    assert lake.alerts.read().isEmpty()


def test_reconciliation_reports_missing_and_duplicate_rows(spark, lake):
    orders_df = create_df(
        spark, schemas.BRONZE_ORDERS, [order("O1"), order("O2", quantity=0)]
    )
    lake.bronze_orders.append(orders_df, "curated")
    chain.rebuild_from_bronze(lake, Run("one"))
    assert maintenance.reconcile_layers(lake) == []

    lake.bronze_orders.append(orders_df, "forgotten")
    lake.fact_sales.replace(
        lake.curated_orders.read().union(lake.curated_orders.read())
    )
    datasets = {
        discrepancy.split()[0] for discrepancy in maintenance.reconcile_layers(lake)
    }
    assert datasets == {"bronze_orders", "daily_product_sales", "category_sales"}


def test_each_usable_audit_produces_model_request_with_its_metrics(spark, data_dir):
    sql = f"WITH {AUDITS_CTE} SELECT * EXCLUDE (modified_at, load_date) FROM usable_audits"
    audits_by_key = {
        audit.pop("object_key"): audit
        for audit in fetch_sql_rows(connect_duckdb(data_dir), sql)
    }
    for request in collect_rows(quality.analysis_requests(spark, data_dir)):
        prompt = request["prompt"]
        assert all(
            f": {value}\n" in prompt
            for value in audits_by_key.pop(request["object_key"]).values()
        )
        assert all(
            keyword in prompt
            for keyword in (
                *schemas.ANALYSIS,
                "JSON",
                "markdown",
                "Low",
                "Medium",
                "High",
            )
        )
        message = {"role": "user", "content": [{"type": "text", "text": prompt}]}
        assert json.loads(request["request_body"]) == {
            "max_tokens": 700,
            "messages": [message],
        }
    assert not audits_by_key


def make_fake_model_client(call_log_dir: str):
    """Return a fake model client that logs each call and responds based on the run ID."""
    fields = list(schemas.ANALYSIS)

    def invoke_model(request_body: str) -> str:
        run_id = re.search(r"Run id: (\w+)", request_body)[1]
        with open(f"{call_log_dir}/{run_id}", "a") as log:
            is_first_call = log.tell() == 0
            log.write("x")
        if run_id == "down" or (run_id == "throttled" and is_first_call):
            raise ConnectionError
        analysis = json.dumps(
            dict.fromkeys(fields, f"About {run_id}") | {"priority": "Low"}
        )
        return json.dumps(
            {"content": [{"text": "Sorry?" if run_id == "chatty" else analysis}]}
        )

    return invoke_model


def test_model_calls_are_retried_and_failures_are_isolated(spark, tmp_path):
    audits_df = create_audit_documents_df(spark, fine=99.0, throttled=99.0, down=99.0)
    narratives_df = generate_model_narratives(
        audits_df, make_fake_model_client(str(tmp_path)), tasks=2, pause_seconds=0
    )
    assert collect_sorted_values(narratives_df, "status", "summary") == [
        ("BAD_ENVELOPE", None),
        ("OK", "About fine"),
        ("OK", "About throttled"),
    ]
    assert narratives_df.count() == 3
    assert {log.name: len(log.read_text()) for log in tmp_path.iterdir()} == {
        "fine": 1,
        "throttled": 2,
        "down": 3,
    }


def test_only_runs_without_a_report_are_sent_to_the_model(spark, lake, tmp_path):
    lake.audit_documents.write(create_audit_documents_df(spark, fine=80.0, chatty=90.0))
    for _ in range(2):
        report_new_runs(lake, make_fake_model_client(str(tmp_path)))
    assert collect_sorted_values(
        lake.quality_reports.read(), "dq_score", "recommendation"
    ) == [(80.0, "About fine")]
    assert [(tmp_path / run_id).read_text() for run_id in ("fine", "chatty")] == [
        "x",
        "xx",
    ]


def test_playbook_advice_covers_every_audited_run(spark, odd_dir):
    (run_count,) = (
        connect_duckdb(odd_dir)
        .execute(f"WITH {AUDITS_CTE} SELECT count(*) FROM audits")
        .fetchone()
    )
    advice = collect_rows(quality.audit_playbook_advice(spark, odd_dir))
    assert len(advice) == run_count and all(
        row[name] for row in advice for name in schemas.ANALYSIS
    )


def test_playbook_maps_rejection_reasons_to_root_causes_and_scores_to_priorities(spark):
    cases = {
        (9, 100.0, "NONE"): ("No order broke", "Low"),
        (9, 95.0, "DUPLICATE_ORDER_ID"): ("delivered again", "Low"),
        (9, 94.99, "INVALID_ORDER_DATE"): ("agreed format", "Medium"),
        (9, 80.0, "NULL_QUANTITY"): ("left empty", "Medium"),
        (9, 79.99, "INVALID_QUANTITY"): ("rules forbid", "High"),
        (0, 0.0, "NONE"): ("No orders arrived", "High"),
    }
    columns = (
        "pipeline_run_id",
        "raw_orders_count",
        "dq_score",
        "top_rejection_reason",
    )
    audits_df = create_df(
        spark,
        schemas.AUDIT_DOCUMENT,
        [dict(zip(columns, (str(index), *case))) for index, case in enumerate(cases)],
    )
    advice = collect_sorted_values(
        generate_playbook_narratives(audits_df),
        "pipeline_run_id",
        "root_cause",
        "priority",
    )
    for (_, cause, priority), (expected_cause, expected_priority) in zip(
        advice, cases.values(), strict=True
    ):
        assert expected_cause in cause and priority == expected_priority
