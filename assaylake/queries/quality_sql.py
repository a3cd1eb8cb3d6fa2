"""DuckDB SQL equivalents of the data quality queries."""

from assaylake.queries.shared_sql import (
    AUDITS_CTE,
    VALIDATED_ORDERS_CTE,
    PRODUCT_MASTER_CTE,
    DQ_SCORE_EXPR,
)

_ANALYSES_CTE = """
texts AS (
    SELECT *, try_cast(body AS JSON) -> '$.content[0].text' AS text FROM analysis_responses
),
analyses AS (
    SELECT response_id, responded_at, pipeline_run_id, try_cast(text ->> '$' AS JSON) AS analysis,
        CASE WHEN json_type(text) IS DISTINCT FROM 'VARCHAR' THEN 'BAD_ENVELOPE'
            WHEN json_type(analysis) IS DISTINCT FROM 'OBJECT' THEN 'BAD_TEXT'
            WHEN json_type(analysis, ['summary', 'root_cause', 'business_impact', 'recommendation', 'priority'])
                IS DISTINCT FROM repeat(['VARCHAR'], 5) THEN 'MISSING_FIELD'
            WHEN (analysis ->> 'priority') NOT IN ('Low', 'Medium', 'High') THEN 'UNKNOWN_PRIORITY'
            ELSE 'OK' END AS status,
        CASE WHEN status IN ('OK', 'UNKNOWN_PRIORITY') THEN analysis END AS whole
    FROM texts
)"""

_ANALYSIS_FIELDS = """
    whole ->> 'summary' AS summary, whole ->> 'root_cause' AS root_cause,
    whole ->> 'business_impact' AS business_impact, whole ->> 'recommendation' AS recommendation,
    whole ->> 'priority' AS priority"""

INGEST_RUN_QUALITY = f"""
WITH {VALIDATED_ORDERS_CTE},
counted AS (
    SELECT pipeline_run_id, count(*) AS total, count(*) - count(reason) AS good,
        count(*) FILTER (reason = 'DUPLICATE_ORDER_ID') AS duplicates
    FROM judged GROUP BY 1
),
commonest AS (
    SELECT pipeline_run_id, reason FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY count(*) DESC, reason) = 1
)
SELECT pipeline_run_id, total AS raw_orders_count, good AS valid_orders_count, total - good AS rejected_orders_count,
    duplicates AS duplicate_orders_count, {DQ_SCORE_EXPR} AS dq_score, coalesce(reason, 'NONE') AS top_rejection_reason
FROM counted LEFT JOIN commonest USING (pipeline_run_id)
"""

REJECTION_HISTOGRAM = f"""
WITH {VALIDATED_ORDERS_CTE}
SELECT load_date, reason AS rejection_reason, count(*) AS rejected_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS share_of_rows
FROM judged GROUP BY 1, 2 QUALIFY reason IS NOT NULL
"""

ORDER_RULE_FAILURES = f"""
WITH {VALIDATED_ORDERS_CTE},
rules(rule, rule_number) AS (
    VALUES ('NULL_ORDER_ID', 1), ('NULL_CUSTOMER_ID', 2), ('NULL_PRODUCT_ID', 3), ('INVALID_ORDER_DATE', 4),
        ('NULL_QUANTITY', 5), ('INVALID_QUANTITY', 6), ('NULL_UNIT_PRICE', 7), ('INVALID_UNIT_PRICE', 8),
        ('INVALID_ORDER_STATUS', 9), ('DUPLICATE_ORDER_ID', 10)
)
SELECT rule, rule_number, count(reason) AS failing_rows, count(*) FILTER (reason = rule) AS first_rows,
    count(*) FILTER (len(faults) = 1) AS only_rows
FROM rules LEFT JOIN (SELECT unnest(faults) AS rule, faults, reason FROM judged) USING (rule)
GROUP BY 1, 2
"""

DUPLICATE_ORDER_KEYS = """
SELECT order_id, count(*) AS row_count, count(DISTINCT source_file_name) AS file_count,
    count(DISTINCT pipeline_run_id) AS run_count,
    count(DISTINCT (customer_id, product_id, order_date, quantity, unit_price, order_status)) AS variants,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM bronze_orders WHERE trim(order_id, ' ') <> '' GROUP BY 1 HAVING count(*) > 1
"""

ORDERS_LOST_TO_BAD_FIRST_COPY = f"""
WITH {VALIDATED_ORDERS_CTE}
SELECT order_id, bad.reason AS first_reason, bad.source_file_name AS first_file,
    good.source_file_name AS good_file, good.quantity * good.unit_price AS order_amount
FROM judged bad JOIN judged good USING (order_id)
WHERE bad.copy_number = 1 AND bad.reason IS NOT NULL AND good.reason = 'DUPLICATE_ORDER_ID'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY good.copy_number) = 1
"""

UNMATCHED_PRODUCTS = f"""
WITH {PRODUCT_MASTER_CTE},
unmatched AS (
    SELECT product_id, count(*) AS order_rows,
        count(DISTINCT order_id) FILTER (trim(order_id, ' ') <> '') AS order_ids,
        (SELECT min(m.product_id) FROM master m
         WHERE lower(trim(m.product_id, ' ')) = lower(trim(o.product_id, ' '))) AS suggested_id
    FROM bronze_orders o
    WHERE trim(product_id, ' ') <> '' AND product_id NOT IN (SELECT product_id FROM master)
    GROUP BY 1
)
SELECT product_id,
    CASE WHEN product_id IN (SELECT product_id FROM bronze_products) THEN 'PRODUCT_REJECTED'
        WHEN suggested_id IS NOT NULL THEN 'SPELLING' ELSE 'NEVER_DELIVERED' END AS cause,
    suggested_id, order_rows, order_ids
FROM unmatched
"""

AUDIT_HISTORY = f"""
WITH {AUDITS_CTE} SELECT pipeline_run_id, * EXCLUDE (pipeline_run_id, modified_at) FROM audits
"""

QUALITY_SCORE_TREND = f"""
WITH {AUDITS_CTE},
days AS (
    SELECT timezone('UTC', modified_at)::DATE AS audit_date, count(*) AS runs,
        count(*) FILTER (dq_score < 95) AS alert_runs,
        sum(raw_orders_count)::BIGINT AS raw_rows, sum(valid_orders_count)::BIGINT AS valid_rows
    FROM audits GROUP BY 1
)
SELECT *, coalesce(100 * valid_rows / nullif(raw_rows, 0), 0) AS day_score,
    coalesce(100 * sum(valid_rows) OVER week / nullif(sum(raw_rows) OVER week, 0), 0) AS week_score
FROM days WINDOW week AS (ORDER BY audit_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

QUALITY_INCIDENTS = f"""
WITH {AUDITS_CTE},
alerting AS (
    SELECT *,
        row_number() OVER (ORDER BY pipeline_run_id)
            - row_number() OVER (PARTITION BY dq_score < 95 ORDER BY pipeline_run_id) AS incident,
        pipeline_run_id = max(pipeline_run_id) OVER () AS is_last
    FROM audits WHERE raw_orders_count <> 0 QUALIFY dq_score < 95
)
SELECT min(pipeline_run_id) AS first_run_id, max(pipeline_run_id) AS last_run_id, count(*) AS runs,
    sum(rejected_orders_count)::BIGINT AS rejected_rows, min(dq_score) AS worst_score,
    first(top_rejection_reason ORDER BY alike DESC, top_rejection_reason) AS main_reason, bool_or(is_last) AS is_open
FROM (SELECT *, count(*) OVER (PARTITION BY incident, top_rejection_reason) AS alike FROM alerting)
GROUP BY incident
"""

AUDIT_SILVER_RECONCILIATION = f"""
WITH {AUDITS_CTE},
written AS (SELECT pipeline_run_id, count(*) AS n, count(DISTINCT order_id) AS ids FROM silver_orders GROUP BY 1)
SELECT pipeline_run_id,
    CASE WHEN valid_orders_count IS NULL THEN 'NO_AUDIT'
        WHEN n IS NULL AND valid_orders_count > 0 THEN 'NOTHING_WRITTEN'
        WHEN n < valid_orders_count THEN 'ROWS_MISSING' ELSE 'ROWS_EXTRA' END AS problem,
    valid_orders_count AS audited_rows, coalesce(n, 0) AS stored_rows, coalesce(ids, 0) AS stored_orders
FROM audits FULL JOIN written USING (pipeline_run_id)
WHERE valid_orders_count IS DISTINCT FROM coalesce(n, 0)
"""

ANALYSIS_RESPONSE_PARSING = f"""
WITH {_ANALYSES_CTE} SELECT response_id, pipeline_run_id, status, {_ANALYSIS_FIELDS} FROM analyses
"""

AUDIT_TO_QUALITY_REPORT = f"""
WITH {AUDITS_CTE}, {_ANALYSES_CTE},
wanted AS (
    SELECT pipeline_run_id AS run_id,
        coalesce(audit_json_key, 'gold/audit_json/' || pipeline_run_id || '.json') AS object_key
    FROM report_requests WHERE pipeline_run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY requested_at DESC, request_id DESC) = 1
),
latest AS (
    SELECT pipeline_run_id AS run_id, analysis FROM analyses WHERE whole IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY responded_at DESC, response_id DESC) = 1
),
joined AS (
    SELECT run_id, a.*,
        CASE WHEN d.content IS NULL THEN 'NO_AUDIT' WHEN a.dq_score IS NULL THEN 'BAD_AUDIT'
            WHEN analysis IS NULL THEN 'NO_ANALYSIS' ELSE 'OK' END AS status,
        CASE WHEN status = 'OK' THEN analysis END AS whole
    FROM wanted LEFT JOIN audit_documents d USING (object_key) LEFT JOIN usable_audits a USING (object_key)
        LEFT JOIN latest USING (run_id)
)
SELECT run_id AS pipeline_run_id, status, dq_score, raw_orders_count, valid_orders_count, rejected_orders_count,
    duplicate_orders_count, top_rejection_reason, {_ANALYSIS_FIELDS}
FROM joined
"""

RUN_DOCUMENT_STORE = f"""
SELECT 'gold/audit_json/' || pipeline_run_id || '.json' AS object_key, 'AUDIT' AS kind, * EXCLUDE (object_key)
FROM ({AUDIT_HISTORY})
UNION ALL BY NAME
SELECT 'gold/ai_pipeline_analysis/' || pipeline_run_id || '.json' AS object_key, 'REPORT' AS kind, * EXCLUDE (status)
FROM ({AUDIT_TO_QUALITY_REPORT}) WHERE status = 'OK'
"""
