"""DuckDB SQL equivalents of the streaming queries, computing each final table in a single batch."""

from assaylake.queries.shared_sql import (
    ARRIVALS_CTE,
    VALIDATED_ORDERS_CTE,
    PRODUCT_MASTER_CTE,
    MEASURES,
    MESSAGES_CTE,
    SALES_CTE,
    DQ_SCORE_EXPR,
)

STREAM_INGEST_REQUESTS = f"""
WITH {ARRIVALS_CTE}
SELECT DISTINCT source_file_path, pipeline_run_id, entity_type, file_type,
    md5(source_file_path || pipeline_run_id) AS execution_name
FROM requests
"""

STREAM_EXECUTION_LEDGER = f"""
WITH {MESSAGES_CTE}
SELECT execution_name,
    first(source_file_path ORDER BY received_at, batch_id, record_index) AS source_file_path,
    first(pipeline_run_id ORDER BY received_at, batch_id, record_index) AS pipeline_run_id,
    count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM usable GROUP BY 1
"""

STREAM_CATEGORY_SALES = (
    f"WITH {SALES_CTE} SELECT order_date, category, {MEASURES} FROM sales GROUP BY 1, 2"
)

STREAM_PRODUCT_UPSERT = f"""
WITH {PRODUCT_MASTER_CTE}
SELECT product_id, product_name, category, brand, load_date, source_file_name, ingestion_timestamp
FROM valid_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY load_date DESC NULLS LAST, source_file_name DESC, ingestion_timestamp DESC,
        product_name DESC, category DESC, brand DESC
) = 1
"""

STREAM_QUALITY_WINDOWS = f"""
WITH {VALIDATED_ORDERS_CTE},
hours AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ingestion_timestamp))) AS window_start,
        count(*) AS total, count(*) FILTER (is_sound) AS good
    FROM judged GROUP BY 1
)
SELECT window_start, total AS raw_rows, good AS sound_rows, {DQ_SCORE_EXPR} AS dq_score, dq_score < 95 AS alert FROM hours
"""

STREAM_REPORT_LATENCY = """
SELECT request_id, q.pipeline_run_id,
    CASE WHEN response_id IS NULL THEN 'TIMED_OUT' ELSE 'ANSWERED' END AS status, response_id,
    (epoch_us(responded_at) - epoch_us(requested_at)) / 1e6 AS latency_seconds
FROM report_requests q LEFT JOIN analysis_responses a
    ON a.pipeline_run_id = q.pipeline_run_id
    AND responded_at BETWEEN requested_at AND requested_at + INTERVAL 300 SECONDS
WHERE q.pipeline_run_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY responded_at, response_id) = 1
"""
