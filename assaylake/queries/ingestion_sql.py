"""DuckDB SQL equivalents of the ingestion queries."""

from assaylake import schemas
from assaylake.queries.shared_sql import ARRIVALS_CTE, MESSAGES_CTE

ARRIVALS_TO_INGEST_REQUESTS = f"""
WITH {ARRIVALS_CTE}
SELECT event_id, source_file_path, entity_type, file_type, pipeline_run_id FROM requests
"""

ARRIVAL_ROUTING_OUTCOMES = rf"""
WITH {ARRIVALS_CTE}
SELECT event_id, record_index::INTEGER AS record_index, bucket, object_key,
    CASE WHEN bucket IS NULL OR object_key IS NULL THEN 'INCOMPLETE_RECORD'
        WHEN ends_with(object_key, '/') THEN 'FOLDER'
        WHEN NOT regexp_matches(object_key, '(?i)\.(json|csv)$') THEN 'UNSUPPORTED_TYPE'
        WHEN contains(object_key, '/orders/') THEN 'ORDERS'
        WHEN contains(object_key, '/products/') THEN 'PRODUCTS'
        ELSE 'UNSUPPORTED_ENTITY' END AS outcome
FROM arrivals
UNION
SELECT event_id, -1, NULL, NULL, CASE WHEN json_type(body) = 'OBJECT' THEN 'NO_RECORDS' ELSE 'MALFORMED' END
FROM notifications WHERE event_id NOT IN (SELECT event_id FROM arrivals)
"""

QUEUE_TO_EXECUTIONS = f"""
WITH {MESSAGES_CTE}
SELECT execution_name, source_file_path, pipeline_run_id, entity_type, file_type, received_at FROM usable
QUALIFY row_number() OVER (PARTITION BY execution_name ORDER BY received_at, batch_id, record_index) = 1
"""

QUEUE_DEAD_LETTERS = f"""
WITH {MESSAGES_CTE}
SELECT batch_id, record_index::INTEGER AS record_index, received_at, message.message_id, message.body, reason
FROM messages WHERE reason IS NOT NULL
"""

LANDING_ARRIVAL_RECONCILIATION = rf"""
WITH {ARRIVALS_CTE},
announced AS (
    SELECT source_file_path, count(DISTINCT event_id) AS events, min(event_time) AS first_event_time
    FROM requests GROUP BY ALL
),
landed AS (
    SELECT 's3://' || bucket || '/' || object_key AS source_file_path, bucket FROM landing_files
    WHERE regexp_matches(object_key, '(?i)\.(json|csv)$') AND regexp_matches(object_key, '/(orders|products)/')
)
SELECT source_file_path,
    CASE WHEN announced.events IS NULL THEN 'NOT_ANNOUNCED' WHEN bucket IS NULL THEN 'FILE_MISSING'
        WHEN announced.events > 1 THEN 'ANNOUNCED_AGAIN' END AS problem,
    coalesce(announced.events, 0) AS events, first_event_time
FROM landed FULL JOIN announced USING (source_file_path)
WHERE problem IS NOT NULL
"""

REQUEST_LOAD_RECONCILIATION = f"""
WITH {MESSAGES_CTE},
asked AS (SELECT pipeline_run_id, count(*) AS n, min(received_at) AS earliest FROM usable GROUP BY ALL),
o AS (SELECT pipeline_run_id, count(*) AS n, min(ingestion_timestamp) AS earliest FROM bronze_orders GROUP BY ALL),
p AS (SELECT pipeline_run_id, count(*) AS n, min(ingestion_timestamp) AS earliest FROM bronze_products GROUP BY ALL)
SELECT pipeline_run_id,
    CASE WHEN asked.n IS NULL THEN 'NOT_REQUESTED' WHEN coalesce(o.n, p.n) IS NULL THEN 'NOT_LOADED'
        ELSE 'LOADED' END AS status,
    coalesce(asked.n, 0) AS deliveries, coalesce(o.n, 0) AS order_rows, coalesce(p.n, 0) AS product_rows,
    (epoch_us(least(o.earliest, p.earliest)) - epoch_us(asked.earliest)) / 1e6 AS delay_seconds
FROM asked FULL JOIN o USING (pipeline_run_id) FULL JOIN p USING (pipeline_run_id)
"""

BRONZE_COLUMN_PROFILE = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
        count(DISTINCT {column}) + (count(*) > count({column}))::BIGINT AS distinct_count
    FROM {table}
    """
    for table, schema in (
        ("bronze_orders", schemas.BRONZE_ORDERS),
        ("bronze_products", schemas.BRONZE_PRODUCTS),
    )
    for column in schema
)

BRONZE_COMPACTION = "SELECT * FROM bronze_orders"
