"""DuckDB common table expressions (CTEs) shared by multiple queries."""

# Defines `valid_products` and `master`, which deduplicates to the first valid row per product.
PRODUCT_MASTER_CTE = """
valid_products AS (
    SELECT * FROM bronze_products
    WHERE trim(product_id, ' ') <> '' AND trim(product_name, ' ') <> ''
      AND trim(category, ' ') <> '' AND trim(brand, ' ') <> ''
),
master AS (
    SELECT * FROM valid_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY load_date NULLS FIRST, source_file_name, ingestion_timestamp, product_name, category, brand
    ) = 1
)"""

_VALIDATION_CTE = r"""
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY order_id
            ORDER BY run_number, load_date NULLS FIRST, source_file_name, ingestion_timestamp,
                customer_id NULLS FIRST, product_id NULLS FIRST, order_date NULLS FIRST,
                quantity NULLS FIRST, unit_price NULLS FIRST, order_status NULLS FIRST, pipeline_run_id
        ) AS copy_number,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(order_date AS TIMESTAMP) END AS ordered_at,
        lower(trim(order_status, ' ')) AS status
    FROM numbered_orders
),
checked AS (
    SELECT *,
        list_filter([
            CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'NULL_ORDER_ID' END,
            CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'NULL_CUSTOMER_ID' END,
            CASE WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'NULL_PRODUCT_ID' END,
            CASE WHEN ordered_at IS NULL THEN 'INVALID_ORDER_DATE' END,
            CASE WHEN quantity IS NULL THEN 'NULL_QUANTITY' WHEN quantity <= 0 THEN 'INVALID_QUANTITY' END,
            CASE WHEN unit_price IS NULL THEN 'NULL_UNIT_PRICE' WHEN unit_price <= 0 THEN 'INVALID_UNIT_PRICE' END,
            CASE WHEN status NOT IN ('completed', 'pending', 'cancelled') THEN 'INVALID_ORDER_STATUS' END,
            CASE WHEN copy_number > 1 AND trim(order_id, ' ') <> '' THEN 'DUPLICATE_ORDER_ID' END
        ], lambda fault: fault IS NOT NULL) AS faults
    FROM ranked
),
judged AS (
    SELECT *, faults[1] AS reason, coalesce(faults[1] = 'DUPLICATE_ORDER_ID', true) AS is_sound FROM checked
)"""

# Defines `judged`: each Bronze order with all failed rules in `faults` and the first in `reason`. The by-run
# variant reads from a caller-defined `numbered_orders` CTE, where a lower `run_number` ranks first.
VALIDATED_ORDERS_CTE = f"numbered_orders AS (SELECT *, 1 AS run_number FROM bronze_orders), {_VALIDATION_CTE}"
VALIDATED_ORDERS_BY_RUN_CTE = _VALIDATION_CTE

# Defines `curated`: valid orders enriched with product attributes. Requires the `judged` and `master` CTEs.
CURATED = """
curated AS (
    SELECT o.order_id, o.customer_id, o.product_id,
        coalesce(m.product_name, 'UNKNOWN') AS product_name,
        coalesce(m.category, 'UNKNOWN') AS category,
        coalesce(m.brand, 'UNKNOWN') AS brand,
        timezone('UTC', o.ordered_at) AS order_timestamp,
        o.ordered_at::DATE AS order_date,
        try_cast(o.quantity AS INTEGER) AS quantity,
        o.unit_price,
        o.quantity * o.unit_price AS order_amount,
        o.status AS order_status,
        o.load_date,
        'run_20260514_0' || o.run_number AS pipeline_run_id
    FROM judged o LEFT JOIN master m ON o.product_id = m.product_id
    WHERE o.reason IS NULL
)"""

SALES_CTE = """
sales AS (
    SELECT * FROM silver_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
      AND unit_price IS NOT NULL AND order_amount IS NOT NULL
)"""

MEASURES = """
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity,
    round(sum(order_amount), 2) AS total_sales"""

# Computes 100 * good / total, rounded half to even to two decimal places using integer arithmetic.
DQ_SCORE_EXPR = """
    CASE WHEN total = 0 THEN 0 ELSE (
        good * 10000 // total
        + (2 * (good * 10000 % total) + good * 10000 // total % 2 > total)::INTEGER
    ) / 100 END::DOUBLE"""

# Defines `arrivals` (one row per event record) and the ingest `requests` derived from them.
ARRIVALS_CTE = r"""
notifications AS (
    SELECT event_id, event_time, try_cast(payload AS JSON) AS body FROM arrival_events
),
event_records AS (
    SELECT event_id, event_time, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_index
    FROM (SELECT *, json_extract(body, '$.Records[*]') AS records FROM notifications)
),
arrivals AS (
    SELECT event_id, event_time, record_index,
        record ->> '$.s3.bucket.name' AS bucket,
        url_decode(replace(record ->> '$.s3.object.key', '+', ' ')) AS object_key
    FROM event_records
),
requests AS (
    SELECT event_id, event_time, object_key,
        's3://' || bucket || '/' || object_key AS source_file_path,
        CASE WHEN contains(object_key, '/orders/') THEN 'orders' ELSE 'products' END AS entity_type,
        regexp_extract(lower(object_key), '\.(json|csv)$', 1) AS file_type,
        strftime(timezone('UTC', event_time), 'run_%Y%m%d_%H%M%S_%f') AS pipeline_run_id
    FROM arrivals
    WHERE bucket IS NOT NULL AND regexp_matches(object_key, '(?i)\.(json|csv)$')
      AND regexp_matches(object_key, '/(orders|products)/')
)"""

# Defines `messages` (with a rejection `reason` if invalid) and `usable` (valid messages with execution names).
MESSAGES_CTE = """
delivered AS (
    SELECT batch_id, received_at, unnest(records) AS message, generate_subscripts(records, 1) - 1 AS record_index
    FROM queue_batches
),
messages AS (
    SELECT *,
        CASE WHEN json_type(request) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED_BODY'
            WHEN json_type(request, '$.source_file_path') IS DISTINCT FROM 'VARCHAR' THEN 'MISSING_PATH'
            WHEN json_type(request, '$.pipeline_run_id') IS DISTINCT FROM 'VARCHAR' THEN 'MISSING_RUN_ID'
        END AS reason
    FROM (SELECT *, try_cast(message.body AS JSON) AS request FROM delivered)
),
usable AS (
    SELECT batch_id, received_at, record_index,
        request ->> 'source_file_path' AS source_file_path,
        request ->> 'pipeline_run_id' AS pipeline_run_id,
        request ->> 'entity_type' AS entity_type,
        request ->> 'file_type' AS file_type,
        md5(source_file_path || pipeline_run_id) AS execution_name
    FROM messages WHERE reason IS NULL
)"""

# Defines `usable_audits` (all valid audits) and `audits` (the latest valid audit per run).
AUDITS_CTE = r"""
usable_audits AS (
    SELECT object_key, modified_at,
        audit ->> 'pipeline_run_id' AS pipeline_run_id,
        try_cast(audit ->> 'raw_orders_count' AS BIGINT) AS raw_orders_count,
        try_cast(audit ->> 'valid_orders_count' AS BIGINT) AS valid_orders_count,
        try_cast(audit ->> 'rejected_orders_count' AS BIGINT) AS rejected_orders_count,
        try_cast(audit ->> 'duplicate_orders_count' AS BIGINT) AS duplicate_orders_count,
        try_cast(audit ->> 'dq_score' AS DOUBLE) AS dq_score,
        audit ->> 'top_rejection_reason' AS top_rejection_reason,
        try_cast(regexp_extract(audit ->> 'load_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS load_date
    FROM (SELECT *, try_cast(content AS JSON) AS audit FROM audit_documents)
    WHERE json_type(audit, '$.pipeline_run_id') = 'VARCHAR'
      AND json_type(audit, '$.top_rejection_reason') = 'VARCHAR'
      AND json_type(audit, '$.raw_orders_count') IN ('BIGINT', 'UBIGINT')
      AND json_type(audit, '$.valid_orders_count') IN ('BIGINT', 'UBIGINT')
      AND json_type(audit, '$.rejected_orders_count') IN ('BIGINT', 'UBIGINT')
      AND json_type(audit, '$.duplicate_orders_count') IN ('BIGINT', 'UBIGINT')
      AND json_type(audit, '$.dq_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
audits AS (
    SELECT * FROM usable_audits
    QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY modified_at DESC, object_key DESC) = 1
)"""
