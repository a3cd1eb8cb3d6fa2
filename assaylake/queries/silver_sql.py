"""DuckDB SQL equivalents of the Silver queries."""

from assaylake.queries.shared_sql import (
    CURATED,
    VALIDATED_ORDERS_CTE,
    VALIDATED_ORDERS_BY_RUN_CTE,
    PRODUCT_MASTER_CTE,
)

BRONZE_TO_SILVER = f"WITH {VALIDATED_ORDERS_CTE}, {PRODUCT_MASTER_CTE}, {CURATED} SELECT * FROM curated"

SILVER_REJECTED_ORDERS = f"""
WITH {VALIDATED_ORDERS_CTE},
cleaned AS (
    SELECT * REPLACE (
        CASE WHEN trim(order_id, ' ') <> '' THEN order_id END AS order_id,
        CASE WHEN trim(customer_id, ' ') <> '' THEN customer_id END AS customer_id,
        CASE WHEN trim(product_id, ' ') <> '' THEN product_id END AS product_id
    ) FROM judged WHERE reason IS NOT NULL
)
SELECT order_id,
    json_merge_patch('{{}}', to_json(struct_pack(
        order_id, customer_id, product_id, order_date, quantity, unit_price, order_status
    )))::VARCHAR AS raw_record,
    reason AS rejection_reason, source_file_name, load_date, 'run_20260514_01' AS pipeline_run_id
FROM cleaned
"""

SILVER_REJECTED_PRODUCTS = """
WITH cleaned AS (
    SELECT * REPLACE (
        CASE WHEN trim(product_id, ' ') <> '' THEN product_id END AS product_id,
        CASE WHEN trim(product_name, ' ') <> '' THEN product_name END AS product_name,
        CASE WHEN trim(category, ' ') <> '' THEN category END AS category,
        CASE WHEN trim(brand, ' ') <> '' THEN brand END AS brand,
        strftime(timezone('UTC', ingestion_timestamp), '%Y-%m-%dT%H:%M:%S.%fZ') AS ingestion_timestamp
    ) FROM bronze_products
),
judged AS (
    SELECT *,
        CASE WHEN product_id IS NULL THEN 'NULL_PRODUCT_ID' WHEN product_name IS NULL THEN 'NULL_PRODUCT_NAME'
            WHEN category IS NULL THEN 'NULL_CATEGORY' WHEN brand IS NULL THEN 'NULL_BRAND' END AS rejection_reason
    FROM cleaned
)
SELECT product_id, json_merge_patch('{}', to_json(judged))::VARCHAR AS raw_record,
    rejection_reason, source_file_name, load_date, 'run_20260514_01' AS pipeline_run_id
FROM judged WHERE rejection_reason IS NOT NULL
"""

SILVER_INCREMENTAL_LOAD = f"""
WITH numbered_orders AS (
    SELECT *, CASE WHEN ingestion_timestamp < TIMESTAMPTZ '2026-04-10 00:00:00+00' THEN 1 ELSE 2 END AS run_number
    FROM bronze_orders
),
{VALIDATED_ORDERS_BY_RUN_CTE}
SELECT 'run_20260514_0' || run_number AS pipeline_run_id, load_date, coalesce(reason, 'CURATED') AS outcome,
    count(*) AS row_count
FROM judged GROUP BY 1, 2, 3
"""

SILVER_REPEAT_CLEANUP = """
SELECT * FROM silver_orders
QUALIFY order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id
    ORDER BY pipeline_run_id, customer_id, product_id, product_name, category, brand,
        order_timestamp NULLS FIRST, order_date NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
        order_amount NULLS FIRST, order_status NULLS FIRST, load_date NULLS FIRST
) = 1
"""

SILVER_UNKNOWN_PRODUCT_BACKFILL = f"""
WITH {PRODUCT_MASTER_CTE}
SELECT s.* REPLACE (
    coalesce(m.product_name, s.product_name) AS product_name,
    coalesce(m.category, s.category) AS category,
    coalesce(m.brand, s.brand) AS brand,
    CASE WHEN m.product_id IS NULL THEN s.pipeline_run_id ELSE 'run_20260514_01' END AS pipeline_run_id
)
FROM silver_orders s LEFT JOIN master m
    ON m.product_id = CASE WHEN (s.product_name, s.category, s.brand) = ('UNKNOWN', 'UNKNOWN', 'UNKNOWN')
        THEN s.product_id END
"""

ORDER_LATEST_STATE_UPSERT = f"""
WITH {VALIDATED_ORDERS_CTE}
SELECT order_id, customer_id, product_id, timezone('UTC', ordered_at) AS order_timestamp, quantity, unit_price,
    status AS order_status,
    min(ingestion_timestamp) OVER (PARTITION BY order_id) AS first_ingested,
    ingestion_timestamp AS last_ingested
FROM judged WHERE is_sound
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingestion_timestamp DESC, customer_id DESC, product_id DESC, order_date DESC, quantity DESC,
        unit_price DESC, judged.order_status DESC NULLS LAST
) = 1
"""

QUARANTINE_REPLAY = rf"""
WITH {VALIDATED_ORDERS_CTE},
reread AS (
    SELECT *, trim(order_date, ' ') AS spelled,
        CASE WHEN regexp_full_match(spelled, '\d{{4}}-\d\d-\d\d') THEN try_strptime(spelled, '%Y-%m-%d')
            WHEN regexp_full_match(spelled, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?Z?')
                THEN try_strptime(replace(spelled[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(spelled, '\d\d/\d\d/\d{{4}} \d\d:\d\d') THEN try_strptime(spelled, '%d/%m/%Y %H:%M')
        END AS reread_at
    FROM judged
    WHERE faults IN (['INVALID_ORDER_DATE'], ['INVALID_ORDER_DATE', 'DUPLICATE_ORDER_ID'])
)
SELECT order_id, customer_id, product_id, timezone('UTC', reread_at) AS order_timestamp, quantity, unit_price,
    quantity * unit_price AS order_amount, status AS order_status, source_file_name, load_date
FROM reread
WHERE reread_at IS NOT NULL AND order_id NOT IN (SELECT order_id FROM judged WHERE reason IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_date NULLS FIRST, source_file_name, customer_id, product_id, order_date, quantity, unit_price,
        reread.order_status NULLS FIRST
) = 1
"""

PRODUCT_MASTER = f"""
WITH {PRODUCT_MASTER_CTE},
counted AS (
    SELECT product_id, count(*) AS valid_rows, count(DISTINCT (product_name, category, brand)) AS variants
    FROM valid_products GROUP BY ALL
)
SELECT product_id, product_name, category, brand, source_file_name, load_date, valid_rows, variants
FROM master JOIN counted USING (product_id)
"""

PRODUCT_DUPLICATE_GROUPS = """
WITH RECURSIVE listings AS (
    SELECT DISTINCT product_id,
        lower(regexp_replace(trim(product_name, ' '), ' +', ' ', 'g')) AS listed_name,
        lower(regexp_replace(trim(brand, ' '), ' +', ' ', 'g')) AS listed_brand
    FROM bronze_products
    WHERE trim(product_id, ' ') <> '' AND trim(product_name, ' ') <> '' AND trim(brand, ' ') <> ''
),
reachable(product_id, other_id) AS (
    SELECT product_id, product_id FROM listings
    UNION
    SELECT r.product_id, b.product_id
    FROM reachable r JOIN listings a ON a.product_id = r.other_id JOIN listings b USING (listed_name, listed_brand)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(other_id) AS group_id FROM reachable GROUP BY ALL)
"""
