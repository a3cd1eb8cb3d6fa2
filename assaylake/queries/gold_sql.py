"""DuckDB reference SQL for the Gold queries."""

from assaylake.queries.quality_sql import INGEST_RUN_QUALITY
from assaylake.queries.shared_sql import (
    CURATED,
    VALIDATED_ORDERS_CTE,
    VALIDATED_ORDERS_BY_RUN_CTE,
    PRODUCT_MASTER_CTE,
    MEASURES,
    SALES_CTE,
)

_INCOMING_CTE = """
incoming AS (
    SELECT product_id, product_name, category, brand,
        DATE '2026-05-14' AS effective_date, DATE '9999-12-31' AS end_date, true AS is_current
    FROM sales
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY load_date DESC NULLS LAST, order_timestamp DESC NULLS LAST, order_id DESC,
            product_name DESC, category DESC, brand DESC
    ) = 1
)"""

CLEAN_DAILY_PRODUCT_SALES = f"""
WITH {VALIDATED_ORDERS_CTE}, {PRODUCT_MASTER_CTE}, {CURATED}
SELECT order_date, product_id, product_name, category, {MEASURES}, pipeline_run_id
FROM curated WHERE quantity IS NOT NULL GROUP BY ALL
"""

SILVER_TO_GOLD = f"""
WITH {SALES_CTE}
SELECT order_date, product_id, product_name, category, {MEASURES}, 'run_20260514_01' AS pipeline_run_id
FROM sales GROUP BY 1, 2, 3, 4
"""

GOLD_CATEGORY_SALES = f"""
WITH {SALES_CTE}
SELECT order_date, category, {MEASURES}, 'run_20260514_01' AS pipeline_run_id FROM sales GROUP BY 1, 2
"""

GOLD_FACT_SALES = f"""
WITH {SALES_CTE}
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, order_amount FROM sales
"""

GOLD_DIM_DATE = f"""
WITH {SALES_CTE}
SELECT DISTINCT order_date, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
    quarter(order_date)::INTEGER AS quarter
FROM sales
"""

GOLD_DIM_PRODUCT_FIRST_LOAD = (
    f"WITH {SALES_CTE}, {_INCOMING_CTE} SELECT * FROM incoming"
)

GOLD_DIM_PRODUCT_MERGE = f"""
WITH {SALES_CTE}, {_INCOMING_CTE},
changed AS (
    SELECT product_id FROM incoming i JOIN dim_product d USING (product_id)
    WHERE d.is_current AND (i.product_name, i.category, i.brand) <> (d.product_name, d.category, d.brand)
),
flagged AS (SELECT *, is_current AND product_id IN (FROM changed) AS closes FROM dim_product)
SELECT product_id, product_name, category, brand, effective_date,
    CASE WHEN closes THEN DATE '2026-05-14' ELSE end_date END AS end_date, is_current AND NOT closes AS is_current
FROM flagged
UNION ALL
SELECT * FROM incoming
WHERE product_id IN (FROM changed) OR product_id NOT IN (SELECT product_id FROM dim_product WHERE is_current)
"""

GOLD_LATE_ORDER_REFRESH = f"""
WITH {SALES_CTE}
SELECT order_date, product_id, product_name, category, {MEASURES},
    CASE WHEN order_date IN (SELECT order_date FROM sales WHERE load_date >= DATE '2026-02-26')
        THEN 'run_20260514_02' ELSE 'run_20260514_01' END AS pipeline_run_id
FROM sales GROUP BY 1, 2, 3, 4
"""

GOLD_BACKFILL_REFRESH = f"""
WITH {SALES_CTE}, {PRODUCT_MASTER_CTE},
backfilled AS (
    SELECT s.* REPLACE (coalesce(m.category, s.category) AS category), m.product_id IS NOT NULL AS is_backfilled
    FROM sales s LEFT JOIN master m
        ON m.product_id = CASE WHEN (s.product_name, s.category, s.brand) = ('UNKNOWN', 'UNKNOWN', 'UNKNOWN')
            THEN s.product_id END
)
SELECT order_date, category, {MEASURES},
    CASE WHEN order_date IN (SELECT order_date FROM backfilled WHERE is_backfilled)
        THEN 'run_20260514_02' ELSE 'run_20260514_01' END AS pipeline_run_id
FROM backfilled GROUP BY 1, 2
"""

CATALOG_FACT_APPEND = f"WITH {SALES_CTE} SELECT order_date, count(*) AS row_count, {MEASURES} FROM sales GROUP BY 1"

DIM_PRODUCT_REBUILD = f"""
WITH {PRODUCT_MASTER_CTE},
daily AS (
    SELECT product_id, product_name, category, brand,
        coalesce(load_date, timezone('UTC', ingestion_timestamp)::DATE) AS effective_date
    FROM valid_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id, effective_date
        ORDER BY ingestion_timestamp DESC, source_file_name DESC, product_name DESC, category DESC, brand DESC
    ) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY [product_name, category, brand] IS DISTINCT FROM
        lag([product_name, category, brand]) OVER (PARTITION BY product_id ORDER BY effective_date)
)
SELECT *, lead(effective_date, 1, DATE '9999-12-31') OVER later AS end_date,
    lead(effective_date) OVER later IS NULL AS is_current
FROM starts WINDOW later AS (PARTITION BY product_id ORDER BY effective_date)
"""

PRODUCT_CHANGES = f"""
WITH {SALES_CTE}
SELECT DISTINCT product_id,
    d.product_name AS old_product_name, d.category AS old_category, d.brand AS old_brand,
    s.product_name AS new_product_name, s.category AS new_category, s.brand AS new_brand
FROM sales s JOIN dim_product d USING (product_id)
WHERE d.is_current AND (s.product_name, s.category, s.brand) <> (d.product_name, d.category, d.brand)
"""

DIM_PRODUCT_INTEGRITY = """
WITH compared AS (
    SELECT *, end_date > effective_date AS lasts,
        max(end_date) OVER (
            PARTITION BY product_id, end_date > effective_date ORDER BY effective_date, end_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM dim_product
)
SELECT product_id, count(*) AS versions,
    count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (NOT lasts) AS empty_versions,
    count(*) FILTER (is_current <> (end_date = DATE '9999-12-31')) AS flag_errors,
    count(*) FILTER (lasts AND effective_date < covered_until) AS overlap_count,
    count(*) FILTER (lasts AND effective_date > covered_until) AS gap_count
FROM compared GROUP BY 1
HAVING current_rows <> 1 OR empty_versions + flag_errors + overlap_count + gap_count > 0
"""

LAYER_RECONCILIATION = f"""
WITH {VALIDATED_ORDERS_CTE}, {PRODUCT_MASTER_CTE}, {CURATED},
facts AS (SELECT * FROM curated WHERE quantity IS NOT NULL),
by_product AS (SELECT {MEASURES} FROM facts GROUP BY order_date, product_id, product_name, category),
by_category AS (SELECT {MEASURES} FROM facts GROUP BY order_date, category)
SELECT 'fact_sales' AS dataset, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    round(coalesce(sum(order_amount), 0), 2) AS total_sales
FROM facts
UNION ALL
SELECT 'daily_product_sales', count(*), coalesce(sum(total_quantity), 0)::BIGINT,
    round(coalesce(sum(total_sales), 0), 2)
FROM by_product
UNION ALL
SELECT 'category_sales', count(*), coalesce(sum(total_quantity), 0)::BIGINT, round(coalesce(sum(total_sales), 0), 2)
FROM by_category
UNION ALL SELECT 'bronze_orders', count(*), NULL, NULL FROM bronze_orders
UNION ALL SELECT 'rejected_orders', count(reason), NULL, NULL FROM judged
UNION ALL SELECT 'curated_orders', count(*), NULL, NULL FROM curated
"""

INGEST_RUN_ROLLBACK = f"""
WITH withdrawn AS (SELECT pipeline_run_id FROM ({INGEST_RUN_QUALITY}) WHERE dq_score < 95),
facts_before AS (
    WITH {VALIDATED_ORDERS_CTE}
    SELECT order_id, pipeline_run_id, ordered_at::DATE AS order_date FROM judged
    WHERE reason IS NULL AND quantity < 2 ** 31
),
numbered_orders AS (SELECT *, 1 AS run_number FROM bronze_orders ANTI JOIN withdrawn USING (pipeline_run_id)),
{VALIDATED_ORDERS_BY_RUN_CTE}, {PRODUCT_MASTER_CTE}, {CURATED},
facts_after AS (
    SELECT order_id, pipeline_run_id, ordered_at::DATE FROM judged WHERE reason IS NULL AND quantity < 2 ** 31
),
changed AS ((FROM facts_before EXCEPT FROM facts_after) UNION (FROM facts_after EXCEPT FROM facts_before))
SELECT order_date, category, {MEASURES},
    if(order_date IN (SELECT order_date FROM changed), 'run_20260514_02', 'run_20260514_01') AS pipeline_run_id
FROM curated WHERE quantity IS NOT NULL GROUP BY 1, 2
"""
