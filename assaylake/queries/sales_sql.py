"""DuckDB SQL equivalents of the exact sales and customer queries."""

from assaylake.queries.shared_sql import MEASURES, SALES_CTE

DAILY_SALES = f"WITH {SALES_CTE} SELECT order_date, {MEASURES} FROM sales GROUP BY 1"

STAR_SALES_SUMMARY = f"""
WITH {SALES_CTE},
current_products AS (
    SELECT * FROM dim_product WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY effective_date DESC, product_name DESC, category DESC, brand DESC
    ) = 1
),
facts AS (
    SELECT s.* EXCLUDE (category, brand), year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
        coalesce(d.category, 'UNKNOWN') AS category, coalesce(d.brand, 'UNKNOWN') AS brand
    FROM sales s LEFT JOIN current_products d USING (product_id)
)
SELECT (4 - bit_count(grouping(year, quarter, category, brand)))::INTEGER AS level, year, quarter, category, brand,
    {MEASURES}, count(DISTINCT customer_id) AS customers
FROM facts GROUP BY ROLLUP (year, quarter, category, brand) HAVING count(*) > 0
"""

SALES_BY_HISTORIC_CATEGORY = f"""
WITH {SALES_CTE},
facts AS (
    SELECT s.* EXCLUDE (category, brand), v.*
    FROM sales s LEFT JOIN LATERAL (
        SELECT category, brand FROM dim_product d
        WHERE d.product_id = s.product_id AND effective_date <= s.order_date AND s.order_date < end_date
        ORDER BY effective_date DESC, product_name DESC, category DESC, brand DESC LIMIT 1
    ) v ON true
)
SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(category, 'UNKNOWN') AS category,
    coalesce(brand, 'UNKNOWN') AS brand, {MEASURES}, count(*) - count(facts.category) AS rows_without_version
FROM facts GROUP BY 1, 2, 3
"""

PRODUCT_SALES_TREND = f"""
WITH {SALES_CTE},
daily AS (SELECT product_id, order_date, sum(order_amount) AS amount FROM sales GROUP BY 1, 2)
SELECT product_id, d.order_date,
    round(sum(e.amount) FILTER (e.order_date = d.order_date), 2) AS day_sales,
    round(sum(e.amount) FILTER (e.order_date > d.order_date - 7), 2) AS week_sales,
    round(coalesce(sum(e.amount) FILTER (e.order_date <= d.order_date - 7), 0), 2) AS previous_week_sales,
    week_sales / nullif(previous_week_sales, 0) AS week_ratio
FROM daily d JOIN daily e USING (product_id)
WHERE e.order_date BETWEEN d.order_date - 13 AND d.order_date
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
WITH {SALES_CTE},
totals AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, product_id, {MEASURES}
    FROM sales GROUP BY 1, 2, 3
)
SELECT order_month, category,
    row_number() OVER (PARTITION BY order_month, category ORDER BY total_sales DESC, product_id)::INTEGER AS sales_rank,
    product_id, total_orders, total_quantity, total_sales
FROM totals QUALIFY sales_rank <= 10
"""

CATEGORY_PERFORMANCE = f"""
WITH {SALES_CTE},
weekly AS (SELECT date_trunc('week', order_date)::DATE AS week_start, category, {MEASURES} FROM sales GROUP BY 1, 2)
SELECT w.*,
    w.total_sales / nullif(sum(w.total_sales) OVER (PARTITION BY w.week_start), 0) AS sales_share,
    rank() OVER (PARTITION BY w.week_start ORDER BY w.total_sales DESC)::INTEGER AS sales_rank,
    w.total_sales / nullif(p.total_sales, 0) AS previous_week_ratio
FROM weekly w LEFT JOIN weekly p ON p.category = w.category AND p.week_start = w.week_start - 7
"""

ORDER_STATUS_MIX = f"""
WITH {SALES_CTE}
SELECT order_date, category,
    round(coalesce(sum(order_amount) FILTER (order_status = 'completed'), 0), 2) AS completed_sales,
    round(coalesce(sum(order_amount) FILTER (order_status = 'pending'), 0), 2) AS pending_sales,
    round(coalesce(sum(order_amount) FILTER (order_status = 'cancelled'), 0), 2) AS cancelled_sales,
    round(coalesce(sum(order_amount)
        FILTER (coalesce(order_status, '') NOT IN ('completed', 'pending', 'cancelled')), 0), 2) AS other_sales,
    count(*) FILTER (order_status = 'cancelled') / count(*) AS cancelled_share
FROM sales GROUP BY 1, 2
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALES_CTE},
totals AS (
    SELECT product_id, round(sum(order_amount), 2) AS total_sales, round(total_sales * 100)::BIGINT AS cents
    FROM sales WHERE isfinite(order_amount) AND order_amount > 0 GROUP BY 1
),
ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, sum(cents) OVER by_sales AS so_far, sum(cents) OVER () AS total
    FROM totals WINDOW by_sales AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, total_sales, sales_rank, so_far / nullif(total, 0) AS cumulative_share,
    CASE WHEN (so_far - cents) * 100 < total * 80 THEN 'A' WHEN (so_far - cents) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {SALES_CTE},
lags AS (
    SELECT (load_date - order_date)::INTEGER AS lag_days, count(*) AS row_count,
        count(DISTINCT order_date) AS order_dates, round(sum(order_amount), 2) AS total_sales
    FROM sales WHERE load_date IS NOT NULL GROUP BY 1
)
SELECT *, sum(row_count) OVER (ORDER BY lag_days) / sum(row_count) OVER () AS cumulative_share FROM lags
"""

PRICE_OUTLIERS = f"""
WITH {SALES_CTE},
priced AS (SELECT * FROM sales WHERE isfinite(unit_price) AND unit_price > 0),
medians AS (SELECT product_id, median(unit_price) AS median_price FROM priced GROUP BY 1 HAVING count(*) >= 5)
SELECT order_id, product_id, order_date, unit_price, median_price,
    CASE WHEN unit_price > median_price THEN 'HIGH' ELSE 'LOW' END AS direction
FROM priced JOIN medians USING (product_id)
WHERE unit_price > 10 * median_price OR unit_price * 10 < median_price
"""

CUSTOMER_ORDER_SUMMARY = f"""
WITH {SALES_CTE}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    ((SELECT max(order_date) FROM sales) - max(order_date))::INTEGER AS recency_days,
    {MEASURES}, count(DISTINCT product_id) AS products, first(category ORDER BY units DESC, category) AS top_category
FROM (SELECT *, sum(quantity) OVER (PARTITION BY customer_id, category) AS units FROM sales)
GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {SALES_CTE},
dated AS (
    SELECT *, date_trunc('week', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_week FROM sales
),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_week, ((order_date - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    round(sum(order_amount), 2) AS total_sales
FROM dated JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""
