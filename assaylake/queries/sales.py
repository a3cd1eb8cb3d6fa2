"""Exact and approximate queries for sales and customer reports."""

from pyspark.sql import DataFrame, SparkSession

from assaylake import schemas
from assaylake.queries.inputs import create_empty_lake, read_input, read_sales
from assaylake.reports import customers, estimates, sales


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and sales by day."""
    return sales.daily_totals(read_sales(spark, data_dir))


def star_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by quarter, current category and brand, with subtotals and a grand total."""
    return sales.star_summary(
        read_sales(spark, data_dir), read_input(spark, data_dir, "dim_product")
    )


def sales_by_historic_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the category and brand in effect on each order date."""
    product_history = read_input(spark, data_dir, "dim_product")
    return sales.monthly_sales_point_in_time(
        read_sales(spark, data_dir), product_history
    )


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily sales, rolling seven-day sales and week-over-week ratio."""
    return sales.product_trends(read_sales(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales for each category and month."""
    return sales.top_products(read_sales(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly sales, share, rank and week-over-week ratio."""
    return sales.weekly_category_performance(read_sales(spark, data_dir))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily category sales by order status."""
    return sales.status_mix(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of total sales."""
    return sales.abc_classes(read_sales(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order arrival lag, which determines the lookback window for Gold refreshes."""
    return sales.arrival_lags(read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price is an outlier relative to the product's median price."""
    return sales.find_price_outliers(read_sales(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's recency, frequency and monetary value (RFM)."""
    return customers.customer_summaries(read_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales for each weekly customer cohort."""
    return customers.cohort_retention(read_sales(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct customers per category from stored daily sketches."""
    sketches = create_empty_lake(spark).reach_sketches
    sketches.replace(estimates.daily_reach_sketches(read_sales(spark, data_dir)))
    return estimates.customer_reach(sketches.read())


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per month and category."""
    return estimates.amount_quantiles(read_sales(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent order, customer and product IDs in Bronze."""
    return estimates.frequent_values(
        read_input(spark, data_dir, "bronze_orders"), list(schemas.ORDER_KEYS)
    )
