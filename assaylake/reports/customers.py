"""Customer reports over publishable sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, struct

from assaylake import schemas
from assaylake.functions.measures import sales_measures, total_sales
from assaylake.functions.times import week_start


def days_before_last_sale(sales: DataFrame, date_column: str) -> Column:
    """Return the number of days from `date_column` to the latest order date in `sales`."""
    return datediff(sales.select(F.max("order_date")).scalar(), date_column)


def customer_summaries(sales: DataFrame) -> DataFrame:
    """Return each customer's recency, frequency, spend and top category by units purchased."""
    totals = sales.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        *sales_measures(),
        count_distinct("product_id").alias("products"),
    )
    top_categories = (
        sales.groupBy("customer_id", "category")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("customer_id")
        .agg(F.min(struct(-col("units"), "category"))["category"].alias("top_category"))
    )
    return totals.join(top_categories, "customer_id").select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        days_before_last_sale(sales, "last_order_date").alias("recency_days"),
        *schemas.SALES_MEASURES,
        "products",
        "top_category",
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention and sales for customer cohorts defined by first order week.

    Both windows run over weekly aggregates, so each window partition has at most one row per week.
    """
    customer_weeks = sales.groupBy(
        "customer_id", week_start("order_date").alias("week")
    ).agg(F.sum("order_amount").alias("order_amount"))
    cohort_activity = (
        customer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"), total_sales())
    )
    # Every customer is active in their cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )
