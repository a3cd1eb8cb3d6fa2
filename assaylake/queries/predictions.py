"""Prediction and segmentation queries. Holdout scores are logged and stored with their baselines."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from assaylake.models.categories import predict_categories
from assaylake.models.demand import forecast_demand
from assaylake.models.evaluation import EvaluationResult
from assaylake.models.priorities import predict_priorities
from assaylake.models.segments import segment_customers
from assaylake.plans.scores import record_score
from assaylake.queries.inputs import (
    daily_run,
    create_empty_lake,
    read_audits,
    read_input,
    read_sales,
)

# Train/test cutoffs for audits and sales, respectively. Records at or after the cutoff are held out.
PRIORITY_TEST_FROM = datetime(2026, 2, 1, tzinfo=UTC)
FORECAST_FROM = date(2026, 2, 15)


def _scored_rows(model: str, evaluation: EvaluationResult) -> DataFrame:
    record_score(
        create_empty_lake(evaluation.rows.sparkSession), daily_run(), model, evaluation
    )
    return evaluation.rows


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and brand."""
    return _scored_rows(
        "product_category",
        predict_categories(read_input(spark, data_dir, "bronze_products")),
    )


def report_priority_prediction(
    spark: SparkSession, data_dir: str, test_from: datetime = PRIORITY_TEST_FROM
) -> DataFrame:
    """Predict each run's report priority from its audit."""
    responses = read_input(spark, data_dir, "analysis_responses")
    return _scored_rows(
        "report_priority",
        predict_priorities(read_audits(spark, data_dir), responses, test_from),
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return a two-week forecast of daily orders per category, along with the actuals."""
    return _scored_rows(
        "category_demand", forecast_demand(read_sales(spark, data_dir), start)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_sales(spark, data_dir))
