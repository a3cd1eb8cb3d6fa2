"""Models beat their baselines on held-out data, avoid test set leakage, and handle insufficient training data."""

import hashlib
import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, translate

from assaylake import Run, schemas
from assaylake.models.categories import predict_categories
from assaylake.models.demand import forecast_demand
from assaylake.models.segments import segment_customers
from assaylake.plans.scores import record_score
from assaylake.queries import predictions
from assaylake.queries.inputs import read_sales
from assaylake.queries.shared_sql import AUDITS_CTE, SALES_CTE
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_values,
)
from tests.frames import curated, day, create_df, product


def accuracy(
    rows: list[dict], label_col: str, constant_prediction: str | None = None
) -> float:
    test_rows = [row for row in rows if row["split"] == "test"]
    return sum(
        row[label_col] == (constant_prediction or row[f"predicted_{label_col}"])
        for row in test_rows
    ) / len(test_rows)


def is_held_out(product_id: str) -> bool:
    return hashlib.md5(product_id.encode()).hexdigest()[0] in "012"


def test_category_model_beats_majority_class_baseline(spark, sample_dir):
    rows = collect_rows(predictions.product_category_prediction(spark, sample_dir))
    ((majority_class, _),) = Counter(
        row["category"] for row in rows if row["split"] == "train"
    ).most_common(1)
    assert (
        accuracy(rows, "category") >= accuracy(rows, "category", majority_class) + 0.25
    )


def test_category_model_keeps_predictive_tokens_in_large_vocabulary(spark):
    token = translate(expr("CAST(id % 100000 AS string)"), "0123456789", "abcdefghij")
    synthetic_columns = {
        "product_id": col("id").cast("string"),
        "product_name": token,
        "category": expr("string(id % 4)"),
    }
    products_df = spark.range(300_000).withColumns(
        {name: lit(value) for name, value in product("").items()} | synthetic_columns
    )
    assert predict_categories(products_df).score > 0.92


def test_every_named_product_is_assigned_a_training_category(spark, odd_dir):
    sql = """
        SELECT product_id,
            CASE WHEN coalesce(trim(category, ' '), '') = '' THEN 'unlabelled'
                WHEN md5(product_id)[1] IN ('0', '1', '2') THEN 'test' ELSE 'train' END AS split,
            CASE WHEN trim(category, ' ') <> '' THEN category END AS category
        FROM bronze_products p
        WHERE trim(product_id, ' ') <> '' AND trim(product_name, ' ') <> '' AND trim(brand, ' ') <> ''
        QUALIFY 1 = row_number() OVER (
            PARTITION BY product_id
            ORDER BY load_date NULLS FIRST, source_file_name, ingestion_timestamp, product_name, p.category NULLS FIRST
        )
    """
    rows = collect_rows(predictions.product_category_prediction(spark, odd_dir))
    predicted_categories = {row.pop("predicted_category") for row in rows}
    assert predicted_categories <= {
        row["category"] for row in rows if row["split"] == "train"
    }
    assert_same_rows(rows, fetch_sql_rows(connect_duckdb(odd_dir), sql))


@pytest.mark.parametrize("trained_on", [["Kitchen", "Garden"], ["Kitchen"], [None]])
def test_held_out_categories_do_not_leak_into_training(spark, trained_on):
    products = [
        product(
            product_id,
            category=(
                "Secret"
                if is_held_out(product_id)
                else trained_on[index % len(trained_on)]
            ),
        )
        for index, product_id in enumerate(map(str, range(40)))
    ]
    result = predict_categories(create_df(spark, schemas.BRONZE_PRODUCTS, products))
    assert set(collect_sorted_values(result.rows, "predicted_category")) <= set(
        trained_on
    )
    assert not result.score


def test_priority_model_meets_accuracy_threshold_on_held_out_runs(spark, sample_dir):
    assert (
        accuracy(
            collect_rows(predictions.report_priority_prediction(spark, sample_dir)),
            "priority",
        )
        >= 0.7
    )


def test_every_audited_run_is_assigned_a_priority(spark, odd_dir):
    sql = f"WITH {AUDITS_CTE} SELECT pipeline_run_id, modified_at < '2026-02-01' FROM audits"
    is_before_cutoff = dict(connect_duckdb(odd_dir).sql(sql).fetchall())
    rows = collect_rows(predictions.report_priority_prediction(spark, odd_dir))
    assert sorted(row["pipeline_run_id"] for row in rows) == sorted(is_before_cutoff)
    for row in rows:
        split_if_labelled = (
            "train" if is_before_cutoff[row["pipeline_run_id"]] else "test"
        )
        assert row["split"] == (split_if_labelled if row["priority"] else "unlabelled")
        assert row["predicted_priority"] in ("Low", "Medium", "High")


def test_forecast_beats_seasonal_naive_baseline_and_both_scores_are_stored(
    spark, lake, sample_dir
):
    result = forecast_demand(read_sales(spark, sample_dir), predictions.FORECAST_FROM)
    total_abs_error = sum(
        abs(row["forecast_orders"] - row["actual_orders"])
        for row in collect_rows(result.rows)
    )
    record_score(lake, Run("weekly"), "demand", result)
    ((score, baseline_score),) = collect_sorted_values(
        lake.model_scores.read(), "score", "baseline_score"
    )
    assert score == pytest.approx(total_abs_error) and score < baseline_score


def test_forecast_includes_actuals_without_data_leakage(spark, data_dir):
    start_date = predictions.FORECAST_FROM
    sql = f"WITH {SALES_CTE} SELECT (category, order_date), count(DISTINCT order_id) FROM sales GROUP BY 1"
    demand = Counter(dict(connect_duckdb(data_dir).sql(sql).fetchall()))
    forecast_df = predictions.category_demand_forecast(spark, data_dir)
    expected = [
        (
            category,
            target_date,
            demand[category, target_date],
            demand[category, start_date + timedelta(days_ahead % 7 - 7)],
        )
        for category in sorted(
            {category for category, order_date in demand if order_date < start_date}
        )
        for days_ahead, target_date in enumerate(
            start_date + timedelta(days) for days in range(14)
        )
    ]
    assert collect_sorted_values(forecast_df, *forecast_df.columns[:4]) == expected
    assert all(
        0 <= forecast < math.inf
        for forecast in collect_sorted_values(forecast_df, "forecast_orders")
    )

    history_only_forecast_df = forecast_demand(
        read_sales(spark, data_dir).where(col("order_date") < start_date), start_date
    ).rows
    assert_same_rows(
        history_only_forecast_df.drop("actual_orders"),
        forecast_df.drop("actual_orders"),
    )


def test_forecast_follows_declining_category_trend_despite_overall_growth(spark):
    def generate_sales(category: str, daily_orders_expr: str):
        return spark.range(-70, 14).selectExpr(
            f"'{category}' AS category",
            f"date_add('{day(1)}', int(id)) AS order_date",
            f"explode(sequence(1, ({daily_orders_expr}) * if(pmod(id, 7) = 5, 2, 1))) AS order_id",
        )

    sales_df = generate_sales("rising", "900 + 6 * id").union(
        generate_sales("falling", "200 - 3 * id")
    )
    for row in collect_rows(forecast_demand(sales_df, day(1)).rows):
        assert row["forecast_orders"] == pytest.approx(row["actual_orders"], rel=0.04)


@pytest.mark.parametrize("seen_on", [day(1), date(1865, 1, 1), date(1, 1, 1)])
def test_forecast_is_finite_for_category_with_single_observation(spark, seen_on):
    sales_df = create_df(
        spark, schemas.CURATED_ORDERS, [curated("O1", order_date=seen_on)]
    )
    forecasts = collect_sorted_values(
        forecast_demand(sales_df, day(2)).rows, "forecast_orders"
    )
    assert len(forecasts) == 14 and all(
        0 <= forecast <= 1.001 for forecast in forecasts
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers_pdf = (
        predictions.customer_segments(spark, sample_dir).toArrow().to_pandas()
    )
    features = np.column_stack(
        [
            customers_pdf.recency_days,
            np.log1p(customers_pdf[["total_orders", "total_sales"]]),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == customers_pdf.segment) >= 0.95
    assert (
        np.square(features - centroids[customers_pdf.segment]).sum()
        <= 0.35 * np.square(features).sum()
    )


def test_every_paying_customer_has_rfm_metrics_and_a_segment(spark, odd_dir):
    sql = f"""
        WITH {SALES_CTE}
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
            count(DISTINCT order_id) AS total_orders, round(sum(order_amount), 2) AS total_sales
        FROM sales WHERE isfinite(order_amount) AND order_amount > 0 GROUP BY 1
    """
    rows = collect_rows(predictions.customer_segments(spark, odd_dir))
    assert {row.pop("segment") for row in rows} <= set(range(5))
    assert_same_rows(rows, fetch_sql_rows(connect_duckdb(odd_dir), sql))


@pytest.mark.parametrize("customers", [1, 7])
def test_customers_with_identical_features_share_a_segment(spark, customers):
    sales_df = create_df(
        spark,
        schemas.CURATED_ORDERS,
        [curated("O1", customer_id=f"C{n}") for n in range(customers)],
    )
    segments = collect_sorted_values(segment_customers(sales_df), "segment")
    assert len(segments) == customers and len(set(segments)) == 1


@pytest.mark.parametrize(
    "query",
    [
        predictions.product_category_prediction,
        predictions.report_priority_prediction,
        predictions.category_demand_forecast,
        predictions.customer_segments,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
