"""Approximate aggregations stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from assaylake import schemas
from assaylake.queries import sales
from assaylake.queries.shared_sql import SALES_CTE
from assaylake.reports.estimates import frequent_values
from tests.comparison import connect_duckdb, collect_rows, fetch_sql_rows
from tests.frames import stored_rows


def test_customer_reach_is_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {SALES_CTE}, grains(grain) AS (VALUES ('DAY'), ('MONTH'), ('ALL'))
        SELECT grain, CASE grain WHEN 'DAY' THEN order_date WHEN 'MONTH' THEN date_trunc('month', order_date)::DATE END,
            category, count(*), count(DISTINCT customer_id)
        FROM sales, grains GROUP BY ALL
    """
    exact_counts = {
        row[:4]: row[4] for row in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    estimates = [
        tuple(row.values())
        for row in collect_rows(sales.approx_customer_reach(spark, data_dir))
    ]
    assert Counter(row[:4] for row in estimates) == Counter(exact_counts.keys())
    for *group_key, approx_count in estimates:
        assert approx_count == pytest.approx(
            exact_counts[tuple(group_key)], rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        WITH {SALES_CTE}
        SELECT date_trunc('month', order_date)::DATE AS month, category, list_sort(list(order_amount)) AS amounts
        FROM sales WHERE isfinite(order_amount) GROUP BY ALL
    """
    amounts_by_group = {
        (row["month"], row["category"]): row["amounts"]
        for row in fetch_sql_rows(connect_duckdb(data_dir), sql)
    }
    for row in collect_rows(sales.approx_order_amount_quantiles(spark, data_dir)):
        amounts = amounts_by_group.pop((row["order_month"], row["category"]))
        count = len(amounts)
        assert (row["row_count"], row["min_amount"], row["max_amount"]) == (
            count,
            amounts[0],
            amounts[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not amounts_by_group


def assert_frequent_values(
    actual: list[dict], exact_counts: Counter, total_rows: int
) -> None:
    estimates = {
        (row["column_name"], row["key_value"]): row["estimated_rows"] for row in actual
    }
    assert len(estimates) == len(actual) and {row["total_rows"] for row in actual} == {
        total_rows
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * total_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.001 * total_rows
            and abs(estimate - exact_counts[key]) <= 0.001 * total_rows
        )


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    orders = stored_rows(data_dir, "bronze_orders")
    exact_counts = Counter(
        (name, row[name])
        for row in orders
        for name in schemas.ORDER_KEYS
        if (row[name] or "").strip(" ")
    )
    assert_frequent_values(
        collect_rows(sales.approx_hot_keys(spark, data_dir)), exact_counts, len(orders)
    )


def test_finds_frequent_values_just_above_threshold_in_long_tailed_data(spark):
    df = spark.range(300_000, numPartitions=3).selectExpr(
        "string(if(id % 2 = 0, id DIV 2 % 249, -id)) AS key"
    )
    exact_counts = Counter(("key", row["key"]) for row in collect_rows(df))
    actual = collect_rows(frequent_values(df, ["key"]))
    assert len(actual) == 249
    assert_frequent_values(actual, exact_counts, 300_000)


@pytest.mark.parametrize(
    "query",
    [
        sales.approx_customer_reach,
        sales.approx_order_amount_quantiles,
        sales.approx_hot_keys,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
