"""Building and refreshing a large lake shuffles orders once and produces the same tables as the small-data path."""

from functools import partial

from assaylake import Lake, Run
from assaylake.operators import marts
from assaylake.operators.orders import curate_orders, validate_orders
from assaylake.plans import chain, gold
from tests.frames import day
from tests.large_tables import (
    generate_bronze_orders,
    generate_bronze_products,
    small_tasks,
    measure_shuffle_ratio,
    session_without_broadcasts,
)


def assert_published(lake: Lake, curated_df) -> None:
    for table, df in (
        (lake.curated_orders, curated_df),
        (lake.fact_sales, marts.fact_sales(curated_df)),
        (lake.daily_product_sales, marts.daily_product_sales(curated_df, "run")),
        (lake.category_sales, marts.category_sales(curated_df, "run")),
    ):
        actual_df = table.read().drop("pipeline_run_id")
        expected_df = df.drop("pipeline_run_id")
        assert (
            actual_df.count() == expected_df.count()
            and actual_df.exceptAll(expected_df).isEmpty()
        ), table.path


def test_build_and_refresh_shuffle_full_order_rows_once(spark, tmp_path):
    session = session_without_broadcasts(spark)
    lake = Lake(session, str(tmp_path))
    orders_df = generate_bronze_orders(session)
    products_df = generate_bronze_products(session)
    is_new = (orders_df["load_date"] >= day(15)).eqNullSafe(True)
    lake.bronze_products.append(products_df, "old")
    lake.bronze_orders.append(orders_df.filter(~is_new), "old")
    with small_tasks():
        shuffle_ratio = measure_shuffle_ratio(
            spark, partial(chain.rebuild_from_bronze, lake, Run("old"))
        )
        lake.bronze_orders.append(orders_df.filter(is_new), "new")
        shuffle_ratio += measure_shuffle_ratio(
            spark, partial(chain.carry_new_batches, lake, Run("new"))
        )
    assert shuffle_ratio < 2
    assert_published(
        lake, curate_orders(validate_orders(orders_df), products_df, "run")
    )


def test_duplicate_orders_in_large_silver_table_are_counted_once(spark, lake):
    curated_df = curate_orders(
        validate_orders(generate_bronze_orders(spark)),
        generate_bronze_products(spark),
        "run",
    )
    lake.curated_orders.replace(curated_df.union(curated_df.filter("quantity = 7")))
    with small_tasks():
        gold.publish_gold(lake, Run("run"))
    assert_published(lake, lake.curated_orders.read())
