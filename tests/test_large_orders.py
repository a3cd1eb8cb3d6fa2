"""Order validation and enrichment stay exact at scale, with task sizes independent of the session config."""

from pyspark.sql.functions import col, when

from assaylake.operators.orders import (
    curate_orders,
    plan_enrichment_grid,
    validate_orders,
)
from assaylake.operators.ranking import keep_first, flag_duplicates
from assaylake.operators.rules import ARRIVAL_ORDER
from tests.large_tables import (
    NUM_ORDERS,
    generate_bronze_orders,
    generate_bronze_products,
    small_tasks,
    measure_shuffle_ratio,
    session_without_broadcasts,
)
from tests.test_skew import largest_task_share


def test_enrichment_avoids_skew_with_hot_key_and_single_shuffle_partition(spark):
    session = session_without_broadcasts(spark, partitions=1)
    orders_df = generate_bronze_orders(session)
    products_df = generate_bronze_products(session)
    expected_df = curate_orders(validate_orders(orders_df), products_df, "run")
    with small_tasks():
        curated_df = curate_orders(
            validate_orders(orders_df),
            products_df,
            "run",
            plan_enrichment_grid(orders_df, products_df),
        )
    assert largest_task_share(curated_df.select("category")) < 0.2
    assert (
        curated_df.count() == expected_df.count()
        and curated_df.exceptAll(expected_df).isEmpty()
    )


def test_validation_does_not_shuffle_orders_with_unique_ids(spark):
    with small_tasks():
        assert (
            measure_shuffle_ratio(
                spark,
                lambda: validate_orders(generate_bronze_orders(spark))
                .filter("is_repeat")
                .count(),
            )
            < 0.3
        )


def test_deduplication_keeps_exactly_one_row_for_hot_null_key(spark):
    orders_df = generate_bronze_orders(spark).withColumn(
        "order_id", when(col("product_id") != "0", col("order_id"))
    )
    with small_tasks():
        flagged_df = flag_duplicates(orders_df, "order_id", ARRIVAL_ORDER)
    deduplicated_df = flagged_df.filter("NOT is_repeat").drop("is_repeat")
    expected_df = keep_first(orders_df, ["order_id"], ARRIVAL_ORDER)
    assert flagged_df.count() == NUM_ORDERS
    assert (
        deduplicated_df.count() == expected_df.count()
        and deduplicated_df.exceptAll(expected_df).isEmpty()
    )
