"""Rolling back runs in a large lake shuffles few orders and matches a lake built without those runs."""

from functools import partial

from assaylake import Lake, Run
from assaylake.operators.orders import curate_orders, quarantine_orders, validate_orders
from assaylake.plans import chain, rollback
from tests.comparison import assert_same_rows
from tests.large_tables import (
    generate_bronze_orders,
    generate_bronze_products,
    small_tasks,
    measure_shuffle_ratio,
    session_without_broadcasts,
)
from tests.test_large_refresh import assert_published


def test_rollback_avoids_full_shuffle_of_orders(spark, tmp_path):
    session = session_without_broadcasts(spark)
    lake = Lake(session, str(tmp_path))
    orders_df = generate_bronze_orders(session)
    products_df = generate_bronze_products(session)
    is_bad_run = orders_df["pipeline_run_id"].isin(
        "load_0", "load_4", "load_8", "load_13", "load_18"
    )
    lake.bronze_products.append(products_df, "run")
    lake.bronze_orders.append(orders_df, "run")
    with small_tasks():
        chain.rebuild_from_bronze(lake, Run("run"))
        assert (
            measure_shuffle_ratio(
                spark,
                partial(
                    rollback.withdraw_runs,
                    lake,
                    orders_df.filter(is_bad_run),
                    Run("run"),
                ),
            )
            < 1
        )
    validated_df = validate_orders(orders_df.filter(~is_bad_run))
    assert lake.bronze_orders.read().count() == validated_df.count()
    assert_published(lake, curate_orders(validated_df, products_df, "run"))
    assert_same_rows(
        lake.rejected_orders.read(), quarantine_orders(validated_df, "run")
    )
