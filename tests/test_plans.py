"""Jobs scan only the data they need, and their query plans avoid operators that do not scale."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from assaylake import Lake, Run, schemas
from assaylake.operators.orders import validate_orders
from assaylake.plans import chain, gold
from assaylake.queries import sales
from assaylake.queries.directory import all_queries
from assaylake.queries.inputs import read_input
from assaylake.session import clone_session, temporarily_set
from tests.comparison import collect_sorted_values
from tests.frames import curated, day, create_df, order

SALES_REPORTS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == sales.__name__
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_report_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, odd_dir, name
):
    no_broadcast_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    plan = get_query_plan(SALES_REPORTS[name](no_broadcast_session, odd_dir))
    assert not re.search("Broadcast|Cartesian|Python|MapIn|collect_", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(sales.daily_sales(spark, sample_dir))
    assert "IsNotNull(order_amount)" in re.search("PushedFilters: .*", plan)[0]
    assert "product_name" not in re.search("ReadSchema: .*", plan)[0]


def test_order_validation_uses_one_scan_and_one_window(spark, sample_dir):
    plan = get_query_plan(
        validate_orders(read_input(spark, sample_dir, "bronze_orders"))
    )
    assert (
        plan.count("bronze_orders.parquet")
        == len(re.findall(r"\(\d+\) Window\n", plan))
        == 1
    )


def get_shuffle_write_bytes(spark) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


def test_incremental_batch_shuffle_does_not_grow_with_history(spark, tmp_path):
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    no_broadcast_session = clone_session(spark, dict.fromkeys(threshold_keys, -1))

    def generate_orders(id_range: range, day_number: int) -> DataFrame:
        template_row = order(
            "", order_date=f"{day(day_number)} 10:00:00", load_date=day(day_number)
        )
        id_columns = {
            "order_id": md5(col("id").cast("string")),
            "product_id": md5(F.abs("id").cast("string")),
        }
        columns = {name: lit(template_row[name]) for name in template_row} | id_columns
        return no_broadcast_session.range(id_range.start, id_range.stop).withColumns(
            columns
        )

    def measure_batch_shuffle_bytes(history_size: int) -> int:
        lake = Lake(no_broadcast_session, str(tmp_path / str(history_size)))
        lake.bronze_orders.append(generate_orders(range(history_size), 1), "old")
        chain.rebuild_from_bronze(lake, Run("old"))
        lake.bronze_orders.append(generate_orders(range(-200, 0), 2), "new")
        dim_product_files = lake.dim_product.files()
        bytes_before = get_shuffle_write_bytes(spark)
        chain.carry_new_batches(lake, Run("new"))
        shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_before
        assert lake.fact_sales.read([day(2)]).count() == 200
        assert lake.dim_product.files() == dim_product_files
        assert len(gold.read_sales_for_dates(lake, [day(2)]).inputFiles()) == len(
            lake.curated_orders.files([day(2)])
        )
        return shuffle_bytes

    # Allow for noise: adaptive query execution cancels a small, varying number of the batch's own stages.
    # Shuffling historical IDs would add at least 16 bytes per row.
    assert (
        measure_batch_shuffle_bytes(51_000) - measure_batch_shuffle_bytes(1000)
    ) / 50_000 < 1


def test_silver_files_are_sorted_by_order_date_for_data_skipping(spark, lake, odd_dir):
    lake.curated_orders.replace(read_input(spark, odd_dir, "silver_orders"))
    files = list(Path(lake.silver).rglob("curated_orders/load_date=*/*.parquet"))
    dates_per_file = [
        pq.ParquetFile(file).read()["order_date"].drop_null().to_pylist()
        for file in files
    ]
    assert dates_per_file and all(dates == sorted(dates) for dates in dates_per_file)
    assert "In(order_date" in get_query_plan(
        gold.filter_by_order_dates(lake.curated_orders.read(), [day(1), day(2)])
    )


def test_refresh_updates_product_only_when_order_is_newer_than_existing_orders(
    spark, lake
):
    def create_orders_df(*rows: dict) -> DataFrame:
        return create_df(spark, schemas.CURATED_ORDERS, rows)

    existing_orders = [
        curated("O1", load_date=day(5)),
        curated("O2", product_id="P2", load_date=day(5)),
    ]
    new_orders = [
        curated("O3", brand="Elm", load_date=None),
        curated("O4", product_id="P2", brand="Elm", load_date=day(6)),
    ]
    lake.curated_orders.replace(create_orders_df(*existing_orders))
    gold.publish_gold(lake, Run("first", day(5)))
    lake.curated_orders.replace(create_orders_df(*existing_orders, *new_orders))
    gold.refresh_gold(lake, Run("second", day(6)), create_orders_df(*new_orders))
    current_products = collect_sorted_values(
        lake.current_products.read(), "product_id", "brand", "effective_date"
    )
    assert current_products == [("P1", "Ash", day(5)), ("P2", "Elm", day(6))]


def test_job_config_overrides_do_not_leak_into_session(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    assert clone_session(spark, {config_key: 77}).conf.get(config_key) == "77"
    with temporarily_set(spark, config_key, 99):
        assert spark.conf.get(config_key) == "99"
    assert spark.conf.get(config_key) == original_value
