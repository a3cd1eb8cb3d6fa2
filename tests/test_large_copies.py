"""Copying files into a table shuffles only the dates whose rows are scattered across the source files."""

from functools import partial

from tests.large_tables import NUM_ORDERS, generate_bronze_orders, measure_shuffle_ratio


def test_copy_avoids_shuffle_for_input_clustered_by_date(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("assaylake.operators.layout.ROWS_PER_TASK", 100_000)
    generate_bronze_orders(spark).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    table = lake.bronze_orders
    assert measure_shuffle_ratio(spark, partial(table.copy_in, source_df)) < 0.1
    assert (
        table.read().count() == NUM_ORDERS
        and table.read().exceptAll(source_df).isEmpty()
    )
    assert len(table.files()) == len(table.dates()) == 9
