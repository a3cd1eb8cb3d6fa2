"""End-to-end CLI tests using a small synthetic retail dataset with hand-calculated expected results."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import quote_plus

import pytest

from assaylake import Lake, cli, schemas
from assaylake.operators.scd import OPEN_END
from tests.comparison import collect_rows, collect_sorted_values
from tests.frames import (
    day,
    create_df,
    instant,
    to_json_lines,
    order,
    product,
    write_files,
    write_tables,
)

ORDERS = [
    order("O1", quantity=2, unit_price=19.99),
    order("O2", quantity=1, unit_price=19.99, order_status=" Cancelled "),
    order("O3", product_id="P2", quantity=3, unit_price=5.0, order_status=None),
    order("O4", order_date="2026-03-02 00:00:00", quantity=1, unit_price=20.0),
    order("O4", order_date="2026-03-02 00:00:00", quantity=9, unit_price=20.0),
    order("O5", order_status="shipped"),
    order("O6", order_status="returned"),
    order("O7", order_date="2026-03-01"),
]
PRODUCTS = [
    product("P1"),
    product("P1", product_name="Kettle Pro"),
    product("P2", category=""),
    product(" "),
]
FILES = {
    "raw/orders/load_date=2026-03-02/a b.json": to_json_lines(
        schemas.ORDER_FIELDS, *ORDERS
    ),
    "raw/products/load_date=2026-03-02/p.json": to_json_lines(
        schemas.PRODUCT_FIELDS, *PRODUCTS
    ),
}
FIRST_DAY_SALES = [
    (day(1), "Kitchen", 2, 3, 59.97),
    (day(1), "UNKNOWN", 1, 3, 15.0),
    (day(2), "Kitchen", 1, 1, 20.0),
]


@pytest.fixture(autouse=True)
def in_the_shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


@pytest.fixture
def run(lake):
    """Return a function that runs a CLI command against the test lake."""
    return lambda command: cli.main([*command.split(), "--lake", lake.root])


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(tmp_path / "landing", FILES)


def category_sales(lake: Lake) -> list[tuple]:
    return collect_sorted_values(
        lake.category_sales.read(), "order_date", "category", *schemas.SALES_MEASURES
    )


def test_bronze_silver_gold_refresh_and_repair_end_to_end(spark, lake, run, landing):
    run(
        f"bronze --run-id one --source {landing}/raw/orders --entity orders --file-type JSON"
    )
    run(f"bronze --run-id one --source {landing}/raw/products --entity products")
    run("silver --run-id one --run-date 2026-03-02")
    run("gold --run-id one --run-date 2026-03-02 --database shop")

    expected_metrics = dict(
        zip(schemas.AUDIT_METRICS, [8, 4, 4, 1, 50.0, "INVALID_ORDER_STATUS"])
    )
    assert collect_rows(lake.audit_documents.read(["one"])) == [
        {"pipeline_run_id": "one", "load_date": day(2)} | expected_metrics
    ]
    assert collect_sorted_values(lake.alerts.read(), "pipeline_run_id") == ["one"]
    assert collect_sorted_values(lake.rejected_products.read(), "rejection_reason") == [
        "NULL_CATEGORY",
        "NULL_PRODUCT_ID",
    ]
    assert category_sales(lake) == FIRST_DAY_SALES
    assert collect_sorted_values(spark.table("shop.fact_sales"), "order_id") == [
        "O1",
        "O2",
        "O3",
        "O4",
    ]
    assert collect_sorted_values(
        spark.table("shop.daily_product_sales"), "product_name"
    ) == ["Kettle", "Kettle", "UNKNOWN"]
    assert collect_sorted_values(spark.table("shop.dim_date"), *schemas.DIM_DATE) == [
        (day(1), 2026, 3, 1),
        (day(2), 2026, 3, 1),
    ]

    late_files = {
        "late/load_date=2026-03-03/o.csv": ",".join(schemas.ORDER_FIELDS)
        + "\nO8,C1,P1,2026-02-27 08:00:00,1,7,",
        "late/p.csv": "brand,category,product_name,product_id,colour\nElm,Garden,Rake,P2,red",
    }
    write_files(Path(landing), late_files)
    run(f"refresh --run-id two --run-date 2026-03-03 --source {landing}/late/*/o.csv")
    run(
        f"bronze --run-id two --source {landing}/late/p.csv --entity products --keep-extra-fields"
    )
    run("compact")
    run("repair unknown-products misdated --run-id three --run-date 2026-03-04")

    assert collect_sorted_values(
        spark.table("shop.category_sales"), "order_date", "category", "pipeline_run_id"
    ) == [
        (date(2026, 2, 27), "Kitchen", "two"),
        (day(1), "Garden", "three"),
        (day(1), "Kitchen", "three"),
        (day(2), "Kitchen", "one"),
    ]
    assert collect_sorted_values(
        spark.table("shop.dim_product"),
        "product_id",
        "effective_date",
        "end_date",
        "brand",
    ) == [
        ("P1", day(2), OPEN_END, "Ash"),
        ("P2", day(2), day(4), "UNKNOWN"),
        ("P2", day(4), OPEN_END, "Elm"),
    ]
    assert collect_sorted_values(lake.recovered_orders.read(), "order_id") == ["O7"]
    bronze_products_df = lake.bronze_products.with_columns(schemas.EXTRA_FIELDS).read()
    assert '{"colour":"red"}' in collect_sorted_values(
        bronze_products_df, "extra_fields"
    )


def test_queue_ingestion_is_idempotent_and_rebuild_reconciles(
    lake, run, landing, tmp_path
):
    def make_message(key: str, entity: str) -> dict:
        request = dict(
            zip(
                schemas.INGEST_REQUEST,
                [f"s3://landing/{key}", entity, "JSON", "load_1"],
            )
        )
        return {"message_id": key, "body": json.dumps(request)}

    orders_key, products_key = FILES
    messages = [
        make_message(orders_key, "orders"),
        make_message(orders_key, "orders"),
        make_message(products_key, "products"),
        make_message("x", "?"),
    ]
    write_tables(
        tmp_path,
        {
            "queue_batches": [
                {"batch_id": 1, "received_at": instant(), "records": messages}
            ]
        },
    )
    for _ in range(2):
        run(f"ingest --queue {tmp_path}/queue_batches.parquet --buckets {tmp_path}")
    run("rebuild --run-id one")

    load_results = collect_sorted_values(
        lake.finished_executions.read(), "status", "rows_loaded"
    )
    assert load_results == [
        ("LOADED", len(PRODUCTS)),
        ("LOADED", len(ORDERS)),
        ("MISSING_FILE", 0),
    ]
    assert category_sales(lake) == FIRST_DAY_SALES

    run("register --database queued")
    assert lake.spark.table("queued.bronze_orders").count() == len(ORDERS)
    run("rollback load_1 --run-id two")
    assert (
        lake.spark.table("queued.bronze_orders").isEmpty()
        and lake.spark.table("queued.fact_sales").isEmpty()
    )


def test_all_command_processes_arrival_events_through_to_gold(
    lake, run, landing, tmp_path
):
    records = [
        {"s3": {"bucket": {"name": "landing"}, "object": {"key": quote_plus(key)}}}
        for key in FILES
    ]
    event = {
        "event_id": 1,
        "event_time": instant(),
        "payload": json.dumps({"Records": records}),
    }
    write_tables(tmp_path, {"arrival_events": [event, event]})
    run(
        f"all --run-id one --events {tmp_path}/arrival_events.parquet --buckets {tmp_path}"
    )
    assert category_sales(lake) == FIRST_DAY_SALES


def test_inspect_prints_source_schema_without_lake(landing, capsys):
    cli.main(["inspect", "--source", f"{landing}/raw/orders", "--file-type", "json"])
    assert "unit_price: double" in capsys.readouterr().out


def test_watch_writes_to_custom_gold_path(spark, lake, run, landing, tmp_path):
    run(f"watch --landing {landing} --gold {tmp_path}/published")
    assert (
        category_sales(Lake(spark, lake.root, gold=f"{tmp_path}/published"))
        == FIRST_DAY_SALES
    )
    assert category_sales(lake) == []


def test_query_writes_full_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "order_rule_failures",
            "--data",
            odd_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/result"), "rule_number"
    ) == list(range(1, 11))


def test_stream_processes_rows_appended_to_partitioned_source(
    spark, lake, run, tmp_path
):
    for orders in (ORDERS[:3], ORDERS[3:]):
        create_df(spark, schemas.BRONZE_ORDERS, orders).write.parquet(
            f"{tmp_path}/feed", "append", "load_date"
        )
        run(f"stream quality_windows --source {tmp_path}/feed")
    assert collect_sorted_values(
        lake.quality_windows.read(), *schemas.QUALITY_WINDOWS
    ) == [(instant(), 8, 5, 62.5, True)]
