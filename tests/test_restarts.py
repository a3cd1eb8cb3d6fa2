"""Recovery and idempotency tests: a restarted or rerun job produces the same tables as an uninterrupted run."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from assaylake import Lake, Run, schemas
from assaylake.plans import chain, gold, ingestion, maintenance, rollback, silver
from assaylake.queries import streams_sql
from assaylake.queries.inputs import create_lake_from_inputs, read_input
from assaylake.queries.silver_sql import BRONZE_TO_SILVER
from assaylake.sources.raw_files import watch_files
from assaylake.sources.tables import Table
from assaylake.streaming import layers, monitoring
from assaylake.streaming.ingestion import (
    stream_ledger,
    stream_requests,
    stream_through_lake,
)
from assaylake.streaming.replay import RowFeed, replay
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_values,
)
from tests.frames import (
    curated,
    day,
    create_df,
    instant,
    to_json_lines,
    order,
    product,
    stored_rows,
    write_files,
)

FIRST = Run("first", day(10), instant())
SECOND = Run("second", day(11), instant(60))

PUBLISHED_TABLES = (
    "bronze_orders",
    "curated_orders",
    "rejected_orders",
    "audit_runs",
    "audit_documents",
    "alerts",
    "daily_product_sales",
    "category_sales",
    "fact_sales",
    "dim_product",
    "current_products",
    "dim_date",
)


@contextmanager
def stopped_at(table: str, once_written: bool = False) -> Iterator[None]:
    """Inject a failure before the write to `table` (after it if `once_written`) and assert that the block raises."""
    original_write = Table._write

    def write_or_fail(target: Table, *args, **kwargs) -> None:
        should_fail = target.path.endswith(f"/{table}")
        if once_written or not should_fail:
            original_write(target, *args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield


def read_published_tables(lake: Lake) -> dict[str, list[dict]]:
    return {name: collect_rows(getattr(lake, name).read()) for name in PUBLISHED_TABLES}


def assert_same_contents(lake: Lake, expected: dict[str, list[dict]]) -> None:
    for name, rows in read_published_tables(lake).items():
        assert rows, f"{name} is empty"
        assert_same_rows(rows, expected[name])


def make_order_files(spark, **orders_by_file: list[dict]):
    """Build a DataFrame of JSON order files, using each keyword as a file name."""
    files = (
        {
            "object_key": f"raw/orders/{name}.json",
            "bucket": "b",
            "content": to_json_lines(schemas.ORDER_FIELDS, *rows),
        }
        for name, rows in orders_by_file.items()
    )
    return create_df(spark, schemas.LANDING_FILES, files)


def make_file_notifications(spark, *names: str):
    """Build a DataFrame with one synthetic S3 event notification per named order file."""

    def make_event(event_id: int, name: str) -> dict:
        record = {
            "s3": {
                "bucket": {"name": "b"},
                "object": {"key": f"raw/orders/{name}.json"},
            }
        }
        return {
            "event_id": event_id,
            "event_time": instant(event_id),
            "payload": json.dumps({"Records": [record]}),
        }

    return create_df(
        spark, schemas.ARRIVAL_EVENTS, map(make_event, range(len(names)), names)
    )


def test_pipeline_recovers_from_failure_in_each_layer(spark, lake, tmp_path):
    files_df = make_order_files(
        spark, a=[order("O1"), order("O2", quantity=0)], b=[order("O1"), order("O3")]
    )
    job = partial(
        chain.run_all_layers,
        events=make_file_notifications(spark, "a", "gone", "b"),
        landed=files_df,
        run=FIRST,
    )
    baseline_lake = Lake(spark, str(tmp_path / "undisturbed"))
    job(baseline_lake)

    for table in ("bronze_orders", "finished_executions", "alerts", "category_sales"):
        with stopped_at(table):
            job(lake)
    job(lake)
    assert_same_contents(lake, read_published_tables(baseline_lake))
    assert_same_rows(
        lake.finished_executions.read(), baseline_lake.finished_executions.read()
    )


def test_interrupted_load_completes_before_newer_executions(spark, lake):
    files_df = make_order_files(spark, a=[order("O1")], b=[order("O2"), order("O3")])
    ingestion.register_notified_executions(lake, make_file_notifications(spark, "a"))
    with stopped_at("finished_executions"):
        ingestion.load_pending_executions(lake, files_df)
    ingestion.register_notified_executions(
        lake, make_file_notifications(spark, "a", "b")
    )
    maintenance.compact_layers(lake)
    ingestion.load_pending_executions(lake, files_df)
    assert collect_sorted_values(lake.bronze_orders.read(), "order_id") == [
        "O1",
        "O2",
        "O3",
    ]
    assert collect_sorted_values(
        lake.finished_executions.read(), "status", "rows_loaded"
    ) == [("LOADED", 1), ("LOADED", 2)]


def test_incremental_batch_recovers_from_failures_and_is_idempotent(spark, lake):
    existing_orders = [
        order("O1"),
        order("O2", quantity=0),
        order("O3", order_date="2026-03-02 10:00:00"),
    ]
    lake.bronze_orders.append(
        create_df(spark, schemas.BRONZE_ORDERS, existing_orders), "earlier"
    )
    chain.rebuild_from_bronze(lake, FIRST)
    files_df = make_order_files(spark, late=[order("O2"), order("O4", product_id="P2")])

    for table in ("seen_orders", "curated_orders", "audit_runs", "fact_sales"):
        with stopped_at(table):
            chain.carry_new_orders(lake, files_df, SECOND)
    chain.carry_new_orders(lake, files_df, SECOND)
    published = collect_sorted_values(
        lake.category_sales.read(), "order_date", "total_orders", "pipeline_run_id"
    )
    assert published == [(day(1), 2, "second"), (day(2), 1, "first")]
    assert collect_sorted_values(
        lake.audit_runs.read(), "pipeline_run_id", *schemas.AUDIT_COUNTS
    ) == [
        ("first", 3, 2, 1, 0),
        ("second", 2, 1, 1, 1),
    ]
    assert collect_sorted_values(
        lake.dim_product.read(), "product_id", "effective_date"
    ) == [("P1", day(10)), ("P2", day(11))]

    snapshot = read_published_tables(lake)
    chain.carry_new_orders(lake, files_df, Run(SECOND.id))
    assert_same_contents(lake, snapshot)


def test_interrupted_batch_reaches_gold_when_retried_after_compaction(spark, lake):
    files_df = make_order_files(spark, a=[order("O1")])
    with stopped_at("curated_orders"):
        chain.carry_new_orders(lake, files_df, FIRST)
    lake.bronze_orders.append(
        create_df(spark, schemas.BRONZE_ORDERS, [order("O1", load_date=None)]), "other"
    )
    maintenance.compact_layers(lake)
    compaction_stats = collect_sorted_values(
        lake.compactions.read(),
        "files_before",
        "rows_before",
        "files_after",
        "rows_after",
    )
    assert compaction_stats == [(2, 2, 1, 2)]
    chain.carry_new_orders(lake, files_df, FIRST)
    assert (
        collect_sorted_values(lake.fact_sales.read(), "order_id")
        == collect_sorted_values(lake.rejected_orders.read(), "order_id")
        == ["O1"]
    )


def test_sources_in_same_run_reach_gold_and_share_audit_record(lake, tmp_path):
    orders = {"a": [order("A")], "b": [order("B"), order("A")], "c": [order("C")]}
    source_dir = write_files(
        tmp_path,
        {
            f"{name}.json": to_json_lines(schemas.ORDER_FIELDS, *orders[name])
            for name in orders
        },
    )
    for name, run in (("a", FIRST), ("b", FIRST), ("c", SECOND)):
        chain.carry_new_orders(lake, f"{source_dir}/{name}.json", run)
    assert collect_sorted_values(lake.fact_sales.read(), "order_id") == ["A", "B", "C"]
    assert maintenance.reconcile_layers(lake) == []
    for audit_store in (lake.audit_runs, lake.audit_documents):
        assert collect_sorted_values(
            audit_store.read(), "pipeline_run_id", "raw_orders_count"
        ) == [("first", 3), ("second", 1)]


def test_new_orders_are_deduplicated_against_external_bronze_data(spark, tmp_path):
    create_df(spark, schemas.BRONZE_ORDERS, [order("O1", quantity=0)]).write.parquet(
        str(tmp_path / "old")
    )
    lake = Lake(
        spark, str(tmp_path / "lake"), existing={"bronze_orders": str(tmp_path / "old")}
    )
    chain.carry_new_orders(
        lake, make_order_files(spark, a=[order("O1"), order("O2")]), FIRST
    )
    assert collect_sorted_values(lake.curated_orders.read(), "order_id") == ["O2"]
    assert collect_sorted_values(lake.rejected_orders.read(), "rejection_reason") == [
        "DUPLICATE_ORDER_ID"
    ]


def test_rollback_recovers_from_failure_and_allows_reingestion(spark, lake):
    bad_run = {"pipeline_run_id": "bad"}
    later_load = {"load_date": day(2)}
    orders = [
        order("blocks", quantity=0, **bad_run),
        order("blocks", **later_load),
        order("alone", order_date="2026-03-05 10:00:00", **bad_run),
        order("untouched", order_date="2026-03-07 10:00:00", load_date=day(7)),
        order(None, **bad_run),
        order(" "),
    ]
    lake.bronze_orders.append(
        create_df(spark, schemas.BRONZE_ORDERS, orders), "earlier"
    )
    chain.rebuild_from_bronze(lake, FIRST)
    unaffected_files = lake.curated_orders.files([day(7)])

    job = partial(
        rollback.withdraw_runs,
        lake,
        create_df(spark, schemas.RUN_ID, [bad_run]),
        SECOND,
    )
    with stopped_at("fact_sales"):
        job()
    job()
    job()
    published = collect_sorted_values(
        lake.category_sales.read(), "order_date", "pipeline_run_id"
    )
    assert published == [(day(1), "second"), (day(7), "first")]
    assert (
        collect_sorted_values(lake.dim_date.read(), "order_date")
        == sorted(lake.fact_sales.dates())
        == [day(1), day(7)]
    )
    assert collect_sorted_values(lake.rejected_orders.read(), "rejection_reason") == [
        "NULL_ORDER_ID"
    ]
    assert lake.curated_orders.files([day(7)]) == unaffected_files

    chain.carry_new_orders(
        lake,
        make_order_files(spark, again=[order("alone"), order("blocks")]),
        Run("third"),
    )
    assert collect_sorted_values(lake.fact_sales.read(), "order_id") == [
        "alone",
        "blocks",
        "untouched",
    ]
    assert maintenance.reconcile_layers(lake) == []


def test_request_does_not_time_out_before_deadline(spark, lake):
    request_rows = [
        {
            "request_id": offset,
            "requested_at": instant(offset),
            "pipeline_run_id": "run",
        }
        for offset in (0, 1000)
    ]
    requests = RowFeed(
        create_df(spark, schemas.REPORT_REQUESTS, request_rows), "requested_at", waves=1
    )
    responses = RowFeed(
        create_df(spark, schemas.RESPONSE_TIMES, []), "responded_at", waves=1
    )
    replay(partial(monitoring.stream_request_outcomes, lake), requests, responses)
    assert collect_sorted_values(
        monitoring.get_current_outcomes(lake), "request_id", "status"
    ) == [(0, "TIMED_OUT"), (1000, "WAITING")]


def test_replayed_silver_run_is_not_deduplicated_against_later_runs(spark, lake):
    orders_df = create_df(spark, schemas.BRONZE_ORDERS, [order("O1")])
    for run in (FIRST, SECOND, FIRST):
        silver.extend_silver(lake, run, orders_df)
    assert collect_sorted_values(lake.curated_orders.read(), "pipeline_run_id") == [
        "first"
    ]
    assert collect_sorted_values(lake.rejected_orders.read(), "pipeline_run_id") == [
        "second"
    ]


def test_dimension_merge_is_atomic_and_idempotent(spark, lake):
    def merge(brand: str, as_of: int) -> None:
        updates_df = create_df(
            spark, schemas.PRODUCT_FIELDS, [product("it's", brand=brand)]
        )
        gold.update_product_dimension(lake, updates_df, day(as_of))

    merge("Ash", 1)
    with stopped_at("dim_product"):
        merge("Elm", 2)
    assert collect_sorted_values(lake.dim_product.read(), "brand", "is_current") == [
        ("Ash", True)
    ]
    with stopped_at("dim_product_current"):
        merge("Elm", 2)
    merge("Elm", 3)
    history = collect_sorted_values(
        lake.dim_product.read(), "brand", "effective_date", "is_current"
    )
    assert history == [("Ash", day(1), False), ("Elm", day(2), True)]
    assert collect_sorted_values(lake.current_products.read(), "brand") == ["Elm"]


def test_interrupted_deduplication_preserves_orders_and_gold_refreshes_after_retry(
    spark, lake
):
    duplicate = curated("O1", order_date=day(2), pipeline_run_id="rerun")
    existing_orders = [curated("O1"), duplicate, curated("O2", order_date=day(3))]
    lake.curated_orders.replace(
        create_df(spark, schemas.CURATED_ORDERS, existing_orders)
    )
    gold.publish_gold(lake, FIRST)
    with stopped_at("curated_orders"):
        maintenance.remove_duplicate_orders(lake)
    assert_same_rows(lake.curated_orders.read(), existing_orders)

    maintenance.remove_duplicate_orders(lake)
    assert collect_sorted_values(lake.stale_dates.read(), "order_date") == [
        day(1),
        day(2),
    ]
    maintenance.refresh_stale_dates(lake, SECOND)
    assert collect_sorted_values(lake.fact_sales.read(), "order_id", "order_date") == [
        ("O1", day(1)),
        ("O2", day(3)),
    ]
    assert lake.stale_dates.read().isEmpty()


def test_register_queued_executions_is_idempotent(spark, lake, odd_dir):
    queue_df = read_input(spark, odd_dir, "queue_batches")
    ingestion.register_queued_executions(lake, queue_df)
    admitted = collect_rows(lake.admitted_executions.read())
    dead_letters = collect_rows(lake.dead_letters.read())
    ingestion.register_queued_executions(lake, queue_df)
    assert_same_rows(lake.admitted_executions.read(), admitted)
    assert_same_rows(lake.dead_letters.read(), dead_letters)


def run_stream_with_restart(start_query: Callable, table: str, *feeds: RowFeed) -> None:
    """Run two micro-batches, failing the second after it writes `table` so that Spark replays it on restart."""
    streams = [feed.stream for feed in feeds]
    for feed in feeds:
        feed.deliver(0)
    start_query(*streams).awaitTermination()
    for feed in feeds:
        feed.deliver(1)
    with stopped_at(table, once_written=True):
        start_query(*streams).awaitTermination()
    start_query(*streams).awaitTermination()


# Maps each sink table to its streaming job, its inputs with their time columns, and the SQL for the expected rows.
STREAMS = {
    "ingest_requests": (
        stream_requests,
        {"arrival_events": "event_time"},
        streams_sql.STREAM_INGEST_REQUESTS,
    ),
    "execution_deliveries": (
        stream_ledger,
        {"queue_batches": "received_at"},
        streams_sql.STREAM_EXECUTION_LEDGER,
    ),
    "category_sales": (
        layers.stream_category_mart,
        {"silver_orders": "load_date"},
        streams_sql.STREAM_CATEGORY_SALES,
    ),
    "latest_products": (
        layers.stream_latest_products,
        {"bronze_products": "ingestion_timestamp"},
        streams_sql.STREAM_PRODUCT_UPSERT,
    ),
    "quality_windows": (
        monitoring.stream_hourly_quality,
        {"bronze_orders": "load_date"},
        streams_sql.STREAM_QUALITY_WINDOWS,
    ),
    "request_outcomes": (
        monitoring.stream_request_outcomes,
        {"report_requests": "requested_at", "analysis_responses": "responded_at"},
        streams_sql.STREAM_REPORT_LATENCY,
    ),
}


@pytest.mark.parametrize("table", STREAMS)
def test_replayed_micro_batch_is_applied_exactly_once(spark, lake, odd_dir, table):
    job, inputs, expected_sql = STREAMS[table]
    feeds = (
        RowFeed(read_input(spark, odd_dir, name), time_col, waves=2)
        for name, time_col in inputs.items()
    )
    run_stream_with_restart(partial(job, lake), table, *feeds)
    expected = fetch_sql_rows(connect_duckdb(odd_dir), expected_sql)
    actual_df = getattr(lake, table).read()
    if table == "request_outcomes":
        actual_df = monitoring.get_current_outcomes(lake, now=instant(1e9))
    assert_same_rows(actual_df.select(*expected[0]), expected)


def test_streaming_silver_matches_batch_run_after_micro_batch_replay(spark, data_dir):
    lake = create_lake_from_inputs(spark, data_dir, "bronze_products")
    feed = RowFeed(read_input(spark, data_dir, "bronze_orders"), "load_date", waves=2)
    run_stream_with_restart(
        partial(layers.stream_to_silver, lake), "curated_orders", feed
    )

    expected = fetch_sql_rows(
        connect_duckdb(data_dir),
        f"SELECT * EXCLUDE (pipeline_run_id) FROM ({BRONZE_TO_SILVER})",
    )
    assert_same_rows(lake.curated_orders.read().drop("pipeline_run_id"), expected)
    input_count = len(stored_rows(data_dir, "bronze_orders"))
    assert lake.rejected_orders.read().count() == input_count - len(expected)
    audit_counts = collect_sorted_values(lake.audit_runs.read(), "raw_orders_count")
    assert (len(audit_counts), sum(audit_counts)) == (2, input_count)


def test_watched_files_are_processed_exactly_once_across_restart(spark, lake, tmp_path):
    def ingest_files(files: dict[str, str]) -> None:
        landing_dir = write_files(tmp_path / "landing", files)
        stream_through_lake(lake, watch_files(spark, landing_dir)).awaitTermination()

    ingest_files(
        {
            "raw/products/p.json": to_json_lines(
                schemas.PRODUCT_FIELDS, product("P1"), product("P2", brand="")
            )
        }
    )
    assert lake.alerts.read().isEmpty()
    with stopped_at("curated_orders"):
        ingest_files(
            {
                "raw/orders/large.json": to_json_lines(
                    schemas.ORDER_FIELDS, order("O1"), order("O2")
                )
            }
        )
    ingest_files(
        {"raw/orders/small.json": to_json_lines(schemas.ORDER_FIELDS, order("O2"))}
    )

    assert collect_sorted_values(lake.bronze_orders.read(), "order_id") == [
        "O1",
        "O2",
        "O2",
    ]
    assert collect_sorted_values(lake.rejected_products.read(), "rejection_reason") == [
        "NULL_BRAND"
    ]
    assert collect_sorted_values(lake.rejected_orders.read(), "source_file_name") == [
        "small.json"
    ]
    assert collect_sorted_values(
        lake.category_sales.read(), "category", "total_orders", "total_sales"
    ) == [("Kitchen", 2, 10.0)]
