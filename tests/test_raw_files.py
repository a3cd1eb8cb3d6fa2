"""Tests for reading raw files from disk, using synthetic and deliberately corrupted data."""

import gzip
import json
import os
from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from assaylake import Lake, Run, schemas
from assaylake.plans.bronze import (
    AUTO_DETECT_FILE_TYPE,
    load_bronze,
    get_unreadable_files_table,
)
from assaylake.plans.ingestion import load_pending_executions
from assaylake.session import clone_session
from assaylake.sources import inferring
from assaylake.sources.raw_files import (
    BLOCK_BYTES_CONFIG_KEY,
    inspect_files,
    list_files,
    read_blocks,
    watch_files,
)
from assaylake.streaming.ingestion import stream_to_bronze
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.frames import create_df, instant, to_json_lines, order, write_files
from tests.odd_files import EDGE_CASE_FILES

RUN = Run("run_1", date(2026, 5, 14), instant())
LINEAGE = {"ingestion_timestamp": RUN.started_at, "pipeline_run_id": RUN.id}
ONE_ORDER = to_json_lines(schemas.ORDER_FIELDS, order("O1"))


def _is_valid_file_path(key: str) -> bool:
    is_directory = any(other_key.startswith(f"{key}/") for other_key in EDGE_CASE_FILES)
    return not (is_directory or {"", ".", ".."} & set(key.split("/")))


@pytest.mark.parametrize("block_bytes", [23, 400, 2**20])
def test_parsed_records_are_independent_of_block_size(spark, tmp_path, block_bytes):
    files = {
        key: content
        for key, content in EDGE_CASE_FILES.items()
        if _is_valid_file_path(key)
    }
    files |= {
        f"raw/orders/{name}.json": ONE_ORDER
        for name in ("[1]{a}*", "_b", "_m/c", ".d", "e:f", "1/2/3/4/deep")
    }
    files["raw/orders/array later.json"] = ONE_ORDER + "[\n" + ONE_ORDER
    session = clone_session(spark, {})
    session.conf.set(BLOCK_BYTES_CONFIG_KEY, block_bytes)
    bronze = Lake(session, str(tmp_path / "lake")).bronze_orders
    load_bronze(
        list_files(session, write_files(tmp_path / "a bucket", files)),
        AUTO_DETECT_FILE_TYPE,
        "orders",
        bronze,
        RUN,
    )
    objects = [
        {"object_key": f"a bucket/{key}", "content": content}
        for key, content in files.items()
    ]
    assert_same_rows(
        bronze.read(), brute_force.build_bronze_rows(objects, "orders", **LINEAGE)
    )


@pytest.mark.parametrize("block_bytes", [5, 2**20])
def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path, block_bytes):
    session = clone_session(spark, {})
    session.conf.set(BLOCK_BYTES_CONFIG_KEY, block_bytes)
    bronze = Lake(session, str(tmp_path / "lake")).bronze_orders
    source_dir = write_files(
        tmp_path / "in", {"a.csv": "order_id,quantity\r\nA,1\r\nB,2\r"}
    )
    load_bronze(source_dir, "csv", "orders", bronze, RUN)
    assert collect_sorted_values(bronze.read(), "order_id", "quantity") == [
        ("A", 1),
        ("B", None),
    ]


def test_file_watcher_ingests_files_spark_treats_as_hidden(spark, lake, tmp_path):
    names = ["_b.json", "a.json", "_m/c.json", "d:e.json"]
    source_dir = write_files(
        tmp_path / "in", {f"raw/orders/{name}": ONE_ORDER for name in names}
    )
    for _ in range(2):
        stream_to_bronze(lake, watch_files(spark, source_dir)).awaitTermination()
    assert collect_sorted_values(lake.bronze_orders.read(), "source_file_name") == [
        name.split("/")[-1] for name in names
    ]


def test_corrupt_file_is_recorded_without_failing_the_load(lake, tmp_path):
    files = {
        "a.json": ONE_ORDER,
        "cut.json.gz": gzip.compress(ONE_ORDER.encode() * 999)[:-20],
    }
    load_bronze(
        write_files(tmp_path / "in", files), "json", "orders", lake.bronze_orders, RUN
    )
    assert collect_sorted_values(lake.bronze_orders.read(), "source_file_name") == [
        "a.json"
    ]
    (unreadable_file,) = collect_rows(
        get_unreadable_files_table(lake.bronze_orders).read()
    )
    assert (
        unreadable_file["object_key"].endswith("cut.json.gz")
        and unreadable_file["fault"]
    )


@pytest.mark.parametrize("others", [0, 1001])
def test_load_opens_only_requested_paths_at_any_batch_size(
    spark, lake, tmp_path, others
):
    files = {
        "one/_a.json": ONE_ORDER,
        "two/_m/b.json": ONE_ORDER,
        "one/empty.json": "",
        "one/bad.gz": "no gzip",
    }
    buckets_dir = write_files(
        tmp_path / "buckets", files | {"../outside.json": ONE_ORDER}
    )
    # This FIFO has no writer, so opening it would block forever.
    os.mkfifo(f"{buckets_dir}/one/unrequested.json")
    expected = dict(
        zip(
            files, [("LOADED", 1), ("LOADED", 1), ("LOADED", 0), ("UNREADABLE_FILE", 0)]
        )
    )
    extra_keys = (f"three/{i}.json" for i in range(others))
    missing_keys = ["one/../../outside.json", "one//_a.json", "two/_m", *extra_keys]
    expected |= dict.fromkeys(missing_keys, ("MISSING_FILE", 0))
    request = "r", "orders", "json", instant()
    executions = [
        dict(zip(schemas.EXECUTIONS, [key, f"s3://{key}", *request]))
        for key in expected
    ]
    lake.admitted_executions.append(
        create_df(spark, schemas.EXECUTIONS, executions), "load"
    )
    load_pending_executions(lake, buckets_dir)
    outcomes = collect_sorted_values(
        lake.finished_executions.read(), "execution_name", "status", "rows_loaded"
    )
    assert {
        key: (status, rows_loaded) for key, status, rows_loaded in outcomes
    } == expected


def test_large_csv_is_split_across_tasks_and_parsed_with_its_header(spark, tmp_path):
    session = clone_session(spark, {})
    session.conf.set(BLOCK_BYTES_CONFIG_KEY, 1000)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    content = (
        "\n" * 2500
        + "quantity,order_id\r\n"
        + "".join(f"{i},O{i}\r\n" for i in range(900))
    )
    files_df = list_files(
        session, write_files(tmp_path / "in", {"orders/big.csv": content})
    )
    blocks_df = read_blocks(inspect_files(files_df.withColumn("file_type", lit("csv"))))
    assert blocks_df.select(spark_partition_id()).distinct().count() > 5

    bronze = Lake(session, str(tmp_path / "lake")).bronze_orders
    load_bronze(files_df, "csv", "orders", bronze, RUN)
    assert collect_sorted_values(bronze.read(), "quantity", "order_id") == [
        (i, f"O{i}") for i in range(900)
    ]


def test_explicit_file_type_handles_any_extension_gzip_and_bom(lake, tmp_path):
    files = {
        "lines.json.gz": gzip.compress(ONE_ORDER.encode()),
        "array.gz": gzip.compress(json.dumps([{"order_id": "O2"}], indent=2).encode()),
        "marked.txt": '\N{BYTE ORDER MARK}{"order_id": "O3"}',
    }
    load_bronze(
        write_files(tmp_path / "in", files), "JSON", "orders", lake.bronze_orders, RUN
    )
    assert collect_sorted_values(
        lake.bronze_orders.read(), "order_id", "source_file_name"
    ) == list(zip(["O1", "O2", "O3"], files))


@pytest.mark.parametrize(
    ("mode", "static_date", "expected"),
    [
        ("FROM_PATH", None, date(2026, 5, 1)),
        ("STATIC", date(2026, 1, 2), date(2026, 1, 2)),
        ("CURRENT_DATE", None, RUN.date),
    ],
)
def test_load_date_is_set_by_mode(lake, tmp_path, mode, static_date, expected):
    source_dir = write_files(
        tmp_path / "in", {"load_date=2026-05-01/a.json": ONE_ORDER}
    )
    load_bronze(
        source_dir, "json", "orders", lake.bronze_orders, RUN, mode, static_date
    )
    assert collect_sorted_values(lake.bronze_orders.read(), "load_date") == [expected]
    assert list((tmp_path / "lake").rglob(f"load_date={expected}/*.parquet"))


@pytest.mark.parametrize(
    ("file_type", "entity", "mode"),
    [
        ("xml", "orders", "FROM_PATH"),
        ("csv", "Orders", "FROM_PATH"),
        ("csv", "orders", "YESTERDAY"),
        ("csv", "orders", "STATIC"),
    ],
)
def test_invalid_options_raise_before_reading(lake, file_type, entity, mode):
    with pytest.raises(ValueError):
        load_bronze("no/such/folder", file_type, entity, lake.bronze_orders, RUN, mode)


def test_load_is_idempotent_per_run_and_source(lake, tmp_path):
    source_dir = write_files(
        tmp_path / "in", {"a.json": ONE_ORDER, "b.json": ONE_ORDER}
    )
    for name, started_at in [
        ("a.json", instant()),
        ("b.json", instant()),
        ("a.json", instant(60)),
    ]:
        load_bronze(
            f"{source_dir}/{name}",
            "json",
            "orders",
            lake.bronze_orders,
            Run(RUN.id, started_at=started_at),
        )
    actual = collect_sorted_values(
        lake.bronze_orders.read(), "source_file_name", "ingestion_timestamp"
    )
    assert actual == [("a.json", instant()), ("b.json", instant())]


def test_read_json_auto_detects_layout_and_infers_schema(spark, tmp_path):
    files = {
        "lines.json": '{"id": 1}\n{"id": 2}\n',
        "an array.json": json.dumps([{"id": 3}, {"id": 4}], indent=2),
        "object.json": "\n" + json.dumps({"id": 5, "to": {"city": "Ely"}}, indent=2),
    }
    source_dir = write_files(tmp_path, files)
    df = inferring.read_json_auto(spark, source_dir)
    assert df.dtypes == [("id", "bigint"), ("to", "struct<city:string>")]
    assert collect_sorted_values(df, "id") == [1, 2, 3, 4, 5]
    assert collect_sorted_values(
        inferring.read_json_auto(spark, f"{source_dir}/lines.json", {"id": "string"}),
        "id",
    ) == ["1", "2"]


def test_read_csv_infers_schema_unless_provided(spark, tmp_path):
    source_dir = write_files(tmp_path, {"a.csv": 'id,name\n007,"12"" pan, red"\n'})
    assert collect_rows(inferring.read_csv(spark, source_dir)) == [
        {"id": 7, "name": '12" pan, red'}
    ]
    assert collect_sorted_values(
        inferring.read_csv(spark, source_dir, schemas.string_fields("id", "name")), "id"
    ) == ["007"]
