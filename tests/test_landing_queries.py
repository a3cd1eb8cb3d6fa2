"""Queries over raw landing files match a plain Python reference implementation."""

import json
from collections import Counter
from datetime import UTC, date, datetime

import duckdb
import pytest

from assaylake import schemas
from assaylake.queries import gold, gold_sql, ingestion, ingestion_sql, streams
from assaylake.queries.shared_sql import (
    ARRIVALS_CTE,
    CURATED,
    VALIDATED_ORDERS_CTE,
    VALIDATED_ORDERS_BY_RUN_CTE,
    PRODUCT_MASTER_CTE,
    MEASURES,
)
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    fetch_sql_rows,
)
from tests.frames import create_arrow_table, instant, stored_rows

FIRST_RUN_ID = "run_20260514_01"


@pytest.fixture
def files(data_dir) -> list[dict]:
    return stored_rows(data_dir, "landing_files")


@pytest.fixture
def loads(data_dir, files) -> list[tuple[dict, list[dict] | None]]:
    """Pair each distinct load request with its expected Bronze rows, or None if its file is missing."""
    files_by_path = {
        f"s3://{file['bucket']}/{file['object_key']}": file for file in files
    }

    def build_expected_rows(request: dict) -> list[dict] | None:
        file = files_by_path.get(request["source_file_path"])
        lineage = {
            "ingestion_timestamp": request["event_time"],
            "pipeline_run_id": request["pipeline_run_id"],
        }
        return file and brute_force.build_bronze_rows(
            [file], request["entity_type"], **lineage
        )

    requests = fetch_sql_rows(
        connect_duckdb(data_dir),
        f"WITH {ARRIVALS_CTE} SELECT DISTINCT * EXCLUDE (event_id) FROM requests",
    )
    return [(request, build_expected_rows(request)) for request in requests]


def test_order_ingestion_derives_load_date_from_file_path(spark, data_dir, files):
    started_at = datetime.now(UTC)
    rows = collect_rows(ingestion.raw_to_bronze_orders(spark, data_dir))
    (ingested_at,) = {row.pop("ingestion_timestamp") for row in rows}
    assert started_at <= ingested_at <= datetime.now(UTC)
    assert_same_rows(
        rows,
        brute_force.build_bronze_rows(files, "orders", pipeline_run_id=FIRST_RUN_ID),
    )


def test_product_ingestion_uses_single_load_date(spark, data_dir, files):
    expected = brute_force.build_bronze_rows(
        files, "products", pipeline_run_id=FIRST_RUN_ID, load_date=date(2026, 5, 13)
    )
    assert_same_rows(
        ingestion.raw_to_bronze_products(spark, data_dir).drop("ingestion_timestamp"),
        expected,
    )


def test_inventory_counts_parsed_and_malformed_records(spark, data_dir, files):
    def build_inventory_row(key: str, content: str) -> dict:
        records = brute_force.parse_raw_records(key, content)
        return {
            "object_key": key,
            "layout": brute_force.detect_layout(key, content),
            "size_bytes": len(content.encode()),
            "record_count": len(records) - records.count(None),
            "malformed_count": records.count(None),
        }

    expected = [
        build_inventory_row(file["object_key"], file["content"]) for file in files
    ]
    assert_same_rows(ingestion.landing_file_inventory(spark, data_dir), expected)


def test_inferred_types_are_compatible_with_all_values(spark, data_dir, files):
    expected = [
        {
            "object_key": file["object_key"],
            "field": name,
            "inferred_type": inferred_type,
            "value_count": count,
        }
        for file in files
        for name, (inferred_type, count) in brute_force.infer_fields(
            file["object_key"], file["content"]
        ).items()
    ]
    assert_same_rows(ingestion.landing_schema_inference(spark, data_dir), expected)


def test_schema_drift_reports_extra_missing_and_mistyped_fields(spark, data_dir, files):
    compatible_types = {
        "bigint": ("none", "integer"),
        "double": ("none", "integer", "number"),
    }

    def classify_drift(declared: str | None, inferred: str | None) -> str | None:
        if not (declared and inferred):
            return "MISSING" if declared else "EXTRA"
        return (
            None
            if declared == "string" or inferred in compatible_types[declared]
            else "MISTYPED"
        )

    expected = []
    for file in files:
        key, entity = file["object_key"], brute_force.get_entity(file["object_key"])
        inferred_schema = {
            name: dtype
            for name, (dtype, _) in brute_force.infer_fields(
                key, file["content"]
            ).items()
        }
        for name in (
            inferred_schema | schemas.ENTITY_FIELDS[entity]
            if entity and inferred_schema
            else ()
        ):
            types = {
                "declared_type": schemas.ENTITY_FIELDS[entity].get(name),
                "inferred_type": inferred_schema.get(name),
            }
            if drift_type := classify_drift(*types.values()):
                expected.append(
                    {
                        "object_key": key,
                        "entity_type": entity,
                        "field": name,
                        "drift": drift_type,
                    }
                    | types
                )
    assert {row["drift"] for row in expected} == {"EXTRA", "MISSING", "MISTYPED"}
    assert_same_rows(ingestion.landing_schema_drift(spark, data_dir), expected)


def test_undeclared_fields_are_preserved_in_extra_fields(spark, data_dir, files):
    def serialize_extra_fields(record: dict) -> str:
        return json.dumps(
            {name: record[name] for name in record.keys() - schemas.ORDER_FIELDS},
            sort_keys=True,
        )

    expected = [
        typed_record | {"extra_fields": serialize_extra_fields(raw_record or {})}
        for key, content in ((file["object_key"], file["content"]) for file in files)
        if brute_force.get_entity(key) == "orders"
        for typed_record, raw_record in zip(
            brute_force.parse_typed_records(key, content),
            brute_force.parse_raw_records(key, content),
        )
    ]
    rows = collect_rows(
        ingestion.raw_to_bronze_with_extra_fields(spark, data_dir).drop(
            *schemas.LINEAGE
        )
    )
    assert any(row["extra_fields"] for row in rows)
    for row in rows:
        row["extra_fields"] = json.dumps(
            json.loads(row["extra_fields"] or "{}"), sort_keys=True
        )
    assert_same_rows(rows, expected)


def test_each_execution_loads_its_source_file(spark, data_dir, loads):
    expected = [
        {
            name: request[name]
            for name in ("source_file_path", "pipeline_run_id", "entity_type")
        }
        | {
            "status": "MISSING_FILE" if rows is None else "LOADED",
            "load_date": brute_force.parse_load_date(request["object_key"]),
            "rows_loaded": len(rows or ()),
        }
        for request, rows in loads
    ]
    assert_same_rows(ingestion.arrivals_to_bronze(spark, data_dir), expected)


def test_each_queued_request_loads_file_or_reports_failure_status(
    spark, data_dir, files
):
    content_by_path = {
        f"s3://{file['bucket']}/{file['object_key']}": file["content"] for file in files
    }

    def build_expected_result(
        source_file_path: str, entity_type: str | None, file_type: str | None, **_
    ) -> dict:
        failure_checks = {
            "UNSUPPORTED_FILE_TYPE": str(file_type).lower() not in ("json", "csv"),
            "MISSING_FILE": source_file_path not in content_by_path,
            "UNSUPPORTED_ENTITY": entity_type not in schemas.ENTITY_FIELDS,
        }
        status, records = next(filter(failure_checks.get, failure_checks), "LOADED"), []
        if status == "LOADED":
            records = brute_force.parse_typed_records(
                f"/{entity_type}/.{file_type}", content_by_path[source_file_path]
            )
        ids = [next(iter(record.values())) for record in records]
        load_metadata = {
            "status": status,
            "load_date": brute_force.parse_load_date(source_file_path),
        }
        return load_metadata | {
            "rows_loaded": len(ids),
            "rows_without_id": ids.count(None),
        }

    executions_sql = ingestion_sql.QUEUE_TO_EXECUTIONS.replace(
        "queue_batches", "landing_queue_batches"
    )
    executions = fetch_sql_rows(
        connect_duckdb(data_dir),
        f"SELECT * EXCLUDE (received_at) FROM ({executions_sql})",
    )
    expected = [
        execution | build_expected_result(**execution) for execution in executions
    ]
    assert len({row["status"] for row in expected}) >= 3
    assert_same_rows(ingestion.queue_to_bronze(spark, data_dir), expected)


def test_catalog_matches_files_after_load_refresh_and_rebuild(spark, odd_dir):
    files = stored_rows(odd_dir, "landing_files")
    connection = connect_duckdb(odd_dir)
    lineage = {
        "ingestion_timestamp": datetime(2026, 5, 14, tzinfo=UTC),
        "pipeline_run_id": "run_20260514_02",
    }
    new_orders = create_arrow_table(
        schemas.BRONZE_ORDERS, brute_force.build_bronze_rows(files, "orders", **lineage)
    )
    connection.from_arrow(new_orders).create_view("new_orders")
    table_stats = collect_rows(gold.lake_catalog_sync(spark, odd_dir))
    assert len(table_stats) == 33 and all(
        row["catalog_rows"] == row["file_rows"] > 0 for row in table_stats
    )

    for run_number, new_orders_sql in enumerate(
        ("1 FROM new_orders WHERE false", "2 FROM new_orders", "1 FROM new_orders"), 1
    ):
        sql = f"""
            WITH numbered_orders AS (SELECT *, 1 AS run_number FROM bronze_orders UNION ALL SELECT *, {new_orders_sql}),
            {VALIDATED_ORDERS_BY_RUN_CTE}, {PRODUCT_MASTER_CTE}, {CURATED}
            SELECT (SELECT count(*) FROM judged) AS bronze_orders, (SELECT count(*) FROM curated) AS curated_orders,
                (SELECT count(reason) FROM judged) AS rejected_orders, count(*) AS fact_sales,
                count(DISTINCT order_date) AS dim_date, count(DISTINCT (order_date, category)) AS category_sales,
                count(DISTINCT (order_date, product_id)) AS daily_product_sales, sum(quantity) AS units
            FROM curated WHERE quantity IS NOT NULL
        """
        (expected,) = fetch_sql_rows(connection, sql)
        run_stats = {
            row["table_name"]: row
            for row in table_stats
            if row["pipeline_run_id"].endswith(str(run_number))
        }
        assert Counter(row["total_quantity"] for row in run_stats.values()) == {
            None: 8,
            expected.pop("units"): 3,
        }
        assert {name: run_stats[name]["catalog_rows"] for name in expected} == expected


def test_arrival_events_are_processed_end_to_end_into_gold(spark, data_dir, loads):
    connection = connect_duckdb(data_dir)
    for entity, fields in schemas.ENTITY_FIELDS.items():
        bronze_rows = [
            row
            for request, rows in loads
            if request["entity_type"] == entity
            for row in rows or ()
        ]
        connection.from_arrow(
            create_arrow_table(fields | schemas.LINEAGE, bronze_rows)
        ).create_view(f"bronze_{entity}")
    assert_same_rows(
        gold.arrivals_to_gold(spark, data_dir),
        fetch_sql_rows(connection, gold_sql.CLEAN_DAILY_PRODUCT_SALES),
    )


def test_incremental_refresh_updates_only_affected_dates(spark, data_dir, files):
    new_orders = brute_force.build_bronze_rows(
        files, "orders", ingestion_timestamp=instant(), pipeline_run_id="new"
    )
    connection = connect_duckdb(data_dir)
    connection.from_arrow(
        create_arrow_table(schemas.BRONZE_ORDERS, new_orders)
    ).create_view("new_orders")
    expected_sql = f"""
        WITH numbered_orders AS (SELECT *, 1 AS run_number FROM bronze_orders UNION ALL SELECT *, 2 FROM new_orders),
        {VALIDATED_ORDERS_BY_RUN_CTE}, {PRODUCT_MASTER_CTE}, {CURATED}
        SELECT order_date, category, {MEASURES},
            max(max(pipeline_run_id)) OVER (PARTITION BY order_date) AS pipeline_run_id
        FROM curated WHERE quantity IS NOT NULL GROUP BY 1, 2
    """
    assert_same_rows(
        gold.incremental_lake_refresh(spark, data_dir),
        fetch_sql_rows(connection, expected_sql),
    )


def test_file_stream_ingests_each_file_exactly_once(spark, data_dir, files):
    row_counts, null_id_counts = Counter(), Counter()
    for entity, id_column in (("orders", "order_id"), ("products", "product_id")):
        for row in brute_force.build_bronze_rows(files, entity):
            row_counts[entity, row["source_file_name"]] += 1
            null_id_counts[entity, row["source_file_name"]] += row[id_column] is None
    expected = [
        {
            "entity_type": entity,
            "source_file_name": file_name,
            "load_date": date(2026, 5, 14),
            "row_count": count,
            "rows_without_id": null_id_counts[entity, file_name],
        }
        for (entity, file_name), count in row_counts.items()
    ]
    assert_same_rows(streams.stream_files_to_bronze(spark, data_dir), expected)


def test_file_stream_updates_gold_incrementally(spark, data_dir, files):
    connection = duckdb.connect()
    for entity, fields in schemas.ENTITY_FIELDS.items():
        bronze_rows = brute_force.build_bronze_rows(
            files, entity, ingestion_timestamp=instant(), pipeline_run_id="any"
        )
        connection.from_arrow(
            create_arrow_table(fields | schemas.LINEAGE, bronze_rows)
        ).create_view(f"bronze_{entity}")
    expected_sql = f"""
        WITH {VALIDATED_ORDERS_CTE}, {PRODUCT_MASTER_CTE}, {CURATED}
        SELECT order_date, category, {MEASURES} FROM curated WHERE quantity IS NOT NULL GROUP BY 1, 2
    """
    assert_same_rows(
        streams.stream_files_to_gold(spark, data_dir),
        fetch_sql_rows(connection, expected_sql),
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.raw_to_bronze_orders,
        ingestion.landing_file_inventory,
        ingestion.landing_schema_inference,
        ingestion.landing_schema_drift,
        gold.arrivals_to_gold,
        gold.incremental_lake_refresh,
        streams.stream_files_to_bronze,
        streams.stream_files_to_gold,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
