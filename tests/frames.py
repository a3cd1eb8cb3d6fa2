"""Helpers for building small DataFrames and tables from dicts."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from assaylake.queries.inputs import INPUT_TABLES
from assaylake.schemas import CURATED_ORDERS, QUEUE_BATCHES, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    QUEUE_BATCHES["records"]: pa.list_(
        pa.struct({"message_id": pa.string(), "body": pa.string()})
    ),
}


def create_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def create_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a Spark DataFrame from the rows via `create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each input table to `<name>.parquet`, as the queries expect, and return the directory."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(INPUT_TABLES[name], rows), directory / f"{name}.parquet"
        )
    return str(directory)


def stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table's rows as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def day(day_of_month: int) -> date:
    """Return the given day of March 2026."""
    return date(2026, 3, day_of_month)


def instant(seconds: float = 0) -> datetime:
    """Return the timestamp `seconds` after 2026-03-01 12:00 UTC."""
    return datetime(2026, 3, 1, 12, tzinfo=UTC) + timedelta(seconds=seconds)


_LINEAGE = {
    "source_file_name": "a.json",
    "ingestion_timestamp": instant(),
    "pipeline_run_id": "load_1",
    "load_date": day(1),
}


def order(order_id: str | None, **overrides) -> dict:
    """Build a valid Bronze order row, then apply any overrides."""
    fields = {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "order_date": "2026-03-01 10:00:00",
        "quantity": 2,
        "unit_price": 2.5,
        "order_status": "completed",
    }
    return fields | _LINEAGE | overrides


def product(product_id: str | None, **overrides) -> dict:
    """Build a complete Bronze product row, then apply any overrides."""
    fields = {
        "product_id": product_id,
        "product_name": "Kettle",
        "category": "Kitchen",
        "brand": "Ash",
    }
    return fields | _LINEAGE | overrides


def curated(order_id: str | None, **overrides) -> dict:
    """Build a curated order row, then apply any overrides."""
    derived = {"order_timestamp": instant(), "order_date": day(1), "order_amount": 5.0}
    fields = product("P1") | order(order_id) | derived | overrides
    return {name: fields[name] for name in CURATED_ORDERS}


def to_json_lines(fields: Schema, *rows: Mapping) -> str:
    """Serialize the given fields of each row as JSON Lines."""
    return "".join(
        json.dumps({name: row[name] for name in fields}) + "\n" for row in rows
    )


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write raw files using their keys as relative paths, and return the directory."""
    for key, content in files.items():
        (directory / key).parent.mkdir(parents=True, exist_ok=True)
        (directory / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
