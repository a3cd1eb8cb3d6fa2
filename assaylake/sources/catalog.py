"""Catalog helpers for accessing tables by name and for reading and writing bucketed files."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from assaylake import filesystem
from assaylake.schemas import Schema, to_ddl

PARQUET_OPTIONS = {"compression": "zstd"}


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _location_literal(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a SQL literal. The catalog would resolve a relative path against its warehouse."""
    return (
        "'"
        + filesystem.to_absolute_path(spark, path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
        + "'"
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist, with its managed tables stored under `location`."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_location_literal(spark, location)}"
    )


def read_table_if_exists(spark: SparkSession, name: str) -> DataFrame | None:
    """Return the table, or None if it is not in the catalog. Any other error propagates."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def create_or_append(df: DataFrame, name: str, provider: str = "parquet") -> None:
    """Append to a catalog table, creating it with the given provider if it does not exist."""
    mode = (
        "errorifexists"
        if read_table_if_exists(df.sparkSession, name) is None
        else "append"
    )
    df.write.format(provider).mode(mode).saveAsTable(name)


class Database:
    """The catalog database where a lake registers its tables. The first name configured is persisted in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None) -> None:
        self._spark = spark
        self._folder = folder
        self._name = name
        self._is_open = False
        self._opening = threading.Lock()

    def open(self) -> str | None:
        """Ensure the database exists and return its name, or None if the lake has no database."""
        with self._opening:
            if not self._is_open:
                name_file = f"{self._folder}/name"
                if filesystem.exists(self._spark, name_file):
                    self._name = self._name or filesystem.read_text(
                        self._spark, name_file
                    )
                elif self._name:
                    filesystem.write_text(self._spark, name_file, self._name)
                if self._name:
                    create_database(
                        self._spark, self._name, f"{self._folder}/{self._name}.db"
                    )
                    self._is_open = True
            return self._name


def register(
    spark: SparkSession, name: str, path: str, schema: Schema, partition_by: str | None
) -> None:
    """Register a Parquet folder as an external table and refresh its metadata, without copying the data."""
    table = _quote_identifier(name)
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(schema)}) USING parquet"
        f" {partition_clause} LOCATION {_location_literal(spark, path)}"
    )
    spark.sql(
        f"REPAIR TABLE {table} SYNC PARTITIONS"
        if partition_by
        else f"REFRESH TABLE {table}"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Spark supports bucketing only through the catalog.

    The table is external, so dropping it does not delete its files.
    """
    name = f"assaylake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write rows with distinct keys to a new folder, as one sorted Parquet file per bucket."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    literal_path_options = {
        "path": filesystem.to_absolute_path(df.sparkSession, folder),
        "__globPaths__": False,
    }
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", **literal_path_options, **PARQUET_OPTIONS)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of `write_bucketed` so that joins and aggregations on the bucket keys need no shuffle."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet CLUSTERED BY ({', '.join(keys)})"
            f" INTO {num_buckets} BUCKETS LOCATION {_location_literal(spark, filesystem.escape_glob(folder))}"
        )
        return spark.table(name).selectExpr(*schema)
