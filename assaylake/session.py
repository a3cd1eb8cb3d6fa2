"""Spark session setup for the CLI. The library also works with any other session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings from the cluster or `spark-submit` take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # AQE broadcasts a lookup table whose runtime size is within the threshold. If only its partitions
    # are small enough, it uses a shuffled hash join, which avoids sorting the orders.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, microsecond timestamps have statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

LOCAL_MODE_SETTINGS = {
    "spark.driver.memory": "8g",
    # Batch jobs benefit more from GC throughput than from short pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
    # File creation is the bottleneck for small writes to many date partitions, so keep all cores in use.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # Listing a few thousand local folders is faster than scheduling a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in local mode with `local_cores` cores, or on the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("assaylake").config(map=STARTUP_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_MODE_SETTINGS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name in SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, SQL_DEFAULTS[name])
    return spark


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Append this package's location to the workers' `PYTHONPATH`. A copy from `--py-files` takes precedence."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a new session with the same SQL settings plus the given overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    for name, value in (spark.conf.getAll | dict(settings)).items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, str(value))
    return new_session


@contextmanager
def temporarily_set(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a SQL setting within the block. A streaming query started there keeps the value after exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
