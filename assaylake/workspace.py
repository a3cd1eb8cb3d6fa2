"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from assaylake.filesystem import escape_glob
from assaylake.session import temporarily_set

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all nodes. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_temp_folder()


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="assaylake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    This truncates the lineage, freezes any values that depend on partitioning and gives the planner
    accurate size statistics. The result survives executor loss.
    """
    folder = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but clean up the write's shuffle files immediately instead of waiting for garbage collection."""
    with temporarily_set(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        return materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
