"""Storage for one JSON document per run, at a path derived from the run ID."""

import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, split, struct, to_json

from assaylake import filesystem
from assaylake.functions.text import has_content
from assaylake.schemas import Schema, to_ddl
from assaylake.session import add_package_to_worker_path
from assaylake.sources.tables import create_empty_df
from assaylake.workspace import materialize

# Characters that could allow path traversal, hide the file or cause file system errors.
_UNSAFE_CHARS_PATTERN = re.compile(r"[\x00-\x1f\x7f%/:\\~]|\A[._]")
_MAX_NAME_BYTES = 200
_FILES_PER_BATCH = 1_000
_FILES_PER_TASK = 50_000


def file_name(run_id: str) -> str:
    """Return `<run id>.json` with unsafe characters percent-encoded, or `~<SHA-256>.json` if empty or too long."""
    name = _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", run_id)
    if not 0 < len(name.encode()) <= _MAX_NAME_BYTES:
        name = "~" + hashlib.sha256(run_id.encode()).hexdigest()
    return f"{name}.json"


def _iter_file_names(folder: str) -> Iterator[str]:
    """Yield a folder's file names. Local paths use `os.scandir` because Arrow stats and loads all entries at once."""
    arrow_fs, root = filesystem.resolve_arrow_path(folder)
    if isinstance(arrow_fs, fs.LocalFileSystem):
        with os.scandir(root) as entries:
            yield from (entry.name for entry in entries if entry.is_file())
    else:
        yield from (
            entry.base_name
            for entry in arrow_fs.get_file_info(fs.FileSelector(root))
            if entry.is_file
        )


@dataclass(frozen=True)
class RunDocumentStore:
    """JSON documents keyed by `pipeline_run_id`, which other tools can fetch directly by path."""

    spark: SparkSession
    path: str
    schema: Schema

    def write(self, documents: DataFrame) -> None:
        """Write one document per row, overwriting any existing one for the same run and leaving others unchanged.

        Spark's writers cannot set output file names, so the tasks write through Arrow. Each file is written
        atomically, and task retries are idempotent.
        """
        folder = filesystem.to_portable_path(self.spark, self.path)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = filesystem.resolve_arrow_path(folder)
            arrow_fs.create_dir(root)
            for batch in batches:
                for run_id, content in zip(
                    batch["pipeline_run_id"].to_pylist(), batch["content"]
                ):
                    temp_path = f"{root}/.{uuid.uuid4().hex}"
                    with arrow_fs.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    arrow_fs.move(temp_path, f"{root}/{file_name(run_id)}")
                yield batch.select(["pipeline_run_id"])

        add_package_to_worker_path(self.spark)
        content = to_json(struct(*self.schema), {"ignoreNullFields": "false"}).alias(
            "content"
        )
        written_ids = documents.select("pipeline_run_id", content).mapInArrow(
            write_files, "pipeline_run_id string"
        )
        written_ids.write.format("noop").mode("append").save()

    def read(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the documents for `run_ids`, opening only their files, or all documents if `run_ids` is None."""
        if run_ids is None:
            return (
                self._read_all()
                if filesystem.exists(self.spark, self.path)
                else create_empty_df(self.spark, self.schema)
            )
        paths = {f"{self.path}/{file_name(run_id)}" for run_id in run_ids}
        existing_paths = [
            filesystem.escape_glob(path)
            for path in paths
            if filesystem.exists(self.spark, path)
        ]
        return (
            self.spark.read.json(existing_paths, to_ddl(self.schema))
            if existing_paths
            else create_empty_df(self.spark, self.schema)
        )

    def _read_all(self) -> DataFrame:
        """Read all documents that exist at call time, listing them in one task and reading them in parallel.

        Spark's reader would hold every file's status on the driver and start a task per few dozen files.
        """
        folder = filesystem.to_portable_path(self.spark, self.path)

        def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            visible_names = (
                name
                for name in _iter_file_names(folder)
                if not name.startswith((".", "_"))
            )
            while chunk := list(islice(visible_names, _FILES_PER_BATCH)):
                yield pa.record_batch({"names": [chunk]})

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = filesystem.resolve_arrow_path(folder)

            def read_file(name: str) -> bytes:
                with arrow_fs.open_input_file(f"{root}/{name}") as file:
                    return file.read()

            for batch in batches:
                for chunk in batch["names"]:
                    yield pa.record_batch(
                        {"content": list(map(read_file, chunk.as_py()))}
                    )

        add_package_to_worker_path(self.spark)
        name_chunks = materialize(
            self.spark.range(1, numPartitions=1).mapInArrow(
                list_file_names, "names array<string>"
            )
        )
        num_chunks = name_chunks.count()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_chunks, num_cores),
            num_chunks * _FILES_PER_BATCH // _FILES_PER_TASK,
            1,
        )
        contents = name_chunks.repartition(num_tasks).mapInArrow(
            read_files, "content binary"
        )
        lines = contents.select(
            explode(split(col("content").cast("string"), "[\r\n]")).alias("line")
        )
        parsed = lines.filter(has_content(col("line"))).select(
            from_json("line", to_ddl(self.schema)).alias("document")
        )
        return parsed.select("document.*")
