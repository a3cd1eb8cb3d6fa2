"""Replay historical data through a streaming job, to backfill its tables or test it before deployment.

Rows are delivered unchanged, in time-ordered groups called waves. The job is started once per wave and
stops after processing the available data, so every wave after the first resumes from the checkpoint.
"""

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    regexp_replace,
    replace,
    unix_micros,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from assaylake import filesystem
from assaylake.session import add_package_to_worker_path
from assaylake.sources.raw_files import watch_files
from assaylake.sources.tables import stream_layer
from assaylake.workspace import new_scratch_path

NUM_WAVES = 3


def wave_number(rows: DataFrame, time: str, waves: int) -> Column:
    """Assign rows to waves by approximate quantile of a date or timestamp column. Ties share a wave; nulls go first."""
    event_micros = unix_micros(col(time).cast("timestamp"))
    quantiles = (
        rows.agg(
            percentile_approx(event_micros, [wave / waves for wave in range(waves)])
        ).first()[0]
        or []
    )
    return sum(
        (when(event_micros > quantile, 1).otherwise(0) for quantile in quantiles[1:]),
        lit(0),
    )


class RowFeed:
    """A replay source that delivers a table as Parquet files to the folder that `stream` reads."""

    def __init__(self, rows: DataFrame, time: str, waves: int = NUM_WAVES) -> None:
        self.waves = waves
        self._spark = rows.sparkSession
        folder = new_scratch_path(self._spark, "feed")
        self._held = f"{folder}/held"
        self._inbox = f"{folder}/inbox"
        rows.withColumn("wave", wave_number(rows, time, waves)).write.partitionBy(
            "wave"
        ).parquet(self._held)
        filesystem.make_folder(self._spark, self._inbox)
        self.stream = stream_layer(self._spark, f"{self._inbox}/*", dict(rows.dtypes))

    def deliver(self, wave: int) -> None:
        """Move one wave's staged files into the stream's input folder."""
        staged_path = f"{self._held}/wave={wave}"
        if filesystem.exists(self._spark, staged_path):
            filesystem.move(self._spark, staged_path, f"{self._inbox}/{wave}")


def _encode_object_key(key: Column) -> Column:
    """Encode an object key as a valid path, since file systems have stricter naming rules than object stores.

    Special characters are percent-encoded. An overlong segment is split into subfolders, marked by a comma.
    Empty, `.` and `..` segments get a tilde suffix. The file name gets two, as its key may also be a folder prefix.
    """
    encoded = replace(url_encode(key), lit("%2F"), lit("/"))
    for pattern, replacement in (
        ("[^/]{200}", "$0,/"),
        (r"(?<![^/])\.{0,2}(?=/)", "$0~"),
        (r"\z", "~~"),
    ):
        encoded = regexp_replace(encoded, pattern, replacement)
    return encoded


def _decode_object_key(path: Column) -> Column:
    return url_decode(regexp_replace(path, ",/|~", ""))


class FileFeed:
    """A replay source that writes archived objects, on the executors, to the landing folder that `stream` watches.

    Spark's writers cannot set file names, so Arrow writes the files and must support the folder's URI scheme.
    """

    def __init__(self, objects: DataFrame, time: str, waves: int = NUM_WAVES) -> None:
        self.waves = waves
        self._objects = objects.withColumn("wave", wave_number(objects, time, waves))
        self._folder = new_scratch_path(objects.sparkSession, "landing")
        filesystem.make_folder(objects.sparkSession, self._folder)
        files = watch_files(objects.sparkSession, self._folder)
        self.stream = files.withColumn(
            "object_key", _decode_object_key(col("object_key"))
        )

    def deliver(self, wave: int) -> None:
        """Write one wave's files to the landing folder."""
        add_package_to_worker_path(self._objects.sparkSession)
        landing_path = filesystem.to_portable_path(
            self._objects.sparkSession, self._folder
        )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = filesystem.resolve_arrow_path(landing_path)
            for batch in batches:
                paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
                for folder in set(map(posixpath.dirname, paths)):
                    arrow_fs.create_dir(folder)
                for path, content in zip(paths, batch["content"]):
                    with arrow_fs.open_output_stream(path, compression=None) as file:
                        file.write(content.as_buffer())
                yield batch.select(["path"])

        wave_objects = self._objects.filter(col("wave") == wave)
        files = wave_objects.select(
            _encode_object_key(col("object_key")).alias("path"), "content"
        )
        files.mapInArrow(write_files, "path string").write.format("noop").mode(
            "append"
        ).save()


def replay(
    start_query: Callable[..., StreamingQuery], *feeds: RowFeed | FileFeed
) -> None:
    """Deliver the feeds wave by wave, running `start_query` on their streams to completion after each wave."""
    for wave in range(max(feed.waves for feed in feeds)):
        for feed in feeds:
            feed.deliver(wave)
        start_query(*(feed.stream for feed in feeds)).awaitTermination()
