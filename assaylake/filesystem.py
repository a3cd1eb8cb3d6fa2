"""File system utilities that use the Hadoop FileSystem API on the driver and PyArrow on executors."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

_WILDCARD = re.compile(r"([\\*?\[\]{}])")


@cache
def _get_java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


def _get_path_class(spark: SparkSession):
    return _get_java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")


@cache
def _get_file_system(context: SparkContext, root: str):
    return _get_java_class(context, "org.apache.hadoop.fs.Path")(root).getFileSystem(
        context._jsc.hadoopConfiguration()
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    scheme_and_host = re.match(r"([\w+.-]+:(//[^/]*)?)?", path)[0]
    return _get_file_system(spark.sparkContext, f"{scheme_and_host}/"), _get_path_class(
        spark
    )(path)


def _qualify_path(spark: SparkSession, path: str):
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that `glob_paths` and Spark readers treat the path literally."""
    return _WILDCARD.sub(r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. File system errors propagate instead of being treated as a missing path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> tuple[list[str], Sequence]:
    """Return matching relative paths and their file statuses. Paths are fetched from the JVM as a single string."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    if not (statuses := file_system.globStatus(hadoop_path)):
        return [], []
    paths = _get_java_class(
        spark.sparkContext, "org.apache.hadoop.fs.FileUtil"
    ).stat2Paths(statuses)
    joined = (
        _get_java_class(spark.sparkContext, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
    )
    return [
        "/".join(path.split("/")[-1 - pattern.count("/") :])
        for path in joined.split("\0")
    ], statuses


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to `folder`."""
    return sorted(_glob_status(spark, folder, pattern)[0])


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob pattern, keyed by relative path."""
    return {
        path: status.getLen()
        for path, status in zip(*_glob_status(spark, folder, pattern))
    }


def expand_glob(spark: SparkSession, path: str) -> list[str]:
    """Return the literal path if it exists, otherwise its glob matches, in `to_portable_path` format."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        return [to_portable_path(spark, path)]
    return [
        _to_arrow_path(status.getPath().toString())
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return _qualify_path(spark, path).toString()


def to_portable_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path in a format that tasks can pass to `resolve_arrow_path`."""
    return _to_arrow_path(to_absolute_path(spark, path))


def _to_arrow_path(path: str) -> str:
    return re.sub("^s3a:", "s3:", path.removeprefix("file:"))


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `to_portable_path` result to an Arrow file system and a path within it, without URL decoding."""
    if remote_match := re.match(r"\w+://[^/]*", location):
        file_system, root = _get_arrow_file_system(remote_match[0])
        return file_system, root.rstrip("/") + location[remote_match.end() :]
    return fs.LocalFileSystem(), location


@cache
def _get_arrow_file_system(authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{authority}/")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a random directory name for the caller to create under `parent`. Delete the directory only on success."""
    name = uuid.uuid4().hex
    yield name
    file_system, hadoop_path = _get_fs_and_path(spark, f"{parent}/{name}")
    file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, source_path = _get_fs_and_path(spark, source)
    if not file_system.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_all(
    spark: SparkSession, folder: str, renames: Iterable[Sequence[str]]
) -> None:
    """Rename paths relative to `folder`, in order. Existing targets are skipped, so the operation is idempotent."""
    file_system, _ = _get_fs_and_path(spark, folder)
    path_class = _get_path_class(spark)
    created_dirs = set()
    for source, target in renames:
        target_path = path_class(f"{folder}/{target}")
        if file_system.exists(target_path):
            continue
        if posixpath.dirname(target) not in created_dirs:
            created_dirs.add(posixpath.dirname(target))
            file_system.mkdirs(target_path.getParent())
        if not (
            file_system.rename(path_class(f"{folder}/{source}"), target_path)
            or file_system.exists(target_path)
        ):
            raise OSError(f"could not move {source} to {target} in {folder}")
