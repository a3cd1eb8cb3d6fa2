"""Readers with optional schema inference, for exploring a feed that has no declared schema yet."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, struct

from assaylake import filesystem
from assaylake.functions.json_text import is_document_start
from assaylake.functions.text import has_content
from assaylake.schemas import Schema, to_ddl


def _reader(spark: SparkSession, schema: Schema | None) -> DataFrameReader:
    reader = spark.read.option("recursiveFileLookup", True)
    return reader.schema(to_ddl(schema)) if schema else reader


def read_json_lines(
    spark: SparkSession, path: str | list[str], schema: Schema | None = None
) -> DataFrame:
    """Read JSON Lines files (one object per line)."""
    return _reader(spark, schema).json(path)


def read_json_document(
    spark: SparkSession, path: str | list[str], schema: Schema | None = None
) -> DataFrame:
    """Read multiline JSON files that each contain a single object or an array of objects."""
    return _reader(spark, schema).json(path, multiLine=True)


def read_json_auto(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a mix of JSON Lines and multiline JSON, detecting each file's format from its first non-blank line.

    Only file names are collected to the driver, which already holds them for every file scan.
    """
    lines = _reader(spark, None).text(path).filter(has_content(col("value")))
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("position")
    indexed_lines = lines.select("_metadata.file_path", "value", position)
    files = (
        indexed_lines.groupBy("file_path")
        .agg(is_document_start(min_by("value", "position")))
        .collect()
    )
    document_paths, jsonl_paths = (
        [
            filesystem.escape_glob(unquote(file))
            for file, is_document in files
            if is_document == expected
        ]
        for expected in (True, False)
    )
    if not document_paths:
        return read_json_lines(spark, path, schema)
    df = read_json_document(spark, document_paths, schema)
    return (
        df.unionByName(
            read_json_lines(spark, jsonl_paths, schema), allowMissingColumns=True
        )
        if jsonl_paths
        else df
    )


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read CSV files that all have the same header."""
    return _reader(spark, schema).csv(
        path, header=True, escape='"', inferSchema=schema is None, enforceSchema=False
    )
