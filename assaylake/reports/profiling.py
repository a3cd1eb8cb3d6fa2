"""Data profiling for landed files and stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    posexplode,
    struct,
    transform,
    trim,
    unix_micros,
    when,
    zip_with,
)

from assaylake.functions.csv_text import infer_cell_type, split_cells
from assaylake.functions.json_text import json_type
from assaylake.functions.paths import extract_file_type
from assaylake.operators.lineage import filter_loadable_files
from assaylake.operators.records import CSV, split_into_chunks, parse_json_objects
from assaylake.schemas import ENTITY_FIELDS, Schema
from assaylake.workspace import materialize


def _chunk_landed_files(landed: DataFrame, *extra_columns: Column) -> DataFrame:
    file_type = extract_file_type(col("object_key")).alias("file_type")
    return split_into_chunks(
        landed.select("object_key", file_type, "content", *extra_columns)
    )


def file_inventory(landed: DataFrame) -> DataFrame:
    """Return the layout, size, record count and malformed chunk count of each landed file."""
    layout, chunk = col("layout"), col("piece")
    record_count = (
        when(chunk.isNull(), 0)
        .when(layout == CSV, 1)
        .otherwise(array_size(parse_json_objects(layout, chunk, "struct<>")))
    )
    return (
        _chunk_landed_files(
            landed, octet_length("content").cast("bigint").alias("size_bytes")
        )
        .withColumn("piece", explode_outer("pieces"))
        .withColumn("records", explode(array(record_count)))
        .groupBy("object_key", "layout", "size_bytes")
        .agg(
            coalesce(F.sum("records"), lit(0)).alias("record_count"),
            count_if(isnull("records")).alias("malformed_count"),
        )
    )


def inferred_schemas(landed: DataFrame) -> DataFrame:
    """Infer the narrowest common type and count the values of each top-level field in each landed file."""
    layout, chunk = col("layout"), col("piece")

    def to_field_struct(field: Column, data_type: Column) -> Column:
        return struct(field.alias("field"), data_type.alias("kind"))

    cells = coalesce(split_cells(chunk), array())
    csv_fields = zip_with(
        "header", cells, lambda name, cell: to_field_struct(name, infer_cell_type(cell))
    )
    json_entries = flatten(
        transform(parse_json_objects(layout, chunk, "map<string,variant>"), map_entries)
    )
    json_fields = transform(
        json_entries,
        lambda entry: to_field_struct(entry["key"], json_type(entry["value"])),
    )
    # Use explode_outer to keep the fields of header-only CSV files.
    field_types = (
        _chunk_landed_files(landed)
        .withColumn("piece", explode_outer("pieces"))
        .select(
            "object_key", inline(when(layout == CSV, csv_fields).otherwise(json_fields))
        )
        .filter(isnotnull("field"))
    )
    value_count = count("kind")

    def all_types_in(*data_types: str) -> Column:
        return count_if(col("kind").isin(*data_types)) == value_count

    inferred_type = (
        when(value_count == 0, "none")
        .when(all_types_in("integer"), "integer")
        .when(all_types_in("integer", "number"), "number")
        .when(all_types_in("boolean"), "boolean")
        .when(all_types_in("object"), "object")
        .when(all_types_in("array"), "array")
        .otherwise("text")
    )
    return field_types.groupBy("object_key", "field").agg(
        inferred_type.alias("inferred_type"), value_count.alias("value_count")
    )


def schema_drift(landed: DataFrame) -> DataFrame:
    """Detect fields in order and product files that differ from the entity's declared schema.

    `drift` is `EXTRA` for an undeclared field, `MISTYPED` if any value does not fit the declared type,
    and `MISSING` for an absent declared field. Files with no fields are skipped. String fields accept any type.
    """
    entity = col("entity_type")
    declared_type = col("declared_type")
    inferred_type = col("inferred_type")
    actual_fields = materialize(
        filter_loadable_files(inferred_schemas(filter_loadable_files(landed)))
    )
    entity_schema = coalesce(
        *(
            when(entity == name, _as_map(fields))
            for name, fields in ENTITY_FIELDS.items()
        )
    )
    files = actual_fields.select("object_key", "entity_type").distinct()
    expected_fields = files.select(
        "*", explode(entity_schema).alias("field", "declared_type")
    )
    drift = (
        when(declared_type.isNull(), "EXTRA")
        .when(inferred_type.isNull(), "MISSING")
        .when(
            (declared_type == "bigint") & ~inferred_type.isin("none", "integer"),
            "MISTYPED",
        )
        .when(
            (declared_type == "double")
            & ~inferred_type.isin("none", "integer", "number"),
            "MISTYPED",
        )
    )
    return (
        actual_fields.join(
            expected_fields, ["object_key", "entity_type", "field"], "full"
        )
        .filter(drift.isNotNull())
        .select(
            "object_key",
            "entity_type",
            "field",
            drift.alias("drift"),
            declared_type,
            inferred_type,
        )
    )


def _as_map(fields: Schema) -> Column:
    return map_from_arrays(lit(list(fields)), lit(list(fields.values())))


def _to_canonical_string(name: str, data_type: str) -> Column:
    """Cast a column to string, preserving equality by avoiding ambiguous local times and negative zero."""
    if data_type == "timestamp":
        return unix_micros(name).cast("string")
    return (col(name) + 0.0 if data_type in ("float", "double") else col(name)).cast(
        "string"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, blanks and exact distinct values (including null) per column in a single scan."""
    column_names = lit(df.columns)
    values = array(
        *(_to_canonical_string(name, data_type) for name, data_type in df.dtypes)
    )
    frequencies = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Add a placeholder row per column so that every column is profiled even when the table is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(column_names[col("position")].alias("column_name"))
        .agg(
            count_rows_where(lit(True)).alias("row_count"),
            count_rows_where(isnull("value")).alias("null_count"),
            count_rows_where(trim("value") == "").alias("blank_count"),
            count("count").alias("distinct_count"),
        )
    )
