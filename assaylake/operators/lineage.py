"""Lineage metadata for Bronze rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from assaylake.functions.paths import (
    extract_entity,
    extract_file_name,
    extract_file_type,
    extract_load_date,
)

LOAD_DATE_MODES = ("FROM_PATH", "STATIC", "CURRENT_DATE")


def filter_loadable_files(landed: DataFrame) -> DataFrame:
    """Filter landed objects to order and product files, deriving `entity_type` and `file_type` from the object key."""
    key = col("object_key")
    classified = landed.withColumns(
        {"entity_type": extract_entity(key), "file_type": extract_file_type(key)}
    )
    return classified.filter(isnotnull("entity_type") & isnotnull("file_type"))


def validate_load_date_mode(mode: str, static_date: date | None) -> None:
    """Raise `ValueError` if the mode is unknown, or is `STATIC` without a date."""
    if mode not in LOAD_DATE_MODES:
        raise ValueError(
            f"unknown load-date mode {mode!r}; choose from {', '.join(LOAD_DATE_MODES)}"
        )
    if mode == "STATIC" and not static_date:
        raise ValueError("the STATIC load-date mode needs a date")


def resolve_load_date(mode: str, static_date: date | None, run_date: date) -> Column:
    """Return the load date for the mode: the date in `object_key`, `static_date` or `run_date`."""
    validate_load_date_mode(mode, static_date)
    if mode == "FROM_PATH":
        return extract_load_date(col("object_key"))
    return lit(static_date if mode == "STATIC" else run_date)


def add_lineage(
    files: DataFrame, run_id: Column, ingested_at: Column, load_date: Column
) -> DataFrame:
    """Add the four lineage columns to files identified by `object_key`. Their records inherit these columns."""
    return files.withColumns(
        {
            "source_file_name": extract_file_name(col("object_key")),
            "ingestion_timestamp": ingested_at,
            "pipeline_run_id": run_id,
            "load_date": load_date,
        }
    )
