"""Validate rows against ordered rules and build quarantine records for those that fail."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from assaylake.functions.text import null_if_blank

# Sort columns that determine which record of an order or product arrived first.
ARRIVAL_ORDER = ("load_date", "source_file_name", "ingestion_timestamp")


class Rule(NamedTuple):
    """A rejection reason and the condition that triggers it. A null condition does not reject the row."""

    reason: str
    broken: Column


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty and space-only strings with null, leaving other values untrimmed."""
    return df.withColumns({name: null_if_blank(name) for name in columns})


def is_complete(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike `dropna`, this keeps NaN."""
    return df.filter(is_complete(columns))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `rejection_reason` from the first rule the row fails, or null if it passes all rules."""
    return df.withColumn(
        "rejection_reason",
        coalesce(*(when(rule.broken, rule.reason) for rule in rules)),
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed all rules."""
    return validated.filter(col("rejection_reason").isNull()).drop("rejection_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed a rule."""
    return validated.filter(col("rejection_reason").isNotNull())


def raw_record(columns: Iterable[str]) -> Column:
    """Serialize the columns to a JSON object, omitting nulls, so a quarantined row can be replayed."""
    options = {
        "ignoreNullFields": "true",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(struct(*columns), options)


def build_quarantine_records(
    validated: DataFrame, key: str, record_columns: Iterable[str], run_id: str
) -> DataFrame:
    """Return each rejected row's key, `record_columns` as JSON, rejection reason and lineage."""
    return filter_rejected(validated).select(
        key,
        raw_record(record_columns).alias("raw_record"),
        "rejection_reason",
        "source_file_name",
        "load_date",
        lit(run_id).alias("pipeline_run_id"),
    )
