"""Type 2 slowly changing dimensions (SCD2).

A version is valid from `effective_date` (inclusive) to `end_date` (exclusive). Every step is a join or
an aggregation, so a merge runs the same number of Spark jobs regardless of how many keys change.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from assaylake.operators.joins import skew_aware_join
from assaylake.operators.ranking import keep_last

# Sentinel end date for open-ended versions.
OPEN_END = date(9999, 12, 31)


def current_versions(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current."""
    return history.filter("is_current")


def expire_versions(incoming: DataFrame, as_of: date) -> DataFrame:
    """Return the rows as new current versions effective from `as_of`. On initial load, this is the full dimension."""
    return incoming.withColumns(
        {
            "effective_date": lit(as_of),
            "end_date": lit(OPEN_END),
            "is_current": lit(True),
        }
    )


def close_versions(
    history: DataFrame, changed: DataFrame, key: str, as_of: date
) -> DataFrame:
    """Return the history with the changed keys' current rows closed on `as_of`. Keys in `changed` must be unique."""
    flagged = skew_aware_join(
        history, changed.select(key, lit(True).alias("_changed")), [key]
    )
    should_close = col("is_current") & isnotnull("_changed")
    updated_columns = {
        "end_date": when(should_close, lit(as_of)).otherwise(col("end_date")),
        "is_current": col("is_current") & ~should_close,
    }
    return flagged.withColumns(updated_columns).select(*history.columns)


def get_changed_rows(
    history: DataFrame, incoming: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have no current version or differ from any current one. Expects one row per key."""
    values = struct(*tracked_columns)
    current_bounds = (
        current_versions(history)
        .groupBy(key)
        .agg(F.min(values).alias("_least"), F.max(values).alias("_most"))
    )
    is_unchanged = values.eqNullSafe(col("_least")) & values.eqNullSafe(col("_most"))
    return (
        incoming.filter(isnotnull(key))
        .join(current_bounds, key, "left")
        .filter(~is_unchanged)
        .select(key, *tracked_columns)
    )


def merge_versions(
    history: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Merge incoming rows, one per key, into the history and return the result.

    A key is unchanged only if it has current rows and all of them match the incoming row. Otherwise
    its current rows are closed and one new version is inserted. Keys absent from `incoming` are left
    as they are. The merge is idempotent.
    """
    changed = get_changed_rows(history, incoming, key, tracked_columns)
    return close_versions(history, changed, key, as_of).unionByName(
        expire_versions(changed, as_of)
    )


def detect_changes(
    history: DataFrame, incoming: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return, per key, each distinct pair of current (`old_*`) and incoming (`new_*`) values that differ."""

    def select_distinct_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            key, *(col(name).alias(f"{side}_{name}") for name in tracked_columns)
        ).distinct()

    def to_struct(side: str) -> Column:
        return struct(*(col(f"{side}_{name}").alias(name) for name in tracked_columns))

    joined = skew_aware_join(
        select_distinct_values(current_versions(history), "old"),
        select_distinct_values(incoming, "new"),
        [key],
        "inner",
    )
    return joined.filter(to_struct("old") != to_struct("new"))


def build_history_from_states(
    states: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a full history from one state per key and `effective_date`, collapsing consecutive identical states.

    Each window partition holds at most one row per calendar day.
    """
    key_window = Window.partitionBy(key).orderBy("effective_date")
    values = struct(*tracked_columns)
    changes = states.withColumn(
        "_starts", ~values.eqNullSafe(lag(values).over(key_window))
    ).filter("_starts")
    next_start = lead("effective_date").over(key_window)
    return changes.select(
        key,
        *tracked_columns,
        "effective_date",
        coalesce(next_start, lit(OPEN_END)).alias("end_date"),
        next_start.isNull().alias("is_current"),
    )


def get_latest_current_versions(
    history: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one current row per key, using the latest `effective_date` if a corrupt history flags several."""
    return keep_last(
        current_versions(history).select(key, "effective_date", *tracked_columns),
        [key],
        ["effective_date"],
    )


def get_versions_as_of(
    history: DataFrame,
    lookup_dates: DataFrame,
    key: str,
    date_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the version in effect, if any, for each key and date in `lookup_dates`.

    Overlaps resolve to the latest `effective_date`. Both sides are deduplicated before the range join,
    by key and date and by key and validity period, so the cost per key depends on the number of
    distinct dates rather than the row count.
    """
    period_keys = [key, "effective_date", "end_date"]
    periods = keep_last(
        history.filter("effective_date < end_date").select(
            *period_keys, *tracked_columns
        ),
        period_keys,
        [],
    )
    matched = skew_aware_join(
        lookup_dates.select(key, date_column).distinct(), periods, [key], "inner"
    ).filter(
        (col("effective_date") <= col(date_column))
        & (col(date_column) < col("end_date"))
    )
    return keep_last(matched.drop("end_date"), [key, date_column], ["effective_date"])


def find_history_violations(history: DataFrame, key: str) -> DataFrame:
    """Return keys without exactly one current row, or with empty validity periods, wrong flags, overlaps or gaps."""
    start = col("effective_date")
    end = col("end_date")
    start_date_stats = history.groupBy(key, start).agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current_rows"),
        count_if(end <= start).alias("empty_versions"),
        count_if(col("is_current") != (end == OPEN_END)).alias("flag_errors"),
        F.max(when(end > start, end)).alias("reach"),
    )
    # With one row per start date, the window size is bounded by the number of dates. Among versions sharing a
    # start date, only the first can follow a gap or be contiguous; the rest overlap that first version.
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = start_date_stats.withColumn(
        "covered_until", F.max("reach").over(preceding_window)
    )
    non_empty_count = col("versions") - col("empty_versions")
    first_overlaps = (non_empty_count > 0) & (start < col("covered_until"))
    key_stats = with_coverage.groupBy(key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("versions", "current_rows", "empty_versions", "flag_errors")
        ),
        (count_if(first_overlaps) + F.sum(greatest(non_empty_count - 1, lit(0)))).alias(
            "overlap_count"
        ),
        count_if((non_empty_count > 0) & (start > col("covered_until"))).alias(
            "gap_count"
        ),
    )
    return key_stats.filter(
        "current_rows != 1 OR empty_versions + flag_errors + overlap_count + gap_count > 0"
    )
