"""Split large tables into partitions of bounded size that also suit date-partitioned writes.

Row counts and samples only determine partitioning, so they affect performance but never results.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

# Roughly 250 MB of orders in memory. Tables with more rows are considered large.
ROWS_PER_TASK = 1_000_000
SAMPLE_FRACTION = 0.01

# A group of rows justifies its own output file if this many such files would fill a task.
_FILES_PER_TASK = 200
# Limit a lookup's total replicated rows to one eighth of the rows it is joined to.
_ROWS_PER_COPIED_ROW = 8
_MAX_PERIODS = 64


def is_large(row_count: float) -> bool:
    """Return whether the row count exceeds the limit for a single task."""
    return row_count > ROWS_PER_TASK


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Return a partition count that uses all cores and averages at most `ROWS_PER_TASK` rows per task."""
    return max(ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def is_hash_in(columns: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether the `xxhash64` of the columns is in `hashes`. The result is never null."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return (
        expr(f"xxhash64(`{'`, `'.join(columns)}`) IN ({literals})")
        if literals
        else lit(False)
    )


def _estimate_row_counts(df: DataFrame, group_key: Column) -> DataFrame:
    sample = df.select(group_key.alias("group")).sample(SAMPLE_FRACTION, seed=0)
    return sample.groupBy("group").agg((count("*") / SAMPLE_FRACTION).alias("rows"))


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], max_rows: float
) -> list[int]:
    return [
        row.group
        for row in _estimate_row_counts(df, xxhash64(*keys))
        .filter(col("rows") > max_rows)
        .collect()
    ]


def repartition_for_write(
    df: DataFrame,
    date_col: str,
    stored_by: Sequence[str] = (),
    added: DataFrame | None = None,
) -> DataFrame:
    """Repartition scanned rows, plus any `added` rows, to avoid small files when writing by `date_col`.

    Dates with many rows per input partition stay in place; only fragmented dates are shuffled. If the
    source is partitioned by other date columns (`stored_by`), each date is evaluated per source partition.
    """
    group_cols = [date_col, *stored_by]
    partition_counts = df.groupBy(
        xxhash64(*group_cols).alias("hash"), spark_partition_id()
    ).count()
    avg_counts = partition_counts.groupBy("hash").agg(avg("count").alias("rows"))
    hashes = [
        row.hash
        for row in avg_counts.filter(
            col("rows") * _FILES_PER_TASK >= ROWS_PER_TASK
        ).collect()
    ]
    is_compact = is_hash_in(group_cols, hashes)
    to_rebalance = (
        df.filter(~is_compact)
        if added is None
        else df.filter(~is_compact).unionByName(added)
    )
    return df.filter(is_compact).union(to_rebalance.hint("rebalance", date_col))


def aggregate_by_day(
    df: DataFrame,
    row_count: int,
    date_col: str,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an aggregation grouped by at least `date_col` and `key`, clustering each date into few partitions.

    For a large table a single shuffle does both, unless one (date, key) pair would overload its task.
    """
    if not is_large(row_count) or _find_hot_key_hashes(
        df, [date_col, key], ROWS_PER_TASK
    ):
        return aggregate(df).hint("rebalance", date_col)
    # Size for twice the rows, since a task holds the partial and final aggregates at the same time.
    return aggregate(
        df.repartitionByRange(
            estimate_num_partitions(df.sparkSession, 2 * row_count), date_col, key
        )
    )


@dataclass(frozen=True)
class PartitionGrid:
    """Partitioning scheme that joins to a lookup and clusters rows by date in a single shuffle.

    Dates are range-partitioned into periods at `starts`, and each period is hash-partitioned by key into its
    `slices` buckets. The lookup is replicated per period. Hot keys are salted across all buckets of their period.
    """

    day: str
    keys: Sequence[str]
    starts: Sequence[date]
    slices: Sequence[int]
    hot_keys: Sequence[int]

    @classmethod
    def fit(
        cls, df: DataFrame, lookup: DataFrame, date_col: str, keys: Sequence[str]
    ) -> Self | None:
        """Build a grid of roughly equal partitions, or return None if `df` is too small to need one."""
        daily_counts = dict(_estimate_row_counts(df, col(date_col)).collect())
        if not is_large(total_rows := sum(daily_counts.values())):
            return None
        num_partitions = estimate_num_partitions(df.sparkSession, total_rows)
        lookup_rows = max(lookup.count(), 1)
        num_periods = max(
            min(
                total_rows // (_ROWS_PER_COPIED_ROW * lookup_rows),
                num_partitions,
                _MAX_PERIODS,
            ),
            1,
        )
        starts = []
        period_sizes = [daily_counts.pop(None, 0)]
        for day, row_count in sorted(daily_counts.items()):
            if period_sizes[-1] >= total_rows / num_periods:
                starts.append(day)
                period_sizes.append(0)
            period_sizes[-1] += row_count
        slices = [
            max(
                round(num_partitions * size / total_rows),
                ceil(lookup_rows / ROWS_PER_TASK),
            )
            for size in period_sizes
        ]
        return cls(
            date_col,
            keys,
            starts,
            slices,
            _find_hot_key_hashes(df, keys, total_rows / num_partitions / 4),
        )

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join `df` to `lookup` on the grid's keys."""
        is_hot = is_hash_in(self.keys, self.hot_keys)
        key_hash = F.hash(*self.keys)
        ranges = zip(accumulate(self.slices, initial=0), self.slices)
        periods = array(
            *(
                struct(lit(first).alias("first"), lit(size).alias("size"))
                for first, size in ranges
            )
        )

        def get_partition_id(period: Column, hash_value: Column) -> Column:
            return period["first"] + pmod(hash_value, period["size"])

        period_index = F.size(
            F.filter(
                lit(list(self.starts)).cast("array<date>"),
                lambda start: start <= col(self.day),
            )
        )
        partition_id = get_partition_id(
            periods[col("_period")],
            when(is_hot, F.hash(*df.columns)).otherwise(key_hash),
        )
        num_partitions = sum(self.slices)
        target_ids = when(is_hot, sequence(lit(0), lit(num_partitions - 1))).otherwise(
            transform(periods, lambda period: get_partition_id(period, key_hash))
        )
        assigned = (
            df.withColumn("_period", period_index)
            .withColumn("_task", partition_id)
            .drop("_period")
        )
        replicated = (
            lookup.withColumn("_task", explode(target_ids))
            .repartitionById(num_partitions, "_task")
            .hint("shuffle_hash")
        )
        return (
            assigned.repartitionById(num_partitions, "_task")
            .join(replicated, [*self.keys, "_task"], "left")
            .drop("_task")
        )
