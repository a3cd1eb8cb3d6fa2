"""Skew-tolerant deduplication: select or flag the first or last row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from assaylake.operators.layout import (
    SAMPLE_FRACTION,
    is_hash_in,
    is_large,
    estimate_num_partitions,
)
from assaylake.operators.sieve import BloomFilter

_MIN_SAMPLE_HITS = 20
# A key is hot if its row count exceeds a quarter of an average task's rows.
_HOT_KEYS_PER_TASK = 4


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_sparse_duplicate_keys(
    rows: DataFrame, key: str, estimated_rows: float
) -> DataFrame:
    """Return the duplicated values of a nearly unique key.

    Repartitions first, since map-side aggregation would use a lot of memory without shrinking the shuffle.
    """
    return find_duplicate_keys(
        rows.select(key).repartition(
            estimate_num_partitions(rows.sparkSession, estimated_rows), key
        ),
        [key],
    ).select(key)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` and then the other columns in schema order, nulls first.

    Uses an aggregation, so each key is reduced to one row per task before the shuffle.
    """
    return _deduplicate(F.min, rows, keys, order_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, using the same ordering as `keep_first`."""
    return _deduplicate(F.max, rows, keys, order_by)


def _deduplicate(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*total_order(rows, keys, order_by))).alias("_kept")
    )
    return deduplicated.select(
        *(name if name in keys else f"_kept.{name}" for name in rows.columns)
    )


def total_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return `order_by` plus the remaining non-key columns as tie-breakers, so only identical rows of a key tie."""
    return [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]


def flag_duplicates(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add `is_repeat` to every row, false only for the row that `keep_first` would keep.

    Regular keys are ranked in one shuffle. Hot keys, which would overload a single task, are ranked
    in two stages with salting. Both paths give the same output, so hot key detection affects
    performance but never results.

    For large tables, only the keys are shuffled at first. Rows whose key is definitely unique skip
    ranking and are not shuffled.
    """
    sort_cols = total_order(rows, [key], order_by)
    estimated_rows, hot_keys = _sample_hot_keys(rows, key, sort_cols[0])
    if not is_large(estimated_rows):
        return _flag_with_hot_keys(rows, key, sort_cols, hot_keys)

    is_hot = is_hash_in([key], (hot_key.hash for hot_key in hot_keys))
    duplicate_keys = find_sparse_duplicate_keys(
        rows.filter(~is_hot), key, estimated_rows
    ).union(rows.filter(is_hot).select(key).distinct())
    candidates, unique_rows = BloomFilter(duplicate_keys, key).split(rows, key)
    flagged = _flag_with_hot_keys(
        candidates,
        key,
        sort_cols,
        hot_keys,
        estimate_num_partitions(rows.sparkSession, estimated_rows),
    )
    return unique_rows.withColumn("is_repeat", lit(False)).unionByName(flagged)


def _flag_with_hot_keys(
    rows: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    hot_keys: list[Row],
    num_partitions: int | None = None,
) -> DataFrame:
    def maybe_repartition(df: DataFrame, *partition_cols: str) -> DataFrame:
        return df.repartition(num_partitions, *partition_cols) if num_partitions else df

    if not hot_keys:
        return maybe_repartition(rows, key).withColumn(
            "is_repeat", _is_after_first_row([key], sort_cols)
        )

    # A hot key's first row is no later than its earliest sampled row. Later rows are always
    # duplicates, so the scan for the salted ranking can prune all but the earliest partitions.
    is_hot = is_hash_in([key], (hot_key.hash for hot_key in hot_keys))
    is_early = isnull(sort_cols[0])
    if earliest_times := [
        hot_key.earliest for hot_key in hot_keys if hot_key.earliest is not None
    ]:
        is_early |= col(sort_cols[0]) <= max(earliest_times)
    salt = when(is_hot, xxhash64(spark_partition_id(), *sort_cols))
    salted = maybe_repartition(
        rows.filter(~(is_hot & is_early)).withColumn("_salt", salt), key, "_salt"
    )
    flagged = salted.withColumn(
        "is_repeat", is_hot | _is_after_first_row([key, "_salt"], sort_cols)
    )
    return flagged.drop("_salt").unionByName(
        _flag_duplicates_salted(rows.filter(is_hot & is_early), key, sort_cols)
    )


def _is_after_first_row(
    partition_cols: Sequence[Column | str], sort_cols: Sequence[str]
) -> Column:
    return (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_cols)) > 1
    )


def _flag_duplicates_salted(
    rows: DataFrame, key: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Rank each key's rows within each input partition, then rank only the per-partition first rows globally.

    The partition id is used as the salt because, unlike a row hash, it also spreads identical rows,
    and because it is stable across task retries.
    """
    locally_ranked = rows.withColumn("_salt", spark_partition_id()).withColumn(
        "_lost", _is_after_first_row([key, "_salt"], sort_cols)
    )
    duplicate_salt = when(col("_lost"), col("_salt"))
    is_duplicate = col("_lost") | _is_after_first_row([key, duplicate_salt], sort_cols)
    return locally_ranked.withColumn("is_repeat", is_duplicate).drop("_salt", "_lost")


def _sample_hot_keys(
    rows: DataFrame, key: str, time_col: str
) -> tuple[float, list[Row]]:
    """Estimate the row count and hot keys from a sample. Each hot key has its `hash` and `earliest` sampled time.

    By definition there are at most four hot keys per shuffle partition, regardless of table size.
    """
    max_hot_keys = _HOT_KEYS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = rows.select(xxhash64(key).alias("hash"), time_col).sample(
        SAMPLE_FRACTION, seed=0
    )
    key_stats = sample.rollup("hash").agg(
        count("*").alias("hits"), F.min(time_col).alias("earliest")
    )
    top_keys = (
        key_stats.filter(col("hits") >= _MIN_SAMPLE_HITS)
        .orderBy(desc("hits"))
        .take(max_hot_keys + 1)
    )
    # The rollup's grand total row has a null hash and the highest count.
    sample_size = top_keys[0].hits if top_keys else 0
    return sample_size / SAMPLE_FRACTION, [
        row
        for row in top_keys
        if row.hash is not None and row.hits * max_hot_keys > sample_size
    ]
