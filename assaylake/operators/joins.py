"""Join large, possibly skewed tables to lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.layout import PartitionGrid

UNKNOWN = "UNKNOWN"


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that Spark can broadcast a small lookup, or otherwise split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from their own shuffle and nothing downstream relies on the join's partitioning. A lookup just
    aggregated by the join key breaks the first condition, and a downstream aggregation by that key
    breaks the second; either way, one task would process the entire hot key. Adding the key's hash
    to the join keys gives the join its own partitioning.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def find_existing_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `batch` that already exist in the much larger `history`.

    The batch is the right side of the semi join, so as long as its keys are small enough for Spark
    to broadcast, the history's key columns are scanned but not shuffled.
    """
    return skew_aware_join(
        history.select(*keys), batch.select(*keys).distinct(), keys, "left_semi"
    ).distinct()


def enrich_with_defaults(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    default: str = UNKNOWN,
    grid: PartitionGrid | None = None,
) -> DataFrame:
    """Left-join string attributes from a lookup with one row per key, filling missing values with `default`.

    If a `grid` for these keys is given, the join uses its partitioning.
    """
    lookup = lookup.select(*keys, *attributes)
    joined = grid.join(df, lookup) if grid else skew_aware_join(df, lookup, keys)
    return joined.fillna(default, list(attributes))
