"""Distributed running aggregates for windows that are too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, spark_partition_id

from assaylake.workspace import materialize


class RunningAggregate(NamedTuple):
    """An aggregate and a function that combines its partial results for earlier (null if none) and later rows."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda acc, x: coalesce(acc + x, acc, x))
MIN = RunningAggregate(F.min, least)


def with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    fold: RunningAggregate = SUM,
) -> DataFrame:
    """Add each value's running aggregate through the current row, and its group aggregate as `<name>_overall`.

    A plain window would sort a whole group, or the whole table without `by`, in one task. Instead, rows
    are split into evenly sized range partitions. Each is aggregated independently and then offset by the
    preceding ones, which needs a window over only one row per partition. The `by` columns must not be null.
    """
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitions.
    partitioned = materialize(
        df.withColumns(dict(values))
        .repartitionByRange(*by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    partial_aggs = partitioned.groupBy(*by, "_range").agg(
        *(fold.aggregate(name).alias(name) for name in values)
    )
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    overall_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partial_aggs.select(
        *by,
        "_range",
        *(
            fold.aggregate(name).over(preceding_window).alias(f"_{name}_earlier")
            for name in values
        ),
        *(
            fold.aggregate(name).over(overall_window).alias(f"{name}_overall")
            for name in values
        ),
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = {
        name: fold.combine(
            col(f"_{name}_earlier"), fold.aggregate(name).over(running_window)
        )
        for name in values
    }
    return (
        partitioned.join(offsets, [*by, "_range"])
        .withColumns(running_aggs)
        .drop("_range", *(f"_{name}_earlier" for name in values))
    )
