"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level of the tree, every child is scored as `ln(u) / weight`, where `u` is a hash of the row's
key and the child's name. The highest score wins, so each child receives rows in proportion to its
subtree's weight (based on Weil et al., "CRUSH", 2006). Scores are independent of other children, so:

- When weights change, rows move only into or out of the subtrees whose weights changed.
- Redistributing weight within a rack or region moves no rows out of it.
- Adding a shard as a new region moves rows only to that shard. Adding one to an existing rack
  increases the weight of that rack and region, so some rows also move for the other shards there.

All logic uses Spark SQL expressions. Shard assignment needs no shuffle; only slot assignment does.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from assaylake.llm.documents import expand_struct
from assaylake.llm.expressions import typed_literal
from assaylake.operators.running import with_running_aggregates


class Shard(NamedTuple):
    """A leaf of the shard hierarchy. A weight of zero drains the shard."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, numbered from 0, filling racks and regions in order."""
    rack_assignments = (
        (shard_id, shard_id // shards_per_rack) for shard_id in range(num_shards)
    )
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in rack_assignments
    ]


def assign_shard(key: Column, layout: Sequence[Shard]) -> Column:
    """Map a key to (`region`, `rack`, `shard`) using only its string value and the layout. Null is a valid key."""
    if len({leaf.shard for leaf in layout}) < len(layout) or not all(
        0 <= leaf.weight < math.inf for leaf in layout
    ):
        raise ValueError(
            "shards need distinct numbers and finite weights that are not negative"
        )
    leaves = sorted(leaf for leaf in layout if leaf.weight > 0)
    if not leaves:
        raise ValueError("at least one shard needs a positive weight")

    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), child["name"]), 12) + 0.5
        ) / 2**52
        return struct(
            (log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node")
        )

    node = lit(0)
    for depth in (1, 2, 3):
        children = typed_literal(
            _children_by_parent(leaves, depth),
            "array<array<struct<name: string, weight: double, node: int>>>",
        )
        node = array_max(transform(children[node], score_child))["node"]
    locations = [leaf._asdict() for leaf in leaves]
    return typed_literal(
        locations, "array<struct<region: string, rack: string, shard: int>>"
    )[node]


def _children_by_parent(leaves: Sequence[Shard], depth: int) -> list[list[dict]]:
    """Return the nodes at `depth`, grouped by parent. Nodes within a level are numbered in leaf order."""
    weights = defaultdict(float)
    children = defaultdict(list)
    for leaf in leaves:
        weights[leaf[:depth]] += leaf.weight
    for node, (path, weight) in enumerate(weights.items()):
        children[path[:-1]].append(
            {"name": json.dumps(path), "weight": weight, "node": node}
        )
    return list(children.values())


def place(df: DataFrame, key: Column, layout: Sequence[Shard]) -> DataFrame:
    """Add `region`, `rack` and `shard` columns. Rows with the same key, including null, share a shard."""
    return expand_struct(df, assign_shard(key, layout))


def assign_slots(sharded_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `slot`, a contiguous zero-based row index within each shard, in ascending order with nulls first.

    Ties are broken by a hash of all columns, and duplicate rows get adjacent slots. Rows are numbered
    in equal-sized ranges, so a large shard or a hot key is not concentrated in a single task.
    """
    sort_columns = [f"order_{index}" for index in range(len(order_by))]
    sort_keys = (column.alias(name) for column, name in zip(order_by, sort_columns))
    wrapped = sharded_df.drop("slot").select(
        struct("*").alias("row"), "shard", *sort_keys
    )
    # The input partition id spreads out even identical rows and is stable across task retries.
    tiebreakers = {
        "tie": xxhash64(col("row").cast("string")),
        "origin": spark_partition_id(),
    }
    numbered = with_running_aggregates(
        wrapped.withColumns(tiebreakers),
        {"slot": lit(1)},
        [*sort_columns, *tiebreakers],
        by=["shard"],
    )
    return numbered.select("row.*", (col("slot") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned as `region=/rack=/shard=`. Large shards span multiple files."""
    partition_columns = ("region", "rack", "shard")
    sharded_df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    ).parquet(path)
