"""Data skew tests: when a hot key holds a third of the rows, operators stay exact and split it across tasks."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from assaylake.operators.components import connected_components
from assaylake.operators.joins import enrich_with_defaults
from assaylake.operators.ranking import keep_first, flag_duplicates
from assaylake.operators.running import with_running_aggregates
from assaylake.session import clone_session
from assaylake.sources.tables import Table
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.frames import create_df

NUM_ROWS = 60_000
HOT_KEY_CONDITION = "id % 3 = 0"


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session with lowered size thresholds so that Spark plans small tables as if they were large."""
    return clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        },
    )


def numbers(spark: SparkSession, **column_exprs: str) -> DataFrame:
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def largest_task_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        row["task"] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize(
    ("hot_key", "time"),
    [
        ("'hot'", "id % 50"),
        ("'hot'", "7"),
        ("NULL", "nullif(id % 997, 0)"),
        ("'hot'", "int(NULL)"),
    ],
    ids=["over many days", "identical copies", "null key", "no times"],
)
def test_flag_duplicates_is_exact_and_splits_hot_key_across_tasks(
    cluster, hot_key, time
):
    df = numbers(
        cluster,
        key=f"if({HOT_KEY_CONDITION}, {hot_key}, string(id % 30011))",
        time=time,
    )
    flagged_df = flag_duplicates(df, "key", ["time"])
    assert_same_rows(
        flagged_df.filter(~col("is_repeat")).drop("is_repeat"),
        keep_first(df, ["key"], ["time"]),
    )
    assert flagged_df.count() == NUM_ROWS
    assert largest_task_share(flagged_df) < 0.15


def test_join_with_aggregated_lookup_splits_hot_key(cluster):
    orders_df = numbers(cluster, id="id", product=f"if({HOT_KEY_CONDITION}, 0, id)")
    lookup_df = keep_first(
        numbers(cluster, product="id DIV 2", name="'known'"), ["product"], []
    )
    enriched_df = enrich_with_defaults(orders_df, lookup_df, ["product"], ["name"])
    assert Counter(collect_sorted_values(enriched_df, "name")) == {
        "known": 40_000,
        "UNKNOWN": 20_000,
    }
    assert largest_task_share(enriched_df) < 0.15


def test_running_sum_splits_hot_key_across_tasks(cluster):
    df = numbers(cluster, key=f"if({HOT_KEY_CONDITION}, 0, 1 + id % 500)", id="id")
    totals_df = with_running_aggregates(
        df, {"total": col("id")}, order_by=["id"], by=["key"]
    )
    expected = list(accumulate(range(0, NUM_ROWS, 3)))
    assert collect_sorted_values(
        totals_df.filter("key = 0"), "total", "total_overall"
    ) == [(total, expected[-1]) for total in expected]
    assert largest_task_share(totals_df) < 0.25


def test_write_splits_only_skewed_partition_across_tasks(cluster, tmp_path):
    df = numbers(
        cluster,
        id="id",
        order_date=f"date_from_unix_date(if({HOT_KEY_CONDITION}, 0, int(id % 50)))",
    )
    mart = Table(
        cluster,
        str(tmp_path),
        {"id": "bigint", "order_date": "date"},
        partition_by="order_date",
    )
    mart.replace_partitions(df.filter(f"{HOT_KEY_CONDITION} OR id < 1000"))
    assert len(list(tmp_path.glob("order_date=1970-01-01/*.parquet"))) > 3
    assert len(list(tmp_path.glob("order_date=1970-01-02/*.parquet"))) == 1


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path_nodes = Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (9000, 9000),
    ]
    schema = {"node": "int", "neighbour": "int"}
    components_df = connected_components(
        create_df(spark, schema, [dict(zip(schema, edge)) for edge in edges])
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 2000), 5000], 1000
    )
    assert dict(collect_sorted_values(components_df, "node", "root")) == expected
