"""Test that rows are sharded in proportion to weight and rebalanced only where weights change."""

import json
import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from assaylake.llm import queries, sharding
from assaylake.llm.sharding import Shard, build_uniform_layout
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.frames import stored_rows
from tests.llm.corpus import corpus, make_edge_case_documents, with_clashing_columns

NUM_ROWS = 20_000


def reference_shard(key: object, layout: list[Shard]) -> int:
    seed = 42 if key is None else xxh64_intdigest(str(key).encode(), 42)

    def compute_rendezvous_score(path: tuple) -> float:
        uniform = (
            (xxh64_intdigest(json.dumps(path).encode(), seed) >> 12) + 0.5
        ) / 2**52
        return math.log(uniform) / sum(
            leaf.weight for leaf in layout if leaf[: len(path)] == path
        )

    path = ()
    for depth in range(3):
        path = max(
            {leaf[: depth + 1] for leaf in layout if leaf[:depth] == path},
            key=compute_rendezvous_score,
        )
    return path[2]


def count_shard_moves(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> Counter:
    old_shard, new_shard = (
        sharding.assign_shard(col("id"), layout)["shard"]
        for layout in (old_layout, new_layout)
    )
    moved_df = (
        spark.range(NUM_ROWS)
        .select(old_shard.alias("old"), new_shard.alias("new"))
        .filter("old != new")
    )
    return Counter(collect_sorted_values(moved_df, "old", "new"))


def make_weighted_layout(weights: dict[int, float]) -> list[Shard]:
    return [
        leaf._replace(weight=weights.get(leaf.shard, 1.0))
        for leaf in build_uniform_layout(8)
    ]


def test_document_shards_match_reference_and_have_contiguous_slots(spark, corpus_dir):
    def build_expected_row(doc_id: int | None, text: bytes) -> tuple:
        shards = reference_shard(doc_id, build_uniform_layout(8)), reference_shard(
            doc_id, build_uniform_layout(9)
        )
        return doc_id, len(text) + 1, zlib.crc32(text), "key", *shards

    rows = collect_rows(queries.document_shards(spark, corpus_dir))
    columns = ("doc_id", "size", "text_crc32", "law", "shard", "grown_shard")
    docs = stored_rows(corpus_dir, "documents")
    assert Counter(tuple(map(row.get, columns)) for row in rows) == Counter(
        build_expected_row(row["doc_id"], (row["text"] or "").encode()) for row in docs
    )
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    for shard, count in Counter(row["shard"] for row in rows).items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(count)
        )


def test_shard_row_counts_are_proportional_to_weights(spark):
    layout = make_weighted_layout({0: 4.0, 3: 0.0, 6: 0.5})
    counts = Counter(
        collect_sorted_values(
            sharding.place(spark.range(NUM_ROWS), col("id"), layout), "shard"
        )
    )
    for leaf in layout:
        assert counts[leaf.shard] == pytest.approx(
            NUM_ROWS * leaf.weight / 9.5, rel=0.1
        )


def test_reweighting_within_subtree_moves_rows_only_within_that_subtree(spark):
    assert set(
        count_shard_moves(
            spark, build_uniform_layout(8), make_weighted_layout({0: 1.5, 1: 0.5})
        )
    ) == {(1, 0)}
    cross_rack_moves = count_shard_moves(
        spark,
        build_uniform_layout(8),
        make_weighted_layout({0: 1.5, 1: 1.5, 2: 0.5, 3: 0.5}),
    )
    assert set(cross_rack_moves) == {(2, 0), (2, 1), (3, 0), (3, 1)}


def test_adding_weight_moves_rows_only_into_affected_subtree(spark):
    new_region_moves = count_shard_moves(
        spark, build_uniform_layout(8), build_uniform_layout(9)
    )
    assert {new_shard for _, new_shard in new_region_moves} == {
        8
    } and new_region_moves.total() == pytest.approx(NUM_ROWS / 9, rel=0.1)
    assert {
        new_shard
        for _, new_shard in count_shard_moves(
            spark, build_uniform_layout(8), make_weighted_layout({7: 3.0})
        )
    } <= {4, 5, 6, 7}


def test_edge_case_rows_round_trip_with_unique_slots(spark, tmp_path):
    docs_df = with_clashing_columns(corpus(spark, make_edge_case_documents()))
    sharded_df = sharding.place(
        docs_df.withColumn("slot", lit("replaced")),
        col("source"),
        build_uniform_layout(8),
    )
    sharding.write_shards(
        sharding.assign_slots(sharded_df, [col("source")]), str(tmp_path / "shards")
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.drop("region", "rack", "shard", "slot"), docs_df)
    assert stored_df.select("shard", "slot").distinct().count() == len(
        make_edge_case_documents()
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        build_uniform_layout(2) * 2,
        make_weighted_layout({1: -1.0}),
        make_weighted_layout({1: math.nan}),
    ],
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        sharding.assign_shard(lit(1), layout)
