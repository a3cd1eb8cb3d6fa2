"""Test k-d tree vector search against brute-force search."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaylake.llm import queries, queries_sql, search
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_sorted_values
from tests.llm.corpus import with_clashing_columns


def create_vectors_df(spark, rows: list[tuple], id_column: str = "vec_id"):
    return spark.createDataFrame(rows, f"{id_column} bigint, vector array<bigint>")


def assert_matches_sql(spark, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    assert_same_rows(
        queries.nearest_embeddings(spark, data_dir),
        fetch_sql_rows(connection, queries_sql.NEAREST_EMBEDDINGS),
    )


def test_realistic_embeddings_match_sql_reference(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


@pytest.mark.parametrize("rows", [0, 1, 9])
def test_edge_case_embeddings_match_sql_reference(spark, tmp_path, rows):
    embeddings = {
        0: [0.5, -0.001],
        1: [0.0, 0.0],
        2: [0.0, 0.0],
        -50: [-1.0, 3.0],
        3: [math.inf, 1.0],
    }
    embeddings |= {50: None, 100: [math.nan, 1.0], 150: [None, 1.0], None: [9.0, 9.0]}
    columns = {
        "vec_id": pa.array(embeddings, pa.int64()),
        "embedding": pa.array(embeddings.values(), pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns)[:rows], tmp_path / "embeddings.parquet")
    assert_matches_sql(spark, str(tmp_path))


def test_top_k_is_exact_across_shards_and_blocks_and_breaks_ties_by_id(spark):
    points = np.random.default_rng(0).integers(-4, 5, (900, 3))
    points[::3] = (4, 4, -4)
    vectors_df = with_clashing_columns(
        create_vectors_df(spark, list(enumerate(points.tolist())) * 2)
    )
    queries_df = vectors_df.filter("vec_id < 60").withColumnRenamed(
        "vec_id", "query_id"
    )

    def compute_expected_hits(query_id: int) -> list[tuple]:
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(points @ points[query_id])
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:7], 1)
        ]

    hits_df = search.top_k(vectors_df, queries_df, 7, shard_rows=100, block_rows=5)
    assert collect_sorted_values(hits_df, *hits_df.columns) == [
        hit for query_id in range(60) for hit in compute_expected_hits(query_id)
    ]


def test_pads_short_vectors_and_excludes_out_of_range_vectors(spark):
    vectors_df = create_vectors_df(
        spark,
        [(1, [2]), (2, [1, 5, 9]), (3, []), (4, [2**40, 0]), (5, [7, 7]), (5, [0, 1])],
    )
    hits_df = search.top_k(
        vectors_df,
        create_vectors_df(spark, [(1, [3, 1])], "query_id"),
        9,
        skip_own_id=False,
    )
    assert collect_sorted_values(hits_df, "rank", "vec_id", "score") == [
        (1, 2, 8),
        (2, 1, 6),
        (3, 5, 1),
        (4, 3, 0),
    ]


def test_bounding_boxes_and_score_threshold_prune_most_leaves():
    rng = np.random.default_rng(1)
    points = rng.integers(-50, 50, (8192, 3))
    tree = search.KdTree(np.arange(8192), points, leaf_rows=16)
    query_vectors = rng.integers(-9, 9, (50, 3))
    expected = [
        np.lexsort((np.arange(8192), -(points @ query)))[:5].tolist()
        for query in query_vectors
    ]
    assert tree.search(query_vectors, 5).points.reshape(50, 5).tolist() == expected
    leaves_read = tree.leaves_read
    assert leaves_read < 50 * 512 / 20
    assert (
        not len(tree.search(np.array([[1, 1, 1]]), 5, floors=150).points)
        and tree.leaves_read == leaves_read
    )


def test_reads_only_leaf_with_smallest_ids_when_points_are_identical():
    tree = search.KdTree(
        np.arange(4096)[::-1], np.ones((4096, 8), np.int64), leaf_rows=16
    )
    assert (
        tree.search(np.ones((1, 8), np.int64), 3).points.tolist() == [0, 1, 2]
        and tree.leaves_read == 1
    )


@pytest.mark.parametrize("centre", [0, 2**29])
@pytest.mark.parametrize("seed", range(10))
def test_batched_search_applies_per_query_thresholds_and_returns_exact_scores(
    seed, centre
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(300) - 150
    points = centre + rng.integers(-2, 3, (300, 4))
    scores = points[:40] @ points.T
    k = int(rng.choice([1, 5, 400]))
    min_scores = scores[np.arange(40), rng.integers(0, 300, 40)]

    def compute_expected_hits(row: int) -> list[tuple]:
        ranked = sorted(zip(-scores[row], ids))
        return [
            (row, vec_id, -neg_score)
            for neg_score, vec_id in ranked
            if vec_id != ids[row] and -neg_score >= min_scores[row]
        ][:k]

    hits = search.KdTree(ids, points, leaf_rows=7).search(
        points[:40], k, min_scores, ids[:40]
    )
    assert list(zip(*hits)) == [
        hit for row in range(40) for hit in compute_expected_hits(row)
    ]
