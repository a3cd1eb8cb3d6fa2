"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned by id into shards of a target size, and queries into blocks. Each task
builds one shard's tree and searches it for one block, so neither side is broadcast or has to fit in
memory. Each query first searches a single shard. Its kth score there becomes a lower bound (`floor`)
for all other shards, which prune bounding boxes and discard hits below it.

Vectors have integer components, so scores and ties are exact. Pruning is effective in low dimensions.
In high dimensions, the search degrades to a blocked scan of the leaves but remains exact.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from assaylake.session import add_package_to_worker_path
from assaylake.workspace import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
LEAF_ROWS = 256
NO_MIN_SCORE = 1 - 2**63

# Sentinels: the score bound of a node outside a query's frontier, and the point index of an empty slot.
_CLOSED, _VACANT = -(2**63), 2**63 - 1
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, points and scores."""

    rows: np.ndarray
    points: np.ndarray
    scores: np.ndarray


class _TopKBuffer:
    """Running top-k points per query, best first. Empty slots hold the query's minimum score and lose all ties."""

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self.scores = np.repeat(floors[:, None], k, axis=1)
        self.points = np.full(self.scores.shape, _VACANT)

    def would_admit(
        self, rows: np.ndarray, points: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (points < self.points[rows, -1])
        )

    def admit(self, new_hits: list[Hits]) -> None:
        affected_rows = np.unique(np.concatenate([hits.rows for hits in new_hits]))
        k = self.scores.shape[1]
        current_hits = Hits(
            np.repeat(affected_rows, k),
            self.points[affected_rows].ravel(),
            self.scores[affected_rows].ravel(),
        )
        rows, points, scores = map(np.concatenate, zip(current_hits, *new_hits))
        order = np.lexsort((points, -scores, rows))
        top_indices = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.points[affected_rows], self.scores[affected_rows] = (
            points[top_indices],
            scores[top_indices],
        )


class KdTree:
    """A KD-tree that splits at the median of the widest axis and stores a tight bounding box per node.

    Points are indexed internally in id order. Ids must be unique.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> None:
        self.leaves_read = 0
        self._ids = np.sort(ids)
        points = points[np.argsort(ids)]
        self._first_child: dict[int, int] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        nodes, boxes = [np.arange(len(ids))], []
        for node, indices in enumerate(nodes):
            node_points = points[indices]
            lower = node_points.min(axis=0)
            upper = node_points.max(axis=0)
            boxes.append(np.concatenate([lower, upper]))
            if len(indices) <= leaf_rows:
                self._leaves[node] = indices, node_points
            else:
                self._first_child[node] = len(nodes)
                nodes += np.array_split(
                    indices[
                        np.lexsort((indices, node_points[:, (upper - lower).argmax()]))
                    ],
                    2,
                )
        self._boxes = np.array(boxes)
        self._least_points = np.array([indices.min() for indices in nodes])

    def search(
        self,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | int = NO_MIN_SCORE,
        excluded_ids: np.ndarray | None = None,
    ) -> Hits:
        """Return each query's top-k point ids scoring at least its floor, ordered by query and descending score.

        Each query runs a best-first search over its own frontier and stops when no remaining node can
        beat its kth hit. Queries advance in lockstep, so those at the same node share one matrix product.
        """
        queries = queries.astype(self._exact_type(queries))
        # A box's maximum score uses its lower bound for negative query components and its upper bound otherwise.
        sign_split_queries = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        top_hits = _TopKBuffer(
            np.broadcast_to(floors, len(queries)), min(k, len(self._ids))
        )
        frontier = np.full((len(queries), len(self._boxes)), _CLOSED)
        frontier[:, 0] = sign_split_queries @ self._boxes[0]

        def scan_leaf(node: int, query_rows: np.ndarray) -> Hits:
            self.leaves_read += len(query_rows)
            indices, points = self._leaves[node]
            scores = (queries[query_rows] @ points.T).astype(np.int64)
            hit_rows, hit_columns = np.divmod(
                np.flatnonzero(scores >= top_hits.scores[query_rows, -1:]), len(indices)
            )
            if excluded_ids is not None:
                is_allowed = (
                    self._ids[indices[hit_columns]]
                    != excluded_ids[query_rows[hit_rows]]
                )
                hit_rows = hit_rows[is_allowed]
                hit_columns = hit_columns[is_allowed]
            return Hits(
                query_rows[hit_rows],
                indices[hit_columns],
                scores[hit_rows, hit_columns],
            )

        rows = np.arange(len(queries))
        tie_order = np.argsort(self._least_points)
        while len(rows):
            nodes = tie_order[frontier[rows].take(tie_order, axis=1).argmax(axis=1)]
            can_improve = top_hits.would_admit(
                rows, self._least_points[nodes], frontier[rows, nodes]
            )
            rows = rows[can_improve]
            nodes = nodes[can_improve]
            new_hits = []
            frontier[rows, nodes] = _CLOSED
            for node in np.unique(nodes).tolist():
                query_rows = rows[nodes == node]
                if node in self._leaves:
                    new_hits.append(scan_leaf(node, query_rows))
                else:
                    children = slice(
                        self._first_child[node], self._first_child[node] + 2
                    )
                    frontier[query_rows, children] = (
                        sign_split_queries[query_rows] @ self._boxes[children].T
                    )
            if new_hits:
                top_hits.admit(new_hits)

        is_filled = top_hits.points != _VACANT
        return Hits(
            np.nonzero(is_filled)[0],
            self._ids[top_hits.points[is_filled]],
            top_hits.scores[is_filled],
        )

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return float64, which multiplies much faster, if all scores and bounds fit in 53 bits; otherwise int64."""
        max_abs_score = (
            int(np.abs(queries).max(initial=0))
            * int(np.abs(self._boxes).max())
            * queries.shape[1]
        )
        return np.float64 if max_abs_score < 2**53 else np.int64


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        return when(
            F.abs(value.cast("double")) < math.inf, floor(value.cast("double") * scale)
        )

    return transform(embedding, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the top k (`vec_id`, `vector`) rows by inner product for each (`query_id`, `vector`) row.

    Returns `query_id`, `rank`, `vec_id` and `score`. Ties go to the smaller id. If there are fewer
    than k candidates, all are returned. Shorter vectors are zero-padded. Rows are excluded if their
    id, vector or any component is null, or if a score could overflow 64 bits. Duplicate ids are
    deduplicated by keeping the minimum vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    add_package_to_worker_path(vectors.sparkSession)
    vectors, queries = _prepare_vectors(vectors, "vec_id"), _prepare_vectors(
        queries, "query_id"
    )
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_queries = max(queries.count(), 1)
    vectors = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    initial_shard = pmod(xxhash64("query_id"), lit(num_shards))

    def search_shard(points: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(points, block, k, skip_own_id)

    def search(routed_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = math.ceil(queries_per_shard / block_rows)
        vector_groups = vectors.withColumn("block", _explode_range(num_blocks)).groupBy(
            "shard", "block"
        )
        query_blocks = routed_queries.withColumn(
            "block", pmod(xxhash64("query_id", lit("block")), lit(num_blocks))
        )
        return vector_groups.cogroup(
            query_blocks.groupBy("shard", "block")
        ).applyInArrow(search_shard, "query_id bigint, vec_id bigint, score bigint")

    initial_queries = queries.withColumns(
        {"shard": initial_shard, "floor": lit(None).cast("bigint")}
    )
    initial_hits = materialize(search(initial_queries, num_queries / num_shards))
    floors = initial_hits.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    fanout_queries = queries.join(floors, "query_id", "left").withColumn(
        "shard", _explode_range(num_shards)
    )
    hits = initial_hits.union(
        search(fanout_queries.filter(col("shard") != initial_shard), num_queries)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = df.select(
        col(id_column).cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    is_valid = forall(
        "vector",
        lambda value: isnotnull(value) & (F.pow(value, 2) * size("vector") < 2.0**62),
    )
    return materialize(
        df.filter(is_valid).groupBy(id_column).agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(
    points: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(points) or not len(block):
        return _HIT_SCHEMA.empty_table()
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (points, block)
        )
    )
    tree = KdTree(points["vec_id"].to_numpy(), _to_matrix(points["vector"], width))
    query_ids = block["query_id"].to_numpy()
    floors = block["floor"].fill_null(NO_MIN_SCORE).to_numpy()
    hits = tree.search(
        _to_matrix(block["vector"], width),
        k,
        floors,
        query_ids if skip_own_id else None,
    )
    return pa.table(
        [query_ids[hits.rows], hits.points, hits.scores], schema=_HIT_SCHEMA
    )
