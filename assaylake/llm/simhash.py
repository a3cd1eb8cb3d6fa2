"""Near-duplicate document detection using SimHash fingerprints and a binary trie self-join.

Fingerprints within Hamming distance k match exactly on at least one of any k + 1 disjoint bit blocks.
Spark buckets the distinct fingerprints by each block and recursively splits oversized buckets on
their remaining bits until all fit the size limit. Within a bucket, pairs of trie nodes are traversed
together and pruned once their prefixes differ in more than k bits. No matching pair is missed.

Fingerprints are deduplicated first, and each task reduces its edges to a spanning forest, so a large
cluster of similar documents never materializes all of its pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from assaylake.llm.batches import map_texts
from assaylake.llm.documents import DOCUMENT_KEY, key_columns, text_or_empty
from assaylake.operators.components import connected_components
from assaylake.operators.joins import skew_aware_join
from assaylake.session import add_package_to_worker_path
from assaylake.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 2048

_SEED = 42
_ALL_BITS = -1
_PAIRS_PER_STEP = 2**16
_SHINGLES_PER_STEP = 2**16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of all word shingles, including repeats.

    Text is split on ASCII whitespace and A-Z is lowercased. Text with fewer than `shingle_words` words
    forms a single shingle. Null text or text with no words hashes to zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            _fingerprint(text or b"", shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(values, pa.int64())

    return map_texts(simhash, "bigint", text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


class _Tries(NamedTuple):
    """Path-compressed binary tries. Leaf nodes come first, one per value, in input order."""

    path: np.ndarray
    open_bits: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _build_tries(values: np.ndarray, bucket_ids: np.ndarray) -> _Tries:
    """Build one trie per bucket, bottom-up. Adjacent sorted values branch at their highest differing bit."""
    size = len(values)
    diff_bits = np.where(bucket_ids[1:] == bucket_ids[:-1], values[1:] ^ values[:-1], 0)
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    heights = np.bitwise_count(diff_bits)
    left, right = np.zeros((2, 2 * size), np.int64)
    first_leaf = np.arange(2 * size)
    last_leaf = np.arange(2 * size)
    node_by_start = np.arange(size)
    node_by_end = np.arange(size)
    for height in np.unique(heights[heights > 0]):
        splits = np.flatnonzero(heights == height)
        nodes = size + splits
        left[nodes], right[nodes] = node_by_end[splits], node_by_start[splits + 1]
        first_leaf[nodes], last_leaf[nodes] = (
            first_leaf[left[nodes]],
            last_leaf[right[nodes]],
        )
        node_by_start[first_leaf[nodes]] = node_by_end[last_leaf[nodes]] = nodes
    open_bits = np.concatenate([np.zeros(size, np.uint8), heights])
    return _Tries(np.concatenate([values, values[:-1]]), open_bits, left, right)


def trie_join(
    values: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs that share a bucket and differ in at most `max_distance` bits.

    The unsigned values must be distinct and sorted within each bucket. Any two leaves descend from
    different children of their lowest common ancestor, so the traversal starts from all sibling pairs.
    """
    path, open_bits, left, right = _build_tries(values, bucket_ids)
    stack = [(left[np.flatnonzero(open_bits)], right[np.flatnonzero(open_bits)])]
    while stack:
        nodes_a, nodes_b = stack.pop()
        if len(nodes_a) > _PAIRS_PER_STEP:
            stack += zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
            continue
        higher = np.where(open_bits[nodes_a] >= open_bits[nodes_b], nodes_a, nodes_b)
        lower = nodes_a + nodes_b - higher
        remaining_bits = open_bits[higher]
        within_distance = (
            np.bitwise_count((path[nodes_a] ^ path[nodes_b]) >> remaining_bits)
            <= max_distance
        )
        matches = np.flatnonzero(within_distance & (remaining_bits == 0))
        if len(matches):
            yield nodes_a[matches], nodes_b[matches]
        to_expand = np.flatnonzero(within_distance & (remaining_bits > 0))
        if len(to_expand):
            higher = higher[to_expand]
            lower = lower[to_expand]
            stack.append(
                (
                    np.concatenate([left[higher], right[higher]]),
                    np.concatenate([lower, lower]),
                )
            )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return each element's root, the smallest in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def _spanning_forest(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    values = buckets.flatten().to_numpy()
    distinct, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    for src, dst in trie_join(
        values.view(np.uint64), buckets.value_parent_indices().to_numpy(), max_distance
    ):
        roots = _union_components(roots, node_ids[src], node_ids[dst])
    non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
    return pa.record_batch(
        {"node": distinct[non_roots], "neighbour": distinct[roots[non_roots]]}
    )


def _narrow_masks(free_bits: int, num_blocks: int) -> list[int]:
    """Split the free bits into disjoint blocks and return, for each block, the mask of the other free bits."""
    bits = [1 << bit for bit in range(64) if free_bits >> bit & 1]
    masks = [sum(bits) - sum(bits[block::num_blocks]) for block in range(num_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _buckets(fingerprints: DataFrame, max_distance: int, bucket_rows: int) -> DataFrame:
    """Build sorted buckets of 2 to `bucket_rows` `members`. Any pair within `max_distance` shares a bucket."""
    bucket_keys = ["free_bits", "fixed_part"]
    to_split, masks, completed = (
        fingerprints.withColumn("free_bits", lit(_ALL_BITS).cast("bigint")),
        [_ALL_BITS],
        [],
    )
    while masks:
        mask_lookup = lit(
            [_narrow_masks(mask, max_distance + 1) for mask in masks]
        ).cast("array<array<bigint>>")
        child_masks = element_at(
            mask_lookup, array_position(lit(masks), col("free_bits")).cast("int")
        )
        bucketed = to_split.select(
            "fingerprint", explode(child_masks).alias("free_bits")
        )
        bucketed = bucketed.withColumn("fixed_part", expr("fingerprint & ~free_bits"))
        oversized = materialize(
            bucketed.groupBy(*bucket_keys)
            .count()
            .filter(col("count") > bucket_rows)
            .drop("count")
        )
        # Safe to collect: masks depend only on the distance, and there are at most (max_distance + 1) ** level.
        masks = [
            row.free_bits for row in oversized.select("free_bits").distinct().collect()
        ]
        if masks:
            to_split = materialize(
                skew_aware_join(
                    bucketed, oversized, bucket_keys, "left_semi"
                ).distinct()
            )
            bucketed = skew_aware_join(bucketed, oversized, bucket_keys, "left_anti")
        completed.append(bucketed)
    members = sort_array(collect_set("fingerprint")).alias("members")
    return (
        reduce(DataFrame.unionByName, completed)
        .groupBy(*bucket_keys)
        .agg(members)
        .filter(F.size("members") > 1)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Map distinct `fingerprint` values to their `root`, the smallest value in their connected component.

    Roots themselves are omitted. `bucket_rows` limits the trie size and does not affect the result.
    """
    if not 0 <= max_distance < 64 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must lie between 0 and 63, and bucket_rows be at least 2 ** max_distance"
        )

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            chunk_ids = buckets.offsets.to_numpy()[:-1] // _PAIRS_PER_STEP
            for chunk_id in np.unique(chunk_ids):
                yield _spanning_forest(
                    buckets.filter(chunk_ids == chunk_id), max_distance
                )

    add_package_to_worker_path(fingerprints.sparkSession)
    buckets = _buckets(
        fingerprints.select("fingerprint"), max_distance, bucket_rows
    ).select("members")
    edges = buckets.mapInArrow(join_tries, "node bigint, neighbour bigint")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the distinct fingerprints with their `first` document and `root`."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = materialize(docs.select("doc_id", *key_columns(), fingerprint_col))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    components = distinct.join(
        link_fingerprints(distinct, max_distance), "fingerprint", "left"
    )
    return hashed, components.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts with no words have fingerprint zero and are matched normally. Duplicate rows are preserved.
    Rows with null ids are included, and a component with only null ids has a null `component_id`.
    """
    hashed, components = _group_by_fingerprint(docs, shingle_words, max_distance)
    component_ids = components.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labels = skew_aware_join(components, component_ids, ["root"], "inner").select(
        "fingerprint", "component_id"
    )
    return skew_aware_join(hashed, labels, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, then by a hash of the remaining columns.
    """
    _, components = _group_by_fingerprint(docs, shingle_words, max_distance)
    canonical_keys = (
        components.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    keyed = docs.select(struct("*").alias("row"), *key_columns())
    keyed = keyed.withColumn(
        "tie", xxhash64(col("row").dropFields("text").cast("string"))
    )
    # Spark keeps one row per key within each task before this window's shuffle, which the join reuses.
    deduped = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("tie"))
    ).filter("copy = 1")
    return deduped.join(canonical_keys, list(DOCUMENT_KEY), "left_semi").select("row.*")
