"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import random
import re
from collections.abc import Iterable

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from assaylake.llm import queries, simhash
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.frames import stored_rows
from tests.llm.corpus import corpus, document, prose, with_clashing_columns


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def group_by_hamming_distance(
    values: Iterable[int], max_distance: int
) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in set(values):
        connected_groups = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in connected_groups] + [
            {value}.union(*connected_groups)
        ]
    return groups


def generate_clustered_fingerprints(
    rng: random.Random, count: int, bit_positions: range = range(64)
) -> list[int]:
    """Generate distinct fingerprints by flipping a few bits of previously generated values."""
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6)))
        )
    return sorted(set(values))


def test_assigns_fingerprint_and_min_doc_id_of_connected_component(spark, corpus_dir):
    fingerprints = [
        (row["doc_id"], reference_simhash(row["text"] or ""))
        for row in stored_rows(corpus_dir, "documents")
    ]
    expected = []
    for group in group_by_hamming_distance((value for _, value in fingerprints), 4):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            {
                "doc_id": doc_id,
                "fingerprint": f"{value:016x}",
                "component_id": min_doc_id,
            }
            for doc_id, value in members
        ]
    assert_same_rows(queries.near_duplicate_documents(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_join_returns_each_matching_pair_once_per_bucket(distance, monkeypatch):
    monkeypatch.setattr(simhash, "_PAIRS_PER_STEP", 500)
    buckets = [
        generate_clustered_fingerprints(random.Random(seed), 250) for seed in (0, 0, 1)
    ] + [[0, 2**63, 2**64 - 1], [5]]
    values = np.array([value for bucket in buckets for value in bucket], np.uint64)
    bucket_ids = np.repeat(range(len(buckets)), list(map(len, buckets)))
    match_mask = (np.bitwise_count(values[:, None] ^ values) <= distance) & (
        bucket_ids[:, None] == bucket_ids
    )
    actual_pairs = [
        sorted(pair)
        for batch in simhash.trie_join(values, bucket_ids, distance)
        for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == np.argwhere(np.triu(match_mask, 1)).tolist()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    values = (
        np.array(
            generate_clustered_fingerprints(random.Random(2), 400, range(0, 64, 2)),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    expected = sorted(
        (value, min(group))
        for group in group_by_hamming_distance(values, 3)
        for value in group
        if value != min(group)
    )
    assert (
        collect_sorted_values(
            simhash.link_fingerprints(fingerprints_df, 3, bucket_rows=40),
            "fingerprint",
            "root",
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(1, words=4000)
    unique_docs = [
        document(1, long_text),
        document(4, prose(2)),
        document(5, None),
        document(None, prose(3)),
    ]
    duplicate_docs = [
        document(2, long_text.replace("\n", " ").upper()),
        document(3, long_text + " postscript"),
        *[document(4, prose(2))] * 30,
        document(None, prose(2)),
        document(6, " \n"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_clashing_columns(corpus(spark, duplicate_docs + unique_docs))
    )
    assert_same_rows(
        deduplicated_df, collect_rows(with_clashing_columns(corpus(spark, unique_docs)))
    )
