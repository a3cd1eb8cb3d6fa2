"""Test that packing includes each token once, respects the token, segment and loss limits, and needs little padding."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from assaylake.llm import packing, queries
from assaylake.llm.chunks import vocabulary_path
from assaylake.llm.packing import SequenceLimits, ExamplePart
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.frames import stored_rows
from tests.llm.corpus import with_clashing_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_count_sequences(pieces: list[dict], limits: SequenceLimits) -> int:
    """Assert that each sequence is contiguous and within the limits, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [piece["offset"] for piece in sequence_pieces] == offsets
        assert total_tokens <= limits.tokens and len(sequence_pieces) <= limits.segments
        assert (
            sum(piece["loss_tokens"] for piece in sequence_pieces) <= limits.loss_tokens
        )
    return len(sequences)


def test_every_document_token_appears_in_exactly_one_piece(spark, corpus_dir, ids_of):
    def split_into_pieces(doc_id: int | None, ids: list[int]):
        for start in range(0, len(ids), 1024):
            piece_tokens = ids[start : start + 1024]
            yield doc_id, start, len(piece_tokens), zlib.crc32(
                struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
            ), len(ids)

    docs = stored_rows(corpus_dir, "documents")
    pieces = collect_rows(queries.packed_documents(spark, corpus_dir))
    expected = Counter(
        piece
        for row in docs
        for piece in split_into_pieces(row["doc_id"], [*ids_of(row["text"]), 0])
    )
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    total_tokens = sum(piece["length"] for piece in pieces)
    assert (
        validate_and_count_sequences(pieces, queries.DOCUMENT_LIMITS)
        <= 1.01 * total_tokens / 1024 + 2
    )


def test_dot_product_heuristic_pairs_prompts_with_answers():
    # Packing by length alone would pair the two longest pieces, leaving two answers that together exceed the loss limit.
    demands = np.array([(50, 1, 0), (50, 1, 0), (45, 1, 45), (45, 1, 45)])
    sequence_ids, offsets = packing.assign_sequences(
        demands, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1] and offsets.tolist() == [45, 45, 0, 0]


def random_demands(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 40, count)
    return np.column_stack(
        [lengths, np.ones_like(lengths), rng.integers(0, lengths + 1)]
    )


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(64, 99, 64),
        SequenceLimits(999, 3, 999),
        SequenceLimits(999, 99, 40),
    ],
)
def test_sequence_count_is_near_lower_bound_for_tightest_limit(limits):
    demands = random_demands(600)
    columns = ("length", "segments", "loss_tokens", "sequence_id", "offset")
    pieces = [
        dict(zip(columns, row))
        for row in np.column_stack(
            [demands, *packing.assign_sequences(demands, limits)]
        )
    ]
    assert (
        validate_and_count_sequences(pieces, limits)
        <= 1.12 * (demands.sum(axis=0) / limits).max()
    )


def test_assignment_matches_greedy_dot_product_reference_under_tight_limits():
    demands = random_demands(200)
    limits = SequenceLimits(90, 4, 45)
    weights = demands.mean(axis=0) / limits
    unassigned = list(range(len(demands)))
    expected, sequence_id, free_capacity = {}, 0, np.array(limits)
    while unassigned:
        if candidates := [
            piece for piece in unassigned if (demands[piece] <= free_capacity).all()
        ]:
            best = max(
                candidates,
                key=lambda piece: (weights * demands[piece] / limits)
                @ (free_capacity / limits),
            )
            expected[best], free_capacity = (
                sequence_id,
                limits.tokens - free_capacity[0],
            ), free_capacity - demands[best]
            unassigned.remove(best)
        else:
            sequence_id, free_capacity = sequence_id + 1, np.array(limits)
    assert dict(enumerate(zip(*packing.assign_sequences(demands, limits)))) == expected


def test_rejects_piece_exceeding_limit():
    with pytest.raises(ValueError):
        packing.assign_sequences(np.array([(5, 1, 5)]), SequenceLimits(10, 1, 4))


def test_duplicate_pieces_fill_pools_evenly_regardless_of_partitioning(spark):
    limits = SequenceLimits(10, 4, 10)
    skewed_id_expr = "if(id < 200, 0, id) AS doc_id"
    sizes_df = spark.range(300).selectExpr(
        skewed_id_expr, "0 AS start", "5L AS length", "1L AS loss_tokens"
    )
    pieces_df = with_clashing_columns(sizes_df).withColumn("offset", lit("replaced"))
    packed_pieces = collect_rows(
        packing.pack_pieces(pieces_df, ["doc_id"], limits, pool_pieces=20)
    )
    assert validate_and_count_sequences(packed_pieces, limits) == 150
    assert set(
        Counter(piece["sequence_id"] // 20 for piece in packed_pieces).values()
    ) == {20}
    assert {piece["_piece"] for piece in packed_pieces} == {"_piece"}
    assert_same_rows(
        packing.pack_pieces(
            pieces_df.repartition(7), ["doc_id"], limits, pool_pieces=20
        ),
        packed_pieces,
    )


def test_answer_is_split_at_loss_limit_and_assembled_with_loss_mask(spark, ids_of):
    # Synthetic prompt and answer.
    prompt = "Count to five:"
    answer = " one two three four five"
    limits = SequenceLimits(10, 4, 4)
    tokenizer = packing.load_tokenizer(spark, vocabulary_path(queries.TOKENIZER_FILE))
    parts = [ExamplePart(lit(prompt), bears_loss=False), ExamplePart(lit(answer))]
    pieces_df = packing.tokenize_and_split(
        spark.range(1), ["id"], parts, tokenizer, limits, end_id=7
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, ["id"], limits), limits, pad_id=9
    )
    ids = ids_of(prompt) + ids_of(answer)
    assert collect_sorted_values(
        sequences_df, "segment_lengths", "token_ids", "loss_mask"
    ) == [
        (
            [2],
            struct.pack("<10I", ids[8], 7, *[9] * 8),
            bytes([1, 1, 0, 0, 0, 0, 0, 0, 0, 0]),
        ),
        (
            [8],
            struct.pack("<10I", *ids[:8], 9, 9),
            bytes([0, 0, 0, 0, 1, 1, 1, 1, 0, 0]),
        ),
    ]


def test_instruction_loss_mask_covers_exactly_assistant_replies(
    spark, sample_dir, ids_of
):
    loss_token_counts = Counter()
    for row in collect_rows(queries.packed_instructions(spark, sample_dir)):
        mask = np.frombuffer(row["loss_mask"], bool)
        assert mask.sum() <= queries.INSTRUCTION_LIMITS.loss_tokens
        assert len(row["segment_lengths"]) <= queries.INSTRUCTION_LIMITS.segments
        loss_token_counts.update(np.frombuffer(row["token_ids"], "<u4")[mask].tolist())
    replies = (
        turn["text"]
        for turn in stored_rows(sample_dir, "conversations")
        if turn["role"] == "assistant"
    )
    assert loss_token_counts == Counter(
        token for reply in replies for token in [*ids_of(reply), queries.END_ID]
    )
