"""Byte-level BPE encoding and decoding, using a segment tree to select each merge.

Encoding and decoding are column functions that need no shuffle and process each row independently,
including duplicates. Only the vocabulary is broadcast, and its size is determined by the rank file.
"""

import base64
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from assaylake.llm.batches import (
    to_binary_array,
    concatenate_groups,
    to_byte_buffer,
    map_texts,
)
from assaylake.llm.chunks import ID_TYPE, SPLIT_PATTERN, ChunkEncoder

_PRE_TOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
# Sentinel used as the ID at positions where no token starts, and as the rank of pairs that cannot be merged.
_NO_RANK = 2**31 - 1

PairRanks = Callable[[np.ndarray, np.ndarray], np.ndarray]


def merge_parts(ids: np.ndarray, get_pair_ranks: PairRanks) -> None:
    """Apply all BPE merges to each row of byte IDs in place, lowest rank first, with ties going to the leftmost pair.

    Each row has a segment tree whose leaf `p` stores `rank * width + p` for the pair starting at byte
    `p`, so the minimum at the root identifies the next merge. Each merge updates three leaves, giving
    O(n log n) per row. Steps are vectorized across rows. The width must be a power of two, and each
    row must end in `_NO_RANK`, which also marks positions vacated by a merge.
    """
    rows, width = np.arange(len(ids)), ids.shape[1]
    positions = np.arange(width)
    levels = np.arange(width.bit_length())[:, None]
    next_positions, prev_positions = (
        np.tile(np.roll(positions, shift), (len(ids), 1)) for shift in (-1, 1)
    )

    trees = np.empty((len(ids), 2 * width), np.int64)
    trees[:, width:] = get_pair_ranks(ids, np.roll(ids, -1, axis=1)) * width + positions
    for level_start in width >> levels[1:, 0]:
        children = trees[:, 2 * level_start : 4 * level_start]
        trees[:, level_start : 2 * level_start] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    def update_trees(position: np.ndarray, rank: np.ndarray | int) -> None:
        path = rows * (2 * width) + ((width + position) >> levels)
        leaf_and_siblings = np.vstack(
            [rank * width + position, trees.take(path[:-1] ^ 1)]
        )
        trees.put(path, np.minimum.accumulate(leaf_and_siblings))

    while len(rows := rows[trees[rows, 1] < _NO_RANK * width]):
        merged_ids, left_pos = np.divmod(trees[rows, 1], width)
        prev_pos = prev_positions[rows, left_pos]
        right_pos = next_positions[rows, left_pos]
        next_pos = next_positions[rows, right_pos]
        ids[rows, left_pos], ids[rows, right_pos] = merged_ids, _NO_RANK
        next_positions[rows, left_pos], prev_positions[rows, next_pos] = (
            next_pos,
            left_pos,
        )
        update_trees(right_pos, _NO_RANK)
        update_trees(prev_pos, get_pair_ranks(ids[rows, prev_pos], merged_ids))
        update_trees(left_pos, get_pair_ranks(merged_ids, ids[rows, next_pos]))


class Vocabulary(ChunkEncoder):
    """A BPE vocabulary mapping byte strings to ranks, which are also token IDs. Must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        super().__init__()
        self.ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = (
            (ranks[left] << 32 | ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (_NO_RANK << 32 | _NO_RANK, _NO_RANK)]
        ).T.copy()

    def encode_unseen(self, chunks: list[bytes]) -> list[bytes]:
        pre_tokenized = [
            _PRE_TOKEN_PATTERN.findall(chunk.decode(errors="replace"))
            for chunk in chunks
        ]
        ids = self.encode_pre_tokens(
            [
                pre_token.encode()
                for pre_tokens in pre_tokenized
                for pre_token in pre_tokens
            ]
        )
        return (
            concatenate_groups(ids, np.cumsum([0, *map(len, pre_tokenized)]))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def encode_pre_tokens(self, pre_tokens: list[bytes]) -> pa.Array:
        """Encode each pre-token as packed token IDs. A pre-token already in the vocabulary maps directly to its ID."""
        data, offsets = to_byte_buffer(pa.array(pre_tokens, pa.binary()))
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        exact_match_ids = np.array(
            [self.ranks.get(pre_token, _NO_RANK) for pre_token in pre_tokens], np.int64
        )
        ids[np.repeat(exact_match_ids != _NO_RANK, lengths)] = _NO_RANK
        ids[starts[exact_match_ids != _NO_RANK]] = exact_match_ids[
            exact_match_ids != _NO_RANK
        ]

        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths).tolist():
            width_mask = widths == width
            data_mask = np.arange(width) < lengths[width_mask, None]
            byte_indices = (starts[width_mask, None] + np.arange(width))[data_mask]
            padded = np.full(data_mask.shape, _NO_RANK)
            padded[data_mask] = ids[byte_indices]
            merge_parts(padded, self._rank_of)
            ids[byte_indices] = padded[data_mask]

        token_starts = np.flatnonzero(ids != _NO_RANK)
        return to_binary_array(
            ids[token_starts].astype(ID_TYPE),
            np.searchsorted(token_starts, offsets) * ID_TYPE.itemsize,
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID, with a final fallback entry for out-of-range IDs."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [
                tokens_by_id.get(rank, _UNKNOWN_TOKEN)
                for rank in range(max(tokens_by_id) + 2)
            ],
            pa.binary(),
        )

    def decode_ids(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes."""
        data, offsets = to_byte_buffer(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"packed ids take {ID_TYPE.itemsize} bytes each")
        ids = np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        return concatenate_groups(self._tokens.take(ids), offsets // ID_TYPE.itemsize)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    """Load and broadcast a rank file with one Base64 token and rank per line. Only the driver reads the file."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return spark.sparkContext.broadcast(
        Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})
    )


def encode(text: Column, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Encode the full text as packed token IDs. Use `chunks.unpack_token_ids` to convert them to an array.

    Null or empty text produces no IDs. Special token strings are encoded as ordinary text.
    """

    def bpe_encode(texts: pa.Array) -> pa.Array:
        return vocabulary.value.encode_texts(texts)

    return map_texts(bpe_encode, "binary", text)


def decode(packed_ids: Column, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Decode packed token IDs to bytes, which are valid UTF-8 if the IDs encode a complete text.

    Null decodes to empty bytes, and out-of-vocabulary IDs decode to the Unicode replacement character.
    """

    def bpe_decode(values: pa.Array) -> pa.Array:
        return vocabulary.value.decode_ids(values)

    return map_texts(bpe_decode, "binary", packed_ids)


def round_trip(text: Column, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Encode and decode text to verify a vocabulary, returning a struct of token `ids` and `decoded` bytes.

    Both steps run in one Python worker, whereas chaining `encode` and `decode` needs two workers per task.
    """

    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.value.decode_ids(ids)], ["ids", "decoded"]
        )

    return map_texts(bpe_round_trip, "struct<ids: binary, decoded: binary>", text)
