"""Pack examples into training sequences subject to three simultaneous limits.

Each sequence has a maximum number of tokens, segments and loss tokens, which makes this a vector bin
packing problem. It is solved with the dot-product heuristic of Panigrahy et al., "Heuristics for
Vector Bin Packing" (2011): repeatedly add the piece whose demand vector best aligns with the remaining
capacity. This tends to pack examples with long prompts alongside examples with long answers.

`tokenize_and_split` creates the pieces, `pack_pieces` assigns them to sequences and
`assemble_sequences` builds the padded sequences.
"""

import json
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer

from assaylake.llm.batches import to_binary_array, to_byte_buffer, map_texts
from assaylake.llm.chunks import ID_TYPE, ChunkEncoder
from assaylake.llm.documents import unique_column_name
from assaylake.operators.running import with_running_aggregates
from assaylake.session import add_package_to_worker_path
from assaylake.workspace import materialize

POOL_PIECES = 8192

_CHUNKS_PER_CALL = 256
_PIECE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "loss_tokens": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)


class SequenceLimits(NamedTuple):
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int
    segments: int
    loss_tokens: int


class ExamplePart(NamedTuple):
    """A part of an example, such as its prompt or answer, and whether it contributes to the training loss."""

    text: Column
    bears_loss: bool = True


class ByteLevelTokenizer(ChunkEncoder):
    """A byte-level tokenizer defined in the JSON format of the `tokenizers` library."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "the tokenizer must split at byte level, without a normalizer or a prefix space"
            )
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError(
                "the tokenizer's added tokens must all be special, since others could span pre-tokens"
            )
        super().__init__(cached_chunks=2**20)
        self._definition = tokenizer_json
        vocab = config["model"]["vocab"]
        self._token_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_sizes[list(vocab.values())] = list(map(len, vocab))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_unseen(self, chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        ids = []
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            batch = texts[start : start + _CHUNKS_PER_CALL]
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        # The ids are returned concatenated, so recover chunk boundaries from cumulative token byte lengths.
        packed_ids, (_, text_offsets) = np.array(ids, ID_TYPE), to_byte_buffer(
            pa.array(texts, pa.string())
        )
        token_offsets = np.append(0, self._token_sizes[packed_ids].cumsum())
        if token_offsets[-1] != text_offsets[-1]:
            raise ValueError("the tokenizer's tokens must spell a text byte for byte")
        packed_offsets = np.searchsorted(token_offsets, text_offsets) * ID_TYPE.itemsize
        return (
            to_binary_array(packed_ids, packed_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast[ByteLevelTokenizer]:
    """Load a tokenizer on the driver and broadcast it, so executors do not need access to the file."""
    return spark.sparkContext.broadcast(
        ByteLevelTokenizer(Path(path).read_text(encoding="utf-8"))
    )


def tokenize_and_split(
    examples_df: DataFrame,
    keys: Sequence[str],
    parts: Sequence[ExamplePart],
    tokenizer: Broadcast[ChunkEncoder],
    limits: SequenceLimits,
    end_id: int,
) -> DataFrame:
    """Tokenize each example, append `end_id` and split it only where it would exceed a limit on its own.

    Each piece has the example's `keys`, its `start` and `length` within the example's `doc_tokens`, its
    `loss_tokens`, its packed `token_ids` and a `loss_mask` of one byte per token. The end token inherits
    the last part's loss flag. Null text is treated as empty, so every row yields a piece, including
    duplicate rows and rows with null keys. Special token strings are encoded as ordinary text.
    """
    if min(limits) < 1:
        raise ValueError(f"every limit must be at least 1: {limits}")
    loss_flags = [bytes([part.bears_loss]) for part in (*parts, parts[-1])]
    packed_end_id = struct.pack("<I", end_id)

    def tokenize_and_split_batch(*texts: pa.Array) -> pa.Array:
        encoded_parts = (
            tokenizer.value.encode_texts(part).to_pylist() for part in texts
        )
        return pa.array(
            [
                list(_split_example((*ids, packed_end_id), loss_flags, limits))
                for ids in zip(*encoded_parts)
            ],
            pa.list_(_PIECE_TYPE),
        )

    result_type = from_arrow_type(pa.list_(_PIECE_TYPE)).simpleString()
    return examples_df.select(
        *keys,
        inline(
            map_texts(
                tokenize_and_split_batch, result_type, *(part.text for part in parts)
            )
        ),
    )


def _split_example(
    parts: Sequence[bytes], loss_flags: Sequence[bytes], limits: SequenceLimits
) -> Iterator[tuple]:
    ids, id_size = b"".join(parts), ID_TYPE.itemsize
    loss_mask = b"".join(
        flag * (len(part) // id_size) for part, flag in zip(parts, loss_flags)
    )
    start = 0
    while start < len(loss_mask):
        piece_mask = loss_mask[start : start + limits.tokens]
        if piece_mask.count(1) > limits.loss_tokens:
            piece_mask = piece_mask[
                : np.flatnonzero(np.frombuffer(piece_mask, bool))[limits.loss_tokens]
            ]
        yield start, len(piece_mask), piece_mask.count(1), len(loss_mask), ids[
            id_size * start : id_size * (start + len(piece_mask))
        ], piece_mask
        start += len(piece_mask)


def pack_pieces(
    pieces_df: DataFrame,
    keys: Sequence[str],
    limits: SequenceLimits,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence. Sequence ids are unique but not consecutive.

    Pieces are sorted by a hash of their `keys` and `start`, then grouped into fixed-size pools of
    `pool_pieces` that are packed independently. Key skew cannot overload a pool, the result does not
    depend on partitioning, and only piece sizes are sent to the packing tasks. Ties between pieces
    that fit equally well are broken by fewest tokens, then by sort order.
    """
    id_col = unique_column_name(pieces_df, "_piece")
    indexed_df = materialize(
        pieces_df.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    sort_hash = xxhash64(*keys, "start").alias("draw")
    sizes_df = indexed_df.select(
        col(id_col).alias("piece"), sort_hash, "length", "loss_tokens"
    )
    pooled_df = with_running_aggregates(
        sizes_df, {"place": lit(1)}, ["draw", "length", "loss_tokens", "piece"]
    ).select(
        expr(f"(place - 1) div {pool_pieces}").alias("pool"),
        "place",
        "piece",
        "length",
        "loss_tokens",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("place")
        demands = np.column_stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        sequence_ids, offsets = assign_sequences(demands, limits)
        base_id = pool["pool"][0].as_py() * pool_pieces
        return pa.table(
            {
                id_col: pool["piece"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    add_package_to_worker_path(pieces_df.sparkSession)
    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, f"{id_col} bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(assignments_df, id_col).drop(id_col)


def assign_sequences(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a sequence id and token offset to each (tokens, segments, loss tokens) row using the dot-product heuristic.

    Demands and remaining capacity are normalized by their limits, and each dimension is weighted by
    its mean normalized demand. Pieces with identical demands are scored once.
    """
    capacity = np.array(limits)
    if not (demands <= capacity).all():
        raise ValueError(
            f"a piece exceeds {limits} on its own; cut it under the same limits"
        )
    unique_demands, demand_indices, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(demand_indices, kind="stable")
    queue_ends = pending_counts.cumsum()
    weighted_demands = (
        unique_demands * demands.mean(axis=0) / capacity.astype(float) ** 3
    )
    tokens, _, loss_tokens = unique_demands.T.copy()

    sequence_ids, offsets = np.empty((2, len(demands)), np.int64)
    sequence_id = 0
    while len(candidates := np.flatnonzero(pending_counts)):
        remaining_capacity = capacity.copy()
        while len(candidates) and remaining_capacity[1]:
            best = candidates[
                (weighted_demands @ remaining_capacity)[candidates].argmax()
            ]
            piece_index = queue[queue_ends[best] - pending_counts[best]]
            sequence_ids[piece_index], offsets[piece_index] = (
                sequence_id,
                limits.tokens - remaining_capacity[0],
            )
            pending_counts[best] -= 1
            remaining_capacity -= unique_demands[best]
            candidates = np.flatnonzero(
                (tokens <= remaining_capacity[0])
                & (loss_tokens <= remaining_capacity[2])
                & (pending_counts > 0)
            )
        sequence_id += 1
    return sequence_ids, offsets


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Build one row per sequence, with `token_ids` and `loss_mask` padded to the token limit, plus `segment_lengths`."""
    segments = array_sort(
        collect_list(F.struct("offset", "length", "token_ids", "loss_mask"))
    )

    def concat_and_pad(field: str, padding: bytes) -> Column:
        concatenated = aggregate(
            col("segments")[field], lit(b""), lambda acc, x: concat(acc, x)
        )
        return rpad(concatenated, limits.tokens * len(padding), lit(padding)).alias(
            field
        )

    return (
        packed_df.groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            concat_and_pad("token_ids", struct.pack("<I", pad_id)),
            concat_and_pad("loss_mask", b"\0"),
            col("segments.length").alias("segment_lengths"),
        )
    )
