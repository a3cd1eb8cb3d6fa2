"""Tokenization that encodes each distinct pre-token once rather than at every occurrence.

A byte-level tokenizer splits text into pre-tokens with `SPLIT_PATTERN` and merges only within them.
Most split points can be detected from the two adjacent characters. Splitting there produces *chunks*:
runs of whole pre-tokens (almost always one) whose encoding is independent of the surrounding text.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that
training jobs memory-map. Spark can measure, slice and hash these values without unpacking them.
"""

import os
import string
from abc import ABC, abstractmethod
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from assaylake.llm.batches import (
    to_binary_array,
    concatenate_groups,
    to_byte_buffer,
    map_texts,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_CHUNK_LENGTH = 48


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ASCII = _build_byte_mask(bytes(range(128)))
_VISIBLE = _build_byte_mask(bytes(range(33, 256)))
_LETTER = _build_byte_mask(string.ascii_letters.encode())
_DIGIT = _build_byte_mask(string.digits.encode())
_WHITESPACE = _build_byte_mask(string.whitespace.encode())
# Whether a pre-token ends between two bytes: after a word, after a number, or where whitespace begins.
_SPLIT_BOUNDARIES = (
    np.outer(_LETTER, _ASCII & ~_LETTER)
    | np.outer(_DIGIT, _ASCII & ~_DIGIT)
    | np.outer(_VISIBLE, _WHITESPACE)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_WHITESPACE_BYTES = _build_byte_mask(b"\x80\x81\x9a\xc2")


def vocabulary_path(filename: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts in order, and the offsets delimiting each text's chunks."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _SPLIT_BOUNDARIES.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    before_non_ascii = np.flatnonzero(data[1:] >= 128)
    is_boundary[
        before_non_ascii[_UNICODE_WHITESPACE_BYTES[data[before_non_ascii]]] + 2
    ] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


class ChunkEncoder(ABC):
    """A tokenizer that caches roughly `cached_chunks` chunks, at about 140 bytes each. Caching never affects results."""

    def __init__(self, cached_chunks: int = 2**19) -> None:
        self._cached_chunks = cached_chunks
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def encode_unseen(self, chunks: list[bytes]) -> list[bytes]:
        """Encode each chunk as packed token ids, bypassing the cache."""

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as packed token ids, using the cache where possible."""
        dict_array = chunks.dictionary_encode()
        unique_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, unique_chunks))
        cache_misses = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        if len(self._known) > self._cached_chunks:
            # Frequent chunks tend to appear early, so keep the older half of the cache and evict the rest.
            self._known = dict(islice(self._known.items(), self._cached_chunks // 2))
        for index, encoded in zip(
            cache_misses,
            self.encode_unseen([unique_chunks[index] for index in cache_misses]),
        ):
            ids[index] = encoded
            if len(unique_chunks[index]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[unique_chunks[index]] = encoded
        return pa.array(ids, pa.binary()).take(dict_array.indices)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. A null text produces no tokens."""
        chunks, offsets = split_chunks(texts)
        return concatenate_groups(self.encode_chunks(chunks), offsets)


def unpack_token_ids(packed_ids: Column) -> Column:
    """Convert packed token ids to an array of integers. Null becomes an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(values)
        return pa.ListArray.from_arrays(
            offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int64)
        )

    return map_texts(unpack, "array<bigint>", packed_ids)
