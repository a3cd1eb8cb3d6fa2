"""Utilities for applying Python functions to Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from assaylake.session import add_package_to_worker_path

SLICE_BYTES = 2 * 2**20


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split rows into consecutive slices of at most `SLICE_BYTES`, not counting the last text in each slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF, passing it a few megabytes of text at a time."""

    def apply(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices(arrays[0]):
                # Copy each slice because some Arrow kernels misread string arrays with a non-zero buffer offset.
                yield func(*(pa.concat_arrays([array[row_slice]]) for array in arrays))

    add_package_to_worker_path(SparkSession.active())
    apply.__name__ = getattr(func, "__name__", apply.__name__)
    return arrow_udf(apply, return_type)(text, *extra_cols)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets without copying the data. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive group offsets into one binary value per group."""
    data, offsets = to_byte_buffer(values)
    return to_binary_array(data, offsets[group_offsets])
