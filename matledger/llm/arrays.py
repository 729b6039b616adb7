"""Helpers for processing Arrow batches as flat NumPy arrays, avoiding per-value Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20
MAX_BATCH_BYTES = 4 * MEGABYTE


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all spans, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length numeric lists to the rows of a float64 matrix."""
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .reshape(len(lists), -1)
        .astype(np.float64, copy=False)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array holding the raw bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and suffix to each text, treating nulls as empty strings."""
    parts = (prefix, texts.cast(pa.string()), suffix)
    return pc.binary_join_element_wise(*parts, "", null_handling="replace")


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row, is at most ``limit``."""
    _, starts = np.unique(lengths_to_offsets(weights)[:-1] // limit, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``max_bytes`` of ``column``.

    Memory freed during processing is released to the OS. Workers are reused across tasks and
    would otherwise retain their peak memory allocation.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_weight(sizes, max_bytes))
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
