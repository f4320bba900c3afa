"""Vectorized conversion of ragged arrays between Arrow and NumPy.

A *ragged* array is a flat array of values and ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by ``starts``, ``lengths`` and ``step`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return (
        np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(offsets[-1]) * step
    )


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total size is less than ``limit`` plus the size of one row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to bound a kernel's memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(sizes, limit):
            yield batch.slice(start, end - start)


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array of ``dtype``. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def select(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter a ragged array's values by a boolean ``mask`` and recompute its offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)
