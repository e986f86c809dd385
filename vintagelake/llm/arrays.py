"""Flat-array helpers for processing Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's working memory is roughly 20x this size, regardless of Spark's batch size.
SLICE_SIZE = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array], column: str | None = None
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split arrays or record batches into slices of about ``SLICE_SIZE`` bytes or list elements.

    Record batches are sized by ``column``. Rows are never split, so a slice can exceed the target
    size by one row.
    """
    # Workers are reused across tasks, and Arrow's allocator retains memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        values = batch if column is None else batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        for start, end in pairwise([*find_run_starts(ends // SLICE_SIZE), len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` found in ``sorted_keys`` and the matching key indices."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key_indices = np.searchsorted(sorted_keys[:-1], values)
    matches = np.flatnonzero(sorted_keys[key_indices] == values)
    return matches, key_indices[matches]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty ones. ``offsets`` must span all of ``values``."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def flatten_strings(
    values: pa.Array | pa.ChunkedArray, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings to bytes and offsets, appending ``suffix`` to each. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if suffix:
        suffix_scalar, separator = (
            pa.scalar(part, pa.large_binary()) for part in (suffix, b"")
        )
        values = pc.binary_join_element_wise(values, suffix_scalar, separator)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists to values and offsets. Null lists count as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
