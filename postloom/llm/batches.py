"""Helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices that end once their total size reaches ``limit``. Rows are never split."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start, consumed = 0, 0
    while start < len(cumulative_sizes):
        stop = min(
            int(np.searchsorted(cumulative_sizes, consumed + limit)) + 1,
            len(cumulative_sizes),
        )
        yield slice(start, stop)
        start, consumed = stop, cumulative_sizes[stop - 1]


def flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of non-null lists, and their ``len(lists) + 1`` offsets."""
    return lists.flatten().to_numpy(), get_list_offsets(lists)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Split values into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_list(values: pa.Array) -> pa.ListArray:
    """Return all values as one list."""
    return build_list_array(values, np.array([0, len(values)]))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. An empty segment sums to zero."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums
