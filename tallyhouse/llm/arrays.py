"""Array utilities shared by the executor-side code of several operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit values using the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every offset of a byte array, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flag_changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_segment_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the segments whose first rows are flagged."""
    boundaries = np.append(np.flatnonzero(is_start), len(is_start))
    return boundaries[:-1], boundaries[1:]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is at most ``target_size`` plus the size of their last item."""
    starts = np.flatnonzero(flag_changes((np.cumsum(sizes) - sizes) // target_size))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def collect_lists_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group consecutive equal keys into one row each, collecting every column's values into a list."""
    starts, _ = find_segment_bounds(flag_changes(keys))
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    list_columns = {
        column: pa.ListArray.from_arrays(offsets, values)
        for column, values in columns.items()
    }
    return pa.table({name: keys[starts], **list_columns})
