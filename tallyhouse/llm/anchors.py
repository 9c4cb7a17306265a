"""Anchors: short substrings used to match identical text windows without comparing all pairs.

Each window's anchor is a substring selected from its content alone, so identical windows have identical
anchors. Adjacent windows usually share an anchor: with the mod-minimizer scheme (Groot Koerkamp and Pibiri,
WABI 2024), about 15 windows of 50 bytes share one 29-byte anchor.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    flag_changes,
    sliding_uint64,
    slice_by_size,
    splitmix64,
    find_segment_bounds,
)

# Scan texts in batches small enough for the working arrays to fit in the CPU cache.
_SCAN_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 32) - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: text index, range of window start offsets, and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def substring_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute an unsigned 64-bit hash of the ``length`` bytes at each start offset."""
    words = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = splitmix64(
            hashes ^ words[starts + offset] << 8 * max(0, offset + 8 - length)
        )
    return hashes


def _find_anchor_starts(
    data: np.ndarray, window_size: int, num_candidates: int
) -> np.ndarray:
    """Find each window's anchor start: the offset of its minimum-hash n-gram, modulo ``num_candidates``."""
    ngram_size = window_size + 1 - 2 * num_candidates
    ngrams = sliding_uint64(data)[: len(data) - ngram_size + 1] & np.uint64(
        (1 << 8 * ngram_size) - 1
    )
    minimizers = ngrams * np.uint64(0x9E3779B97F4A7C15) & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    span = 1
    while span < 2 * num_candidates:
        step = min(span, 2 * num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    positions = minimizers.astype(np.int32)
    return positions - (
        positions - np.arange(len(positions), dtype=np.int32) >= num_candidates
    ) * np.int32(num_candidates)


def _scan_anchor_runs(
    texts: Sequence[bytes], sizes: np.ndarray, window_size: int
) -> AnchorRuns:
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_ends = np.cumsum(sizes)
    text_starts = text_ends - sizes
    num_candidates = max(1, (window_size - 6) // 2)
    anchor_starts = _find_anchor_starts(data, window_size, num_candidates)

    is_run_start = flag_changes(anchor_starts)
    is_run_start[text_starts] = is_run_start[text_ends[:-1] - window_size + 1] = True
    starts, stops = find_segment_bounds(is_run_start)
    text_indices = np.searchsorted(text_ends, starts, "right")
    in_bounds = starts + window_size <= text_ends[text_indices]
    text_indices = text_indices[in_bounds]
    starts = starts[in_bounds]
    stops = stops[in_bounds]

    anchor_hashes = substring_hashes(
        data, anchor_starts[starts], window_size + 1 - num_candidates
    )
    group_starts, group_stops = find_segment_bounds(
        flag_changes(text_indices, anchor_hashes)
    )
    text_indices = text_indices[group_starts]
    return AnchorRuns(
        text_indices,
        starts[group_starts] - text_starts[text_indices],
        stops[group_stops - 1] - text_starts[text_indices],
        anchor_hashes[group_starts],
    )


def find_anchor_runs(texts: Sequence[bytes], window_size: int) -> AnchorRuns:
    """Group all windows into runs by anchor, in order. Every text must have at least ``window_size`` bytes."""
    sizes = np.fromiter(map(len, texts), np.int64)
    results = [AnchorRuns(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))]
    for batch_slice in slice_by_size(sizes, _SCAN_BYTES):
        runs = _scan_anchor_runs(texts[batch_slice], sizes[batch_slice], window_size)
        results.append(runs._replace(text=runs.text + batch_slice.start))
    return AnchorRuns(*map(np.concatenate, zip(*results, strict=True)))
