"""A run-length Burrows-Wheeler transform (BWT) index of byte strings, for computing matching statistics.

The BWT is run-length encoded, and the suffix array is sampled only at run boundaries (Gagie, Navarro and
Prezza, JACM 2020). A threshold between two runs of the same byte determines which gives the longer match
(Bannai, Gagie and I, TCS 2020). More repetitive input produces fewer runs.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import flag_changes, sliding_uint64, find_segment_bounds

# Sentinel bytes that never occur in UTF-8. Indexed and streamed strings use different terminators, so a match
# cannot cross a string boundary.
INDEXED_TERMINATOR = 0xFF
STREAMED_TERMINATOR = 0xFE

# Approximate number of chunks a stream is split into for vectorized traversal of the index.
_STRANDS = 2048


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling. The text must not end in a zero byte."""
    size = len(text)
    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys = sliding_uint64(text).byteswap()
    prefix_length = 8
    while len(tied_rows):
        order = np.argsort(keys)
        starts = suffix_array[tied_rows] = suffix_array[tied_rows[order]]
        is_group_start = flag_changes(keys[order])
        rank[starts] = np.maximum.accumulate(tied_rows * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_rows = tied_rows[is_tied]
        starts = starts[is_tied]
        keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of positions in two texts, capped at ``limit``."""
    left_words = sliding_uint64(left)
    right_words = sliding_uint64(right)
    max_lengths = np.minimum(
        np.minimum(len(left) - left_pos, len(right) - right_pos), limit
    )
    lengths = np.zeros(len(left_pos), np.int64)
    active = np.arange(len(left_pos))
    for offset in range(0, limit, 8):
        difference = (
            left_words[left_pos[active] + offset]
            ^ right_words[right_pos[active] + offset]
        )
        lengths[active] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        )
        active = active[difference == 0]
        active = active[max_lengths[active] > offset + 8]
    return np.minimum(lengths, max_lengths)


class RunLengthIndex:
    """A run-length BWT index of ``text``, a concatenation of strings that each end with ``INDEXED_TERMINATOR``.

    At least one string must be non-empty. Match lengths are exact up to ``limit`` and capped at that value.
    """

    def __init__(self, text: np.ndarray, limit: int):
        self._text, self._limit = text, limit
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts, stops = find_segment_bounds(flag_changes(bwt))
        run_order = np.argsort(bwt[starts], kind="stable")
        first = starts[run_order]
        last = stops[run_order] - 1
        run_bytes = bwt[first].astype(np.int64)
        run_lengths = last - first + 1

        # LF mapping: stepping back one byte in the text moves each row of a run by that run's shift.
        shift = np.cumsum(run_lengths) - run_lengths - first
        self._runs = np.column_stack(
            [first, last, shift, suffix_array[first], suffix_array[last]]
        ).astype(np.int32)
        thresholds = np.where(
            flag_changes(run_bytes),
            0,
            self._least_overlap_rows(suffix_array, first, last),
        )
        # A run's lookup range starts at its (byte, threshold). Bytes absent from the text map to an adjacent run.
        self._territories = np.append(0, (run_bytes * len(text) + thresholds)[1:])

    def __len__(self) -> int:
        """Return the number of runs."""
        return len(self._runs)

    def _least_overlap_rows(
        self, suffix_array: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the row with the minimum LCP value between each run and the run listed before it."""
        text = self._text
        lcp = _common_prefix_lengths(
            text, suffix_array[1:], text, suffix_array[:-1], self._limit
        )
        packed_lcp_rows = np.pad(lcp, 1) << 32 | np.arange(len(text) + 1)
        gap_bounds = np.column_stack([np.roll(last, 1) + 1, first + 1]).ravel()
        return np.minimum.reduceat(packed_lcp_rows, gap_bounds)[::2] & 0xFFFFFFFF

    def _best_positions(self, stream: np.ndarray) -> np.ndarray:
        """Return the text position of a longest match for each stream position."""
        size, overlap = len(self._text), self._limit - 1
        chunk_size = max(self._limit, len(stream) // _STRANDS)
        padded = np.pad(
            stream,
            (0, -len(stream) % chunk_size + overlap),
            constant_values=STREAMED_TERMINATOR,
        )
        columns = sliding_window_view(padded, chunk_size + overlap)[::chunk_size].T

        row, position = (
            np.full(columns.shape[1], start) for start in self._runs[0, [0, 3]]
        )
        positions = np.empty(columns.shape, np.int32)
        for step in reversed(range(len(columns))):
            run = (
                np.searchsorted(
                    self._territories,
                    columns[step].astype(np.int64) * size + row,
                    "right",
                )
                - 1
            )
            first, last, shift, first_sample, last_sample = self._runs.take(
                run, axis=0
            ).T
            position = (
                np.where(
                    row < first,
                    first_sample,
                    np.where(row > last, last_sample, position),
                )
                - 1
            )
            row = np.minimum(np.maximum(row, first), last) + shift
            positions[step] = position
        return positions[:chunk_size].T.ravel()[: len(stream)]

    def matching_statistics(self, stream: np.ndarray) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that occurs in the index.

        ``stream`` holds strings that each end with ``STREAMED_TERMINATOR``. A match that extends the next
        position's match is one byte longer, so LCPs are computed only where the match position jumps.
        """
        positions = self._best_positions(stream)
        extends_next = np.append(positions[:-1] + 1 == positions[1:], False) & (
            self._text[positions] == stream
        )
        jumps = np.flatnonzero(~extends_next)
        ends = jumps + _common_prefix_lengths(
            stream, jumps, self._text, positions[jumps], self._limit
        )
        return np.minimum(
            np.repeat(ends, np.diff(jumps, prepend=-1)) - np.arange(len(stream)),
            self._limit,
        )
