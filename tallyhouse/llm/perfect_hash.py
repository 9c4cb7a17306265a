"""A file-backed minimal perfect hash table: n keys fill exactly n slots, and a lookup reads one pilot and one slot.

Built with hash and displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009). Keys are hashed into small
buckets. In descending size order, each bucket searches for a pilot that maps all its keys to free slots; a
single-key bucket encodes a remaining slot directly. The table stores 64-bit fingerprints instead of keys, so
lookups can still detect keys that were never added.

File layout (little-endian): the slot count as int64, one int32 pilot per bucket, then the slots.
"""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import splitmix64

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u4"), ("length", "<u4")]
)

_COUNT, _PILOT = np.dtype("<i8"), np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def _bucket_count(num_slots: int) -> int:
    return num_slots // _KEYS_PER_BUCKET + 1


def _bucket_indices(fingerprints: np.ndarray, num_slots: int) -> np.ndarray:
    return (splitmix64(fingerprints) % np.uint64(_bucket_count(num_slots))).astype(
        np.int64
    )


def _slot_indices(
    fingerprints: np.ndarray, pilots: np.ndarray, num_slots: int
) -> np.ndarray:
    hashed = (
        splitmix64(fingerprints ^ splitmix64(pilots)) % np.uint64(num_slots)
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed)


def _find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    num_slots = len(fingerprints)
    bucket_ids = _bucket_indices(fingerprints, num_slots)
    pilots = np.zeros(_bucket_count(num_slots), _PILOT)
    bucket_sizes = np.bincount(bucket_ids, minlength=len(pilots))
    is_occupied = np.zeros(num_slots, bool)
    key_order = np.argsort(bucket_ids, kind="stable")
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        # Try each pilot on all buckets of this size at once. On a slot collision, the first key takes precedence.
        pending = key_order[bucket_sizes[bucket_ids[key_order]] == bucket_size].reshape(
            -1, bucket_size
        )
        pilot = np.zeros(1, _PILOT)
        while len(pending):
            slots = _slot_indices(fingerprints[pending], pilot, num_slots)
            is_first = np.zeros(slots.size, bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            can_place = (is_first.reshape(slots.shape) & ~is_occupied[slots]).all(
                axis=1
            )
            is_occupied[slots[can_place]], pilots[bucket_ids[pending[can_place, 0]]] = (
                True,
                pilot,
            )
            pending, pilot = pending[~can_place], pilot + 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots


def build_table(entries: np.ndarray) -> bytes:
    """Serialize ``SLOT_DTYPE`` entries as a table, regardless of order. Duplicate fingerprints raise ``ValueError``."""
    fingerprints, order = np.unique(entries["fingerprint"], return_index=True)
    num_slots = len(entries)
    if len(fingerprints) < num_slots:
        raise ValueError("Two keys have the same fingerprint")
    pilots = _find_pilots(fingerprints)
    slots = np.empty(num_slots, SLOT_DTYPE)
    slots[
        _slot_indices(
            fingerprints, pilots[_bucket_indices(fingerprints, num_slots)], num_slots
        )
    ] = entries[order]
    return np.array(num_slots, _COUNT).tobytes() + pilots.tobytes() + slots.tobytes()


def _read_items(
    file: pa.NativeFile, offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Fetch items from an array in a file with a single read spanning the lowest to the highest requested index."""
    first = int(indices.min())
    last = int(indices.max())
    buffer = file.read_at(
        (last - first + 1) * dtype.itemsize, offset + first * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - first]


def look_up(
    file: pa.NativeFile, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each fingerprint is in the table and the slot it maps to. ``fingerprints`` must not be empty."""
    num_slots = int(np.frombuffer(file.read_at(_COUNT.itemsize, 0), _COUNT)[0])
    pilots = _read_items(
        file, _COUNT.itemsize, _PILOT, _bucket_indices(fingerprints, num_slots)
    )
    slots_offset = _COUNT.itemsize + _bucket_count(num_slots) * _PILOT.itemsize
    slots = _read_items(
        file, slots_offset, SLOT_DTYPE, _slot_indices(fingerprints, pilots, num_slots)
    )
    return slots["fingerprint"] == fingerprints, slots
