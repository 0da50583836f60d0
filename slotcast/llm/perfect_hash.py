"""Minimal perfect hashing using hash-and-displace (Belazzougui et al., 2009).

Keys are hashed into buckets of about two keys each. Each bucket has a pilot, a value that maps its
keys to slots without collisions. ``n`` keys occupy exactly the slots 0 to ``n - 1``.
"""

import numpy as np

from slotcast.llm.arrays import sizes_to_offsets, splitmix64

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(n_slots: int) -> int:
    """Return the number of pilots needed for ``n_slots`` keys."""
    return n_slots // 2 + 1


def hash_to_bucket(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key."""
    return (splitmix64(keys) % pilot_count(n_slots)).astype(np.int64)


def hash_to_slot(keys: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. A negative pilot encodes the slot directly."""
    displaced = (splitmix64(keys ^ splitmix64(pilots)) % n_slots).astype(np.int64)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map each key to a unique slot. The keys must be distinct.

    The largest buckets are placed first, while most slots are free. Buckets of the same size are
    searched together, and single-key buckets are assigned the remaining slots.
    """
    n_slots = len(keys)
    if len(np.unique(keys)) < n_slots:
        raise ValueError("a perfect hash needs keys that all differ")
    buckets = hash_to_bucket(keys, n_slots)
    bucket_sizes = np.bincount(buckets, minlength=pilot_count(n_slots))
    keys_by_bucket = keys[np.argsort(buckets)]
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_free = np.ones(n_slots, bool)
    slot_owners = np.zeros(n_slots, np.int64)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            pilots[pending] += 1
            bucket_keys = keys_by_bucket[
                bucket_offsets[pending, None] + np.arange(size)
            ]
            candidate_slots = hash_to_slot(bucket_keys, pilots[pending, None], n_slots)
            key_ids = np.arange(candidate_slots.size).reshape(candidate_slots.shape)
            slot_owners[candidate_slots] = key_ids
            is_placed = (
                is_free[candidate_slots] & (slot_owners[candidate_slots] == key_ids)
            ).all(axis=1)
            is_free[candidate_slots[is_placed]] = False
            pending = pending[~is_placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
