"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui et al., 2009).

Keys are hashed into buckets of about two keys each. Each bucket stores a *pilot*: either a seed
that maps all its keys to free slots or, encoded as a negative number, the slot of its only key.
This uses 16 bits per key, and a lookup reads a single pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from matledger.llm.arrays import lengths_to_offsets, splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (hashes % bucket_count(n_keys)).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each hash's slot in ``[0, n_keys)``, given the pilot of its bucket."""
    seeded_slots = splitmix64(hashes ^ splitmix64(pilots.astype(np.uint64))) % n_keys
    return np.where(pilots < 0, ~pilots, seeded_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct 64-bit hashes to slots with no collisions or gaps."""
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("A perfect hash function needs distinct keys")
    buckets = compute_buckets(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    sorted_hashes = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)

    # Place the largest buckets first, while most slots are free. Each pilot is tried on all
    # pending buckets of the same size at once.
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        candidate_pilots = count()
        while len(pending):
            pilot = next(candidate_pilots)
            keys = sorted_hashes[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(keys, np.array([pilot]), n_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            pilots[pending[collision_free]], occupied[slots[collision_free]] = (
                pilot,
                True,
            )
            pending = pending[~collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
