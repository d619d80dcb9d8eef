"""A static membership filter for 64-bit keys at about nine bits per key: Graf and Lemire, "Binary Fuse Filters" (2022)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import ceil, floor, log

import numpy as np

from carrel.llm.arrays import splitmix64


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter. A key matches if the bytes at its three slots, in adjacent segments, XOR to its fingerprint.

    There are no false negatives, and the false positive rate is 1 in 256.
    """

    seed: int
    segment_length: int
    table: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from any number of keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        num_keys = max(len(keys), 2)
        segment_length = 2 ** min(18, floor(log(num_keys) / log(3.33) + 2.25))
        min_slots = num_keys * max(1.125, 0.875 + 0.25 * log(1e6) / log(num_keys))
        for seed in count():
            num_segments = max(3, ceil(min_slots / segment_length)) + seed // 2
            table = _peel_and_assign(
                *_hash_keys(keys, seed, segment_length, num_segments),
                num_segments * segment_length,
            )
            if table is not None:
                return cls(seed, segment_length, table.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.table) // self.segment_length
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.table, np.uint8)[slots], axis=1)
            == fingerprints
        )


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    hashes = splitmix64(splitmix64(keys) + np.uint64(seed))
    first_segment = (hashes >> np.uint64(8)) % np.uint64(num_segments - 2)
    steps = np.arange(3, dtype=np.uint64)
    offsets = (splitmix64(hashes)[:, None] >> (np.uint64(21) * steps)) % np.uint64(
        segment_length
    )
    slots = (first_segment[:, None] + steps) * np.uint64(segment_length) + offsets
    return slots.astype(np.intp), hashes.astype(np.uint8)


def _peel_and_assign(
    slots: np.ndarray, fingerprints: np.ndarray, table_size: int
) -> np.ndarray | None:
    """Peel keys from singleton slots layer by layer, then assign those slots in reverse order. Return None on failure."""
    key_counts = np.bincount(slots.ravel(), minlength=table_size)
    key_index_sums = np.zeros(table_size, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    layers = []
    candidate_slots = np.arange(table_size)
    while len(singleton_slots := candidate_slots[key_counts[candidate_slots] == 1]):
        peeled_keys, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((peeled_keys, singleton_slots[first_indices]))
        candidate_slots = slots[peeled_keys].ravel()
        np.subtract.at(key_counts, candidate_slots, 1)
        np.subtract.at(key_index_sums, candidate_slots, peeled_keys.repeat(3))
    if key_counts.any():
        return None
    table = np.zeros(table_size, np.uint8)
    for peeled_keys, assigned_slots in reversed(layers):
        table[assigned_slots] = fingerprints[peeled_keys] ^ np.bitwise_xor.reduce(
            table[slots[peeled_keys]], axis=1
        )
    return table
