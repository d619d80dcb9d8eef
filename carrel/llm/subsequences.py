"""The gap-weighted subsequence kernel of Lodhi et al., "Text Classification using String Kernels" (2002).

Similarity is based on shared short subsequences, each down-weighted by the number of characters it skips. A word with
an inserted, doubled or substituted letter therefore remains similar to the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carrel.llm.arrays import splitmix64, positions_within_runs

NUM_FEATURES = 2**20
_GRAM_ROWS = 256


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences with lengths in ``orders`` that skip up to ``max_gap`` characters.

    Each skipped character multiplies the weight by ``decay``. The start and end of a string count as characters.
    Subsequences are hashed into ``NUM_FEATURES`` buckets, and each feature vector is divided by the norm it would
    have if all its subsequences were distinct.
    """

    orders: tuple[int, ...] = (3, 4)
    max_gap: int = 2
    decay: float = 0.7

    def _patterns(self, padded_length: int) -> list[tuple[tuple[int, ...], float]]:
        """Return the offsets and normalized weight of every subsequence pattern that fits in ``padded_length``."""
        patterns = [
            ((0, *tail_offsets), self.decay ** (tail_offsets[-1] + 1 - order))
            for order in self.orders
            for tail_offsets in combinations(
                range(1, min(order + self.max_gap, padded_length)), order - 1
            )
        ]
        norm = (
            sum(
                weight**2 * (padded_length - offsets[-1])
                for offsets, weight in patterns
            )
            ** 0.5
        )
        return [(offsets, weight / norm) for offsets, weight in patterns]

    def _blocks(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield string indices, hash buckets (one column per string) and the weight for each length and pattern."""
        code_points = np.frombuffer(
            f" {' '.join(strings.to_numpy(False))} ".encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(strings).to_numpy()
        starts = np.cumsum(lengths + 1) - lengths - 1
        positions = np.arange(1, max(self.orders) + 1)[:, None]
        hash_lookup = (
            splitmix64(np.arange(code_points.max() + 1) + (positions << 32))
            % np.uint64(NUM_FEATURES)
        ).astype(np.intp)
        for length in np.unique(lengths).tolist():
            string_ids = np.flatnonzero(lengths == length)
            padded_length = length + 2
            char_hashes = hash_lookup.take(
                code_points[np.arange(padded_length)[:, None] + starts[string_ids]],
                axis=1,
            )
            for offsets, weight in self._patterns(padded_length):
                num_windows = padded_length - offsets[-1]
                hash_parts = (
                    char_hashes[position, offset : offset + num_windows]
                    for position, offset in enumerate(offsets)
                )
                yield string_ids, reduce(np.bitwise_xor, hash_parts), weight

    def features(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors for non-empty strings in COO format: string indices, buckets and weights."""
        entries = [
            (
                np.tile(string_ids, len(buckets)),
                buckets.ravel(),
                np.full(buckets.size, weight),
            )
            for string_ids, buckets, weight in self._blocks(strings)
        ]
        return tuple(np.concatenate(column) for column in zip(*entries))

    def gram(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``strings`` (rows) and ``landmarks`` (columns)."""
        landmark_ids, landmark_buckets, landmark_weights = self.features(landmarks)
        bucket_order = np.argsort(landmark_buckets)
        bucket_sizes = np.bincount(landmark_buckets, minlength=NUM_FEATURES)
        bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
        blocks = []
        for start in range(0, len(strings), _GRAM_ROWS):
            block = strings[start : start + _GRAM_ROWS]
            string_ids, buckets, weights = self.features(block)
            match_counts = bucket_sizes[buckets]
            match_indices = bucket_order[
                np.repeat(bucket_starts[buckets], match_counts)
                + positions_within_runs(match_counts)
            ]
            flat_indices = (
                np.repeat(string_ids, match_counts) * len(landmarks)
                + landmark_ids[match_indices]
            )
            products = (
                np.repeat(weights, match_counts) * landmark_weights[match_indices]
            )
            blocks.append(
                np.bincount(
                    flat_indices, products, len(block) * len(landmarks)
                ).reshape(len(block), -1)
            )
        return np.vstack(blocks)

    def fold(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Sum the weighted landmark features per bucket, making ``apply``'s cost independent of the landmark count."""
        landmark_ids, buckets, weights = self.features(landmarks)
        return np.bincount(
            buckets, weights * coefficients[landmark_ids], NUM_FEATURES
        ).astype(np.float32)

    def apply(self, feature_weights: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Compute ``gram(strings, landmarks) @ coefficients`` from the output of ``fold(landmarks, coefficients)``."""
        scores = np.zeros(len(strings))
        for string_ids, buckets, weight in self._blocks(strings):
            scores[string_ids] += weight * feature_weights.take(buckets).sum(
                axis=0, dtype=np.float64
            )
        return scores
