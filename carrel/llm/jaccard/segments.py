"""Shingling, size bands and segment partitioning for the Jaccard similarity join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from carrel.llm.arrays import splitmix64

# Use a third more segments than required, so a set can skip segments that are empty or contain only boilerplate.
SPARE_SEGMENTS_SHARE, SPARE_SEGMENTS = 1 / 3, 3
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their sets of ``width``-word shingles have a Jaccard index of at least ``percent``.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width`` words
    is a single shingle, and a text with no words matches nothing.
    """

    percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.width >= 1):
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and a shingle at least one word"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def tokens(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as 64-bit hashes."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        rolling_hashes = word_hashes
        for offset in range(1, min(self.width, len(words))):
            rolling_hashes = (
                rolling_hashes[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
            )
        tokens = np.sort(rolling_hashes)
        return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])

    def holds(self, overlap: int, size: int, other_size: int) -> bool:
        return overlap > 0 and 100 * overlap >= self.percent * (
            size + other_size - overlap
        )

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def largest_partner(self, size: int, max_overlap: int) -> int:
        """Return the largest size of a set that can match one of ``size`` with at most ``max_overlap`` shared shingles."""
        return max_overlap * (100 + self.percent) // self.percent - size

    def max_distance(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> range:
        """Return the bands to probe. Band ``b`` covers sizes of bit length ``b``; a pair matches in its smaller set's band."""
        return range(self.smallest_partner(size).bit_length(), size.bit_length() + 1)

    def units(self, size: int, band: int, max_match_size: int) -> int:
        """Return the number of units a set must allocate in a band to find all its matches up to ``max_match_size``."""
        size_limit = (
            max_match_size
            if size.bit_length() == band
            else min(max_match_size, 2**band - 1)
        )
        return self.max_distance(size, size_limit) + 1

    def segment_count(self, band: int) -> int:
        distance = self.max_distance(2**band, self.largest_partner(2**band, 2**band))
        return distance + int(distance * SPARE_SEGMENTS_SHARE) + SPARE_SEGMENTS

    def partition(self, tokens: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index of each token and the signature of each segment's subset.

        A signature is the sum of the rehashed tokens and a per-segment salt, so deleting a token is a subtraction.
        """
        num_segments = self.segment_count(band)
        segments = ((tokens >> np.uint64(16)) % np.uint64(num_segments)).astype(np.intp)
        signatures = splitmix64(np.arange(num_segments) + (band << 48))
        np.add.at(signatures, segments, splitmix64(tokens))
        return segments, signatures
