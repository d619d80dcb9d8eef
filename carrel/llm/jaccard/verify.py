"""Exact verification of candidate pairs, comparing word shingles rather than their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carrel.llm.components import UnionFind
from carrel.llm.jaccard.segments import JaccardSimilarity

LINKS_SCHEMA = "id long, other long, jaccard double"
_LINK_ARROW_TYPE = pa.struct(
    {"id": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}
)


def _to_record_batch(links: Iterator[tuple[int, int, float]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(links), _LINK_ARROW_TYPE))


def verify_pairs(pairs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the pairs that meet the similarity threshold, as ``LINKS_SCHEMA`` rows.

    ``pairs`` must have the columns ``id``, ``text``, ``other`` and ``other_text``.
    """

    def find_links(batch: pa.RecordBatch) -> Iterator[tuple[int, int, float]]:
        for left_id, left_text, right_id, right_text in zip(*batch.columns):
            left = similarity.shingles(left_text.as_py())
            right = similarity.shingles(right_text.as_py())
            overlap = len(left & right)
            if similarity.holds(overlap, len(left), len(right)):
                yield left_id.as_py(), right_id.as_py(), overlap / (
                    len(left) + len(right) - overlap
                )

    candidates = pairs.select("id", "text", "other", "other_text")
    return candidates.mapInArrow(
        lambda batches: (_to_record_batch(find_links(batch)) for batch in batches),
        LINKS_SCHEMA,
    )


def _to_bitsets(
    shingles_by_id: dict[int, set], bit_positions: dict[tuple, int]
) -> list[tuple[int, int, int]]:
    """Encode each shingle set as (id, set size, bitset), with one bit per shingle in ``bit_positions``."""
    encoded = []
    for text_id, shingles in shingles_by_id.items():
        bits = np.zeros(len(bit_positions), bool)
        bits[
            [bit_positions[shingle] for shingle in shingles if shingle in bit_positions]
        ] = True
        encoded.append(
            (text_id, len(shingles), int.from_bytes(np.packbits(bits).tobytes()))
        )
    return encoded


def _find_tile_links(
    tile: dict, similarity: JaccardSimilarity, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    left, right = (
        {row["id"]: similarity.shingles(row["text"]) for row in tile[side]}
        for side in ("left", "right")
    )
    common_shingles = set().union(*left.values()) & set().union(*right.values())
    bit_positions = {
        shingle: position for position, shingle in enumerate(common_shingles)
    }
    right_bitsets = _to_bitsets(right, bit_positions)
    is_diagonal = left.keys() == right.keys()
    components = UnionFind()
    for left_id, left_size, left_bits in _to_bitsets(left, bit_positions):
        for right_id, right_size, right_bits in right_bitsets:
            overlap = (left_bits & right_bits).bit_count()
            if similarity.holds(overlap, left_size, right_size) and (
                left_id < right_id or not is_diagonal
            ):
                if components.join(left_id, right_id) or not spanning:
                    yield left_id, right_id, overlap / (
                        left_size + right_size - overlap
                    )


def verify_tiles(
    tiles: DataFrame, similarity: JaccardSimilarity, *, spanning: bool
) -> DataFrame:
    """Return the matching pairs between each tile's ``left`` and ``right`` text arrays, as ``LINKS_SCHEMA`` rows.

    The two arrays must be identical or disjoint. Shingle sets are encoded as bitsets, so each comparison is a bitwise
    AND and a popcount. With ``spanning``, each tile emits only a spanning forest of its links.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield _to_record_batch(
                    _find_tile_links(tile.as_py(), similarity, spanning)
                )

    return tiles.select("left", "right").mapInArrow(verify_batches, LINKS_SCHEMA)
