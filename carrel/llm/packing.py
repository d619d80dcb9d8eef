"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, pmod, xxhash64

from carrel.operators.numbering import explode_sequence
from carrel.runtime.scratch import materialize_and_measure

PIECES_PER_SHARD = 16_384

_PLACEMENT_SCHEMA = """doc_id long, copy long, piece_start long, piece_tokens long,
             sequence_id long, sequence_length long, sequence_tokens long, offset long"""


def compute_training_costs(
    lengths: Sequence[int], overhead: float = 32, attention_scale: float = 50_000
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, the length, and a quadratic attention term."""
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


@dataclass(frozen=True)
class PackingResult:
    """The bin and offset of each item, and the load and final length of each bin."""

    bins: list[int]
    offsets: list[int]
    loads: list[int]
    lengths: list[int]


def _pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], min_bin_length: int
) -> PackingResult:
    """Place each item in the tightest bin that fits, or open a bin with the lowest cost per usable token."""
    bins, offsets, loads, open_bins, remaining_tokens = [], [], [], [], sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size,))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            eligible_lengths = (
                length for length in costs if length >= max(size, min_bin_length)
            )
            free_space = min(
                eligible_lengths,
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    final_lengths = [
        min((length for length in costs if length >= load), key=costs.get)
        for load in loads
    ]
    return PackingResult(bins, offsets, loads, final_lengths)


def pack_items(sizes: Sequence[int], costs: Mapping[int, float]) -> PackingResult:
    """Pack positive ``sizes``, given in descending order, then shrink each bin to the cheapest length that fits.

    ``costs`` maps each allowed bin length to its cost. A cheap short bin may end up half empty where a longer one would
    be filled, so each length is tried as the minimum for new bins and the cheapest packing is returned.
    """
    costs = dict(sorted(costs.items()))
    candidates = (
        _pack_best_fit(sizes, costs, min_bin_length) for min_bin_length in costs
    )
    return min(candidates, key=lambda packing: sum(map(costs.get, packing.lengths)))


def _pack_shard(
    shard_id: int, pieces: pa.Table, costs: Mapping[int, float]
) -> pa.Table:
    pieces = pieces.sort_by(
        [("piece_tokens", "descending"), ("draw", "ascending")]
    ).drop_columns(["draw", "shard"])
    packing = pack_items(pieces["piece_tokens"].to_pylist(), costs)
    bins = np.array(packing.bins)
    placement = {
        "sequence_id": (shard_id << 32) + bins,
        "sequence_length": np.take(packing.lengths, bins),
        "sequence_tokens": np.take(packing.loads, bins),
        "offset": packing.offsets,
    }
    return pa.table({**dict(zip(pieces.column_names, pieces.columns)), **placement})


def pack_documents(
    docs: DataFrame,
    tokens: Column,
    costs: Mapping[int, float],
    *,
    pieces_per_shard: int = PIECES_PER_SHARD,
    id_column: str = "doc_id",
) -> DataFrame:
    """Pack all tokens of every row into sequences whose allowed lengths are the keys of ``costs``.

    A document is split only if it exceeds the maximum length. Returns one row per piece: ``piece_tokens`` tokens of
    ``doc_id``, starting at ``piece_start``, are placed at ``offset`` in ``sequence_id``, which uses ``sequence_tokens``
    of its ``sequence_length``.

    Duplicate rows are all packed and distinguished by the 1-based ``copy``; null is treated as a regular id. Rows whose
    ``tokens`` are null or non-positive are dropped, and other columns are ignored. Only ids and sizes are shuffled:
    pieces are hash-partitioned into independently packed shards, and the same hash breaks ties deterministically.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones")
    max_length = max(costs)
    token_counts = docs.groupBy(
        col(id_column).cast("long").alias("doc_id"), tokens.cast("long").alias("tokens")
    ).count()
    piece_count = expr(f"sum(count * ceil(greatest(tokens, 0) / {max_length}))")
    token_counts, total_pieces = materialize_and_measure(
        token_counts, "token-counts", piece_count
    )
    pieces = explode_sequence(
        token_counts.filter("tokens > 0"), "count", "copy"
    ).selectExpr(
        "doc_id",
        "copy",
        "tokens",
        f"explode(sequence(0L, tokens - 1, {max_length})) AS piece_start",
    )
    pieces = pieces.withColumns(
        {
            "piece_tokens": least(col("tokens") - col("piece_start"), lit(max_length)),
            "draw": xxhash64("doc_id", "tokens", "copy", "piece_start"),
        }
    )
    shard_id = pmod("draw", lit(max(1, ceil(total_pieces / pieces_per_shard))))

    def pack_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), rows, costs)

    return (
        pieces.drop("tokens")
        .withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
