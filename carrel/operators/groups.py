"""Grouped transformations that keep tasks small regardless of group cardinality and skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from carrel.operators.joins import find_hot_keys
from carrel.runtime.sizing import repartition_by_size, is_broadcastable

Transform = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    df: DataFrame,
    group_by: Sequence[str],
    default_fn: Transform,
    skewed_fn: Transform,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``skewed_fn`` to groups too large for one task; repartition the rest and apply the cheaper ``default_fn``."""
    group_hash = f"xxhash64({', '.join(group_by)})"
    hot_keys = find_hot_keys(df if keys_from is None else keys_from, group_hash)
    if not hot_keys:
        return default_fn(repartition_by_size(df, group_by))
    is_hot_key = f"{group_hash} IN ({', '.join(f'{value}L' for value in hot_keys)})"
    return default_fn(
        repartition_by_size(df.filter(f"NOT {is_hot_key}"), group_by)
    ).unionByName(skewed_fn(df.filter(is_hot_key)))


def aggregate_groups(
    df: DataFrame,
    group_by: Sequence[str],
    agg_fn: Transform,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``agg_fn(df)`` for a high-cardinality aggregation whose grouping keys include ``group_by``.

    With nearly as many keys as rows, partial aggregation before the shuffle builds a huge hash table and saves little,
    so it is used only for skewed groups. See ``join_dimension`` for ``keys_from``.
    """
    return (
        agg_fn(df)
        if is_broadcastable(df)
        else transform_by_group_size(df, group_by, agg_fn, agg_fn, keys_from)
    )
