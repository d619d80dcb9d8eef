"""Updates, upserts and deletes, implemented as transformations that return a table's new contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, struct

from carrel.functions.literals import sql_name
from carrel.runtime.sizing import is_broadcastable

CHANGE_TYPE = "change_type"


def _get_non_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    key_columns = {name.lower() for name in key}
    return [name for name in df.columns if name.lower() not in key_columns]


def _pack_as_struct(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], alias: str
) -> DataFrame:
    """Select the key and a struct of ``columns``. After an outer join, the struct is null only for unmatched rows."""
    return df.select(*key, struct(*map(sql_name, columns)).alias(alias))


def replace_columns(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns, preserving their order and the case of their names."""
    original_names = {name.lower(): name for name in df.columns}
    return df.withColumns(
        {original_names[name.lower()]: value for name, value in values.items()}
    )


def update_from(
    df: DataFrame, updates_df: DataFrame, key: Sequence[str], only: str | None = None
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates_df``, including nulls. Expects one update per key.

    ``only`` is a SQL predicate that every row to be updated is known to satisfy. Other rows then skip the shuffle.
    """
    if only and not is_broadcastable(updates_df):
        return update_from(df.filter(only), updates_df, key).union(
            df.filter(f"({only}) IS NOT TRUE")
        )
    columns = _get_non_key_columns(updates_df, key)
    joined_df = df.join(
        _pack_as_struct(updates_df, key, columns, "_update"), list(key), "left"
    )
    values = {
        name: expr(f"IF(_update IS NULL, {sql_name(name)}, _update.{sql_name(name)})")
        for name in columns
    }
    return replace_columns(joined_df, values).selectExpr(*map(sql_name, df.columns))


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the key and ``columns`` (all by default) of the latest row per key, as ordered by ``order_by``.

    Partial aggregation reduces the rows before the shuffle, so hot keys add no extra cost.
    """
    latest = max_by(
        struct(*(columns or _get_non_key_columns(df, key))), struct(*order_by)
    )
    return df.groupBy(*key).agg(latest.alias("_last")).select(*key, "_last.*")


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``. Both must have one row per key.

    ``change_type`` is 'insert', 'update' or 'delete'. Deletes carry the old values; inserts and updates carry the
    new ones. The comparison is null-safe.
    """
    joined_df = _pack_as_struct(old_df, key, new_df.columns, "_old").join(
        _pack_as_struct(new_df, key, new_df.columns, "_new"), list(key), "full"
    )
    change_type = "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        joined_df.filter("NOT (_old <=> _new)")
        .selectExpr(f"{change_type} AS {CHANGE_TYPE}", "coalesce(_new, _old) AS _row")
        .select(CHANGE_TYPE, "_row.*")
    )


def replace_by_key(df: DataFrame, keys_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Delete the rows matching ``keys_df`` and append ``new_df``. Avoids a shuffle if the keys can be broadcast."""
    unchanged_df = df.join(keys_df, keys_df.columns, "left_anti")
    return unchanged_df.selectExpr(*map(sql_name, new_df.columns)).union(new_df)


def apply_changes(
    df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the result of ``diff_snapshots``."""
    return replace_by_key(
        df,
        changes_df.select(*key),
        changes_df.filter(f"{CHANGE_TYPE} <> 'delete'").drop(CHANGE_TYPE),
    )
