"""Row numbering and lag operations that avoid moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    monotonically_increasing_id,
    row_number,
    struct,
)

from carrel.operators.groups import transform_by_group_size
from carrel.operators.joins import join_dimension
from carrel.runtime.scratch import materialize, materialize_if_large
from carrel.runtime.sizing import get_shuffle_partitions

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the bits above.
_ROW_BITS = 33
BLOCK_ROWS = 4096


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive bigint row number beginning at ``start``. The ordering should have no ties.

    A global ``row_number`` would sort all rows in one task. Instead, each range partition is sorted and numbered
    separately, and only the partition sizes are collected to compute offsets. The sorted partitions are
    materialized because Spark resamples the range boundaries on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "numbering"
    )
    partition_id_sql = f"CAST(shiftright(_place, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(indexed.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}] + _place % {2**_ROW_BITS}"
    return indexed.withColumn(output_col, expr(row_number_sql)).drop("_place")


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Null keys form a group too. ``df`` is read several times.

    Regular groups use a window function. Oversized groups are numbered globally across many tasks, then each is
    offset to start at 1.
    """

    def number_with_window(groups: DataFrame) -> DataFrame:
        return groups.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )

    def number_with_range_partitions(groups: DataFrame) -> DataFrame:
        numbered = with_global_row_number(
            groups, [*group_by, *order_by], output_col
        ).withColumn("_group", struct(*group_by))
        group_offsets = materialize_if_large(
            numbered.groupBy("_group").agg(F.min(output_col).alias("_first")), "firsts"
        )
        renumbered = join_dimension(numbered, group_offsets, "_group").withColumn(
            output_col, col(output_col) - col("_first") + 1
        )
        return renumbered.drop("_group", "_first")

    return transform_by_group_size(
        df, group_by, number_with_window, number_with_range_partitions
    )


def with_previous_value(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: the ``value_col`` of the preceding row in the group, or null for the group's first row.

    Regular groups use a window function. Oversized groups are numbered and split into fixed-size blocks, each of
    which also includes the last row of the preceding block. See ``join_dimension`` for ``keys_from``.
    """

    def lag_with_window(groups: DataFrame, *partition_cols: str) -> DataFrame:
        return groups.withColumn(
            "previous",
            lag(value_col).over(
                Window.partitionBy(group_col, *partition_cols).orderBy(*order_by)
            ),
        )

    def lag_with_blocks(groups: DataFrame) -> DataFrame:
        block_sql = f"_number DIV {BLOCK_ROWS}"
        next_row_block_sql = f"(_number + 1) DIV {BLOCK_ROWS}"
        numbered = with_global_row_number(groups, [group_col, *order_by], "_number")
        blocks = numbered.withColumn(
            "_block", expr(f"explode(sequence({block_sql}, {next_row_block_sql}))")
        )
        return (
            lag_with_window(blocks, "_block")
            .filter(f"_block = {block_sql}")
            .drop("_number", "_block")
        )

    return transform_by_group_size(
        df, [group_col], lag_with_window, lag_with_blocks, keys_from
    )


def explode_sequence(df: DataFrame, stop_sql: str, output_col: str) -> DataFrame:
    """Repeat each row for every integer from 1 to the SQL expression ``stop_sql``, dropping it if that is below 1.

    Long sequences are split into blocks and distributed across tasks to avoid building one huge array.
    """
    blocks = df.filter(f"{stop_sql} >= 1").selectExpr(
        "*", f"explode(sequence(1L, {stop_sql}, {BLOCK_ROWS})) AS _first"
    )
    # Set the partition count explicitly: based on the unexploded size, Spark would coalesce into too few partitions.
    return blocks.repartition(get_shuffle_partitions(df), *blocks.columns).selectExpr(
        *df.columns,
        f"explode(sequence(_first, least(_first + {BLOCK_ROWS - 1}, {stop_sql}))) AS {output_col}",
    )
