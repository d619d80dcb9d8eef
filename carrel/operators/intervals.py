"""Overlaps and coverage of half-open date intervals: ``start`` is inclusive and ``end`` is exclusive."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carrel.functions.literals import sql_literal
from carrel.operators.groups import transform_by_group_size
from carrel.operators.joins import join_many_to_many, join_dimension
from carrel.runtime.scratch import materialize_if_large

BUCKET_DAYS = 16
_WORD_BITS = 62


def overlapping_pairs(intervals: DataFrame, key: str) -> DataFrame:
    """Return pairs of overlapping intervals with the same key, as the structs ``earlier`` and ``later``.

    ``intervals`` must have ``id``, ``start`` and ``end`` columns. Two intervals overlap when one starts inside
    the other, so each start is only compared with the intervals that intersect its date bucket. Each pair is
    emitted once, and the cost scales with input and output size rather than quadratically with rows per key.
    """
    bucket_sql = f"CAST(floor(unix_date({{}}) / {BUCKET_DAYS}) AS INT)".format
    non_empty = intervals.filter("start < end")
    interval_struct = (
        f"struct({', '.join(name for name in intervals.columns if name != key)})"
    )
    starts = non_empty.selectExpr(
        key, f"{bucket_sql('start')} AS bucket", f"{interval_struct} AS later"
    )
    spans = non_empty.selectExpr(
        key,
        f"explode(sequence({bucket_sql('start')}, {bucket_sql('end - 1')})) AS bucket",
        f"{interval_struct} AS earlier",
    )
    return (
        join_many_to_many(starts, spans, [key, "bucket"])
        .filter(
            "(earlier.start, earlier.id) < (later.start, later.id) AND later.start < earlier.end"
        )
        .select(key, "earlier", "later")
    )


def count_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Add ``overlaps``: the number of other intervals with the same key that overlap each interval.

    This is the number that start before it ends, minus the number that have ended by its start. Both are running
    totals per key, so no pairs are generated, and for a hot key a window task processes at most one row per day.
    """
    return transform_by_group_size(
        intervals,
        [key],
        partial(_count_overlaps_with_window, key=key),
        partial(_count_overlaps_by_day, key=key),
    )


def _count_overlaps_with_window(intervals: DataFrame, key: str) -> DataFrame:
    """Count overlaps with a window over start and end events, which keep all columns to avoid a join back."""
    events = intervals.selectExpr("*", "stack(2, TRUE, FALSE) AS _opens")
    event_window = Window.partitionBy(key).orderBy(
        expr("IF(_opens, start, end)"), "_opens"
    )
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    started, ended = (
        expr(f"count_if(start < end AND {condition})").over(running_window)
        for condition in ("_opens", "NOT _opens")
    )
    counted = (
        events.withColumns({"_started": started, "_ended": ended})
        .groupBy(*intervals.columns)
        .agg(
            expr(
                "max(IF(_opens, NULL, _started)) - max(IF(_opens, _ended, NULL)) - 1 AS _others"
            ),
            expr("int(count_if(_opens)) AS _repeats"),
        )
    )
    overlaps_sql = f"IF(start < end, IF({key} IS NULL, NULL, _others), 0)"
    return counted.selectExpr(
        *intervals.columns,
        f"explode(array_repeat({overlaps_sql}, _repeats)) AS overlaps",
    )


def _count_overlaps_by_day(intervals: DataFrame, key: str) -> DataFrame:
    """Count overlaps by joining each interval to daily running totals.

    Only suitable for a few keys: with many, the totals have more rows than the intervals but look small on disk.
    """
    events = intervals.filter("start < end").selectExpr(
        key, "stack(2, start, 1, 0, end, 0, 1) AS (day, starts, ends)"
    )
    running_window = Window.partitionBy(key).orderBy("day")
    daily_counts = events.groupBy(key, "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    started = F.sum("starts").over(running_window) - col("starts")
    ended = F.sum("ends").over(running_window)
    running_totals = materialize_if_large(
        daily_counts.withColumns({"_started": started, "_ended": ended}),
        "running-totals",
    )
    counted = intervals
    for bound_col, total_col in (("end", "_started"), ("start", "_ended")):
        counted = join_dimension(
            counted,
            running_totals.selectExpr(key, f"day AS {bound_col}", total_col),
            [key, bound_col],
            "left",
            intervals,
        )
    return counted.selectExpr(
        *intervals.columns, "IF(start < end, _started - _ended - 1, 0) AS overlaps"
    )


def compute_coverage(
    intervals: DataFrame, key: str, first_day: date, num_days: int, *extra_aggs: Column
) -> DataFrame:
    """Compute ``covered_days``, ``longest_gap`` and any extra aggregates per key over a period.

    A null ``end`` means the interval is open-ended. Each interval is encoded as a bitmap of the period's days and
    the bitmaps are merged with ``bit_or``, so no sort or window is needed and the state per key has a fixed size.
    """
    first_day_sql = sql_literal(first_day)
    offsets = intervals.selectExpr(
        "*",
        f"datediff(start, {first_day_sql}) AS _from",
        f"coalesce(datediff(end, {first_day_sql}), {num_days}) AS _to",
    )
    word_aggs, bit_strings = [], []
    for word_start in range(0, num_days, _WORD_BITS):
        width = min(_WORD_BITS, num_days - word_start)
        mask_before = f"(shiftleft(1L, least(greatest({{}} - {word_start}, 0), {width})) - 1)".format
        word_aggs.append(
            expr(
                f"bit_or({mask_before('_to')} & ~{mask_before('_from')}) AS _word_{word_start}"
            )
        )
        bit_strings.insert(0, f"lpad(bin(_word_{word_start}), {width}, '0')")
    bitmaps = offsets.groupBy(key).agg(*extra_aggs, *word_aggs)
    passthrough_cols = bitmaps.columns[: -len(word_aggs)]
    return bitmaps.selectExpr(
        *passthrough_cols,
        " + ".join(
            f"bit_count({word_col})"
            for word_col in bitmaps.columns[len(passthrough_cols) :]
        )
        + " AS covered_days",
        f"length(array_max(split(concat({', '.join(bit_strings)}), '1+'))) AS longest_gap",
    )
