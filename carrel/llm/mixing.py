"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from carrel.operators.joins import join_dimension
from carrel.operators.numbering import with_global_row_number
from carrel.runtime.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default_weight``."""

    def add_weight(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weight


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``pattern``, with sources in code point order and nulls last."""

    def add_weight(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(
            sources, [asc_nulls_last("source")], "place", start=0
        )
        weight = lit([float(weight) for weight in pattern])[
            (col("place") % len(pattern)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weight


def water_fill(sources: DataFrame, total_epochs: float, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's share of ``total_epochs`` times the total ``source_size``.

    Targets are proportional to ``weight``, but capped at ``max_epochs`` times the source's own size. Each iteration
    redistributes the excess of the capped sources among the rest, until no more are capped. If all are capped, the mix
    falls short of the requested total. A null or non-positive weight gives a target of 0. Each iteration collects only
    one row of aggregates to the driver.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * level > cap
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, (total_epochs * total_size - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def _find_sampling_thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's ``draw`` threshold, at which the cumulative document size is closest to its ``remainder``.

    A running sum over a whole source would run in a single task, so its n draws are bucketed into about sqrt(n)
    ranges. One running sum covers the range totals, and a second covers only the range that contains the threshold.
    """

    def running_size(partition_column: str, order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(partition_column).orderBy(order_column)
        )

    bucketed = join_dimension(
        sizes, sources.select("key", "documents", "remainder"), "key"
    )
    bucketed = bucketed.withColumn("range", floor(col("draw") * sqrt("documents")))
    ranges = bucketed.groupBy("key", "remainder", "range").agg(
        F.sum("size").alias("size")
    )
    ranges = ranges.withColumn("before", running_size("key", "range") - col("size"))
    boundary_ranges = ranges.filter(
        "before < remainder AND remainder <= before + size"
    ).select("key", "range", "before")
    draws = join_dimension(
        bucketed, materialize(boundary_ranges, "mix-ranges"), ["key", "range"]
    )
    draws = draws.groupBy("key", "remainder", "range", "before", "draw").agg(
        F.sum("size").alias("size")
    )
    midpoints = draws.withColumn(
        "midpoint", col("before") + running_size("key", "draw") - col("size") / 2
    )
    last_draw = F.max(when(col("midpoint") <= col("remainder"), col("draw")))
    return midpoints.groupBy("key").agg(
        F.max("range").alias("last_range"), last_draw.alias("last_draw")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weighting: Weighting,
    *,
    total_epochs: float,
    max_epochs: float,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add or replace each document's ``source_size``, its source's ``target`` and its number of ``copies``.

    Targets come from ``water_fill``. Every document gets one copy per full epoch of its source. For the fractional
    epoch, documents are sampled for one extra copy, ordered by a hash of their id and ``seed``, until the source is as
    close to its target as possible: within half a document. The result does not depend on partitioning or on retries.

    Null is treated as a regular source, a null or negative size counts as 0, and a source of size 0 gets no copies.
    Within a source, rows with duplicate or null ids all count and are sampled together. Texts are not shuffled unless
    the source table is too large to broadcast.
    """
    if total_epochs < 0 or max_epochs < 0:
        raise ValueError("Epochs cannot be negative")
    join_key = struct(col(source_column).alias("source"))
    draw = shiftrightunsigned(xxhash64(id_column, lit(seed)), 11) / 2.0**53
    sizes = docs.select(
        join_key.alias("key"),
        draw.alias("draw"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    sizes = materialize(sizes, "mix-sizes")

    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weighted = materialize(
        weighting(totals.withColumn("source", col("key.source"))), "mix-sources"
    )
    sources = water_fill(weighted, total_epochs, max_epochs)
    sources = sources.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    sources = sources.withColumn("remainder", expr("target - epochs * source_size"))
    plans = sources.join(
        _find_sampling_thresholds(sizes, sources), "key", "left"
    ).select("key", struct("*"))

    key_column = f"key_{uuid4().hex}"
    plan_column = f"plan_{uuid4().hex}"
    planned = join_dimension(
        docs.withColumn(key_column, join_key),
        materialize(plans.toDF(key_column, plan_column), "mix"),
        key_column,
    )
    plan = col(plan_column)
    is_sampled = (floor(draw * sqrt(plan.documents)) < plan.last_range) | (
        draw <= plan.last_draw
    )
    copies = plan.epochs + when(is_sampled, 1).otherwise(0)
    new_columns = {
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": copies,
    }
    return planned.withColumns(new_columns).drop(key_column, plan_column)


def mix(
    docs: DataFrame, size: Column, weighting: Weighting, **options: float | str
) -> DataFrame:
    """Repeat each document ``copies`` times, preserving the input schema. See ``plan_mix`` for the options."""
    row_column = f"row_{uuid4().hex}"
    planned = plan_mix(
        docs.withColumn(row_column, struct("*")), size, weighting, **options
    )
    return planned.select(inline(array_repeat(row_column, col("copies").cast("int"))))
