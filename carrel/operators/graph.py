"""Graph algorithms built from joins and aggregations. Each iteration is materialized to shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count_if, expr, lit

from carrel.operators.joins import KeySalter, join_dimension
from carrel.runtime.scratch import ScratchScope, materialize_and_measure
from carrel.runtime.sizing import (
    get_broadcast_threshold,
    estimate_scan_bytes,
    partition_count_for_size,
)

DAMPING = 0.85

_SCORE_BYTES = 24


def _make_iteration_materializer(
    label: str,
) -> Callable[[DataFrame, Column], tuple[DataFrame, int | float]]:
    """Return a ``materialize_and_measure`` wrapper that deletes each iteration's table once the next is written."""
    previous_scope = ScratchScope()

    def materialize_iteration(
        df: DataFrame, metric: Column
    ) -> tuple[DataFrame, int | float]:
        nonlocal previous_scope
        with ScratchScope().collecting() as current_scope:
            result = materialize_and_measure(df, label, metric)
        previous_scope.release()
        previous_scope = current_scope
        return result

    return materialize_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node connected to it, from a two-column edge list.

    The smallest node of each component is omitted. Implements the large-star/small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
    long chains shorten geometrically. Iterates until no edge changes.
    """
    src, dst = edges.columns
    stars_df = edges.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    materialize_iteration = _make_iteration_materializer("components")
    stars_df, changed_count = materialize_iteration(
        stars_df.distinct(), expr("count(*)")
    )
    while changed_count:
        # Large-star: connect each node to the smallest neighbour of its neighbour.
        parents_df = (
            stars_df.groupBy("high")
            .agg(F.min("low").alias("parent"))
            .withColumnRenamed("high", "low")
        )
        large_star_df = join_dimension(stars_df, parents_df, "low", "left").selectExpr(
            "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
        )
        # Small-star: keep each node's edge to its smallest neighbour and connect its other smaller neighbours to that one.
        min_neighbours_df = large_star_df.groupBy("high").agg(
            F.min("low").alias("smallest")
        )
        small_star_df = (
            join_dimension(large_star_df, min_neighbours_df, "high", keys_from=stars_df)
            .selectExpr(
                "IF(low = smallest, high, low) AS high",
                "smallest AS low",
                "moved OR low <> smallest AS moved",
            )
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        stars_df, changed_count = materialize_iteration(
            small_star_df, count_if("moved")
        )
        stars_df = stars_df.drop("moved")
    return stars_df.selectExpr("high AS node", "low AS component")


def _lay_out(
    edges: DataFrame, node_count: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Partition and cache the edges as ``node``, ``target`` and ``share``.

    Returns the cached edges and a function that left-joins them to per-node values. If those values can be
    broadcast, the edges are partitioned by target, so inflows are summed before the shuffle. Otherwise they are
    partitioned by salted source, and the join shuffles only the values.
    """
    spark = edges.sparkSession
    edges = edges.withColumnRenamed("source", "node")
    totals_df = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    normalized_df = join_dimension(edges, totals_df, "node").selectExpr(
        "node", "target", "weight / total AS share"
    )
    if node_count * _SCORE_BYTES <= get_broadcast_threshold(spark):
        cached_df = normalized_df.repartition(
            partition_count_for_size(spark, estimate_scan_bytes(edges)), "target"
        ).persist()
        return cached_df, lambda values_df: cached_df.join(
            broadcast(values_df), "node", "left"
        )
    salter = KeySalter(edges, ["node"])
    join_keys = ["node", *salter.columns]
    cached_df = (
        salter.sprinkle(normalized_df)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    return cached_df, lambda values_df: cached_df.join(
        salter.repeat(values_df), join_keys, "left"
    )


def page_rank(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node`` from edges of ``source``, ``target`` and ``weight``.

    The edges are partitioned once and never reshuffled. Scores sum to 1, so the mass that does not flow along an edge
    (teleportation and dangling nodes) is redistributed uniformly. That mass is a single scalar, measured while each
    iteration's inflows are written.
    """
    nodes, node_count = materialize_and_measure(nodes, "nodes", expr("count(*)"))
    cached_edges, join_edges = _lay_out(edges, node_count)
    inflows_df = nodes.selectExpr("node", "0D AS inflow").limit(0)
    score = lit(1 / max(node_count, 1))
    materialize_iteration = _make_iteration_materializer("inflows")
    try:
        for _ in range(iterations):
            next_inflows_df = (
                join_edges(inflows_df)
                .groupBy("target")
                .agg(F.sum(score * col("share")))
                .toDF("node", "inflow")
            )
            inflows_df, total_inflow = materialize_iteration(
                next_inflows_df, F.sum("inflow")
            )
            score = expr(f"{DAMPING}D * coalesce(inflow, 0)") + (
                1 - DAMPING * total_inflow
            ) / max(node_count, 1)
    finally:
        cached_edges.unpersist()
    return nodes.join(inflows_df, "node", "left").select("node", score.alias("score"))
