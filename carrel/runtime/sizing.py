"""Utilities for estimating a plan's input size and choosing partition counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES = 128 * 2**20
SMALLEST_TASK_BYTES = 2**20
SMALLEST_SPLIT_BYTES = 4 * 2**20
# In a sort or hash table, rows of IDs and dates take about 20 times their Parquet size.
KEYED_TASK_BYTES = 4 * 2**20
MANY_TASKS = 4096


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total bytes that a DataFrame scans. Inputs of unknown size are treated as very large.

    Spark's output size estimate is unsuitable here, because it multiplies the sizes of joined tables.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total scan size is within the broadcast threshold."""
    return estimate_scan_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before adaptive query execution (AQE) adjusts it."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], size_bytes: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` for a sort, join or aggregation, scaling the partition count with the input size.

    Spark sizes these partitions by compressed bytes, which puts millions of narrow rows in each. The input is
    returned unchanged if its size is unknown or Spark's default partitions are already small enough. Once the count
    reaches ``MANY_TASKS``, partitions grow up to ``TASK_BYTES`` before more are added.
    """
    spark = rows.sparkSession
    input_bytes = estimate_scan_bytes(rows) if size_bytes is None else size_bytes
    num_partitions = max(
        min(input_bytes // KEYED_TASK_BYTES, MANY_TASKS), input_bytes // TASK_BYTES
    )
    default_partitions = get_shuffle_partitions(rows)
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        default_partitions = min(
            default_partitions, spark.sparkContext.defaultParallelism
        )
    return (
        rows.repartition(num_partitions, *keys)
        if default_partitions < num_partitions and input_bytes < 2**62
        else rows
    )


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores an input that is expensive to process but too small for Spark to split.

    Input that is already large enough to use every core is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if estimate_scan_bytes(rows) < num_cores * SMALLEST_SPLIT_BYTES
        else rows
    )


def partition_count_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Return a partition count that caps partitions at ``TASK_BYTES`` and uses all cores if there is enough data."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // SMALLEST_TASK_BYTES
    )
    return min(max(1, min_partitions, -(-size_bytes // TASK_BYTES)), 2**31 - 1)


def coalesce_small_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce the partitions of a scan over many small files, without a shuffle, to avoid small output files."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            partition_count_for_size(spark, estimate_scan_bytes(rows)),
        )
    )


def repartition_for_write(rows: DataFrame) -> DataFrame:
    """Repartition a small result when AQE coalescing is off, to avoid writing a tiny file per shuffle partition."""
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return rows
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        partition_count_for_size(spark, estimate_scan_bytes(rows)),
    )
    return (
        rows.repartition(num_partitions)
        if 4 * num_partitions < get_shuffle_partitions(rows)
        else rows
    )
