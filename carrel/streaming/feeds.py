"""Parquet file stream sources and the micro-batch processing shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.model import TableSpec
from carrel.runtime.scratch import temporary_scratch
from carrel.sources.landing import folder_stream_reader
from carrel.sources.warehouse import Layer, AppendOnlyTable, RangePartitionedTable


def read_feed(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files as a stream, using the table's declared schema."""
    return (
        folder_stream_reader(spark, max_files_per_batch)
        .schema(spec.schema)
        .parquet(folder)
    )


def process_available_batches(
    stream_df: DataFrame,
    layer: Layer,
    name: str,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Call ``handler`` on each available micro-batch, then stop.

    ``handler`` also receives a load ID. A batch replayed after a failure has the same rows and the same ID, so
    writing under that ID gives exactly-once semantics. Exceptions from ``handler`` are re-raised unwrapped.
    """
    errors: list[Exception] = []

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with temporary_scratch():
                handler(batch_df, f"{name}-{batch_id:08d}")
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(availableNow=True)
    try:
        writer.option(
            "checkpointLocation", layer.checkpoint(name)
        ).start().awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise


def apply_increments_once(
    totals_table: RangePartitionedTable,
    journal_table: AppendOnlyTable,
    load_id: str,
    increments_df: DataFrame,
    key: Sequence[str],
) -> None:
    """Idempotently add a batch's increments to the stored totals, matching on a non-null key.

    ``journal_table`` acts as a write-ahead log: the new totals are recorded there first, so a replay only copies them.
    """
    if not journal_table.has_load(load_id):
        if totals_table.exists():
            keys_df = increments_df.select(*key).distinct()
            increments_df = increments_df.unionByName(
                totals_table.read_around(keys_df).join(keys_df, list(key), "left_semi")
            )
        sum_exprs = [
            F.sum(name).alias(name) for name in increments_df.columns if name not in key
        ]
        journal_table.add_load(increments_df.groupBy(*key).agg(*sum_exprs), load_id)
    totals_table.upsert(
        journal_table.read_load(load_id).select(*key), journal_table.read_load(load_id)
    )
