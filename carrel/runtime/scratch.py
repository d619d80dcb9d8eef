"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from carrel.runtime.paths import hadoop_path
from carrel.runtime.sizing import repartition_for_write, is_broadcastable

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class ScratchScope:
    """Tracks the scratch folders created during a step, so they can be deleted once nothing reads them."""

    def __init__(self) -> None:
        self.folders: list[tuple[JavaObject, JavaObject]] = []

    @contextmanager
    def collecting(self) -> Iterator[ScratchScope]:
        """Track the scratch folders that the current thread creates inside this context."""
        token = _CURRENT_SCOPE.set(self)
        try:
            yield self
        finally:
            _CURRENT_SCOPE.reset(token)

    def release(self) -> None:
        """Delete the tracked folders."""
        while self.folders:
            filesystem, path = self.folders.pop()
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


_CURRENT_SCOPE: ContextVar[ScratchScope | None] = ContextVar("scratch", default=None)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created inside this context."""
    with ScratchScope().collecting() as scope:
        try:
            yield
        finally:
            scope.release()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carrel-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared checkpoint directory. It is deleted when the application exits."""
    filesystem, path = hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/carrel-{label}-{uuid4().hex}"
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if scope := _CURRENT_SCOPE.get():
        scope.folders.append((filesystem, path))
    return path.toString()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, so downstream steps share one evaluation, and gives Spark accurate size statistics.
    """
    location = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    repartition_for_write(df).write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_step(step: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate scratch folders it created."""
    scope = ScratchScope()
    try:
        with scope.collecting():
            df = step()
        return materialize(df, label)
    finally:
        scope.release()


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame, unless its input is small enough that recomputing it is cheaper."""
    return df if is_broadcastable(df) else materialize(df, label)


def materialize_and_measure(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int | float]:
    """Materialize a DataFrame and return it with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"] or 0
