"""Spark session utilities. The library also works with any session supplied by the caller."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Export files are tiny; at the default open cost of 4 MB per file, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "1m",
    # Multi-table jobs overflow the default 100-entry codegen cache before reusing any generated class.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    metastore: bool = False,
) -> SparkSession:
    """Get or create a session. With ``metastore``, enable Hive support so tables persist across runs."""
    builder = SparkSession.builder.appName("carrel").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session, sharing its SparkContext and catalog, and apply ``settings`` to the clone only."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that a small table does not leave the cluster idle.

    Results are returned in the order of ``items``. The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
