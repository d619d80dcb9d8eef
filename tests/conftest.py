from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from carrel.queries.index import all_queries
from carrel.runtime.session import clone_session
from carrel.sources.warehouse import Warehouse
from tests.odd_library import write_edge_case_library
from tests.support import get_data_folder, create_local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("catalog"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark: SparkSession) -> SparkSession:
    """Return a session that plans queries as if tables were large, in a time zone with daylight saving time."""
    return clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_library(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def datasets(
    spark, large_scale, medium, odd, tmp_path_factory
) -> dict[str, tuple[SparkSession, str]]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": (spark, medium),
        "odd": (large_scale, odd),
        "empty": (spark, empty_dir),
    }


def _is_query_comparison_test(item: pytest.Item) -> bool:
    return item.path.name == "test_queries_against_sql.py"


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_is_query_comparison_test)


@pytest.fixture(scope="session", autouse=True)
def query_results(request, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected end-to-end queries, keyed by dataset and query name.

    Small Spark jobs leave most cores idle, so these queries run in the background alongside the other tests.
    """

    def run_query(dataset: str, name: str) -> pa.Table:
        return all_queries()[name](*datasets[dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if _is_query_comparison_test(item)
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["dataset"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
