"""Shared test helpers."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import count
from pathlib import Path
from threading import get_ident

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from carrel.model import SPECS
from carrel.runtime.session import build_session
from carrel.sources.tables import create_small_df
from carrel.sources.warehouse import (
    AppendOnlyTable,
    RangePartitionedTable,
    Table,
    Warehouse,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def create_local_session(catalog_folder: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(catalog_folder),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the given tables as Parquet and return the folder path. All other declared tables are written empty."""
    for name, spec in SPECS.items():
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
        )
        rows = [
            dict(zip(spec.columns, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a declared table's schema. Columns missing from a row are null."""
    spec = SPECS[table]
    return create_small_df(
        spark,
        [[row.get(column) for column in spec.columns] for row in rows],
        spec.schema,
    )


class DataFrameSource(dict):
    """A table source backed by a dict of DataFrames, keyed by table name."""

    has = dict.__contains__
    read = dict.__getitem__


def make_export_json(
    *review_ids: str | None, book_id: int = 1, **fields: object
) -> str:
    """Build synthetic export JSON with one entry. Reviews are rated 5 unless overridden in ``fields``."""
    return json.dumps(
        [
            {
                "book_id": book_id,
                "reviews": [
                    {"review_id": id, "rating": 5, **fields} for id in review_ids
                ],
            }
        ]
    )


def make_review_files_df(
    spark: SparkSession,
    contents: Mapping[str, str],
    modified_at: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    rows = [(name, modified_at, content) for name, content in contents.items()]
    return create_small_df(spark, rows, SPECS["review_files"].schema)


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_after(warehouse: Warehouse, table_name: str) -> Iterator[None]:
    """Simulate a crash right after the enclosed job publishes to the named warehouse table, and assert that it occurs."""

    def inject_crash(publish: Callable) -> Callable:
        def publish_and_crash(table: Table | AppendOnlyTable, *args, **kwargs) -> None:
            publish(table, *args, **kwargs)
            if table.name.partition("_version_")[
                0
            ] == table_name and table.folder.startswith(warehouse.root):
                raise SimulatedCrash

        return publish_and_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        for table_class in (Table, RangePartitionedTable, AppendOnlyTable):
            patch.setattr(table_class, "publish", inject_crash(table_class.publish))
        yield


def crash_after_each_statement(job: Callable[[], object]) -> Iterator[None]:
    """Rerun a job until it completes, crashing the nth attempt after its nth DDL statement and yielding after each crash."""
    original_sql = SparkSession.sql
    thread_id = get_ident()
    for crash_point in count(1):
        ddl_counter = count(1)

        def run_sql_and_crash(spark: SparkSession, statement: str) -> DataFrame:
            result = original_sql(spark, statement)
            if (
                get_ident() == thread_id
                and statement.startswith(("CREATE", "ALTER", "DROP"))
                and next(ddl_counter) == crash_point
            ):
                raise SimulatedCrash
            return result

        with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(SparkSession, "sql", run_sql_and_crash)
            job()
            return
        yield


def assert_within_binomial_bounds(
    observed: int, trials: int, probability: float
) -> None:
    """Assert that the observed count is within five standard deviations (plus one) of the binomial mean."""
    assert (
        abs(observed - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as tuples, sorted with nulls first so the order does not depend on Spark."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other and type(one) is type(other)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that the result has the same columns and rows as the SQL query run in DuckDB, ignoring row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    cursor = connect_duckdb(folder).execute(sql)
    assert table.column_names == [column[0] for column in cursor.description]
    actual = _sort_rows(zip(*(column.to_pylist() for column in table.columns)))
    expected = _sort_rows(cursor.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
