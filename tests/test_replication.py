from __future__ import annotations

from collections import Counter

import pytest

from carrel.errors import ReconciliationError
from carrel.jobs import build
from carrel.jobs.run_log import RUN_LOG_TABLE
from carrel.model import TABLES
from carrel.sources.tables import ParquetFolder, create_small_df
from carrel.sources.warehouse import Table
from tests.support import (
    DataFrameSource,
    make_export_json,
    make_review_files_df,
    collect_sorted_tuples,
)

TABLE_NAMES = ["authors", "books", "users"]


def _make_source(spark, num_rows: int, **transforms) -> DataFrameSource:
    base_df = spark.range(num_rows, numPartitions=1).selectExpr("id", "'x' AS name")
    return DataFrameSource(
        {
            name: transforms[name](base_df) if name in transforms else base_df
            for name in TABLE_NAMES
        }
    )


def _with_new_columns(df):
    return df.selectExpr("*", "1.25 AS zed", "DATE '2026-01-01' AS `Added on`")


def _get_row_counts(raw_layer) -> list[int]:
    return [raw_layer.read(name).count() for name in TABLE_NAMES]


def test_build_fails_if_row_counts_differ_from_source(spark, warehouse, small):
    source = ParquetFolder(spark, small)
    build.build(
        warehouse, source, source.read("review_files"), "build", stop_after="publish"
    )
    warehouse.layer("ROLE_PASANTE").table("users").replace(
        source.read("users").limit(3)
    )
    with pytest.raises(
        ReconciliationError, match=r"^ROLE_PASANTE.users has 3 rows instead of \d+$"
    ):
        build.build(warehouse, source, source.read("review_files"), "build")
    assert [
        state
        for (state,) in collect_sorted_tuples(
            warehouse.operations.read(RUN_LOG_TABLE), "state"
        )
    ] == ["FAILED"] + ["SUCCEEDED"] * 4


@pytest.fixture
def odd_sources(spark):
    """Edge-case inputs: users with null and duplicate ids, all other tables empty, and a deliberately truncated review file."""
    users = create_small_df(
        spark, [(1, None), (1, None), (None, "")], "id bigint, name string"
    ).coalesce(1)
    source = DataFrameSource(dict.fromkeys(TABLES, users.limit(0)), users=users)
    return source, make_review_files_df(
        spark, {"a": make_export_json("R1", "R1", None, tags=["x", None]), "cut": "[{"}
    )


def test_build_report_reuses_validated_row_counts(warehouse, odd_sources, monkeypatch):
    assert build.build(warehouse, *odd_sources, "build", stop_after="publish") is None
    original_read, read_counts = Table.read, Counter()
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: read_counts.update([table.identifier]) or original_read(table),
    )
    report = build.build(warehouse, *odd_sources, "build")
    assert report.inputFiles() == []
    assert {read_counts[warehouse.raw.table(name).identifier] for name in TABLES} == {1}

    row_counts = {
        (layer, table): num_rows
        for layer, table, num_rows in collect_sorted_tuples(report)
    }
    assert row_counts["raw", "users"] == row_counts["ROLE_PASANTE", "users"] == 3
    assert row_counts["raw", "loans"] == row_counts["ROLE_DATA_ANALYST", "loans"] == 0
    assert (
        row_counts["reviews", "raw_reviews"],
        row_counts["reviews", "flat_reviews"],
    ) == (1, 6)
    rerun_report = build.build(warehouse, *odd_sources, "build")
    assert rerun_report.schema == report.schema and collect_sorted_tuples(
        rerun_report
    ) == collect_sorted_tuples(report)


def test_validation_fails_on_unloaded_file_and_missing_empty_table(
    spark, warehouse, odd_sources
):
    source, review_files = odd_sources
    build.build(warehouse, source, review_files, "build", stop_after="publish")
    with pytest.raises(
        ReconciliationError, match="^1 review files have not been loaded$"
    ):
        build.validate(
            warehouse,
            source,
            review_files.union(make_review_files_df(spark, {"late": "[]"})),
        )
    warehouse.layer("ROLE_DATA_ANALYST").table("loans").forget()
    with pytest.raises(
        ReconciliationError, match="^ROLE_DATA_ANALYST.loans is missing$"
    ):
        build.validate(warehouse, source, review_files)
