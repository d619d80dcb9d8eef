"""Tests that loan reports scale by adding partitions rather than by growing task or broadcast sizes."""

from __future__ import annotations

import re

import pytest

from carrel.operators import joins
from carrel.plans import circulation, popularity, quality
from carrel.runtime import sizing
from carrel.runtime.session import clone_session
from tests.support import get_physical_plan, collect_sorted_tuples

NUM_LOANS = 48_000


@pytest.fixture(autouse=True)
def tasks_of_4000_loans(monkeypatch):
    monkeypatch.setattr(sizing, "KEYED_TASK_BYTES", 8 * 4000)


def _make_loans(spark):
    """Build loans where each user borrows four consecutive copies on the same day and returns the first one late."""
    return spark.range(NUM_LOANS, numPartitions=2).selectExpr(
        "id",
        "id % 2000 AS copy_id",
        "id DIV 4 AS user_id",
        "id DIV 480 AS librarian_id",
        "date_add(DATE '2026-01-05', int(id DIV 4 % 3)) AS loan_date",
        "DATE '2026-01-19' AS due_date",
        "IF(id % 4 = 0, DATE '2026-01-20', NULL) AS returned_at",
    )


def _min_partition_count(df, key):
    return min(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#.*?(\d+)\), REPARTITION",
                get_physical_plan(df),
            ),
        ),
        default=0,
    )


def test_loan_validation_does_not_broadcast_large_table_ids(large_scale, tmp_path):
    spark = clone_session(large_scale, {"spark.sql.autoBroadcastJoinThreshold": "256k"})
    padding_exprs = [f"sha2(string(id + {n}), 256) AS note_{n}" for n in range(5)]
    spark.range(1000).selectExpr("id", *padding_exprs).write.parquet(
        f"{tmp_path}/parents"
    )
    parent_df = spark.read.parquet(f"{tmp_path}/parents")
    validated_df = quality.with_loan_outcome(_make_loans(spark), parent_df, parent_df)
    assert (
        "Broadcast" not in get_physical_plan(validated_df)
        and _min_partition_count(validated_df, "_join_key") >= 12
    )
    outcome_counts = collect_sorted_tuples(validated_df.groupBy("outcome").count())
    assert outcome_counts == [
        ("accepted", 2000),
        ("unknown_copy", 24_000),
        ("unknown_user", 22_000),
    ]


def test_hot_key_detection_scans_loans_once(large_scale):
    rows_scanned = large_scale.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    loans_df = _make_loans(large_scale)
    parent_df = large_scale.range(1000)
    quality.with_loan_outcome(
        loans_df.mapInArrow(count_rows, loans_df.schema), parent_df, parent_df
    )
    assert rows_scanned.value == NUM_LOANS


@pytest.mark.parametrize("keys", [("copy_id", "user_id"), ("user_id", "copy_id")])
def test_join_dimensions_handles_skew_on_both_join_keys(large_scale, keys):
    loans_df = large_scale.range(NUM_LOANS, numPartitions=2).selectExpr(
        "id",
        "IF(id % 3 = 0, 7, id) AS copy_id",
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 8 END AS user_id",
    )
    joined_df = joins.join_dimensions(
        loans_df, {key: large_scale.range(1000).toDF(key) for key in keys}, "left"
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == NUM_LOANS and max(partition_sizes) < NUM_LOANS // 4


def test_librarian_workload_aggregates_in_small_partitions(large_scale):
    penalties_df = large_scale.range(200).selectExpr(
        "id DIV 2 * 480 AS loan_id", "1.5 AS base_fee"
    )
    workload_df = circulation.librarian_workload(_make_loans(large_scale), penalties_df)
    assert _min_partition_count(workload_df, "librarian_id") >= 12
    assert collect_sorted_tuples(workload_df.drop("month")) == [
        (n, 480, 120, 360, 120, 1, 3, 0.01) for n in range(100)
    ]


def test_circulation_by_category_counts_borrowers_in_small_partitions(large_scale):
    copies_df = large_scale.range(2000).selectExpr("id AS copy_id", "id AS book_id")
    book_categories_df = large_scale.range(4000).selectExpr(
        "id DIV 2 AS book_id", "id % 2 AS category_id"
    )
    report_df = circulation.circulation_by_category(
        _make_loans(large_scale), copies_df, book_categories_df
    )
    assert _min_partition_count(report_df, "user_id") >= 12
    assert (
        collect_sorted_tuples(report_df, "loans", "borrowers", "late_returns")
        == [(NUM_LOANS, NUM_LOANS // 4, NUM_LOANS // 4)] * 6
    )


def test_reading_rank_builds_weighted_edges_in_small_partitions(
    large_scale, monkeypatch
):
    original_page_rank = popularity.page_rank
    edge_file_counts = {}

    def spy_page_rank(nodes, edges, iterations):
        edge_file_counts[iterations] = len(edges.inputFiles())
        return original_page_rank(nodes, edges, iterations)

    monkeypatch.setattr(popularity, "page_rank", spy_page_rank)
    loans_df = _make_loans(large_scale).selectExpr(
        "* EXCEPT (copy_id)", "id AS copy_id"
    )
    copies_df = large_scale.range(NUM_LOANS).selectExpr(
        "id AS copy_id", "xxhash64(id) AS book_id"
    )
    ranked_df = popularity.reading_rank(loans_df, copies_df, iterations=1)
    assert edge_file_counts[1] >= 12
    assert collect_sorted_tuples(ranked_df.groupBy("in_weight").count()) == [
        (0, NUM_LOANS // 4),
        (1, 3 * NUM_LOANS // 4),
    ]
