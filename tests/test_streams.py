"""Streaming tests for recovery from failures between the writes of a micro-batch, and for out-of-order input."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from carrel.jobs.fees import OUTCOMES_TABLE
from carrel.model import LOANS, PAYMENT_REQUESTS, REVIEW_FILES
from carrel.sources.tables import create_small_df
from carrel.sources.warehouse import Warehouse
from carrel.streaming import loans, payments, reviews
from carrel.streaming.feeds import read_feed
from tests.support import (
    make_export_json,
    make_review_files_df,
    stop_after,
    make_table_df,
    collect_sorted_tuples,
)

JUNE = date(2026, 6, 1)


@pytest.fixture
def deliver(tmp_path):
    return lambda df: df.coalesce(1).write.mode("append").parquet(str(tmp_path))


@pytest.fixture
def feed(spark, tmp_path):
    return lambda spec: read_feed(spark, str(tmp_path), spec, max_files_per_batch=1)


def _make_payment_requests(spark, *rows):
    return create_small_df(spark, rows, PAYMENT_REQUESTS.schema)


@pytest.mark.parametrize(
    "last_write", [reviews.UNFLATTENED_FILES, reviews.STREAMED_FLAT_REVIEWS]
)
def test_flatten_stream_writes_exactly_once_after_restart(
    spark, warehouse, deliver, feed, last_write
):
    # The second file is intentionally truncated.
    deliver(
        make_review_files_df(
            spark,
            {"a": make_export_json("R1", tags=["x", "y"]), "cut": "[{", "none": "[]"},
        )
    )
    with stop_after(warehouse, last_write):
        reviews.flatten_file_stream(warehouse, feed(REVIEW_FILES))
    deliver(make_review_files_df(spark, {"b": make_export_json("R1")}))
    reviews.flatten_file_stream(warehouse, feed(REVIEW_FILES))

    flat_df = warehouse.reviews.read(reviews.STREAMED_FLAT_REVIEWS)
    assert collect_sorted_tuples(flat_df, "file_name", "tag_index", "tag") == [
        ("a", 0, "x"),
        ("a", 1, "y"),
        ("b", 0, None),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(reviews.UNFLATTENED_FILES), "file_name"
    ) == [("cut",)]


@pytest.mark.parametrize("last_write", [reviews.RATING_CHANGES, reviews.RATING_DAYS])
def test_book_ratings_apply_updates_and_ignore_stale_versions(
    spark, warehouse, deliver, feed, last_write
):
    initial_files = {
        "a": make_export_json("kept", submitted_at="2026-01-01"),
        "b": make_export_json("moved", "void", submitted_at="2026-01-09"),
    }
    update_files = {
        "c": make_export_json("moved", book_id=2, rating=1),
        "d": make_export_json("void", rating=10),
    }
    deliver(make_review_files_df(spark, initial_files, datetime(2026, 2, 1)))
    reviews.track_book_ratings(warehouse, feed(REVIEW_FILES))
    assert collect_sorted_tuples(warehouse.reviews.read(reviews.BOOK_RATINGS)) == [
        (1, 3, 15, 5.0, date(2026, 1, 9))
    ]

    deliver(make_review_files_df(spark, update_files, datetime(2026, 3, 1)))
    with stop_after(warehouse, last_write):
        reviews.track_book_ratings(warehouse, feed(REVIEW_FILES))
    deliver(
        make_review_files_df(
            spark,
            {"late": make_export_json("void", "moved", "new", book_id=3, rating=2)},
            datetime(2026, 1, 1),
        )
    )
    reviews.track_book_ratings(warehouse, feed(REVIEW_FILES))
    assert collect_sorted_tuples(warehouse.reviews.read(reviews.BOOK_RATINGS)) == [
        (1, 1, 5, 5.0, date(2026, 1, 1)),
        (2, 1, 1, 1.0, None),
        (3, 1, 2, 2.0, None),
    ]


@pytest.mark.parametrize("last_write", [OUTCOMES_TABLE, "penalties"])
def test_payment_settlement_is_idempotent_on_batch_replay(
    spark, warehouse, deliver, feed, last_write
):
    layer = warehouse.lending
    unpaid_fields = {"issued_at": JUNE, "paid": False}
    penalties = [
        {"id": 1, "base_fee": Decimal("5.00"), **unpaid_fields},
        {"id": 2, "base_fee": Decimal("999999.00"), **unpaid_fields},
    ]
    layer.table("penalties").replace(make_table_df(spark, "penalties", penalties))

    deliver(
        _make_payment_requests(
            spark,
            *[(id, id, date(2026, 6, 15), datetime(2026, 6, 15)) for id in (1, 2)],
        )
    )
    with stop_after(warehouse, last_write):
        payments.settle_payment_stream(layer, feed(PAYMENT_REQUESTS))
    deliver(
        _make_payment_requests(
            spark, *[(id + 2, id, JUNE, datetime(2026, 7, 1)) for id in (1, 2)]
        )
    )
    payments.settle_payment_stream(layer, feed(PAYMENT_REQUESTS))

    assert collect_sorted_tuples(layer.read("penalties"), "id", "total_fee") == [
        (1, Decimal("5.25")),
        (2, Decimal("999999.00")),
    ]
    outcomes = collect_sorted_tuples(
        layer.read(OUTCOMES_TABLE), "request_id", "outcome"
    )
    assert outcomes == [(1, "paid"), (2, "overflow"), (3, "already_paid"), (4, "paid")]


@pytest.mark.parametrize(
    "last_write", [payments.REQUEST_FIRST_SEEN, payments.HOURLY_REQUESTS]
)
def test_request_counts_as_new_in_earliest_hour_despite_late_arrival(
    spark, warehouse, deliver, feed, last_write
):
    def run_stream() -> None:
        payments.count_hourly_requests(
            warehouse.lending,
            feed(PAYMENT_REQUESTS),
            make_table_df(spark, "penalties", [{"id": 7}]),
        )

    earlier_hour = datetime(2026, 6, 1, 9)
    later_hour = datetime(2026, 8, 1, 9)
    deliver(
        _make_payment_requests(
            spark,
            (1, None, JUNE, later_hour),
            (1, None, JUNE, later_hour),
            (2, 7, JUNE, earlier_hour),
        )
    )
    with stop_after(warehouse, last_write):
        run_stream()
    deliver(
        _make_payment_requests(
            spark,
            (1, None, JUNE, earlier_hour),
            (2, 7, JUNE, later_hour),
            (3, 7, JUNE, later_hour),
        )
    )
    run_stream()
    assert collect_sorted_tuples(warehouse.lending.read(payments.HOURLY_REQUESTS)) == [
        (earlier_hour, 2, 2, 0, 0, 1),
        (later_hour, 4, 1, 3, 1, 0),
    ]


def test_single_review_batch_rewrites_only_affected_state_files(
    spark, warehouse, deliver, feed
):
    def ingest_and_list_state_files(review_files) -> set[str]:
        deliver(make_review_files_df(spark, review_files))
        reviews.track_book_ratings(warehouse, feed(REVIEW_FILES))
        state_tables = (
            reviews.RATED_VERSIONS,
            reviews.RATING_DAYS,
            reviews.BOOK_RATINGS,
        )
        return {
            file
            for table in state_tables
            for file in warehouse.reviews.read(table).inputFiles()
        }

    files_before = ingest_and_list_state_files(
        {f"{n}": make_export_json(f"R{n}", book_id=n) for n in range(80)}
    )
    assert (
        len(files_before) == 24
        and len(
            files_before
            - ingest_and_list_state_files(
                {"edit": make_export_json("R7", book_id=7, rating=1)}
            )
        )
        == 3
    )


def test_loan_stream_writes_exactly_once_after_restart(spark, warehouse, deliver, feed):
    def run_stream() -> None:
        parent_dfs = [
            make_table_df(spark, table, [{"id": 1}]) for table in ("copies", "users")
        ]
        loans.validate_loan_stream(warehouse, feed(LOANS), *parent_dfs)

    valid_loan = {
        "copy_id": 1,
        "user_id": 1,
        "librarian_id": 1,
        "loan_date": JUNE,
        "due_date": JUNE,
    }
    deliver(
        make_table_df(
            spark,
            "loans",
            [
                {**valid_loan, "id": 1},
                {**valid_loan, "id": 2, "copy_id": 9, "user_id": 9},
            ],
        )
    )
    with stop_after(warehouse, loans.REJECTED_LOANS):
        run_stream()
    deliver(make_table_df(spark, "loans", [{**valid_loan, "id": 3}]))
    run_stream()
    assert collect_sorted_tuples(
        warehouse.lending.read(loans.ACCEPTED_LOANS), "id"
    ) == [(1,), (3,)]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(loans.REJECTED_LOANS), "id", "outcome"
    ) == [(2, "unknown_copy")]


def test_loan_stream_handles_empty_batches_null_keys_and_duplicate_ids_at_scale(
    large_scale, deliver, tmp_path
):
    warehouse = Warehouse.scratch(large_scale)
    parent_dfs = [
        make_table_df(large_scale, table, [{"id": id} for id in (1, 2, 2, None)])
        for table in ("copies", "users")
    ]
    valid_loan = {
        "copy_id": 1,
        "user_id": 1,
        "librarian_id": 1,
        "loan_date": JUNE,
        "due_date": JUNE,
    }
    edge_cases = [
        {"id": 2},
        {"id": 2},
        {"id": 3, "copy_id": 2},
        {"id": 4, "copy_id": None},
        {"id": 5, "user_id": None},
        {"id": 6, "user_id": 9},
    ]
    for batch in ([], [{"id": 1}], edge_cases):
        deliver(
            make_table_df(
                large_scale, "loans", [valid_loan | overrides for overrides in batch]
            )
        )
        loans.validate_loan_stream(
            warehouse, read_feed(large_scale, str(tmp_path), LOANS), *parent_dfs
        )

    # As in a regular join, duplicate keys fan out: a loan appears once per matching row in copies.
    assert collect_sorted_tuples(
        warehouse.lending.read(loans.ACCEPTED_LOANS), "id"
    ) == [(1,), (2,), (2,), (3,), (3,)]
    rejected = collect_sorted_tuples(
        warehouse.quarantine.read(loans.REJECTED_LOANS), "id", "outcome"
    )
    assert rejected == [(4, "missing_value"), (5, "missing_value"), (6, "unknown_user")]
