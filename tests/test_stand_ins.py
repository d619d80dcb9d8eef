from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from math import ceil

import pytest

from carrel.jobs.loading import validated_load
from carrel.queries import stand_ins
from carrel.queries.inputs import TODAY
from carrel.synth import tables, words
from carrel.synth.library import StandInLibrary
from carrel.synth.reviews import generate_review_batches
from tests.support import (
    assert_within_binomial_bounds,
    read_records,
    make_table_df,
    collect_sorted_tuples,
)


@pytest.fixture(params=["medium", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _read_distinct_ids(folder: str, table: str, column: str = "id") -> set[int]:
    return {row[column] for row in read_records(folder, table)} - {None}


def test_synthetic_library_passes_validation(warehouse):
    layer = warehouse.layer("stand_in")
    StandInLibrary(layer, 3, TODAY).write_all(units=2)
    counts = validated_load(layer, warehouse.lending, warehouse.quarantine)
    assert not any(count.rejected for count in counts.values())
    expected_counts = {
        "authors": 80,
        "books": 160,
        "editions": 240,
        "copies": 600,
        "users": 320,
        "librarians": 24,
        "loans": 800,
    }
    assert {name: counts[name].loaded for name in expected_counts} == expected_counts
    assert (
        counts["penalties"].loaded
        == layer.read("loans").filter("returned_at > due_date").count()
    )


@pytest.mark.parametrize(
    "query",
    [
        stand_ins.synth_dimensions,
        stand_ins.synth_book_links,
        stand_ins.synth_editions_and_copies,
        stand_ins.synth_loans,
        stand_ins.synth_review_batches,
    ],
)
def test_output_depends_on_seed_not_partitioning(spark, large_scale, small, query):
    assert (
        collect_sorted_tuples(query(large_scale, small, seed=1))
        == collect_sorted_tuples(query(spark, small, seed=1))
        != collect_sorted_tuples(query(spark, small, seed=2))
    )


def test_synth_dimensions(spark, folder):
    units = ceil(len(_read_distinct_ids(folder, "books")) / 80)
    rows = sorted(stand_ins.synth_dimensions(spark, folder).collect())
    rows_by_table = {
        name: list(group)
        for name, group in groupby(rows, key=lambda row: row.table_name)
    }
    expected_counts = {
        "authors": 40 * units,
        "books": 80 * units,
        "categories": 16,
        "librarians": 12 * units,
        "users": 160 * units,
    }
    assert {
        name: [row.id for row in rows_by_table[name]] for name in rows_by_table
    } == {name: list(range(1, expected_counts[name] + 1)) for name in expected_counts}
    assert (
        all(row.label for row in rows)
        and len({row.label for row in rows_by_table["categories"]}) == 16
    )
    assert (
        len({row.email for row in rows} - {None})
        == expected_counts["users"] + expected_counts["librarians"]
    )
    for name, value, other_value, probability in (
        ("books", "es", "en", 0.5),
        ("users", "active", "inactive", 0.9),
        ("librarians", "active", "inactive", 0.95),
    ):
        variant_counts = Counter(row.variant for row in rows_by_table[name])
        assert variant_counts.keys() <= {value, other_value}
        assert_within_binomial_bounds(
            variant_counts[value], expected_counts[name], probability
        )


def test_synth_book_links(spark, folder):
    rows = stand_ins.synth_book_links(spark, folder).collect()
    assert sorted(row.book_id for row in rows) == sorted(
        _read_distinct_ids(folder, "books")
    )
    for link_type, table, probability in (
        ("author", "authors", 0.25),
        ("category", "categories", 0.4),
    ):
        valid_ids, pairs = _read_distinct_ids(folder, table), [
            (row[f"first_{link_type}_id"], row[f"second_{link_type}_id"])
            for row in rows
        ]
        assert all(
            first in valid_ids and second in valid_ids | {None} and first != second
            for first, second in pairs
        )
        assert_within_binomial_bounds(
            sum(second is not None for _, second in pairs), len(rows), probability
        )
        for boundary_id in (min(valid_ids), max(valid_ids)):
            assert_within_binomial_bounds(
                sum(first == boundary_id for first, _ in pairs),
                len(rows),
                1 / len(valid_ids),
            )


def test_book_links_are_null_when_id_pool_is_too_small(spark):
    single_id_pool = tables.IdPool(spark.range(5, 6))
    empty_pool = tables.IdPool(spark.range(0))
    assert collect_sorted_tuples(
        tables.generate_book_links(spark.range(30), single_id_pool, empty_pool, 1)
        .drop("book_id")
        .distinct()
    ) == [(5, None, None, None)]


def test_synth_editions_and_copies(spark, folder):
    language_by_book = {
        book["id"]: book["original_language"] or "und"
        for book in read_records(folder, "books")
    }
    copies = sorted(stand_ins.synth_editions_and_copies(spark, folder).collect())
    editions = [
        (edition_id, list(group))
        for edition_id, group in groupby(copies, key=lambda copy: copy.edition_id)
    ]
    book_ids = [group[0].book_id for _, group in editions]
    assert [edition_id for edition_id, _ in editions] == list(
        range(1, len(language_by_book) + len(language_by_book) // 2 + 1)
    )
    assert (
        book_ids == sorted(book_ids)
        and set(book_ids) == set(language_by_book)
        and max(Counter(book_ids).values()) == 2
    )
    assert [copy.copy_id for copy in copies] == list(
        range(1, int(2.5 * len(editions)) + 1)
    )
    assert all(copy.language == language_by_book[copy.book_id] for copy in copies)
    for edition_id, group in editions:
        assert [copy.inventory_code for copy in group] == [
            f"BIB-{edition_id:04d}-{n:02d}" for n in range(1, 5)
        ][: len(group)]
    for status, probability in {
        "available": 0.75,
        "loaned": 0.2,
        "damaged": 0.05,
    }.items():
        assert_within_binomial_bounds(
            sum(copy.status == status for copy in copies), len(copies), probability
        )


def test_inventory_codes_do_not_truncate_long_edition_ids(spark):
    last_edition_df = tables.copies(spark, 10_001, 1, TODAY).filter(
        "edition_id = 10001"
    )
    assert collect_sorted_tuples(last_edition_df, "id", "inventory_code") == [
        (25_001, "BIB-10001-01"),
        (25_002, "BIB-10001-02"),
    ]


def test_synth_loans(spark, folder):
    loans = sorted(stand_ins.synth_loans(spark, folder).collect())
    assert [loan.id for loan in loans] == list(
        range(1, len(_read_distinct_ids(folder, "loans")) + 1)
    )
    assert {loan.copy_id for loan in loans} <= _read_distinct_ids(folder, "copies")
    assert {loan.user_id for loan in loans} <= _read_distinct_ids(folder, "users")
    assert {loan.librarian_id for loan in loans} == _read_distinct_ids(
        folder, "loans", "librarian_id"
    )
    for loan in loans:
        age_days = (TODAY - loan.loan_date).days
        assert 1 <= age_days <= 730 and loan.term_days == 14
        assert (
            loan.loan_date
            < loan.returned_at
            <= min(TODAY, loan.due_date + timedelta(20))
            if loan.returned_at
            else age_days <= 25
        )
    recent_loans = [loan for loan in loans if loan.loan_date >= TODAY - timedelta(25)]
    old_loans = [loan for loan in loans if loan.loan_date < TODAY - timedelta(34)]
    assert_within_binomial_bounds(
        sum(loan.returned_at is None for loan in recent_loans), len(recent_loans), 0.15
    )
    assert_within_binomial_bounds(
        sum(loan.returned_at > loan.due_date for loan in old_loans),
        len(old_loans),
        0.25,
    )


def test_synth_review_batches(spark, folder):
    num_books = len(_read_distinct_ids(folder, "books"))
    batches = sorted(stand_ins.synth_review_batches(spark, folder).collect())
    assert [batch[:2] for batch in batches] == [
        (f"lote-2026-0{month}", datetime(2026, month, 1, 9)) for month in range(4, 9)
    ]
    for batch in batches:
        assert (
            ceil(num_books / 8) <= batch.entries <= ceil(num_books / 4)
            and batch.entries <= batch.reviews <= 6 * batch.entries
        )
        assert batch.repeated_books == batch.repeated_review_ids == 0
        for count, probability in (
            (batch.five_star, 0.45),
            (batch.verified, 0.55),
            (batch.untagged, 0.3),
        ):
            assert_within_binomial_bounds(count, batch.reviews, probability)


def test_synthetic_review_language_depends_on_book_language(spark):
    books_df = make_table_df(
        spark,
        "books",
        [
            {"id": id, "original_language": ["es", "fr", None][id % 3]}
            for id in range(90)
        ],
    )
    generated_reviews = generate_review_batches(
        books_df, stand_ins.EXPORT_MONTHS, 1
    ).collect()
    assert len({review.review_id for review in generated_reviews}) == len(
        generated_reviews
    )
    for review in generated_reviews:
        assert review.comment.endswith(
            words.COMMENT_VERDICTS["en" if review.book_id % 3 else "es"][
                review.rating - 1
            ]
        )
        assert (
            review.tags is None
            or 1
            <= len(review.tags)
            == len(set(review.tags) & set(words.REVIEW_TAGS))
            <= 3
        )


def test_seeded_database_is_complete_and_valid(spark, small):
    units = math.ceil(len(read_records(small, "books")) / 80)
    report = {
        row.table_name: row
        for row in stand_ins.seed_lending_database(spark, small).collect()
    }
    assert len(report) == 11 and not any(row.bad_rows for row in report.values())
    assert report["users"].phones == report["users"].row_count == 160 * units
    assert report["loans"].late_returns == report["penalties"].row_count > 0
    assert report["books"][1:] == (80 * units, 0, None, None)
