"""Report tests on small tables with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from carrel.queries import catalog, circulation, fees
from tests.support import collect_sorted_tuples, write_tables

JUNE, JULY, AUGUST = (date(2026, month, 1) for month in (6, 7, 8))


def august(day: int) -> date:
    return date(2026, 8, day)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the test tables and return their directory.

    User 1 borrows book 1 and then book 2. User 2 borrows book 2 twice, once with a return date before the loan date.
    """
    loans = [
        (1, 1, 1, 7, august(27), august(28), august(30)),
        (2, 2, 1, 7, august(28), august(29), None),
        (3, 2, 2, 7, august(30), august(31), august(30)),
        (4, 2, 2, None, date(2026, 7, 9), date(2026, 7, 23), date(2026, 7, 8)),
    ]
    penalties = [
        (
            1,
            1,
            "late return",
            date(2026, 6, 30),
            Decimal("5.00"),
            Decimal("5.25"),
            True,
            august(2),
        ),
        (2, 1, "damaged copy", JUNE, Decimal("20.00"), None, False, None),
        (3, 4, "lost copy", august(5), Decimal("1.50"), None, True, august(6)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        {
            "books": [(id, "Tides", None, None) for id in (1, 2, 3)],
            "editions": [
                (id, id, "Heron", 2001, None, "en", Decimal(9)) for id in (1, 2)
            ],
            "copies": [(id, id, f"C{id}", "available", JUNE, None) for id in (1, 2)],
            "loans": loans,
            "penalties": penalties,
        },
    )


def test_daily_circulation(spark, folder):
    assert collect_sorted_tuples(circulation.daily_circulation(spark, folder)) == [
        (august(27), 1, 0, 1, 0),
        (august(28), 1, 0, 2, 0),
        (august(29), 0, 0, 2, 1),
        (august(30), 1, 2, 1, 1),
        (august(31), 0, 0, 1, 1),
    ]


def test_monthly_fee_ledger(spark, folder):
    assert collect_sorted_tuples(fees.monthly_fee_ledger(spark, folder)) == [
        (JUNE, 2, 25, 0, 0, 0, 25),
        (AUGUST, 1, 1.5, 1, 5.25, 0.25, 21.5),
    ]


def test_librarian_workload(spark, folder):
    assert collect_sorted_tuples(circulation.librarian_workload(spark, folder)) == [
        (None, JULY, 1, 1, 0, 0, 1, 1.5, 1.0),
        (7, AUGUST, 3, 2, 1, 1, 1, 25, 1.0),
    ]


def test_book_reading_rank(spark, folder):
    # Book 1 has no incoming edges, so it only gets its half of the rank redistributed from book 2, a dangling node.
    # Its rank follows x -> 0.5 - 0.425 * x for ten iterations, starting at 0.5.
    fixed_point = 0.5 / 1.425
    book_1_rank = fixed_point + (0.5 - fixed_point) * 0.425**10
    assert collect_sorted_tuples(catalog.book_reading_rank(spark, folder)) == [
        (1, pytest.approx(book_1_rank), 0),
        (2, pytest.approx(1 - book_1_rank), 1),
    ]


def test_book_author_pages_paginates_skewed_book(large_scale, tmp_path):
    tables = {
        "books": [(id, "Tides", None, None) for id in range(201)],
        "authors": [(id, f"A{id}", *[None] * 6) for id in range(1, 201)],
        "books_authors": [(0, id) for id in range(1, 103)]
        + [(id, id) for id in range(1, 201)],
    }
    pages = collect_sorted_tuples(
        catalog.book_author_pages(large_scale, write_tables(tmp_path, tables)).filter(
            "book_id < 2"
        )
    )
    assert [page[2] for page in pages] == [20] * 5 + [2, 1]
    assert pages[-2:] == [(0, 6, 2, "A101; A102"), (1, 1, 1, "A1")]
