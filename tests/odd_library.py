"""A small library dataset of edge cases: nulls, duplicates, orphaned foreign keys, large IDs, hot keys and boundary dates.

All names, addresses and file contents are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import write_tables

TODAY = date(2026, 9, 1)
ORPHAN_ID = 987_654_321
NAMES = [
    None,
    "",
    " Ana",
    "ana",
    "Ana",
    "Ána",
    "A\u0301na",
    "Zoë",
    "\uff5e",
    "\U0001f600",
    "O'Neil\\",
    "n" * 151,
]


def _make_ids(count: int) -> list[int]:
    return [*range(3, 3 * count, 3), 2**40 + count]


def _random_foreign_key(rng: Random, ids: list[int]) -> int:
    """Return a skewed foreign key: the hot key about a third of the time, and occasionally an orphaned key."""
    return rng.choices([ids[0], ORPHAN_ID, rng.choice(ids)], [10, 1, 19])[0]


def _random_date(rng: Random, max_days_ago: int, min_days_ago: int = 1) -> date:
    return TODAY - timedelta(rng.randint(min_days_ago, max_days_ago))


def _generate_catalog_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    author_ids = _make_ids(40)
    category_ids = _make_ids(5)
    book_ids = _make_ids(30)
    edition_ids = _make_ids(40)
    copy_ids = _make_ids(60)
    isbns = [
        None,
        None,
        "",
        "n/a",
        "978-1",
        "9781",
        "9" * 21,
        *(f"800{n}" for n in range(30)),
    ]
    return {
        "authors": [
            (
                id,
                choice(NAMES),
                None,
                None,
                None,
                None,
                choice([None, "w" * 256]),
                choice([None, "g"]),
            )
            for id in author_ids
        ],
        "categories": [
            (id, choice(["Verse", "Maps", "Sea", "sea"]), None) for id in category_ids
        ],
        "books": [
            (
                id,
                choice([None, "Él", " él ", "Tides", "t" * 256]),
                choice(isbns),
                choice([None, "es", "en"]),
            )
            for id in book_ids
        ],
        "books_authors": [
            (_random_foreign_key(rng, book_ids), _random_foreign_key(rng, author_ids))
            for _ in range(70)
        ],
        "books_categories": [
            (_random_foreign_key(rng, book_ids), _random_foreign_key(rng, category_ids))
            for _ in range(50)
        ],
        "editions": [
            (
                id,
                _random_foreign_key(rng, book_ids),
                choice([None, "Press"]),
                choice([2001, 2001, 32767, 32768, -32769]),
                choice([None, 0, 300]),
            )
            + ("es", Decimal(choice(["12.50", "0.00", "999999.99", "-1000000.00"])))
            for id in edition_ids
        ],
        "copies": [
            (id, _random_foreign_key(rng, edition_ids), f"C-{rng.randrange(400)}")
            + (
                choice(["available", "available", "loaned", "damaged", "Loaned", ""]),
                choice([None, _random_date(rng, 900)]),
                None,
            )
            for id in copy_ids
        ],
    }


def _generate_lending_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    copy_ids = _make_ids(60)
    user_ids = _make_ids(40)
    loan_ids = _make_ids(600)
    penalty_ids = _make_ids(120)
    birth_dates = [
        None,
        date(2008, 9, 1),
        date(2008, 9, 2),
        date(1986, 9, 1),
        date(1961, 9, 2),
        date(1960, 2, 29),
        date(2030, 1, 1),
    ]
    phones = [
        None,
        None,
        "",
        "123",
        "3" * 10,
        "\U0001f4de" * 10,
        "3" * 11,
        "3" * 18,
        "3" * 19,
    ]
    emails = [
        None,
        None,
        "",
        "A@example.org",
        *(f"{letter}@example.org" for letter in "abcdefghijklmnopqrst"),
    ]

    def make_loan(id: int) -> tuple:
        loan_date = choice(
            [
                _random_date(rng, 800),
                _random_date(rng, 120, -3),
                TODAY - timedelta(730),
                TODAY - timedelta(40),
            ]
        )
        due_date = loan_date + timedelta(choice([14, 14, 14, 0, -5]))
        return_date = choice(
            [
                None,
                due_date,
                *(loan_date + timedelta(days) for days in (-2, 0, 1, 9, 15, 16, 70)),
            ]
        )
        return (
            id,
            _random_foreign_key(rng, copy_ids),
            _random_foreign_key(rng, user_ids),
            choice([None, 1, 2, 2, 2, 2**33]),
            loan_date,
            due_date,
            return_date,
        )

    def make_penalty(id: int) -> tuple:
        issue_date = TODAY - timedelta(
            choice([-4, 13, 14, 40, 90, 91, 365, 366, 1790, 4000])
        )
        base_amount = Decimal(
            choice(["5.00", "5.00", "1.90", "0.00", "-5.10", "0.01", "950000.00"])
        )
        reason = choice(
            ["late return", "late return", "Late return", "late return ", "lost copy"]
        )
        is_paid = rng.random() < 0.4
        return (
            id,
            _random_foreign_key(rng, loan_ids),
            reason,
            issue_date,
            base_amount,
            choice([None, base_amount]),
            is_paid,
            choice([None, _random_date(rng, 60)]),
        )

    def make_payment_request() -> tuple:
        # The first timestamp falls in New York's daylight saving time gap, so it does not exist there.
        hour_start = choice(
            [
                datetime(2026, 3, 8, 2),
                datetime(2026, 8, 1, 23),
                datetime(2026, 8, 2, 0),
                datetime(2026, 8, 31, 23),
            ]
        )
        received_at = hour_start + timedelta(microseconds=choice([0, 1, 3_599_999_999]))
        return (
            rng.randrange(150),
            choice([None, *[_random_foreign_key(rng, penalty_ids)] * 9]),
            _random_date(rng, 92),
            received_at,
        )

    requests = [make_payment_request() for _ in range(200)]
    return {
        "users": [
            (
                id,
                choice(NAMES),
                _random_date(rng, 1500),
                choice(["active", "active", "inactive", "ACTIVE"]),
            )
            + (choice(birth_dates), choice(emails), choice(phones))
            for id in user_ids
        ],
        "loans": [make_loan(id) for id in loan_ids],
        "penalties": [make_penalty(id) for id in penalty_ids],
        "payment_requests": [
            *requests,
            *requests[:20],
            *((*original[:3], make_payment_request()[3]) for original in requests[:60]),
        ],
    }


def _generate_review_files(rng: Random) -> list[tuple]:
    choice = rng.choice

    def drop_random_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.93}

    def make_review() -> object:
        tags = [
            choice(["épico", " Épico ", "corto", "", None, "[x]", 7])
            for _ in range(rng.randint(0, 3))
        ]
        fields = {
            "review_id": choice(
                [None, 12, "hot", *(f"R{rng.randrange(700)}" for _ in range(9))]
            ),
            "reviewer_name": choice(NAMES),
            "rating": choice(
                [1, 2, 3, 4, 5, 5, "4", 4.5, 0.5, -2.5, 0, 10, "none", None]
            ),
            "Rating": 1,
            "comment": choice(
                [None, "", 'Dijo "sí"\nyó', "dull and slow", "a joy", "{braces}", "!!!"]
            ),
            "submitted_at": choice(
                ["2026-01-05", "2026-05-31", "2026-06-01", "2026-02-30", "ayer", None]
            ),
            "verified_loan": choice([True, False, "true", "false", "maybe", None]),
            "tags": choice([tags, tags, tags, None, "corto", {"a": "b"}]),
        }
        return choice([None, 3, *[drop_random_fields(fields)] * 30])

    def make_entry() -> object:
        fields = {
            "book_id": choice(
                [None, "6", 8.5, "six", *[_random_foreign_key(rng, _make_ids(30))] * 12]
            ),
            "isbn": choice([None, 9781, "978-1", "n/a", "8003"]),
            "title": choice([None, "ÉL", "Tides ", "Other"]),
            "export_batch_id": choice([None, "", "a/b", *["lote-2026-04"] * 9]),
            "generated_at": choice(
                ["2026-03-08T02:30:00", "2026-04-01T09:00:00.000123", "soon"]
            ),
            "reviews": choice(
                [
                    None,
                    [],
                    {"review_id": "R1"},
                    *[[make_review() for _ in range(rng.randint(1, 14))]] * 9,
                ]
            ),
            "locale": {"language": "es"},
        }
        return choice([None, "text", [1], {}, *[drop_random_fields(fields)] * 30])

    valid_contents = [
        json.dumps(
            [make_entry() for _ in range(5)],
            indent=choice([None, 2]),
            ensure_ascii=choice([True, False]),
        )
        for _ in range(24)
    ]
    malformed_contents = [
        "",
        "  ",
        valid_contents[0][:-1],
        valid_contents[0] + " done",
        valid_contents[0] + valid_contents[1],
        "{}",
        "<html>",
        "[1],0] x",
    ]
    modified_times = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 5, 1),
        datetime(2026, 5, 1, 0, 0, 1),
        datetime(2026, 7, 9),
    ]
    return [
        *(
            (f"export {n}%20#[{n % 3}].json", choice(modified_times), content)
            for n, content in enumerate([*valid_contents, valid_contents[0], " []\n"])
        ),
        *(
            (
                f"broken-{n}.json",
                choice([datetime(2026, 1, 2), modified_times[-1]]),
                content,
            )
            for n, content in enumerate(malformed_contents)
        ),
    ]


def write_edge_case_library(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    tables = {
        **_generate_catalog_tables(rng),
        **_generate_lending_tables(rng),
        "review_files": _generate_review_files(rng),
    }
    librarians = [
        (1, "Ben", TODAY, "active", "ben@example.org", None),
        (3, None, None, "gone", None, "porter"),
    ]
    return write_tables(folder, {**tables, "librarians": librarians})
