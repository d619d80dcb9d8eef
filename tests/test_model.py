"""Check schemas and constraints against an independent copy, since checks derived from the model would share its errors."""

from __future__ import annotations

from carrel.model import RUN_DATE, TABLES, Field

# (n): max length, [a..b]: range, !: required, U: unique, ->: foreign key, =: default, {...}: allowed values.
AMOUNT_RANGE = "[-999999.99..999999.99]"
EXPECTED_SCHEMAS = {
    "authors": """id bigint!; name string(150)!; place_of_birth string(150); nationality string(100); birth_date date;
        death_date date; website string(255); goodreads_url string(255)""",
    "categories": "id bigint!; name string(100)! U; description string(255)",
    "books": "id bigint!; title string(255)!; isbn string(20) U; original_language string(50)",
    "books_authors": "book_id bigint! -> books; author_id bigint! -> authors",
    "books_categories": "book_id bigint! -> books; category_id bigint! -> categories",
    "editions": f"""id bigint!; book_id bigint! -> books; publisher string(150)!; release_year int[-32768..32767]!;
        page_count int; language string(50)!; replacement_cost decimal(12,2){AMOUNT_RANGE}!""",
    "copies": """id bigint!; edition_id bigint! -> editions; inventory_code string(30)! U;
        status string(20)! = available {available loaned damaged}; acquired_at date!; physical_location string(50)""",
    "users": """id bigint!; name string(150)!; registered_at date! = today;
        status string(20)! = active {active inactive}; birth_date date; email string(150) U; phone string(18)""",
    "librarians": """id bigint!; name string(150)!; hired_at date! = today;
        status string(20)! = active {active inactive}; email string(150) U; role string(50)""",
    "loans": """id bigint!; copy_id bigint! -> copies; user_id bigint! -> users; librarian_id bigint! -> librarians;
        loan_date date! = today; due_date date!; returned_at date""",
    "penalties": f"""id bigint!; loan_id bigint! -> loans; reason string(150)!; issued_at date! = today;
        base_fee decimal(8,2){AMOUNT_RANGE}!; total_fee decimal(8,2){AMOUNT_RANGE}; paid boolean! = False; paid_at date""",
}


def _format_field(field: Field) -> str:
    parts = [
        f"{field.name} {field.type}",
        field.max_length and f"({field.max_length})",
        field.bounds and "[{}..{}]".format(*field.bounds),
        field.required and "!",
        field.unique and " U",
        field.parent and f" -> {field.parent}",
        field.default is not None
        and f" = {'today' if field.default is RUN_DATE else field.default}",
        field.allowed and f" {{{' '.join(field.allowed)}}}",
    ]
    return "".join(filter(None, parts))


def test_schemas_and_column_constraints():
    actual = [
        (name, "; ".join(map(_format_field, spec.fields)))
        for name, spec in TABLES.items()
    ]
    assert actual == [
        (name, " ".join(columns.split())) for name, columns in EXPECTED_SCHEMAS.items()
    ]


def test_primary_keys_and_row_level_constraints():
    assert {name: spec.key for name, spec in TABLES.items() if spec.key != ("id",)} == {
        "books_authors": ("book_id", "author_id"),
        "books_categories": ("book_id", "category_id"),
    }
    assert {
        name: list(spec.row_rules.values())
        for name, spec in TABLES.items()
        if spec.row_rules
    } == {
        "loans": ["due_date >= loan_date"],
        "penalties": ["NOT paid OR (paid_at IS NOT NULL AND total_fee IS NOT NULL)"],
    }
