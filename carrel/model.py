"""The lending database: its tables, their types and the rules declared on them.

Parquet enforces none of these rules. They are data here, so that the readers, the quality checks
and the insert job all work from one declaration.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

RUN_DATE = object()
"""As a default: the date on which the inserting job runs."""

MAX_AMOUNT = Decimal("999999.99")
AMOUNT_BOUNDS = (-MAX_AMOUNT, MAX_AMOUNT)
SMALLINT_BOUNDS = (-32768, 32767)

COPY_STATUSES = ("available", "loaned", "damaged")
PERSON_STATUSES = ("active", "inactive")


@dataclass(frozen=True)
class Field:
    """A column. ``type`` is how it travels, and may be wider than ``bounds`` and ``max_length`` allow."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    bounds: tuple[int | Decimal, int | Decimal] | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table. ``row_rules`` maps a rule's name to a SQL condition that no row may make false."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    row_rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)


ID_FIELD = Field("id", "bigint", required=True)


def _string_field(name: str, max_length: int, **rules) -> Field:
    return Field(name, "string", max_length=max_length, **rules)


def _foreign_key(name: str, parent: str) -> Field:
    return Field(name, "bigint", required=True, parent=parent)


def _status_field(allowed: tuple[str, ...]) -> Field:
    return _string_field(
        "status", 20, required=True, allowed=allowed, default=allowed[0]
    )


def _run_date_field(name: str) -> Field:
    return Field(name, "date", required=True, default=RUN_DATE)


AUTHORS = TableSpec(
    "authors",
    (
        ID_FIELD,
        _string_field("name", 150, required=True),
        _string_field("place_of_birth", 150),
        _string_field("nationality", 100),
        Field("birth_date", "date"),
        Field("death_date", "date"),
        _string_field("website", 255),
        _string_field("goodreads_url", 255),
    ),
)
CATEGORIES = TableSpec(
    "categories",
    (
        ID_FIELD,
        _string_field("name", 100, required=True, unique=True),
        _string_field("description", 255),
    ),
)
BOOKS = TableSpec(
    "books",
    (
        ID_FIELD,
        _string_field("title", 255, required=True),
        _string_field("isbn", 20, unique=True),
        _string_field("original_language", 50),
    ),
)
BOOKS_AUTHORS = TableSpec(
    "books_authors",
    (_foreign_key("book_id", "books"), _foreign_key("author_id", "authors")),
    key=("book_id", "author_id"),
)
BOOKS_CATEGORIES = TableSpec(
    "books_categories",
    (_foreign_key("book_id", "books"), _foreign_key("category_id", "categories")),
    key=("book_id", "category_id"),
)
EDITIONS = TableSpec(
    "editions",
    (
        ID_FIELD,
        _foreign_key("book_id", "books"),
        _string_field("publisher", 150, required=True),
        Field("release_year", "int", required=True, bounds=SMALLINT_BOUNDS),
        Field("page_count", "int"),
        _string_field("language", 50, required=True),
        Field("replacement_cost", "decimal(12,2)", required=True, bounds=AMOUNT_BOUNDS),
    ),
)
COPIES = TableSpec(
    "copies",
    (
        ID_FIELD,
        _foreign_key("edition_id", "editions"),
        _string_field("inventory_code", 30, required=True, unique=True),
        _status_field(COPY_STATUSES),
        Field("acquired_at", "date", required=True),
        _string_field("physical_location", 50),
    ),
)
USERS = TableSpec(
    "users",
    (
        ID_FIELD,
        _string_field("name", 150, required=True),
        _run_date_field("registered_at"),
        _status_field(PERSON_STATUSES),
        Field("birth_date", "date"),
        _string_field("email", 150, unique=True),
        _string_field("phone", 18),
    ),
)
LIBRARIANS = TableSpec(
    "librarians",
    (
        ID_FIELD,
        _string_field("name", 150, required=True),
        _run_date_field("hired_at"),
        _status_field(PERSON_STATUSES),
        _string_field("email", 150, unique=True),
        _string_field("role", 50),
    ),
)
LOANS = TableSpec(
    "loans",
    (
        ID_FIELD,
        _foreign_key("copy_id", "copies"),
        _foreign_key("user_id", "users"),
        _foreign_key("librarian_id", "librarians"),
        _run_date_field("loan_date"),
        Field("due_date", "date", required=True),
        Field("returned_at", "date"),
    ),
    row_rules={"due_not_before_loan": "due_date >= loan_date"},
)
PENALTIES = TableSpec(
    "penalties",
    (
        ID_FIELD,
        _foreign_key("loan_id", "loans"),
        _string_field("reason", 150, required=True),
        _run_date_field("issued_at"),
        Field("base_fee", "decimal(8,2)", required=True, bounds=AMOUNT_BOUNDS),
        Field("total_fee", "decimal(8,2)", bounds=AMOUNT_BOUNDS),
        Field("paid", "boolean", required=True, default=False),
        Field("paid_at", "date"),
    ),
    row_rules={
        "paid_is_complete": "NOT paid OR (paid_at IS NOT NULL AND total_fee IS NOT NULL)"
    },
)

TABLES = {
    spec.name: spec
    for spec in (
        AUTHORS,
        CATEGORIES,
        BOOKS,
        BOOKS_AUTHORS,
        BOOKS_CATEGORIES,
        EDITIONS,
        COPIES,
        USERS,
        LIBRARIANS,
        LOANS,
        PENALTIES,
    )
}
"""The relational tables in load order: parents before their children."""

OPTIONAL_TABLES = frozenset({"librarians"})
"""Staff data is often withheld from a copy of the database, so jobs work without it."""

PAYMENT_REQUESTS = TableSpec(
    "payment_requests",
    (
        Field("request_id", "bigint", required=True),
        Field("penalty_id", "bigint"),
        Field("payment_date", "date", required=True),
        Field("received_at", "timestamp_ntz", required=True),
    ),
    key=("request_id",),
)
REVIEW_FILES = TableSpec(
    "review_files",
    (
        Field("file_name", "string", required=True),
        Field("modified_at", "timestamp_ntz", required=True),
        Field("content", "string", required=True),
    ),
    key=("file_name",),
)

FEEDS = {spec.name: spec for spec in (PAYMENT_REQUESTS, REVIEW_FILES)}
"""What arrives from outside the lending database."""

SPECS = TABLES | FEEDS
