"""Tests for load and maintenance jobs. All names, email addresses and phone numbers are fictitious."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from carrel.jobs import loading, upkeep
from carrel.jobs.loading import ConstraintError, LoadCounts
from carrel.model import BOOKS_AUTHORS, TABLES, USERS
from carrel.plans import quality
from carrel.plans.people import fill_missing_phones
from carrel.queries.upkeep import backfill_phones
from carrel.sources.tables import create_small_df
from tests.support import (
    DataFrameSource,
    assert_within_binomial_bounds,
    read_records,
    stop_after,
    make_table_df,
    collect_sorted_tuples,
)

TODAY = date(2026, 9, 1)
USER = {"name": "Ada", "registered_at": TODAY, "status": "active"}
LOAN = {
    "copy_id": 1,
    "user_id": 1,
    "librarian_id": 1,
    "loan_date": TODAY,
    "due_date": TODAY,
}


@pytest.fixture
def source(spark) -> DataFrameSource:
    edition = {"book_id": 1, "publisher": "", "release_year": 32768, "language": "es"}
    rows_by_table = {
        "books": [{"id": 1, "title": "Tides"}],
        "authors": [{"id": 1, "name": "Ada"}],
        "books_authors": [{"book_id": 1, "author_id": 1}] * 2,
        "editions": [{**edition, "id": 1, "replacement_cost": Decimal("-1000000.00")}],
        "copies": [
            {
                "id": 1,
                "edition_id": 1,
                "inventory_code": "C",
                "status": "loaned",
                "acquired_at": TODAY,
            }
        ],
        "users": [
            {**USER, "id": 1, "phone": "\U0001f4de" * 18},
            {**USER, "id": 2},
            {**USER, "id": 3, "email": "a@example.org", "phone": "9" * 19},
            {**USER, "id": None, "email": "a@example.org", "status": "Active"},
        ],
        "librarians": [{"id": 1, "name": "Ben", "hired_at": TODAY, "status": "active"}],
        "loans": [
            {**LOAN, "id": 1},
            {**LOAN, "id": 2, "librarian_id": 9},
            {**LOAN, "id": 2, "due_date": None},
        ],
        "penalties": [
            {
                "id": 1,
                "loan_id": 1,
                "reason": "",
                "issued_at": TODAY,
                "base_fee": Decimal(5),
                "paid": True,
            }
        ],
    }
    return DataFrameSource(
        {
            name: make_table_df(spark, name, rows_by_table.get(name, []))
            for name in TABLES
        }
    )


def test_quarantined_rows_list_all_violations(warehouse, source):
    counts = loading.validated_load(source, warehouse.lending, warehouse.quarantine)
    violations_by_table = {
        name: sorted(
            sorted(row.violations) for row in warehouse.quarantine.read(name).collect()
        )
        for name in TABLES
    }
    assert {
        name: violations
        for name, violations in violations_by_table.items()
        if violations
    } == {
        "books_authors": [["primary_key"], ["primary_key"]],
        "editions": [["range:release_year", "range:replacement_cost"]],
        "users": [
            ["allowed:status", "required:id", "unique:email"],
            ["length:phone", "unique:email"],
        ],
        "loans": [
            ["foreign_key:librarian_id", "primary_key"],
            ["primary_key", "required:due_date"],
        ],
        "penalties": [["rule:paid_is_complete"]],
    }
    assert counts["users"] == LoadCounts(2, 2) and counts["copies"] == LoadCounts(1, 0)
    assert collect_sorted_tuples(
        warehouse.lending.read("users")
    ) == collect_sorted_tuples(source["users"].filter("id < 3"))
    assert warehouse.quarantine.read("users").filter("id = 3").first().phone == "9" * 19


def test_strict_load_fails_before_writing(warehouse, source):
    with pytest.raises(ConstraintError, match="rule:paid_is_complete in 1 rows"):
        loading.validated_load(
            source, warehouse.lending, warehouse.quarantine, strict=True
        )
    assert warehouse.lending.table_names() == warehouse.quarantine.table_names() == []


def test_detects_duplicate_and_null_primary_keys(source):
    assert collect_sorted_tuples(quality.find_primary_key_violations(source)) == [
        ("books_authors", "1:1", 2),
        ("loans", "2", 2),
        ("users", "null", 1),
    ]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, warehouse):
    table = warehouse.lending.table("users")
    table.replace(make_table_df(spark, "users", [{**USER, "id": 2**40}]))
    schema = table.read().schema
    new_users = create_small_df(
        spark,
        [(None, "Cy", 2), ("inactive", "Di", 1)],
        "status string, name string, turn int",
    )
    assert len(loading.insert(table, USERS, new_users, ["turn"], TODAY)) == 2
    loading.insert(
        table,
        USERS,
        create_small_df(spark, [("Ed",)], "NAME string"),
        ["NAME"],
        date(2026, 9, 2),
    )
    assert table.read().schema == schema
    assert collect_sorted_tuples(table.read(), "id", "name", "status", "registered_at")[
        1:
    ] == [
        (2**40 + 1, "Di", "inactive", TODAY),
        (2**40 + 2, "Cy", None, TODAY),
        (2**40 + 3, "Ed", "active", date(2026, 9, 2)),
    ]


def test_insert_rejects_explicit_ids_and_unknown_columns(spark, warehouse):
    table = warehouse.lending.table("users")
    with pytest.raises(ValueError, match="always generated"):
        loading.insert(table, USERS, spark.range(1), ["id"], TODAY)
    with pytest.raises(ValueError, match="no column nickname"):
        loading.with_defaults(spark.sql("SELECT 'A' AS nickname"), USERS, TODAY)


def test_link_tables_have_no_identity_column(spark, warehouse):
    table = warehouse.lending.table("books_authors")
    assert not loading.insert(
        table,
        BOOKS_AUTHORS,
        spark.sql("SELECT 2 AS author_id, 1 AS book_id"),
        [],
        TODAY,
    )
    assert collect_sorted_tuples(table.read()) == [(1, 2)]


def test_length_limits_are_enforced_and_can_be_widened(spark, warehouse):
    table = warehouse.lending.table("users")
    rejects = warehouse.quarantine.table("users")
    users = create_small_df(
        spark,
        [(1, None), (2, "5" * 10), (3, "5" * 14), (4, "5" * 19)],
        "id bigint, phone string",
    )
    table.replace(users.limit(0))
    loading.set_length_limit(table, "phone", 10, "Local number")
    assert loading.load_with_length_limits(users, table, rejects) == LoadCounts(2, 2)

    loading.set_length_limit(table, "PHONE", 18, "With country code")
    assert loading.retry_rejects(table, rejects) == LoadCounts(1, 1)
    assert loading.retry_rejects(table, rejects) == LoadCounts(0, 1)
    with pytest.raises(ConstraintError, match="over 12 characters"):
        loading.set_length_limit(table, "phone", 12, "Too short")
    assert table.length_limits() == {"phone": 18}
    assert table.read().schema["phone"].metadata["comment"] == "With country code"
    assert collect_sorted_tuples(table.read()) + collect_sorted_tuples(
        rejects.read()
    ) == collect_sorted_tuples(users)


def test_backfill_fails_until_phone_length_limit_is_widened(spark, warehouse):
    table = warehouse.lending.table("users")
    table.replace(create_small_df(spark, [(1, None)], "id bigint, phone string"))
    loading.set_length_limit(table, "phone", 10, "Local number")
    with pytest.raises(Exception, match="too long for users.phone"):
        upkeep.backfill_phones(table, seed=1)
    assert collect_sorted_tuples(table.read()) == [(1, None)]

    loading.set_length_limit(table, "phone", 18, "With country code")
    upkeep.backfill_phones(table, seed=1)
    assert len(table.read().first().phone) == 14


@pytest.mark.parametrize("dataset", ["medium", "odd"])
def test_backfill_fills_only_null_phones(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    users_by_id, filled_phones = {
        user["id"]: user for user in read_records(folder, "users")
    }, []
    for row in backfill_phones(spark, folder).collect():
        user = users_by_id.pop(row.id)
        assert (row.email, row.kept_phone, row.was_filled) == (
            user["email"],
            user["phone"],
            user["phone"] is None,
        )
        assert row.phone_length == len(row.phone)
        filled_phones += [row.phone] * row.was_filled
    assert not users_by_id
    assert all(
        len(phone) == 14 and phone.startswith("+57 ") and phone[4:].isdigit()
        for phone in filled_phones
    )
    prefixes = [phone[4:7] for phone in filled_phones]
    assert set(prefixes) <= {"300", "310", "315", "321"}
    for prefix in ("300", "310", "315", "321"):
        assert_within_binomial_bounds(prefixes.count(prefix), len(filled_phones), 0.25)
    assert_within_binomial_bounds(
        sum(phone[7] == "0" for phone in filled_phones), len(filled_phones), 0.1
    )


def test_backfilled_phones_are_deterministic_for_a_given_seed(spark, warehouse):
    users = spark.range(200).selectExpr(
        "id AS ID", "string(NULL) AS PHONE", "id % 7 AS OTHER"
    )
    table = warehouse.lending.table("users")
    table.replace(users.repartition(3, "OTHER"))
    upkeep.backfill_phones(table, seed=1)
    upkeep.backfill_phones(table, seed=2)
    assert table.read().columns == users.columns
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(fill_missing_phones(users, 1))
        != collect_sorted_tuples(fill_missing_phones(users, 2))
    )


def test_sync_copy_status_is_idempotent(spark, warehouse):
    table = warehouse.lending.table("copies")
    statuses = {1: "available", 2: "loaned", 3: "damaged", 4: "available"}
    table.replace(
        make_table_df(
            spark,
            "copies",
            [{"id": id, "status": status} for id, status in statuses.items()],
        )
    )
    loans = make_table_df(
        spark, "loans", [{"copy_id": copy_id} for copy_id in (1, 1, 3, 9)]
    )
    assert [upkeep.sync_copy_status(table, loans) for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(table.read(), "id", "status") == [
        (1, "loaned"),
        (2, "available"),
        (3, "damaged"),
        (4, "available"),
    ]


def test_append_validates_against_existing_rows_and_is_idempotent(spark, warehouse):
    lending = warehouse.lending
    quarantine = warehouse.quarantine
    lending.table("users").replace(
        make_table_df(spark, "users", [{**USER, "id": 1, "email": "a@example.org"}])
    )
    users = [
        {**USER, "id": id, "email": f"{name}@example.org"}
        for id, name in ((1, "a"), (2, "b"), (3, "a"))
    ]
    loans = [{**LOAN, "id": id, "user_id": id} for id in (1, 2, 3)]
    batch = {
        "loans": make_table_df(spark, "loans", loans),
        "users": make_table_df(spark, "users", users),
    }

    with pytest.raises(
        ConstraintError, match="loans breaks foreign_key:user_id in 1 rows"
    ):
        batch_with_valid_users = {**batch, "users": batch["users"].filter("id = 2")}
        loading.validated_append(
            batch_with_valid_users, lending, quarantine, "may", strict=True
        )
    assert lending.read("users").count() == 1
    with stop_after(warehouse, "unappended_loans"):
        loading.validated_append(batch, lending, quarantine, "may")
    loading.validated_append(batch, lending, quarantine, "may")

    assert (
        collect_sorted_tuples(lending.read("users"), "id")
        == collect_sorted_tuples(lending.read("loans"), "id")
        == [(1,), (2,)]
    )
    rejected = collect_sorted_tuples(
        loading.get_quarantine_table(quarantine, "users").read(), "id", "violations"
    )
    assert rejected == [(1, ["primary_key", "unique:email"]), (3, ["unique:email"])]


def test_non_file_source_is_read_once(spark, warehouse, source):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source["loans"] = source["loans"].mapInArrow(count_rows, source["loans"].schema)
    loading.validated_load(source, warehouse.lending, warehouse.quarantine)
    assert rows_read.value == 3
