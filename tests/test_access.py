"""The contact details in these tests are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carrel.errors import JobError
from carrel.functions.masks import (
    ANALYST_ROLE,
    ENGINEER_ROLE,
    INTERN_ROLE,
    LOADER_ROLE,
    MANAGER_ROLE,
)
from carrel.jobs import access
from carrel.model import TABLES
from carrel.sources.tables import ParquetFolder, create_small_df
from tests.support import DataFrameSource, get_physical_plan, collect_sorted_tuples

CONTACTS = [
    (1, "ada@example.org", "+57 3105550123"),
    (2, "", "123"),
    (3, None, None),
    (4, None, ""),
]
MASKED_EMAIL = "*** email protegido ***"


@pytest.fixture
def source(spark) -> DataFrameSource:
    contacts_df = create_small_df(
        spark, CONTACTS, "id bigint, email string, phone string"
    ).coalesce(1)
    return DataFrameSource(dict.fromkeys(TABLES, contacts_df))


def test_contacts_are_unmasked_for_engineer_and_partially_masked_for_analyst(source):
    assert (
        collect_sorted_tuples(access.RoleView(source, ENGINEER_ROLE).read("users"))
        == CONTACTS
    )
    assert collect_sorted_tuples(
        access.RoleView(source, ANALYST_ROLE).read("users")
    ) == [
        (1, MASKED_EMAIL, "+57 31-****"),
        (2, MASKED_EMAIL, "123-****"),
        (3, MASKED_EMAIL, None),
        (4, MASKED_EMAIL, "-****"),
    ]


@pytest.mark.parametrize(
    "role",
    [
        MANAGER_ROLE,
        INTERN_ROLE,
        LOADER_ROLE,
        "ADMIN",
        ENGINEER_ROLE.lower(),
        f"{ANALYST_ROLE} ",
        "",
    ],
)
def test_contacts_are_fully_masked_for_other_roles(source, role):
    masked_df = access.apply_masks(source["users"], "USERS", role)
    assert set(collect_sorted_tuples(masked_df, "email", "phone")) == {
        (MASKED_EMAIL, "***-***-****")
    }


@pytest.mark.parametrize(
    ("role", "refused"),
    [
        (ENGINEER_ROLE, set()),
        (LOADER_ROLE, set()),
        (
            ANALYST_ROLE,
            {"penalties", "librarians", "books_authors", "books_categories"},
        ),
        (MANAGER_ROLE, set(TABLES) - {"users"}),
        (INTERN_ROLE, set(TABLES) - {"users"}),
        ("STRANGER", set(TABLES)),
    ],
)
def test_denies_access_to_tables_without_grant(source, role, refused):
    view = access.RoleView(source, role)
    assert {table for table in TABLES if not view.has(table)} == refused
    for table in refused:
        with pytest.raises(access.AccessDeniedError):
            view.read(table)


def test_fully_masked_columns_are_pruned_from_scan(spark, small):
    plan = get_physical_plan(
        access.RoleView(ParquetFolder(spark, small), MANAGER_ROLE)
        .read("users")
        .select("id", "email", "phone")
    )
    assert "ReadSchema: struct<id:bigint>" in plan


def _dump_role_data(warehouse, role: str) -> str:
    files = Path(warehouse.layer(role).folder.removeprefix("file:")).rglob("*.parquet")
    return repr([pq.read_table(file).to_pylist() for file in files])


def _get_rewritten_grants(
    before: access.Publication, after: access.Publication
) -> set[tuple[str, str]]:
    return {
        grant
        for grant in after
        if grant not in before or after[grant].location != before[grant].location
    }


def test_rejects_role_name_that_conflicts_with_layer(warehouse):
    with pytest.raises(JobError, match="RAW cannot be a role"):
        access.publish(warehouse, grants={"RAW": ["users"]})


def test_republishing_loan_extract_overwrites_all_month_partitions(
    spark, warehouse, small
):
    folder = ParquetFolder(spark, small)
    extract_table = warehouse.layer(ANALYST_ROLE).table(access.LOAN_EXTRACT)
    tables = DataFrameSource(
        {
            name: folder.read(name)
            for name in ("loans", "users", "copies", "editions", "books")
        }
    )
    access.publish_loan_extract(access.RoleView(tables, ANALYST_ROLE), extract_table)
    tables["loans"] = tables["loans"].filter("loan_date >= '2026-08-01'")
    assert (
        access.publish_loan_extract(
            access.RoleView(tables, ANALYST_ROLE), extract_table
        )
        == extract_table.read().count()
        > 0
    )
    assert {Path(file).parent.name for file in extract_table.read().inputFiles()} == {
        "loan_month=2026-08-01"
    }
