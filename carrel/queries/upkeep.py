"""Maintenance queries that assign sequential IDs and repair manually maintained columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrel.jobs import upkeep
from carrel.operators.numbering import with_global_row_number
from carrel.plans import people
from carrel.plans.circulation import with_open_loan_count
from carrel.queries.inputs import (
    SEED,
    read,
    read_source_table,
    create_scratch_warehouse,
)


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan a new gapless sequential ID, ordered by loan date."""
    loans = read_source_table(spark, data_dir, "loans").select("id", "loan_date")
    return with_global_row_number(loans, ["loan_date", "id"], "new_id")


ASSIGN_IDENTITY_SQL = "SELECT id, loan_date, row_number() OVER (ORDER BY loan_date, id) AS new_id FROM loans"


def allocate_phone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive numbers from the phone series to users with a null phone."""
    return people.allocate_phone_series(read_source_table(spark, data_dir, "users"))


ALLOCATE_PHONE_SERIES_SQL = """
SELECT *, '+57 ' || ['300', '310', '315', '321'][(position_id - 1) % 4 + 1]
    || printf('%07d', (position_id - 1) // 4 % 10000000) AS new_phone
FROM (SELECT id, row_number() OVER (ORDER BY id) AS position_id FROM users WHERE phone IS NULL)
"""


def backfill_phones(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Backfill null phones in a stored users table, and report which were filled and which were unchanged."""
    table = create_scratch_warehouse(spark, data_dir, "users").lending.table("users")
    before_df = table.read().selectExpr("id", "phone IS NULL AS was_filled")
    upkeep.backfill_phones(table, seed)
    return before_df.join(table.read(), "id").selectExpr(
        "id",
        "email",
        "was_filled",
        "phone",
        "IF(was_filled, NULL, phone) AS kept_phone",
        "length(phone) AS phone_length",
    )


def sync_copy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a stored copies table with the open loans, and return each copy's old and new status."""
    copies, loans = read(spark, data_dir, "copies", "loans")
    table = create_scratch_warehouse(spark, data_dir, "copies").lending.table("copies")
    upkeep.sync_copy_status(table, loans)
    before_df = with_open_loan_count(
        copies.selectExpr("id", "status AS old_status"), loans
    )
    return before_df.join(table.read(), "id").select(
        "id", "inventory_code", "old_status", "open_loans", "status"
    )


SYNC_COPY_STATUS_SQL = """
SELECT c.id, inventory_code, c.status AS old_status, count(l.id) AS open_loans,
    CASE WHEN c.status = 'available' AND open_loans > 0 THEN 'loaned'
         WHEN c.status = 'loaned' AND open_loans = 0 THEN 'available' ELSE c.status END AS status
FROM copies c LEFT JOIN loans l ON l.copy_id = c.id AND l.returned_at IS NULL
GROUP BY c.id, inventory_code, c.status
"""
