"""Phone number backfills and user reports for business roles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr

from carrel.functions.draws import SeededRandom
from carrel.functions.phones import random_phone, phone_from_index
from carrel.functions.times import age_in_years
from carrel.operators.changes import replace_columns
from carrel.operators.joins import join_dimension
from carrel.operators.numbering import with_global_row_number
from carrel.plans.catalog import enrich_copies
from carrel.plans.circulation import IS_OPEN, LOAN_MONTH
from carrel.sources.tables import Source


def fill_missing_phones(users: DataFrame, seed: int) -> DataFrame:
    """Fill null phones with synthetic numbers derived deterministically from the seed and user id."""
    return replace_columns(
        users, {"phone": coalesce("phone", random_phone(SeededRandom(seed, "id")))}
    )


def allocate_phone_series(users: DataFrame) -> DataFrame:
    """Assign consecutive phone numbers to users without a phone, in id order.

    Each phone number is computed from the row number, which avoids generating and joining the series.
    """
    numbered = with_global_row_number(
        users.filter("phone IS NULL").select("id"), ["id"], "position_id"
    )
    return numbered.withColumn("new_phone", phone_from_index(col("position_id") - 1))


def contact_list(users: DataFrame) -> DataFrame:
    """Return all users with their ``position`` in name order, with nulls last and ties broken by id."""
    contacts = users.select("id", "name", "email", "phone")
    numbered = with_global_row_number(
        contacts, [asc_nulls_last("name"), "id"], "position"
    )
    return numbered.select("id", "position", "name", "email", "phone")


def registration_report(users: DataFrame, today: date) -> DataFrame:
    """Count users by registration year, status and age band, with a running total across years."""
    age_band_sql = """
        CASE
            WHEN age IS NULL THEN 'unknown'
            WHEN age < 18 THEN 'under_18'
            WHEN age < 40 THEN '18_39'
            WHEN age < 65 THEN '40_64'
            ELSE '65_plus'
        END AS age_band"""
    counts = (
        users.withColumn("age", age_in_years("birth_date", today))
        .groupBy(
            expr("year(registered_at) AS registration_year"),
            "status",
            expr(age_band_sql),
        )
        .agg(expr("count(*) AS users"))
    )
    cumulative_window = Window.partitionBy("status", "age_band").orderBy(
        "registration_year"
    )
    return counts.withColumn("users_to_date", F.sum("users").over(cumulative_window))


def loan_extract(source: Source) -> DataFrame:
    """Return all loans, left-joined to user contact details and to their copy, edition and book."""
    loans = source.read("loans").selectExpr(
        "id AS loan_id",
        "copy_id",
        "user_id",
        f"{LOAN_MONTH} AS loan_month",
        f"IF({IS_OPEN}, NULL, greatest(datediff(returned_at, due_date), 0)) AS days_late",
    )
    contacts = source.read("users").selectExpr(
        "id AS user_id", "email AS user_email", "phone AS user_phone"
    )
    copies = enrich_copies(
        source.read("copies"), source.read("editions"), source.read("books"), "left"
    )
    return join_dimension(
        join_dimension(loans, contacts, "user_id", "left"),
        copies,
        "copy_id",
        "left",
        keys_from=loans,
    ).select(
        "loan_id",
        "loan_month",
        "days_late",
        "user_id",
        "user_email",
        "user_phone",
        "inventory_code",
        "publisher",
        "book_id",
        "title",
    )
