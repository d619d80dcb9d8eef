"""Table maintenance jobs. Existing data stays readable until its replacement is fully written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carrel.operators.changes import update_from
from carrel.plans.circulation import copy_status_corrections
from carrel.plans.people import fill_missing_phones
from carrel.runtime.scratch import materialize_and_measure
from carrel.sources.warehouse import Table


def backfill_phones(users: Table, seed: int) -> None:
    """Backfill null phone numbers with synthetic values."""
    users_df = users.read()
    if not users_df.filter("phone IS NULL").isEmpty():
        users.replace(fill_missing_phones(users_df, seed))


def sync_copy_status(copies: Table, loans: DataFrame) -> int:
    """Sync the 'available' and 'loaned' statuses with open loans, and return the number of copies updated."""
    copies_df = copies.read()
    corrections, count = materialize_and_measure(
        copy_status_corrections(copies_df, loans), "corrections", expr("count(*)")
    )
    if count:
        copies.replace(update_from(copies_df, corrections, ["id"]))
    return count
