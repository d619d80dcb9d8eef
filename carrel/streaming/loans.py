"""Streaming validation of incoming loans against the loan rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carrel.plans.quality import with_loan_outcome
from carrel.sources.warehouse import Warehouse
from carrel.streaming.feeds import process_available_batches

ACCEPTED_LOANS = "accepted_loans"
REJECTED_LOANS = "refused_loans"


def validate_loan_stream(
    warehouse: Warehouse, loans_df: DataFrame, copies_df: DataFrame, users_df: DataFrame
) -> None:
    """Append valid loans to ``accepted_loans`` and rejected loans, with their outcome, to ``refused_loans``."""
    accepted_table = warehouse.lending.load_table(ACCEPTED_LOANS)
    rejected_table = warehouse.quarantine.load_table(REJECTED_LOANS)

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        staged_accepted, staged_rejected = accepted_table.stage_split(
            with_loan_outcome(batch_df, copies_df, users_df), "outcome <> 'accepted'"
        )
        rejected_table.publish(staged_rejected, load_id)
        accepted_table.publish(staged_accepted.only(*batch_df.columns), load_id)

    process_available_batches(loans_df, warehouse.lending, "loans", route_batch)
