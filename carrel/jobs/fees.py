"""Issue and settle penalties in a layer's ``penalties`` table, and run the month-end close."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from carrel.errors import JobError, ReconciliationError
from carrel.functions.times import utc_now
from carrel.jobs.loading import insert
from carrel.jobs.run_log import Run
from carrel.model import PAYMENT_REQUESTS, PENALTIES
from carrel.operators.changes import update_from
from carrel.plans.penalties import (
    PAYMENT_DATE_ORDER,
    month_end_close_summary,
    find_missing_late_penalties,
    build_payment_updates,
    settlement_outcomes,
)
from carrel.sources.tables import create_small_df
from carrel.sources.warehouse import Layer, Warehouse, new_load_id

OUTCOMES_TABLE = "settlement_outcomes"
OPENING_BALANCES_TABLE = "opening_balances"
CLOSING_BALANCES_TABLE = "closing_balances"

_PENDING_SETTLEMENT_PROPERTY = "carrel.pending_settlement"


class SettlementError(JobError):
    """Raised when a payment request is rejected in strict mode."""


def issue_penalties(layer: Layer, loans: DataFrame, today: date) -> range:
    """Insert a penalty for every late return that has none, and return the new ids. Idempotent."""
    penalties = layer.table(PENALTIES.name)
    missing_penalties = find_missing_late_penalties(
        loans, penalties.read() if penalties.exists() else None
    )
    return insert(penalties, PENALTIES, missing_penalties, ["loan_id"], today)


def settle(
    layer: Layer,
    requests: DataFrame,
    settlement_id: str | None = None,
    *,
    order: Sequence[str] = PAYMENT_DATE_ORDER,
    strict: bool = False,
) -> DataFrame:
    """Apply payment requests to penalties and return the outcome of each request.

    Outcomes, including rejections, are persisted before they are applied. If the job fails in between, the next
    settlement applies the pending outcomes first, and an existing ``settlement_id`` is not reprocessed. With
    ``strict``, a rejection raises ``SettlementError`` and nothing is paid. Only the id ranges referenced by the
    requests are read and rewritten.
    """
    settlement_id = settlement_id or new_load_id()
    penalties = layer.ranged_table(PENALTIES.name, "id")
    outcomes = layer.load_table(OUTCOMES_TABLE)

    def apply_outcomes(load_id: str) -> None:
        updates = build_payment_updates(outcomes.read_load(load_id))
        if not updates.isEmpty():
            penalties.update(
                updates,
                lambda existing: update_from(
                    existing, updates, ["id"], only="NOT paid"
                ),
            )
        penalties.set_property(_PENDING_SETTLEMENT_PROPERTY, "")

    pending_id = penalties.properties().get(_PENDING_SETTLEMENT_PROPERTY)
    if pending_id and outcomes.has_load(pending_id):
        apply_outcomes(pending_id)
    if not outcomes.has_load(settlement_id):
        candidate_penalties = penalties.read_around(
            requests.selectExpr("penalty_id AS id")
        )
        staged = outcomes.stage(
            settlement_outcomes(candidate_penalties, requests, order)
        )
        if strict:
            _raise_on_rejected_request(
                layer.spark.read.schema(staged.schema).parquet(staged.location)
            )
        penalties.set_property(_PENDING_SETTLEMENT_PROPERTY, settlement_id)
        outcomes.publish(staged, settlement_id)
        apply_outcomes(settlement_id)
    return outcomes.read_load(settlement_id)


def _raise_on_rejected_request(outcomes: DataFrame) -> None:
    if (
        rejected := outcomes.filter("outcome <> 'paid'")
        .orderBy(*PAYMENT_DATE_ORDER)
        .first()
    ):
        raise SettlementError(
            rejected.message
            or f"Request {rejected.request_id} is refused: {rejected.outcome}"
        )


def pay_penalty(
    layer: Layer, penalty_id: int, payment_date: date, request_id: int = 0
) -> Row:
    """Pay a single penalty and return the outcome. Raise ``SettlementError`` if the payment is rejected."""
    request = create_small_df(
        layer.spark,
        [(request_id, penalty_id, payment_date, utc_now())],
        PAYMENT_REQUESTS.schema,
    )
    return settle(layer, request, strict=True).first()


class MonthEndClose:
    """Settle the month's payment requests, issue missing penalties, and reconcile against the opening balances.

    A close is identified by its date. A rerun resumes after the last completed stage.
    """

    def __init__(self, warehouse: Warehouse, today: date):
        self.warehouse = warehouse
        self.layer = warehouse.lending
        self.today = today
        self.close_id = f"close-{today}"

    def run(
        self, loans: DataFrame, requests: DataFrame, stop_after: str | None = None
    ) -> None:
        """Run the 'settle', 'issue' and 'reconcile' stages, skipping any that already completed."""
        stages = {
            "settle": lambda: self._settle(requests),
            "issue": lambda: issue_penalties(self.layer, loans, self.today),
            "reconcile": self._reconcile,
        }
        Run(self.warehouse, self.close_id).resume(stages, stop_after)

    def summary(self) -> DataFrame:
        """Return penalty totals grouped by their state in this close, as of reconciliation."""
        return self.layer.load_table(CLOSING_BALANCES_TABLE).read_load(self.close_id)

    def _settle(self, requests: DataFrame) -> None:
        opening = self.layer.read(PENALTIES.name).selectExpr(
            "count(*) AS penalties",
            "coalesce(sum(base_fee), 0) AS base_total",
            "max(id) AS last_id",
        )
        self.layer.load_table(OPENING_BALANCES_TABLE).add_load(opening, self.close_id)
        settle(self.layer, requests, self.close_id)

    def _reconcile(self) -> None:
        opening = (
            self.layer.load_table(OPENING_BALANCES_TABLE)
            .read_load(self.close_id)
            .first()
        )
        outcomes = self.layer.load_table(OUTCOMES_TABLE).read_load(self.close_id)
        summary = month_end_close_summary(
            self.layer.read(PENALTIES.name), outcomes, opening.last_id
        )
        summary_rows = summary.collect()
        carried_over = [row for row in summary_rows if row.state != "issued_now"]
        actual_totals = sum(row.penalties for row in carried_over), sum(
            row.base_total for row in carried_over
        )
        if actual_totals != (opening.penalties, opening.base_total):
            raise ReconciliationError(
                f"The close began with {opening.penalties} penalties of {opening.base_total} in all, "
                f"but {actual_totals[0]} of {actual_totals[1]} are left"
            )
        closing = create_small_df(
            self.layer.spark, summary_rows, summary.schema.toDDL()
        )
        self.layer.load_table(CLOSING_BALANCES_TABLE).add_load(closing, self.close_id)
