from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from carrel.errors import ReconciliationError
from carrel.jobs import fees
from carrel.jobs.run_log import RUN_LOG_TABLE
from carrel.model import PAYMENT_REQUESTS
from carrel.sources.tables import create_small_df
from tests.support import stop_after, make_table_df, collect_sorted_tuples

TODAY = date(2026, 9, 1)
DUE_DATE = date(2026, 8, 1)


@pytest.fixture
def layer(spark, warehouse):
    """Lending layer where penalty 10 is paid; 20 and 30 are unpaid and have accrued one week of interest as of TODAY."""
    defaults = {
        "issued_at": TODAY - timedelta(14),
        "base_fee": Decimal("5.00"),
        "paid": False,
    }
    penalties = [
        {
            **defaults,
            "id": 10,
            "loan_id": 1,
            "reason": "late return",
            "paid": True,
            "total_fee": Decimal("5.00"),
        },
        {**defaults, "id": 20, "loan_id": 2, "reason": "Late return"},
        {**defaults, "id": 30, "loan_id": 4, "reason": "lost copy"},
    ]
    warehouse.lending.table("penalties").replace(
        make_table_df(spark, "penalties", penalties)
    )
    return warehouse.lending


@pytest.fixture
def loans(spark):
    """Loans 1 to 3 were returned late, 4 was returned on its due date, and 5 is still open."""
    return_dates = {
        1: TODAY,
        2: TODAY,
        3: DUE_DATE + timedelta(1),
        4: DUE_DATE,
        5: None,
    }
    return make_table_df(
        spark,
        "loans",
        [
            {"id": id, "due_date": DUE_DATE, "returned_at": returned_at}
            for id, returned_at in return_dates.items()
        ],
    )


def _make_payment_requests(spark, *penalty_ids):
    rows = [
        (request_id, id, TODAY, datetime(2026, 9, 1))
        for request_id, id in enumerate(penalty_ids, start=1)
    ]
    return create_small_df(spark, rows, PAYMENT_REQUESTS.schema)


def test_issue_penalties_continues_id_sequence_and_is_idempotent(layer, loans):
    before = collect_sorted_tuples(layer.read("penalties"))
    assert fees.issue_penalties(layer, loans, TODAY) == range(31, 33)
    assert not fees.issue_penalties(layer, loans, TODAY + timedelta(1))
    issued = [
        (id, loan_id, "late return", TODAY, Decimal("5.00"), None, False, None)
        for id, loan_id in ((31, 2), (32, 3))
    ]
    assert collect_sorted_tuples(layer.read("penalties")) == before + issued


def test_issue_penalties_starts_ids_at_one_in_new_table(warehouse, loans):
    assert fees.issue_penalties(warehouse.lending, loans, TODAY) == range(1, 4)


def test_pay_penalty(layer):
    assert (
        fees.pay_penalty(layer, 20, TODAY).message
        == "Penalty 20 paid: base 5.00 -> total 5.25"
    )
    with pytest.raises(fees.SettlementError, match="^Penalty 20 is already paid$"):
        fees.pay_penalty(layer, 20, TODAY)
    with pytest.raises(fees.SettlementError, match="^Penalty 99 does not exist$"):
        fees.pay_penalty(layer, 99, TODAY)
    assert collect_sorted_tuples(
        layer.read("penalties").filter("id > 10"), "id", "paid", "total_fee", "paid_at"
    ) == [
        (20, True, Decimal("5.25"), TODAY),
        (30, False, None, None),
    ]


def test_strict_settlement_applies_no_payments_if_any_request_is_rejected(spark, layer):
    before = collect_sorted_tuples(layer.read("penalties"))
    with pytest.raises(fees.SettlementError, match="Request 2 is refused: not_found"):
        fees.settle(layer, _make_payment_requests(spark, 20, None), strict=True)
    assert collect_sorted_tuples(layer.read("penalties")) == before


def test_interrupted_settlement_is_recovered_on_next_run(spark, warehouse, layer):
    before = collect_sorted_tuples(layer.read("penalties"))
    with stop_after(warehouse, fees.OUTCOMES_TABLE):
        fees.settle(layer, _make_payment_requests(spark, 20))
    assert collect_sorted_tuples(layer.read("penalties")) == before

    outcomes = fees.settle(layer, _make_payment_requests(spark, 20, 30))
    assert collect_sorted_tuples(outcomes, "penalty_id", "outcome") == [
        (20, "already_paid"),
        (30, "paid"),
    ]
    assert layer.read("penalties").filter("NOT paid").isEmpty()


def test_month_end_close_resumes_after_failure_without_rerunning_completed_stages(
    spark, warehouse, layer, loans
):
    requests = _make_payment_requests(spark, 20, 20, 10)
    with stop_after(warehouse, "penalties"):
        fees.MonthEndClose(warehouse, TODAY).run(loans, requests)
    for last_stage in ("issue", None, None):
        fees.MonthEndClose(warehouse, TODAY).run(loans, requests, stop_after=last_stage)

    assert collect_sorted_tuples(
        fees.MonthEndClose(warehouse, TODAY).summary(),
        "state",
        "penalties",
        "charged_total",
    ) == [
        ("issued_now", 2, 0),
        ("paid_before", 1, Decimal("5.00")),
        ("settled_now", 1, Decimal("5.25")),
        ("still_unpaid", 1, 0),
    ]
    assert collect_sorted_tuples(layer.read(fees.OUTCOMES_TABLE), "outcome") == [
        ("already_paid",),
        ("already_paid",),
        ("paid",),
    ]
    assert collect_sorted_tuples(
        warehouse.operations.read(RUN_LOG_TABLE), "name", "state"
    ) == [
        ("issue", "SUCCEEDED"),
        ("reconcile", "SUCCEEDED"),
        ("settle", "FAILED"),
        ("settle", "SUCCEEDED"),
    ]


def test_month_end_close_detects_missing_penalties(spark, warehouse, layer, loans):
    close_job = fees.MonthEndClose(warehouse, TODAY)
    close_job.run(loans, _make_payment_requests(spark), stop_after="issue")
    layer.table("penalties").replace(layer.read("penalties").filter("id <> 20"))
    with pytest.raises(ReconciliationError, match="began with 3 penalties"):
        close_job.run(loans, _make_payment_requests(spark))
