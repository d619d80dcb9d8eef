"""Queries that issue, settle and report on penalties."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carrel.jobs import fees
from carrel.plans import penalties
from carrel.queries.inputs import (
    TODAY,
    read,
    read_source_table,
    create_scratch_warehouse,
)
from carrel.queries.shared_sql import priced_sql

_UNPAID_TODAY = priced_sql(
    f"SELECT *, DATE '{TODAY}' AS payment_date FROM penalties WHERE NOT paid"
)


def issue_penalties(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Insert the missing late-return penalties into a scratch penalties table and return the new rows."""
    layer = create_scratch_warehouse(spark, data_dir, "penalties").lending
    new_ids = fees.issue_penalties(
        layer, read_source_table(spark, data_dir, "loans"), today
    )
    return layer.read("penalties").filter(f"id >= {new_ids.start}")


ISSUE_PENALTIES_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM penalties) + row_number() OVER (ORDER BY l.id) AS id, l.id AS loan_id,
    'late return' AS reason, DATE '{TODAY}' AS issued_at, 5::DECIMAL(8, 2) AS base_fee,
    NULL::DECIMAL(8, 2) AS total_fee, false AS paid, NULL::DATE AS paid_at
FROM loans l
WHERE returned_at > due_date AND l.id NOT IN (SELECT p.loan_id FROM penalties p WHERE p.reason = 'late return')
"""


def settle_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all payment requests to a scratch penalties table and return the full table."""
    layer = create_scratch_warehouse(spark, data_dir, "penalties").lending
    fees.settle(layer, read_source_table(spark, data_dir, "payment_requests"))
    return layer.read("penalties")


_FIRST_PAYMENTS = priced_sql(
    """SELECT id, issued_at, base_fee, min(payment_date) AS payment_date
       FROM penalties JOIN payment_requests ON penalty_id = id WHERE NOT paid GROUP BY ALL"""
)
SETTLE_PENALTIES_SQL = f"""
SELECT p.id, loan_id, reason, p.issued_at, p.base_fee, coalesce(fee, total_fee) AS total_fee,
    paid OR fee IS NOT NULL AS paid, coalesce(payment_date, paid_at) AS paid_at
FROM penalties p LEFT JOIN {_FIRST_PAYMENTS} s ON s.id = p.id AND fee IS NOT NULL
"""


def settlement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each payment request would settle its penalty, or why it would be rejected."""
    return penalties.settlement_outcomes(
        *read(spark, data_dir, "penalties", "payment_requests")
    )


_PRICED_REQUESTS = priced_sql(
    """SELECT DISTINCT request_id, penalty_id, payment_date, issued_at, base_fee, paid
       FROM payment_requests LEFT JOIN penalties ON penalty_id = id"""
)
SETTLEMENT_OUTCOMES_SQL = f"""
SELECT request_id, penalty_id, payment_date, outcome, CASE WHEN outcome = 'paid' THEN fee END AS total_fee,
    'Penalty ' || penalty_id || CASE outcome WHEN 'not_found' THEN ' does not exist'
        WHEN 'already_paid' THEN ' is already paid'
        WHEN 'paid' THEN ' paid: base ' || base_fee || ' -> total ' || fee END AS message
FROM (
    SELECT *, CASE WHEN paid IS NULL THEN 'not_found' WHEN paid OR count(fee) OVER earlier > 0 THEN 'already_paid'
        WHEN fee IS NULL THEN 'overflow' ELSE 'paid' END AS outcome
    FROM {_PRICED_REQUESTS}
    WINDOW earlier AS (
        PARTITION BY penalty_id ORDER BY payment_date, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
"""


def month_end_fee_close(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the month-end close, stopping after settlement and resuming, and return penalty totals by state."""
    loans, payment_requests = read(spark, data_dir, "loans", "payment_requests")
    close_job = fees.MonthEndClose(
        create_scratch_warehouse(spark, data_dir, "penalties"), today
    )
    close_job.run(loans, payment_requests, stop_after="settle")
    close_job.run(loans, payment_requests)
    return close_job.summary()


MONTH_END_FEE_CLOSE_SQL = f"""
SELECT state, count(*) AS penalties, sum(base_fee)::DECIMAL(18, 2) AS base_total,
    coalesce(sum(total_fee) FILTER (paid), 0)::DECIMAL(18, 2) AS charged_total
FROM (
    SELECT s.*, CASE WHEN p.paid THEN 'paid_before' WHEN s.paid THEN 'settled_now' ELSE 'still_unpaid' END AS state
    FROM ({SETTLE_PENALTIES_SQL}) s JOIN penalties p USING (id)
    UNION ALL SELECT *, 'issued_now' FROM ({ISSUE_PENALTIES_SQL})
)
GROUP BY state
"""


def penalty_fee_quotes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the fee for each unpaid penalty as of today and four weeks from today."""
    return penalties.fee_quotes(
        read_source_table(spark, data_dir, "penalties"),
        [today, today + timedelta(weeks=4)],
    )


PENALTY_FEE_QUOTES_SQL = (
    "SELECT id AS penalty_id, payment_date, weeks AS overdue_weeks, fee FROM "
    + priced_sql(
        f"SELECT *, unnest([DATE '{TODAY}', DATE '{TODAY}' + 28]) AS payment_date FROM penalties WHERE NOT paid"
    )
)


def paid_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid penalties whose charged fee does not match the late-fee rule."""
    return penalties.find_mischarged_penalties(
        read_source_table(spark, data_dir, "penalties")
    )


PAID_FEE_AUDIT_SQL = f"""
SELECT id AS penalty_id, total_fee, fee AS expected_fee, (total_fee - fee)::DECIMAL(9, 2) AS difference
FROM {priced_sql("SELECT *, paid_at AS payment_date FROM penalties WHERE paid AND paid_at IS NOT NULL")}
WHERE total_fee IS NULL OR fee IS NULL OR total_fee <> fee
"""


def unjustified_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-return penalties whose loan is unknown, still open, returned on time or already penalized."""
    return penalties.find_unjustified_penalties(
        *read(spark, data_dir, "penalties", "loans")
    )


UNJUSTIFIED_PENALTIES_SQL = """
SELECT p.id AS penalty_id, loan_id,
    CASE WHEN l.id IS NULL THEN 'unknown_loan' WHEN returned_at IS NULL THEN 'not_returned'
         WHEN returned_at <= due_date THEN 'returned_on_time'
         WHEN row_number() OVER (PARTITION BY loan_id ORDER BY p.id) > 1 THEN 'charged_twice' END AS problem,
    base_fee, paid
FROM penalties p LEFT JOIN loans l ON l.id = loan_id WHERE reason = 'late return' QUALIFY problem IS NOT NULL
"""


def penalty_aging(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Aggregate unpaid penalties by reason and age band, with the principal and amount due."""
    return penalties.aging_report(
        read_source_table(spark, data_dir, "penalties"), today
    )


PENALTY_AGING_SQL = f"""
SELECT reason,
    CASE WHEN payment_date - issued_at > 365 THEN 'over_365' WHEN payment_date - issued_at > 90 THEN '91_365'
         WHEN payment_date - issued_at > 13 THEN '14_90' ELSE 'no_interest' END AS age_band,
    count(*) AS penalties, sum(base_fee)::DECIMAL(18, 2) AS base_total, count(*) - count(fee) AS overflowed,
    coalesce(sum(fee), 0)::DECIMAL(18, 2) AS due_total
FROM {_UNPAID_TODAY} GROUP BY ALL
"""


def monthly_fee_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fees issued and collected, interest earned and the running balance of outstanding principal."""
    return penalties.monthly_ledger(read_source_table(spark, data_dir, "penalties"))


MONTHLY_FEE_LEDGER_SQL = """
WITH dated AS (
    SELECT *, date_trunc('month', issued_at)::DATE AS issued_in,
        CASE WHEN paid AND total_fee IS NOT NULL THEN date_trunc('month', paid_at)::DATE END AS paid_in
    FROM penalties
),
months AS (SELECT issued_in AS month FROM dated UNION SELECT paid_in FROM dated WHERE paid_in IS NOT NULL)
SELECT month, count(*) FILTER (issued_in = month) AS issued,
    coalesce(sum(base_fee) FILTER (issued_in = month), 0)::DECIMAL(18, 2) AS issued_base,
    count(*) FILTER (paid_in = month) AS collected,
    coalesce(sum(total_fee) FILTER (paid_in = month), 0)::DECIMAL(18, 2) AS collected_total,
    coalesce(sum(total_fee - base_fee) FILTER (paid_in = month), 0)::DECIMAL(18, 2) AS interest,
    (coalesce(sum(base_fee) FILTER (issued_in <= month), 0)
        - coalesce(sum(base_fee) FILTER (paid_in <= month), 0))::DECIMAL(18, 2) AS open_base
FROM months JOIN dated ON least(issued_in, paid_in) <= month GROUP BY month
"""


def user_account_statement(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return one statement row per user with total, open and overdue loan counts and the amount owed."""
    return penalties.account_statements(
        *read(spark, data_dir, "users", "loans", "penalties"), today
    )


USER_ACCOUNT_STATEMENT_SQL = f"""
SELECT u.id AS user_id, count(DISTINCT l.id) AS loans,
    count(DISTINCT l.id) FILTER (returned_at IS NULL) AS open_loans,
    count(DISTINCT l.id) FILTER (returned_at IS NULL AND due_date < DATE '{TODAY}') AS overdue_loans,
    count(DISTINCT l.id) FILTER (returned_at > due_date) AS late_returns,
    count(p.id) AS unpaid_penalties, coalesce(sum(fee), 0)::DECIMAL(18, 2) AS amount_owed,
    count(p.id) - count(fee) AS overflowed
FROM users u LEFT JOIN loans l ON l.user_id = u.id LEFT JOIN {_UNPAID_TODAY} p ON p.loan_id = l.id
GROUP BY u.id
"""
