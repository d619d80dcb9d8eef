"""Penalty issuance, payment settlement and reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lit, struct, when

from carrel.functions.fees import (
    SQL_FUNCTION,
    overdue_weeks,
    penalty_fee,
    register_penalty_fee,
)
from carrel.functions.literals import sql_literal
from carrel.operators.joins import join_dimension
from carrel.plans.circulation import IS_LATE, IS_OPEN
from carrel.runtime.scratch import materialize_if_large

# Reason and base fee of a late-return penalty.
LATE_RETURN = "late return"
LATE_RETURN_FEE = Decimal("5.00")

PAYMENT_DATE_ORDER = ("payment_date", "request_id")
ARRIVAL_ORDER = ("received_at", "payment_date", "request_id")

REQUEST_KEY = ("request_id", "penalty_id", "payment_date")
"""Deduplication key for payment requests that are delivered more than once."""


def _sum_amount_sql(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(18, 2))"


def find_missing_late_penalties(
    loans: DataFrame, penalties: DataFrame | None
) -> DataFrame:
    """Return ``loan_id``, ``reason`` and ``base_fee`` for each late return with no late-return penalty yet."""
    late_loans = loans.filter(IS_LATE).selectExpr("id AS loan_id")
    if penalties is not None:
        penalized_loans = (
            penalties.filter(col("reason") == LATE_RETURN).select("loan_id").distinct()
        )
        late_loans = late_loans.join(penalized_loans, "loan_id", "left_anti")
    return late_loans.withColumns(
        {"reason": lit(LATE_RETURN), "base_fee": lit(LATE_RETURN_FEE)}
    )


def settlement_outcomes(
    penalties: DataFrame,
    requests: DataFrame,
    order_by: Sequence[str] = PAYMENT_DATE_ORDER,
) -> DataFrame:
    """Return the outcome of each distinct request, as if processed sequentially per penalty in ``order_by`` order.

    The first request whose fee fits the fee column is 'paid'. Earlier requests are 'overflow', later ones
    are 'already_paid', and requests for an unknown penalty are 'not_found'. The paying request is found with
    an aggregate instead of a window, so a terminal that keeps retrying one penalty does not skew a task.
    """
    deduplicated = requests.groupBy(*REQUEST_KEY).agg(
        F.min("received_at").alias("received_at")
    )
    fee_terms = penalties.selectExpr(
        "id AS penalty_id", "issued_at", "base_fee", "paid"
    )
    priced = join_dimension(
        deduplicated, fee_terms, "penalty_id", "left", keys_from=requests
    ).withColumns(
        {
            "fee": penalty_fee("base_fee", "issued_at", "payment_date"),
            "turn": struct(*order_by),
        }
    )
    priced = materialize_if_large(priced, "priced-requests")
    first_valid = (
        priced.filter("NOT paid AND fee IS NOT NULL")
        .groupBy("penalty_id")
        .agg(F.min("turn").alias("winner"))
    )
    outcome_sql = """
        CASE
            WHEN paid IS NULL THEN 'not_found'
            WHEN paid OR turn > winner THEN 'already_paid'
            WHEN turn = winner THEN 'paid'
            ELSE 'overflow'
        END"""
    message_sql = """
        'Penalty ' || penalty_id || CASE outcome
            WHEN 'not_found' THEN ' does not exist'
            WHEN 'already_paid' THEN ' is already paid'
            WHEN 'paid' THEN ' paid: base ' || base_fee || ' -> total ' || fee
        END"""
    return (
        join_dimension(priced, first_valid, "penalty_id", "left")
        .withColumn("outcome", expr(outcome_sql))
        .selectExpr(
            *REQUEST_KEY,
            "outcome",
            "IF(outcome = 'paid', fee, NULL) AS total_fee",
            f"{message_sql} AS message",
        )
    )


def build_payment_updates(outcomes: DataFrame) -> DataFrame:
    """Build updates to the penalties table from the 'paid' settlement outcomes."""
    return outcomes.filter("outcome = 'paid'").selectExpr(
        "penalty_id AS id", "total_fee", "TRUE AS paid", "payment_date AS paid_at"
    )


def _unpaid_with_fee(penalties: DataFrame, today: date) -> DataFrame:
    return penalties.filter("NOT paid").withColumn(
        "fee", penalty_fee("base_fee", "issued_at", sql_literal(today))
    )


def fee_quotes(penalties: DataFrame, payment_dates: Sequence[date]) -> DataFrame:
    """Compute the fee for each unpaid penalty on each payment date, using the registered SQL function."""
    register_penalty_fee(penalties.sparkSession)
    return (
        penalties.filter("NOT paid")
        .withColumn("payment_date", explode(lit(list(payment_dates))))
        .select(
            col("id").alias("penalty_id"),
            "payment_date",
            overdue_weeks("issued_at", "payment_date").alias("overdue_weeks"),
            expr(f"{SQL_FUNCTION}(base_fee, issued_at, payment_date) AS fee"),
        )
    )


def find_mischarged_penalties(penalties: DataFrame) -> DataFrame:
    """Return paid penalties whose total is null or differs from the expected fee on the payment date."""
    return (
        penalties.filter("paid AND paid_at IS NOT NULL")
        .withColumn("expected_fee", penalty_fee("base_fee", "issued_at", "paid_at"))
        .selectExpr(
            "id AS penalty_id",
            "total_fee",
            "expected_fee",
            "total_fee - expected_fee AS difference",
        )
        .filter("NOT (difference <=> 0)")
    )


def find_unjustified_penalties(penalties: DataFrame, loans: DataFrame) -> DataFrame:
    """Return late-return penalties that should not have been issued, with the first ``problem`` that applies."""
    late_penalties = penalties.filter(col("reason") == LATE_RETURN).select(
        "id", "loan_id", "base_fee", "paid"
    )
    suspect_loans = (
        late_penalties.groupBy("loan_id")
        .agg(expr("min(id) AS first_id"), expr("count(*) AS charges"))
        .join(
            loans.selectExpr(
                "id AS loan_id", f"{IS_OPEN} AS is_open", f"{IS_LATE} AS is_late"
            ),
            "loan_id",
            "left",
        )
        .filter("charges > 1 OR is_late IS NOT TRUE")
    )
    problem_sql = """
        CASE
            WHEN is_open IS NULL THEN 'unknown_loan'
            WHEN is_open THEN 'not_returned'
            WHEN NOT is_late THEN 'returned_on_time'
            WHEN id > first_id THEN 'charged_twice'
        END AS problem"""
    return (
        join_dimension(
            late_penalties,
            materialize_if_large(suspect_loans, "doubtful-loans"),
            "loan_id",
        )
        .selectExpr("id AS penalty_id", "loan_id", problem_sql, "base_fee", "paid")
        .filter("problem IS NOT NULL")
    )


def aging_report(penalties: DataFrame, today: date) -> DataFrame:
    """Aggregate unpaid penalties by reason and age band, with their principal and the amount due today."""
    age = datediff(lit(today), "issued_at")
    band = (
        when(age <= 13, "no_interest")
        .when(age <= 90, "14_90")
        .when(age <= 365, "91_365")
        .otherwise("over_365")
    )
    return (
        _unpaid_with_fee(penalties, today)
        .groupBy("reason", band.alias("age_band"))
        .agg(
            expr("count(*) AS penalties"),
            expr(f"{_sum_amount_sql('base_fee')} AS base_total"),
            expr("count_if(fee IS NULL) AS overflowed"),
            expr(f"{_sum_amount_sql('fee')} AS due_total"),
        )
    )


def monthly_ledger(penalties: DataFrame) -> DataFrame:
    """Return the fees issued and collected per month, with the principal outstanding at month end."""
    postings = penalties.selectExpr(
        "base_fee",
        "total_fee",
        "stack(2, issued_at, TRUE, IF(paid AND total_fee IS NOT NULL, paid_at, NULL), FALSE) AS (day, is_issue)",
    ).filter("day IS NOT NULL")
    monthly_totals = postings.groupBy(expr("trunc(day, 'month') AS month")).agg(
        expr("count_if(is_issue) AS issued"),
        expr(f"{_sum_amount_sql('IF(is_issue, base_fee, NULL)')} AS issued_base"),
        expr("count_if(NOT is_issue) AS collected"),
        expr(f"{_sum_amount_sql('IF(is_issue, NULL, total_fee)')} AS collected_total"),
        expr(
            f"{_sum_amount_sql('IF(is_issue, NULL, total_fee - base_fee)')} AS interest"
        ),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    open_base = F.sum(expr("issued_base - (collected_total - interest)")).over(
        Window.orderBy("month")
    )
    return monthly_totals.withColumn("open_base", open_base.cast("decimal(18,2)"))


def account_statements(
    users: DataFrame, loans: DataFrame, penalties: DataFrame, today: date
) -> DataFrame:
    """Return one row per user with total, open and overdue loan counts and the amount owed today."""
    owed_per_loan = (
        _unpaid_with_fee(penalties, today)
        .groupBy(col("loan_id").alias("id"))
        .agg(
            expr("count(*) AS unpaid"),
            expr("sum(fee) AS fees"),
            expr("count_if(fee IS NULL) AS overflowed"),
        )
    )
    accounts = (
        loans.join(owed_per_loan, "id", "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS loans"),
            expr(f"count_if({IS_OPEN}) AS open_loans"),
            expr(
                f"count_if({IS_OPEN} AND due_date < {sql_literal(today)}) AS overdue_loans"
            ),
            expr(f"count_if({IS_LATE}) AS late_returns"),
            expr("sum(unpaid) AS unpaid_penalties"),
            expr(f"{_sum_amount_sql('fees')} AS amount_owed"),
            expr("sum(overflowed) AS overflowed"),
        )
    )
    return users.selectExpr("id AS user_id").join(accounts, "user_id", "left").fillna(0)


def month_end_close_summary(
    penalties: DataFrame, outcomes: DataFrame, previous_max_id: int | None
) -> DataFrame:
    """Aggregate penalties after a month-end close by state: newly issued, newly settled, already paid or unpaid."""
    is_new = "TRUE" if previous_max_id is None else f"id > {previous_max_id}"
    state_sql = f"""
        CASE
            WHEN {is_new} THEN 'issued_now'
            WHEN settled THEN 'settled_now'
            WHEN paid THEN 'paid_before'
            ELSE 'still_unpaid'
        END AS state"""
    return (
        penalties.join(
            build_payment_updates(outcomes).selectExpr("id", "TRUE AS settled"),
            "id",
            "left",
        )
        .groupBy(expr(state_sql))
        .agg(
            expr("count(*) AS penalties"),
            expr(f"{_sum_amount_sql('base_fee')} AS base_total"),
            expr(f"{_sum_amount_sql('IF(paid, total_fee, NULL)')} AS charged_total"),
        )
    )
