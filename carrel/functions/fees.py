"""Late-fee calculation: a one-week grace period, then 5% compound interest per full week, exact to the cent.

Spark's ``pow`` uses doubles and causes rounding errors (1.90 after one week would be 1.99, not 2.00), so the
growth factor is looked up in a constant array of decimals instead. Arguments are column names or SQL
expressions, which lets the DataFrame API and the SQL function share one definition.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from carrel.model import MAX_AMOUNT

# The library's late-fee policy.
GRACE_DAYS = 7
WEEKLY_GROWTH = Fraction("1.05")

FACTOR_SCALE = 20
SQL_FUNCTION = "penalty_fee"


def _compute_growth_factors() -> list[Decimal]:
    """Compute the growth factor for each week, from week 0 until even a one-cent fee overflows the fee column."""
    exact_factors = [Fraction(1)]
    while exact_factors[-1] / 100 <= Fraction(MAX_AMOUNT) + 1:
        exact_factors.append(exact_factors[-1] * WEEKLY_GROWTH)
    return [
        Decimal(f"{ceil(factor * 10**FACTOR_SCALE)}e-{FACTOR_SCALE}")
        for factor in exact_factors
    ]


GROWTH_FACTORS = _compute_growth_factors()
_MAX_WEEK = len(GROWTH_FACTORS) - 1
# A single string literal that Spark constant-folds into an array is much faster to analyse than hundreds of literals.
_FACTOR_ARRAY_SQL = f"CAST(split('{','.join(map(str, GROWTH_FACTORS))}', ',') AS ARRAY<DECIMAL(29, {FACTOR_SCALE})>)"


def _overdue_weeks_sql(issued_at: str, payment_date: str) -> str:
    overdue_days = f"(datediff({payment_date}, {issued_at}) - {GRACE_DAYS})"
    return f"CAST(IF({overdue_days} < 0, 0, {overdue_days} DIV 7) AS INT)"


def _fee_sql(base_fee: str, issued_at: str, payment_date: str) -> str:
    weeks = _overdue_weeks_sql(issued_at, payment_date)
    factor = f"{_FACTOR_ARRAY_SQL}[IF({weeks} > {_MAX_WEEK}, {_MAX_WEEK}, {weeks})]"
    return f"try_cast(round(try_cast({base_fee} AS DECIMAL(8, 2)) * {factor}, 2) AS DECIMAL(8, 2))"


def overdue_weeks(issued_at: str, payment_date: str) -> Column:
    """Return the number of full weeks that accrue interest. The first ends 14 days after ``issued_at``."""
    return expr(_overdue_weeks_sql(issued_at, payment_date))


def penalty_fee(base_fee: str, issued_at: str, payment_date: str) -> Column:
    """Return the fee due on ``payment_date``, rounded half away from zero.

    The result is null if any argument is null or if the fee overflows the ``decimal(8,2)`` fee column.
    """
    return expr(_fee_sql(base_fee, issued_at, payment_date))


def register_penalty_fee(spark: SparkSession) -> None:
    """Register ``penalty_fee(base_fee, issued_at, payment_date)`` as a temporary SQL function in this session."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION}"
        "(base_fee DECIMAL(8, 2), issued_at DATE, payment_date DATE) RETURNS DECIMAL(8, 2) "
        "COMMENT 'What a penalty costs on the payment date; null if that does not fit the fee column' "
        f"RETURN {_fee_sql('base_fee', 'issued_at', 'payment_date')}"
    )
