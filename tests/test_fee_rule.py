from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

from carrel.functions.fees import GROWTH_FACTORS, penalty_fee, register_penalty_fee
from carrel.sources.tables import create_small_df

ISSUE_DATE = date(2020, 1, 1)
MAX_CENTS = 99_999_999

WORKED_EXAMPLES = [
    *[("5.00", days, "5.00") for days in (-3, 0, 7, 8, 13)],
    ("5.00", 14, "5.25"),
    ("5.00", 20, "5.25"),
    ("5.00", 21, "5.51"),
    ("5.00", 365, "60.20"),
    ("1.90", 14, "2.00"),
    ("5.10", 14, "5.36"),
    ("-5.10", 14, "-5.36"),
    ("5.00", 1757, "991504.69"),
    ("5.00", 1764, None),
    ("999999.99", 13, "999999.99"),
    ("0.00", 100_000, "0.00"),
    ("0.01", 100_000, None),
]


def _compute_fees(spark, cases):
    """Return the fee for each (base fee, issue date, payment date), asserting that the DataFrame API and SQL agree."""
    register_penalty_fee(spark)
    df = create_small_df(spark, cases, "base decimal(8,2), issued date, paid date")
    df_api_fees = [
        fee
        for (fee,) in df.select(
            penalty_fee("base", "issued", "paid").alias("fee")
        ).collect()
    ]
    assert df_api_fees == [
        fee for (fee,) in df.selectExpr("penalty_fee(base, issued, paid)").collect()
    ]
    return df_api_fees


def test_fees_match_worked_examples(spark):
    cases = [
        (Decimal(base), ISSUE_DATE, ISSUE_DATE + timedelta(days))
        for base, days, _ in WORKED_EXAMPLES
    ]
    assert _compute_fees(spark, cases) == [
        fee and Decimal(fee) for *_, fee in WORKED_EXAMPLES
    ]


def test_any_null_argument_returns_null(spark):
    zero = Decimal("0.00")
    assert (
        _compute_fees(
            spark,
            [
                (None, ISSUE_DATE, ISSUE_DATE),
                (zero, None, ISSUE_DATE),
                (zero, ISSUE_DATE, None),
            ],
        )
        == [None] * 3
    )


def test_fees_match_exact_arithmetic(spark):
    rng, cases, expected = Random(5), [], []
    for _ in range(3000):
        cents = rng.randrange(10 ** rng.randint(1, 8))
        days = rng.randrange(rng.choice([60, 2800]))
        exact_cents = floor(
            cents * Fraction(21, 20) ** max(0, (days - 7) // 7) + Fraction(1, 2)
        )
        cases.append(
            (Decimal(cents).scaleb(-2), ISSUE_DATE, ISSUE_DATE + timedelta(days))
        )
        expected.append(
            Decimal(exact_cents).scaleb(-2) if exact_cents <= MAX_CENTS else None
        )
    assert _compute_fees(spark, cases) == expected


def _floor_sum(count: int, divisor: int, slope: int, offset: int) -> int:
    """Return the sum of (slope * i + offset) // divisor for i in range(count), using Euclidean reduction."""
    total = 0
    while count:
        total += slope // divisor * count * (count - 1) // 2 + offset // divisor * count
        slope, offset = slope % divisor, offset % divisor
        (count, offset), divisor, slope = (
            divmod(slope * count + offset, divisor),
            slope,
            divisor,
        )
    return total


def test_growth_factors_give_exact_fees_for_every_base_and_week():
    """A stored factor is never below the exact one, so equal totals over all base fees imply that every fee matches."""
    assert _floor_sum(50, 7, 23, 4) == sum((23 * i + 4) // 7 for i in range(50))

    def sum_fees(factor: Fraction, num_bases: int) -> int:
        return _floor_sum(
            num_bases, 2 * factor.denominator, 2 * factor.numerator, factor.denominator
        )

    for week, stored_factor in enumerate(map(Fraction, GROWTH_FACTORS)):
        exact_factor = Fraction(21, 20) ** week
        num_bases_in_range = floor(MAX_CENTS / exact_factor) + 2
        assert stored_factor >= exact_factor
        assert sum_fees(stored_factor, num_bases_in_range) == sum_fees(
            exact_factor, num_bases_in_range
        )
    assert GROWTH_FACTORS[-1] > MAX_CENTS + 1
