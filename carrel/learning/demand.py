"""Forecast daily loans per category."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from carrel.functions.literals import sql_literal
from carrel.operators.joins import join_dimension
from carrel.runtime.scratch import materialize

DAYS_PER_WEEK = 7
LEVEL_WINDOW_DAYS = 4 * DAYS_PER_WEEK
SEASONAL_LAG_DAYS = 52 * DAYS_PER_WEEK
PRIOR_LOANS = 200
"""Pseudo-count that shrinks the seasonal factor towards 1, so that sparse history has little effect."""


def _forecast_total(history: Mapping[int, int], days: int) -> list[float]:
    """Forecast total loans across categories for day offsets 0, 1, ..., from the counts at offsets -1, -2, ...

    The level is estimated from the last four weeks, the day-of-week pattern from the full history, and the
    seasonal factor from the same weeks in all prior years.
    """

    def weekly_average(start: int, length: int) -> float:
        return (
            sum(history.get(day, 0) for day in range(start, start + length))
            * DAYS_PER_WEEK
            / length
        )

    total = sum(history.values()) or 1
    # Use a prior year for seasonality only if it has loans in the first week of its level window.
    seasonal_lags = [
        lag
        for lag in range(SEASONAL_LAG_DAYS, -min(history, default=0), SEASONAL_LAG_DAYS)
        if weekly_average(-lag - LEVEL_WINDOW_DAYS, DAYS_PER_WEEK)
    ]
    lagged_level = sum(
        weekly_average(-lag - LEVEL_WINDOW_DAYS, LEVEL_WINDOW_DAYS)
        for lag in seasonal_lags
    )
    forecast = []
    for day in range(days):
        weekday_share = (
            sum(
                loans
                for past_day, loans in history.items()
                if (day - past_day) % DAYS_PER_WEEK == 0
            )
            / total
        )
        lagged_demand = sum(
            weekly_average(day - lag - DAYS_PER_WEEK, 2 * DAYS_PER_WEEK)
            for lag in seasonal_lags
        )
        seasonal_factor = (lagged_demand + PRIOR_LOANS) / (lagged_level + PRIOR_LOANS)
        forecast.append(
            weekly_average(-LEVEL_WINDOW_DAYS, LEVEL_WINDOW_DAYS)
            * weekday_share
            * seasonal_factor
        )
    return forecast


def forecast_demand(
    loans: DataFrame,
    enriched_copies: DataFrame,
    category_links: DataFrame,
    categories: DataFrame,
    first_day: date,
    days: int = 28,
) -> DataFrame:
    """Return ``forecast_loans`` and ``actual_loans`` per category and day, fitted only on loans before ``first_day``.

    Daily counts per category are noisy, so the total is forecast first and then allocated by each category's
    share of all historical loans. Only one total per calendar day is collected to the driver.
    """
    copy_categories = join_dimension(
        enriched_copies.select("copy_id", "book_id"), category_links, "book_id"
    )
    is_before_end = col("loan_date") < first_day + timedelta(days)
    daily_counts = materialize(
        join_dimension(
            loans.filter(is_before_end).select("id", "copy_id", "loan_date"),
            copy_categories,
            "copy_id",
        )
        .groupBy("category_id", datediff("loan_date", lit(first_day)).alias("offset"))
        .agg(expr("count(*) AS loans")),
        "daily-demand",
    )
    history_df = daily_counts.filter("offset < 0")
    history = dict(history_df.groupBy("offset").sum("loans").collect())
    shares = history_df.groupBy("category_id").agg(
        (F.sum("loans") / (sum(history.values()) or 1)).alias("share")
    )
    totals_sql = ", ".join(f"{total}D" for total in _forecast_total(history, days))
    return (
        categories.selectExpr("id AS category_id")
        .join(shares, "category_id", "left")
        .selectExpr("*", f"posexplode(array({totals_sql})) AS (offset, total)")
        .join(daily_counts, ["category_id", "offset"], "left")
        .selectExpr(
            "category_id",
            f"date_add({sql_literal(first_day)}, offset) AS day",
            "coalesce(loans, 0) AS actual_loans",
            "total * coalesce(share, 0) AS forecast_loans",
        )
    )
