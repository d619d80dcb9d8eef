"""Queries that train models on data before a cutoff date and make predictions for the period after it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carrel.learning import comments, demand, late_returns, recommendations
from carrel.plans.catalog import loans_with_book_id
from carrel.queries.inputs import (
    TODAY,
    read_all_reviews,
    read_category_links,
    read,
    read_source_table,
    read_enriched_copies,
)

CUTOFF = date(2026, 6, 1)


def late_return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, today: date = TODAY
) -> DataFrame:
    """Predict the probability that each loan made since the cutoff is not returned by its due date."""
    return late_returns.predict_late_return_risk(
        *read(spark, data_dir, "loans", "users", "copies", "editions"), cutoff, today
    )


def book_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five unread books to each user who borrowed before the cutoff."""
    loans = (
        read_source_table(spark, data_dir, "loans")
        .filter(col("loan_date") < cutoff)
        .select("id", "copy_id", "user_id")
    )
    return recommendations.recommend_books(
        loans_with_book_id(loans, read_enriched_copies(spark, data_dir))
    )


def rating_from_comment(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a rating from the comment text for recent reviews and those without a valid rating."""
    return comments.predict_ratings(read_all_reviews(spark, data_dir), cutoff)


def suggest_review_tags(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Suggest a tag from the comment text for recent reviews and untagged ones."""
    return comments.suggest_tags(read_all_reviews(spark, data_dir), cutoff)


def loan_demand_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backtest the forecast of daily loans per category against actuals for the last four weeks."""
    loans, categories = read(spark, data_dir, "loans", "categories")
    return demand.forecast_demand(
        loans,
        read_enriched_copies(spark, data_dir),
        read_category_links(spark, data_dir),
        categories,
        today - timedelta(28),
    )
