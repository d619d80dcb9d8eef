"""Test approximate counts against exact counts, and evaluate models on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pandas as pd
import pytest
from pyspark.sql.functions import col, greatest, when

from carrel.learning import late_returns
from carrel.learning.demand import forecast_demand
from carrel.queries import predictions
from carrel.queries.circulation import approx_active_borrowers
from carrel.queries.inputs import TODAY, read_category_links, read, read_enriched_copies
from carrel.queries.predictions import CUTOFF
from carrel.queries.reviews import approx_distinct_reviews
from tests import plain_reviews
from tests.support import read_records, collect_sorted_tuples

FORECAST_START = date(2026, 8, 4)


@pytest.fixture(params=["medium", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_active_borrowers(spark, folder):
    borrowers_by_day = defaultdict(list)
    for loan in read_records(folder, "loans"):
        borrowers_by_day[loan["loan_date"]].append(loan["user_id"])
    rows = approx_active_borrowers(spark, folder).collect()
    assert sorted(row.day for row in rows) == sorted(borrowers_by_day)
    for row in rows:
        borrowers_30d = {
            user
            for days_ago in range(30)
            for user in borrowers_by_day.get(row.day - timedelta(days_ago), [])
        }
        assert row.loans == len(borrowers_by_day[row.day])
        assert _is_close(
            row.borrowers, len(set(borrowers_by_day[row.day]))
        ) and _is_close(row.borrowers_30d, len(borrowers_30d))


def test_approx_distinct_reviews(spark, folder):
    groups = defaultdict(list)
    for review in plain_reviews.reviews(folder):
        groups["batch", review["export_batch_id"]].append(review)
        groups["total", None].append(review)
    for row in approx_distinct_reviews(spark, folder).collect():
        group = groups.pop((row.level, row.export_batch_id))
        assert row.reviews == len(group)
        assert _is_close(
            row.distinct_reviews,
            len({review["review_id"] for review in group} - {None}),
        )
        assert _is_close(
            row.distinct_reviewers,
            len({review["reviewer_name"] for review in group} - {None}),
        )
    assert not groups


def test_late_return_risk(spark, folder, medium):
    scored = predictions.late_return_risk(spark, folder).collect()
    assert all(0 <= row.risk <= 1 for row in scored)
    assert sorted((row.loan_id, row.missed) for row in scored) == sorted(
        (
            loan["id"],
            (
                (loan["returned_at"] or date.max) > loan["due_date"]
                if loan["due_date"] < TODAY
                else None
            ),
        )
        for loan in read_records(folder, "loans")
        if loan["loan_date"] >= CUTOFF
    )
    if folder == medium:
        labeled = pd.DataFrame(
            [(row.risk, row.missed) for row in scored if row.missed is not None],
            columns=["risk", "missed"],
        )
        positives = labeled.missed.sum()
        negatives = (~labeled.missed).sum()
        roc_auc = (
            labeled.risk.rank()[labeled.missed].sum() - positives * (positives + 1) / 2
        ) / (positives * negatives)
        assert roc_auc >= 0.65


def test_late_return_risk_has_no_leakage_from_future_returns(spark, small):
    loans, *dimensions = read(spark, small, "loans", "users", "copies", "editions")
    masked_loans = loans.withColumn(
        "returned_at",
        when(greatest("loan_date", "due_date") < CUTOFF, col("returned_at")),
    )
    full_scores, masked_scores = (
        dict(
            collect_sorted_tuples(
                late_returns.predict_late_return_risk(df, *dimensions, CUTOFF, TODAY),
                "loan_id",
                "risk",
            )
        )
        for df in (loans, masked_loans)
    )
    assert masked_scores == pytest.approx(full_scores)


def _split_reviews(folder: str, is_labeled) -> tuple[list[dict], dict[str, dict]]:
    commented = {
        id: review
        for id, review in plain_reviews.get_latest_reviews(folder).items()
        if review["comment"]
    }
    training_ids = {
        id
        for id, review in commented.items()
        if is_labeled(review) and (review["submitted_at"] or date.max) < CUTOFF
    }
    return [commented[id] for id in training_ids], {
        id: review for id, review in commented.items() if id not in training_ids
    }


def test_rating_from_comment(spark, folder, medium):
    def get_valid_rating(review: dict) -> int | None:
        return review["rating"] if review["rating"] in range(1, 6) else None

    training, holdout = _split_reviews(folder, get_valid_rating)
    rows = predictions.rating_from_comment(spark, folder).collect()
    assert sorted((row.review_id, row.rating) for row in rows) == sorted(
        (id, get_valid_rating(holdout[id])) for id in holdout
    )
    assert all(1 <= row.predicted_rating <= 5 for row in rows)
    if folder == medium:
        rated = [row for row in rows if row.rating]
        mean_rating = mean(review["rating"] for review in training)
        rmse = math.sqrt(
            mean((row.predicted_rating - row.rating) ** 2 for row in rated)
        )
        assert rmse <= 0.85 * math.sqrt(
            mean((mean_rating - row.rating) ** 2 for row in rated)
        )


def test_suggested_tags(spark, folder, medium):
    def get_tags(review: dict) -> set[str]:
        return set(review["tags"] or []) - {None}

    training, holdout = _split_reviews(folder, get_tags)
    tag_counts = Counter(tag for review in training for tag in get_tags(review))
    rows = predictions.suggest_review_tags(spark, folder).collect()
    assert sorted((row.review_id, row.has_tags) for row in rows) == sorted(
        (id, bool(get_tags(holdout[id]))) for id in holdout
    )
    assert all(row.suggested_tag in tag_counts for row in rows)
    if folder == medium:
        most_common_tag = max(tag_counts, key=tag_counts.get)
        hits = sum(
            row.suggested_tag in get_tags(holdout[row.review_id]) for row in rows
        )
        assert hits >= 2 * sum(
            most_common_tag in get_tags(review) for review in holdout.values()
        )


def test_forecast_has_no_leakage_from_future_loans(spark, small):
    loans, categories = read(spark, small, "loans", "categories")
    catalog = (
        read_enriched_copies(spark, small),
        read_category_links(spark, small),
        categories,
    )
    full_forecast, past_only_forecast = (
        collect_sorted_tuples(
            forecast_demand(df, *catalog, FORECAST_START),
            "category_id",
            "day",
            "forecast_loans",
        )
        for df in (loans, loans.where(col("loan_date") < FORECAST_START))
    )
    assert past_only_forecast == full_forecast


def test_forecast_trains_on_full_loan_history(spark, small):
    loans, categories = read(spark, small, "loans", "categories")
    catalog = (
        read_enriched_copies(spark, small),
        read_category_links(spark, small),
        categories,
    )
    full_forecast, recent_only_forecast = (
        collect_sorted_tuples(
            forecast_demand(df, *catalog, FORECAST_START),
            "category_id",
            "day",
            "forecast_loans",
        )
        for df in (
            loans,
            loans.where(col("loan_date") > FORECAST_START - timedelta(650)),
        )
    )
    assert full_forecast != recent_only_forecast
