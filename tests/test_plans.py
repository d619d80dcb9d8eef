"""Regression tests for the physical plan properties that queries need to scale to large tables."""

from __future__ import annotations

import re

import pytest

from carrel.plans import reviews
from carrel.queries import catalog, circulation, fees, quality
from carrel.queries import reviews as review_queries
from carrel.queries.inputs import read_source_table
from carrel.sources.tables import create_small_df
from tests.support import get_physical_plan, collect_sorted_tuples

SHUFFLE_PATTERN = re.compile(r"Exchange (hash|range|Single|RoundRobin)")


def test_flatten_avoids_shuffles_and_python_udfs(large_scale, small):
    plan = get_physical_plan(
        reviews.flatten(
            reviews.documents(read_source_table(large_scale, small, "review_files"))
        )
    )
    assert not SHUFFLE_PATTERN.search(plan) and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        review_queries.review_entry_headers,
        review_queries.reviews_with_tag_lists,
        review_queries.untagged_review_sample,
        review_queries.reconcile_review_counts,
        review_queries.export_batch_summary,
        review_queries.review_field_census,
        catalog.book_rating_summary,
    ],
)
def test_review_files_are_parsed_once(large_scale, small, query):
    assert (
        get_physical_plan(query(large_scale, small)).count(
            "from_json(ArrayType(ArrayType(VariantType"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.check_not_null,
        quality.check_allowed_values,
        quality.check_row_rules,
        quality.check_length_precision,
        fees.penalty_fee_quotes,
        fees.paid_fee_audit,
    ],
)
def test_row_level_checks_avoid_shuffles(large_scale, small, query):
    assert not SHUFFLE_PATTERN.search(get_physical_plan(query(large_scale, small)))


@pytest.mark.parametrize(
    "query",
    [
        circulation.copy_current_holder,
        circulation.user_open_loans,
        circulation.overlapping_loans,
        circulation.copy_utilization,
        circulation.circulation_by_category,
        quality.check_unique,
        quality.loan_timeline_anomalies,
        fees.settlement_outcomes,
        fees.user_account_statement,
        catalog.book_rating_summary,
        catalog.book_availability,
    ],
)
def test_reports_on_skewed_keys_avoid_windows_and_forced_broadcasts(
    large_scale, small, query
):
    assert not re.search(
        "Window|Broadcast|Cartesian|collect_list|Python",
        get_physical_plan(query(large_scale, small)),
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (circulation.copy_current_holder, "copy_id"),
        (circulation.user_open_loans, "user_id"),
    ],
)
def test_id_filters_are_pushed_down_to_scan(spark, small, query, column):
    unfiltered_df = query(spark, small)
    first_id, *_, last_id = sorted({row[column] for row in unfiltered_df.collect()})
    single_id_df = query(spark, small, first_id)
    assert f"EqualTo({column},{first_id})" in get_physical_plan(single_id_df)
    assert collect_sorted_tuples(single_id_df) == collect_sorted_tuples(
        unfiltered_df.filter(f"{column} = {first_id}")
    )
    multi_id_df = query(
        spark,
        small,
        create_small_df(
            spark, [(first_id,), (last_id,), (last_id,), (None,)], "wanted bigint"
        ),
    )
    assert collect_sorted_tuples(multi_id_df) == collect_sorted_tuples(
        unfiltered_df.filter(f"{column} IN ({first_id}, {last_id})")
    )
