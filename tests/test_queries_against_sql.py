"""Check that every query with reference SQL returns the same result as running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from carrel.queries.index import all_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(query_results, datasets, dataset, name):
    _, folder = datasets[dataset]
    assert_matches_sql(
        query_results[dataset, name].result(), get_reference_sql(QUERIES[name]), folder
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_without_reference_sql_handles_empty_tables(query_results, dataset, name):
    expected_row_counts = {
        "approx_distinct_reviews": 1,
        "synth_dimensions": 16,
        "seed_lending_database": 11,
    }
    assert query_results[dataset, name].result().num_rows == expected_row_counts.get(
        name, 0
    )
