from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from carrel.llm.mixing import fixed_weights, mix, plan_mix, cyclic_weights, water_fill
from carrel.llm.queries import source_mix
from carrel.llm.text import word_count
from carrel.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, read_records, collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, source string, text string"


def redistribute_targets(sizes, weights, budget, max_epochs):
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: max_epochs * sizes[source]
        for source in weights
        if targets[source] > max_epochs * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | redistribute_targets(
            sizes, remaining_weights, budget - sum(capped.values()), max_epochs
        )
        if capped
        else targets
    )


def assert_meets_targets(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = redistribute_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


@pytest.mark.parametrize(
    ("epochs", "expected"), [(1, [20, 80, 110, 0, 0]), (9, [20, 80, 200, 0, 0])]
)
def test_water_fill_redistributes_excess_budget(spark, epochs, expected):
    rows = [(10, 1.0), (40, 1.0), (100, 1.0), (30, 0.0), (30, None)]
    targets_df = water_fill(
        create_small_df(spark, rows, "source_size long, weight double"), epochs, 2
    )
    assert [row.target for row in targets_df.collect()] == pytest.approx(expected)


def test_plan_handles_skew_and_nulls_regardless_of_partitioning(spark, large_scale):
    sources = ["hot", "hot", "hot", None, "É", "b", "Z"]
    rows = [(n, sources[n % 7], "w\t" * (n % 23)) for n in range(700)]
    rows += [
        (None, "b", "w"),
        (700, "blank", None),
        (701, "blank", " "),
        (702, "long", "w " * 9_000),
    ]

    def build_plan(docs):
        sized_df = with_conflicting_columns(docs.withColumn("size", word_count("text")))
        return plan_mix(
            sized_df,
            col("size"),
            cyclic_weights([3, 1, 2]),
            total_epochs=1.5,
            max_epochs=2,
        )

    plan_df = build_plan(create_small_df(spark, rows, DOCS_SCHEMA))
    reversed_plan_df = build_plan(create_small_df(large_scale, rows[::-1], DOCS_SCHEMA))
    assert_meets_targets(plan_df.collect())
    assert collect_sorted_tuples(plan_df, "doc_id", "copies") == collect_sorted_tuples(
        reversed_plan_df, "doc_id", "copies"
    )
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "hashpartitioning" not in get_physical_plan(plan_df)


def test_mix_upsamples_rows_unchanged(spark):
    docs = with_conflicting_columns(
        create_small_df(
            spark, [(1, "a", "x y")] * 2 + [(2, "b", "x y z w")], DOCS_SCHEMA
        )
    )
    mixed_df = mix(
        docs,
        word_count("text"),
        fixed_weights({"a": 1}),
        total_epochs=1.5,
        max_epochs=4,
    )
    assert mixed_df.columns == docs.columns and mixed_df.collect() == [docs.first()] * 6
    assert (
        mix(
            docs.limit(0),
            word_count("text"),
            cyclic_weights([1]),
            total_epochs=1,
            max_epochs=1,
        ).collect()
        == []
    )


def test_query_meets_source_targets(spark, medium):
    rows = source_mix(spark, medium).collect()
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_records(medium, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert_meets_targets(rows)
