from random import Random

import pytest

from carrel.llm import queries
from carrel.llm.search import quantize, top_k
from carrel.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_tuples


def make_vectors_df(spark, rows, element_type="long"):
    return with_conflicting_columns(
        create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(query_rows, corpus_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = {
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        }
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("partitions", "block_bytes"), [(1, 2**20), (40, 2**20), (3, 1200)]
)
def test_top_k_breaks_ties_across_tiles_shards_and_blocks(
    spark, partitions, block_bytes
):
    rng = Random(5)
    rows = [
        (n, [2, 2, 2] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for n in range(2500)
    ]
    rng.shuffle(rows)
    corpus_df = make_vectors_df(spark, rows + rows[:50]).repartition(partitions)
    result_df = top_k(
        make_vectors_df(spark, rows[:50] + rows[:2]),
        corpus_df,
        4,
        exclude_self=True,
        block_bytes=block_bytes,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(rows[:50], rows, 4)


def test_top_k_handles_invalid_short_and_overflowing_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        (None, [1.0]),
    ]
    valid_rows = [
        (5, []),
        (6, [-0.25]),
        (7, [2.0**29 + 0.5, 1.0]),
        (8, [2.0**29 + 1.5, 0.5, 9.0]),
    ]
    corpus_df = make_vectors_df(spark, invalid_rows + valid_rows, "double").withColumn(
        "embedding", quantize("embedding", 2)
    )
    quantized_rows = [(5, []), (6, [-1]), (7, [2**30 + 1, 2]), (8, [2**30 + 3, 1, 18])]
    assert collect_sorted_tuples(
        top_k(corpus_df, corpus_df, 5, exclude_self=True)
    ) == brute_force_top_k(quantized_rows, quantized_rows, 5)
    overflow_df = make_vectors_df(spark, [(1, [2**62])])
    assert collect_sorted_tuples(top_k(overflow_df, overflow_df, 1)) == [
        (1, 1, 1, 2**63 - 1)
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 16])
def test_top_k_handles_float_vectors_and_empty_inputs(spark, block_bytes):
    vectors_df = make_vectors_df(spark, [(1, [0.5]), (2, [1.5])], "float")
    empty_df = make_vectors_df(spark, [], "float")
    assert collect_sorted_tuples(
        top_k(vectors_df, vectors_df, 1, block_bytes=block_bytes)
    ) == [(1, 1, 2, 0.75), (2, 1, 2, 2.25)]
    assert (
        top_k(vectors_df, empty_df, 1, block_bytes=block_bytes).collect()
        == top_k(empty_df, vectors_df, 1).collect()
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, medium):
    assert_matches_sql(
        queries.nearest_embeddings(spark, medium),
        queries.NEAREST_EMBEDDINGS_SQL,
        medium,
    )
