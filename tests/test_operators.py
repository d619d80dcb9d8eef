"""Test the generic operators against brute-force results, using the query plans they choose for large tables."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from carrel.operators import graph, intervals, joins, numbering, reach
from carrel.operators.changes import latest_per_key, update_from
from carrel.operators.joins import join_many_to_many, join_dimension
from carrel.operators.reach import count_reachable
from carrel.runtime.session import clone_session
from carrel.sources.tables import create_small_df
from tests.support import get_physical_plan, collect_sorted_tuples

FIRST_DAY = date(1969, 11, 20)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_plain_join(large_scale, how):
    facts = large_scale.range(600).selectExpr(
        "id", "int(element_at(array(1, NULL, 77, id % 20), int(id % 4) + 1)) AS key"
    )
    dimension = create_small_df(
        large_scale,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (2**40, "e")],
        "key bigint, name string",
    )
    salted = join_dimension(facts, dimension, "key", how)
    assert "_salt" in get_physical_plan(salted)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        facts.join(dimension, "key", how)
    )


def test_dimension_join_spreads_skewed_key_across_partitions(large_scale):
    spark = clone_session(large_scale, {"spark.sql.shuffle.partitions": "32"})
    facts = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined = join_dimension(
        facts, facts.groupBy("key").agg(F.count("*").alias("size")), "key"
    )
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2 * 60_000 / 32


def test_infrequent_key_is_salted_if_it_exceeds_task_byte_limit(
    large_scale, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_BYTES", 8 * 40)
    df = large_scale.range(200_000).selectExpr("id", "IF(id < 100, 0, id) AS key")
    salted = joins.KeySalter(df, ["key"]).sprinkle(df)
    assert salted.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] <= 40


def test_salted_many_to_many_join_matches_plain_join(large_scale):
    left = large_scale.range(200).selectExpr(
        "id AS one", "array(0, 1, id)[int(id % 3)] AS key"
    )
    right = large_scale.range(150).selectExpr(
        "id AS other", "array(1, 2, id)[int(id % 3)] AS key"
    )
    salted = join_many_to_many(left, right, ["key"])
    assert "_left_salt" in get_physical_plan(
        salted
    ) and "_right_salt" in get_physical_plan(salted)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        left.join(right, "key")
    )


def test_small_dimension_is_broadcast_without_shuffling_fact_table(spark):
    dimension = spark.range(10_000).join(spark.range(10_000), "id")
    plan = get_physical_plan(
        join_dimension(spark.range(10**10).selectExpr("id % 3 AS id"), dimension, "id")
    )
    assert (
        "BroadcastHashJoin" in plan
        and "_salt" not in plan
        and "hashpartitioning" not in plan
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_global_row_number_is_gapless_regardless_of_partitioning(large_scale, tasks):
    df = (
        large_scale.range(3000)
        .selectExpr("id", "IF(id % 3 = 0, 5, id % 11) AS day")
        .repartition(tasks)
    )
    numbered = numbering.with_global_row_number(
        df, [desc("day"), "id"], "number", start=2**40
    )
    expected = sorted(collect_sorted_tuples(df), key=lambda row: (-row[1], row[0]))
    assert collect_sorted_tuples(numbered, "number", "id", "day") == [
        (2**40 + index, *row) for index, row in enumerate(expected)
    ]


def test_row_number_and_lag_within_groups_spanning_blocks(large_scale):
    reader_expr = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END AS reader"
    )
    df = large_scale.range(4 * numbering.BLOCK_ROWS).selectExpr(reader_expr, "id")
    ids_by_reader = {
        reader: [id for _, id in group]
        for reader, group in groupby(collect_sorted_tuples(df), key=lambda row: row[0])
    }
    assert collect_sorted_tuples(
        numbering.with_group_row_number(df, ["reader"], ["id"], "number"),
        "reader",
        "id",
        "number",
    ) == [
        (reader, id, number)
        for reader, ids in ids_by_reader.items()
        for number, id in enumerate(ids, start=1)
    ]
    assert collect_sorted_tuples(
        numbering.with_previous_value(df, "reader", ["id"], "id")
    ) == [
        (reader, id, previous)
        for reader, ids in ids_by_reader.items()
        for previous, id in pairwise([None, *ids])
    ]


def test_explode_sequence(spark):
    lengths = [-1, 0, None, 1, numbering.BLOCK_ROWS, 2 * numbering.BLOCK_ROWS + 1]
    exploded = numbering.explode_sequence(
        create_small_df(spark, [(length,) for length in lengths], "n bigint"), "n", "k"
    )
    assert collect_sorted_tuples(exploded) == [
        (length, k) for length in lengths for k in range(1, (length or 0) + 1)
    ]


def test_update_from_can_set_nulls(spark):
    df = create_small_df(
        spark, [("a", 1, 10), ("b", 2, 20)], "Note string, id int, size int"
    )
    updated = update_from(
        df, create_small_df(spark, [(1, None), (3, "c")], "id int, note string"), ["id"]
    )
    assert updated.columns == df.columns and collect_sorted_tuples(updated) == [
        (None, 1, 10),
        ("b", 2, 20),
    ]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = create_small_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
        "id int, version int, note string",
    )
    assert collect_sorted_tuples(latest_per_key(df, ["id"], ["version"])) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def _random_intervals(spark):
    rng = Random(3)
    rows = []
    for id in range(150):
        start = FIRST_DAY + timedelta(rng.randint(-30, 170))
        rows.append(
            (
                rng.choice([0, rng.randrange(25)]),
                id,
                start,
                start + timedelta(rng.randint(-2, 45)),
            )
        )
    days_by_id = {
        id: {start + timedelta(day) for day in range((end - start).days)}
        for _, id, start, end in rows
    }
    return (
        create_small_df(spark, rows, "copy int, id int, start date, end date"),
        rows,
        days_by_id,
    )


def test_overlapping_pairs_returns_each_pair_once(large_scale):
    df, rows, days_by_id = _random_intervals(large_scale)
    pairs = intervals.overlapping_pairs(df, "copy").selectExpr(
        "least(earlier.id, later.id)", "greatest(earlier.id, later.id)"
    )
    assert collect_sorted_tuples(pairs) == [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and days_by_id[a[1]] & days_by_id[b[1]]
    ]


def test_count_overlaps_does_not_materialize_pairs(large_scale):
    df, rows, days_by_id = _random_intervals(large_scale)
    expected = [
        (
            a[1],
            sum(
                a != b and a[0] == b[0] and bool(days_by_id[a[1]] & days_by_id[b[1]])
                for b in rows
            ),
        )
        for a in rows
    ]
    assert (
        collect_sorted_tuples(intervals.count_overlaps(df, "copy"), "id", "overlaps")
        == expected
    )

    one_day_exprs = "DATE '2026-01-01' AS start", "DATE '2026-01-02' AS end"
    skewed_df = large_scale.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS copy", *one_day_exprs
    )
    counts = intervals.count_overlaps(skewed_df, "copy").groupBy("overlaps").count()
    assert collect_sorted_tuples(counts) == [(0, 200_000), (99_999, 100_000)]


def test_count_overlaps_avoids_joins_and_preserves_duplicate_rows(spark):
    interval_exprs = (
        "date_from_unix_date(int(id % 2)) AS start",
        "date_from_unix_date(int(id % 2) + 1) AS end",
    )
    df = spark.range(6000).selectExpr("nullif(id DIV 6, 0) AS copy", *interval_exprs)
    overlap_counts = intervals.count_overlaps(df, "copy")
    assert "Join" not in get_physical_plan(overlap_counts)
    assert collect_sorted_tuples(overlap_counts.groupBy("overlaps").count()) == [
        (None, 6),
        (2, 5994),
    ]


@pytest.mark.parametrize("length", [1, 62, 125])
def test_coverage_counts_overlapping_days_once(spark, length):
    df, rows, days_by_id = _random_intervals(spark)
    expected = []
    for copy_id in sorted({row[0] for row in rows}):
        covered_days = set().union(
            *(days_by_id[id] for key, id, *_ in rows if key == copy_id)
        )
        coverage_mask = "".join(
            "x" if FIRST_DAY + timedelta(day) in covered_days else "."
            for day in range(length)
        )
        expected.append(
            (copy_id, coverage_mask.count("x"), max(map(len, coverage_mask.split("x"))))
        )
    assert (
        collect_sorted_tuples(intervals.compute_coverage(df, "copy", FIRST_DAY, length))
        == expected
    )


def test_connected_components_of_long_chain_star_and_cycle(large_scale):
    chain = Random(2).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *[(2**40, leaf) for leaf in range(500, 600)],
        (7, 8),
        (8, 9),
        (9, 7),
        (8, 7),
        (1, 1),
    ]
    components = graph.connected_components(
        create_small_df(large_scale, edges, "one bigint, other bigint")
    )
    assert collect_sorted_tuples(components) == [
        *[(node, 7) for node in (8, 9)],
        *[(node, 100) for node in range(101, 400)],
        *[(node, 500) for node in (*range(501, 600), 2**40)],
    ]


def test_count_reachable_counts_distinct_members(large_scale):
    rng = Random(4)
    owner_groups = {
        (rng.randrange(30), rng.choice([0, rng.randrange(12)])) for _ in range(80)
    }
    group_members = {
        (rng.choice([0, 1, rng.randrange(10)]), rng.randrange(60)) for _ in range(200)
    }
    members_by_owner = {
        owner: {m for g, m in group_members if (owner, g) in owner_groups}
        for owner, _ in owner_groups
    }
    counts = count_reachable(
        create_small_df(large_scale, owner_groups, "owner bigint, group bigint"),
        create_small_df(large_scale, group_members, "group bigint, member bigint"),
    )
    assert collect_sorted_tuples(counts) == sorted(
        (owner, len(members)) for owner, members in members_by_owner.items() if members
    )


@pytest.mark.parametrize("huge_groups", ["-1", "-1, -2, -3 - id % 2"])
def test_count_reachable_avoids_join_explosion_on_large_groups(spark, huge_groups):
    """A self-join on a group with 200,000 members would take hours."""
    memberships = spark.range(200_000).selectExpr(
        "id", f"explode(array({huge_groups}, id DIV 2)) AS group"
    )
    counts = count_reachable(
        memberships.toDF("owner", "group"), memberships.toDF("member", "group")
    )
    assert collect_sorted_tuples(counts.groupBy("reachable").count()) == [
        (200_000, 200_000)
    ]


@pytest.mark.parametrize("groups", [13, 50])
def test_count_reachable_joins_shared_groups_once(spark, monkeypatch, groups):
    join_results = []
    monkeypatch.setattr(
        reach,
        "join_many_to_many",
        lambda *args: join_results.append(join_many_to_many(*args)) or join_results[-1],
    )
    memberships = spark.range(1000).selectExpr(
        "id", f"explode(sequence(1, {groups})) AS group"
    )
    counts = count_reachable(
        memberships.toDF("owner", "group"), memberships.toDF("member", "group")
    )
    assert collect_sorted_tuples(counts.groupBy("reachable").count()) == [(1000, 1000)]
    assert sum(df.count() for df in join_results) == 1000 * groups
