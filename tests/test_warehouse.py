from __future__ import annotations

from types import SimpleNamespace

import pytest

from carrel.errors import JobError
from carrel.runtime.paths import exists
from carrel.runtime.scratch import (
    materialize,
    materialize_step,
    create_scratch_folder,
    temporary_scratch,
)
from carrel.sources.warehouse import Warehouse
from tests.support import (
    get_physical_plan,
    crash_after_each_statement,
    collect_sorted_tuples,
)


def _make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS id"
    )


def test_replacing_table_from_itself_preserves_snapshot_for_existing_readers(
    spark, warehouse
):
    table = warehouse.raw.table("numbers")
    assert table.replace(spark.range(2)) == 2
    snapshot_df = table.read()
    assert table.replace(snapshot_df.selectExpr("id + 10 AS id").limit(1)) == 1
    assert (
        collect_sorted_tuples(snapshot_df) == [(0,), (1,)]
        and table.read().first().id >= 10
    )


def test_failed_writes_leave_tables_unchanged(spark, warehouse):
    table = warehouse.raw.table("numbers")
    load_table = warehouse.raw.load_table("loads")
    table.replace(spark.range(1))
    load_table.add_load(spark.range(1), "first")
    for write in (
        table.replace,
        table.append,
        lambda df: load_table.add_load(df, "second"),
    ):
        with pytest.raises(Exception, match="lost"):
            write(_make_failing_df(spark))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(load_table.read())
        == [(0,)]
    )
    assert not load_table.has_load("second")


def test_append_ignores_uncommitted_files_from_killed_write(spark, warehouse):
    table = warehouse.raw.table("numbers")
    table.replace(spark.range(1))
    spark.range(50, 51).write.parquet(
        f"{table.location()}/_temporary/0/task_202601010000_0001_m_000000"
    )
    assert table.append(spark.range(1, 3)) == 2
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_interrupted_schema_change_leaves_table_readable(spark, warehouse):
    table = warehouse.raw.table("numbers")
    table.replace(spark.range(1))
    for _ in crash_after_each_statement(
        lambda: table.replace(spark.range(1).selectExpr("'new' AS word"))
    ):
        assert warehouse.raw.table_names() == ["numbers"] and collect_sorted_tuples(
            table.read()
        ) in ([(0,)], [("new",)])
    assert collect_sorted_tuples(table.read()) == [("new",)]


def test_partitioned_table_is_replaced_in_single_statement(spark, warehouse):
    table = warehouse.raw.table("numbers")
    df = spark.range(4).selectExpr("id", "id % 2 AS half")
    table.replace(df, ["half"])
    assert (
        len(
            list(
                crash_after_each_statement(
                    lambda: table.replace(df.filter("half = 1"), ["half"])
                )
            )
        )
        == 1
    )
    assert collect_sorted_tuples(table.read()) == [(1, 1), (3, 1)]
    assert "PartitionFilters: [isnotnull(half" in get_physical_plan(
        table.read().filter("half = 1")
    )


def test_small_upsert_reads_and_rewrites_single_key_range(spark, warehouse):
    table = warehouse.raw.ranged_table("numbers", "id")
    table.upsert(spark.range(800), spark.range(800).selectExpr("id", "'old' AS state"))
    files_before = set(table.read().inputFiles())
    key_df = spark.range(450, 451)
    assert table.read_around(key_df).count() < 150
    table.upsert(key_df, key_df.selectExpr("id", "'new' AS state"))
    (replaced_file,), (superseded_path,) = (
        files_before - set(table.read().inputFiles()),
        warehouse.superseded_snapshots(),
    )
    assert (
        len(files_before) == 8
        and superseded_path.removeprefix("file:") in replaced_file
    )

    table.upsert(spark.range(300), table.read().limit(0))
    assert (
        warehouse.raw.table("numbers").append(
            spark.sql(f"VALUES (-5L, 'x'), ({2**62}, 'x') t(id, state)")
        )
        == 2
    )
    retained_rows = [(id, "new" if id == 450 else "old") for id in range(300, 800)]
    assert collect_sorted_tuples(warehouse.raw.read("numbers")) == [
        (-5, "x"),
        *retained_rows,
        (2**62, "x"),
    ]


def test_temporary_scratch_removes_only_folders_created_in_its_scope(spark):
    outer_folder = create_scratch_folder(spark, "lasting")
    with temporary_scratch():
        inner_folder = create_scratch_folder(spark, "passing")
    assert exists(spark, outer_folder) and not exists(spark, inner_folder)


def test_materialize_step_keeps_result_and_removes_intermediate_files(spark):
    intermediate_files = []

    def step():
        numbers_df = materialize(spark.range(3), "numbers")
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.filter("id > 0")

    assert collect_sorted_tuples(materialize_step(step, "result")) == [(1,), (2,)]
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )


def test_add_load_is_idempotent_per_load_id(spark, warehouse):
    load_table = warehouse.raw.load_table("loads")
    for load_id, row_id in (("it's one", 1), ("it's one", 2), ("two", 3)):
        load_table.add_load(spark.range(row_id, row_id + 1), load_id)
    assert collect_sorted_tuples(load_table.read()) == [(1,), (3,)]
    assert collect_sorted_tuples(load_table.read_load("two")) == [(3,)]


def test_only_superseded_snapshots_are_eligible_for_expiry(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "our warehouse"), "expiry")
    table = warehouse.raw.table("NUMBERS")
    quarantine_table = warehouse.quarantine.table("numbers")
    first_snapshot = table.stage(spark.range(1))
    table.publish(first_snapshot)
    for target, staged in zip(
        (table, quarantine_table), table.stage_split(spark.range(4), "id = 0")
    ):
        target.publish(staged)
    table.replace(spark.range(2))
    table.stage(spark.range(3))
    for load_id in ("one", "two"):
        warehouse.raw.load_table("loads").add_load(spark.range(1), load_id)
    warehouse.raw.create_view("view", "SELECT 1 AS one")
    assert warehouse.superseded_snapshots() == [first_snapshot.location]


def test_replace_rejects_existing_location_not_registered_in_catalog(spark, warehouse):
    warehouse.raw.table("numbers").replace(spark.range(1))
    with pytest.raises(JobError, match="connect to the metastore"):
        Warehouse(spark, warehouse.root, "forgotten").raw.table("numbers").replace(
            spark.range(1)
        )


def test_replace_does_not_drop_managed_table(spark, warehouse):
    table = warehouse.raw.table("theirs")
    warehouse.raw.create()
    spark.range(1).write.saveAsTable(table.identifier)
    with pytest.raises(JobError, match="not an external table"):
        table.replace(spark.sql("SELECT 'other' AS shape"))
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )
