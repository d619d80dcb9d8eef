from __future__ import annotations

import pytest

from carrel import cli
from carrel.queries.index import all_queries
from carrel.sources.tables import ParquetFolder
from tests.support import make_export_json, read_records


@pytest.fixture
def run(spark, warehouse, capsys):
    """Return a helper that runs a warehouse command, checks its exit status and returns stdout (stderr on failure)."""

    def run_command(*args: object, status: int = 0) -> str:
        warehouse_args = ["--warehouse", warehouse.root, "--name", warehouse.name]
        assert cli.main([*map(str, args), *warehouse_args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_schema_drift_fails_replicate_unless_verify_only(
    spark, run, small, tmp_path, monkeypatch
):
    ParquetFolder(spark, small).read("users").drop("phone").write.parquet(
        str(tmp_path / "users.parquet")
    )
    monkeypatch.setenv("CARREL_SOURCE_DEV", str(tmp_path))
    monkeypatch.delenv("CARREL_SOURCE_MAIN", raising=False)
    assert "CARREL_SOURCE_MAIN" in run("replicate", "--environment", "main", status=1)
    assert (
        run("replicate", "--table", "users")
        == f"users: {len(read_records(small, 'users'))} rows\n"
    )

    monkeypatch.setenv("CARREL_SOURCE_MAIN", small)
    replicate_main_args = ["replicate", "--environment", "main", "--table", "users"]
    assert "PHONE" in run(*replicate_main_args, "--verify-only")
    run("sql", run(*replicate_main_args, status=1).splitlines()[-1])
    run(*replicate_main_args)
    assert "PHONE" in run("inventory")
    assert "***-***-****" in run(
        "sql", "SELECT DISTINCT phone FROM users", "--role", "ROLE_PASANTE"
    )
    run("publish", "--grant", "ROLE_AUDITOR", "users")
    assert "***-***-****" in run(
        "sql", "SELECT DISTINCT phone FROM users", "--role", "ROLE_AUDITOR"
    )
    assert run("masks", "users", "--unbind", "phone") == "email: mask_email\n"


def test_merge_succeeds_after_accepting_new_columns(spark, run, small, tmp_path):
    ParquetFolder(spark, small).read("users").drop("phone").limit(3).write.parquet(
        str(tmp_path / "users.parquet")
    )
    assert "|insert     |3 " in run("merge-table", "USERS", "--source", tmp_path)
    assert "PHONE" in run("merge-table", "users", "--source", small, status=1)
    run("replicate", "--table", "users", "--source", small, "--accept-new-columns")
    assert "insert" not in run("merge-table", "users", "--source", small)


def test_appending_same_batch_twice_quarantines_duplicates(spark, run, small, tmp_path):
    ParquetFolder(spark, small).read("categories").write.parquet(
        str(tmp_path / "categories.parquet")
    )
    first_output, second_output = (
        run("validated-append", "--source", tmp_path, "--run-id", run_id)
        for run_id in "ab"
    )
    assert (first_output, second_output) == (
        "categories: 16 loaded, 0 quarantined\n",
        "categories: 0 loaded, 16 quarantined\n",
    )


def test_review_commands(run, tmp_path):
    landing_dir = tmp_path / "landing"
    assert "There is nothing at" in run(
        "ingest-reviews", "--landing", landing_dir, status=1
    )
    landing_dir.mkdir()
    (landing_dir / "first.json").write_text(make_export_json("R1", "R2"))
    assert run("runs") == "Nothing has run yet\n"
    assert "first.json" in run("list-landing", "--landing", landing_dir)
    run(
        "refresh-reviews",
        "--landing",
        landing_dir,
        "--scheduled-time",
        "2026-09-01T05:00",
    )
    assert "2026-09-01 05:00:00" in run("runs", "--step", "flatten")
    run("stream-reviews", "--landing", landing_dir)
    assert (
        run("merge-reviews", "--landing", landing_dir)
        == "2 reviews inserted or updated\n"
    )
    export_path = run("export-reviews", "--output", tmp_path / "export").strip()
    assert (
        run("ingest-reviews", "--landing", export_path, "--strict")
        == "1 new files, 0 broken, 1 entries loaded\n"
    )
    assert "lacks 2 rows" in run("audit-reviews", "--strict", status=1)
    assert "raw_data" in run("review-inventory")


def test_lending_commands(spark, warehouse, run, small, tmp_path):
    source = ParquetFolder(spark, small)
    for table in ("payment_requests", "loans"):
        source.read(table).write.parquet(str(tmp_path / table))
    assert "quarantined" in run("validated-load", "--source", small)
    assert "settled_now" in run(
        "close-month",
        "--requests",
        tmp_path / "payment_requests",
        "--today",
        "2026-09-01",
    )
    assert run("issue-penalties") == "0 issued\n"

    latest_penalty_id = (
        warehouse.lending.read("penalties").selectExpr("max(id)").first()[0]
    )
    assert (
        run("pay", latest_penalty_id, "--today", "2026-09-15")
        == f"Penalty {latest_penalty_id} paid: base 5.00 -> total 5.25\n"
    )
    assert run("pay", latest_penalty_id, status=1).endswith(
        f"Penalty {latest_penalty_id} is already paid\n"
    )
    assert "|paid" not in run("settle", "--requests", tmp_path / "payment_requests")
    run("stream-payments", "--feed", tmp_path / "payment_requests")
    run("stream-loans", "--feed", tmp_path / "loans")
    assert "over 5 characters" in run(
        "set-length-limit", "users", "phone", 5, "Extension", status=1
    )
    run("backfill-phones")
    assert warehouse.lending.read("users").filter("phone IS NULL").isEmpty()
    assert run("sync-copy-status") != run("sync-copy-status") == "0 corrected\n"


def test_query_command_writes_parquet_output(spark, small, tmp_path):
    assert (
        cli.main(
            ["query", "book_catalog", small, "--output", str(tmp_path / "out")], spark
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_records(small, "books")
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ for name, query in all_queries().items()
    )
