"""Tests for the review jobs. The export files are synthetic, and some are intentionally truncated."""

from __future__ import annotations

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from carrel.errors import ReconciliationError
from carrel.jobs import review_store
from carrel.jobs.review_store import MalformedFileError, LoadReport, ReviewStore
from carrel.jobs.run_log import RUN_LOG_TABLE, get_latest_runs
from carrel.plans import reviews
from carrel.plans.review_documents import nest_into_documents
from carrel.queries.inputs import read_all_reviews
from carrel.sources import landing
from carrel.sources.warehouse import Warehouse
from carrel.streaming import reviews as streams
from tests import plain_reviews
from tests.support import (
    make_export_json,
    make_review_files_df,
    get_physical_plan,
    stop_after,
    crash_after_each_statement,
    collect_sorted_tuples,
)

TRUNCATED_JSON = '[{"book_id": 1, "rev'


def _write_file(
    folder: Path, name: str, content: str, epoch_seconds: float | None = None
) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content, encoding="utf-8")
    if epoch_seconds:
        os.utime(path, (epoch_seconds, epoch_seconds))


def _collect_file_names(df) -> list[str]:
    return [name for (name,) in collect_sorted_tuples(df, "file_name")]


def test_listing_includes_all_files_and_read_skips_only_metadata_files(
    large_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LISTING_BATCH_FILES", 2)
    folder = tmp_path / "in box [1]"
    modified_at = datetime(1970, 1, 2)
    data_files = {
        "año 1%20.json": "ñ",
        "a/b/empty": "",
        ".part": "x",
        "_tmp/x": "x",
        "at 09:00.gz": "[]",
    }
    all_files = {**data_files, "_SUCCESS": "", "a/.x.crc": "x", "_temporary/0/x": "x"}
    for name, content in all_files.items():
        _write_file(folder, name, content, 86_400.9)
    expected_listing = sorted(
        (name, len(content.encode()), modified_at)
        for name, content in all_files.items()
    )
    assert (
        collect_sorted_tuples(landing.list_files(large_scale, str(folder)))
        == expected_listing
    )
    files_df = landing.read_all_files(large_scale, f"{folder}/")
    assert collect_sorted_tuples(files_df, "file_name", "content") == sorted(
        data_files.items()
    )


def test_read_listed_files_reads_only_selected_files(large_scale, tmp_path):
    for name in ("1", "2", "3", "3 twin", "withdrawn"):
        _write_file(tmp_path, name, "[]", 1000.5)
    selected_df = landing.list_files(large_scale, str(tmp_path)).filter(
        "file_name IN ('1', '3', 'withdrawn')"
    )
    files_df = landing.read_listed_files(selected_df.union(selected_df), str(tmp_path))
    (tmp_path / "withdrawn").unlink()
    assert collect_sorted_tuples(files_df, "file_name", "content") == [
        ("1", "[]"),
        ("3", "[]"),
    ]


@pytest.mark.parametrize("name", ["../outside.json", "/absolute.json"])
def test_restore_files_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(Exception, match="not the name of a file inside"):
        landing.restore_files(
            make_review_files_df(spark, {name: "[]"}), str(tmp_path / "landing")
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_loads_do_not_shuffle_file_contents(large_scale, tmp_path, monkeypatch):
    warehouse = Warehouse.scratch(large_scale)
    plans = []
    original_file_records = reviews.file_records

    def spy_file_records(files, **options):
        plans.append(get_physical_plan(files))
        return original_file_records(files, **options)

    monkeypatch.setattr(reviews, "file_records", spy_file_records)
    store = ReviewStore(warehouse)
    _write_file(tmp_path, "a", make_export_json("R1"))
    store.load_folder(str(tmp_path))
    _write_file(tmp_path, "b", make_export_json("R2"))
    streams.ingest_then_refresh(warehouse, str(tmp_path))
    store.load(
        make_review_files_df(
            large_scale, {"b": make_export_json("R2"), "c": make_export_json("R3")}
        )
    )
    assert _collect_file_names(store.documents()) == ["a", "b", "c"] and len(plans) == 3
    assert not any("content" in plan.partition("Exchange")[2] for plan in plans)


def test_load_folder_loads_each_file_once_and_retries_repaired_files(
    warehouse, tmp_path
):
    store = ReviewStore(warehouse)
    for name, content in {
        "a": make_export_json("R1"),
        "none": "[]",
        "cut": TRUNCATED_JSON,
        "empty": "",
    }.items():
        _write_file(tmp_path, name, content)
    assert store.load_folder(str(tmp_path)) == LoadReport(4, 2, "cut", 1)
    assert store.load_folder(str(tmp_path)) == LoadReport()
    assert _collect_file_names(store.broken_files()) == ["cut", "empty"]

    _write_file(tmp_path, "cut", make_export_json("R2"))
    _write_file(tmp_path, "late", make_export_json("R1"), epoch_seconds=1000)
    _write_file(tmp_path, "a", make_export_json("R9"))
    assert store.load_folder(str(tmp_path)) == LoadReport(2, 0, None, 2)
    assert _collect_file_names(store.documents()) == ["a", "cut", "late"]
    assert _collect_file_names(store.broken_files()) == ["empty"]
    assert store.documents().filter("loaded_at IS NULL").isEmpty()

    store.load_folder(str(tmp_path), full_reload=True)
    assert store.refresh_flat() == 3
    assert collect_sorted_tuples(store.flat.read(), "review_id") == [
        ("R1",),
        ("R2",),
        ("R9",),
    ]


def test_strict_load_adds_no_documents_until_malformed_files_are_repaired(
    warehouse, tmp_path
):
    store = ReviewStore(warehouse)
    _write_file(tmp_path, "good", make_export_json("R1"))
    _write_file(tmp_path, "bad", "")
    with pytest.raises(MalformedFileError, match="first being bad"):
        store.load_folder(str(tmp_path), strict=True)
    assert store.documents().isEmpty()
    _write_file(tmp_path, "bad", make_export_json("R2"))
    store.load_folder(str(tmp_path), strict=True)
    assert _collect_file_names(store.documents()) == ["bad", "good"]


def test_raw_documents_preserve_keys_that_differ_only_in_case(spark, warehouse):
    document = {
        "book_id": 1,
        "Book_Id": 2,
        "": 0,
        "a b.c": 1.25,
        "reviews": [{"rating": 4, "Rating": 1, "RATING": "x"}],
    }
    store = ReviewStore(warehouse)
    store.load(make_review_files_df(spark, {"a": json.dumps([document] * 20)}))
    store.refresh_flat()
    assert [
        json.loads(text)
        for (text,) in store.documents().selectExpr("to_json(raw_data)").collect()
    ] == [document] * 20
    assert (
        collect_sorted_tuples(store.flat.read(), "book_id", "rating") == [(1, 4)] * 20
    )


def test_hourly_job_refreshes_only_after_successful_ingest(warehouse, tmp_path):
    def run_job(hour: int, **options: bool) -> None:
        streams.ingest_then_refresh(
            warehouse, str(tmp_path), datetime(2026, 1, 1, hour), strict=True, **options
        )

    def collect_flat_review_ids() -> list[tuple]:
        return collect_sorted_tuples(ReviewStore(warehouse).flat.read(), "review_id")

    _write_file(tmp_path, "a", make_export_json("R1"))
    run_job(1)
    _write_file(tmp_path, "b", make_export_json("R2"), epoch_seconds=1000)
    _write_file(tmp_path, "c", "")
    with pytest.raises(MalformedFileError):
        run_job(2)
    assert collect_flat_review_ids() == [("R1",)]

    _write_file(tmp_path, "c", make_export_json("R3"))
    run_job(3)
    assert collect_flat_review_ids() == [("R1",), ("R2",), ("R3",)]

    _write_file(tmp_path, "d", make_export_json("R4", rating="none"))
    with pytest.raises(Exception, match="Cannot read rating"):
        run_job(4, strict_types=True)
    assert collect_flat_review_ids() == [("R1",), ("R2",), ("R3",)]
    run_job(5, audit=True)
    assert collect_sorted_tuples(
        ReviewStore(warehouse).flat.read(), "review_id", "rating"
    )[-1] == ("R4", None)

    run_log = get_latest_runs(warehouse.operations.read(RUN_LOG_TABLE), 8).collect()
    assert [(step.scheduled_time.hour, step.name, step.state) for step in run_log] == [
        (5, "audit", "SUCCEEDED"),
        (5, "flatten", "SUCCEEDED"),
        (5, "ingest", "SUCCEEDED"),
        (4, "flatten", "FAILED"),
        (4, "ingest", "SUCCEEDED"),
        (3, "flatten", "SUCCEEDED"),
        (3, "ingest", "SUCCEEDED"),
        (2, "ingest", "FAILED"),
    ]
    assert "first being c" in run_log[-1].error_message


def test_hourly_job_loads_special_file_names_and_retries_partial_files(
    warehouse, tmp_path
):
    valid_names = ["_b.json", "export-2026-05-01T09:00:00.json"]
    for name, content in {
        **dict.fromkeys(valid_names, make_export_json("R1")),
        "slow": TRUNCATED_JSON,
        "slower": "",
    }.items():
        _write_file(tmp_path, name, content)
    streams.ingest_then_refresh(warehouse, str(tmp_path))
    assert _collect_file_names(ReviewStore(warehouse).broken_files()) == [
        "slow",
        "slower",
    ]

    for name in ("slow", "slower"):
        _write_file(tmp_path, name, make_export_json("R2"))
    for _ in range(2):
        streams.ingest_then_refresh(warehouse, str(tmp_path))
        assert _collect_file_names(ReviewStore(warehouse).documents()) == [
            *valid_names,
            "slow",
            "slower",
        ]


def test_hourly_stream_checkpoint_does_not_track_individual_files(warehouse, tmp_path):
    names = [f"export-{index:02d}.json" for index in range(40)]
    for batch_names in (names[20:], names[:20]):
        for name in batch_names:
            _write_file(tmp_path, name, make_export_json("R1"))
        streams.ingest_then_refresh(warehouse, str(tmp_path))
    assert _collect_file_names(ReviewStore(warehouse).documents()) == names
    source_logs = list(
        Path(warehouse.reviews.folder.removeprefix("file:")).glob(
            "_checkpoints/*/sources/0/[0-9]*"
        )
    )
    assert [source_log.read_text().count('"path"') for source_log in source_logs] == [
        1,
        1,
    ]


def test_folder_stream_quarantines_hidden_malformed_and_empty_files(
    warehouse, tmp_path
):
    for name, content in {
        "09:00": make_export_json("R1"),
        "cut": TRUNCATED_JSON,
        "empty": "",
        "_b": make_export_json("R2"),
    }.items():
        _write_file(tmp_path, name, content)
    for _ in range(2):
        streams.flatten_landing_folder(warehouse, str(tmp_path))
    assert _collect_file_names(
        warehouse.reviews.read(streams.STREAMED_FLAT_REVIEWS)
    ) == ["09:00"]
    quarantined = collect_sorted_tuples(
        warehouse.quarantine.read(streams.UNFLATTENED_FILES), "file_name", "reason"
    )
    assert quarantined == [("_b", "hidden_name"), ("cut", "broken"), ("empty", "empty")]


def test_full_reload_is_atomic_at_every_crash_point(spark, warehouse):
    store = ReviewStore(warehouse)
    store.load(make_review_files_df(spark, {"old": make_export_json("R1")}))
    new_files_df = make_review_files_df(spark, {"new": make_export_json("R2")})
    raw_table = f"{warehouse.reviews.database}.raw_reviews"
    crash_points = crash_after_each_statement(
        lambda: store.load(new_files_df, full_reload=True)
    )
    assert [_collect_file_names(spark.table(raw_table)) for _ in crash_points] == [
        ["old"],
        ["old"],
        ["new"],
    ]


def test_stale_flat_table_fails_audit(spark, warehouse):
    store = ReviewStore(warehouse)
    store.load(make_review_files_df(spark, {"a": make_export_json("R1", "R1", "R2")}))
    store.refresh_flat()
    changed_files = {
        "a": make_export_json("R1"),
        "b": make_export_json("R2", rating=1),
        "c": "[{}]",
    }
    store.load(make_review_files_df(spark, changed_files), full_reload=True)
    assert collect_sorted_tuples(store.audit()) == [(None, 3, 2, 3, 2, 1, 2, False)]
    with pytest.raises(
        ReconciliationError, match="lacks 1 rows of batch None, and has 2 too many"
    ):
        store.audit(strict=True)


def test_strict_hourly_job_recovers_after_malformed_file_is_deleted(
    warehouse, tmp_path
):
    _write_file(tmp_path, "good", make_export_json("R1"))
    _write_file(tmp_path, "cut", TRUNCATED_JSON)
    with pytest.raises(MalformedFileError):
        streams.ingest_then_refresh(warehouse, str(tmp_path), strict=True)
    (tmp_path / "cut").unlink()
    streams.ingest_then_refresh(warehouse, str(tmp_path), strict=True)
    assert _collect_file_names(ReviewStore(warehouse).documents()) == ["good"]


def test_hourly_job_and_manual_load_do_not_create_duplicates(warehouse, tmp_path):
    _write_file(tmp_path, "a", make_export_json("R1"))
    ReviewStore(warehouse).load_folder(str(tmp_path))
    _write_file(tmp_path, "b", make_export_json("R2"))
    with stop_after(warehouse, "review_loads"):
        streams.ingest_then_refresh(warehouse, str(tmp_path))
    streams.ingest_then_refresh(warehouse, str(tmp_path))
    assert _collect_file_names(ReviewStore(warehouse).documents()) == ["a", "b"]


def test_merge_keeps_latest_version_regardless_of_arrival_order(spark, warehouse):
    newer_df = make_review_files_df(
        spark,
        {"new": make_export_json("R1", None, rating=None), "cut": TRUNCATED_JSON},
        datetime(2026, 2, 1),
    )
    older_df = make_review_files_df(
        spark, {"old": make_export_json("R1", "R2", rating=2)}, datetime(2026, 1, 1)
    )
    newest_df = make_review_files_df(
        spark, {"edit": make_export_json("R2", rating=3)}, datetime(2026, 3, 1)
    )
    merged_counts = [
        review_store.merge_current_reviews(warehouse, files_df)
        for files_df in (newer_df, older_df, newer_df, newest_df)
    ]
    assert merged_counts == [1, 1, 0, 1]
    assert collect_sorted_tuples(
        warehouse.reviews.read(review_store.CURRENT_REVIEWS_TABLE),
        "review_id",
        "rating",
    ) == [
        ("R1", None),
        ("R2", 3),
    ]
    unmerged_df = warehouse.quarantine.read(review_store.UNMERGED_REVIEWS_TABLE)
    assert collect_sorted_tuples(unmerged_df, "file_name", "reason") == [
        ("cut", "broken_file"),
        ("new", "missing_id"),
    ]


def test_export_overwrites_with_size_limited_files_partitioned_by_batch(
    spark, odd, tmp_path
):
    current_df = reviews.current_reviews(read_all_reviews(spark, odd))
    review_store.export_reviews(current_df.limit(1), str(tmp_path))
    review_store.export_reviews(current_df, str(tmp_path), file_bytes=4000)

    exported_ids, batch_ids_by_partition = [], {}
    for path in tmp_path.glob("current/batch=*/part-*"):
        assert path.stat().st_size < 4000 + 600
        for entry in plain_reviews.elements(path.read_text(encoding="utf-8")):
            batch_ids_by_partition.setdefault(path.parent.name, set()).add(
                entry.get("export_batch_id")
            )
            exported_ids += [review["review_id"] for review in entry["reviews"]]
            assert all(review.get("tags", "absent") for review in entry["reviews"])
    assert sorted(exported_ids) == sorted(plain_reviews.get_latest_reviews(odd))
    assert reviews.reviews(
        reviews.documents(landing.read_files(spark, str(tmp_path)))
    ).count() == len(exported_ids)
    assert len(batch_ids_by_partition) == 4 and all(
        len(ids) == 1 for ids in batch_ids_by_partition.values()
    )
    assert batch_ids_by_partition["batch=lote-2026-04"] == {"lote-2026-04"}


def test_nest_into_documents_paginates_book_spanning_multiple_partitions(large_scale):
    review_ids = [f"R{index:03d}" for index in range(95)]
    reviews_df = reviews.reviews(
        reviews.documents(
            make_review_files_df(
                large_scale, {"a": make_export_json(*reversed(review_ids))}
            )
        )
    )
    pages = sorted(
        nest_into_documents(reviews_df, page_size=10).collect(),
        key=lambda page: page.page,
    )
    assert [page.review_count for page in pages] == [10] * 9 + [5]
    assert [review.review_id for page in pages for review in page.reviews] == review_ids
