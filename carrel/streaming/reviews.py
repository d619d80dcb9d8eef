"""Recurring jobs that process incoming review files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carrel.functions.times import audit_timestamp
from carrel.jobs.review_store import ReviewStore
from carrel.jobs.run_log import Run
from carrel.plans import reviews
from carrel.runtime.scratch import materialize
from carrel.runtime.sizing import coalesce_small_partitions, ensure_parallelism
from carrel.sources import landing
from carrel.sources.warehouse import Warehouse, new_load_id
from carrel.streaming.feeds import apply_increments_once, process_available_batches

STREAMED_FLAT_REVIEWS = "streamed_flat_reviews"
UNFLATTENED_FILES = "unflattened_files"
RATING_CHANGES = "rating_changes"
RATING_DAY_CHANGES = "rating_day_changes"
RATED_VERSIONS = "rated_versions"
RATING_DAYS = "rating_days"
BOOK_RATINGS = "book_ratings"

_RATING_COLUMNS = ("book_id", "rating", "submitted_at", *reviews.EXPORT_ORDER)


def ingest_then_refresh(
    warehouse: Warehouse,
    folder: str,
    scheduled_time: datetime | None = None,
    *,
    strict: bool = False,
    strict_types: bool = False,
    audit: bool = False,
) -> None:
    """Run the hourly job: ingest new files from the landing directory, then rebuild the flat table.

    Schedulers pass ``scheduled_time``; manual runs omit it. Each step is recorded in the run log and runs only if
    the previous one succeeded. The stream emits each file once, so its batch is unioned with the files it cannot
    see and with quarantined files, which may have been completed since. Together they form a single load, so with
    ``strict`` one malformed file blocks the whole run until it is fixed. Values that cannot be cast become null,
    or fail the rebuild if ``strict_types`` is set. ``audit`` adds a final validation of the flat table.
    """
    spark = warehouse.spark
    store = ReviewStore(warehouse)
    run = Run(warehouse, scheduled_time=scheduled_time)
    unstreamed_df = landing.list_unstreamed_files(
        spark, folder, also=store.broken_files()
    )
    reports = []

    def load_batch(batch_df: DataFrame, _load_id: str) -> None:
        reports.append(
            store.load_listed(
                unstreamed_df.unionByName(coalesce_small_partitions(batch_df)),
                folder,
                strict=strict,
            )
        )

    with run.step("ingest"):
        files_df = landing.stream_listing(
            spark, folder, journal=warehouse.reviews.checkpoint("landing-journal")
        )
        process_available_batches(files_df, warehouse.reviews, "landing", load_batch)
        if not reports:
            store.load_listed(unstreamed_df, folder, strict=strict)
    with run.step("flatten"):
        store.refresh_flat(strict=strict_types)
    if audit:
        with run.step("audit"):
            store.audit(strict=True)


def flatten_file_stream(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Flatten a stream of review files and append the rows to ``streamed_flat_reviews``, without a full rebuild.

    Malformed files are recorded in the quarantine table ``unflattened_files`` with ``reason`` set to 'broken'.
    """
    flat_table = warehouse.reviews.load_table(STREAMED_FLAT_REVIEWS)
    quarantine_table = warehouse.quarantine.load_table(UNFLATTENED_FILES)

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        reviews_df = reviews.reviews(
            reviews.file_records(ensure_parallelism(batch_df, "file_name")),
            keep_empty=True,
        )
        flat_df = reviews.explode_tags(
            reviews_df.filter("review_index IS NOT NULL OR NOT is_sound")
        )
        annotated_df = flat_df.withColumns(
            {"flattened_at": audit_timestamp(), "reason": lit("broken")}
        )
        staged_valid, staged_malformed = flat_table.stage_split(
            annotated_df, "NOT is_sound"
        )
        quarantine_table.publish(
            staged_malformed.only("file_name", "modified_at", "reason"), load_id
        )
        flat_table.publish(
            staged_valid.only(
                *reviews.FLAT_POSITION, *reviews.FLAT_COLUMNS, "flattened_at"
            ),
            load_id,
        )

    process_available_batches(files_df, warehouse.reviews, "flatten", append_batch)


def flatten_landing_folder(warehouse: Warehouse, folder: str) -> None:
    """Run ``flatten_file_stream`` on a landing directory and quarantine skipped files as 'empty' or 'hidden_name'."""
    flatten_file_stream(warehouse, landing.stream_files(warehouse.spark, folder))
    quarantine_table = warehouse.quarantine.load_table(UNFLATTENED_FILES)
    skipped_df = landing.list_unstreamed_files(warehouse.spark, folder).selectExpr(
        "file_name",
        "modified_at",
        "IF(size_bytes = 0, 'empty', 'hidden_name') AS reason",
    )
    staged = quarantine_table.stage(
        skipped_df.subtract(quarantine_table.read())
        if quarantine_table.exists()
        else skipped_df
    )
    if staged.rows:
        quarantine_table.publish(staged, new_load_id())


def track_book_ratings(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Incrementally update ``book_ratings`` from a stream of files, which may arrive out of order.

    The state holds the current version of each review and daily totals per book, so an edit can retract a book's
    latest review date. Each batch logs its changes to both first, then applies them to the affected key ranges,
    which is safe to retry after a failure. The cost therefore scales with the batch size, not the full history.
    """
    layer = warehouse.reviews
    book_range_key = "xxhash64(book_id)"
    changes_table = layer.load_table(RATING_CHANGES)
    daily_changes_table = layer.load_table(RATING_DAY_CHANGES)
    versions_table = layer.ranged_table(RATED_VERSIONS, "xxhash64(review_id)")
    daily_table = layer.ranged_table(RATING_DAYS, book_range_key)
    ratings_table = layer.ranged_table(BOOK_RATINGS, book_range_key)

    def update_ratings(batch_df: DataFrame, load_id: str) -> None:
        if not changes_table.has_load(load_id):
            incoming_df = reviews.reviews(
                reviews.documents(ensure_parallelism(batch_df, "file_name"))
            )
            incoming_df = materialize(
                reviews.current_reviews(incoming_df, *_RATING_COLUMNS), "versions"
            )
            existing_df = (
                versions_table.read_around(incoming_df)
                if versions_table.exists()
                else incoming_df.limit(0)
            )
            changes_table.add_load(_rating_changes(incoming_df, existing_df), load_id)
        changes_df = changes_table.read_load(load_id)
        versions_table.upsert(
            changes_df.select("review_id"), changes_df.filter("sign = 1").drop("sign")
        )

        rated_df = changes_df.filter(f"book_id IS NOT NULL AND {reviews.HAS_RATING}")
        increments_df = rated_df.selectExpr(
            "book_id",
            "struct(submitted_at) AS day",
            "sign AS reviews",
            "sign * rating AS rating_sum",
        )
        apply_increments_once(
            daily_table, daily_changes_table, load_id, increments_df, ["book_id", "day"]
        )
        book_ids_df = (
            daily_changes_table.read_load(load_id).select("book_id").distinct()
        )
        ratings_table.upsert(
            book_ids_df,
            _sum_ratings(
                daily_table.read_around(book_ids_df).join(
                    book_ids_df, "book_id", "left_semi"
                )
            ),
        )

    process_available_batches(files_df, layer, "ratings", update_ratings)


def _rating_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return a changelog of newly current review versions (``sign`` 1) and the versions they supersede (-1)."""
    matched_df = existing_df.join(
        incoming_df.select("review_id"), "review_id", "left_semi"
    )
    columns_sql = ", ".join(_RATING_COLUMNS)
    order_sql = ", ".join(reviews.EXPORT_ORDER)
    previous_df = matched_df.selectExpr(
        "review_id",
        f"struct({columns_sql}, -1 AS sign) AS retraction",
        f"struct({order_sql}) AS known_version",
    )
    return (
        incoming_df.join(previous_df, "review_id", "left")
        .filter(f"known_version IS NULL OR struct({order_sql}) > known_version")
        .selectExpr(
            "review_id",
            f"explode(array(struct({columns_sql}, 1 AS sign), retraction)) AS change",
        )
        .filter("change IS NOT NULL")
        .select("review_id", "change.*")
    )


def _sum_ratings(daily_df: DataFrame) -> DataFrame:
    return (
        daily_df.filter("reviews > 0")
        .groupBy("book_id")
        .agg(
            expr("sum(reviews) AS reviews"),
            expr("sum(rating_sum) AS rating_sum"),
            expr("sum(rating_sum) / sum(reviews) AS avg_rating"),
            expr("max(day.submitted_at) AS last_submitted_at"),
        )
    )
