"""End-to-end warehouse build from the relational source and the review files."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame

from carrel.errors import ReconciliationError
from carrel.jobs import access
from carrel.jobs.replication import replicate
from carrel.jobs.review_store import (
    FLAT_REVIEWS_TABLE,
    RAW_REVIEWS_TABLE,
    ReviewStore,
    to_file_listing,
)
from carrel.jobs.run_log import Run
from carrel.operators.joins import union_all
from carrel.plans.profiles import row_counts
from carrel.plans.reviews import flatten
from carrel.runtime.session import run_concurrently
from carrel.sources import landing
from carrel.sources.tables import Source, relational_tables, create_small_df
from carrel.sources.warehouse import Warehouse

_COUNTS_SCHEMA = (
    "layer string NOT NULL, table_name string NOT NULL, row_count bigint NOT NULL"
)


def build(
    warehouse: Warehouse,
    source: Source,
    review_files: DataFrame | str,
    run_id: str,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Replicate, ingest, flatten, publish and validate, stopping at the first failure.

    Returns the row counts from ``get_row_counts``, or None if ``stop_after`` ends the run before the last stage.
    ``review_files`` is a landing folder path or a DataFrame of archived files.
    Rerunning with the same ``run_id`` skips completed stages. Every stage is idempotent, so retrying
    one that was interrupted does not duplicate rows.
    """
    store = ReviewStore(warehouse)
    stages = {
        "replicate": lambda: replicate(source, warehouse.raw),
        "ingest": lambda: (
            store.load_folder if isinstance(review_files, str) else store.load
        )(review_files),
        "flatten": store.refresh_flat,
        "publish": lambda: access.publish(warehouse),
        "validate": lambda: validate(warehouse, source, review_files),
    }
    results = Run(warehouse, run_id).resume(stages, stop_after)
    if stop_after not in (None, "validate"):
        return None
    return results["validate"] if "validate" in results else get_row_counts(warehouse)


def get_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for the raw, review and role tables."""
    tables_by_layer = {
        "raw": warehouse.raw.table_names(),
        "reviews": [RAW_REVIEWS_TABLE, FLAT_REVIEWS_TABLE],
    }
    tables_by_layer |= {
        role: warehouse.layer(role).table_names() for role in access.PUBLISHED_ROLES
    }
    return union_all(
        row_counts(warehouse.layer(layer), table_names).selectExpr(
            f"'{layer}' AS layer", "*"
        )
        for layer, table_names in tables_by_layer.items()
        if table_names
    )


def validate(
    warehouse: Warehouse, source: Source, review_files: DataFrame | str
) -> DataFrame:
    """Reconcile each stored table's row count against its source, raising ``ReconciliationError`` on a mismatch.

    Returns the collected ``get_row_counts`` result, so reporting it does not rescan any table.
    Review files are not reparsed: each must have been processed by a load, which recorded its entry count.
    """
    store = ReviewStore(warehouse)
    is_folder = isinstance(review_files, str)

    def get_expected_review_counts() -> dict[tuple[str, str], int]:
        listing_df = (
            landing.list_deliveries(warehouse.spark, review_files)
            if is_folder
            else to_file_listing(review_files)
        )
        if unprocessed_count := store.unseen(listing_df).count():
            raise ReconciliationError(
                f"{unprocessed_count} review files have not been loaded"
            )
        flat_count = flatten(store.documents()).count()
        return {
            ("reviews", RAW_REVIEWS_TABLE): store.entries_found(),
            ("reviews", FLAT_REVIEWS_TABLE): flat_count,
        }

    def get_expected_table_counts() -> dict[tuple[str, str], int]:
        return {
            (layer, table): row_count
            for table, row_count in row_counts(
                source, relational_tables(source)
            ).collect()
            for layer in (
                "raw",
                *(
                    role
                    for role in access.PUBLISHED_ROLES
                    if access.is_granted(role, table)
                ),
            )
        }

    review_counts, table_counts = run_concurrently(
        warehouse.spark, call, [get_expected_review_counts, get_expected_table_counts]
    )
    count_rows = get_row_counts(warehouse).collect()
    actual_counts = {
        (layer, table): row_count for layer, table, row_count in count_rows
    }
    mismatches = [
        (
            f"{layer}.{table} has {actual} rows instead of {expected}"
            if actual is not None
            else f"{layer}.{table} is missing"
        )
        for (layer, table), expected in (review_counts | table_counts).items()
        if (actual := actual_counts.get((layer, table))) != expected
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))
    return create_small_df(warehouse.spark, count_rows, _COUNTS_SCHEMA)
