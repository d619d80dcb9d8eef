"""Queries that load the archived review files into a warehouse and export them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from carrel.jobs import review_store
from carrel.jobs.review_store import MalformedFileError, ReviewStore
from carrel.jobs.run_log import FAILED, SUCCEEDED, Run
from carrel.plans import reviews
from carrel.queries.inputs import read_all_reviews, split_out_of_order, review_files
from carrel.queries.shared_sql import REVIEWS, union_sql
from carrel.runtime.scratch import materialize, create_scratch_folder
from carrel.sources import landing
from carrel.sources.tables import create_small_df
from carrel.sources.warehouse import Warehouse

_JOINED_TAGS = "array_join(nullif(array_compact(tags), array()), '|') AS tags"


def _restore_to_landing(files: DataFrame) -> str:
    folder = create_scratch_folder(files.sparkSession, "landing")
    landing.restore_files(files, folder)
    return folder


def list_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the review files to a landing folder and list its contents."""
    return landing.list_files(spark, _restore_to_landing(review_files(spark, data_dir)))


LIST_STAGE_FILES_SQL = """
SELECT file_name, strlen(content) AS size_bytes, date_trunc('second', modified_at) AS modified_at FROM review_files
"""


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the review files to a landing folder, load it twice, and return the stored raw documents."""
    folder = _restore_to_landing(review_files(spark, data_dir))
    store = ReviewStore(Warehouse.scratch(spark))
    store.load_folder(folder)
    store.load_folder(folder)
    return reviews.entries(store.documents()).selectExpr(
        "file_name",
        "entry_index",
        "book_id",
        "array_join(sort_array(map_keys(try_variant_get(raw_data, '$', 'map<string, variant>'))), ',') AS key_names",
        "coalesce(to_json(raw_data), 'null') AS raw_json",
    )


def ingest_abort_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month's files as one batch in strict mode, and report which loads succeeded or were aborted."""
    files = review_files(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_month = expr("trunc(modified_at, 'month')")
    folder = _restore_to_landing(
        files.withColumn("file_name", concat_ws("/", load_month, "file_name"))
    )

    store, load_results = ReviewStore(warehouse), []
    for (month,) in sorted(files.select(load_month).distinct().collect()):
        try:
            with Run(warehouse).step("ingest"):
                report, state = (
                    store.load_folder(f"{folder}/{month}", strict=True),
                    SUCCEEDED,
                )
        except MalformedFileError as error:
            report, state = error.report, FAILED
        load_results.append(
            (month, report.files, report.broken_files, state, report.first_broken_file)
        )

    schema = "load_month date, files bigint, broken_files bigint, state string, first_broken_file string"
    entry_counts = (
        store.documents()
        .groupBy(load_month.alias("load_month"))
        .agg(expr("count(*) AS entries_loaded"))
    )
    return (
        create_small_df(spark, load_results, schema)
        .join(entry_counts, "load_month", "left")
        .fillna(0, ["entries_loaded"])
    )


INGEST_ABORT_ON_ERROR_SQL = f"""
WITH {REVIEWS}
SELECT date_trunc('month', modified_at)::DATE AS load_month, count(*) AS files,
    count(*) FILTER (NOT is_sound) AS broken_files,
    CASE WHEN bool_and(is_sound) THEN 'SUCCEEDED' ELSE 'FAILED' END AS state,
    min(file_name) FILTER (NOT is_sound) AS first_broken_file,
    (CASE WHEN bool_and(is_sound) THEN sum(json_array_length(CASE WHEN is_sound THEN content END)) ELSE 0 END)::BIGINT
        AS entries_loaded
FROM judged_files GROUP BY load_month
"""


def reviews_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files and build the flat table: one typed row per review and tag."""
    store = ReviewStore(Warehouse.scratch(spark))
    store.load(review_files(spark, data_dir))
    store.refresh_flat()
    return store.flat.read().select(*reviews.FLAT_COLUMNS)


REVIEWS_FLATTENED_SQL = f"""
WITH {REVIEWS}
SELECT book_id, isbn, title, export_batch_id, generated_at,
    review_id, reviewer_name, rating, comment, submitted_at, verified_loan, tag
FROM flat_rows
"""


def audit_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the flat table against the raw table after a reload has made it stale, and again after a refresh."""
    files = review_files(spark, data_dir)
    store = ReviewStore(Warehouse.scratch(spark))
    store.load(files.filter("modified_at < TIMESTAMP_NTZ '2026-07-01'"))
    store.refresh_flat()
    store.load(
        files.filter("modified_at >= TIMESTAMP_NTZ '2026-02-01'"), full_reload=True
    )
    stale_audit = store.audit().selectExpr("'stale' AS stage", "*")
    store.load(files)
    store.refresh_flat()
    return stale_audit.union(store.audit().selectExpr("'refreshed' AS stage", "*"))


AUDIT_STORED_REVIEWS_SQL = f"""
WITH {REVIEWS},
stages(stage, raw_from, flat_before) AS (
    VALUES ('stale', DATE '2026-02-01', DATE '2026-07-01'), ('refreshed', '-infinity', 'infinity')
),
paired AS (
    SELECT stage, export_batch_id, review_id, 0 AS entries, count(*) FILTER (modified_at >= raw_from) AS due,
        count(*) FILTER (modified_at < flat_before) AS kept
    FROM flat_rows, stages GROUP BY stage, {", ".join(reviews.FLAT_COLUMNS)}
    UNION ALL SELECT stage, export_batch_id, NULL, 1, 0, 0 FROM entries, stages WHERE modified_at >= raw_from
)
SELECT stage, export_batch_id, sum(entries)::BIGINT AS raw_entries, sum(due)::BIGINT AS expected_rows,
    sum(kept)::BIGINT AS flat_rows, count(DISTINCT review_id) FILTER (kept > 0) AS distinct_reviews,
    sum(greatest(due - kept, 0))::BIGINT AS missing_rows, sum(greatest(kept - due, 0))::BIGINT AS surplus_rows,
    missing_rows + surplus_rows = 0 AS in_sync
FROM paired GROUP BY stage, export_batch_id
"""

# Maps each lineage column to its name in the inventory report.
_LINEAGE_NAMES = {
    "file_name": "_stg_file_name",
    "loaded_at": "_stg_loaded_at",
    "flattened_at": "_flattened_at",
}


def review_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the review files, and report the stored tables' columns, row counts and null counts."""
    store = ReviewStore(Warehouse.scratch(spark))
    store.load(review_files(spark, data_dir))
    store.refresh_flat()
    is_reported = col("column_name").isin(
        "raw_data", *reviews.FLAT_COLUMNS, *_LINEAGE_NAMES
    )
    return (
        store.inventory()
        .filter(is_reported)
        .replace(_LINEAGE_NAMES, subset="column_name")
    )


REVIEW_TABLE_INVENTORY_SQL = f"WITH {REVIEWS}\n" + union_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) FILTER ({is_null}) AS null_count FROM {"entries" if table == "raw_reviews" else "flat_rows"}"""
    for table, column, data_type, is_null in [
        (
            "raw_reviews",
            "raw_data",
            "variant",
            "coalesce(json_type(entry), 'NULL') = 'NULL'",
        ),
        ("raw_reviews", "_stg_file_name", "string", "false"),
        ("raw_reviews", "_stg_loaded_at", "timestamp_ntz", "false"),
        ("flat_reviews", "_flattened_at", "timestamp_ntz", "false"),
        *(
            ("flat_reviews", column, data_type, f"{column} IS NULL")
            for column, data_type in {
                **reviews.ENTRY_FIELDS,
                **reviews.REVIEW_FIELDS,
                "tag": "string",
            }.items()
        ),
    ]
)


def upsert_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a recent batch and then a late-arriving one into the current reviews table, and return its rows."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_out_of_order(review_files(spark, data_dir)):
        review_store.merge_current_reviews(warehouse, batch)
    return warehouse.reviews.read(review_store.CURRENT_REVIEWS_TABLE).selectExpr(
        "review_id",
        "file_name",
        "book_id",
        "export_batch_id",
        "reviewer_name",
        "rating",
        "comment",
        "submitted_at",
        "verified_loan",
        _JOINED_TAGS,
    )


UPSERT_CURRENT_REVIEWS_SQL = f"""
WITH {REVIEWS}
SELECT review_id, file_name, book_id, export_batch_id, reviewer_name, rating, comment, submitted_at, verified_loan,
    CASE WHEN len(given_tags) > 0 THEN array_to_string(given_tags, '|') END AS tags
FROM current_reviews
"""


def export_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current reviews as JSON files by batch, and read them back with the ingestion parser."""
    current_reviews = materialize(
        reviews.current_reviews(read_all_reviews(spark, data_dir)), "current-reviews"
    )
    export_path = review_store.export_reviews(
        current_reviews, create_scratch_folder(spark, "export")
    )
    return reviews.reviews(
        reviews.documents(landing.read_files(spark, export_path))
    ).selectExpr(
        *reviews.ENTRY_FIELDS,
        *reviews.REVIEW_FIELDS,
        "tags IS NOT NULL AS has_tags_key",
        _JOINED_TAGS,
    )


EXPORT_REVIEW_BATCHES_SQL = f"""
WITH {REVIEWS}
SELECT book_id, isbn, title, export_batch_id, generated_at,
    review_id, reviewer_name, rating, comment, submitted_at, verified_loan,
    coalesce(len(given_tags) > 0, false) AS has_tags_key,
    CASE WHEN has_tags_key THEN array_to_string(given_tags, '|') END AS tags
FROM current_reviews
"""
