"""Queries that replay stored rows through the streaming jobs, restarting the stream between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from carrel.jobs.fees import OUTCOMES_TABLE
from carrel.jobs.review_store import FLAT_REVIEWS_TABLE
from carrel.model import LOANS, PAYMENT_REQUESTS, REVIEW_FILES
from carrel.plans.circulation import LOAN_MONTH
from carrel.plans.reviews import FLAT_COLUMNS
from carrel.queries.ingest import REVIEWS_FLATTENED_SQL
from carrel.queries.inputs import (
    split_by_period,
    read,
    read_source_table,
    split_out_of_order,
    replay_deliveries,
    review_files,
    create_scratch_warehouse,
)
from carrel.queries.shared_sql import REVIEWS, priced_sql
from carrel.runtime.scratch import create_scratch_folder
from carrel.sources.landing import restore_files
from carrel.sources.warehouse import Warehouse
from carrel.streaming import loans, payments, reviews


def _request_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_period(
        read_source_table(spark, data_dir, PAYMENT_REQUESTS.name), "received_at"
    )


def _file_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    oldest_batch, *later_batches = split_by_period(
        read_source_table(spark, data_dir, REVIEW_FILES.name), "modified_at"
    )
    return [*later_batches, oldest_batch]


def ingest_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly review job on recent files, late files and no new input, then return the flattened table."""
    warehouse = Warehouse.scratch(spark)
    landing_folder = create_scratch_folder(spark, "landing")
    for batch in split_out_of_order(review_files(spark, data_dir)):
        restore_files(batch, landing_folder)
        reviews.ingest_then_refresh(warehouse, landing_folder)
    reviews.ingest_then_refresh(warehouse, landing_folder)
    return warehouse.reviews.read(FLAT_REVIEWS_TABLE).select(*FLAT_COLUMNS)


INGEST_THEN_REFRESH_SQL = REVIEWS_FLATTENED_SQL


def stream_flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a stream of review files, and return each row with its source file and position."""
    warehouse = Warehouse.scratch(spark)
    batches = _file_deliveries(spark, data_dir)
    replay_deliveries(
        batches,
        REVIEW_FILES,
        lambda stream_df: reviews.flatten_file_stream(warehouse, stream_df),
    )
    return (
        warehouse.reviews.load_table(reviews.STREAMED_FLAT_REVIEWS)
        .read()
        .select(
            "file_name",
            "entry_index",
            "review_index",
            "tag_index",
            "book_id",
            "export_batch_id",
            "review_id",
            "rating",
            "submitted_at",
            "tag",
        )
    )


STREAM_FLATTEN_REVIEWS_SQL = f"""
WITH {REVIEWS}
SELECT file_name, entry_index, review_index, tag_index, book_id, export_batch_id, review_id, rating, submitted_at, tag
FROM flat_rows
"""


def stream_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each book's ratings from a stream of review files, and return the final state."""
    warehouse = Warehouse.scratch(spark)
    batches = _file_deliveries(spark, data_dir)
    replay_deliveries(
        batches,
        REVIEW_FILES,
        lambda stream_df: reviews.track_book_ratings(warehouse, stream_df),
    )
    return warehouse.reviews.read(reviews.BOOK_RATINGS)


STREAM_BOOK_RATINGS_SQL = f"""
WITH {REVIEWS}
SELECT book_id, count(*) AS reviews, sum(rating)::BIGINT AS rating_sum, avg(rating) AS avg_rating,
    max(submitted_at) AS last_submitted_at
FROM current_reviews WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY book_id
"""


def stream_settle_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle penalties from a stream of payment requests, and return those that the stream marked as paid."""
    layer = create_scratch_warehouse(spark, data_dir, "penalties").lending
    replay_deliveries(
        _request_deliveries(spark, data_dir),
        PAYMENT_REQUESTS,
        lambda stream_df: payments.settle_payment_stream(layer, stream_df),
    )
    paid_requests = (
        layer.load_table(OUTCOMES_TABLE)
        .read()
        .filter("outcome = 'paid'")
        .select("penalty_id", "request_id")
    )
    return paid_requests.join(
        layer.read("penalties").selectExpr("id AS penalty_id", "paid_at", "total_fee"),
        "penalty_id",
    )


STREAM_SETTLE_PENALTIES_SQL = f"""
SELECT penalty_id, request_id, payment_date AS paid_at, fee AS total_fee
FROM {priced_sql("SELECT * FROM payment_requests JOIN penalties ON id = penalty_id WHERE NOT paid")}
WHERE fee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY penalty_id ORDER BY received_at, payment_date, request_id) = 1
"""


def stream_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate, late and unknown-penalty requests per hour in a stream of payment requests."""
    layer = Warehouse.scratch(spark).lending
    penalties = read_source_table(spark, data_dir, "penalties")
    replay_deliveries(
        _request_deliveries(spark, data_dir),
        PAYMENT_REQUESTS,
        lambda stream_df: payments.count_hourly_requests(layer, stream_df, penalties),
    )
    return layer.read(payments.HOURLY_REQUESTS)


STREAM_HOURLY_REQUESTS_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries, count(*) FILTER (is_new) AS new_requests,
    count(*) FILTER (NOT is_new) AS redeliveries,
    count(*) FILTER (is_new AND payment_date < received_at::DATE) AS late_requests,
    count(*) FILTER (is_new AND id IS NULL) AS unknown_penalty
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, penalty_id, payment_date ORDER BY received_at) = 1 AS is_new
    FROM payment_requests LEFT JOIN penalties ON id = penalty_id
)
GROUP BY hour_start
"""


def stream_validate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of loans, quarantine the invalid ones, and return counts by month and outcome."""
    warehouse = Warehouse.scratch(spark)
    source_loans, copies, users = read(spark, data_dir, "loans", "copies", "users")
    batches = split_by_period(source_loans, "loan_date")
    replay_deliveries(
        batches,
        LOANS,
        lambda stream_df: loans.validate_loan_stream(
            warehouse, stream_df, copies, users
        ),
    )
    accepted_loans = (
        warehouse.lending.load_table(loans.ACCEPTED_LOANS)
        .read()
        .withColumn("outcome", lit("accepted"))
    )
    return (
        accepted_loans.unionByName(
            warehouse.quarantine.load_table(loans.REJECTED_LOANS).read()
        )
        .groupBy(expr(f"{LOAN_MONTH} AS month"), "outcome")
        .agg(
            expr("count(*) AS loans"),
            expr("min(id) AS min_loan_id"),
            expr("max(id) AS max_loan_id"),
        )
    )


STREAM_VALIDATE_LOANS_SQL = """
SELECT date_trunc('month', loan_date)::DATE AS month,
    CASE WHEN l.id IS NULL OR copy_id IS NULL OR user_id IS NULL OR librarian_id IS NULL
              OR loan_date IS NULL OR due_date IS NULL THEN 'missing_value'
         WHEN due_date < loan_date THEN 'due_before_loan' WHEN c.id IS NULL THEN 'unknown_copy'
         WHEN u.id IS NULL THEN 'unknown_user' ELSE 'accepted' END AS outcome,
    count(*) AS loans, min(l.id) AS min_loan_id, max(l.id) AS max_loan_id
FROM loans l LEFT JOIN copies c ON c.id = copy_id LEFT JOIN users u ON u.id = user_id GROUP BY ALL
"""
