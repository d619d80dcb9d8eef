"""Synthetic tables that match the size and keys of a real dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carrel.jobs.review_store import export_reviews
from carrel.operators.joins import union_all
from carrel.plans import reviews
from carrel.queries.inputs import SEED, TODAY, read, read_source_table
from carrel.runtime.scratch import create_scratch_folder
from carrel.sources.landing import read_files
from carrel.sources.warehouse import Warehouse
from carrel.synth.library import StandInLibrary
from carrel.synth.reviews import generate_review_batches
from carrel.synth.tables import ROWS_PER_UNIT

EXPORT_MONTHS = tuple(date(2026, month, 1) for month in range(4, 9))


def _create_synthetic_library(
    spark: SparkSession, seed: int, today: date
) -> StandInLibrary:
    return StandInLibrary(Warehouse.scratch(spark).lending, seed, today)


def _scale_factor(spark: SparkSession, data_dir: str) -> int:
    return -(
        -read_source_table(spark, data_dir, "books").count() // ROWS_PER_UNIT["books"]
    )


def seed_lending_database(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Write a full synthetic lending database scaled to the source catalog, and return per-table counts and checks."""
    library = _create_synthetic_library(spark, seed, today)
    report = library.write_all(_scale_factor(spark, data_dir))
    metric_exprs = {
        "users": "count(phone) AS phones",
        "loans": "count_if(returned_at > due_date) AS late_returns",
    }
    metric_dfs = (
        library.layer.read(name).selectExpr(f"'{name}' AS table_name", sql)
        for name, sql in metric_exprs.items()
    )
    return report.join(union_all(metric_dfs), "table_name", "left")


def synth_dimensions(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Write synthetic authors, categories, books, users and librarians, scaled to the source catalog."""
    library = _create_synthetic_library(spark, seed, today)
    library.write_dimensions(_scale_factor(spark, data_dir))
    person_columns = ["name AS label", "status AS variant", "email"]
    columns_by_table = {
        "authors": ["name AS label"],
        "categories": ["name AS label"],
        "books": ["title AS label", "original_language AS variant"],
        "users": person_columns,
        "librarians": person_columns,
    }
    return union_all(
        library.layer.read(table).selectExpr(f"'{table}' AS table_name", "id", *columns)
        for table, columns in columns_by_table.items()
    )


def synth_book_links(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Write synthetic bridge tables that link each book to one or two authors and categories."""
    return _create_synthetic_library(spark, seed, TODAY).write_book_links(
        *read(spark, data_dir, "books", "authors", "categories")
    )


def synth_editions_and_copies(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Write synthetic editions and copies for the source books, and return the copies."""
    library = _create_synthetic_library(spark, seed, today)
    library.write_editions_and_copies(read_source_table(spark, data_dir, "books"))
    editions = library.layer.read("editions").selectExpr(
        "id AS edition_id", "book_id", "language"
    )
    return (
        library.layer.read("copies")
        .join(editions, "edition_id")
        .selectExpr(
            "id AS copy_id",
            "edition_id",
            "book_id",
            "language",
            "inventory_code",
            "status",
        )
    )


def synth_loans(
    spark: SparkSession, data_dir: str, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Write synthetic loans that match the source row count and reference the real copies, users and librarians."""
    loans, copies, users = read(spark, data_dir, "loans", "copies", "users")
    librarians = loans.selectExpr("librarian_id AS id").dropna().distinct()
    library = _create_synthetic_library(spark, seed, today)
    library.write_loans(loans.count(), copies, users, librarians)
    return library.layer.read("loans").selectExpr(
        "*", "datediff(due_date, loan_date) AS term_days"
    )


def synth_review_batches(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Write five monthly synthetic review exports for the source books, and return summary counts per batch."""
    review_batches = generate_review_batches(
        read_source_table(spark, data_dir, "books"), EXPORT_MONTHS, seed
    )
    files = read_files(
        spark, export_reviews(review_batches, create_scratch_folder(spark, "export"))
    )
    return (
        reviews.reviews(reviews.documents(files))
        .groupBy("export_batch_id", "generated_at")
        .agg(
            expr("count_if(review_index = 0) AS entries"),
            expr("count(*) AS reviews"),
            expr("count_if(rating = 5) AS five_star"),
            expr("count_if(verified_loan) AS verified"),
            expr("count_if(tags IS NULL) AS untagged"),
            expr(
                "count_if(review_index = 0) - count(DISTINCT book_id) AS repeated_books"
            ),
            expr("count(*) - count(DISTINCT review_id) AS repeated_review_ids"),
        )
    )
