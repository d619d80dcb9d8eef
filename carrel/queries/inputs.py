"""Shared helpers for reading and preparing query inputs from a data folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carrel.functions.literals import sql_literal
from carrel.model import OPTIONAL_TABLES, REVIEW_FILES, TableSpec
from carrel.plans import reviews
from carrel.plans.catalog import enrich_copies, filter_valid_links
from carrel.runtime.scratch import create_scratch_folder
from carrel.runtime.sizing import ensure_parallelism
from carrel.sources.tables import ParquetFolder
from carrel.sources.warehouse import Warehouse
from carrel.streaming.feeds import read_feed

TODAY = date(2026, 9, 1)
"""Default as-of date for queries: the day after the latest records in the data folder."""

SEED = 7
LATE_DELIVERY_BEFORE = datetime(2026, 5, 1)


def read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_source_table(spark, data_dir, table) for table in tables]


def read_source_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    return ParquetFolder(spark, data_dir).read(table)


def source_without_staff(
    spark: SparkSession, data_dir: str, *, as_found: bool = False
) -> ParquetFolder:
    """Return a source limited to the ten core tables, so that reports match with or without the optional staff data."""
    return ParquetFolder(spark, data_dir, as_found, withheld=OPTIONAL_TABLES)


def read_enriched_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read copies joined to their edition and book, dropping unmatched copies."""
    return enrich_copies(*read(spark, data_dir, "copies", "editions", "books"))


def read_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct book-category links that reference an existing category."""
    links, categories = read(spark, data_dir, "books_categories", "categories")
    return filter_valid_links(links, "category_id", categories)


def review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived export files, partitioned for parallel parsing."""
    return ensure_parallelism(
        read_source_table(spark, data_dir, REVIEW_FILES.name), "file_name"
    )


def read_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON documents from the well-formed review files."""
    return reviews.documents(review_files(spark, data_dir))


def read_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every review in the well-formed files as a typed row, including duplicates."""
    return reviews.reviews(read_review_documents(spark, data_dir))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, table: str
) -> Warehouse:
    """Create a scratch warehouse with a copy of one table in its lending layer."""
    warehouse = Warehouse.scratch(spark)
    warehouse.lending.table(table).replace(read_source_table(spark, data_dir, table))
    return warehouse


def split_out_of_order(files: DataFrame) -> list[DataFrame]:
    """Split review files into two out-of-order batches: recent files first, then older ones."""
    is_late = f"modified_at < {sql_literal(LATE_DELIVERY_BEFORE)}"
    return [files.filter(f"NOT {is_late}"), files.filter(is_late)]


def split_by_period(
    df: DataFrame, time_column: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split all rows into batches of roughly equal size that cover consecutive date ranges of `time_column`."""
    epoch_day = f"unix_date(date({time_column}))"
    quantiles = ", ".join(str(i / num_batches) for i in range(1, num_batches))
    boundaries = (
        df.selectExpr(
            f"percentile_approx({epoch_day}, array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    batch_index = " + ".join(
        ["0", *(f"IF({epoch_day} > {boundary}, 1, 0)" for boundary in boundaries)]
    )
    return [df.filter(f"{batch_index} = {i}") for i in range(num_batches)]


def replay_deliveries(
    batches: Sequence[DataFrame], spec: TableSpec, job: Callable[[DataFrame], None]
) -> None:
    """Append each batch to a feed folder, restarting the streaming job after each write."""
    spark = batches[0].sparkSession
    folder = create_scratch_folder(spark, "feed")
    for batch in batches:
        batch.write.mode("append").parquet(folder)
        job(read_feed(spark, folder, spec))
