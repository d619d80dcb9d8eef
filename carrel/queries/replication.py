"""Queries that replicate the lending tables into the warehouse and profile the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrel.jobs import build, replication
from carrel.model import LOANS, TABLES
from carrel.plans import profiles
from carrel.queries.inputs import review_files, source_without_staff
from carrel.queries.shared_sql import (
    CORE_TABLES,
    REVIEWS,
    ROLE_GRANTS,
    TABLE_COUNTS,
    union_sql,
)
from carrel.sources.warehouse import Warehouse


def replicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all tables twice, and count the rows and nulls of every stored column."""
    source = source_without_staff(spark, data_dir, as_found=True)
    raw_layer = Warehouse.scratch(spark).raw
    replication.replicate(source, raw_layer)
    loads = replication.replicate(source, raw_layer)
    return profiles.null_profile(raw_layer, [load.table.upper() for load in loads])


REPLICATE_TABLES_SQL = union_sql(
    f"""SELECT '{table.upper()}' AS table_name, '{column.upper()}' AS column_name, {load_order} AS load_order,
        count(*) AS row_count, count(*) - count({column}) AS null_count FROM {table}"""
    for load_order, table in enumerate(CORE_TABLES, start=1)
    for column in TABLES[table].columns
)


def replicate_one_table(
    spark: SparkSession, data_dir: str, table: str = LOANS.name
) -> DataFrame:
    """Replicate one table twice, and read it back with the source's column names."""
    source = source_without_staff(spark, data_dir, as_found=True)
    raw_layer = Warehouse.scratch(spark).raw
    replication.replicate(source, raw_layer, [table])
    replication.replicate(source, raw_layer, [table])
    replica_df = raw_layer.read(table)
    return replica_df.toDF(*[name.lower() for name in replica_df.columns])


REPLICATE_ONE_TABLE_SQL = "SELECT * FROM loans"


def replication_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all tables, and compare fingerprints to verify that each replica matches its source."""
    source = source_without_staff(spark, data_dir, as_found=True)
    raw_layer = Warehouse.scratch(spark).raw
    return profiles.compare_copies(
        source,
        raw_layer,
        [load.table for load in replication.replicate(source, raw_layer)],
    )


REPLICATION_AUDIT_SQL = f"""
WITH {TABLE_COUNTS}
SELECT table_name, row_count AS source_rows, row_count AS copied_rows, true AS is_identical FROM table_counts
"""


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate and annotate the tables, and list their stored columns, types, comments and row counts."""
    raw_layer = Warehouse.scratch(spark).raw
    replication.replicate(
        source_without_staff(spark, data_dir, as_found=True), raw_layer
    )
    raw_layer.table("PENALTIES").set_comment("Fees on late or damaged loans")
    raw_layer.table("USERS").set_comment("Contact phone", column="PHONE")
    return profiles.inventory(raw_layer)


TABLE_INVENTORY_SQL = f"""
WITH {TABLE_COUNTS}
SELECT upper(table_name) AS table_name, upper(column_name) AS column_name, ordinal_position::INT AS position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
    row_count,
    CASE WHEN table_name = 'penalties' THEN 'Fees on late or damaged loans' END AS table_comment,
    CASE WHEN table_name = 'users' AND column_name = 'phone' THEN 'Contact phone' END AS column_comment
FROM information_schema.columns JOIN table_counts USING (table_name)
"""


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse, stopping after the ingest step and then resuming, and return row counts per table."""
    warehouse = Warehouse.scratch(spark)
    source = source_without_staff(spark, data_dir, as_found=True)
    files = review_files(spark, data_dir)
    build.build(warehouse, source, files, "first-build", stop_after="ingest")
    return build.build(warehouse, source, files, "first-build")


BUILD_WAREHOUSE_SQL = f"""
WITH {TABLE_COUNTS}, {ROLE_GRANTS}, {REVIEWS}
SELECT 'raw' AS layer, table_name, row_count FROM table_counts
UNION ALL SELECT role, table_name, row_count FROM role_grants WHERE granted
UNION ALL SELECT 'reviews', 'raw_reviews', count(*) FROM entries
UNION ALL SELECT 'reviews', 'flat_reviews', count(*) FROM flat_rows
"""
