"""Data-quality reports for the lending tables. ``tables`` maps table names to DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carrel.model import LOANS, SPECS, TABLES
from carrel.operators import constraints
from carrel.operators.joins import join_dimension, join_dimensions, union_all
from carrel.runtime.scratch import materialize, materialize_if_large
from carrel.runtime.session import run_concurrently

Tables = Mapping[str, DataFrame]

_ROW_ID = "try_cast(row_key AS BIGINT) AS row_id"


def _collect_row_violations(tables: Tables, *kinds: str) -> DataFrame:
    reports = []
    for name, df in tables.items():
        if checks := [
            check
            for check in constraints.row_checks(SPECS[name])
            if check.kind in kinds
        ]:
            violations = constraints.find_row_violations(df, SPECS[name], checks)
            reports.append(violations.selectExpr(f"'{name}' AS table_name", "*"))
    return union_all(reports)


def find_missing_values(tables: Tables) -> DataFrame:
    """Return one row per null in a required column."""
    return _collect_row_violations(tables, "required").selectExpr(
        "table_name", "name AS column_name", "row_key"
    )


def find_disallowed_values(tables: Tables) -> DataFrame:
    """Return one row per value outside its column's allowed values."""
    return _collect_row_violations(tables, "allowed").selectExpr(
        "table_name", _ROW_ID, "actual AS value"
    )


def find_row_rule_violations(tables: Tables) -> DataFrame:
    """Return one row per input row and cross-column rule that evaluates to false for it."""
    return _collect_row_violations(tables, "rule").selectExpr(
        "table_name", _ROW_ID, "name AS rule_name"
    )


def find_oversized_values(tables: Tables) -> DataFrame:
    """Return one row per string that is too long or number that is out of range, with its length or value."""
    return _collect_row_violations(tables, "length", "range").selectExpr(
        "table_name",
        "name AS column_name",
        _ROW_ID,
        "kind",
        "CAST(actual AS DECIMAL(14, 2)) AS actual",
    )


def find_primary_key_violations(tables: Tables) -> DataFrame:
    """Return one row per primary key value that is duplicated or contains a null."""
    return union_all(
        constraints.find_invalid_keys(df, SPECS[name].key).selectExpr(
            f"'{name}' AS table_name",
            f"{constraints.row_key_sql(SPECS[name])} AS row_key",
            "occurrences",
        )
        for name, df in tables.items()
    )


def find_unique_violations(tables: Tables) -> DataFrame:
    """Return every row that has a duplicate value in a unique column."""
    return union_all(
        join_dimension(
            df.select("id", field.name).filter(f"{field.name} IS NOT NULL"),
            materialize_if_large(
                constraints.find_duplicate_values(df, field.name), "repeated-values"
            ),
            field.name,
        ).selectExpr(
            f"'{name}' AS table_name",
            f"'{field.name}' AS column_name",
            "id AS row_id",
            f"{field.name} AS value",
            "occurrences",
        )
        for name, df in tables.items()
        for field in SPECS[name].fields
        if field.unique
    )


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return one row per child key and orphaned foreign key. Only parent tables in ``tables`` are checked."""

    def find_table_orphans(name: str) -> DataFrame:
        row_key = f"{constraints.row_key_sql(SPECS[name])} AS row_key"
        orphans = constraints.count_orphans(tables[name], SPECS[name], tables)
        return orphans.selectExpr(
            f"'{name}' AS table_name",
            "column_name",
            row_key,
            "missing_id",
            "occurrences",
        )

    child_tables = [
        name for name in tables if constraints.get_foreign_keys(SPECS[name], tables)
    ]
    return union_all(
        run_concurrently(
            tables[child_tables[0]].sparkSession, find_table_orphans, child_tables
        )
    )


def build_scorecard(tables: Tables) -> DataFrame:
    """Count the rows that violate each declared constraint of each table."""

    def count_table_violations(name: str) -> DataFrame:
        counts = constraints.count_violations(tables[name], SPECS[name], tables)
        return counts.selectExpr(f"'{name}' AS table_name", "*")

    return union_all(
        run_concurrently(
            next(iter(tables.values())).sparkSession, count_table_violations, tables
        )
    )


def count_invalid_rows(tables: Tables) -> DataFrame:
    """Return each table's ``row_count`` and the number of ``bad_rows`` that violate any constraint."""

    def count_table_rows(name: str) -> DataFrame:
        validated = constraints.with_violations(tables[name], SPECS[name], tables)
        bad_rows_sql = f"count_if(size({constraints.VIOLATIONS}) > 0) AS bad_rows"
        return validated.selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", bad_rows_sql
        )

    return union_all(
        run_concurrently(
            next(iter(tables.values())).sparkSession, count_table_rows, tables
        )
    )


def length_headroom(tables: Tables, near_ratio: float = 0.75) -> DataFrame:
    """Return each string column's longest length and the number of values near or over its limit."""
    reports = []
    for name, df in tables.items():
        metric_exprs = [
            f"""struct(
                '{field.name}' AS column_name, {field.max_length} AS max_length, max(length({field.name})) AS longest,
                count_if(length({field.name}) BETWEEN {near_ratio * field.max_length} AND {field.max_length}) AS near_limit,
                count_if(length({field.name}) > {field.max_length}) AS over_limit)"""
            for field in SPECS[name].fields
            if field.max_length
        ]
        if metric_exprs:
            metrics = df.selectExpr(f"array({', '.join(metric_exprs)}) AS measures")
            reports.append(
                metrics.selectExpr(f"'{name}' AS table_name", "inline(measures)")
            )
    return union_all(reports)


def find_cascading_orphans(tables: Tables) -> DataFrame:
    """Return the rows to quarantine to preserve referential integrity, for tables keyed by ``id``.

    ``depth`` is 0 if a parent is missing, otherwise the minimum depth of the quarantined parents plus one.
    Tables are processed parents first, and each result is materialized so that child tables do not rerun its joins.
    """
    quarantined: dict[str, DataFrame] = {}
    for name in (name for name in TABLES if name in tables):
        violations = []
        for field in constraints.get_foreign_keys(SPECS[name], tables):
            children = tables[name].selectExpr("id AS row_id", field.name)
            orphans = constraints.find_orphans(
                children, field.name, tables[field.parent]
            )
            violations.append(orphans.selectExpr("row_id", "0 AS depth"))
            if field.parent in quarantined:
                parents = quarantined[field.parent].selectExpr(
                    f"row_id AS {field.name}", "depth + 1 AS depth"
                )
                violations.append(
                    join_dimension(children, parents, field.name).select(
                        "row_id", "depth"
                    )
                )
        if violations:
            depths = (
                union_all(violations)
                .groupBy("row_id")
                .agg(F.min("depth").alias("depth"))
            )
            quarantined[name] = materialize(depths, f"held-{name}")
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in quarantined.items()
    )


def find_loan_timeline_anomalies(
    loans: DataFrame, users: DataFrame, copies: DataFrame
) -> DataFrame:
    """Return loans that predate user registration or copy acquisition, end before they start, or are duplicates."""

    def find_early_dates(
        df: DataFrame, problem: str, date_col: str, min_date_col: str
    ) -> DataFrame:
        return df.filter(f"{date_col} < {min_date_col}").selectExpr(
            "id AS loan_id",
            f"'{problem}' AS problem",
            f"datediff({min_date_col}, {date_col}) AS days_off",
        )

    registrations = users.selectExpr("id AS user_id", "registered_at")
    acquisitions = copies.selectExpr("id AS copy_id", "acquired_at")
    with_user = join_dimension(
        loans.select("id", "user_id", "loan_date"), registrations, "user_id"
    )
    with_copy = join_dimension(
        loans.select("id", "copy_id", "loan_date"), acquisitions, "copy_id"
    )

    natural_key = ["copy_id", "user_id", "loan_date"]
    loan_keys = loans.select("id", *natural_key)
    key_counts = loan_keys.groupBy(*natural_key).agg(
        expr("min(id) AS first_id"), expr("count(*) AS entries")
    )
    key_counts = materialize_if_large(
        key_counts.filter("entries > 1"), "repeated-loans"
    )
    duplicates = join_dimension(loan_keys, key_counts, natural_key).filter(
        "id > first_id"
    )
    return union_all(
        [
            find_early_dates(
                with_user, "before_registration", "loan_date", "registered_at"
            ),
            find_early_dates(
                with_copy, "before_acquisition", "loan_date", "acquired_at"
            ),
            find_early_dates(loans, "returned_before_loan", "returned_at", "loan_date"),
            duplicates.selectExpr("id AS loan_id", "'entered_twice' AS problem"),
        ]
    )


def find_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Return users whose trimmed, lowercased email matches an earlier-registered user's, with that user's id.

    The unique constraint compares exact values, so it misses duplicates that differ in case or padding.
    """
    normalized = users.selectExpr(
        "id", "registered_at", "lower(trim(email)) AS address"
    ).filter("address <> ''")
    per_email = normalized.groupBy("address").agg(
        expr("min(struct(registered_at, id)).id AS first_user_id"),
        expr("count(*) AS accounts"),
    )
    return (
        join_dimension(
            normalized,
            materialize_if_large(per_email.filter("accounts > 1"), "shared-emails"),
            "address",
        )
        .filter("id <> first_user_id")
        .selectExpr("id AS user_id", "first_user_id", "accounts")
    )


def with_loan_outcome(
    loans: DataFrame, copies: DataFrame, users: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column with the first validation rule that each loan fails, or 'accepted'."""
    checks = list(constraints.row_checks(LOANS))
    known_copies = copies.selectExpr("id AS copy_id", "TRUE AS _has_copy")
    known_users = users.selectExpr("id AS user_id", "TRUE AS _has_user")
    joined = join_dimensions(
        loans, {"copy_id": known_copies, "user_id": known_users}, "left"
    )
    outcome_sql = f"""
        CASE
            WHEN {" OR ".join(check.failed for check in checks if check.kind == "required")} THEN 'missing_value'
            WHEN NOT ({LOANS.row_rules["due_not_before_loan"]}) THEN 'due_before_loan'
            WHEN _has_copy IS NULL THEN 'unknown_copy'
            WHEN _has_user IS NULL THEN 'unknown_user'
            ELSE 'accepted'
        END AS outcome"""
    return joined.selectExpr(*loans.columns, outcome_sql)
