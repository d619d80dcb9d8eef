"""Data quality checks for the lending database, and validated loads that quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from carrel.jobs import loading
from carrel.model import PAYMENT_REQUESTS, SPECS, TABLES
from carrel.operators.constraints import VIOLATIONS, row_checks
from carrel.operators.joins import union_all
from carrel.plans import quality
from carrel.plans.profiles import row_counts
from carrel.queries.inputs import read, read_source_table, source_without_staff
from carrel.queries.shared_sql import CORE_TABLES, TABLE_COUNTS, union_sql
from carrel.runtime.scratch import materialize
from carrel.runtime.session import run_concurrently
from carrel.sources.tables import relational_tables
from carrel.sources.warehouse import Warehouse

_FIELDS = [(table, field) for table in CORE_TABLES for field in TABLES[table].fields]


def _read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    source = source_without_staff(spark, data_dir)
    return {name: source.read(name) for name in names or relational_tables(source)}


def _row_key_sql(table: str) -> str:
    return " || ':' || ".join(
        f"coalesce({column}::VARCHAR, 'null')" for column in SPECS[table].key
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return quality.find_missing_values(_read_tables(spark, data_dir))


CHECK_NOT_NULL_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {_row_key_sql(table)} AS row_key
        FROM {table} WHERE {field.name} IS NULL"""
    for table, field in _FIELDS
    if field.required
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that are duplicated or contain a null in the lending tables and payment requests."""
    return quality.find_primary_key_violations(
        _read_tables(spark, data_dir)
        | _read_tables(spark, data_dir, PAYMENT_REQUESTS.name)
    )


CHECK_PRIMARY_KEY_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, {_row_key_sql(table)} AS row_key, count(*) AS occurrences
        FROM {table} GROUP BY row_key HAVING count(*) > 1 OR row_key LIKE '%null%'"""
    for table in [*CORE_TABLES, PAYMENT_REQUESTS.name]
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a duplicate value in a column declared unique."""
    return quality.find_unique_violations(
        _read_tables(spark, data_dir, "categories", "books", "copies", "users")
    )


CHECK_UNIQUE_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, id AS row_id, {field.name} AS value,
            count(*) OVER (PARTITION BY {field.name}) AS occurrences
        FROM {table} WHERE {field.name} IS NOT NULL QUALIFY occurrences > 1"""
    for table, field in _FIELDS
    if field.unique
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child rows whose foreign key references a missing parent."""
    return quality.find_foreign_key_violations(_read_tables(spark, data_dir))


CHECK_FOREIGN_KEY_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {_row_key_sql(table)} AS row_key,
            {field.name} AS missing_id, count(*) AS occurrences
        FROM {table} WHERE {field.name} NOT IN (SELECT id FROM {field.parent}) GROUP BY row_key, missing_id"""
    for table, field in _FIELDS
    if field.parent in CORE_TABLES
)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find copy and user statuses that are not among the allowed values."""
    return quality.find_disallowed_values(
        _read_tables(spark, data_dir, "copies", "users")
    )


CHECK_ALLOWED_VALUES_SQL = """
SELECT 'copies' AS table_name, id AS row_id, status AS value
FROM copies WHERE status NOT IN ('available', 'loaned', 'damaged')
UNION ALL SELECT 'users', id, status FROM users WHERE status NOT IN ('active', 'inactive')
"""


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans due before their loan date, and paid penalties missing a payment date or total fee."""
    return quality.find_row_rule_violations(
        _read_tables(spark, data_dir, "loans", "penalties")
    )


CHECK_ROW_RULES_SQL = """
SELECT 'loans' AS table_name, id AS row_id, 'due_not_before_loan' AS rule_name FROM loans WHERE due_date < loan_date
UNION ALL SELECT 'penalties', id, 'paid_is_complete' FROM penalties
WHERE paid AND (paid_at IS NULL OR total_fee IS NULL)
"""


def check_length_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed their declared length or numeric range."""
    return quality.find_oversized_values(_read_tables(spark, data_dir))


CHECK_LENGTH_PRECISION_SQL = (
    union_sql(
        f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, id AS row_id, 'length' AS kind,
            length({field.name})::DECIMAL(14, 2) AS actual FROM {table} WHERE actual > {field.max_length}"""
        for table, field in _FIELDS
        if field.max_length
    )
    + """
UNION ALL SELECT 'editions', 'release_year', id, 'range', release_year::DECIMAL(14, 2)
FROM editions WHERE release_year NOT BETWEEN -32768 AND 32767
UNION ALL SELECT 'editions', 'replacement_cost', id, 'range', replacement_cost::DECIMAL(14, 2)
FROM editions WHERE abs(replacement_cost) > 999999.99
"""
)


def constraint_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint, including constraints with no violations."""
    return quality.build_scorecard(_read_tables(spark, data_dir))


def _rule_violation_predicates(table: str) -> Iterator[tuple[str, str]]:
    spec = TABLES[table]
    key_columns = ", ".join(TABLES[table].key)
    yield "primary_key", f"count(*) OVER (PARTITION BY {key_columns}) > 1"
    yield from (
        (f"{check.kind}:{check.name}", check.failed) for check in row_checks(spec)
    )
    for field in spec.fields:
        if field.unique:
            yield f"unique:{field.name}", f"count({field.name}) OVER (PARTITION BY {field.name}) > 1"
        if field.parent in CORE_TABLES:
            yield f"foreign_key:{field.name}", f"{field.name} NOT IN (SELECT id FROM {field.parent})"


CONSTRAINT_SCORECARD_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (fails) AS failing_rows,
        count(*) AS table_rows FROM (SELECT {predicate} AS fails FROM {table})"""
    for table in CORE_TABLES
    for rule, predicate in _rule_violation_predicates(table)
)


def column_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each text column is to its length limit, so that it can be widened before loads fail."""
    return quality.length_headroom(_read_tables(spark, data_dir))


COLUMN_HEADROOM_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {field.max_length} AS max_length,
            max(size)::INT AS longest, count(*) FILTER (size / room BETWEEN 0.75 AND 1) AS near_limit,
            count(*) FILTER (size > room) AS over_limit
        FROM (SELECT length({field.name}) AS size, {field.max_length} AS room FROM {table})"""
    for table, field in _FIELDS
    if field.max_length
)


def duplicate_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that duplicate an earlier account's email, ignoring case and surrounding spaces."""
    return quality.find_duplicate_accounts(read_source_table(spark, data_dir, "users"))


DUPLICATE_USER_ACCOUNTS_SQL = """
SELECT id AS user_id, first_value(id) OVER (PARTITION BY address ORDER BY registered_at, id) AS first_user_id,
    count(*) OVER (PARTITION BY address) AS accounts
FROM (SELECT *, lower(trim(email, ' ')) AS address FROM users) WHERE address <> '' QUALIFY id <> first_user_id
"""


def cascade_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editions, copies, loans and penalties that directly or transitively reference a missing parent."""
    table_names = ("books", "editions", "copies", "users", "loans", "penalties")
    return quality.find_cascading_orphans(_read_tables(spark, data_dir, *table_names))


CASCADE_ORPHANS_SQL = """
WITH held_editions AS (SELECT id, CASE WHEN book_id NOT IN (SELECT id FROM books) THEN 0 END AS depth FROM editions),
held_copies AS (
    SELECT c.id, CASE WHEN e.id IS NULL THEN 0 ELSE e.depth + 1 END AS depth
    FROM copies c LEFT JOIN held_editions e ON e.id = c.edition_id
),
held_loans AS (
    SELECT l.id, CASE WHEN c.id IS NULL OR u.id IS NULL THEN 0 ELSE c.depth + 1 END AS depth
    FROM loans l LEFT JOIN held_copies c ON c.id = l.copy_id LEFT JOIN users u ON u.id = l.user_id
),
held_penalties AS (
    SELECT p.id, CASE WHEN l.id IS NULL THEN 0 ELSE l.depth + 1 END AS depth
    FROM penalties p LEFT JOIN held_loans l ON l.id = p.loan_id
)
""" + union_sql(
    f"SELECT '{table}' AS table_name, id AS row_id, depth FROM held_{table} WHERE depth IS NOT NULL"
    for table in ("editions", "copies", "loans", "penalties")
)


def loan_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that predate user registration or copy acquisition, end before they start, or are duplicates."""
    return quality.find_loan_timeline_anomalies(
        *read(spark, data_dir, "loans", "users", "copies")
    )


LOAN_TIMELINE_ANOMALIES_SQL = """
SELECT l.id AS loan_id, 'before_registration' AS problem, (registered_at - loan_date)::INT AS days_off
FROM loans l JOIN users u ON u.id = l.user_id WHERE loan_date < registered_at
UNION ALL SELECT l.id, 'before_acquisition', (acquired_at - loan_date)::INT
FROM loans l JOIN copies c ON c.id = l.copy_id WHERE loan_date < acquired_at
UNION ALL SELECT id, 'returned_before_loan', (loan_date - returned_at)::INT FROM loans WHERE returned_at < loan_date
UNION ALL SELECT id, 'entered_twice', NULL FROM loans
QUALIFY id > min(id) OVER (PARTITION BY copy_id, user_id, loan_date)
"""


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables with constraint validation, and count the rows read, loaded and quarantined."""
    source = source_without_staff(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table_names = list(
        loading.validated_load(source, warehouse.lending, warehouse.quarantine)
    )
    return (
        row_counts(source, table_names)
        .toDF("table_name", "rows_read")
        .join(
            row_counts(warehouse.lending, table_names).toDF(
                "table_name", "rows_loaded"
            ),
            "table_name",
        )
        .join(
            row_counts(warehouse.quarantine, table_names).toDF(
                "table_name", "rows_quarantined"
            ),
            "table_name",
        )
    )


VALIDATED_LOAD_SQL = f"""
WITH {TABLE_COUNTS},
bad AS (
    SELECT table_name, row_key FROM ({CHECK_NOT_NULL_SQL})
    UNION SELECT table_name, row_key FROM ({CHECK_PRIMARY_KEY_SQL})
    UNION SELECT table_name, row_key FROM ({CHECK_FOREIGN_KEY_SQL})
    UNION SELECT table_name, row_id::VARCHAR FROM ({CHECK_UNIQUE_SQL})
    UNION SELECT table_name, row_id::VARCHAR FROM ({CHECK_ALLOWED_VALUES_SQL})
    UNION SELECT table_name, row_id::VARCHAR FROM ({CHECK_ROW_RULES_SQL})
    UNION SELECT table_name, row_id::VARCHAR FROM ({CHECK_LENGTH_PRECISION_SQL})
),
all_keys(table_name, row_key) AS (
    {union_sql(f"SELECT '{table}', {_row_key_sql(table)} FROM {table}" for table in CORE_TABLES)}
),
held AS (SELECT table_name, count(*) AS n FROM all_keys JOIN bad USING (table_name, row_key) GROUP BY ALL)
SELECT table_name, row_count AS rows_read, row_count - coalesce(n, 0) AS rows_loaded, coalesce(n, 0) AS rows_quarantined
FROM table_counts LEFT JOIN held USING (table_name)
"""


_RULE_KIND = """decode(split_part(rule, ':', 1), 'required', 'not_null', 'range', 'length',
    'allowed', 'allowed_values', 'rule', 'row_rule', split_part(rule, ':', 1))"""


def validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users and loans through April 2025, append those from April onward, and report each new row's outcome."""
    warehouse = Warehouse.scratch(spark)
    date_columns = {"users": "registered_at", "loans": "loan_date"}
    tables, lending = (
        _read_tables(spark, data_dir, *date_columns, "copies", "librarians"),
        warehouse.lending,
    )
    batch = {
        name: tables[name].filter(f"{column} >= DATE '2025-04-01'")
        for name, column in date_columns.items()
    }
    tables |= {
        name: tables[name].filter(f"{column} < DATE '2025-05-01'")
        for name, column in date_columns.items()
    }
    run_concurrently(
        spark, lambda name: lending.table(name).replace(tables[name]), tables
    )
    loading.validated_append(batch, lending, warehouse.quarantine, "from-april")

    violated_rules = f"array_join(sort_array(array_distinct(transform({VIOLATIONS}, rule -> {_RULE_KIND}))), ',')"
    outcomes = []
    for name in date_columns:
        appended_df = lending.read(name).join(tables[name], "id", "left_anti")
        quarantine_table = loading.get_quarantine_table(warehouse.quarantine, name)
        id_exprs = [f"'{name}' AS table_name", "id AS row_id"]
        outcomes.append(appended_df.selectExpr(*id_exprs, "'appended' AS outcome"))
        outcomes.append(
            quarantine_table.read().selectExpr(
                *id_exprs,
                "'quarantined' AS outcome",
                f"{violated_rules} AS broken_rules",
            )
        )
    return union_all(outcomes)


VALIDATED_APPEND_SQL = """
WITH new_users AS (
    SELECT 'users' AS table_name, id, concat_ws(',',
        if(status NOT IN ('active', 'inactive'), 'allowed_values', NULL),
        if(length(name) > 150 OR length(status) > 20 OR length(email) > 150 OR length(phone) > 18, 'length', NULL),
        if(name IS NULL OR status IS NULL, 'not_null', NULL),
        if(registered_at < '2025-05-01', 'primary_key', NULL),
        if(count(email) OVER (PARTITION BY email) > 1, 'unique', NULL)) AS rules
    FROM users WHERE registered_at IS NOT NULL QUALIFY registered_at >= '2025-04-01'
),
stored_users AS (
    SELECT id FROM users WHERE registered_at < '2025-05-01' UNION SELECT id FROM new_users WHERE rules = ''
),
new_loans AS (
    SELECT 'loans', id, concat_ws(',',
        if(copy_id NOT IN (SELECT id FROM copies) OR user_id NOT IN (FROM stored_users)
           OR librarian_id IS NOT NULL AND librarian_id NOT IN (SELECT id FROM librarians), 'foreign_key', NULL),
        if(librarian_id IS NULL, 'not_null', NULL),
        if(loan_date < '2025-05-01', 'primary_key', NULL),
        if(due_date < loan_date, 'row_rule', NULL))
    FROM loans WHERE loan_date >= '2025-04-01'
)
SELECT table_name, id AS row_id, if(rules = '', 'appended', 'quarantined') AS outcome, nullif(rules, '') AS broken_rules
FROM (FROM new_users UNION ALL FROM new_loans)
"""


def widen_phone_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users with a phone length limit of 10, raise it to 18, retry the rejects, and report each user's outcome."""
    users = read_source_table(spark, data_dir, "users")
    warehouse = Warehouse.scratch(spark)
    table = warehouse.lending.table("users")
    quarantine_table = warehouse.quarantine.table("users")
    table.replace(users.limit(0))
    loading.set_length_limit(table, "phone", 10, "Contact phone, without country code")
    loading.load_with_length_limits(users, table, quarantine_table)
    first_load_df = materialize(
        table.read().selectExpr("id", "'loaded_at_10' AS first_outcome"), "first-load"
    )

    loading.set_length_limit(table, "phone", 18, "Contact phone, with country code")
    loading.retry_rejects(table, quarantine_table)
    stored_df = table.read().selectExpr(
        "id", "phone AS stored_phone", "'loaded_at_18' AS last_outcome"
    )
    return (
        users.join(first_load_df, "id", "left")
        .join(stored_df, "id", "left")
        .selectExpr(
            "id",
            "length(phone) AS phone_length",
            "coalesce(first_outcome, last_outcome, 'rejected') AS outcome",
            "stored_phone",
        )
    )


WIDEN_PHONE_COLUMN_SQL = """
SELECT id, length(phone)::INT AS phone_length,
    CASE WHEN phone_length > 18 THEN 'rejected' WHEN phone_length > 10 THEN 'loaded_at_18' ELSE 'loaded_at_10' END
        AS outcome,
    CASE WHEN phone_length <= 18 THEN phone END AS stored_phone
FROM users
"""
