"""Queries for role-based access control and column masking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.functions.masks import (
    ANALYST_ROLE,
    ENGINEER_ROLE,
    MASKED_EMAIL,
    MASKED_PHONE,
    INTERN_ROLE,
    MANAGER_ROLE,
)
from carrel.jobs import access
from carrel.jobs.replication import raw_table, replicate
from carrel.operators.joins import union_all
from carrel.plans import people
from carrel.queries.inputs import TODAY, source_without_staff
from carrel.queries.shared_sql import ROLE_GRANTS, TABLE_COUNTS
from carrel.runtime.scratch import materialize
from carrel.sources.tables import (
    ParquetFolder,
    Source,
    relational_tables,
    create_small_df,
)
from carrel.sources.warehouse import Warehouse


def _role_view(spark: SparkSession, data_dir: str, role: str) -> access.RoleView:
    return access.RoleView(source_without_staff(spark, data_dir), role)


def masked_users_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users table once per published role, with that role's masks applied."""
    return union_all(
        _role_view(spark, data_dir, role)
        .read("users")
        .selectExpr(f"'{role}' AS role", "id", "name", "email", "phone")
        for role in access.PUBLISHED_ROLES
    )


MASKED_USERS_BY_ROLE_SQL = """
SELECT 'ROLE_DATA_ENGINEER' AS role, id, name, email, phone FROM users
UNION ALL SELECT 'ROLE_DATA_ANALYST', id, name, '*** email protegido ***', left(phone, 6) || '-****' FROM users
UNION ALL SELECT 'ROLE_BUSINESS_MANAGER', id, name, '*** email protegido ***', '***-***-****' FROM users
UNION ALL SELECT 'ROLE_PASANTE', id, name, '*** email protegido ***', '***-***-****' FROM users
"""


def publish_for_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the role datasets, then try to read every table as every role and report access and row metrics."""
    source = source_without_staff(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = relational_tables(source)
    access.publish(warehouse, source, tables)

    contact_metrics = [
        "count(DISTINCT phone) AS distinct_phones",
        "count(DISTINCT email) AS distinct_emails",
        "max(phone) AS max_phone",
    ]
    metric_dfs, denied_rows = [], []
    for role in access.PUBLISHED_ROLES:
        for table in tables:
            try:
                published_df = access.get_published_view(warehouse, role).read(table)
            except access.AccessDeniedError:
                denied_rows.append((role, table, False))
            else:
                columns = [
                    f"'{role}' AS role",
                    f"'{table}' AS table_name",
                    "TRUE AS granted",
                    "count(*) AS row_count",
                ]
                metric_dfs.append(
                    published_df.selectExpr(
                        *columns, *(contact_metrics if table == "users" else [])
                    )
                )
    return union_all(
        [
            *metric_dfs,
            create_small_df(
                spark, denied_rows, "role string, table_name string, granted boolean"
            ),
        ]
    )


PUBLISH_FOR_ROLES_SQL = f"""
WITH {TABLE_COUNTS}, {ROLE_GRANTS}
SELECT g.role, table_name, granted, CASE WHEN granted THEN row_count END AS row_count,
    CASE WHEN table_name = 'users' THEN count(DISTINCT phone) END AS distinct_phones,
    CASE WHEN table_name = 'users' THEN count(DISTINCT email) END AS distinct_emails, max(phone) AS max_phone
FROM role_grants g LEFT JOIN ({MASKED_USERS_BY_ROLE_SQL}) m ON m.role = g.role AND table_name = 'users'
GROUP BY g.role, table_name, granted, g.row_count
"""


def _measure_pii_exposure(
    warehouse: Warehouse, source: Source, stage: str
) -> DataFrame:
    """Count the unmasked and fully masked emails and phone numbers in each published table."""
    metric_dfs = []
    for role in access.get_effective_grants(warehouse):
        for table in warehouse.layer(role).table_names():
            published_df, source_df = access.get_published_view(warehouse, role).read(
                table
            ).alias("seen"), source.read(table)
            mask_values = {"email": MASKED_EMAIL, "phone": MASKED_PHONE}
            pii_columns = [name for name in mask_values if name in source_df.columns]
            unmasked_exprs = [
                f"count_if(seen.{name} = original.{name}) AS clear_{name}s"
                for name in pii_columns
            ]
            masked_exprs = [
                f"count_if(seen.{name} = '{mask_values[name]}') AS hidden_{name}s"
                for name in pii_columns
            ]
            joined_df = (
                published_df.join(source_df.alias("original"), "id", "left")
                if pii_columns
                else published_df
            )
            label_exprs = [
                f"'{stage}' AS stage",
                f"'{role}' AS role",
                f"'{table}' AS table_name",
            ]
            metric_dfs.append(
                joined_df.selectExpr(
                    *label_exprs,
                    "count(*) AS row_count",
                    *unmasked_exprs,
                    *masked_exprs,
                )
            )
    return materialize(
        union_all(sorted(metric_dfs, key=lambda df: -len(df.columns))), "exposure"
    )


def apply_grant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure PII exposure before and after adding masks, a table and a role, and dropping another role."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    bindings = access.MaskBindings(warehouse)
    base_grants = {ENGINEER_ROLE: [access.ALL_TABLES], ANALYST_ROLE: ["users", "loans"]}
    replicate(source, warehouse.raw, ["users", "loans", "penalties"])
    bindings.replace({})
    first_publish = access.publish(
        warehouse, grants={**base_grants, INTERN_ROLE: ["users"]}
    )
    before_df = _measure_pii_exposure(warehouse, source, "before")

    replicate(source, warehouse.raw, ["librarians"])
    bindings.replace(access.DEFAULT_BINDINGS)
    access.publish(
        warehouse,
        grants={**base_grants, "ROLE_AUDITOR": ["users", "penalties", "librarians"]},
        earlier=first_publish,
    )
    return before_df.unionByName(_measure_pii_exposure(warehouse, source, "after"))


APPLY_GRANT_CHANGES_SQL = """
WITH contacts AS (
    SELECT 'users' AS table_name, id, email, phone FROM users
    UNION ALL SELECT 'librarians', id, email, NULL FROM librarians
    UNION ALL SELECT 'loans', id, NULL, NULL FROM loans UNION ALL SELECT 'penalties', id, NULL, NULL FROM penalties
),
grants AS (
    SELECT stage, role, unnest(names) AS table_name FROM (VALUES
        ('before', 'ROLE_DATA_ENGINEER', ['users', 'loans', 'penalties']), ('before', 'ROLE_PASANTE', ['users']),
        ('before', 'ROLE_DATA_ANALYST', ['users', 'loans']), ('after', 'ROLE_DATA_ANALYST', ['users', 'loans']),
        ('after', 'ROLE_DATA_ENGINEER', ['users', 'loans', 'penalties', 'librarians']),
        ('after', 'ROLE_AUDITOR', ['users', 'penalties', 'librarians'])) g(stage, role, names)
),
seen AS (
    SELECT *, stage = 'after' AND table_name = 'users' AND role <> 'ROLE_DATA_ENGINEER' AS masked,
        if(masked, '*** email protegido ***', email) AS seen_email,
        if(masked, if(role = 'ROLE_DATA_ANALYST', left(phone, 6) || '-****', '***-***-****'), phone) AS seen_phone
    FROM grants LEFT JOIN contacts USING (table_name)
)
SELECT stage, role, table_name, count(id) AS row_count,
    if(table_name IN ('users', 'librarians'), count(*) FILTER (seen_email = email), NULL) AS clear_emails,
    if(table_name = 'users', count(*) FILTER (seen_phone = phone), NULL) AS clear_phones,
    if(clear_emails IS NOT NULL, count(id) FILTER (seen_email = '*** email protegido ***'), NULL) AS hidden_emails,
    if(table_name = 'users', count(id) FILTER (seen_phone = '***-***-****'), NULL) AS hidden_phones
FROM seen GROUP BY stage, role, table_name
"""


def mask_binding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst's view of users after binding masks, after a reload, and after unbinding the phone mask."""
    source = source_without_staff(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    bindings = access.MaskBindings(warehouse)

    def read_analyst_view(stage: str) -> DataFrame:
        mask_names = ",".join(sorted(bindings.of_table("users").values()))
        users = access.get_role_view(warehouse, ANALYST_ROLE).read("users")
        return users.selectExpr(
            f"'{stage}' AS stage", "id", "email", "phone", f"'{mask_names}' AS bindings"
        )

    raw_table(warehouse.raw, "users").replace(source.read("users"))
    bindings.bind("users", "phone", "mask_phone")
    bindings.bind("users", "email", "mask_email")
    bound_df = read_analyst_view("bound")
    replicate(source, warehouse.raw, ["users"])
    reloaded_df = read_analyst_view("reloaded")
    bindings.unbind("USERS", "PHONE")
    return union_all([bound_df, reloaded_df, read_analyst_view("phone_unbound")])


MASK_BINDING_CHANGES_SQL = """
SELECT unnest(['bound', 'reloaded']) AS stage, id, '*** email protegido ***' AS email,
    left(phone, 6) || '-****' AS phone, 'mask_email,mask_phone' AS bindings
FROM users
UNION ALL SELECT 'phone_unbound', id, '*** email protegido ***', phone, 'mask_email' FROM users
"""


def users_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst's masked contact list, with row numbers ordered by name."""
    return people.contact_list(_role_view(spark, data_dir, ANALYST_ROLE).read("users"))


USERS_BY_NAME_SQL = """
SELECT id, row_number() OVER (ORDER BY name NULLS LAST, id) AS position, name,
    '*** email protegido ***' AS email, left(phone, 6) || '-****' AS phone
FROM users
"""


def analyst_loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analyst's denormalized, masked table of loans by month, and read it back."""
    extract_table = (
        Warehouse.scratch(spark).layer(ANALYST_ROLE).table(access.LOAN_EXTRACT)
    )
    access.publish_loan_extract(
        _role_view(spark, data_dir, ANALYST_ROLE), extract_table
    )
    return extract_table.read().selectExpr(
        "loan_id", "loan_month", "* EXCEPT (loan_id, loan_month)"
    )


ANALYST_LOAN_EXTRACT_SQL = """
SELECT l.id AS loan_id, date_trunc('month', loan_date)::DATE AS loan_month,
    CASE WHEN returned_at IS NOT NULL THEN greatest(returned_at - due_date, 0)::INT END AS days_late, user_id,
    CASE WHEN u.id IS NOT NULL THEN '*** email protegido ***' END AS user_email,
    left(phone, 6) || '-****' AS user_phone, inventory_code, publisher, book_id, title
FROM loans l LEFT JOIN users u ON u.id = l.user_id LEFT JOIN copies c ON c.id = l.copy_id
LEFT JOIN editions e ON e.id = c.edition_id LEFT JOIN books b ON b.id = e.book_id
"""


def manager_user_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count users by registration year, status and age band, using the business manager's view."""
    return people.registration_report(
        _role_view(spark, data_dir, MANAGER_ROLE).read("users"), today
    )


MANAGER_USER_REPORT_SQL = f"""
SELECT *, (sum(users) OVER (PARTITION BY status, age_band ORDER BY registration_year))::BIGINT AS users_to_date
FROM (
    SELECT year(registered_at)::INT AS registration_year, status,
        CASE WHEN birth_date <= DATE '{TODAY}' - INTERVAL 65 YEAR THEN '65_plus'
             WHEN birth_date <= DATE '{TODAY}' - INTERVAL 40 YEAR THEN '40_64'
             WHEN birth_date <= DATE '{TODAY}' - INTERVAL 18 YEAR THEN '18_39'
             WHEN birth_date IS NOT NULL THEN 'under_18' ELSE 'unknown' END AS age_band,
        count(*) AS users
    FROM users GROUP BY ALL
)
"""
