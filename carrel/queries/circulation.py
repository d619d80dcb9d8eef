"""Reports on loans."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carrel.plans import circulation
from carrel.plans.circulation import IdSelection
from carrel.queries.inputs import (
    TODAY,
    read_category_links,
    read,
    read_source_table,
    read_enriched_copies,
)
from carrel.queries.shared_sql import BOOK_LOANS, CATEGORY_LINKS


def copy_current_holder(
    spark: SparkSession,
    data_dir: str,
    copy_ids: IdSelection = None,
    today: date = TODAY,
) -> DataFrame:
    """Return the current borrowers of each copy, optionally filtered to one copy ID or a DataFrame of IDs."""
    return circulation.copy_holders(
        *read(spark, data_dir, "loans", "copies", "users"), today, copy_ids
    )


COPY_CURRENT_HOLDER_SQL = f"""
SELECT l.id AS loan_id, copy_id, inventory_code, user_id, u.name AS user_name, loan_date, due_date,
    greatest(DATE '{TODAY}' - due_date, 0)::INT AS days_overdue,
    row_number() OVER (PARTITION BY copy_id ORDER BY loan_date DESC, l.id DESC) = 1 AS is_latest
FROM loans l JOIN copies c ON c.id = l.copy_id JOIN users u ON u.id = l.user_id
WHERE returned_at IS NULL
"""


def user_open_loans(
    spark: SparkSession,
    data_dir: str,
    user_ids: IdSelection = None,
    today: date = TODAY,
) -> DataFrame:
    """Return each user's open loans with book details, optionally filtered to one user ID or a DataFrame of IDs."""
    loans = read_source_table(spark, data_dir, "loans")
    return circulation.user_open_loans(
        loans, read_enriched_copies(spark, data_dir), today, user_ids
    )


USER_OPEN_LOANS_SQL = f"""
SELECT l.id AS loan_id, user_id, due_date, inventory_code, publisher, replacement_cost, book_id, title,
    due_date < DATE '{TODAY}' AS is_overdue, count(*) OVER (PARTITION BY user_id) AS user_open_count,
    (sum(replacement_cost) OVER (PARTITION BY user_id))::DECIMAL(22, 2) AS user_open_value
FROM loans l JOIN copies c ON c.id = l.copy_id JOIN editions e ON e.id = c.edition_id JOIN books b ON b.id = e.book_id
WHERE returned_at IS NULL
"""


def overlapping_loans(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return pairs of loans of the same copy whose date ranges overlap."""
    return circulation.overlapping_loans(
        read_source_table(spark, data_dir, "loans"), today
    )


OVERLAPPING_LOANS_SQL = f"""
SELECT a.id AS first_loan_id, b.id AS second_loan_id, a.copy_id, greatest(a.loan_date, b.loan_date) AS overlap_start,
    (least(coalesce(a.returned_at, DATE '{TODAY}'), coalesce(b.returned_at, DATE '{TODAY}')) - overlap_start)::INT
        AS overlap_days,
    a.user_id = b.user_id AS same_user
FROM loans a JOIN loans b ON a.copy_id = b.copy_id AND a.id < b.id
WHERE overlap_days > 0
"""


def loan_overlap_counts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count each overlapping loan's overlaps on the same copy. Returns at most one row per loan, even for hot keys."""
    return circulation.loan_overlap_counts(
        read_source_table(spark, data_dir, "loans"), today
    )


LOAN_OVERLAP_COUNTS_SQL = f"""
SELECT loan_id, copy_id, count(*) AS overlapping_loans
FROM (SELECT unnest([first_loan_id, second_loan_id]) AS loan_id, copy_id FROM ({OVERLAPPING_LOANS_SQL})) GROUP BY ALL
"""


def copy_utilization(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each copy's utilization and longest idle period over the last 730 days."""
    copies, loans = read(spark, data_dir, "copies", "loans")
    return circulation.copy_utilization(
        copies, loans, today - timedelta(730), today - timedelta(1)
    )


COPY_UTILIZATION_SQL = f"""
WITH offsets AS (
    SELECT copy_id, loan_date - DATE '{TODAY}' + 730 AS first_day,
        coalesce(returned_at, DATE '{TODAY}') - DATE '{TODAY}' + 730 AS end_day
    FROM loans
),
marks AS (
    SELECT copy_id, unnest(range(greatest(first_day, 0), least(end_day, 730))) AS day FROM offsets
    UNION SELECT id, unnest([-1, 730]) FROM copies
),
gaps AS (SELECT copy_id, day - lag(day) OVER (PARTITION BY copy_id ORDER BY day) - 1 AS gap FROM marks)
SELECT c.id AS copy_id,
    (SELECT count(*) FROM offsets o WHERE o.copy_id = c.id AND first_day BETWEEN 0 AND 729) AS loans_started,
    (count(*) - 2)::INT AS days_out, (count(*) - 2) / 730 AS utilization, max(gap)::INT AS longest_idle_days
FROM copies c JOIN gaps ON gaps.copy_id = c.id GROUP BY c.id
"""


def daily_circulation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily counts of new, returned, outstanding and overdue loans through yesterday."""
    return circulation.daily_circulation(
        read_source_table(spark, data_dir, "loans"), today - timedelta(1)
    )


DAILY_CIRCULATION_SQL = f"""
WITH kept AS (SELECT *, coalesce(returned_at, DATE '9999-12-31') AS back FROM loans WHERE back >= loan_date),
days AS (SELECT unnest(range(min(loan_date), DATE '{TODAY}', INTERVAL 1 DAY))::DATE AS day FROM kept)
SELECT day, count(*) FILTER (loan_date = day) AS lent, count(*) FILTER (back = day) AS returned,
    count(*) FILTER (back > day) AS outstanding, count(*) FILTER (back > day AND due_date < day) AS overdue
FROM days LEFT JOIN kept ON loan_date <= day AND back >= day GROUP BY day
"""


def librarian_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans, their outcomes and the resulting penalties by librarian and month."""
    return circulation.librarian_workload(*read(spark, data_dir, "loans", "penalties"))


LIBRARIAN_WORKLOAD_SQL = """
SELECT *, loans / sum(loans) OVER (PARTITION BY month) AS month_share
FROM (
    SELECT librarian_id, date_trunc('month', loan_date)::DATE AS month, count(DISTINCT l.id) AS loans,
        count(DISTINCT user_id) AS borrowers, count(DISTINCT l.id) FILTER (returned_at IS NULL) AS open_loans,
        count(DISTINCT l.id) FILTER (returned_at > due_date) AS late_returns,
        count(DISTINCT p.loan_id) AS penalized_loans, coalesce(sum(base_fee), 0)::DECIMAL(18, 2) AS penalty_base
    FROM loans l LEFT JOIN penalties p ON p.loan_id = l.id GROUP BY ALL
)
"""


def circulation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans, borrowers and late returns by category and month, with subtotals that do not double-count loans."""
    return circulation.circulation_by_category(
        read_source_table(spark, data_dir, "loans"),
        read_enriched_copies(spark, data_dir),
        read_category_links(spark, data_dir),
    )


CIRCULATION_BY_CATEGORY_SQL = f"""
WITH {BOOK_LOANS}, {CATEGORY_LINKS}
SELECT ['category_month', 'category', 'month', 'total'][grouping(category_id, month) + 1] AS level,
    category_id, month, count(DISTINCT id) AS loans, count(DISTINCT user_id) AS borrowers,
    count(DISTINCT id) FILTER (returned_at > due_date) AS late_returns,
    late_returns / nullif(count(DISTINCT id) FILTER (returned_at IS NOT NULL), 0) AS late_rate
FROM (SELECT *, date_trunc('month', loan_date)::DATE AS month FROM book_loans LEFT JOIN category_links USING (book_id))
GROUP BY CUBE (category_id, month) HAVING count(*) > 0
"""


def approx_active_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers per day and over a trailing 30-day window."""
    return circulation.active_borrowers(read_source_table(spark, data_dir, "loans"))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of days late, by due month."""
    return circulation.lateness_quantiles(read_source_table(spark, data_dir, "loans"))


APPROX_LATENESS_QUANTILES_SQL = """
SELECT month, n AS late_returns, days[n] AS max_days, days[(n * 50 + 99) // 100] AS p50_days,
    days[(n * 90 + 99) // 100] AS p90_days, days[(n * 99 + 99) // 100] AS p99_days
FROM (
    SELECT date_trunc('month', due_date)::DATE AS month, count(*) AS n,
        list_sort(list((returned_at - due_date)::INT)) AS days
    FROM loans WHERE returned_at > due_date GROUP BY ALL
)
"""
