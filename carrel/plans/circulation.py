"""Circulation reports: open loans, and metrics by copy, day, librarian and category.

A loan is *open* while ``returned_at`` is null and *late* if it was returned after its due date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    hll_sketch_agg,
    lead,
    lit,
)

from carrel.functions.literals import sql_literal
from carrel.operators.groups import aggregate_groups
from carrel.operators.intervals import (
    count_overlaps,
    compute_coverage,
    overlapping_pairs,
)
from carrel.operators.joins import join_dimension
from carrel.runtime.scratch import materialize_if_large

IS_OPEN = "returned_at IS NULL"
IS_LATE = "returned_at > due_date"
LOAN_MONTH = "trunc(loan_date, 'month')"

SKETCH_BITS = 14
"""HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%."""

IdSelection = int | DataFrame | None
"""A single id, a DataFrame whose first column holds ids, or None to select all."""


def filter_open_loans(loans: DataFrame, id_col: str, ids: IdSelection) -> DataFrame:
    """Return the open loans whose ``id_col`` is in ``ids``. A filter on a single id is pushed down to the scan."""
    open_loans = loans.filter(IS_OPEN)
    if ids is None:
        return open_loans
    if isinstance(ids, DataFrame):
        return join_dimension(
            open_loans, ids.select(ids[0].alias(id_col)).distinct(), id_col, "left_semi"
        )
    return open_loans.filter(col(id_col) == ids)


def copy_holders(
    loans: DataFrame,
    copies: DataFrame,
    users: DataFrame,
    today: date,
    copy_ids: IdSelection = None,
) -> DataFrame:
    """Return each copy's current borrowers. A copy may have several open loans; ``is_latest`` flags the most recent."""
    open_loans = filter_open_loans(loans, "copy_id", copy_ids).select(
        "id", "copy_id", "user_id", "loan_date", "due_date"
    )
    loans_with_users = join_dimension(
        open_loans, users.selectExpr("id AS user_id", "name AS user_name"), "user_id"
    )
    loans_with_users = materialize_if_large(loans_with_users, "open-loans")
    latest_loans = loans_with_users.groupBy("copy_id").agg(
        expr("max(struct(loan_date, id)).id AS latest_id")
    )
    loaned_copies = latest_loans.join(
        copies.selectExpr("id AS copy_id", "inventory_code"), "copy_id"
    )
    return join_dimension(loans_with_users, loaned_copies, "copy_id").selectExpr(
        "id AS loan_id",
        "copy_id",
        "inventory_code",
        "user_id",
        "user_name",
        "loan_date",
        "due_date",
        f"greatest(datediff({sql_literal(today)}, due_date), 0) AS days_overdue",
        "id = latest_id AS is_latest",
    )


def user_open_loans(
    loans: DataFrame,
    enriched_copies: DataFrame,
    today: date,
    user_ids: IdSelection = None,
) -> DataFrame:
    """Return each user's open loans, with their count and total replacement cost per user."""
    open_loans = filter_open_loans(loans, "user_id", user_ids).select(
        "id", "copy_id", "user_id", "due_date"
    )
    enriched_loans = materialize_if_large(
        join_dimension(open_loans, enriched_copies, "copy_id"), "open-loans"
    )
    user_totals = enriched_loans.groupBy("user_id").agg(
        expr("count(*) AS user_open_count"),
        expr("sum(replacement_cost) AS user_open_value"),
    )
    return join_dimension(enriched_loans, user_totals, "user_id").selectExpr(
        "id AS loan_id",
        "user_id",
        "due_date",
        "inventory_code",
        "publisher",
        "replacement_cost",
        "book_id",
        "title",
        f"due_date < {sql_literal(today)} AS is_overdue",
        "user_open_count",
        "user_open_value",
    )


def copy_status_corrections(copies: DataFrame, loans: DataFrame) -> DataFrame:
    """Return ``id`` and corrected ``status`` for copies whose available or loaned status contradicts the open loans."""
    return (
        with_open_loan_count(
            copies.filter("status IN ('available', 'loaned')").select("id", "status"),
            loans,
        )
        .filter("(status = 'loaned') <> (open_loans > 0)")
        .selectExpr("id", "IF(open_loans > 0, 'loaned', 'available') AS status")
    )


def with_open_loan_count(copies: DataFrame, loans: DataFrame) -> DataFrame:
    """Add an ``open_loans`` count to each copy."""
    counts = (
        loans.filter(IS_OPEN)
        .groupBy(col("copy_id").alias("id"))
        .agg(expr("count(*) AS open_loans"))
    )
    return copies.join(counts, "id", "left").fillna(0, ["open_loans"])


def _loan_intervals(loans: DataFrame, today: date) -> DataFrame:
    return loans.selectExpr(
        "copy_id",
        "id",
        "user_id",
        "loan_date AS start",
        f"coalesce(returned_at, {sql_literal(today)}) AS end",
    )


def loan_overlap_counts(loans: DataFrame, today: date) -> DataFrame:
    """Return one row per loan that overlaps another loan of the same copy, with its ``overlapping_loans`` count."""
    overlap_counts = count_overlaps(
        _loan_intervals(loans, today).drop("user_id"), "copy_id"
    ).filter("overlaps > 0")
    return overlap_counts.selectExpr(
        "id AS loan_id", "copy_id", "overlaps AS overlapping_loans"
    )


def overlapping_loans(loans: DataFrame, today: date) -> DataFrame:
    """Return pairs of overlapping loans of the same copy. Open loans are treated as ending ``today``."""
    return overlapping_pairs(_loan_intervals(loans, today), "copy_id").selectExpr(
        "least(earlier.id, later.id) AS first_loan_id",
        "greatest(earlier.id, later.id) AS second_loan_id",
        "copy_id",
        "later.start AS overlap_start",
        "datediff(least(earlier.end, later.end), later.start) AS overlap_days",
        "earlier.user_id = later.user_id AS same_user",
    )


def copy_utilization(
    copies: DataFrame, loans: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the fraction of a period that each copy was on loan, and its longest run of idle days."""
    num_days = (last_day - first_day).days + 1
    intervals = loans.selectExpr("copy_id", "loan_date AS start", "returned_at AS end")
    loans_started = count_if(col("start").between(first_day, last_day)).alias(
        "loans_started"
    )
    return (
        copies.selectExpr("id AS copy_id")
        .join(
            compute_coverage(intervals, "copy_id", first_day, num_days, loans_started),
            "copy_id",
            "left",
        )
        .selectExpr(
            "copy_id",
            "coalesce(loans_started, 0) AS loans_started",
            "coalesce(covered_days, 0) AS days_out",
            f"coalesce(covered_days, 0) / {num_days} AS utilization",
            f"coalesce(longest_gap, {num_days}) AS longest_idle_days",
        )
    )


def daily_circulation(loans: DataFrame, last_day: date) -> DataFrame:
    """Count loans issued, returned, outstanding and overdue for every day up to ``last_day``.

    Instead of being exploded into one row per day, each loan contributes +1 on the day it becomes outstanding or
    overdue and -1 on the day it is returned. The running sums are then computed over one row per day.
    """
    daily_deltas = (
        loans.filter(f"{IS_OPEN} OR returned_at >= loan_date")
        .withColumn("overdue_from", expr("greatest(loan_date, date_add(due_date, 1))"))
        .withColumn(
            "gets_overdue", expr(f"IF({IS_OPEN} OR returned_at > overdue_from, 1, 0)")
        )
        .selectExpr("""stack(
                3,
                loan_date, 1, 0, 0,
                overdue_from, 0, 0, gets_overdue,
                returned_at, 0, 1, -gets_overdue
            ) AS (day, lent, returned, overdue)""")
        .filter(col("day") <= last_day)
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("lent", "returned", "overdue")])
    )
    day_window = Window.orderBy("day")
    running_totals = daily_deltas.select(
        col("day").alias("busy_day"),
        "lent",
        "returned",
        F.sum(expr("lent - returned")).over(day_window).alias("outstanding"),
        F.sum("overdue").over(day_window).alias("overdue"),
        coalesce(lead("day").over(day_window) - 1, lit(last_day)).alias("quiet_until"),
    )
    return running_totals.withColumn(
        "day", expr("explode(sequence(busy_day, quiet_until))")
    ).selectExpr(
        "day",
        "IF(day = busy_day, lent, 0) AS lent",
        "IF(day = busy_day, returned, 0) AS returned",
        "outstanding",
        "overdue",
    )


def librarian_workload(loans: DataFrame, penalties: DataFrame) -> DataFrame:
    """Aggregate loans handled, their outcomes and the resulting penalties by librarian and month."""

    def sum_fees_by_loan(loan_penalties: DataFrame) -> DataFrame:
        return loan_penalties.groupBy("id").agg(expr("sum(base_fee) AS fees"))

    def aggregate_by_librarian(loans_with_fees: DataFrame) -> DataFrame:
        return loans_with_fees.groupBy("librarian_id", "month").agg(
            expr("count(*) AS loans"),
            expr("count(DISTINCT user_id) AS borrowers"),
            expr("count_if(is_open) AS open_loans"),
            expr("count_if(is_late) AS late_returns"),
            expr("count(fees) AS penalized_loans"),
            expr("CAST(coalesce(sum(fees), 0) AS DECIMAL(18, 2)) AS penalty_base"),
        )

    loan_facts = loans.selectExpr(
        "id",
        "librarian_id",
        "user_id",
        f"{LOAN_MONTH} AS month",
        f"{IS_OPEN} AS is_open",
        f"{IS_LATE} AS is_late",
    )
    fees = aggregate_groups(
        penalties.selectExpr("loan_id AS id", "base_fee"), ["id"], sum_fees_by_loan
    )
    workload = aggregate_groups(
        join_dimension(loan_facts, fees, "id", "left"),
        ["librarian_id", "month"],
        aggregate_by_librarian,
        loan_facts,
    )
    monthly_totals = loan_facts.groupBy("month").agg(expr("count(*) AS month_loans"))
    # Safe to broadcast: there is one row per calendar month, regardless of loan volume.
    return workload.join(broadcast(monthly_totals), "month", "left").selectExpr(
        *workload.columns, "loans / month_loans AS month_share"
    )


def circulation_by_category(
    loans: DataFrame, enriched_copies: DataFrame, category_links: DataFrame
) -> DataFrame:
    """Aggregate loans, borrowers and late returns by category and month, with subtotals.

    A book can belong to several categories, so a rollup would double-count its loans. Instead, each copy gets
    one row per category plus one row for the totals, and both sets of rows are aggregated in the same pass.
    """
    copy_books = enriched_copies.select("copy_id", "book_id")
    copy_categories = join_dimension(copy_books, category_links, "book_id", "left")
    copy_groupings = copy_categories.selectExpr(
        "copy_id", "TRUE AS by_category", "category_id"
    ).union(copy_books.selectExpr("copy_id", "FALSE", "NULL"))
    loan_facts = loans.selectExpr(
        "id",
        "copy_id",
        "user_id",
        f"{LOAN_MONTH} AS month",
        f"{IS_LATE} AS late",
        f"NOT {IS_OPEN} AS back",
    )
    category_cols = ["by_category", "category_id"]

    def aggregate_by_borrower(categorized_loans: DataFrame) -> DataFrame:
        # Unlike grouping sets, stack() preserves the existing partitioning by user.
        stacked = categorized_loans.selectExpr(
            "* EXCEPT (month)",
            "stack(2, TRUE, month, FALSE, NULL) AS (by_month, month)",
        )
        return stacked.groupBy(*category_cols, "user_id", "by_month", "month").agg(
            expr("count(*) AS loans"),
            expr("count_if(late) AS late"),
            expr("count_if(back) AS back"),
        )

    per_borrower = aggregate_groups(
        join_dimension(loan_facts, copy_groupings, "copy_id"),
        ["user_id"],
        aggregate_by_borrower,
        keys_from=loan_facts,
    )
    return (
        per_borrower.groupBy(*category_cols, "by_month", "month")
        .agg(
            expr("sum(loans) AS loans"),
            expr("count(user_id) AS borrowers"),
            expr("sum(late) AS late_returns"),
            expr("try_divide(sum(late), sum(back)) AS late_rate"),
        )
        .selectExpr(
            "IF(by_category, IF(by_month, 'category_month', 'category'), IF(by_month, 'month', 'total')) AS level",
            "category_id",
            "month",
            "loans",
            "borrowers",
            "late_returns",
            "late_rate",
        )
    )


def active_borrowers(loans: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct borrowers per day and over a trailing window of ``trailing_days``.

    Loans are scanned once to build one HyperLogLog sketch per day; the trailing count merges those sketches.
    """
    daily_sketches = loans.groupBy("loan_date").agg(
        expr("count(*) AS loans"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
    )
    return (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {trailing_days - 1}))")
        )
        .groupBy(expr("date_add(loan_date, age) AS day"))
        .agg(
            expr("max(IF(age = 0, loans, NULL)) AS loans"),
            expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS borrowers"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS borrowers_{trailing_days}d"
            ),
        )
        .filter("loans IS NOT NULL")
    )


def lateness_quantiles(
    loans: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of days late for late returns, grouped by due month.

    Days late has low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        loans.filter(IS_LATE)
        .groupBy(
            expr("trunc(due_date, 'month') AS month"),
            expr("datediff(returned_at, due_date) AS days"),
        )
        .agg(expr("count(*) AS returns"))
    )
    month_window = Window.partitionBy("month")
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("returns").over(month_window.orderBy("days")),
                "total": F.sum("returns").over(month_window),
            }
        )
        .groupBy("month")
        .agg(
            expr("sum(returns) AS late_returns"),
            expr("max(days) AS max_days"),
            *[
                expr(f"min(IF(so_far * 100 >= total * {p}, days, NULL)) AS p{p}_days")
                for p in percentiles
            ],
        )
    )
