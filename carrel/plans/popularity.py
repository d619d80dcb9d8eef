"""Book popularity rankings based on loan counts and borrowing sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from carrel.operators.graph import page_rank
from carrel.operators.groups import aggregate_groups
from carrel.operators.numbering import with_previous_value
from carrel.plans.catalog import loans_with_book_id, count_loans_per_book
from carrel.runtime.scratch import (
    materialize_and_measure,
    materialize_if_large,
    materialize_step,
)


def top_books_per_category(
    loans: DataFrame,
    enriched_copies: DataFrame,
    books: DataFrame,
    books_categories: DataFrame,
    categories: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` most borrowed books per category, breaking ties by lowest book id.

    Spark applies the rank filter before the shuffle, so each task emits at most ``top_n`` rows per
    category. Category names and titles are joined only to the rows that pass the filter.
    """
    loan_counts = (
        loans_with_book_id(loans.select("id", "copy_id", "user_id"), enriched_copies)
        .groupBy("book_id")
        .agg(expr("count(*) AS loans"), expr("count(DISTINCT user_id) AS borrowers"))
    )
    rank_window = Window.partitionBy("category_id").orderBy(desc("loans"), "book_id")
    return (
        books_categories.select("book_id", "category_id")
        .distinct()
        .join(loan_counts, "book_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(
            categories.selectExpr("id AS category_id", "name AS category_name"),
            "category_id",
        )
        .join(books.selectExpr("id AS book_id", "title"), "book_id")
        .select(
            "category_id",
            "position",
            "category_name",
            "book_id",
            "title",
            "loans",
            "borrowers",
        )
    )


def frequent_books(
    loans: DataFrame,
    enriched_copies: DataFrame,
    books: DataFrame,
    min_share: float = 0.005,
) -> DataFrame:
    """Return the books that account for at least ``min_share`` of all loans.

    The book id is only available after joining to copies, and pre-aggregating per copy is the cheapest way
    to do that join. The counts are therefore exact, and a heavy-hitter sketch would save nothing.
    """
    counts, total = materialize_and_measure(
        count_loans_per_book(loans, enriched_copies), "book-loans", F.sum("loans")
    )
    return (
        counts.filter(f"loans >= {total} * {min_share}BD")
        .join(books.selectExpr("id AS book_id", "title"), "book_id")
        .selectExpr(
            "book_id", "title", "loans AS est_loans", f"{total}L AS total_loans"
        )
    )


def reading_rank(
    loans: DataFrame, enriched_copies: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run PageRank on the graph of transitions between each user's consecutively borrowed books."""
    history = loans_with_book_id(
        loans.select("id", "copy_id", "user_id", "loan_date"), enriched_copies
    ).drop("copy_id")

    def count_transitions(transitions: DataFrame) -> DataFrame:
        return transitions.groupBy("source", "target").agg(expr("count(*) AS weight"))

    def build_weighted_transitions() -> DataFrame:
        lagged = with_previous_value(
            history, "user_id", ["loan_date", "id"], "book_id", keys_from=loans
        )
        transitions = materialize_if_large(
            lagged.selectExpr("previous AS source", "book_id AS target"),
            "reading-moves",
        )
        return aggregate_groups(transitions, ["source", "target"], count_transitions)

    weighted_transitions = materialize_step(build_weighted_transitions, "reading-steps")
    edges = weighted_transitions.filter("source <> target")
    scores = page_rank(
        weighted_transitions.selectExpr("target AS node").distinct(), edges, iterations
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        expr("sum(weight) AS in_weight")
    )
    return scores.join(in_weights, "node", "left").selectExpr(
        "node AS book_id", "score", "coalesce(in_weight, 0) AS in_weight"
    )
