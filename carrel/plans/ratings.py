"""Rating summaries by book, tag and author. Reviews are deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from carrel.operators.joins import join_dimension
from carrel.operators.reach import count_reachable
from carrel.plans.catalog import (
    loans_with_book_id,
    count_loans_per_book,
    filter_valid_links,
)
from carrel.plans.reviews import HAS_RATING, RATINGS, current_reviews
from carrel.runtime.scratch import materialize, materialize_if_large

_IS_FIRST_TAG = "coalesce(place, 0) = 0"


def _nth_rating_sql(n: str) -> str:
    """Build SQL for the n-th smallest rating from the cumulative count columns ``up_to_<rating>``."""
    return (
        "CASE "
        + " ".join(f"WHEN up_to_{rating} >= {n} THEN {rating}" for rating in RATINGS)
        + " END"
    )


def book_summary(
    reviews: DataFrame, books: DataFrame, loans: DataFrame, enriched_copies: DataFrame
) -> DataFrame:
    """Return rating statistics, the most frequent tag and the loan count for every book in the catalog.

    Reviews are aggregated by book and tag, then by book. A rating counts only on the review's first tag, to avoid
    double counting. The median is derived from five cumulative counts, so ratings are never collected or sorted.
    """
    counters = {
        "reviews": "1",
        "verified_reviews": "IF(verified_loan, 1, 0)",
        "rating_sum": "rating",
        **{f"up_to_{rating}": f"IF(rating <= {rating}, 1, 0)" for rating in RATINGS},
    }
    per_tag = (
        current_reviews(reviews, "book_id", "rating", "verified_loan", "tags")
        .filter(HAS_RATING)
        .selectExpr("*", "posexplode_outer(array_distinct(tags)) AS (place, tag)")
        .groupBy("book_id", "tag")
        .agg(
            expr("count(tag) AS uses"),
            *[
                expr(f"sum(IF({_IS_FIRST_TAG}, {value}, 0)) AS {name}")
                for name, value in counters.items()
            ],
        )
    )
    per_book = per_tag.groupBy("book_id").agg(
        expr("min(struct(-uses, tag)).tag AS top_tag"),
        *[expr(f"sum({name}) AS {name}") for name in counters],
    )
    return (
        books.selectExpr("id AS book_id", "title")
        .join(per_book, "book_id", "left")
        .join(count_loans_per_book(loans, enriched_copies), "book_id", "left")
        .selectExpr(
            "book_id",
            "title",
            "coalesce(reviews, 0) AS reviews",
            "coalesce(verified_reviews, 0) AS verified_reviews",
            "rating_sum / reviews AS avg_rating",
            f"({_nth_rating_sql('(reviews + 1) DIV 2')} + {_nth_rating_sql('reviews DIV 2 + 1')}) / 2 AS median_rating",
            "top_tag",
            "coalesce(loans, 0) AS loans",
        )
    )


def tag_summary(reviews: DataFrame) -> DataFrame:
    """Return the frequency and average rating of each tag per batch. Tags are trimmed and lowercased."""
    normalized_tags = "array_distinct(filter(transform(tags, tag -> lower(trim(tag))), tag -> tag <> ''))"
    per_tag = materialize(
        current_reviews(reviews, "export_batch_id", "rating", "tags")
        .selectExpr("*", f"posexplode_outer({normalized_tags}) AS (place, tag)")
        .groupBy("export_batch_id", "tag")
        .agg(
            expr("count(*) AS reviews"),
            expr(f"count_if({_IS_FIRST_TAG}) AS counted_here"),
            expr(f"avg(IF({HAS_RATING}, rating, NULL)) AS avg_rating"),
        ),
        "tags",
    )
    # Wrap the batch id in a struct to make the join null-safe.
    keyed = per_tag.withColumn("batch", struct("export_batch_id"))
    totals = keyed.groupBy("batch").agg(expr("sum(counted_here) AS batch_reviews"))
    return join_dimension(keyed, totals, "batch").selectExpr(
        "export_batch_id",
        "tag",
        "reviews",
        "reviews / batch_reviews AS share",
        "avg_rating",
    )


def author_scorecard(
    authors: DataFrame,
    books_authors: DataFrame,
    books: DataFrame,
    loans: DataFrame,
    enriched_copies: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Aggregate books, loans, distinct borrowers, reviews and mean rating per author. Co-authors get full credit."""
    links = filter_valid_links(
        books_authors.select("book_id", "author_id"), "book_id", books
    )
    links = materialize_if_large(links, "author-links")
    book_borrowers = materialize(
        loans_with_book_id(loans.select("id", "copy_id", "user_id"), enriched_copies)
        .groupBy("book_id", "user_id")
        .agg(expr("count(*) AS loans")),
        "book-readers",
    )
    loan_counts = book_borrowers.groupBy("book_id").agg(expr("sum(loans) AS loans"))
    rating_totals = (
        current_reviews(reviews, "book_id", "rating")
        .filter(HAS_RATING)
        .groupBy("book_id")
        .agg(expr("count(*) AS reviews"), expr("sum(rating) AS rating_sum"))
    )
    author_totals = (
        join_dimension(
            links, loan_counts.join(rating_totals, "book_id", "full"), "book_id", "left"
        )
        .groupBy("author_id")
        .agg(
            expr("count(*) AS books"),
            expr("sum(loans) AS loans"),
            expr("sum(reviews) AS reviews"),
            expr("sum(rating_sum) / sum(reviews) AS avg_rating"),
        )
    )
    borrower_counts = count_reachable(
        links.selectExpr("author_id AS owner", "book_id AS group"),
        book_borrowers.selectExpr("book_id AS group", "user_id AS member").filter(
            "member IS NOT NULL"
        ),
    )
    return (
        authors.selectExpr("id AS author_id", "name")
        .join(author_totals, "author_id", "left")
        .join(borrower_counts.toDF("author_id", "borrowers"), "author_id", "left")
        .select(
            "author_id", "name", "books", "loans", "borrowers", "reviews", "avg_rating"
        )
        .fillna(0, ["books", "loans", "borrowers", "reviews"])
    )
