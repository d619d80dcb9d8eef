"""Recommend unread books from borrowing history.

Users are clustered by their most-borrowed book (the ``circle`` column). Books read within a cluster are ranked by
their reader count in that cluster, smoothed by global popularity. All other books follow, by popularity alone.
Unlike nearest-neighbour or matrix factorization models, this needs no pairwise comparison of users or books, and the
top-k is still exact: for a user who has read n books, the top five are within the first n + 5 of a ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from carrel.operators.joins import join_dimension
from carrel.operators.numbering import explode_sequence, with_group_row_number
from carrel.runtime.scratch import (
    materialize,
    materialize_and_measure,
    materialize_if_large,
)

PRIOR_READERS = 10
"""Pseudo-count of readers that smooths each cluster's scores towards global popularity."""


def recommend_books(book_loans: DataFrame, per_user: int = 5) -> DataFrame:
    """Return each borrower's top unread books as ``user_id``, ``position``, ``book_id`` and ``score``."""
    history = materialize(
        book_loans.groupBy("user_id", "book_id").agg(expr("count(*) AS loans")),
        "history",
    )
    popularity = history.groupBy("book_id").agg(expr("count(*) AS readers"))
    user_clusters, user_count = materialize_and_measure(
        join_dimension(history, popularity, "book_id")
        .groupBy("user_id")
        .agg(
            expr("max(struct(loans, readers, book_id)).book_id AS circle"),
            expr("count(*) AS books_read"),
        ),
        "circles",
        expr("count(*)"),
    )

    reader_share_sql = f"readers / {max(user_count, 1)}"
    cluster_counts = (
        join_dimension(history, user_clusters, "user_id")
        .groupBy("circle", "book_id")
        .agg(expr("count(*) AS votes"))
    )
    # The global ranking is stored under a null cluster key.
    scores = (
        join_dimension(cluster_counts, popularity, "book_id", keys_from=history)
        .selectExpr(
            "circle",
            "book_id",
            f"votes + {PRIOR_READERS} * {reader_share_sql} AS score",
        )
        .union(popularity.selectExpr("NULL", "book_id", reader_share_sql))
    )
    score_order = [desc("score"), "book_id"]
    rankings = materialize_if_large(
        with_group_row_number(
            materialize(scores, "scores"), ["circle"], score_order, "rank"
        ),
        "ranks",
    )

    ranking_sizes = rankings.groupBy("circle").agg(expr("count(*) AS books_in_circle"))
    fallback_users = join_dimension(user_clusters, ranking_sizes, "circle").filter(
        f"books_in_circle < books_read + {per_user}"
    )
    ranking_assignments = user_clusters.unionByName(
        fallback_users.selectExpr("user_id", "NULL AS circle", "books_read")
    )
    join_key_sql = "struct(circle, rank) AS slot"
    candidate_keys = explode_sequence(
        ranking_assignments, f"books_read + {per_user}", "rank"
    ).selectExpr("user_id", join_key_sql)
    candidates = join_dimension(
        candidate_keys, rankings.selectExpr(join_key_sql, "book_id", "score"), "slot"
    )
    position = row_number().over(Window.partitionBy("user_id").orderBy(*score_order))
    return (
        candidates.groupBy("user_id", "book_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["user_id", "book_id"], "left_anti")
        .select("user_id", position.alias("position"), "book_id", "score")
        .filter(col("position") <= per_user)
    )
