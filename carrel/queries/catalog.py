"""Reports on books and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrel.plans import catalog, popularity, ratings
from carrel.queries.inputs import (
    read_all_reviews,
    read,
    read_source_table,
    read_enriched_copies,
)
from carrel.queries.shared_sql import BOOK_LOANS, CATEGORY_LINKS, REVIEWS


def book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one catalog row per book with its authors and categories."""
    return catalog.book_catalog(
        *read(
            spark,
            data_dir,
            "books",
            "books_authors",
            "authors",
            "books_categories",
            "categories",
        )
    )


BOOK_CATALOG_SQL = """
SELECT b.id AS book_id, title, isbn, a.*, c.*
FROM books b,
LATERAL (
    SELECT count(*) AS author_count, string_agg(name, '; ' ORDER BY authors.id) AS author_names FROM authors
    JOIN (SELECT DISTINCT * FROM books_authors) l ON l.author_id = authors.id WHERE l.book_id = b.id
) a,
LATERAL (
    SELECT count(*) AS category_count, string_agg(name, '; ' ORDER BY categories.id) AS category_names FROM categories
    JOIN (SELECT DISTINCT * FROM books_categories) l ON l.category_id = categories.id WHERE l.book_id = b.id
) c
"""


def book_author_pages(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Paginate each book's authors by ``page_size``, so row size stays bounded for books with many authors."""
    return catalog.author_pages(
        *read(spark, data_dir, "books", "books_authors", "authors"), page_size
    )


BOOK_AUTHOR_PAGES_SQL = """
SELECT book_id, page, count(*) AS author_count, string_agg(name, '; ' ORDER BY author_id) AS author_names
FROM (
    SELECT *, (row_number() OVER (PARTITION BY book_id ORDER BY author_id) - 1) // 20 + 1 AS page
    FROM (SELECT DISTINCT * FROM books_authors) JOIN authors ON id = author_id WHERE book_id IN (SELECT id FROM books)
)
GROUP BY book_id, page
"""


def book_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's counts of on-loan, damaged and available copies, and its total stock value."""
    return catalog.book_availability(
        *read(spark, data_dir, "books", "editions", "copies", "loans")
    )


BOOK_AVAILABILITY_SQL = """
WITH placed AS (
    SELECT *, CASE WHEN id IN (SELECT copy_id FROM loans WHERE returned_at IS NULL) THEN 'out'
        WHEN status IN ('damaged', 'available') THEN status ELSE 'unknown' END AS place
    FROM copies
)
SELECT b.id AS book_id, count(DISTINCT e.id) AS editions, count(c.id) AS copies,
    count(*) FILTER (place = 'out') AS on_loan, count(*) FILTER (place = 'damaged') AS damaged,
    count(*) FILTER (place = 'available') AS on_shelf, count(*) FILTER (place = 'unknown') AS unaccounted,
    coalesce(sum(replacement_cost) FILTER (c.id IS NOT NULL), 0)::DECIMAL(22, 2) AS stock_value
FROM books b LEFT JOIN editions e ON e.book_id = b.id LEFT JOIN placed c ON c.edition_id = e.id GROUP BY b.id
"""


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most borrowed books in each category."""
    loans, books, category_links, categories = read(
        spark, data_dir, "loans", "books", "books_categories", "categories"
    )
    return popularity.top_books_per_category(
        loans, read_enriched_copies(spark, data_dir), books, category_links, categories
    )


TOP_BOOKS_PER_CATEGORY_SQL = f"""
WITH {BOOK_LOANS}, {CATEGORY_LINKS}
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY loans DESC, book_id))::INT AS position,
    c.name AS category_name, book_id, title, loans, borrowers
FROM (SELECT book_id, count(*) AS loans, count(DISTINCT user_id) AS borrowers FROM book_loans GROUP BY ALL)
JOIN category_links USING (book_id) JOIN categories c ON c.id = category_id JOIN books b ON b.id = book_id
QUALIFY position <= 10
"""


def frequent_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that account for at least 0.5% of all loans."""
    loans, books = read(spark, data_dir, "loans", "books")
    return popularity.frequent_books(
        loans, read_enriched_copies(spark, data_dir), books
    )


FREQUENT_BOOKS_SQL = f"""
WITH {BOOK_LOANS}
SELECT book_id, title, count(*) AS est_loans, (sum(count(*)) OVER ())::BIGINT AS total_loans
FROM book_loans JOIN books b ON b.id = book_id GROUP BY book_id, title
QUALIFY est_loans * 200 >= total_loans
"""


def book_reading_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score books with weighted PageRank over the graph of each user's consecutive loans."""
    return popularity.reading_rank(
        read_source_table(spark, data_dir, "loans"),
        read_enriched_copies(spark, data_dir),
    )


_RANK_ITERATIONS = ",".join(f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT book_id, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(s.score), 0) FROM scores_{iteration} s WHERE s.book_id NOT IN (SELECT source FROM edges)
    ) / n) AS score
    FROM scores_0 LEFT JOIN (
        SELECT target AS book_id, sum(score * share) AS inflow
        FROM edges JOIN scores_{iteration} s ON s.book_id = source GROUP BY target
    ) USING (book_id)
)""" for iteration in range(10))
BOOK_READING_RANK_SQL = f"""
WITH {BOOK_LOANS},
edges AS MATERIALIZED (
    SELECT source, target, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT book_id AS source, lead(book_id) OVER (PARTITION BY user_id ORDER BY loan_date, id) AS target
        FROM book_loans
    )
    WHERE source <> target GROUP BY source, target
),
scores_0 AS MATERIALIZED (SELECT book_id, count(*) OVER () AS n, 1 / n AS score FROM book_loans GROUP BY book_id),
{_RANK_ITERATIONS}
SELECT book_id, score, coalesce(sum(weight), 0)::BIGINT AS in_weight
FROM scores_10 LEFT JOIN edges ON target = book_id GROUP BY ALL
"""


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors into the connected components of the co-authorship graph."""
    return catalog.coauthor_groups(
        *read(spark, data_dir, "authors", "books_authors", "books")
    )


COAUTHOR_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT * FROM books_authors WHERE book_id IN (SELECT id FROM books) AND author_id IN (SELECT id FROM authors)
),
pairs AS (
    SELECT DISTINCT a.author_id AS one, b.author_id AS other
    FROM links a JOIN links b ON a.book_id = b.book_id AND a.author_id <> b.author_id
),
reached(author_id, origin) AS (
    SELECT id, id FROM authors
    UNION SELECT other, origin FROM reached JOIN pairs ON one = author_id WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM pairs WHERE one = author_id) AS coauthors
FROM (SELECT author_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics, the top tag and the loan count for each book in the catalog."""
    books, loans = read(spark, data_dir, "books", "loans")
    return ratings.book_summary(
        read_all_reviews(spark, data_dir),
        books,
        loans,
        read_enriched_copies(spark, data_dir),
    )


BOOK_RATING_SUMMARY_SQL = f"""
WITH {REVIEWS}, {BOOK_LOANS},
rated AS (SELECT * FROM current_reviews WHERE rating BETWEEN 1 AND 5),
tag_uses AS (
    SELECT book_id, tag, count(DISTINCT review_id) AS uses
    FROM (SELECT book_id, review_id, unnest(given_tags) AS tag FROM rated) GROUP BY ALL
)
SELECT b.id AS book_id, b.title, count(review_id) AS reviews, count(*) FILTER (verified_loan) AS verified_reviews,
    avg(rating) AS avg_rating, median(rating) AS median_rating,
    (SELECT tag FROM tag_uses t WHERE t.book_id = b.id ORDER BY uses DESC, tag LIMIT 1) AS top_tag,
    (SELECT count(*) FROM book_loans l WHERE l.book_id = b.id) AS loans
FROM books b LEFT JOIN rated ON rated.book_id = b.id GROUP BY b.id, b.title
"""


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's book, loan, distinct borrower and review counts, and mean rating."""
    return ratings.author_scorecard(
        *read(spark, data_dir, "authors", "books_authors", "books", "loans"),
        read_enriched_copies(spark, data_dir),
        read_all_reviews(spark, data_dir),
    )


AUTHOR_SCORECARD_SQL = f"""
WITH {REVIEWS}, {BOOK_LOANS},
links AS (SELECT DISTINCT * FROM books_authors WHERE book_id IN (SELECT id FROM books))
SELECT a.id AS author_id, name, (SELECT count(*) FROM links WHERE links.author_id = a.id) AS books, lent.*, rated.*
FROM authors a,
LATERAL (
    SELECT count(*) AS loans, count(DISTINCT user_id) AS borrowers
    FROM links JOIN book_loans USING (book_id) WHERE links.author_id = a.id
) lent,
LATERAL (
    SELECT count(*) AS reviews, avg(rating) AS avg_rating
    FROM links JOIN current_reviews USING (book_id) WHERE links.author_id = a.id AND rating BETWEEN 1 AND 5
) rated
"""
