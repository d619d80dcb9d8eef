"""Catalog transformations for books and their authors, categories, editions and physical copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carrel.operators.graph import connected_components
from carrel.operators.joins import join_dimension
from carrel.operators.numbering import with_group_row_number
from carrel.operators.reach import count_reachable
from carrel.runtime.scratch import materialize, materialize_if_large


def enrich_copies(
    copies: DataFrame, editions: DataFrame, books: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each copy to its edition and book. With ``how='left'``, copies missing either are retained.

    Denormalizing these tables first means that the much larger loans table is joined only once.
    """
    book_dim = books.selectExpr("id AS book_id", "title")
    edition_dim = editions.selectExpr(
        "id AS edition_id", "book_id", "publisher", "replacement_cost"
    )
    copy_dim = copies.selectExpr("id AS copy_id", "edition_id", "inventory_code")
    return join_dimension(
        copy_dim,
        join_dimension(edition_dim, book_dim, "book_id", how),
        "edition_id",
        how,
    )


def loans_with_book_id(loans: DataFrame, enriched_copies: DataFrame) -> DataFrame:
    """Add ``book_id`` to each loan, dropping loans with no match in ``enriched_copies``."""
    return join_dimension(
        loans, enriched_copies.select("copy_id", "book_id"), "copy_id"
    )


def count_loans_per_book(loans: DataFrame, enriched_copies: DataFrame) -> DataFrame:
    """Count ``loans`` per ``book_id``, pre-aggregating by copy to avoid shuffling individual loans."""
    per_copy = loans.groupBy("copy_id").agg(expr("count(*) AS loans"))
    return (
        per_copy.join(enriched_copies, "copy_id")
        .groupBy("book_id")
        .agg(expr("sum(loans) AS loans"))
    )


def filter_valid_links(
    links: DataFrame, foreign_key: str, targets: DataFrame, *target_columns: str
) -> DataFrame:
    """Deduplicate a link table and keep the rows whose ``foreign_key`` matches an id in ``targets``."""
    return join_dimension(
        links.distinct(),
        targets.selectExpr(f"id AS {foreign_key}", *target_columns),
        foreign_key,
        keys_from=links,
    )


def _concat_names(entity: str) -> Column:
    sorted_names_sql = f"sort_array(collect_list(struct({entity}_id, name))).name"
    return expr(
        f"IF(count(name) > 0, array_join({sorted_names_sql}, '; '), NULL) AS {entity}_names"
    )


def book_catalog(
    books: DataFrame,
    books_authors: DataFrame,
    authors: DataFrame,
    books_categories: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return one row per book with the counts and names of its authors and categories.

    Each link table is aggregated to one row per book before the join to avoid fan-out.
    """
    catalog = books.selectExpr("id AS book_id", "title", "isbn")
    for entity, links, targets in (
        ("author", books_authors, authors),
        ("category", books_categories, categories),
    ):
        named_links = filter_valid_links(
            links.select("book_id", f"{entity}_id"), f"{entity}_id", targets, "name"
        )
        summary = named_links.groupBy("book_id").agg(
            expr(f"count(*) AS {entity}_count"), _concat_names(entity)
        )
        catalog = catalog.join(summary, "book_id", "left")
    return catalog.fillna(0, ["author_count", "category_count"])


def author_pages(
    books: DataFrame, books_authors: DataFrame, authors: DataFrame, page_size: int
) -> DataFrame:
    """Paginate the ``book_catalog`` author lists from page 1, so no task collects all authors of a large anthology."""
    named_links = filter_valid_links(
        books_authors.select("book_id", "author_id"), "author_id", authors, "name"
    )
    valid_links = join_dimension(
        named_links,
        books.selectExpr("id AS book_id"),
        "book_id",
        "left_semi",
        keys_from=books_authors,
    )
    numbered = with_group_row_number(
        materialize_if_large(valid_links, "author-links"),
        ["book_id"],
        ["author_id"],
        "place",
    )
    return numbered.groupBy(
        "book_id", expr(f"(place - 1) DIV {page_size} + 1 AS page")
    ).agg(expr("count(*) AS author_count"), _concat_names("author"))


def book_availability(
    books: DataFrame, editions: DataFrame, copies: DataFrame, loans: DataFrame
) -> DataFrame:
    """Summarize copy availability and stock value per book. An open loan overrides the manually maintained status."""
    loaned_copies = (
        loans.filter("returned_at IS NULL")
        .selectExpr("copy_id AS id", "TRUE AS is_out")
        .distinct()
    )
    per_edition = (
        copies.join(loaned_copies, "id", "left")
        .groupBy(col("edition_id").alias("id"))
        .agg(
            expr("count(*) AS copies"),
            expr("count(is_out) AS on_loan"),
            expr("count_if(is_out IS NULL AND status = 'damaged') AS damaged"),
            expr("count_if(is_out IS NULL AND status = 'available') AS on_shelf"),
        )
    )
    per_book = (
        editions.join(per_edition, "id", "left")
        .groupBy("book_id")
        .agg(
            expr("count(*) AS editions"),
            *[
                F.sum(name).alias(name)
                for name in ("copies", "on_loan", "damaged", "on_shelf")
            ],
            expr("sum(copies - on_loan - damaged - on_shelf) AS unaccounted"),
            expr(
                "CAST(sum(replacement_cost * copies) AS DECIMAL(22, 2)) AS stock_value"
            ),
        )
    )
    return books.selectExpr("id AS book_id").join(per_book, "book_id", "left").fillna(0)


def coauthor_groups(
    authors: DataFrame, books_authors: DataFrame, books: DataFrame
) -> DataFrame:
    """Return each author's connected component in the co-authorship graph and their number of direct co-authors.

    Linking each author to the book's lowest author id preserves connectivity and keeps the edge count of an
    anthology linear in its number of authors.
    """
    links = filter_valid_links(
        books_authors.select("book_id", "author_id"), "author_id", authors
    )
    links = join_dimension(
        links,
        books.selectExpr("id AS book_id"),
        "book_id",
        "left_semi",
        keys_from=books_authors,
    )
    links = materialize_if_large(links, "author-links")
    coauthored_books = (
        links.groupBy("book_id")
        .agg(expr("min(author_id) AS first_author"), expr("count(*) AS authors"))
        .filter("authors > 1")
    )
    links = materialize(
        join_dimension(links, coauthored_books, "book_id"), "coauthor-links"
    )

    components = connected_components(links.select("author_id", "first_author"))
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    reachable_counts = count_reachable(
        links.selectExpr("author_id AS owner", "book_id AS group"),
        links.selectExpr("book_id AS group", "author_id AS member"),
    )
    author_groups = (
        authors.selectExpr("id AS node")
        .join(components, "node", "left")
        .join(reachable_counts.withColumnRenamed("owner", "node"), "node", "left")
        .selectExpr(
            "node AS author_id", "coalesce(component, node) AS group_id", "reachable"
        )
    )
    return join_dimension(
        author_groups,
        group_sizes,
        "group_id",
        "left",
        keys_from=components.selectExpr("component AS group_id"),
    ).selectExpr(
        "author_id",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(reachable - 1, 0) AS coauthors",
    )
