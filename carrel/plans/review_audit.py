"""Audits of review platform exports: layer reconciliation, schema drift and invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carrel.functions.json_values import json_type
from carrel.functions.literals import sql_literal
from carrel.operators.joins import join_dimension
from carrel.plans.circulation import SKETCH_BITS
from carrel.plans.reviews import (
    ENTRY_FIELDS,
    EXPORT_ORDER,
    FLAT_COLUMNS,
    HAS_RATING,
    REVIEW_FIELDS,
    REVIEW_LIST,
    explode_tags,
    entries,
    reviews,
)
from carrel.runtime.scratch import materialize, materialize_if_large

_IS_FIRST_IN_ENTRY = "coalesce(review_index, 0) = 0"
# Cast to strings first because to_json truncates timestamps to milliseconds.
_FLAT_COLUMNS_AS_STRINGS = ", ".join(
    f"string({name}) AS {name}" for name in FLAT_COLUMNS
)


def parse_entry_headers(documents: DataFrame) -> DataFrame:
    """Parse each document's header into typed columns, keeping its reviews as a JSON string."""
    return entries(documents).selectExpr(
        "file_name",
        "entry_index",
        *ENTRY_FIELDS,
        f"array_size({REVIEW_LIST}) AS review_count",
        "nullif(to_json(try_variant_get(raw_data, '$.reviews')), 'null') AS reviews_json",
    )


def expected_layer_counts(file_records: DataFrame) -> DataFrame:
    """Return one row of expected counts for the landing folder, raw table and flat table, parsing the input once."""
    is_first_in_file = f"coalesce(entry_index, 0) = 0 AND {_IS_FIRST_IN_ENTRY}"
    flat_row_count = "IF(review_index IS NULL, 0, greatest(array_size(tags), 1))"
    return reviews(file_records, keep_empty=True).selectExpr(
        f"count_if({is_first_in_file}) AS files",
        "count_if(NOT is_sound) AS broken_files",
        f"count_if(entry_index IS NOT NULL AND {_IS_FIRST_IN_ENTRY}) AS raw_entries",
        "count(review_index) AS reviews",
        f"coalesce(sum({flat_row_count}), 0) AS flat_rows",
        f"coalesce(sum({flat_row_count} - coalesce(array_size(array_compact(tags)), 0)), 0) AS null_tag_rows",
        "count(DISTINCT review_id) AS distinct_reviews",
    )


def compare_layers(documents: DataFrame, flat_rows: DataFrame) -> DataFrame:
    """Reconcile stored flat rows one to one with the rows derived from the documents, per export batch.

    Rows are matched on a 128-bit hash of all their columns to avoid shuffling the comment text.
    """
    key_exprs = [
        "export_batch_id",
        "review_id",
        f"unhex(md5(to_json(struct({_FLAT_COLUMNS_AS_STRINGS})))) AS digest",
    ]
    expected = explode_tags(reviews(documents, keep_empty=True)).selectExpr(
        *key_exprs,
        f"int({_IS_FIRST_IN_ENTRY} AND tag_index = 0) AS entries",
        "int(review_index IS NOT NULL) AS due",
        "0 AS stored",
    )
    counts_per_key = (
        expected.union(flat_rows.selectExpr(*key_exprs, "0", "0", "1"))
        .groupBy("export_batch_id", "review_id", "digest")
        .agg(*(F.sum(name).alias(name) for name in ("entries", "due", "stored")))
    )
    return counts_per_key.groupBy("export_batch_id").agg(
        expr("sum(entries) AS raw_entries"),
        expr("sum(due) AS expected_rows"),
        expr("sum(stored) AS flat_rows"),
        expr("count(DISTINCT IF(stored > 0, review_id, NULL)) AS distinct_reviews"),
        expr("sum(greatest(due - stored, 0)) AS missing_rows"),
        expr("sum(greatest(stored - due, 0)) AS surplus_rows"),
        expr("bool_and(due = stored) AS in_sync"),
    )


def batch_summary(documents: DataFrame) -> DataFrame:
    """Count files, entries, books and reviews per export batch."""
    return (
        reviews(documents, keep_empty=True)
        .groupBy("export_batch_id")
        .agg(
            expr("count(DISTINCT file_name) AS files"),
            expr(f"count_if({_IS_FIRST_IN_ENTRY}) AS entries"),
            expr("count(DISTINCT book_id) AS books"),
            expr("count(review_index) AS reviews"),
            expr("count(DISTINCT review_id) AS distinct_reviews"),
        )
    )


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Estimate distinct review ids and reviewer names per batch and overall. Only HLL sketches are shuffled."""
    sketch_columns = {
        "distinct_reviews": "review_id",
        "distinct_reviewers": "reviewer_name",
    }
    # HLL sketches ignore empty strings, which must be counted here, so prefix every value.
    batch_sketches = reviews.groupBy("export_batch_id").agg(
        expr("count(*) AS reviews"),
        *[
            expr(f"hll_sketch_agg('#' || {column}, {SKETCH_BITS}) AS {name}")
            for name, column in sketch_columns.items()
        ],
    )
    per_batch = batch_sketches.selectExpr(
        "'batch' AS level",
        "export_batch_id",
        "reviews",
        *[f"hll_sketch_estimate({name}) AS {name}" for name in sketch_columns],
    )
    total = batch_sketches.selectExpr(
        "'total'",
        "NULL",
        "coalesce(sum(reviews), 0)",
        *[f"hll_sketch_estimate(hll_union_agg({name}))" for name in sketch_columns],
    )
    return per_batch.union(total)


def sample_untagged_reviews(flat_rows: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return the first ``sample_size`` reviews with a null tag, to show that flattening preserves them."""
    return (
        flat_rows.filter("tag IS NULL AND review_id IS NOT NULL")
        .groupBy("review_id")
        .agg(expr("count(*) AS null_tag_rows"))
        .orderBy("review_id")
        .limit(sample_size)
    )


def profile_json_fields(documents: DataFrame) -> DataFrame:
    """Count occurrences of each field and JSON type per batch, at both entry and review level."""

    def field_name_in_sql(*names: str) -> str:
        return f"field_name IN ({', '.join(map(sql_literal, names))})"

    objects = entries(documents).selectExpr(
        "export_batch_id",
        f"posexplode(concat(array(raw_data), coalesce({REVIEW_LIST}, array()))) AS (place, object)",
    )
    fields = objects.selectExpr(
        "export_batch_id",
        "IF(place = 0, 'entry', 'review') AS level",
        "explode(try_variant_get(object, '$', 'map<string, variant>')) AS (field_name, value)",
    )
    is_known = f"IF(level = 'entry', {field_name_in_sql(*ENTRY_FIELDS, 'reviews')}, {field_name_in_sql(*REVIEW_FIELDS, 'tags')})"
    return (
        fields.groupBy(
            "export_batch_id",
            "level",
            "field_name",
            json_type("value").alias("json_kind"),
        )
        .agg(expr("count(*) AS occurrences"))
        .withColumn("is_known", expr(is_known))
    )


def find_invalid_values(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row per review and failed check on its id, rating, date or book."""
    export_order = f"struct({', '.join(EXPORT_ORDER)})"
    # Materialize so that the files are parsed only once: duplicate detection needs a second pass.
    parsed = materialize(
        reviews.select(*EXPORT_ORDER, "review_id", "rating", "submitted_at", "book_id"),
        "reviews",
    )
    duplicate_ids = (
        parsed.filter("review_id IS NOT NULL")
        .groupBy("review_id")
        .agg(expr(f"min({export_order}) AS first_export"), expr("count(*) AS exports"))
        .filter("exports > 1")
    )
    joined = join_dimension(
        parsed,
        books.selectExpr("id AS book_id", "TRUE AS in_catalog"),
        "book_id",
        "left",
    )
    problems_sql = f"""stack(
        5,
        'missing_id', review_id IS NULL,
        'bad_rating', ({HAS_RATING}) IS NOT TRUE,
        'bad_date', submitted_at IS NULL,
        'unknown_book', in_catalog IS NULL,
        'repeated_id', {export_order} > first_export
    ) AS (problem, applies)"""
    return (
        join_dimension(
            joined,
            materialize_if_large(duplicate_ids, "repeated-ids"),
            "review_id",
            "left",
            keys_from=parsed,
        )
        .selectExpr(
            "file_name", "entry_index", "review_index", problems_sql, "review_id"
        )
        .filter("applies")
        .drop("applies")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files whose content duplicates an earlier file's. Only digests are shuffled."""
    digests = materialize(
        files.filter("content <> ''").selectExpr(
            "file_name", "modified_at", "sha2(content, 256) AS digest"
        ),
        "digests",
    )
    originals = digests.groupBy("digest").agg(
        expr("min(struct(modified_at, file_name)).file_name AS first_file_name"),
        expr("count(*) AS times_sent"),
    )
    return (
        join_dimension(digests, originals.filter("times_sent > 1"), "digest")
        .filter("file_name <> first_file_name")
        .drop("digest")
    )


def edit_history(reviews: DataFrame) -> DataFrame:
    """Compare the first and latest versions of each review that was exported more than once."""
    version_sql = (
        f"struct({', '.join(EXPORT_ORDER)}, rating, sha2(comment, 256) AS comment)"
    )
    return (
        reviews.filter("review_id IS NOT NULL")
        .selectExpr("review_id", f"{version_sql} AS version")
        .groupBy("review_id")
        .agg(
            expr("count(*) AS exports"),
            expr("min(version) AS first"),
            expr("max(version) AS last"),
        )
        .filter("exports > 1")
        .selectExpr(
            "review_id",
            "exports",
            "first.file_name AS first_file_name",
            "last.file_name AS current_file_name",
            "first.rating AS first_rating",
            "last.rating AS current_rating",
            "NOT (first.comment <=> last.comment) AS comment_changed",
        )
    )


def find_catalog_mismatches(documents: DataFrame, books: DataFrame) -> DataFrame:
    """Return entries whose book id, ISBN or title does not match the catalog, with a book id suggested by ISBN.

    Before comparison, ISBNs are reduced to their digits and titles are trimmed and lowercased.
    """
    isbn_digits = "nullif(regexp_replace(isbn, '[^0-9]', ''), '')"
    normalized_title = "lower(trim(title))"
    entry_books = materialize_if_large(
        entries(documents).selectExpr(
            "file_name",
            "entry_index",
            "book_id",
            f"{isbn_digits} AS isbn",
            f"{normalized_title} AS title",
        ),
        "entries",
    )
    catalog = books.selectExpr(
        "id AS book_id",
        "TRUE AS in_catalog",
        f"{isbn_digits} AS catalog_isbn",
        f"{normalized_title} AS catalog_title",
    )
    mismatches = (
        join_dimension(entry_books, catalog, "book_id", "left")
        .selectExpr(
            "file_name",
            "entry_index",
            "book_id",
            "in_catalog IS NULL AS unknown_book",
            "(isbn <> catalog_isbn) IS TRUE AS isbn_differs",
            "(title <> catalog_title) IS TRUE AS title_differs",
            "isbn",
        )
        .filter("unknown_book OR isbn_differs OR title_differs")
    )
    isbn_lookup = catalog.groupBy(col("catalog_isbn").alias("isbn")).agg(
        expr("min(book_id) AS suggested_book_id")
    )
    return join_dimension(
        mismatches, isbn_lookup, "isbn", "left", keys_from=entry_books
    ).drop("isbn")
