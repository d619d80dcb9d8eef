"""Queries that profile the archived review files: schema, counts and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrel.plans import ratings, review_audit, reviews
from carrel.plans.review_documents import nest_into_documents
from carrel.queries.inputs import (
    read_all_reviews,
    read_source_table,
    read_review_documents,
    review_files,
)
from carrel.queries.shared_sql import REVIEWS


def review_entry_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's book header into typed columns, leaving its reviews as JSON."""
    return review_audit.parse_entry_headers(read_review_documents(spark, data_dir))


def reviews_with_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review, with its tags as an array."""
    return read_all_reviews(spark, data_dir).select(
        "file_name",
        "entry_index",
        "review_index",
        "book_id",
        "review_id",
        "reviewer_name",
        "rating",
        "tags",
    )


REVIEWS_WITH_TAG_LISTS_SQL = f"""
WITH {REVIEWS}
SELECT file_name, entry_index, review_index, book_id, review_id, reviewer_name, rating,
    CASE WHEN json_type(review, '$.tags') = 'ARRAY' THEN tags END AS tags
FROM reviews
"""


def untagged_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five reviews that have a null tag in the flat table."""
    return review_audit.sample_untagged_reviews(
        reviews.flatten(read_review_documents(spark, data_dir))
    )


UNTAGGED_REVIEW_SAMPLE_SQL = f"""
WITH {REVIEWS}
SELECT review_id, count(*) AS null_tag_rows FROM flat_rows WHERE tag IS NULL AND review_id IS NOT NULL
GROUP BY review_id ORDER BY review_id LIMIT 5
"""


def reconcile_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts for reconciling the files, raw documents and flat rows."""
    return review_audit.expected_layer_counts(
        reviews.file_records(review_files(spark, data_dir))
    )


RECONCILE_REVIEW_COUNTS_SQL = f"""
WITH {REVIEWS}
SELECT (SELECT count(*) FROM review_files) AS files,
    (SELECT count(*) FROM judged_files WHERE NOT is_sound) AS broken_files,
    (SELECT count(*) FROM entries) AS raw_entries, (SELECT count(*) FROM reviews) AS reviews,
    count(*) AS flat_rows, count(*) - count(tag) AS null_tag_rows, count(DISTINCT review_id) AS distinct_reviews
FROM flat_rows
"""


def export_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, entries, books and reviews per monthly export batch."""
    return review_audit.batch_summary(read_review_documents(spark, data_dir))


EXPORT_BATCH_SUMMARY_SQL = f"""
WITH {REVIEWS}
SELECT e.export_batch_id, count(DISTINCT file_name) AS files, count(DISTINCT (file_name, entry_index)) AS entries,
    count(DISTINCT e.book_id) AS books, count(review_index) AS reviews, count(DISTINCT review_id) AS distinct_reviews
FROM entries e LEFT JOIN reviews USING (file_name, entry_index) GROUP BY e.export_batch_id
"""


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct review ids and reviewer names, per batch and overall."""
    return review_audit.estimate_distinct_counts(read_all_reviews(spark, data_dir))


def review_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON keys and value types per batch to detect schema drift: added, dropped or retyped fields."""
    return review_audit.profile_json_fields(read_review_documents(spark, data_dir))


REVIEW_FIELD_CENSUS_SQL = f"""
WITH {REVIEWS},
objects AS (
    SELECT export_batch_id, 'entry' AS level, entry AS object,
        ['book_id', 'isbn', 'title', 'export_batch_id', 'generated_at', 'reviews'] AS known
    FROM entries
    UNION ALL SELECT export_batch_id, 'review', review,
        ['review_id', 'reviewer_name', 'rating', 'comment', 'submitted_at', 'verified_loan', 'tags']
    FROM reviews
),
fields AS (SELECT *, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind FROM objects)
SELECT export_batch_id, level, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_kind,
    count(*) AS occurrences, list_contains(known, field_name) AS is_known
FROM fields GROUP BY ALL
"""


def review_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with a missing or duplicate id, an invalid rating or date, or an unknown book."""
    return review_audit.find_invalid_values(
        read_all_reviews(spark, data_dir), read_source_table(spark, data_dir, "books")
    )


REVIEW_VALUE_AUDIT_SQL = f"""
WITH {REVIEWS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY modified_at, file_name, entry_index, review_index) AS n
    FROM reviews
)
SELECT * FROM (
    SELECT file_name, entry_index, review_index, unnest([
        CASE WHEN review_id IS NULL THEN 'missing_id' WHEN n > 1 THEN 'repeated_id' END,
        CASE WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'bad_rating' END,
        CASE WHEN submitted_at IS NULL THEN 'bad_date' END,
        CASE WHEN b.id IS NULL THEN 'unknown_book' END
    ]) AS problem, review_id
    FROM numbered LEFT JOIN books b ON b.id = book_id
)
WHERE problem IS NOT NULL
"""


def review_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that do not match the catalog, and suggest a book for each by ISBN lookup."""
    return review_audit.find_catalog_mismatches(
        read_review_documents(spark, data_dir),
        read_source_table(spark, data_dir, "books"),
    )


REVIEW_CATALOG_MISMATCHES_SQL = f"""
WITH {REVIEWS},
claims AS (SELECT *, nullif(regexp_replace(isbn, '[^0-9]', '', 'g'), '') AS digits FROM entries),
listed AS (SELECT *, nullif(regexp_replace(isbn, '[^0-9]', '', 'g'), '') AS digits FROM books)
SELECT file_name, entry_index, book_id, b.id IS NULL AS unknown_book,
    coalesce(e.digits <> b.digits, false) AS isbn_differs,
    coalesce(lower(trim(e.title, ' ')) <> lower(trim(b.title, ' ')), false) AS title_differs,
    (SELECT min(o.id) FROM listed o WHERE o.digits = e.digits) AS suggested_book_id
FROM claims e LEFT JOIN listed b ON b.id = e.book_id
WHERE unknown_book OR isbn_differs OR title_differs
"""


def tag_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's review count, share of reviews and average rating per batch."""
    return ratings.tag_summary(read_all_reviews(spark, data_dir))


TAG_RATING_SUMMARY_SQL = f"""
WITH {REVIEWS},
counted AS (SELECT *, count(*) OVER (PARTITION BY export_batch_id) AS batch_reviews FROM current_reviews),
tagged AS (SELECT DISTINCT review_id, lower(trim(unnest(given_tags), ' ')) AS tag FROM current_reviews)
SELECT export_batch_id, tag, count(*) AS reviews, count(*) / max(batch_reviews) AS share,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM counted c LEFT JOIN tagged t ON t.review_id = c.review_id AND tag <> '' GROUP BY ALL
"""


def nest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the current reviews into documents per batch and book, paginated at 50 reviews per page."""
    fields = [name for name in reviews.REVIEW_FIELDS if name != "review_id"]
    return nest_into_documents(
        reviews.current_reviews(
            read_all_reviews(spark, data_dir),
            "export_batch_id",
            "book_id",
            *fields,
            "tags",
        )
    )


NEST_REVIEWS_SQL = f"""
WITH {REVIEWS}
SELECT export_batch_id, book_id, page::INT AS page, count(*)::INT AS review_count,
    list(struct_pack(review_id, reviewer_name, rating, comment, submitted_at, verified_loan,
        tags := CASE WHEN len(given_tags) > 0 THEN list_sort(list_distinct(given_tags)) END) ORDER BY review_id)
        AS reviews
FROM (
    SELECT *, (row_number() OVER (PARTITION BY export_batch_id, book_id ORDER BY review_id) + 49) // 50 AS page
    FROM current_reviews
)
GROUP BY ALL
"""


def resent_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name, causing duplicate rows in the flat table."""
    return review_audit.find_duplicate_files(
        read_source_table(spark, data_dir, "review_files")
    )


RESENT_REVIEW_FILES_SQL = """
SELECT file_name, modified_at,
    first_value(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS first_file_name,
    count(*) OVER (PARTITION BY content) AS times_sent
FROM review_files WHERE content <> '' QUALIFY file_name <> first_file_name
"""


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that were exported more than once, and report whether their rating or comment changed."""
    return review_audit.edit_history(read_all_reviews(spark, data_dir))


REVIEW_EDIT_HISTORY_SQL = f"""
WITH {REVIEWS}
SELECT review_id, count(*) OVER (PARTITION BY review_id) AS exports, r.file_name AS first_file_name,
    c.file_name AS current_file_name, r.rating AS first_rating, c.rating AS current_rating,
    r.comment IS DISTINCT FROM c.comment AS comment_changed
FROM reviews r JOIN current_reviews c USING (review_id)
QUALIFY exports > 1 AND row_number() OVER (
    PARTITION BY review_id ORDER BY r.modified_at, r.file_name, r.entry_index, r.review_index
) = 1
"""
