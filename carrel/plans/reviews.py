"""Parse review export files into typed rows.

A valid file contains exactly one JSON array; any other file is malformed and yields no documents. Each array
element is a *document*: one book's entry, with a list of reviews, each with an optional list of tags.
Documents are stored as variants and typed on read, so keys that the platform adds later are not lost.

    files -> documents -> entries -> reviews -> flat rows, or current reviews

The only shuffle is the deduplication that selects the latest version of each review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carrel.functions.json_values import STRING_ARRAY_TYPE, with_typed_fields
from carrel.operators.changes import latest_per_key

# Schema of the export format.
ENTRY_FIELDS = {
    "book_id": "bigint",
    "isbn": "string",
    "title": "string",
    "export_batch_id": "string",
    "generated_at": "timestamp_ntz",
}
REVIEW_FIELDS = {
    "review_id": "string",
    "reviewer_name": "string",
    "rating": "bigint",
    "comment": "string",
    "submitted_at": "date",
    "verified_loan": "boolean",
}
RATINGS = range(1, 6)

FLAT_COLUMNS = [*ENTRY_FIELDS, *REVIEW_FIELDS, "tag"]
FLAT_POSITION = ["file_name", "entry_index", "review_index", "tag_index"]
HAS_RATING = f"rating BETWEEN {RATINGS[0]} AND {RATINGS[-1]}"
REVIEW_LIST = "try_variant_get(raw_data, '$.reviews', 'array<variant>')"

EXPORT_ORDER = ("modified_at", "file_name", "entry_index", "review_index")
"""Of several versions of a review, the last in this order is the current one."""

# Spark limits a variant to 128 MB, and a variant can be up to four times the size of its JSON text.
LARGE_ENTRY_BYTES = 32 * 2**20
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"


def _parse_with_sentinel_sql(element_type: str) -> str:
    wrapped_json_sql = "concat('[', try_validate_utf8(content), ',[', seal, ']]')"
    return (
        f"from_json({wrapped_json_sql}, 'array<array<{element_type}>>', {_STRICT_JSON})"
    )


def _check_sentinel_sql(parsed_sql: str) -> str:
    return f"IF(try_cast(get(get({parsed_sql}, 1), 0) AS BIGINT) = seal, {parsed_sql}[0], NULL)"


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``elements``: its array of documents, or null if it is malformed.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect this, the text is
    wrapped in an array whose second item holds the text's hash as a sentinel. The sentinel is only found in that
    position if the text was exactly one value. Each entry is parsed into its own variant, so the variant size limit
    does not apply to the whole file. An entry over that limit fails the job instead of marking the file malformed.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    parsed_df = files.selectExpr("*", "xxhash64(content) AS seal").selectExpr(
        "*", f"{_parse_with_sentinel_sql('variant')} AS parsed"
    )
    has_large_entry = f"""octet_length(content) > {LARGE_ENTRY_BYTES}
        AND exists({_check_sentinel_sql(_parse_with_sentinel_sql("string"))}, entry -> octet_length(entry) > {LARGE_ENTRY_BYTES})"""
    file_name_sql = "file_name" if "file_name" in passthrough_columns else "'a file'"
    raise_error_sql = f"raise_error('An entry of ' || {file_name_sql} || ' is too large to hold as one document')"
    elements_sql = f"coalesce({_check_sentinel_sql('parsed')}, IF({has_large_entry}, {raise_error_sql}, NULL))"
    return parsed_df.selectExpr(*passthrough_columns, f"{elements_sql} AS elements")


def file_records(files: DataFrame, *, with_count: bool = False) -> DataFrame:
    """Explode files into one row per document, adding ``entry_index``, ``raw_data`` and the ``is_sound`` validity flag.

    A file without documents is kept as one row with a null ``entry_index``. ``with_count`` adds ``file_entries``.
    """
    count_exprs = ["array_size(elements) AS file_entries"] if with_count else []
    parsed_df = parse_files(files).selectExpr(
        "*", "elements IS NOT NULL AS is_sound", *count_exprs
    )
    return parsed_df.selectExpr(
        "* EXCEPT (elements)", "posexplode_outer(elements) AS (entry_index, raw_data)"
    )


def documents(files: DataFrame) -> DataFrame:
    """Return one row per array element of each valid file."""
    # For an inner explode Spark would add a filter on the array, and parse each file again to evaluate it.
    return file_records(files).filter("entry_index IS NOT NULL").drop("is_sound")


def entries(documents_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add the typed book and batch fields to each document."""
    return with_typed_fields(documents_df, "raw_data", ENTRY_FIELDS, strict=strict)


def reviews(
    documents_df: DataFrame, *, strict: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Return one typed row per review, with its entry's fields, its ``review_index`` and its ``tags`` array.

    With ``keep_empty``, an entry without reviews is kept as one row with a null ``review_index``.
    """
    explode_function = "posexplode_outer" if keep_empty else "posexplode"
    exploded_df = entries(documents_df, strict=strict).selectExpr(
        "* EXCEPT (raw_data)",
        f"{explode_function}({REVIEW_LIST}) AS (review_index, review)",
    )
    return with_typed_fields(
        exploded_df,
        "review",
        {**REVIEW_FIELDS, "tags": STRING_ARRAY_TYPE},
        strict=strict,
    ).drop("review")


def explode_tags(reviews: DataFrame) -> DataFrame:
    """Return one row per review and ``tag``, with its ``tag_index``. Untagged reviews are kept with a null tag."""
    exploded_df = reviews.selectExpr(
        "* EXCEPT (tags)", "posexplode_outer(tags) AS (tag_index, tag)"
    )
    return exploded_df.fillna(0, ["tag_index"])


def flatten(documents_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Flatten documents into one row per review and tag, without deduplicating."""
    return explode_tags(reviews(documents_df, strict=strict)).selectExpr(*FLAT_COLUMNS)


def current_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each review. Only ``review_id`` and ``columns`` (default: all) are shuffled and returned."""
    return latest_per_key(
        reviews.filter("review_id IS NOT NULL"), ["review_id"], EXPORT_ORDER, columns
    )
