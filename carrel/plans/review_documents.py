"""Convert review rows back into nested documents and export files.

Reviews can be heavily skewed toward one book, so documents and files are split to keep their size bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, floor, sort_array, struct

from carrel.operators.joins import join_dimension
from carrel.operators.numbering import with_group_row_number
from carrel.plans.reviews import ENTRY_FIELDS, REVIEW_FIELDS
from carrel.runtime.scratch import materialize
from carrel.runtime.sizing import partition_count_for_size

TARGET_FILE_BYTES = 8 * 2**20

_TYPICAL_FIELD_BYTES = 200

# Path-safe batch ids are used as folder names. All others map to a '~'-prefixed name to avoid collisions.
_BATCH_FOLDER_SQL = r"""
    CASE
        WHEN export_batch_id IS NULL THEN '~none'
        WHEN export_batch_id RLIKE r'^[A-Za-z0-9][\w.-]{0,99}\z' THEN export_batch_id
        ELSE '~' || sha2(export_batch_id, 256)
    END"""


def nest_into_documents(reviews: DataFrame, page_size: int = 50) -> DataFrame:
    """Build one document per batch, book and page of reviews in ``review_id`` order, with distinct sorted tags."""
    group_keys = ["export_batch_id", "book_id"]
    tags_sql = (
        "nullif(sort_array(array_distinct(array_compact(tags))), array()) AS tags"
    )
    materialized = materialize(
        reviews.selectExpr(*group_keys, *REVIEW_FIELDS, tags_sql), "reviews"
    )
    numbered = with_group_row_number(materialized, group_keys, ["review_id"], "place")
    return numbered.groupBy(
        *group_keys, expr(f"CAST((place - 1) DIV {page_size} + 1 AS INT) AS page")
    ).agg(
        expr("CAST(count(*) AS INT) AS review_count"),
        sort_array(collect_list(struct(*REVIEW_FIELDS, "tags"))).alias("reviews"),
    )


def _to_json_sql(fields: list[str]) -> str:
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"


def _concat_sorted_sql(column: str) -> str:
    return f"array_join(sort_array(collect_list({column})), ',')"


def _chunk_index(size_sql: str, limit: int, window: WindowSpec) -> Column:
    """Assign consecutive rows to chunks whose total size exceeds ``limit`` by less than one row."""
    running_total = F.sum(expr(size_sql)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return floor((running_total - expr(size_sql)) / limit)


def _with_slice(reviews: DataFrame, max_entry_bytes: int) -> DataFrame:
    """Add a task-sized ``slice`` partition key by hashing the header, salting groups too large for one entry."""
    size_observation = Observation()
    size_sql = f"{_TYPICAL_FIELD_BYTES} + coalesce(octet_length(comment), 0)"
    oversized_headers = materialize(
        reviews.groupBy("header")
        .agg(expr(f"sum({size_sql}) AS bytes"))
        .observe(size_observation, expr("coalesce(sum(bytes), 0) AS bytes"))
        .filter(col("bytes") > max_entry_bytes)
        .selectExpr("header", f"ceil(bytes / {max_entry_bytes}) AS shares"),
        "oversized-entries",
    )
    num_slices = partition_count_for_size(
        reviews.sparkSession, size_observation.get["bytes"]
    )
    return join_dimension(reviews, oversized_headers, "header", "left").withColumn(
        "slice",
        expr(
            f"pmod(xxhash64(header, pmod(xxhash64(review_id), shares)), {num_slices})"
        ),
    )


def build_export_files(
    reviews: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return one row per export file, with its ``batch`` folder name and its ``content`` as a JSON array.

    Reviews with the same header form one entry, which is split at about half the target file size. A file
    exceeds ``target_bytes`` by at most one review and its header. Null values and empty tag lists are
    omitted. ``reviews`` is read twice and shuffled once.
    """
    chunk_bytes = target_bytes // 2
    review_json = _to_json_sql(
        [*REVIEW_FIELDS, "nullif(array_compact(tags), array()) AS tags"]
    )
    iso_timestamp = (
        "replace(CAST(header.generated_at AS STRING), ' ', 'T') AS generated_at"
    )
    header_exprs = [
        iso_timestamp if name == "generated_at" else f"header.{name}"
        for name in ENTRY_FIELDS
    ]
    entry_window = Window.partitionBy("batch", "slice", "header").orderBy("review_id")
    slice_window = Window.partitionBy("batch", "slice").orderBy("header", "part")
    return (
        _with_slice(reviews.withColumn("header", struct(*ENTRY_FIELDS)), chunk_bytes)
        .selectExpr(
            f"{_BATCH_FOLDER_SQL} AS batch",
            "slice",
            "header",
            "review_id",
            f"{review_json} AS review",
        )
        .repartition("batch", "slice")
        .withColumn(
            "part", _chunk_index("octet_length(review) + 1", chunk_bytes, entry_window)
        )
        .groupBy("batch", "slice", "header", "part")
        .agg(expr(f"{_concat_sorted_sql('review')} AS listed"))
        .withColumn("shell", expr(_to_json_sql([*header_exprs, "array() AS reviews"])))
        # The header JSON ends with an empty reviews array, '[]}'. Splice the serialized reviews into it.
        .withColumn("entry", expr("left(shell, length(shell) - 2) || listed || ']}'"))
        .withColumn(
            "file", _chunk_index("octet_length(entry) + 1", chunk_bytes, slice_window)
        )
        .groupBy("batch", "slice", "file")
        .agg(expr(f"'[' || {_concat_sorted_sql('entry')} || ']' AS content"))
        .select("batch", "content")
    )
