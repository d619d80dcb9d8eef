"""Generate synthetic monthly review exports for a book catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    element_at,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)

from carrel.functions.draws import SeededRandom
from carrel.functions.literals import sql_literal
from carrel.operators.joins import union_all
from carrel.operators.numbering import with_global_row_number
from carrel.plans.reviews import ENTRY_FIELDS
from carrel.synth import words
from carrel.synth.tables import generate_ids, generate_person_name, zero_pad

# Distribution parameters for synthetic exports.
MAX_REVIEWS_PER_ENTRY = 6
RATING_PROBABILITIES = {1: 0.03, 2: 0.05, 3: 0.12, 4: 0.35, 5: 0.45}
VERIFIED_PROBABILITY = 0.55
UNTAGGED_PROBABILITY = 0.3
MAX_TAGS = 3
EXPORT_HOUR = 9
MAX_REVIEW_AGE_DAYS = 90


def _sample_batch_entries(
    catalog_df: DataFrame, book_count: int, batch_number: int, month: date, seed: int
) -> DataFrame:
    """Sample catalog positions for between one eighth and one quarter of the books.

    Uses stratified sampling: the catalog is split into one contiguous stratum per entry and one book is drawn
    from each, which guarantees distinct books without sorting the catalog for every batch.
    """
    entry_count = Random(f"{seed} {batch_number}").randint(
        -(-book_count // 8), -(-book_count // 4)
    )
    stratum_size, remainder = divmod(book_count, max(entry_count, 1))
    strata_df = generate_ids(catalog_df.sparkSession, entry_count).selectExpr(
        f"{batch_number} AS batch",
        "id AS entry",
        f"'lote-{month:%Y-%m}' AS export_batch_id",
        f"{sql_literal(datetime(month.year, month.month, 1, EXPORT_HOUR))} AS generated_at",
    )
    offset = SeededRandom(seed, "batch", "entry").below(
        "book", f"{stratum_size} + IF(entry <= {remainder}, 1, 0)"
    )
    return strata_df.withColumn(
        "position",
        expr(f"(entry - 1) * {stratum_size} + least(entry - 1, {remainder})") + offset,
    )


def _generate_comment(rng: SeededRandom, language: str, rating: Column) -> Column:
    verdict = element_at(lit(list(words.COMMENT_VERDICTS[language])), rating)
    return concat_ws(" ", rng.pick("topic", words.COMMENT_TOPICS[language]), verdict)


def generate_review_batches(
    books_df: DataFrame, months: Sequence[date], seed: int
) -> DataFrame:
    """Generate one export batch per month, with one row per synthetic review, including its entry's fields."""
    catalog_df = with_global_row_number(
        books_df.selectExpr("id AS book_id", "isbn", "title", "original_language"),
        ["book_id"],
        "position",
        start=0,
    )
    book_count = catalog_df.count()
    entries_df = union_all(
        _sample_batch_entries(catalog_df, book_count, batch_number, month, seed)
        for batch_number, month in enumerate(months, start=1)
    )
    review_count = SeededRandom(seed, "batch", "entry").between(
        "reviews", 1, MAX_REVIEWS_PER_ENTRY
    )
    review_slots_df = (
        entries_df.join(catalog_df, "position")
        .withColumn("slot", explode(sequence(lit(1), review_count)))
        .withColumn("serial", expr(f"(entry - 1) * {MAX_REVIEWS_PER_ENTRY} + slot"))
    )

    rng = SeededRandom(seed, "batch", "serial")
    rating = rng.weighted("rating", RATING_PROBABILITIES)
    is_spanish = col("original_language") == "es"
    tags = rng.sample("tag", words.REVIEW_TAGS, rng.between("tags", 1, MAX_TAGS))
    return review_slots_df.select(
        *ENTRY_FIELDS,
        concat_ws("-", lit("REV"), "batch", zero_pad("serial", 4)).alias("review_id"),
        generate_person_name(rng, "reader").alias("reviewer_name"),
        rating.cast("bigint").alias("rating"),
        when(is_spanish, _generate_comment(rng, "es", rating))
        .otherwise(_generate_comment(rng, "en", rating))
        .alias("comment"),
        date_sub(
            to_date("generated_at"), rng.between("age", 1, MAX_REVIEW_AGE_DAYS)
        ).alias("submitted_at"),
        rng.chance("verified", VERIFIED_PROBABILITY).alias("verified_loan"),
        when(~rng.chance("untagged", UNTAGGED_PROBABILITY), tags).alias("tags"),
    )
