"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from carrel.sources.tables import create_small_df

# Intermediate column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = "id size count key draw row digest content rank score weight copies tokens spans language".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'x' AS `{name}`" for name in names))


def generate_text(
    rng: Random,
    num_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo wu ze",
) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)
