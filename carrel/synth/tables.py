"""Generate synthetic library tables that satisfy all declared constraints.

Every value is derived from the seed and the row's key, so the same seed produces the same rows on any cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    date_sub,
    element_at,
    expr,
    format_string,
    lit,
    lower,
    when,
)

from carrel import model
from carrel.functions.draws import SeededRandom
from carrel.operators.joins import join_dimension
from carrel.operators.numbering import with_global_row_number
from carrel.synth import words

# Row counts per scale unit and distribution parameters for the synthetic data.
ROWS_PER_UNIT = {
    "authors": 40,
    "books": 80,
    "users": 160,
    "librarians": 12,
    "loans": 400,
}
DECEASED_PROBABILITY = 0.2
ACTIVE_USER_PROBABILITY = 0.9
ACTIVE_LIBRARIAN_PROBABILITY = 0.95
SECOND_AUTHOR_PROBABILITY = 0.25
SECOND_CATEGORY_PROBABILITY = 0.4
COPY_STATUS_PROBABILITIES = {"available": 0.75, "loaned": 0.2, "damaged": 0.05}
MAX_COPIES = 4
LOAN_HISTORY_DAYS = 730
LOAN_TERM_DAYS = 14
OPEN_LOAN_PROBABILITY = 0.15
MAX_OPEN_LOAN_AGE_DAYS = 25
LATE_RETURN_PROBABILITY = 0.25
MAX_DAYS_LATE = 20

# Inclusive ranges for randomly generated values. Ages are in days.
DAYS_PER_YEAR = 365
AUTHOR_AGE = (24 * DAYS_PER_YEAR, 105 * DAYS_PER_YEAR)
AGE_AT_DEATH = (52 * DAYS_PER_YEAR, 97 * DAYS_PER_YEAR)
USER_AGE = (11 * DAYS_PER_YEAR, 88 * DAYS_PER_YEAR)
ACCOUNT_AGE = (3, 9 * DAYS_PER_YEAR)
DAYS_EMPLOYED = (14, 15 * DAYS_PER_YEAR)
COPY_AGE = (7, 12 * DAYS_PER_YEAR)
RELEASE_YEARS = (1972, 2024)
PAGE_COUNTS = (64, 880)
REPLACEMENT_CENTS = (650, 7200)
FLOORS = ("Basement", "Ground floor", "Gallery")
BOOKCASE_RANGE = (1, 40)

ROWS_PER_TASK = 2_000_000


def generate_ids(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate ids from 1 to ``num_rows``, scaling the partition count with the row count."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // 20_000)
    return spark.range(
        1, num_rows + 1, numPartitions=max(1, parallelism, num_rows // ROWS_PER_TASK)
    )


def zero_pad(column: str, min_digits: int) -> Column:
    """Left-pad a number with zeros to at least ``min_digits``. Plain ``lpad`` would truncate longer values."""
    return expr(f"lpad({column}, greatest({min_digits}, length({column})), '0')")


def generate_person_name(rng: SeededRandom, entity: str) -> Column:
    """Generate a full name, salted with ``entity`` so an author and a user with the same id get independent names."""
    given = rng.pick(f"{entity} given", words.GIVEN_NAMES)
    family = rng.pick(f"{entity} family", words.FAMILY_NAMES)
    return concat_ws(" ", given, family)


def _person_columns(
    rng: SeededRandom, entity: str, active_probability: float
) -> dict[str, Column]:
    active, inactive = model.PERSON_STATUSES
    return {
        "name": generate_person_name(rng, entity),
        "status": rng.weighted(
            f"{entity} status",
            {active: active_probability, inactive: 1 - active_probability},
        ),
        "email": expr(f"'{entity}' || id || '@example.org'"),
    }


def generate_dimensions(
    spark: SparkSession, scale_factor: int, seed: int, today: date
) -> dict[str, DataFrame]:
    """Generate the authors, categories, books, users and librarians tables, omitting columns with no generated value."""
    rng = SeededRandom(seed, "id")
    birth_date = rng.day_before("author birth", today, *AUTHOR_AGE)
    death_date = date_add(birth_date, rng.between("life", *AGE_AT_DEATH))
    language = rng.pick("language", list(words.TITLE_SUBJECTS))
    titles = {
        code: concat_ws(
            " ",
            rng.pick("subject", subjects),
            lit(words.TITLE_CONNECTORS[code]),
            rng.pick("town", words.TOWNS),
        )
        for code, subjects in words.TITLE_SUBJECTS.items()
    }
    category = element_at(lit(list(words.CATEGORY_NAMES)), col("id").cast("int"))
    columns_by_table = {
        "authors": {
            "name": generate_person_name(rng, "author"),
            "place_of_birth": rng.pick("birthplace", words.TOWNS),
            "nationality": rng.pick("nationality", words.COUNTRIES),
            "birth_date": birth_date,
            "death_date": when(
                rng.chance("deceased", DECEASED_PROBABILITY) & (death_date < today),
                death_date,
            ),
        },
        "categories": {
            "name": category,
            "description": format_string("The %s shelves.", lower(category)),
        },
        "books": {
            "title": when(language == "es", titles["es"]).otherwise(titles["en"]),
            "isbn": concat(lit("978"), zero_pad("id", 9)),
            "original_language": language,
        },
        "users": {
            **_person_columns(rng, "user", ACTIVE_USER_PROBABILITY),
            "registered_at": rng.day_before("registered", today, *ACCOUNT_AGE),
            "birth_date": rng.day_before("user birth", today, *USER_AGE),
        },
        "librarians": {
            **_person_columns(rng, "librarian", ACTIVE_LIBRARIAN_PROBABILITY),
            "hired_at": rng.day_before("hired", today, *DAYS_EMPLOYED),
            "role": rng.pick("role", words.STAFF_ROLES),
        },
    }
    row_counts = {
        name: count * scale_factor for name, count in ROWS_PER_UNIT.items()
    } | {"categories": len(words.CATEGORY_NAMES)}
    return {
        name: generate_ids(spark, row_counts[name]).withColumns(columns)
        for name, columns in columns_by_table.items()
    }


class IdPool:
    """Map zero-based positions to distinct, possibly non-contiguous ids, so ids can be sampled by position."""

    def __init__(self, ids: DataFrame):
        self._numbered = with_global_row_number(
            ids.toDF("id"), ["id"], "position", start=0
        )
        self.size = self._numbered.count()

    def resolve(
        self, df: DataFrame, column: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Replace the positions in ``column`` with the corresponding ids, preserving nulls."""
        lookup_df = self._numbered.selectExpr(f"position AS {column}", "id AS _id")
        return (
            join_dimension(df, lookup_df, column, "left", keys_df)
            .withColumn(column, col("_id"))
            .select(df.columns)
        )


def generate_book_links(
    books: DataFrame, authors: IdPool, categories: IdPool, seed: int
) -> DataFrame:
    """Assign each book one or two authors and categories, in columns such as ``first_author_id``."""
    rng = SeededRandom(seed, "book_id")
    positions, pools = {}, {}
    for entity, pool, probability in (
        ("author", authors, SECOND_AUTHOR_PROBABILITY),
        ("category", categories, SECOND_CATEGORY_PROBABILITY),
    ):
        first = rng.below(entity, pool.size)
        # A nonzero offset smaller than the pool size guarantees that the second position differs from the first.
        second = (first + 1 + rng.below(f"{entity} step", pool.size - 1)) % max(
            pool.size, 1
        )
        sampled = {
            f"first_{entity}_id": first,
            f"second_{entity}_id": when(
                rng.chance(f"second {entity}", probability), second
            ),
        }
        positions |= sampled
        pools |= dict.fromkeys(sampled, pool)
    links_df = unresolved_df = books.selectExpr("id AS book_id").withColumns(positions)
    for column, pool in pools.items():
        links_df = pool.resolve(links_df, column, unresolved_df)
    return links_df


def build_link_table(links_df: DataFrame, entity: str) -> DataFrame:
    """Build the 'author' or 'category' bridge table from the output of ``generate_book_links``."""
    pairs_df = links_df.selectExpr(
        "book_id",
        f"explode(array(first_{entity}_id, second_{entity}_id)) AS {entity}_id",
    )
    return pairs_df.filter(f"{entity}_id IS NOT NULL")


def generate_editions(books: DataFrame, seed: int) -> DataFrame:
    """Generate two editions for exactly half of the books (rounded down) and one for the rest, with ids in book order."""
    keyed_df = books.selectExpr(
        "id AS book_id", "coalesce(original_language, 'und') AS language"
    ).withColumn("lot", SeededRandom(seed, "book_id").shuffle_key("second edition"))
    shuffled_df = with_global_row_number(keyed_df, ["lot", "book_id"], "place")
    editions_df = shuffled_df.selectExpr(
        "book_id",
        "language",
        f"explode(sequence(1, IF(place <= {shuffled_df.count() // 2}, 2, 1))) AS printing",
    )
    rng = SeededRandom(seed, "id")
    return (
        with_global_row_number(editions_df, ["book_id", "printing"], "id")
        .drop("printing")
        .withColumns(
            {
                "publisher": rng.pick("publisher", words.PUBLISHERS),
                "release_year": rng.between("release", *RELEASE_YEARS),
                "page_count": rng.between("pages", *PAGE_COUNTS),
                "replacement_cost": rng.between("cents", *REPLACEMENT_CENTS).cast(
                    "decimal(8,0)"
                )
                / 100,
            }
        )
    )


def copies(
    spark: SparkSession, edition_count: int, seed: int, today: date
) -> DataFrame:
    """Generate one to four copies for each edition id from 1 to ``edition_count``.

    The total is 2.5 copies per edition, rounded down. Each pair of editions splits five copies at random, which
    meets the total exactly and lets the edition id be derived from the copy id. This avoids a running sum over
    the table and skew toward the last edition.
    """
    copies_per_pair = MAX_COPIES + 1
    split_point = when(
        expr(f"2 * pair + 1 = {edition_count}"), copies_per_pair
    ).otherwise(SeededRandom(seed, "pair").between("split", 1, MAX_COPIES))
    copies_df = (
        generate_ids(spark, edition_count * copies_per_pair // 2)
        .selectExpr(
            "id",
            f"(id - 1) DIV {copies_per_pair} AS pair",
            f"(id - 1) % {copies_per_pair} + 1 AS place",
        )
        .withColumn("split", split_point)
        .selectExpr(
            "id",
            "2 * pair + IF(place <= split, 1, 2) AS edition_id",
            "place - IF(place <= split, 0, split) AS number",
        )
    )
    rng = SeededRandom(seed, "id")
    location = format_string(
        "%s, case %d", rng.pick("floor", FLOORS), rng.between("case", *BOOKCASE_RANGE)
    )
    return copies_df.select(
        "id",
        "edition_id",
        concat_ws(
            "-", lit("BIB"), zero_pad("edition_id", 4), zero_pad("number", 2)
        ).alias("inventory_code"),
        rng.weighted("copy status", COPY_STATUS_PROBABILITIES).alias("status"),
        rng.day_before("acquired", today, *COPY_AGE).alias("acquired_at"),
        location.alias("physical_location"),
    )


def loans(
    spark: SparkSession,
    num_rows: int,
    copies: IdPool,
    users: IdPool,
    librarians: IdPool,
    seed: int,
    today: date,
) -> DataFrame:
    """Generate two years of loans that were returned on time, were returned late or, if recent, are still open."""
    rng = SeededRandom(seed, "id")
    pools = {"copy_id": copies, "user_id": users, "librarian_id": librarians}
    outcome_weights = {
        "open": OPEN_LOAN_PROBABILITY,
        "late": LATE_RETURN_PROBABILITY,
        "on time": 1 - OPEN_LOAN_PROBABILITY - LATE_RETURN_PROBABILITY,
    }
    sampled_df = generate_ids(spark, num_rows).withColumns(
        {
            **{column: rng.below(column, pool.size) for column, pool in pools.items()},
            "age": rng.between("age", 1, LOAN_HISTORY_DAYS),
            "outcome": rng.weighted("outcome", outcome_weights),
            "days_late": rng.between("days late", 1, MAX_DAYS_LATE),
            "days_kept": rng.between("days kept", 1, LOAN_TERM_DAYS),
        }
    )
    duration_sql = (
        f"least(IF(outcome = 'late', {LOAN_TERM_DAYS} + days_late, days_kept), age)"
    )
    loans_df = unresolved_df = sampled_df.withColumn(
        "loan_date", date_sub(lit(today), "age")
    ).selectExpr(
        "id",
        *pools,
        "loan_date",
        f"loan_date + {LOAN_TERM_DAYS} AS due_date",
        f"IF(outcome = 'open' AND age <= {MAX_OPEN_LOAN_AGE_DAYS}, NULL, loan_date + {duration_sql}) AS returned_at",
    )
    for column, pool in pools.items():
        loans_df = pool.resolve(loans_df, column, unresolved_df)
    return loans_df
