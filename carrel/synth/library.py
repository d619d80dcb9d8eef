"""Write synthetic tables to a warehouse layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from carrel.jobs.fees import issue_penalties
from carrel.jobs.loading import ConstraintError, with_defaults
from carrel.jobs.upkeep import backfill_phones
from carrel.model import PENALTIES, TABLES
from carrel.plans.quality import count_invalid_rows
from carrel.runtime.scratch import materialize
from carrel.runtime.session import run_concurrently
from carrel.sources.tables import create_small_df
from carrel.sources.warehouse import Layer
from carrel.synth import tables


@dataclass(frozen=True)
class StandInLibrary:
    """Synthetic data generator. Each step overwrites its tables in ``layer``; parent tables may be synthetic or real."""

    layer: Layer
    seed: int
    today: date

    def write_all(self, units: int) -> DataFrame:
        """Write all eleven tables, scaled to ``units`` times the size of a small branch library.

        Also issues penalties for late returns and backfills a phone number for every user. Returns the
        ``count_invalid_rows`` report for the written data, or raises ``ConstraintError`` if any row is invalid.
        """
        read = self.layer.read
        self.write_dimensions(units)
        self.write_book_links(read("books"), read("authors"), read("categories"))
        self.write_editions_and_copies(read("books"))
        self.write_loans(
            units * tables.ROWS_PER_UNIT["loans"],
            read("copies"),
            read("users"),
            read("librarians"),
        )
        self.layer.table(PENALTIES.name).replace(
            create_small_df(self.layer.spark, [], PENALTIES.schema)
        )
        issue_penalties(self.layer, read("loans"), self.today)
        backfill_phones(self.layer.table("users"), self.seed)
        report_df = materialize(
            count_invalid_rows({name: read(name) for name in TABLES}), "stand-in-check"
        )
        if violation := report_df.filter("bad_rows > 0").first():
            raise ConstraintError(
                f"{violation.bad_rows} made-up rows of {violation.table_name} break a declared rule"
            )
        return report_df

    def write_dimensions(self, units: int) -> None:
        """Write the five tables that have no foreign keys."""
        self._write(
            tables.generate_dimensions(self.layer.spark, units, self.seed, self.today)
        )

    def write_book_links(
        self, books_df: DataFrame, authors_df: DataFrame, categories_df: DataFrame
    ) -> DataFrame:
        """Write both link tables and return the sampled links, one row per book."""
        links_df = materialize(
            tables.generate_book_links(
                books_df, *self._pools(authors_df, categories_df), self.seed
            ),
            "book-links",
        )
        self._write(
            {
                "books_authors": tables.build_link_table(links_df, "author"),
                "books_categories": tables.build_link_table(links_df, "category"),
            }
        )
        return links_df

    def write_editions_and_copies(self, books_df: DataFrame) -> None:
        """Write one or two editions per book, and their copies."""
        (edition_count,) = self._write(
            {"editions": tables.generate_editions(books_df, self.seed)}
        )
        self._write(
            {
                "copies": tables.copies(
                    self.layer.spark, edition_count, self.seed, self.today
                )
            }
        )

    def write_loans(
        self,
        num_rows: int,
        copies_df: DataFrame,
        users_df: DataFrame,
        librarians_df: DataFrame,
    ) -> None:
        """Write ``num_rows`` loans, distributed uniformly over the IDs of the given parent tables."""
        id_pools = self._pools(copies_df, users_df, librarians_df)
        self._write(
            {
                "loans": tables.loans(
                    self.layer.spark, num_rows, *id_pools, self.seed, self.today
                )
            }
        )

    def _pools(self, *parent_dfs: DataFrame) -> list[tables.IdPool]:
        return run_concurrently(
            self.layer.spark,
            lambda parent_df: tables.IdPool(parent_df.select("id")),
            parent_dfs,
        )

    def _write(self, dfs_by_table: Mapping[str, DataFrame]) -> list[int]:
        def write_table(name: str) -> int:
            return self.layer.table(name).replace(
                with_defaults(dfs_by_table[name], TABLES[name], self.today)
            )

        return run_concurrently(self.layer.spark, write_table, dfs_by_table)
