"""Deterministic random column expressions.

``rand(seed)`` depends on how rows are partitioned. These expressions instead hash the seed, the row key
and a per-value salt, so results are stable across retries and cluster sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, lit

from carrel.functions.literals import sql_literal

_RESOLUTION = 2**40


class SeededRandom:
    """Random value generator for rows identified by the ``key`` columns. Different salts yield independent values."""

    def __init__(self, seed: int, *key: str):
        self._identity = ", ".join([f"{seed}L", *key])

    def _hash(self, salt: str) -> str:
        return f"xxhash64({self._identity}, {sql_literal(salt)})"

    def _fraction(self, salt: str) -> str:
        return f"pmod({self._hash(salt)}, {_RESOLUTION}) / {_RESOLUTION}"

    def shuffle_key(self, salt: str) -> Column:
        """Return a sort key that orders rows randomly."""
        return expr(self._hash(salt))

    def below(self, salt: str, upper_bound: int | str) -> Column:
        """Return a bigint in ``[0, upper_bound)``, or null if the bound (a number or SQL expression) is below 1."""
        return expr(
            f"pmod({self._hash(salt)}, IF({upper_bound} > 0, {upper_bound}, NULL))"
        )

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return an int between ``low`` and ``high``, inclusive."""
        return expr(f"CAST({low} + pmod({self._hash(salt)}, {high - low + 1}) AS INT)")

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean that is true with the given probability."""
        return expr(f"{self._fraction(salt)} < {probability}")

    def pick(self, salt: str, options: Sequence[str]) -> Column:
        """Choose one of ``options`` uniformly at random."""
        return expr(
            f"array({', '.join(map(sql_literal, options))})[pmod({self._hash(salt)}, {len(options)})]"
        )

    def sample(self, salt: str, options: Sequence[str], size: Column) -> Column:
        """Return an array of ``size`` options, sampled without replacement."""
        hashed_options_sql = ", ".join(
            f"struct({self._hash(f'{salt} {option}')} AS lot, {sql_literal(option)} AS option)"
            for option in options
        )
        return F.slice(expr(f"sort_array(array({hashed_options_sql})).option"), 1, size)

    def weighted(
        self, salt: str, probabilities: Mapping[str, float] | Mapping[int, float]
    ) -> Column:
        """Choose a key of ``probabilities``, weighted by its value. The values must sum to 1."""
        literals = [sql_literal(value) for value in probabilities]
        when_clauses = " ".join(
            f"WHEN {self._fraction(salt)} < {threshold} THEN {literal}"
            for literal, threshold in zip(literals, accumulate(probabilities.values()))
        )
        return expr(f"CASE {when_clauses} ELSE {literals[-1]} END")

    def day_before(
        self, salt: str, today: date, min_days: int, max_days: int
    ) -> Column:
        """Return a date between ``min_days`` and ``max_days`` days before ``today``, inclusive."""
        return date_sub(lit(today), self.between(salt, min_days, max_days))
