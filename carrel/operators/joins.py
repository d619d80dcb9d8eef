"""Skew-aware joins that detect and salt hot keys."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from carrel.functions.literals import sql_name
from carrel.runtime.sizing import (
    TASK_BYTES,
    repartition_by_size,
    estimate_scan_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)

SAMPLE_BYTES = 8 * 2**20
# Minimum bytes sampled for any key large enough to fill a task, regardless of table size.
SAMPLE_BYTES_PER_TASK = 2 * 2**10
SALTS_PER_TASK = 16
REMEMBERED_PROFILES = 64

_UNHASHABLE_TYPES = ("variant", "map<")
_PROFILES: deque[tuple[tuple, dict[int, float]]] = deque(maxlen=REMEMBERED_PROFILES)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


class KeySalter:
    """Spreads the rows of hot keys across tasks by adding a salt ``column`` to the join keys.

    Hot keys are detected by sampling. Each gets salts in proportion to its row count, so the total is bounded by
    a small multiple of the task count. Sampling only affects the balance of a join, never its result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], column: str = "_salt"):
        num_partitions = _target_partition_count(rows)
        key_hash = _key_hash_sql(rows, keys)
        hot_keys = find_hot_keys(rows, key_hash)
        hashes_by_salt_count = defaultdict(list)
        for hash_value, frequency in hot_keys.items():
            hashes_by_salt_count[
                2 ** ceil(log2(frequency * num_partitions * SALTS_PER_TASK))
            ].append(f"{hash_value}L")
        # Spark scans a map literal linearly, but optimizes a long IN list into a hash set lookup.
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_salt_count.items()
        )
        self._salts = f"CASE {cases} ELSE 1 END"
        self.columns = [column] if hot_keys else []

    def sprinkle(self, rows: DataFrame) -> DataFrame:
        """Assign one salt to each row, derived from the row's hash so that task retries are deterministic."""
        hashable_cols = [
            sql_name(name)
            for name, data_type in rows.dtypes
            if not any(t in data_type for t in _UNHASHABLE_TYPES)
        ]
        return self._add(
            rows,
            f"IF({self._salts} > 1, pmod(xxhash64({', '.join(hashable_cols)}), {self._salts}), 0)",
        )

    def repeat(self, other_side: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt value of its key."""
        return self._add(other_side, f"explode(sequence(0L, {self._salts} - 1))")

    def _add(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        return rows.selectExpr(
            "*", *(f"{salt_sql} AS {column}" for column in self.columns)
        )


def _key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys, cast to their types in ``rows`` so that both join sides hash identically."""
    typed_keys = [
        f"try_cast({sql_name(name)} AS {data_type})"
        for name, data_type in rows.select(*keys).dtypes
    ]
    return f"xxhash64({', '.join(typed_keys)})"


def _target_partition_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, increased if needed to keep partitions to about ``TASK_BYTES``."""
    return max(get_shuffle_partitions(rows), _estimate_input_bytes(rows) // TASK_BYTES)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size, assuming that a source of unknown size (e.g. JDBC) fills every shuffle partition."""
    size_bytes = estimate_scan_bytes(rows)
    return (
        size_bytes if size_bytes < 2**62 else get_shuffle_partitions(rows) * TASK_BYTES
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, float]:
    """Return the hot values of a non-null SQL expression, mapped to their relative frequency in a sample.

    A value is hot if it exceeds half of one task's share of the sample, so there are fewer than two per task.
    Results are cached, so repeated joins on the same table and key only sample it once.
    """
    return _profile_hot_keys(rows, [key])[key]


def _profile_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> dict[str, dict[int, float]]:
    """Return the ``find_hot_keys`` result for each expression. Cache misses are sampled together and cached."""
    max_hot_keys = 2 * _target_partition_count(rows)
    profiles = dict(_PROFILES.copy())
    cache_keys = {
        key: (
            rows.selectExpr(f"{key} AS key").semanticHash(),
            estimate_scan_bytes(rows),
            max_hot_keys,
        )
        for key in keys
    }
    if uncached := [key for key in keys if cache_keys[key] not in profiles]:
        for key, frequencies in zip(
            uncached, _sample_key_frequencies(rows, uncached, max_hot_keys)
        ):
            profiles[cache_keys[key]] = frequencies
            _PROFILES.append((cache_keys[key], frequencies))
    return {key: profiles[cache_keys[key]] for key in keys}


def _sample_key_frequencies(
    rows: DataFrame, keys: Sequence[str], max_hot_keys: int
) -> list[dict[int, float]]:
    """Return each expression's values with a relative frequency above ``1 / max_hot_keys``, using a single scan."""
    # Split SAMPLE_BYTES across the keys so that adding keys does not increase the number of values to count.
    sample_bytes = max(SAMPLE_BYTES // len(keys), max_hot_keys * SAMPLE_BYTES_PER_TASK)
    key_cols = [f"key_{i}" for i in range(len(keys))]
    sample = (
        rows.selectExpr(*keys)
        .toDF(*key_cols)
        .sample(min(1.0, sample_bytes / max(_estimate_input_bytes(rows), 1)), seed=0)
    )
    grouping_sets = [[name] for name in key_cols] + [[]]
    counts = sample.groupingSets(grouping_sets, *key_cols).count().filter("count > 1")
    top_rows = (
        counts.orderBy(desc("count")).limit(len(keys) * max_hot_keys + 1).collect()
    )
    total = top_rows[0]["count"] if top_rows else 0
    hot_rows = [row for row in top_rows if row["count"] * max_hot_keys > total]
    return [
        {row[name]: row["count"] / total for row in hot_rows if row[name] is not None}
        for name in key_cols
    ]


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dimension``, where the join keys may be skewed in ``rows`` but not in ``dimension``.

    The dimension is broadcast if its entire input is within the session's broadcast threshold. Otherwise both sides
    are shuffled into small partitions and hot keys are salted. AQE skew join handling is not enough, as it does not
    apply when a side is an aggregate or was partitioned by an earlier step. If ``rows`` is expensive to sample, pass
    a cheaper DataFrame with a similar key distribution as ``keys_from``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(dimension):
        # Spark overestimates a dimension that is itself a join, and would shuffle all rows before switching to broadcast.
        return rows.join(
            dimension if is_broadcastable(rows) else broadcast(dimension), keys, how
        )
    salter = KeySalter(rows if keys_from is None else keys_from, keys)
    keys = keys + salter.columns
    total_bytes = estimate_scan_bytes(rows) + estimate_scan_bytes(dimension)
    # Spark partitions the rows to match the dimension, unless the dimension's shuffle is the last step before the join.
    repartitioned = repartition_by_size(
        salter.repeat(dimension).withColumnRenamed(keys[0], "_join_key"),
        ["_join_key", *keys[1:]],
        total_bytes,
    )
    # Force a sort-merge join: based on the compressed size of a few columns, Spark would broadcast millions of rows.
    salted_dimension = repartitioned.withColumnRenamed("_join_key", keys[0]).hint(
        "merge"
    )
    return salter.sprinkle(rows).join(salted_dimension, keys, how).drop(*salter.columns)


def join_dimensions(
    rows: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply ``join_dimension`` to each dimension on its join key, detecting all hot keys in a single scan."""
    _profile_hot_keys(
        rows,
        [
            _key_hash_sql(rows, [key])
            for key, dimension in dimensions.items()
            if not is_broadcastable(dimension)
        ],
    )
    joined = rows
    for key, dimension in dimensions.items():
        joined = join_dimension(joined, dimension, key, how, keys_from=rows)
    return joined


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. Both are sampled and salted unless one is broadcastable."""
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, list(keys))
    left_salter = KeySalter(left, keys, "_left_salt")
    right_salter = KeySalter(right, keys, "_right_salt")
    salt_cols = left_salter.columns + right_salter.columns
    left = right_salter.repeat(left_salter.sprinkle(left))
    right = left_salter.repeat(right_salter.sprinkle(right))
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
