"""Exact top-k inner product search using tiled matrix multiplication and tree aggregation of partial results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from carrel.llm.arrays import positions_within_runs, find_run_starts
from carrel.runtime.sizing import get_shuffle_partitions

TILE_QUERIES, TILE_CANDIDATES = 256, 2048
MERGE_FAN_IN = 32
_MAX_LONG = 2**63 - 1


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)`` for exact scoring. Return null if ``is_finite`` is false."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class _VectorBlock:
    """A zero-padded matrix with one vector per row, sorted and deduplicated by id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> _VectorBlock:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        components = pc.list_flatten(batch["vector"]).to_numpy()
        matrix = np.zeros((len(lengths), lengths.max(initial=0)), components.dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
        ids, first_indices = np.unique(batch["id"].to_numpy(), return_index=True)
        return cls(ids, matrix[first_indices])

    def tiles(self, size: int) -> Iterator[_VectorBlock]:
        for start in range(0, len(self.ids), size):
            yield _VectorBlock(
                self.ids[start : start + size], self.matrix[start : start + size]
            )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use the fast float64 path only when it is exact."""
    dim = min(queries.shape[1], candidates.shape[1])
    left = queries[:, :dim].astype(np.float64)
    right = candidates[:, :dim].astype(np.float64)
    if queries.dtype.kind == "f":
        return np.nan_to_num(left @ right.T, copy=False)
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * dim < 2**53:
        return (left @ right.T).astype(np.int64)
    exact_scores = (
        queries[:, :dim].astype(object) @ candidates[:, :dim].astype(object).T
    )
    return np.clip(exact_scores, -_MAX_LONG, _MAX_LONG).astype(np.int64)


def _top_k_in_tile(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query ids, candidate ids and scores of each query's top ``k`` matches, without a full sort."""
    scores = _inner_products(queries.matrix, candidates.matrix)
    k = min(k, scores.shape[1])
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_scores
    is_tied = scores == kth_scores
    selected_ties = is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32)
        <= k - is_above.sum(axis=1, keepdims=True)
    )
    rows, columns = np.nonzero(is_above | selected_ties)
    return queries.ids[rows], candidates.ids[columns], scores[rows, columns]


def _merge_top_k(
    matches: Iterable[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    query_ids, candidate_ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((candidate_ids, -scores, query_ids))
    order = order[find_run_starts(query_ids[order], candidate_ids[order])]
    top_indices = order[
        positions_within_runs(
            np.diff(find_run_starts(query_ids[order]), append=len(order))
        )
        < k
    ]
    return query_ids[top_indices], candidate_ids[top_indices], scores[top_indices]


def _search_shard(
    queries: _VectorBlock, batches: Iterable[pa.RecordBatch], shard_id: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one top-k list per query, holding only the running results and one tile of scores in memory."""
    query_tiles = list(queries.tiles(TILE_QUERIES))
    top_k_by_tile: list[list[tuple[np.ndarray, ...]]] = [[] for _ in query_tiles]
    for batch in batches:
        for candidates in _VectorBlock.of(batch).tiles(TILE_CANDIDATES):
            for running_top_k, tile in zip(top_k_by_tile, query_tiles):
                running_top_k[:] = [
                    _merge_top_k(
                        [*running_top_k, _top_k_in_tile(tile, candidates, k)], k
                    )
                ]
    for ((query_ids, candidate_ids, scores),) in filter(None, top_k_by_tile):
        starts = find_run_starts(query_ids)
        entries = pa.StructArray.from_arrays([-scores, candidate_ids], ["loss", "id"])
        top_k_lists = pa.ListArray.from_arrays(
            np.append(starts, len(query_ids)).astype(np.int32), entries
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[starts],
                "shard": np.full(len(starts), shard_id),
                "best": top_k_lists,
            }
        )


def _broadcast_search(
    queries: DataFrame, corpus: DataFrame, k: int, schema: str
) -> tuple[DataFrame, int]:
    """Broadcast the queries and search each corpus partition as one shard."""
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(
            _VectorBlock.of(broadcast_queries.value),
            batches,
            TaskContext.get().partitionId(),
            k,
        )

    return corpus.mapInArrow(search_partition, schema), corpus.rdd.getNumPartitions()


def _block_partitioned_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    schema: str,
    num_blocks: int,
    num_shards: int,
) -> tuple[DataFrame, int]:
    """Cogroup every query block with every corpus shard, so each group searched has a bounded size."""

    def search_group(
        key: tuple[pa.Scalar, ...], query_block: pa.Table, corpus_shard: pa.Table
    ) -> pa.Table:
        result_batches = list(
            _search_shard(
                _VectorBlock.of(query_block),
                corpus_shard.to_batches(),
                key[1].as_py(),
                k,
            )
        )
        return pa.Table.from_batches(result_batches) if result_batches else pa.table({})

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("id"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))

    query_groups = queries.withColumns(
        {"block": hash_bucket(num_blocks), "shard": explode_buckets(num_shards)}
    ).groupBy("block", "shard")
    corpus_groups = corpus.withColumns(
        {"block": explode_buckets(num_blocks), "shard": hash_bucket(num_shards)}
    ).groupBy("block", "shard")
    return (
        query_groups.cogroup(corpus_groups).applyInArrow(search_group, schema),
        num_shards,
    )


def _estimate_matrix_bytes(vectors: DataFrame) -> int:
    return vectors.selectExpr(
        "coalesce(count(*) * 8 * (max(size(vector)) + 1), 0)"
    ).first()[0]


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    block_bytes: int = 32 * 2**20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` matches per query by highest inner product: ``query_id``, ``rank``, ``match_id``, ``score``.

    Ties are broken by the smaller id, and ``exclude_self`` skips the candidate with the same id as the query. Integer
    vectors produce exact bigint scores, clamped to the bigint range; other types produce doubles. Rows with a null id
    or a vector that fails ``is_finite`` are dropped. Shorter vectors are zero-padded, duplicate rows are counted
    once, and other columns are ignored. The result is empty if either input is empty.

    If the queries fit in ``block_bytes``, they are broadcast and the corpus is not shuffled. Otherwise both inputs
    are partitioned into blocks of that size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.select(vector_column).schema[0].dataType.elementType
        for df in (queries, corpus)
    )
    score_type = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = col(vector_column).cast(f"array<{score_type}>")
        typed_df = df.select(
            col(id_column).cast("long").alias("id"), vector.alias("vector")
        )
        return typed_df.filter(col("id").isNotNull() & is_finite("vector"))

    queries, corpus, fetch_k = (
        select_valid_vectors(queries),
        select_valid_vectors(corpus),
        k + exclude_self,
    )
    schema = f"query_id bigint, shard bigint, best array<struct<loss: {score_type}, id: bigint>>"
    num_blocks = ceil(_estimate_matrix_bytes(queries) / block_bytes)
    if num_blocks <= 1:
        top_k_df, num_shards = _broadcast_search(queries, corpus, fetch_k, schema)
    else:
        num_shards = max(
            ceil(_estimate_matrix_bytes(corpus) / block_bytes),
            ceil(get_shuffle_partitions(corpus) / num_blocks),
        )
        top_k_df, num_shards = _block_partitioned_search(
            queries, corpus, fetch_k, schema, num_blocks, num_shards
        )

    merge_expr = F.slice(
        array_distinct(sort_array(flatten(collect_list("best")))), 1, fetch_k
    ).alias("best")
    while num_shards > MERGE_FAN_IN:
        top_k_df = top_k_df.groupBy(
            "query_id", expr(f"shard DIV {MERGE_FAN_IN}").alias("shard")
        ).agg(merge_expr)
        num_shards = ceil(num_shards / MERGE_FAN_IN)
    top_k_df = top_k_df.groupBy("query_id").agg(merge_expr)

    matches = (
        F.filter("best", lambda match: match.id != col("query_id"))
        if exclude_self
        else col("best")
    )
    ranked_df = top_k_df.select(
        "query_id", posexplode(F.slice(matches, 1, k)).alias("place", "found")
    )
    return ranked_df.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "found.id AS match_id",
        "0 - found.loss AS score",
    )
