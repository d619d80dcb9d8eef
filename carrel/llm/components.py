"""Connected components of the document similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carrel.operators.graph import connected_components
from carrel.runtime.scratch import materialize

LINKS_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets of integers, with the smallest member of each set as its root."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = self.parents.get(parent, parent)
            node = parent
        return node

    def join(self, node: int, other: int) -> bool:
        """Merge the sets containing the two nodes. Return whether they were previously disjoint."""
        min_root, max_root = sorted((self.find(node), self.find(other)))
        if min_root != max_root:
            self.parents[max_root] = min_root
        return min_root != max_root


def _emit_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_edge_batch(union_find: UnionFind) -> pa.RecordBatch:
        nodes = list(union_find.parents)
        return pa.record_batch(
            [nodes, list(map(union_find.find, nodes))],
            pa.schema({"node": pa.int64(), "hub": pa.int64()}),
        )

    union_find = UnionFind()
    for batch in batches:
        for src, dst in zip(*(column.to_pylist() for column in batch.columns)):
            union_find.join(src, dst)
        if len(union_find.parents) >= LINKS_PER_TASK:
            yield build_edge_batch(union_find)
            union_find = UnionFind()
    yield build_edge_batch(union_find)


def components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest id connected to it. Those smallest ids get no row.

    Each task first reduces bounded chunks of edges to star graphs with a local union-find, which saves the distributed
    algorithm most of its iterations.
    """
    edges = materialize(edges, "links")
    coalesced_edges = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
    return connected_components(
        coalesced_edges.mapInArrow(_emit_star_edges, "node long, hub long")
    )
