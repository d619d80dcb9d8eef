"""Exact deduplication of batches against immutable snapshots of earlier data.

Texts are duplicates if they are identical after removing whitespace. A snapshot stores the digests of its texts and
binary fuse filters built on them. A batch's digests are probed against the filters, and only the positives are joined
to the snapshot's entries with the same digest; duplicate digests within the batch are found separately. Only the texts
with those candidate digests are fetched and compared byte by byte, so most of the corpus is never shuffled and hash
collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    expr,
    left,
    lit,
    pmod,
    sha2,
    xxhash64,
)

from carrel.llm.frames import filter_by_id, deduplicate_by_id
from carrel.llm.fuse_filter import FuseFilter
from carrel.llm.text import remove_whitespace
from carrel.operators.joins import join_dimension, union_all
from carrel.runtime.scratch import materialize, materialize_step
from carrel.runtime.sizing import get_shuffle_partitions

KEYS_PER_SHARD = 1_000_000
DIGEST_HEX_DIGITS = 15


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return deduplicate_by_id(
        docs.select(col(id_column).alias("id"), col(text_column).alias("text")),
        "id",
        "text",
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    hashed = texts.select("id", sha2(remove_whitespace("text"), 256).alias("sha256"))
    return hashed.withColumn(
        "digest", conv(left("sha256", lit(DIGEST_HEX_DIGITS)), 16, 10).cast("long")
    )


def _build_filters(entries: DataFrame) -> DataFrame:
    """Build one filter per shard of digests, since the full set is too large for one task or for a broadcast."""
    num_shards = max(
        get_shuffle_partitions(entries), ceil(entries.count() / KEYS_PER_SHARD)
    )

    def build_shard_filter(shard_key: tuple[pa.Scalar], digests: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.of(digests["digest"].to_numpy())
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard_key[0].as_py(),
                    "shards": num_shards,
                    **asdict(fuse_filter),
                }
            ]
        )

    by_shard = (
        entries.select("digest")
        .distinct()
        .withColumn("shard", col("digest") % num_shards)
        .groupBy("shard")
    )
    return by_shard.applyInArrow(
        build_shard_filter,
        "shard long, shards long, seed long, segment_length long, table binary",
    )


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents and an index of their digests. The two must be retained together."""

    texts: DataFrame
    entries: DataFrame
    filters: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Snapshot:
        """Write an index of the documents to a new directory. An existing index is never overwritten."""
        _compute_digests(_select_texts(docs, id_column, text_column)).drop(
            "sha256"
        ).write.parquet(f"{path}/entries")
        _build_filters(docs.sparkSession.read.parquet(f"{path}/entries")).write.parquet(
            f"{path}/filters"
        )
        return cls.read(docs, path, id_column, text_column)

    @classmethod
    def read(
        cls,
        docs: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Snapshot:
        """Load the index that ``write`` created for these documents."""
        entries, filters = (
            docs.sparkSession.read.parquet(f"{path}/{subdir}")
            for subdir in ("entries", "filters")
        )
        return cls(_select_texts(docs, id_column, text_column), entries, filters)

    def screen(self, entries: DataFrame) -> DataFrame:
        """Return the distinct ``digest`` values that may be in the snapshot, including false positives.

        Each digest is probed against its shard's filter. If the batch is much larger than the snapshot, each shard is
        split into several slices and its filter is replicated to each one.
        """

        def probe_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
            keys = digests["digest"].to_numpy()
            is_positive = np.zeros(len(keys), bool)
            for filter_fields in filters.drop_columns(["shard", "slice"]).to_pylist():
                is_positive |= FuseFilter(**filter_fields).may_hold(keys)
            return pa.table({"digest": keys[is_positive]})

        num_shards = self.filters.agg(F.max("shards")).first()[0] or 1
        num_slices = max(1, ceil(entries.count() / num_shards / KEYS_PER_SHARD))
        group_key_exprs = (
            f"digest % {num_shards} AS shard",
            f"digest DIV {num_shards} % {num_slices} AS slice",
        )
        digests = (
            entries.select("digest").distinct().selectExpr("digest", *group_key_exprs)
        )
        filters = self.filters.drop("shards").selectExpr(
            "*", f"explode(sequence(0L, {num_slices - 1})) AS slice"
        )
        cogrouped = digests.groupBy("shard", "slice").cogroup(
            filters.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(probe_filters, "digest long")

    def buckets(self, entries: DataFrame) -> DataFrame:
        """Return the snapshot entries whose digest also appears in ``entries``."""
        positives = materialize(self.screen(entries), "dedup-positives")
        return join_dimension(
            self.entries.select("id", "digest"), positives, "digest", "left_semi"
        )


def _find_duplicate_digests(entries: DataFrame) -> DataFrame:
    return entries.groupBy("digest").count().filter("count > 1")


def _filter_candidates(
    entries: DataFrame, digest_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return the entries whose digest appears in any of ``digest_dfs``."""
    digests = materialize(
        union_all(df.select("digest") for df in digest_dfs).distinct(), "dedup-digests"
    )
    return join_dimension(
        entries.select("id", "digest"), digests, "digest", "left_semi"
    )


def _fetch_candidate_contents(
    texts: DataFrame, candidates: DataFrame, *, is_new: bool
) -> DataFrame:
    """Fetch each candidate's normalized content with a ``claim`` sort key. The duplicate with the lowest key is kept."""
    candidate_texts = filter_by_id(
        texts, "id", materialize(candidates.select("id"), "dedup-suspects"), keep=True
    )
    sort_key = expr(
        f"struct({is_new} AS is_new, -coalesce(length(text), 0) AS shortness, id)"
    )
    return candidate_texts.select(
        remove_whitespace("text").alias("content"), sort_key.alias("claim")
    )


def _resolve_duplicates(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """Group candidates by content and pick the document to keep. Every other entry forms a group of one."""
    contents = materialize(contents, "dedup-contents")
    groups = contents.groupBy("content").agg(
        F.min("claim").alias("winner"), count("*").alias("size")
    )
    members = join_dimension(contents.filter("claim.is_new"), groups, "content").select(
        "claim.id", "winner", "size"
    )
    return entries.join(members, "id", "left").selectExpr(
        "id AS doc_id",
        "coalesce(winner.id, id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "winner IS NULL OR winner.is_new AND winner.id = id AS kept",
        "sha256 AS text_sha256",
    )


def find_batch_duplicates(
    batch: DataFrame,
    snapshots: Sequence[Snapshot],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document in a new batch, using the schema and rules of ``find_exact_duplicates``.

    Snapshot documents are always kept, so they take precedence over batch documents. They count towards ``group_size``.
    """
    texts = _select_texts(batch, id_column, text_column)
    entries = materialize(_compute_digests(texts), "dedup-entries")
    snapshot_matches = [
        materialize(snapshot.buckets(entries), "dedup-buckets")
        for snapshot in snapshots
    ]
    batch_contents = _fetch_candidate_contents(
        texts,
        _filter_candidates(
            entries, [_find_duplicate_digests(entries), *snapshot_matches]
        ),
        is_new=True,
    )
    snapshot_contents = [
        _fetch_candidate_contents(snapshot.texts, matches, is_new=False)
        for snapshot, matches in zip(snapshots, snapshot_matches)
    ]
    return _resolve_duplicates(entries, union_all([batch_contents, *snapshot_contents]))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    batches: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``text_sha256`` is the hash of the text with whitespace removed. The corpus is split into ``batches`` batches, each
    checked against snapshots of the earlier ones; the result does not depend on their number. Among duplicates, the
    text with the most code points is kept, with ties broken by the smallest id. A null text is treated as empty. Rows
    with a null id are dropped, rows that share an id are deduplicated to the one with the lexicographically greatest
    text, and other columns are ignored.
    """
    texts = _select_texts(docs, id_column, text_column)
    entries = materialize(_compute_digests(texts), "dedup-entries")
    snapshots, digest_dfs = [], []
    for batch_index in range(batches):
        batch = entries.filter(pmod(xxhash64("id"), lit(batches)) == batch_index)
        digest_dfs += [
            _find_duplicate_digests(batch),
            *(snapshot.buckets(batch) for snapshot in snapshots),
        ]
        if batch_index < batches - 1:
            snapshots.append(
                Snapshot(
                    texts, batch, materialize(_build_filters(batch), "dedup-filters")
                )
            )
    return _resolve_duplicates(
        entries,
        _fetch_candidate_contents(
            texts, _filter_candidates(entries, digest_dfs), is_new=True
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, one row each, with their original columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)

    def find_duplicate_ids() -> DataFrame:
        return (
            find_exact_duplicates(docs, id_column=id_column, text_column=text_column)
            .filter("NOT kept")
            .select("doc_id")
        )

    return filter_by_id(
        docs,
        id_column,
        materialize_step(find_duplicate_ids, "dedup-dropped"),
        keep=False,
    )
