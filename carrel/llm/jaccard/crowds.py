"""Similarity join for skewed texts: those with several near duplicates, or made mostly of widely shared passages.

Skewed texts can make up a large part of a corpus, so their candidate pairs are never expanded into individual rows.
Each text is compared with one anchor, the most typical text on most of its posting lists, and texts with the same
anchor form a cluster (the ``family`` column). The index then only has to find candidate pairs of clusters. Clusters are
split into blocks and compared in tiles, both across each candidate pair and within each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    greatest,
    least,
    length,
    log2,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from carrel.llm.arrays import Columns, splitmix64
from carrel.llm.jaccard.segments import JaccardSimilarity
from carrel.llm.jaccard.verify import verify_pairs, verify_tiles
from carrel.operators.joins import join_many_to_many, join_dimension
from carrel.runtime.scratch import materialize
from carrel.runtime.sizing import get_shuffle_partitions

BLOCK_BYTES = 256 * 2**10
# Fixed overhead added to each text's size, which bounds the number of comparisons per tile even for tiny texts.
_BYTES_PER_TEXT = 256


def _to_record_batches(chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
    for chunk_group in batched(chunks, 64):
        yield pa.record_batch(
            {
                name: np.concatenate([chunk[name] for chunk in chunk_group])
                for name in chunk_group[0]
            }
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _prune_by_shared_shingles(
    skewed_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Add each text's shared shingle count and ``typical`` score, and drop texts that share too few shingles to match."""

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_sets = (
            (row["id"], similarity.tokens(row["text"]).view(np.int64))
            for row in _iter_rows(batches)
        )
        return _to_record_batches(
            {"id": np.full(len(tokens), doc_id), "token": tokens}
            for doc_id, tokens in token_sets
        )

    doc_tokens = materialize(
        skewed_texts.select("id", "text").mapInArrow(
            explode_tokens, "id long, token long"
        ),
        "shingles",
    )
    shared_tokens = doc_tokens.groupBy("token").count().filter("count > 1")
    by_text = join_dimension(doc_tokens, shared_tokens, "token").groupBy("id")
    token_stats = by_text.agg(
        count("*").alias("shareable"), expr("sum(1 - 1 / count) AS common")
    )
    candidates = skewed_texts.join(token_stats, "id").filter(
        100 * col("shareable") >= similarity.percent * col("size")
    )
    return materialize(
        candidates.withColumn("typical", expr("common / size")).drop("common"),
        "hopeful",
    )


def _generate_row_postings(
    row: dict, similarity: JaccardSimilarity
) -> Iterator[Columns]:
    tokens = similarity.tokens(row["text"])
    # For a pair of skewed texts, only the larger one needs to find the other.
    max_match_size = min(
        len(tokens), similarity.largest_partner(len(tokens), row["shareable"])
    )
    for band in row["bands"]:
        segments, signatures = similarity.partition(tokens, band)
        num_postings = len(signatures) + len(tokens)
        spare_units = 2 * len(signatures) - similarity.units(
            len(tokens), band, max_match_size
        )
        constants = {"id": row["id"], "band": band, "spare": spare_units}
        yield {
            **{name: np.full(num_postings, value) for name, value in constants.items()},
            "segment": np.r_[np.arange(len(signatures)), segments],
            "signature": np.r_[
                signatures, signatures[segments] - splitmix64(tokens)
            ].view(np.int64),
            "whole": np.arange(num_postings) < len(signatures),
            "typical": row["typical"]
            * (np.bincount(segments, minlength=num_postings) > 0),
        }


def _build_postings(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build the inverted index, with a posting for each segment's ``whole`` subset and for each one-deletion variant.

    ``typical`` is 0 except for non-empty whole subsets, since only those are evidence that two texts are similar.
    """

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            chunk
            for row in _iter_rows(batches)
            for chunk in _generate_row_postings(row, similarity)
        )

    schema = "id long, band long, spare long, segment long, signature long, whole boolean, typical double"
    return materialize(texts.mapInArrow(generate_postings, schema), "postings")


def _families(
    texts: DataFrame, postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Cluster texts by anchor (``family``), with their ``jaccard`` if they match and a flag for being ``connected`` to it."""
    subsets = postings.filter("typical > 0").select("id", "typical", "signature")
    anchor_candidates = subsets.groupBy("signature").agg(
        max_by("id", "typical").alias("other"), count("*").alias("length")
    )
    votes = join_dimension(
        subsets.drop("typical"), anchor_candidates.filter("length > 1"), "signature"
    )
    # Long posting lists indicate large groups, but log-scale the weights so that one boilerplate list cannot dominate.
    weighted_votes = votes.groupBy("id", "other").agg(
        F.sum(log2("length")).alias("weight")
    )
    best_anchors = weighted_votes.groupBy("id").agg(
        max_by("other", "weight").alias("other")
    )
    anchors = texts.join(best_anchors, "id", "left").selectExpr(
        "id", "coalesce(other, id) AS other"
    )
    anchors = materialize(anchors, "anchors")
    pairs = join_dimension(
        anchors.filter("id <> other"),
        texts.selectExpr("id AS other", "text AS other_text"),
        "other",
    )
    scored_anchors = anchors.join(
        verify_pairs(pairs.join(texts, "id"), similarity).drop("other"), "id", "left"
    )
    connected_expr = "id = other OR jaccard IS NOT NULL AS connected"
    return materialize(
        scored_anchors.selectExpr("id", "other AS family", "jaccard", connected_expr),
        "families",
    )


def _find_shared_signatures(postings: DataFrame) -> DataFrame:
    """Find signatures shared by multiple clusters, with posting counts for each cluster and for all the others."""
    cluster_counts = postings.groupBy("signature", "family").agg(
        count_if("whole").alias("own_wholes"),
        count_if(~col("whole")).alias("own_shortened"),
    )
    cluster_counts = materialize(cluster_counts, "family-lists")
    totals = cluster_counts.groupBy("signature").agg(
        F.sum("own_wholes").alias("wholes"),
        F.sum("own_shortened").alias("shortened"),
        count("*").alias("families"),
    )
    shared_signatures = join_dimension(
        cluster_counts,
        totals.filter("families > 1 AND wholes > 0").drop("families"),
        "signature",
    )
    other_cluster_counts = {
        name: col(name) - col(f"own_{name}") for name in ("wholes", "shortened")
    }
    return materialize(shared_signatures.withColumns(other_cluster_counts), "contested")


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the posting lists (``signature``, ``whole``) that the texts in each ``prober`` cluster must probe.

    A segment's first unit probes for its exact subset, and the second for subsets with one shingle added or removed. A
    unit's cost is the number of postings from other clusters on its lists. Each text skips its ``spare`` most expensive
    units. The second unit requires the first, so if the second is cheaper, both are assigned their mean cost. Units
    with no rows here cost nothing and remain allocated.
    """
    units_expr = "stack(2, 1, true, wholes, 2, NOT whole, IF(whole, shortened, wholes)) AS (unit, wants_whole, cost)"
    probes = (
        postings.selectExpr("*", units_expr)
        .filter("whole OR unit = 2")
        .select(
            "id",
            "family",
            "band",
            "segment",
            "spare",
            "signature",
            "unit",
            "wants_whole",
            "cost",
        )
        .repartition("id")
    )
    segment_window, unit_window = (
        Window.partitionBy("id", "band", "segment", *extra_keys)
        for extra_keys in ((), ("unit",))
    )
    unit_cost = F.sum("cost").over(unit_window)
    mean_cost = F.sum("cost").over(segment_window) / 2
    costed_probes = probes.withColumn(
        "price",
        when(col("unit") == 1, least(unit_cost, mean_cost)).otherwise(
            greatest(unit_cost, mean_cost)
        ),
    )
    cost_desc_window = Window.partitionBy("id", "band").orderBy(
        desc("price"), "segment", desc("unit")
    )
    allocated = costed_probes.withColumn(
        "place", dense_rank().over(cost_desc_window)
    ).filter("place > spare AND cost > 0")
    cluster_probes = allocated.selectExpr(
        "signature", "wants_whole AS whole", "family AS prober"
    )
    return materialize(cluster_probes.distinct(), "probes")


def _find_candidate_cluster_pairs(
    postings: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Find cluster pairs where one probes a posting list containing the other, and pair each cluster with itself."""
    postings = postings.drop("typical").join(clusters.select("id", "family"), "id")
    shared_signatures = _find_shared_signatures(postings)
    probes = _allocate_probes(
        join_dimension(postings, shared_signatures, ["signature", "family"])
    )
    entries_expr = (
        "stack(2, true, own_wholes, false, own_shortened) AS (whole, entries)"
    )
    cluster_postings = shared_signatures.selectExpr(
        "signature", "family", entries_expr
    ).filter("entries > 0")
    cluster_pairs = join_many_to_many(probes, cluster_postings, ["signature", "whole"])
    cluster_pairs = cluster_pairs.selectExpr(
        "least(prober, family) AS left_family",
        "greatest(prober, family) AS right_family",
    )
    return materialize(
        cluster_pairs.union(clusters.select("family", "family")).distinct(), "meetings"
    )


def _build_tiles(
    texts: DataFrame, clusters: DataFrame, cluster_pairs: DataFrame, *, spanning: bool
) -> DataFrame:
    """Build a tile (``left``, ``right``) for every pair of text blocks in each candidate cluster pair.

    Texts connected to their anchor are placed in separate blocks from the rest. With ``spanning``, connected blocks of
    the same cluster are not paired.
    """
    group_keys = ["family", "connected"]
    members = texts.select("id", "text").join(clusters.select("id", *group_keys), "id")
    total_bytes = F.sum(length("text") + _BYTES_PER_TEXT)
    block_counts = materialize(
        members.groupBy(*group_keys).agg(
            ceil(total_bytes / BLOCK_BYTES).alias("blocks")
        ),
        "family-sizes",
    )
    block_assignments = join_dimension(
        members, block_counts, group_keys, keys_from=clusters
    ).withColumn("block", pmod(xxhash64("id"), "blocks"))
    blocks = materialize(
        block_assignments.groupBy(*group_keys, "block").agg(
            collect_list(struct("id", "text"))
        ),
        "blocks",
    )

    tiles = cluster_pairs
    for side in ("left", "right"):
        side_block_counts = block_counts.toDF(
            *(f"{side}_{name}" for name in block_counts.columns)
        )
        tiles = join_dimension(
            tiles, side_block_counts, f"{side}_family", keys_from=cluster_pairs
        )
    if spanning:
        tiles = tiles.filter(
            "left_family <> right_family OR NOT (left_connected AND right_connected)"
        )
    for side in ("left", "right"):
        block_index = expr(f"explode(sequence(0L, {side}_blocks - 1))")
        tiles = tiles.repartition(*tiles.columns).withColumn(
            f"{side}_block", block_index
        )
    left_keys, right_keys = (
        [f"{side}_{name}" for name in (*group_keys, "block")]
        for side in ("left", "right")
    )
    tiles = materialize(
        tiles.filter(struct(*left_keys) <= struct(*right_keys)).select(
            *left_keys, *right_keys
        ),
        "tiles",
    )
    with_left = join_dimension(
        tiles.repartition(get_shuffle_partitions(tiles), *left_keys, *right_keys),
        blocks.toDF(*left_keys, "left"),
        left_keys,
    )
    return join_dimension(
        with_left, blocks.toDF(*right_keys, "right"), right_keys, keys_from=tiles
    )


def join_skewed_texts(
    skewed_texts: DataFrame, similarity: JaccardSimilarity, *, spanning: bool
) -> DataFrame:
    """Find similar pairs of texts (``id``, ``text``, ``size``) that are both skewed in one of their ``bands``.

    With ``spanning``, return only enough pairs to preserve the connected components. Texts that match the same anchor
    are then not compared with each other, so the cost for a group of near duplicates is proportional to its size, plus
    its size times the number of members that fall just below the threshold.
    """
    texts = _prune_by_shared_shingles(skewed_texts, similarity)
    postings = _build_postings(texts, similarity)
    clusters = _families(texts, postings, similarity)
    tiles = _build_tiles(
        texts,
        clusters,
        _find_candidate_cluster_pairs(postings, clusters),
        spanning=spanning,
    )
    anchor_edges = clusters.filter("jaccard IS NOT NULL").selectExpr(
        "id", "family AS other", "jaccard"
    )
    return anchor_edges.unionByName(verify_tiles(tiles, similarity, spanning=spanning))
