"""Operators to find similar document pairs, group near duplicates, and drop all but one document per group.

All three require integer ids. Rows with a null id are dropped, rows that share an id are deduplicated to the one with
the lexicographically greatest text, and other columns do not affect matching. A null or blank text has no shingles and
matches nothing, not even an identical text. Texts are compared in full regardless of length, and no match is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    sha2,
    unhex,
    when,
)

from carrel.llm.components import components
from carrel.llm.frames import filter_by_id, deduplicate_by_id
from carrel.llm.jaccard.crowds import join_skewed_texts
from carrel.llm.jaccard.segments import JaccardSimilarity
from carrel.llm.jaccard.short_lists import probe_short_lists
from carrel.llm.jaccard.verify import verify_pairs
from carrel.llm.text import WORD_PATTERN
from carrel.operators.joins import join_dimension
from carrel.runtime.scratch import (
    materialize,
    materialize_and_measure,
    materialize_step,
)


@dataclass(frozen=True)
class SimilarityJoinResult:
    """The result of a similarity join. Identical texts are represented by their smallest id instead of being paired."""

    members: DataFrame
    """Each ``doc_id`` with its ``representative`` and ``n_shingles``."""

    links: DataFrame
    """Similar pairs of representatives, with ``id`` less than ``other``, and their ``jaccard`` index."""


def _find_representatives(texts: DataFrame) -> tuple[DataFrame, int]:
    """Map each ``doc_id`` to the smallest ``id`` with identical text, and return the total bytes of distinct text."""
    digest = when(
        col("text").cast("string").rlike(WORD_PATTERN), unhex(sha2("text", 256))
    )
    hashed = materialize(
        texts.select("id", digest.alias("digest"), length("text").alias("bytes")),
        "digests",
    )
    duplicate_groups = (
        hashed.groupBy("digest")
        .agg(F.min("id").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = join_dimension(hashed, duplicate_groups, "digest", "left").selectExpr(
        "id AS doc_id", "coalesce(first, id) AS id", "bytes"
    )
    members, text_bytes = materialize_and_measure(
        members, "members", expr("sum(IF(id = doc_id, bytes, 0))")
    )
    return members.drop("bytes"), text_bytes


def _run_similarity_join(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    id_column: str,
    text_column: str,
    *,
    spanning: bool,
) -> SimilarityJoinResult:
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        coalesce(text_column, lit("")).alias("text"),
    )
    texts = deduplicate_by_id(texts, "id", "text").withColumn(
        "text", col("text").cast("binary")
    )
    members, text_bytes = _find_representatives(texts)
    distinct_texts = filter_by_id(
        texts, "id", members.filter("id <> doc_id").select("doc_id"), keep=False
    )
    probe_results = materialize(
        probe_short_lists(distinct_texts, text_bytes, similarity), "probed"
    )

    pairs = probe_results.selectExpr("id", "explode(candidates) AS other")
    pairs = pairs.selectExpr(
        "least(id, other) AS id", "greatest(id, other) AS other"
    ).distinct()
    skewed_docs = (
        probe_results.filter("candidates IS NULL")
        .groupBy("id", "size")
        .agg(collect_list("band").alias("bands"))
    )
    candidate_ids = probe_results.filter("candidates IS NULL OR size(candidates) > 0")
    candidate_ids = candidate_ids.selectExpr(
        "explode(array_append(coalesce(candidates, array()), id))"
    ).distinct()
    candidate_texts = materialize(
        filter_by_id(texts, "id", materialize(candidate_ids, "involved"), keep=True),
        "involved-texts",
    )

    pairs = pairs.join(candidate_texts, "id").join(
        candidate_texts.toDF("other", "other_text"), "other"
    )
    skewed_edges = join_skewed_texts(
        materialize(candidate_texts.join(skewed_docs, "id"), "crowded"),
        similarity,
        spanning=spanning,
    )
    edges = verify_pairs(pairs, similarity).unionByName(skewed_edges)
    members_with_size = join_dimension(
        members, probe_results.select("id", "size").distinct(), "id"
    )
    return SimilarityJoinResult(
        members_with_size.selectExpr(
            "doc_id", "id AS representative", "size AS n_shingles"
        ),
        edges.selectExpr(
            "least(id, other) AS id", "greatest(id, other) AS other", "jaccard"
        ),
    )


def similarity_join(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct texts. The output is quadratic in group size; see ``find_near_duplicate_groups``."""
    result = _run_similarity_join(
        docs, similarity, id_column, text_column, spanning=False
    )
    return SimilarityJoinResult(result.members, result.links.distinct())


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    result = _run_similarity_join(
        docs, similarity, id_column, text_column, spanning=True
    )
    component_labels = components(result.links.drop("jaccard")).withColumnRenamed(
        "node", "representative"
    )
    labeled_members = join_dimension(
        materialize(result.members, "sized"), component_labels, "representative", "left"
    )
    return labeled_members.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, representative) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with its original columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)

    def find_duplicate_ids() -> DataFrame:
        groups = find_near_duplicate_groups(
            docs, similarity, id_column=id_column, text_column=text_column
        )
        return groups.filter("doc_id <> component_id").select("doc_id")

    return filter_by_id(
        docs, id_column, materialize_step(find_duplicate_ids, "near-copies"), keep=False
    )
