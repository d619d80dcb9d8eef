"""Bounded, deterministic sampling of labelled texts for training the small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from carrel.runtime.scratch import materialize, temporary_scratch

MAX_LABELS = 512


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    max_bytes: int,
    seed: int = 0,
) -> dict[object, list[str]]:
    """Sample distinct texts per label from ``docs`` (id, text) and ``labels`` (id, label), most frequent label first.

    Each label gets at most ``rows_per_label`` texts and an equal share of ``max_bytes``; a text that exceeds the
    remaining budget is skipped. Rows with a null id or label, or with null or empty text, are ignored. Sampling is done
    on ids, so only the sampled texts are shuffled, and the result does not depend on partitioning.
    """
    docs = docs.toDF("id", "text")
    labels = (
        labels.toDF("id", "label")
        .dropna()
        .join(docs.select("id"), "id", "left_semi")
        .distinct()
    )
    counts = dict(
        labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    if not counts:
        return {}

    label_count = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("label")
    ]
    expected_rank = (
        shiftrightunsigned(xxhash64("id", lit(seed)), 11) / 2.0**53 * label_count
    )
    sampled_ids = labels.withColumn("rank", expected_rank).filter(
        col("rank") < rows_per_label
    )
    sampled_ids = sampled_ids.orderBy("rank").limit(rows_per_label * len(counts))
    sampled_docs = (
        docs.join(broadcast(sampled_ids), "id")
        .groupBy("label", "rank")
        .agg(F.max("text").alias("text"))
    )
    with temporary_scratch():
        sampled_docs = materialize(sampled_docs, "sample")
        candidates = (
            sampled_docs.selectExpr("label", "rank", "octet_length(text) AS bytes")
            .filter("bytes > 0")
            .collect()
        )
        selected = _select_within_budget(
            candidates, rows_per_label, max_bytes // len(counts)
        )
        if not selected:
            return {}
        rank_literals = ", ".join(f"{row.rank!r}D" for row in selected)
        text_by_rank = dict(
            sampled_docs.filter(f"rank IN ({rank_literals})")
            .select("rank", "text")
            .collect()
        )
    sample = {
        label: list(
            dict.fromkeys(
                text_by_rank[row.rank] for row in selected if row.label == label
            )
        )
        for label in counts
    }
    return {label: texts for label, texts in sample.items() if texts}


def _select_within_budget(
    candidates: list[Row], rows_per_label: int, bytes_per_label: int
) -> list[Row]:
    selected, usage_by_label = [], {}
    for row in sorted(candidates, key=lambda row: row.rank):
        used_rows, used_bytes = usage_by_label.get(row.label, (0, 0))
        if used_rows < rows_per_label and used_bytes + row.bytes <= bytes_per_label:
            usage_by_label[row.label] = used_rows + 1, used_bytes + row.bytes
            selected.append(row)
    return selected
