"""First pass of the Jaccard join: index segment signatures and resolve the texts that need only short posting lists.

A posting list of length one yields no candidate, and one of length two yields a single candidate. If a text has enough
such segments to cover its probe budget, its candidate set is complete. Postings are shuffled as packed arrays, first
bucketed by signature and then, after aggregation, by text id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carrel.llm.arrays import (
    Columns,
    splitmix64,
    pack_buckets,
    positions_within_runs,
    release_memory,
    find_run_starts,
    slice_by_bytes,
    take,
    unpack_bucket,
)
from carrel.llm.jaccard.segments import JaccardSimilarity
from carrel.runtime.sizing import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 8 * 2**20
TEXT_BYTES_PER_BATCH = 4 * 2**20
# Real signatures are odd. Each text has one sentinel posting per band, and only that posting stores its set size.
_SENTINEL_SIGNATURE = 0


def _build_packed_schema(*fields: str) -> str:
    return ", ".join(
        ["bucket long", *("{} array<{}>".format(*field.split()) for field in fields)]
    )


def _build_postings(
    ids: list[int], texts: list[bytes], similarity: JaccardSimilarity
) -> Columns:
    signatures, metadata = [], []
    for text_id, text in zip(ids, texts):
        tokens = similarity.tokens(text)
        for band in similarity.bands(len(tokens)):
            segments, subset_hashes = similarity.partition(tokens, band)
            non_empty_hashes = subset_hashes[
                np.flatnonzero(np.bincount(segments))
            ].view(np.int64)
            signatures.append(np.append(non_empty_hashes | 1, _SENTINEL_SIGNATURE))
            metadata.append((text_id, len(tokens), band))
    counts, (text_id, size, band) = list(map(len, signatures)), zip(*metadata)
    signature = np.concatenate(signatures)
    return {
        "signature": signature,
        "id": np.array(text_id, np.int64).repeat(counts),
        "size": np.array(size, np.int32).repeat(counts)
        * (signature == _SENTINEL_SIGNATURE),
        "band": np.array(band, np.int8).repeat(counts),
    }


def _group_by_signature(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort postings by signature, and the length of each posting list."""
    order = np.argsort(signatures)
    return order, np.diff(find_run_starts(signatures[order]), append=len(order))


def _to_signature_buckets(postings: Columns, num_buckets: int) -> pa.RecordBatch:
    """Bucket postings by signature, keeping all sentinels and at most three postings per signature in this batch.

    Three are enough to mark a posting list as long, and the cap keeps boilerplate text from skewing a bucket.
    """
    order, lengths = _group_by_signature(postings["signature"])
    keep_mask = postings["signature"] == _SENTINEL_SIGNATURE
    keep_mask[order[positions_within_runs(lengths) < 3]] = True
    postings = take(postings, keep_mask)
    bucket_key = np.where(
        postings["signature"] == _SENTINEL_SIGNATURE,
        postings["id"],
        postings["signature"],
    )
    return pack_buckets(splitmix64(bucket_key) % np.uint64(num_buckets), postings)


def _aggregate_counts(counts: Columns) -> Columns:
    order = np.lexsort((counts["other"], counts["band"], counts["id"]))
    starts = find_run_starts(*(counts[key][order] for key in ("id", "band", "other")))
    sums = {
        key: np.add.reduceat(counts[key][order], starts, dtype=np.int32)
        for key in ("size", "lists")
    }
    return {**take(counts, order[starts]), **sums}


def _to_text_buckets(postings: Columns, num_buckets: int) -> pa.RecordBatch:
    """Count short posting lists per text, band and ``other``, and bucket the counts by text id.

    ``other`` is the XOR of the two ids in a list of length two, and 0 for a list of length one.
    """
    order, lengths = _group_by_signature(postings["signature"])
    list_length = np.empty(len(order), np.int64)
    list_length[order] = lengths.repeat(lengths)
    list_length[postings["signature"] == _SENTINEL_SIGNATURE] = 0
    pairs = order[list_length[order] == 2].reshape(-1, 2)
    id_xor = np.zeros_like(postings["id"])
    id_xor[pairs] = np.bitwise_xor.reduce(postings["id"][pairs], axis=1, keepdims=True)
    is_short = (list_length == 1) | (list_length == 2)
    counts = _aggregate_counts(
        {
            **{key: postings[key] for key in ("id", "size", "band")},
            "other": id_xor,
            "lists": is_short,
        }
    )
    return pack_buckets(splitmix64(counts["id"]) % np.uint64(num_buckets), counts)


def _settle(counts: Columns, similarity: JaccardSimilarity) -> Iterator[dict]:
    counts = _aggregate_counts(counts)
    starts = find_run_starts(counts["id"], counts["band"])
    sizes = np.add.reduceat(counts["size"], starts)
    metadata = zip(
        counts["id"][starts].tolist(), sizes.tolist(), counts["band"][starts].tolist()
    )
    id_xors = counts["other"].tolist()
    list_counts = counts["lists"].tolist()
    for (text_id, size, band), start, end in zip(
        metadata, starts, [*starts[1:], len(list_counts)]
    ):
        slack = sum(list_counts[start:end]) - similarity.units(
            size, band, similarity.largest_partner(size, size)
        )
        # Every allocation of the probe budget finds a true match, so it must appear in more than `slack` short lists.
        candidates = [
            text_id ^ id_xor
            for id_xor, count in zip(id_xors[start:end], list_counts[start:end])
            if id_xor and count > slack
        ]
        yield {
            "id": text_id,
            "size": size,
            "band": band,
            "candidates": candidates if slack >= 0 or size == 0 else None,
        }


def probe_short_lists(
    texts: DataFrame, text_bytes: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one row per input text (``id``, ``text`` as bytes) and ``band``, with the ``size`` of its token set.

    ``candidates`` holds the ids of all possible matches in that band, or null if the text has too few short posting
    lists to be resolved in this pass. ``text_bytes``, the total size of the texts, determines the number of buckets.
    """
    num_buckets = max(
        get_shuffle_partitions(texts), ceil(text_bytes / TEXT_BYTES_PER_BUCKET)
    )
    output_schema = pa.schema(
        {
            "id": pa.int64(),
            "size": pa.int64(),
            "band": pa.int64(),
            "candidates": pa.list_(pa.int64()),
        }
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], TEXT_BYTES_PER_BATCH):
                postings = _build_postings(
                    batch["id"][chunk].to_pylist(),
                    batch["text"][chunk].to_pylist(),
                    similarity,
                )
                yield _to_signature_buckets(postings, num_buckets)
        release_memory()

    def count_short_lists(bucket: pa.Table) -> pa.Table:
        return pa.table(_to_text_buckets(unpack_bucket(bucket), num_buckets))

    def resolve_candidates(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_settle(unpack_bucket(bucket), similarity)), output_schema
        )

    metadata_fields = ("id long", "size int", "band byte")
    postings = texts.mapInArrow(
        index_batches, _build_packed_schema("signature long", *metadata_fields)
    )
    counts = postings.groupBy("bucket").applyInArrow(
        count_short_lists,
        _build_packed_schema(*metadata_fields, "other long", "lists int"),
    )
    return counts.groupBy("bucket").applyInArrow(
        resolve_candidates, "id long, size long, band long, candidates array<long>"
    )
