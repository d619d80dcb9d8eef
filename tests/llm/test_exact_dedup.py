from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from carrel.llm import exact_dedup, queries
from carrel.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_batch_duplicates,
)
from carrel.llm.fuse_filter import FuseFilter
from tests.llm.corpus import documents, create_documents_df
from tests.support import assert_matches_sql, collect_sorted_tuples


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size) * 2
    fuse_filter = FuseFilter.of(np.r_[keys, keys[:5]])
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(np.arange(100_000) * 2 + 1).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert len(fuse_filter.table) <= 1.2 * size + 300


def test_handles_hash_collisions_and_skew(large_scale, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST_HEX_DIGITS", 2)
    monkeypatch.setattr(exact_dedup, "KEYS_PER_SHARD", 20)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a\xa0b",
        "ab",
        "a b",
        "a\nb",
        "A b",
        "é" * 500_000,
        "é" * 500_000 + ".",
    ]
    texts += ["hot" if n % 3 == 0 else f"text {n % 250}" for n in range(300)]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(large_scale, texts), batches=3)
    ) == brute_force_dedup(texts)


def test_deduplicates_batch_against_stored_snapshots(spark, tmp_path):
    older_df = create_documents_df(spark, [(1, "a b"), (2, "c")])
    newer_df = create_documents_df(spark, [(3, "d")])
    Snapshot.write(older_df, f"{tmp_path}/older")
    snapshots = [
        Snapshot.read(older_df, f"{tmp_path}/older"),
        Snapshot.write(newer_df, f"{tmp_path}/newer"),
    ]
    batch_df = create_documents_df(
        spark, [(0, "a   b"), (3, "d"), (4, "e"), (5, "e "), (6, "f")]
    )
    expected = [
        (0, 1, 2, False),
        (3, 3, 2, False),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
    ]
    assert (
        collect_sorted_tuples(
            find_batch_duplicates(batch_df, snapshots).drop("text_sha256")
        )
        == expected
    )
    assert snapshots[0].screen(spark.range(5000).toDF("digest")).count() < 50


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c"), (None, "d")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_tuples(
        deduped_df, "doc_id", "text"
    ) == [(1, "a"), (2, "c")]
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        queries.exact_copies(spark, medium), queries.EXACT_COPIES_SQL, medium
    )
