import re
from itertools import combinations
from random import Random

import pytest

from carrel.llm import components
from carrel.llm.jaccard import crowds
from carrel.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from carrel.llm.jaccard.segments import JaccardSimilarity
from carrel.llm.queries import near_copy_groups
from carrel.sources.tables import create_small_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    create_documents_df,
)
from tests.support import read_records, collect_sorted_tuples


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {""}


def brute_force_links(texts, percent=80, width=5):
    sets = [shingle_set(text, width) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return {
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    }


def brute_force_groups(texts):
    labels = list(range(len(texts)))
    links = brute_force_links(texts)
    while unmerged := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in unmerged:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [
        (doc_id, len(shingle_set(text, 5)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_texts(seed):
    """Generate texts that exercise the edge cases of the similarity join.

    Includes pairs near the threshold and band boundaries, a transitive chain, a large near-duplicate cluster, texts
    with a shared passage, and null, blank, short or repetitive texts.
    """
    rng, texts = Random(seed), []
    for num_words in (6, 9, 12, 19, 20, 35, 36, 40, 67, 68, 80, 132, 260, 600):
        text = generate_text(rng, num_words)
        texts += [
            text,
            apply_random_edits(rng, text, num_words // 45),
            f"{text} {generate_text(rng, (num_words - 4) // 4)}",
        ]
        other_text = generate_text(rng, num_words)
        texts += [
            other_text,
            f"{other_text} {generate_text(rng, (num_words - 4) // 4 + rng.randint(0, 1))}",
        ]
    texts.append(generate_text(rng, 70))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    cluster_base = generate_text(rng, 125)
    shared_passage = generate_text(rng, 60)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(150)
    ]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(0, 30))}" for _ in range(60)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        " \n",
        "One",
        "one\t",
        "one two",
        "É",
        "é",
        "a " * 900,
        "a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (45, 2)])
def test_finds_each_similar_pair_exactly_once(spark, monkeypatch, percent, width):
    monkeypatch.setattr(crowds, "BLOCK_BYTES", 30_000)
    texts = make_edge_case_texts(percent)
    matches = similarity_join(
        documents(spark, texts), JaccardSimilarity(percent, width)
    )
    representatives = {
        doc_id: texts.index(text) if shingle_set(text, width) else doc_id
        for doc_id, text in enumerate(texts)
    }
    expected = {
        (a, b)
        for a, b in brute_force_links(texts, percent, width)
        if (a, b) == (representatives[a], representatives[b])
    }
    assert (
        dict(collect_sorted_tuples(matches.members, "doc_id", "representative"))
        == representatives
    )
    assert collect_sorted_tuples(matches.links, "id", "other") == sorted(expected)


def test_probe_allocation_alone_finds_all_similar_pairs(spark, monkeypatch):
    """Treat every text as skewed and assign no anchors, so pairs can only be found by probing the index."""
    singleton_exprs = (
        "id",
        "id AS family",
        "double(NULL) AS jaccard",
        "true AS connected",
    )
    monkeypatch.setattr(
        crowds, "_families", lambda df, *_: df.selectExpr(*singleton_exprs)
    )
    texts = make_edge_case_texts(2)
    similarity = JaccardSimilarity()
    sizes = {
        doc_id: size
        for doc_id, text in enumerate(texts)
        if (size := len(shingle_set(text, 5)))
    }
    rows = [
        (doc_id, texts[doc_id].encode(), size, list(similarity.bands(size)))
        for doc_id, size in sizes.items()
    ]
    skewed_df = create_small_df(
        spark, rows, "id long, text binary, size long, bands array<long>"
    )
    links = collect_sorted_tuples(
        crowds.join_skewed_texts(skewed_df, similarity, spanning=False), "id", "other"
    )
    assert links == sorted(brute_force_links(texts))


def test_groups_match_brute_force_without_broadcast_joins(large_scale, monkeypatch):
    monkeypatch.setattr(crowds, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    long_text = generate_text(Random(8), 60_000)
    texts = [
        *make_edge_case_texts(1),
        long_text,
        apply_random_edits(Random(9), long_text, 50),
        long_text[: len(long_text) // 2],
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(large_scale, texts))
    ) == brute_force_groups(texts)


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_similar_sets_share_a_band_with_enough_segments(percent):
    similarity = JaccardSimilarity(percent)
    for larger_size in range(1, 300):
        for smaller_size in range(
            similarity.smallest_partner(larger_size), larger_size + 1
        ):
            band = smaller_size.bit_length()
            distance = similarity.max_distance(smaller_size, larger_size)
            for size in (smaller_size, larger_size):
                units = similarity.units(
                    size, band, similarity.largest_partner(size, size)
                )
                assert band in similarity.bands(
                    size
                ) and distance < units <= similarity.segment_count(band)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = create_documents_df(
        spark,
        [(-5, "a b"), (-5, "a b"), (2**40, "A  b"), (3, None), (4, None), (None, "c")],
    )
    assert collect_sorted_tuples(find_near_duplicate_groups(docs)) == [
        (-5, 1, -5),
        (3, 0, 3),
        (4, 0, 4),
        (2**40, 1, -5),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(-5,), (3,), (4,)]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium):
    texts = [
        row["text"]
        for row in sorted(
            read_records(medium, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_tuples(near_copy_groups(spark, medium)) == brute_force_groups(
        texts
    )
