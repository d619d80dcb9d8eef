from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from carrel.llm.queries import document_toxicity
from carrel.llm.subsequences import SubsequenceKernel
from carrel.llm.toxicity import (
    ToxicWordThreshold,
    TokenizedTexts,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity_model,
)
from carrel.sources.tables import create_small_df
from tests.llm.corpus import documents, generate_text, create_documents_df
from tests.support import get_physical_plan, read_records, collect_sorted_tuples

# Placeholder insults to insert into synthetic sentences.
INSULTS = ["numbskull", "blockhead", "scoundrel", "twerp"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    sentences = [
        f"{generate_text(rng, 5)} {INSULTS[n % 4] if n < 60 else ''} {generate_text(rng, 4)}."
        for n in range(300)
    ]
    labels = [(n, int(n < 60)) for n in range(300)] + [
        (300, 1),
        (301, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*sentences, None, "unlabelled"]),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )


def test_subsequence_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    words = ["a", "cart", "cat", "c*art", "banana", "größe"]

    def compute_feature_vector(word):
        occurrences = [
            ("".join(f" {word} "[index] for index in indices), kernel.decay**gap)
            for order in kernel.orders
            for indices in combinations(range(len(word) + 2), order)
            if (gap := indices[-1] - indices[0] + 1 - order) <= kernel.max_gap
        ]
        features = Counter()
        norm = sum(weight**2 for _, weight in occurrences) ** 0.5
        for subsequence, weight in occurrences:
            features[subsequence] += weight / norm
        return features

    vectors = list(map(compute_feature_vector, words))
    expected = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    strings = pa.array(words)
    coefficients = np.arange(6.0)
    assert kernel.gram(strings, strings) == pytest.approx(expected)
    assert kernel.apply(kernel.fold(strings, coefficients), strings) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_word_score_ranking_counts_repeated_words():
    tokenized = TokenizedTexts.of(pa.array(["aa bb bb", "", "aa bb", "aa"]))
    assert tokenized.worst(np.array([1.0, 2.0]), rank=2).tolist() == [2, -np.inf, 1, 1]
    assert tokenized.worst(
        np.array([1.0, 2.0]), rank=np.array([3, 1, 1, 9])
    ).tolist() == [1, -np.inf, 2, 1]


def test_ambiguous_word_threshold_scales_with_text_length():
    rng = Random(5)

    def make_text(num_words, *extra_words):
        return " ".join([generate_text(rng, num_words), *extra_words])

    # "turnip" represents an ambiguous word that is toxic only when it occurs frequently.
    toxic_texts = [
        make_text(1200, *[["turnip", "scoundrel"][n % 2]] * 12) for n in range(40)
    ]
    clean_texts = [make_text(1200, *["turnip"] * (n < 4)) for n in range(120)]
    fitted_model = fit(
        toxic_texts, clean_texts, SubsequenceKernel(), landmarks=128, cost=10.0
    )
    assert (fitted_model.quorum, fitted_model.decisive) == (
        ToxicWordThreshold(2, 0.002),
        ["scoundrel"],
    )

    harmless_texts = [make_text(100, "turnip"), make_text(5000, *["turnip"] * 3)]
    abusive_texts = [
        make_text(100, "turnip", "turnip"),
        make_text(5000, *["turnip"] * 40),
        make_text(50_000, "scoundrel"),
    ]
    assert (
        fitted_model.score(pa.array(harmless_texts + abusive_texts)) >= 0.5
    ).tolist() == [False, False, True, True, True]


def test_learns_single_word_threshold_from_labelled_sentences(model):
    assert model.quorum == ToxicWordThreshold(1, 0)


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "TWERP!",
        "num.b-sk*ull",
        "blockxhead",
        "scouundrel",
        "t w e r p",
        "numbskll",
        "bl0ckhead",
    ]
    scored_df = score_toxicity(
        documents(spark, [f"bade fi {insult} kale" for insult in obfuscated_insults]),
        model,
    )
    assert [row.text for row in scored_df.collect() if row.toxicity < 0.5] == []
    assert "Exchange" not in get_physical_plan(scored_df)


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    long_text = generate_text(Random(4), 200_000)
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?"),
        (3, long_text),
        (4, long_text + " twerp"),
        (5, "ba" * 50_000),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (6, "kale"), (6, "kale"), (None, "mino")]
    ).selectExpr("*", "7 AS toxicity")
    assert (
        collect_sorted_tuples(
            score_toxicity(docs_df.filter("doc_id < 3"), model), "toxicity"
        )
        == [(0.0,)] * 3
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "toxicity") == [
        (n, 7) for n in (None, 0, 1, 2, 3, 5, 6, 6)
    ]
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 1), (2, 0)]])
def test_drops_no_rows_without_usable_training_examples(spark, labels):
    docs_df = documents(spark, ["twerp", "1", "2"])
    assert (
        drop_toxic(
            docs_df,
            train_toxicity_model(
                docs_df, create_small_df(spark, labels, LABELS_SCHEMA)
            ),
        ).count()
        == 3
    )


def test_held_out_accuracy(spark, medium):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_records(medium, "labels")
    }
    rows = document_toxicity(spark, medium).collect()
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert len(rows) == len(read_records(medium, "documents"))
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 10 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 0
    )
