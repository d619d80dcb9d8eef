"""Toxicity scoring using a support vector machine (SVM) with a Nystroem-approximated subsequence kernel.

Labels apply to whole sentences or documents, but toxicity usually comes from one or two words. The SVM therefore
learns to separate the words that explain toxic labels from the words in clean texts, and each text is scored by its
most toxic words, as in Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from carrel.llm.arrays import (
    splitmix64,
    positions_within_runs,
    find_run_starts,
    slice_by_bytes,
)
from carrel.llm.frames import with_text_annotations
from carrel.llm.sampling import sample_by_label
from carrel.llm.subsequences import NUM_FEATURES, SubsequenceKernel

MAX_WORD_LETTERS = 24
MIN_SPELLED_LETTERS = 3
STEM_LENGTHS = range(4, 9)
# Ratio of toxic to clean frequency that a word or stem must exceed to explain a label.
MIN_LIFT = 6
# Log-likelihood ratios at which a stem is selected: if it is the strongest in its text, and unconditionally.
SUGGESTIVE, CONVINCING = 6.0, 12.0
TRAINING_ROUNDS = 4
WORDS_PER_ROUND = 600
OBFUSCATED_MARGIN = 0.4
_SIGMOID_SLOPE = 4.0
# To accept a stricter threshold: the minimum number of toxic texts it affects, and the maximum recall loss on them.
MIN_QUORUM_TESTS, MAX_QUORUM_LOSS = 8, 0.02
SHARED_PREFIX_LETTERS = 3


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: the distinct words, plus the text index and word index of each occurrence, in text order."""

    distinct: pa.Array
    text: np.ndarray
    word: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a non-empty array of texts in chunks."""
        chunks = [
            (chunk.start, *_tokenize(texts[chunk])) for chunk in slice_by_bytes(texts)
        ]
        encoded = pa.concat_arrays(
            [words for _, _, words in chunks]
        ).dictionary_encode()
        text_ids = np.concatenate(
            [offset + local_ids for offset, local_ids, _ in chunks], dtype=np.int32
        )
        return cls(encoded.dictionary, text_ids, encoded.indices.to_numpy(), len(texts))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.text_count)

    def worst(self, word_scores: np.ndarray, rank: int | np.ndarray = 1) -> np.ndarray:
        """Return each text's ``rank``-th highest word score, its lowest if it has fewer words, or -inf if none."""
        descending_order = np.argsort(-word_scores)
        sorted_keys = np.sort(
            self.text.astype(np.int64) * len(word_scores)
            + np.argsort(descending_order)[self.word]
        )
        positions = (
            np.cumsum(self.lengths) - self.lengths + np.minimum(rank, self.lengths) - 1
        )
        text_scores = np.full(self.text_count, -np.inf)
        has_words = self.lengths > 0
        text_scores[has_words] = word_scores[
            descending_order[sorted_keys[positions[has_words]] % len(word_scores)]
        ]
        return text_scores

    def are_copies(self, min_words: int = 30) -> np.ndarray:
        """Flag near-duplicates: texts of at least ``min_words`` words whose trigrams mostly occur in earlier texts."""
        word_ids = self.word.astype(np.uint64)
        trigram_hashes = (
            splitmix64(splitmix64(word_ids[:-2]) + word_ids[1:-1]) + word_ids[2:]
        )
        _, first_indices, trigram_ids = np.unique(
            trigram_hashes, return_index=True, return_inverse=True
        )
        duplicate_counts = np.bincount(
            self.text[:-2],
            self.text[first_indices[trigram_ids]] < self.text[:-2],
            self.text_count,
        )
        return (self.lengths >= min_words) & (2 * duplicate_counts > self.lengths)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the text index of each word, and the words lowercased and stripped of non-letters.

    This normalizes obfuscations such as ``I.d-i*o.t``. Runs of single letters are joined into one word, and overlong
    words are split into overlapping chunks.
    """
    lowercased = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        f"{' '.join(lowercased.to_numpy(False))} ".encode("utf-32-le"), np.uint32
    )
    class_lookup = np.zeros(code_points.max() + 1, np.int8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        class_lookup[code_point] = (
            1 if chr(code_point).isalpha() else 2 if chr(code_point).isspace() else 0
        )
    char_classes = class_lookup.take(code_points)
    space_positions = np.flatnonzero(char_classes == 2)
    ends = np.cumsum(char_classes == 1, dtype=np.int32)[space_positions]
    lengths = np.diff(ends, prepend=0)
    text_ends = np.searchsorted(
        space_positions, np.cumsum(pc.utf8_length(lowercased).to_numpy() + 1)
    )
    text_ids = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    text_ids = text_ids[lengths > 0]
    starts = (ends - lengths)[lengths > 0]
    lengths = lengths[lengths > 0]

    run_starts = find_run_starts(text_ids, lengths == 1)
    run_lengths = np.diff(run_starts, append=len(text_ids))
    is_spelled_out = (lengths[run_starts] == 1) & (run_lengths >= MIN_SPELLED_LETTERS)
    lengths[run_starts[is_spelled_out]] = run_lengths[is_spelled_out]

    stride = MAX_WORD_LETTERS // 2
    chunk_counts = np.maximum((lengths - 1) // stride, 1)
    chunk_offsets = positions_within_runs(chunk_counts) * stride
    starts = np.repeat(starts, chunk_counts) + chunk_offsets
    lengths = np.minimum(
        np.repeat(lengths, chunk_counts) - chunk_offsets, MAX_WORD_LETTERS
    )
    return np.repeat(text_ids, chunk_counts), _extract_substrings(
        code_points[char_classes == 1], starts, lengths
    )


def _extract_substrings(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    delimited = code_points.take(
        np.repeat(starts, lengths + 1) + positions_within_runs(lengths + 1), mode="clip"
    )
    delimited[np.cumsum(lengths + 1) - 1] = ord(" ")
    return pc.split_pattern(
        pa.array([delimited.tobytes().decode("utf-32-le")]), " "
    ).flatten()[: len(starts)]


@dataclass(frozen=True)
class ToxicWordThreshold:
    """The number of toxic words required to flag a text: ``fewest`` plus ``share`` times its word count."""

    fewest: int = 1
    share: float = 0.0

    def of(self, tokens: TokenizedTexts) -> np.ndarray:
        return self.fewest + (self.share * tokens.lengths).astype(np.int64)


CANDIDATE_THRESHOLDS = (
    ToxicWordThreshold(),
    ToxicWordThreshold(2),
    ToxicWordThreshold(2, 0.001),
    ToxicWordThreshold(2, 0.002),
)
"""The choices in training, each stricter than the one before."""


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level kernel SVM with decision function ``kernel.gram(words, landmarks) @ coefficients + bias``.

    A text is toxic if the number of words with a positive decision value reaches the ``quorum`` threshold, or if all
    its words are positive. A single word from ``decisive`` is sufficient regardless of text length.
    """

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    coefficients: np.ndarray
    bias: float
    quorum: ToxicWordThreshold = ToxicWordThreshold()
    decisive: Sequence[str] = ()

    @cached_property
    def _folded(self) -> np.ndarray:
        if not self.landmarks:
            return np.zeros(NUM_FEATURES, np.float32)
        return self.kernel.fold(pa.array(self.landmarks), self.coefficients)

    def decide(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value: positive for toxic words, negative for clean ones."""
        chunk_scores = [
            self.kernel.apply(self._folded, words[chunk])
            for chunk in slice_by_bytes(words, 2**18)
        ]
        return np.concatenate([np.empty(0), *chunk_scores]) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where 0.5 or higher means toxic."""
        tokens = TokenizedTexts.of(texts)
        word_scores = self.decide(tokens.distinct)
        text_scores = tokens.worst(word_scores, self.quorum.of(tokens))
        is_decisive = pc.is_in(
            tokens.distinct, pa.array(self.decisive, pa.string())
        ).to_numpy(False)
        decisive_positions = np.flatnonzero(is_decisive[tokens.word])
        np.maximum.at(
            text_scores,
            tokens.text[decisive_positions],
            word_scores[tokens.word[decisive_positions]],
        )
        return 0.5 + 0.5 * np.tanh(_SIGMOID_SLOPE / 2 * text_scores)


def _solve_svm(features: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimize ``|w|^2 / 2 + sum(cost * max(0, 1 - w @ x)^2) / 2`` using Newton's method with step halving."""

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(0, 1 - features @ weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        is_support = features @ weights < 1
        weighted_features = features[is_support].T * costs[is_support]
        optimum = np.linalg.solve(
            weighted_features @ features[is_support] + np.eye(len(weights)),
            weighted_features.sum(axis=1),
        )
        next_weights = min(
            (weights + (optimum - weights) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-3):
            break
        weights = next_weights
    return weights


def _fit_word_classifier(
    kernel: SubsequenceKernel,
    words: pa.Array,
    targets: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> ToxicityModel:
    """Fit a linear SVM on Nystroem features, which are kernel values whitened by the landmark Gram matrix.

    The sign of each target is the word's class, and its magnitude is the required margin.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-6
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = np.column_stack(
        [kernel.gram(words, landmarks) @ whitening, np.ones(len(words))]
    )
    weights = _solve_svm(features / targets[:, None], costs)
    return ToxicityModel(
        kernel, landmarks.to_pylist(), whitening @ weights[:-1], float(weights[-1])
    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio of association with the toxic class, or 0 unless lift exceeds ``MIN_LIFT``."""
    total = np.maximum(toxic_counts + clean_counts, 1)
    class_stats = (toxic_counts, toxic_prior), (clean_counts, 1 - toxic_prior)
    ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (total * prior))
        for observed, prior in class_stats
    )
    return np.where(
        toxic_counts * (1 - toxic_prior) > MIN_LIFT * clean_counts * toxic_prior,
        ratio,
        0,
    )


def _count_document_frequencies(
    tokens: TokenizedTexts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each word's toxic and clean document frequencies, and the smoothed toxic fraction of their total."""
    # Exclude near-duplicate toxic texts, which would make all of their rare words appear toxic.
    is_included = ~(is_toxic & tokens.are_copies())[tokens.text]
    word_text_pairs = np.unique(
        (tokens.word.astype(np.int64) * tokens.text_count + tokens.text)[is_included]
    )
    word_ids, text_ids = np.divmod(word_text_pairs, tokens.text_count)
    toxic_counts, clean_counts = (
        np.bincount(word_ids, mask[text_ids], len(tokens.distinct))
        for mask in (is_toxic, ~is_toxic)
    )
    return (
        toxic_counts,
        clean_counts,
        (toxic_counts.sum() + 1) / (len(word_text_pairs) + 2),
    )


def _score_toxic_evidence(tokens: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Score each toxic-associated word by the highest log-likelihood ratio of the word itself or any of its stems."""
    toxic_counts, clean_counts, toxic_prior = _count_document_frequencies(
        tokens, is_toxic
    )
    word_llr = evidence = _log_likelihood_ratio(toxic_counts, clean_counts, toxic_prior)
    for stem_length in STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(tokens.distinct, 0, stem_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        # Exclude each stem's most frequent word: one toxic word is not evidence about others with the same prefix.
        max_counts = np.zeros(stem_ids.max(initial=-1) + 1)
        np.maximum.at(max_counts, stem_ids, toxic_counts)
        stem_llr = _log_likelihood_ratio(
            np.bincount(stem_ids, toxic_counts) - max_counts,
            np.bincount(stem_ids, clean_counts),
            toxic_prior,
        )
        evidence = np.maximum(evidence, stem_llr[stem_ids])
    return np.where(word_llr > 0, evidence, 0)


def _select_explanatory_words(
    tokens: TokenizedTexts, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and occurrence counts of the words that explain the toxic labels, most frequent first."""
    evidence = _score_toxic_evidence(tokens, is_toxic)
    min_evidence = np.clip(
        tokens.worst(evidence), min(SUGGESTIVE, evidence.max(initial=0) / 2), CONVINCING
    )
    token_evidence = evidence[tokens.word]
    is_explanatory = (
        is_toxic[tokens.text]
        & (token_evidence > 0)
        & (token_evidence >= min_evidence[tokens.text])
    )
    word_ids, counts = np.unique(tokens.word[is_explanatory], return_counts=True)
    order = np.argsort(-counts, kind="stable")[: TRAINING_ROUNDS * WORDS_PER_ROUND]
    return word_ids[order], counts[order]


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Generate variants with ``*`` inserted at each interior position.

    No landmark contains ``*``, so the model can only learn from the gaps, not from the character itself.
    """
    variants = (
        f"{word[:position]}*{word[position:]}"
        for word in words.to_pylist()
        for position in range(1, len(word))
    )
    return pa.array(list(islice(variants, WORDS_PER_ROUND)), pa.string())


def _select_threshold(
    tokens: TokenizedTexts, word_scores: np.ndarray, is_toxic: np.ndarray
) -> ToxicWordThreshold:
    """Select the strictest toxic word threshold that the labels support.

    Longer clean texts are more likely to contain a word that only resembles a toxic one. The model was fitted on
    these clean texts and so understates that risk; recall on the toxic texts shows how strict the threshold can be.
    """
    selected = CANDIDATE_THRESHOLDS[0]
    for candidate in CANDIDATE_THRESHOLDS[1:]:
        is_affected = (tokens.worst(word_scores, selected.of(tokens)) >= 0) & (
            candidate.of(tokens) > selected.of(tokens)
        )
        is_unflagged = is_affected & (
            tokens.worst(word_scores, candidate.of(tokens)) < 0
        )
        support, new_false_negatives, fixed_false_positives = map(
            np.count_nonzero,
            (is_affected & is_toxic, is_unflagged & is_toxic, is_unflagged & ~is_toxic),
        )
        if support < MIN_QUORUM_TESTS or new_false_negatives > max(
            MAX_QUORUM_LOSS * support, (fixed_false_positives - 2) / 2
        ):
            break
        selected = candidate
    return selected


def _find_decisive_words(
    tokens: TokenizedTexts,
    word_scores: np.ndarray,
    is_toxic: np.ndarray,
    positive_ids: np.ndarray,
) -> list[str]:
    """Return strongly toxic words, excluding any that share a prefix with a positive-scoring word in clean texts."""
    toxic_counts, clean_counts, toxic_prior = _count_document_frequencies(
        tokens, is_toxic
    )
    prefix_ids = (
        pc.utf8_slice_codeunits(tokens.distinct, 0, SHARED_PREFIX_LETTERS)
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_ambiguous = np.isin(
        prefix_ids,
        prefix_ids[(word_scores > 0) & (clean_counts > MAX_QUORUM_LOSS * toxic_counts)],
    )
    is_decisive = (
        (word_scores > 0)
        & ~is_ambiguous
        & (_log_likelihood_ratio(toxic_counts, clean_counts, toxic_prior) >= CONVINCING)
    )
    return tokens.distinct.take(positive_ids[is_decisive[positive_ids]]).to_pylist()


def fit(
    toxic_texts: Sequence[str],
    clean_texts: Sequence[str],
    kernel: SubsequenceKernel,
    landmarks: int,
    cost: float,
) -> ToxicityModel:
    """Fit a model in memory with hard negative mining: each round adds the previous one's top-scoring clean words."""
    model = ToxicityModel(kernel, [], np.empty(0), -1.0)
    if not toxic_texts or not clean_texts:
        return model
    tokens = TokenizedTexts.of(pa.array([*toxic_texts, *clean_texts]))
    is_toxic = np.arange(tokens.text_count) < len(toxic_texts)
    positive_ids, positive_counts = _select_explanatory_words(tokens, is_toxic)
    if len(positive_ids) == 0:
        return model

    obfuscated = _obfuscate_words(tokens.distinct.take(positive_ids))
    word_scores = np.bincount(
        tokens.word[~is_toxic[tokens.text]], minlength=len(tokens.distinct)
    )
    negative_ids = np.setdiff1d(np.flatnonzero(word_scores), positive_ids)
    hard_negatives = np.empty(0, np.intp)
    for _ in range(TRAINING_ROUNDS):
        hard_negatives = np.union1d(
            hard_negatives,
            negative_ids[
                np.argsort(-word_scores[negative_ids], kind="stable")[:WORDS_PER_ROUND]
            ],
        )
        hard_negatives = hard_negatives[
            np.argsort(-word_scores[hard_negatives], kind="stable")
        ]
        model = _fit_word_classifier(
            kernel,
            pa.concat_arrays(
                [obfuscated, tokens.distinct.take(np.r_[positive_ids, hard_negatives])]
            ),
            targets=np.r_[
                np.full(len(obfuscated), OBFUSCATED_MARGIN),
                np.ones(len(positive_ids)),
                -np.ones(len(hard_negatives)),
            ],
            costs=cost
            * np.r_[
                np.full(len(obfuscated), OBFUSCATED_MARGIN**2),
                np.sqrt(positive_counts),
                np.ones(len(hard_negatives)),
            ],
            landmarks=tokens.distinct.take(
                np.r_[positive_ids[: landmarks // 2], hard_negatives][:landmarks]
            ),
        )
        word_scores = model.decide(tokens.distinct)
    return replace(
        model,
        quorum=_select_threshold(tokens, word_scores, is_toxic),
        decisive=_find_decisive_words(tokens, word_scores, is_toxic, positive_ids),
    )


def train_toxicity_model(
    texts: DataFrame,
    labels: DataFrame,
    *,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 512,
    cost: float = 10.0,
    sample_rows_per_label: int = 2000,
    sample_bytes: int = 6 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on labelled sentences or documents, sampling up to ``sample_rows_per_label`` and ``sample_bytes`` in total.

    Any label other than 0 or false is toxic. Rows with a null id, text or label are ignored, and texts are
    deduplicated. If either class has no examples, the model classifies every text as clean.
    """
    sample = sample_by_label(
        texts.select(id_column, text_column),
        labels.select(id_column, col(label_column).cast("boolean")),
        sample_rows_per_label,
        sample_bytes,
    )
    return fit(sample.get(True, []), sample.get(False, []), kernel, landmarks, cost)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``toxicity`` column, a score from 0 to 1 where 0.5 or higher means toxic.

    Texts are scored in full, without truncation. Null texts and texts without letters score 0. Produces one output
    row per input row, including duplicates, with no shuffle.
    """
    return with_text_annotations(
        docs,
        text_column,
        lambda texts: list(zip(model.score(texts).tolist())),
        "toxicity double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, preserving the input columns."""
    nested_df = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    return score_toxicity(nested_df, model).filter("toxicity < 0.5").select("row.*")
