"""A conditional random field over DOM trees, with exact inference by sum-product message passing.

Each node has one of three states: frame (a wrapper around the article), content or boilerplate. The pairwise potential
between a node and its parent is a matrix over their states, computed from the weights of the node's features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np

from carrel.llm.arrays import splitmix64
from carrel.llm.web.dom import Forest
from carrel.llm.web.features import (
    VALUES_PER_FEATURE,
    is_prose_tag,
    extract_node_features,
    encode_tag_kinds,
)

STATES = FRAME, CONTENT, BOILERPLATE = range(3)
BATCH_PAGES = 50
_NUM_STATE_PAIRS = len(STATES) ** 2
_ROOT_PARENT_PRIOR = np.eye(len(STATES))[FRAME]


def compute_pair_marginals(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Return the marginal probability of each (parent state, node state) pair for every node.

    A root's parent is treated as ``FRAME``. Runs an upward and then a downward pass, vectorised per level
    across all trees.
    """
    log_messages = np.zeros((len(potentials) + 1, len(STATES)))
    conditionals = np.empty_like(potentials)
    for level in reversed(forest.levels):
        incoming = log_messages[level]
        joint = (
            potentials[level]
            * np.exp(incoming - incoming.max(axis=1, keepdims=True))[:, None, :]
        )
        message = joint.sum(axis=2)
        conditionals[level] = joint / message[:, :, None]
        np.add.at(log_messages, forest.parent[level], np.log(message))

    marginals = np.tile(_ROOT_PARENT_PRIOR, (len(potentials) + 1, 1))
    for level in forest.levels:
        marginals[level] = np.einsum(
            "np,npc->nc", marginals[forest.parent[level]], conditionals[level]
        )
    return marginals[forest.parent][:, :, None] * conditionals


def _label_node_states(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Label each node. The article is the smallest container of all main blocks; nodes with none are boilerplate."""
    main_blocks = [
        {" ".join(line.split()) for line in text.splitlines()} - {""}
        for text in main_texts
    ]
    block_counts = forest.subtree_sums(
        np.array(
            [text in main_blocks[page] for text, page in zip(forest.texts, forest.page)]
        )
    )
    contains_all = (block_counts == block_counts[forest.root]) & ~is_prose_tag(
        encode_tag_kinds(forest)
    )
    return np.select(
        [block_counts == 0, forest.child_sums(contains_all) > 0],
        [BOILERPLATE, FRAME],
        CONTENT,
    )


def _compute_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.exp(sum(weights.take(feature, axis=0) for feature in features.T)).reshape(
        -1, len(STATES), len(STATES)
    )


@dataclass(frozen=True)
class _TrainingBatch:
    """A batch of labelled pages: distinct feature rows, each node's index into them, and its one-hot state pair."""

    forest: Forest
    patterns: np.ndarray
    pattern: np.ndarray
    observed: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[tuple[str, str]]) -> _TrainingBatch:
        forest = Forest.parse(html for html, _ in pages)
        states = np.append(
            _label_node_states(forest, [text for _, text in pages]), FRAME
        )
        features = extract_node_features(forest)
        _, unique_idx, inverse_idx = np.unique(
            splitmix64(features).sum(axis=1), return_index=True, return_inverse=True
        )
        return cls(
            forest,
            features[unique_idx],
            inverse_idx,
            np.eye(_NUM_STATE_PAIRS)[states[forest.parent] * len(STATES) + states[:-1]],
        )

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected counts per feature and state pair."""
        expected = compute_pair_marginals(
            self.forest, _compute_potentials(weights, self.patterns)[self.pattern]
        )
        residuals = (
            np.bincount(self.pattern, pair)
            for pair in (self.observed - expected.reshape(-1, _NUM_STATE_PAIRS)).T
        )
        features = self.patterns.ravel()
        num_features = self.patterns.shape[1]
        return np.column_stack(
            [
                np.bincount(features, pair.repeat(num_features), len(weights))
                for pair in residuals
            ]
        )


@dataclass(frozen=True)
class ContentModel:
    """A tree CRF in which a node's log-potentials are the sum of its features' ``weights``, one per state pair."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, pages: Sequence[tuple[str, str]], steps: int = 400, penalty: float = 0.7
    ) -> ContentModel:
        """Maximise the likelihood of (html, main text with one block per line) pairs using RMSProp with momentum."""
        if not pages:
            raise ValueError("There are no labelled pages to learn from")
        batches = [
            _TrainingBatch.of(pages[start : start + BATCH_PAGES])
            for start in range(0, len(pages), BATCH_PAGES)
        ]
        # Each weight is a pairwise term plus a unary term for the node's state, which generalises to unseen pairs.
        basis = np.vstack(
            [np.eye(_NUM_STATE_PAIRS), np.tile(np.eye(len(STATES)), len(STATES))]
        )
        parameters, velocity, squared_grads = np.zeros(
            (3, batches[0].patterns.shape[1] * VALUES_PER_FEATURE, len(basis))
        )
        for step, batch in zip(range(steps), cycle(batches)):
            gradient = (
                batch.gradient(parameters @ basis) @ basis.T
                - penalty / len(batches) * parameters
            )
            squared_grads = 0.98 * squared_grads + gradient**2
            velocity = 0.8 * velocity + gradient / np.sqrt(squared_grads + 1)
            parameters = parameters + 0.2 * (1 - step / steps) * velocity
        return cls(parameters @ basis)

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node belongs to the article."""
        return compute_pair_marginals(
            forest, _compute_potentials(self.weights, extract_node_features(forest))
        )[:, :, CONTENT].sum(axis=1)
