"""Statistical randomness tests that distinguish generated keys from words, names and counters."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from math import comb, hypot, sqrt
from statistics import NormalDist
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

# Assumed model of human-written strings: the minimum index of coincidence, its minimum ratio to that of a random
# string, and the rate of transitions between character classes (digits, cases, punctuation) relative to random.
WRITTEN_COINCIDENCE = 0.05
WRITTEN_COINCIDENCE_RATIO = 1.7
WRITTEN_CHANGE_RATIO = 0.5


@dataclass(frozen=True)
class Encoding:
    """An alphabet, split into the character classes between which the runs test counts transitions."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# Smallest alphabet first.
ENCODINGS = (
    Encoding("hex", (DIGITS, "abcdef")),
    Encoding("hex", (DIGITS, "ABCDEF")),
    Encoding("letters", (LOWER,)),
    Encoding("letters", (UPPER,)),
    Encoding("base32", (UPPER, "234567")),
    Encoding("base36", (DIGITS, LOWER)),
    Encoding("base36", (DIGITS, UPPER)),
    Encoding("base62", (DIGITS, UPPER, LOWER)),
    Encoding("base64", (UPPER, LOWER, DIGITS, "+/")),
    Encoding("base64url", (UPPER, LOWER, DIGITS, "-_")),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest encoding whose alphabet covers the token, or None if none does or it is all digits."""
    candidates = (
        encoding for encoding in ENCODINGS if not token.strip(encoding.alphabet)
    )
    return None if token.isdigit() else next(candidates, None)


@dataclass(frozen=True)
class RandomnessScore:
    """A test's z-score assuming a random token, and the expected score of a human-written string of equal length."""

    score: float
    written_score: float = 0.0


def uniformity_test(token: str, encoding: Encoding) -> RandomnessScore:
    """Run Pearson's chi-squared test on the token's symbol frequencies.

    Tokens are too short for the usual chi-squared approximation. However, the statistic is linear in the number of
    equal symbol pairs, which is approximately Poisson, so the square root of that count is approximately normal.
    """
    length = len(token)
    alphabet_size = len(encoding.alphabet)
    num_pairs = comb(len(token), 2)
    chi_squared = (
        sum(count**2 for count in Counter(token).values()) * alphabet_size / length
        - length
    )
    equal_pairs = ((chi_squared + length) * length / alphabet_size - length) / 2
    written_pairs = num_pairs * max(
        WRITTEN_COINCIDENCE, WRITTEN_COINCIDENCE_RATIO / alphabet_size
    )
    expected_root = sqrt(num_pairs / alphabet_size + 1 / 8)
    return RandomnessScore(
        *(
            2 * (sqrt(count + 3 / 8) - expected_root)
            for count in (equal_pairs, written_pairs)
        )
    )


def runs_test(token: str, encoding: Encoding) -> RandomnessScore:
    """Score the number of runs of the same character class. A single-class alphabet is split in half."""
    alphabet = encoding.alphabet
    num_bigrams = len(token) - 1
    is_multiclass = len(encoding.classes) > 1
    midpoint = len(alphabet) // 2
    classes = (
        encoding.classes
        if is_multiclass
        else (alphabet[:midpoint], alphabet[midpoint:])
    )
    class_by_symbol = {
        symbol: index for index, symbols in enumerate(classes) for symbol in symbols
    }
    transitions = sum(
        class_by_symbol[prev] != class_by_symbol[curr] for prev, curr in pairwise(token)
    )
    p_same_pair, p_same_triple = (
        sum((len(symbols) / len(alphabet)) ** power for symbols in classes)
        for power in (2, 3)
    )
    expected = num_bigrams * (1 - p_same_pair)
    stddev = sqrt(
        expected * p_same_pair
        + 2 * (num_bigrams - 1) * (p_same_triple - p_same_pair**2)
    )
    written_transitions = expected * WRITTEN_CHANGE_RATIO if is_multiclass else expected
    return RandomnessScore(
        (transitions - expected) / stddev, (written_transitions - expected) / stddev
    )


def serial_correlation_test(token: str, encoding: Encoding) -> RandomnessScore:
    """Score the lag-1 autocorrelation of the symbol values, which detects alphabetical sequences and counters."""
    values = list(map(encoding.alphabet.index, token))
    mean = sum(values) / len(values)
    sum_squares = sum((value - mean) ** 2 for value in values)
    correlation = (
        sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
        / sum_squares
        if sum_squares
        else 1.0
    )
    return RandomnessScore((correlation + 1 / len(values)) * sqrt(len(values)))


def p_value(token: str, encoding: Encoding) -> float:
    """Return the probability that a human-written string of this length looks at least as random on the three tests.

    For a human-written string, the norm of the scores follows a noncentral chi distribution with three degrees of
    freedom. The noncentrality grows with length, so a short token can never be as significant as a long one.
    """
    results = [
        test(token, encoding)
        for test in (uniformity_test, runs_test, serial_correlation_test)
    ]
    # Counts are discrete, so distances below 1 are treated as a single outcome and clamped to 1.
    distance = max(1.0, hypot(*(result.score for result in results)))
    noncentrality = hypot(*(result.written_score for result in results))
    normal = NormalDist()
    interval_prob = normal.cdf(distance - noncentrality) - normal.cdf(
        -distance - noncentrality
    )
    return min(
        1.0,
        max(
            0.0,
            interval_prob
            + (
                normal.pdf(distance + noncentrality)
                - normal.pdf(distance - noncentrality)
            )
            / noncentrality,
        ),
    )
