"""All credentials in these tests are synthetic."""

import base64
import re
from random import Random
from statistics import mean, stdev

import pytest

from carrel.llm import randomness
from tests.llm.corpus import documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(result_df):
    return {
        row.doc_id: [tuple(span[:3]) for span in row.spans]
        for row in result_df.collect()
    }


@pytest.mark.parametrize(
    "test",
    [
        randomness.uniformity_test,
        randomness.runs_test,
        randomness.serial_correlation_test,
    ],
)
def test_random_token_scores_have_zero_mean_and_unit_variance(test):
    rng = Random(6)
    for encoding in randomness.ENCODINGS:
        scores = [
            test("".join(rng.choices(encoding.alphabet, k=40)), encoding).score
            for _ in range(400)
        ]
        assert abs(mean(scores)) < 0.2 and 0.8 < stdev(scores) < 1.2, encoding
