"""Tests for the PII patterns, CRF and tagger. All names, numbers, addresses and keys are synthetic."""

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.support import random_text
from tuneframe.llm import crf, queries
from tuneframe.llm.personal_data import find_personal_data, pattern_spans, train_tagger

EXAMPLES_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def plain_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(map(int, str(n * (1 + i % 2))))
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_pattern_spans_match_reference_implementation():
    rng = Random(0)
    fragments = [
        *"ab@@..._-+ (é٣",
        "1",
        "25",
        "256",
        "0007",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 555",
        "a@b.c",
        "🩺",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(4000)]
    assert {kind for text in texts for kind, _, _ in plain_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert list(map(pattern_spans, texts)) == list(map(plain_spans, texts))


def test_patterns_run_in_linear_time_on_repetitive_input():
    assert (
        pattern_spans(
            "a" * 300_000 + "@ " + "9" * 300_000 + ".1.1.1 +" + "1(" * 100_000
        )
        == []
    )


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    shapes = {"emission": (6, 3), "transition": (3, 3), "start": 3}
    features = [crf.Features(rng.integers(6, size=(4, 2)), rng.integers(4, size=12))]
    return (
        {name: rng.normal(size=shape) for name, shape in shapes.items()},
        features,
        np.array([4, 1, 0, 5, 2]),
    )


def path_scores(weights, features, lengths):
    """Yield the scores of all possible label paths for each sequence."""
    for emissions in np.split(
        crf.emission_scores(weights, features), np.cumsum(lengths)[:-1]
    ):
        yield {
            path: sum(weights["start"][list(path[:1])])
            + sum(row[label] for row, label in zip(emissions, path))
            + sum(weights["transition"][pair] for pair in pairwise(path))
            for path in product(range(3), repeat=len(emissions))
        }


def test_viterbi_matches_brute_force_search(field):
    weights, features, lengths = field
    expected = [
        label for scores in path_scores(*field) for label in max(scores, key=scores.get)
    ]
    assert (
        crf.viterbi(weights, crf.emission_scores(weights, features), lengths).tolist()
        == expected
    )


def test_gradient_matches_finite_differences_of_brute_force_nll(field):
    weights, features, lengths = field
    labels = np.random.default_rng(1).integers(3, size=12)

    def compute_loss(overrides):
        sequences = zip(
            path_scores(weights | overrides, features, lengths),
            np.split(labels, np.cumsum(lengths)[:-1]),
        )
        return (
            sum(
                np.logaddexp.reduce(np.array([*s.values()], float)) - s[tuple(gold)]
                for s, gold in sequences
            )
            / 12
        )

    for name, grad in crf.gradient(weights, features, lengths, labels).items():
        delta = np.random.default_rng(2).normal(0, 1e-6, grad.shape)
        loss_diff = compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        )
        assert loss_diff / 2 == pytest.approx(np.vdot(grad, delta), rel=1e-4)


def make_labelled_sentence(seed):
    rng = Random(seed)
    kind, cue, value = rng.choice(
        [
            ("name", "Dr. ", random_text(2, (seed, "name")).title()),
            ("secret", "", f"{rng.getrandbits(160):040x}"),
            ("phone", "", f"({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"),
            ("email", "", f"{random_text(1, (seed, 'mail'))}@example.com"),
            (None, "in ", random_text(2, (seed, "place")).title()),
            (None, "", str(rng.randint(1, 2000))),
        ]
    )
    prefix = f"🩺 {random_text(rng.randint(0, 6), seed)} {cue}"
    text = f"{prefix}{value}{rng.choice(['', '.', ','])} {random_text(rng.randint(0, 6), -seed)}"
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []
