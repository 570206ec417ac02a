"""Tests for guess-cost estimation and secret scanning. All credentials are synthetic."""

from __future__ import annotations

import re
from functools import cache
from random import Random

import pytest

from stayledger.llm.guess_cost import SEGMENT_COST, GuessEstimator, brute_force_cost
from stayledger.llm.secret_scan import secret_spans
from tests.support import evaluate_text

STRONG_PASSWORD = "k7#Vq!x2Lm"


@pytest.mark.parametrize(
    ("value", "pieces"),
    [
        ("", []),
        ("P@ssw0rd1987", [("word", "P@ssw0rd"), ("date", "1987")]),
        ("zxcvbn24.12.1999", [("keyboard_walk", "zxcvbn"), ("date", "24.12.1999")]),
        ("x9qx9qx9qdragon", [("repeat", "x9qx9qx9q"), ("word", "dragon")]),
        (
            f"{STRONG_PASSWORD}abcdef",
            [("brute_force", STRONG_PASSWORD), ("keyboard_walk", "abcdef")],
        ),
    ],
)
def test_splits_value_into_guessable_segments(value, pieces):
    assert [
        (segment.kind, value[segment.start : segment.end])
        for segment in GuessEstimator().segmentation(value)
    ] == pieces


def reference_min_segmentation_cost(value: str) -> float:
    segments_by_start = list(GuessEstimator().pieces_by_start(value))

    @cache
    def min_suffix_cost(start: int) -> float:
        if start == len(value):
            return 0
        brute_force_segments = [
            (end, sum(map(brute_force_cost, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        return SEGMENT_COST + min(
            cost + min_suffix_cost(end)
            for end, cost in [
                *brute_force_segments,
                *(segment[2:] for segment in segments_by_start[start]),
            ]
        )

    return min_suffix_cost(0)


def test_cost_matches_minimum_over_all_segmentations():
    rng, estimator = Random(1), GuessEstimator()
    fragments = ["pass", "word", "2019", "0101", "qwe", "rty", "aa", "a", "#", "7", "Z"]
    for _ in range(300):
        value = "".join(rng.choices(fragments, k=rng.randint(1, 7)))
        assert estimator.cost(value) == pytest.approx(
            reference_min_segmentation_cost(value)
        )


def test_pattern_spans_match_reference_regexes(spark):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    rng = Random(2)
    fragments = [
        "Token",
        "api_key",
        "to\N{KELVIN SIGN}en",
        "secret:",
        "AKIA",
        "0123456789",
        "0a1b2c3d4e5f",
        *'= "Qéa',
    ]
    texts = {"".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(3000)}
    for text, spans in evaluate_text(spark, secret_spans, texts).items():
        expected = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        assert [span[:3] for span in spans if span.by_pattern] == sorted(
            expected, key=lambda span: span[1]
        )


def test_heuristic_flags_only_strong_values_in_credential_contexts(spark):
    templates = [
        "db_pwd = {}",
        "password: '{}';",
        "run --token {} now",
        "https://me:{}@example.org",
        'the secret is "{}"',
    ]
    weak_values = [
        "changeme123",
        "xxxxxxxxxxxxxxxx",
        "${DATABASE_KEY_7}",
        "<your-own-key-9>",
    ]
    benign_texts = [
        None,
        "",
        STRONG_PASSWORD,
        "pwd=" + "ab" * 20_000,
        *(template.format(value) for template in templates for value in weak_values),
    ]
    spans_by_text = evaluate_text(
        spark,
        secret_spans,
        [*benign_texts, *(template.format(STRONG_PASSWORD) for template in templates)],
    )
    for text, spans in spans_by_text.items():
        heuristic_matches = [
            text[span.start : span.end] for span in spans if not span.by_pattern
        ]
        assert heuristic_matches == (
            [] if text in benign_texts else [STRONG_PASSWORD]
        ), text
