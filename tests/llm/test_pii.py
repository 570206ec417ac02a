"""Tests for the PII tagger and regex patterns. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from stayledger.llm import crf
from stayledger.llm.pii import (
    mask_pii,
    pattern_spans,
    detect_pii_spans,
    build_seed_examples,
    train_pii_tagger,
)
from stayledger.llm.pii_examples import generate_example_sentences
from stayledger.llm.span_tagger import Tagger, train_tagger
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    count_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import evaluate_text

CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def tagger(spark):
    documents = [
        *make_edge_case_documents(),
        *(Document(i, generate_text(i, 20).capitalize()) for i in range(50)),
    ]
    return train_pii_tagger(build_seed_examples(create_corpus_df(spark, documents)))


def reference_pattern_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in value if digit.isdigit()]

    def is_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_viterbi_and_log_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    sequences = crf.Sequences(
        rng.integers(1, 4, lengths.sum()), lengths, rng.integers(0, 6, (4, 2))
    )
    weights = crf.Weights(rng.normal(size=(5, 6, 3)), rng.normal(size=(3, 3)))
    scores = sequences.scores(weights)[sequences.slots]

    best_tags, expected_log_likelihood = [], 0.0
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        path_scores = {
            path: emissions[range(len(emissions)), list(path)].sum()
            + sum(weights.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=len(emissions))
        }
        best_tags += max(path_scores, key=path_scores.get)
        expected_log_likelihood += max(path_scores.values()) - np.logaddexp.reduce(
            list(path_scores.values())
        )
    assert crf.viterbi(sequences, weights).tolist() == best_tags

    value, gradients = crf.log_likelihood(sequences, np.array(best_tags), weights)
    perturbation = crf.Weights(
        *(1e-6 * rng.normal(size=array.shape) for array in weights)
    )
    perturbed_value, _ = crf.log_likelihood(
        sequences, np.array(best_tags), crf.Weights(*map(np.add, weights, perturbation))
    )
    assert value == pytest.approx(expected_log_likelihood)
    assert perturbed_value - value == pytest.approx(
        sum(map(np.vdot, gradients, perturbation)), rel=1e-3
    )


def test_linear_time_patterns_match_backtracking_reference(spark):
    rng = Random(1)
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "1.2.3.",
        "+1 (555) 01",
        "255",
        "256",
        "00",
        *"07.- @+x\U0001f3e0",
    ]
    texts = {"".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(4000)}
    spans_by_text = evaluate_text(spark, pattern_spans, texts)
    assert spans_by_text == {text: reference_pattern_spans(text) for text in texts}
    assert len({span.kind for spans in spans_by_text.values() for span in spans}) == 4


def test_tagger_exact_match_accuracy_on_held_out_sentences(tagger):
    texts, spans = zip(*generate_example_sentences(per_format=5, seed=1), strict=True)
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(
                    Tagger(tagger).spans(texts), spans, strict=True
                )
            ]
        )
        > 0.95
    )


def test_tagger_trained_without_examples_returns_no_spans():
    assert Tagger(train_tagger([], ["name"], {})).spans(["Mr. Holloway", ""]) == [
        [],
        [],
    ]


def test_detection_combines_tagger_and_pattern_spans_and_handles_long_runs(
    spark, tagger
):
    text = "Ask Mr. Holloway at 415-555-0132 or ho@example.org, 221 Baker Street."
    edge_case_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1.2.3." + "9" * 5000,
        None,
        "",
        "\n\n",
    ]
    spans_by_text = evaluate_text(
        spark, lambda column: detect_pii_spans(column, tagger), [text, *edge_case_texts]
    )
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern)
        for span in spans_by_text.pop(text)
    ] == [
        ("email", "ho@example.org", True),
        ("phone", "415-555-0132", False),
        ("name", "Holloway", False),
        ("address", "221 Baker Street", False),
    ]
    assert not any(spans_by_text.values())


def test_masking_replaces_only_detected_spans(spark, tagger):
    docs_df = create_corpus_df(
        spark,
        [
            *make_edge_case_documents(),
            Document(1, f"é {CARD_NUMBER} to root@192.0.2.1, by {CARD_NUMBER}."),
        ],
    )
    masked_df = mask_pii(docs_df, tagger)
    expected = [
        *make_edge_case_documents(),
        Document(1, "é <CARD> to <EMAIL>, by <CARD>."),
    ]
    assert masked_df.dtypes == docs_df.dtypes
    assert count_rows(masked_df, "*") == count_rows(
        create_corpus_df(spark, expected), "*"
    )


def test_seed_examples_deduplicate_frequent_corpus_lines(spark):
    docs_df = create_corpus_df(
        spark, [Document(i, generate_text(i % 200, 8)) for i in range(4000)]
    )
    num_synthetic = len(generate_example_sentences())
    lines = [
        row.text for row in build_seed_examples(docs_df, corpus_lines=10).collect()
    ][num_synthetic:]
    assert len(set(lines)) == len(lines) == 10
    assert build_seed_examples(docs_df, corpus_lines=0).count() == num_synthetic
