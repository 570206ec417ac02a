"""Tests for the quality and language classifiers on held-out data. The low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.llm.additive_model import fit_additive_model
from stayledger.llm.language_id import identify_languages, train_language_model
from stayledger.llm.quality import (
    FEATURES,
    drop_low_quality,
    quality_score,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    count_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df

ALPHABETS_BY_LANGUAGE = {"aa": "aaeinorst", "bb": "aeiinorrst", "cc": "абвгдеж"}


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], pairs=num_pairs)
        for num_pairs in (0, 1)
    )

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracy(main_effects_model) < 0.6 and accuracy(pairwise_model) > 0.85


def test_additive_model_learns_non_monotonic_feature_effect():
    features = np.random.default_rng(0).uniform(size=(3000, 2))
    labels = (np.abs(features[:, 0] - 0.5) < 0.2).astype(float)
    model = fit_additive_model(features, labels)
    assert model.probabilities(
        np.array([[0.1, 0.5], [0.5, 0.5], [0.9, 0.5]])
    ) == pytest.approx([0, 1, 0], abs=0.05)


def test_extracts_features_from_short_text():
    features = dict(
        zip(FEATURES, extract_text_features(b"Go go go!\n\nGo go go!"), strict=True)
    )
    assert (
        features["upper_case"],
        features["symbols"],
        features["distinct_lines"],
    ) == (0.1, 0.1, 0.5)
    assert (
        features["distinct_words"],
        features["distinct_word_pairs"],
        features["doubled_words"],
    ) == (0.5, 0.6, 0)


def test_quality_model_drops_held_out_low_quality_documents(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 50,
    ]
    texts = [generate_text(i, 30 + i % 70) for i in range(400)]
    good_docs = [Document(2 * i, text, "good") for i, text in enumerate(texts)]
    junk_docs = [
        Document(2 * i + 1, corruptions[i % 3](text), "junk")
        for i, text in enumerate(texts)
    ]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(600)),
        (1, 1),
        (-1, 0),
        (-6, 1),
        (None, 1),
        (700, None),
    ]

    docs_df = create_corpus_df(
        spark, [*good_docs, *junk_docs, *make_edge_case_documents()]
    )
    model = train_quality_model(
        docs_df, create_df(spark, "doc_id long, quality int", labels), max_examples=400
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert count_rows(filtered_df.filter("doc_id >= 600"), "lang") == {("good",): 100}
    scores = dict(
        create_corpus_df(spark, make_edge_case_documents())
        .select("text", quality_score(F.col("text"), model))
        .collect()
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_max_examples_samples_labels_with_lowest_hashes(spark):
    docs_df = create_corpus_df(
        spark, [Document(i, generate_text(i, 5 + i % 40)) for i in range(2000)]
    )
    labels_df = create_df(
        spark, "doc_id long, quality int", [(i, i % 2) for i in range(2000)]
    )
    sampled_model = train_quality_model(
        docs_df, labels_df.union(labels_df), max_examples=50
    )
    expected_model = train_quality_model(
        docs_df, labels_df.orderBy(F.xxhash64("doc_id")).limit(50)
    )
    np.testing.assert_equal(tuple(sampled_model), tuple(expected_model))


def test_identifies_languages_of_held_out_texts(spark):
    def make_documents(start: int, end: int) -> list[Document]:
        languages = list(ALPHABETS_BY_LANGUAGE) * end
        return [
            Document(
                i,
                generate_text(i, 300, ALPHABETS_BY_LANGUAGE[languages[i]]),
                languages[i],
            )
            for i in range(start, end)
        ]

    model = train_language_model(
        create_corpus_df(
            spark,
            [
                *make_documents(0, 150),
                *make_edge_case_documents(),
                Document(0, None, "unseen"),
            ],
        )
    )
    assert model.languages == list(ALPHABETS_BY_LANGUAGE)

    non_alphabetic_docs = [
        Document(1, text, "und") for text in (None, "", "12 + 3 \U0001f3e0")
    ]
    held_out_docs = [
        *make_documents(150, 210),
        *non_alphabetic_docs,
        *[Document(None, "ЖАБА", "cc")] * 2,
    ]
    predictions_df = identify_languages(
        create_corpus_df(
            spark, (document._replace(lang="aa") for document in held_out_docs)
        ),
        model,
    )
    rows = predictions_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (document.doc_id, document.lang) for document in held_out_docs
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert len(
        identify_languages(
            create_corpus_df(spark, make_edge_case_documents()), model
        ).collect()
    ) == len(make_edge_case_documents())


def test_language_model_breaks_ties_by_name_and_enforces_max_languages(spark):
    docs_df = create_corpus_df(
        spark, [Document(1, "same", "y"), Document(2, "same", "x")]
    )
    assert count_rows(
        identify_languages(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    ) == {("x", 0.5): 2}
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(docs_df, max_languages=1)
