"""Tests for benchmark overlap against a brute-force reference. The benchmark items are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from stayledger.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    count_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(document: Document, items: list[tuple]) -> tuple:
    words = tokenize(document.text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, text in items:
        item_words = tokenize(text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        document.doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_item_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("plan", ["broadcast", "shuffled"])
def test_overlap_matches_brute_force(spark, request, plan):
    if plan == "shuffled":
        request.getfixturevalue("as_if_large")
    rng = Random(3)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(i, random_text(rng.randint(9, 20))) for i in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "É"),
        (22, "x y"),
        (23, None),
        (24, "..."),
        (None, "p q r"),
    ]
    texts = [
        *(random_text(rng.randrange(60)) for _ in range(60)),
        "É é",
        "é",
        "y X-Y x",
        "y x",
        "p q r p q",
    ]
    documents = [
        *make_edge_case_documents(),
        *(Document(i, text) for i, text in enumerate(texts)),
    ]

    rows = compute_benchmark_overlap(
        create_corpus_df(spark, documents), create_df(spark, ITEMS_SCHEMA, items)
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )
    assert actual == Counter(
        reference_overlap(document, items) for document in documents
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    docs_df = create_corpus_df(
        spark,
        [
            Document(1, f"{item} {generate_text(2, 247)}"),
            Document(1, f"{item} {generate_text(2, 248)}", "kept"),
        ]
        * 2,
    )
    clean_df = drop_contaminated(docs_df, create_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert count_rows(clean_df, "lang", "row") == {("kept", "extra"): 2}
