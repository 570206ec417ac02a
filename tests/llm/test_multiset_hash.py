"""Tests for multiset fingerprints, computed as sums of per-paragraph hash vectors."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha384
from random import Random

import pytest

from stayledger.llm.multiset_hash import (
    fingerprint,
    fingerprint_documents,
    from_hex,
    estimate_similarity,
    to_hex,
    delete_paragraphs,
    insert_paragraphs,
    replace_text_range,
)
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    count_rows,
    make_edge_case_documents,
)
from tests.support import evaluate, get_physical_plan


def reference_fingerprint(text: str | None) -> str:
    checksums, sign_sums = [0] * 8, [0] * 128
    for paragraph in re.findall(r"[^\r\n]+", text or ""):
        hash_words = [
            int(digits, 16)
            for digits in re.findall(".{8}", sha384(paragraph.encode()).hexdigest())
        ]
        checksums = [total + hash_words[lane] for lane, total in enumerate(checksums)]
        sign_sums = [
            total + (1 if hash_words[8 + lane // 32] >> lane % 32 & 1 else -1)
            for lane, total in enumerate(sign_sums)
        ]
    return "".join(
        [
            *(f"{total % 2**32:08x}" for total in checksums),
            *(f"{total % 2**16:04x}" for total in sign_sums),
        ]
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\r\n\r\nb\na\n", "a\nb", "a\na\nb"]
    assert len({reference_fingerprint(text) for text in texts}) == 3
    documents = [
        *make_edge_case_documents(),
        *(Document(i, text) for i, text in enumerate(texts)),
    ]
    result_df = fingerprint_documents(create_corpus_df(spark, documents))
    assert "Python" not in get_physical_plan(result_df)
    assert count_rows(result_df, "*") == Counter(
        (doc.doc_id, reference_fingerprint(doc.text)) for doc in documents
    )
    assert fingerprint_documents(create_corpus_df(spark, [])).isEmpty()


def test_stored_fingerprint_supports_insertions_and_deletions(spark):
    def update_fingerprint(stored, inserted, deleted):
        return to_hex(
            delete_paragraphs(insert_paragraphs(from_hex(stored), inserted), deleted)
        )

    rows = [
        (reference_fingerprint("a\nb"), "c\nc", "a"),
        (reference_fingerprint("a"), None, "a"),
    ]
    results = evaluate(
        spark, update_fingerprint, "stored string, added string, gone string", rows
    )
    assert results == [reference_fingerprint("c\nb\nc"), reference_fingerprint("")]


def test_incremental_update_matches_fingerprint_of_edited_text(spark):
    rng, edits = Random(1), []
    for _ in range(200):
        text, replacement = (
            "".join(rng.choices("ab\U0001f3e0\n\n\r", k=rng.randrange(12)))
            for _ in range(2)
        )
        edits.append(
            (text, *sorted(rng.randint(0, len(text)) for _ in range(2)), replacement)
        )

    def update_fingerprint(text, *edit):
        return to_hex(replace_text_range(fingerprint(text), text, *edit))

    results = evaluate(
        spark,
        update_fingerprint,
        "text string, start int, stop int, replacement string",
        edits,
    )
    assert results == [
        reference_fingerprint(text[:start] + new_text + text[end:])
        for text, start, end, new_text in edits
    ]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_lines(start: int, end: int) -> str:
        return "\n".join(map(str, range(start, end)))

    pairs = [
        (None, ""),
        ("a", ""),
        ("a\nb", "b\na"),
        *(
            (make_lines(0, 900), make_lines(offset, offset + 900))
            for offset in (100, 450, 900)
        ),
    ]
    results = evaluate(
        spark,
        lambda *texts: estimate_similarity(*map(fingerprint, texts)),
        "one string, other string",
        pairs,
    )
    assert results[:3] == [1, 0, 1]
    assert results[3:] == pytest.approx([0.8, 1 / 3, 0], abs=0.15)
