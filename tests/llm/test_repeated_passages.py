"""Tests for suffix arrays and repeated-passage removal against brute-force references."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from stayledger.llm.repeated_passages import remove_repeated_passages
from stayledger.llm.suffix_array import repeated_windows, build_suffix_array
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)


def reference_remove_passages(documents: list[Document], window: int) -> Counter:
    texts = [(document.text or "").encode() for document in documents]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    rows = Counter()
    for document, text in zip(documents, texts, strict=True):
        is_removed = bytearray(len(text))
        for i in range(len(text)):
            if window_counts[text[i : i + window]] > 1:
                is_removed[i : i + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", is_removed))
        rows[
            document.doc_id,
            len(text),
            spans,
            bytes(text[i] for i in range(len(text)) if not is_removed[i]),
        ] += 1
    return rows


def run_passage_removal(spark, documents: list[Document], **kwargs) -> Counter:
    rows = remove_repeated_passages(
        create_corpus_df(spark, documents), **kwargs
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def reference_word_spans(documents: list[Document], window: int) -> Counter:
    tokenized_texts = [
        tuple(re.findall(r"\S+", document.text or "", re.ASCII))
        for document in documents
    ]
    window_counts = Counter(
        words[i : i + window]
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    rows = Counter()
    for document, words in zip(documents, tokenized_texts, strict=True):
        is_repeated = bytearray(len(words))
        for i in range(len(words)):
            if window_counts[words[i : i + window]] > 1:
                is_repeated[i : i + window] = b"x" * window
        rows[
            document.doc_id,
            tuple(match.span() for match in re.finditer(b"x+", is_repeated)),
        ] += 1
    return rows


def word_spans(spark, documents: list[Document], **kwargs) -> Counter:
    rows = remove_repeated_passages(
        create_corpus_df(spark, documents), **kwargs
    ).collect()
    return Counter((row.doc_id, tuple(map(tuple, row.word_spans))) for row in rows)


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_suffix_array_matches_naive_sort(alphabet):
    rng = Random(alphabet)
    for length in [*range(60), 2000] * 3:
        symbols = rng.choices(range(alphabet), k=length)
        assert build_suffix_array(symbols) == sorted(
            range(length), key=lambda start: symbols[start:]
        )


def test_sparse_suffix_array_finds_all_repeated_windows():
    rng = Random(1)
    for _ in range(300):
        window, source_bytes, chunks = (
            rng.choice([16, 21, 40]),
            bytes(rng.choices(b"ab\0", k=150)),
            [],
        )
        for _ in range(rng.randint(1, 5)):
            chunk = b""
            while len(chunk) < window + rng.randrange(60):
                start = rng.randrange(100)
                chunk += rng.choice(
                    [
                        source_bytes[start : start + rng.randrange(50)],
                        source_bytes[start : start + 3] * 9,
                    ]
                )
            chunks.append(chunk)
        window_counts = Counter(
            chunk[i : i + window]
            for chunk in chunks
            for i in range(len(chunk) - window + 1)
        )
        expected = [
            window_counts[chunk[i : i + window]] > 1
            for chunk in chunks
            for i in range(len(chunk))
        ]
        assert repeated_windows(chunks, window).tolist() == expected


def test_removal_handles_duplicates_overlaps_and_edge_cases(spark):
    passage = generate_text(1, 200)[:400]
    too_short = generate_text(2, 200)[:399]
    long_text = make_edge_case_documents()[3].text
    texts = [
        f"<{passage}>{too_short}<",
        f"[{passage}]{too_short}[",
        "a" * 400,
        "b" * 401,
        "ab, " * 20_000,
        f"{generate_text(3, 100)}1{generate_text(3, 100)}2",
        f"é{generate_text(7, 100)}é",
        f"©{generate_text(7, 100)}è",
        f"#{long_text[32_500:33_100]}#",
        generate_text(5, 200)[:600],
        generate_text(5, 200)[:300],
        generate_text(5, 200)[300:600],
    ]
    documents = [
        *make_edge_case_documents(),
        *(Document(i, text) for i, text in enumerate(texts)),
    ]
    result = run_passage_removal(spark, documents)
    assert result == reference_remove_passages(documents, 400)
    assert (0, 802, ((1, 401),), f"<>{too_short}<".encode()) in result


def test_finds_repeated_passages_across_blocks_of_skewed_anchor(spark, as_if_large):
    rng = Random(2)

    def random_padding() -> str:
        return "".join(rng.choices("01", k=12))

    documents = [
        Document(
            i,
            random_padding()
            + generate_text(6, 20)[: 42 + i % 2 * 20]
            + random_padding(),
        )
        for i in range(60)
    ]
    assert run_passage_removal(
        spark, documents, window=48, block_size=8
    ) == reference_remove_passages(documents, 48)


def test_finds_repeated_words_regardless_of_ascii_whitespace(spark):
    words = generate_text(1, 55).split()
    long_text_words = make_edge_case_documents(40_000)[3].text.split()
    texts = [
        " ".join(words),
        " é " + "\r\n\t ".join(words) + " è\n",
        "\N{NO-BREAK SPACE}".join(words),
        " ".join(words[:30]),
        " ".join(words[30:]),
        "a " * 50,
        "b " * 51,
        "ab, cd " * 20_000,
        " ".join(long_text_words[32_740:32_800]),
    ]
    documents = [
        *make_edge_case_documents(40_000),
        *(Document(i, text) for i, text in enumerate(texts)),
    ]
    result = word_spans(spark, documents, word_window=50)
    assert result == reference_word_spans(documents, 50)
    assert (1, ((1, 56),)) in result


def test_finds_repeated_words_across_blocks_of_skewed_anchor(spark, as_if_large):
    rng = Random(3)

    def random_padding() -> str:
        return " ".join(rng.choices("01", k=8))

    documents = [
        Document(
            i,
            f"{random_padding()} {generate_text(6, 14 + i % 2 * 6)} {random_padding()}",
        )
        for i in range(60)
    ]
    assert word_spans(
        spark, documents, word_window=18, block_size=8
    ) == reference_word_spans(documents, 18)


def test_empty_corpus_returns_empty_result(spark):
    assert not run_passage_removal(spark, [])
