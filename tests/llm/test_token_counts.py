"""Tests for incremental token counts against re-encoding the full edited text."""

from __future__ import annotations

import os
from collections import Counter
from random import Random

import pytest
import tiktoken

from stayledger.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    SegmentTree,
    apply_edits,
    build_token_index,
    load_vocabulary,
)
from stayledger.workspace import materialize
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    count_rows,
    make_edge_case_documents,
)
from tests.support import create_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="Set TOKENIZER_DIR to the vocabulary folder.",
)

EDITS_SCHEMA = "doc_id long, start int, end int, replacement string"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="module")
def count(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=vocabulary.value,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_chars", [1, 5, 40])
def test_segment_tree_root_matches_full_text_counts_after_each_edit(count, leaf_chars):
    rng = Random(leaf_chars)
    text = ""
    tree = SegmentTree.over([], [])
    fragments = [
        "the",
        "re",
        "'",
        "ll",
        " ",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\xa0",
        "12",
        ".",
        ",",
        "_",
        "字",
        "。",
        "\U0001f3e0",
    ]
    for _ in range(1500):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.choice([0, 1, 3, 60]))
        replacement = "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 30])))
        tree.replace((start, end, replacement), count, leaf_chars)
        text = text[:start] + replacement + text[end:]
        assert ("".join(tree.leaves), tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            count(text),
        )


def test_counts_edge_case_rows_across_successive_edit_batches(spark, vocabulary, count):
    documents = [
        *make_edge_case_documents(),
        Document(1, "0123456789"),
        Document(2, "<|endoftext|>"),
    ]
    indexed_df = materialize(
        build_token_index(create_corpus_df(spark, documents), vocabulary)
    )
    assert count_rows(indexed_df, "doc_id", "n_tokens") == Counter(
        (doc.doc_id, count(doc.text)) for doc in documents
    )

    edits = [
        (-1, 0, 0, "new"),
        (-4, 50_000, 50_003, " x "),
        (None, 0, 5, ""),
        (99, 0, 0, "nobody"),
    ]
    edits += [
        (1, -5, 1, "<"),
        (1, 2, 6, "a"),
        (1, 4, 7, None),
        (1, 9, 99, ">"),
        (1, 9, 99, ">"),
        (1, None, 3, "?"),
    ]
    edited_df = materialize(
        apply_edits(indexed_df, create_df(spark, EDITS_SCHEMA, edits), vocabulary)
    )
    rows_by_id = {row.doc_id: row for row in edited_df.collect()}
    assert (rows_by_id[-1].text, rows_by_id[1].text, rows_by_id[2].n_reencoded) == (
        "new",
        "<1a78>",
        0,
    )
    assert 0 < rows_by_id[-4].n_reencoded < 600

    final_rows = apply_edits(
        edited_df, create_df(spark, EDITS_SCHEMA, [(-4, 10, 90_000, "'s")]), vocabulary
    ).collect()
    assert len(final_rows) == len(documents)
    assert all(
        row.n_tokens == count(row.text) for row in (*rows_by_id.values(), *final_rows)
    )


def test_counts_tokens_in_very_long_whitespace_run(spark, vocabulary):
    indexed_df = build_token_index(
        create_corpus_df(spark, [Document(1, " " * 1_100_000 + "b")]), vocabulary
    )
    assert indexed_df.select("n_tokens").first()[0] == 1_100_000
