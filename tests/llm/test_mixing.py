"""Tests for source mixing: per-source target sizes and systematic sampling."""

from __future__ import annotations

from collections import Counter
from math import ceil, floor
from random import Random

import pytest

from stayledger.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    count_rows,
    make_edge_case_documents,
)
from tests.support import create_df

WEIGHTS = [
    ("a", 1.0),
    ("b", 0.5),
    ("b", 0.5),
    ("small", 9.0),
    ("middle", 1.0),
    ("empty", 5.0),
    (None, 0.0),
]


@pytest.fixture(scope="module")
def documents() -> list[Document]:
    sizes_by_source = {
        "a": list(range(1, 200)),
        "b": [50] * 402,
        "small": [100],
        "middle": [6000],
        "empty": [0],
        "other": [7],
    }
    texts = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    Random(1).shuffle(texts)
    return [
        *make_edge_case_documents(),
        *(
            Document(i // 2, text, None, source)
            for i, (source, text) in enumerate(texts)
        ),
    ]


@pytest.fixture(scope="module")
def weights(spark):
    return create_df(spark, "source string, weight double", WEIGHTS)


@pytest.fixture(scope="module")
def plan(spark, documents, weights) -> list:
    return plan_mix(create_corpus_df(spark, documents), weights, share=1).collect()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    expected = {"": 3, "B": 1, "a": 2, "\uffff": 3, "\U0001f3e0": 1, None: 2}
    docs_df = create_corpus_df(
        spark, [Document(1, None, None, source) for source in reversed(expected)] * 2
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(documents, plan):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (document.doc_id, len((document.text or "").split())) for document in documents
    )
    uncapped_target = (sum(row.size for row in plan) - 200 - 12_000) / 2
    targets = {
        "a": uncapped_target,
        "b": uncapped_target,
        "small": 200,
        "middle": 12_000,
        "empty": 0,
        "other": 0,
        None: 0,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)


def test_sampled_size_is_within_one_document_of_source_target(plan):
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        sampling_rate = rows[0].target / max(rows[0].source_size, 1)
        assert {row.copies for row in rows} == {
            floor(sampling_rate),
            ceil(sampling_rate),
        }
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )


def test_mix_matches_plan_regardless_of_partitioning(
    spark, documents, weights, plan, as_if_large
):
    docs_df = create_corpus_df(spark, reversed(documents)).withColumnRenamed(
        "tree", "copy_no"
    )
    mixed_df = mix_sources(docs_df, weights, share=1)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, row.source, "extra") for row in plan for _ in range(row.copies)
    )
    assert count_rows(mixed_df, "doc_id", "source", "copies") == expected


def test_counts_every_duplicate_row_across_slices(spark, weights, as_if_large):
    docs_df = create_corpus_df(
        spark, [Document(None, "the same row", None, "a")] * 3000
    )
    assert count_rows(plan_mix(docs_df, weights), "copies") == {(1,): 1500, (2,): 1500}
    assert count_rows(mix_sources(docs_df, weights), "copy_no") == Counter(
        zip(range(1, 4501))
    )
