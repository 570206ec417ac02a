"""End-to-end tests for the reports and the corpus pipeline. Injected addresses and credentials are synthetic."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stayledger.llm import queries
from tests.llm.corpora import (
    Document,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column], strict=True))


def test_contamination_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in "documents", "benchmark":
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.execute(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, sample_dir)
    ) == sorted(expected)
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.parametrize(
    ("query", "predicted", "table", "truth", "folds", "fold"),
    [
        (queries.quality_scores, "predicted", "labels", "quality", 5, 0),
        (queries.languages, "lang_pred", "documents", "lang", 4, 2),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, query, predicted, table, truth, folds, fold
):
    rows = query(spark, sample_dir).collect()
    labels_by_id = read_column_by_id(sample_dir, table, truth)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row[predicted] == labels_by_id[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_passage_report_contains_remaining_text(spark, tmp_path):
    passage = generate_text(1, 200)[:400]
    too_short = generate_text(2, 200)[:399]
    accented = generate_text(3, 200)[:400]
    # The last two texts also share the first byte of their final character, so the removed span ends mid-character.
    cases = [
        (f"<{passage}>", 1, b"<>", "<>"),
        (f"[{passage}|{passage}]", 2, b"[|]", "[|]"),
        (passage, 1, b"", ""),
        (f"<{too_short}>", 0, f"<{too_short}>".encode(), f"<{too_short}>"),
        (f"ç{too_short}ç", 0, f"ç{too_short}ç".encode(), f"ç{too_short}ç"),
        (None, 0, b"", ""),
        (f"1{accented}é", 1, b"1\xa9", "1\ufffd"),
        (f"2{accented}è", 1, b"2\xa8", "2\ufffd"),
    ]
    data_dir = write_corpus(
        tmp_path, [Document(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    # The delimiters around a passage change its first and last word, so those two do not count as repeated.
    n_passage_words, n_short_words, n_accented_words = (
        text.count(" ") - 1 for text in (passage, too_short, accented)
    )
    n_words = [
        n_passage_words,
        2 * n_passage_words,
        n_passage_words,
        n_short_words,
        n_short_words,
        0,
        n_accented_words,
        n_accented_words,
    ]
    expected = []
    for doc_id, (text, n_spans, remaining_bytes, remaining_text) in enumerate(cases):
        n_bytes = len((text or "").encode())
        digest = sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining_bytes),
                n_spans,
                digest,
                remaining_text,
                n_words[doc_id],
            )
        )

    report_df = queries.repeated_passages(spark, data_dir)
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
        "n_repeated_words",
    ]
    assert collect_sorted_rows(report_df) == expected


def test_repeated_words_below_byte_threshold_are_reported_but_not_removed(
    spark, tmp_path
):
    passages = [generate_text(length, length) for length in (49, 50, 51, 60)]
    texts = [
        f"{delimiter} {passage} {delimiter}"
        for passage in passages
        for delimiter in "12"
    ] + [generate_text(1, 500)]
    report_df = queries.repeated_passages(
        spark, write_corpus(tmp_path, map(Document, range(9), texts))
    )
    n_words = [0, 0, 50, 50, 51, 51, 60, 60, 0]
    assert collect_sorted_rows(
        report_df, "doc_id", "n_removed", "text", "n_repeated_words"
    ) == [(doc_id, 0, text, n_words[doc_id]) for doc_id, text in enumerate(texts)]


def test_span_report_counts_and_hashes_only_pattern_matches(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [Document(1, f"pwd=k7#Vq!x2Lm token={'0a' * 12}"), Document(2, None)]
    )
    pattern_spans = "assign:15:45,hex:21:45"
    assert collect_sorted_rows(
        queries.secrets(spark, data_dir).drop("max_log10_guesses")
    ) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"credential:4:14,{pattern_spans}",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="Set TOKENIZER_DIR to the vocabulary folder.",
)
def test_counts_tokens_before_and_after_masking(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [Document(1, "see 192.0.2.1"), Document(2, "see <IP>"), Document(3, None)],
    )
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == [
        (1, 8, 1, 4, 8),
        (2, 4, 0, 4, 0),
        (3, 0, 0, 0, 0),
    ]
    assert queries.token_counts(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.languages, queries.secrets, corpus_pipeline.run]
)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = [
        Document(i, generate_text(i, 20 + 9 * i), "en", f"source {i % 2}")
        for i in range(60)
    ]
    junk_docs = [
        Document(100 + i, generate_text(100 + i, 20 + 9 * i).replace(" ", "### "))
        for i in range(60)
    ]
    benchmark_item = generate_text(200, 30)
    injected_docs = [
        Document(200, f"{generate_text(201, 100)} {benchmark_item}", "en", "source 0"),
        Document(201, clean_docs[7].text, "en", "source 0"),
        Document(
            202,
            f"{generate_text(202, 80)} to ana@example.org {generate_text(203, 80)}",
            "en",
            "source 0",
        ),
    ]
    labels = [
        (document.doc_id, int(document in clean_docs), 0)
        for document in (*clean_docs, *junk_docs)
    ]
    data_dir = write_corpus(
        tmp_path,
        [*clean_docs, *junk_docs, *injected_docs, *make_edge_case_documents()],
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
    ]
    masked_text = injected_docs[2].text.replace("ana@example.org", "<EMAIL>")
    # The first source has the highest weight, so it is upsampled to two copies of each document.
    expected = [(202, masked_text), *(document[:2] for document in clean_docs[::2])]
    assert collect_sorted_rows(
        mixed_df.filter("source = 'source 0'"), "doc_id", "text", "n_chars", "copy_no"
    ) == sorted(
        (doc_id, text, len(text), copy_no)
        for doc_id, text in expected
        for copy_no in (1, 2)
    )
    assert mixed_df.filter("doc_id BETWEEN 100 AND 199").isEmpty()
