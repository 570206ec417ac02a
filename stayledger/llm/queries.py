"""Queries that run each corpus operator on a directory's ``documents`` table and return one row per document."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm import pii, secret_scan
from stayledger.llm.batches import as_text
from stayledger.llm.corpus import in_fold, read_corpus_table
from stayledger.llm.decontamination import compute_benchmark_overlap
from stayledger.llm.language_id import identify_languages, train_language_model
from stayledger.llm.mixing import assign_cyclic_weights, plan_mix
from stayledger.llm.quality import MIN_SCORE, quality_score, train_quality_model
from stayledger.llm.repeated_passages import remove_repeated_passages
from stayledger.llm.simhash import find_near_duplicate_groups
from stayledger.llm.token_counts import (
    apply_edit_array,
    build_token_index,
    load_vocabulary,
)

PASSAGE_WORDS = 50
SOURCE_WEIGHTS = (3, 1, 2)
# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)

BENCHMARK_CONTAMINATION_SQL = (
    files(__package__) / "benchmark_contamination.sql"
).read_text(encoding="utf-8")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 400 bytes or more and return each document's removal stats and remaining ``text``.

    ``n_bytes`` is the size before removal. ``kept_sha256`` hashes the exact remaining bytes, while ``text`` contains
    U+FFFD where removing part of a character leaves invalid UTF-8. ``n_repeated_words`` counts the input words in
    repeated passages of 50 words or more, including passages with too few bytes to be removed.
    """
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), word_window=PASSAGE_WORDS
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        as_text(F.col("kept")).alias("text"),
        _total_span_length("word_spans").alias("n_repeated_words"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches only."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagger = pii.train_pii_tagger(pii.build_seed_examples(docs))
    return _build_span_report(
        docs, pii.detect_pii_spans(F.col("text"), tagger), pii.PATTERN_KINDS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams shared with a benchmark item, and flag an overlap of 5% or more."""
    overlap = compute_benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, repeating no document more than twice."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after masking contact and card details, and the re-encoded characters."""
    vocabulary = load_vocabulary(spark, vocabulary_path)
    indexed = build_token_index(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )

    def to_mask_edit(span: Column) -> Column:
        mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return span.dropFields("kind").withField("replacement", mask)

    with_edits = indexed.withColumn(
        "edits", F.transform(pii.pattern_spans(F.col("text")), to_mask_edit)
    )
    return with_edits.withColumn(
        "masked", apply_edit_array(F.col("edits"), vocabulary)
    ).select(
        "doc_id",
        "n_tokens",
        F.size("edits").cast("long").alias("n_edits"),
        F.col("masked.n_tokens").alias("n_tokens_masked"),
        "masked.n_reencoded",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, holding out one of five label folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_HOLDOUT)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four document folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, identified by the smallest id in the group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches only."""
    docs = read_corpus_table(spark, data_dir, "documents")
    max_guesses = F.array_max("found.log10_guesses").alias("max_log10_guesses")
    return _build_span_report(
        docs,
        secret_scan.secret_spans(F.col("text")),
        secret_scan.PATTERN_KINDS,
        max_guesses,
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _build_span_report(
    docs: DataFrame, spans: Column, pattern_kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matched", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    doc_spans = docs.select("doc_id", spans.alias("found"))
    return doc_spans.withColumn(
        "matched", F.filter("found", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, pattern_kinds),
        F.sha2(format_spans("matched"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        *extra_cols,
    )
