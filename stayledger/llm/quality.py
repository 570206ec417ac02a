"""Document quality classification using an additive model over document-level text statistics."""

from __future__ import annotations

import operator
import string
from collections import Counter
from itertools import pairwise
from math import log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.additive_model import AdditiveModel, fit_additive_model
from stayledger.llm.batches import as_bytes, map_texts

MIN_SCORE = 0.3

# Extra ids to presample so that sampling variance does not leave a very small sample short of its target size.
_SAMPLE_ID_MARGIN = 100
_PROSE_PUNCTUATION = ".,;:'\"()-"
# Each class's fraction of a text's bytes is a feature. Unclassified bytes are control characters.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": _PROSE_PUNCTUATION.encode(),
    "symbols": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION.encode()),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

FEATURES = (
    *_BYTE_CLASSES,
    "control_characters",
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "log_words_per_line",
    "distinct_lines",
    "sentence_lines",
)


def extract_text_features(data: bytes) -> list[float]:
    """Compute :data:`FEATURES` for UTF-8 text. Most are fractions of bytes, words or lines. Empty input gives zeros."""
    words = data.split()
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = Counter(words)
    class_counts = np.bincount(
        np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8),
        minlength=len(_BYTE_CLASSES) + 1,
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *(class_counts / max(len(data), 1)).tolist(),
        log1p(len(words)),
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(pairwise(words))) / max(n_words - 1, 1),
        log1p(len(words) / n_lines),
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
    ]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` of 0 or 1) from the texts of ``docs``.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the data broadcast and collected.
    Null ids and labels are ignored, rows are deduplicated by ``doc_id``, and conflicting labels resolve to 0.
    """
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    deduped_labels_df = (
        _presample_labels(valid_labels_df, max_examples)
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
    )
    sampled_labels_df = deduped_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    features = map_texts(
        as_bytes(F.col("text")), "array<double>", lambda: _extract_feature_rows
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("features", features)
    )
    examples = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the predicted probability that ``text`` is high quality. Null is scored as an empty text."""

    def score_batch(texts: list[bytes]) -> np.ndarray:
        return model.probabilities(np.array(_extract_feature_rows(texts)))

    return map_texts(as_bytes(text), "double", lambda: score_batch)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, preserving all columns and duplicates."""
    return docs.filter(quality_score(F.col("text"), model) >= min_score)


def _presample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Keep the labels of about twice ``sample_size`` ids with the lowest hashes, so the final sample fits one task."""
    n_ids = labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    fraction = (2 * sample_size + _SAMPLE_ID_MARGIN) / max(n_ids, 1)
    return labels.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)


def _extract_feature_rows(texts: list[bytes]) -> list[list[float]]:
    return [extract_text_features(data) for data in texts]
