"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import as_text, map_texts, iter_text_chunks

UNDETERMINED = "und"

_SPACE = ord(" ")
_BMP_SIZE = 1 << 16
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """``log_probabilities`` has one row per language and one column per bucket, plus a final zero padding column."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bucket_bits: int


def train_language_model(
    docs: DataFrame,
    max_order: int = 4,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on n-grams of 1 to ``max_order`` characters from all rows with a non-null ``text`` and ``lang``.

    Duplicate rows are all counted. Counts are pre-aggregated per task, and the model stores one value per language and
    bucket regardless of corpus size. To bound the model size, more than ``max_languages`` labels raise ``ValueError``.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    doc_counts = dict(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    languages = sorted(doc_counts)

    count_partition = partial(
        _count_ngrams, languages=languages, max_order=max_order, bucket_bits=bucket_bits
    )
    texts_df = labelled_df.select("lang", as_text(F.col("text")).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "language long, bucket long, grams long"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )

    counts = np.full((len(languages), 1 << bucket_bits), smoothing)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] += totals[
        "grams"
    ].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages,
        log_priors,
        np.pad(log_probabilities, ((0, 0), (0, 1))),
        max_order,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (posterior probability) for each row, using only ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. Null ids and duplicate rows are preserved.
    """
    text = as_text(F.col("text"))
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
        best_match = map_texts(
            text,
            "lang_pred string, score double",
            lambda: _build_classifier(LanguageModel(*broadcast_model.value)),
        )
        prediction = F.when(text.rlike(r"\p{L}"), best_match).otherwise(prediction)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _build_classifier(
    model: LanguageModel,
) -> Callable[[list[str]], list[tuple[str, float]]]:
    folding_table = _build_case_folding_table()

    def classify(texts: list[str]) -> list[tuple[str, float]]:
        # `offsets` and `buckets` are the row pointers and column indices of a sparse (CSR) matrix of n-gram counts.
        code_points, offsets = _to_folded_code_points(texts, folding_table)
        scores = np.tile(model.log_priors[:, None], len(texts))
        for buckets in _hash_ngrams_to_buckets(
            code_points, offsets, model.max_order, model.bucket_bits
        ):
            for language_scores, log_probabilities in zip(
                scores, model.log_probabilities, strict=True
            ):
                language_scores += np.add.reduceat(
                    log_probabilities.take(buckets), offsets
                )
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [
            (model.languages[index], posterior)
            for index, posterior in zip(scores.argmax(axis=0), posteriors, strict=True)
        ]

    return classify


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    languages: list[str],
    max_order: int,
    bucket_bits: int,
) -> Iterator[pa.RecordBatch]:
    folding_table = _build_case_folding_table()
    n_columns = (1 << bucket_bits) + 1
    counts = defaultdict(lambda: np.zeros(n_columns, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets in _hash_ngrams_to_buckets(
                    *_to_folded_code_points(texts, folding_table),
                    max_order,
                    bucket_bits,
                ):
                    counts[language] += np.bincount(buckets, minlength=n_columns)
    for language, ngram_counts in counts.items():
        nonzero_buckets = np.flatnonzero(ngram_counts[:-1])
        language_ids = np.full(len(nonzero_buckets), languages.index(language))
        yield pa.record_batch(
            {
                "language": language_ids,
                "bucket": nonzero_buckets,
                "grams": ngram_counts[nonzero_buckets],
            }
        )


def _build_case_folding_table() -> np.ndarray:
    """Map letters and marks to lower case and all else to a space, as digits and symbols carry no language signal."""
    characters = map(chr, range(_BMP_SIZE))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def _to_folded_code_points(
    texts: list[str], folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points of all texts, with one space around each word, and each text's offset."""
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
    folded = np.where(
        code_points < _BMP_SIZE,
        folding_table.take(code_points, mode="clip"),
        code_points,
    )
    offsets = np.cumsum([0, *(len(text) + 2 for text in texts[:-1])])
    keep_mask = (folded != _SPACE) | (np.roll(folded, 1) != _SPACE)
    keep_mask[offsets] = True
    keep_indices = np.flatnonzero(keep_mask)
    return folded[keep_indices], np.searchsorted(keep_indices, offsets)


def _hash_ngrams_to_buckets(
    code_points: np.ndarray, offsets: np.ndarray, max_order: int, bucket_bits: int
) -> Iterator[np.ndarray]:
    """For each order, yield every position's n-gram bucket. N-grams crossing a text boundary get the padding bucket."""
    hashes = np.zeros_like(code_points)
    end_offsets = np.append(offsets[1:], len(code_points))
    for shift in range(max_order):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(code_points, -shift)) * _GOLDEN_RATIO
        buckets = (hashes >> 32 - bucket_bits).astype(np.intp)
        for distance_to_end in range(1, shift + 1):
            buckets[np.maximum(end_offsets - distance_to_end, offsets)] = (
                1 << bucket_bits
            )
        yield buckets
