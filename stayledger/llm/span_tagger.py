"""Span tagging with a conditional random field (CRF) over word-shape features. Each line is one sequence."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from stayledger.llm import crf

# Matches a word including its internal punctuation, a newline, or any other non-whitespace character.
_TOKEN = re.compile(r"\w++(?:(?:::|[-.@+/:'])\w++)*+|\n|\S")
_MAX_FEATURE_LENGTH = 32
_TOKEN_CACHE_SIZE = 300_000


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class TaggerModel(NamedTuple):
    """A trained tagger. ``cues`` maps lowercase cue words to classes. Feature id 0 is reserved for unseen features."""

    kinds: Sequence[str]
    cues: Mapping[str, str]
    feature_numbers: Mapping[str, int]
    weights: crf.Weights


def extract_token_features(token: str, cues: Mapping[str, str]) -> tuple[str, ...]:
    """Return the token's word shape (``Xxx-dddd``), short shape (``Xx-d``), punctuation (``-``) and cue class."""
    if token.isalpha() and token.islower():
        shape = "xx"[: len(token)]
        short_shape = "x"
        punctuation = ""
    else:
        char_classes = "".join(
            "d" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
            for c in token
        )
        shape = re.sub(r"(?<=xx)x+|(?<=XX)X+", "", char_classes)
        short_shape = re.sub(r"(.)\1++", r"\1", char_classes)
        punctuation = re.sub(r"[dXx]+", "", char_classes)
    features = (
        f"shape {shape}",
        f"outline {short_shape}",
        f"signs {punctuation}",
        f"cue {cues.get(token.lower(), '')}",
    )
    return tuple([feature[:_MAX_FEATURE_LENGTH] for feature in features])


class _TokenFormCache(dict):
    """Lazily maps each token to the id of its form (its feature tuple). A newline has form id 0."""

    def __init__(self, cues: Mapping[str, str]):
        super().__init__({"\n": 0})
        self.cues = cues
        self.numbers = {extract_token_features("\n", cues): 0}

    def __missing__(self, token: str) -> int:
        self[token] = form_id = self.numbers.setdefault(
            extract_token_features(token, self.cues), len(self.numbers)
        )
        return form_id

    def of_texts(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the form ids of each text's tokens, with a trailing newline appended."""
        return [
            np.fromiter(map(self.__getitem__, _TOKEN.findall(f"{text}\n")), np.intp)
            for text in texts
        ]

    def lines(
        self, form_ids: np.ndarray, feature_ids: Mapping[str, int]
    ) -> crf.Sequences:
        lengths = np.diff(np.flatnonzero(form_ids == 0), prepend=-1) - 1
        features = np.array(
            [[feature_ids.get(feature, 0) for feature in form] for form in self.numbers]
        )
        return crf.Sequences(form_ids[form_ids != 0], lengths, features)


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    cues: Mapping[str, str],
) -> TaggerModel:
    """Train a model on fully annotated texts. Each token is labelled by the first listed span that it overlaps."""
    form_cache = _TokenFormCache(cues)
    form_ids = np.concatenate(
        form_cache.of_texts(["", *(text for text, _ in examples)])
    )
    features = sorted({feature for form in form_cache.numbers for feature in form})
    feature_ids = {
        feature: feature_id for feature_id, feature in enumerate(features, start=1)
    }
    labels = np.array(
        [
            label
            for text, spans in examples
            for label in _label_tokens(text, spans, kinds)
        ],
        np.intp,
    )
    weights = crf.fit_weights(
        form_cache.lines(form_ids, feature_ids), labels, len(kinds)
    )
    return TaggerModel(kinds, cues, feature_ids, weights)


class Tagger:
    """Applies a model to successive batches of texts, using a bounded token cache."""

    def __init__(self, model: TaggerModel):
        self._model = model
        self._known = _TokenFormCache(model.cues)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        if len(self._known) > _TOKEN_CACHE_SIZE:
            self._known = _TokenFormCache(self._model.cues)
        form_ids_per_text = self._known.of_texts(texts)
        form_ids = np.concatenate(form_ids_per_text)
        labels = np.zeros_like(form_ids)
        labels[form_ids != 0] = crf.viterbi(
            self._known.lines(form_ids, self._model.feature_numbers),
            self._model.weights,
        )
        labels_per_text = np.split(
            labels,
            np.cumsum([len(ids) for ids in form_ids_per_text[:-1]], dtype=np.intp),
        )
        return [
            self._read_spans(text, text_labels) if text_labels.any() else []
            for text, text_labels in zip(texts, labels_per_text, strict=True)
        ]

    def _read_spans(self, text: str, labels: np.ndarray) -> list[Span]:
        spans = []
        for token, label in zip(
            _TOKEN.finditer(text), labels[:-1].tolist(), strict=True
        ):
            if label % 2:
                spans.append(Span(self._model.kinds[label // 2], *token.span()))
            elif label:
                spans[-1] = spans[-1]._replace(end=token.end())
        return spans


def _label_tokens(text: str, spans: Sequence[Span], kinds: Sequence[str]) -> list[int]:
    labels, prev_span = [], None
    for token in _TOKEN.finditer(text):
        if token[0] == "\n":
            prev_span = None
            continue
        token_span = next(
            (
                span
                for span in spans
                if span.start < token.end() and token.start() < span.end
            ),
            None,
        )
        labels.append(
            2 * kinds.index(token_span.kind) + 1 + (token_span is prev_span)
            if token_span
            else 0
        )
        prev_span = token_span
    return labels
