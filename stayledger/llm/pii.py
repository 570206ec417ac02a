"""Detect and mask personally identifiable information (PII).

Regex patterns with validation detect email addresses, IPv4 addresses, card numbers and international phone numbers. A
conditional random field (CRF) tagger covers what the patterns cannot: names, street addresses, id numbers, local phone
numbers and obfuscated email addresses. Pattern matches always take precedence over tagger spans.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.llm.batches import as_text, map_texts
from stayledger.llm.pii_examples import CUE_WORDS, generate_example_sentences
from stayledger.llm.span_tagger import Span, Tagger, TaggerModel, train_tagger
from stayledger.sources.tables import create_small_dataframe

# Group 1 captures the value. Consuming a whole character run even when it is not a value keeps the scan linear.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "name", "address", "id")

_SPAN_FIELDS = "kind: string, start: int, end: int"
EXAMPLES_SCHEMA = f"text string, spans array<struct<{_SPAN_FIELDS}>>"


def build_seed_examples(
    docs: DataFrame, corpus_lines: int = 400, max_line_chars: int = 400
) -> DataFrame:
    """Bootstrap a training set from synthetic sentences and lines of ``docs`` weakly labelled by the patterns.

    The lines expose the tagger to ordinary text from this corpus. At most ``corpus_lines`` distinct lines of up to
    ``max_line_chars`` characters are sampled by hashing into that many buckets and taking the lowest hash in each.
    """
    lines_df = docs.select(
        F.explode(F.split(as_text(F.col("text")), "\n")).alias("line")
    )
    candidates_df = lines_df.filter(
        F.length("line").between(1, max_line_chars)
    ).withColumn("draw", F.xxhash64("line"))
    # A sort with a limit would collect `corpus_lines` lines from every partition of the corpus onto a single node.
    buckets = candidates_df.groupBy(F.pmod("draw", F.lit(max(corpus_lines, 1))))
    sampled_lines = sorted(
        row.line
        for row in buckets.agg(F.min_by("line", "draw").alias("line")).collect()
    )[:corpus_lines]
    # The tagger cannot tell from a token's shape whether a number is valid, so these labels skip validation.
    examples = [
        *generate_example_sentences(),
        *((line, list(_find_pattern_matches(line))) for line in sampled_lines),
    ]
    records = ({"text": text, "spans": spans} for text, spans in examples)
    return create_small_dataframe(
        docs.sparkSession, records, StructType.fromDDL(EXAMPLES_SCHEMA)
    )


def train_pii_tagger(examples: DataFrame, max_examples: int = 5000) -> TaggerModel:
    """Train the tagger on up to ``max_examples`` short texts, sampled by hash, and their ``spans`` of :data:`KINDS`.

    Rows with a null ``text`` or ``spans`` are dropped. A tagger trained on no examples detects nothing.
    """
    sampled_rows = (
        examples.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"), "text", "spans")
        .take(max_examples)
    )
    training_data = [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sampled_rows
    ]
    return train_tagger(
        training_data,
        KINDS,
        {word: cue for cue, words in CUE_WORDS.items() for word in words.split()},
    )


def pattern_spans(text: Column) -> Column:
    """Return an array of ``(kind, start, end)`` pattern matches, sorted by kind and start. Null text has no spans."""
    return map_texts(
        as_text(text), f"array<struct<{_SPAN_FIELDS}>>", lambda: _find_valid_matches
    )


def detect_pii_spans(text: Column, model: TaggerModel) -> Column:
    """Return an array of ``(kind, start, end, by_pattern)`` spans, sorted by kind and then start.

    Offsets are in code points, end exclusive. Null and empty texts have no spans. Pattern matches of different kinds
    may overlap; tagger spans never overlap another span.
    """
    return_type = f"array<struct<{_SPAN_FIELDS}, by_pattern: boolean>>"
    return map_texts(as_text(text), return_type, lambda: _build_span_detector(model))


def mask_pii(docs: DataFrame, model: TaggerModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, and update ``n_chars`` if present.

    Overlapping spans are merged into one placeholder named after the first. All rows, other columns and null texts are
    preserved.
    """

    def build_masker() -> Callable[[list[str]], list[str | None]]:
        detect_spans = _build_span_detector(model)
        return lambda texts: [
            _mask_spans(text, spans)
            for text, spans in zip(texts, detect_spans(texts), strict=True)
        ]

    masked_text = map_texts(as_text(F.col("text")), "string", build_masker)
    updates = {"text": masked_text, "n_chars": F.length(masked_text)}
    return docs.withColumns(
        {
            name: F.coalesce(expr, name)
            for name, expr in updates.items()
            if name in docs.columns
        }
    )


def _build_span_detector(
    model: TaggerModel,
) -> Callable[[list[str]], list[list[tuple]]]:
    tagger = Tagger(model)
    return lambda texts: list(
        map(_combine_spans, texts, _find_valid_matches(texts), tagger.spans(texts))
    )


def _combine_spans(
    text: str, matched: list[Span], tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    is_covered = bytearray(len(text))
    for _, start, end in matched:
        is_covered[start:end] = b"\1" * (end - start)
    candidates = (
        subspan for span in tagged for subspan in _extract_plausible_spans(text, span)
    )
    tagger_spans = [
        (*span, False)
        for span in candidates
        if not any(is_covered[span.start : span.end])
    ]
    return sorted(
        [*((*span, True) for span in matched), *tagger_spans],
        key=lambda span: (KINDS.index(span[0]), span[1]),
    )


def _mask_spans(text: str, spans: list[tuple]) -> str | None:
    """Return the masked text, or ``None`` if unchanged, which avoids serializing most texts back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _find_pattern_matches(text: str) -> Iterator[Span]:
    has_digits = any(digit in text for digit in "0123456789")
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digits:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if match[1]
            )


def _find_valid_matches(texts: list[str]) -> list[list[Span]]:
    return [
        [
            span
            for span in _find_pattern_matches(text)
            if _is_valid_match(span.kind, text[span.start : span.end])
        ]
        for text in texts
    ]


def _is_valid_match(kind: str, value: str) -> bool:
    match kind:
        case "ip":
            octets = (octet.lstrip("0") for octet in value.split("."))
            return all((len(octet), octet) <= (3, "255") for octet in octets)
        case "card":
            return 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(
                _extract_digits(value)
            )
        case "phone":
            return 8 <= len(_extract_digits(value)) <= 15
    return True


def _extract_plausible_spans(text: str, span: Span) -> list[Span]:
    """Return the span if plausible. For cards, fall back to its plausible tokens, as adjacent numbers get merged."""
    if _is_plausible(span.kind, text[span.start : span.end]):
        return [span]
    tokens = (
        re.compile(r"\S+").finditer(text, span.start, span.end)
        if span.kind == "card"
        else ()
    )
    return [
        Span(span.kind, *token.span())
        for token in tokens
        if _is_plausible(span.kind, token[0])
    ]


def _is_plausible(kind: str, value: str) -> bool:
    """Validate a tagger span with looser rules that allow shorter card numbers, local phone numbers and IPv6."""
    match kind:
        case "ip":
            return _is_ip_address(value)
        case "card":
            return 13 <= len(_extract_digits(value)) <= 19 and _passes_luhn(
                _extract_digits(value)
            )
        case "phone" | "id":
            return 7 <= len(_extract_digits(value)) <= 15
        case "name":
            words = value.split()
            return len(set(words)) == len(words) <= 5 and any(map(str.islower, value))
        case "email":
            return bool(
                re.search(r"@|\bat\b", value, re.I)
                and re.search(r"\.\w|\bdot\b", value, re.I)
            )
    return True


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
