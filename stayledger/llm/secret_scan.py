"""Detect credentials in text.

Regex patterns match assignments to common key names, cloud access key ids and long hex strings. Many other contexts can
contain a credential but usually contain a placeholder or an ordinary word, so values in those contexts are reported
only if they are hard to guess.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column

from stayledger.llm.batches import as_text, map_texts
from stayledger.llm.guess_cost import COMMON_WORDS, GuessEstimator

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII

_ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind to its pattern and the minimum length of the captured value.
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, _IGNORE_CASE_FLAGS), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f][0-9a-f]{23,})"), 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "credential")

_KEY_NAME = (
    r"pass(?:word|wd|phrase|code|wort)|[_-]pass|pwd|secret|token|credentials?|kennwort|contraseña|senha|mot de passe"
    r"|(?:api|access|secret|private|auth)[_-]?key"
)
_QUOTED = r""""([^"\n]++)"|'([^'\n]++)'"""
_VALUE = rf"""(?:{_QUOTED}|([^\s"',;]++))"""
# Matches an assignment, command-line option, sentence, HTTP header or URL. The value is the last matched group.
_CONTEXT_PATTERN = re.compile(
    rf"""(?:{_KEY_NAME})["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE}"""
    rf"|--(?:{_KEY_NAME}) ++{_VALUE}"
    rf"|(?:{_KEY_NAME}) is (?:{_QUOTED})"
    r"|(?:bearer|authorization: basic) ([\w.~+/=-]++)"
    r"|://[^\s:/@]*+:([^\s/@]++)@",
    _IGNORE_CASE_FLAGS,
)
# Every assignment or context match contains one of these, and a substring check is much faster than the regexes.
_PREFILTER_KEYWORDS = "pass pwd secret token credential kennwort contraseña senha key bearer basic ://".split()
# Matches a variable or template placeholder that refers to a credential stored elsewhere.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[A-Z_]+|\$?\{.*\}?|\$\(.*|<.*>|%\w+%|[a-z_.]+[\[(]"
)


def secret_spans(
    text: Column, min_log10_guesses: float = 10, words: Sequence[str] = COMMON_WORDS
) -> Column:
    """Return an array of ``(kind, start, end, by_pattern, log10_guesses)`` structs, sorted by start and then kind.

    Offsets are in code points, end exclusive. A pattern's span covers the whole match and is reported regardless of
    the value's strength. A ``credential`` is a value in a credential context that is not fully covered by pattern
    matches and takes at least ``10 ** min_log10_guesses`` guesses for an attacker who knows ``words``. Null and empty
    texts have no spans.
    """

    def make_scanner() -> Callable[[list[str]], list[list[tuple]]]:
        estimator = GuessEstimator(words)
        return lambda texts: [
            _find_secrets(doc_text, estimator, min_log10_guesses) for doc_text in texts
        ]

    span_fields = (
        "kind: string, start: int, end: int, by_pattern: boolean, log10_guesses: double"
    )
    return map_texts(as_text(text), f"array<struct<{span_fields}>>", make_scanner)


def _find_secrets(
    text: str, estimator: GuessEstimator, min_cost: float
) -> list[tuple[str, int, int, bool, float]]:
    lower_text = text.lower()
    has_keyword = any(keyword in lower_text for keyword in _PREFILTER_KEYWORDS)
    spans, is_covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text) if has_keyword or kind != "assign" else ():
            if len(match[1]) >= min_length:
                spans.append((kind, *match.span(), True, estimator.cost(match[1])))
                is_covered[match.start() : match.end()] = b"\1" * len(match[0])

    for start, end in _find_context_value_spans(text) if has_keyword else ():
        if (
            not all(is_covered[start:end])
            and (cost := estimator.cost(text[start:end])) >= min_cost
        ):
            spans.append(("credential", start, end, False, cost))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_context_value_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CONTEXT_PATTERN.finditer(text):
        if not _PLACEHOLDER_PATTERN.fullmatch(match[match.lastindex]):
            yield match.span(match.lastindex)
