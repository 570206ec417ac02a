"""Incremental multiset hashing for document fingerprints, using only Spark SQL functions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of its paragraph vectors
modulo a power of two (Bellare and Micciancio, 1997). The fingerprint is independent of paragraph order, and an edit
only requires rehashing the affected paragraphs.

There are two lane types. The 32-bit check lanes hold uniform values and make accidental collisions negligible. The
16-bit sign lanes accumulate +1 or -1, so the inner product of two fingerprints estimates their shared paragraph count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_LANES = 8
SIGN_LANES = 128

_CHECK_DIGITS = 8
_SIGN_DIGITS = 4
_PARAGRAPH = r"[^\r\n]+"


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of ``text`` as an array of longs. A paragraph is a non-empty line; duplicates count.

    Returns all zeros if the text is null or has no paragraphs.
    """
    paragraphs = F.regexp_extract_all(_coalesce_empty(text), F.lit(_PARAGRAPH), 0)
    zeros = F.array_repeat(F.lit(0).cast("long"), CHECK_LANES + SIGN_LANES)
    return F.aggregate(
        paragraphs,
        zeros,
        lambda acc, one: F.zip_with(acc, _hash_paragraph(one), _add),
        _mask_lanes,
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a hex ``fingerprint`` per row, keeping duplicates and null ids but no other columns."""
    return docs.select(
        "doc_id", to_hex(fingerprint(F.col("text"))).alias("fingerprint")
    )


def insert_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting the text ``paragraphs`` as whole paragraphs at any position."""
    return _mask_lanes(F.zip_with(lanes, fingerprint(paragraphs), _add))


def delete_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing each paragraph in the text ``paragraphs``."""
    return _mask_lanes(
        F.zip_with(lanes, fingerprint(paragraphs), lambda lane, removed: lane - removed)
    )


def replace_text_range(
    lanes: Column, text: Column, start: Column, end: Column, replacement: Column
) -> Column:
    """Update the ``lanes`` of ``text`` after replacing code points ``start`` to ``end`` (0-based, end exclusive).

    Only the affected lines are rehashed. Null texts are treated as empty.
    """
    text = _coalesce_empty(text)
    line_prefix = F.substring_index(F.left(text, start), "\n", -1)
    line_suffix = F.substring_index(F.substr(text, end + 1), "\n", 1)
    old_lines = F.concat(
        line_prefix, F.substr(text, start + 1, end - start), line_suffix
    )
    return insert_paragraphs(
        delete_paragraphs(lanes, old_lines),
        F.concat(line_prefix, _coalesce_empty(replacement), line_suffix),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate paragraph-level Jaccard similarity, from 0 to 1. Accurate to about 0.06, and 1 for equal inputs."""

    def estimate_jaccard(signs: Column) -> Column:
        dot_product = _zip_sum(signs[0], signs[1], lambda one, other: one * other)
        squared_distance = _zip_sum(
            signs[0], signs[1], lambda one, other: (one - other) * (one - other)
        )
        return _let(
            F.array(dot_product, squared_distance),
            lambda sums: F.when(sums[1] == 0, 1.0).otherwise(
                F.greatest(sums[0], F.lit(0)) / (sums[0] + sums[1])
            ),
        )

    return _let(
        F.array(_decode_sign_lanes(left), _decode_sign_lanes(right)), estimate_jaccard
    )


def to_hex(lanes: Column) -> Column:
    """Encode the lanes as a fixed-width, lower-case hex string."""
    widths = _CHECK_DIGITS, _SIGN_DIGITS
    hex_groups = F.transform(
        lanes,
        lambda lane, index: F.lpad(
            F.hex(lane), _select_by_lane_type(index, *widths), "0"
        ),
    )
    return F.lower(F.array_join(hex_groups, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a stored hex fingerprint into lanes so that it can be compared or updated."""
    sign_hex = F.substr(hex_string, F.lit(CHECK_LANES * _CHECK_DIGITS + 1))
    return F.concat(
        _parse_hex_groups(hex_string, CHECK_LANES, _CHECK_DIGITS),
        _parse_hex_groups(sign_hex, SIGN_LANES, _SIGN_DIGITS),
    )


def _hash_paragraph(paragraph: Column) -> Column:
    """Hash a paragraph with SHA-384. The leading 32-bit words fill the check lanes; each other bit sets a sign lane."""

    def bits_to_signs(word: Column) -> Column:
        return F.transform(
            F.lit(list(range(32))),
            lambda bit: F.when(F.bit_get(word, bit) == 1, 1).otherwise(-1),
        )

    def words_to_lanes(words: Column) -> Column:
        sign_words = F.slice(words, CHECK_LANES + 1, SIGN_LANES // 32)
        return F.concat(
            F.slice(words, 1, CHECK_LANES),
            F.flatten(F.transform(sign_words, bits_to_signs)),
        )

    return _let(
        _parse_hex_groups(
            F.sha2(paragraph, 384), CHECK_LANES + SIGN_LANES // 32, _CHECK_DIGITS
        ),
        words_to_lanes,
    )


def _parse_hex_groups(hex_string: Column, count: int, width: int) -> Column:
    groups = F.regexp_extract_all(
        F.left(hex_string, F.lit(count * width)), F.lit("." * width), 0
    )
    return F.transform(groups, lambda group: F.conv(group, 16, 10).cast("long"))


def _mask_lanes(lanes: Column) -> Column:
    masks = 16**_CHECK_DIGITS - 1, 16**_SIGN_DIGITS - 1
    return F.transform(
        lanes, lambda lane, index: lane.bitwiseAND(_select_by_lane_type(index, *masks))
    )


def _decode_sign_lanes(lanes: Column) -> Column:
    """Decode the sign lanes as two's complement integers."""
    sign_bit = 16**_SIGN_DIGITS // 2
    return F.transform(
        F.slice(lanes, CHECK_LANES + 1, SIGN_LANES),
        lambda lane: lane.bitwiseXOR(sign_bit) - sign_bit,
    )


def _select_by_lane_type(index: Column, check_value: int, sign_value: int) -> Column:
    return F.when(index < CHECK_LANES, check_value).otherwise(sign_value)


def _zip_sum(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    return F.aggregate(F.zip_with(left, right, func), F.lit(0).cast("long"), _add)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), func)[0]


def _add(one: Column, other: Column) -> Column:
    return one + other


def _coalesce_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
