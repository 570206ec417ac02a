"""Complaint counts by category, stored as a map and serialized as JSON text in input data and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schemas import COMPLAINTS

# Cleaning, maintenance and check-in.
STANDARD_CATEGORIES = ("limpeza", "manutencao", "checkin")

# Matches one flat JSON object with integer values and optionally single-quoted keys. The JSON parser alone would
# also accept null counts and trailing text after the closing brace.
_SPACE = r"[ \t\r\n]*+"
_NAME = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_ENTRY = rf"{_NAME}{_SPACE}:{_SPACE}-?[0-9]++{_SPACE}"
_OBJECT = rf"\A{_SPACE}\{{{_SPACE}(?:{_ENTRY}(?:,{_SPACE}{_ENTRY})*+)?\}}{_SPACE}\z"


def complaints_from_text(text: Column) -> Column:
    """Parse complaint JSON into a map. Returns an empty map for null or blank text, and null for malformed text."""
    is_blank = text.isNull() | (F.trim(text) == "")
    # Filtering a single-element array validates the map without reparsing the text for each reference.
    parsed = F.get(
        F.filter(F.array(F.from_json(text, COMPLAINTS)), _has_distinct_keys), 0
    )
    return F.when(is_blank, F.create_map().cast(COMPLAINTS)).when(
        text.rlike(_OBJECT), parsed
    )


def _has_distinct_keys(complaints: Column) -> Column:
    return F.size(F.array_distinct(F.map_keys(complaints))) == F.size(complaints)


def serialize_complaints(complaints: Column) -> Column:
    """Serialize to canonical JSON: compact, with keys sorted by code point. Returns null for null input."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(complaints))))


def build_complaints_map(**counts: Column) -> Column:
    """Build a map column from category to count."""
    return F.map_from_arrays(F.array(*map(F.lit, counts)), F.array(*counts.values()))


def complaint_count(complaints: Column, category: str) -> Column:
    """Return the count for ``category``, or 0 if it is missing."""
    return F.coalesce(F.try_element_at(complaints, F.lit(category)), F.lit(0))


def top_complaint(complaints: Column) -> Column:
    """Return the category with the highest positive count, or null if there is none. The smallest name breaks ties."""
    positive_entries = F.filter(
        F.map_entries(complaints), lambda entry: entry["value"] > 0
    )
    sort_keys = F.transform(
        positive_entries,
        lambda entry: F.struct(-entry["value"], entry["key"].alias("category")),
    )
    return F.array_min(sort_keys)["category"]
