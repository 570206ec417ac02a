"""Strictly typed JSON parsing in which an invalid field does not affect the others.

Spark's variant type rejects a whole document over one duplicate key or oversized value, and ``from_json`` does not
distinguish ``"5"`` from ``5``. Each string and number is therefore first rewritten as a string with a type marker:
``"a"`` becomes ``":a"`` and ``5`` becomes ``"5:"``. In this module, a *value* is such a marked string, or the JSON text
of an object or array of them. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from stayledger.functions.csv_cells import parse_cell
from stayledger.schemas import TEXT, build_schema

# Matches a possibly unterminated string, or a number that is not in key position.
_SCALAR = r'"((?:[^"\\]++|\\.)*+)"?|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?!\s*+:)'
_MARKED_SCALAR_REPLACEMENT = '"$2:$1"'

# Spark rejects keys over 50,000 characters, so very long keys are blanked. The lookahead skips short unescaped strings.
_LONG_KEY = r'"(?![^"\\]{0,19999}+")(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){20000,}+"(?=\s*+:)'

_MAX_INT = str((1 << 31) - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _MAX_INT,
    "maxNestingDepth": _MAX_INT,
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_object(text: Column, *field_names: str) -> Column:
    """Parse the given fields into a struct. Returns null unless ``text`` is exactly one JSON object.

    Spark stops parsing after the first value. To detect trailing content, a sentinel object is appended whose unmarked
    key the input cannot forge. The sentinel is the second and last element only if nothing else follows the object.

    Spark cannot return values nested over 1,000 levels deep, so such a value in a requested field also yields null.
    """
    marked = F.regexp_replace(
        text, f"{_LONG_KEY}|{_SCALAR}", _MARKED_SCALAR_REPLACEMENT
    )
    wrapped = F.concat(F.lit('{"parts":['), marked, F.lit(',{"end":""}]}'))
    parsed = F.from_json(
        wrapped,
        build_schema(
            parts=ArrayType(_build_marked_schema(field_names).add("end", TEXT)),
            unreadable=TEXT,
        ),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(document: Column) -> Column:
        has_sentinel = F.get(document["parts"], 1)["end"].isNotNull()
        return F.when(
            document["unreadable"].isNull() & has_sentinel,
            F.get(document["parts"], 0).dropFields("end"),
        )

    return _unmark_fields(F.transform(F.array(parsed), unwrap_if_valid)[0], field_names)


def extract_fields(value: Column, *field_names: str) -> Column:
    """Return a struct of the given fields, or null if ``value`` is not an object."""
    return _unmark_fields(
        _parse_if_starts_with(value, "{", _build_marked_schema(field_names)),
        field_names,
    )


def extract_elements(value: Column) -> Column:
    """Return the array's elements, or null if ``value`` is not an array."""
    return _parse_if_starts_with(value, "[", ArrayType(TEXT))


def as_string(value: Column) -> Column:
    """Return the decoded JSON string, or null if ``value`` is not a string."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def as_number(value: Column, data_type: DataType) -> Column:
    """Truncate a JSON number to a count or round it to an amount. Returns null for non-numbers and on overflow."""
    number_text = F.when(value.endswith(":"), F.substring_index(value, ":", 1))
    # Check the magnitude first, because rounding a decimal with a huge exponent is very slow.
    magnitude = F.abs(number_text.try_cast("double"))
    scientific_value = F.when(magnitude < 1e-3, 0).when(
        magnitude < 1e19, number_text.try_cast("decimal(38,18)")
    )
    return F.coalesce(
        parse_cell(number_text, data_type), scientific_value.try_cast(data_type)
    )


def _parse_if_starts_with(value: Column, prefix: str, schema: DataType) -> Column:
    # Unlike a conditional, an array filter references the value only once. Evaluating it may parse a whole payload.
    return F.from_json(
        F.get(F.filter(F.array(value), lambda text: text.startswith(prefix)), 0),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _build_marked_schema(field_names: Sequence[str]) -> StructType:
    return build_schema(**{f":{name}": TEXT for name in field_names})


def _unmark_fields(fields: Column, field_names: Sequence[str]) -> Column:
    return fields.cast(build_schema(**dict.fromkeys(field_names, TEXT)))
