"""Strict RFC 4180 cell splitting and type conversion.

Spark's CSV reader silently repairs invalid quoting and applies one header to every file. Office files need strict
quote validation and per-file headers, so their lines are split here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stayledger.functions.complaints import complaints_from_text
from stayledger.functions.months import month_to_date
from stayledger.schemas import AMOUNT, COMPLAINTS, COUNT, DATE, TEXT

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving their quotes. Returns null if the quoting is invalid."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell without trimming it. Returns null for an empty cell."""
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a cell's text as ``data_type``. Unparseable values become null instead of raising an error."""
    if data_type == TEXT:
        return text
    if data_type == DATE:
        return month_to_date(text)
    if data_type == COMPLAINTS:
        return complaints_from_text(text)
    if data_type == COUNT:
        return F.when(
            text.rlike(_NUMBER), F.substring_index(text, ".", 1).try_cast(COUNT)
        )
    if data_type == AMOUNT:
        return F.when(text.rlike(_NUMBER), text.try_cast(AMOUNT))
    raise TypeError(f"No cell format for {data_type.simpleString()}")
