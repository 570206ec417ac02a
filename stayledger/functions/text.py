"""Unicode-aware helpers for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold_spelling(name: Column) -> Column:
    """Trim spaces, remove accents and lowercase a name, so that spelling variants compare equal.

    Spark has no Unicode decomposition, so this uses an Arrow-optimized Python UDF. Apply it to distinct names.
    """

    # Defined locally so that it is serialized with the task and executors do not need this package installed.
    def normalize_name(value: str | None) -> str | None:
        import unicodedata

        if value is None:
            return None
        decomposed = unicodedata.normalize("NFD", value.strip(" "))
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    return F.udf(normalize_name, "string", useArrow=True)(name)
