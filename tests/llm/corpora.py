"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.llm.corpus import TABLE_SCHEMAS
from tests.support import create_df

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = "row row_no repeat_no key_id key_hash salt slice count data spans words size copies score fingerprint tree".split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = None


def generate_text(seed: int, num_words: int, alphabet: str = "aeinorst") -> str:
    rng = Random(seed)
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 7)))
            for _ in range(num_words)
        )
        + "."
    )


def make_edge_case_documents(long_text_words: int = 20_000) -> list[Document]:
    """Return documents covering nulls, empty and very long texts, duplicate rows, and different texts sharing an ID."""
    return [
        Document(-1, None),
        Document(-2, ""),
        Document(-3, " \t\r\n"),
        Document(-4, generate_text(-4, long_text_words)),
        Document(-5, "Ünïcödé \U0001f3e0 \0 İ"),
        *[Document(-6, generate_text(1006, 90))] * 2,
        Document(-7, generate_text(1007, 30)),
        Document(-7, generate_text(1008, 30)),
        Document(None, generate_text(1009, 30)),
        Document(None, None),
    ]


def create_corpus_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns whose names collide with the operators' own."""
    docs_df = create_df(
        spark, TABLE_SCHEMAS["documents"], map(_with_length, documents)
    ).repartition(2)
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def write_corpus(
    output_dir: Path, documents: Iterable[Document], **other_tables: Iterable[tuple]
) -> str:
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = (
            map(_with_length, documents)
            if table_name == "documents"
            else other_tables.get(table_name, ())
        )
        records = pa.array(
            list(rows), pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
        )
        pq.write_table(
            pa.Table.from_struct_array(records), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def _with_length(document: Document) -> tuple:
    return *document, None if document.text is None else len(document.text)
