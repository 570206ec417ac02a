"""Utilities for processing Arrow batches with NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 1 << 19


def chunk_by_size(sizes: Sequence[int], limit: int = _CHUNK_BYTES) -> list[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most one row."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    offsets = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    return [slice(*bounds) for bounds in pairwise(offsets.tolist())]


def iter_text_chunks(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[list]:
    """Yield ``texts``, which must be non-null strings or bytes, as Python lists of about ``limit`` bytes each."""
    return (
        texts[rows].to_pylist()
        for rows in chunk_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any of ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``batch_size`` rows, keeping each key's rows in a single batch."""
    carryover: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        offsets = np.append(find_run_starts(batch[key].to_numpy()), len(batch))
        chunks = [
            batch[offsets[groups.start] : offsets[groups.stop]]
            for groups in chunk_by_size(np.diff(offsets), batch_size)
        ]
        yield from chunks[:-1]
        carryover = chunks[-1:]
    yield from carryover


def as_text(text: Column) -> Column:
    """Sanitize ``text`` for Python UDFs: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def as_bytes(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def map_texts(
    texts: Column,
    return_type: str,
    make_mapper: Callable[[], Callable[[list], Sequence]],
) -> Column:
    """Map each of ``texts``, which must come from :func:`as_text` or :func:`as_bytes`, to a ``return_type`` value.

    Each task calls ``make_mapper`` once and applies the returned function to each chunk of texts.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            results = [
                pa.array(mapper(chunk), arrow_type) for chunk in iter_text_chunks(batch)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()

    return map_batches(texts)
