"""Exact substring deduplication: remove every repeated passage in a corpus using sharded suffix arrays.

A suffix array over a whole corpus does not fit on one machine, so each byte window is assigned to a shard by its
*anchor* (minimizer), the long substring of the window with the smallest hash. Identical windows have the same anchor
and land in the same suffix array, so no repeat is missed. Consecutive windows usually share an anchor and are shuffled
together as one *segment*. Only segment offsets are shuffled at first; the bytes are fetched only if the anchor occurs
more than once.

A skewed anchor with too many segments for one task is split into blocks. Each block is searched, re-segmented with
longer anchors, and its distinct segments are forwarded to another pass, which finds the repeats across blocks.
Eventually the anchor is the whole window, and each block forwards a single segment.

Word windows use the same algorithm, with all offsets and lengths measured in words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import (
    as_bytes,
    chunk_by_size,
    find_run_starts,
    rebatch_by_key,
)
from stayledger.llm.corpus import ROW_KEY, row_key_columns
from stayledger.llm.suffix_array import (
    MIN_NGRAM_LENGTH,
    gram_hashes,
    repeated_windows,
    repeated_word_windows,
    sliding_minimum,
    word_gram_hashes,
)
from stayledger.operators.skew import lookup_join, with_group_aggregates
from stayledger.session import overridden
from stayledger.workspace import materialize, scratch_folder

_KEY_SCHEMA = "key_id long, key_hash long"
_SEGMENT_SCHEMA = f"{_KEY_SCHEMA}, start int, end int, anchor long, sightings int"
_SEGMENT_DATA_SCHEMA = (
    f"{_KEY_SCHEMA}, start int, shard long, is_split boolean, data binary"
)
# A result row with a null anchor is a repeated span. A row with an anchor and data is a segment for the next pass.
_SEARCH_RESULT_SCHEMA = f"{_SEGMENT_SCHEMA}, data binary, kind string"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Each pass divides the number of candidate anchors per window by this factor.
_NARROWING_FACTOR = 16
# Hash text in chunks small enough to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_SEGMENTS_PER_ARRAY = 2048


class _WindowUnit(NamedTuple):
    """The unit of a window (bytes or words): functions to split text into symbols, join them, and match n-grams."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    gram_hashes: Callable[[list[Sequence], int, int], np.ndarray]
    repeated_windows: Callable[[list[Sequence], int], np.ndarray]

    def symbols(self, texts: pa.RecordBatch) -> list[Sequence]:
        return [self.split(data) for data in texts["data"].to_pylist()]


_BYTE_UNIT = _WindowUnit(
    bytes,
    bytes,
    lambda chunks, length, seed: gram_hashes(b"".join(chunks), length, seed),
    repeated_windows,
)
_WORD_UNIT = _WindowUnit(
    bytes.split, b" ".join, word_gram_hashes, repeated_word_windows
)
# Maps the name of each output spans column to its window unit and length.
_WindowSpecs = dict[str, tuple[_WindowUnit, int]]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 400,
    block_size: int = 256,
    word_window: int | None = None,
) -> DataFrame:
    """Remove every byte of ``text`` in a run of ``window`` UTF-8 bytes that also occurs elsewhere in ``docs``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as byte offsets, end
    exclusive) and ``kept`` (the remaining bytes; binary, since a span may end inside a character).

    All occurrences are removed, including overlapping ones within a text. Matches never cross document boundaries.
    Null text is treated as empty, null ids are kept, duplicate rows count as repeats of each other, and other columns
    are ignored. ``block_size`` limits the segments per anchor that a task holds and does not affect the result.

    A repeated passage of many short words can be shorter than ``window`` bytes. Setting ``word_window`` appends a
    ``word_spans`` column: the maximal ranges, as word offsets in the input, covered by runs of that many words that
    also occur elsewhere. Words are split on any ASCII whitespace and compared exactly. These ranges are only reported,
    not removed.
    """
    texts = docs.select(
        "doc_id", *row_key_columns(), as_bytes(F.col("text")).alias("data")
    )
    kinds = {"spans": (_BYTE_UNIT, window)}
    extra_cols = []
    if word_window is not None:
        kinds["word_spans"] = _WORD_UNIT, word_window
        extra_cols = [
            _remove_spans(F.lit(b""), F.col("word_spans"))["spans"].alias("word_spans")
        ]
    with_spans = texts.join(
        _find_repeated_spans(texts, kinds, block_size).hint("merge"), ROW_KEY, "left"
    )
    return with_spans.withColumn(
        "cut", _remove_spans(F.col("data"), F.col("spans"))
    ).select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "cut.spans",
        F.coalesce("cut.kept", "data").alias("kept"),
        *extra_cols,
    )


def _find_repeated_spans(
    texts: DataFrame, kinds: _WindowSpecs, block_size: int
) -> DataFrame:
    """Return the row key and one column of possibly overlapping spans per window kind, for texts with repeats."""
    if (
        any(window < 2 * MIN_NGRAM_LENGTH for _, window in kinds.values())
        or block_size < 2
    ):
        raise ValueError(
            f"A window needs at least {2 * MIN_NGRAM_LENGTH} bytes or words, and a block two stretches."
        )

    # Every pass is materialized, so its shuffle files can be deleted immediately.
    with overridden(texts.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"), scratch_folder(
        texts.sparkSession
    ) as scratch:
        # The first pass uses the most disk, so run it for one window kind at a time. Later passes process all kinds.
        pass_results = [
            reduce(
                DataFrame.union,
                [_run_first_pass(texts, kinds, kind, block_size) for kind in kinds],
            )
        ]
        for seed in count(2):
            pending = pass_results[-1].filter(F.col("anchor").isNotNull())
            if pending.isEmpty():
                break
            shared_anchors = materialize(
                pending.groupBy("anchor").agg(*_totals(block_size)).filter("is_shared"),
                scratch,
            )
            segments = lookup_join(
                _with_position_hash(pending), shared_anchors, "anchor", "place"
            )
            pass_results.append(
                _run_search_pass(
                    segments.select(
                        *ROW_KEY, "start", *_shard_routing_columns(), "data", "kind"
                    ),
                    kinds,
                    seed,
                )
            )
    span_aggs = [
        F.collect_set(F.when(F.col("kind") == kind, F.struct("start", "end"))).alias(
            kind
        )
        for kind in kinds
    ]
    return (
        reduce(DataFrame.union, pass_results)
        .filter(F.col("anchor").isNull())
        .groupBy(*ROW_KEY)
        .agg(*span_aggs)
    )


def _run_first_pass(
    texts: DataFrame, kinds: _WindowSpecs, kind: str, block_size: int
) -> DataFrame:
    unit, window = kinds[kind]
    texts = texts.select(*ROW_KEY, F.lit(0).alias("start"), "data").filter(
        F.length("data") >= window
    )
    list_segments = partial(_list_segments, unit=unit, window=window)
    with scratch_folder(texts.sparkSession) as scratch:
        shared_segments = _find_shared_segments(
            materialize(texts.mapInArrow(list_segments, _SEGMENT_SCHEMA), scratch),
            block_size,
        )
        segments = texts.join(shared_segments.hint("merge"), ROW_KEY).mapInArrow(
            partial(_fetch_segment_data, unit=unit), _SEGMENT_DATA_SCHEMA
        )
        return _run_search_pass(segments.withColumn("kind", F.lit(kind)), kinds, seed=1)


def _run_search_pass(segments: DataFrame, kinds: _WindowSpecs, seed: int) -> DataFrame:
    shards = segments.repartition("shard").sortWithinPartitions("shard")
    return materialize(
        shards.mapInArrow(
            partial(_search_shards, kinds=kinds, seed=seed), _SEARCH_RESULT_SCHEMA
        )
    )


def _find_shared_segments(segments: DataFrame, block_size: int) -> DataFrame:
    """Collect, per text, the segments whose anchor occurs more than once, with their shard assignments."""
    shared_segments = with_group_aggregates(
        _with_position_hash(segments), "anchor", "place", *_totals(block_size)
    ).filter("is_shared")
    return shared_segments.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end", *_shard_routing_columns())).alias(
            "stretches"
        )
    )


def _with_position_hash(segments: DataFrame) -> DataFrame:
    return segments.withColumn("place", F.hash(*ROW_KEY, "start"))


def _totals(block_size: int) -> list[Column]:
    return [
        (F.sum("sightings") > 1).alias("is_shared"),
        F.ceil(F.count("*") / block_size).alias("blocks"),
    ]


def _shard_routing_columns() -> list[Column]:
    """Return columns for a segment's shard and for whether its anchor is split across multiple shards."""
    return [
        F.xxhash64("anchor", F.pmod("place", "blocks")).alias("shard"),
        (F.col("blocks") > 1).alias("is_split"),
    ]


def _list_segments(
    batches: Iterator[pa.RecordBatch], unit: _WindowUnit, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_by_size(pc.binary_length(batch["data"]).to_numpy()):
            yield from _segment_texts(
                batch[rows], unit, window, seed=0, with_data=False
            )


def _segment_texts(
    texts: pa.RecordBatch, unit: _WindowUnit, window: int, seed: int, with_data: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of each row's ``data``, which begins at offset ``start`` in its document."""
    sequences = unit.symbols(texts)
    n_candidates = max(1, 2 * window // 3 // _NARROWING_FACTOR**seed)
    chunk_origins = [
        (row, pos)
        for row, seq in enumerate(sequences)
        for pos in range(0, len(seq) - window + 1, _HASH_BATCH_SIZE)
    ]
    chunks = [
        sequences[row][pos : pos + _HASH_BATCH_SIZE + window - 1]
        for row, pos in chunk_origins
    ]
    for batch_slice in chunk_by_size(
        [len(chunk) for chunk in chunks], 2 * _HASH_BATCH_SIZE
    ):
        chunk_idx, start, end, anchor, occurrences = _compute_segments(
            chunks[batch_slice], unit, window, n_candidates, seed
        )
        row, offset = np.array(chunk_origins[batch_slice])[chunk_idx].T
        segments = _with_columns(
            _to_document_offsets(texts, row, offset + start, offset + end),
            anchor=anchor.view(np.int64),
            sightings=occurrences.astype(np.int32),
        )
        if with_data:
            segments = _with_columns(
                segments,
                data=_extract_excerpts(
                    chunks[batch_slice], unit, chunk_idx, start, end
                ),
            )
        yield segments


def _compute_segments(
    chunks: list[Sequence], unit: _WindowUnit, window: int, n_candidates: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's chunk index, start, end, anchor and number of positions where the anchor was selected."""
    offsets = np.cumsum([0, *map(len, chunks)])
    hashes = unit.gram_hashes(chunks, window - n_candidates + 1, seed)
    minimizers = sliding_minimum(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64), n_candidates
    )

    start = np.union1d(find_run_starts(minimizers), offsets[:-1])
    chunk_idx = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], len(minimizers)) + window - 1, offsets[chunk_idx + 1]
    )
    anchor = hashes[minimizers[start] & _POSITION_MASK]
    is_valid = end - start >= window
    chunk_idx, anchor, start, end = (
        chunk_idx[is_valid],
        anchor[is_valid],
        (start - offsets[chunk_idx])[is_valid],
        (end - offsets[chunk_idx])[is_valid],
    )

    # Periodic text selects the same anchor in every period. Merge those runs, up to a bounded length.
    run_starts = find_run_starts(chunk_idx, anchor, start // window)
    occurrences = np.diff(run_starts, append=len(chunk_idx))
    return (
        chunk_idx[run_starts],
        start[run_starts],
        end[run_starts + occurrences - 1],
        anchor[run_starts],
        occurrences,
    )


def _fetch_segment_data(
    batches: Iterator[pa.RecordBatch], unit: _WindowUnit
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_by_size(pc.binary_length(batch["data"]).to_numpy()):
            texts = batch[rows]
            parent_rows = pc.list_parent_indices(texts["stretches"])
            start, end, shard, is_split = texts["stretches"].flatten().flatten()
            data = _extract_excerpts(
                unit.symbols(texts),
                unit,
                parent_rows.to_numpy(),
                start.to_numpy(),
                end.to_numpy(),
            )
            yield _with_columns(
                texts.select(ROW_KEY).take(parent_rows),
                start=start,
                shard=shard,
                is_split=is_split,
                data=data,
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], kinds: _WindowSpecs, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans within each shard, and re-segment split shards with ``seed`` for the next pass."""
    for segments in rebatch_by_key(batches, "shard", _SEGMENTS_PER_ARRAY):
        for kind in segments["kind"].unique():
            for results in _search_segments(
                segments.filter(pc.equal(segments["kind"], kind)),
                *kinds[kind.as_py()],
                seed,
            ):
                yield _with_columns(results, kind=pa.repeat(kind, len(results)))


def _search_segments(
    segments: pa.RecordBatch, unit: _WindowUnit, window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    first_rows, value_ids = _find_distinct_rows(segments)
    distinct = segments.take(first_rows)
    sequences = unit.symbols(distinct)
    yield _spans(distinct, *_find_repeated_runs(sequences, unit, window))

    # Duplicate segments are added to the suffix array only once, and all of their windows are repeats.
    duplicate_rows = np.flatnonzero(np.bincount(value_ids)[value_ids] > 1)
    yield _spans(
        segments,
        duplicate_rows,
        0,
        np.array([len(seq) for seq in sequences])[value_ids[duplicate_rows]],
    )

    for subsegments in _segment_texts(
        distinct.filter(distinct["is_split"]), unit, window, seed, with_data=True
    ):
        yield subsegments.take(_find_distinct_rows(subsegments)[0])


def _find_distinct_rows(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct ``data`` value, and each row's index into those values."""
    value_ids = segments["data"].dictionary_encode().indices.to_numpy()
    return np.unique(value_ids, return_index=True)[1], value_ids


def _find_repeated_runs(
    sequences: list[Sequence], unit: _WindowUnit, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence index, start and end of each run of repeated windows."""
    offsets = np.cumsum([0, *map(len, sequences)])
    run_bounds = np.flatnonzero(
        np.diff(unit.repeated_windows(sequences, window), prepend=False, append=False)
    )
    seq_idx = np.searchsorted(offsets, run_bounds[::2], "right") - 1
    return (
        seq_idx,
        run_bounds[::2] - offsets[seq_idx],
        run_bounds[1::2] + window - 1 - offsets[seq_idx],
    )


def _spans(
    segments: pa.RecordBatch, rows: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> pa.RecordBatch:
    unused_fields = {"anchor": pa.int64(), "sightings": pa.int32(), "data": pa.binary()}
    null_columns = {
        name: pa.nulls(len(rows), data_type)
        for name, data_type in unused_fields.items()
    }
    return _with_columns(
        _to_document_offsets(segments, rows, start, end), **null_columns
    )


def _to_document_offsets(
    segments: pa.RecordBatch, rows: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> pa.RecordBatch:
    """Convert offsets within the ``data`` of the given rows to offsets within their documents."""
    base_offset = segments["start"].to_numpy()[rows]
    bounds = {
        "start": (base_offset + start).astype(np.int32),
        "end": (base_offset + end).astype(np.int32),
    }
    return _with_columns(segments.select(ROW_KEY).take(rows), **bounds)


def _extract_excerpts(
    sequences: list[Sequence],
    unit: _WindowUnit,
    rows: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.Array:
    bounds = zip(rows.tolist(), start.tolist(), end.tolist(), strict=True)
    return pa.array(
        [unit.join(sequences[row][low:high]) for row, low, high in bounds], pa.binary()
    )


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**dict(zip(batch.schema.names, batch.columns, strict=True)), **columns}
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``struct(spans, kept)``: the spans merged into maximal ranges, and the bytes outside them."""
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})

    @F.arrow_udf("spans array<struct<start:int, end:int>>, kept binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts, ends, strict=True)
        return pa.array(
            [
                _merge_and_remove_spans(*(value.as_py() for value in row))
                for row in rows
            ],
            result_type,
        )

    return remove_spans_udf(
        F.when(F.size(spans) > 0, data), spans["start"], spans["end"]
    )


def _merge_and_remove_spans(
    data: bytes | None, starts: list[int], ends: list[int]
) -> tuple[list[tuple[int, int]], bytes | None]:
    if data is None:
        return [], None
    merged_spans, kept_chunks, max_end = [], [], 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        if merged_spans and start <= max_end:
            start = merged_spans.pop()[0]
        else:
            kept_chunks.append(data[max_end:start])
        max_end = max(max_end, end)
        merged_spans.append((start, max_end))
    return merged_spans, b"".join([*kept_chunks, data[max_end:]])
