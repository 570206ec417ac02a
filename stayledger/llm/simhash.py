"""Near-duplicate detection with SimHash fingerprints and an inverted index on their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index keeps a posting
list of fingerprints for each (position, byte), counts how many lists each pair shares, and computes the Hamming
distance only for pairs that reach that minimum.

A single posting list would hold 1/256 of all fingerprints, so the index is sharded by the first few (position, byte)
values that a pair shares. These count as matches, and each shard indexes only the positions after them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import as_bytes, map_texts, rebatch_by_key
from stayledger.llm.corpus import (
    ROW_COLUMN,
    ROW_KEY,
    pack_distinct_rows,
    row_key_columns,
    unique_row_id,
)
from stayledger.operators.components import connected_components
from stayledger.operators.skew import (
    lookup_join,
    compute_per_distinct_key,
    with_group_aggregates,
)
from stayledger.workspace import materialize, scratch_folder

_FINGERPRINT_BYTES = 8
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_INDEX_BATCH_SIZE = 2048


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of over half of the word shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null text and text without words hash to zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [
            _compute_fingerprint(data.lower().split(), shingle_words) for data in texts
        ]

    return map_texts(as_bytes(text), "long", lambda: compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Groups are the connected components of fingerprints that differ in at most ``max_distance`` bits. Null and empty
    texts are duplicates of each other, as are identical rows. ``component_id`` is null only if every id in the group is
    null. Other columns are ignored. ``tile_size`` limits how many fingerprints are compared together and does not
    affect the result.
    """
    return _assign_groups(docs, shingle_words, max_distance, tile_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per group from :func:`find_near_duplicate_groups`."""
    grouped = _assign_groups(docs, shingle_words, max_distance, tile_size)
    canonical_keys = grouped.filter(F.col("first") == _dedup_sort_key()).select(
        *ROW_KEY
    )
    return (
        pack_distinct_rows(docs)
        .join(canonical_keys.hint("merge"), ROW_KEY)
        .select(f"{ROW_COLUMN}.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return edges ``(fingerprint, other)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have unique ``fingerprint`` values. Each tile emits fewer edges than it
    has fingerprints.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"Only fingerprints that differ in 0 to {_FINGERPRINT_BYTES - 1} bits are sure to share a byte."
        )
    min_matches = _FINGERPRINT_BYTES - max_distance
    n_fingerprints = fingerprints.count()
    n_key_bytes = 2
    while n_fingerprints > 256**n_key_bytes * tile_size / 2:
        n_key_bytes += 1
    n_key_bytes = min(n_key_bytes, min_matches - 1)

    key_positions = combinations(range(max_distance + n_key_bytes), n_key_bytes)
    entries = fingerprints.select(
        "fingerprint", F.inline(F.array(*map(_shard_entry, key_positions)))
    )
    tiles = (
        _assign_tiles(entries, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    link_tiles = partial(
        _link_tiles, min_tally=min_matches - n_key_bytes, max_distance=max_distance
    )
    return tiles.mapInArrow(link_tiles, "fingerprint long, other long")


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, shift, None) for shift in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _dedup_sort_key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "key_hash", "row_no"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's key and fingerprint along with ``first``, the minimum :func:`_dedup_sort_key` in its group."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    rows = materialize(
        docs.select("doc_id", *row_key_columns(), unique_row_id(), fingerprint)
    )
    with scratch_folder(docs.sparkSession) as scratch:
        fingerprints = materialize(
            rows.groupBy("fingerprint").agg(
                F.min(_dedup_sort_key()).alias("own_first")
            ),
            scratch,
        )
        components = connected_components(
            link_fingerprints(fingerprints, max_distance, tile_size)
        )
        labelled = fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        labelled = labelled.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        with_canonical = with_group_aggregates(
            labelled, "component", "fingerprint", F.min("own_first").alias("first")
        )
        canonical_keys = materialize(with_canonical.select("fingerprint", "first"))
    grouped = compute_per_distinct_key(
        rows,
        ["fingerprint"],
        "row_no",
        lambda keys: keys.join(canonical_keys, "fingerprint"),
    )
    return grouped.withColumn("component_id", F.col("first.doc_id"))


def _shard_entry(positions: tuple[int, ...]) -> Column:
    """Return a struct of the shard key for the fingerprint's bytes at ``positions`` and the first position to index."""
    mask = F.lit(sum(0xFF << 8 * position for position in positions)).cast("long")
    shard = F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))
    return F.struct(
        shard.alias("shard"),
        F.lit(max(positions, default=-1) + 1).cast("byte").alias("indexed_from"),
    )


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Assign one tile per shard, splitting oversized shards into half-tile blocks with one tile per pair of blocks."""
    oversized_shards = (
        entries.groupBy("shard").count().filter(F.col("count") > tile_size)
    )
    oversized_shards = materialize(
        oversized_shards.select(
            "shard", F.ceil(2 * F.col("count") / tile_size).alias("blocks")
        )
    )
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    tiles = F.transform(
        other_blocks,
        lambda other: F.xxhash64(
            "shard", F.least(block, other), F.greatest(block, other)
        ),
    )
    return lookup_join(
        entries, oversized_shards, "shard", "fingerprint", "left"
    ).select(
        "fingerprint",
        "indexed_from",
        F.explode(F.coalesce(tiles, F.array("shard"))).alias("tile"),
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], min_tally: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for entries in rebatch_by_key(batches, "tile", _INDEX_BATCH_SIZE):
        fingerprints = entries["fingerprint"].to_numpy()
        pairs, match_counts = np.unique(
            np.concatenate(list(_iter_candidate_pairs(entries))), return_counts=True
        )
        src, dst = np.divmod(pairs[match_counts >= min_tally], len(fingerprints))
        is_close = (
            np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
            <= max_distance
        )
        roots = _find_component_roots(len(fingerprints), src[is_close], dst[is_close])
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[non_roots],
                "other": fingerprints[roots[non_roots]],
            }
        )


def _iter_candidate_pairs(entries: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each byte position, yield the row pairs that share a posting list in their tile, each encoded as an int."""
    fingerprints = entries["fingerprint"].to_numpy()
    indexed_from = entries["indexed_from"].to_numpy()
    tile_idx = np.unique(entries["tile"].to_numpy(), return_inverse=True)[1]
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero(indexed_from <= position)
        posting_keys = tile_idx[rows] << 8 | fingerprints[rows] >> 8 * position & 0xFF
        order = np.argsort(posting_keys, kind="stable")
        rows = rows[order]
        posting_keys = posting_keys[order]
        posting_ends = np.searchsorted(posting_keys, posting_keys, "right")
        pair_counts = posting_ends - np.arange(len(rows)) - 1
        dst_idx = np.arange(pair_counts.sum()) + np.repeat(
            posting_ends - np.cumsum(pair_counts), pair_counts
        )
        yield np.repeat(rows * len(fingerprints), pair_counts) + rows[dst_idx]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
