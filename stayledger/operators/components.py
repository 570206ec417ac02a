"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.skew import (
    SALT,
    replicate_per_salt,
    compute_per_distinct_key,
    with_salt,
    salt_bitmask,
)
from stayledger.workspace import materialize, scratch_folder

# Once at most this many edges remain, a single task finishes the labelling with union-find.
FINAL_LINKS = 100_000

_ENDPOINT_COLUMNS = ("low", "high")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. Each component is identified by one of its nodes.

    Each iteration maps every node to a representative, the minimum-hash node known to be connected to it, and rewrites
    the edges between representatives. The candidates always include a node's neighbours, so the graph shrinks by a
    constant factor on average and even a long chain takes a logarithmic number of iterations. All joins are salted,
    because any node may be a hot key. Nodes with only self-loops are excluded.
    """
    with scratch_folder(edge_list.sparkSession) as scratch_dir:
        edges = materialize(
            _normalize_edges(edge_list.toDF(*_ENDPOINT_COLUMNS)), scratch_dir
        )
        mappings: list[DataFrame] = []
        while edges.count() > FINAL_LINKS:
            mapping = materialize(
                _choose_representatives(edges, seed=len(mappings)), scratch_dir
            )
            edges = materialize(
                _normalize_edges(_contract_edges(edges, mapping)), scratch_dir
            )
            mappings.append(mapping.select("node", "component"))

        # Compose the mappings in reverse, smallest first, to keep the total cost proportional to the first iteration.
        remaining_edges = edges.select(*_ENDPOINT_COLUMNS).toDF("node", "component")
        labels = remaining_edges.coalesce(1).mapInArrow(
            _label_local_components, remaining_edges.schema
        )
        for mapping in reversed(mappings):
            labels = _compose_labels(mapping, labels)
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least(*_ENDPOINT_COLUMNS).alias("low"),
        F.greatest(*_ENDPOINT_COLUMNS).alias("high"),
    )
    return with_salt(
        ordered.filter(F.col("low") != F.col("high")).distinct(), *_ENDPOINT_COLUMNS
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        F.struct(F.xxhash64(F.lit(seed), col).alias("draw"), F.col(col).alias("node"))
        for col in _ENDPOINT_COLUMNS
    )
    with_candidate = edges.withColumn("offer", F.least(*hashed_nodes))
    propagated = with_candidate.mapInArrow(
        _propagate_local_minimum, with_candidate.schema
    )
    candidates = propagated.select(
        F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"), "offer", SALT
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), salt_bitmask()
    )


def _propagate_local_minimum(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate the minimum-hash candidate across connected edges within each Arrow batch, to reduce iterations."""
    for batch in batches:
        batch, min_row_by_root = batch.sort_by("offer"), {}
        roots = _find_roots([batch])
        min_rows = [
            min_row_by_root.setdefault(roots[low], row)
            for row, low in enumerate(batch["low"].to_pylist())
        ]
        yield batch.set_column(
            batch.num_columns - 1, batch.field("offer"), batch["offer"].take(min_rows)
        )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        roots = _find_roots(edge_batches)
        yield pa.record_batch(
            [list(roots), list(roots.values())], edge_batches[0].schema
        )


def _find_roots(batches: Iterable[pa.RecordBatch]) -> dict:
    """Run union-find over the first two columns and map each node to the root of its component."""
    parents = {}

    def find(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for low, high in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            parents[find(low)] = find(high)
    return {node: find(node) for node in parents}


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives."""
    for endpoint in _ENDPOINT_COLUMNS:
        joined = edges.join(
            replicate_per_salt(mapping).withColumnRenamed("node", endpoint),
            [endpoint, SALT],
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def _compose_labels(mapping: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Resolve the nodes of one iteration to their final components, given the labels of their representatives."""
    final_labels = later_labels.toDF("component", "final")
    joined = compute_per_distinct_key(
        mapping,
        ["component"],
        "node",
        lambda keys: keys.join(final_labels, "component"),
    )
    return joined.select("node", F.coalesce("final", "component").alias("component"))
