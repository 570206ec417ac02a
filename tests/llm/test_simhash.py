"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from random import Random

import pytest
import xxhash

from stayledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    Document,
    create_corpus_df,
    count_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_by_distance(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    return groups(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if _hamming_distance(*pair) <= max_distance
        ),
    )


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(("max_distance", "tile_size"), [(4, 16), (7, 200)])
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, tile_size
):
    rng, fingerprints = Random(max_distance), set()
    for cluster_size in 150, *[3] * 100:
        centre = rng.getrandbits(64)
        fingerprints.add(to_signed_int64(centre))
        for _ in range(cluster_size):
            # Flip each bit in a different byte: this is the worst case, as it leaves the fewest matching bytes.
            changed_bytes = rng.sample(
                range(8), rng.randint(max_distance - 1, max_distance + 1)
            )
            fingerprints.add(
                to_signed_int64(
                    centre
                    ^ sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
                )
            )
    edges = link_fingerprints(
        create_df(spark, "fingerprint long", zip(fingerprints)), max_distance, tile_size
    ).collect()
    assert groups(fingerprints, edges) == group_by_distance(fingerprints, max_distance)


@pytest.fixture(scope="module")
def documents() -> list[Document]:
    texts = [
        generate_text(1, 900),
        generate_text(1, 900).upper().replace(" ", "\x0b"),
        f"{generate_text(1, 900)} more",
        "one two",
        "É",
        "é",
    ]
    return [
        *make_edge_case_documents(40_000),
        *(Document(i, text) for i, text in enumerate(texts)),
    ]


def test_fingerprints_and_groups_match_reference_on_edge_cases(spark, documents):
    doc_fingerprints = [
        (document.doc_id, reference_fingerprint(document.text))
        for document in documents
    ]
    group_by_fingerprint = group_by_distance(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )

    def min_doc_id_in_group(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in group_by_fingerprint[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    result = count_rows(
        find_near_duplicate_groups(create_corpus_df(spark, documents)), "*"
    )
    assert result == Counter(
        (doc_id, fingerprint, min_doc_id_in_group(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_keeps_exactly_one_row_per_group(spark, documents):
    docs_df = create_corpus_df(spark, documents)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        zip([-3, -4, -5, -6, -7, -7, None, 0, 3, 4, 5])
    )


def test_duplicate_rows_are_reduced_map_side_before_shuffle(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(
            spark,
            [
                *[Document(None, "the same row")] * 3000,
                Document(1, generate_text(1, 50)),
            ],
        )
    )
    deduplicated_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        [(None, "the same row"), (1, generate_text(1, 50))]
    )
