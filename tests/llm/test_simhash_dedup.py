"""Tests for SimHash fingerprints, bit-sliced comparison and connected components against pure Python references."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import components, queries
from riskloom.llm.bit_planes import find_pairs_in_cells
from riskloom.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from riskloom.operators.frames import create_local_frame
from tests.llm.corpora import (
    sort_rows_null_safe,
    lower_ascii,
    make_edge_case_rows,
    split_words,
)
from tests.llm.test_fingerprints import (
    make_fingerprint_df,
    make_clustered_fingerprints,
    hamming_distance,
    to_signed_int64,
)


def shingle_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def groups_of(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    return groups


def find_pairs_within_radius(fingerprints, radius):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 20])
def test_bit_sliced_comparison_matches_brute_force_in_each_cell(radius):
    sizes = [1, 2, 63, 1, 64, 65, 200, 3]
    rng = random.Random(radius)
    cells = [
        rng.choices(make_clustered_fingerprints(3, 60, 6), k=size) for size in sizes
    ]
    pair_batches = find_pairs_in_cells(
        np.repeat(np.arange(len(sizes)), sizes), np.concatenate(cells), radius
    )
    assert sort_rows_null_safe(
        np.hstack(list(pair_batches)).T.tolist()
    ) == sort_rows_null_safe(
        pair for cell in cells for pair in find_pairs_within_radius(cell, radius)
    )


def test_preserves_connectivity_when_edges_exceed_memory_limit(monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 20)
    edges = np.random.default_rng(0).integers(0, 400, (30, 2, 10))
    batches = list(components.iter_star_batches(iter(edges)))
    star_edges = [
        (row["node"], row["root"]) for batch in batches for row in batch.to_pylist()
    ]
    assert len(batches) > 5 and groups_of(range(400), star_edges) == groups_of(
        range(400), np.hstack(edges).T.tolist()
    )


def test_finds_connected_components_of_long_chain_and_large_star(spark, many_slices):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 3000)],
        (7000, 7000),
    ]
    edges_df = create_local_frame(
        spark,
        [{"node": node, "root": root} for node, root in edges],
        components.EDGE_SCHEMA,
    )
    expected = [(node, -300) for node in range(-299, 300)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert sort_rows_null_safe(
        components.find_connected_components(edges_df).collect()
    ) == sort_rows_null_safe(expected)


def test_tiled_cells_preserve_connectivity_with_far_fewer_edges_than_pairs(spark):
    fingerprints = make_clustered_fingerprints(2, 700, 4)
    edges = find_near_duplicate_edges(
        make_fingerprint_df(spark, fingerprints), 4, tile_rows=100
    ).collect()
    pairs = find_pairs_within_radius(fingerprints, 4)
    assert (
        groups_of(fingerprints, edges) == groups_of(fingerprints, pairs)
        and len(edges) < len(pairs) / 4
    )


def test_multi_block_keys_for_large_corpora_preserve_connectivity(spark):
    fingerprints = make_clustered_fingerprints(20, 15, 4)
    edges = find_near_duplicate_edges(
        make_fingerprint_df(spark, fingerprints), 4, key_blocks=4
    ).collect()
    assert groups_of(fingerprints, edges) == groups_of(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {
        doc_id: shingle_simhash(text) for doc_id, text in corpus.text.items()
    }
    groups = groups_of(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, pair)) <= 4
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(groups[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sort_rows_null_safe(
        queries.near_duplicate_components(spark, corpus_dir).collect()
    ) == sort_rows_null_safe(expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, documents):
    # Blank texts share fingerprint 0 with a row whose ID is null, and documents 13 and 14 are duplicates.
    component_ids = {0: None, 1: None, 2: None, 3: None, 14: 13}
    expected = [
        (
            row["doc_id"],
            to_signed_int64(shingle_simhash(row["text"])),
            component_ids.get(row["doc_id"], row["doc_id"]),
        )
        for row in make_edge_case_rows()
    ]
    assert sort_rows_null_safe(
        find_near_duplicate_groups(odd_docs).collect()
    ) == sort_rows_null_safe(expected)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(deduped_df.collect()) <= set(
        odd_docs.collect()
    )
    assert sort_rows_null_safe(
        deduped_df.select("doc_id").collect()
    ) == sort_rows_null_safe([n] for n in [None, None, -5, *range(4, 14), 50, 50])
    assert find_near_duplicate_groups(documents([])).isEmpty()
