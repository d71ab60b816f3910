"""Test weighted SimHash fingerprints and the block-table search against pure Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.block_tables import (
    CELL_COLUMNS,
    assign_candidate_cells,
    choose_key_block_count,
)
from riskloom.llm.fingerprints import (
    fingerprint_texts,
    find_near_duplicate_pairs,
    count_neighbours,
)
from riskloom.operators.frames import create_local_frame
from tests.llm.corpora import (
    sort_rows_null_safe,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import get_executed_plan


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(num_clusters, cluster_size, max_bit_flips, seed=0):
    rng = random.Random(seed)
    return sorted(
        {
            to_signed_int64(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
                )
            )
            for centre in [rng.getrandbits(64) for _ in range(num_clusters)]
            for _ in range(cluster_size)
        }
    )


def make_fingerprint_df(spark, fingerprints):
    return create_local_frame(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint long"
    )


def weighted_simhash(text):
    bit_totals = [0] * 64
    for word, count in Counter(split_words((text or "").lower())).items():
        word_hash, weight = (
            xxh64_intdigest(word.encode(), 42),
            min(len(word), 12) * count.bit_length(),
        )
        bit_totals = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_totals)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_totals) if total > 0)
    )


def test_edge_case_fingerprints_match_reference_without_python_udfs(
    odd_docs, documents
):
    fingerprints_df = fingerprint_texts(odd_docs)
    assert sort_rows_null_safe(fingerprints_df.collect()) == sort_rows_null_safe(
        {
            (row["doc_id"], weighted_simhash(row["text"]))
            for row in make_edge_case_rows()
        }
    )
    assert "Python" not in get_executed_plan(fingerprints_df)
    assert find_near_duplicate_pairs(fingerprint_texts(documents([]))).isEmpty()


def test_hamming_distance_increases_with_fraction_of_changed_text(documents):
    base_words = prose(1, 800).split()
    other_words = prose(2, 800).split()
    texts = [
        " ".join(base_words[num_changed:] + other_words[:num_changed])
        for num_changed in (0, 4, 200, 800)
    ]
    original, *variants = [
        row.fingerprint
        for row in fingerprint_texts(documents(texts)).orderBy("doc_id").collect()
    ]
    near_distance, edited_distance, unrelated_distance = (
        hamming_distance(original, variant) for variant in variants
    )
    assert near_distance <= 4 < edited_distance < unrelated_distance


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile_rows"),
    [(3, 2, 512), (3, 3, 10), (6, 1, 25), (2, None, 512)],
)
def test_search_finds_each_pair_exactly_once(spark, radius, key_blocks, tile_rows):
    values = make_clustered_fingerprints(4, 90, 5)
    expected = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= radius
    ]
    fingerprints_df = make_fingerprint_df(spark, [*values, *values[:50], None])
    assert (
        sort_rows_null_safe(
            find_near_duplicate_pairs(
                fingerprints_df, radius, key_blocks, tile_rows
            ).collect()
        )
        == sort_rows_null_safe(expected)
        != []
    )
    counts = dict(
        count_neighbours(fingerprints_df, radius, key_blocks, tile_rows).collect()
    )
    assert counts == Counter(value for pair in expected for value in pair[:2])


def test_skewed_bucket_is_split_into_small_cells(spark):
    cells_df = assign_candidate_cells(
        make_fingerprint_df(spark, range(1000)), radius=3, key_blocks=1, tile_rows=100
    )
    assert (
        max(row["count"] for row in cells_df.groupBy(*CELL_COLUMNS).count().collect())
        < 260
    )


@pytest.mark.parametrize(("radius", "comparisons_per_row"), [(3, 16), (4, 512)])
def test_bucket_size_is_bounded_up_to_a_trillion_fingerprints(
    radius, comparisons_per_row
):
    counts = [0, *(10**exponent for exponent in range(13))]
    block_counts = [
        choose_key_block_count(count, radius, comparisons_per_row) for count in counts
    ]
    assert (
        block_counts == sorted(block_counts)
        and block_counts[0] == 2
        and block_counts[-1] <= 5
    )
    bucket_sizes = [
        count >> 64 * blocks // (radius + blocks)
        for count, blocks in zip(counts, block_counts)
    ]
    assert max(bucket_sizes) <= 2 * comparisons_per_row


def test_rejects_radius_too_large_for_fingerprint_width(spark):
    with pytest.raises(ValueError, match="does not fit"):
        find_near_duplicate_pairs(make_fingerprint_df(spark, [1]), radius=63)
