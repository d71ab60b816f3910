"""Tests for target allocation, cube sampling invariants and corpus mixing."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm import cube_sampling, queries
from riskloom.llm.mixing import apply_mix, plan_mix, allocate_targets
from riskloom.operators import frames
from tests.llm.corpora import sort_rows_null_safe, make_edge_case_rows, split_words


def test_redistributes_excess_from_capped_sources_by_weight():
    assert allocate_targets([10, 90, 900, 0], [5, 2, 1, 5], 1000, 3) == [
        30,
        270,
        700,
        0,
    ]
    assert allocate_targets([100, 100, 100], [3, 1, 0], 200, 3) == [150, 50, 0]
    assert allocate_targets([10, 10], [1, 1], 500, 3) == [30, 30]


@pytest.mark.parametrize("spread", [0, 0.1, 2])
def test_flight_phase_preserves_totals_and_leaves_at_most_two_units_undecided(spread):
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(3, spread, 5000).astype(int)
    initial_probs = rng.random(5000)
    flight_probs = cube_sampling.run_flight_phase(initial_probs, sizes, rng)
    assert cube_sampling.is_undecided(flight_probs).sum() <= 2
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (initial_probs.sum(), initial_probs @ sizes), rel=1e-7
    )
    selection = cube_sampling.run_landing_phase(flight_probs, sizes)
    assert set(selection) == {0, 1} and abs(
        (selection - initial_probs) @ sizes
    ) <= np.quantile(sizes, 0.9)


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.array([1, 2, 3, 5, 8, 13, 21, 90])
    inclusion_probs = np.linspace(0.1, 0.8, 8)
    flight_results = [
        cube_sampling.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1500)
    ]
    np.testing.assert_allclose(
        np.mean(flight_results, axis=0), inclusion_probs, atol=0.04
    )


@pytest.mark.parametrize(
    ("giants", "words_off"),
    [([4000], 60), ([9000, 3000], 60), ([100_000], 30_000 - 0.7 * 7200)],
)
def test_cube_sample_minimises_word_count_error_with_size_outliers(giants, words_off):
    sizes = np.array([120] * 60 + giants)
    for seed in range(10):
        selection = cube_sampling.draw_cube_sample(
            np.full(len(sizes), 0.3), sizes, np.random.default_rng(seed), final=True
        )
        assert (
            set(selection) <= {0, 1}
            and abs((selection - 0.3) @ sizes) <= words_off + 1e-6
        )


def test_each_source_is_within_tolerance_of_target(spark, corpus_dir, corpus):
    mix = (
        queries.source_mix(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[corpus.index]
    )
    assert (mix["size"] == corpus.text.map(split_words).map(len)).all() and (
        mix.taken <= 3 * mix["size"]
    ).all()
    sources = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        sources["size"] == sources.source_size
    ).all() and sources.target.sum() == pytest.approx(mix["size"].sum())
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 3 * sources["size"]
    ]
    np.testing.assert_allclose(target_per_weight, target_per_weight.max())
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.02)


# With 32 rows per group, the largest document is too large to balance, so the total may be off by half its size.
@pytest.mark.parametrize(("group_rows", "words_off"), [(128, 10), (32, 165 / 2)])
def test_large_source_is_balanced_hierarchically_regardless_of_partitioning(
    documents, group_rows, words_off
):
    sizes = np.random.default_rng(2).lognormal(2, 1, 1500).astype(int)
    docs = documents(
        {"doc_id": n, "text": "w " * size, "source": "web"}
        for n, size in enumerate(sizes)
    )
    input_dfs = docs, docs.repartition(5)
    plan_rows, repartitioned_rows = (
        plan_mix(df, {"web": 1}, share=1.3, group_rows=group_rows).collect()
        for df in input_dfs
    )
    assert sort_rows_null_safe(plan_rows) == sort_rows_null_safe(
        repartitioned_rows
    ) and {row.copies for row in plan_rows} == {1, 2}
    assert sum(row.copies for row in plan_rows) == pytest.approx(
        1.3 * len(sizes), abs=2
    )
    assert sum(row.taken for row in plan_rows) == pytest.approx(
        1.3 * sizes.sum(), abs=words_off
    )


@pytest.mark.parametrize("broadcast_limit", [0, frames.MAX_BROADCAST_CELLS])
def test_replicates_edge_case_rows_as_planned_and_handles_empty_input(
    odd_docs, documents, broadcast_limit, no_auto_broadcast, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_CELLS", broadcast_limit)
    plan_df = plan_mix(odd_docs, queries.source_weights)
    plan_rows = plan_df.collect()
    expected_copies = Counter()
    assert sort_rows_null_safe(row[:2] for row in plan_rows) == sort_rows_null_safe(
        (row["doc_id"], len(split_words(row["text"]))) for row in make_edge_case_rows()
    )
    for row in plan_rows:
        expected_copies[row.doc_id] += row.copies
    mixed_rows = apply_mix(odd_docs, plan_df).collect()
    assert (
        Counter(row.doc_id for row in mixed_rows) == expected_copies
        and expected_copies[50] == 9
        and set(mixed_rows) <= set(odd_docs.collect())
    )
    assert apply_mix(documents([]), plan_mix(documents([]), {})).isEmpty()
