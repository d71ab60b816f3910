"""Test generic operators against brute-force implementations on data with nulls, ties and skewed keys."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.errors import InvalidDataError
from riskloom.operators import binning, curves
from riskloom.operators.frames import (
    MAX_BROADCAST_CELLS,
    broadcast_if_small,
    collect_bounded,
    create_local_frame,
)
from riskloom.operators.joins import build_key_filter, look_up
from riskloom.operators.ordered import exact_percentiles, with_running_totals
from riskloom.operators.ranking import deduplicate_by_min
from riskloom.operators.split import stratified_split
from riskloom.sources.schemas import column_names
from tests.support import (
    assert_same_rows,
    average_precision,
    get_executed_plan,
    roc_auc,
)


@pytest.fixture
def frame(spark):
    def create_df(rows, schema):
        names = column_names(schema)
        return create_local_frame(
            spark, [dict(zip(names, row)) for row in rows], schema
        ).repartition(4)

    return create_df


def max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(F.spark_partition_id()).collect()).values()
    )


def test_assert_same_rows_detects_differences(frame):
    df = frame([("a", 1.0), ("b", None)], "key string, value double")
    for other_rows in (
        [("a", 1.0)],
        [("a", 1.0), ("c", None)],
        [("a", 1.000001), ("b", None)],
        [("a", 1.0), ("b", 0.0)],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(df, frame(other_rows, "key string, value double"))


def test_deduplicate_by_min_keeps_whole_row_with_nulls_last(frame):
    rows = [
        (1, None, 0),
        (1, "b", 1),
        (1, "a", None),
        (1, "a", 9),
        (None, "z", 1),
        (None, "z", 1),
        (2, None, None),
    ]
    deduplicated_df = deduplicate_by_min(
        frame(rows, "key int, text string, number int"), ["key"]
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [(1, "a", 9), (None, "z", 1), (2, None, None)]
    )


def test_running_totals_accumulate_across_partitions_and_distribute_skewed_group(
    frame, many_slices
):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 20 + ["cold", None]), step, rng.randint(0, 9))
        for step in range(3000)
    ]
    df = frame(rows, "key string, step int, amount long")
    result_df = with_running_totals(df, ["key"], "step", ["amount"], descending=True)

    totals, expected = Counter(), {}
    for key, step, amount in reversed(rows):
        totals[key] += amount
        expected[step] = totals[key]
    assert {
        row.step: (row.running_amount, row.total_amount) for row in result_df.collect()
    } == {step: (expected[step], totals[key]) for key, step, _ in rows}
    assert max_partition_size(result_df.filter("running_amount >= 0")) < len(rows) * 0.6
    # The full data is shuffled once, above the union; exchanges below it move only one row per slice.
    above_union, below_union = get_executed_plan(result_df).split("Union")
    assert (
        above_union.count("Exchange") == 1
        and "Exchange" not in below_union.split("Scan ExistingRDD")[0]
    )


def test_exact_percentiles_use_nearest_rank(frame, many_slices):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([0.0, rng.gauss(0, 1)]) for _ in range(size)]
        for size in (1, 2, 100, 101, 777)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    result = exact_percentiles(
        frame(rows, "size int, value double"), ["size"], [1, 50, 99]
    ).collect()
    assert {row.size: (row.value_count, row.percentiles) for row in result} == {
        size: (
            size,
            [
                sorted(values)[math.ceil(size * percent / 100) - 1]
                for percent in (1, 50, 99)
            ],
        )
        for size, values in groups.items()
    }


@pytest.mark.parametrize("sizes", [(10, 1, 0), (4, 5, 11), (40_000, 9_999, 7)])
def test_stratified_split_matches_full_sort(frame, sizes):
    def signed_hash(text):
        return int.from_bytes(
            xxhash.xxh64(text.encode(), seed=42).digest(), signed=True
        )

    strata = {
        label: [f"é{label}-{number}" for number in range(size)]
        for label, size in zip((0, 1, None), sizes)
    }
    expected = {
        loan_id: (
            "train"
            if position / len(ids) < 0.8
            else "validation" if position / len(ids) < 0.9 else "test"
        )
        for ids in strata.values()
        for position, loan_id in enumerate(sorted(ids, key=signed_hash))
    }
    df = frame(
        [(loan_id, label) for label, ids in strata.items() for loan_id in ids],
        "id string, label int",
    )
    split_col = stratified_split(
        df, "id", "label", (0, 1, None), {"train": 80, "validation": 10, "test": 10}
    )
    assert dict(df.select("id", split_col).collect()) == expected


def test_look_up_salts_skewed_key_and_matches_left_join(
    frame, many_slices, no_auto_broadcast
):
    df = frame(
        [(n, "hot" if n % 4 else f"k{n % 400}") for n in range(4000)] + [(-1, None)],
        "id int, key string",
    )
    lookup_dfs = [
        frame([("hot", 1), ("k4", 2), (None, 3)], "key string, a int"),
        frame([("k8", 4)], "key string, b int"),
    ]
    salted_df = look_up(df, lookup_dfs, ["key"], "id", rows_per_salt=50)
    assert_same_rows(
        salted_df,
        df.join(lookup_dfs[0], "key", "left").join(lookup_dfs[1], "key", "left"),
    )
    assert max_partition_size(salted_df) < 1200


def test_key_filter_broadcasts_only_below_row_limit(frame):
    keys_df = frame([("a",), ("a",), ("b",)], "key string")
    source_df = frame([(" a",), ("b ",), ("c",)], "raw string")
    assert {
        row.raw
        for row in build_key_filter(keys_df, ["key"])(
            source_df, [F.trim("raw")]
        ).collect()
    } == {" a", "b "}
    in_range_df = build_key_filter(keys_df, ["key"], max_rows=2)(
        source_df.union(frame([("ab",)], "raw string")), [F.trim("raw")]
    )
    assert {row.raw for row in in_range_df.collect()} == {
        " a",
        "ab",
        "b ",
    } and "Join" not in get_executed_plan(in_range_df)


def test_key_filter_broadcast_is_compact_with_no_false_negatives(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    filtered_df = build_key_filter(spark.range(0, 120_000, 10), ["id"])(
        spark.range(120_000), ["id"]
    )
    assert filtered_df.columns == ["id"] and max(broadcast_sizes) <= 2001
    assert (
        filtered_df.filter("id % 10 = 0").count() == 12_000
        and filtered_df.count() < 15_000
    )


def test_key_filter_stays_selective_with_millions_of_keys(spark):
    filtered_df = build_key_filter(spark.range(0, 21_000_000, 10), ["id"])(
        spark.range(100_000), ["id"]
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 13_000
    )


def test_collect_and_broadcast_enforce_size_limits(spark, no_auto_broadcast):
    df = spark.range(5)
    assert len(collect_bounded(df, "rows", limit=5)) == 5
    with pytest.raises(InvalidDataError, match="at most 4 rows"):
        collect_bounded(df, "rows", limit=4)
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(9).join(broadcast_if_small(df, 5), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        spark.range(9).join(broadcast_if_small(df, MAX_BROADCAST_CELLS + 1), "id")
    )


def test_baselines_have_interpolated_cuts_and_right_closed_bins(frame, many_slices):
    rng = random.Random(4)
    groups = {
        "even": [float(value) for value in range(101)],
        "spread": [rng.gauss(0, 1) for _ in range(234)],
        "indicator": [0.0] * 9 + [1.0],
        "constant": [7.0],
        "spike": [3.0] * 98 + [4.0, 5.0],
    }
    expected_cuts = {
        name: np.quantile(groups[name], np.arange(1, 10) / 10).tolist()
        for name in ("even", "spread")
    }
    expected_cuts |= {"indicator": [0.5], "constant": [0.5], "spike": [3.0]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    baselines = binning.fit_baselines(
        frame(rows, "name string, value double"), ["name"]
    ).collect()
    assert len(baselines) == len(groups)
    for row in baselines:
        values = groups[row.name]
        assert row.cuts == pytest.approx(expected_cuts[row.name])
        assert (
            row.bin_counts
            == np.bincount(
                np.searchsorted(row.cuts, values), minlength=len(row.cuts) + 1
            ).tolist()
        )
        assert (row.mean, row.stddev) == pytest.approx(
            (np.mean(values), np.std(values))
        )


def make_grouped_outcomes(frame, groups):
    rows = [
        (name, score, label)
        for name, (scores, labels) in groups.items()
        for score, label in zip(scores, labels)
    ]
    return curves.to_label_counts(
        frame(rows, "name string, default_probability double, label int"), ["name"]
    )


def make_noisy_scores(rng, size, width=1.0):
    probabilities = [rng.random() for _ in range(size)]
    return [0.5 + (p - 0.5) * width for p in probabilities], [
        int(rng.random() < p) for p in probabilities
    ]


def test_ranking_metrics_match_reference_implementations(frame, many_slices):
    scores, labels = make_noisy_scores(random.Random(5), 900)
    groups = {
        "example": ([0.9, 0.8, 0.7, 0.7, 0.4, 0.2, 0.1], [1, 0, 1, 0, 1, 0, 0]),
        "distinct": (scores, labels),
        "tied": ([round(score, 1) for score in scores], labels),
        "one label": ([0.2, 0.4], [1, 1]),
    }
    curve_df = curves.build_score_curve(make_grouped_outcomes(frame, groups), ["name"])
    result = {
        row.name: (row.roc_auc, row.pr_auc)
        for row in curves.compute_ranking_metrics(curve_df, ["name"]).collect()
    }
    assert result.pop("one label") == (None, None)
    assert result["example"] == pytest.approx((17 / 24, 0.7))
    for name, metrics in result.items():
        assert metrics == pytest.approx(
            (roc_auc(*groups[name]), average_precision(*groups[name]))
        )


def test_estimated_metrics_stay_within_tolerance_when_scores_share_one_bin(frame):
    rng = random.Random(6)
    groups = {
        "spread": make_noisy_scores(rng, 3000),
        "crowded": make_noisy_scores(rng, 500, width=1e-7),
        None: ([0.30001, 0.30002, 1.0], [0, 1, 0]),
    }
    estimates = curves.estimate_ranking_metrics(
        make_grouped_outcomes(frame, groups), ["name"]
    ).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        exact = (roc_auc(*groups[row.name]), average_precision(*groups[row.name]))
        assert (row.roc_auc, row.pr_auc) == pytest.approx(exact, abs=0.01)


def test_sweep_thresholds_flags_scores_at_threshold_but_not_below(frame):
    scores = [
        score
        for percent in range(101)
        for score in (percent / 100, math.nextafter(percent / 100, 0))
    ]
    sweep = curves.sweep_thresholds(
        make_grouped_outcomes(frame, {"only": (scores, [1, 0] * 101)}), ["name"]
    ).collect()
    assert {row.threshold_percent: (row.tp, row.fp) for row in sweep} == {
        p: (101 - p, 100 - p) for p in range(10, 91)
    }
