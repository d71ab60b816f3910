"""Mix sources to target weights using balanced sampling.

If a source's target is 2.3 times its size, every document is included twice, and a third time with probability 0.3.
The cube method balances that sample so that it holds 0.3 of both the source's words and its documents.
It runs on groups of bounded size, and at most two undecided documents per group carry over to the next level,
so a very large source costs a few small extra levels instead of one oversized task. Planning shuffles no text.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import cube_sampling
from riskloom.llm.rows import content_key, replicate_rows
from riskloom.llm.tasks import prepare_workers
from riskloom.llm.text import words
from riskloom.operators.frames import collect_bounded, create_local_frame, union_all
from riskloom.sources.scratch import materialize

type Weights = Mapping[str | None, float] | Callable[
    [list[str | None]], Mapping[str | None, float]
]


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each target at ``max_repeats`` times its size and redistributing excess."""
    targets = [Fraction(0)] * len(sizes)
    eligible = [i for i, weight in enumerate(weights) if weight > 0]
    remaining = Fraction(total)
    remaining_weight = sum(Fraction(weights[i]) for i in eligible)
    for i in sorted(eligible, key=lambda i: sizes[i] / Fraction(weights[i])):
        targets[i] = min(
            remaining * Fraction(weights[i]) / remaining_weight,
            Fraction(max_repeats * sizes[i]),
        )
        remaining = remaining - targets[i]
        remaining_weight = remaining_weight - Fraction(weights[i])
    return targets


def _sample_group(units: pa.Table) -> pa.Table:
    """Run the cube method's flight phase on one group, plus the landing phase if it is the source's final group."""
    units = units.sort_by("draw")
    (first_row,) = units.slice(0, 1).to_pylist()
    inclusion_probs = cube_sampling.draw_cube_sample(
        units["chance"].to_numpy(),
        units["size"].to_numpy(),
        np.random.default_rng(abs(first_row["draw"])),
        final=first_row["groups"] == 1,
        negligible=first_row["target"] / 100,
    )
    return units.drop_columns("chance").append_column(
        "chance", pa.array(inclusion_probs)
    )


def _draw_balanced_sample(
    units: DataFrame, max_units: int, group_rows: int, seed: int
) -> DataFrame:
    """Resolve each unit's inclusion probability, ``chance``, to 0 or 1.

    The ``left`` column is an upper bound on the number of undecided units in the unit's source.
    """
    prepare_workers(units.sparkSession)
    decided_by_level = []
    is_decided = F.col("chance").isin(0.0, 1.0)
    while True:
        row_hash = F.xxhash64("key", F.lit(seed), F.lit(len(decided_by_level)))
        bucketed = units.withColumns(
            {"draw": row_hash, "groups": F.ceil(F.col("left") / group_rows)}
        )
        bucketed = bucketed.withColumn("group", F.pmod("draw", "groups"))
        sampled = bucketed.groupBy("source", "group").applyInArrow(
            _sample_group, bucketed.schema
        )
        if max_units <= group_rows:
            return union_all([*decided_by_level, sampled])
        sampled = materialize(sampled)
        decided_by_level.append(sampled.filter(is_decided))
        units = sampled.filter(~is_decided).withColumn("left", 2 * F.col("groups"))
        max_units = 2 * -(-max_units // group_rows)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    group_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``copies`` in the mix, with ``size``, ``source_size``, ``target``, ``taken`` and ``key``.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated across sources by ``weights``:
    either a mapping, in which missing sources have weight 0, or a function that builds one from the sources sorted
    in code-point order, nulls last. A source's sampled word count differs from its target by at most half a
    document, usually a small one. The sample depends only on the rows and the seed, not on partitioning or on ties
    in size. One row per source is collected to the driver, up to a limit of 100,000.

    A null source is treated as a regular source, and a null or empty text has size 0. Long texts are counted and
    sampled without truncation. Rows with null ids and duplicate rows each get an output row, other columns are
    ignored, and empty input returns an empty result.
    """
    if group_rows < 8:
        raise ValueError(
            "Groups of fewer than 8 rows would hardly shrink from level to level."
        )
    word_count = F.size(words("text")).cast("long").alias("size")
    units = materialize(
        docs.select(content_key("source", "text").alias("key"), "source", word_count)
    )
    source_totals = collect_bounded(
        units.groupBy("source").agg(F.sum("size"), F.count("*")), "sources"
    )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    sources, sizes, counts = ([row[i] for row in source_totals] for i in range(3))

    weights = weights(sources) if callable(weights) else weights
    targets = allocate_targets(
        sizes,
        [weights.get(source, 0) for source in sources],
        share * sum(sizes),
        max_repeats,
    )
    records = [
        {
            "name": name,
            "source_size": size,
            "left": count,
            "target": float(target),
            "rate": float(target / (size or 1)),
        }
        for name, size, count, target in zip(sources, sizes, counts, targets)
    ]
    schema = "name string, source_size long, left long, target double, rate double"
    sampling_rates = F.broadcast(create_local_frame(docs.sparkSession, records, schema))
    units = units.join(sampling_rates, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )
    sampled = _draw_balanced_sample(
        units.withColumn("chance", F.col("rate") % 1),
        max(counts, default=0),
        group_rows,
        seed,
    )
    return sampled.withColumn(
        "copies", F.floor("rate") + F.col("chance").cast("long")
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.expr("copies * size AS taken"),
        "copies",
        "source",
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row of ``docs`` as specified by ``plan``, preserving all columns."""
    copies_by_key = plan.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return replicate_rows(docs, content_key("source", "text"), copies_by_key)
