"""Weighted SimHash fingerprints of documents, and an exact search for those within a Hamming radius.

Every distinct term votes with its weight for or against each of 64 bits, according to its hash. Similar texts
get fingerprints that differ in few bits. Everything uses built-in functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.block_tables import (
    FINGERPRINT_BITS,
    CELL_COLUMNS,
    assign_candidate_cells,
    choose_key_block_count,
    build_table_masks,
)
from riskloom.llm.text import let, words
from riskloom.sources.scratch import materialize

# A term of this many characters, or more, has the full weight.
FULL_WEIGHT_LENGTH = 12
# A rough guess at how many comparisons inside an array cost as much as shuffling a row.
COMPARISONS_PER_ROW = 16


def _term_runs(text: Column) -> Column:
    """Each distinct lower-cased word as a ``term``, with the ``start`` and ``end`` of its run in the sorted words."""

    def runs(ordered: Column) -> Column:
        def with_ends(ends: Column) -> Column:
            return F.arrays_zip(
                F.array_distinct(ordered), F.concat(F.lit([0]), ends), ends
            )

        places = F.sequence(F.lit(1), F.size(ordered))
        return let(
            F.filter(
                places,
                lambda end: ~F.get(ordered, end - 1).eqNullSafe(F.get(ordered, end)),
            ),
            with_ends,
        )

    return let(F.sort_array(words(F.lower(text))), runs)


def fingerprint_texts(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys`` and the ``fingerprint`` of the whole ``text``, as a long. Equal texts get equal fingerprints.

    A term weighs its length times the number of binary digits of its count. Frequent words are short, so length
    stands in for rarity without tying a fingerprint to a corpus, and whole numbers add up alike in any order.

    Votes are summed inside the task that reads a text, so one row per document is shuffled. A bit is set if its
    votes sum to more than zero; a tie leaves it clear, and a null or empty text has the fingerprint zero. Rows that
    are equal in keys and text give one row, and keys may be null. Other columns are ignored, and no rows give no rows.
    """
    slots = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, F.xxhash64("text"), "text").toDF(
        *slots, "digest", "text"
    )
    terms = texts.select(
        *slots,
        "digest",
        F.inline_outer(_term_runs(F.col("text"))).alias("term", "start", "end"),
    )
    weight = f"least(length(term), {FULL_WEIGHT_LENGTH}) * length(bin(end - start))"
    votes = terms.selectExpr(
        *slots, "digest", "xxhash64(term) AS hash", f"coalesce({weight}, 0) AS weight"
    )

    # The weights of a text add up to no more than its length, so one sum has room for the votes for two bits.
    half = FINGERPRINT_BITS // 2
    sums = [
        F.expr(
            f"sum(weight * (shiftright(hash, {bit}) & {1 << half | 1})) AS for_{bit}"
        )
        for bit in range(half)
    ]
    in_favour = [
        f"(shiftright(for_{bit % half}, {bit - bit % half}) & {(1 << half) - 1})"
        for bit in range(FINGERPRINT_BITS)
    ]
    bits = [
        f"if(2 * {sum_for} - total > 0, shiftleft(1L, {bit}), 0L)"
        for bit, sum_for in enumerate(in_favour)
    ]
    tallies = votes.groupBy(*slots, "digest").agg(F.sum("weight").alias("total"), *sums)
    return tallies.selectExpr(*slots, " | ".join(bits)).toDF(*keys, "fingerprint")


def hamming_similarity(fingerprint: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts and about a half for unrelated ones."""
    return 1 - F.bit_count(fingerprint.bitwiseXOR(other)) / FINGERPRINT_BITS


def _build_neighbour_lists(
    fingerprints: DataFrame, radius: int, key_blocks: int | None, tile_rows: int
) -> DataFrame:
    """Rows of a ``fingerprint`` and some ``neighbours`` that together name each of its neighbours once."""
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    key_blocks = key_blocks or choose_key_block_count(
        distinct.count(), radius, COMPARISONS_PER_ROW
    )
    members = F.col("members")
    earlier_masks = F.slice(build_table_masks(radius, key_blocks), 1, F.col("table"))

    def neighbours(one: Column) -> Column:
        def is_reported_here(other: Column) -> Column:
            difference = one["fingerprint"].bitwiseXOR(other["fingerprint"])
            meet_here = (F.col("low_tile") == F.col("high_tile")) | (
                one["tile"] != other["tile"]
            )
            met_earlier = F.exists(
                earlier_masks, lambda mask: difference.bitwiseAND(mask) == 0
            )
            return (
                (F.bit_count(difference) <= radius)
                & (difference != 0)
                & meet_here
                & ~met_earlier
            )

        near = F.filter(members, is_reported_here)["fingerprint"]
        return F.struct(
            one["fingerprint"].alias("fingerprint"), near.alias("neighbours")
        )

    return (
        assign_candidate_cells(distinct, radius, key_blocks, tile_rows)
        .groupBy(*CELL_COLUMNS)
        .agg(F.collect_list(F.struct("fingerprint", "tile")).alias("members"))
        .filter(F.size(members) > 1)
        .select(F.inline_outer(F.transform(members, neighbours)))
        .filter(F.size("neighbours") > 0)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Every pair of different fingerprints within ``radius`` bits, once: ``fingerprint``, ``neighbour``, ``distance``.

    Documents with equal fingerprints form a class, which ``fingerprints`` itself lists, so copies are never
    expanded into pairs. Null fingerprints are ignored. ``key_blocks`` is by default fitted to the number of
    fingerprints; neither it nor ``tile_rows`` changes the result.
    """
    fingerprint = F.col("fingerprint")
    neighbour = F.col("neighbour")
    return (
        _build_neighbour_lists(fingerprints, radius, key_blocks, tile_rows)
        .select(fingerprint, F.explode("neighbours").alias("neighbour"))
        .filter(fingerprint < neighbour)
        .withColumn("distance", F.bit_count(fingerprint.bitwiseXOR(neighbour)))
    )


def count_neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """``n_neighbours`` of each ``fingerprint`` that occurs in :func:`near_pairs`, without making the pairs."""
    lists = _build_neighbour_lists(fingerprints, radius, key_blocks, tile_rows)
    return lists.groupBy("fingerprint").agg(
        F.sum(F.size("neighbours")).alias("n_neighbours")
    )
