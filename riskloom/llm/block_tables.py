"""Candidate generation: group 64-bit fingerprints that may lie within a Hamming radius into cells of bounded size.

The bits are split into ``radius + key_blocks`` blocks. Two fingerprints within the radius match on at least
``key_blocks`` whole blocks, so there is one table for each permutation that moves that many blocks to the
front, and the two share a prefix in at least one table. The prefix is extracted with a bit mask, which groups
fingerprints exactly as permuting them would.
"""

import math
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.frames import broadcast_if_small
from riskloom.sources.scratch import materialize

FINGERPRINT_BITS = 64
CELL_COLUMNS = ["table", "prefix", "low_tile", "high_tile"]


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def choose_key_block_count(
    num_fingerprints: int, radius: int, comparisons_per_row: int
) -> int:
    """Return the key block count that minimizes the cost of searching ``num_fingerprints`` distinct fingerprints.

    More key blocks mean more tables to shuffle, but longer prefixes with fewer collisions. With a fixed block count,
    comparisons would grow quadratically with the input. ``comparisons_per_row`` is the number of comparisons that
    cost as much as shuffling one row. A single block is never chosen, because texts in the same language collide
    too often on such a short prefix.
    """

    def cost_per_fingerprint(key_blocks: int) -> float:
        num_blocks = radius + key_blocks
        return math.comb(num_blocks, key_blocks) * (
            comparisons_per_row
            + num_fingerprints / 2 ** (FINGERPRINT_BITS * key_blocks / num_blocks)
        )

    if not 0 <= radius <= FINGERPRINT_BITS - 2:
        raise ValueError(f"A radius of {radius} does not fit {FINGERPRINT_BITS} bits.")
    return min(range(2, FINGERPRINT_BITS - radius + 1), key=cost_per_fingerprint)


def build_table_masks(radius: int, key_blocks: int) -> Column:
    """Build an array column with the prefix bit mask of each table."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"A radius of {radius} with {key_blocks} key blocks does not fit {FINGERPRINT_BITS} bits."
        )
    block_masks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(
            FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)
        )
    ]
    signed_masks = [
        int.from_bytes(sum(key_masks).to_bytes(8), signed=True)
        for key_masks in combinations(block_masks, key_blocks)
    ]
    return F.lit(signed_masks).cast("array<long>")


def assign_candidate_cells(
    fingerprints: DataFrame, radius: int, key_blocks: int, tile_rows: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and cell it belongs to, with the ``CELL_COLUMNS`` and its own ``tile``.

    ``fingerprints`` must be distinct and is read twice. Each (table, prefix) bucket is a single cell unless it has
    more than ``tile_rows`` members. Such skewed buckets are salted into tiles of about that size, and every pair of
    tiles, as well as each tile alone, forms a cell. No candidate is lost, and no task gets an entire skewed bucket.
    """
    entries = fingerprints.select(
        "fingerprint",
        F.posexplode(build_table_masks(radius, key_blocks)).alias("table", "mask"),
    )
    entries = entries.select(
        "fingerprint",
        "table",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("prefix"),
    )
    buckets = entries.groupBy("table", "prefix").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_buckets = materialize(buckets.filter(F.col("tiles") > 1))
    num_tiles = F.coalesce("tiles", F.lit(1))
    return (
        entries.join(broadcast_if_small(skewed_buckets), ["table", "prefix"], "left")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "partner"),
                "high_tile": F.greatest("tile", "partner"),
            }
        )
        .select(*CELL_COLUMNS, "tile", "fingerprint")
    )
