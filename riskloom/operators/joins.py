"""Join helpers for large tables: pre-filtering by join key and salting hot keys to handle skew."""

import random
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import literal_array

ROWS_PER_SALT = 50_000
MAX_HOT_KEYS = 10_000
# The Bloom filter uses one 64-bit word per KEYS_PER_WORD keys, up to a size limit. Each key sets bits in one word.
KEYS_PER_WORD = 6
MAX_FILTER_WORDS = 1_000_000
BITS_PER_KEY = 4
BIT_PATTERNS = 1 << 10
# Above this key count, even the largest filter would pass most non-matching keys as false positives.
MAX_FILTERED_KEYS = 30 * MAX_FILTER_WORDS


def _compute_key_range(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, Callable[[Sequence[Column | str]], Column]]:
    """Return the row count and a function that checks key values against each key's min/max range in ``df``."""
    row_count, *bounds = df.agg(
        F.count("*"), *[F.array(F.min(key), F.max(key)) for key in keys]
    ).first()

    def is_in_range(key_values: Sequence[Column | str]) -> Column:
        values = [
            F.col(value) if isinstance(value, str) else value for value in key_values
        ]
        return reduce(
            and_,
            [value.between(*key_bounds) for value, key_bounds in zip(values, bounds)],
        )

    return row_count, is_in_range


def build_range_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a min/max predicate covering all keys in ``df``, which Parquet scans can use for data skipping."""
    return _compute_key_range(df, keys)[1](keys)


def _bloom_bit_patterns() -> Column:
    """Precompute Bloom filter bitmasks so that each key needs one hash instead of one per bit."""
    sample = random.Random(0).sample
    return literal_array(
        [
            sum(1 << bit for bit in sample(range(63), BITS_PER_KEY))
            for _ in range(BIT_PATTERNS)
        ],
        "bigint",
    )


def build_key_filter(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_FILTERED_KEYS
) -> Callable[[DataFrame, Sequence[Column | str]], DataFrame]:
    """Return a function that takes a table and its join keys and drops rows that cannot match ``df``.

    This prunes most rows of a large table before they are parsed, aggregated or shuffled. It broadcasts a
    Bloom filter of the keys in ``df``, so some false positives remain. If ``df`` has more than ``max_rows``
    rows, only each key's min/max range is applied, which for a date key still skips whole months.
    """
    row_count, is_in_range = _compute_key_range(df, keys)
    if row_count > max_rows:
        return lambda table_df, key_values: table_df.filter(is_in_range(key_values))
    num_words = min(row_count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    patterns = _bloom_bit_patterns()

    def hash_to_word_and_mask(
        key_values: Sequence[Column | str],
    ) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key_values)
        word = F.shiftrightunsigned(F.shiftrightunsigned(key_hash, 32) * num_words, 32)
        return word, patterns[key_hash.bitwiseAND(BIT_PATTERNS - 1).cast("int")]

    word, mask = hash_to_word_and_mask(keys)
    bloom_df = F.broadcast(
        df.groupBy(word.alias("_word")).agg(
            F.bitwise_not(F.bit_or(mask)).alias("_unset")
        )
    )

    def apply_bloom_filter(
        table_df: DataFrame, key_values: Sequence[Column | str]
    ) -> DataFrame:
        word, mask = hash_to_word_and_mask(key_values)
        return table_df.join(
            bloom_df,
            (word == F.col("_word")) & (mask.bitwiseAND(F.col("_unset")) == 0),
            "left_semi",
        )

    return apply_bloom_filter


def look_up(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    id_col: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join lookup tables with one row per join key onto ``df``. Scans ``df`` twice.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregation,
    so hot keys are salted: their rows are distributed by a hash of ``id_col``, and the matching row of
    each lookup table is replicated once per salt. Only the most frequent keys are salted, to bound the
    broadcast size; any hot key left out has under 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
    """
    keys = list(keys)
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if hot_keys.num_rows:
        hot_keys, num_salts = F.broadcast(
            df.sparkSession.createDataFrame(hot_keys)
        ), F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(id_col), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        df = (
            df.join(hot_keys, keys, "left").withColumn("_salt", row_salt).drop("_salts")
        )
        lookups = [
            lookup.join(hot_keys, keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
            for lookup in lookups
        ]
        keys.append("_salt")
    for lookup in lookups:
        df = df.join(lookup, keys, "left")
    return df.drop("_salt")
