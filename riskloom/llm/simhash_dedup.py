"""Near-duplicate detection using SimHash over word shingles, bit-sliced comparison and connected components.

Fingerprints are deduplicated before the search. Each task compares the fingerprints within its cells and emits a
spanning forest instead of all pairs, so neither exact nor near duplicates make the output grow quadratically.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.bit_planes import find_pairs_in_cells, pack_bits, unpack_bits
from riskloom.llm.block_tables import (
    FINGERPRINT_BITS,
    CELL_COLUMNS,
    assign_candidate_cells,
    choose_key_block_count,
)
from riskloom.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    iter_star_batches,
)
from riskloom.llm.rows import content_key, replicate_rows
from riskloom.llm.tasks import apply_sliced, map_batches
from riskloom.llm.text import null_to_empty
from riskloom.operators.joins import look_up
from riskloom.sources.scratch import materialize

HASH_SEED = 42
# The largest batch that cannot overflow the 16-bit counters.
SHINGLE_BATCH_SIZE = 65_535
# Rough estimate of the cost of shuffling one row, measured in bit-sliced comparisons.
COMPARISONS_PER_ROW = 512


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a long: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Repeated shingles count each time, and text shorter
    than ``shingle_words`` forms a single shingle. Ties leave the bit unset, and null or blank text hashes to zero.
    """

    def shingle_simhash(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text, shingle_words) for text in texts.to_pylist()]
        )
        return pa.array(pack_bits(bits).view(np.int64))

    return apply_sliced(shingle_simhash, null_to_empty(text).cast("binary"), "long")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    key_blocks: int | None = None,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return edges over distinct fingerprints with the same connectivity as all pairs within Hamming distance ``radius``.

    By default ``key_blocks`` is chosen from the fingerprint count. Neither it nor ``tile_rows`` affects connectivity.
    """

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffered = np.empty((2, 0), np.int64)
        for batch in batches:
            buffered = np.concatenate(
                [buffered, [column.to_numpy() for column in batch.columns]], axis=1
            )
            # Keep the last cell buffered, since it may continue in the next batch.
            complete, buffered = np.split(
                buffered, np.searchsorted(buffered[0], buffered[0, -1:]), axis=1
            )
            yield from find_pairs_in_cells(*complete, radius)
        yield from find_pairs_in_cells(*buffered, radius)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return iter_star_batches(iter_pairs(batches))

    key_blocks = key_blocks or choose_key_block_count(
        fingerprints.count(), radius, COMPARISONS_PER_ROW
    )
    cells = assign_candidate_cells(fingerprints, radius, key_blocks, tile_rows)
    cells = cells.select(F.xxhash64(*CELL_COLUMNS).alias("cell"), "fingerprint")
    return map_batches(
        cells.repartition("cell").sortWithinPartitions("cell", "fingerprint"),
        find_partition_edges,
        EDGE_SCHEMA,
    )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the minimum key in its component as ``leader``."""
    fingerprints = materialize(
        docs.select(content_key("text"), simhash("text", shingle_words)).toDF(
            "key", "fingerprint"
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = find_connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    leaders = materialize(with_roots.groupBy("root").agg(F.min("key").alias("leader")))
    leader_lookup = materialize(
        look_up(with_roots, [leaders], ["root"], "fingerprint").select(
            "fingerprint", "leader"
        )
    )
    return look_up(fingerprints, [leader_lookup], ["fingerprint"], "key")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see :func:`simhash`) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. Null and blank texts have fingerprint zero and are matched like any other;
    long texts are not truncated. Duplicate rows share a component. Null ids sort first, so a component containing one
    has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    with_leaders = _with_component_roots(docs, shingle_words, radius)
    return with_leaders.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep only the row with the minimum id in each :func:`find_near_duplicate_groups` group, with all its columns.

    Ties on id are broken by a hash of the text, and exact duplicates are reduced to one row.
    """
    with_leaders = _with_component_roots(docs, shingle_words, radius)
    copy_counts = with_leaders.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.max(F.col("key") == F.col("leader")).cast("int").alias("copies"),
    )
    return replicate_rows(docs, content_key("text"), copy_counts)
