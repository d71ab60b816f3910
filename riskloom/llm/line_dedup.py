"""Deduplicate boilerplate lines shared by many documents, such as menus and licence notices.

Line hashes are shuffled instead of text. They are range-partitioned and sorted by document and position, one pass over
each sorted run finds its first occurrence, and the result is a run-length encoded keep bitmap per document.
Bitmaps can be persisted and applied the next time the texts are read. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import content_key, unique_column_name
from riskloom.llm.text import WHITE_SPACE, let, lower_ascii, null_to_empty
from riskloom.operators.frames import broadcast_if_small
from riskloom.sources.scratch import materialize

# Two independent 64-bit hashes: with 128 bits, a collision is very unlikely even among a trillion distinct lines.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _get_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash, document key and position of every line with a trimmed length of at least ``min_length``."""
    # Hash the text before the explode; otherwise the hash would be recomputed for every line.
    keyed_docs = docs.select(content_key("text").alias("key"), "text")
    lines = keyed_docs.select(
        "key", F.posexplode_outer(_split_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    return trimmed.withColumn("line", lower_ascii(F.col("line"))).select(
        *[
            F.xxhash64(F.lit(hash_col), "line").alias(hash_col)
            for hash_col in LINE_HASH_COLUMNS
        ],
        "key.*",
        "position"
    )


def _find_skewed_lines(occurrences: DataFrame) -> DataFrame:
    """Find lines with more occurrences than the average partition size; there are fewer of these than partitions.

    Each is salted across several ``runs``, so its first document and document count are pre-aggregated here.
    """
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_partition = occurrences.count() // n_partitions + 1
    salt_counts = occurrences.groupBy(*LINE_HASH_COLUMNS).agg(
        F.ceil(F.count("*") / rows_per_partition).alias("runs")
    )
    return materialize(
        occurrences.join(
            F.broadcast(salt_counts.filter(F.col("runs") > 1)), LINE_HASH_COLUMNS
        )
        .groupBy(*LINE_HASH_COLUMNS, "runs")
        .agg(
            F.max("doc_id").alias("first_doc"),
            F.count_distinct(F.struct("doc_id")).alias("documents"),
        )
    )


def find_lines_to_drop(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the ``doc_id``, text ``digest`` and ``position`` of each line that :func:`build_keep_bitmaps` drops."""
    occurrences = materialize(_get_line_occurrences(docs, min_length))
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("runs", F.lit(1)))
    sort_order = [F.desc("doc_id"), F.asc("position")]
    run_window = Window.partitionBy(*LINE_HASH_COLUMNS, "run").orderBy(sort_order[0])
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        occurrences.join(
            F.broadcast(_find_skewed_lines(occurrences)), LINE_HASH_COLUMNS, "left"
        )
        .withColumn("run", salt)
        .repartitionByRange(*LINE_HASH_COLUMNS, "run")
        .sortWithinPartitions(*LINE_HASH_COLUMNS, "run", *sort_order)
        .withColumn("nth_document", F.dense_rank().over(run_window))
        .withColumns(
            {
                "first_doc": F.coalesce(
                    "first_doc", F.first("doc_id").over(unbounded_window)
                ),
                "documents": F.coalesce(
                    "documents", F.max("nth_document").over(unbounded_window)
                ),
            }
        )
        .filter(
            (F.col("documents") >= min_documents)
            & ~F.col("doc_id").eqNullSafe(F.col("first_doc"))
        )
        .select("doc_id", "digest", "position")
    )


def _run_length_encode(dropped: Column) -> Column:
    """Encode distinct dropped line positions as alternating kept and dropped run lengths."""
    successors = F.transform(dropped, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(
            F.array_except(dropped, successors), F.array_except(successors, dropped)
        )
    )
    return let(
        boundaries,
        lambda ends: F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        ),
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the ``doc_id``, text ``digest`` and ``keep_runs`` of every document with lines to drop.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least ``min_length`` code points
    that occurs in at least ``min_documents`` documents is kept, including any repeats, only in the document with
    the largest id. ``keep_runs`` holds alternating kept and dropped run lengths, starting with a kept run; lines
    after the last run are kept.

    A null or empty text counts as one empty line, and long texts are not truncated. Rows that share an id count as
    one document, though each distinct text gets its own bitmap; a null id sorts lowest. Other columns are ignored,
    and empty input returns an empty result.
    """
    dropped_lines = find_lines_to_drop(docs, min_length, min_documents)
    positions_by_text = dropped_lines.groupBy("doc_id", "digest").agg(
        F.collect_set("position").alias("positions")
    )
    return positions_by_text.select(
        "doc_id", "digest", _run_length_encode(F.col("positions")).alias("keep_runs")
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Return every row of ``docs`` with the dropped lines removed from ``text``. ``bitmaps`` is evaluated twice.

    Texts without a bitmap, including nulls, are unchanged; a text with all lines dropped becomes empty. Other columns
    are preserved, except that ``with_counts`` adds or replaces ``n_lines`` (before dropping) and ``n_dropped``.
    """
    bitmap_col = unique_column_name(docs, "bitmap")
    n_cells = bitmaps.agg(F.sum(F.size("keep_runs") + 2)).first()[0] or 0
    lookup = bitmaps.select(
        F.struct(F.struct("doc_id", "digest").alias("key"), "keep_runs").alias(
            bitmap_col
        )
    )
    runs = F.col(bitmap_col)["keep_runs"]
    mask = F.flatten(
        F.transform(runs, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    kept_lines = let(
        mask,
        lambda keep: F.filter(
            _split_lines(), lambda _, i: F.coalesce(F.get(keep, i), F.lit(True))
        ),
    )
    n_dropped = F.aggregate(
        F.filter(runs, lambda _, i: i % 2 == 1),
        F.lit(0),
        lambda acc, length: acc + length,
    )
    updates = {
        "text": F.when(F.isnull(runs), F.col("text")).otherwise(
            F.concat_ws("\n", kept_lines)
        )
    }
    if with_counts:
        updates |= {
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.zeroifnull(n_dropped).cast("long"),
        }
    joined = docs.join(
        broadcast_if_small(lookup, n_cells),
        content_key("text") == F.col(bitmap_col)["key"],
        "left",
    )
    return joined.withColumns(updates).drop(bitmap_col)


def drop_shared_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    with_counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across a corpus by running :func:`build_keep_bitmaps` and then :func:`apply_bitmaps`."""
    return apply_bitmaps(
        docs,
        materialize(build_keep_bitmaps(docs, min_length, min_documents)),
        with_counts,
    )
