"""Helpers for keying, sampling and replicating document rows with minimal shuffling of text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.text import deterministic_uniform
from riskloom.operators.frames import broadcast_if_small
from riskloom.sources.scratch import materialize


def content_key(*columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``columns`` to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(*columns).alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_by_label(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return a stratified sample of at most ``limit`` documents, balanced across labels where possible.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The result has ``doc_id``,
    ``label``, ``text`` and ``weight``, the number of labelled documents each row represents. Sampling is
    deterministic by id, and only the sampled texts are shuffled.
    """
    valid_labels = materialize(
        labels.select("doc_id", "label")
        .dropna()
        .join(docs, "doc_id", "left_semi")
        .distinct()
    )
    label_counts = valid_labels.groupBy("label").agg(F.count("*").alias("size"))
    label_counts = materialize(
        label_counts.orderBy(F.desc("size"), "label").limit(limit)
    )
    quota = limit // max(1, label_counts.count())
    sample_key = deterministic_uniform("doc_id")
    sampled_labels = (
        valid_labels.join(F.broadcast(label_counts), "label")
        # Downsample to about twice the quota first so that frequent labels do not skew the window partitions.
        .filter(sample_key * F.col("size") < 2 * quota + 50)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("label").orderBy(sample_key, "doc_id")
            ),
        )
        .filter(F.col("rank") <= quota)
        .select(
            "doc_id",
            "label",
            F.greatest(F.col("size") / quota, F.lit(1.0)).alias("weight"),
        )
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return materialize(
        sample.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))
    )


def replicate_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate or drop rows of ``docs`` to match the target count for each key.

    ``copy_counts`` gives the current count (``rows``) and target total (``copies``) for each ``key``. Rows with
    the same key are interchangeable, so all copies are made from one of them.
    """
    changes = materialize(copy_counts.filter(F.col("rows") != F.col("copies")))
    temp_name = unique_column_name(docs, "change")
    change = F.col(temp_name)
    change_structs = broadcast_if_small(
        changes.select(F.struct("*").alias(temp_name)), cells=4 * changes.count()
    )
    joined = docs.join(change_structs, key == change["key"], "left")
    if not changes.filter(F.col("rows") > 1).isEmpty():
        has_duplicate_key = F.coalesce(change["rows"] > 1, F.lit(False))
        joined = joined.filter(~has_duplicate_key).union(
            joined.filter(has_duplicate_key).dropDuplicates([temp_name])
        )
    copies = F.array_repeat(
        F.lit(0), F.coalesce(change["copies"], F.lit(1)).cast("int")
    )
    return joined.withColumn(temp_name, F.explode(copies)).drop(temp_name)
