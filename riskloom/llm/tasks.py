"""Running numpy and Arrow code inside Spark tasks, on slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import riskloom
from riskloom.sources import files
from riskloom.sources.scratch import create_scratch_folder

ARCHIVE_NAME = "riskloom-code.zip"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_SIZE = 1 << 20
_WORKER_SETUP_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Send the library to the executors, which need not have it installed, and keep their Arrow batches small.

    Spark's default batch of 10,000 texts is held several times over, in the JVM and in Python. The smaller size
    stays set for the session, unless the user has chosen one.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    package = Path(riskloom.__file__).parent
    content = io.BytesIO()
    with _WORKER_SETUP_LOCK:
        # A library that is not a folder came in an archive, which was submitted with the application.
        if not package.is_dir() or any(
            path.endswith(ARCHIVE_NAME) for path in context.listFiles
        ):
            return
        with zipfile.ZipFile(content, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code')}/{ARCHIVE_NAME}"
        files.write_bytes(spark, path, content.getvalue())
        context.addPyFile(path)


def iter_slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive ranges of items whose sizes add up to at most ``budget``; a larger item stands alone."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_array_slices(values: pa.Array, budget: int = SLICE_SIZE) -> Iterator[slice]:
    """Ranges of texts or lists with about ``budget`` bytes or entries each. No value is cut."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return iter_slices_by_size(sizes.fill_null(0).to_numpy() + 1, budget)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of some consecutive runs, its run and its position in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def to_code_points(text: str) -> np.ndarray:
    """A text as an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log-odds of any size."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def apply_sliced(
    compute: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    budget: int = SLICE_SIZE,
) -> Column:
    """A column computed from texts or lists by ``compute``, which gets one slice of them at a time."""
    prepare_workers(SparkSession.active())

    def sliced(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [compute(batch[part]) for part in iter_array_slices(batch, budget)]
        )
        # A worker outlives its task, and would hold on to its peak while it waits for the next.
        pa.default_memory_pool().release_unused()
        return result

    sliced.__name__ = compute.__name__
    return F.arrow_udf(sliced, return_type)(values)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for functions of this library."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(compute, schema)


def sum_over_partitions(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """The sum of the vectors that ``summarize`` makes of each partition. Spark adds them; only the sum is collected."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = summarize(batches).astype(np.float64).ravel()
        slots = np.flatnonzero(vector)
        yield pa.record_batch({"slot": slots, "value": vector[slots]})

    summed = (
        map_batches(rows, entries, "slot long, value double")
        .groupBy("slot")
        .agg(F.sum("value").alias("value"))
    )
    collected = summed.toArrow()
    total = np.zeros(size)
    total[collected["slot"].to_numpy()] = collected["value"].to_numpy()
    return total
