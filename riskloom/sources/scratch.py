"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.functions.sql_text import identifier
from riskloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        root = files.make_temporary_folder(
            spark, f"file://{tempfile.gettempdir()}", "riskloom"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_checkpoint_root(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint to avoid recomputing a result that is read more than once."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Stage ``df`` as a temporary Parquet table so downstream reads can use column and partition pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'staged')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(df.schema).parquet(path).select(*map(identifier, df.columns))
    )
