"""Helpers for reading and writing small files through Spark's Hadoop FileSystem API."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def count_files_larger_than(spark: SparkSession, path: str, size_bytes: int) -> int:
    """Recursively count the files at ``path`` larger than ``size_bytes``, without opening them."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.getContentSummary(hadoop_path).getLength() <= size_bytes:
        return 0
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.filter(files_df["length"] > size_bytes).count()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse the JSON file at ``path``, or return None if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write a JSON file atomically, so readers never see a partial write."""
    write_bytes(spark, path, json.dumps(data, indent=2, allow_nan=False).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path, then rename it into place."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path):
        # HDFS and object stores require the OVERWRITE option to rename onto an existing file.
        rename_enum = _get_hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _get_hadoop_class(spark, "FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(temp_path, hadoop_path, options)
    elif not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}.")
