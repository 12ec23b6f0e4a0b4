"""File utilities for any Hadoop-compatible file system (local, HDFS, object store)."""

from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a fully written folder to its final path to publish it atomically."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it is absent."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text_line(spark: SparkSession, path: str, text: str) -> None:
    """Write a single line of text to a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_text_line(spark: SparkSession, path: str) -> str:
    """Read the line written by ``write_text_line``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode().rstrip("\n")
    finally:
        stream.close()
