"""File operations that Spark doesn't provide, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that `location` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", location)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _open(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _open(spark, location)
    return fs.isFile(path)


def make_dir(spark: SparkSession, location: str) -> None:
    fs, path = _open(spark, location)
    fs.mkdirs(path)


def remove_tree(spark: SparkSession, location: str) -> None:
    """Delete a directory recursively. Only `ScratchSpace` calls this, on directories it created."""
    fs, path = _open(spark, location)
    fs.delete(path, True)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _open(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Rename a directory, failing if the destination already exists."""
    fs, path = _open(spark, destination)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_open(spark, location)[1], path):
        raise OSError(f"{location} can't be moved to {destination}")
