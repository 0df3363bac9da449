"""File utilities built on the Hadoop FileSystem API, so any path can be on HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_files(spark: SparkSession, path: str) -> Iterator[list[str]]:
    """Recursively yield the relative path components of each file under `path`, including empty and hidden files.

    If `path` is a file, its name is the only component.
    """
    fs, hadoop_path = resolve_path(spark, path)
    prefix = qualify_path(spark, path).rstrip("/") + "/"
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        file_path = statuses.next().getPath().toString()
        yield (
            file_path.removeprefix(prefix).split("/")
            if file_path.startswith(prefix)
            else [file_path.rpartition("/")[2]]
        )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
