"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 32


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute, with a scheme and no trailing slash."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files in parallel to new paths on the same file system."""

    def move_file(source: str) -> None:
        fs, hadoop_path = locate(spark, source)
        if not fs.rename(hadoop_path, locate(spark, targets[source])[1]):
            raise OSError(f"{source} could not be moved to {targets[source]}")

    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(move_file, targets))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if the path already exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()
