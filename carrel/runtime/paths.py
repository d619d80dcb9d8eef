"""Path utilities for any file system supported by the session's Hadoop configuration."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified Hadoop path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location as Spark reports it: absolute, with a scheme and no trailing slash."""
    return hadoop_path(spark, location)[1].toString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, path = hadoop_path(spark, location)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder. This is atomic on a file system, but moves one file at a time on an object store."""
    filesystem, path = hadoop_path(spark, source)
    if not filesystem.rename(path, hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's immediate subfolders, sorted by name."""
    filesystem, path = hadoop_path(spark, folder)
    return sorted(
        status.getPath().toString()
        for status in filesystem.listStatus(path)
        if status.isDirectory()
    )
