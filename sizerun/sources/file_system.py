"""Hadoop FileSystem helpers for file operations that PySpark doesn't expose."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of folders that match a glob pattern and have a `_SUCCESS` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    markers = file_system.globStatus(marker_glob) or ()
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A uniquely named folder under `parent`, deleted by `remove` or on exit. `parent` is kept."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/stage-{uuid.uuid4().hex}"
        self._file_system, self._folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
