"""Small-file operations on any file system Spark is configured for: local, HDFS or object storage."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = _get_hadoop_path_class(spark)
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names directly under ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/stage-{uuid.uuid4().hex}"
        self._made = _get_hadoop_path_class(spark)(self.path)
        self._system = self._made.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def discard(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
