"""Lightweight file operations through the cluster's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import ExitStack

from pyspark.sql import SparkSession


class Folder:
    """A folder on a shared file system. Used for metadata only, never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(path)
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or ())

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary(self, label: str, exit_stack: ExitStack | None = None) -> str:
        """Create a uniquely named temporary subfolder and return its URI.

        It is deleted when ``exit_stack`` closes, or when Spark exits if no stack is given.
        """
        temp_dir = self._child(f"{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        if exit_stack is None:
            self._fs.deleteOnExit(temp_dir)
        else:
            exit_stack.callback(self._fs.delete, temp_dir, True)
        return temp_dir.toString()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} exists already")

    def _child(self, name: str):
        return self._hadoop.Path(self._path, name)
