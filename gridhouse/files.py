"""Helpers for small metadata files on the cluster's file system."""

from __future__ import annotations

import copy
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the same Hadoop file systems and credentials as Spark's data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> HadoopDirectory:
        """Return a subdirectory, which need not exist."""
        subdir = copy.copy(self)
        subdir.path = f"{self.path}/{name}"
        return subdir

    @contextmanager
    def temporary_child(self) -> Iterator[HadoopDirectory]:
        """Create a temporary subdirectory and delete it when the context exits."""
        name = f"temporary-{uuid4().hex}"
        temp_dir = self.child(name)
        self._files.mkdirs(self._hadoop_path(temp_dir.path))
        try:
            yield temp_dir
        finally:
            self.remove(name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only on entries that the caller created."""
        self._files.delete(self._hadoop_path(self.path, name), True)

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in this directory."""
        return self._files.exists(self._hadoop_path(self.path, name))

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(name for name, _ in self._entries())

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each non-hidden entry."""
        return [status.getLen() for _, status in self._entries()]

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically, never overwriting an existing one."""
        temp_path = self._hadoop_path(self.path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path, name)
        ):
            error_type = FileExistsError if self.has(name) else OSError
            raise error_type(f"Could not create {self.path}/{name}")

    def _entries(self) -> Iterator[tuple[str, JavaObject]]:
        path = self._hadoop_path(self.path)
        for status in self._files.listStatus(path) if self._files.exists(path) else ():
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                yield name, status
