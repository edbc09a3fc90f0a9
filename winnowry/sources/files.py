"""Basic file operations through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can access. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        target = self._resolve(new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._resolve(name), target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        self._system.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    @contextmanager
    def workspace(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._resolve(name), True)
