"""Hadoop FileSystem helpers for small-file operations that DataFrame writers do not support."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Container

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own = self._fs.makeQualified(hadoop_path)
        self.path = self._own.toString()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._own).isFile()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory does not exist."""
        entries = self._fs.listStatus(self._own) if self._fs.exists(self._own) else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._own).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> Callable[[], None]:
        """Atomically create a text file and return a callback that deletes it.

        A Hadoop rename requires an unused name in an existing directory, so the temporary file is written next to
        the target. An existing file is never overwritten.
        """
        target_path = self._child(name)
        temp_path = self._to_path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(temp_path, target_path):
            return lambda: self._fs.delete(target_path, False)
        self._fs.delete(temp_path, False)
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        raise OSError(f"the file system refused a rename to {self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named subdirectory. Only these directories are ever deleted, as they hold no other writer's data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self._parts: list[str] = []
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._own, True)

    def parts(self, prefix: str) -> list[str]:
        """Record and return the subdirectories starting with `prefix` that a completed write produced."""
        self._parts = self.names(prefix)
        return self._parts

    def keep_only(self, paths_to_keep: Container[str]) -> bool:
        """Delete `parts` not in `paths_to_keep`, or the whole directory if none remain. Return whether any remain."""
        retained_parts = [
            name for name in self._parts if f"{self.path}/{name}" in paths_to_keep
        ]
        if not retained_parts:
            self.remove()
            return False
        for name in set(self._parts) - set(retained_parts):
            self._fs.delete(self._child(name), True)
        self._parts = retained_parts
        return True

    def make_until_exit(self) -> str:
        """Create the directory, mark it for deletion on application exit, and return its path."""
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)
        return self.path
