"""File utilities for any file system Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def absolute(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._locate("")).toString().rstrip("/")

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, percent-encoded for use outside Spark."""
        return (
            self._fs.makeQualified(self._locate("")).toUri().toASCIIString().rstrip("/")
        )

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._locate(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._locate(name), True)

    def remove_at_exit(self, name: str) -> None:
        self._fs.deleteOnExit(self._locate(name))
