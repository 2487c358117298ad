"""File operations that DataFrame readers and writers do not provide, for any Hadoop file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class StoragePath:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern. Returns 0 if the directory does not exist."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = StoragePath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self._text)

    def rename(self, target: str) -> None:
        """Rename this file or directory. The target must not already exist."""
        target_path = StoragePath(self._spark, target)
        if target_path.exists() or not self._fs.rename(self._path, target_path._path):
            raise FileExistsError(target)

    def remove(self) -> None:
        """Recursively delete a working directory owned by this application."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        """Mark a working directory owned by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path)

    def _matches(self, pattern: str) -> Sequence:
        # Hadoop and Spark would interpret these as wildcards, so a populated directory would appear empty.
        if any(character in self._text for character in "*?[]{}"):
            raise ValueError(
                f"A folder's name must not hold wildcard characters: {self._text}"
            )
        return self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
