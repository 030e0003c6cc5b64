"""Path utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared by all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, as reported by Spark's file sources."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute URI, including its scheme, for non-Spark readers."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time in epoch milliseconds."""
        status = self._fs.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def subfolders_with(self, filename: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories that contain ``filename``."""
        statuses = (
            self._fs.globStatus(self._hadoop_path(self._path, f"*/{filename}")) or []
        )
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri()}")
