"""Hadoop FileSystem wrapper for operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Client for the file system containing ``location``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._client = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._client.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._client.isFile(self._path(path))

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield the paths matching a glob pattern, in descending name order.

        Paths are fetched lazily from the JVM, so taking the first few of many is cheap.
        """
        for file_status in reversed(self._client.globStatus(self._path(pattern)) or []):
            yield file_status.getPath().toString()

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return any(self.glob(pattern))

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._client.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory."""
        if not self._client.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only for scratch paths created by this process."""
        self._client.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Delete a directory on JVM exit. Use only for scratch paths created by this process."""
        self._client.deleteOnExit(self._path(path))
