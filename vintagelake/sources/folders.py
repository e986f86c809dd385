"""Directory utilities for any file system that Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials.

    ``uri`` always includes a scheme, so it resolves the same way on every cluster node.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._fs.exists(self._child(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"{name}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._to_path(self._path, name)
