"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"([*?{}\[\]\\])", r"\\\1", name)


class Folder:
    """A folder accessed with the session's Hadoop configuration. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._make_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(root).toString().rstrip("/")

    def _path(self, name: str):
        return self._make_path(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._path(name))

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob."""
        matches = self._files.globStatus(self._path(pattern))
        return 0 if matches is None else len(matches)

    def names(self, pattern: str) -> list[str]:
        """List the relative paths matching a glob. Use only for small listings."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        ]

    def n_bytes(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a folder's contents."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing content."""
        stream = self._files.create(self._path(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file; raise if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name; raise if the destination exists."""
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")


class ScratchFolder(Folder):
    """A randomly named temporary folder under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def delete(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._make_path(self.uri), True)

    def delete_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._make_path(self.uri))
