"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A folder on any file system that Spark can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(self.path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, without fetching the others from the JVM."""
        entries = self._matching(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        with self.creating(name) as path:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def creating(self, name: str) -> Iterator[str]:
        """Yield a staging path for a file or folder, and rename it to `name` once the block succeeds.

        Raises FileExistsError if the target exists by then. Simultaneous commits are only detected on file systems
        where a rename never overwrites its target, such as HDFS.
        """
        staging_path = self._child(f"pending-{uuid.uuid4().hex}")
        target_path = self._child(name)
        yield staging_path.toString()
        if self._files.exists(target_path) or not self._files.rename(
            staging_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def _matching(self, pattern: str):
        return (
            self._files.globStatus(self._hadoop_path(literal_path(self.path), pattern))
            or []
        )


class TemporaryFolder(Folder):
    """A uniquely named temporary folder created under `parent`. This is the only kind of folder ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/courtside-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
