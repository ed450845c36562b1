"""Hadoop FileSystem helpers for directories and marker files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. The directory does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._to_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def _path(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._files.getContentSummary(self._path("")).getLength()

    def modified_ms(self) -> int:
        return self._files.getFileStatus(self._path("")).getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. If it already exists, leave it unchanged and raise ``FileExistsError``."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another run")


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._own_path = self._to_path(self.uri)
        self._is_kept = False
        self._files.mkdirs(self._own_path)
        self._files.deleteOnExit(self._own_path)

    @contextmanager
    def kept_on_failure(self) -> Iterator[None]:
        """Preserve the directory for the next run if the block raises or the application exits inside it."""
        self._is_kept = True
        self._files.cancelDeleteOnExit(self._own_path)
        yield
        self._is_kept = False
        self._files.deleteOnExit(self._own_path)

    def remove(self) -> None:
        if not self._is_kept:
            self._files.delete(self._own_path, True)
            self._files.cancelDeleteOnExit(self._own_path)
