"""Paths on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from deckwright.errors import WriteConflictError


@dataclass(frozen=True)
class Location:
    """A file or folder path for listings and small metadata files. Table data is read by Spark."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._open()
        return file_system.isFile(path)

    def children(self) -> list["Location"]:
        file_system, path = self._open()
        names = sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )
        return [self / name for name in names]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last child in sort order that matches the glob `pattern`, or None."""
        escaped_uri = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)
        file_system, glob = (Location(self.spark, escaped_uri) / pattern)._open()
        matches = file_system.globStatus(glob)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        file_system, path = self._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically; raise `WriteConflictError` if it already exists."""
        file_system, path = self._open()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise WriteConflictError(f"Another writer created {self.uri} first")

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
