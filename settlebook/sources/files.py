"""Small-file I/O through the Hadoop FileSystem API, which works on any storage Spark can read."""

from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage. All `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def within(self, name: str) -> "Folder":
        """Return a `Folder` for a subdirectory."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._storage.exists(self._resolve(name))

    def names_in(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._resolve(name))
        )

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._storage.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._storage.rename(
            temp_path, self._resolve(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self, name: str) -> None:
        """Delete a subdirectory recursively."""
        self._storage.delete(self._resolve(name), True)

    @cached_property
    def _storage(self) -> JavaObject:
        return self._resolve(".").getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, name: str) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )


def get_path_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files matching a path or glob, including those under matching directories."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or ()
    )
