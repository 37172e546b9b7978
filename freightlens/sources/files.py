"""Small-file I/O and directory listings through the Hadoop FileSystem that Spark resolves for a path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        with self.adding(name) as staging_path:
            stream = self._files.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path for a file or directory, then commit it atomically by renaming it to ``name``.

        An existing entry is never overwritten; ``FileExistsError`` is raised instead.
        """
        staging_name = f".draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        if self.has(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the path of a new temporary subdirectory and delete it on context exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)
