"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._files.listStatus(self._handle)
            ]
            if self.exists()
            else []
        )

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. The target must not already exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically so that readers never see a partial write. It must not already exist."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted by ``discard`` or on application exit.

    The library never deletes anything else.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/crewlens-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._handle)

    def discard(self) -> None:
        self._files.delete(self._handle, True)
        self._files.cancelDeleteOnExit(self._handle)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of every file under ``paths`` without opening any files."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
