"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder. For listings and small metadata files, not data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, including the scheme."""
        return Folder(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def children(self, prefix: str = "") -> list[str]:
        """List the sorted entry names starting with ``prefix``; empty if the folder is missing."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_path = self.hadoop_path.suffix(f"/{name}")
        if not self.file_system.exists(file_path):
            return None
        stream = self.file_system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        file_path = self.hadoop_path.suffix(f"/{name}")
        if self.file_system.exists(file_path):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self.hadoop_path.suffix(f"/.{name}.{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, file_path):
            raise OSError(f"could not create {self.path}/{name}")
