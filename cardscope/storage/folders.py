"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain file scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_count(df: DataFrame) -> int:
    """Count the DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, excluding those Spark treats as hidden."""
        path = self._hadoop_path(self.path)
        if not self._file_system.exists(path):
            return []
        # Fetch all paths from the JVM as a single string to avoid three Py4J calls per file.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(path)
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (child.rpartition("/")[2] for child in listing.split("\0") if child)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within this directory. Raise `FileExistsError` if the target already exists."""
        if self.has(new_name) or not self._file_system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} already exists")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Only use on paths the caller wrote in the current run."""
        if not self._file_system.delete(self._child(name), True) and self.has(name):
            raise OSError(f"{self.path}/{name} could not be removed")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
